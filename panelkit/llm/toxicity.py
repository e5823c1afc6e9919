"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Terms are a text's lowercased words and their four-letter stems. Each term has a linear weight and a
short latent factor vector, and every pair of terms in a text adds the dot product of their vectors to
the score. This captures interactions that a linear model cannot, such as an insult combined with the
mention of a group scoring higher than either alone, while the cost stays linear in the text length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    xxhash64,
)

from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.steps import store
from panelkit.llm.text_batches import (
    Words,
    buffers_to_texts,
    map_text_batches,
    texts_to_buffers,
)

HASH_BITS = 30
STEM_LETTERS = 4
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "«»‹›„“”‘’¿¡…–—"
# A term that occurs once in a text of about this length has a feature value of 1.
_TYPICAL_WORDS = 256
# Smoothing constant added to every word count, so that terms in very short texts are not overweighted.
_EXTRA_WORDS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` times ``max_terms`` values are collected to the driver.

    ``max_rows`` caps the number of labelled rows, which are sampled by a hash of their ids. One eighth of
    the ``max_terms`` hashed terms are selected by frequency, since they may matter only in interactions,
    and the rest by association with the label. With ``factors=0`` the model is logistic regression.
    """

    max_rows: int = 20_000
    max_terms: int = 2048
    factors: int = 8
    steps: int = 1200
    batch_rows: int = 128
    weight_rate: float = 0.05
    factor_rate: float = 0.005
    penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, and a weight and factor vector for each of the selected hashed ``terms``."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return a probability per feature row. Pairwise interactions sum to (square of sum - sum of squares) / 2."""
        interactions = ((features @ self.factors) ** 2).sum(axis=1) - features**2 @ (
            self.factors**2
        ).sum(axis=1)
        return (
            1 + np.tanh((self.bias + features @ self.weights + interactions / 2) / 2)
        ) / 2

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return a probability per text, rounded so that it does not depend on the rest of the batch."""
        return pa.array(self.score(build_term_matrix(self.terms, texts)).round(10))


@dataclass(frozen=True)
class ToxicityModel:
    """DataFrame interface for training a factorization machine and scoring documents with it."""

    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on the texts of a bounded sample of ``labels``, which has ``doc_id`` and ``toxic`` columns.

        Null ids and labels are ignored. Documents and texts are deduplicated, and are treated as toxic
        if any of their labels is toxic. Without labelled rows, every text scores just under 0.5.
        """
        sample = store(_sample_labelled_texts(docs, labels, config))
        terms = _select_terms(sample, config.max_terms)
        features = map_text_batches(
            partial(_sparse_term_features, terms),
            "columns array<int>, values array<float>",
            "text",
        )
        train_df = sample.select("draw", "toxic", features.alias("found")).select(
            "draw", "toxic", "found.*"
        )
        return cls(
            _fit_factorization_machine(
                terms, train_df.toArrow().sort_by("draw"), config
            )
        )

    def predict(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

        Only ``text`` is read, without truncation. Null texts and texts without words are scored from the
        bias alone. Duplicate rows get the same result, and empty input returns an empty DataFrame.
        """
        scored = wrap_rows(
            docs, score=map_text_batches(self.machine.score_texts, "double", "text")
        )
        return unwrap_rows(
            scored, score="score", predicted=(col("score") >= threshold).cast("int")
        )


def _hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize the texts and return the words with the word and stem hashes of each vocabulary entry."""
    data, offsets = texts_to_buffers(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words = Words.of(buffers_to_texts(cleaned, offsets))
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _OTHER_PUNCTUATION))
    stems = pc.utf8_replace_slice(
        normalized, STEM_LETTERS, 2**31, "-"
    ).dictionary_encode()
    return words, np.stack(
        [
            _hash_terms(normalized),
            _hash_terms(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64, len(terms)) % (
        1 << HASH_BITS
    )


def build_term_matrix(terms: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix holding the square root of each length-normalized term frequency."""
    words, hashes = _hash_words(texts)
    col_indices = (
        pd.Index(terms).get_indexer(hashes.ravel()).reshape(hashes.shape)[:, words.ids]
    )
    flat_indices = (words.rows * len(terms) + col_indices)[col_indices >= 0]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(terms)).reshape(
        len(texts), len(terms)
    )
    return np.sqrt(counts * (_TYPICAL_WORDS / (words.total() + _EXTRA_WORDS))[:, None])


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    words, hashes = _hash_words(texts)
    packed_keys = np.sort(words.rows << HASH_BITS | hashes[:, words.ids], axis=None)
    row_indices, terms = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], 1 << HASH_BITS
    )
    return _to_list_array(row_indices, len(texts), terms.astype(np.int32))


def _sparse_term_features(terms: np.ndarray, texts: pa.Array) -> pa.StructArray:
    matrix = build_term_matrix(terms, texts)
    row_indices, col_indices = np.nonzero(matrix)
    fields = col_indices.astype(np.int32), matrix[row_indices, col_indices].astype(
        np.float32
    )
    list_arrays = [_to_list_array(row_indices, len(texts), field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _to_list_array(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts, with ``draw`` as a deterministic sort key."""
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id", lit(config.seed)), "doc_id"
    ).limit(config.max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    return deduplicated.groupBy(xxhash64("text").alias("draw")).agg(
        F.min("text").alias("text"), F.max("toxic").alias("toxic")
    )


def _select_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms with the highest document frequency or the highest chi-square against the label."""
    num_docs, toxic_rate = sample.agg(
        count("*"), coalesce(avg("toxic"), lit(0.0))
    ).first()
    doc_terms = sample.select(
        "toxic", map_text_batches(_distinct_terms, "array<int>", "text").alias("terms")
    )
    term_counts = doc_terms.select("toxic", explode("terms").alias("term")).groupBy(
        "term"
    )
    term_counts = store(
        term_counts.agg(count("*").alias("rows"), F.sum("toxic").alias("toxic")).where(
            "rows > 1"
        )
    )
    residual = col("toxic") - col("rows") * toxic_rate
    association = residual**2 / (col("rows") * (num_docs + 1 - col("rows")))
    frequent_terms = term_counts.orderBy(desc("rows"), "term").limit(max_terms // 8)
    predictive_terms = term_counts.orderBy(association.desc(), "term").limit(
        max_terms - max_terms // 8
    )
    return np.unique(
        frequent_terms.union(predictive_terms).toArrow()["term"].to_numpy()
    )


def _fit_factorization_machine(
    terms: np.ndarray, sample: pa.Table, config: TrainingConfig
) -> FactorizationMachine:
    """Minimize log loss with Adam, soft-thresholding weights and factor rows after each step for sparsity."""
    rng = np.random.default_rng(config.seed)
    labels = sample["toxic"].to_numpy().astype(np.float32)
    col_indices = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    bias = np.log(
        np.float32([(labels.sum() + 1) / (len(labels) - labels.sum() + 1.01)])
    )
    factors = rng.normal(0, 0.01, (len(terms), config.factors)).astype(np.float32)
    model = FactorizationMachine(terms, bias, np.zeros(len(terms), np.float32), factors)
    if not len(sample):
        return model
    penalty = config.penalty / len(sample)
    optimizers = (
        _Adam(model.bias[:, None], config.weight_rate, 0),
        _Adam(model.weights[:, None], config.weight_rate, penalty),
        _Adam(model.factors, config.factor_rate, penalty),
    )
    for step in range(config.steps):
        row_indices = rng.integers(len(sample), size=config.batch_rows)
        batch = np.zeros((len(row_indices), len(terms)), np.float32)
        cols = col_indices.take(row_indices)
        batch[cols.value_parent_indices().to_numpy(), cols.values.to_numpy()] = (
            values.take(row_indices).values
        )
        error = (model.score(batch) - labels[row_indices])[:, None] / len(row_indices)
        factor_gradient = batch.T @ (error * (batch @ factors)) - factors * (
            (batch**2).T @ error
        )
        for optimizer, gradient in zip(
            optimizers, (error.sum(keepdims=True), batch.T @ error, factor_gradient)
        ):
            optimizer.step(gradient, 1 - step / config.steps)
    return model


class _Adam:
    """Adam optimizer that updates a matrix in place, with a per-row learning rate and group-lasso penalty."""

    def __init__(self, parameters: np.ndarray, rate: float, penalty: float) -> None:
        self.parameters = parameters
        self.rate = rate
        self.penalty = penalty
        self.mean, self.power, self.steps = 0.0, 0.0, 0

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.power = 0.999 * self.power + 0.001 * (gradient**2).sum(
            axis=1, keepdims=True
        )
        step_sizes = (
            lr_scale
            * self.rate
            / (np.sqrt(self.power / (1 - 0.999**self.steps)) + 1e-6)
        )
        self.parameters -= step_sizes * self.mean / (1 - 0.9**self.steps)
        norms = np.linalg.norm(self.parameters, axis=1, keepdims=True)
        self.parameters *= np.maximum(
            1 - step_sizes * self.penalty / np.maximum(norms, 1e-12), 0
        )
