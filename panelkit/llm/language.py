"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1, derived from its code point. An n-gram is encoded by
rotating each letter vector by its position and multiplying them elementwise (binding). A text's profile is
the sum of its n-gram vectors (bundling), and a language's prototype is the sum of the profiles of its
training texts. A text is assigned the language whose prototype has the highest cosine similarity. The model
stores one vector per language, regardless of corpus or alphabet size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.text_batches import map_text_batches, sanitize_text, iter_batch_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_BATCH_LIMITS = {"max_bytes": 1 << 19, "max_rows": 256}
_NGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profile vectors, ignoring case and collapsing each run of non-letters to a space."""

    dimensions: int = 2048
    ngram_letters: int = 3

    def __post_init__(self) -> None:
        if self.dimensions % 8 or not 1 <= self.ngram_letters <= self.dimensions // 8:
            raise ValueError(
                "Dimensions must be a multiple of 8, with 8 for each letter of an n-gram"
            )

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of ``texts`` by group, given a zero-based group id for each text."""
        alphabet, letter_ids, row_ids = self._spell(texts)
        ngram_ids, starts = self._number_ngrams(letter_ids, len(alphabet))
        ngram_letter_ids = letter_ids[starts[:, None] + np.arange(self.ngram_letters)]
        within_text = row_ids[: len(ngram_ids)] == row_ids[self.ngram_letters - 1 :]
        n_groups = int(group_ids.max()) + 1
        counts = np.bincount(
            ngram_ids * n_groups + group_ids[row_ids[: len(ngram_ids)]],
            within_text,
            len(starts) * n_groups,
        )
        counts = counts.reshape(-1, n_groups)
        # Floats sum these integer counts exactly and, unlike integer dtypes, have fast matrix routines.
        dtype = np.float32 if len(ngram_ids) < 2**24 else np.float64
        rotated = self._rotated_letter_vectors(alphabet)
        negative_counts = np.zeros((n_groups, self.dimensions), dtype)
        for offset in range(0, len(starts), _NGRAMS_PER_BATCH):
            batch = slice(offset, offset + _NGRAMS_PER_BATCH)
            ngram_vectors = np.bitwise_xor.reduce(
                rotated[np.arange(self.ngram_letters), ngram_letter_ids[batch]], axis=1
            )
            negative_counts += counts[batch].T.astype(dtype) @ np.unpackbits(
                ngram_vectors, axis=1
            ).astype(dtype)
        return counts.sum(axis=0)[:, None] - 2 * negative_counts

    def _rotated_letter_vectors(self, alphabet: np.ndarray) -> np.ndarray:
        """Return bit-packed vectors indexed by position and letter. A set bit means -1, so binding is XOR."""
        n_bytes = self.dimensions // 8
        bits = b"".join(
            hashlib.shake_128(letter.encode()).digest(n_bytes) for letter in alphabet
        )
        vectors = np.frombuffer(bits, np.uint8).reshape(len(alphabet), -1)
        return np.stack(
            [
                np.roll(vectors, position, axis=1)
                for position in range(self.ngram_letters)
            ]
        )

    @staticmethod
    def _spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the alphabet (space first), and each normalized character's alphabet index and row index."""
        code_points = np.frombuffer(
            "".join(f" {text} " for text in texts.to_pylist()).encode("utf-32-le"),
            "<u4",
        )
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy() + 2
        )
        unique_code_points = np.flatnonzero(np.bincount(code_points))
        normalized = [
            letter.lower()[0] if letter.isalpha() else " "
            for letter in map(chr, unique_code_points)
        ]
        letter_lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
        alphabet, letter_lookup[unique_code_points] = np.unique(
            normalized, return_inverse=True
        )
        letter_ids = letter_lookup[code_points]
        keep_mask = np.concatenate(
            [
                [True],
                ((letter_ids[1:] | letter_ids[:-1]) > 0)
                | (row_ids[1:] != row_ids[:-1]),
            ]
        )
        return alphabet, letter_ids[keep_mask], row_ids[keep_mask]

    def _number_ngrams(
        self, letter_ids: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id at each position, and one start position for each distinct id."""
        n_positions = max(len(letter_ids) - self.ngram_letters + 1, 0)
        keys = np.zeros(n_positions, np.int64)
        for offset in range(self.ngram_letters):
            if (int(keys.max(initial=0)) + 1) * alphabet_size >= 2**63:
                keys = pd.factorize(keys)[0]
            keys = keys * alphabet_size + letter_ids[offset : offset + n_positions]
        ngram_ids, unique_keys = pd.factorize(keys, size_hint=1 << 13)
        starts = np.empty(len(unique_keys), np.int64)
        starts[ngram_ids] = np.arange(n_positions)
        return ngram_ids, starts


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier holding sorted language names and one prototype vector per language."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, encoder: Encoder = Encoder()
    ) -> LanguageProfiles:
        """Fit prototypes on the full ``text`` of rows with a ``lang``, collecting only sums to the driver."""

        def bundle_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels = batch["lang"].dictionary_encode()
                sums = np.zeros((len(labels.dictionary), encoder.dimensions), np.int64)
                for batch_slice in iter_batch_slices(batch["text"], **_BATCH_LIMITS):
                    label_ids, group_ids = np.unique(
                        labels.indices[batch_slice], return_inverse=True
                    )
                    sums[label_ids] += encoder.bundle(
                        batch["text"][batch_slice], group_ids
                    ).astype(np.int64)
                yield pa.record_batch({"lang": labels.dictionary, "sums": list(sums)})

        texts = labeled_docs.select(
            col("lang").cast("string"), sanitize_text().alias("text")
        ).dropna()
        partial_sums = texts.mapInArrow(
            bundle_by_language, "lang string, sums array<long>"
        )
        partial_sums = partial_sums.select(
            "lang", posexplode("sums").alias("pos", "sum")
        )
        sums = partial_sums.groupBy("lang", "pos").agg(F.sum("sum").alias("sum"))
        prototype_col = sort_array(collect_list(struct("pos", "sum")))["sum"]
        rows = (
            sums.groupBy("lang")
            .agg(prototype_col)
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
        prototypes_by_lang = {
            lang: prototype for lang, prototype in rows if any(prototype)
        }
        return cls(
            encoder,
            tuple(prototypes_by_lang),
            np.array([*prototypes_by_lang.values()], float),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its cosine similarity ``score`` (0 to 1), based only on the full ``text``.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by language name. Duplicate rows get the same prediction, and empty
        input returns an empty DataFrame.
        """
        predict_batch = partial(
            _predict_languages, self.encoder, self.languages, self.prototypes
        )
        prediction = map_text_batches(
            predict_batch, "lang_pred string, score double", "text", **_BATCH_LIMITS
        )
        return unwrap_rows(
            wrap_rows(docs, guess=prediction),
            lang_pred="guess.lang_pred",
            score="guess.score",
        )

    def keep_recognized(self, docs: DataFrame, min_score: float = 0.1) -> DataFrame:
        """Add predictions and keep rows matching a known language (any row with a letter if none is known).

        Text that shares no n-gram with a prototype scores about 1 / sqrt(dimensions).
        """
        if not self.languages:
            return self.predict(docs.where(col("text").rlike(r"\p{L}")))
        is_recognized = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return self.predict(docs).where(is_recognized)


def _predict_languages(
    encoder: Encoder, languages: Sequence[str], prototypes: np.ndarray, texts: pa.Array
) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if languages:
        profiles = encoder.bundle(texts, np.arange(len(texts)))
        is_nonzero = profiles.any(axis=1)
        norm_products = np.outer(
            np.linalg.norm(profiles[is_nonzero], axis=1),
            np.linalg.norm(prototypes, axis=1),
        )
        similarities = profiles[is_nonzero] @ prototypes.T / norm_products
        labels[is_nonzero] = np.array(languages, object)[similarities.argmax(axis=1)]
        scores[is_nonzero] = similarities.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
    )
