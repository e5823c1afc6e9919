"""Document quality scoring with weak supervision.

Each rule is a labelling function that votes good, votes bad, or abstains. No labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from rule agreement across the corpus, and a
document's weighted votes give the probability that it is good. A single negative vote does not reject a
document that more accurate rules vote for.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, exp, expr, lit, when

from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.steps import store
from panelkit.llm.text_batches import Words, map_text_batches

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside any 8-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_plain_words": "words of letters, with ordinary punctuation at most",
    "n_stop_words": "common function words of English, German, French or Spanish",
    "n_upper_words": "words in capitals",
    "n_edge_marks": "ASCII punctuation at the start or end of words",
    "n_exclamations": "exclamation marks",
}
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

# Common stop words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to a in is that it for was with as on be are this by at from
    der die das und den von zu mit ist im auf für nicht ein eine dem des sich
    le la les de et un une du en est que qui dans pour pas au sur avec
    el los las y del se por con una su para es no al
""".split()
_PLAIN_WORD_PATTERN = (
    r"""^["'(«“¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*["')»”]?[.,;:?!]?["')»”]?$"""
)
_REPEAT_NGRAM_SIZE = 8

MAX_VOTE_PATTERNS = 1_000_000
# Prior pseudo-counts: 8 of 10 votes per rule are correct, and 8 of 10 documents are good.
_PRIOR_SHARE, _PRIOR_WEIGHT = 0.8, 10
# Assume no rule is perfect or worse than chance. The lower bound prevents label switching.
_ACCURACY_RANGE = (0.5, 0.99)
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by SQL predicates on the text counts or any other column.

    The rule abstains if neither predicate holds. ``bad`` takes precedence over ``good``.
    """

    name: str
    good: str = "false"
    bad: str = "false"

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = (
    Rule(
        "plain_words",
        good="n_plain_words > 0.85 * n_words",
        bad="n_plain_words < 0.65 * n_words",
    ),
    Rule(
        "stop_words",
        good="n_stop_words > 0.15 * n_words",
        bad="n_stop_words < 0.04 * (n_words - 20)",
    ),
    Rule(
        "punctuation",
        good="n_edge_marks < 0.35 * n_words",
        bad="n_edge_marks > 0.5 * n_words",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_upper_words > 0.3 * n_words"),
    Rule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.2 * n_words"),
    Rule("short_lines", bad="n_words <= 3 * n_lines"),
)


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Compute text counts, fit the label model and score each document, scanning the text only once.

    All input columns except ``text`` are preserved. Null or blank texts get zero counts and are rejected.
    Long texts are not truncated, and duplicate rows are each counted and scored. ``min_probability`` is
    inclusive. Empty input returns an empty DataFrame.
    """
    counts_df = store(with_text_counts(docs).drop("text"))
    return LabelModel.fit(counts_df, rules).judge(counts_df, min_probability)


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model holding the class prior for good documents and each rule's accuracy."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, counts_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit on all rows, aggregated in Spark into counts for at most 3^rules vote patterns."""
        pattern_counts = counts_df.groupBy(
            array(*[rule.vote() for rule in rules]).alias("votes")
        ).count()
        rows = (
            pattern_counts.orderBy("votes")
            .limit(min(3 ** len(rules), MAX_VOTE_PATTERNS + 1))
            .collect()
        )
        if len(rows) > MAX_VOTE_PATTERNS:
            raise ValueError(
                f"The rules vote in more than {MAX_VOTE_PATTERNS} patterns; use fewer rules"
            )
        votes = np.array([row["votes"] for row in rows], float).reshape(-1, len(rules))
        good_share, accuracies = estimate_accuracies(
            votes, np.array([row["count"] for row in rows], float)
        )
        return cls(tuple(rules), good_share, tuple(accuracies.tolist()))

    def probability(self) -> Column:
        """Return the posterior probability that a row is good."""
        evidence = [
            rule.vote() * float(_logit(accuracy))
            for rule, accuracy in zip(self.rules, self.accuracies)
        ]
        return 1 / (1 + exp(-sum(evidence, lit(float(_logit(self.good_share))))))

    def judge(self, counts_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the ``base_failed``, ``kept``, ``quality_probability`` and ``objections`` columns.

        ``base_failed`` flags texts that are too short or repetitive to keep, regardless of the votes.
        """
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
        probability = self.probability()
        failed_rules = array(*[when(rule.vote() < 0, rule.name) for rule in self.rules])
        quality_columns = {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "quality_probability": probability,
            "objections": array_join(failed_rules, ","),
        }
        return counts_df.withColumns(quality_columns)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run EM to convergence and return the fraction of good documents and each rule's accuracy."""
    n_votes = counts @ np.abs(votes)
    estimate = np.full(1 + votes.shape[1], _PRIOR_SHARE)
    previous = np.inf
    while np.abs(estimate - previous).max() > _TOLERANCE:
        log_odds = _logit(estimate)
        # E-step: the expected label of each vote pattern, from -1 (bad) to 1 (good).
        soft_labels = np.tanh((log_odds[0] + votes @ log_odds[1:]) / 2)
        good_share = _smoothed_rate(counts @ (1 + soft_labels) / 2, counts.sum())
        accuracies = _smoothed_rate(
            (n_votes + (counts * soft_labels) @ votes) / 2, n_votes
        ).clip(*_ACCURACY_RANGE)
        estimate, previous = np.concatenate([[good_share], accuracies]), estimate
    return float(estimate[0]), estimate[1:]


def _smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return (successes + _PRIOR_SHARE * _PRIOR_WEIGHT) / (trials + _PRIOR_WEIGHT)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add a column for each statistic in ``COUNTS``, computed over the full text."""
    counts = map_text_batches(
        count_texts, ", ".join(f"{name} long" for name in COUNTS), "text"
    )
    return unwrap_rows(
        wrap_rows(docs, counts=counts), **{name: f"counts.{name}" for name in COUNTS}
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNTS`` statistics for each text in a batch."""
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    vocabulary = words.vocabulary
    stripped = pc.ascii_trim(vocabulary, string.punctuation)
    is_duplicate_line = pd.Index(lines.within_text()).duplicated()
    counts = {
        "n_words": words.total(),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": np.bincount(lines.rows[is_duplicate_line], minlength=len(texts)),
        "n_repeat_words": np.bincount(
            words.rows[_repeated_ngram_mask(words)], minlength=len(texts)
        ),
        "n_lines": lines.total(),
        "n_plain_words": words.total(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_stop_words": words.total(
            pc.is_in(pc.utf8_lower(stripped), pa.array(STOP_WORDS))
        ),
        "n_upper_words": words.total(pc.utf8_is_upper(vocabulary)),
        "n_edge_marks": words.total(
            pc.subtract(pc.binary_length(vocabulary), pc.binary_length(stripped))
        ),
        "n_exclamations": words.total(pc.count_substring(vocabulary, "!")),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], list(COUNTS))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Flag the words covered by an 8-gram that occurs more than once in the same text.

    Collision-free n-gram ids are built by doubling: 2-grams, then 4-grams, then 8-grams.
    """
    mask = np.zeros(len(words.ids), bool)
    ngram_ids = pd.factorize(
        words.within_text()[:-1] * len(words.vocabulary) + words.ids[1:]
    )[0]
    for half_size in (2, 4):
        ngram_ids = pd.factorize(
            ngram_ids[:-half_size] * len(ngram_ids) + ngram_ids[half_size:]
        )[0]
    starts = np.flatnonzero(
        words.rows[: len(ngram_ids)] == words.rows[_REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_ids = ngram_ids[starts]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    for offset in range(_REPEAT_NGRAM_SIZE):
        mask[repeated_starts + offset] = True
    return mask
