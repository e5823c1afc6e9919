"""Test text counts against a Python reference, and the label model against known accuracies and labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelkit.llm import quality
from panelkit.llm.quality import LabelModel, Rule, score_quality
from tests.builders import table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text):
    text = text or ""
    tokens = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


FRAGMENTS = [
    "a a a a ",
    "a b c d e f g h ",
    "é#",
    "\n",
    "x\n",
    "\r",
    "\u00a0",
    "\x1c",
    "\x0b",
    " ",
    "😀|",
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_regardless_of_other_texts_in_batch(texts):
    actual = quality.count_texts(pa.array(["not in the slice", *texts])[1:]).to_pylist()
    assert [tuple(counts[name] for name in BASE_METRICS) for counts in actual] == list(
        map(base_counts, texts)
    )


def test_recovers_known_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    agreement = np.where(rng.random((len(labels), 5)) < accuracies, 1, -1)
    votes = (
        labels[:, None]
        * agreement
        * (rng.random(agreement.shape) < [0.5, 0.9, 1, 1, 0.8])
    )
    prior, estimated_accuracies = quality.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [prior, *estimated_accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.015
    )
    predictions = np.sign(
        np.log(prior / (1 - prior))
        + votes @ np.log(estimated_accuracies / (1 - estimated_accuracies))
    )
    assert (predictions == labels).mean() > (
        np.sign(votes.sum(axis=1) + 0.5) == labels
    ).mean() + 0.03


def test_posterior_weights_votes_by_accuracy(spark):
    rules = Rule("a", good="a > 0", bad="a < 0"), Rule("b", good="b > 0", bad="b < 0")
    df = table(spark, "a int, b int", [(None, 0), (-1, 1), (1, -1)])
    result_df = df.select("a", LabelModel(rules, 0.5, (0.9, 0.75)).probability())
    assert [
        probability for _, probability in collect_sorted(result_df)
    ] == pytest.approx([0.5, 0.25, 0.75])


def test_rejects_junk_tolerates_one_negative_vote_and_handles_edge_case_rows(spark):
    # The junk texts are synthetic test data.
    junk_texts = [
        " | ".join(words(1, 60)),
        "### ".join(words(2, 60)),
        "!! ".join(words(3, 60)).upper(),
    ]
    clean_texts = [
        *[generate_text(n, 80) for n in range(40)],
        generate_text(40, 80) + "\nRead more" * 3,
    ]
    rows = [*enumerate(junk_texts * 3), *enumerate(clean_texts, 100), *EDGE_CASE_TEXTS]
    result_rows = score_quality(
        documents(spark, rows).withColumn("KEPT", lit("stale"))
    ).collect()

    expected = Counter((doc_id, *base_counts(text)) for doc_id, text in rows)
    assert (
        Counter(
            (row.doc_id, *[row[name] for name in BASE_METRICS]) for row in result_rows
        )
        == expected
    )
    rows_by_id = {row.doc_id: row for row in result_rows}
    assert not any(rows_by_id[n].kept or rows_by_id[n].base_failed for n in range(9))
    assert all(rows_by_id[n].kept for n in [*range(100, 141), 9008])
    assert rows_by_id[140].objections == "repeated_lines"
    assert all(
        rows_by_id[n].base_failed and not rows_by_id[n].kept for n in range(9001, 9008)
    )
    assert_extra_columns_preserved(result_rows)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The malformed text is synthetic test data.
    malformed_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert collect_sorted(
        quality.with_text_counts(malformed_df), "n_words", "word_chars"
    ) == [(2, 3)]
