"""Test hyperdimensional language profiles against a reference, and predictions on edge-case rows."""

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelkit.llm.language import Encoder, LanguageProfiles
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TO_GREEK = str.maketrans("abcdefghijklmnopqrstuvwxyzé", "αβγδεζηθικλμνξοπρστυφχψωάέή")


def profile(text, dimensions, ngram_size):
    normalized = re.sub(
        " +", " ", "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text} ")
    )

    def encode_letter(letter, position):
        digest = hashlib.shake_128(letter.encode()).digest(dimensions // 8)
        bits = np.unpackbits(np.frombuffer(digest, np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    ngrams = [
        normalized[i : i + ngram_size] for i in range(len(normalized) - ngram_size + 1)
    ]
    ngram_vectors = [
        np.prod([encode_letter(letter, i) for i, letter in enumerate(ngram)], axis=0)
        for ngram in ngrams
    ]
    return sum(ngram_vectors, np.zeros(dimensions))


@settings(deadline=None)
@given(
    st.lists(st.text("abİÉé漢𝒜 1.\n\x00", max_size=20), min_size=1, max_size=4),
    st.integers(2, 5),
)
def test_profile_equals_sum_of_ngram_vectors(texts, ngram_size):
    actual = Encoder(64, ngram_size).bundle(pa.array(texts), np.arange(len(texts)))
    np.testing.assert_array_equal(
        actual, [profile(text, 64, ngram_size) for text in texts]
    )


def test_prediction_uses_full_text_and_handles_edge_case_rows(spark):
    training_rows = [(n, generate_text(n, 200), "latin") for n in range(10)]
    training_rows += [
        (n, text.translate(TO_GREEK), lang)
        for n, text, _ in training_rows
        for lang in ("greek", "twin")
    ]
    training_rows += [
        (1, None, "latin"),
        (2, "123", "digits"),
        (None, generate_text(0, 50), None),
    ]
    profiles = LanguageProfiles.fit(documents(spark, training_rows, LABELLED_SCHEMA))
    assert profiles.languages == ("greek", "latin", "twin")

    mixed_language_text = (
        generate_text(20, 2000) + " " + generate_text(21, 6000).translate(TO_GREEK)
    )
    rows = [
        (1, mixed_language_text),
        (2, "これは別の文字で書かれた文章です"),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit("latin"), "score": lit(-1)}
    )
    result_rows = profiles.predict(docs_df).collect()
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in result_rows}
    assert len(result_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in result_rows
    )
    assert [predictions_by_id[n][0] for n in (1, 9008, 9009)] == [
        "greek",
        "latin",
        "latin",
    ]
    assert {predictions_by_id[n] for n in (9001, 9002, 9003, 9007)} == {("und", 0)}
    assert predictions_by_id[2][0] != "und"
    assert_extra_columns_preserved(result_rows)

    recognized_ids = {
        doc_id
        for (doc_id,) in collect_sorted(profiles.keep_recognized(docs_df), "doc_id")
    }
    assert {1, 9008, 9009} <= recognized_ids and not recognized_ids & {
        2,
        9001,
        9002,
        9003,
        9007,
    }
    assert profiles.predict(docs_df.limit(0)).collect() == []


def test_empty_training_set_predicts_und_and_rejects_only_texts_without_letters(spark):
    profiles = LanguageProfiles.fit(documents(spark, [], LABELLED_SCHEMA))
    result_df = profiles.keep_recognized(
        documents(spark, [(1, "word"), (2, "42"), (3, None)])
    )
    assert collect_sorted(result_df, "doc_id", "lang_pred", "score") == [(1, "und", 0)]
