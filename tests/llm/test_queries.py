"""Test the table-level jobs and the corpus pipeline on the sample tables and small temporary datasets."""

import os
import zlib
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panelkit.llm import queries
from panelkit.llm.steps import store
from tests.builders import table, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def join_ground_truth(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id"
    )


def assign_folds(pdf, num_folds):
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_shards_include_size_and_checksum_and_growth_moves_rows_only_to_new_shard(
    spark, data_dir
):
    pdf = join_ground_truth(
        queries.document_shards(spark, data_dir), data_dir, "documents"
    )
    encoded = pdf.text.str.encode("utf-8")
    assert (pdf["size"] == encoded.map(len) + 8).all() and (
        pdf.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert set(pdf.shard) == set(range(24)) and set(
        pdf.query("shard != grown_shard").grown_shard
    ) == {24}


def test_quality_predictions_match_unseen_labels(spark, data_dir):
    pdf = join_ground_truth(
        queries.document_quality(spark, data_dir), data_dir, "labels"
    ).query("not base_failed")
    retention_rates = pdf.groupby("quality").kept.mean()
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    pdf = join_ground_truth(
        queries.document_languages(spark, data_dir), data_dir, "documents"
    )
    assert pdf.held_out.equals(assign_folds(pdf, 4) == 2)
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() >= 0.98


def test_detects_toxic_held_out_documents_with_small_training_set(spark, data_dir):
    pdf = join_ground_truth(
        queries.document_toxicity(spark, data_dir), data_dir, "labels"
    )
    assert pdf.held_out.equals(assign_folds(pdf, 5) == 0)
    positive_rates = pdf[pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.6 and positive_rates[0] <= 0.03


def test_longest_site_rule_takes_precedence_over_patterns(spark, tmp_path):
    # The URLs are synthetic test data.
    expected = {
        "http://casino.example.com/de/": ("com/", "allow", None),
        "http://m.example.com/en/1": ("example.com/en/", "block", None),
        "http://a.www.example.com/en/1": ("www.example.com/en/", "allow", None),
        "http://example.net/fr/": ("net/fr/", "block", None),
        "http://example.com": (None, "allow", None),
        "http://casino.example.org/": (None, "block", "^casino^"),
    }
    pages_df = table(spark, "page_id long, url string", list(enumerate(expected)))
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_rows = collect_sorted(
        queries.page_verdicts(spark, str(tmp_path)),
        "page_id",
        "rule",
        "verdict",
        "pattern",
    )
    assert [row[1:] for row in result_rows] == list(expected.values())


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    footer = "All rights reserved."
    texts = [(n, f"{generate_text(n, 60)}\n{footer}") for n in range(100)]
    rewrapped = generate_text(200, 60).replace(" of ", "\nof ")
    texts += [
        (200, generate_text(200, 60)),
        (201, rewrapped),
        (202, texts[5][1]),
        (203, "これは別の文字です"),
    ]
    rows = [
        (n, text, None if n in (7, 203) else "en", "hot" if n and n < 80 else None, -1)
        for n, text in texts + [row for row in EDGE_CASE_TEXTS if row[0] != 9008]
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda _, stage: f"{tmp_path}/{stage}"
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{stage}") for stage, _ in corpus_pipeline.STAGES
    ]

    assert [df.dtypes for df in stage_dfs[:4]] == [docs_df.dtypes] * 4
    lang_tagged, line_deduped, doc_deduped, mixed = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs[:4]
    )
    assert lang_tagged.keys() >= {
        *range(100),
        200,
        201,
        202,
    } and not lang_tagged.keys() & {203, 9001, 9002, 9003, 9007}
    assert lang_tagged[7].lang == "en"
    assert lang_tagged.keys() - line_deduped.keys() == {202}
    assert [n for n, row in line_deduped.items() if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert line_deduped.keys() - doc_deduped.keys() == {201}
    assert {doc_deduped[n].source for n in doc_deduped.keys() - mixed.keys()} == {"hot"}
    assert collect_sorted(chunks_df, "doc_id") == collect_sorted(stage_dfs[3], "doc_id")


def test_removes_copies_with_scattered_edits_in_every_line_before_mixing(
    spark, tmp_path
):
    # The edited copies are synthetic test data.
    def apply_edits(line):
        tokens = line.split()
        return " ".join(
            [
                *tokens[:5],
                "new",
                *tokens[5:20],
                "other",
                *tokens[21:35],
                *tokens[36:50],
                "too",
                *tokens[50:],
            ]
        )

    originals = [[generate_text(10 * n + i, 60) for i in range(4)] for n in range(5)]
    copies = [[lines[0], *map(apply_edits, lines)] for lines in originals]
    rows = [
        (n, "\n".join(lines), "en", "web", 0)
        for n, lines in enumerate(originals + copies)
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_near_duplicates,
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
    assert collect_sorted(docs_df, "doc_id", "text") == [row[:2] for row in rows[:5]]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_null_rows_and_column_name_collisions(
    spark, tmp_path, name, stage
):
    colliding_columns = """row document rank score lang_pred guess lines numbers kept n_lines n_removed fingerprint
        root tokens draw block epoch weight progress offset task a.b""".split()
    rows = [(n, generate_text(n, 60), "en", "web", 0) for n in range(10)]
    rows += [
        rows[0],
        (None,) * 5,
        (None,) * 5,
        (None, generate_text(20, 60), None, None, None),
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {column: lit(column) for column in colliding_columns}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = stage(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    result_rows = result_df.collect()

    expected_counts = {
        "language_id": 12,
        "line_dedup": 12,
        "simhash_near_dedup": 12,
        "source_mixing": 10,
    }
    assert len(result_rows) == expected_counts.get(name, len(rows))
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and {
            row[5:] for row in result_rows
        } == {docs_df.first()[5:]}


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


# With two sources, weights of 0.369 and 0.631 give an entropy of 0.95.
@pytest.mark.parametrize(
    "sizes, kept", [((50, 50), (50, 50)), ((35, 65), (35, 60)), ((1, 99), (1, 79))]
)
def test_mixing_downsamples_only_as_needed_to_balance_sources(
    spark, tmp_path, sizes, kept
):
    sources = ["books"] * sizes[0] + ["web"] * sizes[1]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (n, generate_text(n, 20), "en", source, 0)
            for n, source in enumerate(sources)
        ],
    )
    sampled_sources = [
        row.source
        for row in corpus_pipeline.balance_sources(
            spark, docs_df, str(tmp_path)
        ).collect()
    ]
    assert (sampled_sources.count("books"), sampled_sources.count("web")) == kept
