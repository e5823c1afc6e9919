"""Test temperature-based source mixing: exponent selection and the resulting sampling proportions."""

import math
from collections import Counter

import numpy as np
import pytest

from panelkit.llm.mixing import MixTarget, choose_exponent, mix_sources, word_count
from tests.builders import table, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents

SIZES = np.array([100, 900])
ONE_EACH = np.array([1, 1])
# Entropy in bits of the weights 1/4 and 3/4, obtained by applying exponent 1/2 to SIZES.
ENTROPY_AT_HALF = 2 - 0.75 * math.log2(3)


@pytest.mark.parametrize(
    ("target", "exponent"),
    [
        (MixTarget(ENTROPY_AT_HALF, max_epochs=100), 0.5),
        (MixTarget(1, max_epochs=2.5), 0.5),
        (MixTarget(1, max_epochs=1, budget_tokens=400), 0.5),
        (MixTarget(1, max_epochs=100), 0),
        (MixTarget(0.2), 1),
        (MixTarget(1, max_epochs=1), 1),
    ],
)
def test_exponent_is_bounded_by_target_entropy_or_max_epochs(target, exponent):
    assert choose_exponent(SIZES, ONE_EACH, target) == pytest.approx(exponent, abs=1e-6)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="cannot fill"):
        choose_exponent(SIZES, ONE_EACH, MixTarget(max_epochs=2, budget_share=3))


def test_sources_fill_token_budgets_evenly_regardless_of_partitioning(spark):
    # With exponent 1/2, sources of 1k, 9k and 36k tokens get weights 0.1, 0.3 and 0.6.
    sources = [None] * 100 + ["middle"] * 900 + ["hot"] * 3600
    rows = [(n, source, 5 + n % 2 * 10) for n, source in enumerate(sources)]
    docs_df = documents(spark, rows, "doc_id long, source string, size int")
    target = MixTarget(entropy=1, max_epochs=4.6)
    mixed_df = mix_sources(docs_df, "size", target, block_tokens=200)
    result_rows = mixed_df.collect()

    for source, weight in ((None, 0.1), ("middle", 0.3), ("hot", 0.6)):
        source_rows = sorted(
            (row for row in result_rows if row.source == source),
            key=lambda row: row.progress,
        )
        assert source_rows[0].weight == pytest.approx(weight)
        assert sum(row.size for row in source_rows) == pytest.approx(
            weight * 46_000, abs=9
        )
        assert sum(
            row.size for row in source_rows if row.progress < 0.25
        ) == pytest.approx(weight * 11_500, abs=15)
        num_docs = sources.count(source)
        assert [row.epoch for row in source_rows] == [
            i // num_docs for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert [row.doc_id for row in source_rows[:num_docs]] != [
            row.doc_id for row in source_rows[num_docs : 2 * num_docs]
        ]

    remixed_df = mix_sources(
        docs_df.repartition(5, "size"), "size", target, block_tokens=200
    )
    columns = "doc_id", "epoch", "progress"
    assert collect_sorted(remixed_df, *columns) == sorted(
        tuple(row[name] for name in columns) for row in result_rows
    )


def test_duplicate_ids_spread_across_blocks_and_sampling_ignores_row_order(
    spark, stored_steps
):
    rows = [(1, f"text {n}", "web", 1 + n % 50) for n in range(400)]

    def mix_and_collect(rows):
        docs_df = table(
            spark, "doc_id long, text string, source string, size int", rows
        )
        mixed_df = mix_sources(
            docs_df, "size", MixTarget(budget_share=0.5), block_tokens=100
        )
        return collect_sorted(mixed_df, "text", "progress")

    assert mix_and_collect(rows) == mix_and_collect(rows[::-1])
    assert stored_steps[0][1].select("draw").distinct().count() == 50


def test_samples_edge_case_rows_unless_they_have_no_tokens(spark):
    docs_df = documents(
        spark,
        [(*row, None) for row in EDGE_CASE_TEXTS],
        "doc_id long, text string, source string",
    )
    result_rows = mix_sources(
        docs_df, word_count(), MixTarget(budget_share=2)
    ).collect()
    expected = [
        (doc_id, text) for doc_id, text in EDGE_CASE_TEXTS if text and text.strip()
    ]
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(
        expected * 2
    )
    assert_extra_columns_preserved(result_rows)
    assert mix_sources(docs_df.limit(0), word_count()).collect() == []
