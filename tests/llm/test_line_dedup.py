"""Test fuzzy line deduplication against a brute-force, all-pairs Python implementation."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col, raise_error

from panelkit.llm import line_dedup, line_prints
from panelkit.llm.edit_distance import where_similar
from panelkit.llm.line_dedup import dedup_lines
from panelkit.llm.line_prints import (
    fingerprint_lines,
    may_be_similar,
    generate_signatures,
)
from tests.builders import table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    reference_components,
    words,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def is_similar(left, right, percent=80):
    max_edits = max(len(left), len(right)) * (100 - percent) // 100
    if len(set(left) - set(right)) > max_edits:
        return False
    within_hamming_limit = (
        len(left) == len(right)
        and sum(a != b for a, b in zip(left, right)) <= max_edits
    )
    return within_hamming_limit or edit_distance(left, right) <= max_edits


def brute_force_dedup(rows, percent=80):
    def normalize(line):
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    first_occurrences = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            first_occurrences.setdefault(normalize(line), (doc_id, line_number))
    pairs = combinations(filter(None, first_occurrences), 2)
    edges = [
        (first_occurrences[a], first_occurrences[b])
        for a, b in pairs
        if is_similar(a, b, percent)
    ]
    roots = set(reference_components(first_occurrences.values(), edges).values())

    def rebuild_text(doc_id, lines):
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if (doc_id, i) in roots or not normalize(line)
        ]
        return "\n".join(retained_lines)

    return sorted(
        (doc_id, rebuild_text(doc_id, text.split("\n"))) for doc_id, text in rows
    )


def apply_random_edits(rng, line, num_edits):
    line = list(line)
    for _ in range(num_edits):
        i = rng.randrange(len(line))
        line[i : i + rng.randrange(2)] = words(rng.random(), rng.randrange(2))
    return " ".join(line)


def test_matches_brute_force_without_comparing_all_pairs_in_large_cluster(
    spark, stored_steps, capsys
):
    rng = random.Random(1)
    template, vocabulary = words(1, 60), words(2, 10)
    large_cluster = [
        " ".join([*template[:30], f"item{n}", *template[31:]]) for n in range(400)
    ]
    reordered = [
        " ".join(rng.sample(vocabulary[:5], 5) + vocabulary[5:]) for _ in range(40)
    ]
    edited_variants = [
        apply_random_edits(rng, words(n // 5 + 10, 12 + n % 60 // 5 * 5), n % 5)
        for n in range(300)
    ]
    lines = [
        *large_cluster,
        *reordered,
        *edited_variants,
        *["Share this page", "", "---"] * 30,
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::120])) for n in range(120)]

    result_df = dedup_lines(documents(spark, rows))
    result_rows = collect_sorted(result_df, "doc_id", "text")
    assert result_rows == brute_force_dedup(rows)
    assert sum(text.count(" item") for _, text in result_rows) == 1

    pair_count = sum(
        stored_df.count()
        for _, stored_df in stored_steps
        if stored_df.columns == ["node", "other"]
    )
    assert 400 < pair_count < 400 * 399 / 2 / 4
    for plan in [result_df, *[plan for plan, _ in stored_steps]]:
        plan.explain()
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("percent", [80, 50, 30])
def test_finds_all_similar_lines_up_to_max_edit_distance(spark, percent):
    rng = random.Random(3)
    rows = []
    for n in range(240):
        line = words(n, 1 + n // 4)
        line = rng.choices(line[:4], k=len(line)) if n % 3 == 0 else line
        num_edits = min(
            len(line), (len(line) + 1) * (100 - percent) // 100 + (n % 7 == 0)
        )
        edited_line = list(line)
        for step in reversed(range(num_edits)):
            i = (2 * step + 1) * len(line) // (2 * num_edits)
            replacements = [[f"new{n}x{i}"], [f"new{n}x{i}", line[i]], []]
            edited_line[i : i + 1] = [*replacements, rng.choice(replacements)][n % 4]
        rows += [(2 * n, " ".join(line)), (2 * n + 1, " ".join(edited_line))]

    result_rows = collect_sorted(
        dedup_lines(documents(spark, rows), percent / 100), "doc_id", "text"
    )
    assert result_rows == brute_force_dedup(rows, percent)
    assert 120 < sum(not text for _, text in result_rows) < 240


def test_keeps_first_occurrences_verbatim_without_broadcast(spark, nothing_fits):
    notice = "All rights reserved by the owners of this site,"
    rows = [
        (7, f"HELLO,  world!\r\n\n{notice} 2024\nmine\nmine"),
        (3, f"Hello world\n***\n{notice} 2023"),
        (None, "hello world\nnameless"),
        (8, "Mine."),
        (10, "Page 1\nPage 2"),
        (9, "world hello\n***\n"),
    ]
    assert collect_sorted(
        dedup_lines(documents(spark, rows)), "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (None, "nameless", 2, 1),
        (3, rows[1][1], 3, 0),
        (7, "\nmine", 5, 3),
        (8, "", 1, 1),
        (9, "world hello\n***\n", 3, 0),
        (10, "Page 1\nPage 2", 2, 0),
    ]


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = dict(EDGE_CASE_TEXTS)[9008]
    result_rows = dedup_lines(
        documents(spark, [*EDGE_CASE_TEXTS, (9100, f"{long_line} postscript")])
    ).collect()
    assert len(result_rows) == len(EDGE_CASE_TEXTS)
    assert {(row.doc_id, row.text) for row in result_rows} == {
        *EDGE_CASE_TEXTS,
        (9100, ""),
    }
    assert {
        (row.n_lines, row.n_removed) for row in result_rows if row.text is None
    } == {(0, 0)}
    assert_extra_columns_preserved(result_rows)


def test_fingerprint_codegen_stays_below_jit_method_size_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    fingerprint_lines(session.range(9).selectExpr("id", "string(id) AS line")).explain(
        "codegen"
    )
    assert (
        max(
            map(int, regex.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )
        < 8000
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_edit_similarity_matches_dynamic_programming_reference(spark):
    rng = random.Random(2)
    left_lines = [rng.choices("abc", k=rng.randint(5, 16)) for _ in range(400)]
    rows = [
        (n, left, apply_random_edits(rng, left, n % 5).split())
        for n, left in enumerate(left_lines)
    ]
    rows += [
        (400, list("abcde"), list("abxde")),
        (401, list("abcd"), list("abxd")),
        (402, ["a"], []),
    ]
    pairs_df = table(spark, "n int, a array<string>, b array<string>", rows)
    similar_ids = [
        n
        for (n,) in collect_sorted(
            where_similar(pairs_df, col("b"), col("a"), 0.8), "n"
        )
    ]
    assert similar_ids == [
        n for n, a, b in rows if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    assert similar_ids[-1] == 400 and len(similar_ids) < 380


def test_shared_phrase_yields_no_pairs_and_each_near_duplicate_is_checked_once(
    spark, stored_steps, monkeypatch
):
    rng = random.Random(4)
    vocabulary = [f"word{n}" for n in range(300)]
    phrases = [[f"rare{n}x{i}" for i in range(5)] for n in range(20)]
    unrelated = [rng.choices(vocabulary, k=40) + phrase for phrase in phrases * 30]
    near_duplicates = [[*words(6, 30), f"item{n}"] for n in range(50)]
    rows = [(n, " ".join(line)) for n, line in enumerate(unrelated + near_duplicates)]
    pair_counts = []
    original_similar = line_dedup._similar

    def spy_similar(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    result_rows = collect_sorted(dedup_lines(documents(spark, rows)), "doc_id", "text")
    assert result_rows == [(n, text if n <= 600 else "") for n, text in rows]

    members_df = next(
        stored_df
        for _, stored_df in stored_steps
        if stored_df.columns == ["node", "bucket", "crowded"]
    )
    assert (
        members_df.groupBy("bucket").count().where("count BETWEEN 20 AND 30").isEmpty()
    )
    assert sum(pair_counts) == 49


def test_fingerprints_count_repeated_words_and_have_no_false_negatives(spark):
    rng = random.Random(5)
    left_lines = [rng.choices(words(n, 1 + n % 40), k=5 + 9 * n) for n in range(100)]
    rows = [
        (n, " ".join(left), apply_random_edits(rng, left, len(left) // 5))
        for n, left in enumerate(left_lines)
    ]
    rows.append(
        (100, " ".join(["ha"] * 10 + ["ho"] * 30), " ".join(["ha"] * 10 + ["hi"] * 30))
    )
    pairs_df = fingerprint_lines(table(spark, "n int, line string, other string", rows))
    pairs_df = fingerprint_lines(
        pairs_df.selectExpr("n", "fingerprint AS first", "other AS line")
    )
    candidates_df = pairs_df.where(
        may_be_similar(col("first"), col("fingerprint"), 0.8)
    )
    assert collect_sorted(candidates_df, "n") == [(n,) for n in range(100)]


def test_lines_sharing_multiple_buckets_are_paired_once(spark):
    rows = [(n, " ".join([*words(7, 30), f"item{n}"])) for n in range(20)]
    lines_df = fingerprint_lines(table(spark, "node long, line string", rows))
    members_df = line_dedup._with_previous_bucket(
        lines_df.selectExpr("*", "explode(sequence(1, 10)) AS bucket")
    )
    probes_df = members_df.selectExpr("*", "node AS root", "true AS is_probe")
    assert collect_sorted(
        line_dedup._probe_candidates(probes_df, 0.8), "other", "node"
    ) == list(combinations(range(20), 2))


def test_word_pairs_are_sorted_as_non_nullable_numbers(spark, monkeypatch):
    lines_df = table(
        spark, "node long, line string", [(n, " ".join(words(n, 20))) for n in range(3)]
    )
    pair_ordering = line_dedup._build_pair_ordering(lines_df, 1, 0.8)
    original_select = type(lines_df).select
    array_types = []

    def spy_select(df, *columns):
        array_types.extend(
            field.dataType for field in df.schema if field.name == "rarest"
        )
        return original_select(df, *columns)

    monkeypatch.setattr(type(lines_df), "select", spy_select)
    assert collect_sorted(
        generate_signatures(lines_df, pair_ordering, 0.8).groupBy("node").count()
    ) == [(0, 9), (1, 9), (2, 9)]
    assert [array_type.containsNull for array_type in array_types] == [False]


def test_scattered_insertions_and_deletions_skip_quadratic_edit_distance(
    spark, monkeypatch
):
    # The edited copies are synthetic test data.
    rng = random.Random(6)
    left_lines = [words(n, 400 + n) for n in range(20)]
    rows = [
        (n, left, apply_random_edits(rng, left, 10).split())
        for n, left in enumerate(left_lines)
    ]
    pairs_df = table(spark, "n int, a array<string>, b array<string>", rows)
    error_expr = raise_error("the quadratic distance was needed").cast("string")
    monkeypatch.setattr("panelkit.llm.edit_distance._spelled", lambda side: error_expr)
    assert collect_sorted(where_similar(pairs_df, col("a"), col("b"), 0.8), "n") == [
        (n,) for n in range(20)
    ]


def test_moved_passage_uses_exact_edit_distance(spark):
    line = words(8, 300)
    rows = [(n, line, line[n:] + line[:n]) for n in range(25, 36)]
    pairs_df = table(spark, "n int, a array<string>, b array<string>", rows)
    similar_ids = [
        n
        for (n,) in collect_sorted(
            where_similar(pairs_df, col("a"), col("b"), 0.8), "n"
        )
    ]
    assert (
        similar_ids
        == [n for n, a, b in rows if edit_distance(a, b) <= 60]
        == list(range(25, 31))
    )


def test_skips_fingerprinting_for_lines_that_only_share_a_passage(spark, monkeypatch):
    rows = [(n, " ".join(words(n // 2, 28) + words(100 + n, 12))) for n in range(60)]
    fingerprint_counts = []

    def spy_fingerprint_lines(lines_df):
        fingerprint_counts.append(lines_df.count())
        return fingerprint_lines(lines_df)

    monkeypatch.setattr(line_dedup, "fingerprint_lines", spy_fingerprint_lines)
    assert collect_sorted(dedup_lines(documents(spark, rows)), "doc_id", "text") == rows
    assert sum(fingerprint_counts) == 0


def test_sketches_prune_unrelated_pairs_without_false_negatives(spark):
    rng = random.Random(7)
    left_lines = [
        rng.choices(words(n, 1 + n * n % 700), k=5 + 9 * n) for n in range(100)
    ]
    rows = [
        (n, " ".join(left), apply_random_edits(rng, left, len(left) // 5))
        for n, left in enumerate(left_lines)
    ]
    rows += [
        (n, " ".join(words(n, n)), " ".join(words(1000 + n, n)))
        for n in range(100, 300, 20)
    ]
    pairs_df = table(spark, "node long, line string, other string", rows)
    left_df = line_prints.sketch_lines(pairs_df).toDF("node", "first")
    right_df = line_prints.sketch_lines(pairs_df.selectExpr("node", "other AS line"))
    candidates_df = left_df.join(right_df, "node").where(
        may_be_similar(col("first"), col("fingerprint"), 0.8)
    )
    assert collect_sorted(candidates_df, "node") == [(n,) for n in range(100)]


def test_dissimilar_pair_is_checked_only_once(spark, monkeypatch):
    line = words(9, 20)
    pair_counts = []
    original_similar = line_dedup._similar
    lines_df = table(
        spark,
        "node long, line string",
        [(0, " ".join(line)), (1, " ".join(reversed(line)))],
    )

    def spy_similar(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_similar", spy_similar)
    assert line_dedup._find_spanning_edges(
        table(spark, "node long, other long", [(1, 0)]), lines_df, 0.8
    ).isEmpty()
    assert sum(pair_counts) == 1


def test_repeated_unmatched_word_prunes_pair_before_edit_distance(spark, monkeypatch):
    rows = [(n, " ".join(["ha"] * (500 - n) + ["ho"] * n)) for n in (0, 100, 101)]
    lines_df = table(spark, "node long, line string", rows)
    pairs_df = table(spark, "node long, other long", [(100, 0), (101, 0)])
    monkeypatch.setattr(line_dedup, "where_similar", lambda pairs_df, *args: pairs_df)
    assert collect_sorted(line_dedup._similar(pairs_df, lines_df, 0.8)) == [(100, 0)]


def test_normalization_keeps_words_in_any_script_and_collapses_separators(spark):
    # The garbled lines are synthetic test data.
    rng = random.Random(8)
    characters = [*map(chr, range(0x180)), *"Жя漢٣\u0301𐐨😀\u2003", *" .," * 60]
    texts = ["".join(rng.choices(characters, k=n % 40)) for n in range(1000)] + [
        "жa б " * 50_000
    ]
    result_df = line_dedup._normalize_lines(
        table(spark, "n int, line string", list(enumerate(texts)))
    )
    expected = [
        " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())) for text in texts
    ]
    assert collect_sorted(result_df, "n", "line") == list(enumerate(expected))
