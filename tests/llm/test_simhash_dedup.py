"""Test SimHash grouping against brute force, and bit-sliced Hamming distance against popcount."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from panelkit.llm import simhash_dedup
from panelkit.llm.simhash_dedup import drop_near_duplicates, group_near_duplicates
from tests.builders import table, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    reference_components,
)


def simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed, count, max_flips):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(count)
    ]
    noise_masks = [sum(1 << bit for bit in bits) for bits in flipped_bits]
    return np.array(
        [rng.choice(centres) ^ mask for mask in noise_masks], np.uint64
    ).view(np.int64)


def test_groups_match_brute_force(spark):
    rows = [
        (n, generate_text(n % 6, 300 - n // 6 * 2) + " THE END" * (n % 4 == 0))
        for n in range(90)
    ] + EDGE_CASE_TEXTS
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    roots = reference_components(
        distinct := {fp for _, fp in fingerprints}, close_pairs(distinct, 2)
    )
    assert 6 < len(set(roots.values())) < len(distinct) - 10

    def get_min_doc_id(root):
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if roots[fp] == root and doc_id is not None
            ),
            default=None,
        )

    actual = group_near_duplicates(documents(spark, rows)).collect()
    expected = Counter(
        (doc_id, fp, get_min_doc_id(roots[fp])) for doc_id, fp in fingerprints
    )
    assert (
        Counter((doc_id, fp % 2**64, component) for doc_id, fp, component in actual)
        == expected
    )


def test_keeps_one_row_per_group_without_broadcast(spark, nothing_fits):
    duplicates = [
        (
            n,
            (
                generate_text(1, 50).upper().replace("É", "é")
                if n % 2
                else generate_text(1, 50)
            ),
        )
        for n in range(5, 105)
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, [(None, generate_text(1, 50)), *duplicates, *EDGE_CASE_TEXTS])
    ).collect()
    blank_duplicates = {EDGE_CASE_TEXTS[1], EDGE_CASE_TEXTS[2], (None, None)}
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        {duplicates[0], *EDGE_CASE_TEXTS} - blank_duplicates
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_tiling_skewed_bands_preserves_components_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    fingerprints = sorted(set(generate_clustered_fingerprints(0, 900, 5).tolist()))
    pairs = close_pairs(fingerprints, 2)
    fingerprints_df = table(session, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = collect_sorted(
        simhash_dedup.find_spanning_edges(fingerprints_df, radius=2, tile_rows=30)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(set(edges)) < len(pairs) / 2


@pytest.mark.parametrize(
    ("fingerprints", "radius", "bands", "bits"),
    [
        (0, 2, 3, 21),
        (10**8, 2, 3, 21),
        (10**11, 2, 6, 32),
        (10**11, 3, 20, 31),
        (2**80, 0, 1, 64),
    ],
)
def test_bands_widen_with_corpus_size_and_guarantee_a_match_within_radius(
    fingerprints, radius, bands, bits
):
    masks = simhash_dedup.band_masks(fingerprints, radius)
    assert len(masks) == bands and min(mask.bit_count() for mask in masks) == bits
    for flipped_bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(flipped_bits) for mask in masks)


def test_wider_bands_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "CHANCE_ROWS", 2**-20)
    fingerprints = sorted(set(generate_clustered_fingerprints(1, 900, 5).tolist()))
    assert len(simhash_dedup.band_masks(len(fingerprints), 2)) == 6
    fingerprints_df = table(spark, "fingerprint long", [(fp,) for fp in fingerprints])
    edges = collect_sorted(
        simhash_dedup.find_spanning_edges(fingerprints_df, radius=2, tile_rows=100)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs(fingerprints, 2)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 63])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = generate_clustered_fingerprints(radius, 200, min(radius, 5) + 1)
    rng = np.random.default_rng(radius)
    start = rng.integers(0, 130, len(fingerprints))
    stop = rng.integers(start + 1, len(fingerprints) + 1)
    actual = simhash_dedup.find_pairs_within_radius(
        simhash_dedup.to_bit_planes(fingerprints), fingerprints, start, stop, radius
    )
    reference_pairs = np.argwhere(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )
    assert sorted(zip(*actual)) == [
        (i, j) for i, j in reference_pairs if start[i] <= j < stop[i]
    ]
