"""Test embedding groups against a full cosine matrix, and the 8-bit bound for false negatives."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelkit.llm.embedding_dedup import (
    iter_candidate_pairs,
    quantize,
    screening_tile_count,
    group_similar_vectors,
)
from tests.builders import collect_sorted
from tests.llm.corpus import documents, reference_components

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_groups_match_full_cosine_matrix_near_threshold(spark, stored_steps):
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(60, 16)))
    above = generate_vectors_at_cosine(rng, base[:30], 0.95 + 1e-9)
    below = generate_vectors_at_cosine(rng, base[30:], 0.95 - 1e-9)
    dense_cluster = generate_vectors_at_cosine(rng, base[[0] * 150], 0.99)
    vectors = np.vstack(
        [
            base,
            7 * above,
            below,
            generate_vectors_at_cosine(rng, above, 0.96),
            dense_cluster,
            base[[1] * 20],
        ]
    )
    rng.shuffle(vectors)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency))

    result_df = group_similar_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA), tile_rows=100
    )
    assert collect_sorted(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]
    assert (
        max(stored_df.count() for _, stored_df in stored_steps) < adjacency.sum() / 20
    )


def test_counts_each_edge_once_when_screening_tile_spans_many_small_tiles(spark):
    vectors = unit(np.random.default_rng(1).normal(size=(400, 4)))
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_components(range(len(vectors)), np.argwhere(adjacency))
    result_df = group_similar_vectors(
        documents(spark, list(enumerate(vectors.tolist())), SCHEMA), tile_rows=30
    )
    assert collect_sorted(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_screening_tile_count_is_constant_until_tiles_are_full(spark):
    tile_counts = [
        screening_tile_count(lit(num_vectors), lit(80), cores=100)
        for num_vectors in (10**4, 10**6, 2**30)
    ]
    assert collect_sorted(spark.range(1).select(*tile_counts)) == [(20, 20, 4096)]


@pytest.mark.parametrize("meets_itself", [True, False])
def test_candidate_pairs_are_emitted_once_across_blocks(meets_itself):
    vectors = unit(np.random.default_rng(2).normal(size=(4500, 6)))
    is_low, is_high = (
        (np.arange(len(vectors)) % 2 == side) | meets_itself for side in (0, 1)
    )
    tile_pair = pa.table(
        {
            "code": quantize(pa.array(vectors.tolist())),
            "is_low": is_low,
            "is_high": is_high,
        }
    )
    pair_counts = Counter(
        frozenset(pair)
        for pairs in iter_candidate_pairs(tile_pair, 0.95)
        for pair in zip(*pairs)
    )
    similar_pairs = np.argwhere(
        (vectors @ vectors.T >= 0.95) & np.outer(is_low, is_high)
    )
    assert pair_counts.keys() >= {
        frozenset((a, b)) for a, b in similar_pairs if a != b
    } and set(pair_counts.values()) == {1}


def test_handles_edge_case_vectors_and_ids_without_broadcast(spark, nothing_fits):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
    ]
    dissimilar_rows = [(30, [1.0, 1.0, 0.0]), (31, [-1.0, -1.0]), (None, [1.0, -1.0])]
    result_df = group_similar_vectors(
        documents(
            spark,
            [*enumerate(invalid_vectors * 2), *similar_rows, *dissimilar_rows],
            SCHEMA,
        )
    )
    singletons = [(n, 0, n, True) for n in [*range(12), 30, 31]] + [
        (None, 0, None, False)
    ]
    assert Counter(collect_sorted(result_df)) == Counter(
        singletons + [(n, 3, 20, n == 20) for n, _ in similar_rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(documents(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_screening_has_no_false_negatives_and_bounded_false_positives(dimensions):
    rng = np.random.default_rng(dimensions)
    base = unit(
        np.vstack(
            [rng.normal(size=(150, dimensions)), rng.laplace(size=(150, dimensions))]
        )
    )
    vectors = np.vstack([base, generate_vectors_at_cosine(rng, base, 0.95 + 1e-12)])
    side_mask = [True] * len(vectors)
    tile_pair = pa.table(
        {
            "code": quantize(pa.array(vectors.tolist())),
            "is_low": side_mask,
            "is_high": side_mask,
        }
    )
    candidates = {
        pair for pairs in iter_candidate_pairs(tile_pair, 0.95) for pair in zip(*pairs)
    }

    def find_similar_pairs(min_cosine):
        return set(
            map(tuple, np.argwhere(np.triu(vectors @ vectors.T >= min_cosine, 1)))
        )

    assert find_similar_pairs(0.95) <= candidates <= find_similar_pairs(0.85)
