"""Tests for connected components against a union-find reference implementation."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.components import connected_components
from panelkit.llm.tiles import merge_labels
from tests.builders import table, collect_sorted
from tests.llm.corpus import reference_components


def assert_components(spark, edges):
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(table(spark, "node long, other long", edges))
    assert collect_sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_long_chain_converges_in_few_iterations(spark, stored_steps):
    rng = random.Random(0)
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)
    ]
    assert_components(
        spark, [*pairwise(range(128)), *random_edges, (5000, 5000), (1, 0), (1, 0)]
    )
    assert len(stored_steps) <= 9


def test_handles_high_degree_node_without_broadcast(spark, nothing_fits):
    assert_components(spark, [*[(150, leaf) for leaf in range(300)], (-1, 7)])


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_merge_labels_in_two_batches_matches_reference(edges):
    labels = np.arange(31)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 2):
        merge_labels(labels, *batch.T)
    assert dict(enumerate(labels)) == reference_components(range(31), edges)
