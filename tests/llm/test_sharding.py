"""Test hierarchical sharding: row distribution, rebalancing, slot assignment and file output."""

import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash

from panelkit.llm.sharding import Shard, Topology, assign_shards, write_shards
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_extra_columns_preserved, documents

UNIFORM_TOPOLOGY = Topology.uniform(regions=2, racks=3, shards=4)
ROW_COUNT = 60_000


def build_weighted_topology(weights):
    return Topology(
        tuple(
            replace(shard, weight=weights.get(shard.number, 1))
            for shard in UNIFORM_TOPOLOGY.shards
        )
    )


def moves(spark, old_topology, new_topology):
    """Count keys for each (old shard, new shard) pair, including keys that do not move."""
    assignments_df = spark.range(ROW_COUNT).select(
        old_topology.locate("id")["shard"], new_topology.locate("id")["shard"]
    )
    return Counter(map(tuple, assignments_df.collect()))


def assert_shares_follow_weights(move_counts, topology):
    total_weight = sum(shard.weight for shard in topology.shards)
    for shard in topology.shards:
        actual = sum(
            move_counts[move] for move in move_counts if move[1] == shard.number
        )
        expected = ROW_COUNT * shard.weight / total_weight
        assert abs(actual - expected) <= 4 * math.sqrt(expected)


def test_shard_assignment_matches_reference(spark):
    topology = build_weighted_topology({0: 5, 7: 0.5}).grown("region2", "rack0", [2, 1])

    def locate_key(key):
        def rendezvous_score(name):
            seed = xxhash.xxh64_intdigest(name.encode(), 42)
            key_hash = xxhash.xxh64_intdigest(key.to_bytes(8, "little"), seed)
            weight = sum(
                shard.weight for shard in shards if shard.name_at(level) == name
            )
            return math.log(((key_hash >> 12) + 0.5) / 2**52) / weight

        shards = topology.shards
        for level in range(3):
            selected_node = max(
                {shard.name_at(level) for shard in shards}, key=rendezvous_score
            )
            shards = [
                shard for shard in shards if shard.name_at(level) == selected_node
            ]
        return key, shards[0].region, shards[0].rack, shards[0].number

    result_df = assign_shards(spark.range(500), topology, "id")
    assert collect_sorted(result_df, "id", "region", "rack", "shard") == [
        locate_key(key) for key in range(500)
    ]


def test_growth_moves_rows_only_to_new_shards_and_respects_weights(spark):
    expanded_topology = UNIFORM_TOPOLOGY.grown("region0", "rack0").grown(
        "region9", "rack0", [1, 3]
    )
    move_counts = moves(spark, UNIFORM_TOPOLOGY, expanded_topology)
    assert {new for old, new in move_counts if old != new} == {24, 25, 26}
    assert_shares_follow_weights(move_counts, expanded_topology)


def test_rebalancing_stays_within_reweighted_subtree(spark):
    within_rack = build_weighted_topology({0: 0, 1: 2})
    within_region = build_weighted_topology({0: 0.5, 4: 1.5})
    for topology, subtree_shards in (
        (within_rack, range(4)),
        (within_region, range(12)),
    ):
        move_counts = moves(spark, UNIFORM_TOPOLOGY, topology)
        assert all(
            old in subtree_shards and new in subtree_shards
            for old, new in move_counts
            if old != new
        )
        assert_shares_follow_weights(move_counts, topology)


def test_slots_are_contiguous_with_hot_key_and_edge_case_rows(spark):
    rows = [*[(n, "x") for n in range(300)], *[(None, "x")] * 150, *EDGE_CASE_TEXTS]
    result_rows = assign_shards(documents(spark, rows), UNIFORM_TOPOLOGY).collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    assert len({row.shard for row in result_rows if row.doc_id is None}) == 1
    slots_by_shard = defaultdict(list)
    for row in result_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_extra_columns_preserved(result_rows)
    assert assign_shards(documents(spark, []), UNIFORM_TOPOLOGY).collect() == []


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    df = spark.range(200).toDF("doc_id")
    topology = Topology.uniform(2, 1, 2)
    write_shards(df, topology, str(tmp_path / "shards"))
    columns = "doc_id", "region", "rack", "shard"
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, *columns) == collect_sorted(
        assign_shards(df, topology), *columns
    )


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "r", "k", -1),), (Shard(0, "r", "k"), Shard(0, "r", "l"))]
)
def test_rejects_invalid_topology(shards):
    with pytest.raises(ValueError):
        Topology(shards)
