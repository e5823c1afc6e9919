"""Shard assignment by weighted rendezvous hashing over a region/rack hierarchy, using Spark expressions.

At each level, every child is scored as ln(u) / weight, where u is a hash of the row's key and the child's
name, and the highest score is selected (as in CRUSH straw2). Selection probability is proportional to
weight, and changing one weight affects only one score, so rows move only into or out of the subtrees
whose weights changed.

Each expansion is scored as a separate top-level node alongside its region's existing capacity, and rows
assigned to it are distributed among its own shards only. Scaling out therefore moves rows only to the
new shards, while each shard's expected share stays proportional to its weight.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from panelkit.functions.columns import ColumnOrName, constant
from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.steps import store
from panelkit.operators.ordering import number_rows

_TOPOLOGY_DEPTH = 3
_LEAF_SCHEMA = (
    "struct<name: string, weight: double, region: string, rack: string, shard: int>"
)
_BRANCH_SCHEMA = "struct<name: string, weight: double, children: array<{}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. Shards that were added together share an ``expansion`` number."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    expansion: int = 0

    def name_at(self, level: int) -> str:
        """Return the node name to hash at the given level: region (0), rack (1) or shard (2)."""
        return "/".join(
            map(str, (self.expansion, self.region, self.rack, self.number)[: level + 2])
        )


@dataclass(frozen=True)
class Topology:
    """The layout of shards across regions and racks. A weight of zero drains a shard."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError(
                "Shard weights must be finite and not negative, and one must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be distinct")

    @classmethod
    def uniform(cls, regions: int, racks: int, shards: int) -> Topology:
        """Create equally weighted shards, numbered from 0, with ``racks`` per region and ``shards`` per rack."""
        locations = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(
                Shard(number, f"region{loc[0]}", f"rack{loc[1]}")
                for number, loc in locations
            )
        )

    def grown(
        self, region: str, rack: str, weights: Sequence[float] = (1.0,)
    ) -> Topology:
        """Return a topology with shards added to a new or existing rack, continuing the shard numbering."""
        next_number = max(shard.number for shard in self.shards) + 1
        expansion = max(shard.expansion for shard in self.shards) + 1
        new_shards = [
            Shard(next_number + i, region, rack, weight, expansion)
            for i, weight in enumerate(weights)
        ]
        return Topology((*self.shards, *new_shards))

    def locate(self, key: ColumnOrName) -> Column:
        """Return a struct with the key's ``region``, ``rack`` and ``shard``. Null is a valid key."""
        tree = _build_subtrees([shard for shard in self.shards if shard.weight], 0)
        regions = constant(
            tree, f"array<{_BRANCH_SCHEMA.format(_BRANCH_SCHEMA.format(_LEAF_SCHEMA))}>"
        )
        rack = _select_by_rendezvous_hash(
            _select_by_rendezvous_hash(regions, key)["children"], key
        )
        return _select_by_rendezvous_hash(rack["children"], key)


def _build_subtrees(shards: Sequence[Shard], level: int) -> list[dict]:
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[shard.name_at(level)].append(shard)

    def build_node_fields(node_shards: list[Shard]) -> dict:
        if level + 1 < _TOPOLOGY_DEPTH:
            return {"children": _build_subtrees(node_shards, level + 1)}
        return {
            "region": node_shards[0].region,
            "rack": node_shards[0].rack,
            "shard": node_shards[0].number,
        }

    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in node_shards),
            **build_node_fields(node_shards),
        }
        for name, node_shards in shards_by_node.items()
    ]


def _select_by_rendezvous_hash(nodes: Column, key: ColumnOrName) -> Column:
    def score_node(node: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(node["name"], key), 12) + 0.5) / 2.0**52
        return struct(
            (log(uniform) / node["weight"]).alias("straw"), node.alias("node")
        )

    return array_max(transform(nodes, score_node))["node"]


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Placement depends only on the key and the topology, so rows with equal keys (including nulls) go to
    the same shard but get distinct slots. Slots are ordered by key hash, which randomises the order within
    a shard, and then by input order. Rows are numbered in ranges to avoid processing a whole shard in a
    single task. Other columns do not affect the assignment. Empty input returns an empty DataFrame.
    """
    rows = wrap_rows(df, place=topology.locate(key), draw=xxhash64(key))
    input_order = monotonically_increasing_id().alias("arrival")
    rows = store(
        rows.select(
            "row", "place.region", "place.rack", "place.shard", "draw", input_order
        )
    )
    numbered_df = number_rows(rows, ["shard"], ["draw", "arrival"], "number", "rows")
    return unwrap_rows(
        numbered_df, region="region", rack="rack", shard="shard", slot=col("number") - 1
    )


def write_shards(
    df: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``region``, ``rack`` and ``shard``. ``path`` must not already exist.

    The rebalance hint lets Spark split a large shard across as many tasks and files as it needs.
    """
    levels = ["region", "rack", "shard"]
    sharded_df = unwrap_rows(
        wrap_rows(df, place=topology.locate(key)),
        **{level: f"place.{level}" for level in levels},
    )
    sharded_df.hint("rebalance", "shard").write.partitionBy(*levels).parquet(path)
