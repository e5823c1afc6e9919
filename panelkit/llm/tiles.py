"""Tiling for all-pairs comparisons that are too large for a single task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, pmod, sequence


def replicate_to_tile_pairs(
    df: DataFrame, row_hash: Column, n_tiles: Column
) -> DataFrame:
    """Assign each row to tile ``row_hash`` modulo ``n_tiles`` and replicate it to every pair with that tile.

    Any two rows are on opposite sides of exactly one tile pair, identified by :func:`assign_tile_pair`.
    """
    tiled_df = df.withColumn("tile", pmod(row_hash, n_tiles))
    return assign_tile_pair(
        tiled_df.withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
    )


def assign_tile_pair(df: DataFrame) -> DataFrame:
    """Replace ``tile`` and ``partner`` with the canonical pair key (``low_tile``, ``high_tile``).

    ``is_low`` and ``is_high`` indicate the row's side. Both are true when a tile is paired with itself.
    """
    pair_columns = {
        "low_tile": least("tile", "partner").cast("int"),
        "high_tile": greatest("tile", "partner").cast("int"),
        "is_low": col("tile") <= col("partner"),
        "is_high": col("tile") >= col("partner"),
    }
    return df.withColumns(pair_columns).drop("tile", "partner")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place over the given edges, labelling each node with its component's smallest index."""
    while (needs_merge := labels[left] != labels[right]).any():
        left = labels[left[needs_merge]]
        right = labels[right[needs_merge]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels[:] = grandparents
