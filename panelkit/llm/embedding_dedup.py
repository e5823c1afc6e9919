"""Exact near-duplicate search over embeddings, using int8 quantization to screen candidates.

A unit vector x is stored as int8 codes q, a scale s, and the norm e of the residual x - s q. By
Cauchy-Schwarz, the cosine similarity of two vectors is at most s s' (q . q') + e + e' + e e', so pairs
whose bound is below the threshold can be safely pruned. Screening compares tiles of codes pairwise to
find vectors that have a candidate match. Only those vectors are loaded at full precision, and only the
candidate pairs are verified in double precision. Each tile pair emits link counts and a spanning forest,
so a large cluster of near-duplicates is never materialized as pairs.

Each quantized vector is shuffled once per tile, so screening uses the fewest tiles that fit in memory and
keep all cores busy. Full-precision vectors are eight times larger, so verification subdivides the
screening tiles into smaller ones.

Results are exact, at a compute cost that is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from panelkit.llm.components import connected_components, with_component_roots
from panelkit.llm.rows import digest
from panelkit.llm.steps import choose_join_strategy, store, store_keys
from panelkit.llm.tiles import replicate_to_tile_pairs, merge_labels, assign_tile_pair
from panelkit.operators.joins import lookup_join

SCREEN_TILE_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 48
_TILE_PAIRS_PER_CORE = 2
_QUANTIZATION_LEVELS = 127
# Allows for float32 rounding error in a scaled dot product, which is below 2^-22.
_ROUNDING_TOLERANCE = 1e-6
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 256, 2048
_COMPONENTS_PER_BATCH = 1 << 20
_TILE_PAIR_KEYS = ("dimensions", "low_tile", "high_tile")


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    tile_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster similar vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each row.

    Rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts the other rows
    linked directly, including identical vectors and duplicate rows. ``component_id`` is the smallest id in
    the connected component, and rows with that id are marked ``kept``; rows with a null id never are.
    Vectors that are null, empty or all zero, or that contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Extra columns are ignored, and empty input produces
    empty output. ``tile_rows`` does not affect the result: it limits each task to about twice that many
    full-precision vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector = _valid_vector_or_null(col(vector_column).cast("array<double>"))
    df = embeddings.select(col(id_column).alias("id"), vector.alias("vector"))
    df = df.withColumn("content", when(isnotnull("vector"), digest("vector")))
    distinct_df = store(_distinct_vectors(df))
    matches_df = store_keys(_compare_tile_pairs(distinct_df, threshold, tile_rows))
    components_df = store_keys(_summarize_components(distinct_df, matches_df))
    joined_df = lookup_join(
        df.select("id", "content"), components_df, ["content"], "left"
    )
    component_id = coalesce("component_id", "id")
    return joined_df.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the predicate null, so both are rejected.
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite & exists(vector, lambda x: x != 0), vector)


def _distinct_vectors(df: DataFrame) -> DataFrame:
    aggregations = (
        first("vector").alias("vector"),
        F.min("id").alias("id"),
        count("*").alias("copies"),
    )
    distinct_df = df.filter(isnotnull("content")).groupBy("content").agg(*aggregations)
    quantized = arrow_udf(quantize, "codes binary, scale double, error double")(
        "vector"
    )
    return distinct_df.withColumns(
        {
            "node": monotonically_increasing_id(),
            "dimensions": F.size("vector"),
            "code": quantized,
        }
    )


def quantize(vectors: pa.Array) -> pa.Array:
    """Normalize and quantize each vector, returning int8 ``codes``, ``scale`` and the residual norm ``error``."""
    lengths = vectors.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    values = vectors.flatten().to_numpy()
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets), lengths)
        * _QUANTIZATION_LEVELS
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets))
    error = scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets))
    packed = pa.array(
        [row.tobytes() for row in np.split(codes.astype(np.int8), offsets[1:])],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [packed, scale, error], ["codes", "scale", "error"]
    )


def _compare_tile_pairs(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return, per tile pair and linked ``node``, its ``links`` count and an ``other`` node in its component."""
    vectors = distinct_df.select("node", "dimensions", "code", "vector", "copies")
    candidates_df = _screen_candidates(distinct_df, threshold, tile_rows).join(
        vectors.hint("merge"), "node"
    )
    return candidates_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        lambda tile_pair: _verify_candidates(tile_pair, threshold),
        "node long, other long, links long",
    )


def _screen_candidates(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Assign each vector's ``node`` to only those verification tile pairs where it has a candidate match."""
    counts_df = store_keys(distinct_df.groupBy("dimensions").count())
    codes_df = lookup_join(
        distinct_df.select("node", "dimensions", "code"),
        counts_df,
        ["dimensions"],
        "inner",
    )
    num_small_tiles = ceil(col("count") / tile_rows)
    codes_df = codes_df.withColumn(
        "small_tile", pmod(xxhash64("node"), num_small_tiles)
    )
    cores = distinct_df.sparkSession.sparkContext.defaultParallelism
    num_tiles = least(
        num_small_tiles, screening_tile_count(col("count"), col("dimensions"), cores)
    )
    tile_pairs = (
        replicate_to_tile_pairs(codes_df, col("small_tile"), num_tiles)
        .drop("count")
        .groupBy(*_TILE_PAIR_KEYS)
    )

    def screen_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_candidate_tiles(pa.Table.from_batches(batches), threshold)

    return assign_tile_pair(
        tile_pairs.applyInArrow(screen_tile_pair, "node long, tile long, partner long")
    )


def screening_tile_count(vectors: Column, dimensions: Column, cores: int) -> Column:
    """Return the minimum tile count that keeps each tile within ``SCREEN_TILE_BYTES`` and all cores busy."""
    min_tiles_for_memory = ceil(
        vectors / SCREEN_TILE_BYTES * (dimensions + _ROW_OVERHEAD_BYTES)
    )
    return greatest(
        min_tiles_for_memory,
        lit(math.ceil(math.sqrt(2 * _TILE_PAIRS_PER_CORE * cores))),
    )


def iter_candidate_pairs(
    tile_pair: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in small batches, the row indices of pairs whose similarity upper bound meets the threshold."""
    codes, scale, error = tile_pair["code"].combine_chunks().flatten()
    codes = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(
        len(tile_pair), -1
    )
    # Floats represent these integer dot products exactly and, unlike integers, have fast matrix multiplication.
    dtype = (
        np.float32 if codes.shape[1] * _QUANTIZATION_LEVELS**2 < 2**24 else np.float64
    )
    scale, error = scale.to_numpy(), error.to_numpy()
    is_high = tile_pair["is_high"].to_numpy()
    low_rows = np.flatnonzero(tile_pair["is_low"].to_numpy())

    def is_candidate(
        rows: np.ndarray, products: np.ndarray, high_error: np.ndarray
    ) -> np.ndarray:
        low_scale = scale[rows, None]
        low_error = error[rows, None]
        return (
            products * low_scale + low_error + (1 + low_error) * high_error
            >= threshold - _ROUNDING_TOLERANCE
        )

    for high_chunk in _iter_chunks(np.flatnonzero(is_high), _COLUMNS_AT_ONCE):
        high_codes = codes[high_chunk].astype(dtype).T
        high_scale = scale[high_chunk].astype(dtype)
        for low_chunk in _iter_chunks(
            low_rows[~is_high[low_rows] | (low_rows < high_chunk[-1])], _ROWS_AT_ONCE
        ):
            products = codes[low_chunk].astype(dtype) @ high_codes
            products *= high_scale
            row_mask = is_candidate(
                low_chunk, products.max(axis=1, keepdims=True), error[high_chunk].max()
            )[:, 0]
            row, column = np.nonzero(
                is_candidate(low_chunk[row_mask], products[row_mask], error[high_chunk])
            )
            left = low_chunk[row_mask][row]
            right = high_chunk[column]
            unique_mask = ~is_high[left] | (left < right)
            yield left[unique_mask], right[unique_mask]


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _find_candidate_tiles(
    tile_pair: pa.Table, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Emit each ``node`` and its verification ``tile`` once per ``partner`` tile that has a candidate match."""
    tiles, tile_indices = np.unique(
        tile_pair["small_tile"].to_numpy(), return_inverse=True
    )
    has_candidate = np.zeros((len(tile_pair), len(tiles)), bool)
    for left, right in iter_candidate_pairs(tile_pair, threshold):
        has_candidate[left, tile_indices[right]] = has_candidate[
            right, tile_indices[left]
        ] = True
    nodes = tile_pair["node"].to_numpy()
    for chunk in _iter_chunks(
        np.flatnonzero(has_candidate.any(axis=1)), _COLUMNS_AT_ONCE
    ):
        offsets, partners = np.nonzero(has_candidate[chunk])
        rows = chunk[offsets]
        yield pa.record_batch(
            {
                "node": nodes[rows],
                "tile": tiles[tile_indices[rows]],
                "partner": tiles[partners],
            }
        )


def _verify_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    tile_pair = tile_pair.sort_by("node")
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    vectors = (
        tile_pair["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for pairs in iter_candidate_pairs(tile_pair, threshold):
        num_batches = 1 + len(pairs[0]) * vectors.shape[1] // _COMPONENTS_PER_BATCH
        for left, right in np.array_split(np.stack(pairs), num_batches, axis=1):
            products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = (
                products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            merge_labels(labels, left, right)
    return pa.table(
        {"node": nodes, "other": nodes[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _summarize_components(distinct_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``content`` hash with at least one link."""
    counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    linked_df = distinct_df.join(counts_df.hint("merge"), "node", "left").select(
        "content", "node", "id", n_links
    )
    members_df = store_keys(
        with_component_roots(
            linked_df.filter("n_links > 0"), "node", connected_components(matches_df)
        )
    )
    min_ids_df = members_df.groupBy("root").agg(F.min("id").alias("component_id"))
    return choose_join_strategy(members_df)(
        members_df, min_ids_df, ["root"], "inner"
    ).select("content", "n_links", "component_id")
