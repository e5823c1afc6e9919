"""Near-duplicate document detection using SimHash and bit-sliced Hamming distance.

Fingerprints are deduplicated first. Any two within the Hamming radius match on at least one band of bits,
so only fingerprints in the same band bucket are compared. Bands widen as the corpus grows, reducing random
collisions without losing recall, and skewed buckets are split into tiles. Each task transposes its
fingerprints into 64 bit planes, so one word operation updates 64 distances, and emits a spanning forest
of the matches instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    xxhash64,
)

from panelkit.llm.components import connected_components, with_component_roots
from panelkit.llm.rows import deduplicate_documents, document_key, unwrap_rows
from panelkit.llm.steps import store, store_keys
from panelkit.llm.text_batches import map_text_batches, positions_in_runs
from panelkit.llm.tiles import replicate_to_tile_pairs, merge_labels
from panelkit.operators.joins import lookup_join

BITS = LANES = 64
SEED = 42
# Bands are widened while the expected bucket size from random collisions exceeds this limit.
CHANCE_ROWS = 256
MAX_BANDS = 64
_SHINGLES_PER_BATCH = 1 << 15
_QUERIES_PER_BATCH = 2048
_PLANES_BETWEEN_CHECKS = 4
_TILE_PAIR_KEYS = ("bucket", "low_tile", "high_tile")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 16_384
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most ``radius``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids are null.
    ``tile_rows`` bounds the work per task and does not affect the result. Null and blank texts have
    fingerprint 0 and are matched normally. Long texts are not truncated, duplicate rows get identical
    results, and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    groups = _with_group_representative(docs, shingle_words, radius, tile_rows)
    return groups.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_rows: int = 16_384
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`group_near_duplicates`.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then by the other columns.
    """
    groups = _with_group_representative(docs, shingle_words, radius, tile_rows)
    duplicates = groups.filter(col("document") != col("first")).select("document")
    return unwrap_rows(
        deduplicate_documents(docs).join(
            duplicates.distinct().hint("merge"), "document", "left_anti"
        )
    )


def fingerprint(text: str, shingle_words: int) -> Column:
    """Compute the SimHash of a text column. A bit is set if more than half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Every occurrence of a shingle
    counts. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return map_text_batches(simhash_batch, "long", text)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + i : start + i + _SHINGLES_PER_BATCH]
            for i in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += _unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"A shingle needs a word, and the radius must be from 0 to {BITS - 1}"
        )
    hashed_df = docs.select(document_key(), fingerprint("text", shingle_words))
    hashed_df = store(hashed_df.toDF("document", "fingerprint"))
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("rows")
    )
    distinct_df = store_keys(distinct_df)
    components = connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), radius, tile_rows)
    )
    distinct_df, hashed_df = (
        with_component_roots(df, "fingerprint", components)
        for df in (distinct_df, hashed_df)
    )
    groups = distinct_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    # Most documents are singletons and need no entry in the lookup table.
    joined_df = lookup_join(
        hashed_df, store_keys(groups.filter("rows > 1").drop("rows")), ["root"], "left"
    )
    return joined_df.withColumn("first", coalesce("first", "document"))


def band_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Following Manku, Jain and Sarma (2007), bits are split round-robin into blocks, and each band covers all
    but ``radius`` blocks. More blocks give wider bands but also more bands to shuffle, so this uses the
    fewest that keep collisions low for ``n_fingerprints``. At radius 2, three 21-bit bands handle half a
    billion fingerprints, and six 32-bit bands handle a trillion.
    """
    for n_blocks in range(radius + 1, BITS + 1):
        n_buckets = 2 ** (BITS * (n_blocks - radius) // n_blocks)
        if (
            n_fingerprints <= CHANCE_ROWS * n_buckets
            or math.comb(n_blocks + 1, radius) > MAX_BANDS
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return [sum(band) for band in combinations(block_masks, n_blocks - radius)]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return spanning edges (``node``, ``other``) between distinct fingerprints.

    The edges give the same connected components as the full set of pairs within ``radius``.
    """
    masks = np.array(band_masks(fingerprints.count(), radius), np.uint64)
    masks = map(lit, masks.view(np.int64).tolist())
    band_hashes = [
        xxhash64(mask, col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    banded_df = fingerprints.withColumn("bucket", explode(array(*band_hashes)))
    skewed_buckets = store_keys(
        banded_df.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    n_tiles = coalesce(ceil(col("count") / tile_rows), lit(1))
    joined_df = lookup_join(banded_df, skewed_buckets, ["bucket"], "left")
    tiled_df = replicate_to_tile_pairs(joined_df, xxhash64("fingerprint"), n_tiles)
    sorted_df = (
        tiled_df.drop("count")
        .repartition(*_TILE_PAIR_KEYS)
        .sortWithinPartitions(*_TILE_PAIR_KEYS, "is_high")
    )
    return sorted_df.mapInArrow(
        partial(_link_tile_pairs, radius), "node long, other long"
    )


def _link_tile_pairs(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for many tile pairs at once, buffering each batch's last pair as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_offset = int(_tile_pair_offsets(rows)[-1])
        pending = [rows[last_offset:]]
        if last_offset:
            yield _spanning_forest(rows[:last_offset], radius)
    yield from (_spanning_forest(rows, radius) for rows in pending)


def _tile_pair_offsets(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in _TILE_PAIR_KEYS])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    )


def _spanning_forest(rows: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Build a spanning forest by comparing each low-side row with the later high-side rows in its tile pair."""
    fingerprints = rows["fingerprint"].to_numpy()
    is_low, is_high = (
        rows[side].to_numpy(zero_copy_only=False) for side in ("is_low", "is_high")
    )
    offsets = _tile_pair_offsets(rows)
    indices = np.arange(len(rows))
    sizes = np.diff(offsets, append=len(rows))
    stop = np.repeat(offsets + sizes, sizes)
    start = np.maximum(
        stop - np.repeat(np.add.reduceat(is_high.astype(np.int64), offsets), sizes),
        indices + 1,
    )
    planes = to_bit_planes(fingerprints)
    labels = indices.copy()
    query_rows = np.flatnonzero(is_low & (start < stop))
    for i in range(0, len(query_rows), _QUERIES_PER_BATCH):
        batch = query_rows[i : i + _QUERIES_PER_BATCH]
        query_idx, match_idx = find_pairs_within_radius(
            planes, fingerprints[batch], start[batch], stop[batch], radius
        )
        merge_labels(labels, batch[query_idx], match_idx)
    # Root each tree at its smallest fingerprint so that the edges are deterministic across task retries.
    roots = fingerprints.copy()
    np.minimum.at(roots, labels, fingerprints)
    is_child = fingerprints != roots[labels]
    return pa.record_batch(
        {"node": fingerprints[is_child], "other": roots[labels][is_child]}
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: lane i of ``planes[p, b]`` is bit p of fingerprint 64 * b + i."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query indices and fingerprint indices of pairs within Hamming distance ``radius``.

    Each query scans its ``[start, stop)`` range in blocks of 64 fingerprints. A block's 64 distances are
    held in bit-sliced counters, initialised to overflow as soon as a distance exceeds the radius. A
    carry-save adder accumulates two planes at a time. Lanes that overflow are masked out, and blocks with
    no active lanes are pruned.
    """
    block_counts = (stop - 1) // LANES - start // LANES + 1
    query_idx = np.repeat(np.arange(len(queries)), block_counts)
    block_idx = start[query_idx] // LANES + positions_in_runs(block_counts)
    all_lanes = ~np.uint64(0)
    active = all_lanes << np.maximum(start[query_idx] - block_idx * LANES, 0).astype(
        np.uint64
    )
    active &= all_lanes >> np.maximum(
        (block_idx + 1) * LANES - stop[query_idx], 0
    ).astype(np.uint64)
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = np.array(
        [
            np.full(len(query_idx), all_lanes * (bias >> bit & 1))
            for bit in range(counter_bits)
        ]
    )

    def get_mismatch_mask(plane: int) -> np.ndarray:
        return planes[plane][block_idx] ^ (-(queries[query_idx] >> plane & 1)).view(
            np.uint64
        )

    for plane in range(0, BITS, 2):
        diff_a = get_mismatch_mask(plane)
        diff_b = get_mismatch_mask(plane + 1)
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active &= ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            keep = np.flatnonzero(active)
            query_idx, block_idx, active, counters = (
                query_idx[keep],
                block_idx[keep],
                active[keep],
                counters[:, keep],
            )
            if not len(keep):
                break
    pair_idx, lane = np.nonzero(_unpack_bits(active))
    return query_idx[pair_idx], block_idx[pair_idx] * LANES + lane
