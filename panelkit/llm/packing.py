"""Packing tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

A document is split only if it exceeds the sequence length. Full-length pieces are emitted directly as
sequences, and the remainder is buffered in a pool that differencing packs into nearly equal bins (windows).
Each task packs its own partition, one pool at a time, so token ids are never shuffled and memory use is
independent of input size.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from panelkit.llm import tokens
from panelkit.llm.text_batches import sanitize_text

ID_BYTES = 4
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INTEGER_COLUMNS], ("ids", pa.binary())]
)
_SEQUENCES_PER_BATCH = 512
_TARGET_FILL_RATIO = 0.975
_WINDOW_GROWTH = 0.002


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 1,
    pool_pieces: int = 4096,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    The columns are ``doc_id``; the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, which end with ``end_id``; its ``sequence_id``, unique but not consecutive; its ``offset`` in
    that sequence, contiguous from 0; and its token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``, and long text is never truncated. Rows with null or duplicate
    ids are packed like any other, extra columns are ignored, and empty input returns an empty DataFrame.
    Each task processes its documents in hash order, which also breaks ties, so retries are deterministic.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("A sequence must hold an id, and a pool a piece")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokens.read_tokenizer_json(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        pieces = (
            piece
            for batch in chain([first_batch], batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokens.encode(tokenizer, batch["text"])
            )
            for piece in _split_document(
                doc_id, np.append(ids, end_id).astype("<u4"), capacity
            )
        )
        sequences = enumerate(
            _pack_sequences(pieces, capacity, pool_pieces),
            first_batch["task"][0].as_py() << 32,
        )
        yield from map(_to_record_batch, batched(sequences, _SEQUENCES_PER_BATCH))

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id"), "text")
    texts_with_partition_id = sorted_texts.withColumn("task", spark_partition_id())
    return texts_with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, piece ``offsets`` and padded token ``ids``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.withColumn("ids", rpad("ids", capacity * ID_BYTES, padding))


def _split_document(
    doc_id: int | None, ids: np.ndarray, capacity: int
) -> Iterator[Piece]:
    for start in range(0, len(ids), capacity):
        piece_ids = ids[start : start + capacity]
        yield Piece(doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes())


def _pack_sequences(
    pieces: Iterable[Piece], capacity: int, pool_pieces: int
) -> Iterator[list[Piece]]:
    def pack_pool() -> list[list[Piece]]:
        return [
            [pool[i] for i in indices]
            for indices in pack_windows([p.length for p in pool], capacity)
        ]

    pool = []
    for piece in pieces:
        if piece.length == capacity:
            yield [piece]
            continue
        pool.append(piece)
        if len(pool) == pool_pieces:
            yield from pack_pool()
            pool.clear()
    yield from pack_pool()


def _to_record_batch(sequences: Sequence[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append(
                piece._asdict() | {"sequence_id": sequence_id, "offset": offset}
            )
            offset += piece.length
    return pa.RecordBatch.from_pylist(rows, _SCHEMA)


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of size 1 to ``capacity`` into bins of that capacity, returning each bin's item indices.

    Differencing starts with the fewest bins that could hold all items. If any bin overflows, the nearly
    full bins are kept and the remaining items are repacked with extra bins.
    """
    packed_bins = []
    pending = dict(enumerate(sizes))
    extra_bins = 0
    while pending:
        n_bins = math.ceil(sum(pending.values()) / capacity) + extra_bins
        bins = partition_by_differencing(pending, n_bins)
        min_load = capacity * _TARGET_FILL_RATIO if max(bins)[0] > capacity else 0
        packed_bins += [items for load, items in bins if min_load <= load <= capacity]
        pending = {
            i: sizes[i]
            for load, items in bins
            if not min_load <= load <= capacity
            for i in items
        }
        extra_bins += max(math.ceil(n_bins * _WINDOW_GROWTH), extra_bins // 4)
    return packed_bins


def partition_by_differencing(
    sizes: dict[int, int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``n_bins`` balanced bins, returning the load and items of each.

    Each item starts as its own partition. The two partitions with the largest difference between their
    maximum and minimum load are merged, pairing heavy bins with light ones, until one partition remains.
    A partition is a heap of only its non-empty bins, so merge cost scales with the smaller partition.
    """
    partitions = [(-size, item, size, [(size, [item])]) for item, size in sizes.items()]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tie_breaker, max_load, bins), (_, _, other_max_load, other_bins) = (
            heapq.heappop(partitions),
            partitions[0],
        )
        max_load = max(max_load, other_max_load)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort(reverse=True)
        for i in range(n_bins - len(bins), len(other_bins)):
            (load, items), (other_load, other_items) = (
                heapq.heappop(bins),
                other_bins[i],
            )
            other_bins[i] = load + other_load, items + other_items
            max_load = max(max_load, load + other_load)
        for other_bin in other_bins:
            heapq.heappush(bins, other_bin)
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heapreplace(
            partitions, (min_load - max_load, tie_breaker, max_load, bins)
        )
    return partitions[0][-1]
