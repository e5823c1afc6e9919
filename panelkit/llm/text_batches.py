"""Helpers for processing Arrow text batches in size-bounded slices, with dictionary-encoded words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from panelkit.functions.columns import ColumnOrName

SLICE_BYTES, SLICE_ROWS = 2 << 20, 1024


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within both limits. A text larger than ``max_bytes`` gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    text: ColumnOrName,
    **limits: int,
) -> Column:
    """Apply ``func`` to slices of a text column using an Arrow UDF. It must return one value per text."""

    @arrow_udf(data_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, **limits)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return map_slices.asNondeterministic()(sanitize_text(text))


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of :func:`texts_to_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``rows`` holds the index of its text and ``ids`` holds its index in ``vocabulary``.
    """

    texts: int
    rows: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Build from one list of strings per text, dropping empty and whitespace-only strings."""
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_blank = pc.equal(pc.ascii_trim_whitespace(encoded.dictionary), "").to_numpy(
            zero_copy_only=False
        )
        rows = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )
        is_word = ~is_blank[ids]
        return cls(
            len(word_lists),
            rows[is_word],
            ids[is_word].astype(np.int64),
            encoded.dictionary,
        )

    def total(self, vocab_values: pa.Array | None = None) -> np.ndarray:
        """Sum ``vocab_values`` (one per vocabulary entry) over each text's words, or count words if omitted."""
        weights = (
            None
            if vocab_values is None
            else vocab_values.cast(pa.float64()).to_numpy()[self.ids]
        )
        return np.bincount(self.rows, weights, self.texts).astype(np.int64)

    def within_text(self) -> np.ndarray:
        """Return an integer key per word that uniquely identifies its (text, vocabulary entry) pair."""
        return self.rows * len(self.vocabulary) + self.ids
