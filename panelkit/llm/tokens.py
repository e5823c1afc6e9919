"""Byte-level BPE tokenization that encodes each distinct word only once per batch."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelkit.llm.text_batches import (
    buffers_to_texts,
    texts_to_buffers,
    iter_batch_slices,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_BYTES_PER_VOCABULARY = 32 << 20
_WORDS_PER_BATCH = 256


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a tokenizer's JSON, by default from ``$TOKENIZER_DIR``. Executors do not need the file."""
    config_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE
    ).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens = config.get("added_tokens", ())
    has_cross_word_tokens = any(
        set(token["content"]) & set(" \n,.") or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    extra_steps = [config.get(step) for step in ("normalizer", "truncation", "padding")]
    modifies_input = pre_tokenizer.get("add_prefix_space") or any(extra_steps)
    if not splits_words or has_cross_word_tokens or modifies_input:
        raise ValueError(
            "Only byte-level tokenizers that treat every word on its own are supported"
        )
    return config_json


def encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's token ids, identical to those from ``tokenizer.encode(text, add_special_tokens=False)``."""
    token_lengths = _token_byte_lengths(tokenizer)
    for batch in iter_batch_slices(texts, _BYTES_PER_VOCABULARY, len(texts)):
        words, offsets = zip(
            *[
                _split_into_words(texts[batch][part])
                for part in iter_batch_slices(texts[batch])
            ]
        )
        words = pa.chunked_array(words).dictionary_encode()
        word_ids = pa.chunked_array(
            [chunk.indices for chunk in words.chunks], pa.int32()
        )
        tokens_by_word = _encode_words(
            tokenizer, token_lengths, words.chunk(0).dictionary
        )
        for text_offsets in offsets:
            token_ids = tokens_by_word.take(
                word_ids[: text_offsets[-1]].combine_chunks()
            )
            word_ids = word_ids[text_offsets[-1] :]
            yield from np.split(
                token_ids.values.to_numpy(),
                token_ids.offsets.to_numpy()[text_offsets[1:-1]],
            )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts into words, keeping leading spaces, and return the words and per-text offsets.

    The offsets hold the index of each text's first word, followed by the total word count.

    No token spans from a visible character into a following space or newline, or from a letter into a
    comma or full stop, so splitting there does not change the tokenization. Only printable ASCII and
    U+00C0 to U+07FF are treated as visible.
    """
    data, offsets = texts_to_buffers(texts)
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    splits = candidates[
        after_visible & np.isin(byte, list(b" \n"))
        | after_letter & np.isin(byte, list(b",."))
    ]
    insert_idx = np.searchsorted(splits, offsets)
    return buffers_to_texts(
        data, np.insert(splits, insert_idx, offsets)
    ), insert_idx + np.arange(len(offsets))


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. The vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        i: len(token.content.encode())
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> pa.LargeListArray:
    """Encode words in batches, then recover each word's token boundaries from cumulative byte lengths."""
    token_ids = []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = (
            words[start : start + _WORDS_PER_BATCH]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        (encoding,) = tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoding.ids, np.uint32))
    token_ids = np.concatenate(token_ids)
    token_offsets, (_, word_offsets) = np.cumsum(
        np.insert(token_lengths[token_ids], 0, 0)
    ), texts_to_buffers(words)
    if token_offsets[-1] != word_offsets[-1]:
        raise ValueError("The tokenizer does not account for every byte of a text")
    return pa.LargeListArray.from_arrays(
        np.searchsorted(token_offsets, word_offsets), token_ids
    )
