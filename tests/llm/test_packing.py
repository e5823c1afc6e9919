"""Test sequence packing: lossless token round trips, and Karmarkar-Karp differencing against a reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkit.llm import packing, tokens
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"aé'sà×漢😀1.,\n\t\x00\x1c\x85\u00a0\u2003\u3000",
    " ",
    " ",
    "  ",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokens.read_tokenizer_json())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = tokens.encode(tokenizer, pa.array(["not in the slice", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_encodes_multiple_slices_with_shared_vocabulary(tokenizer):
    texts = [f"text {n} of many" * (n % 3) for n in range(2500)]
    encoded = tokens.encode(tokenizer, pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(tmp_path):
    (tmp_path / "other.json").write_text('{"pre_tokenizer": {"type": "Metaspace"}}')
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer_json(str(tmp_path / "other.json"))


def reference_partition_loads(sizes, num_windows):
    partitions = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [load for load in partitions[0] if load]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 25, 60])
def test_differencing_matches_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 50)
    windows = packing.partition_by_differencing(dict(enumerate(sizes)), count)
    assert sorted(load for load, _ in windows) == reference_partition_loads(
        sizes, count
    )
    assert all(load == sum(sizes[item] for item in items) for load, items in windows)


def test_window_count_increases_when_differencing_exceeds_capacity():
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_windows([6, 6, 6], 10)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_packs_each_item_into_one_window_within_capacity(sizes):
    windows = packing.pack_windows(sizes, 100)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 100 for window in windows)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rng = random.Random(0)
    rows = [
        *[(n, generate_text(n, int(rng.lognormvariate(3, 1)))) for n in range(600)],
        *EDGE_CASE_TEXTS,
    ]
    chunks_df = packing.pack_documents(
        documents(spark, rows), capacity=256, pool_pieces=128
    )
    chunks = chunks_df.collect()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(chunks_df, 256, pad_id=7).collect()
    }

    chunk_counts = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        chunk_counts[chunk.doc_id, chunk.doc_tokens, chunk.start, *ids.tolist()] += 1
    encoded = [(doc_id, [*encode_text(tokenizer, text), 1]) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (n, len(ids), start, *ids[start : start + 256])
        for n, ids in encoded
        for start in range(0, len(ids), 256)
    )
    for sequence_id, row in sequences.items():
        assert row.n_tokens == sequence_lengths[sequence_id] <= 256
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            256 - row.n_tokens
        )
    assert sum(sequence_lengths.values()) > 0.96 * 256 * len(sequence_lengths)


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, n % 9)) for n in range(60)]
    ).coalesce(1)
    sorted_dfs = [
        docs_df.sort("doc_id", ascending=ascending) for ascending in (True, False)
    ]
    ascending_df, descending_df = (
        packing.pack_documents(df, capacity=32) for df in sorted_dfs
    )
    assert collect_sorted(ascending_df) == collect_sorted(descending_df)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, [])).collect() == []
