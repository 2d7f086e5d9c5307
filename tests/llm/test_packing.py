"""Tests that sequence packing round-trips token IDs exactly."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaywork.llm import packing, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    read_sample_rows,
)

SNIPPETS = [*" \t\n\r\x1c\u0085  　 a1é.'字😀", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return packing.default_tokenizer_file()


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request, tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name(request.param).read_text(encoding="utf-8")
    )
    return packing.Encoder(tokenizer_json, np.dtype("u2")), Tokenizer.from_str(
        tokenizer_json
    )


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_query_packs_each_token_once_with_low_padding(spark, sample_dir, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_sample_rows(sample_dir)
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) <= 1024 and lengths.total() > 0.99 * 1024 * len(
        lengths
    )


def test_handles_edge_cases(odd_docs, no_docs, tokenizer_file, ids_of):
    pieces = packing.pack(odd_docs, tokenizer_file, group_bytes=300_000).collect()
    actual = Counter(
        (piece.doc_id, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    assert actual == Counter(
        (r[0], *token) for r in EDGE_CASE_ROWS for token in enumerate(ids_of(r[1]))
    )
    assert max(sequence_lengths(pieces).values()) == 1024
    assert packing.pack(no_docs, tokenizer_file).collect() == []


def test_result_is_independent_of_partitioning(spark, tokenizer_file):
    rows = [(n, prose(n % 50, n % 30)) for n in range(300)]
    first, second = (
        packing.pack(docs, tokenizer_file, capacity=64, group_bytes=5_000).collect()
        for docs in (
            create_documents_df(spark, rows, 2),
            create_documents_df(spark, rows[::-1], 5),
        )
    )
    assert to_sorted_tuples(first) == to_sorted_tuples(second)


def test_task_releases_arrow_memory_after_tokenizing(
    no_docs, tokenizer_file, monkeypatch
):
    map_funcs = []
    retained_bytes = []
    original_map_in_arrow = type(no_docs).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        map_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(no_docs), "mapInArrow", spy_map_in_arrow)
    packing.pack(no_docs, tokenizer_file)
    batch = pa.record_batch({"doc_id": [1], "text": [prose(1, 50_000)]})
    baseline_bytes = pa.total_allocated_bytes()
    pool = SimpleNamespace(
        release_unused=lambda: retained_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert sum(map(len, map_funcs[0](iter([batch])))) > 50
    assert len(retained_bytes) == 1 and retained_bytes[0] <= 0


@pytest.mark.parametrize(("words", "padded"), [(7, 8), (8, 32)])
def test_skips_padding_for_power_of_two_lengths(
    spark, tokenizer_file, ids_of, words, padded
):
    pieces = packing.pack(
        create_documents_df(spark, [(1, " a" * words)]), tokenizer_file, capacity=32
    )
    (sequence,) = packing.build_sequences(pieces, capacity=32, pad_id=9).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == (ids_of(" a" * words) + [9] * 32)[:padded]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1))
def test_distinct_word_encoding_matches_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    encoded = encoder.encode(pa.array(["", *texts])[1:])
    actual = [np.frombuffer(ids, "u2").tolist() for ids in encoded]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_tournament_tree_matches_linear_bin_scan():
    sizes = random.Random(0).choices(range(1, 101), k=400)
    free_space = [100] * 400
    expected = {}
    for item in sorted(range(400), key=lambda item: -sizes[item]):
        expected[item] = next(
            n for n, free in enumerate(free_space) if free >= sizes[item]
        )
        free_space[expected[item]] -= sizes[item]
    assert {p[0]: p[3] for p in packing.first_fit_decreasing(sizes, 100, 1)} == expected


def test_splits_items_to_fill_remaining_bin_capacity():
    bin_loads = Counter()
    packed_lengths = defaultdict(int)
    pieces = packing.first_fit_decreasing([600] * 500, 1024, 0.01)
    for item, start, length, bin_index, offset in pieces:
        assert (start, offset) == (packed_lengths[item], bin_loads[bin_index])
        packed_lengths[item] += length
        bin_loads[bin_index] += length
    assert set(packed_lengths.values()) == {600} and max(bin_loads.values()) == 1024
    assert bin_loads.total() == 500 * 600 >= 0.99 * 1024 * len(bin_loads)
