"""Tokenize documents and pack them into fixed-length sequences.

Documents are split into pieces no longer than one sequence, and the pieces are hash-partitioned
into groups of bounded size. Each group is packed independently with first-fit decreasing, using a
tournament tree to find the first sequence with enough free space.
"""

import json
import math
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quaywork.llm.batches import (
    BATCH_BYTES,
    as_numpy,
    iter_chunk_slices,
    limit_arrow_batch_size,
    get_offsets_and_bytes,
    with_memory_release,
)
from quaywork.llm.columns import valid_utf8_text

# Each task caches the token ids for this many bytes of distinct words.
MEMORY_BYTES = 24 << 20
WORDS_PER_CALL = 200
# A space followed by visible characters. Concatenating such words does not change their token ids.
_PLAIN_WORD_PATTERN = r"\A [^\pZ\pC]+\z"

PIECES_SCHEMA = "doc_id long, start long, doc_tokens long, checksum long, ids binary"
PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.005,
    group_bytes: int = 2 << 20,
    seed: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens, and return the pieces.

    Each document is encoded with the `tokenizers` file, which is only needed on the driver, and
    terminated with `end_id`; an empty text yields only that id. Duplicate rows are each packed.
    A piece has doc_id, `start` in the document, `length`, `doc_tokens`, `sequence_id`, `offset` in
    the sequence, and `ids` as little-endian unsigned 32-bit integers.

    A document is split only at multiples of `capacity`, unless its group's padding fraction would
    then exceed `max_padding`; set that to 1 to disable other splits. A group holds about
    `group_bytes` of text. The result depends on the seed, not on how the rows are partitioned.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Use the smallest dtype that fits the token ids to reduce shuffle size.
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, id_dtype)
        end_bytes = np.array([end_id], id_dtype).tobytes()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], BATCH_BYTES):
                encoded_docs = [
                    ids + end_bytes for ids in encoder.encode(batch["text"][chunk])
                ]
                yield _split_documents(
                    batch["doc_id"][chunk], encoded_docs, capacity, id_dtype.itemsize
                )

    def pack_group(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("checksum", "doc_id", "start")]
        )
        ids = [np.frombuffer(raw, id_dtype) for raw in pieces["ids"].to_pylist()]
        placements = first_fit_decreasing(
            [len(piece) for piece in ids], capacity, max_padding
        )
        piece_index, piece_start, length, sequence_index, offset = np.array(
            placements
        ).T
        uint32_ids = [
            ids[i][start : start + n].astype("<u4").tobytes()
            for i, start, n, _, _ in placements
        ]
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece_index),
                "start": pieces["start"].to_numpy()[piece_index] + piece_start,
                "length": length,
                "doc_tokens": pieces["doc_tokens"].take(piece_index),
                "sequence_id": sequence_index * n_groups + key[0].as_py(),
                "offset": offset,
                "ids": uint32_ids,
            }
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    (total_bytes,) = texts.agg(F.sum(octet_length("text") + 1)).first()
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    group_id = pmod(xxhash64(lit(seed), "doc_id", "start", "checksum"), lit(n_groups))
    pieces = texts.mapInArrow(
        with_memory_release(tokenize_and_split), PIECES_SCHEMA
    ).withColumn("group", group_id)
    return pieces.groupBy("group").applyInArrow(pack_group, PACKED_SCHEMA)


def build_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into sequences with sequence_id, n_tokens, piece `offsets` and padded `ids`.

    A sequence is padded to `capacity` unless its length is a power of two, in which case it can be
    batched without padding.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad_bytes = lit(pad_id.to_bytes(4, "little"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(ids, (4 * padded_length).cast("int"), pad_bytes).alias("ids"),
    )


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TournamentTree:
    """Tracks free space per bin. Each node stores the maximum free space in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(0, n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> int:
        """Allocate `size` in the first bin with enough free space, and return that bin's index."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        free_space[node] -= size
        bin_index = node - self._leaves
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_index


def first_fit_decreasing(
    sizes: list[int], capacity: int, max_padding: float
) -> list[tuple[int, int, int, int, int]]:
    """Pack items into bins and return placements: (item, start in item, length, bin, offset in bin).

    If packing whole items leaves a padding fraction above `max_padding`, the emptiest bins are
    dropped and their items are split to fill the largest gaps in the remaining bins.
    """
    tree = TournamentTree(len(sizes), capacity)
    items_by_bin: dict[int, list[int]] = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        items_by_bin.setdefault(tree.put(sizes[item]), []).append(item)

    bins = list(items_by_bin.values())
    total_size = sum(sizes)
    n_bins = len(bins)
    while (
        n_bins * capacity * (1 - max_padding) > total_size
        and (n_bins - 1) * capacity >= total_size
    ):
        n_bins -= 1
    if n_bins < len(bins):
        bins.sort(key=lambda items: -sum(sizes[item] for item in items))

    placements, used = [], [0] * n_bins
    for bin_index, items in enumerate(bins[:n_bins]):
        for item in items:
            placements.append((item, 0, sizes[item], bin_index, used[bin_index]))
            used[bin_index] += sizes[item]
    emptiest_bin = n_bins - 1
    for item in (item for items in bins[n_bins:] for item in items):
        start = 0
        while start < sizes[item]:
            length = min(sizes[item] - start, capacity - used[emptiest_bin])
            placements.append((item, start, length, emptiest_bin, used[emptiest_bin]))
            start += length
            used[emptiest_bin] += length
            emptiest_bin -= used[emptiest_bin] == capacity
    return placements


class Encoder:
    """Encodes texts as token ids, caching the ids of distinct words for byte-level tokenizers."""

    def __init__(self, tokenizer_json: str, id_dtype: np.dtype) -> None:
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_dtype
        self._by_words = _splits_before_spaces(json.loads(tokenizer_json))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        # Byte-level tokens have one character per byte of text, except for added tokens.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as packed bytes."""
        if not self._by_words:
            return self._packed(texts).to_pylist()
        words, first_word_indices = _split_texts_before_spaces(texts)
        word_dict = words.dictionary_encode()
        word_offsets, id_bytes = get_offsets_and_bytes(
            self._recalled(word_dict.dictionary).take(word_dict.indices)
        )
        text_offsets = word_offsets[first_word_indices]
        return [
            id_bytes[start:stop].tobytes()
            for start, stop in zip(text_offsets, text_offsets[1:])
        ]

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Encode distinct words like `_packed`, tokenizing only the cache misses."""
        indices = pc.index_in(self._known_words, words)
        hits = as_numpy(indices.drop_null())
        misses = np.delete(np.arange(len(words)), hits)
        ids = [
            self._known_ids.filter(indices.is_valid()),
            self._packed_words(words.take(misses)),
        ]
        if self._known_words.nbytes < MEMORY_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, ids[1]])
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    def _packed_words(self, words: pa.Array) -> pa.Array:
        """Encode like `_packed`, batching plain words and splitting their ids by byte length."""
        is_plain = as_numpy(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        word_offsets, data = get_offsets_and_bytes(words.filter(is_plain))
        batch_offsets = np.append(word_offsets[::WORDS_PER_CALL], len(data))
        id_bytes = get_offsets_and_bytes(
            self._packed(_from_buffers(pa.large_string(), batch_offsets, data))
        )[1]
        token_ends = np.cumsum(self._token_bytes[id_bytes.view(self._id_type)])
        id_offsets = (
            np.searchsorted(token_ends, word_offsets, side="right")
            * self._id_type.itemsize
        )
        encoded = [
            self._packed(words.filter(~is_plain)),
            _from_buffers(pa.large_binary(), id_offsets, id_bytes),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _packed(self, texts: pa.Array) -> pa.Array:
        flat_ids, token_offsets = [], [0]
        for text in texts.to_pylist():
            flat_ids += self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
            token_offsets.append(len(flat_ids))
        byte_offsets = np.array(token_offsets) * self._id_type.itemsize
        return _from_buffers(
            pa.large_binary(), byte_offsets, np.array(flat_ids, self._id_type)
        )


def _splits_before_spaces(config: dict) -> bool:
    """Return whether the tokenizer always splits before a space that follows a visible character."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            character in config["model"]["vocab"] for character in ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )


def _split_texts_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow a visible character.

    Returns the words and each text's offset into them.
    """
    text_offsets, data = get_offsets_and_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 and E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _from_buffers(pa.large_string(), word_offsets, data), np.searchsorted(
        word_offsets, text_offsets
    )


def _from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _split_documents(
    doc_ids: pa.Array, encoded_docs: list[bytes], capacity: int, bytes_per_id: int
) -> pa.RecordBatch:
    """Split encoded documents into pieces at every multiple of `capacity` tokens."""
    piece_bytes = capacity * bytes_per_id
    piece_starts = [
        (row, offset)
        for row, ids in enumerate(encoded_docs)
        for offset in range(0, len(ids), piece_bytes)
    ]
    pieces = [
        encoded_docs[row][offset : offset + piece_bytes] for row, offset in piece_starts
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take([row for row, _ in piece_starts]),
            "start": [offset // bytes_per_id for _, offset in piece_starts],
            "doc_tokens": [
                len(encoded_docs[row]) // bytes_per_id for row, _ in piece_starts
            ],
            "checksum": [zlib.crc32(piece) for piece in pieces],
            "ids": pieces,
        }
    )
