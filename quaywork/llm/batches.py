"""Executor-side helpers for processing texts and words as flat Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from quaywork.llm.columns import valid_utf8_text

# Target amount of text that a task processes at a time. Individual texts are never split.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, as Spark defaults to 64 MB and holds several copies."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def with_memory_release(func: BatchMap) -> BatchMap:
    """Wrap a `mapInArrow` function to release unused Arrow memory to the OS when it finishes.

    Spark reuses Python workers across stages, and Arrow's memory pool retains freed memory.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, ending each once its size reaches `chunk_bytes`."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = min(
            len(texts),
            int(np.searchsorted(end_offsets, start_offset + chunk_bytes)) + 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of the `text` column in an Arrow UDF. Chunks never contain nulls."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[s]) for s in iter_chunk_slices(texts, chunk_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not run it twice if its result is filtered.
    return arrow_udf(map_chunks, result_type).asNondeterministic()(valid_utf8_text())


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a null-free Arrow array of any primitive type to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + next_hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.Array  # distinct words
    ids: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text containing each word
    counts: np.ndarray  # word count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_ids, minlength=len(texts))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            text_ids,
            counts,
        )

    def totals(self, vocab_weights: pa.Array) -> np.ndarray:
        """Sum the word weights of each text, given one weight per vocabulary entry."""
        weights = as_numpy(vocab_weights)[self.ids]
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)

    def tallies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, word ID, count) arrays, ordered by text."""
        pairs, counts = np.unique(self.owners << 32 | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def windows(
        self, word_hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each word n-gram that lies within a single text."""
        count = max(0, len(word_hashes) - ngram_size + 1)
        ngram_hashes = word_hashes[:count]
        for offset in range(1, ngram_size):
            ngram_hashes = combine_hashes(
                ngram_hashes, word_hashes[offset : offset + count]
            )
        starts = np.flatnonzero(
            self.owners[:count] == self.owners[ngram_size - 1 :][:count]
        )
        return starts, ngram_hashes[starts]
