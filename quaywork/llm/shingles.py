"""Build word shingle sets and compute shingle frequencies across the corpus.

A shingle is a 64-bit hash. There is roughly one per word, too many to shuffle as individual rows,
so they are packed into compressed blocks (the `parcel` column), one per destination bucket.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, isnull, pmod

from quaywork.llm.batches import (
    BATCH_BYTES,
    Words,
    combine_hashes,
    iter_chunk_slices,
    limit_arrow_batch_size,
    splitmix64,
    find_run_starts,
    hash_strings,
)
from quaywork.llm.shuffles import settle
from quaywork.sizing import get_shuffle_partitions

SHINGLES_PER_BUCKET = 750_000

# A shingle found in this many sets of a single batch may be too frequent to count in one task.
MIN_COMMON_BATCH_COUNT = 3
# Caps the table of common shingles sent to every task. Does not affect results.
MAX_COMMON_SHINGLES = 100_000
COMMON_RANK = 1 << 48

# Sets are bucketed with a Lehmer generator, which gives identical results in Spark and NumPy.
LEHMER_MODULUS, LEHMER_FACTOR = 2**31 - 1, 48_271

# Each row holds either a document and its set size, or a shingle that is common within a batch.
PROFILE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "digest": pa.binary(),
        "shingle": pa.int64(),
        "count": pa.int64(),
    }
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles of `width` words, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for chunk in iter_chunk_slices(texts):
        words = Words.of(pc.ascii_lower(texts[chunk]))
        hashes = hash_strings(words.vocabulary)[words.ids]
        windows = splitmix64(words.windows(hashes, width)[1]).view(np.int64)
        text_windows = np.split(
            windows, np.cumsum(np.maximum(words.counts - width + 1, 0))[:-1]
        )
        for count, end, shingles in zip(
            words.counts, np.cumsum(words.counts), text_windows
        ):
            if 0 < count < width:
                text_hash = np.zeros(1, np.uint64)
                for word_hash in hashes[end - count : end]:
                    text_hash = combine_hashes(text_hash, word_hash)
                shingles = splitmix64(text_hash).view(np.int64)
            shingles.sort()
            sets.append(shingles[find_run_starts(shingles)])
    return sets


def profile_shingles(texts: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Profile the shingle sets of (`id`, `text`) rows in a single pass.

    Returns each row's `id` with the `digest` and `size` of its set, and the corpus's most common
    shingles as a sorted array of (shingle, number of sets it was observed in).
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, digests in _iter_set_batches(batches, width):
            sizes = [len(shingle_set) for shingle_set in sets]
            nulls = pa.nulls(len(sets))
            yield pa.record_batch([ids, digests, nulls, sizes], schema=PROFILE_SCHEMA)
            batch_shingles = np.concatenate(list(dict(zip(digests, sets)).values()))
            shingles, counts = np.unique(batch_shingles, return_counts=True)
            is_common = counts >= MIN_COMMON_BATCH_COUNT
            shingles = shingles[is_common]
            counts = counts[is_common]
            nulls = pa.nulls(is_common.sum())
            yield pa.record_batch(
                [nulls, nulls, shingles, counts], schema=PROFILE_SCHEMA
            )

    limit_arrow_batch_size(texts.sparkSession)
    stats = settle(
        texts.mapInArrow(
            profile_batches, "id long, digest binary, shingle long, count long"
        )
    )
    totals = (
        stats.filter(isnull("id")).groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    common = settle(
        totals.orderBy(desc("count"), "shingle").limit(MAX_COMMON_SHINGLES)
    ).toArrow()
    profiles = stats.filter(isnotnull("id")).select(
        "id", "digest", col("count").alias("size")
    )
    return profiles, np.column_stack(common.sort_by("shingle").columns).astype(np.int64)


def find_candidate_sets(
    texts: DataFrame,
    distinct_sets: DataFrame,
    common: np.ndarray,
    *,
    width: int,
    min_percent: int,
    named_by_id: bool,
) -> DataFrame:
    """Filter `distinct_sets` to those sharing enough shingles with the corpus to possibly match.

    `distinct_sets` has one row per set, with its `size` and `name`. The name is the smallest id of a
    document with that set if `named_by_id`, otherwise a prefix of its digest. Adds `shingles`, those
    shared with another document, and `prefix`, the rarest of them. Shingles follow one global rarity
    order, so matching sets always share a prefix shingle (Chaudhuri, Ganti and Kaushik, 2006).
    """
    (total,) = distinct_sets.agg(F.sum(col("size") * col("copies"))).first()
    n_buckets = max(
        get_shuffle_partitions(texts), math.ceil((total or 0) / SHINGLES_PER_BUCKET)
    )
    common_shingles, common_counts = np.ascontiguousarray(common.T)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, digests in _iter_set_batches(batches, width):
            first_rows = sorted(
                {digests[row]: row for row in np.argsort(ids)[::-1]}.values()
            )
            names = (
                ids
                if named_by_id
                else np.frombuffer(b"".join(digests), ">u8")[::2] >> 4
            )
            shingles = np.concatenate([sets[row] for row in first_rows])
            set_ids = np.repeat(
                names[first_rows].astype(np.int64),
                [len(sets[row]) for row in first_rows],
            )
            # Common shingles need no count, so salt them with the set id to avoid skew.
            is_common = _lookup_indices(shingles, common_shingles) >= 0
            bucket_ids = np.where(is_common, shingles ^ set_ids, shingles) % n_buckets
            yield _pack_by_route(bucket_ids, set_ids, shingles)

    def rank_shingles(blocks: pa.Table) -> pa.Table:
        set_ids, shingles = _unpack_columns(blocks, 2)
        if not named_by_id:
            # Deduplicate: every batch containing a copy of a set emitted it under the same set id.
            order = np.lexsort((set_ids, shingles))
            distinct = order[find_run_starts(shingles[order], set_ids[order])]
            set_ids, shingles = set_ids[distinct], shingles[distinct]
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        ranks, common_idx = counts[inverse], _lookup_indices(shingles, common_shingles)
        ranks[common_idx >= 0] = (
            COMMON_RANK + common_counts[common_idx[common_idx >= 0]]
        )
        set_ids, shingles, ranks = (
            values[ranks > 1] for values in (set_ids, shingles, ranks)
        )
        return pa.table(
            _pack_by_route(
                _bucket_for_set(set_ids, n_buckets, np.mod), set_ids, shingles, ranks
            )
        )

    def build_candidates(blocks: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        set_ids, shingles, ranks = _unpack_columns(blocks, 3)
        order = np.argsort(set_ids, kind="stable")
        names = bucket_sets["name"].to_numpy()
        sizes = bucket_sets["size"].to_numpy()
        starts, ends = (
            np.searchsorted(set_ids, names, side, order) for side in ("left", "right")
        )
        # Shingles unique to a set are the rarest, so they count against its prefix length.
        prefix_lengths = (ends - starts) - (sizes * min_percent + 99) // 100 + 1
        candidate_rows = np.flatnonzero(prefix_lengths > 0)
        sets = []
        prefixes = []
        for row in candidate_rows:
            indices = order[starts[row] : ends[row]]
            by_rarity = shingles[
                indices[np.lexsort((shingles[indices], ranks[indices]))]
            ]
            sets.append(by_rarity.tobytes())
            prefixes.append(by_rarity[: prefix_lengths[row]])
        return (
            bucket_sets.drop_columns("bucket")
            .take(candidate_rows)
            .append_column("shingles", pa.array(sets, pa.binary()))
            .append_column("prefix", pa.array(prefixes, pa.list_(pa.int64())))
        )

    schema = "bucket long, parcel binary"
    ranked = (
        texts.mapInArrow(emit_postings, schema)
        .groupBy("bucket")
        .applyInArrow(rank_shingles, schema)
    )
    bucketed = distinct_sets.withColumn(
        "bucket", _bucket_for_set(col("name"), n_buckets, pmod)
    )
    cogrouped = ranked.groupBy("bucket").cogroup(bucketed.groupBy("bucket"))
    return cogrouped.applyInArrow(
        build_candidates,
        f"{distinct_sets.schema.toDDL()}, shingles binary, prefix array<long>",
    )


def _iter_set_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray], list[bytes]]]:
    """Yield the ids, shingle sets and 128-bit set digests for each size-limited chunk of texts."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], BATCH_BYTES):
            sets = shingle_sets(batch["text"][chunk], width)
            yield batch["id"][chunk].to_numpy(), sets, [
                xxhash.xxh3_128_digest(s) for s in sets
            ]


def _bucket_for_set(set_id, n_buckets: int, mod_fn):
    """Return the bucket where a set is reassembled. Accepts a Column or an array of set ids."""
    return mod_fn(set_id, LEHMER_MODULUS) * LEHMER_FACTOR % LEHMER_MODULUS % n_buckets


def _lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in `table`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(table)).fill_null(-1).to_numpy()


def _pack_by_route(bucket_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack int64 rows into one block per bucket, byte-shuffled for better compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(bucket_ids[order])
    rows = np.column_stack([values[order] for values in columns]).view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(rows[a:b].T.tobytes())
        for a, b in zip(starts, [*starts[1:], len(rows)])
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]], "parcel": pa.array(blocks, pa.binary())}
    )


def _unpack_columns(blocks: pa.Table, n_columns: int) -> np.ndarray:
    """Decompress packed blocks into their int64 columns."""
    payloads = [
        b"",
        *map(zstandard.ZstdDecompressor().decompress, blocks["parcel"].to_pylist()),
    ]
    rows = [
        np.frombuffer(payload, np.uint8).reshape(8 * n_columns, -1).T
        for payload in payloads
    ]
    return np.ascontiguousarray(
        np.ascontiguousarray(np.concatenate(rows)).view(np.int64).T
    )
