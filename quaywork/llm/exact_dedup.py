"""Exact deduplication by a tree-merge of sorted digest runs.

Each partition sorts the digests of its documents into runs, which are then shuffled in rounds. In
each round, `fan_in` neighbouring ranks split their runs at the same digest boundaries and each rank
merges one range from all of them. Every digest range is thus reduced through its own binomial tree,
which keeps tasks balanced at every level. Each merge collapses duplicates into one entry, so a text
with a billion copies costs one entry per run. Finding the groups shuffles no text.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from quaywork.llm.batches import find_run_starts
from quaywork.llm.columns import SPACE, original_id, sortable_id, text_or_empty
from quaywork.llm.shuffles import settle, salted_join
from quaywork.sizing import is_broadcastable, get_shuffle_partitions

# A key is the digest followed by a checksum: the text's length and an independent hash. Entries
# merge only if both match, which guards against digest collisions at every level.
KEY_BYTES = 32 + 4 + 8
ENTRY_DTYPE = np.dtype(
    [("key", f"S{KEY_BYTES}"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
RUNS_SCHEMA = "ranks long, digests long, entries binary"


def normalize_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")


def sha256_hex(text: Column) -> Column:
    """Return the SHA-256 of the text's UTF-8 bytes as lowercase hexadecimal."""
    return sha2(text, 256)


def find_duplicate_groups(
    docs: DataFrame,
    *,
    fan_in: int = 16,
    run_entries: int = 500_000,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Return each row's duplicate group: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are compared after `normalize_whitespace`. `keep_id` is the group's smallest id, and is
    null only if all its ids are null. Repeated rows are counted individually, and every row in the
    group whose id is `keep_id` is marked `kept`. A task merges at most about `run_entries` entries.
    `digest` may be any function that returns 64 hexadecimal digits.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    text = col("text")
    checksum = lpad(F.hex(octet_length(text)), 8, "0"), lpad(
        F.hex(xxhash64(text)), 16, "0"
    )
    keyed_df = settle(
        docs.select(
            sortable_id().alias("id"),
            normalize_whitespace(text_or_empty()).alias("text"),
        ).select("id", unhex(concat(digest(text), *checksum)).alias("key"))
    )
    num_ranks = max(
        get_shuffle_partitions(docs), math.ceil(keyed_df.count() / run_entries)
    )
    num_rounds = next(count for count in range(1, 64) if fan_in**count >= num_ranks)
    min_fan_in = next(
        width for width in range(2, fan_in + 1) if width**num_rounds >= num_ranks
    )
    groups = settle(_tree_merge(keyed_df, min_fan_in, num_rounds))

    keep_id = coalesce("keep_id", "id")
    return salted_join(
        keyed_df, groups, "key", "left", spread_by=col("id"), uses="group_size"
    ).select(
        original_id(col("id")).alias("doc_id"),
        original_id(keep_id).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("id")).alias("kept"),
        lower(F.hex(substring("key", 1, 32))).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks `kept`, with all columns unchanged.

    Rows are matched on both id and text, so a null or repeated id never causes a different text to
    be dropped. Rows equal in both are kept or dropped together. Texts are shuffled only if the
    dropped rows' keys are too large to broadcast.
    """
    join_keys = ["id", "text_sha256"]
    duplicates = find_duplicate_groups(docs, **options).filter(~col("kept"))
    drop_keys = settle(
        duplicates.withColumn("id", sortable_id()).select(join_keys).distinct()
    )
    # Use a hash join to avoid sorting the texts.
    build_side = (
        broadcast(drop_keys)
        if is_broadcastable(drop_keys)
        else drop_keys.hint("shuffle_hash")
    )
    keyed_df = docs.select(
        struct("*").alias("row"),
        sortable_id().alias("id"),
        sha256_hex(normalize_whitespace(text_or_empty())).alias("text_sha256"),
    )
    return keyed_df.join(build_side, join_keys, "left_anti").select("row.*")


def merge_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into one, keeping the smallest id and the total count for each key."""
    entries = np.concatenate(runs)
    # For strings, the stable sort is Timsort: it finds the sorted runs and only merges them.
    entries = entries[np.argsort(entries["key"], kind="stable")]
    starts = find_run_starts(entries["key"])
    merged = entries[starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], starts)
    return merged


def _tree_merge(keyed_df: DataFrame, fan_in: int, num_rounds: int) -> DataFrame:
    """Return the keys that occur more than once, with their `keep_id` and `group_size`."""
    num_partitions = keyed_df.rdd.getNumPartitions()

    def partition_run(run: np.ndarray, rank: int, round_no: int) -> pa.RecordBatch:
        """Split a run into this round's digest ranges, keyed by destination rank group."""
        prefixes = run["key"].astype("S4").view(">u4").astype(np.int64)
        range_ids = prefixes * fan_in**round_no >> 32
        starts = find_run_starts(range_ids)
        parts = [part.tobytes() for part in np.split(run, starts[1:])]
        rank_group = np.full(len(starts), rank // fan_in)
        return pa.record_batch(
            [rank_group, range_ids[starts], parts], ["ranks", "digests", "entries"]
        )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_idx, batch in enumerate(batches):
            run = np.ones(len(batch), ENTRY_DTYPE)
            run["key"], run["keep_id"] = (
                batch["key"].to_pylist(),
                batch["id"].to_numpy(),
            )
            rank = (
                TaskContext.get().partitionId() + batch_idx * num_partitions
            ) % fan_in**num_rounds
            yield partition_run(merge_runs([run]), rank, 1)

    def merge_node(node: pa.Table) -> np.ndarray:
        return merge_runs(
            [np.frombuffer(run, ENTRY_DTYPE) for run in node["entries"].to_pylist()]
        )

    def make_merge_step(round_no: int) -> Callable[[pa.Table], pa.Table]:
        return lambda node: pa.table(
            partition_run(merge_node(node), node["ranks"][0].as_py(), round_no)
        )

    def emit_duplicates(root: pa.Table) -> pa.Table:
        run = merge_node(root)
        run = run[run["group_size"] > 1]
        keys = pa.array(run["key"].astype(f"V{KEY_BYTES}").tolist(), pa.binary())
        aggregates = {name: run[name].copy() for name in ("keep_id", "group_size")}
        return pa.table({"key": keys, **aggregates})

    runs = keyed_df.mapInArrow(build_sorted_runs, RUNS_SCHEMA)
    for round_no in range(2, num_rounds + 1):
        runs = runs.groupBy("ranks", "digests").applyInArrow(
            make_merge_step(round_no), RUNS_SCHEMA
        )
    return runs.groupBy("ranks", "digests").applyInArrow(
        emit_duplicates, "key binary, keep_id long, group_size long"
    )
