"""Scale up a table for volume tests by replicating rows and prepending a random date and ID.

Random values are derived from the seed, the row's content, its index among duplicate rows and the
copy number. Duplicate rows therefore get independent values, while a given seed produces the same
table regardless of source ordering, partitioning or task retries.
"""

import logging
import secrets
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from quaywork.catalog import column
from quaywork.functions.draws import rand_date, rand_range
from quaywork.functions.fingerprints import hashable, row_fingerprint
from quaywork.schemas import SchemaMismatch
from quaywork.sinks import tables
from quaywork.sizing import estimate_task_count
from quaywork.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_COPIES = 20

# The source is sampled to size tasks and detect heavy hitters: at most 1,000 rows, each with about
# 2,000 or more duplicates. Sampling never affects the results.
SAMPLE_FRACTION = 0.01
MAX_HEAVY_HITTERS = 1_000
HEAVY_HITTER_MIN_SAMPLES = 20


@dataclass(frozen=True)
class RandomColumnSpec:
    """Names and inclusive bounds of the random date and ID columns."""

    date_column: str = "response_todaysdatetime"
    first_date: date = date(2021, 1, 1)
    last_date: date = date(2021, 1, 7)
    id_column: str = "TransactionID"
    lowest_id: int = 90000000000000000
    highest_id: int = 999999999999999999

    def drawn(self, seed: int, *key: Column) -> list[Column]:
        """Return the random date and ID (unpadded decimal string) for the row with this `key`."""
        random_date = rand_date(
            self.first_date, self.last_date, lit(f"date {seed}"), *key
        )
        random_id = rand_range(self.lowest_id, self.highest_id, lit(f"id {seed}"), *key)
        return [
            random_date.alias(self.date_column),
            random_id.cast("string").alias(self.id_column),
        ]


def amplify_rows(
    source: DataFrame,
    num_copies: int,
    seed: int,
    spec: RandomColumnSpec = RandomColumnSpec(),
) -> DataFrame:
    """Replicate each row `num_copies` times with random columns. Scans once; never shuffles copies."""
    _validate_inputs(source, num_copies, spec.date_column, spec.id_column)
    copy_numbers = explode(sequence(lit(1), lit(num_copies)))
    copies_df = _with_row_identity(source, num_copies).withColumn(
        "copy_no", copy_numbers
    )
    return copies_df.select(*spec.drawn(seed, col("identity"), col("copy_no")), "row.*")


def amplify_table(
    spark: SparkSession,
    source: str,
    destination: str,
    num_copies: int = DEFAULT_COPIES,
    seed: int | None = None,
    *,
    spec: RandomColumnSpec = RandomColumnSpec(),
    by_date: bool = False,
) -> int:
    """Append all copies in a single all-or-nothing write and return the number of rows added.

    If `seed` is omitted, each call uses a new random seed. With `by_date`, a new destination is
    partitioned by the random date column.
    """
    amplified_df = amplify_rows(
        tables.read(spark, source), num_copies, _resolve_seed(seed), spec
    )
    partition_by = [spec.date_column] if by_date else []
    return tables.append(
        amplified_df, destination, partition_by=partition_by, rebalance=False
    )


def amplify_resumably(
    spark: SparkSession,
    source: str,
    destination: str,
    state_folder: str,
    num_copies: int = DEFAULT_COPIES,
    seed: int | None = None,
    *,
    spec: RandomColumnSpec = RandomColumnSpec(),
    audit_columns: Mapping[str, Column] | None = None,
) -> None:
    """Append the copies one at a time, numbered by `round_no`, stopping at the first failure.

    Rerunning with the same `state_folder` skips completed copies, so only the failed copy has to
    be redone. `audit_columns` are added to every row and may reference `round_no`.
    """
    source_df = tables.read(spark, source)
    audit_columns = dict(audit_columns or {})
    _validate_inputs(
        source_df,
        num_copies,
        spec.date_column,
        spec.id_column,
        "round_no",
        *audit_columns,
    )
    receipt_paths = {
        copy_no: f"{state_folder}/copy-{copy_no}.json"
        for copy_no in range(1, num_copies + 1)
    }
    pending_copies = [
        copy_no
        for copy_no, receipt_path in receipt_paths.items()
        if tables.finish_append(spark, destination, receipt_path) is None
    ]
    if not pending_copies:
        return
    keyed_df = materialize(_with_row_identity(source_df, 1))
    random_cols = spec.drawn(_resolve_seed(seed), col("identity"), col("round_no"))
    for copy_no in pending_copies:
        copy_df = keyed_df.withColumn("round_no", lit(copy_no)).select(
            *random_cols, "row.*", "round_no"
        )
        copy_df = copy_df.withColumns(audit_columns)
        row_count = tables.append(copy_df, destination, receipt=receipt_paths[copy_no])
        log.info(
            "appended copy %d of %d to %s: %d rows",
            copy_no,
            num_copies,
            destination,
            row_count,
        )


def _resolve_seed(seed: int | None) -> int:
    seed = secrets.randbits(63) if seed is None else seed
    log.info("drawing with seed %d", seed)
    return seed


def _validate_inputs(source: DataFrame, num_copies: int, *new_cols: str) -> None:
    if num_copies < 1:
        raise ValueError("copies must be at least 1")
    existing_cols = {name.lower() for name in source.columns}
    if conflicts := [name for name in new_cols if name.lower() in existing_cols]:
        raise SchemaMismatch(f"the source already has {', '.join(conflicts)}")


def _with_row_identity(source: DataFrame, scale_factor: int) -> DataFrame:
    """Wrap each source row in a `row` struct and assign it a unique `identity`.

    Duplicates are numbered by a window that reuses the shuffle that distributes the work. Heavy
    hitters would skew a single task, so they are counted instead, then repartitioned and expanded
    in chunks of about sqrt(count) rows.
    """
    row_hash = xxhash64(*map(hashable, source.schema))
    source_bytes, heavy_hitters = _estimate_size_and_skew(source, row_hash)
    num_tasks = estimate_task_count(source, source_bytes * scale_factor)

    def with_fingerprint(df: DataFrame) -> DataFrame:
        row = struct(*map(column, source.columns))
        return df.select(
            row_fingerprint(source.schema).alias("content"), row.alias("row")
        )

    occurrence = (
        row_number().over(Window.partitionBy("content").orderBy(lit(0))).cast("long")
    )
    unskewed_df = with_fingerprint(
        source.filter(~row_hash.isin(heavy_hitters))
    ).repartition(num_tasks, "content")
    numbered_df = unskewed_df.withColumn("occurrence", occurrence)
    if heavy_hitters:
        count, start = col("count"), col("first")
        chunk_size = ceil(sqrt(count))
        numbered_df = numbered_df.unionByName(
            with_fingerprint(source.filter(row_hash.isin(heavy_hitters)))
            .groupBy("content")
            .agg(first("row").alias("row"), F.count(lit(1)).alias("count"))
            .withColumn(
                "first", explode(sequence(lit(1).cast("long"), count, chunk_size))
            )
            .repartition(num_tasks, "content", "first")
            .withColumn(
                "occurrence",
                explode(sequence(start, least(start + chunk_size - 1, count))),
            )
            .drop("count", "first")
        )
    return numbered_df.select(struct("content", "occurrence").alias("identity"), "row")


def _estimate_size_and_skew(
    source: DataFrame, row_hash: Column
) -> tuple[int, list[int]]:
    """Return the source's estimated JSON size in bytes and the hashes of its heavy hitters."""
    row_bytes = octet_length(to_json(struct(*map(column, source.columns))))
    sample_df = source.sample(fraction=SAMPLE_FRACTION, seed=0)
    sample_df = sample_df.select(row_hash.alias("hash"), row_bytes.alias("size"))
    stats = sample_df.rollup("hash").agg(
        F.count(lit(1)).alias("rows"), F.sum("size").alias("size")
    )
    filtered_stats = stats.filter(
        isnull("hash") | (col("rows") >= HEAVY_HITTER_MIN_SAMPLES)
    )
    top_rows = filtered_stats.orderBy(desc("rows"), "hash").take(1 + MAX_HEAVY_HITTERS)
    return int(top_rows[0].size / SAMPLE_FRACTION) if top_rows else 0, [
        row.hash for row in top_rows[1:]
    ]
