"""Result table maintenance: merge restatements, reload jobs, deduplicate and compact.

Merge targets are partitioned by `shard`, a hash of the job ID, so merges and reloads read and
rewrite only the shards of the affected jobs. Functions that take `data_dir` operate on a copy of
its result table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
)

from quaywork import catalog
from quaywork.functions.casts import finite_sum
from quaywork.operators import compaction, merge, skew
from quaywork.risk.results import RESULT_COLUMNS, RESULT_KEY, read_valid_lines
from quaywork.sinks import tables
from quaywork.sizing import estimate_size_bytes
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace, materialize

MIN_SHARDS = 8
SHARD_BYTES = 1024 * 1024 * 1024
_SHARDS_PROPERTY = "quaywork.shards"


def write_sharded_by_job(
    results: DataFrame, table: str, num_shards: int = MIN_SHARDS
) -> None:
    """Write a new result table with `num_shards` partitions. Use about one per expected GB."""
    spark = results.sparkSession
    tables.create(spark, table, f"{results.schema.toDDL()}, shard BIGINT", ["shard"])
    name = catalog.table_name(table)
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_SHARDS_PROPERTY}' = '{num_shards}')"
    )
    tables.append(_with_shard_columns(results, table)[0], table)


def merge_restatements(lines: DataFrame, table: str) -> DataFrame:
    """Upsert the latest landed line per job and scenario, replacing all rows with that key.

    Returns the merged table, with each row marked `updated`, `inserted` or `kept`.
    """
    changes = lines.filter((col("jobid") != "") & col("scenarioid").isNotNull())
    changes, shard_cols = _with_shard_columns(changes, table)
    order_by = ["drop_date", "file_name", "line_no"]
    actions = merge.upsert(changes, table, [*RESULT_KEY, *shard_cols], order_by).drop(
        *shard_cols
    )
    merged = tables.read(lines.sparkSession, table).drop(*shard_cols)
    return skew.join_lookup(merged, actions, RESULT_KEY, "left").fillna(
        {"action": "kept"}
    )


def reload_jobs(lines: DataFrame, table: str) -> DataFrame:
    """Replace all existing rows of each landed job with its deduplicated landed rows.

    Returns one row per job, marked `replaced`, `added` or `kept`, with before and after row counts.
    """
    spark = lines.sparkSession
    existing = tables.read(spark, table)
    grouped = lines.filter(col("jobid") != "").groupBy(*RESULT_COLUMNS)
    landed, shard_cols = _with_shard_columns(
        grouped.agg(F.max("drop_date").alias("drop_date")), table
    )
    landed = materialize(landed.select(existing.columns))
    counts_before = materialize(existing.groupBy("jobid").count())
    merge.replace_keys(landed, table, ["jobid", *shard_cols])
    combined = (
        tables.read(spark, table)
        .withColumn("stored", lit(True))
        .unionByName(counts_before, allowMissingColumns=True)
        .unionByName(
            landed.select("jobid", lit(True).alias("landed")), allowMissingColumns=True
        )
    )
    job_stats = combined.groupBy("jobid").agg(
        (count("landed") > 0).alias("landed"),
        coalesce(F.sum("count"), lit(0)).alias("rows_before"),
        count("stored").alias("rows_after"),
        finite_sum(col("migration_pl")).alias("migration_sum"),
    )
    action = when(~col("landed"), "kept").when(col("rows_before") > 0, "replaced")
    action = action.otherwise("added").alias("action")
    return job_stats.select(
        "jobid", action, "rows_before", "rows_after", "migration_sum"
    )


def deduplicate_results(spark: SparkSession, table: str) -> DataFrame:
    """Remove exact duplicate rows from the table in place.

    Returns the distinct rows with `copies` (original occurrence count) and `key_versions`
    (distinct rows per job and scenario). A `key_versions` above 1 indicates conflicting amounts.
    """
    deduped = merge.deduplicate(spark, table)
    versions = deduped.groupBy(*RESULT_KEY).agg(count(lit(1)).alias("key_versions"))
    conflicts = materialize(versions.filter(col("key_versions") > 1))
    return skew.join_lookup(deduped, conflicts, RESULT_KEY, "left").fillna(
        {"key_versions": 1}
    )


def compact_daily_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Compact a table of landed results partitioned by `drop_date`; return daily statistics."""
    compaction.compact(spark, table)
    file_counts = compaction.get_partition_file_stats(spark, table).select(
        col("partition")[0].cast("date").alias("drop_date"),
        col("files").alias("files_after"),
    )
    by_date = tables.read(spark, table).groupBy("drop_date")
    return by_date.agg(
        count(lit(1)).alias("row_count"),
        count_distinct("jobid").alias("job_count"),
        F.sum("migration_pl").alias("migration_sum"),
        count_distinct("file_name").alias("source_files"),
    ).join(file_counts, "drop_date")


def compute_job_totals(results: DataFrame) -> DataFrame:
    """Return each job's row count, non-null `default_pl` count and sums of finite P&L amounts."""
    return results.groupBy("jobid").agg(
        count(lit(1)).alias("row_count"),
        count("default_pl").alias("default_count"),
        finite_sum(col("migration_pl")).alias("migration_sum"),
        finite_sum(col("default_pl")).alias("default_sum"),
    )


def pnl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed lines into the result table; see `merge_restatements`."""
    return merge_restatements(
        read_valid_lines(spark, data_dir), _create_sharded_copy(spark, data_dir)
    )


def pnl_replace_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed jobs in the result table; see `reload_jobs`."""
    return reload_jobs(
        read_valid_lines(spark, data_dir), _create_sharded_copy(spark, data_dir)
    )


def pnl_dedup_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the result table after repeated appends; see `deduplicate_results`."""
    return deduplicate_results(spark, _create_working_copy(spark, data_dir))


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the result table with the valid landed lines, and return its rows."""
    table = _create_working_copy(spark, data_dir)
    tables.replace(read_valid_lines(spark, data_dir).select(*RESULT_COLUMNS), table)
    return tables.read(spark, table)


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    return Workspace.create(spark).store(
        "results", read_table(spark, data_dir, "scenario_pnl")
    )


def _create_sharded_copy(spark: SparkSession, data_dir: str) -> str:
    table = Workspace.create(spark).table("results")
    results = read_table(spark, data_dir, "scenario_pnl")
    write_sharded_by_job(
        results, table, max(MIN_SHARDS, estimate_size_bytes(results) // SHARD_BYTES)
    )
    return table


def _with_shard_columns(df: DataFrame, table: str) -> tuple[DataFrame, list[str]]:
    """Add `shard` if `write_sharded_by_job` created `table`; return `df` and added column names."""
    num_shards = catalog.get_table_layout(df.sparkSession, table).properties.get(
        _SHARDS_PROPERTY
    )
    if num_shards is None:
        return df, []
    return df.withColumn("shard", pmod(xxhash64("jobid"), lit(int(num_shards)))), [
        "shard"
    ]
