"""Streaming jobs that ingest risk results, upsert the latest values and aggregate by desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from quaywork.feed.messages import event_time, read_feed_stream, with_publish_date
from quaywork.functions.casts import decode_utf8
from quaywork.risk.results import PLAIN_LINE_FORMAT, RESULT_COLUMNS, RESULT_KEY
from quaywork.sinks import tables
from quaywork.streaming.archive import filter_new_records
from quaywork.streaming.consumer import Batch, Consumer, OutputTable, cached
from quaywork.streaming.latest import DEFAULT_COMPACTION_INTERVAL, track_latest_records
from quaywork.workspace import Workspace

SUBSCRIPTION = "pnl_results"

DESK_TOTALS_SCHEMA = (
    "desk STRING, run_date DATE, message_count BIGINT, total_pl DOUBLE, worst_pl DOUBLE"
)

DEFAULT_SHARDS = 8

# Shard a job's scenarios in ranges of 2^12, so a batch touches few shards but a large job spans many.
_SHARD_RUN_BITS = 12


def parse_results(stream: DataFrame) -> DataFrame:
    """Parse result payloads into typed columns and add a `status`.

    The status is `loaded` for valid records, otherwise `not_utf8` or `bad_number`.
    """
    lines_df = stream.filter(col("sub_name") == SUBSCRIPTION).withColumn(
        "line_text", decode_utf8(col("payload"))
    )
    status = (
        when(isnull("line_text"), "not_utf8")
        .when(isnotnull("problem"), "bad_number")
        .otherwise("loaded")
    )
    return PLAIN_LINE_FORMAT.parse(lines_df).select(
        *stream.columns, status.alias("status"), "record.*"
    )


def load_results(
    stream: DataFrame, table: str, dead_letter_table: str, checkpoint: str
) -> Consumer:
    """Append valid results to `table` and raw invalid deliveries to `dead_letter_table`."""
    parsed_df = parse_results(stream)
    is_valid = col("status") == "loaded"

    def select_valid(df: DataFrame) -> DataFrame:
        return df.filter(is_valid).select("message_id", *RESULT_COLUMNS)

    def select_invalid(df: DataFrame) -> DataFrame:
        return df.filter(~is_valid).select(
            *stream.columns, col("status").alias("reason")
        )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append(select_valid(batch_df), table)
            batch.append(select_invalid(batch_df), dead_letter_table)

    outputs = [
        OutputTable(table, select_valid(parsed_df).schema),
        OutputTable(dead_letter_table, select_invalid(parsed_df).schema),
    ]
    return Consumer(parsed_df, process_batch, checkpoint, outputs)


def upsert_latest_results(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    shards: int = DEFAULT_SHARDS,
    compaction_interval: int = DEFAULT_COMPACTION_INTERVAL,
) -> Consumer:
    """Upsert the latest result by event time for each job and scenario.

    Updates are compacted into `shards` partitions (see `streaming.latest`). Use about one shard
    per expected gigabyte, and keep the shard count fixed for the lifetime of the table.
    """
    shard_hash = xxhash64("jobid", shiftright("scenarioid", _SHARD_RUN_BITS))
    updates_df = (
        parse_results(stream)
        .filter(
            (col("status") == "loaded") & (col("jobid") != "") & isnotnull("scenarioid")
        )
        .select(*RESULT_COLUMNS, event_time().alias("event_time"), "message_id")
        .withColumn("shard", pmod(shard_hash, lit(shards)))
    )
    merge_keys = [*RESULT_KEY, "shard"]
    order_by = ["event_time", "message_id"]
    return track_latest_records(
        updates_df,
        table,
        checkpoint,
        merge_keys,
        order_by,
        partition_by=["shard"],
        fold_every=compaction_interval,
    )


def aggregate_desk_totals(
    stream: DataFrame,
    runs_table: str,
    books_table: str,
    dedup_table: str,
    totals_table: str,
    checkpoint: str,
) -> Consumer:
    """Maintain running totals per desk and business day, counting each message once.

    `runs_table` and `books_table` are the job and book lookup tables. `dedup_table` stores the
    messages already aggregated, so redeliveries are deduplicated no matter how late they arrive.
    """
    total_pl = col("migration_pl") + col("default_pl")
    results_df = (
        with_publish_date(parse_results(stream))
        .filter((col("status") == "loaded") & total_pl.isNotNull())
        .select("message_id", "jobid", total_pl.alias("total_pl"), "publish_date")
    )

    def process_batch(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        with cached(
            filter_new_records(batch.rows, dedup_table, "message_id", "publish_date")
        ) as new_df:
            job_totals_df = new_df.groupBy("jobid").agg(
                count(lit(1)).alias("message_count"),
                F.sum("total_pl").alias("total_pl"),
                F.min("total_pl").alias("worst_pl"),
            )
            metrics_df = (
                job_totals_df.join(tables.read(spark, runs_table), "jobid", "left")
                .join(tables.read(spark, books_table), "book_id", "left")
                .select("desk", "run_date", "message_count", "total_pl", "worst_pl")
            )
            group_keys = ["desk", "run_date"]
            batch.accumulate(
                metrics_df,
                totals_table,
                group_keys,
                message_count=F.sum,
                total_pl=F.sum,
                worst_pl=F.min,
            )
            # Append last: once these messages are stored, recomputing new_df would filter them out.
            batch.append(new_df, dedup_table)

    outputs = [
        OutputTable(dedup_table, results_df.schema, ["publish_date"]),
        OutputTable(totals_table, DESK_TOTALS_SCHEMA),
    ]
    return Consumer(results_df, process_batch, checkpoint, outputs)


def stream_pnl_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's results into a typed table and a dead-letter table; return their union."""
    workspace = Workspace.create(spark)
    results_table = workspace.table("results")
    dead_letter_table = workspace.table("dead_letters")
    load_results(
        read_feed_stream(spark, data_dir),
        results_table,
        dead_letter_table,
        workspace.path("position"),
    ).drain()
    valid_df = tables.read(spark, results_table).withColumn("status", lit("loaded"))
    invalid_df = tables.read(spark, dead_letter_table).select(
        "message_id", col("reason").alias("status")
    )
    return invalid_df.unionByName(valid_df, allowMissingColumns=True)


def stream_pnl_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's results into a table and return the latest per job and scenario."""
    workspace = Workspace.create(spark)
    latest_table = workspace.table("latest_results")
    upsert_latest_results(
        read_feed_stream(spark, data_dir), latest_table, workspace.path("position")
    ).drain()
    return tables.read(spark, latest_table).drop("shard")


def stream_desk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's results and return totals per desk and business day."""
    workspace = Workspace.create(spark).attach(data_dir, "risk_runs", "risk_books")
    table_names = map(
        workspace.table, ["risk_runs", "risk_books", "counted_results", "desk_totals"]
    )
    aggregate_desk_totals(
        read_feed_stream(spark, data_dir), *table_names, workspace.path("position")
    ).drain()
    return tables.read(spark, workspace.table("desk_totals"))
