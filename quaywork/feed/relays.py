"""Ingest the raw feed into tables without decoding payloads, and report delivery metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    map_keys,
    octet_length,
    sha2,
)

from quaywork.feed.messages import read_feed_stream, with_publish_date
from quaywork.operators.transforms import PassThrough
from quaywork.sinks import tables
from quaywork.streaming import archive
from quaywork.streaming.consumer import BATCH_COLUMN, Consumer
from quaywork.workspace import Workspace

# A data directory is static, so a listener reading it only needs a short timeout.
STORED_FEED_TIMEOUT_SECONDS = 0.2


def record_run(stream: DataFrame, table: str, checkpoint: str, run_no: int) -> Consumer:
    """Append deliveries not acknowledged by an earlier run, tagged with `run_no`."""
    return archive.append_deliveries(
        stream.withColumn("run_no", lit(run_no)), table, checkpoint
    )


def archive_messages(stream: DataFrame, table: str, checkpoint: str) -> Consumer:
    """Append messages not already in the archive, with `loaded_by` set to `stream`."""
    tagged_df = with_publish_date(stream).withColumn("loaded_by", lit("stream"))
    return archive.archive_exactly_once(
        tagged_df, table, checkpoint, "message_id", "publish_date"
    )


def backfill_messages(deliveries_df: DataFrame, table: str) -> int:
    """Append stored messages not already in the archive, with `loaded_by` set to `backfill`."""
    tagged_df = with_publish_date(deliveries_df).withColumn(
        "loaded_by", lit("backfill")
    )
    return archive.backfill(tagged_df, table, "message_id", "publish_date")


def archive_counts(messages_df: DataFrame) -> DataFrame:
    """Count backfilled and streamed messages per publish date and subscription."""
    return messages_df.groupBy("publish_date", "sub_name").agg(
        count_if(col("loaded_by") == "backfill").alias("from_backfill"),
        count_if(col("loaded_by") == "stream").alias("from_stream"),
    )


def build_receipts(deliveries_df: DataFrame, *columns: str) -> DataFrame:
    """Select each delivery's identifying columns, followed by `columns`.

    `columns` may include `payload_bytes` and `payload_sha256`, the payload's length and digest.
    """
    payload_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_sha256": sha2("payload", 256),
    }
    enriched_df = deliveries_df.withColumns(payload_columns)
    return enriched_df.select("message_id", "sub_name", "published_at", *columns)


def listener_report(
    deliveries_df: DataFrame, received_by_run: Mapping[int, bool]
) -> DataFrame:
    """Summarize deliveries per run and subscription.

    `received_by_run` maps each run number to the return value of `listen`.
    """
    received_map = create_map(
        *(lit(item) for pair in received_by_run.items() for item in pair)
    )
    counts_df = deliveries_df.groupBy("run_no", "sub_name").agg(
        count(lit(1)).alias("deliveries"),
        count_distinct("message_id").alias("messages"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    all_keys_df = deliveries_df.select("sub_name").distinct()
    all_keys_df = all_keys_df.withColumn("run_no", explode(map_keys(received_map)))
    report_df = all_keys_df.join(counts_df, ["run_no", "sub_name"], "left").fillna(0)
    return report_df.withColumn("timed_out", ~received_map[col("run_no")])


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table and return all stored deliveries unchanged."""
    workspace = Workspace.create(spark)
    sink = workspace.table("deliveries")
    archive.append_deliveries(
        read_feed_stream(spark, data_dir), sink, workspace.path("position")
    ).drain()
    return tables.read(spark, sink).drop(BATCH_COLUMN)


def stream_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through a transform with lifecycle hooks; return a receipt per delivery."""
    workspace = Workspace.create(spark)
    stream = read_feed_stream(spark, data_dir)
    sink = workspace.table("deliveries")
    archive.append_deliveries(
        stream, sink, workspace.path("position"), PassThrough()
    ).drain()
    return build_receipts(tables.read(spark, sink), "payload_bytes", "payload_sha256")


def stream_bounded_drain(
    spark: SparkSession, data_dir: str, timeout: float = STORED_FEED_TIMEOUT_SECONDS
) -> DataFrame:
    """Listen twice with the same checkpoint: the first run drains the feed, the second times out."""
    workspace = Workspace.create(spark)
    stream = read_feed_stream(spark, data_dir)
    sink = workspace.table("deliveries")
    received_by_run = {
        run_no: record_run(stream, sink, workspace.path("position"), run_no).listen(
            timeout
        )
        for run_no in (1, 2)
    }
    return listener_report(tables.read(spark, sink), received_by_run)
