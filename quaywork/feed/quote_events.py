"""Match streaming quote requests to their responses, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, isnotnull, lit

from quaywork.feed.messages import event_time, read_feed_stream
from quaywork.functions.casts import parse_json_object, decode_utf8
from quaywork.functions.fields import once
from quaywork.functions.times import microseconds_between
from quaywork.operators.asof import asof_join_forward
from quaywork.operators.merge import replace_keys
from quaywork.operators.skew import join_lookup
from quaywork.sinks import tables
from quaywork.streaming.archive import filter_new_records
from quaywork.streaming.consumer import Batch, Consumer, OutputTable, cached
from quaywork.workspace import Workspace

SUBSCRIPTION = "quote_events"
REQUEST_KIND = "requested"
RESPONSE_KINDS = ("priced", "declined")
RESPONSE_TIMEOUT = "10 minutes"

LATENCY_SCHEMA = (
    "request_id BIGINT, quote_id BIGINT, requested_at TIMESTAMP_NTZ, outcome STRING, "
    "latency_us BIGINT, event_date DATE"
)


def parse_events(stream: DataFrame) -> DataFrame:
    """Parse quote requests and responses, dropping other events and malformed payloads."""
    event = parse_json_object(
        decode_utf8(col("payload")), "quote_id BIGINT, kind STRING"
    )
    return (
        stream.filter(col("sub_name") == SUBSCRIPTION)
        .withColumn("event", once(event))
        .select(
            "message_id",
            "event.quote_id",
            "event.kind",
            event_time().alias("event_time"),
        )
        .filter(isnotnull("quote_id") & col("kind").isin(REQUEST_KIND, *RESPONSE_KINDS))
        .withColumn("event_date", col("event_time").cast("date"))
    )


def compute_latencies(events_df: DataFrame) -> DataFrame:
    """Return each request with the outcome and latency of its first response within the timeout.

    `events_df` must already be deduplicated.
    """
    is_request = col("kind") == REQUEST_KIND
    requests_df = events_df.filter(is_request)
    responses_df = events_df.filter(~is_request)
    matched_df = asof_join_forward(
        requests_df,
        responses_df,
        "quote_id",
        "event_time",
        RESPONSE_TIMEOUT,
        ["message_id", "kind"],
    )
    return matched_df.select(
        col("message_id").alias("request_id"),
        "quote_id",
        col("event_time").alias("requested_at"),
        coalesce("answer.kind", lit("unanswered")).alias("outcome"),
        microseconds_between(col("event_time"), col("answer.event_time")).alias(
            "latency_us"
        ),
        "event_date",
    )


def match_responses(
    stream: DataFrame, history_table: str, table: str, checkpoint: str
) -> Consumer:
    """Upsert one row per request into `table`, updating it when a late response arrives.

    A stream-stream join would have to drop late events and would pair every request for a quote
    with every response. Instead, events are appended to the date-partitioned `history_table`, and
    each micro-batch recomputes matches only for the affected quotes and dates.
    """
    events_df = parse_events(stream)
    event_ts = col("event_time")
    timeout = expr(f"INTERVAL {RESPONSE_TIMEOUT}")

    def collect_date_partitions(df: DataFrame, *timestamps: Column) -> set:
        dates = explode(array(*(ts.cast("date") for ts in timestamps))).alias(
            "event_date"
        )
        return tables.collect_partitions(df.select(dates), ["event_date"])

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append(
                filter_new_records(batch_df, history_table, "message_id", "event_date"),
                history_table,
            )
            # A request just before midnight may get its response the next day.
            write_partitions = collect_date_partitions(
                batch_df, event_ts - timeout, event_ts
            )
            read_partitions = write_partitions | collect_date_partitions(
                batch_df, event_ts + expr("INTERVAL 1 DAY")
            )
            history_df = tables.read(batch_df.sparkSession, history_table)
            history_df = tables.filter_partitions(
                history_df, ["event_date"], read_partitions
            )
            quote_ids_df = batch_df.select("quote_id").distinct()
            latencies_df = compute_latencies(
                join_lookup(history_df, quote_ids_df, ["quote_id"], "left_semi")
            )
            with cached(
                tables.filter_partitions(latencies_df, ["event_date"], write_partitions)
            ) as updates_df:
                replace_keys(updates_df, table, ["request_id", "event_date"])

    outputs = [
        OutputTable(history_table, events_df.schema, ["event_date"]),
        OutputTable(table, LATENCY_SCHEMA, ["event_date"]),
    ]
    return Consumer(events_df, process_batch, checkpoint, outputs)


def stream_quote_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's quote events and return every request with its outcome and latency."""
    workspace = Workspace.create(spark)
    history_table = workspace.table("quote_events")
    table = workspace.table("quote_latency")
    match_responses(
        read_feed_stream(spark, data_dir),
        history_table,
        table,
        workspace.path("position"),
    ).drain()
    return tables.read(spark, table).drop("event_date")
