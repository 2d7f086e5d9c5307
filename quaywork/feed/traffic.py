"""Feed traffic metrics by subscription, hourly event-time window and publisher session.

Late data is never dropped, so there is no watermark. The streaming queries are stateless: all
aggregation state is stored in their output tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, octet_length, when

from quaywork.feed.messages import event_time, read_feed_stream
from quaywork.sinks import tables
from quaywork.streaming.aggregates import maintain_sessions, maintain_window_totals
from quaywork.streaming.archive import append_deliveries
from quaywork.streaming.consumer import Batch, Consumer, OutputTable
from quaywork.workspace import Workspace

WINDOW_DURATION = "1 hour"
LATENESS_THRESHOLD = "1 hour"
SESSION_GAP = "30 minutes"


def is_late() -> Column:
    """Check whether a message was published more than `LATENESS_THRESHOLD` after its event time."""
    return col("published_at") - event_time() > expr(f"INTERVAL {LATENESS_THRESHOLD}")


def count_subscriptions(stream: DataFrame, table: str, checkpoint: str) -> Consumer:
    """Maintain the delivery count, payload bytes and latest publish time per subscription."""
    metrics_df = stream.select(
        "sub_name",
        lit(1).cast("long").alias("deliveries"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        col("published_at").alias("last_published_at"),
    )
    aggregations = {
        "deliveries": F.sum,
        "payload_bytes": F.sum,
        "last_published_at": F.max,
    }

    def process_batch(batch: Batch) -> None:
        batch.accumulate(batch.rows, table, ["sub_name"], **aggregations)

    return Consumer(
        metrics_df, process_batch, checkpoint, [OutputTable(table, metrics_df.schema)]
    )


def count_windows(stream: DataFrame, table: str, checkpoint: str) -> Consumer:
    """Maintain on-time and late delivery counts per hourly window and subscription."""
    late = is_late()
    return maintain_window_totals(
        stream,
        table,
        checkpoint,
        keys=["sub_name"],
        time=event_time(),
        length=WINDOW_DURATION,
        on_time_count=when(~late, 1).otherwise(0),
        late_count=when(late, 1).otherwise(0),
        on_time_bytes=when(late, 0).otherwise(octet_length("payload")),
    )


def route_late_deliveries(stream: DataFrame, table: str, checkpoint: str) -> Consumer:
    """Append late deliveries, with all their columns, to a separate table."""
    return append_deliveries(stream.filter(is_late()), table, checkpoint)


def track_sessions(stream: DataFrame, table: str, checkpoint: str) -> Consumer:
    """Maintain session windows per publisher, including sessions that are still open."""
    return maintain_sessions(
        stream.filter(isnotnull("publisher")),
        table,
        checkpoint,
        key="publisher",
        time="published_at",
        gap=SESSION_GAP,
        deliveries=lit(1),
        payload_bytes=octet_length("payload"),
    )


def stream_subscription_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return delivery metrics per subscription."""
    workspace = Workspace.create(spark)
    counts_table = workspace.table("subscriptions")
    count_subscriptions(
        read_feed_stream(spark, data_dir), counts_table, workspace.path("position")
    ).drain()
    return tables.read(spark, counts_table)


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into hourly counts and a table of late deliveries; return the counts."""
    workspace = Workspace.create(spark)
    stream = read_feed_stream(spark, data_dir)
    counts_table = workspace.table("window_counts")
    count_windows(stream, counts_table, workspace.path("counts_position")).drain()
    route_late_deliveries(
        stream, workspace.table("late_deliveries"), workspace.path("late_position")
    ).drain()
    return tables.read(spark, counts_table).drop("window_month")


def stream_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a table of publisher sessions and return it."""
    workspace = Workspace.create(spark)
    sessions_table = workspace.table("sessions")
    track_sessions(
        read_feed_stream(spark, data_dir), sessions_table, workspace.path("position")
    ).drain()
    return tables.read(spark, sessions_table).drop("last_date")
