"""The delivery schema, shared helpers and batch jobs over the stored feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from quaywork.operators.profiling import estimate_distinct_counts, build_hll_sketches
from quaywork.operators.transforms import Record, map_rows
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table, get_table_path
from quaywork.sources.streams import read_messages
from quaywork.workspace import Workspace

FEED_TABLE = "feed_messages"

# One row per delivery. Rows with the same message_id are exact duplicates of a single message.
DELIVERY_SCHEMA = (
    "message_id BIGINT, sub_name STRING, published_at TIMESTAMP_NTZ, event_at TIMESTAMP_NTZ, "
    "publisher STRING, payload BINARY"
)

_ESCAPES = {
    byte: f"\\x{byte:02x}" for byte in range(256) if not 32 <= byte <= 126 or byte == 92
}


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries in `data_dir` as a streaming DataFrame."""
    return read_messages(spark, get_table_path(data_dir, FEED_TABLE), DELIVERY_SCHEMA)


def event_time() -> Column:
    """Return the publisher's event time, falling back to the broker's publish time."""
    return coalesce("event_at", "published_at")


def with_publish_date(deliveries_df: DataFrame) -> DataFrame:
    """Add `publish_date`, which is the same for all deliveries of a message."""
    return deliveries_df.withColumn("publish_date", col("published_at").cast("date"))


def printable(delivery: Record) -> Record:
    """Escape a payload reversibly, encoding `\\` and bytes outside printable ASCII as `\\xNN`."""
    payload = delivery["payload"]
    return {
        "message_id": delivery["message_id"],
        "printed": payload.decode("latin-1").translate(_ESCAPES),
        "is_utf8": payload.isascii()
        or payload.decode(errors="ignore").encode() == payload,
    }


def printed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's payload to log-safe text using `printable`."""
    deliveries_df = read_table(spark, data_dir, FEED_TABLE).select(
        "message_id", "payload"
    )
    return map_rows(
        deliveries_df, printable, "message_id BIGINT, printed STRING, is_utf8 BOOLEAN"
    )


def approx_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and estimate distinct messages and payloads per subscription and day.

    HLL sketches are stored per day. Rows with a null date are rollups across all days, computed
    by merging the daily sketches without rescanning the feed.
    """
    sketch_columns = {"approx_messages": "message_id", "approx_payloads": "payload"}
    group_keys = ["sub_name", "publish_date"]
    deliveries_df = with_publish_date(read_table(spark, data_dir, FEED_TABLE))
    sketches_df = build_hll_sketches(deliveries_df, group_keys, sketch_columns)
    stored_df = tables.read(
        spark, Workspace.create(spark).store("daily_summaries", sketches_df)
    )
    daily_df = estimate_distinct_counts(stored_df, group_keys, list(sketch_columns))
    overall_df = estimate_distinct_counts(stored_df, ["sub_name"], list(sketch_columns))
    combined_df = daily_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.withColumnRenamed("row_count", "deliveries")
