"""Archive a stream's messages to a table, with or without deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from quaywork.operators.transforms import Transform, apply_transform
from quaywork.sinks import tables
from quaywork.sizing import is_broadcastable
from quaywork.streaming.consumer import BATCH_COLUMN, Batch, Consumer, OutputTable


def append_deliveries(
    stream_df: DataFrame,
    table: str,
    checkpoint: str,
    transform: Transform | None = None,
) -> Consumer:
    """Append every delivered message to a table, applying `transform` first if provided.

    A new table is partitioned by `stream_batch`, so the cost per batch does not grow with history.
    """
    if transform is not None:
        stream_df = apply_transform(stream_df, transform)

    def process_batch(batch: Batch) -> None:
        batch.append(batch.rows, table)

    schema = stream_df.withColumn(BATCH_COLUMN, lit("")).schema
    return Consumer(
        stream_df,
        process_batch,
        checkpoint,
        [OutputTable(table, schema, [BATCH_COLUMN])],
    )


def filter_new_records(
    df: DataFrame, table: str, key: str, date_column: str
) -> DataFrame:
    """Return one row for each `key` that is not yet in a table partitioned by `date_column`.

    Deduplicating against the table handles arbitrarily late redeliveries without unbounded
    streaming state. All deliveries of a message share the same `date_column` value, so only the
    key column of the partitions present in `df` is read.
    """
    existing_df = tables.read(df.sparkSession, table)
    existing_df = tables.filter_partitions(
        existing_df, [date_column], tables.collect_partitions(df, [date_column])
    )
    existing_keys_df = existing_df.select(key)
    incoming_keys_df = df.select(key).distinct()
    if is_broadcastable(incoming_keys_df) and not is_broadcastable(existing_keys_df):
        # An anti join can only broadcast its right side. Prefilter to avoid shuffling whole partitions.
        existing_keys_df = existing_keys_df.join(
            broadcast(incoming_keys_df), key, "left_semi"
        )
    return df.dropDuplicates([key]).join(existing_keys_df, key, "left_anti")


def archive_exactly_once(
    stream_df: DataFrame, table: str, checkpoint: str, key: str, date_column: str
) -> Consumer:
    """Deduplicate an at-least-once stream and append it to a table partitioned by `date_column`."""

    def process_batch(batch: Batch) -> None:
        batch.append(filter_new_records(batch.rows, table, key, date_column), table)

    return Consumer(
        stream_df,
        process_batch,
        checkpoint,
        [OutputTable(table, stream_df.schema, [date_column])],
    )


def backfill(df: DataFrame, table: str, key: str, date_column: str) -> int:
    """Idempotently backfill an `archive_exactly_once` table. The data may overlap the stream."""
    tables.create(df.sparkSession, table, df.schema, [date_column])
    return tables.append(filter_new_records(df, table, key, date_column), table)
