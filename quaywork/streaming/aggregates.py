"""Incrementally maintain tables of window totals and sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, trunc, window

from quaywork import catalog
from quaywork.sinks import tables
from quaywork.streaming.consumer import Batch, Consumer, OutputTable, cached


def maintain_window_totals(
    events_df: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    time: Column,
    length: str,
    **measures: Column,
) -> Consumer:
    """Maintain a table of the sums of `measures`, grouped by `window_start` and `keys`.

    Late events are never dropped. Spark's streaming aggregation would need unbounded state to
    guarantee that, so the table serves as the state instead. It is partitioned by `window_month`,
    and a batch reads and rewrites only the partitions that its events fall in.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    windowed_df = events_df.select(
        window(time, length)["start"].alias("window_start"),
        *keys,
        *(measure.alias(name) for name, measure in measures.items()),
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("window_start", *keys).agg(*sum_exprs)
        return totals_df.withColumn("window_month", trunc("window_start", "month"))

    def process_batch(batch: Batch) -> None:
        with cached(aggregate_totals(batch.rows)) as batch_totals_df:
            months = tables.collect_partitions(batch_totals_df, ["window_month"])
            existing_df = tables.read(batch_totals_df.sparkSession, table)
            affected_df = tables.filter_partitions(
                existing_df, ["window_month"], months
            )
            batch.replace(
                aggregate_totals(affected_df.unionByName(batch_totals_df)),
                table,
                partitions=months,
            )

    outputs = [
        OutputTable(table, aggregate_totals(windowed_df).schema, ["window_month"])
    ]
    return Consumer(windowed_df, process_batch, checkpoint, outputs)


def maintain_sessions(
    events_df: DataFrame,
    table: str,
    checkpoint: str,
    key: str,
    time: str,
    gap: str,
    **measures: Column,
) -> Consumer:
    """Maintain a table of sessions per key, with `first_at`, `last_at` and the sums of `measures`.

    A session ends only after inactivity longer than `gap`, and a late event may merge two sessions.
    Spark's session window would either need a watermark that drops such events, or retain and emit
    every session ever seen. The table serves as the state instead. It is partitioned by session end
    date, and a batch rewrites only the partitions from its earliest event time minus `gap` onward.
    """
    sum_columns = list(measures)
    spans_df = events_df.select(
        key,
        col(time).alias("first_at"),
        col(time).alias("last_at"),
        *(measure.alias(name) for name, measure in measures.items()),
    )

    def process_batch(batch: Batch) -> None:
        spark = batch.rows.sparkSession
        # Events in the same tumbling window of length `gap` always share a session. Aggregating
        # them before the shuffle leaves only a few rows per day, even for a hot key.
        with cached(
            _aggregate_spans(batch.rows, key, window("first_at", gap), sum_columns)
        ) as batch_spans_df:
            lower_bound = F.min("first_at") - expr(f"INTERVAL {gap}")
            (first_day,) = batch_spans_df.agg(
                lower_bound.cast("date").cast("string")
            ).first()
            if first_day is None:
                return
            existing_days = map(
                catalog.partition_of, catalog.partition_folders(spark, table)
            )
            affected_days = [day for day in existing_days if day >= (first_day,)]
            existing_df = tables.filter_partitions(
                tables.read(spark, table), ["last_date"], affected_days
            )
            merged_df = _sessionize(
                existing_df.drop("last_date").unionByName(batch_spans_df),
                key,
                gap,
                sum_columns,
            )
            batch.replace(merged_df, table, partitions=affected_days)

    outputs = [
        OutputTable(
            table, _sessionize(spans_df, key, gap, sum_columns).schema, ["last_date"]
        )
    ]
    return Consumer(spans_df, process_batch, checkpoint, outputs)


def _sessionize(
    spans_df: DataFrame, key: str, gap: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most `gap` apart."""
    key_window = Window.partitionBy(key).orderBy("first_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") - previous_end > expr(f"INTERVAL {gap}")
    numbered_df = spans_df.withColumn("starts", is_new_session).withColumn(
        "session", count_if("starts").over(key_window)
    )
    sessions_df = _aggregate_spans(numbered_df, key, col("session"), sum_columns)
    return sessions_df.withColumn("last_date", col("last_at").cast("date"))


def _aggregate_spans(
    spans_df: DataFrame, key: str, group: Column, sum_columns: Sequence[str]
) -> DataFrame:
    """Aggregate spans into one span per key and group."""
    return (
        spans_df.groupBy(key, group.alias("_group"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("_group")
    )
