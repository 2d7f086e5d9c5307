"""Maintain the latest row per key of a stream, at a per-batch cost that scales with batch size.

Each batch only appends its own latest rows to `<table>_changes`. These are periodically compacted
into `<table>_base`, rewriting the partitions that get an insert or update. `<table>` itself is a
view that merges the two, so it is up to date after every batch. Every step is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaywork.catalog import identifier, table_name
from quaywork.operators.merge import keep_latest
from quaywork.operators.skew import get_latest_per_key
from quaywork.sinks import tables
from quaywork.streaming.consumer import Batch, Consumer, OutputTable

DEFAULT_COMPACTION_INTERVAL = 100


def track_latest_records(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    fold_every: int = DEFAULT_COMPACTION_INTERVAL,
) -> Consumer:
    """Keep the row with the greatest `order_by` per key. `keys` should include `partition_by`."""
    spark = stream.sparkSession
    base_table = f"{table}_base"
    changes_table = f"{table}_changes"
    if not tables.exists(spark, table):
        tables.create(spark, base_table, stream.schema, partition_by)
        tables.create(spark, changes_table, stream.schema)
        view_query = _build_current_rows_query(
            table_name(base_table),
            table_name(changes_table),
            stream.columns,
            keys,
            order_by,
        )
        spark.sql(f"CREATE VIEW {table_name(table)} AS {view_query}")

    def process_batch(batch: Batch) -> None:
        tables.append(get_latest_per_key(batch.rows, keys, order_by), changes_table)
        if (batch.number + 1) % fold_every == 0:
            pending_df = tables.read(batch.rows.sparkSession, changes_table)
            keep_latest(pending_df, base_table, keys, order_by)
            tables.replace(pending_df.limit(0), changes_table)

    outputs = [
        OutputTable(base_table, stream.schema, partition_by),
        OutputTable(changes_table, stream.schema),
    ]
    return Consumer(stream, process_batch, checkpoint, outputs)


def _build_current_rows_query(
    base_table: str,
    changes_table: str,
    columns: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> str:
    """Build a query for the latest row per key that re-aggregates only the keys with changes."""
    select_list, key_list, order_list = (
        ", ".join(map(identifier, names)) for names in (columns, keys, order_by)
    )
    join_condition = " AND ".join(
        f"b.{key} <=> c.{key}" for key in map(identifier, keys)
    )
    return f"""
        SELECT {select_list} FROM {base_table} b ANTI JOIN {changes_table} c ON {join_condition}
        UNION ALL
        SELECT latest.* FROM (
            SELECT max_by(struct({select_list}), struct({order_list})) AS latest
            FROM (
                SELECT {select_list} FROM {base_table} b SEMI JOIN {changes_table} c ON {join_condition}
                UNION ALL SELECT {select_list} FROM {changes_table}
            )
            GROUP BY {key_list}
        )"""
