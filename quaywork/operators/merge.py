"""Merge rows into tables by key. Rewrites use `tables.replace`, so a failure leaves data intact.

For a partitioned table, `replace_keys`, `upsert` and `keep_latest` rewrite only the partitions that
contain or receive a changed key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from quaywork import catalog
from quaywork.catalog import Partition, column
from quaywork.operators.skew import null_safe_join, get_latest_per_key, join_lookup
from quaywork.schemas import conform_to_schema
from quaywork.sinks import tables
from quaywork.workspace import materialize


def replace_keys(df: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Delete all target rows whose key occurs in `df`, then insert `df`. Matching is null-safe.

    This is idempotent. `df` is evaluated several times, so it should be materialized or cached
    first.
    """
    target, partitions = _find_affected_rows(df, table, keys)
    _overwrite_keys(df, table, keys, target, partitions)


def upsert(
    changes: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest change per key, by `order_by`, replacing all target rows with that key.

    Returns the changed keys with their `action`: `updated`, or `inserted` if the key is new.
    """
    target = tables.read(changes.sparkSession, table)
    order_only_cols = [name for name in order_by if name not in target.columns]
    latest = materialize(
        get_latest_per_key(changes, keys, order_by).drop(*order_only_cols)
    )
    changed_keys = latest.select(*keys)
    partition_cols = catalog.get_table_layout(
        changes.sparkSession, table
    ).partition_columns
    # Find the existing keys and their partitions in a single scan.
    candidates = _candidates(latest, table, keys).select(
        *dict.fromkeys([*keys, *partition_cols])
    )
    matches = materialize(
        join_lookup(candidates, changed_keys, keys, "left_semi").distinct()
    )
    partitions = None
    if partition_cols:
        partitions = tables.collect_partitions(
            matches.union(latest.select(matches.columns)), partition_cols
        )
        target = tables.filter_partitions(target, partition_cols, partitions)
    _overwrite_keys(latest, table, keys, target, partitions)
    updated = matches.select(*keys).distinct()
    inserted = null_safe_join(changed_keys, updated, keys, "left_anti").withColumn(
        "action", lit("inserted")
    )
    return updated.withColumn("action", lit("updated")).unionByName(inserted)


def keep_latest(
    df: DataFrame, table: str, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Merge `df` into a table, keeping the row with the greatest `order_by` values for each key.

    Rows that are no newer than the target row are dropped first and trigger no rewrite, so
    out-of-order and duplicate deliveries are safe.
    """
    tables.create(df.sparkSession, table, df.schema)
    version = struct(*map(column, order_by))
    incoming_keys = df.select(*keys).distinct()
    matches = join_lookup(
        _candidates(df, table, keys), incoming_keys, keys, "left_semi"
    )
    target_versions = matches.select(*keys, version.alias("_stored"))
    joined = null_safe_join(
        get_latest_per_key(df, keys, order_by), target_versions, keys, "left"
    )
    is_newer = isnull("_stored") | (version > col("_stored"))
    updates = materialize(joined.filter(is_newer).drop("_stored"))
    if not updates.isEmpty():
        replace_keys(updates, table, keys)


def synchronize(
    source: DataFrame, table: str, keys: Sequence[str], changed_at: Column
) -> DataFrame:
    """Sync a table to one row per source key, updating a row only if the source's is newer.

    Keys must be non-null, and rows sharing a key are assumed to be duplicates. Returns every key
    from either side with its `action`: `inserted`, `deleted`, `updated` or `kept`. Only keys and
    timestamps are compared, and the table is not rewritten if it needs no changes.
    """
    target = tables.read(source.sparkSession, table)
    source = conform_to_schema(source, target.schema, exact=True)

    def summarize_keys(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            count(lit(1)).alias(f"{prefix}_rows"),
            F.max(changed_at).alias(f"{prefix}_at"),
        )

    action = (
        when(col("stored_rows").isNull(), "inserted")
        .when(col("source_rows").isNull(), "deleted")
        .when(col("source_at") > col("stored_at"), "updated")
        .otherwise("kept")
    )
    joined = summarize_keys(source, "source").join(
        summarize_keys(target, "stored"), list(keys), "full"
    )
    actions = materialize(joined.select(*keys, action.alias("action"), "stored_rows"))
    changed = actions.filter((col("action") != "kept") | (col("stored_rows") > 1))

    def filter_by_action(df: DataFrame, *action_names: str) -> DataFrame:
        matching_keys = changed.filter(col("action").isin(*action_names)).select(*keys)
        return join_lookup(df, matching_keys, keys, "left_semi")

    if not changed.isEmpty():
        updates = filter_by_action(source, "inserted", "updated").unionByName(
            filter_by_action(target, "kept")
        )
        unchanged = join_lookup(target, changed.select(*keys), keys, "left_anti")
        tables.replace(unchanged.unionByName(updates.dropDuplicates(list(keys))), table)
    return actions.drop("stored_rows")


def record_history(snapshot: DataFrame, table: str, snapshot_id: int) -> None:
    """Record a numbered snapshot in a history table that keeps every row version (SCD Type 2).

    A version is valid from snapshot `valid_from` (inclusive) to `valid_to` (exclusive), which is
    null for current versions. The table is partitioned by `valid_to`, so previously closed versions
    are never reread. Snapshot IDs must increase. Duplicate rows count once, and recording a
    snapshot is idempotent.
    """
    spark = snapshot.sparkSession
    validity = {"valid_from": lit(snapshot_id), "valid_to": lit(None).cast("int")}
    tables.create(spark, table, snapshot.withColumns(validity).schema, ["valid_to"])
    partitions = {(None,), (str(snapshot_id),)}
    existing = tables.filter_partitions(
        tables.read(spark, table), ["valid_to"], partitions
    )

    # Close each existing version unless the snapshot contains an identical row.
    combined = existing.withColumn("valid_to", lit(snapshot_id)).unionByName(
        snapshot.withColumns(validity)
    )
    versions = combined.groupBy(*map(column, snapshot.columns)).agg(
        F.min("valid_from").alias("valid_from"),
        when(bool_and(isnotnull("valid_to")), snapshot_id).alias("valid_to"),
    )
    tables.replace(versions, table, partitions=partitions)


def deduplicate(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate a table and return each distinct row with its original count in `copies`."""
    target = tables.read(spark, table)
    counts = target.groupBy(*map(column, target.columns)).agg(
        count(lit(1)).alias("copies")
    )
    counts = materialize(counts)
    if not counts.filter(col("copies") > 1).isEmpty():
        tables.replace(counts.drop("copies"), table)
    return counts


def _overwrite_keys(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    target: DataFrame,
    partitions: set[Partition] | None,
) -> None:
    unchanged = join_lookup(target, df.select(*keys).distinct(), keys, "left_anti")
    merged = unchanged.unionByName(conform_to_schema(df, target.schema))
    tables.replace(merged, table, partitions=partitions, exact=False)


def _candidates(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Read the target table, pruning partitions that cannot contain a key from `df`."""
    target = tables.read(df.sparkSession, table)
    partition_keys = [
        c
        for c in catalog.get_table_layout(df.sparkSession, table).partition_columns
        if c in keys
    ]
    if not partition_keys:
        return target
    return tables.filter_partitions(
        target, partition_keys, tables.collect_partitions(df, partition_keys)
    )


def _find_affected_rows(
    df: DataFrame, table: str, keys: Sequence[str]
) -> tuple[DataFrame, set[Partition] | None]:
    """Return the target rows to rewrite and their partitions (None if unpartitioned)."""
    spark = df.sparkSession
    tables.create(spark, table, df.schema)
    target = tables.read(spark, table)
    partition_cols = catalog.get_table_layout(spark, table).partition_columns
    if not partition_cols:
        return target, None
    partitions = tables.collect_partitions(df, partition_cols)
    if not set(partition_cols) <= set(keys):
        matches = join_lookup(target, df.select(*keys).distinct(), keys, "left_semi")
        partitions |= tables.collect_partitions(matches, partition_cols)
    return tables.filter_partitions(target, partition_cols, partitions), partitions
