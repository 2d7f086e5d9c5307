"""Copy tables, views and entire datasets, and reconcile copies against their source."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    inline,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
)

from quaywork import catalog
from quaywork.catalog import column
from quaywork.functions.draws import rand_range
from quaywork.functions.fingerprints import hashable, row_fingerprint, value_digest
from quaywork.schemas import conform_to_schema
from quaywork.sinks import tables
from quaywork.workspace import materialize

log = logging.getLogger(__name__)

_SAMPLING_STEPS = 2**32


def copy_table(
    spark: SparkSession,
    source: str,
    destination: str,
    default_project: str | None = None,
) -> int:
    """Overwrite the destination with a table or view and return the number of rows copied.

    A missing destination is created with the source's partitioning. An existing one must have the
    same columns and types, in any order, or `SchemaMismatch` is raised. If the copy fails, the
    existing rows remain readable.
    """
    source = catalog.resolve_name(source, default_project)
    destination = catalog.resolve_name(destination, default_project)
    partition_cols = (
        ()
        if tables.exists(spark, destination)
        else _get_partition_columns(spark, source)
    )
    row_count = tables.replace(
        tables.read(spark, source), destination, partition_by=partition_cols
    )
    log.info("copied %d rows from %s to %s", row_count, source, destination)
    return row_count


def copy_changed_partitions(source: DataFrame, destination: str) -> DataFrame:
    """Sync a partitioned table with `source`, overwriting only the partitions that differ.

    Each side is scanned once to compare row counts and checksums; only these are shuffled.
    Returns one row per partition with `source_rows` and an `action`: `unchanged`, `copied` or
    `emptied`.
    """
    spark = source.sparkSession
    destination_df = tables.read(spark, destination)
    partition_cols = list(
        catalog.get_table_layout(spark, destination).partition_columns
    )
    if not partition_cols:
        raise ValueError(f"{destination} has no partitions; use copy_table")
    source = conform_to_schema(source, destination_df.schema, exact=True)
    checksum = F.sum(
        xxhash64(row_fingerprint(destination_df.schema)).cast("decimal(20,0)")
    )

    def compute_partition_stats(df: DataFrame, side: str) -> DataFrame:
        stats = struct(count(lit(1)).alias("rows"), checksum.alias("checksum"))
        return df.groupBy(*partition_cols).agg(stats.alias(side))

    action = (
        when(F.max("source") == F.max("stored"), "unchanged")
        .when(count("source") == 0, "emptied")
        .otherwise("copied")
    )
    actions = materialize(
        compute_partition_stats(source, "source")
        .unionByName(
            compute_partition_stats(destination_df, "stored"), allowMissingColumns=True
        )
        .groupBy(*partition_cols)
        .agg(
            nvl(F.max("source.rows"), lit(0)).alias("source_rows"),
            action.alias("action"),
        )
    )
    if changed_partitions := tables.collect_partitions(
        actions.filter(col("action") != "unchanged"), partition_cols
    ):
        changed_df = tables.filter_partitions(
            source, partition_cols, changed_partitions
        )
        tables.replace(changed_df, destination, partitions=changed_partitions)
    return actions


def copy_dataset(
    spark: SparkSession,
    source: str,
    destination: str,
    table_names: Sequence[str] | None = None,
) -> DataFrame:
    """Copy tables (all by default) to another dataset under the same names and verify the copies.

    Returns `compute_column_stats` for each written table, with a `table_name` column. Raises
    `RuntimeError` if any table's statistics differ from its source's.
    """
    table_names = (
        catalog.list_tables(spark, source) if table_names is None else table_names
    )
    if not table_names:
        raise ValueError(f"no tables to copy from {source}")
    for name in table_names:
        copy_table(spark, f"{source}.{name}", f"{destination}.{name}")

    def compute_dataset_stats(dataset: str) -> DataFrame:
        table_stats = (
            compute_column_stats(tables.read(spark, f"{dataset}.{name}")).select(
                lit(name).alias("table_name"), "*"
            )
            for name in table_names
        )
        return reduce(DataFrame.unionByName, table_stats)

    destination_stats = materialize(compute_dataset_stats(destination))
    mismatch = (
        destination_stats.drop("column_no")
        .exceptAll(compute_dataset_stats(source).drop("column_no"))
        .first()
    )
    if mismatch is not None:
        raise RuntimeError(f"the copy differs from its source: {mismatch}")
    return destination_stats


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute each column's position, row count, null count and checksum in a single scan."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            count(lit(1)).alias("row_count"),
            count_if(column(field.name).isNull()).alias("null_count"),
            F.sum(xxhash64(hashable(field)).cast("decimal(20,0)")).alias("checksum"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def copy_sample(
    spark: SparkSession,
    source: str,
    destination: str,
    key: str,
    share: float,
    seed: int,
) -> int:
    """Overwrite the destination with all rows for a random fraction (`share`) of the source keys.

    Sampling depends only on the key and seed, so tables sampled the same way remain joinable.
    """
    bucket = rand_range(
        0, _SAMPLING_STEPS - 1, lit(str(seed)), column(key).cast("string")
    )
    sample_df = tables.read(spark, source).filter(bucket < share * _SAMPLING_STEPS)
    return tables.replace(sample_df, destination)


def reconcile_tables(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys where `replica` differs from `source`. Rows sharing a key must be duplicates.

    `status` is the first match among `missing`, `extra`, `changed` and `count_differs`.
    Values, including nested ones, are compared in full; null equals null and NaN equals NaN. Only
    a 64-bit digest of each value is shuffled.
    """
    value_cols = [name for name in source.columns if name not in keys]

    def aggregate_by_key(df: DataFrame, side: str) -> DataFrame:
        digests = (
            first(value_digest(source.schema[name])).alias(f"_{side}_{index}")
            for index, name in enumerate(value_cols)
        )
        return df.groupBy(*keys).agg(count(lit(1)).alias(f"{side}_rows"), *digests)

    joined_df = aggregate_by_key(source, "source").join(
        aggregate_by_key(replica, "mirror"), list(keys), "full"
    )
    column_diffs = [
        when(col(f"_source_{index}") != col(f"_mirror_{index}"), name)
        for index, name in enumerate(value_cols)
    ]
    changed_cols = concat_ws(",", *column_diffs)
    status = (
        when(col("mirror_rows").isNull(), "missing")
        .when(col("source_rows").isNull(), "extra")
        .when(changed_cols != "", "changed")
        .when(col("source_rows") != col("mirror_rows"), "count_differs")
    )
    return (
        joined_df.withColumn("status", status)
        .filter(col("status").isNotNull())
        .select(
            *keys,
            "status",
            coalesce("source_rows", lit(0)).alias("source_rows"),
            coalesce("mirror_rows", lit(0)).alias("mirror_rows"),
            when(col("status") == "changed", changed_cols).alias("changed_columns"),
        )
    )


def _get_partition_columns(spark: SparkSession, table: str) -> tuple[str, ...]:
    if spark.catalog.getTable(catalog.table_name(table)).isTemporary:
        return ()
    return catalog.get_table_layout(spark, table).partition_columns
