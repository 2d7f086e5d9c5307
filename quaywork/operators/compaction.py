"""Compact the small files left by frequent appends into fewer, larger files."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from quaywork import catalog
from quaywork.operators.skew import null_safe_join
from quaywork.sinks import tables

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 512 * 1024 * 1024


def get_partition_file_stats(spark: SparkSession, table: str) -> DataFrame:
    """Return the count and total size of non-empty files per `partition` (an array of strings)."""
    partition_cols = catalog.get_table_layout(spark, table).partition_columns
    partition = (
        array(*tables.format_partition_values(partition_cols))
        .cast("array<string>")
        .alias("partition")
    )
    return (
        tables.read(spark, table)
        .select(partition, "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .groupBy("partition")
        .agg(count(lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact(
    spark: SparkSession, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact partitions with too many files for their size and return the number compacted.

    One task writes each output file, so large partitions are rewritten in parallel. Partitions
    that are already compact are skipped, and all rows remain readable if the job fails.
    """
    plan, num_tasks = [], 0
    for partition, num_files, total_bytes in get_partition_file_stats(
        spark, table
    ).collect():
        target_num_files = math.ceil(total_bytes / target_file_bytes)
        if target_num_files < num_files:
            plan.append((partition, num_tasks, target_num_files))
            num_tasks += target_num_files
    if not plan:
        return 0

    partition_cols = catalog.get_table_layout(spark, table).partition_columns
    partitions = [tuple(partition) for partition, _, _ in plan]
    df = tables.read(spark, table)
    if partition_cols:
        df = tables.filter_partitions(df, partition_cols, partitions)
    df = df.withColumns(
        {
            "_partition": array(*tables.format_partition_values(partition_cols)).cast(
                "array<string>"
            ),
            "_split": xxhash64("_metadata.file_path", "_metadata.file_block_start"),
        }
    )
    if num_tasks > len(plan):
        df = _with_numbered_splits(df)
    # Safe to broadcast: one row per partition, and the catalog already holds those in memory.
    plan_df = spark.createDataFrame(
        plan, "_partition ARRAY<STRING>, _first INT, _files INT"
    )
    task_id = (col("_first") + pmod("_split", "_files")).cast("int")
    repartitioned_df = (
        null_safe_join(df, broadcast(plan_df), ["_partition"], "inner")
        .repartitionById(num_tasks, task_id)
        .drop("_partition", "_split", "_first", "_files")
    )
    tables.replace(repartitioned_df, table, partitions=partitions, rebalance=False)
    log.info(
        "compacted %d partitions of %s into at most %d files",
        len(plan),
        table,
        num_tasks,
    )
    return len(plan)


def _with_numbered_splits(df: DataFrame) -> DataFrame:
    """Number each partition's input splits, since assigning them by hash may leave a file empty."""
    join_keys = ["_partition", "_split"]
    split_number = row_number().over(Window.partitionBy("_partition").orderBy("_split"))
    # Safe to broadcast: one row per input split, and Spark already lists those in memory.
    splits_df = df.select(join_keys).distinct().withColumn("_number", split_number)
    return (
        null_safe_join(df, broadcast(splits_df), join_keys, "left")
        .withColumn("_split", coalesce("_number", "_split"))
        .drop("_number")
    )
