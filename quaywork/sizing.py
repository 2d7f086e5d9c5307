"""Size-based heuristics for broadcast joins and partition counts."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame

from quaywork.session import changed_settings

MIN_TASK_BYTES = 2 * 1024 * 1024
PACKED_TASK_BYTES = 32 * 1024 * 1024
MAX_TASK_BYTES = 1024 * 1024 * 1024

# In a hash table or a sort, narrow rows take about 40 times their on-disk size.
STORED_TASK_BYTES = 4 * 1024 * 1024
# Beyond this, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_TASKS = 20_000
MAX_SCAN_TASKS = 2_000

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes for stored data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, output_bytes: int) -> int:
    """Estimate the task count for producing `output_bytes` of uncompressed output from `df`.

    Adaptive query execution (AQE) sizes tasks by their input alone and would choose too few.
    """
    parallelism = min(get_shuffle_partitions(df), 1 + output_bytes // MIN_TASK_BYTES)
    return max(parallelism, output_bytes // MAX_TASK_BYTES)


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager for writing `df` so task count, not task size, grows with the input.

    A session's shuffle partition count is fixed, and AQE only coalesces partitions, by compressed
    size. Both are tuned here for the largest input table. Scans also use smaller splits, as a task
    buffers its input to aggregate or sort it for a shuffle. Session settings that already give
    smaller partitions are kept.
    """
    spark = df.sparkSession
    input_bytes = _get_largest_input_bytes(df)
    num_partitions = min(input_bytes // STORED_TASK_BYTES, MAX_SHUFFLE_TASKS)
    if num_partitions <= 1:
        return nullcontext()
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_bytes = max(4 * STORED_TASK_BYTES, input_bytes // MAX_SCAN_TASKS)
    settings = {
        "spark.sql.shuffle.partitions": max(num_partitions, get_shuffle_partitions(df)),
        # Shuffle data compresses about half as well as table files.
        _ADVISORY_PARTITION_SIZE_KEY: min(
            2 * STORED_TASK_BYTES,
            parse_bytes(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)),
        ),
        _MAX_PARTITION_BYTES_KEY: min(
            split_bytes, parse_bytes(spark.conf.get(_MAX_PARTITION_BYTES_KEY))
        ),
    }
    return changed_settings(spark, settings)


def packed(scan_df: DataFrame) -> DataFrame:
    """Coalesce a file scan into reasonably sized partitions without a shuffle.

    Spark packs at most about 32 files per task, so small input files would yield small output files.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.coalesce(
        max(2 * parallelism, estimate_size_bytes(scan_df) // PACKED_TASK_BYTES)
    )


def _get_largest_input_bytes(df: DataFrame) -> int:
    """Return the size of the largest input table of `df`, ignoring inputs of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return max((size for size in sizes if size < default_size), default=0)
