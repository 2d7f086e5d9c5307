"""Joins and per-group calculations for skewed data, where one key may have a large share of rows.

A regular join or window would send all rows for that key to a single task. These operators limit
each task to a subset of the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quaywork.catalog import column
from quaywork.sizing import is_broadcastable, get_shuffle_partitions

SALT_BUCKETS_PER_SHUFFLE_PARTITION = 8

# A key is hot if it has at least this fraction of the sampled rows. This never affects results.
HOT_KEY_THRESHOLD = 0.005
HOT_KEY_SAMPLE_FRACTION = 0.01

# Splitting a 64-bit integer at these bits limits windows to 2^12, 2^18, 2^17 and 2^17 rows.
BLOCK_BITS = (12, 30, 47)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) `null_safe_join` to a `lookup` with unique keys.

    The lookup is broadcast if it is within the session's threshold. Otherwise the hot keys of `df`
    are salted, and only their lookup rows are replicated. Adaptive query execution alone can miss
    this skew because it uses compressed sizes, and identical rows compress to almost nothing. If
    `df` is expensive to compute, pass a cheaper source of the same keys as `sample_from`.
    """
    if is_broadcastable(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)

    key_hash = xxhash64(*(column(key).cast(df.schema[key].dataType) for key in keys))
    source = df if sample_from is None else sample_from
    sample = source.select(key_hash.alias("key")).sample(
        fraction=HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    (hot_hashes,) = sample.freqItems(["key"], HOT_KEY_THRESHOLD).first()
    bucket_count = when(
        key_hash.isin(hot_hashes), _get_salt_bucket_count(df)
    ).otherwise(1)
    # Salt by partition ID: only this distinguishes identical rows, and it is stable across retries.
    salted = df.withColumn("_salt", spark_partition_id() % bucket_count)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), bucket_count - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, given as `name=(F.sum | F.min | F.max, value)`.

    Each group is salted into buckets by the `spread_by` columns, which should distinguish its rows.
    The aggregates are joined back on key and bucket, so no rows are replicated.
    """
    salted = df.withColumn(
        "_slice", pmod(xxhash64(*spread_by), lit(_get_salt_bucket_count(df)))
    )
    subtotals = salted.groupBy(*keys, "_slice").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: agg_func(col(name)).over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return null_safe_join(salted, totals, [*keys, "_slice"], "left").drop("_slice")


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: str, index_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by the integer column `order_by`.

    `order_by` must be unique within a group. Rows are indexed within blocks of nearby values, and
    block offsets are computed recursively within larger blocks.
    """

    def with_prefix_sum(level_df: DataFrame, sort_col: str, level: int) -> DataFrame:
        """Add `_before`, the sum of `_weight` over the preceding rows in the group."""
        block_cols = [f"_block_{level}"] if level < len(BLOCK_BITS) else []
        if block_cols:
            shift = BLOCK_BITS[level] - (BLOCK_BITS[level - 1] if level else 0)
            level_df = level_df.withColumn(
                *block_cols, shiftright(col(sort_col).cast("long"), shift)
            )
        window = Window.partitionBy(*keys, *block_cols).orderBy(sort_col)
        local_sums = level_df.withColumn(
            "_before", F.sum("_weight").over(window) - col("_weight")
        )
        if not block_cols:
            return local_sums
        block_totals = level_df.groupBy(*keys, *block_cols).agg(
            F.sum("_weight").alias("_weight")
        )
        block_offsets = with_prefix_sum(block_totals, *block_cols, level + 1).select(
            *keys, *block_cols, col("_before").alias("_start")
        )
        return (
            null_safe_join(local_sums, block_offsets, [*keys, *block_cols], "left")
            .withColumn("_before", col("_before") + col("_start"))
            .drop("_start", *block_cols)
        )

    indexed = with_prefix_sum(df.withColumn("_weight", lit(1)), order_by, 0)
    return indexed.withColumnRenamed("_before", index_col).drop("_weight")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return each key's row with the greatest `order_by` values, and optionally its row count.

    Map-side partial aggregation means a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*map(column, value_cols)), struct(*map(column, order_by)))
    counts = [count(lit(1)).alias(count_as)] if count_as else []
    aggregated = df.groupBy(*map(column, keys)).agg(latest.alias("_latest"), *counts)
    output_cols = (
        column(name) if name in keys else col("_latest")[name].alias(name)
        for name in df.columns
    )
    return aggregated.select(*output_cols, *([count_as] if count_as else []))


def _get_salt_bucket_count(df: DataFrame) -> int:
    return get_shuffle_partitions(df) * SALT_BUCKETS_PER_SHUFFLE_PARTITION
