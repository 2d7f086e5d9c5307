"""Helpers for truncating lineage and joining on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quaywork.session import changed_settings
from quaywork.sizing import is_broadcastable, get_shuffle_partitions
from quaywork.workspace import materialize

ROWS_PER_SLICE = 128
# Caps the broadcast table of hot keys. Any key beyond the cap has under 1/20,000 of the rows.
MAX_HOT_KEYS = 20_000

# Once the rows are written, no retry needs the upstream shuffle files, so they can be cleaned up.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def settle(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, clean up its upstream shuffle files and read it back."""
    with changed_settings(df.sparkSession, MATERIALIZE_CONF):
        return materialize(df)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: Column,
    uses: str | None = None,
) -> DataFrame:
    """Inner- or left-join `df` to a materialized `lookup` that has one row per `key`.

    The lookup is broadcast if it fits the session's size limit. Otherwise hot keys are salted by
    hashing `spread_by`, which should vary within a key, and their lookup rows are replicated once
    per salt. `uses` names a lookup column with each key's row count, which avoids an aggregation.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), key, how)

    counts = (
        lookup.select(key, col(uses).alias("count"))
        if uses
        else df.groupBy(key).count()
    )
    n_salts = least(
        ceil(col("count") / ROWS_PER_SLICE), lit(4 * get_shuffle_partitions(df))
    )
    hot_keys = broadcast(
        counts.filter(col("count") > ROWS_PER_SLICE)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, n_salts.alias("_slices"))
    )
    salts_per_key = coalesce("_slices", lit(1))
    left = df.join(hot_keys, key, "left").withColumn(
        "_slice", pmod(xxhash64(spread_by), salts_per_key)
    )
    right = lookup.join(hot_keys, key, "left").withColumn(
        "_slice", explode(sequence(lit(0), salts_per_key - 1))
    )
    return (
        left.drop("_slices")
        .join(right.drop("_slices"), [key, "_slice"], how)
        .drop("_slice")
    )
