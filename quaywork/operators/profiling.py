"""Profile a loaded table: column statistics, hot keys and mergeable distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from quaywork.catalog import column

# 2^15 registers give a standard error of 0.6% and use at most 32 kB per sketch.
SKETCH_PRECISION = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every non-nested column in a single scan.

    Returns `row_count`, `null_count`, `distinct_count`, `top_count` (the frequency of the most
    common value) and, for strings, `max_chars`.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, AtomicType)]
    # Unpivot to count all columns together. One value column per data type preserves the types.
    dtypes = sorted({"string", *(field.dataType.simpleString() for field in fields)})
    value_cols = {dtype: f"slot_{i}" for i, dtype in enumerate(dtypes)}

    def build_cell(index: int, name: str, source_type: str):
        values = (
            (column(name) if dtype == source_type else lit(None).cast(dtype)).alias(
                value_col
            )
            for dtype, value_col in value_cols.items()
        )
        return struct(
            lit(index).alias("place"), column(name).isNull().alias("absent"), *values
        )

    cells = [
        build_cell(i, field.name, field.dataType.simpleString())
        for i, field in enumerate(fields)
    ]
    grouped = df.select(inline(array(*cells))).groupBy(
        "place", "absent", *value_cols.values()
    )
    # Add a zero count per column so that every column appears even if the table is empty.
    zeros = df.sparkSession.range(len(fields), numPartitions=1).select(
        col("id").cast("int").alias("place"),
        lit(True).alias("absent"),
        lit(0).alias("count"),
    )
    counts = grouped.count().unionByName(zeros, allowMissingColumns=True)
    count, is_null = col("count"), col("absent")
    name = lit([field.name for field in fields])[col("place")]
    return counts.groupBy(name.alias("column_name")).agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(is_null, 0).otherwise(count)).alias("top_count"),
        F.max(length(value_cols["string"])).alias("max_chars"),
    )


def find_hot_keys(df: DataFrame, key: str, inverse_support: int = 100) -> DataFrame:
    """Find the values of `key` that account for at least `1 / inverse_support` of non-null rows.

    Returns `key_value` as a string, with exact `key_rows` and `total_rows` counts. A frequent-items
    pass finds at most `2 * inverse_support` candidates, including every hot key, and a second scan
    counts only those. Other keys are never shuffled, regardless of cardinality.
    """
    keys = df.select(column(key).cast("string").alias("key_value")).dropna()
    (candidates,) = keys.freqItems(["key_value"], support=0.5 / inverse_support).first()
    candidate = when(col("key_value").isin(candidates), col("key_value"))
    return (
        keys.groupBy(candidate.alias("key_value"))
        .agg(F.count(lit(1)).alias("key_rows"))
        .withColumn("total_rows", F.sum("key_rows").over(Window.partitionBy()))
        .filter(col("key_value").isNotNull())
        .filter(col("key_rows") * inverse_support >= col("total_rows"))
    )


def build_hll_sketches(
    df: DataFrame, keys: Sequence[str], sketch_sources: Mapping[str, str]
) -> DataFrame:
    """Compute a `row_count` and a HyperLogLog sketch for each `{sketch name: column}`, per group.

    Store the result so that `estimate_distinct_counts` can roll it up to any coarser grouping
    without rescanning the source rows.
    """

    def build_sketch(name: str):
        # Hash first to support any data type and to count empty values, which sketches ignore.
        hashed = when(column(name).isNotNull(), xxhash64(column(name)))
        return hll_sketch_agg(hashed, SKETCH_PRECISION)

    sketches = (
        build_sketch(name).alias(alias) for alias, name in sketch_sources.items()
    )
    return df.groupBy(*keys).agg(F.count(lit(1)).alias("row_count"), *sketches)


def estimate_distinct_counts(
    summaries: DataFrame, keys: Sequence[str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Merge summaries by `keys` into a `row_count` and a distinct estimate per sketch column."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols
    )
    return summaries.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), *estimates
    )
