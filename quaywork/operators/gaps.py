"""Detect gaps in integer sequences."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    collect_set,
    inline,
    shiftright,
    sort_array,
    try_subtract,
)

from quaywork.operators.skew import BLOCK_BITS


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find the missing integer ranges between each group's minimum and maximum `sequence_col`.

    Returns `gap_start`, `gap_end` and `missing_count`. Gaps are first detected within blocks of
    nearby values. Each block is then reduced to its minimum and maximum, and the process repeats
    with wider blocks. Collected arrays are bounded by one block, however large or sparse the group.
    """
    value = col(sequence_col).cast("long")
    ranges = df.filter(value.isNotNull()).select(
        *keys, value.alias("low"), value.alias("high")
    )
    adjacent_pair_dfs = []
    for bits in (*BLOCK_BITS, None):
        block_key = [] if bits is None else [shiftright("low", bits)]
        blocks = ranges.groupBy(*keys, *block_key).agg(
            sort_array(collect_set("low")).alias("lows"),
            sort_array(collect_set("high")).alias("highs"),
        )
        next_lows = F.slice("lows", 2, array_size("lows")).alias("after")
        pairs = arrays_zip(col("highs").alias("before"), next_lows)
        adjacent_pair_dfs.append(blocks.select(*keys, inline(pairs)))
        ranges = blocks.select(
            *keys, array_min("lows").alias("low"), array_max("highs").alias("high")
        )
    prev_high = col("before")
    next_low = col("after")
    return (
        reduce(DataFrame.unionByName, adjacent_pair_dfs)
        .filter(next_low - 1 > prev_high)
        .select(
            *keys,
            (prev_high + 1).alias("gap_start"),
            (next_low - 1).alias("gap_end"),
            try_subtract(next_low - 1, prev_high).alias("missing_count"),
        )
    )
