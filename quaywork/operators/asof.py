"""Forward as-of join: match each request to the first response at or after its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct

from quaywork.functions.times import epoch_second
from quaywork.operators.skew import join_lookup


def asof_join_forward(
    requests: DataFrame,
    responses: DataFrame,
    key: str,
    time_col: str,
    tolerance: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each request to the earliest response with the same key, zero to `tolerance` later.

    Adds `answer`, a struct of `time_col` and `value_cols`, or null if there is no match. Ties are
    broken by `value_cols`. One response may match multiple requests.

    To avoid a range join, both inputs are reduced to distinct timestamps per key. A running minimum
    finds the next response within each second, and another over per-second aggregates finds it
    across seconds. This spreads a hot key over every second in which it is active.
    """
    response = struct(time_col, *value_cols).alias("answer")
    timestamps = (
        responses.select(key, time_col, response)
        .unionByName(requests.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.min("answer").alias("answer"))
        .withColumn("second", epoch_second(col(time_col)))
    )
    same_second_window = Window.partitionBy(key, "second").orderBy(desc(time_col))
    later_seconds_window = (
        Window.partitionBy(key)
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    same_second_df = timestamps.withColumn(
        "answer", F.min("answer").over(same_second_window)
    )
    later_seconds_df = (
        timestamps.groupBy(key, "second")
        .agg(F.min("answer").alias("answer"))
        .select(
            key, "second", F.min("answer").over(later_seconds_window).alias("beyond")
        )
    )
    next_response = coalesce("answer", "beyond")
    within_tolerance = next_response[time_col] - col(time_col) <= expr(
        f"INTERVAL {tolerance}"
    )
    matched_df = same_second_df.join(later_seconds_df, [key, "second"]).filter(
        within_tolerance
    )
    matched_df = matched_df.select(key, time_col, next_response.alias("answer"))
    return join_lookup(requests, matched_df, [key, time_col], "left")
