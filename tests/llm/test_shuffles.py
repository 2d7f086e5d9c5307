"""Tests for salted joins on a skewed join key."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from quaywork.llm.shuffles import settle, salted_join
from quaywork.session import changed_settings

STATIC_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 24,
}


@pytest.mark.parametrize("uses", [None, "count"])
def test_salted_join_distributes_hot_key_across_partitions(spark, uses):
    skewed_df = spark.range(60_000).withColumn(
        "key", expr("if(id % 3 = 0, -1, id % 5000)")
    )
    lookup_df = settle(skewed_df.filter("key < 4000").groupBy("key").count())
    with changed_settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed_df, lookup_df, "key", "left", spread_by=col("id"), uses=uses
        )
        assert joined_df.exceptAll(skewed_df.join(lookup_df, "key", "left")).isEmpty()
        partition_counts = (
            joined_df.groupBy(spark_partition_id()).agg(count("*")).collect()
        )
    assert sum(row[1] for row in partition_counts) == 60_000
    assert max(row[1] for row in partition_counts) < 2 * 60_000 / 24
