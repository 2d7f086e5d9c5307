"""Scan, copy and profile the tables in a data folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaywork.operators.copying import copy_dataset
from quaywork.operators.profiling import find_hot_keys, profile_columns
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace

COPIED_TABLES = ("scenario_pnl", "risk_runs", "policy_quotes", "feed_messages")
PROFILED_TABLES = ("scenario_pnl", "policy_quotes")
LAYOUT_KEYS = {"scenario_pnl": "jobid", "feed_messages": "publisher"}


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full `scenario_pnl` table through the catalog."""
    workspace = Workspace.create(spark).attach(data_dir, "scenario_pnl")
    return tables.read(spark, workspace.table("scenario_pnl"))


def dataset_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy four tables into a dataset seeded with the quote mirror; return stats on the copies."""
    source = Workspace.create(spark).attach(data_dir, *COPIED_TABLES)
    destination = Workspace.create(spark)
    destination.store(
        "policy_quotes", read_table(spark, data_dir, "policy_quotes_mirror")
    )
    return copy_dataset(spark, source.dataset, destination.dataset).drop("checksum")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count, distinct count, mode frequency and maximum string length."""
    profile_dfs = (
        profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def hot_layout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the jobs and publishers that account for at least 1% of their table's rows."""
    hot_key_dfs = (
        find_hot_keys(read_table(spark, data_dir, name), key).select(
            lit(key).alias("column_name"), "*"
        )
        for name, key in LAYOUT_KEYS.items()
    )
    return reduce(DataFrame.unionByName, hot_key_dfs).withColumnRenamed(
        "key_rows", "approx_rows"
    )
