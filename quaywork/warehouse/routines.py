"""Recurring scripts in the warehouse dialect. Each job runs its script on a copy of the tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace

CUTOFFS = (date(2021, 1, 5), date(2021, 1, 8))
SUMMARY_KEY = ("broker_id", "product", "cover_start")


def run_script(
    spark: SparkSession, dataset: str, name: str, **parameters: object
) -> DataFrame:
    """Run one of this package's SQL scripts with `site` as an alias for `dataset`."""
    runner = SqlRunner(spark, dataset, {"site": dataset}, warehouse_dialect=True)
    return runner.query(get_bundled_sql_path(__file__, f"{name}.sql"), **parameters)


def archive_results(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = CUTOFFS
) -> DataFrame:
    """Archive the results dated before each cutoff in turn; return the final control totals."""
    workspace = Workspace.create(spark).attach(data_dir, "risk_runs")
    workspace.store("live", read_table(spark, data_dir, "scenario_pnl"))
    for cutoff in cutoffs:
        run_script(spark, workspace.dataset, "archive_results", cutoff=cutoff)
    return tables.read(spark, workspace.table("control"))


def merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mirror's summary with a single MERGE; return each group with its merge action."""
    workspace = Workspace.create(spark).attach(
        data_dir, "policy_quotes", "policy_quotes_mirror"
    )

    def read_summary(alias: str) -> DataFrame:
        metrics = struct("quote_count", "premium_sum").alias(alias)
        return tables.read(spark, workspace.table("summary")).select(
            *SUMMARY_KEY, metrics
        )

    run_script(spark, workspace.dataset, "start_summary")
    # Old table versions retain their files, so this snapshot is still readable after the merge.
    before_df = read_summary("before")
    run_script(spark, workspace.dataset, "merge_summary")
    before, after = F.max("before"), F.max("after")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(before != after, "updated")
        .otherwise("kept")
    )
    grouped = before_df.unionByName(
        read_summary("after"), allowMissingColumns=True
    ).groupBy(*SUMMARY_KEY)
    diff_df = grouped.agg(action.alias("action"), after.alias("figures"))
    return diff_df.select(*SUMMARY_KEY, "action", "figures.*")


def quote_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the quotes into a table with local dates, formatted premiums, medians and JSON."""
    workspace = Workspace.create(spark).attach(data_dir, "policy_quotes")
    run_script(spark, workspace.dataset, "quote_extract")
    return tables.read(spark, workspace.table("quote_extract"))
