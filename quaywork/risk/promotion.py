"""Promote landed results to production through a staging project."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from quaywork.functions.casts import finite_sum
from quaywork.operators.copying import copy_table
from quaywork.operators.ingest import LoadReport
from quaywork.plans.scripts import SqlRunner
from quaywork.risk.loads import ingest_results
from quaywork.risk.reports import sql_file
from quaywork.sinks import tables

STAGING, PRODUCTION = "risk-stage", "risk-prod"


def promote_results(
    spark: SparkSession,
    landing_dir: str,
    staging: str = STAGING,
    production: str = PRODUCTION,
    *,
    sharded: bool = False,
) -> LoadReport:
    """Load `risk.results` in staging, back up the production table, then append the staged rows.

    Both projects must have a `risk` dataset. The returned report lists every rejected file.
    """
    report = ingest_results(
        spark, landing_dir, f"{staging}:risk.results", sharded=sharded
    )
    copy_table(spark, "risk.results", "risk.backup", default_project=production)
    datasets = {f"{STAGING}.risk": f"{staging}:risk"}
    runner = SqlRunner(
        spark, datasets=datasets, warehouse_dialect=True, default_project=production
    )
    runner.query(sql_file("promote_results.sql"))
    return report


def compute_promotion_totals(
    spark: SparkSession, staging: str = STAGING, production: str = PRODUCTION
) -> DataFrame:
    """Count rows and sum finite migration P&L per job in the three `promote_results` tables."""
    table_refs = [(staging, "results"), (production, "backup"), (production, "results")]
    labelled_dfs = (
        tables.read(spark, f"{project}:risk.{name}").withColumns(
            {"project": lit(project), "table_name": lit(name)}
        )
        for project, name in table_refs
    )
    grouped = reduce(DataFrame.unionByName, labelled_dfs).groupBy(
        "project", "table_name", "jobid"
    )
    return grouped.agg(
        count(lit(1)).alias("row_count"),
        finite_sum(col("migration_pl")).alias("migration_sum"),
    )
