"""Risk reports. Each is a SQL file in `sql/reports`, built on shared views in `sql/definitions`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quaywork.operators.copying import copy_table
from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.plans.steps import run_queries
from quaywork.risk.loads import ingest_results
from quaywork.sinks import tables
from quaywork.workspace import Workspace

RESULT_TABLES = ("scenario_pnl",)
RESULT_AND_BOOK_TABLES = ("scenario_pnl", "risk_runs", "risk_books")
RESULT_AND_FACTOR_TABLES = ("scenario_pnl", "scenario_factors")
RANKING_DEFINITIONS = (
    "usable_results",
    "sliced_results",
    "value_band",
    "job_pieces",
    "order_statistics",
)
ORDER_STATISTICS_DEFINITIONS = ("large_jobs", *RANKING_DEFINITIONS)
JOB_RESULTS_DEFINITIONS = (
    "usable_results",
    "large_jobs",
    "sliced_results",
    "job_books",
    "job_results",
)


def sql_file(name: str) -> str:
    """Return the path of a SQL file or step list bundled with this package."""
    return get_bundled_sql_path(__file__, name)


def risk_runner(spark: SparkSession, dataset: str) -> SqlRunner:
    """Create a SQL runner that resolves the `risk` alias and unqualified names to `dataset`."""
    return SqlRunner(spark, dataset, {"risk": dataset})


def define(runner: SqlRunner, definitions: Sequence[str]) -> None:
    """Create shared views, functions and summary tables in the runner's default dataset."""
    for name in definitions:
        runner.declare(sql_file(f"definitions/{name}.sql"))


def job_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's 99% value at risk, expected shortfall and worst result."""
    return _run_report(
        spark, data_dir, "job_tail_risk", RESULT_TABLES, ORDER_STATISTICS_DEFINITIONS
    )


def job_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread, median, default frequency and correlation of each job's results."""
    return _run_report(
        spark, data_dir, "job_statistics", RESULT_TABLES, ORDER_STATISTICS_DEFINITIONS
    )


def worst_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's ten worst results with their scenarios' market moves."""
    return _run_report(
        spark, data_dir, "worst_scenarios", RESULT_AND_FACTOR_TABLES, ["usable_results"]
    )


def desk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by desk and day, including all subtotals."""
    return _run_report(
        spark, data_dir, "desk_rollup", RESULT_AND_BOOK_TABLES, ["job_books"]
    )


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with scenario losses that exceed their book's loss limit."""
    return _run_report(
        spark,
        data_dir,
        "limit_breaches",
        RESULT_AND_BOOK_TABLES,
        JOB_RESULTS_DEFINITIONS,
    )


def tail_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's contribution to the daily expected shortfall across all jobs."""
    return _run_report(
        spark,
        data_dir,
        "tail_contributions",
        RESULT_AND_BOOK_TABLES,
        [*JOB_RESULTS_DEFINITIONS, "value_band"],
    )


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rerun with its parent job, scenario by scenario."""
    definitions = ["usable_results", "large_jobs"]
    return _run_report(
        spark, data_dir, "rerun_changes", [*RESULT_TABLES, "risk_runs"], definitions
    )


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scenarios with results but no valid market moves, and scenarios that no job used."""
    return _run_report(spark, data_dir, "factor_coverage", RESULT_AND_FACTOR_TABLES)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and totals by job, by day and by desk from a configured query list."""
    workspace = Workspace.create(spark).attach(data_dir, *RESULT_AND_BOOK_TABLES)
    runner = risk_runner(spark, workspace.dataset)
    define(runner, ["job_books", "job_totals"])
    step_dfs = (
        df.select(
            lit(step.number).alias("step_no"), lit(step.name).alias("execstep"), "*"
        )
        for step, df in run_queries(
            runner, sql_file("control_totals/steps.json"), "catalog"
        )
    )
    return reduce(DataFrame.unionByName, step_dfs)


def job_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the job summary table from its DDL, populate it from its query and return its rows."""
    workspace = Workspace.create(spark).attach(data_dir, results="scenario_pnl")
    runner = risk_runner(spark, workspace.dataset)
    runner.declare(sql_file("daily_load/job_summary.ddl.sql"))
    runner.append(sql_file("daily_load/job_summary.sql"), "risk.job_summary")
    return tables.read(spark, workspace.table("job_summary"))


def refresh_risk_report(
    spark: SparkSession, landing: str, dataset: str, *, sharded: bool = False
) -> DataFrame:
    """Ingest landed files, recompute each job's value at risk, then publish and return the report.

    `dataset` contains `scenario_pnl`, `risk_runs` and `risk_books`. The published `risk_report`
    is replaced atomically in the last stage, so any failure leaves the previous report in place.
    Identical results are deduplicated, so rerunning on the same files publishes the same rows.
    """
    runner = risk_runner(spark, dataset)
    results_table = f"{dataset}.scenario_pnl"
    ingest_results(
        spark,
        landing,
        results_table,
        sharded=sharded,
        count_total=lambda: _compute_job_sizes(runner),
    )
    define(runner, [*RANKING_DEFINITIONS, "job_books"])
    draft_table = f"{dataset}.risk_report_draft"
    report_table = f"{dataset}.risk_report"
    tables.replace(runner.query(sql_file("reports/value_at_risk.sql")), draft_table)
    copy_table(spark, draft_table, report_table)
    return tables.read(spark, report_table)


def _compute_job_sizes(runner: SqlRunner) -> int:
    """Run the `large_jobs` definition to count rows per job, and return the total row count."""
    runner.declare(sql_file("definitions/large_jobs.sql"))
    job_sizes_df = tables.read(runner.spark, runner.resolve("job_sizes"))
    return job_sizes_df.agg(F.sum("row_count")).first()[0] or 0


def _run_report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    input_tables: Sequence[str],
    definitions: Sequence[str] = (),
) -> DataFrame:
    runner = risk_runner(
        spark, Workspace.create(spark).attach(data_dir, *input_tables).dataset
    )
    define(runner, definitions)
    return runner.query(sql_file(f"reports/{name}.sql"))
