"""Run SQL directly on the landing directory, which has one `drop_date=...` partition per day."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.steps import Outcome, run_steps
from quaywork.risk.reports import define, risk_runner, sql_file
from quaywork.sinks import tables


def register_landed_fields(
    spark: SparkSession, landing_dir: str, dataset: str
) -> DataFrame:
    """Register the landed files as `landed_fields` for querying in place, and return its rows."""
    risk_runner(spark, dataset).bind(
        sql_file("landed/landed_fields.ddl.sql"), landing_dir
    )
    return tables.read(spark, f"{dataset}.landed_fields")


def reconcile_landed_and_loaded(
    spark: SparkSession, landing_dir: str, dataset: str
) -> DataFrame:
    """Reconcile each job's landed rows with the rows loaded into `scenario_pnl`."""
    runner = risk_runner(spark, dataset)
    runner.bind(sql_file("landed/landed_results.ddl.sql"), landing_dir)
    return runner.query(sql_file("reports/landed_vs_loaded.sql"))


def rank_scenarios(spark: SparkSession, landing_dir: str, dataset: str) -> DataFrame:
    """Rank scenarios by their worst landed result, and return each line with its scenario's rank.

    Three configured steps write `scenario_worst`, `scenario_ranks` and `ranked_lines` in `dataset`.
    """
    define(risk_runner(spark, dataset), ["value_band"])
    run_step_list(spark, sql_file("scenario_ranking/steps.json"), landing_dir, dataset)
    return tables.read(spark, f"{dataset}.ranked_lines")


def run_first_load(
    spark: SparkSession, landing_dir: str, dataset: str
) -> list[Outcome]:
    """Initialize `results` from landed lines and `scenario_pnl`; write landed defaults to `losses`.

    A failed step is reported in its outcome, and subsequent steps still run.
    """
    config_path = sql_file("daily_load/first_load.json")
    return run_step_list(
        spark,
        config_path,
        landing_dir,
        dataset,
        continue_on_error=True,
        count_targets=True,
    )


def run_daily_load(
    spark: SparkSession, landing_dir: str, dataset: str, state_folder: str
) -> list[Outcome]:
    """Append the landed lines to `results`, then aggregate it by job into `job_summary`.

    To resume after a failure, rerun with the same `state_folder`; completed appends are skipped.
    """
    config_path = sql_file("daily_load/steps.json")
    return run_step_list(
        spark,
        config_path,
        landing_dir,
        dataset,
        state_folder=state_folder,
        count_targets=True,
    )


def run_step_list(
    spark: SparkSession,
    config_path: str,
    landing_dir: str,
    dataset: str,
    **options: object,
) -> list[Outcome]:
    """Run the `landing` target of a step list, resolving `risk` in its SQL to `dataset`.

    The config can use `${landing}` for the landing directory and `${sql}` for this package's SQL
    directory. `options` are passed to `run_steps`.
    """
    runner = risk_runner(spark, dataset)
    variables = {"landing": landing_dir, "sql": sql_file("")}
    return run_steps(runner, config_path, "landing", variables=variables, **options)
