"""Weekly digest pipeline, with all SQL and DDL steps written in the warehouse dialect."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.plans.steps import run_steps
from quaywork.sinks import tables


def build_weekly_digest(
    spark: SparkSession, landing_dir: str, dataset: str
) -> DataFrame:
    """Summarise the text files in `landing_dir`, `scenario_pnl` and `policy_quotes` in one table.

    Return that table, which has a `row_count` and an `amount` per `section` and `label`.
    """
    runner = SqlRunner(
        spark, dataset, {"example-project.site": dataset}, warehouse_dialect=True
    )
    config_path = get_bundled_sql_path(__file__, "weekly_digest/steps.json")
    run_steps(runner, config_path, "digest", variables={"landing": landing_dir})
    return tables.read(spark, f"{dataset}.digest")
