"""Generate random dates and numbers for test data with column functions and SQL UDFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaywork.functions.draws import rand_date, rand_range, register_random_functions
from quaywork.operators.amplify import RandomColumnSpec
from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace

SEED = 42
STAMPS = RandomColumnSpec()


def generate_scenario_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded random date in the first week of 2021 for each scenario."""
    random_date = rand_date(
        STAMPS.first_date, STAMPS.last_date, lit(SEED), col("scenarioid")
    )
    return _read_scenarios(spark, data_dir).select(
        "scenarioid", random_date.alias("drawn_date")
    )


def generate_scenario_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a seeded random number of 17 or 18 digits for each scenario."""
    random_number = rand_range(
        STAMPS.lowest_id, STAMPS.highest_id, lit(SEED), col("scenarioid")
    )
    return _read_scenarios(spark, data_dir).select(
        "scenarioid", random_number.alias("drawn_number")
    )


def generate_scenario_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend `generate_scenario_numbers` with each number as an unpadded decimal string."""
    numbers_df = generate_scenario_numbers(spark, data_dir)
    return numbers_df.withColumn("drawn_id", col("drawn_number").cast("string"))


def add_scenario_dates_and_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a random date and transaction ID to each scenario's columns."""
    return _read_scenarios(spark, data_dir).select(
        *STAMPS.drawn(SEED, col("scenarioid")), "*"
    )


def generate_spot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random date, scenario number and ticket ID for each job using SQL UDFs."""
    workspace = Workspace.create(spark).attach(data_dir, "risk_runs")
    register_random_functions(spark, workspace.dataset)
    runner = SqlRunner(spark, datasets={"risk": workspace.dataset})
    return runner.query(get_bundled_sql_path(__file__, "spot_checks.sql"))


def _read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenario_factors")
