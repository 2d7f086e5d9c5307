"""Schema, line formats and validation for scenario results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quaywork.functions.casts import is_finite
from quaywork.sources.lines import LineFormat
from quaywork.sources.parquet import read_table

# The columns of a result file, in order.
RESULT_SCHEMA = (
    "jobid STRING, scenarioid BIGINT, migration_pl DOUBLE, default_pl DOUBLE"
)
RESULT_COLUMNS = ("jobid", "scenarioid", "migration_pl", "default_pl")
RESULT_KEY = ("jobid", "scenarioid")

PLAIN_LINE_FORMAT = LineFormat(RESULT_SCHEMA)
CSV_LINE_FORMAT = LineFormat(RESULT_SCHEMA, quoted=True)


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed lines with no malformed numbers into typed rows, with file and line number."""
    return PLAIN_LINE_FORMAT.sound_records(read_table(spark, data_dir, "pnl_lines"))


def filter_valid_results(results_df: DataFrame) -> DataFrame:
    """Keep results with non-null keys and finite amounts, and add `total_pl`."""
    migration_pl = col("migration_pl")
    default_pl = col("default_pl")
    return (
        results_df.filter(col("jobid").isNotNull() & col("scenarioid").isNotNull())
        .filter(is_finite(migration_pl) & is_finite(default_pl))
        .withColumn("total_pl", migration_pl + default_pl)
    )
