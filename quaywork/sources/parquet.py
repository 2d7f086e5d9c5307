"""Access a data folder with one Parquet file or folder per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from quaywork import catalog, filesystem


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table from a data folder."""
    return spark.read.parquet(get_table_path(data_dir, name))


def attach(spark: SparkSession, table: str, path: str) -> None:
    """Register Parquet files as an external table without moving them."""
    spark.sql(
        f"CREATE TABLE {catalog.table_name(table)} USING parquet "
        f"LOCATION {catalog.literal(filesystem.qualify_path(spark, path))}"
    )
