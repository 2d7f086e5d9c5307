"""Helpers for datasets (Spark databases), table name resolution and catalog metadata."""

import json
import re
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

# A partition's values as strings in partition column order, with None for null.
Partition = tuple[str | None, ...]

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A session's current database is shared by all threads.
_CURRENT_DATASET_LOCK = threading.RLock()


def identifier(name: str) -> str:
    """Quote a single name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for None."""
    if text is None:
        return "NULL"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains a dot."""
    return col(identifier(name))


def resolve_name(name: str, default_project: str | None = None) -> str:
    """Resolve a table name or `project:dataset` to its name in the session catalog.

    `project:dataset.table` and `project.dataset.table` are equivalent. Spark has no projects, so
    each project's datasets map to separate databases: `risk-prod:risk` becomes `risk_prod__risk`.
    """
    project, _, rest = name.rpartition(":")
    if rest.count(".") == 2:
        project, rest = rest.split(".", 1)
    if not project and "." in rest:
        project = default_project
    if not project or project == "spark_catalog":
        return rest.removeprefix("spark_catalog.")
    if not re.fullmatch(r"[A-Za-z0-9]+(?:-[A-Za-z0-9]+)*", project):
        raise ValueError(
            f"{project!r} is not a project name: letters, digits and single hyphens"
        )
    return f"{project.replace('-', '_')}__{rest}"


def table_name(name: str) -> str:
    """Resolve a table or dataset name with `resolve_name` and quote it for SQL."""
    return ".".join(map(identifier, resolve_name(name).split(".")))


def create_dataset(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a dataset if it does not exist. Its tables are stored under `location`."""
    clause = f" LOCATION {literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name(name)}{clause}")


def list_tables(spark: SparkSession, dataset: str) -> list[str]:
    """Return the names of a dataset's tables and permanent views."""
    tables = spark.sql(f"SHOW TABLES IN {table_name(dataset)}").collect()
    return [table.tableName for table in tables if not table.isTemporary]


def get_dataset_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of the dataset that a table name resolves to."""
    dataset = resolve_name(table).rpartition(".")[0] or spark.catalog.currentDatabase()
    return unquote(spark.catalog.getDatabase(table_name(dataset)).locationUri).rstrip(
        "/"
    )


@contextmanager
def default_dataset(spark: SparkSession, name: str | None) -> Iterator[None]:
    """Temporarily set the dataset for unqualified names. DataFrames built inside stay bound to it."""
    if name is None:
        yield
        return
    with _CURRENT_DATASET_LOCK:
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(name)
        try:
            yield
        finally:
            spark.catalog.setCurrentDatabase(previous)


@dataclass(frozen=True)
class TableLayout:
    """Storage metadata for a table. `location` is None for views."""

    location: str | None
    provider: str
    partition_columns: tuple[str, ...]
    is_external: bool
    properties: dict[str, str]


def _describe_table(spark: SparkSession, table: str, clause: str = "") -> dict:
    metadata_df = spark.sql(
        f"DESCRIBE TABLE EXTENDED {table_name(table)} {clause} AS JSON"
    )
    return json.loads(metadata_df.first()[0])


def get_table_layout(spark: SparkSession, table: str) -> TableLayout:
    """Look up a table's storage metadata."""
    metadata = _describe_table(spark, table)
    return TableLayout(
        location=metadata.get("location"),
        provider=metadata.get("provider", "view").lower(),
        partition_columns=tuple(metadata.get("partition_columns", ())),
        is_external=metadata["type"] == "EXTERNAL",
        properties=metadata.get("table_properties", {}),
    )


def partition_clause(columns: Sequence[str], partition: Partition) -> str:
    """Build the `PARTITION (...)` clause for a single partition."""
    values = (literal(value or NULL_PARTITION) for value in partition)
    pairs = (f"{identifier(name)} = {value}" for name, value in zip(columns, values))
    return f"PARTITION ({', '.join(pairs)})"


def partition_folders(spark: SparkSession, table: str) -> list[str]:
    """List a table's partitions as relative paths, such as `day=2021-01-01`."""
    return [
        row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name(table)}").collect()
    ]


def partition_of(folder: str) -> Partition:
    """Parse a relative partition path into partition values."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/"))
    return tuple(None if value == NULL_PARTITION else value for value in values)


def get_partition_location(spark: SparkSession, table: str, clause: str) -> str:
    """Return the storage location of the partition specified by `clause`."""
    return _describe_table(spark, table, clause)["location"]
