"""Append to and replace catalog tables without losing existing data when a write fails.

Spark's built-in overwrite clears a table before writing. Here, a replacement is written to a new
folder, and the catalog location is updated once it is complete. The previous folder is kept for
in-flight readers; `list_superseded_folders` lists these folders for a retention job.

Both writes take an optional `receipt`, the path of a small manifest file created once the rows
are staged but not yet visible. If the receipt already exists, the call only commits the staged
rows, so retrying after a crash at any point is idempotent.

Concurrent writes to the same table are not supported.
"""

import json
import re
import time
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, array_contains, count, expr, lit, nullif
from pyspark.sql.types import StructType

from quaywork import catalog, filesystem
from quaywork.catalog import Partition, column, identifier, literal, table_name
from quaywork.schemas import conform_to_schema, parse_schema

# Moving files in or changing the location is unsafe for formats with their own transaction log.
_PLAIN_FILE_PROVIDERS = ("avro", "csv", "hive", "json", "orc", "parquet", "text")

_VERSION_SUFFIX = re.compile(r"\.v-[0-9a-f]+$")

# Marker file containing a timestamp, added to a version folder once all its rows are written.
_COMPLETION_MARKER = "_completed_at"


@dataclass(frozen=True)
class _StagedWrite:
    """Rows written in a table's format but not yet committed to it."""

    folder: str
    partition_folders: list[str]
    row_count: int


def read(spark: SparkSession, table: str) -> DataFrame:
    """Read a table or view after refreshing its cached file listing."""
    spark.catalog.refreshTable(table_name(table))
    return spark.table(table_name(table))


def exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table or view exists in the catalog."""
    return spark.catalog.tableExists(table_name(table))


def create(
    spark: SparkSession,
    table: str,
    schema: str | StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty Parquet table in its dataset's folder, unless the table exists."""
    if exists(spark, table):
        return
    # The token avoids collisions with the version folders of an earlier table of the same name.
    folder_name = f"{table.rpartition('.')[2].lower()}-{filesystem.unique_token()}.v-0"
    folder = filesystem.make_folder(
        spark, f"{catalog.get_dataset_location(spark, table)}/{folder_name}"
    )
    columns_ddl = parse_schema(schema).toNullable().toDDL()
    partition_ddl = ", ".join(map(identifier, partition_by))
    spark.sql(
        f"CREATE TABLE {table_name(table)} ({columns_ddl}) USING parquet "
        + (f"PARTITIONED BY ({partition_ddl}) " if partition_by else "")
        + f"LOCATION {literal(folder)}"
    )


def append(
    rows: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    receipt: str | None = None,
) -> int:
    """Append `rows`, matching columns by name, and return the row count.

    A missing table is created from the input schema, partitioned by `partition_by`. Missing columns
    are filled with null; undeclared columns raise `SchemaMismatch` before anything is written.
    For a partitioned table, rows are first shuffled to reduce the files per partition. Disable
    `rebalance` if they are already clustered or every task fills all partitions anyway.
    """
    spark = rows.sparkSession
    create(spark, table, rows.schema, partition_by)
    layout = _get_stored_layout(spark, table)
    rows = conform_to_schema(rows, _get_table_schema(spark, table, layout))
    if rebalance:
        rows = _rebalance_for_write(rows, layout)
    if receipt is None:
        return _insert(rows, table)
    staged = _stage_rows(rows, table, layout, _get_staging_prefix(layout), receipt)
    _commit_staged_files(spark, table, layout, staged)
    return staged.row_count


def append_partition(
    rows: DataFrame, table: str, partition_value: str, receipt: str
) -> int:
    """Add `rows` to a Parquet table as the new partition `partition_value`; return the row count.

    Files are written to their final location and then registered in the catalog, which avoids
    moving files or listing the table's existing data.
    """
    spark = rows.sparkSession
    layout = _get_stored_layout(spark, table)
    (partition_column,) = layout.partition_columns
    staged = _read_receipt(spark, receipt)
    if staged is None:
        data_fields = [
            field
            for field in _get_table_schema(spark, table, layout)
            if field.name != partition_column
        ]
        rows = conform_to_schema(rows, StructType(data_fields)).to(
            StructType(data_fields)
        )
        observation = Observation()
        folder = f"{layout.location}/{filesystem.unique_token()}"
        rows.observe(observation, count(lit(1)).alias("rows")).write.parquet(folder)
        staged = _StagedWrite(folder, [], observation.get["rows"])
        filesystem.write_text(spark, receipt, json.dumps(asdict(staged)))
    partition_spec = f"{catalog.partition_clause([partition_column], (partition_value,))} LOCATION {literal(staged.folder)}"
    spark.sql(f"ALTER TABLE {table_name(table)} ADD IF NOT EXISTS {partition_spec}")
    return staged.row_count


def finish_append(spark: SparkSession, table: str, receipt: str) -> int | None:
    """Commit the append recorded in `receipt`; return its row count, or None without a receipt."""
    staged = _read_receipt(spark, receipt)
    if staged is None:
        return None
    _commit_staged_files(spark, table, _get_stored_layout(spark, table), staged)
    return staged.row_count


def replace(
    rows: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    partitions: Iterable[Partition] | None = None,
    exact: bool = True,
    rebalance: bool = True,
    receipt: str | None = None,
) -> int:
    """Overwrite a table with `rows`, which may be read from that table, and return the row count.

    A missing table is created from the input schema, partitioned by `partition_by`. With
    `partitions`, only those partitions and the ones present in `rows` are replaced. Their
    locations are updated after all of them are written.
    See `schemas.conform_to_schema` for `exact`, and `append` for `rebalance`.
    """
    spark = rows.sparkSession
    create(spark, table, rows.schema, partition_by)
    layout = _get_stored_layout(spark, table)
    rows = conform_to_schema(rows, _get_table_schema(spark, table, layout), exact=exact)
    if rebalance:
        rows = _rebalance_for_write(rows, layout)
    staged = _stage_rows(rows, table, layout, _get_version_prefix(layout), receipt)
    if not filesystem.exists(spark, f"{staged.folder}/{_COMPLETION_MARKER}"):
        filesystem.write_text(
            spark, f"{staged.folder}/{_COMPLETION_MARKER}", str(time.time_ns())
        )
    if layout.partition_columns:
        _repoint_partitions(spark, table, layout, staged, partitions)
    else:
        spark.sql(
            f"ALTER TABLE {table_name(table)} SET LOCATION {literal(staged.folder)}"
        )
    spark.catalog.refreshTable(table_name(table))
    return staged.row_count


def recreate(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Like `replace`, but allow schema and partitioning changes. A failed write creates no table.

    If either changes, the rows are written to a new table, which is then renamed to `table`.
    """
    spark = rows.sparkSession
    if exists(spark, table):
        current_partitioning = _get_stored_layout(spark, table).partition_columns
        expected_dtypes = sorted(
            rows.dtypes, key=lambda field: field[0] in partition_by
        )
        if (
            current_partitioning == tuple(partition_by)
            and spark.table(table_name(table)).dtypes == expected_dtypes
        ):
            replace(rows, table)
            return
    new_table = f"{table}_next_{filesystem.unique_token()}"
    try:
        append(rows, new_table, partition_by=partition_by)
    except BaseException:
        drop(spark, new_table)
        raise
    drop(spark, table)
    spark.sql(f"ALTER TABLE {table_name(new_table)} RENAME TO {table_name(table)}")


def drop(spark: SparkSession, table: str) -> None:
    """Drop a table from the catalog if it exists, keeping its data files."""
    if not exists(spark, table):
        return
    layout = _get_stored_layout(spark, table)
    if not layout.is_external:
        if layout.partition_columns:
            raise ValueError(
                f"dropping the managed table {table} would delete its files"
            )
        empty_folder = filesystem.make_unique_folder(spark, _get_version_prefix(layout))
        spark.sql(
            f"ALTER TABLE {table_name(table)} SET LOCATION {literal(empty_folder)}"
        )
    spark.sql(f"DROP TABLE {table_name(table)}")


def collect_partitions(rows: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partitions in `rows`, at most as many as the catalog will track."""
    return {
        tuple(row)
        for row in rows.select(format_partition_values(columns)).distinct().collect()
    }


def format_partition_values(columns: Sequence[str]) -> list[Column]:
    """Format partition columns as the catalog does: as strings, with empty strings as null."""
    return [
        nullif(column(name).cast("string"), lit("")).alias(name) for name in columns
    ]


def filter_partitions(
    rows: DataFrame, columns: Sequence[str], partitions: Iterable[Partition]
) -> DataFrame:
    """Prune a table scan to the given partitions. The others are neither listed nor read."""
    partitions_sql = ", ".join(
        f"array({', '.join(map(literal, values))})" for values in partitions
    )
    if not partitions_sql:
        return rows.filter(lit(False))
    partitions_array = expr(f"array({partitions_sql})").cast("array<array<string>>")
    return rows.filter(
        array_contains(partitions_array, array(*format_partition_values(columns)))
    )


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List folders from earlier writes that the table no longer references.

    A retention job may delete them once they are no longer needed by any reader or by any
    crashed write awaiting recovery.
    """
    layout = _get_stored_layout(spark, table)
    active_names = _get_active_folder_names(spark, table, layout)
    return [
        folder
        for prefix in (_get_version_prefix(layout), _get_staging_prefix(layout))
        for folder in filesystem.list_paths_with_prefix(spark, prefix)
        if folder.rpartition("/")[2] not in active_names
    ]


def versions(spark: SparkSession, table: str) -> dict[str, bool]:
    """Map each of a table's version folders, oldest first, to whether it is in use.

    Includes the initial version and every completed replace. A partitioned table may use several.
    """
    layout = _get_stored_layout(spark, table)
    prefix = _get_version_prefix(layout)
    active_names = _get_active_folder_names(spark, table, layout)
    initial_candidates = prefix.removesuffix(".v-"), f"{prefix}0"
    initial_folders = [
        folder for folder in initial_candidates if filesystem.exists(spark, folder)
    ]
    completion_times = {
        folder: int(filesystem.read_text(spark, f"{folder}/{_COMPLETION_MARKER}"))
        for folder in filesystem.list_paths_with_prefix(spark, prefix)
        if filesystem.exists(spark, f"{folder}/{_COMPLETION_MARKER}")
    }
    folders = [*initial_folders, *sorted(completion_times, key=completion_times.get)]
    return {folder: folder.rpartition("/")[2] in active_names for folder in folders}


def _get_active_folder_names(
    spark: SparkSession, table: str, layout: catalog.TableLayout
) -> set[str]:
    partition_names = (
        catalog.partition_folders(spark, table) if layout.partition_columns else []
    )
    locations = [layout.location]
    locations += [
        catalog.get_partition_location(
            spark, table, _build_partition_clause(layout, name)
        )
        for name in partition_names
    ]
    return {segment for folder in locations for segment in folder.split("/")}


def _get_version_prefix(layout: catalog.TableLayout) -> str:
    return _VERSION_SUFFIX.sub("", layout.location.rstrip("/")) + ".v-"


def _get_staging_prefix(layout: catalog.TableLayout) -> str:
    """Return a prefix hidden from readers but inside the table's folder, so moves are renames."""
    return f"{layout.location}/_staged/"


def _get_stored_layout(spark: SparkSession, table: str) -> catalog.TableLayout:
    layout = catalog.get_table_layout(spark, table)
    if layout.provider not in _PLAIN_FILE_PROVIDERS:
        raise ValueError(f"{table} ({layout.provider}) is not a table of plain files")
    return layout


def _get_table_schema(
    spark: SparkSession, table: str, layout: catalog.TableLayout
) -> StructType:
    # A newly created external table cannot be read until its folder exists.
    filesystem.make_folder(spark, layout.location)
    return spark.table(table_name(table)).schema


def _build_partition_clause(layout: catalog.TableLayout, folder: str) -> str:
    return catalog.partition_clause(
        layout.partition_columns, catalog.partition_of(folder)
    )


def _rebalance_for_write(rows: DataFrame, layout: catalog.TableLayout) -> DataFrame:
    """Rebalance to avoid writing one file per task per partition and to split skewed partitions."""
    if not layout.partition_columns:
        return rows
    return rows.hint("rebalance", *map(column, layout.partition_columns))


def _insert(rows: DataFrame, table: str) -> int:
    observation = Observation()
    rows.observe(observation, count(lit(1)).alias("rows")).write.insertInto(
        table_name(table)
    )
    return observation.get["rows"]


def _read_receipt(spark: SparkSession, receipt: str) -> _StagedWrite | None:
    if not filesystem.exists(spark, receipt):
        return None
    return _StagedWrite(**json.loads(filesystem.read_text(spark, receipt)))


def _stage_rows(
    rows: DataFrame,
    table: str,
    layout: catalog.TableLayout,
    prefix: str,
    receipt: str | None,
) -> _StagedWrite:
    """Write rows through a staging table with the target's format, partitioning and bucketing."""
    spark = rows.sparkSession
    if receipt and (staged := _read_receipt(spark, receipt)):
        return staged
    staging_table = f"{table}_staged_{filesystem.unique_token()}"
    folder = filesystem.make_unique_folder(spark, prefix)
    like_clause = f"LIKE {table_name(table)} LOCATION {literal(folder)}"
    spark.sql(f"CREATE TABLE {table_name(staging_table)} {like_clause}")
    try:
        row_count = _insert(rows, staging_table)
        staged_partitions = (
            catalog.partition_folders(spark, staging_table)
            if layout.partition_columns
            else []
        )
    finally:
        # The staging table is external, so dropping it keeps its files.
        spark.sql(f"DROP TABLE {table_name(staging_table)}")
    staged = _StagedWrite(folder, staged_partitions, row_count)
    if receipt:
        filesystem.write_text(spark, receipt, json.dumps(asdict(staged)))
    return staged


def _commit_staged_files(
    spark: SparkSession, table: str, layout: catalog.TableLayout, staged: _StagedWrite
) -> None:
    if not layout.partition_columns:
        filesystem.move_data_files(spark, staged.folder, layout.location)
    else:
        existing_partitions = set(catalog.partition_folders(spark, table))
        for name in staged.partition_folders:
            destination = f"{layout.location}/{name}"
            if name in existing_partitions:
                destination = catalog.get_partition_location(
                    spark, table, _build_partition_clause(layout, name)
                )
            filesystem.move_data_files(spark, f"{staged.folder}/{name}", destination)
        _add_partitions(
            spark,
            table,
            layout,
            {*staged.partition_folders} - existing_partitions,
            layout.location,
        )
    spark.catalog.refreshTable(table_name(table))


def _repoint_partitions(
    spark: SparkSession,
    table: str,
    layout: catalog.TableLayout,
    staged: _StagedWrite,
    partitions: Iterable[Partition] | None,
) -> None:
    existing_partitions = set(catalog.partition_folders(spark, table))
    staged_partitions = set(staged.partition_folders)
    requested_partitions = None if partitions is None else set(partitions)
    # Add new partitions first and repoint emptied ones last, so rows that change partition
    # stay visible throughout.
    _add_partitions(
        spark, table, layout, staged_partitions - existing_partitions, staged.folder
    )
    for name in sorted(
        existing_partitions, key=lambda name: name not in staged_partitions
    ):
        if (
            requested_partitions is None
            or name in staged_partitions
            or catalog.partition_of(name) in requested_partitions
        ):
            # Point an emptied partition at an empty folder, since dropping it could delete files.
            folder = filesystem.make_folder(spark, f"{staged.folder}/{name}")
            clause = _build_partition_clause(layout, name)
            spark.sql(
                f"ALTER TABLE {table_name(table)} {clause} SET LOCATION {literal(folder)}"
            )


def _add_partitions(
    spark: SparkSession,
    table: str,
    layout: catalog.TableLayout,
    partition_names: set[str],
    base_path: str,
) -> None:
    partition_specs = [
        f"{_build_partition_clause(layout, name)} LOCATION {literal(f'{base_path}/{name}')}"
        for name in partition_names
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {table_name(table)} ADD {' '.join(partition_specs)}")
