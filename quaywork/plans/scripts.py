"""Run SQL files to query data, append to tables or register external tables."""

import re
from collections.abc import Mapping
from contextlib import ExitStack, suppress
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quaywork import catalog, filesystem
from quaywork.catalog import identifier, literal, table_name
from quaywork.plans import dialect, names
from quaywork.plans.names import NAME, PATH, STRING
from quaywork.schemas import parse_schema
from quaywork.session import changed_settings
from quaywork.sinks import tables
from quaywork.sizing import scale_shuffle_partitions
from quaywork.workspace import Workspace

# Patterns for the few statements and clauses the runner handles itself, because Spark does not
# support them for file-based tables. Full parsing is left to Spark.
_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE
_CREATE_TABLE = re.compile(
    rf"CREATE\s+(?:EXTERNAL\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?({PATH})", _FLAGS
)
_PLAIN_TABLE = re.compile(
    rf"""CREATE\s+ (?P<replace>OR\s+REPLACE\s+)? (?P<temporary>TEMPORARY\s+)? TABLE\s+
        (?P<if_missing>IF\s+NOT\s+EXISTS\s+)? (?P<table>{PATH}) \s* (?:\((?P<columns>.*?)\))?? \s*
        (?:PARTITIONED\s+BY\s*\((?P<key>{NAME})\))? \s* (?:\bAS\b(?P<query>.*))?""",
    _FLAGS,
)
_OVERWRITE = re.compile(rf"INSERT\s+OVERWRITE\s+({PATH})\s+BY\s+NAME\b(.*)", _FLAGS)
_INSERT_BY_POSITION = re.compile(
    rf"INSERT\s+INTO\s+({PATH})(?=[\s(]+(?:SELECT|VALUES|WITH)\b)", _FLAGS
)
_ASSERT = re.compile(rf"ASSERT\b(.*?)(?:\bAS\s*({STRING}))?", re.IGNORECASE | re.DOTALL)
_VARIABLE = re.compile(rf"DECLARE\s+OR\s+REPLACE\s+VARIABLE\s+({NAME})", _FLAGS)
_TRAILING_LOCATION = re.compile(r"\bLOCATION\Z", _FLAGS)

# Spark moves partition columns to the end. This table property records the declared column order.
_DECLARED_COLUMNS_PROPERTY = "quaywork.declaredColumns"


def get_bundled_sql_path(module_file: str, filename: str) -> str:
    """Return the path of a file in the `sql` folder next to a module."""
    return f"file:{Path(module_file).resolve().parent / 'sql' / filename}"


@dataclass(frozen=True)
class SqlRunner:
    """Runs SQL files in a Spark session.

    Unqualified names resolve in `default_dataset`, and datasets in `default_project`. `datasets`
    maps table and function qualifiers in the SQL, such as `risk` or `some-project.risk`, to
    actual datasets, so the same files work in test and production.
    With `warehouse_dialect`, files are translated as described in `plans.dialect`.
    """

    spark: SparkSession
    default_dataset: str | None = None
    datasets: Mapping[str, str] = field(default_factory=dict)
    warehouse_dialect: bool = False
    default_project: str | None = None

    def statements(self, path: str) -> list[str]:
        """Read a file's current contents and return its statements as Spark SQL."""
        text = filesystem.read_text(self.spark, path)
        statements = names.statements(
            dialect.to_spark(text) if self.warehouse_dialect else text
        )
        if not statements:
            raise ValueError(f"{path} holds no statement")
        return statements

    def query(self, path: str, **parameters: object) -> DataFrame:
        """Run a file's statements in order and return the last result without collecting it.

        Input tables are refreshed to avoid stale cached results and file listings. Temporary
        tables and variables are dropped when the script ends.
        """
        with _Script(self, parameters) as script:
            for statement in self.statements(path):
                df = script.run(statement, refresh=True)
        return df

    def append(self, path: str, table: str, *, receipt: str | None = None) -> int:
        """Append a SQL file's result to a table by column name and return the appended row count."""
        df = self.query(path)
        with scale_shuffle_partitions(df):
            return tables.append(df, self.resolve(table), receipt=receipt)

    def declare(self, ddl_path: str) -> None:
        """Run a DDL file, skipping CREATE TABLE for tables that already exist."""
        with _Script(self) as script:
            for statement in self.statements(ddl_path):
                table = self._created_table(statement)
                if table is None or not tables.exists(self.spark, table):
                    script.run(statement)

    def bind(self, ddl_path: str, location: str) -> None:
        """Register an external table at `location`, using DDL that ends with the LOCATION keyword.

        The file may also define views over the table. Calling this again points the table at the
        new location. The data is never copied, modified or deleted.
        """
        statements = self.statements(ddl_path)
        if not any(map(_TRAILING_LOCATION.search, statements)):
            raise ValueError(f"{ddl_path} has no statement that ends with LOCATION")
        location_literal = literal(filesystem.qualify_path(self.spark, location))
        with _Script(self) as script:
            for statement in statements:
                table = self._created_table(statement)
                if table is None or not _TRAILING_LOCATION.search(statement):
                    script.run(statement)
                    continue
                if tables.exists(self.spark, table):
                    if not catalog.get_table_layout(self.spark, table).is_external:
                        raise ValueError(f"{table} exists and is not an external table")
                    self.spark.sql(f"DROP TABLE {table_name(table)}")
                script.run(f"{statement} {location_literal}")
                if catalog.get_table_layout(self.spark, table).partition_columns:
                    self.spark.catalog.recoverPartitions(table_name(table))

    def resolve(self, table: str) -> str:
        """Resolve a table or function identifier from a SQL file to its catalog name."""
        qualifier, _, name = (
            names.unquote_identifier(table).replace(":", ".").rpartition(".")
        )
        if qualifier in self.datasets:
            return catalog.resolve_name(f"{self.datasets[qualifier]}.{name}")
        dataset = qualifier or self.default_dataset
        return (
            catalog.resolve_name(f"{dataset}.{name}", self.default_project)
            if dataset
            else name
        )

    def _created_table(self, statement: str) -> str | None:
        match = _CREATE_TABLE.match(statement)
        return self.resolve(match[1]) if match else None


class _Script(ExitStack):
    """Execution context for one SQL file. Drops its temporary tables and variables on exit."""

    def __init__(
        self, runner: SqlRunner, parameters: Mapping[str, object] | None = None
    ) -> None:
        super().__init__()
        self._runner = runner
        self._spark = runner.spark
        self._parameters = parameters or None
        self._temporary: dict[str, str] = {}
        if runner.warehouse_dialect:
            self.enter_context(
                changed_settings(self._spark, {"spark.sql.session.timeZone": "UTC"})
            )

    def run(self, statement: str, *, refresh: bool = False) -> DataFrame:
        """Run a statement, first refreshing its input tables if `refresh` is set."""
        is_warehouse_dialect = self._runner.warehouse_dialect
        if refresh:
            self._refresh_inputs(statement)
        create_match = _PLAIN_TABLE.fullmatch(statement)
        if create_match and (
            is_warehouse_dialect or create_match["replace"] or create_match["temporary"]
        ):
            if not re.search(
                r"\)\s*USING\b", create_match["columns"] or "", re.IGNORECASE
            ):
                return tables.read(self._spark, self._create(create_match))
        if overwrite_match := _OVERWRITE.fullmatch(statement):
            table = self._table(overwrite_match[1])
            tables.replace(self._sql(overwrite_match[2]), table, exact=False)
            return tables.read(self._spark, table)
        if assert_match := _ASSERT.fullmatch(statement):
            message = assert_match[2] or literal("an assertion failed")
            self._sql(f"SELECT assert_true({assert_match[1]}, {message})").collect()
            return self._spark.range(0).drop("id")
        if is_warehouse_dialect and (
            insert_match := _INSERT_BY_POSITION.match(statement)
        ):
            if columns := self._declared_columns(self._table(insert_match[1])):
                statement = (
                    f"{insert_match[0]} ({columns}){statement[insert_match.end() :]}"
                )
        if variable_match := _VARIABLE.match(statement):
            self.callback(
                self._spark.sql,
                f"DROP TEMPORARY VARIABLE IF EXISTS {variable_match[1]}",
            )
        return self._sql(statement)

    @cached_property
    def _scratch(self) -> Workspace:
        return Workspace.create(self._spark)

    def _create(self, match: re.Match) -> str:
        name = names.unquote_identifier(match["table"]).lower()
        table = self._scratch.table(name) if match["temporary"] else self._table(name)
        if not (match["replace"] or match["temporary"]) and tables.exists(
            self._spark, table
        ):
            if match["if_missing"]:
                return table
            raise ValueError(f"{table} exists already")
        df = self._sql(match["query"]) if match["query"] else None
        if match["columns"]:
            schema = parse_schema(match["columns"]).toNullable()
            empty_query = f"SELECT {', '.join(['NULL'] * len(schema))} LIMIT 0"
            df = (df or self._spark.sql(empty_query)).toDF(*schema.names).to(schema)
        partition_key = names.unquote_identifier(match["key"] or "").lower()
        partition_columns = [
            column for column in df.columns if column.lower() == partition_key
        ]
        with scale_shuffle_partitions(df):
            tables.recreate(df, table, partition_columns)
        if partition_columns:
            column_list = ", ".join(map(identifier, df.columns))
            table_property = f"'{_DECLARED_COLUMNS_PROPERTY}' = {literal(column_list)}"
            self._spark.sql(
                f"ALTER TABLE {table_name(table)} SET TBLPROPERTIES ({table_property})"
            )
        if match["temporary"]:
            self._temporary[name] = table
            self.callback(tables.drop, self._spark, table)
        return table

    def _sql(self, statement: str) -> DataFrame:
        def resolve_identifier(path: str, role: str) -> str:
            name = names.unquote_identifier(path)
            if role == names.FUNCTION:
                return table_name(self._runner.resolve(name)) if "." in name else path
            if not self._is_table(name, statement):
                return path
            table = self._table(name)
            if (
                role == names.READ
                and self._runner.warehouse_dialect
                and not defines_view
            ):
                table = self._as_declared(table)
            is_unchanged = "." not in name and table == self._runner.resolve(name)
            return path if is_unchanged else table_name(table)

        defines_view = re.match(r"CREATE\b[\w\s]*\bVIEW\b", statement, re.IGNORECASE)
        resolved_sql = names.rename_identifiers(statement, resolve_identifier)
        dataset = self._runner.resolve("_").rpartition(".")[0] or None
        with catalog.default_dataset(self._spark, dataset):
            try:
                return self._spark.sql(resolved_sql, self._parameters)
            except AnalysisException as error:
                if self._runner.warehouse_dialect and "UNRESOLVED_COLUMN" in str(error):
                    for fallback_sql in dialect.other_readings(resolved_sql):
                        with suppress(AnalysisException):
                            return self._spark.sql(fallback_sql, self._parameters)
                raise

    def _table(self, path: str) -> str:
        return self._temporary.get(
            names.unquote_identifier(path).lower()
        ) or self._runner.resolve(path)

    def _is_table(self, name: str, statement: str) -> bool:
        """Return False for CTEs, direct file paths and tables in another catalog."""
        if "." not in name:
            cte_pattern = rf"(?:\bWITH|\bRECURSIVE|,)\s*{re.escape(name)}\s+AS\s*\("
            return not re.search(cte_pattern, statement, re.IGNORECASE)
        catalog_config_key = f"spark.sql.catalog.{name.partition('.')[0]}"
        return (
            "/" not in name and self._spark.conf.get(catalog_config_key, None) is None
        )

    def _declared_columns(self, table: str) -> str | None:
        if not tables.exists(self._spark, table):
            return None
        return catalog.get_table_layout(self._spark, table).properties.get(
            _DECLARED_COLUMNS_PROPERTY
        )

    def _as_declared(self, table: str) -> str:
        """Return the table, or a view of the same name that restores the declared column order."""
        if not (columns := self._declared_columns(table)):
            return table
        view = Workspace.create(self._spark).table(table.rpartition(".")[2])
        self._spark.sql(
            f"CREATE VIEW {table_name(view)} AS SELECT {columns} FROM {table_name(table)}"
        )
        self.callback(self._spark.sql, f"DROP VIEW {table_name(view)}")
        return view

    def _refresh_inputs(self, statement: str) -> None:
        input_names = {
            names.unquote_identifier(token[0])
            for token, role in names.names(statement)
            if role == names.READ
        }
        for table in {
            self._table(name) for name in input_names if self._is_table(name, statement)
        }:
            if tables.exists(self._spark, table):
                self._spark.catalog.uncacheTable(table_name(table))
                self._spark.catalog.refreshTable(table_name(table))
