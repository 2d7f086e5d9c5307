"""File export writers and their matching readers. Writers never overwrite an existing path."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    length,
    lit,
    nullif,
    nvl,
    struct,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quaywork.catalog import column
from quaywork.functions.fields import quote_csv_field
from quaywork.schemas import parse_schema, disambiguate_column_names

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
MAX_RECORDS_PER_FILE = 2_000_000

# Spark's writers truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Escape quotes by doubling them rather than with a backslash, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single string column as lines of text."""
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(path)


def write_csv(df: DataFrame, path: str, *, header: bool = False) -> None:
    """Write one CSV record per row. Nulls and empty strings are both written as empty fields."""
    if header:
        writer = df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
        )
        writer.options(**_TIMESTAMP_OPTIONS).csv(path, header=True, emptyValue="")
        return
    # Quote empty fields in single-column output, or they would become blank lines.
    empty_value = lit("" if len(df.columns) > 1 else '""')
    csv_fields = (nvl(_to_csv_field(field), empty_value) for field in df.schema)
    write_lines(df.select(concat_ws(",", *csv_fields)), path)


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, *, header: bool = False
) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    reader = spark.read.schema(parse_schema(schema)).options(**_CSV_OPTIONS)
    return reader.csv(path, header=header, multiLine=True, mode="FAILFAST")


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, including nested and binary values."""
    df.write.options(**_TIMESTAMP_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    reader = spark.read.schema(parse_schema(schema)).options(**_TIMESTAMP_OPTIONS)
    return reader.json(path, mode="FAILFAST")


def write_ordered(df: DataFrame, path: str) -> int:
    """Write a query result as Parquet files whose names preserve row order; return the row count.

    Duplicate column names are disambiguated, and untyped null (`void`) columns are cast to string.
    """
    df = df.toDF(*disambiguate_column_names(df.columns))
    void_casts = {
        name: column(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "void"
    }
    df.withColumns(void_casts).write.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_ordered`, prepending each row's 1-based position as `row_no`."""
    df = spark.read.parquet(path).select(
        "_metadata.file_name", "_metadata.row_index", struct("*").alias("row")
    )
    # This unpartitioned window only processes one row per file.
    file_window = Window.orderBy(length("file_name"), "file_name")
    row_offset = F.sum("count").over(file_window) - col("count")
    offsets_df = (
        df.groupBy("file_name").count().select("file_name", row_offset.alias("before"))
    )
    row_no = col("before") + col("row_index") + 1
    return df.join(offsets_df, "file_name").select(row_no.alias("row_no"), "row.*")


def _to_csv_field(field: StructField) -> Column:
    if not isinstance(field.dataType, AtomicType) or isinstance(
        field.dataType, BinaryType
    ):
        raise ValueError(f"CSV cannot hold {field.simpleString()}; export it as JSON")
    if isinstance(field.dataType, TimestampType):
        return date_format(column(field.name), _TIMESTAMP_OPTIONS["timestampFormat"])
    if isinstance(field.dataType, StringType):
        return quote_csv_field(nullif(column(field.name), lit("")))
    return column(field.name).cast("string")
