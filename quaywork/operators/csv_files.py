"""Jobs for CSV files with headers: export to a common schema, validate and transform per file."""

import csv
import io
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
)

from quaywork.catalog import column
from quaywork.functions.casts import is_invalid_value
from quaywork.functions.fields import (
    split_csv_fields,
    unquote_csv_field,
    is_blank,
    once,
)
from quaywork.schemas import parse_schema, disambiguate_column_names
from quaywork.sinks import exports
from quaywork.sources import header_csv, listing
from quaywork.sources.csv_pieces import read_csv_splits, repartition_by_bytes
from quaywork.sources.task_files import FileSystemResolver
from quaywork.workspace import materialize

# The types that `infer_column_types` tries, narrowest first.
CANDIDATE_TYPES = (
    LongType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampNTZType(),
)


def export_header_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export the records of all files with a common header, then read back and return the output.

    The first column is `file_path`. If `columns` is omitted, an extra pass collects all header
    names. Names that are ambiguous to Spark, such as `id` and `ID`, get a numeric suffix.
    """
    raw_df = header_csv.read_folder(spark, input_path)
    columns = header_csv.column_names(raw_df) if columns is None else columns
    unique_names = disambiguate_column_names(["file_path", "record_no", *columns])
    records = header_csv.parse(raw_df, columns).toDF(*unique_names)
    records = records.select(
        [column(name) for name in unique_names if name != "record_no"]
    )
    exports.write_csv(records, output_path, header=True)
    return exports.read_csv(spark, output_path, records.schema, header=True)


def map_files(
    spark: SparkSession,
    input_path: str,
    func: Callable[[str, pd.DataFrame], pd.DataFrame],
    schema: str | StructType,
    output_path: str,
) -> DataFrame:
    """Apply `func` to each file, write the results as CSV, then read back and return the output.

    `func` receives the file's relative path and all its records in order, as string columns named
    by the file's header, and returns rows matching `schema`. Files without records are skipped.
    Each file must fit in a task's memory; `header_csv.parse` has no such limit.
    """
    schema = parse_schema(schema)

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolver = FileSystemResolver()
        for file in (file for batch in batches for file in batch.itertuples()):
            with resolver.unpack(file.path) as stream:
                records = _parse_csv_to_pandas(
                    stream.read().decode("utf-8-sig", errors="replace")
                )
            if len(records):
                yield func(file.file_path, records)

    files = listing.list_files(spark, input_path)
    (total_bytes,) = files.agg(F.sum("length")).first()
    result_df = repartition_by_bytes(files, total_bytes).mapInPandas(
        map_partition, schema
    )
    exports.write_csv(result_df, output_path, header=True)
    return exports.read_csv(spark, output_path, schema, header=True)


def _parse_csv_to_pandas(text: str) -> pd.DataFrame:
    csv.field_size_limit(sys.maxsize)
    lines = filter(None, csv.reader(io.StringIO(text, newline="")))
    header, records = next(lines, []), list(lines)
    columns = {
        name: ["".join(fields[index : index + 1]) or None for fields in records]
        for index, name in enumerate(header)
    }
    return pd.DataFrame(columns, dtype="string")


def audit_folder(requests: DataFrame, folder: str) -> DataFrame:
    """Report the status of each file under a folder and each requested `location` (full path or URI).

    `status` is the first match among `missing`, `unrequested`, `empty` and `read`. Each requested
    file is read once to compute `record_count`, even if it is requested multiple times.
    """
    spark = requests.sparkSession
    path = listing.resolve_path(spark, col("location"), folder).alias("path")
    request_counts = requests.groupBy(path).agg(count(lit(1)).alias("requests"))
    existing_files = listing.list_files(spark, folder).drop("file_path")
    files = materialize(existing_files.join(request_counts, "path", "full"))
    splits = read_csv_splits(
        files.dropna().select("path", "length", col("path").alias("whole"))
    )
    record_counts = (
        header_csv.split_records(splits)
        .groupBy(col("whole").alias("path"))
        .agg(F.sum(array_size("records")).alias("record_count"))
    )
    status = (
        when(isnull("length"), "missing")
        .when(isnull("requests"), "unrequested")
        .when(col("record_count") == 0, "empty")
        .otherwise("read")
    )
    return files.join(record_counts, "path", "left").select(
        listing.relative_path(spark, folder).alias("file_path"),
        status.alias("status"),
        coalesce("requests", lit(0)).alias("request_count"),
        col("length").alias("file_bytes"),
        "record_count",
    )


def detect_header_drift(raw_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Check each file's header against `expected_cols` and its field counts against its header.

    `raw_df` must have `file_path` and `csv_text` columns. `status` is the first match among
    `empty`, `exact`, `repeated`, `reordered` and `different`.
    """
    header = col("header")
    field_counts = col("widths")
    expected_header = lit(list(expected_cols))
    field_counts_df = header_csv.split_records(raw_df).withColumn(
        "widths",
        once(transform("records", lambda record: array_size(split_csv_fields(record)))),
    )

    def count_records(name: str, array_col: Column) -> Column:
        return F.sum(array_size(array_col)).alias(name)

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    file_stats = field_counts_df.groupBy("file_path", "header").agg(
        count_records("record_count", field_counts),
        count_records(
            "short_records", F.filter(field_counts, lambda n: n < array_size(header))
        ),
        count_records(
            "long_records", F.filter(field_counts, lambda n: n > array_size(header))
        ),
    )
    status = (
        when(header.isNull(), "empty")
        .when(header == expected_header, "exact")
        .when(array_size(array_distinct(header)) < array_size(header), "repeated")
        .when(sort_array(header) == sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    actual_header = coalesce(header, array().cast("array<string>"))
    return file_stats.select(
        "file_path",
        status.alias("status"),
        format_names(array_except(expected_header, actual_header)).alias(
            "missing_columns"
        ),
        format_names(array_except(actual_header, expected_header)).alias(
            "extra_columns"
        ),
        "record_count",
        "short_records",
        "long_records",
    )


def infer_column_types(
    raw_df: DataFrame, max_invalid_fraction: float = 0.05
) -> DataFrame:
    """Infer a data type for each column name in the files, using all of its values.

    `suggested_type` is the first candidate for which at most `max_invalid_fraction` of the
    `value_count` non-blank values are invalid, falling back to `string`. `misfit_count` counts the
    values a typed load would reject. Spark's own inference rules out a type at the first bad value.
    """
    named_fields = arrays_zip(
        col("header").alias("column_name"), col("fields").alias("field")
    )
    cells = (
        header_csv.split_records(raw_df)
        .select("header", explode("records").alias("record"))
        .withColumn("fields", split_csv_fields(col("record")))
        .select(inline(named_fields))
        .where(col("column_name").isNotNull())
        .select("column_name", once(unquote_csv_field(col("field"))).alias("value"))
    )
    value = col("value")
    value_count = count_if(~is_blank(value))

    def build_candidate(type_name: str, invalid_count: Column) -> Column:
        return struct(
            lit(type_name).alias("suggested_type"), invalid_count.alias("misfit_count")
        )

    candidates = []
    for data_type in CANDIDATE_TYPES:
        invalid_count = count_if(is_invalid_value(value, data_type))
        is_match = (value_count > 0) & (
            invalid_count <= value_count * max_invalid_fraction
        )
        candidates.append(
            when(is_match, build_candidate(data_type.simpleString(), invalid_count))
        )
    best_match = coalesce(*candidates, build_candidate("string", lit(0))).alias("best")
    column_stats = cells.groupBy("column_name").agg(
        value_count.alias("value_count"), best_match
    )
    return column_stats.select("column_name", "value_count", "best.*")
