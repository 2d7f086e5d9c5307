"""Read CSV files using each file's own header, with all values as strings.

Spark's CSV source applies one header to every file, which misaligns reordered columns. These
readers return the file contents in a `csv_text` column, and `parse` splits that into records and
selects fields by name, entirely in the JVM.

A leading byte order mark and empty lines are ignored. Outside quotes, LF or CRLF ends a record.
Column names must match exactly; for duplicate names, the last occurrence is used. Empty fields,
missing fields and columns absent from a header are null; fields beyond the header are dropped.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    col,
    get,
    lit,
    nvl,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from quaywork.catalog import column
from quaywork.functions.fields import split_csv_fields, unquote_csv_field, once
from quaywork.sources.csv_pieces import SPLIT_BYTES, RECORD_TEXT, read_csv_splits
from quaywork.sources.listing import resolve_path, list_files
from quaywork.sources.task_files import FileSystemResolver
from quaywork.workspace import materialize

MAX_COLUMNS = 10_000

# The longest name and path that common file systems allow.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 4095


def read_folder(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the text of every file that `listing.list_files` finds, including empty and hidden ones.

    Returns `file_path`, `records_before` and `csv_text`. A file larger than `split_bytes` is read
    in multiple splits, and `parse` numbers its records consecutively across them.
    """
    return read_csv_splits(list_files(spark, path), split_bytes)


def split_records(csv_df: DataFrame) -> DataFrame:
    """Replace `csv_text` with the arrays `header` (column names, or null) and `records` (raw text)."""
    text = col("csv_text")
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    lines = col("_lines")
    names = transform(
        split_csv_fields(get(lines, 0)),
        lambda name: nvl(unquote_csv_field(name), lit("")),
    )
    return (
        csv_df.withColumn("_lines", once(regexp_extract_all(text, lit(RECORD_TEXT))))
        .withColumns({"header": names, "records": F.slice(lines, 2, array_size(lines))})
        .drop("csv_text", "_lines")
    )


def parse(
    csv_df: DataFrame, columns: Sequence[str], *, keep_empty: bool = False
) -> DataFrame:
    """Return one row per record with the other columns of `csv_df`, `record_no` and `columns`.

    `record_no` is 1-based and offset by the split's `records_before`. With `keep_empty`, a text
    without records produces one row with a null `record_no`.
    """
    passthrough_columns = [
        column(name) for name in csv_df.drop("csv_text", "records_before").columns
    ]
    records_before = (
        col("records_before") if "records_before" in csv_df.columns else lit(0)
    )
    first_record_no = (records_before.cast("long") + 1).alias("_first_no")
    header = col("header")
    reverse_positions = [array_position(reverse(header), name) for name in columns]
    field_indices = [
        when(pos > 0, array_size(header) - pos).cast("int") for pos in reverse_positions
    ]
    explode = posexplode_outer if keep_empty else posexplode
    values = [
        unquote_csv_field(get("_fields", col("_places")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    return (
        split_records(csv_df)
        .withColumn("_places", once(array(*field_indices)))
        .select(
            *passthrough_columns,
            "_places",
            first_record_no,
            explode("records").alias("_index", "_record"),
        )
        .withColumn("_fields", once(split_csv_fields(col("_record"))))
        .withColumn("_values", once(struct(*values)))
        .select(
            *passthrough_columns,
            (col("_first_no") + col("_index")).alias("record_no"),
            "_values.*",
        )
    )


def column_names(csv_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, ordered by average position."""
    names_df = split_records(csv_df).select(posexplode("header").alias("place", "name"))
    ordered_df = (
        names_df.groupBy("name")
        .agg(avg("place").alias("place"))
        .orderBy("place", "name")
    )
    rows = ordered_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"over {MAX_COLUMNS} column names: do these files have headers?"
        )
    return [row.name for row in rows]


def read_requested_files(
    requests_df: DataFrame,
    folder: str,
    columns: Sequence[str],
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read only the files referenced by the `file_path` column.

    Returns the request's columns, a `status` and `columns`: one `read` row per record, or a single
    `empty` or `missing` row. A path is a URI, absolute, or relative to `folder`; globs and `..` are
    not supported. Tasks open the files directly, so nothing is listed or collected. A file is read
    once per request, which distributes a frequently requested file across all tasks.
    """
    spark = requests_df.sparkSession

    def add_file_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            paths = batch["path"].to_pylist()
            lengths = [
                resolver.length(path) if _is_valid_path(path) else None
                for path in paths
            ]
            yield batch.append_column("length", pa.array(lengths, pa.int64()))

    schema = f"{requests_df.schema.toDDL()}, path STRING, length BIGINT"
    resolved_df = requests_df.withColumn(
        "path", resolve_path(spark, col("file_path"), folder)
    )
    repartitioned_df = resolved_df.repartition(spark.sparkContext.defaultParallelism)
    files_df = materialize(repartitioned_df.mapInArrow(add_file_lengths, schema))
    file_exists = col("length").isNotNull()
    records_df = parse(
        read_csv_splits(files_df.filter(file_exists), split_bytes),
        columns,
        keep_empty=True,
    )
    status = when(col("record_no").isNull(), "empty").otherwise("read")
    missing_df = files_df.filter(~file_exists).select(
        *requests_df.columns, lit("missing").alias("status")
    )
    loaded_df = records_df.select(
        *requests_df.columns, status.alias("status"), *map(column, columns)
    )
    return loaded_df.unionByName(missing_df, allowMissingColumns=True)


def _is_valid_path(path: str | None) -> bool:
    """Check whether a qualified path is normalized and valid on common file systems."""
    if path is None or "\0" in path or len(path.encode()) > _MAX_PATH_BYTES:
        return False
    parts = path.replace("://", "/", 1).split("/")
    return all(
        0 < len(p.encode()) <= _MAX_NAME_BYTES and p not in (".", "..") for p in parts
    )
