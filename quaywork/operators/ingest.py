"""Load headerless text files into typed tables.

`load_files` accepts or rejects each file as a whole. `load_with_quarantine` validates each line
individually. Neither shuffles the lines.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from quaywork import catalog
from quaywork.functions.fields import is_blank
from quaywork.operators.skew import join_lookup
from quaywork.sinks import tables
from quaywork.sources.lines import (
    BROKEN_QUOTING,
    FIELD_COUNT,
    LineFormat,
    decode_path,
    read_lines,
    list_skipped_files,
)
from quaywork.workspace import materialize

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# A large file may be delivered in shards, named like `results.csv-00002-of-00016`.
SHARD_SUFFIX = r"-[0-9]{5,}-of-[0-9]{5,}\z"

# Up to this many rejected files are logged by name and pruned from the scan. Above this limit,
# they are excluded with an anti join.
MAX_LISTED_REJECTIONS = 1000


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load.

    `files` is the output of `validate_files`. `faulty_lines` explains why files were rejected. It
    is lazy, so those files are only reread if it is evaluated.
    """

    rows_loaded: int
    rows_total: int
    files: DataFrame
    faulty_lines: DataFrame
    path: str | list[str]

    @property
    def rejected(self) -> DataFrame:
        """The files that failed validation and were not loaded."""
        return self.files.filter(col("status") == REJECTED)

    @cached_property
    def skipped(self) -> DataFrame:
        """The `file_path` of each file skipped because of its name, based on a new listing."""
        skipped_files = list_skipped_files(self.files.sparkSession, self.path)
        return skipped_files.select(
            col("path").alias("file_path"), lit(SKIPPED).alias("status")
        )


def validate_files(
    lines: DataFrame, line_format: LineFormat, *, sharded: bool = False
) -> DataFrame:
    """Check whether each `source_file` can be loaded. Only counts are shuffled.

    Returns each file's `file_path`, `status`, `line_count`, `record_count` and `bad_lines`. With
    `sharded`, all shards of a file share the same path and status.
    """
    line = col("line_text")
    prechecked = lines.select(
        "source_file",
        line_format.is_record(line).alias("is_record"),
        when(~line_format.is_plainly_sound(line), line).alias("line_text"),
    )
    path = col("source_file")
    error_count = col("bad_lines")
    if sharded:
        path = regexp_replace(path, SHARD_SUFFIX, "")
        error_count = F.sum(error_count).over(Window.partitionBy("file_path"))
    return (
        line_format.parse(prechecked)
        .groupBy("source_file")
        .agg(
            count(lit(1)).alias("line_count"),
            count_if("is_record").alias("record_count"),
            count("problem").alias("bad_lines"),
        )
        .withColumn("file_path", decode_path(path))
        .withColumn("status", when(error_count > 0, REJECTED).otherwise(LOADED))
    )


def split_by_file_status(
    lines: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (accepted, rejected) using the file statuses from `validate_files`."""
    rejected = files.filter(col("status") == REJECTED)
    rejections = rejected.select("source_file", "bad_lines").take(
        MAX_LISTED_REJECTIONS + 1
    )
    for file in rejections[:MAX_LISTED_REJECTIONS]:
        log.warning("rejected %s (faulty lines: %d)", *file)
    if len(rejections) <= MAX_LISTED_REJECTIONS:
        is_rejected = col("source_file").isin([file.source_file for file in rejections])
        return lines.filter(~is_rejected), lines.filter(is_rejected)
    log.warning("more files were rejected; the report of the load has them all")
    paths = materialize(rejected.select("source_file"))
    keys = ["source_file"]
    return join_lookup(lines, paths, keys, "left_anti"), join_lookup(
        lines, paths, keys, "left_semi"
    )


def load_files(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    line_format: LineFormat,
    *,
    sharded: bool = False,
    default_project: str | None = None,
    count_total: Callable[[], int] | None = None,
) -> LoadReport:
    """Append the files at `path` to a table, creating it if it does not exist.

    A file with any invalid line is rejected entirely and reported. Rows are not deduplicated:
    loading a file twice appends it twice. Files are read once for validation and again for
    loading, and must not change in between. See `validate_files` for `sharded`.

    The table's rows are counted after the append. A caller that aggregates the whole table anyway
    can avoid that scan by passing `count_total`, which is called instead and returns the row count.
    """
    table = catalog.resolve_name(table, default_project)
    lines = read_lines(spark, path)
    files = materialize(validate_files(lines, line_format, sharded=sharded))
    accepted, rejected = split_by_file_status(lines, files)
    rows_loaded = tables.append(
        line_format.records(accepted.drop("source_file")), table
    )
    target = tables.read(spark, table)
    rows_total = count_total() if count_total else target.count()
    log.info("loaded %d rows; %s now holds %d", rows_loaded, table, rows_total)
    invalid_lines = line_format.parse(rejected).filter(col("problem").isNotNull())
    invalid_lines = invalid_lines.select(*lines.columns, "problem", "bad_column")
    return LoadReport(rows_loaded, rows_total, files, invalid_lines, path)


def ingest_delimited(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    schema: str | StructType,
    delimiter: str = ",",
    **options: object,
) -> LoadReport:
    """Load delimited text with `load_files`, splitting on every delimiter regardless of quotes."""
    return load_files(spark, path, table, LineFormat(schema, delimiter), **options)


def load_csv(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    schema: str | StructType,
    delimiter: str = ",",
    **options: object,
) -> LoadReport:
    """Load headerless CSV, one record per line, with `load_files`."""
    return load_files(
        spark, path, table, LineFormat(schema, delimiter, quoted=True), **options
    )


def load_with_quarantine(
    lines: DataFrame,
    line_format: LineFormat,
    table: str,
    quarantine_table: str,
    required: Sequence[str] = (),
    state_folder: str | None = None,
) -> tuple[int, int]:
    """Append valid lines to `table` and invalid lines to `quarantine_table`; return both counts.

    A quarantined row keeps its columns and gets the first `reason` that applies: `blank`,
    `broken_quoting`, `field_count`, `bad_number` for a value that is invalid for its type, or
    `missing_key` for a blank `required` column. For the last two, `bad_column` names the column.
    Rerunning with the same `state_folder` performs only the appends that have not completed.
    """
    columns = line_format.struct.names
    blank_keys = (
        when(is_blank(col("texts")[key]), key) for key in columns if key in required
    )
    missing_key = coalesce(*blank_keys, lit(None).cast("string"))
    reason = (
        when(is_blank(col("line_text")), "blank")
        .when(col("problem") == BROKEN_QUOTING, BROKEN_QUOTING)
        .when(col("field_count") != len(columns), FIELD_COUNT)
        .when(col("bad_column").isNotNull(), "bad_number")
        .when(missing_key.isNotNull(), "missing_key")
    )
    bad_column = when(col("reason") == "bad_number", col("bad_column")).when(
        col("reason") == "missing_key", missing_key
    )
    parsed = line_format.parse(lines).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    invalid = parsed.filter(~is_valid).select(
        *lines.columns, "reason", bad_column.alias("bad_column")
    )
    load_receipt, quarantine_receipt = (
        state_folder and f"{state_folder}/append-{n}.json" for n in (1, 2)
    )
    loaded = load_receipt and tables.finish_append(
        lines.sparkSession, table, load_receipt
    )
    if loaded is None:
        observation = Observation()
        observed = parsed.observe(observation, count(lit(1)).alias("lines"))
        loaded = tables.append(
            observed.filter(is_valid).select("record.*"), table, receipt=load_receipt
        )
        lines_read = observation.get["lines"]
    else:
        lines_read = lines.count()
    quarantined = tables.append(invalid, quarantine_table, receipt=quarantine_receipt)
    if loaded + quarantined != lines_read:
        raise RuntimeError(
            f"read {lines_read} lines, loaded {loaded}, quarantined {quarantined}"
        )
    log.info("loaded %d lines into %s and quarantined %d", loaded, table, quarantined)
    return loaded, quarantined
