"""Load landed result files, and report on the loads and their source files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from quaywork.operators import ingest
from quaywork.operators.ingest import LOADED, LoadReport
from quaywork.operators.resends import find_duplicate_files
from quaywork.risk.results import (
    CSV_LINE_FORMAT,
    PLAIN_LINE_FORMAT,
    RESULT_KEY,
    RESULT_SCHEMA,
)
from quaywork.sinks import exports, tables
from quaywork.sources.parquet import read_table
from quaywork.streaming.consumer import Consumer
from quaywork.streaming.landing import ingest_new_files
from quaywork.workspace import Workspace

LINE_KEY = ("file_name", "drop_date", "line_no")


def ingest_results(
    spark: SparkSession, path: str, table: str, **options: object
) -> LoadReport:
    """Append comma-delimited result files to a table, loading or rejecting each file in full."""
    return ingest.ingest_delimited(spark, path, table, RESULT_SCHEMA, **options)


def load_result_csv(
    spark: SparkSession, path: str, table: str, **options: object
) -> LoadReport:
    """Append quoted CSV result files to a table, loading or rejecting each file in full."""
    return ingest.load_csv(spark, path, table, RESULT_SCHEMA, **options)


def ingest_new_results(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    ledger: str,
    checkpoint: str,
    run_no: int,
    *,
    sharded: bool = False,
) -> Consumer:
    """Incrementally load unprocessed result files and record this run in the ledger."""
    audit = {"run_no": lit(run_no)}
    return ingest_new_files(
        spark,
        landing_dir,
        PLAIN_LINE_FORMAT,
        table,
        ledger,
        checkpoint,
        audit,
        sharded=sharded,
    )


def compute_scenario_totals(results: DataFrame) -> DataFrame:
    """Return each scenario's row count, distinct job count, and migration and default P&L sums."""
    return results.groupBy("scenarioid").agg(
        count(lit(1)).alias("row_count"),
        count_distinct("jobid").alias("job_count"),
        F.sum("migration_pl").alias("migration_sum"),
        F.sum("default_pl").alias("default_sum"),
    )


def summarize_daily_loads(report: LoadReport) -> DataFrame:
    """Return file and row counts per drop date, with the table's cumulative row count."""
    is_loaded = col("status") == LOADED
    daily = report.files.groupBy(_extract_drop_date()).agg(
        count_distinct(when(is_loaded, col("file_path"))).alias("files_loaded"),
        count_distinct(when(~is_loaded, col("file_path"))).alias("files_rejected"),
        F.sum(when(is_loaded, col("record_count")).otherwise(0)).alias("rows_loaded"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = F.sum("rows_loaded").over(Window.orderBy("drop_date"))
    return daily.withColumn(
        "rows_total", running_total + (report.rows_total - report.rows_loaded)
    )


def get_file_history(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Return each file processed by `ingest_new_results` and its row count in the result table."""
    rows_per_file = results.groupBy("source_file").count()
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    return (
        ledger.join(rows_per_file, "source_file", "left")
        .groupBy(file_name, _extract_drop_date(), "run_no", "status")
        .agg(
            F.sum("line_count").alias("line_count"),
            coalesce(F.sum("count"), lit(0)).alias("table_rows"),
        )
    )


def split_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each landed line on commas into the four result columns, as strings."""
    return PLAIN_LINE_FORMAT.split(read_table(spark, data_dir, "pnl_lines")).select(
        *LINE_KEY, "texts.*"
    )


def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each landed line to the result schema, or report the first column that fails."""
    lines = PLAIN_LINE_FORMAT.parse(read_table(spark, data_dir, "pnl_lines"))
    typed = lines.withColumn("record", when(col("problem").isNull(), col("record")))
    return typed.select(*LINE_KEY, "record.*", "bad_column")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid landed lines, quarantine the rest and return the quarantine table."""
    ws = Workspace.create(spark)
    lines = read_table(spark, data_dir, "pnl_lines")
    quarantine = ws.table("quarantine")
    ingest.load_with_quarantine(
        lines, PLAIN_LINE_FORMAT, ws.table("results"), quarantine, RESULT_KEY
    )
    return tables.read(spark, quarantine)


def loader_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed lines that the plain delimited and CSV loaders parse differently."""
    outcome = when(col("problem").isNull(), "row").otherwise("bad")
    jobid = when(col("problem").isNull(), col("record.jobid"))
    line = col("line_text")
    is_simple = CSV_LINE_FORMAT.is_plainly_sound(line) & ~line.startswith(",")
    plain = PLAIN_LINE_FORMAT.parse(
        read_table(spark, data_dir, "pnl_lines").filter(~is_simple)
    ).select(
        *LINE_KEY,
        "line_text",
        outcome.alias("split_outcome"),
        jobid.alias("split_jobid"),
    )
    csv_outcome = when(CSV_LINE_FORMAT.is_record(line), outcome).otherwise("skipped")
    parsed = CSV_LINE_FORMAT.parse(plain).withColumns(
        {"csv_outcome": csv_outcome, "csv_jobid": jobid}
    )
    same_jobid = col("split_jobid").eqNullSafe(col("csv_jobid"))
    return parsed.filter(
        (col("split_outcome") != col("csv_outcome")) | ~same_jobid
    ).select(*LINE_KEY, "split_outcome", "csv_outcome", "split_jobid", "csv_jobid")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as `duplicate`, `revised` or `new`, and identify its original.

    A duplicate has the same content as an earlier file, regardless of name. A revised file has
    the same name as an earlier file but different content.
    """
    files = find_duplicate_files(
        read_table(spark, data_dir, "pnl_lines"), ["drop_date", "file_name"]
    )
    file_key = struct("drop_date", "file_name")
    copy_of = col("copy_of")
    # A file name occurs at most once per day, which bounds the window partition size.
    first_by_name = nullif(
        F.min(file_key).over(Window.partitionBy("file_name")), file_key
    )
    original = coalesce(copy_of, col("namesake"))
    status = when(copy_of.isNotNull(), "duplicate").when(
        original.isNotNull(), "revised"
    )
    return files.withColumn("namesake", first_by_name).select(
        "file_name",
        "drop_date",
        "line_count",
        status.otherwise("new").alias("status"),
        original["file_name"].alias("first_name"),
        original["drop_date"].alias("first_date"),
    )


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the result table as headerless CSV and read it back."""
    export_dir = Workspace.create(spark).path("export")
    exports.write_csv(read_table(spark, data_dir, "scenario_pnl"), export_dir)
    return exports.read_csv(spark, export_dir, RESULT_SCHEMA)


def _extract_drop_date() -> Column:
    """Parse the date from `file_path`'s parent directory, e.g. `2021-01-04` or `day=2021-01-04`."""
    date_str = regexp_extract("file_path", r"([^/=]*)/[^/]*\z", 1)
    return date_str.try_cast("date").alias("drop_date")
