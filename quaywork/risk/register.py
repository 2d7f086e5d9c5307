"""Completeness checks, rerun lineage and rollups over results, the job register and books."""

from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from quaywork import filesystem
from quaywork.functions.casts import is_finite
from quaywork.operators import hierarchy, skew
from quaywork.operators.gaps import find_missing_ranges
from quaywork.operators.transforms import Record, Transform, apply_transform
from quaywork.sources.parquet import read_table, get_table_path
from quaywork.sources.task_files import FileSystemResolver

BOOK_DETAILS = ("book_name", "desk", "loss_limit")


def job_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's loaded scenario count with its planned count.

    `status` is the first match among `unregistered`, `not_loaded`, `unplanned`, `short`,
    `over` and `complete`.
    """
    results_df = read_table(spark, data_dir, "scenario_pnl").filter(
        col("jobid").isNotNull()
    )
    loaded_counts_df = results_df.groupBy("jobid").agg(
        count(lit(1)).alias("row_count"),
        count_distinct("scenarioid").alias("loaded_scenarios"),
    )
    runs_df = read_table(spark, data_dir, "risk_runs").withColumn(
        "registered", lit(True)
    )
    planned_count = col("planned_scenarios")
    loaded_count = col("loaded_scenarios")
    status = (
        when(col("registered").isNull(), "unregistered")
        .when(col("row_count") == 0, "not_loaded")
        .when(planned_count.isNull(), "unplanned")
        .when(loaded_count < planned_count, "short")
        .when(loaded_count > planned_count, "over")
        .otherwise("complete")
    )
    return (
        runs_df.join(loaded_counts_df, "jobid", "full")
        .fillna(0, ["row_count", "loaded_scenarios"])
        .select(
            "jobid", planned_count, "row_count", loaded_count, status.alias("status")
        )
    )


def scenario_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing scenario ID ranges within each loaded job so they can be re-requested."""
    results_df = read_table(spark, data_dir, "scenario_pnl").filter(
        col("jobid").isNotNull()
    )
    return find_missing_ranges(results_df, ["jobid"], "scenarioid")


def rerun_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each job's rerun chain to its root job and flag the latest run per root.

    A job whose chain leads to a cycle has no root and is never marked current.
    """
    runs_df = read_table(spark, data_dir, "risk_runs")
    lineage_df = runs_df.join(
        hierarchy.find_roots(runs_df, "jobid", "rerun_of"), "jobid", "left"
    )
    has_root = col("root").isNotNull()
    submission_order = struct("submitted_at", "jobid")
    families_df = skew.with_group_totals(
        lineage_df,
        ["root"],
        spread_by=["jobid"],
        family_size=(F.sum, when(has_root, 1)),
        latest=(F.max, submission_order),
    )
    return families_df.select(
        "jobid",
        col("root").alias("root_jobid"),
        "depth",
        "family_size",
        (has_root & (col("latest") == submission_order)).alias("is_current"),
    )


def book_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up book, job and result counts and total P&L over each book and its descendants."""
    migration_pl = col("migration_pl")
    default_pl = col("default_pl")
    total_pl = when(
        is_finite(migration_pl) & is_finite(default_pl), migration_pl + default_pl
    )
    job_totals_df = (
        read_table(spark, data_dir, "scenario_pnl")
        .groupBy("jobid")
        .agg(count(lit(1)).alias("row_count"), F.sum(total_pl).alias("total_pl"))
    )
    book_totals_df = (
        read_table(spark, data_dir, "risk_runs")
        .join(job_totals_df, "jobid", "left")
        .groupBy("book_id")
        .agg(
            count(lit(1)).alias("job_count"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_pl").alias("total_pl"),
        )
    )
    books_df = (
        read_table(spark, data_dir, "risk_books")
        .join(book_totals_df, "book_id", "left")
        .fillna(0, ["job_count", "row_count"])
        .withColumn("book_count", lit(1))
    )
    measures = ["book_count", "job_count", "row_count", "total_pl"]
    return hierarchy.roll_up(books_df, "book_id", "parent_book_id", measures)


class BookLookup(Transform):
    """Enriches records with `book_found` and book details, looked up by `book_id`."""

    def __init__(self, books_path: str) -> None:
        self._path = books_path
        self._books: dict[int, Record] = {}

    def setup(self) -> None:
        fs, path = FileSystemResolver().locate(self._path)
        books = pq.read_table(path, columns=["book_id", *BOOK_DETAILS], filesystem=fs)
        self._books = {book["book_id"]: book for book in books.to_pylist()}

    def process(self, record: Record) -> Iterator[Record]:
        book = self._books.get(record["book_id"], {})
        yield {**record, **book, "book_found": bool(book)}

    def teardown(self) -> None:
        self._books = {}


def runs_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each job with book details from a lookup table loaded in each task's setup hook."""
    runs_df = read_table(spark, data_dir, "risk_runs").select("jobid", "book_id")
    books_path = filesystem.qualify_path(spark, get_table_path(data_dir, "risk_books"))
    details_ddl = spark.read.parquet(books_path).select(*BOOK_DETAILS).schema.toDDL()
    output_schema = f"{runs_df.schema.toDDL()}, book_found BOOLEAN, {details_ddl}"
    return apply_transform(runs_df, BookLookup(books_path), output_schema)
