"""Copy, compare, sample and export the quote table.

Functions that take `data_dir` write only to a new workspace.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, count_if, lit

from quaywork.operators import copying, merge
from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.sinks import exports, tables
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace

SOURCE = "policy_quotes"
MIRROR = "policy_quotes_mirror"

SAMPLE_SHARE = 0.1
SAMPLE_SEED = 42


def flatten_quotes(quotes_df: DataFrame) -> DataFrame:
    """Flatten nested quote fields into scalar columns and hex-encode the binary receipt."""
    return quotes_df.select(
        "quote_id",
        "broker_id",
        "product",
        "quoted_at",
        "updated_at",
        "cover_start",
        "premium",
        *(
            col("vehicle")[field].alias(f"vehicle_{field}")
            for field in ("body", "built", "worth")
        ),
        array_size("drivers").alias("driver_count"),
        array_size("addons").alias("addon_count"),
        "remarks",
        F.hex("receipt").alias("receipt_hex"),
        "purchased",
    )


def compute_product_totals(
    quotes_df: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Compute row count and total premium by product, as control totals for validating a copy."""
    return quotes_df.groupBy(*extra_group_columns, "product").agg(
        count(lit(1)).alias("row_count"), F.sum("premium").alias("premium_sum")
    )


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stale mirror with the source quotes and return its flattened rows."""
    workspace, mirror_table = _create_stale_copy_workspace(spark, data_dir)
    copying.copy_table(spark, workspace.table(SOURCE), mirror_table)
    return flatten_quotes(tables.read(spark, mirror_table))


def copy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes that differ between the source and the mirror."""
    source_df, mirror_df = (
        read_table(spark, data_dir, name) for name in (SOURCE, MIRROR)
    )
    return copying.reconcile_tables(source_df, mirror_df, ["quote_id"])


def copy_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into the mirror, keeping newer mirror rows; return each quote's action."""
    workspace, mirror_table = _create_stale_copy_workspace(spark, data_dir)
    source_df = tables.read(spark, workspace.table(SOURCE))
    actions_df = merge.synchronize(
        source_df, mirror_table, ["quote_id"], coalesce("updated_at", "quoted_at")
    )
    return actions_df.join(tables.read(spark, mirror_table), "quote_id", "left").select(
        "quote_id", "action", "updated_at", "premium", "purchased"
    )


def copy_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy only changed `quote_date` partitions to the mirror and return a row for every date."""
    source_df, mirror_df = (
        read_table(spark, data_dir, name).withColumn(
            "quote_date", col("quoted_at").cast("date")
        )
        for name in (SOURCE, MIRROR)
    )
    table = Workspace.create(spark).table("quotes")
    tables.append(mirror_df, table, partition_by=["quote_date"])
    return copying.copy_changed_partitions(source_df, table)


def quote_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 quote history from the mirror (snapshot 1) and source (snapshot 2)."""
    history_table = Workspace.create(spark).table("quote_history")
    for snapshot_id, name in enumerate((MIRROR, SOURCE), start=1):
        merge.record_history(
            read_table(spark, data_dir, name), history_table, snapshot_id
        )
    return tables.read(spark, history_table).select(
        "quote_id", "valid_from", "valid_to", "updated_at", "premium", "purchased"
    )


def view_snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a report table from the high-cost view before and after refreshing the quotes."""
    workspace, quotes_table = _create_stale_copy_workspace(spark, data_dir)
    SqlRunner(spark, workspace.dataset).declare(
        get_bundled_sql_path(__file__, "high_cost_quotes.sql")
    )
    view = workspace.table("high_cost_quotes")
    report_table = workspace.table("high_cost_report")
    copying.copy_table(spark, view, report_table)
    copying.copy_table(spark, workspace.table(SOURCE), quotes_table)
    copying.copy_table(spark, view, report_table)
    return tables.read(spark, report_table)


def query_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily premiums to a history table before and after refreshing the quotes."""
    workspace, quotes_table = _create_stale_copy_workspace(spark, data_dir)
    runner = SqlRunner(spark, workspace.dataset)
    query_path = get_bundled_sql_path(__file__, "daily_premiums.sql")
    runner.append(query_path, "premium_history")
    copying.copy_table(spark, workspace.table(SOURCE), quotes_table)
    runner.append(query_path, "premium_history")
    return tables.read(spark, workspace.table("premium_history"))


def table_sample_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the same 10% key sample from source and mirror; return per-quote row counts in each."""
    workspace = Workspace.create(spark).attach(data_dir, SOURCE, MIRROR)

    def sample_table(name: str) -> DataFrame:
        target_table = workspace.table(f"{name}_sample")
        copying.copy_sample(
            spark,
            workspace.table(name),
            target_table,
            "quote_id",
            SAMPLE_SHARE,
            SAMPLE_SEED,
        )
        return tables.read(spark, target_table).select(
            "quote_id", lit(name).alias("origin")
        )

    samples_df = sample_table(SOURCE).unionByName(sample_table(MIRROR))
    return samples_df.groupBy("quote_id").agg(
        count_if(col("origin") == SOURCE).alias("source_rows"),
        count_if(col("origin") == MIRROR).alias("mirror_rows"),
    )


def json_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the quotes through JSON Lines and return the columns most prone to data loss."""
    quotes_df = read_table(spark, data_dir, SOURCE)
    export_folder = Workspace.create(spark).path("export")
    exports.write_json(quotes_df, export_folder)
    return flatten_quotes(
        exports.read_json(spark, export_folder, quotes_df.schema)
    ).select(
        "quote_id",
        "quoted_at",
        "cover_start",
        "premium",
        "remarks",
        "vehicle_worth",
        "driver_count",
        "addon_count",
        "receipt_hex",
    )


def _create_stale_copy_workspace(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, str]:
    """Return a new workspace with the source attached, and a `quotes` table copied from the mirror."""
    workspace = Workspace.create(spark).attach(data_dir, SOURCE)
    return workspace, workspace.store("quotes", read_table(spark, data_dir, MIRROR))
