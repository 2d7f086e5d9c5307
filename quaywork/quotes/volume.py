"""Build large quote tables for volume tests, and explode quotes into their items."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from quaywork.operators.amplify import RandomColumnSpec, amplify_table
from quaywork.operators.transforms import Record, flat_map_rows
from quaywork.quotes.copies import SOURCE
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace

SEED = 42
STAMPS = RandomColumnSpec()

ITEM_SCHEMA = (
    "quote_id BIGINT, kind STRING, item_no INT, age INT, claims INT, addon STRING"
)


def table_amplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 20 copies of the quotes to a new table; return their random dates, IDs and details."""
    amplified = _build_amplified_table(spark, data_dir, by_date=False)
    return amplified.select(
        STAMPS.date_column, STAMPS.id_column, "quote_id", "product", "premium"
    )


def amplify_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 20 copies of the quotes partitioned by random date; count rows by date and product."""
    day = STAMPS.date_column
    counts = (
        _build_amplified_table(spark, data_dir, by_date=True)
        .groupBy(day, "product")
        .count()
    )
    product_counts = counts.groupBy("product").agg(
        map_from_entries(collect_list(struct(day, "count"))).alias("by_day"),
        F.sum("count").alias("product_rows"),
    )
    date_range = sequence(lit(STAMPS.first_date), lit(STAMPS.last_date))
    row_count = coalesce(try_element_at("by_day", day), lit(0)).alias("row_count")
    product_dates = product_counts.withColumn(day, explode(date_range))
    return product_dates.select(day, "product", row_count, "product_rows")


def items_of(quote: Record) -> Iterator[Record]:
    """Yield one record for each element of a quote's `drivers` and `addons`."""
    for number, driver in enumerate(quote["drivers"] or (), start=1):
        yield {
            "quote_id": quote["quote_id"],
            "kind": "driver",
            "item_no": number,
            **(driver or {}),
        }
    for number, addon in enumerate(quote["addons"] or (), start=1):
        yield {
            "quote_id": quote["quote_id"],
            "kind": "addon",
            "item_no": number,
            "addon": addon,
        }


def quote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each quote row into its drivers and add-ons by flat-mapping `items_of`."""
    quotes = read_table(spark, data_dir, SOURCE).select("quote_id", "drivers", "addons")
    return flat_map_rows(quotes, items_of, ITEM_SCHEMA)


def _build_amplified_table(
    spark: SparkSession, data_dir: str, *, by_date: bool
) -> DataFrame:
    ws = Workspace.create(spark).attach(data_dir, SOURCE)
    amplify_table(
        spark, ws.table(SOURCE), ws.table("grown"), seed=SEED, by_date=by_date
    )
    return tables.read(spark, ws.table("grown"))
