"""Load transaction files into typed tables, in batch or streaming mode."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quaywork.operators.csv_files import map_files
from quaywork.operators.skew import get_latest_per_key
from quaywork.sinks import tables
from quaywork.sources import header_csv
from quaywork.sources.csv_pieces import read_csv_splits
from quaywork.sources.streams import watch_files
from quaywork.streaming.consumer import Batch, Consumer, OutputTable, cached
from quaywork.transactions.records import (
    TRANSACTION_COLUMNS,
    get_invalid_records,
    get_valid_records,
)
from quaywork.workspace import materialize

TRANSACTION_SCHEMA = (
    "file_path STRING, txn_id STRING, account_id STRING, booked_at TIMESTAMP_NTZ, "
    "amount DECIMAL(14,2), currency STRING, memo STRING"
)
DAILY_TOTALS_SCHEMA = (
    "booked_date DATE, currency STRING, record_count BIGINT, amount_sum DECIMAL(24,2), "
    "last_booked_at TIMESTAMP_NTZ"
)
FILLED_SCHEMA = "file_path STRING, record_no BIGINT, file_records BIGINT, txn_id STRING, currency STRING"


def forward_fill_currencies(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write each record's ID and currency, forward-filling missing currencies within each file."""

    def forward_fill(file_path: str, records_pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = records_pdf.reindex(columns=["txn_id", "currency"]).astype("string")
        return pdf.assign(
            file_path=file_path,
            record_no=range(1, len(pdf) + 1),
            file_records=len(pdf),
            currency=pdf["currency"].ffill(),
        )

    return map_files(spark, input_path, forward_fill, FILLED_SCHEMA, output_path)


def load_latest_versions(
    files_df: DataFrame, table: str, quarantine_table: str
) -> None:
    """Overwrite `table` with the latest transactions and `quarantine_table` with invalid records.

    `files_df` holds files or file splits, as returned by `header_csv.read_folder`, with a
    `landed_at` column. The latest version of each transaction is chosen by `landed_at`, with ties
    broken by the greatest `file_path`, then the greatest `record_no`.
    """
    records_df = materialize(header_csv.parse(files_df, TRANSACTION_COLUMNS))
    tables.replace(get_invalid_records(records_df), quarantine_table)
    order_by = ["landed_at", "file_path", "record_no"]
    latest_df = get_latest_per_key(
        get_valid_records(records_df), ["txn_id"], order_by, count_as="versions"
    )
    tables.replace(
        latest_df.select(*TRANSACTION_COLUMNS, "file_path", "versions"), table
    )


def watch_transactions(
    spark: SparkSession, folder: str, table: str, totals_table: str, checkpoint: str
) -> Consumer:
    """Append each new file's valid transactions to `table` and update the daily `totals_table`.

    Late-arriving records are counted under their booking date.
    """

    def process_batch(batch: Batch) -> None:
        records_df = header_csv.parse(read_csv_splits(batch.rows), TRANSACTION_COLUMNS)
        with cached(get_valid_records(records_df).drop("record_no")) as transactions_df:
            batch.append(transactions_df, table)
            metrics_df = transactions_df.select(
                col("booked_at").cast("date").alias("booked_date"),
                "currency",
                lit(1).alias("record_count"),
                col("amount").alias("amount_sum"),
                col("booked_at").alias("last_booked_at"),
            )
            keys = ["booked_date", "currency"]
            batch.accumulate(
                metrics_df,
                totals_table,
                keys,
                record_count=F.sum,
                amount_sum=F.sum,
                last_booked_at=F.max,
            )

    outputs = [
        OutputTable(table, TRANSACTION_SCHEMA),
        OutputTable(totals_table, DAILY_TOTALS_SCHEMA),
    ]
    return Consumer(watch_files(spark, folder), process_batch, checkpoint, outputs)
