"""Parse and report on the raw transaction files stored in a data folder's `txn_files` table."""

from pyspark.sql import DataFrame, SparkSession

from quaywork.operators.csv_files import detect_header_drift, infer_column_types
from quaywork.plans.scripts import SqlRunner, get_bundled_sql_path
from quaywork.sources import header_csv
from quaywork.sources.parquet import read_table
from quaywork.transactions.records import TRANSACTION_COLUMNS, get_valid_records
from quaywork.workspace import Workspace


def transaction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file using its own header into string records, numbered within the file."""
    files_df = read_table(spark, data_dir, "txn_files").select("file_path", "csv_text")
    return header_csv.parse(files_df, TRANSACTION_COLUMNS)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's drift from the six expected columns and its field count mismatches."""
    return detect_header_drift(
        read_table(spark, data_dir, "txn_files"), TRANSACTION_COLUMNS
    )


def suggested_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for each column in the files and count the values that do not match it."""
    return infer_column_types(read_table(spark, data_dir, "txn_files"))


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net amount, running balance and rolling 7-day sum per account and currency."""
    workspace = Workspace.create(spark)
    transactions_df = get_valid_records(transaction_records(spark, data_dir))
    workspace.store(
        "transactions", transactions_df.drop("file_path", "record_no", "memo")
    )
    return SqlRunner(spark, workspace.dataset).query(
        get_bundled_sql_path(__file__, "account_balances.sql")
    )
