"""Expected columns and validation rules for transaction records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, trim, when

from quaywork.functions.casts import DATE_PATTERN, TIME_PATTERN, is_full_match
from quaywork.functions.fields import once

# The expected header of a transaction file.
TRANSACTION_COLUMNS = (
    "txn_id",
    "account_id",
    "booked_at",
    "amount",
    "currency",
    "memo",
)

_AMOUNT_PATTERN = r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,2})?"


def validate_records(df: DataFrame) -> DataFrame:
    """Add a `typed` struct of parsed `booked_at` and `amount`, and a `reason` for invalid rows."""
    booked_at = col("booked_at")
    amount = trim("amount")
    is_timestamp = is_full_match(booked_at, f"{DATE_PATTERN} {TIME_PATTERN}")
    is_amount = is_full_match(amount, _AMOUNT_PATTERN)
    typed_struct = struct(
        when(is_timestamp, booked_at.try_cast("timestamp_ntz")).alias("booked_at"),
        when(is_amount, amount.try_cast("decimal(14,2)")).alias("amount"),
    )
    reason = (
        when(isnull("txn_id"), "missing_txn_id")
        .when(isnull("account_id"), "missing_account_id")
        .when(isnull("typed.booked_at"), "bad_booked_at")
        .when(isnull("typed.amount"), "bad_amount")
    )
    return df.withColumn("typed", once(typed_struct)).withColumn("reason", reason)


def get_valid_records(df: DataFrame) -> DataFrame:
    """Return the valid records, with `booked_at` and `amount` cast from strings."""
    typed_columns = {name: col("typed")[name] for name in ("booked_at", "amount")}
    return (
        validate_records(df)
        .filter(isnull("reason"))
        .withColumns(typed_columns)
        .drop("typed", "reason")
    )


def get_invalid_records(df: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with the first failed check as `reason`."""
    return validate_records(df).filter(isnotnull("reason")).drop("typed")
