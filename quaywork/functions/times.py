"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("long")


def epoch_second(timestamp: Column) -> Column:
    """Return the number of whole seconds from the Unix epoch to `timestamp`."""
    return (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("long")
