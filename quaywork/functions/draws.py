"""Uniform random integers and dates, with inclusive bounds.

The column functions derive each value deterministically from a key, so results do not depend on
partitioning, row order or task retries. The persistent SQL functions are nondeterministic.
"""

import math
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, date_add, lit, pmod, when, xxhash64

from quaywork.catalog import table_name

_HASH_SPACE_SIZE = 2**64
_MIN_HASH = -(2**63)

# Combine two 52-bit samples into 104 bits, so modulo bias is negligible for any 64-bit range.
# Scaling a single rand() would produce only 2^53 distinct values.
RAND_RANGE_DDL = """
CREATE OR REPLACE FUNCTION {dataset}.rand_range(low BIGINT, high BIGINT) RETURNS BIGINT
RETURN CASE WHEN low <= high THEN CAST(
    low + (CAST(floor(rand() * 4503599627370496) AS DECIMAL(16)) * 4503599627370496BD
           + floor(rand() * 4503599627370496)) % (CAST(high AS DECIMAL(20)) - low + 1)
    AS BIGINT) END
"""

RAND_DATE_DDL = """
CREATE OR REPLACE FUNCTION {dataset}.rand_date(first_day DATE, final_day DATE) RETURNS DATE
RETURN CASE WHEN first_day <= final_day
    THEN date_add(first_day, CAST(floor(rand() * (datediff(final_day, first_day) + 1)) AS INT)) END
"""


def rand_range(low: int, high: int, *key_cols: Column) -> Column:
    """Return a pseudorandom integer from `low` to `high`, determined only by `key_cols`.

    Reducing a 64-bit hash to a wide range introduces modulo bias. Rejection sampling avoids this,
    with enough attempts that the probability of rejecting them all is below 2^-64.
    """
    span = high - low + 1
    if not (_MIN_HASH <= low <= high < 2**63 and span < 2**63):
        raise ValueError(f"not a usable range: {low} to {high}")
    remainder = _HASH_SPACE_SIZE % span
    attempts = (
        math.ceil(64 / math.log2(_HASH_SPACE_SIZE / remainder)) if remainder else 0
    )
    key_hash = xxhash64(*key_cols)
    *hashes, fallback = (
        xxhash64(key_hash, lit(attempt)) for attempt in range(attempts + 1)
    )
    accepted = [when(hashed >= _MIN_HASH + remainder, hashed) for hashed in hashes]
    return pmod(coalesce(*accepted, fallback), lit(span)) + lit(low)


def rand_date(start: date, end: date, *key_cols: Column) -> Column:
    """Return a pseudorandom date from `start` to `end`, determined only by `key_cols`."""
    return date_add(
        lit(start), rand_range(0, (end - start).days, *key_cols).cast("int")
    )


def register_random_functions(spark: SparkSession, dataset: str) -> None:
    """Register the SQL functions `rand_range(low, high)` and `rand_date(first, last)` in a dataset.

    Bounds may vary by row. Both return null if a bound is null or the bounds are reversed.
    """
    for ddl in (RAND_RANGE_DDL, RAND_DATE_DDL):
        spark.sql(ddl.format(dataset=table_name(dataset)))
