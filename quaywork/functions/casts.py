"""Strict casting of text fields to declared types.

Spark's casts are too permissive for data files: `1.5d`, `NaN` and `1e999` parse as doubles
and `2021` as a date. Here a field is only valid if it also matches its type's standard format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    trim,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from quaywork.functions.fields import is_blank

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_NTZ_PATTERN = rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?"

# Accepted text format for each data type.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]++"),
    (FractionalType, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"),
    (BooleanType, r"(?i:true|false|t|f|yes|no|y|n|1|0)"),
    (DateType, DATE_PATTERN),
    (TimestampNTZType, _TIMESTAMP_NTZ_PATTERN),
    (TimestampType, rf"{_TIMESTAMP_NTZ_PATTERN}(?:Z| UTC|[+-][0-9]{{2}}:[0-9]{{2}})?"),
)

# Common numeric formats, limited in length so a match is known to be in range without casting.
_SAFE_CAST_PATTERNS = {
    LongType(): r"-?[0-9]{1,18}+",
    IntegerType(): r"-?[0-9]{1,9}+",
    DoubleType(): r"-?[0-9]{1,300}+(?:\.[0-9]*+)?+",
}


def safe_cast_pattern(data_type: DataType) -> str | None:
    """Return a regex that matches only valid values of the type, or None if it has none."""
    return _SAFE_CAST_PATTERNS.get(data_type)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its declared type. Only meaningful where `is_invalid_value` is false.

    Strings are returned unchanged. For other types, spaces are trimmed and blanks become null.
    """
    if isinstance(data_type, StringType):
        return text
    trimmed = trim(text)
    return when(trimmed != "", trimmed.try_cast(data_type))


def is_invalid_value(text: Column, data_type: DataType) -> Column:
    """Return whether a non-blank field is malformed, non-finite or out of range for its type."""
    if isinstance(data_type, StringType):
        return lit(False)
    pattern = next(
        (regex for cls, regex in _TYPE_PATTERNS if isinstance(data_type, cls)), None
    )
    if pattern is None:
        raise ValueError(f"a text field cannot hold {data_type.simpleString()}")
    value = cast_field(text, data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        in_range = coalesce(F.abs(value) < float("inf"), lit(False))
    else:
        in_range = value.isNotNull()
    return ~is_blank(text) & ~(is_full_match(trim(text), pattern) & in_range)


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def finite_sum(number: Column) -> Column:
    """Sum the finite values, returning null if there are none."""
    return F.sum(when(is_finite(number), number))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct of `fields_ddl`; return null for other input.

    `from_json` ignores anything after the closing brace. To detect trailing content, the text is
    wrapped in an array with a sentinel second element, which is only reached if nothing trails the
    object. The sentinel holds the digest of the input, so the input cannot forge it.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"_end":"'), digest, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped, f"ARRAY<STRUCT<{fields_ddl}, _end STRING>>", strict_options
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["_end"] == digest)
    return get(get(validated, 0), 0)
