"""Expressions for splitting delimited text into fields, with or without CSV quoting.

Under CSV quoting, a field that starts with a double quote extends to its closing quote, and quotes
inside it are escaped by doubling. Quotes in unquoted fields are literal, as are all backslashes.
Spark's CSV reader silently repairs malformed quoting and cannot distinguish missing fields from
empty ones, so loaders that need to detect these cases use these expressions.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Split on every delimiter, treating quotes as literal and keeping empty fields."""
    return split(line, re.escape(delimiter), -1)


def split_csv_fields(record: Column, delimiter: str = ",") -> Column:
    """Split on delimiters outside quotes. Fields keep their quotes; see `unquote_csv_field`."""
    sep = _escape_delimiter(delimiter)
    field_pattern = f"((?:{QUOTED_FIELD_PATTERN})?+[^{sep}]*+){sep}"
    return when(
        record.contains('"'),
        regexp_extract_all(concat(record, lit(delimiter)), lit(field_pattern)),
    ).otherwise(split_fields(record, delimiter))


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_fields`, returning null if it is empty."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(
        ~field.isin("", '""'),
        when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        ),
    )


def quote_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it only when necessary."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    # An unquoted byte order mark would be stripped at the start of a file.
    needs_quoting = reduce(or_, (text.contains(char) for char in ',"\r\n\ufeff'))
    return when(needs_quoting, quoted).otherwise(text)


def has_malformed_quotes(record: Column, delimiter: str = ",") -> Column:
    """Return whether a quoted field is unterminated or has characters after its closing quote."""
    sep = _escape_delimiter(delimiter)
    field_pattern = f'(?:{QUOTED_FIELD_PATTERN}|(?!")[^{sep}]*+)'
    return record.contains('"') & ~record.rlike(
        rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"
    )


def is_blank(text: Column) -> Column:
    """Return whether text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def once(value: Column) -> Column:
    """Evaluate `value` once per row. The result must be selected as a top-level column.

    Catalyst inlines a projected expression into every filter that references it, but never inlines
    a generator's output. Using a generator avoids reparsing a line for each of its fields.
    """
    return explode(array(value))


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"not a CSV delimiter: {delimiter!r}")
    return re.escape(delimiter)
