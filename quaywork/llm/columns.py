"""Column expressions shared by the LLM operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    regexp_count,
    transform,
)

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

MAX_ID = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced, so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"{NON_SPACE}+")).cast("long")


def has_word(text: Column) -> Column:
    """Return whether a text contains at least one word."""
    return text.rlike(NON_SPACE)


def sortable_id(col_name: str = "doc_id") -> Column:
    """Cast an ID column to long, replacing nulls with `MAX_ID` so they sort last."""
    return coalesce(col(col_name).cast("long"), lit(MAX_ID))


def original_id(id_col: Column) -> Column:
    """Invert `sortable_id` by mapping `MAX_ID` back to null."""
    return nullif(id_col, lit(MAX_ID))


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Otherwise, an expression referenced inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]
