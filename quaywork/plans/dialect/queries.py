"""Translate a statement's expressions and clauses to Spark SQL, innermost brackets first."""

import re
from collections.abc import Iterator
from quaywork.plans.dialect.ddl import DECLARATION, translate_columns
from quaywork.plans.dialect.dml import build_select_replace
from quaywork.schemas import translate_type_names

# Zero-based and one-based array subscripts. The SAFE_ variants return null when out of bounds.
_SUBSCRIPTS = {
    "OFFSET": "{0}[CAST({1} AS INT)]",
    "ORDINAL": "{0}[CAST({1} - 1 AS INT)]",
    "SAFE_OFFSET": "get({0}, try_cast({1} AS INT))",
    "SAFE_ORDINAL": "get({0}, try_cast({1} - 1 AS INT))",
}

_SET_OPERATOR = "UNION|INTERSECT|EXCEPT"
_QUERY_END = rf"ORDER\s+BY|LIMIT|{_SET_OPERATOR}"
_KEYWORD = (
    rf"{_QUERY_END}|WHERE|GROUP|HAVING|QUALIFY|WINDOW|LEFT|INNER|CROSS|JOIN|ON|WITH"
)
_AS = rf"(?:AS\s+)?(?!(?:{_KEYWORD})\b)"
_CONTAINS = r"(\g<negated>(nvl(array_size\g<array>, 0) > 0 AND array_contains(\g<array>, \g<value>)))"
_GENERATOR_ALIAS = re.compile(r"\bAS (\w+)_rows\((?:`\w+`, )?\1\)")


def other_readings(statement: str) -> Iterator[str]:
    """Yield fallback translations for SQL whose meaning depends on types resolved by Spark.

    ARRAY_AGG may reference a table to aggregate entire rows. Unnested elements may be structs,
    whose fields can be referenced without the element's alias.
    """
    yield re.sub(r"('item', )\s*(\w+)\s*\)", r"\1struct(\2.*))", statement)
    struct_expansion = r"\g<0> JOIN LATERAL (SELECT \1.*)"
    for match in _GENERATOR_ALIAS.finditer(statement):
        yield statement[: match.start()] + match.expand(struct_expansion) + statement[
            match.end() :
        ]
    yield _GENERATOR_ALIAS.sub(struct_expansion, statement)
