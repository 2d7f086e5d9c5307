"""Translate CREATE TABLE and CREATE FUNCTION statements to Spark SQL."""

import json
import logging
import re

from quaywork.plans.dialect.masks import FLAGS, MASK, OPERAND, Masks
from quaywork.schemas import translate_type_names

log = logging.getLogger(__name__)

# Matches a CREATE TABLE or CREATE FUNCTION statement up to and including the object name.
DECLARATION = (
    r"\s*CREATE\s+(?P<manner>(?:\w+\s+)*?)(?P<kind>TABLE|FUNCTION)\s+"
    rf"(?P<name>(?:IF\s+NOT\s+EXISTS\s+)?{OPERAND})\s*"
)
_DEFINITION = re.compile(
    rf"{DECLARATION}(?:\s(?P<columns>{MASK}))?(?P<rest>\s.*)?", FLAGS
)

# Options that make Spark match the read and write behavior of warehouse text tables.
_TEXT_TABLE_OPTIONS = (
    "escape '\"', mode 'FAILFAST', emptyValue '', recursiveFileLookup true, "
    "ignoreLeadingWhiteSpace false, ignoreTrailingWhiteSpace false"
)

# Map warehouse file formats and external table options to their Spark equivalents.
_FORMATS = {
    "csv": "csv",
    "json": "json",
    "lines": "text",
    "newline_delimited_json": "json",
    "orc": "orc",
    "parquet": "parquet",
}
_OPTIONS = {
    "allow_quoted_newlines": "multiLine",
    "field_delimiter": "sep",
    "quote": "quote",
}


def translate_columns(columns: str, masks: Masks) -> str:
    """Convert column or parameter definitions to Spark types and strip their OPTIONS clauses."""
    return translate_type_names(
        masks.show(re.sub(rf"\bOPTIONS\s*{MASK}", "", columns, flags=FLAGS))
    )


def translate_ddl(statement: str, masks: Masks) -> str:
    """Translate a masked CREATE TABLE or CREATE FUNCTION; return other statements unchanged."""
    match = _DEFINITION.fullmatch(statement)
    if match is None:
        return statement
    modifiers, object_type, name, columns, rest = match.groups("")
    modifiers = modifiers.upper()
    if object_type.upper() == "FUNCTION":
        # Temporary functions are script-scoped in the warehouse but session-scoped in Spark.
        modifiers = "OR REPLACE TEMPORARY " if "TEMP" in modifiers else modifiers
        returns, body = re.split(r"\bAS\b", rest, maxsplit=1, flags=FLAGS)
        return f"CREATE {modifiers}FUNCTION {name}{columns} {translate_type_names(returns)} RETURN {body}"
    if type_match := re.fullmatch(rf"\s*TYPE\s*({OPERAND})(.*)", rest, FLAGS):
        return f"CREATE TABLE {name} {columns} {_translate_text_table(*type_match.groups(), masks)}"
    if "EXTERNAL" in modifiers:
        return f"CREATE TABLE {name} {columns} {_translate_external_table(masks.show(rest))}"

    # Drop clustering and options: they do not affect results and have no direct Spark equivalent.
    clauses, query = re.fullmatch(r"(.*?)(\bAS\b.*)?", rest, FLAGS).groups("")
    modifiers = "TEMPORARY " if "TEMP" in modifiers else modifiers
    return f"CREATE {modifiers}TABLE {name} {columns} {_translate_partitioning(clauses, masks)} {query}"


def _translate_partitioning(clauses: str, masks: Masks) -> str:
    match = re.search(
        r"\bPARTITION\s+BY\s*(.+?)\s*(?:\b(?:CLUSTER|OPTIONS)\b|\Z)", clauses, FLAGS
    )
    partition_key = masks.show(match[1]) if match else ""
    if re.fullmatch(r"(?!_PARTITION)\w+|`[^`]+`", partition_key, FLAGS):
        return f"PARTITIONED BY ({partition_key})"
    if partition_key:
        log.warning(
            "PARTITION BY %s is not a column; the table is stored without partitions",
            partition_key,
        )
    return ""


def _translate_text_table(provider: str, clauses: str, masks: Masks) -> str:
    """Translate `TYPE text` to Spark clauses, using CSV unless TBLPROPERTIES sets a format."""
    match = re.search(rf"\bTBLPROPERTIES\s*({MASK})", clauses, FLAGS)
    properties = json.loads(masks.string(match[1]) or "") if match else {}
    file_format = _FORMATS.get(properties.pop("format", "csv"))
    if (
        (masks.string(provider) or provider).lower() != "text"
        or file_format is None
        or properties
    ):
        raise ValueError(
            f"unsupported table type: {masks.show(provider + clauses).strip()}"
        )
    location = clauses.replace(match[0], "") if match else clauses
    return f"USING {file_format} OPTIONS ({_TEXT_TABLE_OPTIONS}){location}"


def _translate_external_table(clauses: str) -> str:
    """Translate `OPTIONS (format = ..., uris = [...], ...)` to Spark clauses."""
    string_pattern = r"'(?:[^'\\]|\\.)*'"
    pairs = re.findall(
        rf"(\w+)\s*=\s*(?:array\(\s*({string_pattern})\s*\)|({string_pattern}|\w+))",
        clauses,
    )
    options = {
        key.lower(): array_element or value for key, array_element, value in pairs
    }
    file_format = _FORMATS.get(options.pop("format", "").strip("'").lower())
    location = options.pop("uris", "")
    skip_rows = options.pop("skip_leading_rows", "0")
    options.pop("description", None)
    is_supported = options.keys() <= _OPTIONS.keys() and skip_rows in ("0", "1")
    if not (file_format and location.startswith("'") and is_supported):
        raise ValueError(f"unsupported external table: {clauses.strip()}")
    spark_options = [f"{_OPTIONS[key]} {value}" for key, value in options.items()]
    spark_options += [f"header {skip_rows == '1'}", _TEXT_TABLE_OPTIONS]
    return (
        f"USING {file_format} OPTIONS ({', '.join(spark_options)}) LOCATION {location}"
    )
