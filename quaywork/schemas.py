"""Parse schema declarations and conform DataFrames to a table's schema by column name."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StructType,
)

from quaywork.catalog import identifier

# Warehouse dialect type names mapped to their Spark equivalents.
WAREHOUSE_TYPES = {
    "BOOL": "BOOLEAN",
    "BYTES": "BINARY",
    "DATETIME": "TIMESTAMP_NTZ",
    "FLOAT64": "DOUBLE",
    "INT64": "BIGINT",
    "NUMERIC": "DECIMAL(38, 9)",
    "VARCHAR": "STRING",
}

# Matches a type name: a word after a field name or an opening `<`, and before the field's end.
_TYPE_WORD = re.compile(r"((?:[\w`]\s|[:<])\s*)(\w+)(?=\s*(?:[,>]|(?i:NOT\s+NULL)|$))")


class SchemaMismatch(ValueError):
    """A DataFrame's schema is incompatible with the target table. Nothing was written."""


def parse_schema(schema: str | StructType) -> StructType:
    """Parse a schema from Spark DDL (`id BIGINT`) or the warehouse dialect (`id:INT64`)."""
    return (
        schema
        if isinstance(schema, StructType)
        else StructType.fromDDL(translate_type_names(schema))
    )


def translate_type_names(ddl: str) -> str:
    """Translate warehouse type names in a field list to Spark types, preserving field names."""
    return _TYPE_WORD.sub(
        lambda match: match[1] + WAREHOUSE_TYPES.get(match[2].upper(), match[2]), ddl
    )


def disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Make column names unique by appending the column index to empty or duplicate names."""
    unique_names: dict[str, str] = {}
    for index, name in enumerate(names):
        while not name or name.lower() in unique_names:
            name += f"_{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _is_assignable(source: DataType, target: DataType) -> bool:
    if isinstance(source, NullType):
        return True
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        return not (
            isinstance(source, FractionalType) and isinstance(target, IntegralType)
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _is_assignable(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        key_types_match = _is_same_type(source.keyType, target.keyType)
        return key_types_match and _is_assignable(source.valueType, target.valueType)
    if isinstance(source, StructType) and isinstance(target, StructType):
        return source.names == target.names and all(
            _is_assignable(source_field.dataType, target_field.dataType)
            for source_field, target_field in zip(source, target)
        )
    return _is_same_type(source, target)


def _is_same_type(source: DataType, target: DataType) -> bool:
    return source.simpleString() == target.simpleString()


def conform_to_schema(
    df: DataFrame, schema: StructType, *, exact: bool = False
) -> DataFrame:
    """Reorder the columns of `df` to follow `schema`, matching names case-insensitively.

    Missing nullable columns are filled with null and numeric widths may differ. With `exact`, every
    column must be present with the declared type. Undeclared columns are always rejected.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    target_names = {field.name.lower() for field in schema}
    is_compatible = _is_same_type if exact else _is_assignable
    errors = [
        f"{name} is not declared"
        for name in df.columns
        if name.lower() not in target_names
    ]
    if len(source_fields) < len(df.columns):
        errors.append("a column name is repeated")
    select_exprs = []
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        quoted_name = identifier(field.name)
        if source_field is None:
            if exact or not field.nullable:
                errors.append(f"{field.name} is missing")
            select_exprs.append(f"NULL AS {quoted_name}")
        elif is_compatible(source_field.dataType, field.dataType):
            select_exprs.append(f"{identifier(source_field.name)} AS {quoted_name}")
        else:
            actual_type = source_field.dataType.simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df if df.columns == schema.names else df.selectExpr(*select_exprs)
