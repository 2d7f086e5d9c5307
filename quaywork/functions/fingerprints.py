"""Row hashing for arbitrary schemas."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    map_entries,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from quaywork.catalog import column

# Use microsecond precision and a fixed time zone so the JSON depends only on the values.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_fingerprint(schema: StructType) -> Column:
    """Return a digest that matches for two rows only if all their values are equal.

    Spark's built-in hashes skip nulls, so `(1, null)` collides with `(null, 1)`. Serializing to
    JSON distinguishes them, and an extra hash of the raw values covers invalid UTF-8 strings.
    """
    row_json = to_json(struct(*map(column, schema.names)), _JSON_OPTIONS)
    raw_hash = xxhash64(*map(hashable, schema)).cast("string")
    return unhex(sha2(concat(row_json, raw_hash), 256))


def hashable(field: StructField) -> Column:
    """Return the column in a hashable form, as Spark's hash functions reject maps and variants."""
    value = column(field.name)
    return (
        value if _is_hashable(field.dataType) else to_json(struct(value), _JSON_OPTIONS)
    )


def value_digest(field: StructField) -> Column:
    """Hash a column, accounting for nulls and nesting but ignoring map entry order."""
    data_type = StructType([field]).toNullable()[0].dataType
    return _digest(column(field.name).cast(data_type), data_type)


def _digest(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        parts = [_digest(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        parts = [
            transform(value, lambda element: _digest(element, data_type.elementType))
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        parts = [
            sort_array(transform(map_entries(value), lambda x: _digest(x, entry_type)))
        ]
    elif isinstance(data_type, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0.
        parts = [value + 0.0]
    else:
        parts = [to_json(value) if isinstance(data_type, VariantType) else value]
    return xxhash64(value.isNull(), *parts)


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
