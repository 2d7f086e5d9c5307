"""Read headerless text files as lines and parse the lines into typed records."""

import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    lit,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructType

from quaywork import filesystem
from quaywork.functions import casts, fields
from quaywork.schemas import parse_schema
from quaywork.sizing import packed
from quaywork.sources.listing import is_hidden, list_files

BROKEN_QUOTING = "broken_quoting"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_COMMON_DELIMITERS = (",", ";", "|", "\t")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a file, glob or folder tree into one row per line, with `source_file` and `line_text`.

    No header is skipped and empty lines are kept. Large files are read in parallel. Spark cannot
    read a file whose name starts with `_` or `.`: passing one raises an error, and
    `list_skipped_files` lists those in a folder.
    """
    for input_path in [path] if isinstance(path, str) else path:
        if re.search(r"(?:\A|/)[_.][^/]*\Z", input_path) and not filesystem.is_folder(
            spark, input_path
        ):
            raise ValueError(f"{input_path} would be skipped for its name; rename it")
    return with_source_file(packed(spark.read.text(path, recursiveFileLookup=True)))


def list_skipped_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the `path` and `length` of each file that `read_lines` skips because of its name."""
    listings = (
        list_files(spark, input_path)
        for input_path in ([path] if isinstance(path, str) else path)
    )
    return (
        reduce(DataFrame.union, listings)
        .filter(is_hidden(col("file_path")))
        .drop("file_path")
    )


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select `source_file` and `line_text` from a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("line_text")
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded `source_file` value."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class LineFormat:
    """Rules for parsing a line into a record of `schema`.

    By default, the line is split at every delimiter, extra fields are dropped, missing fields are
    null and strings are kept verbatim. With `quoted`, the line is parsed as a CSV record: it must
    have exactly the declared fields, empty fields are null and an empty line is not a record.
    """

    schema: str | StructType
    delimiter: str = ","
    quoted: bool = False

    @cached_property
    def struct(self) -> StructType:
        """The schema as a `StructType`."""
        return parse_schema(self.schema)

    def is_record(self, line: Column) -> Column:
        """Check whether a line represents a record, valid or not."""
        return line != "" if self.quoted else lit(True)

    def is_plainly_sound(self, line: Column) -> Column:
        """Validate typical lines with a single regex. Lines that do not match may still be valid."""
        delimiter = re.escape(self.delimiter)
        patterns = [
            (
                f'[^"{delimiter}]*+'
                if data_type == StringType()
                else casts.safe_cast_pattern(data_type)
            )
            for data_type in (field.dataType for field in self.struct)
        ]
        if None in patterns or self.delimiter not in _COMMON_DELIMITERS:
            return lit(False)
        return casts.is_full_match(
            line, delimiter.join(f"(?:{pattern})?+" for pattern in patterns)
        )

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Split each `line_text`, adding a `texts` struct of named raw fields and `field_count`."""
        line = col("line_text")
        raw_fields = col("_fields")
        indexed_names = list(enumerate(self.struct.names))
        if self.quoted:
            split_expr = fields.split_csv_fields(line, self.delimiter)
            values = (
                fields.unquote_csv_field(get(raw_fields, i)).alias(name)
                for i, name in indexed_names
            )
            texts = fields.once(F.struct(*values))
        else:
            split_expr = fields.split_fields(line, self.delimiter)
            texts = F.struct(
                *(get(raw_fields, i).alias(name) for i, name in indexed_names)
            )
        return (
            lines_df.withColumn("_fields", fields.once(split_expr))
            .withColumns({"texts": texts, "field_count": array_size(raw_fields)})
            .drop("_fields")
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Apply `split` and add the typed values, without dropping lines or raising on invalid ones.

        `record` is a struct of the values, meaningful only where `problem` is null. `problem` is
        `broken_quoting`, `field_count` or `bad_value`, and `bad_column` names the leftmost column
        with an invalid value.
        """
        line = col("line_text")
        values, bad_columns = [], []
        for field in self.struct:
            text = col("texts")[field.name]
            values.append(casts.cast_field(text, field.dataType).alias(field.name))
            bad_columns.append(
                when(casts.is_invalid_value(text, field.dataType), field.name)
            )
        error_code = when(col("bad_column").isNotNull(), BAD_VALUE)
        if self.quoted:
            error_code = (
                when(~self.is_record(line), None)
                .when(fields.has_malformed_quotes(line, self.delimiter), BROKEN_QUOTING)
                .when(col("field_count") != len(values), FIELD_COUNT)
                .otherwise(error_code)
            )
        return (
            self.split(lines_df)
            .withColumns(
                {"record": F.struct(*values), "bad_column": coalesce(*bad_columns)}
            )
            .withColumn("problem", error_code)
        )

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse already validated lines like `sound_records`, without validating them again."""
        passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
        parsed_df = self.parse(lines_df.filter(self.is_record(col("line_text"))))
        return parsed_df.select(*passthrough_columns, "record.*")

    def sound_records(self, lines_df: DataFrame) -> DataFrame:
        """Return the valid records: the input columns except `line_text`, then the typed columns."""
        passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
        is_valid = self.is_record(col("line_text")) & col("problem").isNull()
        return (
            self.parse(lines_df)
            .filter(is_valid)
            .select(*passthrough_columns, "record.*")
        )
