"""Streaming sources. Each returns a streaming DataFrame for a `streaming.consumer.Consumer`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywork import filesystem
from quaywork.schemas import parse_schema
from quaywork.sources.lines import with_source_file
from quaywork.sources.listing import relative_path

# By default, Spark skips files modified more than a week before the newest one. Copied files keep
# their old modification times and would be missed, so the limit is effectively disabled.
_FILE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

# Micro-batch size per core when processing a backlog, unless the caller sets a limit.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_messages(
    spark: SparkSession,
    path: str | None,
    schema: str | StructType | None,
    source_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream messages from files arriving at `path`, or from a message broker connector.

    A connector such as `kafka` provides its own schema and takes its subscription in `options`.
    Payloads are never decoded.
    """
    reader = spark.readStream.format(source_format)
    if schema is not None:
        reader = reader.schema(parse_schema(schema))
    if path is None:
        return reader.options(**options).load()
    _limit_listing_tasks(spark)
    if filesystem.exists(spark, path) and not filesystem.is_folder(spark, path):
        # The file source accepts only folders and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    if not {"maxfilespertrigger", "maxbytespertrigger"} & {
        key.lower() for key in options
    }:
        options["maxBytesPerTrigger"] = (
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return reader.options(**{**_FILE_OPTIONS, **options}).load(path)


def watch_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the lines of text files arriving under a folder as `source_file` and `line_text`."""
    return with_source_file(read_messages(spark, folder, None, "text", **options))


def watch_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream `file_path`, `path` and `length` of new files under a folder, without reading them."""
    files_df = read_messages(
        spark, folder, _BINARY_FILE_SCHEMA, "binaryFile", **options
    )
    return files_df.select(
        relative_path(spark, folder).alias("file_path"), "path", "length"
    )


def _limit_listing_tasks(spark: SparkSession) -> None:
    """Cap listing parallelism if unset. By default, Spark starts a task per file in a batch."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(2 * spark.sparkContext.defaultParallelism, 32)
        )
