"""List files recursively, including the empty and hidden ones that Spark's file sources skip."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    regexp_replace,
    substr,
    when,
)

from quaywork import filesystem
from quaywork.sources.task_files import FileSystemResolver
from quaywork.workspace import materialize

# Maximum number of subfolders a task lists before deferring the rest to the next round of tasks.
FOLDERS_PER_TASK = 100

# Marker and metadata files that Spark and Hadoop write alongside the data.
_MARKER = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(?:started|committed)_\d+|\..*\.crc"
)
_URI = r"\A[a-z][a-z0-9+.-]*:/"

# A null length marks a folder that has not been listed yet.
_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "length": pa.int64()})


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a folder tree, glob or single file as rows of `file_path`, `path` and `length`.

    `file_path` is relative to the folder. Markers such as `_SUCCESS` are excluded. The listing runs
    on executors and is materialized, so the result does not change when it is reused.
    """
    roots = filesystem.glob_paths(spark, path)
    if not roots:
        raise FileNotFoundError(path)
    pending_df = spark.range(1, numPartitions=1).select(explode(lit(roots)))
    files_df = None
    is_folder = isnull("length")
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(
            _list_recursively, "path STRING, length BIGINT"
        )
        entries_df = materialize(
            entries_df.observe(observation, count_if(is_folder).alias("folders"))
        )
        files_df = (
            entries_df.dropna()
            if files_df is None
            else files_df.union(entries_df.dropna())
        )
        if not observation.get["folders"]:
            return files_df.select(
                relative_path(spark, path).alias("file_path"), "path", "length"
            )
        num_partitions = min(
            observation.get["folders"], spark.sparkContext.defaultParallelism
        )
        pending_df = entries_df.filter(is_folder).repartition(num_partitions)


def is_hidden(file_path: Column) -> Column:
    """Check whether Spark's file sources skip a relative path because of a `_` or `.` name prefix."""
    return file_path.rlike(r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))")


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return the `path` column relative to `root`, or to its parent folder if `root` is a file."""
    root = filesystem.qualify_path(spark, root)
    prefix = (
        root if filesystem.is_folder(spark, root) else root.rpartition("/")[0]
    ) + "/"
    path = col("path")
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1))).otherwise(
        path
    )


def resolve_path(spark: SparkSession, location: Column, folder: str) -> Column:
    """Resolve `location` to a qualified path in the format that `list_files` returns.

    `location` is a URI, an absolute path on the file system of `folder`, or a path relative to
    `folder`. As elsewhere in Spark, URIs are not percent-encoded.
    """
    root = filesystem.qualify_path(spark, folder)
    fs_uri = re.match(r"[^:]+:(?://[^/]*)?", root)[0]
    return (
        when(location.rlike(_URI), regexp_replace(location, r"\A([^:]+:)///", "$1/"))
        .when(location.startswith("/"), concat(lit(fs_uri), location))
        .otherwise(concat(lit(f"{root}/"), location))
    )


def _list_recursively(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    folder_budget = FOLDERS_PER_TASK
    for batch in batches:
        pending_paths = batch[0].to_pylist()
        while pending_paths:
            entries = _list_entries(resolver, pending_paths.pop())
            for folder in [path for path, length in entries.items() if length is None][
                :folder_budget
            ]:
                pending_paths.append(folder)
                del entries[folder]
                folder_budget -= 1
            yield pa.record_batch(
                [list(entries), list(entries.values())], schema=_ENTRY_SCHEMA
            )


def _list_entries(resolver: FileSystemResolver, path: str) -> dict[str, int | None]:
    if (length := resolver.length(path)) is not None:
        return {path: length}
    arrow_fs, fs_path = resolver.locate(path)
    return {
        f"{path}/{info.base_name}": info.size
        for info in arrow_fs.get_file_info(fs.FileSelector(fs_path))
        if not _MARKER.fullmatch(info.base_name)
    }
