"""Lightweight file operations on any Hadoop file system available to the Spark session.

These are for job configuration and metadata. Table data is only read and written by Spark
tasks. Paths use the same format as Spark's readers, without percent-encoding.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

PARALLEL_RENAMES = 16


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_token() -> str:
    """Return a short random token that avoids name collisions between runs."""
    return uuid.uuid4().hex[-16:]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, matching the file paths Spark reports."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder with its parents, if missing, and return its qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def make_unique_folder(spark: SparkSession, path_prefix: str) -> str:
    """Create a folder at `path_prefix` plus a unique token, and return its qualified path."""
    return make_folder(spark, path_prefix + unique_token())


def list_paths_with_prefix(spark: SparkSession, path_prefix: str) -> list[str]:
    """Return the sorted, qualified paths matching `path_prefix`, without recursing."""
    folder, _, name_prefix = path_prefix.rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    paths = (status.getPath() for status in statuses)
    return sorted(
        path.toString() for path in paths if path.getName().startswith(name_prefix)
    )


def glob_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the qualified `path` if it exists, otherwise expand it as a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return [fs.makeQualified(hadoop_path).toString()]
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a SQL script or a step list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = _hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{unique_token()}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def move_data_files(spark: SparkSession, source: str, destination: str) -> None:
    """Move the data files directly inside `source` into `destination`.

    Safe to retry: rerunning an interrupted call moves the remaining files.
    """
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.exists(source_path):
        return
    fs.mkdirs(_hadoop_path(spark, destination))

    def move_file(status) -> None:
        file_path = status.getPath()
        name = file_path.getName()
        if name.startswith(("_", ".")):
            return
        if not fs.rename(file_path, _hadoop_path(spark, f"{destination}/{name}")):
            raise OSError(f"cannot move {source}/{name} to {destination}")

    with ThreadPoolExecutor(PARALLEL_RENAMES) as pool:
        list(pool.map(move_file, fs.listStatus(source_path)))
