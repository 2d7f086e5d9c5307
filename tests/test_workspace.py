"""Tests for scratch storage and small text file I/O."""

from unittest.mock import Mock

import pytest

from quaywork import filesystem
from quaywork.workspace import materialize, get_shared_root


def mock_session_without_checkpoint_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, conf={})


def test_materialize_writes_to_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(root in file for file in files)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_write_text_does_not_overwrite_existing_file(spark, work):
    path = work.path("deep/note.txt")
    with pytest.raises(FileNotFoundError):
        filesystem.read_text(spark, path)
    filesystem.write_text(spark, path, "é")
    with pytest.raises(FileExistsError):
        filesystem.write_text(spark, path, "other")
    assert filesystem.read_text(spark, path) == "é"
