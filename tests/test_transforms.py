"""Tests for user-defined transforms and their lifecycle hooks."""

import logging
import random

import pytest

from quaywork.operators.transforms import (
    HOOK_LOGGER_NAME,
    PassThrough,
    Transform,
    apply_transform,
    flat_map_rows,
    map_rows,
)
from quaywork.risk.crosschecks import RUNS_WITH_BOOKS
from quaywork.risk.register import runs_with_books
from quaywork.session import changed_settings
from tests.awkward import write_table
from tests.support import assert_matches_sql, collect_sorted_tuples


def make_recorder(path, fail_on_id=None):
    class Recorder(Transform):
        def note(self, event):
            with open(path, "a") as file:
                file.write(f"{event} ")

        def setup(self):
            self.note("setup")

        def start_bundle(self):
            self.note("start")

        def process(self, record):
            if record["id"] == fail_on_id:
                raise RuntimeError("made to fail")
            self.note(record["id"])
            yield record

        def finish_bundle(self):
            self.note("finish")
            yield {"id": -1}

        def teardown(self):
            self.note("teardown")

    return Recorder()


def test_hooks_run_before_and_after_each_bundle(spark, tmp_path):
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        df = apply_transform(
            spark.range(3, numPartitions=1), make_recorder(tmp_path / "calls")
        )
        assert [row.id for row in df.collect()] == [0, 1, -1, 2, -1]
    assert (
        tmp_path / "calls"
    ).read_text() == "setup start 0 1 finish start 2 finish teardown "


def test_teardown_runs_after_failure(spark, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        apply_transform(
            spark.range(3, numPartitions=1), make_recorder(tmp_path / "calls", 1)
        ).collect()
    assert (tmp_path / "calls").read_text() == "setup start 0 teardown "


def test_hook_calls_are_logged(spark, tmp_path):
    class Listening(PassThrough):
        def setup(self):
            self.handler = logging.FileHandler(tmp_path / "log")
            logging.getLogger(HOOK_LOGGER_NAME).addHandler(self.handler)

        def teardown(self):
            logging.getLogger(HOOK_LOGGER_NAME).removeHandler(self.handler)
            self.handler.close()

    apply_transform(spark.range(3, numPartitions=1), Listening()).collect()
    hooks = ["start_bundle", "finish_bundle", "teardown"]
    assert (tmp_path / "log").read_text().splitlines() == [
        f"Listening: {hook}" for hook in hooks
    ]


def test_map_and_flat_map_with_explicit_schema(spark):
    squares_df = map_rows(
        spark.range(3), lambda row: {"n": row["id"] ** 2}, "n:INT64, absent:STRING"
    )
    assert collect_sorted_tuples(squares_df) == [(0, None), (1, None), (4, None)]
    repeated_df = flat_map_rows(
        spark.range(3), lambda row: [row] * row["id"] * 9000 or None, "id INT"
    )
    assert collect_sorted_tuples(repeated_df.groupBy("id").count()) == [
        (1, 9000),
        (2, 18000),
    ]


def test_large_lookup_join_still_applies_transform(spark, awkward_dir, tmp_path):
    rng = random.Random(0)
    books = [
        (book_id, None, rng.randbytes(2_000).hex(), "desk", 1.0)
        for book_id in range(3_000)
    ]
    data_dir = write_table(tmp_path, "risk_books", books)
    spark.read.parquet(f"{awkward_dir}/risk_runs.parquet").write.parquet(
        f"{data_dir}/risk_runs.parquet"
    )
    joined_df = runs_with_books(spark, data_dir)
    assert "MapInArrow" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_matches_sql(joined_df, RUNS_WITH_BOOKS, data_dir)
