"""Round-trip tests for CSV, JSON and text exports."""

import pytest
from pyspark.errors import AnalysisException

from quaywork.sinks import exports
from quaywork.sources.lines import read_lines
from quaywork.sources.parquet import read_table
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_edge_case_strings_at_file_start(
    spark, work, monkeypatch, header
):
    monkeypatch.setattr(exports, "MAX_RECORDS_PER_FILE", 1)
    rows = [(text, text) for text in EDGE_CASE_STRINGS if text] + [(None, None)]
    df = spark.createDataFrame(rows, "a STRING, b STRING")
    exports.write_csv(df, work.path("out"), header=header)
    reloaded_df = exports.read_csv(spark, work.path("out"), df.schema, header=header)
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(df)


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_temporal_and_numeric_values(spark, work, header):
    df = spark.range(1).selectExpr(
        "timestamp_micros(1636257600000001) AS instant",
        "timestamp_ntz'2021-03-14 02:30:00.5' AS local_time",
        "date'1500-01-01' AS day",
        "0.00000001 AS fraction",
        "-double('inf') AS bound",
        "true AS flag",
    )
    exports.write_csv(df, work.path("out"), header=header)
    reloaded_df = exports.read_csv(spark, work.path("out"), df.schema, header=header)
    assert collect_sorted_tuples(reloaded_df) == collect_sorted_tuples(df)


def test_write_csv_rejects_complex_types(spark, work):
    with pytest.raises(ValueError, match="JSON"):
        exports.write_csv(spark.range(1).selectExpr("array(id)"), work.path("out"))


def test_json_round_trip_preserves_all_columns(spark, work, awkward_dir):
    quotes_df = read_table(spark, awkward_dir, "policy_quotes")
    exports.write_json(quotes_df, work.path("out"))
    reloaded_df = exports.read_json(spark, work.path("out"), quotes_df.schema)
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, quotes_df.collect())
    )


def test_write_lines_round_trips_and_does_not_overwrite(spark, work):
    lines_df = spark.createDataFrame([(" a,b",), ("",)], "line_text STRING")
    exports.write_lines(lines_df, work.path("out"))
    with pytest.raises(AnalysisException):
        exports.write_lines(lines_df, work.path("out"))
    assert collect_sorted_tuples(
        read_lines(spark, work.path("out")).select("line_text")
    ) == collect_sorted_tuples(lines_df)
