"""Tests for headerless file ingestion. All input lines, including corrupt ones, are synthetic."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest

from quaywork.operators import ingest
from quaywork.risk import loads
from quaywork.risk.results import CSV_LINE_FORMAT, PLAIN_LINE_FORMAT
from quaywork.session import changed_settings
from quaywork.sinks import tables
from quaywork.sources.lines import LineFormat, read_lines
from tests.support import collect_sorted_tuples, write_files

# Maps each input line to its expected record or error code: [plain split, CSV parser].
PARSING_CASES = {
    "j,1,10.5,-2.25": [("j", 1, 10.5, -2.25)] * 2,
    "j,2": [("j", 2, None, None), "field_count"],
    "j,3,1.0,2.0,extra": [("j", 3, 1.0, 2.0), "field_count"],
    '"j,4",4,1.0,2.0': ["bad_value", ("j,4", 4, 1.0, 2.0)],
    " j ,, 1. , ": [(" j ", None, 1.0, None)] * 2,
    ",+6,1e1,.5": [("", 6, 10.0, 0.5), (None, 6, 10.0, 0.5)],
    '"j""9",9,1,2': [('"j""9"', 9, 1.0, 2.0), ('j"9', 9, 1.0, 2.0)],
    '"j"x,1,1,2': [('"j"x', 1, 1.0, 2.0), "broken_quoting"],
    "j,1,1.5d,2": ["bad_value"] * 2,
    "j,1,1,1e999": ["bad_value"] * 2,
    "jobid,scenarioid,migration_pl,default_pl": ["bad_value"] * 2,
}


@pytest.mark.parametrize(
    ("place", "line_format"), [(0, PLAIN_LINE_FORMAT), (1, CSV_LINE_FORMAT)]
)
def test_parse_returns_expected_record_or_error(spark, place, line_format):
    lines_df = spark.createDataFrame(
        [(line,) for line in PARSING_CASES], "line_text STRING"
    )
    actual = {
        row.line_text: row.problem or row.record
        for row in line_format.parse(lines_df).collect()
    }
    assert actual == {
        line: expected_by_format[place]
        for line, expected_by_format in PARSING_CASES.items()
    }


@pytest.mark.parametrize("quoted", [False, True])
def test_parses_temporal_boolean_and_decimal_types_with_custom_delimiter(spark, quoted):
    line_format = LineFormat(
        "day:DATE, at:DATETIME, ok:BOOL, sum:DECIMAL(4,2)", "|", quoted
    )
    lines = [
        "2021-01-02|2021-01-02 03:04:05.5|true|1.5",
        "2021|||",
        "||maybe|",
        "|||100",
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line_text STRING")
    assert collect_sorted_tuples(line_format.sound_records(lines_df)) == [
        (date(2021, 1, 2), datetime(2021, 1, 2, 3, 4, 5, 500000), True, Decimal("1.50"))
    ]


def test_read_lines_preserves_blanks_and_handles_line_endings_and_gzip(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "one\r\n\r\n two", "deep/er/b.csv": "three\n"})
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"four\n"))
    actual = collect_sorted_tuples(read_lines(spark, str(tmp_path)).select("line_text"))
    assert actual == [("",), (" two",), ("four",), ("one",), ("three",)]


@pytest.mark.parametrize("listed", [ingest.MAX_LISTED_REJECTIONS, 0])
def test_load_is_atomic_per_file(spark, work, tmp_path, monkeypatch, caplog, listed):
    monkeypatch.setattr(ingest, "MAX_LISTED_REJECTIONS", listed)
    files = {
        "good.csv": "a,1,1,1\n\n",
        "bad one+%.csv": "b,1,1,1\n" * 500 + "b,x,1,1\n",
        "big.csv-00000-of-00002": "c,1,1,1\n",
        "big.csv-00001-of-00002": "c,1,NaN,1\n",
    }
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        folder = write_files(tmp_path, files)
        report = loads.ingest_results(spark, folder, work.table("t"), sharded=True)
    assert collect_sorted_tuples(tables.read(spark, work.table("t"))) == [
        ("", None, None, None),
        ("a", 1, 1, 1),
    ]
    assert collect_sorted_tuples(report.rejected.select("file_path", "bad_lines")) == [
        (f"file:{tmp_path}/bad one+%.csv", 1),
        (f"file:{tmp_path}/big.csv", 0),
        (f"file:{tmp_path}/big.csv", 1),
    ]
    assert collect_sorted_tuples(report.faulty_lines.drop("source_file")) == [
        ("b,x,1,1", "bad_value", "scenarioid"),
        ("c,1,NaN,1", "bad_value", "migration_pl"),
    ]
    assert "rejected" in caplog.text


def test_repeated_load_appends_duplicates_and_reports_daily_totals(
    spark, work, tmp_path
):
    files = {
        "2021-01-01/a.csv": '"a,b",1,1,1\n\na,2,1,1\n',
        "2021-01-02/a.csv": "a,1\n",
        "2021-01-02/blank.csv": "\n\n",
        "day=2021-01-03/a.csv": ",,,\n",
    }
    for _ in range(2):
        report = loads.load_result_csv(
            spark, write_files(tmp_path, files), work.table("t")
        )
    assert (report.rows_loaded, report.rows_total) == (3, 6)
    assert collect_sorted_tuples(loads.summarize_daily_loads(report)) == [
        (date(2021, 1, 1), 1, 0, 2, 5),
        (date(2021, 1, 2), 1, 1, 0, 5),
        (date(2021, 1, 3), 1, 0, 1, 6),
    ]
    totals_df = loads.compute_scenario_totals(tables.read(spark, work.table("t")))
    assert collect_sorted_tuples(totals_df) == [
        (None, 2, 0, None, None),
        (1, 2, 1, 2, 2),
        (2, 2, 1, 2, 2),
    ]


def test_empty_folder_loads_no_rows(spark, work, tmp_path):
    report = loads.ingest_results(spark, str(tmp_path), work.table("t"))
    assert (report.rows_loaded, report.rows_total, report.files.count()) == (0, 0, 0)


def test_every_line_is_loaded_or_quarantined(spark, work, tmp_path):
    lines_df = read_lines(
        spark, write_files(tmp_path, {"a.csv": 'a,1,2,3\n \n"a,1,2,3\n"",1,2,3\n'})
    )
    table = work.table("t")
    quarantine_table = work.table("q")
    assert ingest.load_with_quarantine(
        lines_df, CSV_LINE_FORMAT, table, quarantine_table, ["jobid"]
    ) == (1, 3)
    assert collect_sorted_tuples(tables.read(spark, table)) == [("a", 1, 2, 3)]
    assert collect_sorted_tuples(
        tables.read(spark, quarantine_table).select("reason", "bad_column")
    ) == [
        ("blank", None),
        ("broken_quoting", None),
        ("missing_key", "jobid"),
    ]


def test_files_with_shard_suffixes_load_independently_by_default(spark, work, tmp_path):
    files = {"o-00000-of-00002": "a,1,1,1\n", "o-00001-of-00002": "b,x,1,1\n"}
    report = loads.ingest_results(spark, write_files(tmp_path, files), work.table("t"))
    assert report.rows_loaded == 1


def test_hidden_files_are_reported_as_skipped_or_raise_when_loaded_directly(
    spark, work, tmp_path
):
    hidden_names = [".drafts/c.csv", "_a.csv"]
    names = [*hidden_names, "b.csv", "_day=1/d.csv", "_SUCCESS"]
    folder = write_files(tmp_path, dict.fromkeys(names, "a,1,1,1\n"))
    report = loads.ingest_results(spark, folder, work.table("t"))
    assert report.rows_loaded == 2
    assert collect_sorted_tuples(report.skipped) == [
        (f"file:{folder}/{name}", "skipped") for name in hidden_names
    ]
    with pytest.raises(ValueError, match="rename it"):
        loads.ingest_results(spark, f"{folder}/_a.csv", work.table("t"))


def test_quarantine_load_resumes_after_failure_between_appends(spark, work):
    lines_df = spark.createDataFrame([("a,1,1,1",), ("b,x,1,1",)], "line_text STRING")
    output_tables = work.table("t"), work.table("quarantine")
    with pytest.raises(Exception, match="SCHEMA_NOT_FOUND"):
        ingest.load_with_quarantine(
            lines_df,
            PLAIN_LINE_FORMAT,
            output_tables[0],
            "gone.t",
            (),
            work.path("state"),
        )
    assert ingest.load_with_quarantine(
        lines_df, PLAIN_LINE_FORMAT, *output_tables, (), work.path("state")
    ) == (1, 1)
    assert [tables.read(spark, table).count() for table in output_tables] == [1, 1]
