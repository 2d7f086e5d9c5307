"""Test parsing of CSV files with headers against Python's csv module. All data is synthetic."""

import csv
import gzip
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from quaywork.operators.csv_files import (
    audit_folder,
    export_header_csv,
    detect_header_drift,
)
from quaywork.sinks import tables
from quaywork.sources import header_csv, listing
from quaywork.sources.csv_pieces import SPLIT_BYTES
from quaywork.transactions.loads import forward_fill_currencies, load_latest_versions
from quaywork.transactions.records import TRANSACTION_COLUMNS
from tests.awkward import HEADER
from tests.support import collect_sorted_tuples, write_files


def parse_records_in_python(text):
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    column_indices = {name: index for index, name in enumerate(rows[0])} if rows else {}
    return [
        tuple(
            dict(enumerate(row)).get(column_indices.get(name)) or None
            for name in TRANSACTION_COLUMNS
        )
        for row in rows[1:]
    ]


@pytest.fixture(scope="module")
def files(awkward_dir):
    csv_texts = pq.read_table(f"{awkward_dir}/txn_files.parquet")[
        "csv_text"
    ].to_pylist()
    embedded_csv_field = '"' + 'T1,AC1,""x"",\n",\n'.replace('\n",', '\n"",') * 40 + '"'
    csv_texts += [
        f'memo,txn_id\n{embedded_csv_field},T2\n",\n",T3\nx"y,"\n"\n{embedded_csv_field},T4',
        "\n" * 300 + '"me\nmo",txn_id\n' + "\r\n" * 300 + "a,b\n" + "\n" * 300,
        '\ufeff"a\n,""",memo\n' + "1,2\n" * 50,
        HEADER + "\n" * 300,
    ]
    names = ["f+%.csv", "packed.csv.gz"]
    return {
        f"in {index}/{name}": text
        for index, text in enumerate(csv_texts)
        for name in names
    }


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    root = tmp_path_factory.mktemp("files")
    write_files(root, files)
    for path in root.rglob("*.gz"):
        path.write_bytes(gzip.compress(path.read_bytes()))
    return str(root)


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 257, 7])
def test_records_and_order_are_independent_of_split_size(
    spark, files, folder, piece_bytes
):
    splits_df = header_csv.read_folder(spark, folder, piece_bytes)
    actual = {name: [] for name in files}
    for name, record_no, *record in collect_sorted_tuples(
        header_csv.parse(splits_df, TRANSACTION_COLUMNS)
    ):
        actual[name].append(tuple(record))
        assert record_no == len(actual[name])
    assert actual == {
        name: parse_records_in_python(text) for name, text in files.items()
    }


def test_large_file_is_split_near_target_size(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "id,memo\n" + '1,"x\ny\nz"\n' * 2000})
    splits_df = header_csv.read_folder(spark, folder, 1000)
    split_count, max_split_length = splits_df.agg(
        count("csv_text"), F.max(length("csv_text"))
    ).first()
    assert split_count >= 20 and max_split_length < 1030
    drift_df = detect_header_drift(splits_df, ["memo", "id"])
    assert collect_sorted_tuples(drift_df) == [
        ("a.csv", "reordered", "", "", 2000, 0, 0)
    ]


def test_long_field_is_not_truncated(spark):
    memo = 'x,""\n' * 200_000
    csv_df = spark.createDataFrame([(f'memo\n"{memo}"',)], "csv_text STRING")
    assert header_csv.parse(csv_df, ["memo"]).first().memo == memo.replace('""', '"')


@pytest.mark.parametrize("piece_bytes", [SPLIT_BYTES, 100])
def test_reads_only_requested_files(spark, files, folder, piece_bytes):
    valid_paths = [*list(files)[2:], *list(files)[-4:]]
    invalid_paths = [
        None,
        "",
        "in 0",
        "in 0/*",
        f"../{folder.rpartition('/')[2]}/{valid_paths[0]}",
        "x" * 300,
    ]
    requests_df = spark.createDataFrame(
        list(enumerate(valid_paths + invalid_paths)), "id INT, file_path STRING"
    )
    null_record = (None,) * len(TRANSACTION_COLUMNS)
    expected = []
    for request_id, name in enumerate(valid_paths + invalid_paths):
        records = [
            ("read", *record) for record in parse_records_in_python(files.get(name, ""))
        ]
        records = records or [("empty" if name in files else "missing", *null_record)]
        expected += [(request_id, name, *record) for record in records]
    actual_df = header_csv.read_requested_files(
        requests_df, folder, TRANSACTION_COLUMNS, piece_bytes
    )
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)


def test_export_preserves_all_records(spark, work, files, folder):
    actual_df = export_header_csv(spark, folder, work.path("out"), TRANSACTION_COLUMNS)
    expected = [
        (name, *record)
        for name, text in files.items()
        for record in parse_records_in_python(text)
    ]
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(expected)


def test_export_infers_columns_from_headers(spark, work, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "id,a.b\n1,2\n", "b.csv": "id,ID,file_path\n3,4,5\n"}
    )
    actual_df = export_header_csv(spark, folder, work.path("out"))
    assert actual_df.columns == ["file_path", "id", "ID_3", "a.b", "file_path_5"]
    assert collect_sorted_tuples(actual_df) == [
        ("a.csv", "1", None, "2", None),
        ("b.csv", "3", "4", None, "5"),
    ]
    single_file_df = export_header_csv(spark, f"{folder}/a.csv", work.path("single"))
    assert collect_sorted_tuples(single_file_df) == [("a.csv", "1", "2")]


def test_loads_latest_valid_version_across_splits(spark, work, tmp_path):
    records = [
        f"T1,AC1,2021-01-01 00:00:00,{amount},GBP," for amount in [*range(30), "oops"]
    ]
    folder = write_files(tmp_path, {"a.csv": "\n".join([HEADER, *records])})
    splits_df = header_csv.read_folder(spark, folder, 200).withColumn(
        "landed_at", lit(1)
    )
    load_latest_versions(splits_df, work.table("t"), work.table("q"))
    assert collect_sorted_tuples(
        tables.read(spark, work.table("t")).select("amount", "versions")
    ) == [(29, 30)]
    quarantined_df = tables.read(spark, work.table("q")).select(
        "file_path", "amount", "reason"
    )
    assert collect_sorted_tuples(quarantined_df) == [("a.csv", "oops", "bad_amount")]


@pytest.mark.parametrize("folders_per_task", [0, 100])
def test_reads_empty_and_hidden_files(spark, tmp_path, monkeypatch, folders_per_task):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", folders_per_task)
    files = {
        "nothing.csv": "",
        "_a.csv": "id\n1\n",
        "in/.old/b.csv": "id\n",
        "_SUCCESS": "",
    }
    drift_df = detect_header_drift(
        header_csv.read_folder(spark, write_files(tmp_path, files)), ["id"]
    )
    assert collect_sorted_tuples(
        drift_df.select("file_path", "status", "record_count")
    ) == [
        ("_a.csv", "exact", 1),
        ("in/.old/b.csv", "exact", 0),
        ("nothing.csv", "empty", 0),
    ]
    assert header_csv.read_folder(spark, f"{tmp_path}/*.csv").count() == 2
    assert (
        header_csv.read_folder(spark, f"{tmp_path}/_a.csv").first().file_path
        == "_a.csv"
    )


def test_file_requests_accept_absolute_paths_and_uris(spark, tmp_path):
    folder = write_files(
        tmp_path, {"_a b.csv": "id\n1\n", "c.csv": "", "d.csv": "id\n2\n"}
    )
    path_variants = [
        f"{prefix}{folder}/_a b.csv" for prefix in ("", "file:", "file://")
    ]
    locations = [
        (path,) for path in (*path_variants, f"{folder}/c.csv", f"{folder}/*.csv", None)
    ]
    requests_df = spark.createDataFrame(locations, "file_path STRING")
    actual_df = header_csv.read_requested_files(
        requests_df, "/elsewhere", ["id"]
    ).select("status", "id")
    assert Counter(collect_sorted_tuples(actual_df)) == {
        ("read", "1"): 3,
        ("empty", None): 1,
        ("missing", None): 2,
    }
    assert collect_sorted_tuples(
        audit_folder(requests_df.toDF("location"), folder)
    ) == [
        (None, "missing", 1, None, None),
        ("*.csv", "missing", 1, None, None),
        ("_a b.csv", "read", 3, 5, 1),
        ("c.csv", "empty", 1, 0, 0),
        ("d.csv", "unrequested", 0, 5, None),
    ]


def test_forward_fill_processes_each_file_as_a_unit(spark, work, tmp_path):
    files = {
        "a.csv": '\ufeffcurrency,txn_id\r\n,1\r\nEUR,"2\nb"\r\n\r\n,3,extra\r\n""',
        "b.csv": "memo\nx\n",
        "c.csv": "txn_id\n",
        "d.csv": "",
    }
    assert collect_sorted_tuples(
        forward_fill_currencies(spark, write_files(tmp_path, files), work.path("out"))
    ) == [
        ("a.csv", 1, 4, "1", None),
        ("a.csv", 2, 4, "2\nb", "EUR"),
        ("a.csv", 3, 4, "3", "EUR"),
        ("a.csv", 4, 4, None, "EUR"),
        ("b.csv", 1, 1, None, None),
    ]
