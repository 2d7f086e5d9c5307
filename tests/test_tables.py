"""Tests for appending to and replacing tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from quaywork import catalog, filesystem
from quaywork.schemas import SchemaMismatch, parse_schema
from quaywork.sinks import tables
from tests.support import inject_task_failure, collect_sorted_tuples


@pytest.fixture
def table(spark, work):
    return work.store(
        "t", spark.createDataFrame([(1, "old"), (1, "old")], "id BIGINT, v STRING")
    )


def create_numbers_df(spark, row_count=4):
    return spark.range(row_count).withColumn("v", lit("new"))


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, table):
    assert (
        tables.append(spark.createDataFrame([("x", 2)], "V STRING, id INT"), table) == 1
    )
    tables.append(spark.range(3, 4), table)
    assert collect_sorted_tuples(tables.read(spark, table)) == [
        (1, "old"),
        (1, "old"),
        (2, "x"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "columns",
    [["1L AS id", "2 AS extra"], ["'1' AS id"], ["1.5 AS id"], ["1 AS id", "2 AS ID"]],
)
def test_append_rejects_incompatible_schema(spark, table, columns):
    with pytest.raises(SchemaMismatch):
        tables.append(spark.range(1).selectExpr(*columns), table)
    assert tables.read(spark, table).columns == ["id", "v"]
    assert tables.read(spark, table).count() == 2


@pytest.mark.parametrize("write", [tables.append, tables.replace])
@pytest.mark.parametrize("with_receipt", [False, True])
def test_failed_write_changes_nothing_and_can_be_retried(
    spark, work, table, write, with_receipt
):
    receipt_path = work.path("receipt.json") if with_receipt else None
    with pytest.raises(Exception, match="made to fail"):
        write(
            inject_task_failure(create_numbers_df(spark, 100), "id = 99"),
            table,
            receipt=receipt_path,
        )
    assert collect_sorted_tuples(tables.read(spark, table)) == [(1, "old")] * 2
    assert [
        table_info.name for table_info in spark.catalog.listTables(work.dataset)
    ] == ["t"]
    assert write(create_numbers_df(spark), table, receipt=receipt_path) == 4


def test_replace_from_same_table_then_append(spark, table):
    original_df = tables.read(spark, table)
    tables.replace(original_df.distinct().select("v", "id"), table)
    tables.append(create_numbers_df(spark, 1), table)
    assert collect_sorted_tuples(tables.read(spark, table)) == [(0, "new"), (1, "old")]
    assert original_df.count() == 2


def test_replace_with_no_rows(spark, table):
    assert tables.replace(create_numbers_df(spark).filter(lit(False)), table) == 0
    assert tables.read(spark, table).count() == 0


@pytest.mark.parametrize("columns", [["id"], ["int(id) AS id", "v"]])
def test_replace_requires_matching_schema(spark, table, columns):
    with pytest.raises(SchemaMismatch):
        tables.replace(create_numbers_df(spark).selectExpr(*columns), table)


def test_complex_schema_round_trips(spark, work):
    schema = (
        "`a.b` BIGINT, amount DECIMAL(18,2), tags MAP<STRING,STRING>, at TIMESTAMP_NTZ, "
        "detail STRUCT<day: DATE, raw: BINARY>, items ARRAY<INT>"
    )
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 1)
    rows = [
        (
            1,
            Decimal("1.10"),
            {"k": None},
            timestamp,
            (date(1500, 1, 1), b"\xff"),
            [None],
        ),
        (2, None, {}, None, (None, None), []),
        (3, None, None, None, None, None),
    ]
    tables.replace(spark.createDataFrame(rows, schema), work.table("t"))
    assert sorted(tables.read(spark, work.table("t")).collect()) == rows


def test_append_with_receipt_recovers_from_partial_commit(spark, work, monkeypatch):
    table = work.table("t")
    receipt_path = work.path("receipt.json")
    original_move = filesystem.move_data_files
    calls = []

    def fail_after_first_move(*args):
        if calls:
            raise OSError("made to fail")
        calls.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move_data_files", fail_after_first_move)
        tables.append(
            create_numbers_df(spark), table, partition_by=["id"], receipt=receipt_path
        )
    for _ in range(2):
        assert (
            tables.append(
                inject_task_failure(create_numbers_df(spark), "true"),
                table,
                receipt=receipt_path,
            )
            == 4
        )
    assert collect_sorted_tuples(tables.read(spark, table).select("id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_partitions_are_replaced_independently(spark, work):
    def create_versioned_df(version, *values):
        rows = [
            (version, value, date(2021, 1, 1) if value else None) for value in values
        ]
        return spark.createDataFrame(rows, "version INT, part STRING, day DATE")

    def read_partition_versions():
        return collect_sorted_tuples(
            tables.read(spark, table).select("part", "version")
        )

    table = work.table("t")
    special_chars = "a/b='c' ${x}%41"
    tables.append(
        create_versioned_df(1, None, special_chars, "kept", "gone"),
        table,
        partition_by=["part", "day"],
    )
    target_partitions = tables.collect_partitions(
        create_versioned_df(0, None, "gone", "never"), ["part", "day"]
    )
    assert (
        tables.filter_partitions(
            tables.read(spark, table), ["part", "day"], target_partitions
        ).count()
        == 2
    )

    tables.replace(
        create_versioned_df(2, None, special_chars, "new"),
        table,
        partitions=target_partitions,
    )
    tables.append(create_versioned_df(3, special_chars), table)
    tables.append(
        create_versioned_df(4, None), table, receipt=work.path("receipt.json")
    )
    assert read_partition_versions() == [
        (None, 2),
        (None, 4),
        (special_chars, 2),
        (special_chars, 3),
        ("kept", 1),
        ("new", 2),
    ]

    (empty_staging_dir,) = tables.list_superseded_folders(spark, table)
    second_version_files = {
        file for file in tables.read(spark, table).inputFiles() if "part=new" in file
    }
    tables.replace(create_versioned_df(5, "new"), table)
    assert read_partition_versions() == [("new", 5)]
    (superseded_dir,) = set(tables.list_superseded_folders(spark, table)) - {
        empty_staging_dir
    }
    assert [
        superseded_dir.rpartition("/")[2] in file for file in second_version_files
    ] == [True]


def test_replace_preserves_existing_table_format(spark, work):
    table = work.table("t")
    spark.sql(f"CREATE TABLE {table} (id BIGINT, v STRING) USING csv OPTIONS (sep '|')")
    tables.replace(create_numbers_df(spark, 1), table)
    assert collect_sorted_tuples(
        spark.read.text(catalog.get_table_layout(spark, table).location)
    ) == [("0|new",)]


def test_replace_rejects_view(spark, work, table):
    spark.sql(f"CREATE VIEW {work.table('v')} AS SELECT * FROM {table}")
    with pytest.raises(ValueError, match="view"):
        tables.replace(create_numbers_df(spark), work.table("v"))


def test_table_names_accept_catalog_prefix(spark, work):
    table = f"spark_catalog:{work.table('t')}"
    tables.replace(create_numbers_df(spark), table)
    assert tables.read(spark, table).count() == 4


def test_parse_schema_accepts_warehouse_type_names(spark):
    schema_string = "job:STRING, n:INT64, bytes BYTES, bool STRUCT<datetime: DATETIME>, x ARRAY<FLOAT64>"
    assert parse_schema(schema_string).simpleString() == (
        "struct<job:string,n:bigint,bytes:binary,bool:struct<datetime:timestamp_ntz>,"
        "x:array<double>>"
    )
