"""Tests for table copies, merges and compaction."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, raise_error, when

from quaywork import catalog
from quaywork.operators import compaction, copying, merge, retention
from quaywork.quotes import copies
from quaywork.risk import maintenance, promotion
from quaywork.risk.results import RESULT_SCHEMA, read_valid_lines
from quaywork.sinks import tables
from quaywork.sources.parquet import read_table
from quaywork.workspace import Workspace
from tests.support import inject_task_failure, collect_sorted_tuples, write_files

SCHEMA = "id INT, version INT, day STRING"


@pytest.fixture
def by_day(spark, work):
    rows = [
        (1, 1, "mon"),
        (1, 1, "mon"),
        (2, 1, "tue"),
        (3, 1, "tue"),
        (None, 1, "wed"),
    ]
    tables.append(
        spark.createDataFrame(rows, SCHEMA), work.table("t"), partition_by=["day"]
    )
    return work.table("t")


def get_partition_files(spark, table):
    return set(
        collect_sorted_tuples(
            tables.read(spark, table).select("day", "_metadata.file_path")
        )
    )


def test_upsert_rewrites_only_partitions_with_changed_keys(spark, by_day):
    files_before = get_partition_files(spark, by_day)
    changes_df = spark.createDataFrame(
        [(1, 3, "tue"), (1, 2, "sun"), (4, 1, "thu")], SCHEMA
    )
    actions_df = merge.upsert(changes_df, by_day, ["id"], ["version"])
    assert collect_sorted_tuples(actions_df) == [(1, "updated"), (4, "inserted")]
    merge.upsert(changes_df, by_day, ["id"], ["version"])
    expected = [
        (None, 1, "wed"),
        (1, 3, "tue"),
        (2, 1, "tue"),
        (3, 1, "tue"),
        (4, 1, "thu"),
    ]
    assert collect_sorted_tuples(tables.read(spark, by_day)) == expected
    assert {day for day, _ in files_before & get_partition_files(spark, by_day)} == {
        "wed"
    }


@pytest.mark.parametrize(
    "job", [maintenance.merge_restatements, maintenance.reload_jobs]
)
def test_restatements_do_not_rewrite_unaffected_date_partitions(spark, work, job):
    def create_results_df(*rows):
        dated_rows = [(job_id, 1, 0.0, 0.0, date(2021, 1, day)) for job_id, day in rows]
        return spark.createDataFrame(dated_rows, f"{RESULT_SCHEMA}, drop_date DATE")

    table = work.table("t")
    tables.append(
        create_results_df(("a", 1), ("b", 2)), table, partition_by=["drop_date"]
    )
    files_before = set(tables.read(spark, table).inputFiles())
    job(
        create_results_df(("b", 3)).withColumns(
            {"file_name": lit("f"), "line_no": lit(1)}
        ),
        table,
    )
    assert collect_sorted_tuples(tables.read(spark, table)) == collect_sorted_tuples(
        create_results_df(("a", 1), ("b", 3))
    )
    (unchanged_file,) = files_before & set(tables.read(spark, table).inputFiles())
    assert "2021-01-01" in unchanged_file


def test_failed_merge_preserves_existing_rows(spark, by_day):
    rows_before = collect_sorted_tuples(tables.read(spark, by_day))
    failing_expr = when(col("id") == 2, raise_error("made to fail")).otherwise(2)
    changes_df = spark.createDataFrame([(1, 2, "mon"), (2, 2, "tue")], SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        merge.replace_keys(
            changes_df.withColumn("version", failing_expr), by_day, ["id"]
        )
    assert collect_sorted_tuples(tables.read(spark, by_day)) == rows_before


def test_repeated_synchronize_rewrites_no_files(spark, work):
    existing_rows = [
        (1, 1, "old"),
        (2, 5, "edited"),
        (2, 5, "edited"),
        (3, 1, "erased"),
    ]
    table = work.store("t", spark.createDataFrame(existing_rows, SCHEMA))
    source_df = spark.createDataFrame(
        [(1, 2, "new"), (2, 5, "new"), *[(4, 1, "new")] * 2], SCHEMA
    )
    merge.synchronize(source_df, table, ["id"], col("version"))
    assert collect_sorted_tuples(tables.read(spark, table)) == [
        (1, 2, "new"),
        (2, 5, "edited"),
        (4, 1, "new"),
    ]
    files_before = get_partition_files(spark, table)
    actions_df = merge.synchronize(source_df, table, ["id"], col("version"))
    assert collect_sorted_tuples(actions_df.select("action").distinct()) == [("kept",)]
    assert get_partition_files(spark, table) == files_before


def test_copies_only_changed_partitions(spark, by_day):
    files_before = get_partition_files(spark, by_day)
    rows = [(1, 1, "mon"), (3, 1, "tue"), (2, 1, "tue"), (1, None, None)]
    source_df = spark.createDataFrame(rows, SCHEMA)
    assert collect_sorted_tuples(
        copying.copy_changed_partitions(source_df, by_day)
    ) == [
        (None, 1, "copied"),
        ("mon", 1, "copied"),
        ("tue", 2, "unchanged"),
        ("wed", 0, "emptied"),
    ]
    assert collect_sorted_tuples(tables.read(spark, by_day)) == collect_sorted_tuples(
        source_df
    )
    assert {day for day, _ in files_before & get_partition_files(spark, by_day)} == {
        "tue"
    }


def test_scd2_history_tracks_row_reverting_to_previous_value(spark, work):
    for snapshot_id, versions in [
        (1, [7, 7]),
        (2, [None]),
        (2, [None]),
        (3, [7]),
        (4, [7]),
    ]:
        snapshot_df = spark.createDataFrame(
            [(1, version, "a") for version in versions], SCHEMA
        )
        merge.record_history(snapshot_df, work.table("t"), snapshot_id)
    history_df = tables.read(spark, work.table("t")).select(
        "valid_from", "valid_to", "version"
    )
    assert collect_sorted_tuples(history_df) == [(1, 2, 7), (2, 3, None), (3, None, 7)]


def test_deduplicate_preserves_schema(spark, by_day):
    assert collect_sorted_tuples(
        merge.deduplicate(spark, by_day).filter("copies > 1")
    ) == [(1, 1, "mon", 2)]
    assert merge.deduplicate(spark, by_day).filter("copies > 1").isEmpty()
    assert tables.read(spark, by_day).columns == ["id", "version", "day"]
    assert tables.read(spark, by_day).count() == 4


@pytest.mark.parametrize("partition_by", [["day"], []])
def test_compaction_preserves_all_rows(spark, work, partition_by):
    table = work.table("t")
    day = when(col("id") == 0, "single").when(col("id") % 10 > 0, "large")
    df = spark.range(20_000, numPartitions=12).withColumns(
        {"id": md5(F.bin("id")), "day": day}
    )
    tables.append(df, table, partition_by=partition_by, rebalance=False)
    files_before = get_partition_files(spark, table)
    assert compaction.compact(spark, table, target_file_bytes=250_000) == (
        2 if partition_by else 1
    )
    assert collect_sorted_tuples(tables.read(spark, table)) == collect_sorted_tuples(df)
    partition_stats = compaction.get_partition_file_stats(spark, table).collect()
    file_counts = {tuple(row.partition): row.files for row in partition_stats}
    assert file_counts == (
        {(None,): 1, ("single",): 1, ("large",): 3} if partition_by else {(): 3}
    )
    assert {day for day, _ in files_before & get_partition_files(spark, table)} == {
        "single" for _ in partition_by
    }


def test_compaction_writes_planned_file_count(spark, work):
    df = spark.range(13_000, numPartitions=13).withColumn("id", md5(F.bin("id")))
    table = work.store("t", df)
    total_bytes = compaction.get_partition_file_stats(spark, table).first().bytes
    assert (
        compaction.compact(spark, table, target_file_bytes=total_bytes // 12 + 1) == 1
    )
    assert compaction.get_partition_file_stats(spark, table).first().files == 12
    assert collect_sorted_tuples(tables.read(spark, table)) == collect_sorted_tuples(df)


def test_compaction_skips_already_compacted_partitions(spark, work, awkward_dir):
    lines_df = read_valid_lines(spark, awkward_dir)
    table = work.table("t")
    tables.append(
        lines_df.repartition(3), table, partition_by=["drop_date"], rebalance=False
    )
    daily_stats_df = maintenance.compact_daily_partitions(spark, table).select(
        "drop_date", "row_count", "files_after"
    )
    assert collect_sorted_tuples(daily_stats_df) == collect_sorted_tuples(
        lines_df.groupBy("drop_date").count().withColumn("files", lit(1))
    )
    assert compaction.compact(spark, table) == 0


def test_copy_dataset_detects_corrupted_table(spark, work, monkeypatch):
    work.store("t", spark.range(5))

    def copy_with_corruption(spark, source, destination):
        tables.replace(
            tables.read(spark, source).withColumn("id", col("id") + 1), destination
        )

    monkeypatch.setattr(copying, "copy_table", copy_with_corruption)
    with pytest.raises(RuntimeError, match="differs"):
        copying.copy_dataset(spark, work.dataset, Workspace.create(spark).dataset)


def test_sample_matches_fraction_and_is_stable_when_rows_are_added(spark, work):
    def sample_ids(row_count):
        source_table = work.store(
            f"source_{row_count}", spark.range(0, row_count * 10, 10)
        )
        copying.copy_sample(
            spark, source_table, work.table("sample"), "id", 0.1, seed=7
        )
        return {row.id for row in tables.read(spark, work.table("sample")).collect()}

    small_sample = sample_ids(10_000)
    large_sample = sample_ids(20_000)
    assert (
        abs(len(small_sample) - 1000) <= 151
        and abs(len(large_sample - small_sample) - 1000) <= 151
    )
    assert small_sample == {key for key in large_sample if key < 100_000}


def test_sampled_quotes_retain_all_rows_in_both_tables(spark, data_dir):
    source_counts, mirror_counts = (
        dict(read_table(spark, data_dir, name).groupBy("quote_id").count().collect())
        for name in (copies.SOURCE, copies.MIRROR)
    )
    rows = collect_sorted_tuples(copies.table_sample_copy(spark, data_dir))
    quote_count = len(source_counts | mirror_counts)
    assert rows == [
        (key, source_counts.get(key, 0), mirror_counts.get(key, 0))
        for key, _, _ in rows
    ]
    assert abs(len(rows) - quote_count / 10) <= 1 + 1.5 * quote_count**0.5


@pytest.mark.parametrize(
    "job", [maintenance.merge_restatements, maintenance.reload_jobs]
)
def test_updating_one_job_rewrites_only_its_shard(spark, work, job):
    rows = [(f"job_{i}", 1, 0.0, 0.0) for i in range(80)]
    maintenance.write_sharded_by_job(
        spark.createDataFrame(rows, RESULT_SCHEMA), work.table("t")
    )
    files_before = set(tables.read(spark, work.table("t")).inputFiles())
    schema = f"{RESULT_SCHEMA}, drop_date DATE, file_name STRING, line_no BIGINT"
    job(
        spark.createDataFrame([("job_7", 1, 5.0, 0.0, None, "a", 1)], schema),
        work.table("t"),
    )
    updated_df = tables.read(spark, work.table("t"))
    assert (
        len(files_before) == 8 and len(files_before & set(updated_df.inputFiles())) == 7
    )
    assert collect_sorted_tuples(
        updated_df.selectExpr("count(*)", "sum(migration_pl)")
    ) == [(80, 5)]


def test_keep_latest_rewrites_only_partitions_with_newer_rows(spark, work):
    df = spark.range(40).selectExpr("id AS key", "5 AS version", "id % 4 AS shard")
    tables.append(df, work.table("t"), partition_by=["shard"])
    files_before = set(tables.read(spark, work.table("t")).inputFiles())
    incoming_df = df.withColumn("version", expr("IF(key = 0, 6, 5 - int(key % 2))"))
    merge.keep_latest(incoming_df, work.table("t"), ["key", "shard"], ["version"])
    assert (
        len(files_before & set(tables.read(spark, work.table("t")).inputFiles())) == 3
    )


def test_copy_preserves_partitioning_for_new_table_and_column_order_for_existing(
    spark, work
):
    df = spark.range(6).selectExpr("id", "'x' AS name", "id % 2 AS day")
    tables.append(df, work.table("t"), partition_by=["day"])
    new_workspace = Workspace.create(spark)
    existing_workspace = Workspace.create(spark)
    existing_workspace.store("t", df.select("name", "day", "id"))
    for destination in (new_workspace, existing_workspace):
        assert (
            copying.copy_dataset(spark, work.dataset, destination.dataset).count() == 3
        )
    assert catalog.get_table_layout(
        spark, new_workspace.table("t")
    ).partition_columns == ("day",)
    assert tables.read(spark, existing_workspace.table("t")).columns == [
        "name",
        "day",
        "id",
    ]


def test_reconciles_maps_and_nested_nulls(spark):
    source_df, mirror_df = (
        spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, tags, list, x)")
        for values_sql in (
            "(1, map('a', 1, 'b', 2), array(1), 0D), (2, map('a', 1), array(1, NULL), 0D)",
            "(1, map('b', 2, 'a', 1), array(1), -0D), (2, map('a', NULL), array(NULL, 1), 0D)",
        )
    )
    assert collect_sorted_tuples(
        copying.reconcile_tables(source_df, mirror_df, ["id"])
    ) == [(2, "changed", 1, 1, "tags,list")]


def test_only_create_and_successful_replace_add_table_versions(spark, work):
    table = work.store("t", spark.range(1))
    tables.append(spark.range(1), table)
    tables.replace(spark.range(0), table)
    with pytest.raises(Exception, match="made to fail"):
        tables.replace(inject_task_failure(spark.range(9), "id = 8"), table)
    tables.replace(spark.range(3), table)
    versions_df = retention.list_versions(spark, work.dataset, keep=1)
    assert collect_sorted_tuples(
        versions_df.select("version_no", "status", "row_count")
    ) == [
        (1, "deletable", 2),
        (2, "retained", 0),
        (3, "current", 3),
    ]


def test_tables_with_same_name_are_isolated_by_project(spark, work, tmp_path):
    staging, production = (f"{name}-{work.dataset[-8:]}" for name in ("stage", "prod"))
    for project in (staging, production):
        catalog.create_dataset(spark, f"{project}:risk", work.path(project))
    existing_df = spark.createDataFrame([("a", 1, 1.0, 0.0)], RESULT_SCHEMA)
    tables.append(existing_df, f"{production}.risk.results")
    landing_dir = write_files(tmp_path, {"a.csv": "a,2,2,0\n", "b.csv": "a,x,2,0\n"})
    assert (
        promotion.promote_results(
            spark, landing_dir, staging, production
        ).rejected.count()
        == 1
    )
    assert collect_sorted_tuples(
        promotion.compute_promotion_totals(spark, staging, production)
    ) == [
        (production, "backup", "a", 1, 1),
        (production, "results", "a", 2, 3),
        (staging, "results", "a", 1, 2),
    ]
