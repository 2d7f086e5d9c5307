"""Scalability tests: query plans avoid unnecessary shuffles and spread hot keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from quaywork import sizing
from quaywork.operators import ingest, skew
from quaywork.operators.amplify import amplify_rows
from quaywork.risk import crosschecks, reports
from quaywork.risk.results import CSV_LINE_FORMAT
from quaywork.session import changed_settings
from quaywork.sinks import tables
from quaywork.sources.lines import read_lines
from quaywork.streaming.archive import filter_new_records
from tests.support import assert_matches_sql, collect_sorted_tuples, write_files


@pytest.fixture
def unassisted(spark):
    """Disable automatic broadcast joins and adaptive query execution."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with changed_settings(spark, overrides):
        yield


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_share(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_skewed_df(spark, hot_key="0"):
    return spark.range(60_000, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )


@pytest.mark.usefixtures("unassisted")
@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", "0"), ("left", "NULL"), ("left_semi", "0"), ("left_anti", "1")],
)
def test_lookup_join_salts_hot_key(spark, how, hot_key):
    df = create_skewed_df(spark, hot_key)
    lookup_df = spark.range(0, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")
    joined_df = skew.join_lookup(df, lookup_df, ["key"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skew.null_safe_join(df, lookup_df, ["key"], how)
    )
    assert get_max_partition_share(joined_df) < 0.12 and "Broadcast" not in plan(
        joined_df
    )


@pytest.mark.usefixtures("unassisted")
def test_group_totals_and_row_index_avoid_partition_skew(spark):
    df = spark.range(0, 3_000_000, 50).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 7) AS key"
    )
    totals_df = skew.with_group_totals(df, ["key"], spread_by=["id"], n=(F.sum, lit(1)))
    assert collect_sorted_tuples(totals_df) == collect_sorted_tuples(
        df.selectExpr("*", "count(*) OVER (PARTITION BY key)")
    )
    indexed_df = skew.with_row_index(df, ["key"], "id", "position")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    )
    assert collect_sorted_tuples(indexed_df) == collect_sorted_tuples(expected_df)
    assert get_max_partition_share(totals_df.filter("n > 0")) < 0.12
    assert get_max_partition_share(indexed_df.filter("position >= 0")) < 0.12


@pytest.mark.usefixtures("unassisted")
def test_amplify_distributes_duplicate_rows_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MIN_TASK_BYTES", 1)
    assert (
        get_max_partition_share(amplify_rows(create_skewed_df(spark), 2, seed=1)) < 0.12
    )


def test_line_ingestion_avoids_shuffles_and_python_udfs(spark, tmp_path):
    lines_df = read_lines(
        spark, write_files(tmp_path, {"a.csv": "a,1,2,3\n", "b.csv": "short\n"})
    )
    accepted_df, _ = ingest.split_by_file_status(
        lines_df, ingest.validate_files(lines_df, CSV_LINE_FORMAT)
    )
    assert not re.search(
        "Exchange|Python|Arrow", plan(CSV_LINE_FORMAT.records(accepted_df))
    )


def test_load_compacts_small_files(spark, work, tmp_path):
    max_files = 2 * spark.sparkContext.defaultParallelism
    input_dir = write_files(
        tmp_path, {f"{i}.csv": "a,1,2,3\n" for i in range(50 * max_files)}
    )
    assert (
        ingest.load_files(
            spark, input_dir, work.table("t"), CSV_LINE_FORMAT
        ).rows_loaded
        == 50 * max_files
    )
    assert len(tables.read(spark, work.table("t")).inputFiles()) <= max_files


def test_deduplication_prunes_columns_and_partitions(spark, work):
    existing_df = spark.range(30).selectExpr("id", "'text' AS payload", "id % 3 AS day")
    tables.append(existing_df, work.table("t"), partition_by=["day"])
    physical_plan = plan(
        filter_new_records(existing_df.filter("day = 1"), work.table("t"), "id", "day")
    )
    assert (
        "ReadSchema: struct<id:bigint>" in physical_plan
        and "PartitionFilters: []" not in physical_plan
    )


def test_small_batch_is_deduplicated_without_shuffling_archive(spark, work):
    existing_df = spark.range(50_000).selectExpr("id", "1 AS day")
    tables.append(existing_df, work.table("t"), partition_by=["day"])
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        batch_df = spark.range(49_999, 50_001).selectExpr("id", "1 AS day")
        new_df = filter_new_records(batch_df, work.table("t"), "id", "day")
        assert re.search("BroadcastHashJoin .*LeftSemi", plan(new_df))
        assert collect_sorted_tuples(new_df) == [(50_000, 1)]


def test_worst_scenarios_applies_group_limit_before_shuffle(spark, awkward_dir):
    physical_plan = plan(reports.worst_scenarios(spark, awkward_dir))
    assert re.search("WindowGroupLimit .*Partial", physical_plan)


@pytest.mark.usefixtures("unassisted")
def test_reports_handle_skewed_scenario_and_job_keys(spark, sample_dir, tmp_path):
    jobs_df = spark.range(6_000).selectExpr("string(id) AS jobid")
    pnl_df = jobs_df.selectExpr(
        "*", "1L AS scenarioid", "-1D AS migration_pl", "0D AS default_pl"
    )
    input_tables = {
        "scenario_pnl": pnl_df,
        "risk_runs": jobs_df.selectExpr("*", "'0' AS rerun_of"),
        "scenario_factors": spark.read.parquet(
            f"{sample_dir}/scenario_factors.parquet"
        ),
    }
    for name, df in input_tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    for build_report, reference_sql, lookup_column in [
        (reports.worst_scenarios, crosschecks.WORST_SCENARIOS, "credit_shock"),
        (reports.rerun_changes, crosschecks.RERUN_CHANGES, "dropped_count"),
    ]:
        report_df = build_report(spark, str(tmp_path))
        assert_matches_sql(report_df, reference_sql, str(tmp_path))
        assert (
            get_max_partition_share(
                report_df.filter(f"hash({lookup_column}) <> hash(jobid)")
            )
            < 0.12
        )
        assert (
            len(re.findall(r"FileScan parquet \S*scenario_pnl", plan(report_df))) == 1
        )


def test_amplify_shuffles_once_and_scales_partitions_with_output_size(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_TASK_BYTES", 1_000_000)
    df = spark.range(100_000).selectExpr("id % 90000 AS key")
    plans = (plan(amplify_rows(df, copies, seed=1)) for copies in (20, 200))
    small_shuffles, large_shuffles = (
        re.findall(r"Exchange .*?, (\d+)\)", physical_plan) for physical_plan in plans
    )
    assert len(small_shuffles) == len(large_shuffles) == 1
    assert 8 < int(small_shuffles[0]) == int(large_shuffles[0]) // 10


def test_order_statistics_handle_large_jobs_and_duplicate_values(spark, tmp_path):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'large' WHEN 1 THEN 'repeated' ELSE string(id % 50) END AS jobid",
        "IF(id % 3 = 1, id % 7, id) AS scenarioid",
        "round(sin(scenarioid) * 100, 1) AS migration_pl",
        "least(0, cos(scenarioid) + 0.5) AS default_pl",
    )
    df.write.parquet(f"{tmp_path}/scenario_pnl.parquet")
    for build_report, reference_sql in [
        (reports.job_tail_risk, crosschecks.JOB_TAIL_RISK),
        (reports.job_statistics, crosschecks.JOB_STATISTICS),
    ]:
        report_df = build_report(spark, str(tmp_path))
        assert_matches_sql(report_df, reference_sql, str(tmp_path))
        assert "scenario_pnl" not in plan(report_df)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Reduce the task size to 1% of the default so that a small table needs many tasks."""
    monkeypatch.setattr(sizing, "STORED_TASK_BYTES", 40_000)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}
    ):
        yield


def write_job_results(spark, data_dir, row_count, job_size=100):
    """Write `row_count` results, `job_size` per job, and return the data directory."""
    df = spark.range(row_count, numPartitions=2).selectExpr(
        f"string(id div {job_size}) AS jobid",
        "xxhash64(id) AS scenarioid",
        "sin(id) AS migration_pl",
        "least(0, cos(id)) AS default_pl",
    )
    df.write.parquet(f"{data_dir}/scenario_pnl.parquet")
    return str(data_dir)


def test_job_summary_skips_partial_aggregation_before_shuffle(spark, work):
    df = spark.range(3_000, numPartitions=5).selectExpr(
        "nullif(string(id % 4), '0') AS jobid",
        "IF(id % 4 = 1 OR id % 7 = 0, NULL, xxhash64(id % 900)) AS scenarioid",
    )
    work.store("results", df)
    runner = reports.risk_runner(spark, work.dataset)
    summary_df = runner.query(reports.sql_file("daily_load/job_summary.sql"))
    assert "Aggregate" not in plan(summary_df).rpartition("Exchange")[2]
    aggregates = (agg_func("scenarioid") for agg_func in (count_distinct, F.min, F.max))
    assert collect_sorted_tuples(summary_df) == collect_sorted_tuples(
        df.groupBy("jobid").agg(F.count("*"), *aggregates)
    )


def test_step_scales_shuffle_partitions_with_table_size(
    spark, work, tmp_path, small_tasks
):
    work.attach(write_job_results(spark, tmp_path, 80_000), "scenario_pnl")
    repartition_sql = "SELECT * FROM scenario_pnl DISTRIBUTE BY scenarioid"
    write_files(
        tmp_path,
        {
            "step.sql": f"SELECT *, spark_partition_id() AS task FROM ({repartition_sql})"
        },
    )
    original_partitions = sizing.get_shuffle_partitions(spark.range(0))
    reports.risk_runner(spark, work.dataset).append(f"{tmp_path}/step.sql", "target")
    target_df = tables.read(spark, work.table("target"))
    sizes = [count for _, count in target_df.groupBy("task").count().collect()]
    assert sum(sizes) == 80_000 and max(sizes) < 5_000
    assert sizing.get_shuffle_partitions(target_df) == original_partitions


@pytest.fixture
def sorted_by_task(small_tasks, monkeypatch):
    """Record the number of results sorted by each task that writes `job_pieces`."""
    original_define, sizes = reports.define, []

    def define_and_count(runner, definitions):
        original_define(runner, definitions)
        pieces_df = tables.read(runner.spark, runner.resolve("job_pieces")).filter(
            "place = 1"
        )
        file_counts_df = pieces_df.groupBy("_metadata.file_name").sum("result_count")
        sizes.extend(count for _, count in file_counts_df.collect())

    monkeypatch.setattr(reports, "define", define_and_count)
    return sizes


def test_risk_report_sorts_in_small_tasks(spark, work, tmp_path, sorted_by_task):
    results_path = f"{write_job_results(spark, tmp_path, 80_000)}/scenario_pnl.parquet"
    work.store("scenario_pnl", spark.read.parquet(results_path))
    run_columns = (
        "'0' AS jobid, DATE '2021-01-04' AS run_date, '1' AS rerun_of, 1L AS book_id"
    )
    work.store("risk_runs", spark.sql(f"SELECT {run_columns}"))
    work.store(
        "risk_books",
        spark.sql("SELECT 1L AS book_id, 'rates' AS desk, 1D AS loss_limit"),
    )
    files = {"drop_date=2021-01-04/a.csv": "0,1,-9,0\n0,2,-8,0\n"}
    report_df = reports.refresh_risk_report(
        spark, write_files(tmp_path / "in", files), work.dataset
    )
    assert collect_sorted_tuples(
        report_df.filter("desk = 'rates'").select("result_count", "var_pl")
    ) == [(102, -8)]
    assert sum(sorted_by_task) == 80_002 and max(sorted_by_task) < 5_000


def test_job_statistics_sort_in_small_tasks(spark, tmp_path, sorted_by_task):
    data_dir = write_job_results(spark, tmp_path, 80_000)
    assert_matches_sql(
        reports.job_statistics(spark, data_dir), crosschecks.JOB_STATISTICS, data_dir
    )
    assert sum(sorted_by_task) == 80_000 and max(sorted_by_task) < 5_000


def test_tail_risk_sorts_in_small_tasks(spark, tmp_path, sorted_by_task):
    data_dir = write_job_results(spark, tmp_path, 160_000)
    assert_matches_sql(
        reports.job_tail_risk(spark, data_dir), crosschecks.JOB_TAIL_RISK, data_dir
    )
    assert sum(sorted_by_task) == 160_000 and max(sorted_by_task) < 5_000


def test_table_scan_is_split_into_small_tasks(spark, work, tmp_path, small_tasks):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS key", "sin(id) AS pl"
    )
    df.write.option("parquet.block.size", 40_000).parquet(f"{tmp_path}/source.parquet")
    work.attach(str(tmp_path), "source")
    step_sql = "CREATE OR REPLACE TABLE target AS SELECT *, spark_partition_id() AS task FROM source"
    write_files(tmp_path, {"step.sql": step_sql})
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    target_df = reports.risk_runner(spark, work.dataset).query(f"{tmp_path}/step.sql")
    sizes = [count for _, count in target_df.groupBy("task").count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) < 20_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes


@pytest.fixture
def tasks_by_table(small_tasks, monkeypatch):
    """Record the shuffle partition count each time a SQL script creates a table."""
    original_recreate = tables.recreate
    partition_counts = {}

    def count_and_recreate(df, table, partition_by):
        partition_counts.setdefault(table.rpartition(".")[2], []).append(
            sizing.get_shuffle_partitions(df)
        )
        original_recreate(df, table, partition_by)

    monkeypatch.setattr(tables, "recreate", count_and_recreate)
    return partition_counts


def test_ranking_parallelism_scales_with_large_job_count(
    spark, tmp_path, tasks_by_table
):
    for row_count in (45_000, 90_000):
        data_dir = write_job_results(
            spark, tmp_path / str(row_count), row_count, job_size=3_000
        )
        report_df = reports.job_tail_risk(spark, data_dir)
        assert_matches_sql(report_df, crosschecks.JOB_TAIL_RISK, data_dir)
        assert "Exchange" not in plan(report_df)
    small_input_tasks, large_input_tasks = tasks_by_table["job_places"]
    assert large_input_tasks > 1.7 * small_input_tasks


def test_statistics_parallelism_scales_with_job_count(spark, tmp_path, tasks_by_table):
    for row_count in (9_000, 18_000):
        data_dir = write_job_results(
            spark, tmp_path / str(row_count), row_count, job_size=3
        )
        report_df = reports.job_statistics(spark, data_dir)
        assert_matches_sql(report_df, crosschecks.JOB_STATISTICS, data_dir)
        assert "Exchange" not in plan(report_df)
    small_input_tasks, large_input_tasks = tasks_by_table["job_statistics"]
    assert large_input_tasks > 1.7 * small_input_tasks
