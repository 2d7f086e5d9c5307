"""Tests for risk report scans, shuffle volume and edge-case handling. All data is synthetic."""

import logging
import math
from datetime import date

import pytest

from quaywork.risk import crosschecks, reports
from quaywork.risk.results import RESULT_SCHEMA
from quaywork.session import changed_settings
from quaywork.sinks import tables
from tests.support import assert_matches_sql, collect_sorted_tuples, write_files

RUN_SCHEMA = "jobid STRING, run_date DATE, rerun_of STRING, book_id BIGINT"
BOOK_SCHEMA = "book_id BIGINT, desk STRING, loss_limit DOUBLE"
BOOKS = [(1, "rates", 1.0), (2, "credit", 50.0), (3, None, None)]
MONDAY = date(2021, 1, 4)
TUESDAY = date(2021, 1, 5)
INVALID_RESULTS = [
    (None, 1, -9.0, 0.0),
    ("a", None, -9.0, 0.0),
    ("a", 8, None, 0.0),
    ("a", 8, math.nan, 0.0),
    ("a", 8, 1.0, -math.inf),
]


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def plans_by_table(monkeypatch):
    """Capture the executed plan of each table created by stored SQL, keyed by table name."""
    original_recreate, plans = tables.recreate, {}

    def capture_plan_and_recreate(df, table, partition_by):
        plans[table.rpartition(".")[2]] = get_final_plan(df)
        original_recreate(df, table, partition_by)

    monkeypatch.setattr(tables, "recreate", capture_plan_and_recreate)
    return plans


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan()


def get_shuffle_metrics(node):
    """Return the metrics of every shuffle exchange in an executed plan."""
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_metrics(node.plan())
    children = [node.children().apply(i) for i in range(node.children().size())]
    node_metrics = [node.metrics()] if node.nodeName() == "Exchange" else []
    return node_metrics + [
        metrics for child in children for metrics in get_shuffle_metrics(child)
    ]


def count_shuffled_rows(plan):
    return sum(
        metrics.apply("shuffleRecordsWritten").value()
        for metrics in get_shuffle_metrics(plan)
    )


def write_risk_tables(spark, folder, results, runs=()):
    for name, rows, schema in [
        ("scenario_pnl", results, RESULT_SCHEMA),
        ("risk_runs", runs, RUN_SCHEMA),
        ("risk_books", BOOKS, BOOK_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("stored", "files", "total", "published"),
    [
        ([], {}, 0, []),
        (
            [("a", 1, -1.0, 0.0), ("a", 1, -1.0, 0.0), (None, None, None, None)],
            {"good.csv": "a,1,-1,0\na,2,-3,0\n\n", "bad.csv": "a,3,-9,0\na,x,1,1\n"},
            6,
            [("a", MONDAY, "rates", 2, -3)],
        ),
    ],
)
def test_refresh_logs_result_total_without_extra_count_scan(
    spark, work, tmp_path, monkeypatch, caplog, stored, files, total, published
):
    work.store("scenario_pnl", spark.createDataFrame(stored, RESULT_SCHEMA))
    work.store("risk_runs", spark.createDataFrame([("a", MONDAY, None, 1)], RUN_SCHEMA))
    work.store("risk_books", spark.createDataFrame(BOOKS, BOOK_SCHEMA))
    dataframe_cls = type(spark.range(0))
    counted_files = []
    original_count = dataframe_cls.count

    def record_input_files_and_count(df):
        counted_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", record_input_files_and_count)
    with caplog.at_level(logging.INFO, "quaywork"):
        report_df = reports.refresh_risk_report(
            spark, write_files(tmp_path, files), work.dataset
        )
    assert collect_sorted_tuples(report_df) == published
    assert f"scenario_pnl now holds {total}\n" in caplog.text
    assert not [file for file in counted_files if "scenario_pnl" in file]


def test_tail_risk_deduplicates_and_ranks_totals_with_single_sort(
    spark, tmp_path, plans_by_table
):
    tied_rows = [
        (1, -1.0, 0.0),
        (1, 0.0, -1.0),
        (2, -1.0, 0.0),
        (1, -1.0, -0.0),
        (1, -1.0, 0.0),
    ]
    results = [(job, *row) for job in ("a", "large") for row in tied_rows]
    results += [("large", 10 + i % 5_000, 1.0, 0.0) for i in range(5_200)]
    folder = write_risk_tables(
        spark, tmp_path, [*results, ("", 1, -0.0, -0.0), *INVALID_RESULTS]
    )
    actual_df = reports.job_tail_risk(spark, folder)
    assert_matches_sql(actual_df, crosschecks.JOB_TAIL_RISK, folder)
    assert collect_sorted_tuples(
        actual_df.selectExpr("jobid", "result_count", "string(var_pl)")
    ) == [
        ("", 1, "0.0"),
        ("a", 3, "-1.0"),
        ("large", 5_003, "1.0"),
    ]
    post_shuffle_plan = plans_by_table["job_pieces"].toString().partition("Exchange")[0]
    assert (
        "Aggregate" not in post_shuffle_plan and post_shuffle_plan.count("Sort [") == 1
    )


def test_contributions_shuffle_results_once_and_rank_only_tail_scenarios(
    spark, tmp_path, plans_by_table
):
    results = [(str(i // 1_000), i % 5_000, float(i % 200), 0.0) for i in range(50_000)]
    runs = [(str(job), MONDAY, None if job < 5 else "0", job % 2) for job in range(50)]
    folder = write_risk_tables(spark, tmp_path, results, runs)
    actual_df = reports.tail_contributions(spark, folder)
    assert_matches_sql(actual_df, crosschecks.TAIL_CONTRIBUTIONS, folder)
    assert count_shuffled_rows(plans_by_table["day_scenarios"]) < 1.3 * len(results)
    assert count_shuffled_rows(get_final_plan(actual_df)) < 2_500


def test_contributions_handle_edge_cases_ties_and_heavy_duplication(
    spark, tmp_path, plans_by_table
):
    results = [("large", 50 * i, -1000.0 - i % 2 / 100, 0.0) for i in range(5_000)]
    results += [("a", 1, -5000.0, 0.0)] * 100_000 + [
        ("a", 1, 0.0, -5000.0),
        *INVALID_RESULTS,
    ]
    edge_case_jobs = ["twice", "", "no book", "no day", "rerun", "unregistered"]
    results += [(job, 1, -2.0, zero) for job in edge_case_jobs for zero in (0.0, -0.0)]
    runs = [
        ("large", MONDAY, None, 1),
        ("a", MONDAY, None, 2),
        *[("twice", TUESDAY, None, 1)] * 2,
        ("", TUESDAY, None, 3),
        ("no book", TUESDAY, None, None),
        ("no day", None, None, 1),
        ("rerun", TUESDAY, "a", 1),
        (None, TUESDAY, None, 1),
    ]
    folder = write_risk_tables(spark, tmp_path, results, runs)
    actual_df = reports.tail_contributions(spark, folder)
    assert_matches_sql(actual_df, crosschecks.TAIL_CONTRIBUTIONS, folder)
    assert count_shuffled_rows(plans_by_table["day_scenarios"]) < 20_000
    assert_matches_sql(
        reports.limit_breaches(spark, folder), crosschecks.LIMIT_BREACHES, folder
    )


def test_empty_results_produce_no_contributions(spark, tmp_path):
    folder = write_risk_tables(spark, tmp_path, [], [("a", MONDAY, None, 1)])
    assert collect_sorted_tuples(reports.tail_contributions(spark, folder)) == []


def test_rerun_changes_reshuffles_only_compared_jobs(spark, tmp_path):
    small_job_rows = [
        (str(i // 200), i % 200, float(i % 3), 0.0) for i in range(20_000)
    ]
    large_job_rows = [("large", i, 1.0, 0.0) for i in range(10_000)]
    runs = [
        (str(job), MONDAY, str(job + 3) if job < 5 else None, 1) for job in range(100)
    ]
    folder = write_risk_tables(
        spark,
        tmp_path,
        small_job_rows + large_job_rows,
        [*runs, ("large", MONDAY, None, 1)],
    )
    actual_df = reports.rerun_changes(spark, folder)
    assert_matches_sql(actual_df, crosschecks.RERUN_CHANGES, folder)
    assert count_shuffled_rows(get_final_plan(actual_df)) < 1.2 * len(small_job_rows)


def test_rerun_changes_compares_large_jobs_by_minimum_scenario_total(spark, tmp_path):
    results = [
        (job, max(0, i - 4_000) // step, float(i * step % 7), 0.0)
        for job, step in [("first", 2), ("second", 3), ("third", 1)]
        for i in range(9_000)
    ]
    runs = [("second", MONDAY, "first", 1), ("third", MONDAY, "second", 1)]
    folder = write_risk_tables(spark, tmp_path, results, runs)
    assert_matches_sql(
        reports.rerun_changes(spark, folder), crosschecks.RERUN_CHANGES, folder
    )


def test_rerun_changes_handles_edge_case_results_and_run_metadata(spark, tmp_path):
    results = [
        ("a", 1, 1.0, 0.0),
        ("a", 1, 4.0, 0.0),
        ("a", 2, 0.0, 0.0),
        ("a", 3, 1.0, 0.0),
    ]
    results += [("", 1, 3.0, 0.0), ("", 2, -0.0, -0.0), ("", 4, 1.0, 0.0)] * 2
    results += [(job, 1, 0.5, 0.5) for job in ("twice", "orphan", "itself")]
    rerun_pairs = [
        ("", "a"),
        ("a", ""),
        ("empty", "a"),
        ("orphan", "unknown"),
        ("itself", "itself"),
    ]
    rerun_pairs += [
        ("twice", "a"),
        ("twice", "a"),
        ("twice", ""),
        (None, "a"),
        ("first", None),
    ]
    runs = [(job, None, rerun_of, None) for job, rerun_of in rerun_pairs]
    folder = write_risk_tables(spark, tmp_path, results + INVALID_RESULTS, runs)
    assert collect_sorted_tuples(reports.rerun_changes(spark, folder)) == [
        ("", "a", 1, 1, 1, 1, 2),
        ("a", "", 1, 1, 1, 1, 2),
        ("empty", "a", 0, 0, 0, 3, None),
        ("orphan", "unknown", 0, 0, 1, 0, None),
        ("twice", "", 0, 1, 0, 2, 2),
        ("twice", "a", 2, 0, 0, 1, 0),
        ("twice", "a", 2, 0, 0, 1, 0),
    ]


def test_rerun_changes_includes_reruns_without_results(spark, tmp_path):
    folder = write_risk_tables(spark, tmp_path, [], [("b", MONDAY, "a", 1)])
    assert collect_sorted_tuples(reports.rerun_changes(spark, folder)) == [
        ("b", "a", 0, 0, 0, 0, None)
    ]
