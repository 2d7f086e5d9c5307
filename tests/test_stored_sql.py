"""Tests for SQL scripts and step configs. All test files, including invalid ones, are synthetic."""

import json
from datetime import date

import pytest

from quaywork.plans.scripts import SqlRunner
from quaywork.plans.steps import (
    StepFailed,
    build_run_log,
    run_queries,
    run_steps,
    save_results,
    read_saved_results,
)
from quaywork.risk import landed, reports
from quaywork.risk.results import RESULT_SCHEMA
from quaywork.sinks import tables
from tests.support import collect_sorted_tuples, write_files

SQL_FILES = {
    "data/a.csv": "1\n2\n",
    "source.sql": "CREATE TABLE site.numbers (n INT) USING csv LOCATION -- filled in; later\n",
    "target.sql": "CREATE TABLE site.out (step STRING, n BIGINT) USING parquet;",
    "copy.sql": "SELECT n, 'copy' AS step FROM numbers",
    "total.sql": "SELECT 'total' AS step, sum(n) AS n FROM site.out",
    "broken.sql": "SELECT 'broken' AS step, 1 div (n - 2) AS n FROM numbers",
}

LANDING_FILES = {
    "drop_date=2021-01-01/a.csv": "a,1,-5,0\na,1,-5,0\n \nb,2,-4,-1\n",
    "drop_date=2021-01-02/a.csv": 'a,3,1,1\n"b",x,,1,extra\n',
}


def make_step_config(name, *dependencies):
    return {
        "execstep": name,
        "sqlloc": f"{name}.sql",
        "schemaloc": "source.sql",
        "dataloc": "data",
        "targetschema": "target.sql",
        "targettable": "site.out",
        "dependencies": list(dependencies),
    }


@pytest.fixture
def runner(spark, work):
    return SqlRunner(spark, work.dataset, {"site": work.dataset})


@pytest.fixture
def config(tmp_path):
    def write_config(*steps):
        write_files(tmp_path, {**SQL_FILES, "steps.json": json.dumps({"job": steps})})
        return str(tmp_path / "steps.json")

    return write_config


def test_qualifiers_are_mapped_but_literals_are_not(spark, work, runner, tmp_path):
    work.store("t", spark.range(1).toDF("site"))
    sql = r"""-- it's site.t;
    SELECT 'site.t; -- \' site.t', "site.t", r'\', a.site /* ; */
    FROM site.t a JOIN `site`.t USING (site);
    """
    write_files(tmp_path, {"q.sql": sql})
    assert collect_sorted_tuples(runner.query(f"{tmp_path}/q.sql")) == [
        ("site.t; -- ' site.t", "site.t", "\\", 0)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_query_ignores_cached_results(spark, work, runner, tmp_path):
    write_files(tmp_path, {**SQL_FILES, "q.sql": "SELECT count(*) AS n FROM numbers"})
    runner.bind(f"{tmp_path}/source.sql", f"{tmp_path}/data")
    runner.query(f"{tmp_path}/q.sql").cache().count()
    runner.append(f"{tmp_path}/q.sql", "counts")
    write_files(tmp_path, {"data/b.csv": "3\n"})
    runner.append(f"{tmp_path}/q.sql", "counts")
    spark.catalog.clearCache()
    assert collect_sorted_tuples(tables.read(spark, work.table("counts"))) == [
        (2,),
        (3,),
    ]


def test_rebinding_updates_table_location_without_moving_files(
    spark, work, runner, tmp_path
):
    write_files(tmp_path, {**SQL_FILES, "it's other/a.csv": "7\n"})
    for data_dir in ("data", "it's other"):
        runner.bind(f"{tmp_path}/source.sql", f"{tmp_path}/{data_dir}")
    assert collect_sorted_tuples(tables.read(spark, work.table("numbers"))) == [(7,)]
    assert (tmp_path / "data/a.csv").read_text() == SQL_FILES["data/a.csv"]


def test_bind_rejects_existing_managed_table(spark, work, runner, tmp_path):
    spark.range(1).write.saveAsTable(work.table("numbers"))
    with pytest.raises(ValueError, match="not an external table"):
        runner.bind(
            f"{write_files(tmp_path, SQL_FILES)}/source.sql", f"{tmp_path}/data"
        )


def test_dependencies_run_after_their_parent_and_only_one_level_deep(
    runner, config, tmp_path
):
    write_files(tmp_path, {f"{name}.sql": f"SELECT '{name}'" for name in "abcd"})
    config_path = config(
        make_step_config(
            "a",
            make_step_config("b", make_step_config("too_deep")),
            make_step_config("c"),
        ),
        make_step_config("d"),
    )
    results = run_queries(runner, config_path, "job")
    actual = [(step.number, step.parent, df.first()[0]) for step, df in results]
    assert actual == [(1, "a", "a"), (2, "a", "b"), (3, "a", "c"), (4, "d", "d")]


def test_invalid_config_is_rejected_before_any_step_runs(spark, work, runner, config):
    invalid_step = {
        **make_step_config("total"),
        "targettable": None,
        "dataloc": "${unset}",
    }
    config_path = config(
        make_step_config("copy", invalid_step), make_step_config("absent")
    )
    with pytest.raises(
        ValueError, match="unset variable.*no targettable.*missing file"
    ):
        run_steps(runner, config_path, "job")
    with pytest.raises(ValueError, match="unknown target"):
        run_queries(runner, config_path, "other")
    assert not tables.exists(spark, work.table("out"))


def test_continue_on_error_runs_remaining_steps(spark, runner, config):
    config_path = config(
        make_step_config("copy", make_step_config("broken")), make_step_config("total")
    )
    outcomes = run_steps(
        runner, config_path, "job", continue_on_error=True, count_targets=True
    )
    assert "DIVIDE_BY_ZERO" in outcomes[1].error
    assert collect_sorted_tuples(build_run_log(spark, outcomes).drop("error")) == [
        (1, "copy", "copy", "ok", 2, 2),
        (2, "broken", "copy", "failed", 0, 2),
        (3, "total", "total", "ok", 1, 3),
    ]


def test_restart_skips_completed_steps(spark, work, runner, config, tmp_path):
    config_path = config(
        make_step_config("copy", make_step_config("broken")), make_step_config("total")
    )

    def run_job():
        return [
            outcome.status
            for outcome in run_steps(
                runner, config_path, "job", state_folder=work.path("state")
            )
        ]

    with pytest.raises(StepFailed, match="broken"):
        run_job()
    assert tables.read(spark, work.table("out")).count() == 2
    write_files(tmp_path, {"broken.sql": "SELECT 'mended' AS step, 4 AS n"})
    assert run_job() == ["skipped", "ok", "ok"]
    assert run_job() == ["skipped"] * 3
    expected = [("copy", 1), ("copy", 2), ("mended", 4), ("total", 7)]
    assert collect_sorted_tuples(tables.read(spark, work.table("out"))) == expected


def test_sql_jobs_read_landing_directory(spark, work, tmp_path):
    landing_dir = write_files(tmp_path, LANDING_FILES)
    work.store(
        "scenario_pnl", spark.createDataFrame([("a", 1, -5.0, -0.0)], RESULT_SCHEMA)
    )
    fields = collect_sorted_tuples(
        landed.register_landed_fields(spark, landing_dir, work.dataset)
    )
    assert len(fields) == 5 and (date(2021, 1, 2), '"b"', "x", None, "1") in fields
    assert collect_sorted_tuples(
        landed.reconcile_landed_and_loaded(spark, landing_dir, work.dataset)
    ) == [
        (" ", 0, 1, 0, 1),
        ("a", 1, 2, 0, 2),
        ("b", 0, 1, 0, 1),
    ]
    assert collect_sorted_tuples(
        landed.rank_scenarios(spark, landing_dir, work.dataset)
    ) == [
        *[("a", 1, -5, 2, -5, 1)] * 2,
        ("a", 3, 2, 1, 2, 3),
        ("b", 2, -5, 1, -5, 1),
    ]
    outcomes = landed.run_daily_load(
        spark, landing_dir, work.dataset, work.path("state")
    )
    assert [outcome.target_rows for outcome in outcomes] == [5, 3]


def test_initial_load_combines_landed_and_historical_data(spark, work, tmp_path):
    work.store(
        "scenario_pnl", spark.createDataFrame([("old", 1, 0.0, -1.0)], RESULT_SCHEMA)
    )
    outcomes = landed.run_first_load(
        spark, write_files(tmp_path, LANDING_FILES), work.dataset
    )
    actual = [
        (outcome.execstep, outcome.rows_written, outcome.target_rows)
        for outcome in outcomes
    ]
    assert actual == [("land", 5, 5), ("defaults", 1, 1), ("history", 1, 6)]


def test_risk_report_is_unchanged_by_reruns_and_failures(
    spark, work, awkward_dir, tmp_path
):
    landing_dir = write_files(tmp_path, LANDING_FILES)
    work.attach(awkward_dir, "risk_runs", "risk_books")
    for _ in range(2):
        reports.refresh_risk_report(spark, landing_dir, work.dataset)
    spark.sql(
        f"ALTER TABLE {work.table('risk_books')} RENAME TO {work.table('mislaid')}"
    )
    with pytest.raises(Exception, match="risk_books"):
        reports.refresh_risk_report(spark, landing_dir, work.dataset)
    report_df = tables.read(spark, work.table("risk_report"))
    assert collect_sorted_tuples(
        report_df.select("jobid", "result_count", "var_pl")
    ) == [("a", 1, -5), ("b", 1, -5)]


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT risk.x FROM risk.a AS risk",
        "SELECT risk.x FROM (SELECT struct(x) AS risk FROM risk.a) WHERE 0 IS DISTINCT FROM risk.x",
        "SELECT risk.a.x FROM (SELECT 1) one, (risk.a JOIN `risk`.a b USING (x))",
    ],
)
def test_only_tables_are_mapped_to_datasets(spark, work, tmp_path, sql):
    work.store("a", spark.sql("SELECT 7 AS x"))
    runner = SqlRunner(spark, datasets={"risk": work.dataset})
    assert collect_sorted_tuples(
        runner.query(f"{write_files(tmp_path, {'q.sql': sql})}/q.sql")
    ) == [(7,)]


def test_shared_source_is_bound_once(spark, work, tmp_path, monkeypatch):
    calls, original_bind = [], SqlRunner.bind
    monkeypatch.setattr(
        SqlRunner, "bind", lambda *args: calls.append(original_bind(*args))
    )
    landed.rank_scenarios(spark, write_files(tmp_path, LANDING_FILES), work.dataset)
    assert len(calls) == 1


def test_result_export_saves_both_rankings(spark, work):
    rows = [
        ("b", 1, 1.0, 0.0),
        ("a", 2, 3.0, 0.0),
        ("a", 1, 2.0, 0.0),
        ("a", 3, None, 0.0),
    ]
    work.store("scenario_pnl", spark.createDataFrame(rows, RESULT_SCHEMA))
    runner = reports.risk_runner(spark, work.dataset)
    config_path = "result_export/steps.json"
    outcomes = save_results(
        runner, reports.sql_file(config_path), "export", work.path("out")
    )
    saved_df = read_saved_results(spark, work.path("out"), outcomes)
    expected = [
        *(("ranked", n, n) for n in (1, 2, 3)),
        ("worst", 1, 2),
        ("worst", 2, 1),
    ]
    assert (
        collect_sorted_tuples(saved_df.select("execstep", "row_no", "total_pl"))
        == expected
    )
