"""End-to-end CLI tests, from input files to tables. All test data is synthetic."""

import json

import pytest

from quaywork.cli import EXIT_INCOMPLETE, main
from quaywork.sinks import exports, tables
from tests.support import collect_sorted_tuples, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_load_copy_grow_and_compact(run, work, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": '"a,b",1,2,3\n', "b.csv": "a,x,2,3\n"})
    source_table, copied_table, amplified_table = map(
        work.table, ["t", "copy", "grown"]
    )
    stdout = run("load", input_dir, source_table, "--csv", status=EXIT_INCOMPLETE)
    assert (
        "b.csv" in stdout
        and '"rows_loaded": 1, "rows_total": 1, "rejected": 1' in stdout
    )
    assert json.loads(run("copy", source_table, copied_table)) == {"rows_copied": 1}
    for _ in range(2):
        assert json.loads(
            run("grow", copied_table, amplified_table, "--copies", 3)
        ) == {"rows_added": 3}
    assert json.loads(run("compact", amplified_table)) == {"partitions_rewritten": 1}
    assert len(run("superseded", amplified_table).splitlines()) == 1
    assert "|TransactionID|6|0|6|1|18|" in run("profile", amplified_table).replace(
        " ", ""
    )


def test_incremental_load_and_csv_export(spark, run, work, tmp_path):
    input_dir = write_files(tmp_path, {"a.csv": "name;size\n"})
    args = [input_dir, work.table("t"), work.table("ledger"), work.path("position")]
    options = ["--schema", "a:STRING, b:STRING", "--delimiter", ";"]
    results = [json.loads(run("load-new", *args, *options)) for _ in range(2)]
    assert results == [{"found_new_files": True}, {"found_new_files": False}]
    write_files(tmp_path, {"b.csv": "name\nx\n"})
    run("export-csv", input_dir, work.path("out"), "--columns", "name")
    assert "b.csv,x" in {
        row.value for row in spark.read.text(work.path("out")).collect()
    }


def test_sql_file_commands(run, work, tmp_path):
    step = {
        "execstep": "double",
        "sqlloc": "q.sql",
        "schemaloc": "source.sql",
        "dataloc": "${data}",
        "targetschema": "target.sql",
        "targettable": "doubled",
    }
    files = {
        "data/a.csv": "21\n",
        "source.sql": "CREATE EXTERNAL TABLE numbers (n INT64) TYPE text LOCATION",
        "target.sql": "CREATE TABLE doubled (n INT64)",
        "q.sql": "SELECT n * site.rand_range(2, 2) AS n FROM site.numbers",
        "steps.json": json.dumps({"job": [step]}),
    }
    job_dir = write_files(tmp_path, files)
    dataset = f"{work.dataset}_cli"
    options = [
        "--dataset",
        dataset,
        "--map-dataset",
        f"site={dataset}",
        "--warehouse-dialect",
    ]
    run("create-dataset", dataset, "--location", work.path("cli"))
    step_options = ["--set", "data=data", "--count-targets"]
    steps_output = run(
        "run-steps", f"{job_dir}/steps.json", "job", *step_options, *options
    )
    assert json.loads(steps_output)["target_rows"] == 1
    assert "42" in run("run-queries", f"{job_dir}/steps.json", "job", *options)
    append_output = run("append-query", f"{job_dir}/q.sql", "doubled", *options)
    assert json.loads(append_output) == {"rows_added": 1}


def test_run_queries_can_continue_on_error(run, tmp_path):
    steps = [{"execstep": name, "sqlloc": f"{name}.sql"} for name in "ab"]
    files = {
        "a.sql": "SELEC 1",
        "b.sql": "SELECT 4711",
        "steps.json": json.dumps({"job": steps}),
    }
    config_path = f"{write_files(tmp_path, files)}/steps.json"
    stdout = run(
        "run-queries", config_path, "job", "--continue-on-error", status=EXIT_INCOMPLETE
    )
    assert "PARSE_SYNTAX_ERROR" in stdout and "4711" in stdout


def test_streaming_commands(spark, run, work, awkward_dir):
    args = [work.table("t"), work.path("position")]
    source_args = ["--folder", f"{awkward_dir}/feed_messages.parquet"]
    run("relay", *args, *source_args, "--once")
    assert json.loads(run("listen", *args, *source_args, "--timeout", 0)) == {
        "timed_out": True
    }
    assert (
        tables.read(spark, work.table("t")).count()
        == spark.read.parquet(source_args[1]).count()
    )


def test_every_result_row_is_printed_or_saved_in_order(spark, run, work, tmp_path):
    files = {
        "late.sql": "SELECT 1 / (id - 90000) AS x FROM range(100000)",
        "all.sql": "SELECT id, id, NULL AS nothing FROM range(0, 5000, 1, 12) ORDER BY id DESC",
    }
    steps = [{"execstep": name[:-4], "sqlloc": name} for name in files]
    config_path = f"{write_files(tmp_path, files | {'s.json': json.dumps({'job': steps})})}/s.json"
    stdout = run(
        "run-queries", config_path, "job", "--continue-on-error", status=EXIT_INCOMPLETE
    )
    assert "DIVIDE_BY_ZERO" in stdout and stdout.count('{"id":') == 5000

    stdout = run(
        "run-queries",
        config_path,
        "job",
        "--output",
        work.folder,
        status=EXIT_INCOMPLETE,
    )
    assert [json.loads(line)["rows_written"] for line in stdout.splitlines()] == [
        0,
        5000,
    ]
    assert spark.read.schema("x DOUBLE").parquet(work.path("1-late")).isEmpty()
    saved_df = exports.read_ordered(spark, work.path("2-all"))
    assert saved_df.columns == ["row_no", "id", "id_1", "nothing"]
    assert collect_sorted_tuples(saved_df.selectExpr("row_no + id").distinct()) == [
        (5000,)
    ]


def test_load_reports_file_statuses_and_accepts_project_option(
    spark, run, work, tmp_path
):
    input_dir = write_files(
        tmp_path, {"a.csv": "a,1,2,3\n", "b.csv": "a,x\n", "_c.csv": "a,1,2,3\n"}
    )
    project = work.dataset.replace("_", "-")
    run("--project", project, "create-dataset", "risk", "--location", work.path("risk"))
    load_args = ["load", input_dir, f"{project}:risk.t", "--report", "risk.files"]
    run("--project", project, *load_args, status=EXIT_INCOMPLETE)
    status_df = tables.read(spark, f"{project}.risk.files").select("status")
    assert collect_sorted_tuples(status_df) == [
        ("loaded",),
        ("rejected",),
        ("skipped",),
    ]

    run("--project", project, "copy", "risk.t", "risk.t")
    versions = map(
        json.loads, run("versions", f"{project}:risk", "--keep", 0).splitlines()
    )
    actual = [
        (row["status"], row["row_count"])
        for row in versions
        if row["table_name"] == "t"
    ]
    assert actual == [("deletable", 1), ("current", 1)]


def test_audit_counts_read_and_missing_files(run, work, tmp_path):
    write_files(
        tmp_path, {"in/a.csv": "id\n1\n", "list": f"{tmp_path}/in/a.csv\n/absent.csv\n"}
    )
    args = tmp_path / "in", tmp_path / "list", work.table("t")
    stdout = run("audit", *args, status=EXIT_INCOMPLETE)
    assert json.loads(stdout) == {"read": 1, "missing": 1}
