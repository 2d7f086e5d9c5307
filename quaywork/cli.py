"""The command line: `python -m quaywork <command> --help`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from quaywork import catalog
from quaywork.feed.messages import DELIVERY_SCHEMA
from quaywork.functions.draws import register_random_functions
from quaywork.operators import (
    amplify,
    compaction,
    copying,
    csv_files,
    ingest,
    profiling,
    retention,
)
from quaywork.operators.transforms import PassThrough
from quaywork.plans import steps
from quaywork.plans.scripts import SqlRunner
from quaywork.risk.results import RESULT_SCHEMA
from quaywork.session import build_session
from quaywork.sinks import tables
from quaywork.sources.lines import LineFormat
from quaywork.sources.streams import read_messages
from quaywork.streaming.archive import append_deliveries
from quaywork.streaming.consumer import DEFAULT_TIMEOUT_SECONDS
from quaywork.streaming.landing import ingest_new_files

Arguments = argparse.Namespace

# The job ran, but a file was rejected, skipped or missing, or a step failed.
EXIT_INCOMPLETE = 3

# The arguments that name a table.
_TABLE_ARGS = ("table", "source", "destination", "ledger", "report")


def create_dataset(spark: SparkSession, args: Arguments) -> None:
    """Create a dataset, with the SQL functions rand_date and rand_range in it."""
    in_project = args.project and ":" not in args.dataset
    dataset = catalog.resolve_name(
        f"{args.project}:{args.dataset}" if in_project else args.dataset
    )
    catalog.create_dataset(spark, dataset, args.location)
    register_random_functions(spark, dataset)


def load(spark: SparkSession, args: Arguments) -> int:
    """Append headerless text files to a typed table, each file whole or not at all."""
    line_format = _line_format(args)
    report = ingest.load_files(
        spark, args.path, args.table, line_format, sharded=args.sharded
    )
    rejected = report.rejected.count()
    skipped = report.skipped.count()
    if args.report:
        files = report.files.unionByName(report.skipped, allowMissingColumns=True)
        tables.append(files, args.report)
    elif rejected or skipped:
        _print_rows(report.rejected.select("file_path", "status").union(report.skipped))
    if rejected:
        report.faulty_lines.show(args.show, truncate=False)
    figures = {"rows_loaded": report.rows_loaded, "rows_total": report.rows_total}
    _print_json(**figures, rejected=rejected, skipped=skipped)
    return EXIT_INCOMPLETE if rejected or skipped else 0


def load_new(spark: SparkSession, args: Arguments) -> None:
    """Load the files in a landing folder that no earlier run has handled."""
    line_format = _line_format(args)
    places = (args.table, args.ledger, args.checkpoint)
    consumer = ingest_new_files(
        spark, args.folder, line_format, *places, sharded=args.sharded
    )
    _print_json(found_new_files=consumer.drain())


def export_csv(spark: SparkSession, args: Arguments) -> None:
    """Read CSV files, each by its own header, and write their records under one header."""
    csv_files.export_header_csv(spark, args.input_path, args.output_path, args.columns)


def audit(spark: SparkSession, args: Arguments) -> int:
    """Check a folder of CSV files against a list of full paths, and report on both in a table."""
    requests = spark.read.text(args.list_file).toDF("location")
    tables.replace(csv_files.audit_folder(requests, args.folder), args.table)
    counts = dict(tables.read(spark, args.table).groupBy("status").count().collect())
    _print_json(**counts)
    return EXIT_INCOMPLETE if "missing" in counts else 0


def copy(spark: SparkSession, args: Arguments) -> None:
    """Replace a table's rows with those of another table or view."""
    _print_json(rows_copied=copying.copy_table(spark, args.source, args.destination))


def grow(spark: SparkSession, args: Arguments) -> None:
    """Append copies of a table, each row with a random date and transaction id."""
    added = amplify.amplify_table(
        spark, args.source, args.destination, args.copies, args.seed
    )
    _print_json(rows_added=added)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a fragmented table into few files."""
    _print_json(partitions_rewritten=compaction.compact(spark, args.table))


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders that a table no longer uses, for a retention job."""
    for folder in tables.list_superseded_folders(spark, args.table):
        print(folder)


def versions(spark: SparkSession, args: Arguments) -> None:
    """List the versions of a dataset's tables, and mark those that a retention job may delete."""
    _print_rows(retention.list_versions(spark, args.dataset, args.keep))


def profile(spark: SparkSession, args: Arguments) -> None:
    """Show the nulls and distinct values of a table's columns."""
    rows = tables.read(spark, args.table)
    profiling.profile_columns(rows).show(len(rows.columns), truncate=False)


def append_query(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL file, once or several times, and append its rows to a table."""
    for _ in range(args.times):
        _print_json(
            rows_added=_runner(spark, args).append(args.sql_file, args.target_table)
        )


def run_queries(spark: SparkSession, args: Arguments) -> int:
    """Run the SQL files of a step list over the catalog, and save or print every row of each."""
    if args.output:
        listed = _runner(spark, args), args.config, args.target
        return _report_outcomes(
            steps.save_results(*listed, args.output, variables=dict(args.set))
        )
    status = 0
    for step in steps.read_steps(
        spark, args.config, args.target, steps.QUERY_KEYS, dict(args.set)
    ):
        _print_json(step_no=step.number, execstep=step.name)
        try:
            _print_rows(_runner(spark, args).query(step.settings["sqlloc"]))
        except steps.STEP_ERRORS as failure:
            if not args.continue_on_error:
                raise
            _print_json(step_no=step.number, error=str(failure))
            status = EXIT_INCOMPLETE
    return status


def run_steps(spark: SparkSession, args: Arguments) -> int:
    """Run a step list that binds text files and fills tables from them."""
    outcomes = steps.run_steps(
        _runner(spark, args),
        args.config,
        args.target,
        variables=dict(args.set),
        state_folder=args.state_folder,
        continue_on_error=args.continue_on_error,
        count_targets=args.count_targets,
    )
    return _report_outcomes(outcomes)


def listen(spark: SparkSession, args: Arguments) -> None:
    """Wait for messages or a timeout, record and acknowledge what is there, and stop."""
    consumer = append_deliveries(_read_stream(spark, args), args.table, args.checkpoint)
    _print_json(timed_out=not consumer.listen(args.timeout))


def relay(spark: SparkSession, args: Arguments) -> None:
    """Pass a stream through the hook-logging transform into a table, until stopped."""
    consumer = append_deliveries(
        _read_stream(spark, args), args.table, args.checkpoint, PassThrough()
    )
    if args.once:
        consumer.drain()
    else:
        consumer.start(args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="quaywork", description="Ingestion and ELT on Spark."
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting, such as spark.master=yarn"
    )
    parser.add_argument(
        "--project", help="the project of tables that are named dataset.table"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(positional)
        return added

    command(create_dataset, "dataset").add_argument(
        "--location", help="folder for its tables"
    )

    loading = command(load, "path", "table")
    for loader in (
        loading,
        command(load_new, "folder", "table", "ledger", "checkpoint"),
    ):
        loader.add_argument(
            "--schema", default=RESULT_SCHEMA, help="default: %(default)s"
        )
        loader.add_argument("--delimiter", default=",")
        loader.add_argument(
            "--csv", action="store_true", help="apply CSV quoting rules"
        )
        loader.add_argument(
            "--sharded", action="store_true", help="judge a file's shards as one"
        )
    loading.add_argument("--report", help="a table to append every file's status to")
    loading.add_argument("--show", type=int, default=100, help="faulty lines to print")

    command(export_csv, "input_path", "output_path").add_argument(
        "--columns", nargs="+"
    )
    command(audit, "folder", "list_file", "table")
    command(copy, "source", "destination")
    growing = command(grow, "source", "destination")
    growing.add_argument("--copies", type=int, default=amplify.DEFAULT_COPIES)
    growing.add_argument(
        "--seed", type=int, help="to repeat the draws of an earlier run"
    )
    command(compact, "table")
    command(superseded, "table")
    command(versions, "dataset").add_argument("--keep", type=int, default=1)
    command(profile, "table")

    querying = command(run_queries, "config", "target")
    querying.add_argument(
        "--output", help="a folder to save the results in; failures are reported"
    )
    filling = command(run_steps, "config", "target")
    filling.add_argument(
        "--count-targets", action="store_true", help="count each filled table"
    )
    filling.add_argument(
        "--state-folder", help="where to record finished steps, for a restart"
    )
    for listed in (querying, filling):
        listed.add_argument("--continue-on-error", action="store_true")
        _add_key_value_option(
            listed, "--set", "the value of a ${variable} in the step list"
        )
    appending = command(append_query, "sql_file", "target_table")
    appending.add_argument("--times", type=int, default=1)
    for sql in (appending, querying, filling):
        sql.add_argument("--dataset", help="where unqualified names resolve")
        sql.add_argument("--warehouse-dialect", action="store_true")
        _add_key_value_option(
            sql, "--map-dataset", "the dataset that a qualifier in the SQL stands for"
        )

    listening = command(listen, "table", "checkpoint")
    listening.add_argument("--timeout", type=float, default=DEFAULT_TIMEOUT_SECONDS)
    relaying = command(relay, "table", "checkpoint")
    relaying.add_argument("--every", default="10 seconds", help="time between batches")
    relaying.add_argument(
        "--once", action="store_true", help="stop after what is waiting"
    )
    for consumer in (listening, relaying):
        consumer.add_argument("--folder", help="where message files arrive")
        consumer.add_argument(
            "--schema", default=DELIVERY_SCHEMA, help="of the message files"
        )
        consumer.add_argument(
            "--format", default="parquet", help="a file format or a connector"
        )
        _add_key_value_option(consumer, "--option", "an option of the source")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    for name in _TABLE_ARGS:
        if getattr(args, name, None):
            setattr(args, name, catalog.resolve_name(getattr(args, name), args.project))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("quaywork").setLevel(logging.INFO)
    spark = build_session(f"quaywork {args.run.__name__}", dict(args.conf))
    return args.run(spark, args) or 0


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar="K=V", help=meaning
    )


def _line_format(args: Arguments) -> LineFormat:
    return LineFormat(args.schema, args.delimiter, quoted=args.csv)


def _runner(spark: SparkSession, args: Arguments) -> SqlRunner:
    datasets = dict(args.map_dataset)
    return SqlRunner(
        spark, args.dataset, datasets, args.warehouse_dialect, args.project
    )


def _read_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    schema = args.schema if args.folder else None
    return read_messages(spark, args.folder, schema, args.format, **dict(args.option))


def _report_outcomes(outcomes: Sequence[steps.Outcome]) -> int:
    for outcome in outcomes:
        _print_json(**asdict(outcome))
    return (
        EXIT_INCOMPLETE
        if any(outcome.status == "failed" for outcome in outcomes)
        else 0
    )


def _print_rows(rows: DataFrame) -> None:
    """Print every row as JSON, holding one partition at a time."""
    for (line,) in rows.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _print_json(**figures: object) -> None:
    print(json.dumps(figures))
