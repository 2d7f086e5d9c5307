"""Multi-step ELT jobs, configured by a JSON step list.

The configuration maps target names to lists of steps:

    {"nightly": [{"execstep": "land", "sqlloc": "land.sql",
                  "schemaloc": "source.sql", "dataloc": "${landing}",
                  "targetschema": "target.sql", "targettable": "risk.results",
                  "dependencies": [...]}]}

A step's `dependencies` are its downstream steps: they run right after it, in list order, before
the next step. Only one level of nesting is supported. Relative paths resolve against the config
file's folder, and `${name}` is substituted from the caller's variables.
"""

import json
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import reduce
from string import Template
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaywork import filesystem
from quaywork.plans.scripts import SqlRunner
from quaywork.sinks import exports, tables

log = logging.getLogger(__name__)

# Step config keys: those required by every step, those required to load a table, and those
# that reference a SQL file.
QUERY_KEYS = ("execstep", "sqlloc")
FILL_KEYS = (*QUERY_KEYS, "schemaloc", "dataloc", "targetschema", "targettable")
_FILE_KEYS = ("sqlloc", "schemaloc", "targetschema")

# Exceptions a step raises for invalid SQL, bad data or file errors.
STEP_ERRORS = (PySparkException, Py4JJavaError, ValueError, OSError)

_ABSOLUTE = re.compile(r"/|[a-z][a-z0-9+.-]*:")


@dataclass(frozen=True)
class Step:
    """A step, numbered in execution order. For a top-level step, `parent` equals `name`."""

    number: int
    name: str
    parent: str
    settings: Mapping[str, str]


@dataclass(frozen=True)
class Outcome:
    """A step's result. `status` is `ok`, `failed`, or `skipped` if a previous run completed it."""

    step_no: int
    execstep: str
    parentstep: str
    status: str
    rows_written: int
    target_rows: int | None
    error: str | None = None


class StepFailed(RuntimeError):
    """Raised when a step fails. Its target is unchanged and subsequent steps do not run."""


def read_steps(
    spark: SparkSession,
    config_path: str,
    target: str,
    required_keys: Sequence[str],
    variables: Mapping[str, str] | None = None,
) -> list[Step]:
    """Load a target's steps in execution order, checking that required keys and SQL files exist."""
    config = json.loads(filesystem.read_text(spark, config_path))
    if target not in config:
        raise ValueError(
            f"unknown target {target!r}; {config_path} has {', '.join(config)}"
        )
    config_folder = filesystem.qualify_path(spark, config_path).rpartition("/")[0]

    def resolve_setting(entry: dict, key: str) -> str:
        value = Template(entry[key]).safe_substitute(variables or {})
        is_location = key in (*_FILE_KEYS, "dataloc")
        return (
            f"{config_folder}/{value}"
            if is_location and not _ABSOLUTE.match(value)
            else value
        )

    ordered_entries = [
        (parent, entry)
        for parent in config[target]
        for entry in (parent, *parent.get("dependencies", ()))
    ]
    steps, errors = [], []
    for number, (parent, entry) in enumerate(ordered_entries, start=1):
        label = f"step {number} ({entry.get('execstep', 'unnamed')})"
        if entry is not parent and entry.get("dependencies"):
            log.warning("%s: dependencies of a dependency are ignored", label)
        settings = {
            key: resolve_setting(entry, key)
            for key in required_keys
            if isinstance(entry.get(key), str)
        }
        for key in required_keys:
            if key not in settings:
                errors.append(f"{label} has no {key}")
            elif "${" in settings[key]:
                errors.append(f"{label} has an unset variable in {key}: {entry[key]}")
            elif key in _FILE_KEYS and not filesystem.exists(spark, settings[key]):
                errors.append(f"{label} names a missing file: {settings[key]}")
        steps.append(
            Step(number, entry.get("execstep"), parent.get("execstep"), settings)
        )
    if errors:
        raise ValueError("; ".join(errors))
    return steps


def run_queries(
    runner: SqlRunner,
    config_path: str,
    target: str,
    *,
    variables: Mapping[str, str] | None = None,
) -> Iterator[tuple[Step, DataFrame]]:
    """Run each step's SQL against catalog tables and yield the step with its uncollected result."""
    steps = read_steps(runner.spark, config_path, target, QUERY_KEYS, variables)
    return ((step, runner.query(step.settings["sqlloc"])) for step in steps)


def save_results(
    runner: SqlRunner,
    config_path: str,
    target: str,
    folder: str,
    *,
    variables: Mapping[str, str] | None = None,
) -> list[Outcome]:
    """Write each step's full result to its `get_result_folder` path, preserving row order.

    If a query fails on any row, it writes nothing, the failure is reported and the next step runs.
    """
    outcomes = []
    for step in read_steps(runner.spark, config_path, target, QUERY_KEYS, variables):
        outcome = Outcome(step.number, step.name, step.parent, "ok", 0, None)
        try:
            df = runner.query(step.settings["sqlloc"])
            rows_written = exports.write_ordered(df, get_result_folder(folder, outcome))
            outcomes.append(replace(outcome, rows_written=rows_written))
        except STEP_ERRORS as exc:
            outcomes.append(replace(outcome, status="failed", error=str(exc).strip()))
            log.error(
                "step %d (%s) failed: %s", step.number, step.name, outcomes[-1].error
            )
    return outcomes


def read_saved_results(
    spark: SparkSession, folder: str, outcomes: Sequence[Outcome]
) -> DataFrame:
    """Union the `save_results` outputs by column name, with `execstep`, `status` and `row_no`.

    A failed step contributes one placeholder row with `row_no` 0.
    """

    def read_step_result(outcome: Outcome) -> DataFrame:
        df = spark.range(1).toDF("row_no")
        if outcome.status == "ok":
            df = exports.read_ordered(spark, get_result_folder(folder, outcome))
        labels = lit(outcome.execstep).alias("execstep"), lit(outcome.status).alias(
            "status"
        )
        return df.select(*labels, "*")

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(read_step_result, outcomes),
    )


def get_result_folder(folder: str, outcome: Outcome) -> str:
    """Return a step's `save_results` output folder, readable with `exports.read_ordered`."""
    return f"{folder}/{outcome.step_no}-{re.sub(r'[^\w-]', '_', outcome.execstep)}"


def run_steps(
    runner: SqlRunner,
    config_path: str,
    target: str,
    *,
    variables: Mapping[str, str] | None = None,
    state_folder: str | None = None,
    continue_on_error: bool = False,
    count_targets: bool = False,
) -> list[Outcome]:
    """For each step, register its source, create its target if needed and append its query result.

    Later steps can read earlier targets. A failed step appends nothing; it raises `StepFailed`, or
    is reported in its outcome with `continue_on_error`. Completed steps are checkpointed in
    `state_folder` and skipped on a restart with the same folder. `count_targets` records the
    target's row count after each step. Consecutive steps that share a source register it once.
    """
    steps = read_steps(runner.spark, config_path, target, FILL_KEYS, variables)
    if state_folder and len({step.name for step in steps}) < len(steps):
        raise ValueError("steps that can be resumed need names of their own")
    outcomes, registered_source = [], None
    for step in steps:
        unresolved_table = step.settings["targettable"]
        table = runner.resolve(unresolved_table)
        checkpoint_path = (
            state_folder and f"{state_folder}/step-{quote(step.name, safe='')}.json"
        )
        status, rows_written, error = "ok", 0, None
        if (
            checkpoint_path
            and tables.finish_append(runner.spark, table, checkpoint_path) is not None
        ):
            status = "skipped"
        else:
            try:
                source = step.settings["schemaloc"], step.settings["dataloc"]
                if source != registered_source:
                    runner.bind(*source)
                registered_source = source
                runner.declare(step.settings["targetschema"])
                rows_written = runner.append(
                    step.settings["sqlloc"], unresolved_table, receipt=checkpoint_path
                )
            except STEP_ERRORS as exc:
                if not continue_on_error:
                    raise StepFailed(
                        f"step {step.number} ({step.name}) failed"
                    ) from exc
                status, error, registered_source = "failed", str(exc).strip(), None
                log.error("step %d (%s) failed: %s", step.number, step.name, error)
        target_rows = _count_table_rows(runner.spark, table) if count_targets else None
        log.info(
            "step %d (%s) %s: %d rows into %s",
            step.number,
            step.name,
            status,
            rows_written,
            table,
        )
        outcomes.append(
            Outcome(
                step.number,
                step.name,
                step.parent,
                status,
                rows_written,
                target_rows,
                error,
            )
        )
    return outcomes


def build_run_log(spark: SparkSession, outcomes: Sequence[Outcome]) -> DataFrame:
    """Convert step outcomes to a DataFrame for display or storage."""
    schema = (
        "step_no INT, execstep STRING, parentstep STRING, status STRING, "
        "rows_written BIGINT, target_rows BIGINT, error STRING"
    )
    return spark.createDataFrame([astuple(outcome) for outcome in outcomes], schema)


def _count_table_rows(spark: SparkSession, table: str) -> int | None:
    return tables.read(spark, table).count() if tables.exists(spark, table) else None
