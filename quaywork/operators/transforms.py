"""Apply user-defined Python code to the records of a table or a stream.

Prefer column expressions where possible. These helpers are for arbitrary Python logic: rows are
sent to Python in Arrow batches, and each record is a dict keyed by column name.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywork.schemas import parse_schema

Record = dict[str, object]

HOOK_LOGGER_NAME = "quaywork.hooks"
RECORDS_PER_BATCH = 10_000


class Transform:
    """A record transform with lifecycle hooks. Override the ones you need.

    Each task uses its own copy. It calls `setup` once; then `start_bundle`, `process` (per record)
    and `finish_bundle` for each Arrow batch; and finally `teardown`, even after an error. Tasks can
    be retried and streams run new tasks for every micro-batch, so hooks must be idempotent.
    """

    def setup(self) -> None:
        """Acquire resources, such as a lookup table, a model or a connection."""

    def start_bundle(self) -> None:
        """Prepare for a bundle of records."""

    def process(self, record: Record) -> Iterable[Record] | None:
        """Yield zero or more output records for one input record."""
        yield record

    def process_bundle(
        self, bundle: pa.RecordBatch, schema: pa.Schema
    ) -> Iterable[pa.RecordBatch]:
        """Call `process` for every record. Override this instead for vectorized processing."""
        results = (
            result
            for record in bundle.to_pylist()
            for result in self.process(record) or ()
        )
        return _to_record_batches(results, schema)

    def finish_bundle(self) -> Iterable[Record] | None:
        """Finish a bundle, yielding any buffered records."""

    def teardown(self) -> None:
        """Release the resources acquired in `setup`."""


class PassThrough(Transform):
    """Yields every record unchanged, without converting it to Python objects."""

    def process_bundle(
        self, bundle: pa.RecordBatch, schema: pa.Schema
    ) -> Iterable[pa.RecordBatch]:
        yield bundle


class _FunctionTransform(Transform):
    def __init__(self, function: Callable[[Record], Iterable[Record] | None]) -> None:
        self._function = function

    def process(self, record: Record) -> Iterable[Record] | None:
        return self._function(record)


def apply_transform(
    df: DataFrame,
    transform: Transform,
    schema: str | StructType | None = None,
    *,
    log_hooks: bool = True,
) -> DataFrame:
    """Apply a transform to all rows. The output `schema` defaults to the input schema.

    With `log_hooks`, each hook call is logged to `quaywork.hooks`, which writes to executor stderr.
    """
    output_schema = df.schema if schema is None else parse_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        bundles: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def call_hook(hook: str):
            if log_hooks:
                _get_hook_logger().info("%s: %s", type(transform).__name__, hook)
            return getattr(transform, hook)()

        try:
            call_hook("setup")
            for bundle in bundles:
                call_hook("start_bundle")
                yield from transform.process_bundle(bundle, arrow_schema)
                yield from _to_record_batches(
                    call_hook("finish_bundle") or (), arrow_schema
                )
        finally:
            call_hook("teardown")

    return df.mapInArrow(process_partition, output_schema)


def flat_map_rows(
    df: DataFrame,
    function: Callable[[Record], Iterable[Record] | None],
    schema: str | StructType,
) -> DataFrame:
    """Map each record to zero or more records. Missing output fields become null."""
    return apply_transform(df, _FunctionTransform(function), schema, log_hooks=False)


def map_rows(
    df: DataFrame, function: Callable[[Record], Record], schema: str | StructType
) -> DataFrame:
    """Map each record to exactly one record."""
    return flat_map_rows(df, lambda record: (function(record),), schema)


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batched(records, RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch), schema)


def _get_hook_logger() -> logging.Logger:
    """Return the hook logger, configuring it on first use.

    Python workers start with no logging configuration and would otherwise drop these messages.
    """
    log = logging.getLogger(HOOK_LOGGER_NAME)
    if not log.handlers:
        handler = logging.StreamHandler()
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s %(message)s")
        )
        log.addHandler(handler)
        log.setLevel(logging.INFO)
    return log
