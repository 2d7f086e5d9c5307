"""Consume a stream with a micro-batch handler and checkpointed progress.

Spark commits a batch to the checkpoint only after its handler returns, and replays the same batch
after a crash. Writes made through `Batch` are idempotent across replays, so a handler can write to
multiple tables without losing or duplicating rows.
"""

import hashlib
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quaywork import catalog, filesystem
from quaywork.catalog import Partition
from quaywork.session import changed_settings
from quaywork.sinks import tables

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT_SECONDS = 30.0
POLL_SECONDS = 1.0

# A table partitioned only by this string column gets one partition per micro-batch.
BATCH_COLUMN = "stream_batch"

# A stateful stream disables adaptive query execution. A handler's batch queries need it, or each
# would write a small file per shuffle partition.
_HANDLER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@dataclass(frozen=True)
class OutputTable:
    """A table that a consumer writes to. It is created before the first batch."""

    table: str
    schema: str | StructType
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class Batch:
    """A micro-batch that may write to each table at most once."""

    rows: DataFrame
    number: int
    checkpoint: str
    _written: set[str] = field(default_factory=set, init=False, repr=False)

    def append(self, df: DataFrame, table: str) -> int:
        """Append rows to a table and return the row count."""
        tables.create(df.sparkSession, table, df.schema)
        if catalog.get_table_layout(df.sparkSession, table).partition_columns != (
            BATCH_COLUMN,
        ):
            return tables.append(df, table, receipt=self._claim(table))
        # Multiple consumers may write to one table, so the partition value includes a consumer ID.
        consumer_id = hashlib.sha256(self.checkpoint.encode()).hexdigest()[:12]
        return tables.append_partition(
            df, table, f"{consumer_id}-{self.number}", self._claim(table)
        )

    def replace(
        self, df: DataFrame, table: str, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Overwrite a table, or selected partitions of it."""
        tables.replace(
            df, table, partitions=partitions, exact=False, receipt=self._claim(table)
        )

    def accumulate(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        **aggregations: Callable[[str], Column],
    ) -> None:
        """Merge rows into a table of running totals by `keys`: `column=F.sum`, `F.min` or `F.max`.

        The whole table is rewritten, so the keys should have low cardinality, such as desk and day.
        """
        grouped = tables.read(df.sparkSession, table).unionByName(df).groupBy(*keys)
        self.replace(
            grouped.agg(
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
            ),
            table,
        )

    def receipt(self, table: str) -> str:
        """Return the path of the commit marker for this batch's write to a table."""
        return (
            f"{self.checkpoint}/receipts/{table.replace(':', '.')}/{self.number}.json"
        )

    def _claim(self, table: str) -> str:
        """Register a write to a table and return its commit marker path.

        A second write is rejected, as it would find the first one's marker and be skipped as a replay.
        """
        if table in self._written:
            raise ValueError(f"batch {self.number} has written to {table} already")
        self._written.add(table)
        return self.receipt(table)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, retaining lineage to recover from executor loss."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@dataclass(frozen=True)
class Consumer:
    """Runs `handle` on every micro-batch of `stream`, resuming from the offsets in `checkpoint`."""

    stream: DataFrame
    handle: Callable[[Batch], object]
    checkpoint: str
    outputs: Sequence[OutputTable] = ()
    output_mode: str = "append"

    def start(self, trigger_interval: str = "10 seconds") -> StreamingQuery:
        """Start consuming indefinitely. The caller must stop the returned query."""
        return self._start(processingTime=trigger_interval)

    def drain(self) -> bool:
        """Process and commit all available messages, then stop. Return True if there were any."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
            return any(progress["numInputRows"] for progress in query.recentProgress)
        finally:
            query.stop()

    def listen(self, timeout: float = DEFAULT_TIMEOUT_SECONDS) -> bool:
        """Poll until messages arrive, drain them and stop. Return False if `timeout` expires first.

        The timeout applies only to waiting: messages that have arrived are always fully processed.
        """
        deadline = time.monotonic() + timeout
        while not self.drain():
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                log.info("no messages within %s seconds", timeout)
                return False
            time.sleep(min(POLL_SECONDS, remaining))
        return True

    def _start(self, **trigger: object) -> StreamingQuery:
        spark = self.stream.sparkSession
        is_resuming = filesystem.exists(spark, f"{self.checkpoint}/metadata")
        for output in self.outputs:
            if is_resuming and not tables.exists(spark, output.table):
                raise ValueError(
                    f"{output.table} is gone, but {self.checkpoint} has a position"
                )
            tables.create(spark, output.table, output.schema, output.partition_by)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(batch_df, batch_id, self.checkpoint)
            if any(
                filesystem.exists(spark, batch.receipt(target.table))
                for target in self.outputs
            ):
                # A replay skips committed writes, but a stream saves its state only when the batch
                # is read, so force evaluation.
                batch_df.write.format("noop").mode("append").save()
            with changed_settings(batch_df.sparkSession, _HANDLER_SETTINGS):
                self.handle(batch)
            # Batches run in a cloned session, so tables must also be refreshed in the caller's.
            for output in self.outputs:
                spark.catalog.refreshTable(catalog.table_name(output.table))

        return (
            self.stream.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
