"""Ingest each file in a landing folder exactly once, even across reruns and interruptions."""

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession

from quaywork.operators.ingest import validate_files, split_by_file_status
from quaywork.sources.lines import LineFormat
from quaywork.sources.streams import watch_lines
from quaywork.streaming.consumer import Batch, Consumer, OutputTable, cached


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    line_format: LineFormat,
    table: str,
    audit_table: str,
    checkpoint: str,
    audit_columns: Mapping[str, Column] | None = None,
    *,
    sharded: bool = False,
) -> Consumer:
    """Append the records of unprocessed files to `table`, each with its `source_file`.

    A file is either loaded in full or permanently rejected. In both cases, its `validate_files`
    result is appended to `audit_table` along with `audit_columns`. With `sharded`, all shards of a
    file must arrive together, and any backlog is processed as one batch to avoid splitting them.
    """
    stream = watch_lines(
        spark, folder, **({"maxFilesPerTrigger": 2**31 - 1} if sharded else {})
    )
    audit_columns = dict(audit_columns or {})

    def process_batch(batch: Batch) -> None:
        with cached(
            validate_files(batch.rows, line_format, sharded=sharded)
        ) as file_status_df:
            accepted_df, _ = split_by_file_status(batch.rows, file_status_df)
            batch.append(line_format.records(accepted_df), table)
            batch.append(file_status_df.withColumns(audit_columns), audit_table)

    outputs = [
        OutputTable(table, line_format.records(stream).schema),
        OutputTable(
            audit_table,
            validate_files(stream, line_format).withColumns(audit_columns).schema,
        ),
    ]
    return Consumer(stream, process_batch, checkpoint, outputs)
