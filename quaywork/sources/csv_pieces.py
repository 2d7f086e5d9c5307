"""Read CSV files with headers in splits, so that a large file is processed by multiple tasks.

A quoted field may contain line breaks, so a reader that starts in the middle of a file cannot know
whether it is inside one. Each chunk of a large file is therefore scanned under both assumptions,
and a window over the chunk metadata resolves the actual quote state (the two-pass method in Ge et
al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019). Every split
then starts on a record boundary and gets the file's header, so it can be parsed independently.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    substring_index,
    when,
)

from quaywork.functions.fields import QUOTED_FIELD_PATTERN
from quaywork.sizing import MIN_TASK_BYTES
from quaywork.sources.task_files import FileSystemResolver

SPLIT_BYTES = 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
_OPEN_COST_BYTES = 128 * 1024
_PROBE_BYTES = 64 * 1024
_COMPRESSIONS = ("bz2", "gz", "zst")
_BYTE_ORDER_MARK = "\ufeff".encode()

# A quote is a literal character unless it starts a field.
_QUOTES = rf'(?<=[^,\n])"|{QUOTED_FIELD_PATTERN}'
_RECORD = rf'(?:[^"\n]++|{_QUOTES})*+\n'
_EMPTY_LINES = r"(?:\r?\n)*+"
# A record ends at the next line ending outside quotes. Empty lines are not records.
RECORD_TEXT = rf'((?:[^"\r\n]++|\r(?!\n)|(?<![^,\n]){QUOTED_FIELD_PATTERN}|")++)'
_RECORD_TEXTS = re.compile(RECORD_TEXT.encode())
_ALL_QUOTES_CLOSED = re.compile(rf'(?:[^"]++|{_QUOTES})*+'.encode())
_FIRST_RECORD = re.compile(_RECORD.encode())
_WHOLE_RECORDS = re.compile(f"(?:{_RECORD})*+".encode())
_HEADER = re.compile(f"{_EMPTY_LINES}({_RECORD}){_EMPTY_LINES}".encode())
_NO_RECORDS = re.compile(_EMPTY_LINES.encode())

_CHUNK_METADATA_SCHEMA = (
    "path STRING, length BIGINT, offset BIGINT, next_offset BIGINT, "
    "line_start BIGINT, record_end BIGINT, ends_inside BOOLEAN, stays_inside BOOLEAN"
)


def read_csv_splits(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read files, given by `path` and `length`, into splits with `records_before` and `csv_text`.

    Other columns are preserved. A file without records produces one split; otherwise every split
    has at least one record. `records_before` counts the records in the file's earlier splits.
    """
    should_split = (col("length") > split_bytes) & ~is_compressed()
    cost_bytes = col("length") + _OPEN_COST_BYTES
    total_bytes, large_file_count = files_df.agg(
        F.sum(cost_bytes), count_if(should_split)
    ).first()
    zero = lit(0).cast("long")
    whole_file_span = {
        "piece_start": zero,
        "piece_end": col("length"),
        "records_before": zero,
    }
    spans_df = files_df.filter(~should_split).withColumns(whole_file_span)
    if large_file_count:
        large_df = files_df.filter(should_split)
        bounds_df = _compute_record_spans(
            large_df.select("path", "length").distinct(), split_bytes, total_bytes
        )
        spans_df = spans_df.unionByName(
            large_df.join(_with_record_offsets(bounds_df, total_bytes), "path")
        )
    passthrough_df = files_df.drop("path", "length")
    passthrough_columns = passthrough_df.columns

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            splits = (
                (row_index, *split)
                for row_index, span in enumerate(batch.to_pylist())
                for split in _read_span_splits(resolver, span, split_bytes)
            )
            for row_indices, record_offsets, contents in _batch_splits(splits):
                texts = [content.decode(errors="replace") for content in contents]
                yield (
                    batch.take(row_indices)
                    .select(passthrough_columns)
                    .append_column(
                        "records_before", pa.array(record_offsets, pa.int64())
                    )
                    .append_column("csv_text", pa.array(texts))
                )

    template_df = passthrough_df.selectExpr(
        "*", "bigint(NULL) AS records_before", "string(NULL) AS csv_text"
    )
    return repartition_by_bytes(spans_df, total_bytes).mapInArrow(
        read_splits, template_df.schema
    )


def is_compressed() -> Column:
    """Check whether the `path` column names a compressed file, which a single task must read."""
    return substring_index("path", ".", -1).isin(*_COMPRESSIONS)


def repartition_by_bytes(df: DataFrame, total_bytes: int | None) -> DataFrame:
    """Repartition by the bytes that tasks will read, which Spark's statistics do not reflect."""
    total_bytes = total_bytes or 1
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, math.ceil(total_bytes / MIN_TASK_BYTES))
    return df.repartition(max(min_partitions, math.ceil(total_bytes / TASK_BYTES)))


def _batch_splits(splits: Iterator[tuple[int, int, bytes]]) -> Iterator[Iterator[list]]:
    """Buffer splits until they reach `MIN_TASK_BYTES` and yield each batch in columnar form."""
    buffer, buffered_bytes = [], 0
    for split in splits:
        buffer.append(split)
        buffered_bytes += len(split[-1])
        if buffered_bytes >= MIN_TASK_BYTES:
            yield map(list, zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield map(list, zip(*buffer))


def _with_record_offsets(spans_df: DataFrame, total_bytes: int) -> DataFrame:
    """Replace each span's `length` with `records_before`, the count of earlier records in its file."""

    def count_span_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for batch in batches:
            counts = [
                sum(
                    _count_records(split)
                    for _, split in _read_span_splits(resolver, span, SPLIT_BYTES)
                )
                for span in batch.to_pylist()
            ]
            yield batch.append_column("records", pa.array(counts, pa.int64()))

    spans_df = repartition_by_bytes(spans_df, total_bytes).withColumn(
        "records_before", lit(0)
    )
    counts_df = spans_df.mapInArrow(
        count_span_records, f"{spans_df.schema.toDDL()}, records BIGINT"
    )
    running_total = F.sum("records").over(
        Window.partitionBy("path").orderBy("piece_start", "piece_end")
    )
    return counts_df.withColumn("records_before", running_total - col("records")).drop(
        "length", "records"
    )


def _count_records(split: bytes) -> int:
    return max(0, len(_RECORD_TEXTS.findall(split.removeprefix(_BYTE_ORDER_MARK))) - 1)


def _compute_record_spans(
    files_df: DataFrame, split_bytes: int, total_bytes: int
) -> DataFrame:
    """Divide files into spans of about `split_bytes`, aligned to record boundaries."""
    offsets = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    chunks_df = files_df.withColumn("offset", explode(offsets))
    chunks_df = chunks_df.withColumn("next_offset", col("offset") + split_bytes)
    metadata_df = repartition_by_bytes(chunks_df, total_bytes).mapInArrow(
        _scan_chunks, _CHUNK_METADATA_SCHEMA
    )

    # A chunk either resets the quote state to a fixed value, preserves it or inverts it.
    file_window = Window.partitionBy("path").orderBy("offset")
    ends_inside = col("ends_inside")
    stays_inside = col("stays_inside")
    inversions = F.sum((ends_inside & ~stays_inside).cast("int")).over(file_window)
    reset_state = when(
        ends_inside == stays_inside, ends_inside.cast("int") + col("inversions")
    )
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(file_window), lit(0)
    )
    starts_inside = lag("inside_after", default=False).over(file_window)
    start = when(starts_inside, col("record_end")).otherwise(col("line_start"))
    end = coalesce(lead("piece_start").over(file_window), col("length"))
    return (
        metadata_df.withColumn("inversions", inversions)
        .withColumn("inside_after", (last_reset_state + col("inversions")) % 2 == 1)
        .withColumn("piece_start", start)
        .filter(col("piece_start").isNotNull())
        .select("path", "length", "piece_start", end.alias("piece_end"))
    )


def _scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the final quote state of the lines starting in each chunk, for both initial states."""
    resolver = FileSystemResolver()
    metadata_fields = [
        pa.field("line_start", pa.int64()),
        pa.field("record_end", pa.int64()),
        pa.field("ends_inside", pa.bool_()),
        pa.field("stays_inside", pa.bool_()),
    ]
    for batch in batches:
        chunks = batch.to_pylist()
        for chunk in chunks:
            with resolver.open(chunk["path"]) as file:
                start = _find_line_start(file, chunk["offset"], chunk["length"])
                end = _find_line_start(file, chunk["next_offset"], chunk["length"])
                lines = file.read_at(end - start, start)
            as_unquoted = lines if start else lines.removeprefix(_BYTE_ORDER_MARK)
            as_quoted = b'"' + lines
            rest_of_record = _FIRST_RECORD.match(as_quoted)
            chunk["line_start"] = start
            chunk["record_end"] = (
                start + rest_of_record.end() - 1 if rest_of_record else None
            )
            chunk["ends_inside"] = not _ALL_QUOTES_CLOSED.fullmatch(as_unquoted)
            chunk["stays_inside"] = not _ALL_QUOTES_CLOSED.fullmatch(as_quoted)
        yield pa.RecordBatch.from_pylist(
            chunks, pa.schema([*batch.schema, *metadata_fields])
        )


def _find_line_start(file, offset: int, length: int) -> int:
    """Return the start offset of the first line at or after `offset`."""
    if offset == 0:
        return 0
    for probe_offset in range(offset - 1, length, _PROBE_BYTES):
        newline_index = file.read_at(
            min(_PROBE_BYTES, length - probe_offset), probe_offset
        ).find(b"\n")
        if newline_index >= 0:
            return probe_offset + newline_index + 1
    return length


def _read_span_splits(
    resolver: FileSystemResolver, span: dict, split_bytes: int
) -> Iterator[tuple[int, bytes]]:
    if span["path"].rpartition(".")[2] in _COMPRESSIONS:
        with resolver.unpack(span["path"]) as stream:
            yield from _stream_splits(iter(lambda: stream.read(split_bytes), b""))
        return
    with resolver.open(span["path"]) as file:
        split = _read_split(
            file, span["piece_start"], span["piece_end"], span["length"]
        )
    if split is not None:
        yield span["records_before"], split


def _stream_splits(blocks: Iterator[bytes]) -> Iterator[tuple[int, bytes]]:
    """Split a non-seekable file, buffering about one block at a time."""
    header, buffer, records_before = b"", b"", 0
    for block in chain(blocks, [b"\n"]):
        buffer += block
        if not header:
            header_match = _HEADER.match(buffer.removeprefix(_BYTE_ORDER_MARK))
            if header_match is None:
                continue
            header = _BYTE_ORDER_MARK + header_match[1]
            buffer = header_match.string[header_match.end() :]
        records = _WHOLE_RECORDS.match(buffer)[0]
        buffer = buffer[len(records) :]
        if not _NO_RECORDS.fullmatch(records):
            yield records_before, header + records
            records_before += _count_records(header + records)
    if buffer or records_before == 0:
        yield records_before, header + buffer


def _read_split(file, start: int, end: int, length: int) -> bytes | None:
    """Return the header and the records of one span, or None if the span can be skipped."""
    if (start, end) == (0, length):
        return file.read(length)
    header, data_offset = _read_header(file, length)
    if data_offset == length:
        return header if start == 0 else None
    start = max(start, data_offset)
    records = file.read_at(max(end - start, 0), start)
    return None if _NO_RECORDS.fullmatch(records) else header + records


def _read_header(file, length: int) -> tuple[bytes, int]:
    """Return a file's header line and the offset of the first record after it."""
    probe_bytes = _PROBE_BYTES
    while True:
        head = file.read_at(min(probe_bytes, length), 0)
        text = head.removeprefix(_BYTE_ORDER_MARK)
        bom = head[: len(head) - len(text)]
        header_match = _HEADER.match(text)
        if header_match and (
            probe_bytes >= length or header_match.end() < len(text) - 1
        ):
            return bom + header_match[1], len(bom) + header_match.end()
        if probe_bytes >= length:
            return head, length
        probe_bytes *= 2
