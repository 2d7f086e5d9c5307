"""Read and write WARC records, and store them in a deduplicated, content-addressed archive.

A records DataFrame has two binary columns. `head` holds the WARC header and, if the record wraps
an HTTP message, the HTTP header, each with its terminating blank line. `payload` is the rest of
the content block. `serialize_record` reassembles the full record.

An archive is a folder with two Parquet tables. `payloads` stores each distinct payload, keyed by
its SHA-256 content address. `headers` stores every record's head verbatim with that address.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BufferedIOBase, BufferedReader

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from quaywork.llm.batches import CHUNK_BYTES, limit_arrow_batch_size
from quaywork.llm.columns import once, original_id, sortable_id, text_or_empty
from quaywork.llm.shuffles import MATERIALIZE_CONF, settle, salted_join
from quaywork.session import changed_settings
from quaywork.sources.task_files import FileSystemResolver

HEADERS_SCHEMA = "head binary, address binary"
PAYLOADS_SCHEMA = "address binary, payload binary"
RECORDS_SCHEMA = "head binary, payload binary"

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
# A gzip member ends with the most significant byte of its uncompressed size: zero below 16 MiB.
MEMBER_TERMINATOR = b"\x00"
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a WARC record per row of `page_id`, `url` and `html`, with UTF-8 HTML as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID
    becomes a response record and the rest become revisit records with no payload. Rows tied on that
    ID are all responses. Null HTML is treated as empty, a null URL becomes `about:blank`, and a
    null ID is omitted from the header. URL whitespace and control characters are percent-encoded.
    """
    captures = pages.select(
        sortable_id("page_id").alias("id"),
        _target_uri(col("url")).alias("uri"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("address", address_of(col("payload")))
    originals = settle(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.min(struct("id", "uri")).alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    joined_df = salted_join(
        captures, originals, "address", "left", spread_by=col("id"), uses="captures"
    )

    payload = col("payload")
    is_revisit = coalesce(col("original.id") != col("id"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(payload)
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length(payload),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("id", "uri"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": col("uri"),
            PAGE_ID_FIELD: original_id(col("id")),
            "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(payload)),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, _record_id("original.id", "original.uri")
            ),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": length(http_header) + length(stored_payload),
        },
    )
    return joined_df.select(
        concat(warc_header, http_header).alias("head"), stored_payload.alias("payload")
    )


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records to a new archive, preserving duplicate records.

    Payloads are deduplicated by content rather than by digest. On a hash collision, the write fails
    before any header is stored. Nulls are treated as empty.
    """
    spark = records.sparkSession
    head, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("head", "payload")
    )
    address = address_of(col("payload")).alias("address")
    with changed_settings(spark, MATERIALIZE_CONF):
        distinct_payloads = (
            records.select(payload).select(address, "payload").distinct()
        )
        distinct_payloads.write.parquet(f"{folder}/payloads")
        stored_payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(
            f"{folder}/payloads"
        )
        if (
            not stored_payloads.groupBy("address")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError(f"two different payloads in {folder} have the same digest")
        records.select(head, payload).select("head", address).write.parquet(
            f"{folder}/headers"
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's records exactly as they were stored.

    Each payload is verified against its address, so reading a missing or corrupt payload fails.
    """
    headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{folder}/headers")
    payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
    joined_df = salted_join(headers, payloads, "address", "left", spread_by=col("head"))
    payload = col("payload")
    integrity_error = raise_error(
        concat(lit("lost or damaged payload "), F.hex("address"))
    )
    verified = when(address_of(payload) == col("address"), payload).otherwise(
        integrity_error
    )
    return joined_df.select("head", verified.alias("payload"))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return each record's page_id, payload_bytes, payload_digest, record_type, refers_to and url.

    Size and digest are computed from the payload. A revisit reports the size, digest and page ID
    (as `refers_to`) of the referenced record, or nulls if that record is not in `records`.
    """
    index_df = settle(
        records.select(
            field("WARC-Record-ID").alias("record_id"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Refers-To").alias("original_id"),
            field("WARC-Target-URI").alias("url"),
            struct(
                field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
                length("payload").cast("long").alias("bytes"),
                base32_sha1(col("payload")).alias("digest"),
            ).alias("own"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        index_df.filter(~is_revisit)
        .groupBy(col("record_id").alias("original_id"))
        .agg(F.min("own").alias("content"))
    )
    revisits = salted_join(
        index_df.filter(is_revisit),
        originals,
        "original_id",
        "left",
        spread_by=col("record_id"),
    )
    non_revisits = index_df.filter(~is_revisit).withColumn("content", col("own"))
    return revisits.unionByName(non_revisits).select(
        "own.page_id",
        col("content.bytes").alias("payload_bytes"),
        col("content.digest").alias("payload_digest"),
        "record_type",
        when(is_revisit, col("content.page_id")).alias("refers_to"),
        "url",
    )


def write_files(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write records to a new folder, one WARC file per partition. Nulls are treated as empty.

    `compression` is `gzip` or `none`. With `gzip`, each record is a separate member, which allows
    random access by offset. Spark's text writer commits the files and names them `part-*.txt`.
    """
    if compression not in ("gzip", "none"):
        raise ValueError("WARC files are compressed with gzip or none")
    unterminated = concat(*(coalesce(name, lit(b"")) for name in ("head", "payload")))
    if compression == "none":
        content, terminator = unterminated, RECORD_END
    else:
        limit_arrow_batch_size(records.sparkSession)
        content = arrow_udf(_gzip_without_terminator, "binary")(unterminated)
        terminator = MEMBER_TERMINATOR
    records.select(content.cast("string")).write.text(
        folder, "none", lineSep=terminator.decode()
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each file is streamed by a single task."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = FileSystemResolver()
        for name in (name for batch in batches for name in batch["path"].to_pylist()):
            with BufferedReader(resolver.unpack(name)) as stream:
                is_gzipped = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
                yield from _iter_record_batches(
                    gzip.open(stream) if is_gzipped else stream, name
                )

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, RECORDS_SCHEMA)
    )


def serialize_record() -> Column:
    """Serialize a record to its bytes in a WARC file, including the terminator."""
    return concat("head", "payload", lit(RECORD_END))


def field(name: str) -> Column:
    """Extract a field from a record's WARC header, or null if it is missing or empty."""
    header = substring_index(col("head").cast("string"), RECORD_END.decode(), 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def address_of(payload: Column) -> Column:
    """Return a payload's content address: the binary SHA-256 digest used as its archive key."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 in WARC's uppercase Base32 format (8 characters per 10 hex digits)."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        return concat(*(lpad(group, 8, "0") for group in groups))

    return translate(once(sha1(payload), hex_to_base32), CONV_DIGITS, BASE32_DIGITS)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat_ws(" ", page_id_col, uri_col, F.hex("address")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"
    characters = transform(
        split(url, ""),
        lambda c: when(c.rlike(unsafe_pattern), concat(lit("%"), F.hex(c))).otherwise(
            c
        ),
    )
    escaped = when(url.rlike(unsafe_pattern), array_join(characters, "")).otherwise(url)
    return when(url != "", escaped).otherwise("about:blank")


def _gzip_without_terminator(unterminated_records: pa.Array) -> pa.Array:
    """Compress each record to a gzip member, omitting the `MEMBER_TERMINATOR` the writer appends.

    A member that ends in a different byte is padded with an empty member.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record + RECORD_END, compresslevel=6, mtime=0)
        padding = (
            b""
            if compressed.endswith(MEMBER_TERMINATOR)
            else gzip.compress(b"", mtime=0)
        )
        return (compressed + padding).removesuffix(MEMBER_TERMINATOR)

    return pa.array(map(compress_record, unterminated_records.to_pylist()), pa.binary())


def _iter_record_batches(stream: BufferedIOBase, name: str) -> Iterator[pa.RecordBatch]:
    heads, payloads, buffered_bytes = [], [], 0
    while record := _read_next_record(stream, name):
        heads.append(record[0])
        payloads.append(record[1])
        buffered_bytes += sum(map(len, record))
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch([heads, payloads], ["head", "payload"])
            heads, payloads, buffered_bytes = [], [], 0
    if heads:
        yield pa.record_batch([heads, payloads], ["head", "payload"])


def _read_next_record(stream: BufferedIOBase, name: str) -> tuple[bytes, bytes] | None:
    """Return the next record as `(head, payload)`, or None at end of file."""
    header = line = stream.readline()
    if not header:
        return None
    if not header.startswith(b"WARC/"):
        raise ValueError(f"{name} has bytes that do not start a WARC record")
    while line not in (b"\r\n", b""):
        header += (line := stream.readline())
    length_match = re.search(rb"(?im)^Content-Length:[ \t]*([0-9]+)", header)
    block = stream.read(int(length_match[1])) if length_match else b""
    if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError(f"{name} has a record that is cut off or of the wrong length")
    wraps_http = re.search(rb"(?im)^Content-Type:[ \t]*application/http", header)
    payload_start = (
        block.find(RECORD_END) + len(RECORD_END)
        if wraps_http and RECORD_END in block
        else 0
    )
    return header + block[:payload_start], block[payload_start:]
