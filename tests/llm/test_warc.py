"""Byte-exact round-trip tests for WARC records in Parquet archives and WARC files."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import lit

from quaywork.llm import crosschecks, queries, warc
from quaywork.session import changed_settings
from tests.llm.corpora import (
    LONG_TEXT,
    id_order,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

# Synthetic test data, including the header injection attempt.
PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: resource", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: resource", "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (6, None, None),
    (7, "", ""),
    (8, "http://d.example/字", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (9, "http://e.example/", LONG_TEXT),
    *((n, f"http://hot.example/{n}", "<p>not found</p>") for n in range(100, 500)),
]

# Synthetic records that mimic a third-party WARC writer, including a binary payload.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  9\r\n\r\nrobots: 1\r\n\r\n",
    *(
        b"WARC/1.0\r\nX-Odd: \xff%d\r\nContent-Type: application/http\r\nContent-Length: 22\r\n\r\n"
        b"HTTP/1.0 200 OK\r\n\r\n\x89\xff\x00\r\n\r\n" % n
        for n in range(300)
    ),
]


def create_page_records(spark, pages, **options):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return warc.build_page_records(
        with_conflicting_columns(df), queries.UNKNOWN_TIME, **options
    )


def collect_record_bytes(records_df):
    return sorted(
        row[0] for row in records_df.select(warc.serialize_record()).collect()
    )


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    actual_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(actual_df, crosschecks.ARCHIVED_PAGES, sample_dir)


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, min_bytes
):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            (page[0] for page in PAGES if (page[2] or "") == (html or "")), key=id_order
        )
        is_revisit = first_id != page_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = ("revisit", first_id) if is_revisit else ("response", None)
        expected.append((page_id, len(payload), digest, *type_and_reference))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warc.write_archive(
            create_page_records(spark, PAGES, min_revisit_bytes=min_bytes),
            str(tmp_path),
        )
        index_df = warc.build_capture_index(warc.read_archive(spark, str(tmp_path)))
        assert to_sorted_tuples(index_df.drop("url").collect()) == to_sorted_tuples(
            expected
        )


def test_records_round_trip_through_warc_files(spark, tmp_path):
    records_df = create_page_records(spark, PAGES)
    warc.write_files(records_df, str(tmp_path / "files"))
    expected = collect_record_bytes(records_df)
    assert (
        collect_record_bytes(warc.read_files(spark, str(tmp_path / "files")))
        == expected
    )
    for record in expected:
        header, _, block = record.partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert header.count(b"\r\nWARC-Type:") == 1


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    records_df = create_page_records(
        spark, [*PAGES[:12], (10, "http://f.example/", "x" * (17 << 20))]
    )
    warc.write_files(records_df, str(tmp_path / "files"))
    members = []
    for file in (tmp_path / "files").glob("part-*"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    expected = collect_record_bytes(records_df)
    assert sorted(members) == [b"", *expected]
    assert (
        collect_record_bytes(warc.read_files(spark, str(tmp_path / "files")))
        == expected
    )


def test_external_records_round_trip_with_deduplicated_payloads(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    archive_path = str(tmp_path / "archive")
    warc.write_archive(
        warc.read_files(spark, str(tmp_path / "crawl.warc.gz")), archive_path
    )
    assert spark.read.parquet(f"{archive_path}/payloads").count() == 2
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warc.write_files(
            warc.read_archive(spark, archive_path), str(tmp_path / "out"), "none"
        )
    assert collect_record_bytes(
        warc.read_files(spark, str(tmp_path / "out"))
    ) == sorted(EXTERNAL_RECORDS)


def test_detects_corrupt_payloads_and_truncated_files(spark, tmp_path):
    warc.write_archive(create_page_records(spark, PAGES[:2]), f"{tmp_path}/sound")
    spark.read.parquet(f"{tmp_path}/sound/headers").write.parquet(
        f"{tmp_path}/bad/headers"
    )
    payloads_df = spark.read.parquet(f"{tmp_path}/sound/payloads")
    payloads_df.withColumn("payload", lit(b"other")).write.parquet(
        f"{tmp_path}/bad/payloads"
    )
    with pytest.raises(Exception, match="lost or damaged payload"):
        warc.read_archive(spark, f"{tmp_path}/bad").collect()
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[1][:-6])
    with pytest.raises(Exception, match="cut off"):
        warc.read_files(spark, str(tmp_path / "cut.warc")).collect()


def test_rejects_digest_collisions(spark, tmp_path, monkeypatch):
    records_df = create_page_records(spark, PAGES[:6])
    monkeypatch.setattr(warc, "address_of", lambda _: lit(b"same"))
    with pytest.raises(ValueError, match="same digest"):
        warc.write_archive(records_df, str(tmp_path))


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archive(create_page_records(spark, []), str(tmp_path))
    assert (
        warc.build_capture_index(warc.read_archive(spark, str(tmp_path))).collect()
        == []
    )
