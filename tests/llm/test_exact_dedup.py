"""Tests for exact deduplication against Python and DuckDB reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from quaywork.llm import crosschecks, queries
from quaywork.llm.exact_dedup import drop_duplicates, find_duplicate_groups
from quaywork.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    to_sorted_tuples,
)
from tests.support import assert_matches_sql


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return to_sorted_tuples(
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for keep_id in [min(ids, key=id_order)]
        for doc_id in ids
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(actual, crosschecks.EXACT_DUPLICATES, sample_dir)


def test_handles_edge_cases(odd_docs, no_docs):
    assert to_sorted_tuples(
        find_duplicate_groups(odd_docs).collect()
    ) == expected_groups(EDGE_CASE_ROWS)
    assert find_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize("fan_in", [2, 5])
def test_groups_skewed_texts_across_multiple_rounds(spark, fan_in):
    rows = [(n, "hot" if n % 3 == 0 else f"text\t{n % 700}") for n in range(3_000)]
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = find_duplicate_groups(
            create_documents_df(spark, rows, 11), fan_in=fan_in, run_entries=150
        )
        assert to_sorted_tuples(actual.collect()) == expected_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = create_documents_df(
        spark, [(1, "ab"), (2, "cd"), (3, "ab"), (4, "abc"), (5, "cd")]
    )
    actual = find_duplicate_groups(docs, digest=lambda _: lit("0" * 64))
    assert {row.doc_id: row.keep_id for row in actual.collect()} == {
        1: 1,
        2: 2,
        3: 1,
        4: 4,
        5: 2,
    }


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_drop_duplicates_keeps_distinct_texts_with_same_id(
    spark, odd_docs, no_docs, broadcast_bytes
):
    duplicates = [EDGE_CASE_ROWS[index] for index in (1, 8, 9, 11, 13)]
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        deduped_df = drop_duplicates(odd_docs)
        assert deduped_df.columns == odd_docs.columns
        actual = deduped_df.select("doc_id", "text", "source").collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            row for row in EDGE_CASE_ROWS if row not in duplicates
        )
        assert drop_duplicates(no_docs).collect() == []
