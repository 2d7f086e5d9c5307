"""Tests for winnowing-based line deduplication against a brute-force search of line runs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

import corpus_pipeline
from quaywork.llm import line_dedup, queries
from quaywork.llm.line_dedup import (
    winnow_fingerprints,
    remove_repeated_runs,
    repeated_run_report,
)
from quaywork.session import changed_settings
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    read_sample_rows,
    words_of,
)


def find_repeated_boilerplate(rows, min_documents):
    occurrences_by_line = defaultdict(list)
    duplicates_by_doc = defaultdict(set)
    for doc_id, text in sorted(rows):
        for line_index, line in enumerate(text.split("\n")):
            occurrences_by_line[line.strip(" \t\r\x0b\x0c")].append(
                (doc_id, line_index)
            )
    for line, occurrences in occurrences_by_line.items():
        if line and len({doc_id for doc_id, _ in occurrences}) >= min_documents:
            for doc_id, line_index in occurrences[1:]:
                duplicates_by_doc[doc_id].add(line_index)
    return duplicates_by_doc


def expected_texts(rows, min_lines=3, min_words=50, min_documents=float("inf")):
    seen = set()
    cleaned = {}
    boilerplate = find_repeated_boilerplate(rows, min_documents)
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), boilerplate[doc_id]
        nonblank_indices = [
            line_index for line_index, line in enumerate(lines) if words_of(line)
        ]
        for start in range(len(nonblank_indices)):
            for stop in range(
                start + 1, min(start + min_lines, len(nonblank_indices)) + 1
            ):
                run = tuple(
                    lines[n].strip(" \t\r\x0b\x0c")
                    for n in nonblank_indices[start:stop]
                )
                if len(run) >= min_lines or len(words_of(" ".join(run))) >= min_words:
                    if run in seen:
                        removed.update(
                            range(
                                nonblank_indices[start], nonblank_indices[stop - 1] + 1
                            )
                        )
                    seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def collect_texts_by_id(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    expected = expected_texts(rows, min_documents=3)
    assert collect_texts_by_id(queries.repeated_lines(spark, sample_dir)) == expected


def test_keeps_only_first_occurrence_of_boilerplate_line(spark, tmp_path):
    rows = [
        (1, "Menu\na\nMenu"),
        (2, "b\n Menu\r\nNote\nc\nNote"),
        (3, "Note\n\nd"),
        (None, "Menu"),
    ]
    docs = create_documents_df(spark, [*rows, rows[2]])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = {1: "Menu\na", 2: "b\nNote\nc\nNote", 3: "Note\n\nd"}
    assert collect_texts_by_id(
        queries.repeated_lines(spark, str(tmp_path))
    ) == expected | {None: ""}
    assert (
        collect_texts_by_id(
            corpus_pipeline.delete_repeated_lines(spark, docs, str(tmp_path))
        )
        == expected
    )


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 9), (4, 50)])
def test_deduplicates_lines_in_varying_contexts(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        "hot",
        "hot",
        "hot\r",
        *(prose(n, rng.randint(1, 10)) for n in range(14)),
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14)))) for n in range(500)
    ]
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        docs = create_documents_df(spark, rows)
        report = repeated_run_report(docs, min_lines=min_lines, min_words=min_words)
        assert collect_texts_by_id(report) == expected_texts(rows, min_lines, min_words)


def test_removes_long_duplicate_passages_and_keeps_short_lines(spark):
    passage = prose(0, 51)
    rows = [
        (1, f"Home\n{passage}\na"),
        (2, f"Home\nb\n{passage}\nc"),
        (3, "x\n" * 900 + "end"),
    ]
    actual = {
        row.doc_id: row
        for row in repeated_run_report(create_documents_df(spark, rows)).collect()
    }
    assert tuple(actual[1])[1:] == (3, 0, [], rows[0][1])
    assert tuple(actual[2])[1:] == (4, 1, [(2, 3)], "Home\nb\nc")
    assert tuple(actual[3])[1:] == (901, 899, [(1, 900)], "x\nend")


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_unchanged_documents_are_not_shuffled(spark, broadcast_limit):
    text_expr = "concat(id, IF(id % 10 = 0, '\\na\\nb\\nc', '')) AS text"
    docs = spark.range(200, numPartitions=2).selectExpr("id AS doc_id", text_expr)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = (
            repeated_run_report(docs).withColumn("task", spark_partition_id()).collect()
        )
    ids_by_partition = defaultdict(set)
    for row in actual:
        ids_by_partition[row.task].add(row.doc_id)
    modified_ids = set(range(10, 200, 10))
    assert {row.doc_id for row in actual if row.removed} == modified_ids and len(
        actual
    ) == 200
    assert all(
        set(range(start, start + 100)) - modified_ids in ids_by_partition.values()
        for start in (0, 100)
    )


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BITMAP_CELLS", 1)
    rows = [(n, f"{n}" + "\na\nb\nc" * (n % 2)) for n in range(600)]
    actual = (
        repeated_run_report(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_texts(rows).items())


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    fingerprints = winnow_fingerprints(
        create_documents_df(spark, [(1, LONG_TEXT)]), 7, 1_000
    )
    lines = sorted(row.line for row in fingerprints.select("place.line").collect())
    assert len(lines) == pytest.approx(15_000 * 2 / (7 + 1), rel=0.1)
    assert max(b - a for a, b in zip(lines, lines[1:])) <= 7


def test_handles_edge_cases(odd_docs, no_docs):
    deduped_df = remove_repeated_runs(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    duplicates = [(9, prose(100_009, 60), "b"), (None, prose(100_010, 70), "a")]
    expected = [row for row in EDGE_CASE_ROWS if row not in duplicates]
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "source").collect()
    ) == to_sorted_tuples(expected)
    assert repeated_run_report(no_docs).collect() == []
