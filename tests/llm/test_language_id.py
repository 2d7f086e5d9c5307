"""Tests for language identification on held-out documents and mixtures with known proportions."""

import zlib

import pytest
from pyspark.sql.functions import col

from quaywork.llm import queries
from quaywork.llm.language_id import fit_language_model, with_language
from quaywork.sources.parquet import read_table
from tests.llm.corpora import create_documents_df, read_sample_rows


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir)}
    actual = queries.document_languages(spark, sample_dir).collect()
    assert len(actual) == len(labels) and all(0 <= row.score <= 1 for row in actual)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(len(row.languages) == 1 for row in actual) >= 0.9 * len(actual)


def test_detects_language_proportions_in_multilingual_texts(spark, sample_dir):
    model = fit_language_model(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
    )
    held_out_words = {}
    for row in read_sample_rows(sample_dir):
        if row["doc_id"] % 2:
            held_out_words.setdefault(row["lang"], []).extend(row["text"].split()[:20])
    mixtures = [{"de": 500}, {"fr": 350, "es": 150}, {"en": 250, "de": 175, "es": 75}]
    rows = [
        (
            n,
            " ".join(
                word
                for lang, count in mixture.items()
                for word in held_out_words[lang][:count]
            ),
        )
        for n, mixture in enumerate(mixtures)
    ]
    for row in with_language(create_documents_df(spark, rows), model).collect():
        expected = {lang: count / 500 for lang, count in mixtures[row.doc_id].items()}
        assert dict(row.language.languages) == pytest.approx(expected, abs=0.05)
        assert row.language.lang_pred == next(iter(expected))


def test_handles_edge_cases(odd_docs, no_docs):
    model = fit_language_model(odd_docs.withColumn("lang", col("source")))
    assert model.languages == ("B", "a", "b")
    for row in with_language(odd_docs, model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.language.lang_pred in model.languages
                and 0 < row.language.score <= 1
            )
        else:
            assert tuple(row.language) == ("und", 0, [])
    assert with_language(no_docs, model).collect() == []

    empty_model = fit_language_model(no_docs.withColumn("lang", col("source")))
    assert {
        row.language.lang_pred for row in with_language(odd_docs, empty_model).collect()
    } == {"und"}


def test_breaks_ties_by_language_name(spark):
    docs = create_documents_df(spark, [(1, "same words", "y"), (2, "same words", "x")])
    actual = with_language(
        docs, fit_language_model(docs.withColumnRenamed("source", "lang"))
    ).collect()
    assert {tuple(row.language)[:2] for row in actual} == {("x", 0.5)}


def test_fit_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(odd_docs.withColumn("lang", col("source")), max_languages=2)
