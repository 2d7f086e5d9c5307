"""Tests for quality statistics against a Python reference, and boosted trees on held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from quaywork.llm import queries
from quaywork.llm.boosting import fit_forest
from quaywork.llm.quality import filter_by_quality, fit_quality_model, with_quality
from quaywork.sources.parquet import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    read_sample_rows,
    words_of,
)


def expected_statistics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return (
        doc_id,
        *counts,
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_query_statistics_match_python_reference(spark, sample_dir):
    actual = queries.quality_predictions(spark, sample_dir).collect()
    expected = (
        expected_statistics(row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir)
    )
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_model_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored_df = with_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out)))
    predictions = scored_df.select("doc_id", "quality.*").filter("NOT base_failed")
    evaluation_df = predictions.join(labels.filter(is_held_out), "doc_id").select(
        "quality", "kept"
    )
    confusion_matrix = Counter(map(tuple, evaluation_df.collect()))
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(5, 9 * confusion_matrix[0, True])


def test_handles_edge_cases(spark, odd_docs, no_docs):
    labels = [(7, 1), (7, 1), (1, None), (None, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    extra_rows = [
        (20, "a b c d e a b c d e\n\n \n \nx <y>\nx <y>\nx <y> "),
        (21, "a b c d e"),
    ]
    docs = odd_docs.unionByName(
        create_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    model = fit_quality_model(docs, labels)
    actual = with_quality(docs.withColumn("quality", lit(0)), model).select(
        "doc_id", "quality.*"
    )
    expected = [expected_statistics(*row[:2]) for row in EDGE_CASE_ROWS + extra_rows]
    assert to_sorted_tuples(row[:7] for row in actual.collect()) == to_sorted_tuples(
        expected
    )

    filtered_df = filter_by_quality(docs, fit_quality_model(no_docs, labels))
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        not row[-1] for row in expected
    )
    assert with_quality(no_docs, model).collect() == []


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 3 * features[:, 1]
        + np.cos(8 * features[:, 2])
        > 0
    )
    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])

    def compute_probability_deltas(forest, feature_index):
        sweeps = np.repeat(features[:100, None], 40, axis=1)
        sweeps[:, :, feature_index] = np.linspace(0, 1, 40)
        return np.diff(forest.probabilities(sweeps.reshape(-1, 3)).reshape(100, 40))

    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.97
    assert compute_probability_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_probability_deltas(constrained, 0).min() >= -1e-12
        and compute_probability_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_probability_deltas(constrained, 2).min()
        < 0
        < compute_probability_deltas(constrained, 2).max()
    )
