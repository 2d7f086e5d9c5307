"""Quality filtering: two fixed rules, then gradient-boosted trees over document statistics.

The rules reject texts that are too short or too repetitive. A model trained on labelled documents
classifies the rest. Most features have monotonic constraints, so noise in the training sample
cannot make a document score higher for having more symbols, uppercase words or repetition.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from quaywork.llm.batches import Words, as_numpy, map_texts, splitmix64, find_run_starts
from quaywork.llm.boosting import Forest, fit_forest
from quaywork.llm.columns import NON_SPACE

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Monotonic constraint per feature: 1 for increasing, -1 for decreasing, 0 for unconstrained.
FEATURES = {
    "words": 1,
    "mean_word_length": 0,
    "words_per_line": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_window_share": -1,
    "top_word_share": -1,
    "stutter_share": -1,
    "distinct_word_share": 0,
    "upper_case_share": -1,
    "lettered_share": 1,
    "full_stop_share": 0,
    "exclamation_share": -1,
}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000
) -> Forest:
    """Fit the quality model on `labels`, which has `doc_id` and `quality` (1 = good, 0 = bad).

    Training uses at most `max_rows` labelled documents, sampled by id hash.
    Null labels are ignored. If there are no labels, the model rejects nothing.
    """
    sampled_labels = (
        labels.select("doc_id", col("quality").cast("double"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_rows)
    )

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)[1]), pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", map_texts(featurize, "array<double>").alias("features")
        )
        .orderBy(xxhash64("doc_id"), "quality", "features")
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = as_numpy(pc.list_flatten(examples["features"])).reshape(
        -1, len(FEATURES)
    )
    return fit_forest(
        feature_matrix, as_numpy(examples["quality"]), list(FEATURES.values())
    )


def with_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Add a `quality` struct with the `COUNT_COLUMNS`, `base_failed`, `kept` and model `score`.

    `base_failed` is true if a text has fewer than 10 words (including null and empty texts) or over
    20% of its words are in repeated windows. `kept` is true if `base_failed` is false and `score`
    is at least `min_score`.
    """
    return docs.withColumn("quality", _predict_quality(model, min_score))


def filter_by_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that `with_quality` marks as `kept`. Rows are scored independently."""
    return docs.filter(_predict_quality(model, min_score)["kept"])


def extract_features(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the `COUNT_COLUMNS` arrays by name and a `FEATURES` matrix with one row per text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words in any five-word window occurring at least twice.
    """
    words = Words.of(texts)
    vocabulary = words.vocabulary
    n_words = words.counts
    n_lines, n_dup_lines = _line_counts(texts)
    counts = {
        "n_words": n_words,
        "word_chars": words.totals(pc.utf8_length(vocabulary)),
        "n_symbols": as_numpy(pc.count_substring_regex(texts, SYMBOLS)).astype(
            np.int64
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
    }

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def per_word(count: np.ndarray) -> np.ndarray:
        return count / np.maximum(n_words, 1)

    text_indices, _, term_counts = words.tallies()
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, text_indices, term_counts)
    n_adjacent_dups = n_words - count_per_text(
        words.owners[find_run_starts(words.owners, words.ids)]
    )
    features = {
        "words": n_words,
        "mean_word_length": per_word(counts["word_chars"]),
        "words_per_line": n_words / np.maximum(n_lines, 1),
        "symbols_per_word": per_word(counts["n_symbols"]),
        "duplicate_line_share": n_dup_lines / np.maximum(n_lines, 1),
        "repeated_window_share": per_word(counts["n_repeat_words"]),
        "top_word_share": per_word(top_word_count),
        "stutter_share": per_word(n_adjacent_dups),
        "distinct_word_share": per_word(count_per_text(text_indices)),
        "upper_case_share": per_word(words.totals(pc.utf8_is_upper(vocabulary))),
        "lettered_share": per_word(
            words.totals(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "full_stop_share": per_word(words.totals(pc.ends_with(vocabulary, "."))),
        "exclamation_share": per_word(words.totals(pc.ends_with(vocabulary, "!"))),
    }
    return counts, np.column_stack([features[name] for name in FEATURES])


def _predict_quality(model: Forest, min_score: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        counts, features = extract_features(texts)
        n_words = counts["n_words"]
        score = model.probabilities(features)
        repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        failed = (n_words < MIN_WORDS) | repetitive
        prediction = {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return pa.record_batch(counts | prediction).to_struct_array()

    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return map_texts(
        predict_batch, f"{counts_ddl}, base_failed boolean, kept boolean, score double"
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.match_substring_regex(lines, NON_SPACE)
    text_indices = as_numpy(pc.list_parent_indices(line_lists).filter(non_blank))
    distinct = np.unique(
        text_indices << 32
        | as_numpy(lines.filter(non_blank).dictionary_encode().indices)
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    text_word_hashes = splitmix64(
        (words.owners << 32 | words.ids).astype(np.uint64) + np.uint64(1)
    )
    starts, hashes = words.windows(text_word_hashes, REPEAT_WINDOW)
    order = np.argsort(hashes)
    dup_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([dup_indices, dup_indices + 1])]]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))
