"""Language identification for documents that may mix languages (after Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over the byte n-grams of its words, and a document draws
each word from one language. Expectation-maximisation estimates the document's language shares.
Languages are then selected greedily, largest share first, while each raises the likelihood by more
than a penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from quaywork.llm.batches import (
    Words,
    as_numpy,
    iter_chunk_slices,
    map_texts,
    get_offsets_and_bytes,
)
from quaywork.llm.columns import valid_utf8_text

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
# Weight of the uniform distribution that each language's distribution is interpolated with.
SMOOTHING = 0.01
# Floor on a word's likelihood relative to its most likely language, so no single word dominates.
WORD_FLOOR = 1e-4
EM_STEPS = 12

COUNT_CHUNK_BYTES = 4 << 20
LANGUAGES_IN_MEMORY = 32

RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of n-gram buckets, plus a final padding bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame, *, max_languages: int = 256) -> LanguageModel:
    """Fit a model from the n-gram counts of all documents with a non-null `lang`.

    The model takes 1 MB per language regardless of corpus size. More than `max_languages` languages
    raise a ValueError. A language is omitted if none of its texts contains a letter.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    labelled_df = labelled_df.filter(isnotnull("lang"))
    labels = (
        labelled_df.select("lang").distinct().limit(max_languages + 1).toArrow()["lang"]
    )
    if len(labels) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    labels = labels.combine_chunks().sort()

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lang_ids = as_numpy(pc.index_in(batch["lang"], labels))
            for lang_id in np.unique(lang_ids):
                counts = _count_ngrams(batch["text"].filter(lang_ids == lang_id))
                totals[lang_id] = totals.get(lang_id, 0) + counts
                if len(totals) > LANGUAGES_IN_MEMORY:
                    yield _counts_to_batch(*totals.popitem())
        yield from (_counts_to_batch(*item) for item in totals.items())

    table = (
        labelled_df.mapInArrow(
            count_partition_ngrams, "language int, bucket int, count double"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").cast("float"))
        .toArrow()
    )
    counts = np.zeros((len(labels), NUM_BUCKETS), np.float32)
    counts[as_numpy(table[0]), as_numpy(table[1])] = as_numpy(table[2])
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    log_probs = np.log((1 - SMOOTHING) * probs + SMOOTHING / NUM_BUCKETS)
    return LanguageModel(
        tuple(labels.filter(has_ngrams).to_pylist()),
        np.pad(log_probs, ((0, 0), (0, 1))),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 2.0
) -> DataFrame:
    """Add `language`, a struct of `lang_pred`, `score` and `languages`, based only on the text.

    `languages` lists the selected languages with their shares of the words, largest first, with
    ties broken by name. `lang_pred` is the first of them, and `score` is its share in a fit over
    all languages. Each additional language must raise the log-likelihood by `penalty` times the log
    of the word count. The result is `und` with score 0 if the text has no letters or the model has
    no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        rows, evidence = _Evidence.of(texts, model)
        if len(rows) and model.languages:
            full_shares, _ = evidence.fit(
                np.ones((len(model.languages), len(rows)), bool)
            )
            selected_shares = evidence.select(
                np.argsort(-full_shares, axis=0, kind="stable"), penalty
            )
            for row, shares, scores in zip(rows, selected_shares.T, full_shares.T):
                order = np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)]
                mixture = [
                    (model.languages[lang_id], float(shares[lang_id]))
                    for lang_id in order
                ]
                results[row] = (mixture[0][0], float(scores[order[0]]), mixture)
        return pa.array(results, RESULT_TYPE)

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    chunk_bytes = min(COUNT_CHUNK_BYTES, (32 << 20) // (1 + len(model.languages)))
    return docs.withColumn("language", map_texts(predict, schema, chunk_bytes))


@dataclass(frozen=True)
class _Evidence:
    """Likelihoods and counts of each document's distinct words, concatenated in document order."""

    likelihoods: np.ndarray  # shape: (languages, words)
    counts: np.ndarray
    sizes: np.ndarray  # number of distinct words per document

    @classmethod
    def of(
        cls, texts: pa.Array, model: LanguageModel
    ) -> tuple[np.ndarray, "_Evidence"]:
        """Return the indices of the texts that contain a letter, and their evidence."""
        words = Words.of(texts)
        offsets, ngrams = _extract_ngrams(words.vocabulary)
        log_likelihoods = np.zeros(
            (len(model.languages), len(words.vocabulary)), np.float32
        )
        for row, log_probs in zip(log_likelihoods, model.log_probabilities):
            # Each byte appears in n-grams of every length, so averaging counts it about once.
            row[:] = (
                np.add.reduceat(log_probs[ngrams].sum(axis=0), offsets[:-1])
                / MAX_NGRAM_LENGTH
            )
        likelihoods = (
            np.exp(log_likelihoods - log_likelihoods.max(axis=0, initial=-np.inf))
            + WORD_FLOOR
        )

        doc_indices, word_ids, counts = words.tallies()
        has_letter = _has_letter(words.vocabulary)[word_ids]
        rows, sizes = np.unique(doc_indices[has_letter], return_counts=True)
        word_likelihoods = likelihoods.take(word_ids[has_letter], axis=1)
        return rows, cls(word_likelihoods, counts[has_letter].astype(np.float32), sizes)

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM, returning each document's shares of its allowed languages and log-likelihood."""
        starts = np.cumsum(self.sizes) - self.sizes

        def compute_word_likelihoods(shares: np.ndarray) -> np.ndarray:
            return (np.repeat(shares, self.sizes, axis=1) * self.likelihoods).sum(
                axis=0
            )

        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(EM_STEPS if allowed.sum() > len(self.sizes) else 0):
            weighted = self.likelihoods * (
                self.counts / compute_word_likelihoods(shares)
            )
            expected_counts = shares * np.add.reduceat(weighted, starts, axis=1)
            # Shares that tend to zero would otherwise become subnormal numbers, which are slow.
            expected_counts += allowed * np.float32(1e-9)
            shares = expected_counts / expected_counts.sum(axis=0)
        log_likelihoods = self.counts * np.log(compute_word_likelihoods(shares))
        return shares, np.add.reduceat(log_likelihoods, starts, dtype=np.float64)

    def select(self, ranking: np.ndarray, penalty: float) -> np.ndarray:
        """Select each document's languages by penalised likelihood and return their shares."""
        ranks = np.argsort(ranking, axis=0)
        shares, best_loglik = self.fit(ranks == 0)
        min_gain = penalty * np.log1p(
            np.add.reduceat(self.counts, np.cumsum(self.sizes) - self.sizes)
        )
        active = np.ones(len(self.sizes), bool)
        for num_languages in range(2, len(ranking) + 1):
            new_shares, loglik = self._only(active).fit(
                ranks[:, active] < num_languages
            )
            improved = loglik - min_gain[active] > best_loglik[active]
            active[np.flatnonzero(active)] = improved
            if not active.any():
                break
            shares[:, active], best_loglik[active] = (
                new_shares[:, improved],
                loglik[improved],
            )
        return shares

    def _only(self, doc_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(doc_mask, self.sizes)
        likelihoods = self.likelihoods.compress(word_mask, axis=1)
        return _Evidence(likelihoods, self.counts[word_mask], self.sizes[doc_mask])


def _has_letter(words: pa.Array) -> np.ndarray:
    return as_numpy(pc.match_substring_regex(words, r"\pL"))


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the lowercased, space-padded words and the hashed n-grams at each byte.

    There is one row of buckets per n-gram length. N-grams that cross a word boundary map to
    `NUM_BUCKETS`.
    """
    space = pa.scalar(" ", words.type)
    offsets, data = get_offsets_and_bytes(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(words))
    )
    padded = np.pad(data, (0, MAX_NGRAM_LENGTH))
    ngrams = np.empty((MAX_NGRAM_LENGTH, len(data)), np.intp)
    packed = np.zeros(len(data), np.uint32)
    for shift, buckets in enumerate(ngrams):
        packed = packed << np.uint32(8) | padded[shift : shift + len(data)]
        buckets[:] = packed * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
        buckets[(offsets[1:, None] - np.arange(1, shift + 1)).ravel()] = NUM_BUCKETS
    return offsets, ngrams


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros(NUM_BUCKETS + 1)
    for chunk in iter_chunk_slices(texts, COUNT_CHUNK_BYTES):
        words = Words.of(texts[chunk])
        offsets, ngrams = _extract_ngrams(words.vocabulary)
        word_counts = np.bincount(words.ids).astype(np.float64) * _has_letter(
            words.vocabulary
        )
        weights = np.repeat(word_counts, np.diff(offsets))
        for buckets in ngrams:
            counts += np.bincount(buckets, weights, NUM_BUCKETS + 1)
    return counts[:NUM_BUCKETS]


def _counts_to_batch(lang_id: int, counts: np.ndarray) -> pa.RecordBatch:
    buckets = np.flatnonzero(counts).astype(np.int32)
    lang_ids = np.full(len(buckets), lang_id, np.int32)
    return pa.record_batch(
        {"language": lang_ids, "bucket": buckets, "count": counts[buckets]}
    )
