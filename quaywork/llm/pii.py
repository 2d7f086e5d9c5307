"""Detect personal data (PII) with patterns and a skip-chain conditional random field (CRF).

The patterns detect PII with a verifiable format. The CRF labels every word of a document, using the
pattern matches as features, and adds context-dependent PII: names, usernames, credentials, ID
numbers, national phone numbers and spelled-out addresses. Skip edges link repeated or similar
words, such as a surname, the same name in an email address, or one number in two formats. A cue at
one mention therefore propagates its label to the others, regardless of distance.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from quaywork.llm import crf
from quaywork.llm.batches import (
    Words,
    as_numpy,
    combine_hashes,
    map_texts,
    splitmix64,
    find_run_starts,
    hash_strings,
)
from quaywork.llm.columns import NON_SPACE
from quaywork.llm.pii_examples import CUE_PHRASES, Example
from quaywork.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    find_pattern_spans,
)

LABELS = ("none", *PATTERNS, "name", "handle", "id_number", "credential")
PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"

# Each feature combines (property, offset from the word) pairs. `word` only distinguishes cue
# words. For words matched by a pattern, the pattern's kind replaces all of these features.
FEATURE_TEMPLATES = (
    (("shape", 0),),
    (("case", 0), *(("word", offset) for offset in range(-2, 4))),
    (("word", 0), ("shape", 0)),
    (("word", -1), ("case", 0)),
    (("word", -1), ("shape", 0)),
    (("word", -1), ("ending", -1), ("case", 0)),
    (("word", -2), ("word", -1), ("case", 0)),
    (("cue", -2), ("cue", -1), ("case", -1), ("ending", -1), ("case", 0)),
    (("cue", -1), ("shape", -1), ("ending", -1), ("shape", 0)),
    (("shape", 0), ("ending", 0), ("shape", 1)),
    (("word", -1), ("word", 1)),
    (("word", 0), ("word", 2)),
    (("word", 1), ("word", 3)),
)

# A word is common if it appears in at least this many examples.
MIN_COMMON_EXAMPLES = 5
# Numbers match if they share this many trailing digits.
MATCHING_DIGITS = 7
TAG_CHUNK_BYTES = 256 << 10

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Hashes of common words, which get no skip edges, and of cue words, which are features."""

    common: np.ndarray
    cues: np.ndarray


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. `features` holds the feature hash for each of its unary weights."""

    lexicon: Lexicon
    features: np.ndarray
    weights: crf.Weights

    def spans(self, texts: pa.Array, min_probability: float) -> list[list[tuple]]:
        """Return (kind, start, end, by_pattern) spans per text, by start, then `LABELS` order."""
        chunk = _TokenizedChunk(texts)
        spans_by_row = [[] for _ in range(len(texts))]
        for row, spans in chunk.matches.items():
            spans_by_row[row] = [(*span, True) for span in spans]
        if len(chunk.words.ids):
            graph = _index_features(chunk.graph(self.lexicon), self.features)
            entity_probs = crf.BeliefPropagation(graph, self.weights).marginals()[1:]
            nodes = np.flatnonzero(
                (entity_probs.sum(axis=0) >= min_probability) & (chunk.match == 0)
            )
            for row, span in chunk.spans_of(
                nodes, 1 + entity_probs[:, nodes].argmax(axis=0)
            ):
                spans_by_row[row].append((*span, False))
        return [
            sorted(spans, key=lambda span: (span[1], LABELS.index(span[0])))
            for spans in spans_by_row
        ]


def fit_tagger(
    examples: Sequence[Example], *, cues: Sequence[str] = CUE_PHRASES, steps: int = 80
) -> Tagger:
    """Fit the CRF to (text, spans) examples, such as `pii_examples.bootstrap_examples`.

    Only the words in `cues` are used as lexical features. All others are represented by their
    shape, so the model cannot memorize anyone's name.
    """
    chunk = _TokenizedChunk(pa.array([text for text, _ in examples], pa.string()))
    labels = chunk.labels_of({row: spans for row, (_, spans) in enumerate(examples)})
    if not labels.any():
        raise ValueError("the examples mark no personal data")
    keys, key_indices = np.unique(chunk.keys[chunk.words.ids], return_inverse=True)
    doc_frequency = np.bincount(np.unique([key_indices, chunk.words.owners], axis=1)[0])
    cue_keys = _TokenizedChunk(pa.array([" ".join(cues)])).keys
    lexicon = Lexicon(
        np.union1d(keys[doc_frequency >= MIN_COMMON_EXAMPLES], cue_keys), cue_keys
    )

    graph = chunk.graph(lexicon)
    features = np.unique(graph.features)
    weights = crf.fit_weights(
        _index_features(graph, features), labels, len(LABELS), steps
    )
    return Tagger(lexicon, features, weights)


def with_personal_data(
    docs: DataFrame, tagger: Tagger, *, min_probability: float = 0.8
) -> DataFrame:
    """Add `personal_data`: spans of `kind`, `start`, `end` and `by_pattern`, in code points.

    Includes every span from `pii_patterns.find_pattern_spans`, even where two kinds overlap. The
    CRF adds other words whose PII probability is at least `min_probability`. A null or empty text
    gets `[]`.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.spans(texts, min_probability), pa.list_(SPAN_TYPE))

    return_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return docs.withColumn(
        "personal_data", map_texts(find_spans, return_type, TAG_CHUNK_BYTES)
    )


def redact(
    docs: DataFrame, tagger: Tagger, *, min_probability: float = 0.8
) -> DataFrame:
    """Replace personal data with placeholders such as `[EMAIL]`.

    Overlapping spans are merged under the first span's placeholder. A null text stays null.
    """

    def redact_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            parts += (
                [text[cursor:start], f"[{kind.upper()}]"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_chunk(texts: pa.Array) -> pa.Array:
        spans = tagger.spans(texts, min_probability)
        return pa.array(map(redact_text, texts.to_pylist(), spans), pa.string())

    redacted = map_texts(redact_chunk, "string", TAG_CHUNK_BYTES)
    return docs.withColumn("text", when(isnotnull("text"), redacted))


class _TokenizedChunk:
    """A chunk of tokenized texts whose words form the nodes of one CRF graph."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts, self.words = texts, Words.of(texts)
        self._first_nodes = np.cumsum(self.words.counts) - self.words.counts
        self._cores = pc.utf8_trim(self.words.vocabulary, PUNCTUATION)
        self.keys = hash_strings(pc.utf8_lower(self._cores))
        candidate_rows = np.flatnonzero(
            as_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN))
        )
        self.matches = {
            row: find_pattern_spans(texts[row].as_py()) for row in candidate_rows
        }
        self.match = self.labels_of(self.matches)

    def labels_of(self, spans_by_row: dict[int, list[Span]]) -> np.ndarray:
        """Return each word's label from a span that overlaps it, or 0 if there is none."""
        labels = np.zeros(len(self.words.ids), np.uint64)
        for row, spans in spans_by_row.items():
            starts, ends = self._word_bounds(row) if spans else (None, None)
            for kind, start, end in spans:
                first = np.searchsorted(ends, start, "right")
                stop = np.searchsorted(starts, end)
                labels[self._first_nodes[row] :][first:stop] = LABELS.index(kind)
        return labels

    def spans_of(self, nodes: np.ndarray, labels: np.ndarray) -> list[tuple[int, Span]]:
        """Merge adjacent words with the same label into spans, trimming surrounding punctuation."""
        rows = self.words.owners[nodes]
        texts = {
            row: (self.texts[row].as_py(), *self._word_bounds(row)) for row in set(rows)
        }
        run_starts = find_run_starts(rows, labels, nodes - np.arange(len(nodes)))
        spans = []
        positions = nodes - self._first_nodes[rows]
        for first, stop in zip(run_starts, [*run_starts[1:], len(nodes)]):
            text, starts, ends = texts[rows[first]]
            span_text = text[
                starts[positions[first]] : ends[positions[stop - 1]]
            ].rstrip(PUNCTUATION)
            end = int(starts[positions[first]]) + len(span_text)
            span_text = span_text.lstrip(
                PUNCTUATION.replace("(", "") if ")" in span_text else PUNCTUATION
            )
            if span_text:
                spans.append(
                    (
                        rows[first],
                        Span(LABELS[labels[first]], end - len(span_text), end),
                    )
                )
        return spans

    def graph(self, lexicon: Lexicon) -> crf.Graph:
        """Build the CRF graph from the words' 64-bit feature hashes and mention groups."""
        ids, trimmed_words = self.words.ids, self._cores
        predicates = (
            pc.utf8_is_lower,
            pc.utf8_is_title,
            pc.utf8_is_upper,
            pc.utf8_is_alpha,
        )
        is_lower, is_title, is_upper, is_alpha = (
            as_numpy(predicate(trimmed_words)) for predicate in predicates
        )
        case = (1 + is_lower + 2 * is_title + 4 * is_upper + 8 * is_alpha).astype(
            np.uint64
        )
        non_alpha_ids = np.flatnonzero(~is_alpha)
        non_alpha_words = trimmed_words.take(non_alpha_ids).to_pylist()
        shape = case.copy()
        shape[non_alpha_ids] = hash_strings(
            pa.array(map(_word_shape, non_alpha_words), pa.string())
        )
        last_chars = pc.utf8_slice_codeunits(self.words.vocabulary, -1)
        ending = 2 + as_numpy(
            pc.index_in(last_chars, pa.array(list(".,:)"))).fill_null(-1)
        )
        is_cue = np.isin(self.keys, lexicon.cues)

        properties = {
            "cue": (np.uint64(1) + is_cue)[ids],
            "word": np.where(is_cue, self.keys, np.uint64(1))[ids],
            "case": case[ids],
            "shape": shape[ids],
            "ending": ending.astype(np.uint64)[ids],
        }
        template_parts = {part for template in FEATURE_TEMPLATES for part in template}
        columns = {
            (name, offset): self._moved(properties[name], offset)
            for name, offset in template_parts
        }
        features = np.empty((len(FEATURE_TEMPLATES), len(ids)), np.uint64)
        for template_index, template in enumerate(FEATURE_TEMPLATES):
            feature_hash = np.array([template_index + 1], np.uint64)
            for part in template:
                feature_hash = combine_hashes(feature_hash, columns[part])
            features[template_index] = np.where(self.match, self.match, feature_hash)

        is_linkable = ~np.isin(self.keys, lexicon.common) & (
            as_numpy(pc.utf8_length(trimmed_words)) >= 3
        )
        match_keys = {
            word_id: _match_keys(word)
            for word_id, word in zip(non_alpha_ids, non_alpha_words)
        }
        mentions = self._mentions(
            is_linkable & is_alpha, ~(is_lower & is_alpha), match_keys
        )
        return crf.Graph(features, find_run_starts(self.words.owners), *mentions)

    def _mentions(
        self,
        is_linkable_alpha: np.ndarray,
        is_candidate: np.ndarray,
        match_keys: dict[int, set[str]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group each text's words by key, keeping groups with at least one `is_candidate` word.

        Vocabulary entries in the `is_linkable_alpha` mask are keyed by their lowercase form; other
        entries use their `match_keys`.
        """
        ids = self.words.ids
        non_alpha_nodes = np.flatnonzero(
            np.isin(
                ids, [word_id for word_id, word_keys in match_keys.items() if word_keys]
            )
        )
        pairs = [
            (node, key) for node in non_alpha_nodes for key in match_keys[ids[node]]
        ]
        nodes = np.flatnonzero(is_linkable_alpha[ids])
        non_alpha_keys = hash_strings(pa.array([key for _, key in pairs], pa.string()))
        keys = np.concatenate([self.keys[ids[nodes]], non_alpha_keys])
        nodes = np.concatenate([nodes, np.array([node for node, _ in pairs], np.int64)])

        groups = keys ^ splitmix64(self.words.owners[nodes].astype(np.uint64))
        keep_mask = as_numpy(
            pc.is_in(groups, pa.array(groups[is_candidate[ids[nodes]]]))
        )
        # Skip consecutive repeats of a word, which a linear-chain edge already connects.
        keep_mask[1:] &= (np.diff(nodes) != 1) | (groups[1:] != groups[:-1])
        return nodes[keep_mask], groups[keep_mask]

    def _moved(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value `offset` words ahead of each word, or 0 if that is outside its text."""
        positions = (
            np.arange(len(values)) + offset - self._first_nodes[self.words.owners]
        )
        in_bounds = (positions >= 0) & (
            positions < self.words.counts[self.words.owners]
        )
        return np.roll(values, -offset) * in_bounds if offset else values

    def _word_bounds(self, row: int) -> np.ndarray:
        """Return the start and end offsets of a text's words, in code points."""
        words = re.finditer(f"{NON_SPACE}+", self.texts[row].as_py())
        return np.array([word.span() for word in words]).reshape(-1, 2).T


def _index_features(graph: crf.Graph, known_features: np.ndarray) -> crf.Graph:
    """Replace each feature hash with its index in `known_features`, or -1 if it is unknown."""
    indices = pc.index_in(graph.features.ravel(), pa.array(known_features)).fill_null(
        -1
    )
    return replace(graph, features=as_numpy(indices).reshape(graph.features.shape))


def _word_shape(word: str) -> str:
    """Return the word's shape, replacing each run of letters with `a` and each digit with `9`."""
    return (
        re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", word))
        if len(word) <= 64
        else "long"
    )


def _match_keys(word: str) -> set[str]:
    """Return the keys that link a non-alphabetic word to other mentions.

    An email address yields its local part and the names in it, and a number its trailing digits.
    Other words with at least three non-digits yield their lowercase form without a possessive.
    """
    local_part, at_sign, _ = word.lower().partition("@")
    if at_sign:
        return {local_part, *re.findall(r"[^\W\d_]{3,}", local_part)}
    if len(digits := extract_digits(word)) >= MATCHING_DIGITS:
        return {digits[-MATCHING_DIGITS:]}
    return (
        {local_part.removesuffix("'s").removesuffix("’s")}
        if len(word) - len(digits) >= 3
        else set()
    )
