"""Detection of licence texts and notices by the Dice coefficient of their word bigrams.

Two sets A and T have the coefficient 2|A ∩ T| / (|A| + |T|). It can reach d only if both |A| and
|A ∩ T| are at least |T| d / (2 - d), and |A| is at most |T| (2 - d) / d. These bounds prune
nearly every template for nearly every document. For the remaining candidates they limit the
passages to compare, so a notice is found regardless of the length of the surrounding document.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quaywork.llm.batches import Words, as_numpy, map_texts
from quaywork.llm.license_texts import TEMPLATES

# Spelling variants found in licence texts, mapped to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}

_TERM_PATTERN = re.compile(r"[^\W_]+")

MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "dice": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_dice: float = 0.85
) -> DataFrame:
    """Add `licenses`: the passages that match a (license, text) template, best match first.

    Each has `license`, `dice`, and `start` and `end` offsets in code points. Texts are tokenized
    with `extract_terms`. Among overlapping passages, the one that matches the most text is kept,
    with ties broken by license and position. Null texts and texts without a match get `[]`.
    """
    scanner = LicenseScanner(templates, min_dice)
    schema = "array<struct<license: string, dice: double, start: long, end: long>>"
    return docs.withColumn("licenses", map_texts(scanner.scan, schema))


def extract_terms(text: str) -> list[str]:
    """Tokenize a text into lowercase alphanumeric terms with normalized spelling."""
    return [
        SPELLING_VARIANTS.get(term, term)
        for term in map(str.lower, _TERM_PATTERN.findall(text))
    ]


@dataclass(frozen=True)
class _Passage:
    license: str
    dice: float
    overlap: int
    first: int  # indices of the first and last bigram, inclusive
    last: int


class LicenseScanner:
    """Matches texts against licence templates using a bigram index."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float) -> None:
        template_terms = [extract_terms(text) for _, text in templates]
        if not 0 < min_dice <= 1 or min(map(len, template_terms), default=0) < 2:
            raise ValueError(
                "a scan needs templates of two words, and a coefficient up to 1"
            )
        self._licenses = [name for name, _ in templates]
        self._min_dice = min_dice
        vocabulary = sorted({term for terms in template_terms for term in terms})
        self._term_ids = {term: term_id for term_id, term in enumerate(vocabulary, 1)}
        self._term_ids |= {
            variant: self._term_ids[term]
            for variant, term in SPELLING_VARIANTS.items()
            if term in vocabulary
        }

        template_bigrams = [
            _encode_bigrams(np.array([self._term_ids[term] for term in terms]))
            for terms in template_terms
        ]
        self._bigrams = np.unique(np.concatenate(template_bigrams))
        # The last row is a sentinel for bigrams that appear in no template.
        self._holders = np.zeros((len(self._bigrams) + 1, len(template_bigrams)), bool)
        for template_id, bigrams in enumerate(template_bigrams):
            self._holders[self._rows(bigrams), template_id] = True
        self._sizes = self._holders.sum(axis=0)
        self._least = np.ceil(self._sizes * min_dice / (2 - min_dice) - 1e-9)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        matches = [[] for _ in range(len(texts))]
        for row, template_ids in self._candidates(texts):
            matches[row] = self._matches(texts[row].as_py(), template_ids)
        return pa.array(matches, pa.list_(MATCH_TYPE))

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, template ids) for texts that meet those templates' minimum overlap."""
        words = Words.of(pc.replace_substring_regex(texts, r"[^\pL\pN ]+", " "))
        positions = pc.index_in(
            pc.utf8_lower(words.vocabulary), pa.array(self._term_ids)
        )
        term_ids = np.array([*self._term_ids.values(), 0])[
            as_numpy(positions.fill_null(-1))
        ][words.ids]
        in_vocab = np.flatnonzero(
            (term_ids[:-1] > 0) & (term_ids[1:] > 0) & (np.diff(words.owners) == 0)
        )
        rows = self._rows(_encode_bigrams(term_ids)[in_vocab])
        doc_indices, rows = np.unique(
            [words.owners[in_vocab][rows >= 0], rows[rows >= 0]], axis=1
        )
        doc_indices, starts = np.unique(doc_indices, return_index=True)
        overlaps = np.add.reduceat(self._holders[rows], starts, axis=0, dtype=np.int32)
        is_candidate = overlaps >= self._least
        for idx in np.flatnonzero(is_candidate.any(axis=1)):
            yield doc_indices[idx], np.flatnonzero(is_candidate[idx])

    def _matches(self, text: str, template_ids: np.ndarray) -> list[tuple]:
        term_ids = dict(self._term_ids)
        bigrams = _encode_bigrams(
            np.array(
                [
                    term_ids.setdefault(term, len(term_ids) + 1)
                    for term in extract_terms(text)
                ]
            )
        )
        order = np.argsort(bigrams, kind="stable")
        repeats = np.flatnonzero(np.diff(bigrams[order]) == 0)
        prev_positions = np.full(len(bigrams), -1)
        prev_positions[order[repeats + 1]] = order[repeats]

        rows = self._rows(bigrams)
        candidates = [
            p
            for t in template_ids
            for p in self._passages(t, self._holders[rows, t], prev_positions)
        ]
        covered = np.zeros(len(bigrams), bool)
        selected = []
        for passage in sorted(
            candidates, key=lambda p: (-p.overlap * p.dice, p.license, p.first)
        ):
            if not covered[passage.first : passage.last + 1].any():
                covered[passage.first : passage.last + 1] = True
                selected.append(passage)
        spans = (
            [term.span() for term in _TERM_PATTERN.finditer(text)] if selected else []
        )
        return [
            (p.license, p.dice, spans[p.first][0], spans[p.last + 1][1])
            for p in selected
        ]

    def _passages(
        self, template_id: int, hits: np.ndarray, prev_positions: np.ndarray
    ) -> Iterator[_Passage]:
        """Yield the best matching passage from the start of each run of the template's bigrams.

        `prev_positions` holds the index of each bigram's previous occurrence. Passage length,
        including repeats, is capped at twice the size bound on distinct bigrams.
        """
        template_size = self._sizes[template_id]
        window_size = 2 * math.ceil(
            template_size * (2 - self._min_dice) / self._min_dice
        )
        cumulative_hits = np.concatenate([[0], np.cumsum(hits)])
        starts = np.flatnonzero(hits & ~np.concatenate([[False], hits[:-1]]))
        window_hits = (
            cumulative_hits[np.minimum(starts + window_size, len(hits))]
            - cumulative_hits[starts]
        )
        for start in starts[window_hits >= self._least[template_id]]:
            is_new = prev_positions[start : start + window_size] < start
            overlaps = np.cumsum(is_new & hits[start : start + window_size])
            dice = 2 * overlaps / (np.cumsum(is_new) + template_size)
            best_idx = dice.argmax()
            if dice[best_idx] >= self._min_dice:
                name = self._licenses[template_id]
                yield _Passage(
                    name, dice[best_idx], overlaps[best_idx], start, start + best_idx
                )

    def _rows(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's row index in `_holders`, or -1 if no template contains it."""
        return as_numpy(pc.index_in(bigrams, pa.array(self._bigrams)).fill_null(-1))


def _encode_bigrams(term_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent term ids into one integer."""
    return term_ids[:-1] << 32 | term_ids[1:]
