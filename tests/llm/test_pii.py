"""Tests for PII patterns against reference regexes, and for the CRF on held-out examples.

All names, addresses, numbers and credentials here are synthetic.
"""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywork.llm import crf, pii, queries
from quaywork.llm.pii_examples import bootstrap_examples
from quaywork.llm.pii_patterns import find_pattern_spans
from quaywork.sources.parquet import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    read_sample_rows,
)

SNIPPETS = [
    *"a_@.-+ (",
    "0",
    "25",
    "256",
    "1.2",
    "b.c",
    "4111 1111",
    "+1 (555) 010",
    "é",
    "٣",
]


def expected_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card(candidate):
        luhn_sum = sum(
            sum(divmod(d << n % 2, 10))
            for n, d in enumerate(extract_digits(candidate)[::-1])
        )
        return 14 <= len(extract_digits(candidate)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.fit_tagger(
        bootstrap_examples(read_table(spark, sample_dir, "documents"))
    )


def tag_phrases(tagger, *phrases):
    """Tag phrases spaced 200 words apart and return the CRF's entities, excluding regex matches."""
    text = (
        " ".join(f"{prose(n, 200)} {phrase}" for n, phrase in enumerate(phrases))
        + " end"
    )
    (spans,) = tagger.spans(pa.array([text]), 0.8)
    return [
        (kind, text[start:end])
        for kind, start, end, is_pattern_match in spans
        if not is_pattern_match
    ]


def test_query_reports_pattern_matches_without_flagging_clean_documents(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    actual = queries.personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = expected_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        tokens = re.finditer(r'(?<=token = ")\w+', texts[row.doc_id])
        credential_spans = [
            f"credential:{token.start()}:{token.end()}" for token in tokens
        ]
        assert re.findall("credential:[0-9:]+", row.spans) == credential_spans
        assert bool(row.spans) == bool(serialized_spans + credential_spans)
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=30).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == expected_spans(text)


def test_single_context_cue_propagates_to_distant_mentions(tagger):
    mentions = ["Okonkwo"] * 20
    assert tag_phrases(tagger, *mentions) == []
    assert (
        tag_phrases(tagger, *mentions, "Mrs. Okonkwo,", *mentions)
        == [("name", "Okonkwo")] * 41
    )


def test_evidence_propagates_between_similar_tokens(tagger):
    assert tag_phrases(tagger, "Lindqvist", "5550123456", "maple_77") == []
    assert tag_phrases(tagger, "Lindqvist", "ada.lindqvist@mail.example") == [
        ("name", "Lindqvist")
    ]
    assert tag_phrases(tagger, "maple_77@mail.example", "maple_77") == [
        ("handle", "maple_77")
    ]
    assert tag_phrases(tagger, "5550123456", "call 555.012.3456") == [
        ("phone", "5550123456"),
        ("phone", "555.012.3456"),
    ]


def test_crf_detects_formats_missed_by_patterns(tagger):
    assert tag_phrases(
        tagger, "(555) 010-2030.", "ada [at] mail [dot] org", "version 1.2.3.999"
    ) == [
        ("phone", "(555) 010-2030"),
        ("email", "ada [at] mail [dot] org"),
    ]


def test_distinguishes_credentials_from_checksums_using_any_mention(tagger):
    key = "9f2c41d07be3a6c85d10"
    assert (
        tag_phrases(tagger, f"commit {key}", f"checksum = {key}", "token of thanks")
        == []
    )
    assert tag_phrases(tagger, key, f'api_key = "{key}"') == [("credential", key)] * 2
    assert tag_phrases(tagger, "Password: tR0ub4dor3") == [("credential", "tR0ub4dor3")]


def test_precision_and_recall_on_held_out_examples(spark, sample_dir, tagger):
    examples = bootstrap_examples(
        read_table(spark, sample_dir, "documents"), max_rows=400, seed=1
    )
    actual = tagger.spans(pa.array([text for text, _ in examples]), 0.8)
    predicted = {(row, *span[:3]) for row, spans in enumerate(actual) for span in spans}
    expected = {
        (row, *span) for row, (_, spans) in enumerate(examples) for span in spans
    }
    assert len(predicted & expected) >= 0.85 * max(len(expected), len(predicted))


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    weights = crf.Weights(rng.normal(0, 1, (7, 3)), *rng.normal(0, 0.7, (2, 3, 3)))

    def compute_exact_marginals(center_node, outer_node, skip_potential):
        totals = np.zeros((3, 7))
        for labels in map(np.array, itertools.product(range(3), repeat=7)):
            score = weights.unary[np.arange(7), labels].sum()
            score += sum(
                weights.chain[labels[n], labels[n + 1]] for n in (0, 1, 2, 3, 5)
            )
            totals[labels, np.arange(7)] += (
                np.exp(score) * skip_potential[labels[center_node], labels[outer_node]]
            )
        return totals / totals.sum(axis=0)

    chain_only = compute_exact_marginals(0, 4, np.ones((3, 3)))
    center_node, outer_node = sorted([0, 4], key=lambda node: chain_only[0, node])
    skip_potential = np.exp(weights.skip)
    exact = compute_exact_marginals(
        center_node,
        outer_node,
        skip_potential / (skip_potential @ chain_only[:, [outer_node]]),
    )
    graph = crf.Graph(
        np.arange(7)[None], np.array([0, 5]), np.array([0, 4]), np.array([1, 1])
    )
    assert crf.BeliefPropagation(graph, weights).marginals() == pytest.approx(
        exact, abs=0.005
    )
    assert chain_only != pytest.approx(exact, abs=0.02)


def test_redaction(spark, tagger):
    text = "😀 Dear Ada Lindqvist, write to a@b.example or +4111111111111111 or 1.2.3.4@c.example"
    (row,) = pii.redact(create_documents_df(spark, [(1, text)]), tagger).collect()
    assert row.text == "😀 Dear [NAME], write to [EMAIL] or +[CARD] or [EMAIL]"


def test_handles_edge_cases(odd_docs, no_docs, tagger):
    redacted_df = pii.redact(odd_docs, tagger)
    assert redacted_df.columns == odd_docs.columns
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "text", "source").collect()
    ) == to_sorted_tuples(EDGE_CASE_ROWS)
    assert len(bootstrap_examples(odd_docs, max_rows=20)) == 20
    empty_corpus_tagger = pii.fit_tagger(
        bootstrap_examples(no_docs, max_rows=50), steps=5
    )
    assert pii.with_personal_data(no_docs, empty_corpus_tagger).collect() == []
