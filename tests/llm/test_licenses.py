"""Tests for license scanning against brute-force Dice coefficients over all passages."""

import random

import pyarrow as pa
import pytest

from quaywork.llm import queries
from quaywork.llm.license_texts import TEMPLATES
from quaywork.llm.licenses import LicenseScanner, extract_terms, with_licenses
from tests.llm.corpora import LONG_TEXT, create_documents_df, prose, read_sample_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def dice(left_words, right_words):
    a, b = (set(zip(words, words[1:])) for words in (left_words, right_words))
    return 2 * len(a & b) / (len(a) + len(b))


def test_query_detects_notices_without_false_positives(spark, sample_dir):
    actual = queries.license_matches(spark, sample_dir).collect()
    assert {
        row.doc_id: {match.license for match in row.licenses} for row in actual
    } == {
        row["doc_id"]: {
            name for notice, name in NOTICES.items() if notice in row["text"]
        }
        for row in read_sample_rows(sample_dir)
    }
    assert {row.license for row in actual} == {None, *NOTICES.values()}


def test_distinguishes_similar_templates():
    texts = [f"{prose(1, 30)}\n{text.upper()}\n{prose(2, 30)}" for _, text in TEMPLATES]
    actual = LicenseScanner(TEMPLATES, 0.85).scan(pa.array(texts)).to_pylist()
    assert [[(m["license"], m["dice"]) for m in matches] for matches in actual] == [
        [(name, 1)] for name, _ in TEMPLATES
    ]


@pytest.mark.parametrize("min_dice", [0.6, 0.85])
def test_pruned_scan_matches_brute_force(min_dice):
    rng = random.Random(0)
    template = prose(0, 14).split()

    def mutate_template():
        words = [
            rng.choice(template + ["x"]) if rng.random() < 0.15 else w for w in template
        ]
        return " ".join(
            rng.choices(template, k=4) + words[rng.randint(0, 4) :] + ["y", "z"]
        )

    texts = [mutate_template() for _ in range(150)]
    actual = (
        LicenseScanner([("own", " ".join(template))], min_dice)
        .scan(pa.array(texts))
        .to_pylist()
    )
    assert any(actual) and not all(actual)
    for text, matches in zip(texts, actual):
        words = text.split()
        max_dice = max(
            dice(words[a:b], template) for b in range(len(words) + 1) for a in range(b)
        )
        assert bool(matches) == (max_dice >= min_dice)
        for match in matches:
            assert match["dice"] == dice(
                extract_terms(text[match["start"] : match["end"]]), template
            )


def test_detects_modified_license_comment_at_end_of_long_text(spark):
    comment = TEMPLATES[0][1].replace("sublicense", "sublicence").replace("\n", "\n * ")
    text = f"😀 All rights\nreserved. {LONG_TEXT}{comment.replace('THE AUTHORS', '“ACME” LTD')}"
    (row,) = with_licenses(create_documents_df(spark, [(1, text)])).collect()
    full_license, notice = row.licenses
    assert full_license.license == "MIT" and 0.95 < full_license.dice < 1
    assert text[full_license.start : full_license.end].startswith(
        "Permission is hereby"
    )
    assert text[notice.start : notice.end] == "All rights\nreserved"


def test_handles_edge_cases(odd_docs, no_docs):
    actual = with_licenses(odd_docs)
    assert actual.columns == [*odd_docs.columns, "licenses"]
    assert [row.licenses for row in actual.collect()] == [[]] * odd_docs.count()
    assert with_licenses(no_docs).collect() == []
