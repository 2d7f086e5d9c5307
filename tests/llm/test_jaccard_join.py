"""Tests for the similarity join, signature trees and connected components against brute force."""

import random
import string

import numpy as np
import pytest

from quaywork.llm import crosschecks, queries
from quaywork.llm.components import connected_components
from quaywork.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from quaywork.llm.signature_tree import SIGNATURE_BITS, SetSimilarityJoin
from quaywork.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    to_sorted_tuples,
    prose,
    words_of,
)
from tests.support import assert_matches_sql

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_adjacency_list(sets, threshold_pct):
    return [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]


def expected_groups(rows):
    """Return the document ID, shingle count, component ID and link count for each row."""
    word_lists = [
        words_of((row[1] or "").translate(ASCII_LOWERCASE_TABLE)) for row in rows
    ]
    shingle_sets = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1)) if w}
        for w in word_lists
    ]
    adjacency = build_adjacency_list(shingle_sets, 80)
    groups = []
    for start, row in enumerate(rows):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - visited
        component_id = min((rows[node][0] for node in visited), key=id_order)
        groups.append(
            (row[0], len(shingle_sets[start]), component_id, len(adjacency[start]))
        )
    return groups


def generate_near_duplicates():
    """Generate edited copies above and below the threshold, sliding windows and templated pages."""
    rng = random.Random(0)

    def mutate_text(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(["X", "x", "y"])
        return " ".join(words[: len(words) - rng.choice([0, 0, 3, 9, 14])])

    texts = [mutate_text(prose(1, 70), rng.randint(0, 2)) for _ in range(260)]
    texts += [" ".join(prose(2, 300).split()[n : n + 60]) for n in range(0, 200, 5)]
    texts += [f"{prose(3, 50)} {prose(10 + n, n % 14)}" for n in range(70)]
    texts += [prose(100 + n // 2, 1 + n % 9) for n in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_duplicates(spark, sample_dir)
    assert_matches_sql(actual, crosschecks.NEAR_DUPLICATES, sample_dir)


def test_query_counts_links_between_duplicate_ids(spark, tmp_path):
    rows = generate_near_duplicates()[::4] * 2 + [(None, prose(1, 70)), (None, None)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.near_duplicates(spark, str(tmp_path))
    assert actual.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected_groups(rows))


def test_query_handles_empty_table(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.near_duplicates(spark, str(tmp_path)).collect() == []


def test_block_slicing_preserves_components(spark):
    rows = generate_near_duplicates()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = find_similarity_groups(
            create_documents_df(spark, rows, 5), slice_load=6_000
        ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        row[:3] for row in expected_groups(rows)
    )


def test_each_link_is_counted_once(spark):
    rows = generate_near_duplicates() + [(600, ""), (601, None)]
    actual = find_similarity_groups(
        create_documents_df(spark, rows), count_links=True, slice_load=20_000
    )
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected_groups(rows))


@pytest.mark.parametrize("repeated_id", [99, None])
def test_shared_passage_does_not_merge_duplicate_groups_across_partitions(
    spark, repeated_id
):
    text_a, text_b = (f"{prose(1, 60)} {prose(seed, 40)}" for seed in (2, 3))
    prefix = f"{prose(1, 60)} {prose(2, 5)}"
    rows = list(
        enumerate(
            [text_a, text_b, prefix, prose(1, 60), f"{prose(1, 60)} {prose(4, 18)}"] * 8
        )
    )
    rows += [(repeated_id, prose(5, 20)), (repeated_id, f"{text_a} end")]
    actual = find_similarity_groups(create_documents_df(spark, rows, 4)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        row[:3] for row in expected_groups(rows)
    )


def test_handles_edge_cases(odd_docs, no_docs):
    expected = expected_groups(EDGE_CASE_ROWS)
    assert to_sorted_tuples(
        find_similarity_groups(odd_docs).collect()
    ) == to_sorted_tuples(r[:3] for r in expected)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert {row.doc_id for row in deduped_df.collect()} == {
        r[0] for r in expected if r[0] == r[2]
    }
    assert find_similarity_groups(no_docs).collect() == []


@pytest.mark.parametrize("signature_bits", [SIGNATURE_BITS, 0])
@pytest.mark.parametrize("percent", [50, 80, 100])
def test_signature_tree_pairs_match_brute_force(signature_bits, percent):
    rng = random.Random(percent)
    bases = [rng.sample(range(400), rng.randint(5, 90)) for _ in range(12)]
    sets = [
        {t for t in rng.choice(bases) if rng.random() < 0.93} | {-1} for _ in range(150)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    similarity_join = SetSimilarityJoin(
        [np.array(list(tokens)) for tokens in sets], sizes, percent, signature_bits
    )
    indices = np.arange(len(sets))
    actual = sorted(
        pair for a, b in similarity_join.links(indices, indices) for pair in zip(a, b)
    )
    assert actual == [
        (i, j)
        for i, neighbors in enumerate(build_adjacency_list(sets, percent))
        for j in neighbors
    ]


def test_duplicate_tokens_count_once():
    sets = [np.tile(np.arange(start, start + 10), 2) for start in (0, 5, 1)]
    indices = np.arange(len(sets))
    labels = SetSimilarityJoin(sets, np.full(len(sets), 10), 80).components(
        indices, indices
    )
    assert labels.tolist() == [0, 1, 0]


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(shuffled, shuffled[1:]),
        *((n, n + 1) for n in range(1_000, 1_200)),
        (-1, -1),
    ]
    roots = connected_components(spark.createDataFrame(edges, "node long, other long"))
    expected = {n: 0 for n in range(1, 200)} | {n: 1_000 for n in range(1_001, 1_201)}
    assert sorted(map(tuple, roots.collect())) == sorted(expected.items())
