"""Tests for source mixing against iteratively computed reference targets."""

from collections import Counter

import pytest

from quaywork.llm import queries
from quaywork.llm.mixing import MixConfig, allocate, mix
from quaywork.session import changed_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    prose,
    read_sample_rows,
    words_of,
)

SKEWED_SOURCE_ROWS = [
    (n, prose(n, n % 40), "hot" if n % 3 == 0 else f"s{n % 7}") for n in range(900)
]


def expected_targets(rows, config):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: config.weights[n % len(config.weights)] for n, name in enumerate(names)
    }
    capped_targets, word_budget = {}, config.total_share * sizes.total()
    while uncapped := [name for name in names if name not in capped_targets]:
        words_per_weight = (word_budget - sum(capped_targets.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = [
            name
            for name in uncapped
            if words_per_weight * weights[name] > config.max_epochs * sizes[name]
        ]
        if not over_cap:
            return sizes, capped_targets | {
                name: words_per_weight * weights[name] for name in uncapped
            }
        capped_targets |= {name: config.max_epochs * sizes[name] for name in over_cap}
    return sizes, capped_targets


def assert_allocation(actual, rows, config, shortfall=0):
    sizes, targets = expected_targets(rows, config)
    assert to_sorted_tuples(
        (row.doc_id, row.size) for row in actual
    ) == to_sorted_tuples((doc_id, len(words_of(text))) for doc_id, text, _ in rows)
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            0 <= row.taken <= config.max_epochs * row.size for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5 + shortfall
        assert (
            len({row.doc_id for row in source_rows if row.taken % max(row.size, 1)})
            <= 1
        )


def test_query_meets_all_source_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir)
    ]
    assert_allocation(
        queries.source_mix(spark, sample_dir).collect(), rows, queries.MIX_CONFIG
    )


@pytest.mark.parametrize("total_share", [0.3, 1.9, 5])
def test_redistributes_excess_budget_from_capped_sources(spark, total_share):
    config = MixConfig((1, 9, 4), total_share)
    assert_allocation(
        allocate(create_documents_df(spark, SKEWED_SOURCE_ROWS), config).collect(),
        SKEWED_SOURCE_ROWS,
        config,
    )


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    config = MixConfig({"hot": 1, "s1": 1, "s2": 5}, total_share=0.6, max_epochs=3)
    allocations = allocate(
        create_documents_df(spark, SKEWED_SOURCE_ROWS), config
    ).collect()
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, settings):
        mixed = mix(
            create_documents_df(spark, SKEWED_SOURCE_ROWS[::-1], 7), config
        ).collect()
    word_counts = Counter(row.doc_id for row in mixed for _ in words_of(row.text))
    assert word_counts == {row.doc_id: row.taken for row in allocations if row.taken}
    assert {row.source for row in mixed} == {"hot", "s1", "s2"}
    assert all(SKEWED_SOURCE_ROWS[row.doc_id][1].startswith(row.text) for row in mixed)


def test_handles_edge_cases(odd_docs, no_docs):
    allocations = allocate(odd_docs, queries.MIX_CONFIG).collect()
    assert_allocation(allocations, EDGE_CASE_ROWS, queries.MIX_CONFIG, shortfall=1)
    mixed_df = mix(odd_docs, queries.MIX_CONFIG)
    assert mixed_df.columns == odd_docs.columns
    assert sum(len(words_of(row.text)) for row in mixed_df.collect()) == sum(
        r.taken for r in allocations
    )
    assert (
        allocate(no_docs, queries.MIX_CONFIG).isEmpty()
        and mix(no_docs, queries.MIX_CONFIG).isEmpty()
    )
