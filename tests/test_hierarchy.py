"""Test the pointer-doubling hierarchy operators against a brute-force ancestor traversal."""

import random

import pytest

from quaywork.operators.hierarchy import roll_up, find_roots
from tests.support import collect_sorted_tuples


def generate_parent_links(seed):
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


HIERARCHY_CASES = {
    "nothing": {},
    "roots": {1: None, 2: 999},
    "chain": {node: node - 1 for node in range(130)},
    "ring_with_a_tail": {node: (node + 1) % 17 for node in range(17)}
    | {node: node - 1 for node in range(17, 50)},
    "ring_beside_a_chain": {0: 1, 1: 0} | {node: node - 1 for node in range(10, 42)},
    "random": generate_parent_links(1),
}


def get_ancestor_path(node, links):
    path = [node]
    while links[path[-1]] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize("links", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_find_roots_matches_brute_force(spark, links):
    nodes_df = spark.createDataFrame(list(links.items()), "id INT, parent INT")
    paths = [get_ancestor_path(node, links) for node in sorted(links)]
    rooted_paths = [path for path in paths if links[path[-1]] not in links]
    expected = [(path[0], path[-1], len(path) - 1) for path in rooted_paths]
    assert collect_sorted_tuples(find_roots(nodes_df, "id", "parent")) == expected


@pytest.mark.parametrize("links", HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def test_roll_up_matches_brute_force(spark, links):
    amounts = {node: node**2 if node % 3 else None for node in links}
    rows = [(node, parent, 1, amounts[node]) for node, parent in links.items()]
    nodes_df = spark.createDataFrame(rows, "id INT, parent INT, nodes INT, amount INT")
    expected = []
    for ancestor in sorted(links):
        subtree_amounts = [
            amounts[node]
            for node in links
            if ancestor in get_ancestor_path(node, links)
        ]
        non_null_amounts = [amount for amount in subtree_amounts if amount is not None]
        expected.append(
            (
                ancestor,
                len(subtree_amounts),
                sum(non_null_amounts) if non_null_amounts else None,
            )
        )
    assert (
        collect_sorted_tuples(roll_up(nodes_df, "id", "parent", ["nodes", "amount"]))
        == expected
    )
