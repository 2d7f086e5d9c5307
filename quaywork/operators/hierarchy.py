"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer doubling: each iteration points every node at its ancestor's ancestor,
so a chain of n edges takes about log2(n) joins. Each iteration keeps one row per node, rather than
all node-ancestor pairs, and is materialized to shared storage so that losing an executor only
requires recomputing part of one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from quaywork.operators.skew import join_lookup
from quaywork.workspace import materialize


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's `root` and its `depth` from that root. `key` must be unique.

    A node with a null or unknown parent is a root. Nodes whose path leads to a cycle are excluded.
    """
    parent_lookup = nodes.select(col(key).alias("parent"), col(key).alias("known"))
    edges = nodes.select(col(key).alias("node"), col(parent).alias("parent"))
    edges = join_lookup(edges, parent_lookup, ["parent"], "left")
    is_root = col("known").isNull()
    state = edges.select(
        "node",
        coalesce("known", "node").alias("up"),
        when(is_root, 0).otherwise(1).alias("depth"),
        is_root.alias("done"),
    )
    resolved, prev_pending_count = None, None
    while True:
        state, (pending_count,) = _materialize_and_count(state, ~col("done"))
        newly_resolved = state.filter("done")
        pending = state.filter(~col("done"))
        resolved = (
            newly_resolved if resolved is None else resolved.unionByName(newly_resolved)
        )
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if pending_count in (0, prev_pending_count):
            return resolved.select(
                col("node").alias(key), col("up").alias("root"), "depth"
            )
        ancestors = resolved.unionByName(pending).toDF(
            "up", "next_up", "further", "next_done"
        )
        state = join_lookup(pending, ancestors, ["up"], "inner").select(
            "node",
            col("next_up").alias("up"),
            (col("depth") + col("further")).alias("depth"),
            col("next_done").alias("done"),
        )
        prev_pending_count = pending_count


def roll_up(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` over each node and all its descendants. `key` must be unique.

    A null or unknown parent ends a path. Nodes in a cycle are descendants of one another, and each
    is counted once. A sum is null if all its values are null.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    node = col(key).alias("node")
    base = materialize(nodes.select(node, col(parent).alias("up"), *measures))

    # `up` is the ancestor `hops` edges away. The sums include descendants fewer than `hops` edges
    # away, and `least` is the minimum key on the path to that ancestor.
    state = base.withColumn("least", col("node"))
    hops = 1
    prev_n_reached = None
    while True:
        active = state.filter(isnotnull("up"))
        finished = state.filter(isnull("up"))
        ancestors = state.select("node", "up", "least").toDF(
            "up", "next_up", "next_least"
        )
        advanced = join_lookup(active, ancestors, ["up"], "left").select(
            "node",
            col("next_up").alias("up"),
            least("least", "next_least").alias("least"),
            *measures,
        )
        messages = active.select(
            col("up").alias("node"), lit(True).alias("reached"), *measures
        )
        merged = (
            advanced.unionByName(finished.drop("reached"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("up", "least", "reached")), *sums
            )
            .filter(isnotnull("least"))
        )
        state, (n_active, n_reached) = _materialize_and_count(
            merged, isnotnull("up"), col("reached")
        )
        hops *= 2
        if n_active == 0:
            return state.select(col("node").alias(key), *measures)
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes in cycles.
        if n_reached == prev_n_reached and hops >= n_reached:
            break
        prev_n_reached = n_reached

    # Sums within cycles are overcounted. Replace them with the total of all nodes that lead into
    # each cycle, identifying the cycle by its minimum key.
    cycles = state.filter("reached").select("node", col("least").alias("cycle"))
    members = state.filter(isnotnull("up")).select("node", "up")
    members = join_lookup(
        members, cycles.withColumnRenamed("node", "up"), ["up"], "inner"
    )
    totals = members.join(base.drop("up"), "node").groupBy("cycle").agg(*sums)
    cyclic_sums = join_lookup(cycles, totals, ["cycle"], "inner").select(
        "node", *measures
    )
    acyclic_sums = state.filter(isnull("reached")).select("node", *measures)
    return acyclic_sums.unionByName(cyclic_sums).withColumnRenamed("node", key)


def _materialize_and_count(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and count the rows matching each condition in the same pass."""
    observation = Observation()
    counts = {
        f"count_{i}": count_if(condition) for i, condition in enumerate(conditions)
    }
    result = materialize(
        df.observe(observation, *(count.alias(name) for name, count in counts.items()))
    )
    return result, [observation.get[name] for name in counts]
