"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from quaywork.llm.shuffles import settle, salted_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to its component's smallest node, `root`.

    Roots are omitted from the output. In each iteration, a node takes its smallest neighbor as its
    parent, relinks its other smaller neighbors to that parent, and links itself to its grandparent
    (pointer jumping). This preserves components, never increases the edge count, and halves path
    lengths until every component is a star.
    """
    node = col("node")
    other = col("other")
    parent = col("parent")
    edges_df = edges_df.filter(node != other).select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        parents_df = settle(
            edges_df.groupBy("node").agg(
                F.min(other).alias("parent"), count("*").alias("edges")
            )
        )
        grandparents_df = parents_df.select(
            node.alias("parent"), parent.alias("grandparent")
        )
        shortcut_df = salted_join(
            parents_df, grandparents_df, "parent", "left", spread_by=node
        ).select(
            node,
            coalesce("grandparent", parent).alias("other"),
            col("grandparent").isNotNull().alias("changed"),
        )
        relinked_df = (
            salted_join(
                edges_df, parents_df, "node", "inner", spread_by=other, uses="edges"
            )
            .filter(other != parent)
            .select(
                other.alias("node"), parent.alias("other"), lit(True).alias("changed")
            )
        )
        edges_df = settle(shortcut_df.unionByName(relinked_df))
        if edges_df.filter("changed").isEmpty():
            return edges_df.select(node, other.alias("root"))
