"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed into one set.
2. Shingles are counted over the corpus. Sets with too many unique shingles to match are pruned; the
   others keep a prefix of their rarest shingles (`shingles.find_candidate_sets`).
3. For each prefix shingle, one of the sets containing it is chosen as leader, and sets with the
   same leader form a block. Any two matching sets share a block, and each set is in few blocks.
4. Each block is joined by a dual traversal of signature trees (`signature_tree`). A block too large
   for one task is split into slices, which are first joined with the leader. That connects a large
   cluster of near-duplicates in linear time. Sets not connected to the leader are then compared
   with the other slices, but only those whose size range allows enough overlap: the top level of
   the traversal runs in Spark.
5. Tasks emit spanning edges rather than all pairs, and these are merged into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from quaywork.llm import shingles
from quaywork.llm.batches import as_numpy
from quaywork.llm.columns import original_id, sortable_id, text_or_empty
from quaywork.llm.components import connected_components
from quaywork.llm.shuffles import settle, salted_join
from quaywork.llm.signature_tree import SetSimilarityJoin
from quaywork.sizing import is_broadcastable

# Fixed load that each set adds to a slice, on top of its shingle count.
SET_OVERHEAD = 256
# Slices compared with only a few sets are made smaller by this factor, at negligible cost.
SLICE_SPLIT_FACTOR = 10

NODE_TYPE = "struct<first_id: long, name: long>"
COMPARISON_SCHEMA = f"block long, node {NODE_TYPE}, other {NODE_TYPE}, reaches_leader boolean, links long"


def find_similarity_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
    slice_load: int = 500_000,
) -> DataFrame:
    """Return each row's doc_id, n_shingles and component_id (the smallest id in its component).

    Two documents are linked if the intersection of their `shingles.shingle_sets` is at least
    `min_percent` of the union. A text without words has no links. Rows with a null or repeated id
    are compared like any others.

    `count_links` adds `n_links`, the number of other rows that a row is linked to. This requires
    comparing already connected pairs too, which is quadratic in a cluster of near-duplicates.
    Each task holds two slices of about `slice_load` shingles.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    texts = docs.select(sortable_id().alias("id"), text_or_empty().alias("text"))
    profiles, common_shingles = shingles.profile_shingles(texts, width)
    distinct_sets = settle(
        profiles.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    # Ids are cheaper to shuffle than digests, but can identify the sets only if they are unique.
    ids_are_unique = profiles.groupBy("id").count().filter(col("count") > 1).isEmpty()
    digest_prefix = conv(substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    distinct_sets = distinct_sets.withColumn(
        "name", col("first_id") if ids_are_unique else digest_prefix
    )
    sets = settle(
        shingles.find_candidate_sets(
            texts,
            distinct_sets.drop("digest"),
            common_shingles,
            width=width,
            min_percent=min_percent,
            named_by_id=ids_are_unique,
        )
    )

    members = settle(_assign_blocks(sets))
    if count_links:
        # A pair is counted in its first shared block, whichever shingle assigned it to that block.
        probes = members.withColumn("most_overlap", col("size"))
        assignments = _pair_candidate_slices(probes, members, min_percent, slice_load)
        edges = _compare_slice_pairs(assignments, sets, min_percent, members)
    else:
        edges = _find_spanning_edges(members, sets, min_percent, slice_load)
    roots = connected_components(edges.select("node", "other"))
    set_components = distinct_sets.join(
        roots.select("node.name", col("root.first_id").alias("root")), "name", "left"
    )
    columns = [
        original_id(col("id")).alias("doc_id"),
        col("size").alias("n_shingles"),
        original_id(coalesce("root", "first_id", "id")).alias("component_id"),
    ]
    if count_links:
        link_counts = edges.groupBy("node.name").agg(F.sum("links").alias("links"))
        set_components = set_components.join(link_counts, "name", "left")
        num_duplicates = coalesce(col("copies") - 1, lit(0))
        columns.append((num_duplicates + coalesce("links", lit(0))).alias("n_links"))
    else:
        set_components = set_components.filter((col("copies") > 1) | isnotnull("root"))
    set_components = settle(set_components.drop("size"))
    joined_df = salted_join(
        profiles, set_components, "digest", "left", spread_by=col("id"), uses="copies"
    )
    return joined_df.select(columns)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_similarity_groups`.

    Rows are matched on id: rows sharing an id are all kept if any of them is the first of its
    group. Null ids are treated as equal.
    """
    is_first = col("doc_id").eqNullSafe(col("component_id"))
    keep_flags = (
        find_similarity_groups(docs, **options)
        .groupBy(sortable_id().alias("id"))
        .agg(bool_or(is_first).alias("stays"))
    )
    drop_ids = settle(keep_flags.filter(~col("stays")).select("id"))
    # Use a hash join to avoid sorting the texts.
    build_side = (
        broadcast(drop_ids)
        if is_broadcastable(drop_ids)
        else drop_ids.hint("shuffle_hash")
    )
    keyed_df = docs.select(struct("*").alias("row"), sortable_id().alias("id"))
    return keyed_df.join(build_side, "id", "left_anti").select("row.*")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Return one row per block member: `block` (the leader's name), `name` and `size`.

    A link is found in the block of the rarest shingle that its two sets share. `most_overlap`
    therefore counts a member's shingles starting from the one that assigned it to the block.
    """
    num_shared = (length("shingles") / 8).cast("long")
    # The set with the lowest fraction of unique shingles is likely the original of the others.
    leader_rank = struct(-num_shared / col("size"), xxhash64("name"), "name").alias(
        "standing"
    )
    postings = sets.select(
        "name", "size", leader_rank, num_shared.alias("shared"), "prefix"
    ).select(
        "name",
        "size",
        "standing",
        "shared",
        posexplode("prefix").alias("place", "shingle"),
    )
    leaders = postings.groupBy("shingle").agg(
        F.min("standing")["name"].alias("block"), count("*").alias("holders")
    )
    leaders = settle(leaders.filter(col("holders") > 1))
    return (
        salted_join(
            postings, leaders, "shingle", "inner", spread_by=col("name"), uses="holders"
        )
        .groupBy("block", "name", "size")
        .agg(F.max(col("shared") - col("place")).alias("most_overlap"))
    )


def _find_spanning_edges(
    members: DataFrame, sets: DataFrame, min_percent: int, slice_load: int
) -> DataFrame:
    """Return enough edges to connect all linked sets covered by the blocks."""
    name = col("name")
    num_slices = coalesce("slices", lit(1))
    blocks = members.groupBy("block").agg(
        least(
            ceil(F.sum(_set_load()) * SLICE_SPLIT_FACTOR / slice_load), count("*")
        ).alias("slices"),
        count("*").alias("members"),
    )
    large_blocks = settle(blocks.filter(col("slices") > 1))

    def join_large_blocks(df: DataFrame, how: str) -> DataFrame:
        return salted_join(
            df, large_blocks, "block", how, spread_by=name, uses="members"
        )

    hashed_slice = array(pmod(xxhash64("block", name), num_slices))
    slice_ids = when(name == col("block"), sequence(lit(0), num_slices - 1)).otherwise(
        hashed_slice
    )
    sliced_df = join_large_blocks(members, "left").withColumn(
        "slice", explode(slice_ids)
    )
    both_sides = lit(True).alias("left"), lit(True).alias("right")
    assignments = sliced_df.select(
        _slice_pair_key(col("slice"), col("slice")), name, *both_sides
    )
    edges = _compare_slice_pairs(assignments, sets, min_percent)
    if large_blocks.isEmpty():
        return edges

    disconnected = edges.filter(~col("reaches_leader")).select("block", "node.name")
    large_block_members = join_large_blocks(members, "inner").select(members.columns)
    probes = large_block_members.join(disconnected, ["block", "name"], "left_semi")
    assignments = settle(
        _pair_candidate_slices(probes, large_block_members, min_percent, slice_load)
    )
    return (
        edges
        if assignments.isEmpty()
        else edges.union(_compare_slice_pairs(assignments, sets, min_percent))
    )


def _pair_candidate_slices(
    probes: DataFrame, members: DataFrame, min_percent: int, slice_load: int
) -> DataFrame:
    """Assign each probe to slice pairs with the members of its block small enough to match it.

    Members are sliced by ascending size, and probes by descending maximum matching size. Each
    therefore needs to be compared with only a prefix of the other side's slices.
    """
    is_probe = col("left")
    level_size = col("level.size")
    max_match_size = floor(
        col("most_overlap") * (100 + min_percent) / min_percent
    ) - col("size")

    def tag_side(df: DataFrame, size: Column, *, left: bool) -> DataFrame:
        level_key = struct("block", size.alias("size")).alias("level")
        load = _set_load().alias("load")
        is_left = lit(left).alias("left")
        return df.select("block", level_key, "name", load, is_left)

    def cumulative_sum(load_col: str, order: Column) -> Column:
        return F.sum(load_col).over(Window.partitionBy("level.block").orderBy(order))

    tagged_df = tag_side(probes, max_match_size, left=True).union(
        tag_side(members, col("size"), left=False)
    )
    levels = tagged_df.groupBy("level").agg(
        F.sum(when(is_probe, col("load"))).alias("probe_load"),
        F.sum(when(~is_probe, col("load"))).alias("member_load"),
        count("*").alias("rows"),
    )
    # Probes are replicated to every member slice, so a slice can be as small as their total load.
    total_probe_load = F.sum("probe_load").over(Window.partitionBy("level.block"))
    step = least(
        greatest(total_probe_load, lit(slice_load // SLICE_SPLIT_FACTOR)),
        lit(slice_load),
    )
    levels = levels.withColumns(
        {
            "probes": cumulative_sum("probe_load", level_size.desc()),
            "members": cumulative_sum("member_load", level_size),
            "step": step,
        }
    )
    candidate_levels = settle(levels.dropna(subset=["probes", "members"]))

    def get_slice_id(end_col: str, offset: Column | int = 0) -> Column:
        return floor(
            (col(end_col) - 1 - offset)
            / (slice_load if end_col == "probes" else col("step"))
        )

    last_opposite_id = when(is_probe, get_slice_id("members")).otherwise(
        get_slice_id("probes")
    )
    opposite_id = explode(sequence(lit(0), last_opposite_id))
    salt = xxhash64("name")
    probe_key = _slice_pair_key(
        get_slice_id("probes", pmod(salt, "probe_load")), col("opposite")
    )
    member_key = _slice_pair_key(
        col("opposite"), get_slice_id("members", pmod(salt, "member_load"))
    )
    pair_key = when(is_probe, probe_key).otherwise(member_key).alias("meeting")
    return (
        salted_join(
            tagged_df,
            candidate_levels,
            "level",
            "inner",
            spread_by=col("name"),
            uses="rows",
        )
        .withColumn("opposite", opposite_id)
        .select(pair_key, "name", "left", (~is_probe).alias("right"))
    )


def _set_load() -> Column:
    return col("size") + SET_OVERHEAD


def _slice_pair_key(left_slice: Column, right_slice: Column) -> Column:
    return struct("block", left_slice.alias("left"), right_slice.alias("right")).alias(
        "meeting"
    )


def _compare_slice_pairs(
    assignments: DataFrame,
    sets: DataFrame,
    min_percent: int,
    members: DataFrame | None = None,
) -> DataFrame:
    """Join each slice pair (`meeting`), emitting an edge from each set to its local component root.

    If the blocks' `members` are given, also count each set's `links` attributed to this block.
    """

    def join_slice_pair(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("first_id", "ascending"), ("name", "ascending")])
        block = key[0]["block"].as_py()
        names = as_numpy(group["name"])
        shingle_sets = [
            np.frombuffer(raw, np.int64) for raw in group["shingles"].to_pylist()
        ]
        similarity_join = SetSimilarityJoin(
            shingle_sets, as_numpy(group["size"]), min_percent
        )
        sides = [np.flatnonzero(as_numpy(group[side])) for side in ("left", "right")]
        labels = similarity_join.components(*sides)
        link_counts = np.zeros(len(group), np.int64)
        if "blocks" in group.column_names:
            earlier_masks = _earlier_block_masks(group["blocks"], block)
            copies = as_numpy(group["copies"])
            for a, b in similarity_join.links(*sides):
                # Count a pair that shares several blocks only in the first of them.
                should_count = (names[a] != names[b]) & (
                    earlier_masks[a] & earlier_masks[b] == 0
                )
                np.add.at(link_counts, a[should_count], copies[b[should_count]])
        nodes = group.select(["first_id", "name"]).to_struct_array()
        return pa.table(
            {
                "block": np.full(len(group), block),
                "node": nodes,
                "other": nodes.take(labels),
                "reaches_leader": np.isin(labels, labels[names == block]),
                "links": link_counts,
            }
        )

    sets = sets.drop("prefix")
    if members is not None:
        sets = sets.join(
            members.groupBy("name").agg(array_agg("block").alias("blocks")), "name"
        )
    return settle(
        assignments.join(sets, "name")
        .groupBy("meeting")
        .applyInArrow(join_slice_pair, COMPARISON_SCHEMA)
    )


def _earlier_block_masks(blocks: pa.ChunkedArray, block: int) -> np.ndarray:
    """Return a bitmask (a Python integer) for each set, marking its blocks that precede `block`."""
    bit_index: dict[int, int] = {}
    masks = [
        sum(
            1 << bit_index.setdefault(other, len(bit_index))
            for other in set_blocks
            if other < block
        )
        for set_blocks in blocks.to_pylist()
    ]
    return np.array(masks, object)
