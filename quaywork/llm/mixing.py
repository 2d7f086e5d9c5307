"""Mix sources according to target weights. DataFrame functions only.

Each source gets a word budget. It contributes as many full epochs as fit, then a random sample of
one more: documents are ordered by a hashed key, and the running total of their sizes is cut off
exactly at the budget, truncating a document if necessary.

The keys are uniformly distributed, so equal key ranges hold equal shares of a source of any size.
Each range is sorted and summed independently, and only the per-range totals are combined.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quaywork.llm.columns import NON_SPACE, SPACE, has_word, text_or_empty, word_count
from quaywork.llm.shuffles import settle, salted_join
from quaywork.sizing import get_shuffle_partitions

RANGES_PER_SHUFFLE_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a mix.

    `weights` maps source names to weights; omitted sources contribute nothing. A list of weights
    is instead assigned round-robin to the sources in name order, with the null source last. The
    total budget is `total_share` times the corpus word count. Each source is capped at `max_epochs`
    times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a recipe needs weights and a share of 0 or more, and an epoch"
            )


def allocate(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, size, source_size, target, taken and source per row. Counts are in words.

    `taken` includes repeats and sums to each source's rounded `target`. Null is treated as a
    regular source. Rows with the same id and text tie, and split the remaining budget evenly,
    rounded down. The result depends on the seed, not on how the rows are partitioned.
    """
    return _compute_allocation(docs, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("epochs") * col("size") + col("extra")).alias("taken"),
        "origin.source",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by `allocate`, once per epoch, with their original ids.

    The document at a source's cutoff is truncated after its last allocated word. Documents without
    words are dropped. Rows only need to be joined to their source's cutoff, so texts are not sorted.
    """
    cutoff_candidate = when(col("extra") > 0, struct("key", "extra", "size"))
    cutoffs = settle(
        _compute_allocation(docs, config)
        .groupBy("origin", "epochs")
        .agg(F.max(cutoff_candidate).alias("cut"), count("*").alias("rows"))
    )
    keyed_docs = docs.filter(has_word(text_or_empty())).select(
        struct("*").alias("row"), _source_join_key(), _sampling_key(config)
    )
    key = col("key")
    cutoff = col("cut")
    text = col("row.text")
    n_copies = col("epochs") + when(key <= cutoff["key"], 1).otherwise(0)
    repeated = (
        salted_join(keyed_docs, cutoffs, "origin", "inner", spread_by=key, uses="rows")
        .filter(n_copies > 0)
        .withColumn("epoch", explode(sequence(lit(1), n_copies)))
    )
    is_truncated = (
        (col("epoch") > col("epochs"))
        & (key == cutoff["key"])
        & (cutoff["extra"] < cutoff["size"])
    )
    prefix_pattern = format_string(
        f"^(?:{SPACE}*+{NON_SPACE}++){{%d}}+", cutoff["extra"]
    )
    output_text = when(is_truncated, regexp_substr(text, prefix_pattern)).otherwise(
        text
    )
    return repeated.select(
        col("row").withField("text", output_text).alias("row")
    ).select("row.*")


def with_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` to a DataFrame with one row of `origin` and `source_size` per source."""
    source_name = col("origin.source")
    if isinstance(config.weights, Mapping):
        weight_cases = (
            when(source_name.eqNullSafe(key), float(w))
            for key, w in config.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        rank = row_number().over(Window.orderBy(source_name.asc_nulls_last())) - 1
        weight = lit([float(w) for w in config.weights])[rank % len(config.weights)]
    weighted = sources.withColumn("weight", weight)

    # Water-filling: assume the preceding sources, which reach their caps sooner, are all capped.
    # The rest then get `level` words per unit of weight. The true level is the maximum of these.
    weight = col("weight")
    size = col("source_size")
    cap = size * config.max_epochs
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    full_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)

    def subtract_preceding(amount: Column, total: Column) -> Column:
        return total - coalesce(F.sum(amount).over(preceding_window), lit(0))

    remaining_words = subtract_preceding(
        cap, total=F.sum(size).over(full_window) * config.total_share
    )
    level = when(
        weight > 0,
        try_divide(
            remaining_words,
            subtract_preceding(weight, total=F.sum(weight).over(full_window)),
        ),
    )
    target = least(cap, weight * coalesce(F.max("level").over(full_window), lit(0.0)))
    return weighted.withColumn("level", level).select(
        "origin", size, target.alias("target")
    )


def _compute_allocation(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row with its source's full `epochs` and its `extra` words in the partial one."""
    doc_sizes = settle(
        docs.select(
            "doc_id",
            _source_join_key(),
            _sampling_key(config),
            word_count(text_or_empty()).alias("size"),
        )
    )
    range_bits = (
        RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(docs)
    ).bit_length()
    with_range = doc_sizes.withColumn("range", shiftright("key", 64 - range_bits))
    range_sizes = settle(
        with_range.groupBy("origin", "range").agg(F.sum("size").alias("range_size"))
    )
    source_sizes = range_sizes.groupBy("origin").agg(
        F.sum("range_size").alias("source_size")
    )

    cumulative_size = F.sum("range_size").over(
        Window.partitionBy("origin").orderBy("range")
    )
    range_starts = range_sizes.withColumn(
        "range_start", cumulative_size - col("range_size")
    ).join(with_source_targets(source_sizes, config), "origin")

    size = col("size")
    source_size = greatest("source_size", lit(1))
    range_window = Window.partitionBy("origin", "range").orderBy("key")
    n_ties = count("*").over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    preceding_words = (
        col("range_start") + F.sum(size).over(range_window) - n_ties * size
    )
    budget = F.round("target").cast("long")
    remaining_budget = greatest(budget % source_size - preceding_words, lit(0))
    return with_range.join(range_starts, ["origin", "range"]).withColumns(
        {
            "epochs": call_function("div", budget, source_size),
            "extra": least(size, call_function("div", remaining_budget, n_ties)),
        }
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("key")
