"""Deduplicate repeated runs of lines using winnowing. DataFrame functions only.

A run of consecutive lines is *long* if it has at least `min_lines` lines or `min_words` words. A
line is removed if and only if it is in a long run that also starts at an earlier position: in a
document with a smaller id, or earlier in the same document. The first occurrence of every line is
therefore kept, as is a short line, such as a heading, that repeats on its own.

`min_documents` adds a second rule, for boilerplate: if a line appears in at least that many
documents, by an exact count over the corpus, all its later occurrences are removed regardless of
length. Repeated runs are detected as follows:

1. The shortest long run starting at each line is a window, and the window's minimum line hash is a
   fingerprint. Two copies of a long run contain the same window, so they are guaranteed to share a
   fingerprint (Schleimer, Wilkerson and Aiken, 2003).
2. Each occurrence of a fingerprint is joined only to its first occurrence, avoiding an all-pairs
   join.
3. The match is extended in both directions while the lines are equal. Each occurrence carries the
   hashes of its neighbouring lines, so this needs no text, and the matches of a longer run overlap.
4. Occurrences that diverge from the first may still match each other. A second pass matches them
   on the extensions that the first occurrence does not share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_size,
    bit_or,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    get,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quaywork.llm.columns import SPACE, has_word, once, sortable_id, text_or_empty
from quaywork.llm.shuffles import settle, salted_join

TRIM_CHARS = " \t\x0b\x0c\r"
# Maximum size, in 64-bit cells, of the broadcast bitmap of documents with lines to remove.
# Does not affect results.
BITMAP_CELLS = 1 << 19


def remove_repeated_runs(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove repeated runs from the documents, dropping any document that loses all its words."""
    cleaned = _clean_documents(docs, min_lines, min_words, min_documents)
    retained = cleaned.filter((size("removed") == 0) | has_word(col("text")))
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def repeated_run_report(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    min_words: int = 50,
    min_documents: int | None = None,
) -> DataFrame:
    """Return doc_id, n_lines, n_removed_lines, removed and the remaining text for every row.

    `removed` lists the removed line ranges as zero-based, end-exclusive (start, end) pairs. Lines
    are split on `\\n` and trimmed before comparison. Blank lines neither count towards nor break a
    run, and are removed if they fall inside a removed run. A null text stays null. Rows with the
    same id and text are treated as one document and get the same result.
    """
    run_lengths = transform("removed", lambda run: run["end"] - run["start"])
    return _clean_documents(
        docs.select("doc_id", "text"), min_lines, min_words, min_documents
    ).select(
        "row.doc_id",
        coalesce(array_size(split("row.text", "\n")), lit(0))
        .cast("long")
        .alias("n_lines"),
        _array_sum(run_lengths).cast("long").alias("n_removed_lines"),
        "removed",
        "text",
    )


def winnow_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per window minimum: `fingerprint`, position (`place`) and context (`around`).

    `around` has `min_lines - 1` lines on either side, with nulls past the document boundaries.
    """
    radius = min_lines - 1

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return once(
            btrim(line, lit(TRIM_CHARS)),
            lambda trimmed: when(
                trimmed != "",
                struct(
                    xxhash64(trimmed).alias("hash"),
                    size(split(trimmed, f"{SPACE}+", min_words)).alias("words"),
                    line_number.alias("number"),
                ),
            ),
        )

    def find_min_hash_position(window: Column) -> Column:
        """Return the 1-based position of the minimum hash in the window's shortest long prefix."""
        lengths = F.filter(
            sequence(lit(1), size(window)),
            lambda length: _is_long_run(
                F.slice(window, 1, length), min_lines, min_words
            ),
        )
        return once(
            F.slice(window["hash"], 1, get(lengths, 0)),
            lambda hashes: array_position(hashes, array_min(hashes)).cast("int"),
        )

    def build_contexts(lines: Column) -> Column:
        minima = transform(
            lines,
            lambda _, i: i + find_min_hash_position(F.slice(lines, i + 1, min_lines)),
        )
        return transform(
            array_distinct(array_compact(minima)),
            lambda pos: array(
                *(get(lines, pos - 1 + offset) for offset in range(-radius, radius + 1))
            ),
        )

    lines = array_compact(transform(split(text_or_empty(), "\n"), build_line_struct))
    doc_minima = docs.select(
        _document_key().alias("doc"), once(lines, build_contexts).alias("minima")
    )
    # explode_outer stops the optimizer from evaluating the array a second time for a size filter.
    occurrences = doc_minima.select("doc", explode_outer("minima").alias("around"))
    centre_line = col("around")[radius]
    return occurrences.filter(col("around").isNotNull()).select(
        centre_line["hash"].alias("fingerprint"),
        struct("doc", centre_line["number"].alias("line")).alias("place"),
        "around",
    )


def find_repeated_runs(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return long runs that also occur earlier, as `doc`, `start` and `end`. Runs may overlap."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("a run needs at least one line and one word")
    radius = min_lines - 1
    context = col("around")

    def count_matching_lines(direction: int) -> Column:
        """Count the consecutive lines in one direction that match the first occurrence."""
        count = lit(radius)
        for distance in range(radius, 0, -1):
            index = radius + direction * distance
            count = when(
                context[index]["hash"] == col("first.hashes")[index], count
            ).otherwise(distance - 1)
        return count

    def slice_context(up: Column | int, down: Column | int) -> Column:
        return F.slice(context, radius + 1 - up, up + down + 1)

    def select_long_runs(df: DataFrame) -> DataFrame:
        return df.filter(_is_long_run(col("run"), min_lines, min_words)).select(
            xxhash64("run.hash").alias("content"),
            struct("place.doc", array_min("run.number").alias("line")).alias("place"),
            (array_max("run.number") + 1).alias("end"),
        )

    occurrences = settle(winnow_fingerprints(docs, min_lines, min_words))
    duplicates = _find_later_occurrences(
        occurrences, "fingerprint", context["hash"].alias("hashes")
    )
    matches = settle(
        duplicates.select(
            "place",
            "around",
            count_matching_lines(-1).alias("up"),
            count_matching_lines(1).alias("down"),
        )
    )
    first_pass_runs = select_long_runs(
        matches.withColumn("run", slice_context(col("up"), col("down")))
    )

    extensions = [
        when(
            ((col("up") < up) | (col("down") < down))
            & context[radius - up].isNotNull()
            & context[radius + down].isNotNull(),
            slice_context(up, down),
        )
        for up in range(radius + 1)
        for down in range(radius + 1 - up)
    ]
    divergent_runs = matches.withColumn(
        "run", explode(array_compact(array(*extensions)))
    )
    second_pass_runs = _find_later_occurrences(
        settle(select_long_runs(divergent_runs)), "content"
    )
    return first_pass_runs.unionByName(
        second_pass_runs.select(first_pass_runs.columns)
    ).select("place.doc", col("place.line").alias("start"), "end")


def find_boilerplate_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return repeats of lines in at least `min_documents` documents, as `doc`, `start`, `end`."""
    if min_documents < 1:
        raise ValueError("boilerplate needs at least one document")
    position = col("place")
    trimmed = btrim("text", lit(TRIM_CHARS))
    lines = settle(
        docs.select(
            _document_key().alias("doc"), split(text_or_empty(), "\n").alias("lines")
        )
        .select("doc", posexplode_outer("lines").alias("line", "text"))
        .filter(trimmed != "")
        .select(xxhash64(trimmed).alias("hash"), struct("doc", "line").alias("place"))
    )
    line_stats = lines.groupBy("hash").agg(
        F.min(position).alias("first"),
        F.count("*").alias("positions"),
        count_distinct("place.doc").alias("documents"),
    )
    boilerplate = settle(line_stats.filter(col("documents") >= min_documents))
    occurrences = salted_join(
        lines, boilerplate, "hash", "inner", spread_by=position, uses="positions"
    )
    return occurrences.filter(position > col("first")).select(
        "place.doc",
        position["line"].alias("start"),
        (position["line"] + 1).alias("end"),
    )


def _find_later_occurrences(
    occurrences: DataFrame, key: str, *extra_cols: Column
) -> DataFrame:
    """Return all but each key's first occurrence, whose position and `extra_cols` go in `first`."""
    first_occurrences = occurrences.groupBy(key).agg(
        F.min(struct("place", *extra_cols)).alias("first"),
        F.count("*").alias("positions"),
    )
    duplicate_keys = settle(first_occurrences.filter(col("positions") > 1))
    joined = salted_join(
        occurrences,
        duplicate_keys,
        key,
        "inner",
        spread_by=col("place"),
        uses="positions",
    )
    return joined.filter(col("place") > col("first.place"))


def _clean_documents(
    docs: DataFrame, min_lines: int, min_words: int, min_documents: int | None
) -> DataFrame:
    """Return each input `row` as a struct, with its `removed` line ranges and remaining `text`."""
    runs = find_repeated_runs(docs, min_lines, min_words)
    if min_documents is not None:
        runs = runs.unionByName(find_boilerplate_lines(docs, min_documents))
    removal_ranges = settle(
        runs.groupBy("doc").agg(
            _merge_ranges(collect_set(struct("start", "end"))).alias("removed")
        )
    )
    keyed_docs = docs.select(struct("*").alias("row"), _document_key().alias("doc"))
    text = col("row.text")
    removed = col("removed")
    return _join_removal_ranges(keyed_docs, removal_ranges).select(
        "row",
        coalesce(removed, array()).alias("removed"),
        when(removed.isNull(), text)
        .otherwise(_remove_line_ranges(text, removed))
        .alias("text"),
    )


def _join_removal_ranges(docs: DataFrame, removal_ranges: DataFrame) -> DataFrame:
    """Left join on `doc`, shuffling only the documents that may have lines to remove.

    `removal_ranges` grows with the corpus, so only a bitmap of its document hashes is broadcast.
    """
    doc_hash = xxhash64("doc")
    cell = pmod(shiftright(doc_hash, 6), lit(BITMAP_CELLS)).alias("cell")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), doc_hash.bitwiseAND(63).cast("int")
    )
    bitmap = removal_ranges.groupBy(cell).agg(bit_or(bit_mask).alias("bits"))
    with_bitmap = docs.select("*", cell).join(broadcast(bitmap), "cell", "left")
    is_candidate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    candidates, unaffected = (
        with_bitmap.filter(cond).select(docs.columns)
        for cond in (is_candidate, ~is_candidate)
    )
    # A shuffle hash join built on the small side avoids sorting the texts.
    joined = candidates.join(removal_ranges.hint("shuffle_hash"), "doc", "left")
    return joined.unionByName(unaffected, allowMissingColumns=True)


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping ranges and return them sorted."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = array(sort_array(ranges["start"]), sort_array(ranges["end"]))
    return once(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove line ranges from a text. The ranges must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], size(lines))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    return once(split(text, "\n"), join_remaining_lines)


def _document_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    return struct(sortable_id().alias("id"), F.hash(text_or_empty()).alias("variant"))


def _is_long_run(run: Column, min_lines: int, min_words: int) -> Column:
    return (size(run) >= min_lines) | (_array_sum(run["words"]) >= min_words)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)
