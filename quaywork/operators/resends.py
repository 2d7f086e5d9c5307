"""Detect redelivered files before they are appended and create duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    conv,
    count,
    lit,
    md5,
    struct,
    substring,
    unhex,
    xxhash64,
)

from quaywork.operators import skew
from quaywork.workspace import materialize


def find_duplicate_files(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's `line_count` and `copy_of`, the first file with identical content.

    `lines` must have `line_no`, `line_text` and the `file_key` columns, which also order the files.
    `copy_of` is a struct of the file key, or null if no earlier file has the same lines in the same
    order.

    No file is ever collected in one place. An order-independent sum of line hashes rules out most
    files without shuffling lines. The rest are compared by a 120-bit digest of their indexed lines.
    """
    checksum = F.sum(xxhash64("line_text").cast("decimal(20,0)")).alias("bag")
    files = materialize(
        lines.groupBy(*file_key).agg(count(lit(1)).alias("line_count"), checksum)
    )
    match_keys = ["line_count", "bag"]
    collisions = (
        files.groupBy(*match_keys).count().filter(col("count") > 1).drop("count")
    )
    candidates = materialize(
        skew.join_lookup(files, collisions, match_keys, "left_semi").select(*file_key)
    )

    line_digests = materialize(
        skew.join_lookup(lines, candidates, file_key, "left_semi").select(
            *file_key, "line_no", unhex(md5("line_text")).alias("digest")
        )
    )
    indexed = skew.with_row_index(
        line_digests, file_key, "line_no", "position"
    ).withColumn(
        "digest", md5(concat("digest", col("position").cast("string").cast("binary")))
    )
    halves = (
        conv(substring("digest", start, 15), 16, 10).cast("long") for start in (1, 17)
    )
    file_digests = indexed.groupBy(*file_key).agg(
        array(*map(bit_xor, halves)).alias("content")
    )

    file_id = struct(*file_key)
    duplicates = skew.with_group_totals(
        materialize(file_digests),
        ["content"],
        spread_by=file_key,
        copy_of=(F.min, file_id),
    ).filter(col("copy_of") != file_id)
    return files.drop("bag").join(duplicates.drop("content"), list(file_key), "left")
