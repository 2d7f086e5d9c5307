"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "key",
        "doc",
        "size",
        "origin",
        "removed",
        "cut",
        "epochs",
        "rows",
        "name",
    ),
    *("group", "count", "kept", "_slice", "start", "address", "payload", "odd.name"),
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, num_words: int) -> str:
    """Generate random lowercase words with no repeated 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


LONG_TEXT = "\n".join(prose(line, 12) for line in range(15_000))

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (4, "One", "b"),
    (5, "one", None),
    (6, "ÄÖ ß 字 😀   \x00 x\u0085y", "b"),
    (7, prose(-7, 80), "a"),
    (7, prose(-7, 80), "a"),
    (8, prose(-7, 80).replace(" ", "  "), "B"),
    (9, prose(100_009, 60), "b"),
    (9, prose(100_010, 70), "a"),
    (None, prose(100_010, 70), "a"),
    (None, prose(100_011, 30), None),
    (None, None, None),
    (-(2**63), prose(100_009, 60), "b"),
    (10, LONG_TEXT, "b"),
    (11, "x" * 300_000 + "@ " + "7" * 100_000, "a"),
]
