"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns, so a stage can be rerun from its materialized input.
See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quaywork.llm import jaccard_join, line_dedup, mixing, packing, quality
from quaywork.llm.queries import BOILERPLATE_MIN_DOCUMENTS, MIX_CONFIG
from quaywork.llm.shuffles import settle
from quaywork.sources.parquet import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or the tree model trained on `labels`."""
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.filter_by_quality(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences and boilerplate, then drop documents with no words left."""
    return _refresh_n_chars(
        line_dedup.remove_repeated_runs(docs, min_documents=BOILERPLATE_MIN_DOCUMENTS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated documents keep their IDs."""
    return _refresh_n_chars(mixing.mix(docs, MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks with token IDs and sequence assignments."""
    return packing.pack(docs, packing.default_tokenizer_file())


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir))
    return docs


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
