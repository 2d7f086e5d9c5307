"""Jobs that run each operator on a data directory with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from quaywork import filesystem
from quaywork.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    licenses,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    warc,
)
from quaywork.llm.pii_examples import bootstrap_examples
from quaywork.llm.pii_patterns import PATTERNS
from quaywork.sources.parquet import read_table
from quaywork.workspace import get_shared_root

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
# Minimum document frequency for a line to be boilerplate. Two may share a short line by chance.
BOILERPLATE_MIN_DOCUMENTS = 3
# Placeholder, since the pages table has no fetch timestamp.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_dedup.find_duplicate_groups(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("long")

    docs = _read_documents(spark, data_dir)
    tagged_docs = pii.with_personal_data(docs, pii.fit_tagger(bootstrap_examples(docs)))
    matches = F.filter("personal_data", lambda span: span["by_pattern"])
    return tagged_docs.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated line runs and boilerplate from each document, and report their positions."""
    docs = _read_documents(spark, data_dir)
    return line_dedup.repeated_run_report(docs, min_documents=BOILERPLATE_MIN_DOCUMENTS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return mixing.allocate(_read_documents(spark, data_dir), MIX_CONFIG)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license (null if none) and all its license passages."""
    best_match = get("licenses", 0)
    return licenses.with_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on `labels` and return each document's statistics and prediction."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).select("doc_id", "quality.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's languages. A third are held out of training to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = _read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language_id.fit_language_model(docs.filter(~col("held_out")))
    return language_id.with_language(docs, model).select(
        "doc_id", "held_out", "language.*"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in its packed sequence and its token id checksum."""
    chunks = packing.pack(
        _read_documents(spark, data_dir), packing.default_tokenizer_file()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and number of similarity links."""
    return jaccard_join.find_similarity_groups(
        _read_documents(spark, data_dir), count_links=True
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a new scratch directory, then read back and index the records."""
    archive_dir = f"{get_shared_root(spark)}/archive-{filesystem.unique_token()}"
    records = warc.build_page_records(
        read_table(spark, data_dir, "pages"), UNKNOWN_TIME
    )
    warc.write_archive(records, archive_dir)
    return warc.build_capture_index(warc.read_archive(spark, archive_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
