"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quaywork.llm.packing import default_tokenizer_file
from quaywork.llm.shuffles import settle
from quaywork.sources.parquet import read_table
from tests.llm.corpora import read_sample_rows, words_of


def stage_results(spark, docs, data_dir):
    results, schema = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = settle(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, sample_dir):
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if row["quality"]
    }
    text = max(
        (
            r["text"]
            for r in read_sample_rows(sample_dir)
            if r["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    words = text.split()[::-1]
    original, passage, unique_a, unique_b = (
        " ".join(words[n : n + 200]) for n in range(0, 800, 200)
    )
    # Synthetic inputs: low-quality text, a one-line near-duplicate, and a passage in two documents.
    injected_texts = [
        "### ".join(words[:200]),
        original,
        f"{original} end",
        f"{unique_a}\n{passage}",
    ]
    injected_texts += [f"{passage}\n{unique_b}"]
    docs = read_table(spark, sample_dir, "documents")
    rows = [
        (10**6 + n, text, "en", "src0", len(text))
        for n, text in enumerate(injected_texts)
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))

    *outputs, mixed, pieces = stage_results(spark, docs, sample_dir)
    retained_by_stage = [
        {r.doc_id - 10**6: r.text for r in output if r.doc_id >= 10**6}
        for output in outputs
    ]
    assert retained_by_stage[0] == {n: injected_texts[n] for n in (1, 2, 3, 4)}
    assert retained_by_stage[1] == retained_by_stage[0] | {4: unique_b}
    assert retained_by_stage[2] == {n: retained_by_stage[1][n] for n in (1, 3, 4)}
    assert all(row.n_chars == len(row.text) for row in outputs[1] + mixed)

    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (outputs[2], mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 20
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    encodings = tokenizer.encode_batch(
        [row.text for row in mixed], add_special_tokens=False
    )
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert Counter(packed_ids) == Counter(
        token for encoding in encodings for token in [*encoding.ids, 0]
    )


def test_handles_edge_cases(spark, odd_docs, sample_dir):
    *_, mixed, pieces = stage_results(spark, odd_docs, sample_dir)
    assert Counter(row.doc_id for row in mixed) == Counter(
        p.doc_id for p in pieces if not p.start
    )


def test_handles_empty_input_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
