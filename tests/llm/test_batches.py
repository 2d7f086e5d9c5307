"""Tests for chunking texts and passing them to Python tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywork.llm.batches import Words, iter_chunk_slices, map_texts
from tests.llm.corpora import words_of

TEXTS = st.lists(st.text("ab \t\n\r\x0b\x0c\x1c\u0085\u00a0é"), min_size=1)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 20))
def test_chunking_and_splitting_preserve_all_words(texts, limit):
    actual = []
    for chunk_slice in iter_chunk_slices(pa.array(texts), limit):
        words = Words.of(pa.array(texts)[chunk_slice])
        for text_index in range(len(words.counts)):
            actual.append(
                words.vocabulary.take(words.ids[words.owners == text_index]).to_pylist()
            )
    assert actual == list(map(words_of, texts))


def test_map_texts_converts_null_and_invalid_utf8_to_strings(spark):
    # The second text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT explode(array(NULL, string(X'61FF62'))) AS text")
    identity_col = map_texts(lambda texts: pa.array(texts.to_pylist()), "string")
    assert [text for (text,) in docs.select(identity_col).collect()] == ["", "a\ufffdb"]
