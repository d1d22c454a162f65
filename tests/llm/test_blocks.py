import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyfold.llm.blocks import TextBlocks, iter_blocks
from tallyfold.llm.frames import select_texts
from tallyfold.llm.words import hash_words
from tests.llm.corpus import split_into_words


@given(st.lists(st.text("aAbÉé\x00 \n\x1c\xa0", max_size=40), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_into_words(text)]
    assert counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    words = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(hash_words(pa.array(words))[0])) == 100


@given(st.lists(st.integers(0, 700), max_size=30), st.integers(1, 9))
def test_blocks_are_bounded_and_independent_of_batch_size(lengths, rows_per_batch):
    table = pa.table(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    blocks = [
        block["text"].to_pylist()
        for block in iter_blocks(table.to_batches(rows_per_batch), 500)
    ]
    assert blocks == [
        block["text"].to_pylist() for block in iter_blocks(table.to_batches(), 500)
    ]
    assert [len(text) for block in blocks for text in block] == lengths
    assert all(sum(map(len, block[:-1])) <= 500 for block in blocks)


def test_nondeterministic_input_fails_the_job(spark):
    blocks = TextBlocks(
        spark.range(3).select(F.expr("reflect('java.util.UUID', 'randomUUID') AS text"))
    )
    block_results = blocks.ask(
        lambda block: pa.record_batch({"bucket": [0]}), "bucket long"
    )
    with pytest.raises(PythonException, match="changed between two readings"):
        blocks.join(block_results, lambda block, _: block, "text string").collect()


def test_invalid_utf8_bytes_are_replaced(spark):
    # The malformed text is synthetic test data.
    assert (
        select_texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
        .first()
        .text
        == "a\ufffdb"
    )
