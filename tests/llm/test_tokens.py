"""Test encoding, decoding and token counts against the tiktoken and tokenizers libraries run on whole texts."""

import math
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tallyfold.llm import blocks, bpe, queries
from tallyfold.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tallyfold.llm.vocabulary import (
    SPLIT_PATTERN,
    Vocabulary,
    encode_block,
    pre_tokenize,
)
from tests.comparing import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("  \n\t\x1c\x85\xa0\u2003\u3000'sltvea1.é東🙂", max_size=25),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def multilingual(tokenizer_dir):
    return Vocabulary.from_ranks_file(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def tiktoken_ids(multilingual):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=multilingual.ids,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@examples(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_pre_tokenize_matches_regex_on_whole_texts(texts):
    assert pre_tokenize(pa.array(texts)).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@examples(max_examples=400, deadline=None)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_token_ids_match_tokenizers_library(encoder, library_ids, texts):
    assert encode_block(pa.array(texts), encoder).to_pylist() == list(
        map(library_ids, texts)
    )


def test_encodes_very_long_whitespace_run(encoder, library_ids):
    text = "it's" + " " * 1_100_000 + "\nover. Yes"
    assert encode_block(pa.array([text]), encoder).to_pylist() == [library_ids(text)]


def test_unicode_tokenization_matches_tiktoken(multilingual, tiktoken_ids):
    text = "".join(
        f"{chr(code_point)}'s \n\n{chr(code_point)} "
        for code_point in [*range(0x3400), *range(0x10000, 0x12000)]
    )
    encode_word = multilingual.match_encoder()
    assert [
        token_id
        for word in pre_tokenize(pa.array([text]))[0].as_py()
        for token_id in encode_word(word)
    ] == tiktoken_ids(text)


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")


def test_edge_case_rows_round_trip_across_blocks_and_buckets(
    spark, multilingual, tiktoken_ids, settings
):
    settings({blocks.BLOCK_BYTES_CONF: "400"})
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, prose(seed % 20, 80)) for seed in range(60)),
    ]
    encoded_df = bpe.encode_documents(documents(spark, rows), multilingual)
    actual = to_tuples(
        encoded_df.withColumn("decoded", bpe.decode("ids", multilingual))
    )
    expected = [
        (doc_id, tiktoken_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_token_ids(spark, multilingual, rows):
    assert sorted(
        to_tuples(bpe.encode_documents(documents(spark, rows), multilingual))
    ) == [(doc_id, []) for doc_id, _ in rows]


def test_unknown_ids_decode_to_null(spark, multilingual):
    valid_id = multilingual.ids[b"a"]
    id_lists = [
        [valid_id, valid_id],
        [],
        None,
        [valid_id, None],
        [-1],
        [multilingual.size],
        [valid_id],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [
        value for (value,) in to_tuples(ids_df.select(bpe.decode("ids", multilingual)))
    ]
    assert decoded == [b"aa", b"", None, None, None, None, b"a"]


def test_corpus_round_trip_matches_reference_checksums(spark, data_dir, tiktoken_ids):
    def compute_checksums(doc_id, text):
        ids = tiktoken_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    rows = to_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert sorted(to_tuples(queries.bpe_round_trip(spark, data_dir))) == sorted(
        compute_checksums(*row) for row in rows
    )


def test_length_histogram_quantiles_and_truncated_totals_match_reference(
    spark, vocabulary, library_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, prose(seed, seed % 37)) for seed in range(100 - len(EDGE_CASE_ROWS))),
    ]
    lengths = sorted(len(library_ids(text)) for _, text in rows)
    histogram_df = length_histogram(documents(spark, rows), vocabulary)

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(length, count):
        tail_lengths = [doc_length for doc_length in lengths if doc_length >= length]
        cumulative_count = sum(doc_length <= length for doc_length in lengths)
        return (
            length,
            count,
            len(tail_lengths),
            sum(tail_lengths),
            cumulative_count / 100,
            count_retained_tokens(length),
            100,
            sum(lengths),
        )

    assert sorted(to_tuples(histogram_df)) == [
        build_expected_row(*item) for item in Counter(lengths).items()
    ]
    expected_quantiles = {
        percent / 100: lengths[max(math.ceil(percent), 1) - 1]
        for percent in (0, 7, 14, 50, 99.5, 100)
    }
    assert (
        dict(to_tuples(length_quantiles(histogram_df, list(expected_quantiles))))
        == expected_quantiles
    )
    limits = [0, 1, lengths[50], 2048, 10**10]
    assert sorted(to_tuples(truncated_totals(histogram_df, limits))) == [
        (
            limit,
            sum(length > limit for length in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]


def test_empty_input_returns_empty_histogram(spark, vocabulary):
    histogram_df = length_histogram(documents(spark, []), vocabulary)
    for result_df in (
        histogram_df,
        length_quantiles(histogram_df, [1]),
        truncated_totals(histogram_df, [8]),
    ):
        assert result_df.isEmpty()
