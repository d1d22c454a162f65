"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

1. Pre-tokenize each block of texts into its distinct words and the word index at each position.
2. Shuffle the distinct words by hash and encode each word in the corpus once.
3. Join the token ids back to the blocks and reassemble them by position.

Decoding looks up the ids in the token-to-bytes table, which is only vocabulary-sized and is sent to every task.
"""

from array import array
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    from_binary,
    list_lengths,
    list_values,
    lengths_to_offsets,
    find_runs,
    segment_sums,
    to_binary,
    to_list_array,
)
from tallyfold.llm.blocks import TextBlocks, estimate_num_buckets, columns_ddl
from tallyfold.llm.frames import select_texts
from tallyfold.llm.vocabulary import Vocabulary, pre_tokenize

# Terminates each word packed into a cell's binary value. This byte never occurs in valid UTF-8.
_WORD_END = b"\xff"
_IDS_PER_BATCH = 1 << 18


class _PreTokenizedBlock:
    """A dictionary-encoded block of texts: its distinct words, their buckets, and the word index at each position."""

    def __init__(self, block: pa.RecordBatch, buckets: int):
        self._doc_ids = block["doc_id"]
        self._pre_tokens = pre_tokenize(block["text"])
        self._words = self._pre_tokens.values.dictionary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._words), np.uint64, len(self._words)
        )
        self._buckets = (hashes % np.uint64(buckets)).astype(
            np.min_scalar_type(buckets)
        )
        self._positions = self._pre_tokens.values.indices.to_numpy()
        self._by_frequency = np.argsort(-np.bincount(self._positions), kind="stable")

    def cells(self) -> pa.RecordBatch:
        """Return one row per bucket, with its words in descending order of frequency."""
        order = self._by_frequency[
            np.argsort(self._buckets[self._by_frequency], kind="stable")
        ]
        starts, _ = find_runs(self._buckets[order])
        cells = [
            _WORD_END.join([*words, b""])
            for words in np.split(self._words[order], starts)[1:]
        ]
        buckets = self._buckets[order[starts]].astype(np.int64)
        return pa.record_batch(
            {"bucket": buckets, "words": pa.array(cells, pa.binary())}
        )

    def layout(self) -> pa.RecordBatch:
        """Return a single row with the metadata needed to reassemble documents from the encoded words.

        Each position stores its word's frequency rank. Ranks are mostly small, so they compress best as byte planes.
        """
        ranks = np.argsort(self._by_frequency).astype("<u4")[self._positions]
        columns = {
            "doc_ids": self._doc_ids,
            "n_words": list_lengths(self._pre_tokens),
            "buckets": self._buckets[self._by_frequency],
            "rank_bytes": ranks.view(np.uint8).reshape(-1, 4).T.ravel(),
        }
        return pa.record_batch(
            {
                name: to_list_array(values, np.array([len(values)]))
                for name, values in columns.items()
            }
        )


def _encode_words(
    cells: DataFrame, vocabulary: Vocabulary, end_mark: np.unsignedinteger
) -> DataFrame:
    """Encode the words in each cell, terminating each word's token ids with ``end_mark``.

    A word belongs to exactly one bucket, so a per-bucket cache is enough to encode each word only once.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.match_encoder()
        current_bucket = None
        encode_word = cache(
            lambda word: array(
                end_mark.dtype.char, [*encoder(word.decode()), end_mark]
            ).tobytes()
        )
        for batch in batches:
            encoded_cells = []
            for bucket, words in zip(batch["bucket"].to_pylist(), batch["words"]):
                if bucket != current_bucket:
                    encode_word.cache_clear()
                    current_bucket = bucket
                encoded_cells.append(
                    b"".join(map(encode_word, words.as_py().split(_WORD_END)[:-1]))
                )
            yield batch.select(["bucket", "block"]).append_column(
                "ids", pa.array(encoded_cells, pa.binary())
            )

    partitioned_cells = cells.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_cells.mapInArrow(
        encode_partition, "bucket long, block binary, ids binary"
    )


def _reassemble(
    layout: pa.RecordBatch, encoded_cells: pa.Table, end_mark: np.unsignedinteger
) -> pa.RecordBatch:
    flat_ids = np.frombuffer(b"".join(encoded_cells["ids"].to_pylist()), end_mark.dtype)
    lengths = np.diff(np.flatnonzero(flat_ids == end_mark), prepend=-1) - 1
    ids_by_bucket = to_list_array(
        flat_ids[flat_ids != end_mark].astype(np.int32), lengths
    )
    ids_by_rank = ids_by_bucket.take(
        np.argsort(np.argsort(list_values(layout["buckets"]), kind="stable"))
    )
    ids_by_position = ids_by_rank.take(
        list_values(layout["rank_bytes"]).reshape(4, -1).T.ravel().view("<u4")
    )
    doc_offsets = ids_by_position.offsets.take(
        lengths_to_offsets(list_values(layout["n_words"]))
    )
    ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
    return pa.record_batch({"doc_id": layout["doc_ids"].flatten(), "ids": ids})


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row in ``docs``, returning ``doc_id`` and the token ``ids``.

    Null or empty text produces no ids. Special token strings are encoded as ordinary text. Rows with a null or
    duplicate ``doc_id`` are encoded like any other, and empty input returns an empty result.
    """
    texts = select_texts(docs)
    blocks = TextBlocks(texts)
    num_buckets = estimate_num_buckets(texts)
    end_mark = np.min_scalar_type(vocabulary.size).type(vocabulary.size)
    cells = blocks.ask(
        lambda block: _PreTokenizedBlock(block, num_buckets).cells(),
        "bucket long, words binary",
    )
    return blocks.join(
        _encode_words(cells, vocabulary, end_mark),
        partial(_reassemble, end_mark=end_mark),
        f"{columns_ddl(texts, 'doc_id')}, ids array<int>",
        carry=lambda block: _PreTokenizedBlock(block, num_buckets).layout(),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    token_bytes = vocabulary.token_bytes()

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = list_lengths(id_lists)
        tokens = token_bytes.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
        )
        data, offsets = from_binary(tokens.fill_null(b""))
        all_ids_known = (
            segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), lengths) == 0
        )
        return pc.if_else(
            pc.and_(all_ids_known, id_lists.is_valid()),
            to_binary(data, offsets[lengths_to_offsets(lengths)]),
            None,
        )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, length in zip(
                *find_runs(list_lengths(id_lists).cumsum() // _IDS_PER_BATCH)
            ):
                yield decode_chunk(id_lists.slice(start, length))

    return F.arrow_udf(decode_batches, "binary")(ids)
