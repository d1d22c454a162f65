"""Build each document's set of word shingles, ordered by document frequency."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    segment_start_mask,
    list_lengths,
    list_values,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    to_list_array,
)
from tallyfold.llm.blocks import (
    COUNT_CELLS_SCHEMA,
    TextBlocks,
    estimate_num_buckets,
    build_count_cells,
    flatten_cell_keys,
    columns_ddl,
    to_bucketed_keys,
)
from tallyfold.llm.frames import digest, select_texts
from tallyfold.llm.words import extend_hash, hash_words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the count per text."""
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = extend_hash(shingles, padded[offset : offset - width])
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = shingles[concat_ranges(starts[:-1], sizes)]
    for text_shingles in np.split(shingles, sizes.cumsum()):
        text_shingles.sort()
    is_distinct = segment_start_mask(sizes) | (shingles != np.roll(shingles, 1))
    return shingles[is_distinct], segment_sums(is_distinct, sizes)


def _count_document_frequencies(cells: pa.Table) -> pa.Table:
    """Return each cell's keys that occur in multiple documents, with the floored log2 of their document frequency."""
    _, key_indices = np.unique(list_values(cells["keys"]), return_inverse=True)
    doc_freqs = np.bincount(key_indices, list_values(cells["counts"]))[key_indices]
    is_shared = doc_freqs > 1
    lengths = segment_sums(is_shared, list_lengths(cells["keys"]))
    keys = to_list_array(list_values(cells["keys"])[is_shared], lengths)
    log_freqs = to_list_array(np.log2(doc_freqs[is_shared]).astype(np.int8), lengths)
    return pa.table(
        {
            "bucket": cells["bucket"],
            "block": cells["block"],
            "keys": keys,
            "magnitudes": log_freqs,
        }
    )


def ordered_shingles(
    docs: DataFrame, width: int, threshold: Fraction, class_boundaries: Sequence[int]
) -> DataFrame:
    """Return ``doc_id``, text ``digest``, shingle set ``size``, ``tokens`` and their ``classes`` for each row.

    ``tokens`` lists the shingles that also occur in other documents, rarest first; only these can contribute
    to an overlap. The list is empty if there are too few to reach ``threshold``. A token's class increases by
    one at each of ``class_boundaries``, which are log2 document frequencies.

    Document frequencies are counted on truncated hashes. A collision can only overestimate a shingle's
    frequency, and does so equally for all documents, so the order stays globally consistent and no overlap is lost.
    """
    texts = select_texts(docs).withColumn("digest", digest(F.col("text")))
    blocks = TextBlocks(texts)
    num_buckets = estimate_num_buckets(texts)

    def count_shingles(block: pa.RecordBatch) -> pa.RecordBatch:
        return build_count_cells(
            to_bucketed_keys(shingle_sets(block["text"], width)[0], num_buckets)
        )

    def sort_by_frequency(
        block: pa.RecordBatch, freq_cells: pa.Table
    ) -> pa.RecordBatch:
        shingles, sizes = shingle_sets(block["text"], width)
        key_indices = pc.index_in(
            to_bucketed_keys(shingles, num_buckets),
            pa.array(flatten_cell_keys(freq_cells)),
        )
        log_freqs = (
            pc.list_flatten(freq_cells["magnitudes"])
            .take(key_indices)
            .fill_null(0)
            .to_numpy()
        )
        shared_counts = segment_sums(log_freqs > 0, sizes)
        can_match = shared_counts * threshold.denominator >= sizes * threshold.numerator
        indices = np.flatnonzero((log_freqs > 0) & np.repeat(can_match, sizes))
        lengths = shared_counts * can_match
        indices = indices[np.lexsort((log_freqs[indices], parent_indices(lengths)))]
        classes = 1 + np.searchsorted(
            class_boundaries, log_freqs[indices], side="right"
        )
        list_cols = [
            to_list_array(shingles[indices].view(np.int64), lengths),
            to_list_array(classes.astype(np.int8), lengths),
        ]
        names = ["doc_id", "digest", "size", "tokens", "classes"]
        return pa.record_batch(
            [block["doc_id"], block["digest"], sizes, *list_cols], names
        )

    freq_schema = "bucket long, block binary, keys array<int>, magnitudes array<byte>"
    frequencies = (
        blocks.ask(count_shingles, COUNT_CELLS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_document_frequencies, freq_schema)
    )
    schema = f"{columns_ddl(texts, 'doc_id', 'digest')}, size long, tokens array<long>, classes array<byte>"
    return blocks.join(frequencies, sort_by_frequency, schema)
