"""Block-wise text processing with corpus-wide word lookups.

Shuffling one row per word costs many times the corpus size and causes skew, as every occurrence of a frequent
word goes to the same task. Instead, each block of texts deduplicates its words into keys and shuffles them
as *cells*: one row per block and hash bucket, with all its keys packed into one value. Each key is shuffled at
most once per block, and the bucket count scales with the corpus, so every block and bucket fits in one task.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    from_binary,
    list_lengths,
    list_values,
    lengths_to_offsets,
    find_runs,
    to_list_array,
)

BLOCK_BYTES_CONF = "spark.tallyfold.blockBytes"

# Per-row overhead added to the text size, which bounds the row count in a block of empty texts.
_ROW_BYTES = 64

BlockFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def get_block_bytes(texts: DataFrame) -> int:
    """Return the block size from ``BLOCK_BYTES_CONF`` (default 4 MiB). Larger blocks trade memory for more keys per cell."""
    return int(texts.sparkSession.conf.get(BLOCK_BYTES_CONF, str(4 << 20)))


def get_encoding_block_bytes(texts: DataFrame) -> int:
    """Return twice the block size, as encoding uses less memory per byte than hashing and benefits from repeated words."""
    return 2 * get_block_bytes(texts)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of at most ``block_bytes`` bytes of ``text`` plus one whole text."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = base_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            block_indices = offsets[:-1] // block_bytes
            base_offset = offsets[-1]
            for start, length in zip(*find_runs(block_indices)):
                yield block_indices[start], batch.slice(start, length)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])
    # Python workers outlive their tasks and would otherwise retain the memory of their largest block while idle.
    pa.default_memory_pool().release_unused()


def map_blocks(texts: DataFrame, func: BlockFunction, schema: str) -> DataFrame:
    """Apply ``func`` to every block of ``texts``."""
    block_bytes = get_block_bytes(texts)
    return texts.mapInArrow(
        lambda batches: map(func, iter_blocks(batches, block_bytes)), schema
    )


def columns_ddl(df: DataFrame, *columns: str) -> str:
    """Return the DDL schema string for columns that a block function passes through unchanged."""
    return ", ".join(
        f"{name} {df.schema[name].dataType.simpleString()}" for name in columns
    )


def estimate_num_buckets(texts: DataFrame) -> int:
    """Estimate the bucket count that gives each bucket about two blocks' worth of keys."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (
        2 * get_block_bytes(texts)
    )


def to_bucketed_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Convert hashes to bucketed keys: the bucket id in the high 32 bits and the key within it in the low 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | (
        hashes & np.uint64(0xFFFFFFFF)
    )


def build_key_cells(keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Group sorted bucketed keys into one row per bucket, with lists of their low 32 bits (``keys``) and of ``columns``."""
    starts, lengths = find_runs(keys >> 32)
    flat_columns = {"keys": keys.astype(np.uint32).view(np.int32), **columns}
    list_columns = {
        name: to_list_array(values, lengths) for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {"bucket": (keys[starts] >> 32).view(np.int64), **list_columns}
    )


def flatten_cell_keys(cells: pa.Table) -> np.ndarray:
    """Return the bucketed keys of all cells as a flat array, in cell order."""
    bucket_ids = np.repeat(
        cells["bucket"].to_numpy().astype(np.uint64), list_lengths(cells["keys"])
    )
    return (bucket_ids << 32) | list_values(cells["keys"]).view(np.uint32)


COUNT_CELLS_SCHEMA = "bucket long, keys array<int>, counts array<int>"


def build_count_cells(keys: np.ndarray) -> pa.RecordBatch:
    """Build cells with the occurrence count of each bucketed key in a block."""
    keys = np.sort(keys)
    starts, counts = find_runs(keys)
    return build_key_cells(keys[starts], counts=counts.astype(np.int32))


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


class TextBlocks:
    """Blocks of texts that emit per-bucket key lookups and are then joined with the lookup results.

    The input is scanned twice rather than persisted. Each partition is sorted first, so a second scan or
    a task retry produces the same blocks. The block id is a content hash, so an input that changes
    between scans fails the job instead of producing incorrect rows.
    """

    def __init__(self, texts: DataFrame):
        self._texts = texts.sortWithinPartitions(F.xxhash64("text"), *texts.columns)

    def ask(self, build_cells: BlockFunction, schema: str) -> DataFrame:
        """Apply ``build_cells`` to each block and append the block id as the ``block`` column."""
        block_bytes = get_block_bytes(self._texts)

        def map_with_block_id(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_index, block in enumerate(iter_blocks(batches, block_bytes)):
                hasher = xxhash.xxh3_128(
                    seed=TaskContext.get().partitionId() << 32 | block_index
                )
                for buffer in from_binary(block["text"]):
                    hasher.update(buffer)
                rows = build_cells(block)
                yield rows.append_column(
                    "block", pa.repeat(hasher.digest(), rows.num_rows)
                )

        return self._texts.mapInArrow(map_with_block_id, f"{schema}, block binary")

    def join(
        self,
        lookup_results: DataFrame,
        combine: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
        schema: str,
        carry: BlockFunction = lambda block: block,
    ) -> DataFrame:
        """For each block, call ``combine`` with ``carry(block)`` and the block's ``lookup_results`` sorted by bucket."""

        def join_block(payload: pa.Table, block_results: pa.Table) -> pa.Table:
            if payload.num_rows != 1:
                raise RuntimeError(
                    "the texts changed between two readings; write them to a table first"
                )
            block = pa.ipc.open_stream(payload["rows"][0].as_buffer()).read_next_batch()
            combined = combine(block, block_results.sort_by("bucket"))
            pa.default_memory_pool().release_unused()
            return pa.Table.from_batches([combined])

        blocks = self.ask(
            lambda block: pa.record_batch({"rows": [_compress(carry(block))]}),
            "rows binary",
        )
        return (
            blocks.groupBy("block")
            .cogroup(lookup_results.groupBy("block"))
            .applyInArrow(join_block, schema)
        )
