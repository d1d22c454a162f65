"""Pack documents into training sequences that each match a target source mixture.

Each source is a token queue, scheduled by deficit round-robin. On each turn, a queue's deficit grows by its
quantum (its share of one window); it emits as many whole tokens as the deficit covers and carries over the
remainder. If a window fills up, the turn continues in the next window. Empty queues are skipped.

After r rounds a queue has emitted floor(r * quantum) tokens, so a task can compute the deficits at any
window without replaying earlier windows. The distributed result exactly matches the sequential schedule.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    from_binary,
    list_lengths,
    list_values,
    lengths_to_offsets,
    parent_indices,
    to_binary,
)
from tallyfold.llm.blocks import get_encoding_block_bytes, iter_blocks, columns_ddl
from tallyfold.llm.frames import stage_with_row_ids, sanitize_text
from tallyfold.llm.vocabulary import Vocabulary, encode_block
from tallyfold.operators.hints import hint_no_broadcast
from tallyfold.operators.running import running_totals

ID_TYPE = np.dtype("<u4")
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round-robin schedule for queues of ``sizes`` tokens, credited ``quanta`` tokens per round."""

    sizes: np.ndarray
    quanta: np.ndarray

    def _after_cycles(self, cycles: np.ndarray) -> np.ndarray:
        return np.minimum(self.sizes, cycles[:, None] * self.quanta).astype(np.int64)

    def served(self, totals: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted per queue at each overall token count in ``totals``."""
        cycles = np.zeros(len(totals), np.int64)
        for bit in reversed(
            range(int((self.sizes / self.quanta).max() + 1).bit_length())
        ):
            candidate = cycles + (1 << bit)
            cycles = np.where(
                self._after_cycles(candidate).sum(axis=1) <= totals, candidate, cycles
            )
        emitted = self._after_cycles(cycles)
        turn_sizes = self._after_cycles(cycles + 1) - emitted
        remaining = (totals - emitted.sum(axis=1))[:, None] - (
            turn_sizes.cumsum(axis=1) - turn_sizes
        )
        return emitted + remaining.clip(0, turn_sizes)


def _encode(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    block_bytes = get_encoding_block_bytes(docs)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for block in iter_blocks(batches, block_bytes):
            id_lists = encode_block(block["text"], encoder)
            lengths = list_lengths(id_lists)
            ids = np.insert(
                list_values(id_lists).astype(storage_dtype), lengths.cumsum(), end_id
            )
            packed = to_binary(ids, lengths_to_offsets(lengths + 1) * ids.itemsize)
            yield block.drop_columns("text").append_column(
                "doc_tokens", lengths + 1
            ).append_column("ids", packed)

    texts = docs.select(
        "doc_id", F.col("source").cast("string"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        f"{columns_ddl(texts, 'doc_id', 'source')}, doc_tokens long, ids binary",
    )


def _plan_queues(
    encoded: DataFrame, shares: Mapping[str, float], window: int
) -> tuple[list[str | None], DeficitRoundRobin]:
    """Return the sources with a dedicated queue (fewer than ``window``) and the schedule for all queues."""
    by_source = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    has_share = F.coalesce(F.col("source").isin(list(shares)), F.lit(False))
    top_sources = (
        by_source.orderBy(has_share.desc(), F.desc("tokens"), "source")
        .limit(window - 1)
        .collect()
    )
    remainder = (encoded.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
        row.tokens for row in top_sources
    )
    queues = [*top_sources, (None, remainder)] if remainder else top_sources

    sizes = np.array([tokens for _, tokens in queues], np.int64)
    targets = np.array([shares.get(source, 0.0) for source, _ in queues], float)
    remaining_share = 1 - targets.sum()
    unassigned = targets == 0
    if unassigned.any() and remaining_share < 1e-9:
        raise ValueError(
            "the shares leave nothing for the sources that they do not name"
        )
    targets[unassigned] = remaining_share * sizes[unassigned] / sizes[unassigned].sum()
    return [row.source for row in top_sources], DeficitRoundRobin(
        sizes, window * targets / targets.sum()
    )


def _assign_queue_ranges(
    encoded: DataFrame, sources: list[str | None], seed: int
) -> DataFrame:
    """Assign each document a ``queue`` and a half-open token range [``doc_from``, ``doc_to``) within it."""
    queue_lookup = encoded.sparkSession.range(1).select(
        F.posexplode(F.lit(sources).cast("array<string>")).alias("queue", "owner")
    )
    queued = encoded.join(
        F.broadcast(queue_lookup), F.expr("source <=> owner"), "left"
    ).select(
        "row",
        "doc_tokens",
        F.coalesce("queue", F.lit(len(sources))).alias("queue"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    )
    end_offsets = running_totals(
        queued, ["queue"], ["draw", "doc_tokens", "row"], doc_to=F.col("doc_tokens")
    )
    return end_offsets.selectExpr(
        "row", "queue", "doc_to - doc_tokens AS doc_from", "doc_to"
    )


def _build_slots(
    spark: SparkSession, schedule: DeficitRoundRobin, window: int
) -> DataFrame:
    """Return the token range each sequence takes from each queue, and its ``offset`` in the sequence."""

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _WINDOWS_PER_BATCH):
                sequence_ids = batch["id"].slice(start, _WINDOWS_PER_BATCH).to_numpy()
                before = schedule.served(sequence_ids * window)
                after = schedule.served((sequence_ids + 1) * window)
                lengths = after - before
                nonempty = np.nonzero(lengths)
                offsets = lengths.cumsum(axis=1) - lengths
                columns = [
                    sequence_ids[nonempty[0]],
                    nonempty[1],
                    before[nonempty],
                    after[nonempty],
                    offsets[nonempty],
                ]
                yield pa.record_batch(
                    columns, ["sequence_id", "queue", "slot_from", "slot_to", "offset"]
                )

    sequences = spark.range(-(-int(schedule.sizes.sum()) // window))
    return sequences.mapInArrow(
        generate_slots,
        "sequence_id long, queue long, slot_from long, slot_to long, offset long",
    )


def _range_join_slots(
    doc_ranges: DataFrame, slots: DataFrame, bin_size: int
) -> DataFrame:
    """Compute each document's ``pieces`` with a binned range join of documents to slots within each queue."""

    def explode_bins(ranges: DataFrame, prefix: str) -> DataFrame:
        bins_sql = f"explode(sequence({prefix}_from div {bin_size}, ({prefix}_to - 1) div {bin_size}))"
        return ranges.withColumn("stripe", F.expr(bins_sql))

    start = F.greatest("doc_from", "slot_from")
    end = F.least("doc_to", "slot_to")
    joined = explode_bins(doc_ranges, "doc").join(
        hint_no_broadcast(explode_bins(slots, "slot")), ["queue", "stripe"]
    )
    piece = F.struct(
        (start - F.col("doc_from")).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (F.col("offset") + start - F.col("slot_from")).alias("offset"),
    )
    # Deduplicate overlaps that span multiple bins by keeping only the bin where the overlap starts.
    overlaps = joined.where((start < end) & (start >= F.col("stripe") * bin_size))
    return overlaps.groupBy("row").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    shares: Mapping[str, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the token IDs into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, the piece's ``start`` in its document,
    its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian
    uint32 values. Only the last sequence can be partial. ``seed`` sets the document order within each source.

    ``shares`` maps sources to their target fraction of each sequence. Unlisted sources split the remainder
    in proportion to their size, so by default every sequence matches the corpus mixture. When a source is
    exhausted, the others keep their relative ratios. A sequence cannot contain more sources than tokens, so
    beyond that limit the smallest sources share a single queue.

    Null or empty text encodes to just ``end_id``, and a null source is treated as a separate source. Rows
    with a null or duplicate ``doc_id`` are packed independently. Empty input returns no rows.
    """
    shares = shares or {}
    if len(shares) >= window or any(share <= 0 for share in shares.values()):
        raise ValueError(
            "shares must be positive, and fewer than the tokens of a window"
        )
    storage_dtype = np.min_scalar_type(max(vocabulary.size - 1, end_id))
    encoded = stage_with_row_ids(
        _encode(docs, vocabulary, end_id, storage_dtype), "encoded"
    )
    sources, schedule = _plan_queues(encoded, shares, window)
    doc_pieces = _range_join_slots(
        _assign_queue_ranges(encoded, sources, seed),
        _build_slots(docs.sparkSession, schedule, window),
        window,
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A document's sorted pieces cover it without gaps, so splitting only needs new offsets into the ID buffer.
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            ids = from_binary(batch["ids"])[0].view(storage_dtype).astype(ID_TYPE)
            parents = batch.select(["doc_id", "source", "doc_tokens"]).take(
                parent_indices(list_lengths(batch["pieces"]))
            )
            rows = pa.record_batch(
                [*parents.columns, *pieces.columns],
                [*parents.column_names, *pieces.column_names],
            )
            yield rows.append_column(
                "ids",
                to_binary(
                    ids, lengths_to_offsets(pieces["length"].to_numpy()) * ids.itemsize
                ),
            )

    doc_ddl = columns_ddl(encoded, "doc_id", "source", "doc_tokens")
    schema = (
        f"{doc_ddl}, start long, length long, sequence_id long, offset long, ids binary"
    )
    return encoded.join(doc_pieces, "row").mapInArrow(split_into_pieces, schema)


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``n_tokens``, piece start ``offsets`` and ``ids``.

    A short sequence is padded to ``window`` with ``pad_id`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )
