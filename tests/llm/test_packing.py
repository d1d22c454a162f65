import math
import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import queries
from tallyfold.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from tests.comparing import to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def count_tokens_by_source(pieces, window: int) -> list[Counter]:
    """Count tokens by source in each sequence, asserting that none has gaps and all but the last are full."""
    sequence_counts = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequence_counts[piece.sequence_id].total()
            and piece.length > 0
        )
        sequence_counts[piece.sequence_id][piece.source] += piece.length
    assert list(sequence_counts) == list(range(len(sequence_counts)))
    *full, last = sequence_counts.values()
    assert all(counts.total() == window for counts in full) and last.total() <= window
    return [*full, last]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 60), st.integers(1, 100)), min_size=1, max_size=6)
)
def test_closed_form_deficit_round_robin_matches_simulation(queues):
    sizes = np.array([size for size, _ in queues])
    quanta = np.array([eighths / 8 for _, eighths in queues])
    served = [0] * len(sizes)
    deficits = [0.0] * len(sizes)
    history = [list(served)]
    for turn in count():
        queue = turn % len(sizes)
        deficits[queue] += quanta[queue]
        while deficits[queue] >= 1 and served[queue] < sizes[queue]:
            deficits[queue], served[queue] = deficits[queue] - 1, served[queue] + 1
            history.append(list(served))
        if sum(served) == sizes.sum():
            break
    assert (
        DeficitRoundRobin(sizes, quanta).served(np.arange(len(history))).tolist()
        == history
    )


def test_sequences_match_target_mixture_until_source_is_exhausted(spark, vocabulary):
    rows = [
        (seed, prose(seed, 5 + seed % 90), "en", "aaabbc"[seed % 6])
        for seed in range(300)
    ]
    shares = {"a": 0.2, "b": 0.5, "c": 0.3}
    pieces = pack_documents(
        documents(spark, rows), vocabulary, 1, 128, {"a": 0.2, "b": 0.5}
    ).collect()
    sequence_counts = count_tokens_by_source(pieces, 128)
    counts_with_all_sources = [
        counts for counts in sequence_counts if len(counts) == 3
    ][:-1]
    assert len(counts_with_all_sources) > 50 and set(sequence_counts[-1]) == {"a"}
    for source, share in shares.items():
        # Deficits carry over, so the cumulative error stays within the bound for a single window.
        drift = np.cumsum(
            [counts[source] - 128 * share for counts in counts_with_all_sources]
        )
        assert np.abs(drift).max() < 3
    repartitioned_df = documents(spark, rows[::-1]).repartition(5)
    assert set(
        pack_documents(
            repartitioned_df, vocabulary, 1, 128, {"a": 0.2, "b": 0.5}
        ).collect()
    ) == set(pieces)


def test_edge_case_rows_preserve_all_tokens_and_sequences_are_padded(
    spark, vocabulary, library_ids
):
    rows = [
        (*row, None, [None, "", "a"][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    packed_df = pack_documents(documents(spark, rows), vocabulary, 70_000, 1000)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    actual = Counter(
        (piece.doc_id, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, text in EDGE_CASE_ROWS
        for indexed_token in enumerate([*library_ids(text), 70_000])
    )
    assert actual == expected and count_tokens_by_source(pieces, 1000)

    token_stream = [token for piece in pieces for token in unpack_token_ids(piece.ids)]
    sequences = (
        assemble_sequences(packed_df, pad_id=7, window=1000)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token for row in sequences for token in unpack_token_ids(row.ids)
    ] == token_stream + [7] * (-len(token_stream) % 1000)


def test_power_of_two_length_is_not_padded(spark, vocabulary):
    packed_df = pack_documents(
        documents(spark, [(doc_id, None) for doc_id in range(4)]), vocabulary, 1, 16
    )
    (sequence,) = assemble_sequences(packed_df, pad_id=0, window=16).collect()
    assert (sequence.offsets, unpack_token_ids(sequence.ids)) == (
        [0, 1, 2, 3],
        [1, 1, 1, 1],
    )


def test_packs_all_sources_when_source_count_exceeds_window_size(
    spark, vocabulary, library_ids
):
    rows = [(seed, prose(seed, 1 + seed), "en", f"host{seed}") for seed in range(20)]
    sequence_counts = count_tokens_by_source(
        pack_documents(documents(spark, rows), vocabulary, 1, 8).collect(), 8
    )
    assert sum(sequence_counts, Counter()) == {
        source: len(library_ids(text)) + 1 for _, text, _, source in rows
    }


def test_handles_empty_input_and_rejects_shares_that_starve_a_source(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).isEmpty()
    with pytest.raises(ValueError, match="leave nothing"):
        pack_documents(
            documents(spark, [(1, "x", "en", "a"), (2, "y", "en", "b")]),
            vocabulary,
            1,
            shares={"a": 1.0},
        )


def test_packed_pieces_cover_all_corpus_tokens(spark, data_dir, library_ids):
    rows = to_tuples(
        pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    token_ids = {
        doc_id: np.array([*library_ids(text), 1], "<u4") for doc_id, text in rows
    }
    pieces = sorted(queries.packed_pieces(spark, data_dir).collect())
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert len(count_tokens_by_source(pieces, 2048)) == math.ceil(
        packed_counts.total() / 2048
    )
