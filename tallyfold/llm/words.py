"""Vectorized word splitting and 64-bit hashing for blocks of texts, without creating Python strings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfold.llm.arrays import from_binary, mix64, concat_ranges, segment_sums

WHITESPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extend_hash(hashes: np.ndarray, next_values: np.ndarray | np.uint64) -> np.ndarray:
    """Combine the hash of each sequence prefix with the next element of the sequence."""
    return mix64(hashes * _HASH_MULTIPLIER + next_values)


class WordSpans:
    """Byte spans of words delimited by ASCII ``separators``, which must include the space character.

    ``starts`` and ``lengths`` locate each word in ``data``; ``counts`` holds the number of words per text.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        data, self.text_offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        # Pad the buffer so that an eight-byte read at the start of any word stays in bounds.
        self.data = data.tobytes() + b" " * 8
        in_word = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.text_offsets))

    def _read(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all the bytes of each word."""
        hashes = mix64(self.heads())
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunk_hashes = mix64(
            self._read(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        hashes[long_words] += segment_sums(
            extend_hash(chunk_hashes, chunk_offsets.view(np.uint64)), num_extra_chunks
        )
        return extend_hash(hashes, self.lengths.view(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return all word hashes and the word count per text."""
    words = WordSpans(pc.ascii_lower(texts), WHITESPACE)
    return words.hashes(), words.counts
