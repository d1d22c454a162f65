"""A log-frequency Bloom filter, based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).

A count c is quantised to level 1 + floor(log2 c), and its key is inserted once for each level up to that one.
A lookup probes successive levels until the first miss, so it never underestimates, and the probability of
overestimating decays geometrically. All bits of a probe share one 64-bit word, requiring one memory access.

The filter is sharded by hash bucket, with each shard sized for the keys it contains.
"""

import numpy as np

from tallyfold.llm.arrays import mix64

_BITS_PER_PROBE = 5
_MAX_LEVEL = 63


def _probe_positions(
    keys: np.ndarray, level: int, num_words: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the shard and the bitmask for each 32-bit key at ``level``."""
    hashes = mix64(keys.astype(np.uint64) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count, or 0 for level 0."""
    lower_bounds = 2.0 ** np.arange(-1, _MAX_LEVEL)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard of 64-bit words from distinct unsigned 32-bit ``keys`` and their ``counts``."""
    levels = quantise(counts)
    words = np.zeros(1 + levels.sum() * bits_per_entry // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(
            words,
            *_probe_positions(keys[levels >= level], level, np.uint64(len(words)))
        )
    return words


def lookup_levels(
    words: np.ndarray, offsets: np.ndarray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in its shard. Shard s is ``words[offsets[s]:offsets[s + 1]]`` and may be empty."""
    starts = offsets[shard_ids]
    sizes = np.diff(offsets).astype(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.int8)
    active = np.flatnonzero(sizes)
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _probe_positions(keys[active], level, sizes[active])
        active = active[words[starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels
