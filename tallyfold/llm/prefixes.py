"""Prefix filtering with token-combination signatures, based on Wang et al., "Local Similarity Search for
Unstructured Text" (2016).

Tokens are sorted and grouped into classes by corpus frequency. Each token in class 1 (the rarest) is its
own signature. Tokens in class k are hashed into cells, and any k tokens from one cell form a signature,
which is far more selective than any of those tokens alone.

Two sets with no matching signature so far share at most k - 1 tokens per cell, so each additional token in
a cell implies a mismatch. A set's prefix is extended until there are more mismatches than the threshold
allows, which guarantees that sets meeting the threshold share a signature within their prefixes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyfold.llm.arrays import concat_ranges, find_runs


def _combination_sums(
    tokens: np.ndarray, ranks: np.ndarray, classes: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sum and end index of each combination ending at one of ``ends``. Tokens must be grouped by cell."""
    sums = tokens[ends]
    starts = ends
    results = [(tokens[:0], ends[:0])]
    for width in range(1, classes.max(initial=0) + 1):
        is_complete = classes[ends] == width
        results.append((sums[is_complete], ends[is_complete]))
        num_choices = np.where(is_complete, 0, ranks[starts])
        starts = concat_ranges(starts - num_choices, num_choices)
        sums = np.repeat(sums, num_choices) + tokens[starts]
        ends = np.repeat(ends, num_choices)
    return tuple(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class CombinationPrefixes:
    """Prefix signature generator for a Jaccard ``threshold``, with token classes from 1 to ``widest``."""

    threshold: Fraction
    widest: int

    def _cells(self, log2_size: int) -> int:
        """Return the number of cells per class for pairs whose smaller set has at least 2 ** log2_size tokens.

        The count is high enough to limit the combinations per token, but low enough that a pair at the
        threshold must share a full combination in some cell. With zero cells, each token is its own signature.
        """
        max_undetected_per_cell = math.comb(self.widest, 2)
        return int(
            2**log2_size
            * min(
                (1 - self.threshold) / 2, self.threshold / (max_undetected_per_cell + 1)
            )
        )

    def signatures(
        self, tokens: np.ndarray, classes: np.ndarray, set_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's distinct signatures, each with the maximum overlap possible if it is a pair's first match.

        ``tokens`` must be in global order and exclude tokens unique to this set; ``set_size`` includes them.
        """
        min_overlap = math.ceil(self.threshold * set_size)
        results = []
        for num_cells in {
            self._cells(bits - 1)
            for bits in range(min_overlap.bit_length(), set_size.bit_length() + 1)
        }:
            widths = (
                classes.astype(np.int64)
                if num_cells
                else np.ones(len(tokens), np.int64)
            )
            cell_ids = (tokens % np.uint64(max(num_cells, 1))).astype(
                np.int64
            ) * self.widest + widths
            cell_order = np.argsort(cell_ids, kind="stable")
            ranks = concat_ranges(0, find_runs(cell_ids[cell_order])[1])
            completes_signature = np.empty(len(tokens), bool)
            completes_signature[cell_order] = ranks >= widths[cell_order] - 1
            max_overlap = len(tokens) - (
                completes_signature.cumsum() - completes_signature
            )
            prefix_indices = np.flatnonzero(
                (completes_signature & (max_overlap >= min_overlap))[cell_order]
            )
            sums, ends = _combination_sums(
                tokens[cell_order], ranks, widths[cell_order], prefix_indices
            )
            results.append((sums, max_overlap[cell_order][ends]))
        sums, overlap_bounds = map(np.concatenate, zip(*results))
        order = np.lexsort((-overlap_bounds, sums))
        best_indices = order[find_runs(sums[order])[0]]
        return sums[best_indices], overlap_bounds[best_indices]
