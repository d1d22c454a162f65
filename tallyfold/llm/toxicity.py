"""Toxic span detection and document scoring with a conditional random field (CRF).

Scoring is a single pass over the texts with no shuffle. The model has a fixed size and is fit by ``toxicity_training``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    segment_start_mask,
    parent_indices,
    segment_sums,
    to_list_array,
)
from tallyfold.llm.blocks import iter_blocks
from tallyfold.llm.crf import FEATURE_BITS, LinearChainCRF, TokenSequences
from tallyfold.llm.frames import sanitize_text
from tallyfold.llm.words import WordSpans, extend_hash

DEFAULT_THRESHOLD = 0.3

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_PREFIX_BYTES = (4, 5, 6, 7)
# Small enough for a block's arrays to fit in the CPU cache.
_SCORING_BYTES = 256 << 10
_PREDICTION_SCHEMA = (
    "struct<score: double, spans: array<struct<start: long, end: long>>>"
)


def spellings(hashes: np.ndarray, prefixes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the whole-word hashes of the tokens, then their prefixes at each length in ``_PREFIX_BYTES``."""
    yield hashes
    yield from (prefixes & np.uint64(256**length - 1) for length in _PREFIX_BYTES)


class Tokens:
    """The lowercased alphanumeric tokens in a block of texts.

    A token's features are its ``spellings`` and its two neighbouring tokens.
    """

    def __init__(self, texts: pa.Array):
        # Lowercasing and separator replacement both map code points one-to-one, preserving the original offsets.
        self._words = WordSpans(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
            ),
            _SEPARATORS,
        )
        self.counts, self.is_first = self._words.counts, segment_start_mask(
            self._words.counts
        )
        self.hashes, self.heads = self._words.hashes(), self._words.heads()
        self.neighbours = [
            np.roll(self.hashes, 1) * ~self.is_first,
            np.roll(self.hashes * ~self.is_first, -1),
        ]

    def chains(self) -> TokenSequences:
        templates = enumerate([*spellings(self.hashes, self.heads), *self.neighbours])
        features = [
            extend_hash(values, np.uint64(template_id)) >> 64 - FEATURE_BITS
            for template_id, values in templates
        ]
        return TokenSequences(np.array(features, np.int32), self.is_first)

    def offsets(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of ``first_tokens`` and ends of ``last_tokens`` as code point offsets in their texts."""
        words = self._words
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 0b10
        )
        text_starts = words.text_offsets[parent_indices(self.counts)[first_tokens]]
        byte_offsets = np.array(
            [
                text_starts,
                words.starts[first_tokens],
                words.starts[last_tokens] + words.lengths[last_tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return, for each text, the offsets of each run of consecutive tokens selected by ``mask``."""
        continues_span = mask & np.roll(mask, 1) & ~self.is_first
        is_start = mask & ~continues_span
        is_end = mask & ~np.roll(continues_span, -1)
        offsets = self.offsets(np.flatnonzero(is_start), np.flatnonzero(is_end))
        return to_list_array(
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
            segment_sums(is_start, self.counts),
        )


def evidence(marginals: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, toxic token mass and length (longer texts risk more false positives)."""
    # Square the marginals so that many small probabilities in a long text do not add up to a false positive.
    return np.column_stack(
        [
            np.ones(len(token_counts)),
            np.log1p(segment_sums(marginals**2, token_counts)),
            np.log1p(token_counts / 1000),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression ``coefficients`` that map ``evidence`` features to a score."""

    field: LinearChainCRF
    coefficients: np.ndarray

    def judge(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        marginals, _ = self.field.marginals(tokens.chains())
        scores = 1 / (
            1 + np.exp(-evidence(marginals, tokens.counts) @ self.coefficients)
        )
        return pa.StructArray.from_arrays(
            [scores, tokens.spans(marginals >= 0.5)], ["score", "spans"]
        )


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with the toxicity ``score`` and ``spans`` of a non-null text."""

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in iter_blocks(
            (pa.record_batch({"text": texts}) for texts in batches), _SCORING_BYTES
        ):
            yield model.judge(block["text"])

    return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], ``predicted`` (1 if score >= ``threshold``) and ``spans`` per row.

    A span's ``start`` and ``end`` are zero-based code point offsets, so ``text[start:end]`` is the toxic passage.
    The score depends only on the full text. A null or empty text has no spans and scores like a text
    with no toxic tokens. Rows with a null or duplicate ``doc_id`` are scored like any other, and empty
    input returns an empty result.
    """
    scored = docs.select("doc_id", toxicity(sanitize_text(), model).alias("verdict"))
    predicted = (F.col("verdict.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "verdict.score", predicted.alias("predicted"), "verdict.spans"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(toxicity(sanitize_text(), model)["score"] < threshold)
