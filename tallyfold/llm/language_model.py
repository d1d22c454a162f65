"""Document scoring with an n-gram language model backed by a log-frequency Bloom filter.

Every n-gram in the training corpus is counted and stored, so the filter grows with the corpus. It is broadcast
if its measured size is within a limit. Otherwise the lookup keys are shuffled to its shards, which
produces the same scores.

An add-one unigram baseline is also computed from exact word counts. The most frequent words, which
would be hot keys in a join, are looked up in a broadcast table of bounded size. All other words
are resolved with a join.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm import bloom
from tallyfold.llm.arrays import (
    segment_start_mask,
    list_lengths,
    list_values,
    lengths_to_offsets,
    find_runs,
    segment_sums,
    to_list_array,
)
from tallyfold.llm.blocks import (
    COUNT_CELLS_SCHEMA,
    TextBlocks,
    build_count_cells,
    build_key_cells,
    map_blocks,
    columns_ddl,
    to_bucketed_keys,
)
from tallyfold.llm.frames import (
    stage_and_cleanup,
    stage_with_row_ids,
    select_texts,
    sanitize_text,
)
from tallyfold.llm.words import extend_hash, hash_words
from tallyfold.operators.joins import null_safe_join

_END_TOKEN = 0


@dataclass(frozen=True)
class NgramModel:
    """A trained model, with Bloom filter ``shards`` and exact ``word_counts`` staged on shared storage."""

    order: int
    texts: int
    tokens: int
    distinct_tokens: int
    buckets: int
    shards: DataFrame
    word_counts: DataFrame


@dataclass(frozen=True)
class Smoothing:
    """Interpolation between n-gram orders: a context seen c times has weight ``trust * c / (c + prior)``."""

    trust: float = 0.7
    prior: float = 20.0

    def __post_init__(self):
        if not 0 <= self.trust < 1 or self.prior <= 0:
            raise ValueError("trust lies from 0 to below 1, and the prior above 0")


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, counts = hash_words(texts)
    return np.insert(word_hashes, counts.cumsum(), _END_TOKEN), counts + 1


def _ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int, n_buckets: int
) -> np.ndarray:
    """Return keys where row n - 1 holds the n-gram ending at each token, left-padded at the start of a text."""
    ngrams = [tokens]
    is_first = segment_start_mask(lengths)
    for width in range(1, order):
        ngrams.append(
            extend_hash(
                np.where(is_first, np.uint64(width), np.roll(ngrams[-1], 1)), tokens
            )
        )
    return to_bucketed_keys(np.stack(ngrams), n_buckets)


def _count_words(block: pa.RecordBatch) -> pa.RecordBatch:
    tokens = np.sort(_tokenize(block["text"])[0])
    starts, counts = find_runs(tokens)
    return pa.record_batch({"word": tokens[starts].view(np.int64), "count": counts})


def train_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 12,
    shard_ngrams: int = 4_000_000,
) -> NgramModel:
    """Count all n-grams up to ``order`` in the ``text`` column and store them in a Bloom filter.

    Text is split on ASCII whitespace, A-Z is lower-cased, and one end token is appended per text. Tokens
    are identified by 64-bit hashes. Null text is treated as empty, and rows are not deduplicated. With 12
    ``bits_per_entry`` the false positive rate is about 1%. Each task counts and stores about
    ``shard_ngrams`` occurrences at a time; increase it together with the block size.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = map_blocks(texts, _count_words, "word long, count long")
    word_counts = stage_and_cleanup(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    totals = word_counts.selectExpr(
        f"sum(if(word = {_END_TOKEN}, count, 0))", "sum(count)", "count(*)"
    ).first()
    n_texts, n_tokens, vocabulary_size = (total or 0 for total in totals)
    n_buckets = 1 + n_tokens * order // shard_ngrams

    def count_ngrams(block: pa.RecordBatch) -> pa.RecordBatch:
        return build_count_cells(
            _ngram_keys(*_tokenize(block["text"]), order, n_buckets).ravel()
        )

    def build_filter_shard(cells: pa.Table) -> pa.Table:
        keys, inverse = np.unique(
            list_values(cells["keys"]).view(np.uint32), return_inverse=True
        )
        bitset = bloom.build_shard(
            keys, np.bincount(inverse, list_values(cells["counts"])), bits_per_entry
        )
        return pa.table(
            {
                "bucket": cells["bucket"][:1],
                "n_words": [len(bitset)],
                "words": [bitset.tobytes()],
            }
        )

    by_bucket = map_blocks(texts, count_ngrams, COUNT_CELLS_SCHEMA).groupBy("bucket")
    shards = stage_and_cleanup(
        by_bucket.applyInArrow(
            build_filter_shard, "bucket long, n_words long, words binary"
        ),
        "filter",
    )
    return NgramModel(
        order, n_texts, n_tokens, vocabulary_size, n_buckets, shards, word_counts
    )


def _top_words(word_counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the most frequent words and their counts, sorted by word hash."""
    bit_length = F.length(F.bin("count"))
    histogram = dict(word_counts.groupBy(bit_length).count().collect())
    min_bits, n_words = 64, 0
    while (
        min_bits > 1 and (n_words := n_words + histogram.get(min_bits - 1, 0)) <= limit
    ):
        min_bits -= 1
    table = word_counts.where(bit_length >= min_bits).toArrow().sort_by("word")
    return table["word"].to_numpy(), table["count"].to_numpy()


class _Scorer:
    """Scores a block of texts, using a callback to look up Bloom filter levels for its sorted distinct keys."""

    columns = "n_tokens long, score double, n_known long, log_counts double, other_words array<long>"

    def __init__(self, model: NgramModel, smoothing: Smoothing, broadcast_words: int):
        self._order = model.order
        self._buckets = model.buckets
        self._texts = model.texts
        self._outcomes = model.tokens + model.distinct_tokens + 1
        self._smoothing = smoothing
        sc = model.word_counts.sparkSession.sparkContext
        self._frequent = sc.broadcast(_top_words(model.word_counts, broadcast_words))

    def _log_probabilities(
        self, counts: np.ndarray, is_first: np.ndarray
    ) -> np.ndarray:
        ngram_counts = counts[0]
        probabilities = (ngram_counts + 1) / self._outcomes
        for higher_order_counts in counts[1:]:
            context_counts = np.where(is_first, self._texts, np.roll(ngram_counts, 1))
            # An n-gram cannot be more frequent than its prefix or suffix; capping it corrects many filter errors.
            ngram_counts = np.minimum(
                higher_order_counts, np.minimum(ngram_counts, context_counts)
            )
            weight_per_count = self._smoothing.trust / (
                context_counts + self._smoothing.prior
            )
            probabilities = (
                weight_per_count * ngram_counts
                + (1 - weight_per_count * context_counts) * probabilities
            )
        return np.log10(np.minimum(probabilities, 1))

    def _exact_counts(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's training count from the broadcast table of frequent words, or 0 if absent."""
        words, counts = self._frequent.value
        if not len(words):
            return np.zeros(len(tokens), np.int64)
        encoded = pa.array(tokens).dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy()
        positions = np.searchsorted(words, distinct_tokens) % len(words)
        return np.where(words[positions] == distinct_tokens, counts[positions], 0)[
            encoded.indices.to_numpy()
        ]

    def probes(self, block: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.sort(
            _ngram_keys(*_tokenize(block["text"]), self._order, self._buckets),
            axis=None,
        )
        return build_key_cells(keys[find_runs(keys)[0]])

    def score(
        self, block: pa.RecordBatch, get_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        tokens, lengths = _tokenize(block["text"])
        keys, inverse = np.unique(
            _ngram_keys(tokens, lengths, self._order, self._buckets).ravel(),
            return_inverse=True,
        )
        counts = bloom.expected_counts(get_levels(keys)[inverse]).reshape(
            self._order, -1
        )
        words = tokens.view(np.int64)
        exact_counts = self._exact_counts(words)
        n_known = segment_sums(exact_counts > 0, lengths)
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": lengths,
                "score": segment_sums(
                    self._log_probabilities(counts, segment_start_mask(lengths)),
                    lengths,
                ),
                "n_known": n_known,
                "log_counts": segment_sums(np.log10(exact_counts + 1), lengths),
                "other_words": to_list_array(
                    words[exact_counts == 0], lengths - n_known
                ),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, scorer: _Scorer, schema: str
) -> DataFrame:
    shard_sizes = dict(model.shards.select("bucket", "n_words").collect())
    offsets = lengths_to_offsets(
        np.array([shard_sizes.get(bucket, 0) for bucket in range(model.buckets)])
    )
    bitset = np.zeros(offsets[-1], np.uint64)
    for shard in model.shards.toLocalIterator():
        bitset[offsets[shard.bucket] : offsets[shard.bucket + 1]] = np.frombuffer(
            shard.words, np.uint64
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bitset)

    def get_levels(keys: np.ndarray) -> np.ndarray:
        return bloom.lookup_levels(
            broadcast_filter.value,
            offsets,
            (keys >> 32).view(np.int64),
            keys.astype(np.uint32),
        )

    return map_blocks(texts, lambda block: scorer.score(block, get_levels), schema)


def _probe_shard(cells: pa.Table, shard: pa.Table) -> pa.Table:
    bitset = np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint64)
    keys = list_values(cells["keys"]).view(np.uint32)
    levels = bloom.lookup_levels(
        bitset, np.array([0, len(bitset)]), np.zeros(len(keys), np.int64), keys
    )
    return cells.select(["bucket", "block"]).append_column(
        "levels", to_list_array(levels, list_lengths(cells["keys"]))
    )


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, scorer: _Scorer, schema: str
) -> DataFrame:
    blocks = TextBlocks(texts)
    probes = blocks.ask(scorer.probes, "bucket long, keys array<int>")
    with_shards = probes.groupBy("bucket").cogroup(model.shards.groupBy("bucket"))
    levels = with_shards.applyInArrow(
        _probe_shard, "bucket long, block binary, levels array<byte>"
    )
    return blocks.join(
        levels,
        lambda block, results: scorer.score(
            block, lambda _: list_values(results["levels"])
        ),
        schema,
    )


def score_documents(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    broadcast_bytes: int = 128 << 20,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Score the full ``text`` of every row in ``docs``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the sum of
    log10((c + 1) / (N + V + 1)) over exact counts) and ``score`` (the model's log10 probability of the text).
    The two broadcast limits bound memory usage and do not affect the result.

    Null or empty text is a single end token. Rows with a null or duplicate ``doc_id`` are scored like any other.
    Both scores are 0 for a model trained on an empty corpus, and empty input returns an empty result.
    """
    texts = select_texts(docs)
    scorer = _Scorer(model, smoothing, broadcast_words)
    filter_bytes = 8 * (model.shards.agg(F.sum("n_words")).first()[0] or 0)
    score_func = (
        _score_by_broadcast if filter_bytes <= broadcast_bytes else _score_by_shuffle
    )
    scored = stage_with_row_ids(
        score_func(
            texts, model, scorer, f"{columns_ddl(texts, 'doc_id')}, {scorer.columns}"
        ),
        "scores",
    )

    rare_words = null_safe_join(
        scored.select("row", F.explode("other_words").alias("word")),
        model.word_counts,
        ["word"],
    )
    rare_totals = rare_words.groupBy("row").agg(
        F.expr("count(*) AS more_known"), F.expr("sum(log10(count + 1)) AS more_logs")
    )
    log_denominator = math.log10(model.tokens + model.distinct_tokens + 1)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + coalesce(more_known, 0) AS n_known"),
        (
            F.expr("log_counts + coalesce(more_logs, 0)")
            - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        "score",
    )
