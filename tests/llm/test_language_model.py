import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyfold.llm import blocks, bloom, queries
from tallyfold.llm.language_model import Smoothing, score_documents, train_model
from tests.comparing import (
    assert_matches_statement,
    assert_same_rows,
    assert_same_table,
    to_tuples,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_into_words

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *((seed, prose(seed, 60, vocabulary=40)) for seed in range(100, 200)),
]
SCORING_ROWS = [
    *EDGE_CASE_ROWS,
    *((seed, prose(seed, 60, vocabulary=9000)) for seed in range(190, 220)),
]


def ngrams(text: str | None, width: int) -> list[tuple]:
    tokens = [*[" start"] * (width - 1), *split_into_words(text), " end"]
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def compute_reference_scores(order: int, smoothing: Smoothing) -> list[tuple]:
    """Compute the expected scores, storing n-gram counts in a dictionary instead of a Bloom filter."""
    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for width in range(order)
        for ngram in ngrams(text, width + 1)
    )
    smoothed_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def quantized_count(ngram):
        lower_bound = 2 ** (counts[ngram].bit_length() - 1)
        return (
            len(TRAINING_ROWS)
            if ngram[-1] == " start"
            else math.sqrt(lower_bound * (2 * lower_bound - 1))
        )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / smoothed_total
        context_count = quantized_count(ngram[:-1])
        weight = smoothing.trust * context_count / (context_count + smoothing.prior)
        return weight * min(1, quantized_count(ngram) / (context_count or 1)) + (
            1 - weight
        ) * probability(ngram[1:])

    def score_text(text):
        unigram_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            base_score,
            sum(math.log10(probability(g)) for g in ngrams(text, order)),
        )

    return [(doc_id, *score_text(text)) for doc_id, text in SCORING_ROWS]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.permutation(200_000).astype(np.uint32)
    counts = np.append(rng.zipf(2.0, 100_000), np.zeros(100_000, int))
    shard = bloom.build_shard(keys[:100_000], counts[:100_000], bits_per_entry=12)
    levels = bloom.lookup_levels(
        shard, np.array([0, len(shard)]), np.zeros(len(keys), int), keys
    )
    level_errors = levels - np.array([int(count).bit_length() for count in counts])
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.015


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_large_bloom_filter(spark, order):
    model = train_model(
        documents(spark, TRAINING_ROWS), order, bits_per_entry=1024, shard_ngrams=5_000
    )
    assert_same_rows(
        to_tuples(score_documents(documents(spark, SCORING_ROWS), model)),
        compute_reference_scores(order, Smoothing()),
    )


def test_shuffle_scoring_matches_broadcast_scoring(spark, settings):
    settings({blocks.BLOCK_BYTES_CONF: "3000"})
    docs_df = documents(spark, SCORING_ROWS)
    model = train_model(documents(spark, TRAINING_ROWS), shard_ngrams=5_000)
    for broadcast_words in (0, 50):
        shuffle_scores_df = score_documents(
            docs_df, model, broadcast_bytes=0, broadcast_words=broadcast_words
        )
        assert_same_table(shuffle_scores_df, score_documents(docs_df, model))


def test_word_order_affects_model_score_but_not_baseline(spark):
    words = [f"w{i % 50}" for i in range(120)]
    model = train_model(
        documents(spark, [(start, " ".join(words[start:])) for start in range(60)])
    )
    rows = [
        (1, " ".join(words[7:40])),
        (2, " ".join(random.Random(0).sample(words[7:40], 33))),
    ]
    ordered, shuffled = sorted(score_documents(documents(spark, rows), model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score < ordered.score < 0


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    model = train_model(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    assert to_tuples(score_documents(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_corpus_base_scores_are_exact_and_model_beats_baseline_on_held_out_set(
    spark, data_dir
):
    scores_df = queries.language_model_scores(spark, data_dir)
    assert_matches_statement(scores_df.drop("score"), "unigram_scores", data_dir)
    assert (
        scores_df.where("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.8
    )
