import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyfold.llm import blocks, jaccard, queries
from tallyfold.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tallyfold.llm.prefixes import CombinationPrefixes
from tests.comparing import assert_matches_statement, assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, split_into_words


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_into_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text, similarity.width))
    ]
    scores = {
        (a, b): Fraction(len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    }
    return {pair: score for pair, score in scores.items() if score >= similarity.ratio}


def make_near_duplicate_texts() -> list:
    """Generate clusters of texts by randomly editing earlier ones, so that many pairs fall near any threshold."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS[:-1], "One", "one "]
    for seed, length in enumerate([2, 6, 15, 33, 70, 130, 300]):
        cluster = [prose(seed, length, vocabulary=30).split()]
        for _ in range(30):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(2 + length // 40)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = rng.choices(
                    ["w1", "w2", "W3"], k=rng.randrange(2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_signature_passing_position_filter(threshold):
    rng = np.random.default_rng(0)
    prefixes = CombinationPrefixes(threshold, widest=3)
    for _ in range(400):
        union_size = int(rng.integers(1, 300))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        classes = np.sort(rng.integers(rng.integers(1, 4), 4, union_size))
        # Worst case: tokens in the symmetric difference come early in the sort order.
        diff_size = int(union_size * (1 - threshold))
        diff_indices = rng.permutation(
            min(union_size, diff_size + int(rng.integers(0, 20)))
        )[:diff_size]
        index_sets = [
            np.delete(np.arange(union_size), excluded)
            for excluded in np.split(diff_indices, [rng.integers(0, diff_size + 1)])
        ]
        left, right = (
            dict(
                zip(
                    *prefixes.signatures(
                        tokens[indices], classes[indices], len(indices)
                    )
                )
            )
            for indices in index_sets
        )
        assert (
            max(
                min(left[signature], right[signature])
                for signature in left.keys() & right.keys()
            )
            >= union_size - diff_size
        )


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.random.default_rng(0).integers(0, 2**64, 200, np.uint64)
    signatures, _ = CombinationPrefixes(Fraction(4, 5), 2).signatures(
        tokens, np.repeat([1, 2], [10, 190]), 200
    )
    pair_signatures = {
        (int(left) + int(right)) % 2**64 for left, right in combinations(tokens[10:], 2)
    }
    assert (
        set(signatures.tolist()) - pair_signatures == set(tokens[:10].tolist())
        and len(signatures) > 40
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85, (2, 4)),
        SimilarityConfig(2, 0.7, (1,)),
        SimilarityConfig(),
    ],
)
def test_groups_match_brute_force_connected_components(spark, similarity, settings):
    settings({blocks.BLOCK_BYTES_CONF: "3000"})
    texts = make_near_duplicate_texts()
    component_ids = list(range(len(texts)))
    for pair in brute_force_similar_pairs(texts, similarity):
        min_id, max_id = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    expected = [
        (doc_id, len(shingles(text, similarity.width)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            to_tuples(
                near_duplicate_groups(documents(spark, enumerate(texts)), similarity)
            )
        )
        == expected
    )


def test_similar_pairs_finds_all_matches_between_distinct_texts(spark):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(3, 0.75, (2, 4))
    expected = [
        (left_id, right_id, float(score))
        for (left_id, right_id), score in brute_force_similar_pairs(
            texts, similarity
        ).items()
        if texts.index(texts[left_id]) == left_id
        and texts.index(texts[right_id]) in (left_id, right_id)
    ]
    assert_same_rows(
        to_tuples(similar_pairs(documents(spark, enumerate(texts)), similarity)),
        expected,
    )


def test_grouping_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    words = [f"w{i}" for i in range(20)]
    long_text = prose(1, 60_000)
    rows = [
        (5, " ".join(words)),
        (6, " ".join(words[:17])),
        (7, " ".join(words[4:])),
        (8, long_text),
        (9, long_text + " more"),
    ]
    rows += [
        (1, None),
        (2, None),
        (None, " ".join(words)),
        (None, "alone"),
        (3, "twice"),
        (3, "twice"),
        (5, "twice"),
    ]
    actual_df = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(1, 0.85)
    ).drop("n_shingles")
    expected = zip(
        (doc_id for doc_id, _ in rows), [5, 5, 7, 8, 8, 1, 2, 5, None, 3, 3, 3]
    )
    assert_same_rows(to_tuples(actual_df), expected)


def test_large_near_duplicate_group_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    words = prose(2, 200).split()
    pair_counts = []
    original_verify = jaccard._SimilarityIndex.verify
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]

    def verify_spy(index, pairs):
        pair_counts.append(pairs.count())
        return original_verify(index, pairs)

    monkeypatch.setattr(jaccard._SimilarityIndex, "verify", verify_spy)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts + texts[:1] * 1500))
    )
    assert to_tuples(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(4, 100)
    rows = [
        (None, text),
        (3, text),
        (2, text + " end"),
        (2, text + " end"),
        (4, "other"),
        (5, ""),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(to_tuples(deduplicated_df.select("doc_id", "text"))) == rows[3:]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_corpus_groups_match_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.jaccard_groups(spark, data_dir), "shingle_components", data_dir
    )
