import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyfold.llm import queries
from tallyfold.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tallyfold.llm.neighbours import SearchSettings, search
from tests.comparing import assert_same_rows, to_tuples

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return rows


def recall(results: list[tuple], vectors: dict[int, list], query_ids, k: int) -> float:
    """Return recall@k after asserting that each query has k distinct, ranked neighbours with exact scores."""
    results = sorted(results)
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]), 1e-12)
        for query_id, _, vec_id, score in results
    )
    pairs, true_pairs = (
        {(row[0], row[2]) for row in rows}
        for rows in (results, brute_force_neighbours(vectors, query_ids, k))
    )
    assert len(pairs) == len(results)
    return len(pairs & true_pairs) / len(true_pairs)


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    columns = np.random.default_rng(0).normal(size=(16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    hasher = CrossPolytopeHash(6, tables=2, bits=10, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 6))
    all_buckets = hasher.nearest_buckets(vectors, hasher.buckets)
    assert (np.sort(all_buckets.reshape(20, -1)) == np.arange(2048)).all()
    for num_probes in (1, 7):
        assert (
            hasher.nearest_buckets(1e200 * vectors, num_probes)
            == all_buckets[:, :, :num_probes]
        ).all()


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 24))[np.arange(2000) % 40]
        + 0.3 * rng.normal(size=(2000, 24))
    ).T
    vectors = dict(enumerate((points * rng.uniform(0.7, 1.3, 2000)).T.tolist()))
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    result = search(
        df.where("vec_id % 7 = 0"), df, 10, SearchSettings(sample_queries=100)
    )
    assert result.probes <= 2 and result.sample_recall >= 0.96
    assert recall(to_tuples(result.neighbours), vectors, range(0, 2000, 7), 10) >= 0.9


def test_skewed_bucket_tiling_preserves_pairs_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(2)
    vectors = dict(
        enumerate(
            [[9.0, 9.0, 9.0]] * 60
            + rng.integers(7, 10, (120, 3)).astype(float).tolist()
        )
    )
    df = spark.createDataFrame(vectors.items(), SCHEMA)
    actual_df = search(
        df, df, 5, SearchSettings(tables=2, tile_rows=25, recall=1.0)
    ).neighbours
    assert_same_rows(to_tuples(actual_df), brute_force_neighbours(vectors, vectors, 5))


def test_multi_pass_search_matches_single_pass(spark):
    points = np.random.default_rng(3).integers(-3, 4, (1500, 8)).astype(float)
    df = spark.createDataFrame(enumerate(points.tolist()), SCHEMA)
    configs = (
        SearchSettings(tables=3, tables_per_pass=tables_per_pass, recall=0.5)
        for tables_per_pass in (2, 3)
    )
    multi_pass_df, single_pass_df = (
        search(df.where("vec_id % 5 = 0"), df, 10, config).neighbours
        for config in configs
    )
    assert sorted(to_tuples(multi_pass_df)) == sorted(to_tuples(single_pass_df))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.0], 3: [0.0, 2.0], 4: [3.0, 0.0]}
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [5.0, 5.0]),
        (3, [0.0, 2.0]),
        (4, [3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    df = df.selectExpr(
        "*",
        "'extra' AS score",
        "'extra' AS rank",
        "'extra' AS buckets",
        "'extra' AS query_id",
    )
    assert_same_rows(
        to_tuples(search(df, df, 20).neighbours),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
    )


def test_handles_empty_inputs(spark):
    df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    for inputs in ((df.limit(0), df), (df, df.limit(0))):
        assert search(*inputs, 3).neighbours.isEmpty()


def test_recall_on_embeddings_dataset(spark, data_root):
    vectors = dict(
        to_tuples(
            pq.read_table(
                data_root / "sf0.1" / "embeddings.parquet",
                columns=["vec_id", "embedding"],
            )
        )
    )
    results = to_tuples(queries.nearest_embeddings(spark, str(data_root / "sf0.1")))
    assert (
        recall(
            results,
            vectors,
            sorted(vec_id for vec_id in vectors if vec_id % 20 == 0),
            20,
        )
        >= 0.9
    )
