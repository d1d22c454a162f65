"""Approximate maximum inner product search using multiprobe cross-polytope LSH.

Every vector is hashed into every table. Queries are shuffled to the buckets they probe and scored exactly
against the original vectors. Skewed buckets with many vectors or queries are split into tiles of bounded size.

Tables are searched in passes, so the shuffle holds only a few copies of the vectors at a time. Each query's
current k-th best score is used as a threshold to prune candidates in the next pass.

The number of probes required depends on the data, so it is tuned: brute-force search provides ground truth
for a bounded sample of queries, and the smallest probe count that reaches the target recall is used.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.arrays import (
    list_lengths,
    list_values,
    concat_ranges,
    find_runs,
    to_list_array,
)
from tallyfold.llm.blocks import BlockFunction
from tallyfold.llm.cross_polytope import CrossPolytopeHash
from tallyfold.llm.frames import stage_and_cleanup
from tallyfold.operators.hints import spread

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class SearchSettings:
    """The ``recall`` target applies to up to ``sample_queries`` queries; tiles hold about ``tile_rows`` per side."""

    tables: int = 8
    tables_per_pass: int = 2
    bucket_rows: int = 1024
    tile_rows: int = 2048
    recall: float = 0.96
    sample_queries: int = 256
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.tables,
            self.tables_per_pass,
            self.bucket_rows,
            self.tile_rows,
            self.sample_queries,
        )
        if min(sizes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "counts are at least 1, and the recall above 0 and up to 1"
            )


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the number of ``probes`` per table, and the recall measured on the sample."""

    neighbours: DataFrame
    probes: int
    sample_recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.select(F.col("vec_id").cast("long"), "embedding")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(vectors: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    matrix = np.zeros((vectors.num_rows, dimensions))
    matrix[np.arange(dimensions) < list_lengths(vectors["embedding"])[:, None]] = (
        list_values(vectors["embedding"])
    )
    return matrix


def _map_slices(
    df: DataFrame, size: int, func: BlockFunction, schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch.slice(offset, size))
            for batch in batches
            for offset in range(0, batch.num_rows, size)
        )

    return df.mapInArrow(map_batches, schema)


def _rank_tile(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    k: int,
    dimensions: int,
    min_scores: np.ndarray | float = -np.inf,
) -> pa.RecordBatch:
    """Return the top ``k`` vectors per query; those below the query's minimum score may be pruned."""
    query_matrix = _to_matrix(queries, dimensions)
    vector_matrix = _to_matrix(vectors, dimensions)
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    eligible = query_ids[:, None] != vector_ids
    if len(vector_ids) > k:
        # Matrix product rounding varies by position, so only use it to shortlist candidates, with an error tolerance.
        products = np.where(eligible, query_matrix @ vector_matrix.T, -np.inf)
        tolerance = (
            4
            * dimensions
            * np.finfo(float).eps
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max()
        )
        thresholds = np.fmax(np.partition(products, -k, axis=1)[:, -k], min_scores)
        eligible &= ~(products < (thresholds - tolerance)[:, None])
    query_idx, vector_idx = np.nonzero(eligible)
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(query_matrix.T, vector_matrix.T):
        scores += query_values[query_idx] * vector_values[vector_idx]
    top_idx = np.lexsort((vector_ids[vector_idx], -scores, query_idx))[
        concat_ranges(0, find_runs(query_idx)[1]) < k
    ]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_idx]],
            "vec_id": vector_ids[vector_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per query, deduplicated across tables. Each task applies the limit before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _tune_probes(
    queries: DataFrame,
    vectors: DataFrame,
    lsh: CrossPolytopeHash,
    k: int,
    settings: SearchSettings,
) -> tuple[int, float]:
    """Return the fewest probes per table that reach the target recall on a query sample, and the recall achieved."""
    dimensions = lsh.dimensions
    sample = (
        queries.orderBy(F.xxhash64("vec_id")).limit(settings.sample_queries).toArrow()
    )
    scored_pairs = _map_slices(
        vectors,
        settings.tile_rows,
        lambda batch: _rank_tile(sample, batch, k, dimensions),
        _PAIRS_SCHEMA,
    )
    ground_truth = (
        vectors.join(F.broadcast(_top_k(scored_pairs, k)), "vec_id")
        .select("query_id", "buckets")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return 1, 1.0
    true_buckets = list_values(ground_truth["buckets"]).reshape(-1, lsh.tables, 1)
    n_probes = 1
    target_hits = math.ceil(settings.recall * len(true_buckets))
    while True:
        n_probes = min(4 * n_probes, lsh.buckets)
        required_probes = []
        for query_id, vector in zip(
            sample["vec_id"].to_numpy(), _to_matrix(sample, dimensions)
        ):
            hits = true_buckets[
                ground_truth["query_id"].to_numpy() == query_id
            ] == lsh.nearest_buckets(vector[None], n_probes)
            required_probes.extend(
                1 + hits.any(axis=1).argmax(axis=1)[hits.any(axis=(1, 2))]
            )
        if len(required_probes) >= target_hits:
            min_probes = int(sorted(required_probes)[target_hits - 1])
            return min_probes, np.count_nonzero(
                np.array(required_probes) <= min_probes
            ) / len(true_buckets)


def _with_buckets(
    vectors: DataFrame, lsh: CrossPolytopeHash, n_buckets: int
) -> DataFrame:
    """Stage vectors with a ``buckets`` column listing their ``n_buckets`` nearest buckets in each table."""

    def assign_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = lsh.nearest_buckets(_to_matrix(batch, lsh.dimensions), n_buckets)
        return batch.append_column(
            "buckets",
            to_list_array(buckets.ravel(), np.full(batch.num_rows, buckets[0].size)),
        )

    batch_size = max(1, _VALUES_PER_BATCH // (2 * lsh.width * n_buckets))
    return stage_and_cleanup(
        _map_slices(
            vectors,
            batch_size,
            assign_buckets,
            f"{vectors.schema.toDDL()}, buckets array<long>",
        ),
        "hashed",
    )


def _score_candidates(
    queries: DataFrame, vectors: DataFrame, k: int, dimensions: int, tile_rows: int
) -> DataFrame:
    """Rank the vectors that share a bucket with each query, using its ``floor`` as a pruning threshold."""
    queries, vectors = (
        df.withColumn("bucket", F.explode("buckets")).drop("buckets")
        for df in (queries, vectors)
    )
    entries = queries.selectExpr("bucket", "true AS asks").union(
        vectors.selectExpr("bucket", "false")
    )
    salt_counts = entries.groupBy("bucket").agg(
        F.expr(f"1 + count_if(asks) div {tile_rows} AS query_parts"),
        F.expr(f"1 + count_if(NOT asks) div {tile_rows} AS row_parts"),
    )
    skewed_buckets = stage_and_cleanup(
        salt_counts.where("query_parts > 1 OR row_parts > 1"), "crowded"
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        """Salt the rows of skewed buckets, replicate them for each salt of the other side, and group by tile."""
        tiles = df.join(skewed_buckets, "bucket", "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), coalesce({side}_parts, 1)) AS {side}_part",
            f"explode(sequence(0, coalesce({other_side}_parts, 1) - 1)) AS {other_side}_part",
        )
        return spread(tiles, "bucket", "query_part", "row_part").groupBy(
            "bucket", "query_part", "row_part"
        )

    def rank_group(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        min_scores = tile_queries["floor"].fill_null(-math.inf).to_numpy()
        return pa.Table.from_batches(
            [_rank_tile(tile_queries, tile_vectors, k, dimensions, min_scores)]
        )

    return (
        group_by_tile(queries, "query", "row")
        .cogroup(group_by_tile(vectors, "row", "query"))
        .applyInArrow(rank_group, _PAIRS_SCHEMA)
    )


def _with_score_thresholds(
    queries: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, the score of each query's ``k``-th neighbour, or null if it has fewer than ``k``."""
    kth_scores = neighbours.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    return queries.join(kth_scores, "vec_id", "left")


def _choose_hashing(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings
) -> CrossPolytopeHash:
    """Size the LSH tables for the largest dimension and at most about ``bucket_rows`` distinct vectors per bucket."""
    max_size = F.max(F.size("embedding"))
    dimensions, n_distinct = vectors.agg(
        max_size, F.approx_count_distinct(F.xxhash64("embedding"))
    ).first()
    dimensions = max(dimensions or 1, queries.agg(max_size).first()[0] or 1)
    bits = (n_distinct // settings.bucket_rows).bit_length()
    return CrossPolytopeHash(dimensions, settings.tables, bits, settings.seed)


def search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the top ``k`` vectors by inner product for each query. Both inputs need ``vec_id`` and ``embedding``.

    The neighbours have ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score`` in double precision.
    Ties go to the smaller id, and a query never matches its own id. A query whose buckets hold fewer than ``k``
    vectors falls back to brute force, so it only gets fewer results if there are not enough vectors.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component, are
    excluded. Duplicate ids keep their lexicographically smallest vector. Shorter vectors are zero-padded. If
    either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries = stage_and_cleanup(
        _deduplicate_by_id(_filter_valid_vectors(queries)), "queries"
    )
    vectors = _filter_valid_vectors(vectors)
    lsh = _choose_hashing(queries, vectors, settings)
    # Ties go to smaller ids, so only the first k + 1 duplicates of a vector can ever be returned.
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    pruned_vectors = (
        _deduplicate_by_id(vectors)
        .withColumn("copy", row_number)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    hashed_vectors = _with_buckets(pruned_vectors, lsh, 1)
    n_probes, recall = _tune_probes(queries, hashed_vectors, lsh, k, settings)
    queries = _with_buckets(queries, lsh, n_probes)

    def update_neighbours(
        neighbours: DataFrame, pass_queries: DataFrame, pass_vectors: DataFrame
    ) -> DataFrame:
        candidates = _score_candidates(
            pass_queries, pass_vectors, k, lsh.dimensions, settings.tile_rows
        )
        return stage_and_cleanup(
            _top_k(neighbours.drop("rank").union(candidates), k), "neighbours"
        )

    neighbours, step = (
        _top_k(
            hashed_vectors.sparkSession.createDataFrame([], _PAIRS_SCHEMA).limit(0), k
        ),
        settings.tables_per_pass,
    )
    for table in range(0, lsh.tables, step):
        query_buckets, vector_buckets = (
            F.slice("buckets", table * count + 1, step * count)
            for count in (n_probes, 1)
        )
        pass_queries = _with_score_thresholds(queries, neighbours, k).withColumn(
            "buckets", query_buckets
        )
        neighbours = update_neighbours(
            neighbours,
            pass_queries,
            hashed_vectors.withColumn("buckets", vector_buckets),
        )

    incomplete_queries = _with_score_thresholds(queries, neighbours, k).where(
        "floor IS NULL"
    )
    if not incomplete_queries.isEmpty():
        neighbours = update_neighbours(
            neighbours,
            *(
                df.withColumn("buckets", F.array(F.lit(0)))
                for df in (incomplete_queries, hashed_vectors)
            ),
        )
    return SearchResult(neighbours, n_probes, recall)
