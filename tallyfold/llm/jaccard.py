"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering built on it.

Exact duplicates are removed before the join. Each remaining set is indexed by its prefix signatures (see
``prefixes``). Sets that share a signature and pass the length and position filters are verified on all tokens.

Clustering does not need every edge. Each set is first verified against a single pivot, which merges a large
cluster of near duplicates with one comparison per member. Candidate pairs are then generated exhaustively,
but only across components, so the clusters are identical to those of the full join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.arrays import to_list_array
from tallyfold.llm.frames import (
    WORD_PATTERN,
    digest,
    stage_and_cleanup,
    stage_with_row_ids,
    sanitize_text,
)
from tallyfold.llm.prefixes import CombinationPrefixes
from tallyfold.llm.shingles import ordered_shingles
from tallyfold.operators.graphs import connected_components
from tallyfold.operators.joins import null_safe_join

_SETS_PER_BATCH = 256
# Another pivot pass is only worthwhile while candidate pairs outnumber postings by this factor.
_PAIRS_PER_POSTING = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts and indexing frequent shingles.

    A-Z is lower-cased and text is split on ASCII whitespace. Each text becomes a set of distinct shingles of
    ``width`` words, or a single shingle if it has fewer words. Sets match if their Jaccard similarity is at least
    ``threshold``. With the default ``class_magnitudes``, shingles in at least 2 ** 5 documents are indexed
    in pairs and those in at least 2 ** 12 in triples; this affects performance, never the result.
    """

    width: int = 5
    threshold: float = 0.8
    class_magnitudes: tuple[int, ...] = (5, 12)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached_by(
        self, overlap: str, size: str = "size", other_size: str = "other_size"
    ) -> str:
        """Return a SQL predicate that ``overlap`` meets the threshold. Integer arithmetic keeps ties exact."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size} + {other_size})"


def _add_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    prefixes = CombinationPrefixes(
        similarity.ratio, len(similarity.class_magnitudes) + 1
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _SETS_PER_BATCH):
                chunk = batch.slice(offset, _SETS_PER_BATCH)
                results = [
                    prefixes.signatures(
                        tokens.values.to_numpy().view(np.uint64),
                        classes.values.to_numpy(),
                        size,
                    )
                    for tokens, classes, size in zip(
                        chunk["tokens"], chunk["classes"], chunk["size"].to_pylist()
                    )
                ]
                signatures, overlap_bounds = map(np.concatenate, zip(*results))
                entries = pa.StructArray.from_arrays(
                    [signatures.view(np.int64), overlap_bounds], ["signature", "reach"]
                )
                lengths = np.array(
                    [len(set_signatures) for set_signatures, _ in results]
                )
                yield chunk.select(["row", "size"]).append_column(
                    "entries", to_list_array(entries, lengths)
                )

    schema = "row long, size long, entries array<struct<signature: long, reach: long>>"
    return (
        sets.drop("digest")
        .mapInArrow(compute_signatures, schema)
        .select("row", "size", F.inline("entries"))
    )


class _SimilarityIndex:
    """Staged tables for a similarity join: ``documents``, the distinct candidate ``sets`` and their ``postings``."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        self._may_link = f"component <> other_component AND {similarity.reached_by('least(reach, other_reach)')}"
        shingles = ordered_shingles(
            docs,
            similarity.width,
            similarity.ratio,
            sorted(similarity.class_magnitudes),
        )
        self.documents = stage_and_cleanup(shingles, "shingles")
        distinct_sets = (
            self.documents.where("size(tokens) > 0")
            .drop("doc_id")
            .dropDuplicates(["digest"])
        )
        self.sets = stage_with_row_ids(distinct_sets, "sets")
        self.postings = stage_and_cleanup(
            _build_postings(self.sets, similarity), "postings"
        ).withColumn("component", F.col("row"))

    def pivot_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each set with the pivot selected for the largest number of its signatures."""
        # The set with the fewest skipped tokens is most likely the original. Later iterations try other pivots.
        sort_key = F.struct(
            F.expr("size - reach") if iteration == 0 else F.lit(0),
            F.xxhash64("row", F.lit(iteration)),
        )
        pivot = F.min_by(F.struct("row", "size", "reach", "component"), sort_key)
        pivots = (
            postings.groupBy("signature")
            .agg(pivot.alias("pivot"))
            .select("signature", "pivot.*")
        )
        candidates = null_safe_join(
            postings,
            _add_other_prefix(pivots, "signature"),
            ["signature"],
            also=self._may_link,
        )
        pair_counts = candidates.groupBy("row", "other_row").count()
        return pair_counts.groupBy("row").agg(
            F.max_by("other_row", "count").alias("other_row")
        )

    def remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs. Two postings flagged ``in_majority`` are never joined."""
        # The smaller set in a pair must also meet the threshold against its own size, which shortens its prefix.
        short_prefixes = postings.where(
            self._similarity.reached_by("reach", "size", "size")
        )
        flags_to_probe = F.expr("if(in_majority, array(false), array(false, true))")
        probes = short_prefixes.withColumn("in_majority", F.explode(flags_to_probe))
        join_keys = ["signature", "in_majority"]
        in_order = "(size < other_size OR size = other_size AND row < other_row)"
        candidates = null_safe_join(
            probes,
            _add_other_prefix(postings, *join_keys),
            join_keys,
            also=f"{in_order} AND {self._may_link}",
        )
        return candidates.select("row", "other_row").distinct()

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with the sizes, digests and ``overlap`` of their sets."""
        sets = self.sets.drop("classes")
        joined = null_safe_join(
            null_safe_join(pairs, _add_other_prefix(sets), ["other_row"]), sets, ["row"]
        )
        with_overlap = joined.withColumn(
            "overlap", F.size(F.array_intersect("tokens", "other_tokens"))
        )
        return with_overlap.where(self._similarity.reached_by("overlap")).drop(
            "tokens", "other_tokens"
        )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = null_safe_join(df, roots.toDF("row", "root"), ["row"], "left")
    return with_roots.withColumn("component", F.coalesce("root", "row")).drop("root")


def _cross_component_signatures(postings: DataFrame) -> DataFrame:
    """Return multi-component signatures with their component count, largest component and a bound on cross pairs."""
    component_counts = postings.groupBy("signature", "component").count()
    signature_stats = component_counts.groupBy("signature").agg(
        F.expr("count(*) AS components"),
        F.expr("max_by(component, count) AS majority"),
        F.expr("double(sum(count) - max(count)) * sum(count) AS pairs"),
    )
    return signature_stats.where("components > 1")


def _find_components(index: _SimilarityIndex) -> DataFrame:
    """Return ``node`` and ``root`` for every set connected to one with a lower row id."""
    roots = index.sets.select("row", "row").limit(0)

    def merge_components(pairs: DataFrame) -> DataFrame:
        edges = stage_and_cleanup(
            index.verify(pairs).selectExpr("row AS source", "other_row AS target"),
            "links",
        )
        return connected_components(edges.union(roots))

    postings = index.postings
    n_postings = n_unresolved = postings.count()
    for iteration in count():
        roots = merge_components(index.pivot_pairs(postings, iteration))
        postings = _with_component(postings, roots)
        shared_signatures = stage_and_cleanup(
            _cross_component_signatures(postings), "contested"
        )
        prev_unresolved, (n_unresolved, max_pairs) = (
            n_unresolved,
            shared_signatures.agg(F.sum("components"), F.sum("pairs")).first(),
        )
        if not n_unresolved:
            return roots
        with_majority = null_safe_join(
            postings, shared_signatures.select("signature", "majority"), ["signature"]
        )
        postings = stage_and_cleanup(
            with_majority.withColumn(
                "in_majority", F.expr("component = majority")
            ).drop("majority"),
            "open",
        )
        if (
            max_pairs <= _PAIRS_PER_POSTING * n_postings
            or n_unresolved > prev_unresolved / 2
        ):
            return merge_components(index.remaining_pairs(postings))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``size`` and the cluster key ``family`` for each row of ``docs``."""
    index = _SimilarityIndex(docs, similarity)
    components = _with_component(
        index.sets.select("row", "digest"), _find_components(index)
    ).drop("row")
    clustered = null_safe_join(
        index.documents.select("doc_id", "digest", "size"),
        components,
        ["digest"],
        "left",
    )
    return clustered.withColumn(
        "family", F.coalesce(F.col("component").cast("string"), F.hex("digest"))
    ).drop("component")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    A text that is null or has no words has no shingles, matches nothing and keeps its own id. Every row is
    a document, even if its id is null or duplicated; ``component_id`` is null only if all ids in the cluster
    are null. Empty input returns an empty result. Shingles are compared by 64-bit hashes.
    """
    clustered = _cluster_documents(docs, similarity)
    min_ids = clustered.groupBy("family").agg(F.min("doc_id").alias("least_id"))
    return null_safe_join(clustered, min_ids, ["family"]).selectExpr(
        "doc_id", "size AS n_shingles", "if(size = 0, doc_id, least_id) AS component_id"
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every matching pair as ``doc_id``, a greater ``other_doc_id`` and their ``jaccard`` similarity.

    Each distinct text is represented by its smallest id, which is also paired once with every other id that has
    the same text. Rows with a null id or no words are excluded. A cluster of n near duplicates produces
    up to n * (n - 1) / 2 pairs, so prefer ``near_duplicate_groups`` if only the clusters are needed.
    """
    index = _SimilarityIndex(docs.where("doc_id IS NOT NULL"), similarity)
    doc_digests = (
        index.documents.where("size > 0").select("digest", "doc_id").distinct()
    )
    canonical_ids = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    exact_duplicates = null_safe_join(
        _add_other_prefix(doc_digests, "digest"),
        canonical_ids,
        ["digest"],
        also="doc_id < other_doc_id",
    )
    pairs = index.verify(
        index.remaining_pairs(index.postings.withColumn("in_majority", F.lit(False)))
    )
    with_ids = null_safe_join(
        null_safe_join(pairs, canonical_ids, ["digest"]),
        _add_other_prefix(canonical_ids),
        ["other_digest"],
    )
    return (
        with_ids.where("doc_id <> other_doc_id")
        .selectExpr(
            "least(doc_id, other_doc_id) AS doc_id",
            "greatest(doc_id, other_doc_id) AS other_doc_id",
            "overlap / (size + other_size - overlap) AS jaccard",
        )
        .union(exact_duplicates.select("doc_id", "other_doc_id", F.lit(1.0)))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns.

    Null ids sort last, and duplicate rows are kept once. Texts with no words are not clustered and are all kept.
    """
    clustered = _cluster_documents(docs, similarity).where("size > 0")
    first_digest = F.min_by("digest", F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    canonical_digests = (
        clustered.groupBy("family").agg(first_digest.alias("digest")).select("digest")
    )

    # Each task keeps only its first row per text before this window's shuffle, so duplicates do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc.doc_id"))
    )
    with_digest = docs.select(
        F.struct("*").alias("doc"), digest(sanitize_text()).alias("digest")
    )
    deduplicated = (
        with_digest.withColumn("place", row_number)
        .where("place = 1")
        .join(canonical_digests, "digest", "left_semi")
    )
    return deduplicated.select("doc.*").union(
        docs.where(~sanitize_text().rlike(WORD_PATTERN))
    )
