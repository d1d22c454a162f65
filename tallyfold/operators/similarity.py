"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

Two edits cannot affect all three segments of a string, so a matching pair shares a segment at nearly the same
offset (Li et al., "PASS-JOIN", 2011). Strings are bucketed by segment. A common prefix can skew a bucket,
but a matching pair still matches after the shared segment is removed from both strings, so oversized
buckets are split again on the remaining characters. This introduces no false negatives.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyfold.operators.combine import union_batches
from tallyfold.operators.hints import hint_no_broadcast
from tallyfold.session import register_module_by_value
from tallyfold.sources.staging import stage, stage_with_metric

MAX_EDITS = 2

# A bucket is compared pairwise if either side of its join has at most this many strings.
MAX_BUCKET_SIZE = 128

# Spark's levenshtein is quadratic in string length, so it is only used up to this length.
_SHORT_TEXT_LENGTH = 200

_NUM_SEGMENTS = MAX_EDITS + 1


def bounded_edit_distance(first: str, second: str, max_edits: int = MAX_EDITS) -> int:
    """Return the edit distance, capped at ``max_edits + 1``, in time linear in the string length."""
    if first == second:
        return 0
    if max_edits == 0 or abs(len(first) - len(second)) > max_edits:
        return max_edits + 1
    prefix_len = len(commonprefix([first, second]))
    offsets = (
        (prefix_len + 1, prefix_len + 1),
        (prefix_len + 1, prefix_len),
        (prefix_len, prefix_len + 1),
    )
    return 1 + min(
        bounded_edit_distance(first[left:], second[right:], max_edits - 1)
        for left, right in offsets
    )


def _edit_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        map(bounded_edit_distance, first.to_pylist(), second.to_pylist()), pa.int32()
    )


def _split_buckets(entries_df: DataFrame) -> DataFrame:
    """Explode each entry into one bucket per candidate segment and remove that segment from ``rest``.

    Segment boundaries are based on the shorter string of a pair, whose entry has a null ``longer_by``.
    In the longer string, a segment is shifted by the edits that precede it.
    """
    remaining_edits = f"({MAX_EDITS} - part)"
    shifts_expr = f"sequence(greatest(-part, longer_by - {remaining_edits}), least(part, longer_by + {remaining_edits}))"
    return (
        entries_df.selectExpr(
            "*",
            "length(rest) - coalesce(longer_by, 0) AS size",
            f"explode(sequence(0, {MAX_EDITS})) AS part",
        )
        .selectExpr(
            "*", f"explode(if(longer_by IS NULL, array(0), {shifts_expr})) AS shift"
        )
        .selectExpr(
            "*",
            f"int(part * size DIV {_NUM_SEGMENTS}) + shift AS start",
            f"int((part + 1) * size DIV {_NUM_SEGMENTS} - part * size DIV {_NUM_SEGMENTS}) AS width",
        )
        .where("start >= 0 AND start + width <= size + coalesce(longer_by, 0)")
        .selectExpr(
            "text",
            "longer_by",
            "xxhash64(bucket, part, substring(rest, start + 1, width)) AS bucket",
            "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
        )
    )


def _find_oversized_buckets(entries_df: DataFrame, max_bucket_size: int) -> DataFrame:
    # When almost no characters remain, a bucket's strings are all similar, so further splitting would not help.
    return (
        entries_df.groupBy("bucket")
        .agg(
            F.expr(
                f"count_if(longer_by IS NULL AND length(rest) > {MAX_EDITS}) AS shorter"
            ),
            F.expr("count(longer_by) AS longer"),
        )
        .where(f"least(shorter, longer) > {max_bucket_size}")
        .select("bucket")
    )


def _candidate_pairs(entries_df: DataFrame) -> DataFrame:
    """Return matching short-string pairs with their ``distance``, and all long-string candidates with null."""
    distance_expr = f"if(octet_length(first) > {_SHORT_TEXT_LENGTH}, NULL, levenshtein(first, second, {MAX_EDITS}))"
    shorter_df = entries_df.where("longer_by IS NULL").selectExpr(
        "bucket", "text AS first"
    )
    longer_df = entries_df.where("longer_by IS NOT NULL").selectExpr(
        "bucket", "text AS second", "longer_by"
    )
    return (
        shorter_df.join(hint_no_broadcast(longer_df), "bucket")
        .where("longer_by > 0 OR first < second")
        .selectExpr("first", "second", f"{distance_expr} AS distance")
        .where("NOT distance <=> -1")
    )


def find_similar_texts(
    texts: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return each similar pair once as ``first``, ``second`` and ``distance``. Expects distinct ``text`` values."""
    length_diffs = ", ".join(["NULL", *map(str, range(MAX_EDITS + 1))])
    entries_df = texts.selectExpr(
        "text", f"explode(array({length_diffs})) AS longer_by"
    ).selectExpr(
        "text",
        "longer_by",
        "bigint(length(text) - coalesce(longer_by, 0)) AS bucket",
        "text AS rest",
    )
    finalized_dfs = []
    while True:
        entries_df = _split_buckets(entries_df)
        oversized_df, oversized_count = stage_with_metric(
            _find_oversized_buckets(entries_df, max_bucket_size),
            "buckets",
            F.count("*"),
        )
        if not oversized_count:
            break
        finalized_dfs.append(entries_df.join(oversized_df, "bucket", "left_anti"))
        entries_df = stage(
            entries_df.join(oversized_df, "bucket", "left_semi"), "entries"
        )
    distance_expr = F.arrow_udf(_edit_distances, IntegerType())("first", "second")
    candidates_df = stage(
        _candidate_pairs(union_batches([*finalized_dfs, entries_df])).distinct(),
        "candidates",
    )
    long_pairs_df = candidates_df.where("distance IS NULL").withColumn(
        "distance", distance_expr
    )
    return candidates_df.where("distance IS NOT NULL").union(
        long_pairs_df.where(f"distance <= {MAX_EDITS}")
    )


register_module_by_value(__name__)
