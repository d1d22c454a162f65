"""Joins that stay parallel when the join key is skewed.

Nothing here forces a broadcast. Spark broadcasts a side only if its size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted

# Constraint propagation derives a constraint for every combination of column aliases in a join condition,
# so an expression over many columns makes planning exponentially slow.
_MAX_HASHED_COLUMNS = 2


def skew_join_condition(
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    null_safe_keys: Collection[str] = (),
) -> str:
    """Build a SQL equi-join condition that lets Spark split a skewed key across tasks.

    Adaptive query execution splits a skewed partition only if each side is read directly from its own
    shuffle, which is not true of a side just aggregated on the join key. Also joining on a hash of the
    last key columns forces that shuffle.
    """
    hashes = (
        f"xxhash64({', '.join(keys[-_MAX_HASHED_COLUMNS:])})"
        for keys in (left_keys, right_keys)
    )
    equalities = (
        f"{left} {'<=>' if left in null_safe_keys else '='} {right}"
        for left, right in zip(left_keys, right_keys)
    )
    return " AND ".join([" = ".join(hashes), *equalities])


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    also: str = "true",
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join that allows skewed keys to be split.

    ``also`` is an additional SQL join condition on non-key columns.
    """
    left_schema = left.schema
    right_schema = right.schema
    for name in join_keys:
        if (
            left_schema[name].dataType.simpleString()
            != right_schema[name].dataType.simpleString()
        ):
            raise TypeError(
                f"join key {name} is {left_schema[name].dataType} here and {right_schema[name].dataType} there"
            )
    aliases = {name: f"_key_{position}" for position, name in enumerate(join_keys)}
    nullable_keys = [
        quoted(name)
        for name in join_keys
        if left_schema[name].nullable and right_schema[name].nullable
    ]
    condition = skew_join_condition(
        [quoted(name) for name in join_keys], list(aliases.values()), nullable_keys
    )
    aliased_right = right.withColumnsRenamed(aliases)
    return left.join(aliased_right, F.expr(f"{condition} AND ({also})"), how).drop(
        *aliases.values()
    )


def lookup_enrich(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table. Each row appears once per match, or once with nulls if unmatched."""
    return null_safe_join(df, lookup, join_keys, "left")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Inner-join two DataFrames, appending ``suffixes`` to the non-key columns present in both."""
    shared_cols = (set(left.columns) & set(right.columns)) - set(join_keys)
    left, right = (
        df.toDF(
            *(name + suffix if name in shared_cols else name for name in df.columns)
        )
        for df, suffix in zip((left, right), suffixes)
    )
    return null_safe_join(left, right, join_keys)
