"""DataFrame unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyfold.operators.columns import fill_measures


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def union_align(
    dfs: Iterable[DataFrame], measures: Sequence[str] | None = None
) -> DataFrame:
    """Union DataFrames with different measure columns, filling missing measures with 0."""
    return fill_measures(union_batches(dfs), measures)
