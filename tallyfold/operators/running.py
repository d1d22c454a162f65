"""Running totals that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.sources.staging import stage


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Add a running total (``<name>``) and a group total (``<name>_total``) for each named measure.

    Rows are range-partitioned into evenly sized blocks. Running totals are computed within each block, then
    offset by the totals of the preceding blocks. A group has at most one block per shuffle partition.
    ``order_cols`` must break all ties. Pass a constant 1 as a measure to get row numbers.
    """
    # Range boundaries are sampled, so materialize the blocks to give both consumers the same partitioning.
    partitioned_df = df.withColumns(measures).repartitionByRange(
        *group_cols, *order_cols
    )
    blocks_df = stage(
        partitioned_df.withColumn("_block", F.spark_partition_id()), "blocks"
    )
    block_key = [*group_cols, "_block"]

    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = sum_by(blocks_df, block_key, list(measures)).select(
        *block_key,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_sums_df = blocks_df.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )
    running_total_exprs = {
        name: F.expr(f"coalesce(_before_{name}, 0) + coalesce({name}, 0)")
        for name in measures
    }
    return (
        null_safe_join(block_sums_df, offsets_df, block_key)
        .withColumns(running_total_exprs)
        .drop("_block", *(f"_before_{name}" for name in measures))
    )
