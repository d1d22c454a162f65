"""Iterative proportional fitting: scaling the cells of sparse tables towards target marginal totals."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.shares import attach_group_totals
from tallyfold.sources.staging import stage, stage_with_metric

MAX_CELLS_PER_TASK = 1_000_000


def _fit_in_tasks(
    cells: DataFrame,
    group_col: str,
    value_col: str,
    margins: Mapping[str, str],
    sweeps: int,
) -> DataFrame:
    def fit_group(table: pa.Table) -> pa.Table:
        fitted = table[value_col].to_numpy()
        axes = [
            (
                table[axis]
                .combine_chunks()
                .dictionary_encode("encode")
                .indices.to_numpy(),
                table[margin].to_numpy(),
            )
            for axis, margin in margins.items()
        ]
        for _ in range(sweeps):
            for axis_codes, target_totals in axes:
                fitted = (
                    fitted * target_totals / np.bincount(axis_codes, fitted)[axis_codes]
                )
        return table.set_column(
            table.schema.get_field_index(value_col), value_col, pa.array(fitted)
        )

    return cells.groupBy(group_col).applyInArrow(fit_group, cells.schema)


def _fit_by_joins(
    cells: DataFrame,
    group_col: str,
    value_col: str,
    margins: Mapping[str, str],
    sweeps: int,
) -> DataFrame:
    for _ in range(sweeps):
        for axis, margin in margins.items():
            with_totals = attach_group_totals(
                cells, (group_col, axis), F.sum(value_col).alias("_sum")
            )
            cells = with_totals.withColumn(
                value_col, F.expr(f"{value_col} * {margin} / _sum")
            ).drop("_sum")
        cells = stage(cells, "fitted")
    return cells


def fit_marginals(
    cells: DataFrame,
    group_col: str,
    value_col: str,
    margins: Mapping[str, str],
    sweeps: int,
    max_cells: int = MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Scale each group's positive ``value_col`` values along each axis in turn, for ``sweeps`` iterations.

    ``margins`` maps each axis column to the column holding its target total; the last margin is matched
    exactly. Groups of up to ``max_cells`` cells run all iterations in a single task. Larger groups use
    aggregations and joins, at a cost of two shuffles per step.
    """
    with_counts = attach_group_totals(cells, [group_col], F.expr("count(*) AS _cells"))
    with_counts, max_group_size = stage_with_metric(
        with_counts, "cells", F.max("_cells")
    )
    small_groups = _fit_in_tasks(
        with_counts.where(f"_cells <= {max_cells}").drop("_cells"),
        group_col,
        value_col,
        margins,
        sweeps,
    )
    if not max_group_size or max_group_size <= max_cells:
        return small_groups
    large_groups = _fit_by_joins(
        with_counts.where(f"_cells > {max_cells}").drop("_cells"),
        group_col,
        value_col,
        margins,
        sweeps,
    )
    return small_groups.unionByName(large_groups)
