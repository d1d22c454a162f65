"""Greedy search for the slices that best explain the variance between sales and budget."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain, product
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyfold.functions.numbers import safe_ratio, sums
from tallyfold.operators.hints import spread
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import (
    SALE_TYPE_DIRECT,
    PRODUCT_LEVELS,
    SALE_TYPE_PURCHASE,
    UNASSIGNED,
)
from tallyfold.sources.staging import stage

# Each dimension lists its hierarchy levels from coarsest to finest.
SLICE_DIMENSIONS = (("oficina_ventas",), ("canal",), PRODUCT_LEVELS, ("mes",))

_MEASURES = ("venta_neta_cop", "ppto_neto_cop")
_AMOUNTS = (*_MEASURES, "gap_cop", "excess_cop")


def _build_grouping_sets(dimensions: Sequence[Sequence[str]]) -> list[list[str]]:
    """Build the candidate grouping sets. Each dimension contributes nothing, a hierarchy prefix or a single level."""
    level_options = [
        sorted(
            {
                (),
                *(tuple(levels[:depth]) for depth in range(len(levels) + 1)),
                *((level,) for level in levels),
            }
        )
        for levels in dimensions
    ]
    return [list(chain(*combination)) for combination in product(*level_options)]


def _find_best_slice(
    residuals_df: DataFrame, columns: Sequence[str], grouping_sets: Sequence[list[str]]
) -> Row:
    """Return the slice for which fitting a separate attainment rate most reduces the budget-weighted squared error."""
    return (
        residuals_df.groupingSets(grouping_sets, *columns)
        .agg(
            F.expr("bit_count(grouping_id()) AS columns_left_out"),
            *sums(("pull", "weight")),
        )
        .where("weight > 0")
        # Score in single precision so that slices covering the same rows tie and the one with the fewest filters wins.
        .orderBy(
            F.expr("float(pull * pull / weight)").desc(),
            F.desc("columns_left_out"),
            *map(F.desc, columns),
        )
        .select(*columns)
        .first()
    )


def _with_residuals(totals_df: DataFrame, expected_rate: Column) -> DataFrame:
    residuals_df = totals_df.withColumn(
        "excess_cop", F.col("gap_cop") - expected_rate * F.col("weight")
    )
    # Clip each residual to +/- its weight so that a single data entry error cannot outrank real trends.
    return residuals_df.selectExpr(
        "*", "greatest(-weight, least(excess_cop, weight)) AS pull"
    )


def explain_budget_variance(
    facts_df: DataFrame,
    max_slices: int = 5,
    dimensions: Sequence[Sequence[str]] = SLICE_DIMENSIONS,
) -> DataFrame:
    """Explain the company's budget variance with up to ``max_slices`` slices over any combination of ``dimensions``.

    Step 0 is the company total. Each later step selects the slice that deviates most from the expectation
    fitted by earlier steps, so an underperforming category is reported once rather than once per office.
    Columns that a slice does not filter on are null. ``gap_cop`` is the slice's total variance, and
    ``excess_cop`` is the residual left unexplained by earlier steps.
    """
    columns = list(chain(*dimensions))
    grouping_sets = _build_grouping_sets(dimensions)
    company_df = filter_by_sale_types(
        facts_df, SALE_TYPE_DIRECT, SALE_TYPE_PURCHASE
    ).fillna(UNASSIGNED, subset=columns)
    totals_df = sum_by(company_df, columns, _MEASURES).selectExpr(
        "*",
        "venta_neta_cop - ppto_neto_cop AS gap_cop",
        "if(ppto_neto_cop > 0, ppto_neto_cop, abs(venta_neta_cop)) AS weight",
    )
    totals_df = stage(spread(totals_df, *columns), "variance")

    report_rows, expected_rate = [], F.lit(0.0)
    for step in range(max_slices + 1):
        residuals_df = _with_residuals(totals_df, expected_rate)
        slice_values = (
            _find_best_slice(residuals_df, columns, grouping_sets)
            if step
            else [None] * len(columns)
        )
        predicates = (
            F.col(name) == value
            for name, value in zip(columns, slice_values)
            if value is not None
        )
        in_slice = reduce(and_, predicates, F.lit(True))
        slice_totals = (
            residuals_df.where(in_slice)
            .agg(*sums((*_AMOUNTS, "pull", "weight")))
            .first()
        )
        if not slice_totals.weight or (
            step and abs(slice_totals.pull) <= 1e-9 * slice_totals.weight
        ):
            break
        report_rows.append(
            (step, *slice_values, *(slice_totals[name] for name in _AMOUNTS))
        )
        expected_rate += F.when(
            in_slice, slice_totals.pull / slice_totals.weight
        ).otherwise(0.0)

    schema_fields = [
        "step int",
        *(f"{name} string" for name in columns),
        *(f"{name} double" for name in _AMOUNTS),
    ]
    report_df = facts_df.sparkSession.createDataFrame(
        report_rows, ", ".join(schema_fields)
    )
    return report_df.withColumn("attainment", safe_ratio(*_MEASURES))
