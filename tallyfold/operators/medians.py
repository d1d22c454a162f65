"""Exact medians for groups of any size.

Spark's ``median`` keeps every distinct value of a group in one task's memory. Clamping values to bounds
around the median does not change it, so bounds for oversized groups are computed first, using
mergeable quantile sketches. Each pass narrows them by a factor of about fifty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted
from tallyfold.operators.joins import null_safe_join
from tallyfold.sources.staging import stage_with_metric

MAX_VALUES_PER_GROUP = 50_000

_NUM_QUANTILES = 256
_SKETCH_ACCURACY = 16 * _NUM_QUANTILES
_QUANTILE_GRID = (
    "array("
    + ", ".join(f"{step / _NUM_QUANTILES}D" for step in range(_NUM_QUANTILES + 1))
    + ")"
)
_WITHIN_BOUNDS = "coalesce(_value > _low, true) AND coalesce(_value < _high, true)"


def _narrow_bounds(with_bounds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return tighter bounds around each group's two middle values, and an estimated count of values within them."""
    sketches = with_bounds.groupBy(*group_cols).agg(
        F.expr("count(*) AS size"),
        F.expr("count_if(_value <= _low) AS below"),
        F.expr(f"count_if({_WITHIN_BOUNDS}) AS inside"),
        F.expr(
            f"percentile_approx(if({_WITHIN_BOUNDS}, _value, NULL), {_QUANTILE_GRID}, {_SKETCH_ACCURACY}) AS grid"
        ),
        F.expr("max(_low) AS low"),
        F.expr("max(_high) AS high"),
    )
    # Pad each side by one grid step and one rank to allow for sketch error and rounding.
    low_step = f"floor(try_divide(lower_rank - 1, inside) * {_NUM_QUANTILES}) - 1"
    high_step = f"ceil(try_divide(upper_rank, inside) * {_NUM_QUANTILES}) + 1"
    low, high = (
        f"grid[int(least(greatest({step}, 0), {_NUM_QUANTILES}))]"
        for step in (low_step, high_step)
    )
    ranked = sketches.selectExpr(
        "*",
        "(size + 1) DIV 2 - below AS lower_rank",
        "size DIV 2 + 1 - below AS upper_rank",
    )
    return ranked.selectExpr(
        *group_cols,
        f"coalesce(if(lower_rank >= 1, {low}, NULL), low) AS _low",
        f"coalesce(if(upper_rank <= inside, {high}, NULL), high) AS _high",
        f"inside * 5 DIV {_NUM_QUANTILES} AS _remaining",
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with its exact ``median`` and value count, ``n_values``. Nulls are ignored.

    The input is scanned several times, so stage it first if it is expensive to compute.
    """
    values = df.selectExpr(*group_cols, f"double({quoted(value_col)}) AS _value").where(
        "_value IS NOT NULL"
    )
    with_bounds = values.selectExpr(
        "*", "double(NULL) AS _low", "double(NULL) AS _high"
    )
    max_remaining = values.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
    while max_remaining and max_remaining > max_values:
        bounds, max_remaining = stage_with_metric(
            _narrow_bounds(with_bounds, group_cols), "brackets", F.max("_remaining")
        )
        with_bounds = null_safe_join(values, bounds, group_cols)
    return with_bounds.groupBy(*group_cols).agg(
        F.expr("median(least(greatest(_value, _low), _high)) AS median"),
        F.expr("count(*) AS n_values"),
    )
