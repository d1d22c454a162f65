"""Group shares and proportional allocation.

Group totals are aggregated and joined back rather than computed over a window. A window would process an
entire group in one task, whereas groupBy uses partial aggregation and the join can be split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted
from tallyfold.functions.numbers import safe_ratio
from tallyfold.operators.columns import fill_measures
from tallyfold.operators.hints import hint_no_broadcast
from tallyfold.operators.joins import null_safe_join


def attach_group_totals(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each group's named aggregates back to its rows, using null-safe key matching."""
    return null_safe_join(df, df.groupBy(*map(quoted, key)).agg(*aggregates), key)


def _share(weight_col: str, total_col: str) -> Column:
    # Decimal sums are exact, but decimal division would keep only a few places, so divide as doubles.
    return safe_ratio(
        F.expr(f"double({quoted(weight_col)})"), F.expr(f"double({quoted(total_col)})")
    )


def share_of_group(
    df: DataFrame, key: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_rows`` and, per weight column, the row's fraction of the group total as ``share_<weight>``.

    Missing weights are treated as 0, negative weights are used as is, and a total of 0 gives a share of 0.
    """
    total_cols = {weight_col: f"_total_{i}" for i, weight_col in enumerate(weight_cols)}
    with_totals_df = attach_group_totals(
        fill_measures(df, weight_cols),
        key,
        F.expr("count(*) AS group_rows"),
        *(
            F.expr(f"sum({quoted(weight_col)}) AS {total_col}")
            for weight_col, total_col in total_cols.items()
        ),
    )
    share_exprs = {
        f"share_{weight_col}": _share(weight_col, total_col)
        for weight_col, total_col in total_cols.items()
    }
    return with_totals_df.withColumns(share_exprs).drop(*total_cols.values())


def allocate_proportionally(
    df: DataFrame,
    amounts_df: DataFrame,
    key: Sequence[str],
    weight_col: str,
    amount_col: str,
) -> DataFrame:
    """Allocate each key's ``amount_col`` across its rows by ``weight_col``, adding ``share`` and ``allocated``.

    Unmatched rows on either side are dropped. Multiple amounts for the same key are summed, so the
    full amount is allocated unless the key's weights sum to 0.
    """
    quoted_keys = [quoted(name) for name in key]
    df = fill_measures(df, [weight_col])
    weights_df = df.selectExpr(*quoted_keys, f"{quoted(weight_col)} AS _weight")
    filled_amounts_df = fill_measures(amounts_df, [amount_col]).selectExpr(
        *quoted_keys, f"double({quoted(amount_col)}) AS _amount"
    )
    totals_df = (
        weights_df.unionByName(filled_amounts_df, allowMissingColumns=True)
        .groupBy(*quoted_keys)
        .agg(F.expr("sum(_weight) AS _weight"), F.expr("sum(_amount) AS _amount"))
        .where("_amount IS NOT NULL")
    )
    return (
        null_safe_join(df, hint_no_broadcast(totals_df), key)
        .withColumn("share", _share(weight_col, "_weight"))
        .withColumn("allocated", F.expr("share * _amount + 0"))
        .drop("_weight", "_amount")
    )
