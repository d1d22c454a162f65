"""Monetary-unit sampling, which gives each peso, rather than each row, an equal chance of being audited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import EXACT_INTEGER_TYPE
from tallyfold.operators.columns import clean_text_columns
from tallyfold.operators.running import running_totals
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.schema import PURCHASE_SHEET


def purchase_audit_sample(df: DataFrame, num_points: int = 50) -> DataFrame:
    """Sample purchase rows at evenly spaced points along each office's cumulative peso amount.

    Rows are ordered by ``row_id`` and each point is the midpoint of its interval, so the sample is deterministic.
    """
    purchases_df = clean_text_columns(
        filter_by_sheets(df, [PURCHASE_SHEET])
        .selectExpr("row_id", "oficina_ventas", "floor(abs(venta_neta_cop)) AS pesos")
        .where("pesos > 0")
    )
    cumulative_df = running_totals(
        purchases_df,
        ["oficina_ventas"],
        ["row_id"],
        reach=F.col("pesos").cast(EXACT_INTEGER_TYPE),
    )

    def count_points_up_to(amount_expr: str) -> str:
        return (
            f"(2 * {num_points} * ({amount_expr}) + reach_total) DIV (2 * reach_total)"
        )

    return cumulative_df.selectExpr(
        "row_id",
        "oficina_ventas",
        "pesos",
        "bigint(reach_total) AS office_pesos",
        f"int({count_points_up_to('reach')} - {count_points_up_to('reach - pesos')}) AS hits",
    ).where("hits > 0")
