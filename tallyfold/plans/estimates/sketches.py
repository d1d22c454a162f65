"""Approximate distinct counts, quantiles and heavy hitters, using bounded-size sketches of raw sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import clean_text_columns
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.plans.quality.profile import get_priced_rows
from tallyfold.schema import BLANK_TEXTS, COMPANY_SHEETS, KNOWN_SHEETS

# 2 ** 13 hashes per sketch: exact up to that many customers, with a standard error of 1.1% beyond.
_REACH_LG_NOM_ENTRIES = 13

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_reach_sketches(df: DataFrame) -> DataFrame:
    """Build a sketch of buying customers per brand and office. Sketches from later loads can be appended.

    A theta sketch depends only on the set of customers, so duplicates and row order do not affect it.
    """
    sales_df = filter_by_sheets(df, COMPANY_SHEETS).where("venta_neta_cop > 0")
    customer_expr = f"if(cod_cliente IN {BLANK_TEXTS}, NULL, cod_cliente)"
    return (
        clean_text_columns(sales_df, ("marca", "oficina_ventas", "cod_cliente"))
        .groupBy("marca", "oficina_ventas")
        .agg(
            F.expr(f"count({customer_expr}) AS n_rows"),
            F.expr(
                f"theta_sketch_agg({customer_expr}, {_REACH_LG_NOM_ENTRIES}) AS buyers"
            ),
        )
        .where("n_rows > 0")
    )


def estimate_customer_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ``customers`` per brand and office, plus a brand-level rollup with a null office."""
    return sketches_df.groupingSets(
        [["marca", "oficina_ventas"], ["marca"]], "marca", "oficina_ventas"
    ).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(
            f"theta_sketch_estimate(theta_union_agg(buyers, {_REACH_LG_NOM_ENTRIES})) AS customers"
        ),
    )


def estimate_price_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of price per kilo by sheet and category."""
    return (
        clean_text_columns(get_priced_rows(df), ["categoria"])
        .groupBy("sheet", "categoria")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.percentile_approx("price", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
        .selectExpr(
            "sheet",
            "categoria",
            "n_rows",
            "prices[0] AS p05",
            "prices[1] AS p50",
            "prices[2] AS p95",
        )
    )


def find_frequent_customers(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every customer code with at least ``min_share`` of all rows, and none with less than half of that.

    Each task emits one frequent-items sketch instead of a count per customer. With m counters, the error is below
    3.5 / m of the row count (here under a tenth of ``min_share``), so the threshold is midway between the bounds.
    """
    num_counters = round(40 / min_share)
    top_k = round(2 / min_share)
    return (
        clean_text_columns(filter_by_sheets(df, KNOWN_SHEETS), ["cod_cliente"])
        .agg(
            F.expr(f"approx_top_k(cod_cliente, {top_k}, {num_counters}) AS frequent"),
            F.expr("count(*) AS total_rows"),
        )
        .selectExpr("inline(frequent) AS (cod_cliente, estimated_rows)", "total_rows")
        .where(f"estimated_rows >= {0.75 * min_share} * total_rows")
    )
