"""Monthly reports on commercial agents. Window functions run over monthly aggregates, never over raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.months import month_number
from tallyfold.operators.totals import sum_by_cleaned_keys
from tallyfold.plans.load.normalize import normalize_totals, filter_by_sheets
from tallyfold.schema import AGENT_SHEETS, STREET_SHEET


def compute_inventory_buildup(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Compute kilograms purchased and resold per agent, category and month.

    ``stock_change_kg`` is the year-to-date difference between the two. ``sell_through`` is the ratio of
    resold to purchased kilograms over a rolling window of three calendar months.
    """
    monthly_df = (
        normalize_totals(
            filter_by_sheets(raw_df, AGENT_SHEETS),
            rules_df,
            ("cod_cliente", "categoria", "mes"),
            ["venta_neta_kg"],
        )
        .groupBy("cod_cliente", "categoria", month_number("mes").alias("month_no"))
        .agg(
            F.expr("sum(if(is_purchase, venta_neta_kg, 0)) AS bought_kg"),
            F.expr("sum(if(is_purchase, 0, venta_neta_kg)) AS sold_kg"),
        )
        .where("month_no IS NOT NULL")
    )
    window_spec = "PARTITION BY cod_cliente, categoria ORDER BY month_no"
    rolling_bought, rolling_sold = (
        f"sum({name}) OVER ({window_spec} RANGE 2 PRECEDING)"
        for name in ("bought_kg", "sold_kg")
    )
    return monthly_df.selectExpr(
        "*",
        f"sum(bought_kg - sold_kg) OVER ({window_spec}) AS stock_change_kg",
        f"if({rolling_bought} > 0, {rolling_sold} / {rolling_bought}, NULL) AS sell_through",
    )


def aggregate_monthly_outlet_sales(raw_df: DataFrame) -> DataFrame:
    """Sum (``pesos``) and count (``n_rows``) positive street sales per agent, ``month_no`` and outlet type."""
    sales_df = filter_by_sheets(raw_df, [STREET_SHEET]).where("venta_neta_cop > 0")
    totals_df = sum_by_cleaned_keys(
        sales_df,
        ("cod_cliente", "mes", "tipologia"),
        pesos="sum(venta_neta_cop)",
        n_rows="count(*)",
    )
    return (
        totals_df.withColumn("month_no", month_number("mes"))
        .where("month_no IS NOT NULL")
        .drop("mes")
    )


def compute_outlet_mix_shift(raw_df: DataFrame) -> DataFrame:
    """Compute the overlap of each agent's outlet mix with its previous reported month: 0 is disjoint, 1 identical."""
    agent_window = "PARTITION BY cod_cliente ORDER BY month_no RANGE"
    over_outlet_type = "OVER (PARTITION BY cod_cliente, tipologia ORDER BY month_no)"
    return (
        aggregate_monthly_outlet_sales(raw_df)
        .selectExpr(
            "*",
            f"pesos / sum(pesos) OVER ({agent_window} CURRENT ROW) AS share",
            f"max(month_no) OVER ({agent_window} BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_month",
        )
        .selectExpr(
            "*",
            f"if(lag(month_no) {over_outlet_type} = previous_month, lag(share) {over_outlet_type}, 0) AS share_before",
        )
        .groupBy("cod_cliente", "month_no")
        .agg(
            F.expr("count(*) AS n_types"),
            F.expr("min_by(tipologia, (-pesos, tipologia)) AS top_type"),
            F.expr("max(previous_month) AS previous_month"),
            F.expr(
                "sum(if(previous_month IS NULL, NULL, least(share, share_before))) AS overlap"
            ),
        )
    )
