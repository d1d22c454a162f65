"""Reports on company sales (direct sales and agent purchases). All take raw sheet rows as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.months import month_number
from tallyfold.functions.numbers import sums
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.running import running_totals
from tallyfold.operators.totals import sum_by, sum_by_cleaned_keys
from tallyfold.plans.load.normalize import normalize_totals, filter_by_sheets
from tallyfold.schema import COMPANY_SHEETS, ITEM_KEY, MONTHS, PRODUCT_LEVELS

# A customer gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked customers.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def _compute_company_totals(
    raw_df: DataFrame,
    rules_df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    return sum_by(
        normalize_totals(
            filter_by_sheets(raw_df, COMPANY_SHEETS), rules_df, group_cols, measures
        ),
        group_cols,
        measures,
    )


def compute_monthly_totals(raw_df: DataFrame, **agg_exprs: str) -> DataFrame:
    """Compute the named aggregates per office, category and ``month_no``, excluding unrecognised month labels."""
    totals_df = sum_by_cleaned_keys(
        filter_by_sheets(raw_df, COMPANY_SHEETS),
        ("oficina_ventas", "categoria", "mes"),
        **agg_exprs,
    )
    return (
        totals_df.withColumn("month_no", month_number("mes"))
        .where("month_no IS NOT NULL")
        .drop("mes")
    )


def build_product_growth_rollup(raw_df: DataFrame) -> DataFrame:
    """Compute year-over-year growth and share of parent sales at every ``depth`` of the product hierarchy."""
    measures = ("venta_neta_cop", "venta_neta_ant_cop")
    products_df = sum_by_cleaned_keys(
        filter_by_sheets(raw_df, COMPANY_SHEETS),
        PRODUCT_LEVELS,
        **{name: f"sum({name})" for name in measures},
    )
    depth = F.expr(f"{len(PRODUCT_LEVELS)} - bit_count(grouping_id()) AS depth")
    rollup_df = products_df.rollup(*PRODUCT_LEVELS).agg(depth, *sums(measures))
    parent_path = (
        f"slice(array({', '.join(PRODUCT_LEVELS)}), 1, greatest(depth - 1, 0))"
    )
    parent_sales = f"sum(venta_neta_cop) OVER (PARTITION BY depth, {parent_path})"
    return rollup_df.selectExpr(
        "depth",
        *PRODUCT_LEVELS,
        *measures,
        "try_divide(venta_neta_cop - venta_neta_ant_cop, abs(venta_neta_ant_cop)) AS growth",
        f"if(depth > 0, coalesce(try_divide(venta_neta_cop, {parent_sales}), 0), NULL) AS share_of_parent",
    )


def compute_year_to_date_budget(raw_df: DataFrame) -> DataFrame:
    """Compute year-to-date (YTD) sales and budget for all twelve months per office and category.

    The outlook is YTD sales plus the remaining budget.
    """
    monthly_df = compute_monthly_totals(
        raw_df, sales="sum(venta_neta_cop)", budget="sum(ppto_neto_cop)"
    )
    all_months_df = (
        monthly_df.groupBy("oficina_ventas", "categoria")
        .agg(
            F.expr(
                "map_from_entries(collect_list((month_no, (sales, budget)))) AS year"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {len(MONTHS)})) AS month_no")
        .selectExpr(
            "oficina_ventas",
            "categoria",
            "month_no",
            "coalesce(year[month_no].sales, 0) AS sales_cop",
            "coalesce(year[month_no].budget, 0) AS budget_cop",
        )
    )
    window_spec = "PARTITION BY oficina_ventas, categoria ORDER BY month_no"
    remaining_budget = f"sum(budget_cop) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    return all_months_df.selectExpr(
        "*",
        f"sum(sales_cop) OVER ({window_spec}) AS ytd_sales_cop",
        f"sum(budget_cop) OVER ({window_spec}) AS ytd_budget_cop",
        f"sum(sales_cop) OVER ({window_spec}) + coalesce({remaining_budget}, 0) AS outlook_cop",
    )


def build_price_volume_bridge(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Decompose the year-over-year sales change into item-level effects, summed per office and category.

    Items with positive volume in both years have a volume effect (at the prior-year price) and a price effect.
    For all other items, the entire change is classified as new, lost or other business.
    """
    measures = (
        "venta_neta_cop",
        "venta_neta_kg",
        "venta_neta_ant_cop",
        "venta_neta_ant_kg",
    )
    items_df = _compute_company_totals(raw_df, rules_df, ITEM_KEY, measures).toDF(
        *ITEM_KEY, "cop", "kg", "cop0", "kg0"
    )
    bridge_exprs = {
        "prior_cop": "cop0",
        "volume_effect": "if(kg > 0 AND kg0 > 0, (kg - kg0) * cop0 / kg0, 0)",
        "price_effect": "if(kg > 0 AND kg0 > 0, cop - kg * cop0 / kg0, 0)",
        "new_effect": "if(kg > 0 AND kg0 <= 0, cop - cop0, 0)",
        "lost_effect": "if(kg <= 0 AND kg0 > 0, cop - cop0, 0)",
        "other_effect": "if(kg <= 0 AND kg0 <= 0, cop - cop0, 0)",
        "current_cop": "cop",
    }
    return items_df.groupBy("oficina_ventas", "categoria").agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in bridge_exprs.items())
    )


def find_top_budget_shortfalls(
    raw_df: DataFrame, rules_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each office's ``top_n`` customers by budget shortfall, with their share of the office's total shortfall."""
    shortfalls_df = (
        _compute_company_totals(
            raw_df,
            rules_df,
            ("oficina_ventas", "cod_cliente"),
            ("venta_neta_cop", "ppto_neto_cop"),
        )
        .selectExpr("*", "ppto_neto_cop - venta_neta_cop AS shortfall_cop")
        .where("shortfall_cop > 0")
    )
    # Spark pushes the row_number limit below the shuffle, so each office's task receives only top-N candidates.
    rank_expr = "row_number() OVER (PARTITION BY oficina_ventas ORDER BY shortfall_cop DESC, cod_cliente) AS place"
    top_shortfalls_df = shortfalls_df.selectExpr("*", rank_expr).where(
        f"place <= {top_n}"
    )
    office_totals_df = shortfalls_df.groupBy("oficina_ventas").agg(
        F.expr("sum(shortfall_cop) AS office_shortfall")
    )
    return null_safe_join(
        top_shortfalls_df, office_totals_df, ["oficina_ventas"]
    ).selectExpr(
        "oficina_ventas",
        "place",
        "cod_cliente",
        "venta_neta_cop",
        "ppto_neto_cop",
        "shortfall_cop",
        "shortfall_cop / office_shortfall AS share_of_shortfall",
    )


def classify_customers_abc(raw_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Rank customers with positive sales company-wide and assign ABC classes by cumulative sales share."""
    customers_df = _compute_company_totals(
        raw_df, rules_df, ["cod_cliente"], ["venta_neta_cop"]
    ).where("venta_neta_cop > 0")
    ranked_df = running_totals(
        customers_df,
        (),
        (F.desc("venta_neta_cop"), "cod_cliente"),
        place=F.lit(1),
        sales=F.col("venta_neta_cop"),
    )
    when_clauses = " ".join(
        f"WHEN 100 * (sales - venta_neta_cop) < {threshold} * sales_total THEN '{name}'"
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked_df.selectExpr(
        "cod_cliente",
        "venta_neta_cop",
        "place",
        "sales / sales_total AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc",
    )
