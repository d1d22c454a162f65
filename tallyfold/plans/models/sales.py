"""Sales forecasting, price-based weight imputation and discount response models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.columns import clean_text_columns
from tallyfold.operators.joins import null_safe_join
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.plans.models.outlets import LAST_KNOWN_MONTH
from tallyfold.plans.reporting.company import compute_monthly_totals
from tallyfold.schema import COMPANY_SHEETS, PRODUCT_LEVELS, STREET_SHEET
from tallyfold.sources.staging import stage

# Weight of the budget in the blended forecast; the remainder goes to the prior year.
_BUDGET_WEIGHT = 0.7

# Shrinkage strength: the row count at which a group's estimate and its parent level's have equal weight.
_FORECAST_PRIOR_ROWS = 100
_PRICE_PRIOR_ROWS = 2

# Log prices are summed as fixed-point integers at this scale, so leave-one-out subtraction is exact.
_LOG_PRICE_SCALE = 10_000


def _with_level_totals(
    df: DataFrame, levels: Sequence[Sequence[str]], **aggregations: str
) -> DataFrame:
    """Add a ``<name>_<depth>`` column for each named aggregate at each level of a hierarchy."""
    enriched = df
    for depth, key in enumerate(levels):
        aggregates = [
            F.expr(f"{aggregate_sql} AS {name}_{depth}")
            for name, aggregate_sql in aggregations.items()
        ]
        if key:
            enriched = null_safe_join(enriched, df.groupBy(*key).agg(*aggregates), key)
        else:
            grand_totals = df.agg(F.struct(*aggregates)).scalar()
            enriched = (
                enriched.withColumn("overall", grand_totals)
                .select("*", "overall.*")
                .drop("overall")
            )
    return enriched


def forecast_sales(
    rows: DataFrame, last_known_month: int = LAST_KNOWN_MONTH
) -> DataFrame:
    """Return ``forecast_cop``, actuals and budget per office, category and month after ``last_known_month``.

    Blends the budget, scaled by year-to-date attainment, with the prior year, scaled by year-to-date growth.
    Both ratios are shrunk toward the parent level (office to category to company), more so for groups with few rows.
    """
    levels = ((), ("categoria",), ("categoria", "oficina_ventas"))
    monthly_totals = compute_monthly_totals(
        rows,
        actual="sum(venta_neta_cop)",
        budget="sum(ppto_neto_cop)",
        prior="sum(venta_neta_ant_cop)",
        n="count(*)",
    )
    ytd_aggregations = {
        name: f"sum(if(month_no <= {last_known_month}, {name}, 0))"
        for name in ("actual", "budget", "prior", "n")
    }
    monthly_with_ytd = _with_level_totals(
        stage(monthly_totals, "months"), levels, **ytd_aggregations
    )

    def build_ratio_sql(baseline: str) -> str:
        ratio_sql = "1D"
        for depth in range(len(levels)):
            level_weight = f"if({baseline}_{depth} > 0, n_{depth} / (n_{depth} + {_FORECAST_PRIOR_ROWS if depth else 1}), 0)"
            ratio_sql = f"({level_weight} * coalesce(try_divide(actual_{depth}, {baseline}_{depth}), 0) + (1 - {level_weight}) * {ratio_sql})"
        return ratio_sql

    budget_weight = f"CASE WHEN prior <= 0 THEN 1 WHEN budget <= 0 THEN 0 ELSE {_BUDGET_WEIGHT}D END"
    forecast_sql = f"{budget_weight} * budget * {build_ratio_sql('budget')} + (1 - {budget_weight}) * prior * {build_ratio_sql('prior')}"
    return monthly_with_ytd.where(f"month_no > {last_known_month}").selectExpr(
        "oficina_ventas",
        "categoria",
        "month_no",
        "actual AS actual_cop",
        "budget AS budget_cop",
        f"greatest({forecast_sql}, 0) AS forecast_cop",
    )


def impute_kilos(rows: DataFrame) -> DataFrame:
    """Compute ``estimated_kg`` for each street row with positive sales, using a leave-one-out price estimate.

    The mean log price is shrunk toward the parent level (product to brand to category to global), so an
    unseen product falls back to the estimate for its parent.
    """
    levels = ((), ("categoria",), ("categoria", "marca"), PRODUCT_LEVELS)
    raw_key_columns = [f"raw_{level}" for level in PRODUCT_LEVELS]
    positive_sales = (
        filter_by_sheets(rows, [STREET_SHEET])
        .where("venta_neta_cop > 0")
        .selectExpr(
            "row_id",
            "venta_neta_cop",
            "if(venta_neta_kg > 0, venta_neta_kg, NULL) AS known_kg",
            f"bigint((ln(venta_neta_cop) - ln(known_kg)) * {_LOG_PRICE_SCALE}) AS log_price",
            *(
                f"{level} AS {raw_column}"
                for level, raw_column in zip(PRODUCT_LEVELS, raw_key_columns)
            ),
        )
    )
    # The model uses the raw text as its join key, so the individual sales rows never need cleaning.
    products = positive_sales.groupBy(*raw_key_columns).agg(
        F.expr("count(log_price) AS n"), F.expr("sum(log_price) AS logs")
    )
    products = products.selectExpr(
        "*",
        *(
            f"{raw_column} AS {level}"
            for level, raw_column in zip(PRODUCT_LEVELS, raw_key_columns)
        ),
    )
    products = stage(clean_text_columns(products, PRODUCT_LEVELS), "products")
    model = stage(
        _with_level_totals(products, levels, n="sum(n)", logs="coalesce(sum(logs), 0)"),
        "prices",
    )

    def build_leave_one_out_sql(depth: int) -> tuple[str, str]:
        return (
            f"(logs_{depth} - coalesce(log_price, 0))",
            f"(n_{depth} - int(log_price IS NOT NULL))",
        )

    log_price_sql = "try_divide({}, {})".format(*build_leave_one_out_sql(0))
    for sum_sql, count_sql in map(build_leave_one_out_sql, range(1, len(levels))):
        log_price_sql = f"({sum_sql} + {_PRICE_PRIOR_ROWS} * {log_price_sql}) / ({count_sql} + {_PRICE_PRIOR_ROWS})"
    return null_safe_join(positive_sales, model, raw_key_columns).selectExpr(
        "row_id",
        "known_kg",
        f"venta_neta_cop / exp({log_price_sql} / {_LOG_PRICE_SCALE}) AS estimated_kg",
    )


def fit_discount_response(rows: DataFrame, min_rows: int = 10) -> DataFrame:
    """Fit a least-squares regression of log volume growth on the discount rate for each category."""
    observations = (
        filter_by_sheets(rows, COMPANY_SHEETS)
        .where(
            "venta_neta_cop > 0 AND venta_neta_kg > 0 AND venta_neta_ant_kg > 0 AND coalesce(dctos_act, 0) >= 0"
        )
        .selectExpr(
            "categoria",
            "coalesce(dctos_act / (venta_neta_cop + dctos_act), 0) AS rate",
            "ln(venta_neta_kg / venta_neta_ant_kg) AS growth",
        )
    )
    can_fit = f"count(*) >= {min_rows} AND min(rate) < max(rate)"
    return (
        clean_text_columns(observations)
        .groupBy("categoria")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(rate) AS mean_rate"),
            F.expr(f"if({can_fit}, regr_slope(growth, rate), NULL) AS slope"),
            F.expr(f"if({can_fit}, regr_intercept(growth, rate), NULL) AS intercept"),
        )
    )
