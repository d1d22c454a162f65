"""Reports on the fact table. All aggregates are sums, so they accept either ``condensed_facts`` or the stored facts."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import safe_ratio, sums
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import SALE_TYPE_DIRECT, MONTHS, SALE_TYPE_PURCHASE


def build_budget_attainment_cube(facts_df: DataFrame) -> DataFrame:
    """Build a cube of sales versus budget over office, channel and month, separately for each sale type.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: office (4), channel (2) and month (1). It
    distinguishes a subtotal from a null channel caused by a missing lookup entry.
    """
    dimensions = ("oficina_ventas", "canal", "mes")
    measures = ("venta_neta_cop", "ppto_neto_cop")
    grouping_sets = [
        ["tipo_venta", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    # Pre-aggregate to avoid replicating every fact row across the eight grouping sets.
    totals_df = sum_by(facts_df, ("tipo_venta", *dimensions), measures)
    cube_df = totals_df.groupingSets(grouping_sets, "tipo_venta", *dimensions).agg(
        F.expr("int(grouping_id()) AS rolled_up"), *sums(measures)
    )
    return cube_df.select(
        "tipo_venta",
        "rolled_up",
        *dimensions,
        *measures,
        safe_ratio(*measures).alias("attainment"),
    )


def summarize_discounts_by_channel(facts_df: DataFrame) -> DataFrame:
    """Sum company discounts per sector and attributed channel, and express them as a share of gross sales."""
    totals_df = sum_by(
        filter_by_sale_types(facts_df, SALE_TYPE_DIRECT, SALE_TYPE_PURCHASE),
        ("canal_dctos", "sub_canal_dctos", "sector"),
        ("dctos_act", "ppto_dctos", "venta_neta_cop", "ppto_neto_cop"),
    )
    return totals_df.withColumns(
        {
            "discount_rate": safe_ratio(
                "dctos_act", F.expr("venta_neta_cop + dctos_act")
            ),
            "budget_rate": safe_ratio(
                "ppto_dctos", F.expr("ppto_neto_cop + ppto_dctos")
            ),
        }
    )


def pivot_monthly_sales(facts_df: DataFrame) -> DataFrame:
    """Pivot net sales by month per sale type, channel and brand, adding columns for unrecognised months and the total."""
    group_cols = ("tipo_venta", "canal", "marca")
    pivot_conditions = {
        **{label.lower(): f"mes = '{label}'" for label in MONTHS},
        "other": f"mes NOT IN {MONTHS}",
        "total": "true",
    }
    return facts_df.groupBy(*group_cols).agg(
        *(
            F.expr(f"sum(if({condition}, venta_neta_cop, 0)) AS cop_{name}")
            for name, condition in pivot_conditions.items()
        )
    )
