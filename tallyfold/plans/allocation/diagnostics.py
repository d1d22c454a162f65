"""Diagnostics showing how the standard allocation distributes purchases, and where and why amounts are lost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import sums
from tallyfold.operators.hints import hint_no_broadcast, hint_exchange_reuse
from tallyfold.operators.joins import null_safe_join, lookup_enrich
from tallyfold.operators.recode import recode_values
from tallyfold.operators.totals import sum_by, unpivot_totals
from tallyfold.plans.load.allocate import (
    allocate_by_type,
    purchases_by_key,
    street_totals_by_key,
)
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.plans.load.reconcile import reconcile_by
from tallyfold.schema import (
    ALLOCATION_KEY,
    ITEM_MONTH_KEY,
    SALE_TYPE_PURCHASE,
    SALES_MEASURES,
)

ABSOLUTE_TOLERANCE = 1e-3
RELATIVE_TOLERANCE = 1e-9


def purchases_by_outlet_type(normalized: DataFrame) -> DataFrame:
    """Sum allocated sales by outlet type, with counts of the contributing pairs and agents."""
    agent_totals_df = sum_by(
        allocate_by_type(normalized),
        ("tipologia", "cod_cliente"),
        ("n_pairs", *SALES_MEASURES),
    )
    return agent_totals_df.groupBy("tipologia").agg(
        F.expr("sum(n_pairs) AS n_rows"),
        F.expr("count(*) AS n_agents"),
        *sums(SALES_MEASURES),
    )


def _join_purchases_to_street(
    normalized: DataFrame, street_totals_df: DataFrame
) -> DataFrame:
    return purchases_by_key(normalized).join(
        hint_no_broadcast(street_totals_df), list(ALLOCATION_KEY), "left"
    )


def gap_by_cause(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Break down the gap between source and loaded purchases by cause, per workbook and sales measure.

    Amounts are lost to missing street rows, street weights that sum to 0, and averaging across multiple
    identities. Duplicate lookup entries inflate the loaded amounts.
    """
    duplicate_counts_df = lookup.groupBy("tipologia").agg(
        F.expr("count(*) - 1 AS surplus")
    )
    street_totals_df = street_totals_by_key(
        lookup_enrich(normalized, duplicate_counts_df, ["tipologia"]),
        *(
            f"sum({name} * coalesce(surplus, 0)) AS repeated_{name}"
            for name in SALES_MEASURES
        ),
    )
    # SQL templates for one key's contribution to each output column; {0} is the measure placeholder.
    templates = {
        "total_real": "{0}",
        "lost_unmatched": "if(street_rows IS NULL, {0}, 0)",
        "lost_zero_weight": "if(total_{0} = 0, {0}, 0)",
        "lost_averaging": "if(total_{0} <> 0, {0} * (n_identities - 1) / n_identities, 0)",
        "added_by_lookup": "if(total_{0} <> 0, {0} / n_identities * (repeated_{0} / total_{0}), 0)",
        "total_calculado": "if(total_{0} <> 0, {0} / n_identities * (1 + repeated_{0} / total_{0}), 0)",
    }
    key_gaps_df = unpivot_totals(
        _join_purchases_to_street(normalized, street_totals_df),
        ["workbook_id"],
        SALES_MEASURES,
        **templates,
    )
    return sum_by(key_gaps_df, ("workbook_id", "variable"), list(templates))


def allocation_exceptions(normalized: DataFrame) -> DataFrame:
    """Return allocation keys whose net sales are lost or distorted, with the first matching ``problem``."""
    street_totals_df = street_totals_by_key(
        normalized, "min(venta_neta_cop) AS lowest_weight"
    )
    return (
        _join_purchases_to_street(normalized, street_totals_df)
        .selectExpr(
            *ALLOCATION_KEY,
            """CASE WHEN street_rows IS NULL THEN 'no_street'
                    WHEN total_venta_neta_cop = 0 THEN 'zero_weight'
                    WHEN n_identities > 1 THEN 'several_identities'
                    WHEN lowest_weight < 0 THEN 'negative_weight' END AS problem""",
            "n_identities",
            "venta_neta_cop AS purchase_cop",
            "coalesce(street_rows, 0) AS street_rows",
            "coalesce(total_venta_neta_cop, 0) AS street_cop",
        )
        .where("problem IS NOT NULL")
    )


def unstable_allocations(normalized: DataFrame, max_leverage: float = 3) -> DataFrame:
    """Return allocation keys whose street sales and returns net to nearly zero.

    Their totals reconcile, so other checks miss them, but their outlet types receive very large offsetting
    amounts. ``leverage`` is the absolute amount booked per peso allocated, and
    ``booked_cop`` is the gross amount booked.
    """
    street_totals_df = street_totals_by_key(
        normalized, "sum(abs(venta_neta_cop)) AS turnover"
    )
    return (
        _join_purchases_to_street(normalized, street_totals_df)
        .selectExpr(
            *ALLOCATION_KEY,
            "venta_neta_cop AS purchase_cop",
            "total_venta_neta_cop AS street_cop",
            "try_divide(turnover, abs(total_venta_neta_cop)) AS leverage",
            "leverage * abs(venta_neta_cop) / n_identities AS booked_cop",
        )
        .where(f"leverage > {max_leverage}")
    )


def unused_street_sales(normalized: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return allocation keys with street sales but no matching purchase, and the most likely ``reason``.

    Street rows are not recoded, so they do not match recoded purchases ('old_code'). They also never match
    purchases from a different workbook ('other_workbook').
    """
    purchase_keys_df = hint_exchange_reuse(
        filter_by_sale_types(normalized, SALE_TYPE_PURCHASE)
        .groupBy(*ALLOCATION_KEY)
        .count()
    ).drop("count")
    unmatched_df = street_totals_by_key(normalized).join(
        hint_no_broadcast(purchase_keys_df), list(ALLOCATION_KEY), "left_anti"
    )

    item_months_df = (
        purchase_keys_df.select(*ITEM_MONTH_KEY)
        .distinct()
        .selectExpr("*", "true AS in_other_workbook")
    )
    unmatched_df = null_safe_join(
        unmatched_df, hint_no_broadcast(item_months_df), ITEM_MONTH_KEY, "left"
    )
    recoded_df = recode_values(
        unmatched_df.selectExpr("*", "cod_cliente AS own_code"),
        rules_df,
        ["cod_cliente"],
    )
    flagged_df = null_safe_join(
        recoded_df,
        hint_no_broadcast(purchase_keys_df.selectExpr("*", "true AS under_new_code")),
        ALLOCATION_KEY,
        "left",
    )
    return flagged_df.withColumn("cod_cliente", F.col("own_code")).selectExpr(
        *ALLOCATION_KEY,
        """CASE WHEN under_new_code THEN 'old_code'
                WHEN in_other_workbook THEN 'other_workbook'
                ELSE 'no_purchase' END AS reason""",
        "street_rows",
        "total_venta_neta_cop AS street_cop",
    )


def reconcile_by_agent(facts_df: DataFrame, normalized: DataFrame) -> DataFrame:
    """Compare loaded and source purchases per agent and measure; ``balanced`` means within rounding tolerance."""
    tolerance_expr = f"{ABSOLUTE_TOLERANCE}D + {RELATIVE_TOLERANCE}D * abs(total_real)"
    return reconcile_by(facts_df, normalized, ["cod_cliente"]).selectExpr(
        "*", f"abs(total_calculado - total_real) <= {tolerance_expr} AS balanced"
    )
