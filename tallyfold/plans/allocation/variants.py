"""Allocations that preserve purchase totals. Amounts that cannot be allocated are reported as unassigned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.months import month_number
from tallyfold.functions.numbers import EXACT_INTEGER_TYPE
from tallyfold.operators.hints import hint_no_broadcast
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.allocate import street_weights_by_outlet_type
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import (
    ALLOCATION_KEY,
    ITEM_KEY,
    ITEM_MONTH_KEY,
    PRODUCT_LEVELS,
    SALE_TYPE_PURCHASE,
    SALES_MEASURES,
    SALE_TYPE_STREET,
    UNASSIGNED,
)
from tallyfold.sources.staging import stage

_NET_SALES_COLUMN = "venta_neta_cop"
_OUTLET_OR_UNASSIGNED = f"coalesce(tipologia, '{UNASSIGNED}') AS tipologia"
_ALLOCATED_PESOS = f"coalesce({_NET_SALES_COLUMN} * weight_{_NET_SALES_COLUMN} / total_{_NET_SALES_COLUMN}, {_NET_SALES_COLUMN}) + 0 AS allocated_cop"
_AGENT_MONTH = tuple(name for name in ALLOCATION_KEY if name not in PRODUCT_LEVELS)
_LEVELS = range(len(PRODUCT_LEVELS) + 1)
_FALLBACK_KEY = (
    "fallback_level",
    *(f"peer_{name}" if name in PRODUCT_LEVELS else name for name in ALLOCATION_KEY),
)


def _sum_purchases(
    normalized: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return sum_by(filter_by_sale_types(normalized, SALE_TYPE_PURCHASE), key, measures)


def allocate_conserving(normalized: DataFrame) -> DataFrame:
    """Allocate every sales measure by allocation key and outlet type.

    Measures with a missing or zero street total go to one additional unassigned row for the key.
    """
    key_window = f"OVER (PARTITION BY {', '.join(ALLOCATION_KEY)} ORDER BY tipologia)"
    weights_df = street_weights_by_outlet_type(
        filter_by_sale_types(normalized, SALE_TYPE_STREET)
    ).selectExpr("*", f"row_number() {key_window} AS place")
    joined_df = _sum_purchases(normalized, ALLOCATION_KEY, SALES_MEASURES).join(
        hint_no_broadcast(weights_df), list(ALLOCATION_KEY), "left"
    )

    has_zero_total = {name: f"coalesce(total_{name}, 0) = 0" for name in SALES_MEASURES}
    allocated_fields = ", ".join(
        f"if({has_zero_total[name]}, 0, {name} * weight_{name} / total_{name}) + 0 AS {name}"
        for name in SALES_MEASURES
    )
    unassigned_fields = ", ".join(
        f"if({has_zero_total[name]}, {name}, 0) AS {name}" for name in SALES_MEASURES
    )
    # The first row of each key also emits the unassigned row, which avoids a second pass over the join.
    emit_unassigned = (
        f"coalesce(place, 1) = 1 AND ({' OR '.join(has_zero_total.values())})"
    )
    return (
        joined_df.selectExpr(
            *ALLOCATION_KEY,
            f"""inline(array(struct(place IS NOT NULL AS wanted, tipologia, {allocated_fields}),
                             struct({emit_unassigned} AS wanted, '{UNASSIGNED}' AS tipologia, {unassigned_fields})))""",
        )
        .where("wanted")
        .drop("wanted")
    )


def allocate_whole_pesos(normalized: DataFrame) -> DataFrame:
    """Allocate net sales in whole ``pesos`` by allocation key and outlet type, preserving totals exactly.

    Outlet types with positive weight get the integer part of their share, and the rest is assigned by the
    largest remainder method. Uses decimal arithmetic because amount times weight can easily overflow 64 bits.
    """
    rounded_df = normalized.withColumn(
        _NET_SALES_COLUMN,
        F.expr(f"cast(bigint(round({_NET_SALES_COLUMN})) AS {EXACT_INTEGER_TYPE})"),
    )
    key = ", ".join(ALLOCATION_KEY)
    weights_df = (
        sum_by(
            filter_by_sale_types(rounded_df, SALE_TYPE_STREET),
            (*ALLOCATION_KEY, "tipologia"),
            [_NET_SALES_COLUMN],
        )
        .withColumnRenamed(_NET_SALES_COLUMN, "weight")
        .where("weight > 0")
        .selectExpr("*", f"sum(weight) OVER (PARTITION BY {key}) AS total")
    )
    quotas_df = (
        _sum_purchases(rounded_df, ALLOCATION_KEY, [_NET_SALES_COLUMN])
        .join(hint_no_broadcast(weights_df), list(ALLOCATION_KEY), "left")
        .selectExpr(
            "*",
            f"coalesce(abs({_NET_SALES_COLUMN}) * weight DIV total, abs({_NET_SALES_COLUMN})) AS quota",
            f"abs({_NET_SALES_COLUMN}) * weight % total AS remainder",
        )
    )
    unallocated_pesos = (
        f"abs({_NET_SALES_COLUMN}) - sum(quota) OVER (PARTITION BY {key})"
    )
    remainder_rank = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY remainder DESC, tipologia)"
    )
    return quotas_df.selectExpr(
        "*", f"quota + if({remainder_rank} <= {unallocated_pesos}, 1, 0) AS amount"
    ).selectExpr(
        *ALLOCATION_KEY,
        _OUTLET_OR_UNASSIGNED,
        f"bigint(if({_NET_SALES_COLUMN} < 0, -amount, amount)) AS pesos",
    )


def allocate_with_earlier_weights(normalized: DataFrame) -> DataFrame:
    """Allocate net sales by item, month and outlet type across all workbooks.

    An as-of join takes the weights from ``weights_month``: the latest month, up to and including the
    purchase month, in which the item's street sales were positive.
    """
    weights_df = (
        sum_by(
            filter_by_sale_types(normalized, SALE_TYPE_STREET),
            (*ITEM_MONTH_KEY, "tipologia"),
            [_NET_SALES_COLUMN],
        )
        .select(
            *ITEM_KEY,
            month_number("mes").alias("weights_month"),
            "tipologia",
            F.col(_NET_SALES_COLUMN).alias(f"weight_{_NET_SALES_COLUMN}"),
        )
        .where("weights_month IS NOT NULL")
    )
    month_window = f"PARTITION BY {', '.join(ITEM_KEY)} ORDER BY weights_month RANGE"
    valid_weights_df = (
        weights_df.selectExpr(
            "*",
            f"sum(weight_{_NET_SALES_COLUMN}) OVER ({month_window} CURRENT ROW) AS total_{_NET_SALES_COLUMN}",
        )
        .where(f"total_{_NET_SALES_COLUMN} > 0")
        .selectExpr(
            "*",
            f"min(weights_month) OVER ({month_window} BETWEEN 1 FOLLOWING AND 11 FOLLOWING) AS next_month",
        )
    )
    purchases_df = _sum_purchases(
        normalized, ITEM_MONTH_KEY, [_NET_SALES_COLUMN]
    ).withColumn("month_no", month_number("mes"))
    as_of_condition = (
        "weights_month <= month_no AND coalesce(month_no < next_month, true)"
    )
    joined_df = null_safe_join(
        purchases_df.where("month_no IS NOT NULL"),
        hint_no_broadcast(valid_weights_df),
        ITEM_KEY,
        "left",
        also=as_of_condition,
    )
    return joined_df.selectExpr(
        *ITEM_MONTH_KEY, _OUTLET_OR_UNASSIGNED, "weights_month", _ALLOCATED_PESOS
    )


def _level_window(level: int) -> str:
    """Return a level's window clause. Its key is a prefix of each lower level's, so all share one shuffle and sort."""
    return f"OVER (PARTITION BY {', '.join((*_AGENT_MONTH, *PRODUCT_LEVELS[: len(PRODUCT_LEVELS) - level]))})"


def _with_fallback_level(normalized: DataFrame) -> DataFrame:
    """Sum purchases by key and street sales by key and outlet type, adding ``fallback_level`` and its street total.

    Rows are pre-aggregated so the windows process one row per product and outlet type, even for skewed agents.
    """
    agent_sales_df = filter_by_sale_types(
        normalized, SALE_TYPE_PURCHASE, SALE_TYPE_STREET
    ).selectExpr(
        *ALLOCATION_KEY,
        f"tipo_venta = '{SALE_TYPE_STREET}' AS is_street",
        f"if(tipo_venta = '{SALE_TYPE_STREET}', tipologia, NULL) AS tipologia",
        _NET_SALES_COLUMN,
    )
    aggregated_df = sum_by(
        agent_sales_df, (*ALLOCATION_KEY, "is_street", "tipologia"), [_NET_SALES_COLUMN]
    )
    total_exprs = (
        f"sum(street) {_level_window(level)} AS total_{level}" for level in _LEVELS
    )
    return (
        aggregated_df.repartition(*_AGENT_MONTH)
        .sortWithinPartitions(*_AGENT_MONTH, *PRODUCT_LEVELS)
        .selectExpr("*", f"if(is_street, {_NET_SALES_COLUMN}, NULL) AS street")
        .selectExpr("*", *total_exprs)
        .selectExpr(
            *aggregated_df.columns,
            f"CASE {' '.join(f'WHEN total_{n} > 0 THEN {n}' for n in _LEVELS)} END AS fallback_level",
            f"CASE {' '.join(f'WHEN total_{n} > 0 THEN total_{n}' for n in _LEVELS)} END AS total_{_NET_SALES_COLUMN}",
        )
    )


def _with_requested_levels(rows: DataFrame) -> DataFrame:
    """Add ``asked_<level>``: whether any purchase in the row's group at that level uses it as its fallback level."""
    requested_exprs = (
        f"max(purchase_level = {level}) {_level_window(level)} AS asked_{level}"
        for level in _LEVELS
    )
    purchase_levels_df = rows.selectExpr(
        "*", "if(is_street, NULL, fallback_level) AS purchase_level"
    )
    return purchase_levels_df.selectExpr(*rows.columns, *requested_exprs)


def _with_fallback_key(rows: DataFrame) -> DataFrame:
    """Add a ``peer_<level>`` join key per product level, blank where the row's ``fallback_level`` ignores it."""
    levels = enumerate(reversed(PRODUCT_LEVELS))
    return rows.selectExpr(
        "*",
        *(
            f"if(fallback_level > {level}, '', {name}) AS peer_{name}"
            for level, name in levels
        ),
    )


def allocate_with_fallback(normalized: DataFrame) -> DataFrame:
    """Allocate net sales by allocation key and outlet type, using the finest product level with street sales.

    ``fallback_level`` is the number of product levels, from brand upwards, that were dropped to find a
    positive street total for the same workbook, office, agent and month.
    """
    # Materialize so the windows run once; otherwise rounding could make purchases and weights disagree on a near-zero total.
    rows = stage(_with_requested_levels(_with_fallback_level(normalized)), "levels")
    purchases_df = rows.where("NOT is_street").drop("is_street", "tipologia")

    # Explode street totals only to the fallback levels used by a purchase in the same group.
    requested_levels = ", ".join(
        f"if(asked_{level}, {level}, NULL)" for level in _LEVELS
    )
    street_df = (
        rows.where("is_street")
        .selectExpr(
            *ALLOCATION_KEY,
            "tipologia",
            _NET_SALES_COLUMN,
            f"explode(array({requested_levels})) AS fallback_level",
        )
        .where("fallback_level IS NOT NULL")
    )
    weights_df = (
        _with_fallback_key(street_df)
        .groupBy(*_FALLBACK_KEY, "tipologia")
        .agg(F.sum(_NET_SALES_COLUMN).alias(f"weight_{_NET_SALES_COLUMN}"))
    )
    return null_safe_join(
        _with_fallback_key(purchases_df),
        hint_no_broadcast(weights_df),
        _FALLBACK_KEY,
        "left",
    ).selectExpr(
        *ALLOCATION_KEY, _OUTLET_OR_UNASSIGNED, "fallback_level", _ALLOCATED_PESOS
    )
