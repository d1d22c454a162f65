"""Spreading what agents buy over the outlet types they resell to.

Within one allocation key, purchases are summed per identity, which gives k of them. Each is paired with
each street row and receives ``purchase * street / (k * W)`` of every sales measure, W being that
measure's total over the key's street rows.

This does not conserve totals. A key without street rows loses its sales, a measure whose W is 0 is lost,
and a key with several identities receives their mean. ``plans.allocation`` explains these gaps and offers
allocations without them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import sums
from tallyfold.operators.columns import split_measures, with_constant_columns
from tallyfold.operators.combine import union_align, union_batches
from tallyfold.operators.hints import hint_no_broadcast, hint_exchange_reuse
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import (
    AGENT_OUTLET_TYPE,
    ALLOCATION_KEY,
    DISCOUNT_MEASURES,
    IDENTITY_COLUMNS,
    MEASURES,
    SALE_TYPE_PURCHASE,
    PURCHASE_SHEET,
    SALES_MEASURES,
    SALE_TYPE_STREET,
)


def aggregate_purchases(normalized: DataFrame) -> DataFrame:
    """One row per allocation key and identity, with all measures summed."""
    return sum_by(
        filter_by_sale_types(normalized, SALE_TYPE_PURCHASE),
        (*ALLOCATION_KEY, *IDENTITY_COLUMNS),
        MEASURES,
    )


def purchases_by_key(normalized: DataFrame) -> DataFrame:
    """One row per allocation key with purchases: its measures and ``n_identities``."""
    return (
        aggregate_purchases(normalized)
        .groupBy(*ALLOCATION_KEY)
        .agg(F.expr("count(*) AS n_identities"), *sums(MEASURES))
    )


def street_totals_by_key(normalized: DataFrame, *more: str) -> DataFrame:
    """One row per allocation key with street rows: ``street_rows``, ``total_<measure>`` and ``more`` aggregates."""
    aggregates = [
        "count(*) AS street_rows",
        *(f"sum({name}) AS total_{name}" for name in SALES_MEASURES),
        *more,
    ]
    return (
        filter_by_sale_types(normalized, SALE_TYPE_STREET)
        .groupBy(*ALLOCATION_KEY)
        .agg(*map(F.expr, aggregates))
    )


def street_weights_by_outlet_type(
    street: DataFrame,
    key: Sequence[str] = ALLOCATION_KEY,
    measures: Sequence[str] = SALES_MEASURES,
) -> DataFrame:
    """One row per key and outlet type: ``street_rows``, ``weight_<measure>`` and the key's ``total_<measure>``.

    The rows are summed before the window, which therefore sees one row per outlet type however hot the key.
    """
    by_type = street.groupBy(*key, "tipologia").agg(
        F.expr("count(*) AS street_rows"),
        *(F.expr(f"sum({name}) AS weight_{name}") for name in measures),
    )
    over_key = f"OVER (PARTITION BY {', '.join(key)})"
    return by_type.selectExpr(
        "*", *(f"sum(weight_{name}) {over_key} AS total_{name}" for name in measures)
    )


def _allocated_sales_exprs() -> list[str]:
    # Adding 0 turns the -0.0 of a zero share of a return into 0.0.
    return [
        f"coalesce(try_divide(weight_{name}, n_identities * total_{name}), 0) * {name} + 0 AS {name}"
        for name in SALES_MEASURES
    ]


def allocate_to_street_rows(purchases: DataFrame, normalized: DataFrame) -> DataFrame:
    """One row per collapsed purchase and street row of its key, with the allocated sales.

    k and W come from one partial aggregate and are put on the smaller purchase side, so the street rows
    are shuffled once. Both joins can be split, whether a key is hot in street rows or in identities.
    """
    weights = filter_by_sale_types(normalized, SALE_TYPE_STREET).selectExpr(
        *ALLOCATION_KEY,
        "tipologia",
        *(f"{name} AS weight_{name}" for name in SALES_MEASURES),
    )
    divisors = (
        union_batches([purchases.selectExpr(*ALLOCATION_KEY, "1 AS identity"), weights])
        .groupBy(*ALLOCATION_KEY)
        .agg(
            F.expr("count(identity) AS n_identities"),
            *(F.expr(f"sum(weight_{m}) AS total_{m}") for m in SALES_MEASURES),
        )
        .where(f"n_identities > 0 AND total_{SALES_MEASURES[0]} IS NOT NULL")
    )
    # In another order the key hashes differently. Joins that shared one partitioning could not be split.
    with_divisor = null_safe_join(
        purchases, hint_no_broadcast(divisors), ALLOCATION_KEY[::-1]
    )
    pairs = null_safe_join(weights, hint_no_broadcast(with_divisor), ALLOCATION_KEY)
    return pairs.selectExpr(
        *ALLOCATION_KEY, *IDENTITY_COLUMNS, "tipologia", *_allocated_sales_exprs()
    )


def allocate_by_type(normalized: DataFrame) -> DataFrame:
    """The allocated sales per allocation key and outlet type, and the ``n_pairs`` they stand for.

    The sums equal those of the pairs, which are never formed. Use this for anything that only adds them up.
    """
    mix = street_weights_by_outlet_type(
        filter_by_sale_types(normalized, SALE_TYPE_STREET)
    )
    return mix.join(
        hint_no_broadcast(purchases_by_key(normalized)), list(ALLOCATION_KEY)
    ).selectExpr(
        *ALLOCATION_KEY,
        "tipologia",
        "street_rows * n_identities AS n_pairs",
        *_allocated_sales_exprs(),
    )


def as_discount_rows(purchases: DataFrame) -> DataFrame:
    """Book purchases under the agent's own outlet type, where discounts stay instead of being spread."""
    return with_constant_columns(
        purchases, {"tipologia": AGENT_OUTLET_TYPE, "tipo_venta": SALE_TYPE_PURCHASE}
    )


def union_purchase_rows(allocated: DataFrame, discounts: DataFrame) -> DataFrame:
    """Allocated sales and discounts as one table, each with 0 in the other's measures."""
    rows = union_align([allocated, as_discount_rows(discounts)], MEASURES)
    return with_constant_columns(
        rows, {"tipo_venta": SALE_TYPE_PURCHASE, "sheet": PURCHASE_SHEET}
    )


def allocate_purchases(normalized: DataFrame) -> DataFrame:
    """What replaces the purchase sheet: the pairs, and a discount row per collapsed purchase, matched or not."""
    sales, discounts = split_measures(
        hint_exchange_reuse(aggregate_purchases(normalized)),
        SALES_MEASURES,
        DISCOUNT_MEASURES,
    )
    return union_purchase_rows(allocate_to_street_rows(sales, normalized), discounts)
