"""What-if budget scenarios for changes in price, volume and discounts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted
from tallyfold.operators.columns import require_columns
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.normalize import filter_by_sale_types
from tallyfold.schema import (
    AGENT_CHANNEL,
    AGENT_OUTLET_TYPE,
    SALE_TYPE_DIRECT,
    SALE_TYPE_PURCHASE,
)

_FACTORS = ("price", "volume", "discount")


@dataclass(frozen=True)
class ScenarioAdjustment:
    """Multipliers applied to facts that match every equality filter in ``where``. Nulls never match."""

    price: float = 1.0
    volume: float = 1.0
    discount: float = 1.0
    where: Mapping[str, str] = field(default_factory=dict)

    def factor(self, name: str) -> Column:
        matches = reduce(
            and_,
            (F.col(quoted(column)) == value for column, value in self.where.items()),
            F.lit(True),
        )
        return F.when(matches, float(getattr(self, name))).otherwise(1.0)


PLANNING_SCENARIOS = {
    "base": [],
    "price_rise": [
        ScenarioAdjustment(price=1.05),
        ScenarioAdjustment(price=1.03, where={"sector": "Lacteos"}),
        ScenarioAdjustment(volume=0.98, where={"canal": AGENT_CHANNEL}),
    ],
    "discount_cut": [
        ScenarioAdjustment(discount=0.9),
        ScenarioAdjustment(discount=0.8, where={"sub_canal_dctos": AGENT_OUTLET_TYPE}),
        ScenarioAdjustment(
            volume=0.97, where={"canal": "Moderno", "sector": "Bebidas"}
        ),
    ],
}


def _build_scenario_factors(
    name: str, adjustments: Sequence[ScenarioAdjustment]
) -> Column:
    combined_factors = (
        reduce(
            mul,
            (adjustment.factor(factor_name) for adjustment in adjustments),
            F.lit(1.0),
        ).alias(factor_name)
        for factor_name in _FACTORS
    )
    return F.struct(F.lit(name).alias("scenario"), *combined_factors)


def simulate_budget(
    facts: DataFrame,
    scenarios: Mapping[str, Sequence[ScenarioAdjustment]],
    key: Sequence[str] = ("oficina_ventas", "canal", "categoria", "mes"),
) -> DataFrame:
    """Compute the company's budgeted kilos, discounts and net sales per scenario and ``key``.

    Price and volume scale both the gross budget and its discounts, and overlapping adjustments multiply. The
    facts are aggregated once, by ``key`` and the adjustments' filter columns, regardless of the number of scenarios.
    """
    if not scenarios:
        raise ValueError("name at least one scenario")
    filter_columns = (
        column
        for adjustments in scenarios.values()
        for adjustment in adjustments
        for column in adjustment.where
    )
    grain = list(dict.fromkeys([*key, *filter_columns]))
    require_columns(facts, grain)
    base_budget = sum_by(
        filter_by_sale_types(facts, SALE_TYPE_DIRECT, SALE_TYPE_PURCHASE),
        grain,
        ("ppto_neto_kg", "ppto_neto_cop", "ppto_dctos"),
    )
    return (
        base_budget.select(
            "*",
            F.inline(
                F.array(*map(_build_scenario_factors, scenarios, scenarios.values()))
            ),
        )
        .groupBy("scenario", *key)
        .agg(
            F.expr("sum(ppto_neto_kg * volume) AS budget_kg"),
            F.expr("sum(ppto_dctos * price * volume * discount) AS discounts_cop"),
            F.expr(
                "sum((ppto_neto_cop + ppto_dctos * (1 - discount)) * price * volume) AS net_cop"
            ),
        )
    )
