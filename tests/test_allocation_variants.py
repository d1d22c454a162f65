"""Test the total-preserving allocation variants on hand-computed cases and check that each key sums to its purchases."""

import pytest
from pyspark.sql import functions as F

from tallyfold.operators.recode import rules_from_mapping
from tallyfold.plans.allocation import variants
from tallyfold.plans.load.normalize import normalize_sheets, filter_by_sale_types
from tallyfold.schema import (
    ALLOCATION_KEY,
    ITEM_MONTH_KEY,
    MONTHS,
    SALE_TYPE_PURCHASE,
    SALES_MEASURES,
    UNASSIGNED,
)
from tallyfold.sources.staging import stage
from tests.builders import (
    EDGE_CASE_RULES,
    make_edge_case_rows,
    purchase,
    sheet_rows,
    street,
)
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture
def check(spark):
    def assert_allocation(variant, rows, columns: str, expected, rules=None):
        normalized_df = normalize_sheets(
            sheet_rows(spark, rows), rules and rules_from_mapping(spark, rules)
        )
        assert_same_rows(
            to_tuples(variant(normalized_df).select(*columns.split())), expected
        )

    return assert_allocation


def test_conserving_sums_purchases_per_key_and_leaves_unweighted_amounts_unassigned(
    check,
):
    rows = [
        purchase(cop=60, kg=6),
        purchase(cop=40, kg=2, nif="other"),
        purchase("200", 7, 1),
    ]
    rows += [street(cop=30, kg=1), street(outlet="Hotel", cop=10, kg=-1)]
    expected = [("100", "Tienda", 75.0, 0.0), ("100", "Hotel", 25.0, 0.0)]
    expected += [("100", UNASSIGNED, 0.0, 8.0), ("200", UNASSIGNED, 7.0, 1.0)]
    check(
        variants.allocate_conserving,
        rows,
        "cod_cliente tipologia venta_neta_cop venta_neta_kg",
        expected,
    )


def test_whole_pesos_uses_largest_remainder_and_breaks_ties_by_name(check):
    rows = [
        purchase("1", 100),
        *(street("1", outlet, 5) for outlet in "CAB"),
        street("1", "Returns", -9),
    ]
    rows += [
        purchase("2", -10),
        street("2", "A", 1),
        street("2", "B", 2),
        purchase("3", 4.4),
    ]
    expected = [
        ("1", "A", 34),
        ("1", "B", 33),
        ("1", "C", 33),
        ("2", "A", -3),
        ("2", "B", -7),
        ("3", UNASSIGNED, 4),
    ]
    check(variants.allocate_whole_pesos, rows, "cod_cliente tipologia pesos", expected)


def test_earlier_weights_come_from_the_latest_month_with_positive_sales(check):
    rows = [
        purchase(cop=100, mes=month) for month in ("ENE", "FEB", "ABR", "JUN", "Ene")
    ]
    rows += [
        street(cop=3, mes="FEB", workbook_id=2),
        street(outlet="Hotel", cop=1, mes="FEB"),
    ]
    rows += [street(cop=-5, mes="MAR"), street(outlet="Bar", mes="MAY")]
    expected = [
        (month, *share)
        for month in ("FEB", "ABR")
        for share in (("Tienda", 2, 75.0), ("Hotel", 2, 25.0))
    ]
    expected += [("ENE", UNASSIGNED, None, 100.0), ("JUN", "Bar", 5, 100.0)]
    check(
        variants.allocate_with_earlier_weights,
        rows,
        "mes tipologia weights_month allocated_cop",
        expected,
    )


def test_fallback_stops_at_nearest_level_with_positive_sales(check):
    rows = [
        purchase(cop=1),
        purchase(cop=20, marca="Other"),
        purchase(cop=80, sector="Other"),
        purchase(mes="FEB"),
    ]
    rows += [
        street(cop=3),
        street(outlet="Bar", cop=-1, marca="Other"),
        street(outlet="Hotel", cop=6, linea="Far"),
    ]
    expected = [
        ("Tienda", 0, 1.0),
        ("Tienda", 1, 30.0),
        ("Bar", 1, -10.0),
        (UNASSIGNED, None, 10.0),
    ]
    expected += [("Tienda", 5, 30.0), ("Bar", 5, -10.0), ("Hotel", 5, 60.0)]
    check(
        variants.allocate_with_fallback,
        rows,
        "tipologia fallback_level allocated_cop",
        expected,
    )


def test_delimiter_in_recode_target_does_not_cause_key_collision(check):
    rows = [purchase("9", mes="X"), street("100", mes="ENE")]
    rules = {"cod_cliente": {"9": "100|ENE"}}
    check(
        variants.allocate_with_fallback,
        rows,
        "cod_cliente tipologia",
        [("100|ENE", UNASSIGNED)],
        rules,
    )


@pytest.fixture(scope="module")
def normalized(spark):
    return stage(
        normalize_sheets(
            sheet_rows(spark, make_edge_case_rows()),
            rules_from_mapping(spark, EDGE_CASE_RULES),
        ),
        "odd",
    )


@pytest.mark.parametrize(
    ("variant", "key", "amounts"),
    [
        (
            variants.allocate_conserving,
            ALLOCATION_KEY,
            dict(zip(SALES_MEASURES, SALES_MEASURES)),
        ),
        (
            variants.allocate_whole_pesos,
            ALLOCATION_KEY,
            {"pesos": "round(venta_neta_cop)"},
        ),
        (
            variants.allocate_with_earlier_weights,
            ITEM_MONTH_KEY,
            {"allocated_cop": f"if(mes IN {MONTHS}, venta_neta_cop, 0)"},
        ),
        (
            variants.allocate_with_fallback,
            ALLOCATION_KEY,
            {"allocated_cop": "venta_neta_cop"},
        ),
    ],
)
def test_allocation_preserves_total_per_key(normalized, variant, key, amounts):
    negated_purchases_df = filter_by_sale_types(
        normalized, SALE_TYPE_PURCHASE
    ).selectExpr(*key, *(f"-{amount}" for amount in amounts.values()))
    balances_df = (
        variant(normalized)
        .select(*key, *amounts)
        .union(negated_purchases_df)
        .groupBy(*key)
        .agg(*map(F.sum, amounts))
    )
    differences = [
        abs(value) for row in to_tuples(balances_df.drop(*key)) for value in row
    ]
    assert len(differences) > 100 and max(differences) < 0.01
