"""Tests for purchase allocation, the fact table and reconciliation against hand-calculated results."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from tallyfold.operators.recode import rules_from_mapping
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.facts import build_facts, condensed_facts, read_facts
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.plans.load.reconcile import (
    REPORT_ORDER,
    reconcile_purchases,
    save_reconciliation,
)
from tallyfold.schema import (
    ALLOCATION_KEY,
    CHANNEL_COLUMNS,
    DISCOUNT_ATTRIBUTION_COLUMNS,
    MEASURES,
)
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.tables import Tables
from tests.builders import (
    EXAMPLE_LOOKUP,
    EXAMPLE_ROWS,
    EXAMPLE_RULES,
    EDGE_CASE_RULES,
    lookup,
    make_edge_case_rows,
    purchase,
    row,
    sheet_rows,
    street,
)
from tests.comparing import assert_same_rows, assert_same_table, to_tuples


def make_facts(spark, rows, lookup_entries=EXAMPLE_LOOKUP, rules=EXAMPLE_RULES):
    normalized = normalize_sheets(
        sheet_rows(spark, rows), rules_from_mapping(spark, rules)
    )
    return build_facts(normalized, lookup(spark, lookup_entries))


def collect_report_totals(report):
    return {
        variable: (loaded, source) for variable, loaded, source in to_tuples(report)
    }


@pytest.fixture(scope="module")
def facts(spark):
    return stage(make_facts(spark, EXAMPLE_ROWS), "example")


def test_purchases_are_allocated_in_proportion_to_street_sales(facts):
    purchase_facts = facts.where("tipo_venta = 'Compra'").select(
        "cod_cliente",
        "nom_cliente",
        "tipologia",
        "canal",
        "venta_neta_cop",
        "ppto_neto_kg",
        "dctos_act",
    )
    agent_values = ("Agente Comercial", "Indirecto", 0.0, 0.0)
    assert_same_rows(
        to_tuples(purchase_facts),
        [
            # Each measure has its own weights.
            ("100", "ALFA", "Tienda", "Minorista", 75.0, 2.0, 0.0),
            ("100", "ALFA", "Panaderia", "Consumo", 25.0, 8.0, 0.0),
            # When the peso weights sum to zero, only the kilos are allocated.
            ("300", "GAMA", "Tienda", "Minorista", 0.0, 2.0, 0.0),
            ("300", "GAMA", "Panaderia", "Consumo", 0.0, 6.0, 0.0),
            # When two identities share a customer code, the allocated total is the mean of their purchases.
            ("400", "DELTA", "Tienda", "Minorista", 37.5, 2.5, 0.0),
            ("400", "DELTA", "Panaderia", "Consumo", 12.5, 2.5, 0.0),
            ("400", "DELTA VIEJO", "Tienda", "Minorista", 22.5, 1.5, 0.0),
            ("400", "DELTA VIEJO", "Panaderia", "Consumo", 7.5, 1.5, 0.0),
            # A return is a negative weight, and the street row with the old code is not used as a weight.
            ("500", "EPSILON", "Tienda", "Minorista", 90.0, 3.0, 0.0),
            ("500", "EPSILON", "Kiosco", None, -30.0, 3.0, 0.0),
            # Discounts are attributed to the agent, even if it has no street rows.
            ("100", "ALFA", *agent_values, 10.0),
            ("200", "BETA", *agent_values, 2.0),
            ("300", "GAMA", *agent_values, 0.0),
            ("400", "DELTA", *agent_values, 0.0),
            ("400", "DELTA VIEJO", *agent_values, 0.0),
            ("500", "EPSILON", *agent_values, 2.0),
        ],
    )


def test_discount_attribution_depends_on_sheet(facts):
    assert facts.count() == 28
    shops = facts.where("tipologia = 'Tienda'").select(
        "sheet", "tipo_venta", *DISCOUNT_ATTRIBUTION_COLUMNS, "dctos_act"
    )
    assert set(to_tuples(shops)) == {
        ("Sin GC y AC", "Compañia", "Minorista", "Barrio", "Tienda", 1.0),
        ("Digital", "Compañia", "Minorista", "Barrio", "Tienda", 1.0),
        ("GC", "Compañia", "Minorista", "Super", "Tienda", 1.0),
        ("AC - Calle", "Calle", "Minorista", "Barrio", "Tienda", 0.0),
        ("AC - Compras", "Compra", "Tradicional", "Agente Comercial", "Tienda", 0.0),
    }


def test_reconciliation_reveals_unallocated_amounts(spark, facts):
    totals = collect_report_totals(
        reconcile_purchases(facts, sheet_rows(spark, EXAMPLE_ROWS))
    )
    by_unit = {"COP": (240, 450), "KG": (32, 45)}
    assert totals == {
        name: pytest.approx(by_unit.get(name.rpartition("_")[2], (14, 14)))
        for name in REPORT_ORDER
    }


def test_reconciliation_without_purchases_has_null_loaded_and_zero_source_totals(spark):
    rows = [row("GC"), street()]
    report = reconcile_purchases(make_facts(spark, rows), sheet_rows(spark, rows))
    assert collect_report_totals(report) == dict.fromkeys(REPORT_ORDER, (None, 0.0))


def test_duplicate_load_doubles_only_loaded_totals_and_overwrites_report(
    spark, facts, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "facts"))
    path = tmp_path / "report.csv"
    for loaded_total in (240.0, 480.0):
        table.append(facts)
        save_reconciliation(
            reconcile_purchases(table.read(), sheet_rows(spark, EXAMPLE_ROWS)),
            str(path),
        )
        header, *lines = (line.split(",") for line in path.read_text().splitlines())
        assert header == ["variable", "total_calculado", "total_real"]
        assert [line[0] for line in lines] == REPORT_ORDER
        assert [float(total) for total in lines[0][1:]] == pytest.approx(
            [loaded_total, 450.0]
        )
    read_facts(table, "stored_facts")
    assert spark.sql("SELECT count(*) FROM stored_facts").first()[0] == 56


def test_duplicate_lookup_keys_after_cleaning_inflate_totals(spark):
    inflated_facts = make_facts(
        spark, EXAMPLE_ROWS, [*EXAMPLE_LOOKUP, ("Panaderia", "Otro", "Otro")]
    )
    totals = collect_report_totals(
        reconcile_purchases(inflated_facts, sheet_rows(spark, EXAMPLE_ROWS))
    )
    assert totals["VENTA_NETA_COP"] == pytest.approx((285, 450))


def test_allocation_matches_null_keys_but_not_other_workbooks_or_unknown_sheets(spark):
    rows = [
        purchase("1", 50, marca=None),
        street("1", marca=None),
        purchase("2", 50),
        street("2", workbook_id=2),
        row("AC - Calle (2)", "2"),
    ]
    allocated = make_facts(spark, rows).where(
        "tipo_venta = 'Compra' AND venta_neta_cop <> 0"
    )
    assert to_tuples(allocated.select("cod_cliente", "marca", "venta_neta_cop")) == [
        ("1", "nan", 50.0)
    ]


def test_zero_share_of_return_is_not_negative_zero(spark):
    allocated = make_facts(
        spark, [purchase(cop=-5), street(cop=0), street(outlet="Bar")]
    )
    (amount,) = (
        allocated.where("tipo_venta = 'Compra' AND tipologia = 'Tienda'")
        .select("venta_neta_cop")
        .first()
    )
    assert math.copysign(1, amount) == 1


def test_extra_lookup_columns_propagate_to_facts(spark):
    lookup_df = lookup(spark, EXAMPLE_LOOKUP).selectExpr(
        "*", "upper(canal) AS gerencia"
    )
    assert (
        build_facts(normalize_sheets(sheet_rows(spark, [row("GC")])), lookup_df)
        .first()
        .gerencia
        == "MINORISTA"
    )


def test_incremental_load_matches_full_load(spark):
    rows = make_edge_case_rows(300)
    first, rest = (
        [record for record in rows if (record["workbook_id"] == 1) == is_first]
        for is_first in (True, False)
    )
    incremental = make_facts(spark, first, rules=EDGE_CASE_RULES).union(
        make_facts(spark, rest[::-1], rules=EDGE_CASE_RULES)
    )
    assert_same_table(incremental, make_facts(spark, rows, rules=EDGE_CASE_RULES))


def test_condensed_facts_preserve_totals(spark):
    normalized = normalize_sheets(
        sheet_rows(spark, make_edge_case_rows(300)),
        rules_from_mapping(spark, EDGE_CASE_RULES),
    )
    lookup_df = lookup(
        spark, [*EXAMPLE_LOOKUP, ("Hotel", "A", "B"), ("Hotel", "C", None)]
    )
    key = (
        *ALLOCATION_KEY,
        "tipologia",
        "tipo_venta",
        *CHANNEL_COLUMNS,
        *DISCOUNT_ATTRIBUTION_COLUMNS,
    )
    assert_same_table(
        *(
            sum_by(build(normalized, lookup_df), key, MEASURES)
            for build in (condensed_facts, build_facts)
        )
    )


def test_normalization_accepts_numeric_codes_and_missing_optional_columns(spark):
    df = (
        sheet_rows(spark, [row("GC")])
        .drop("formato", "dctos_act", "nif")
        .selectExpr("*", "7.0000001E7 AS nif")
    )
    assert to_tuples(
        normalize_sheets(df).select("nif", "marca_clave", "formato", "dctos_act")
    ) == [("70000001", "7", "nan", 0.0)]


def test_missing_code_column_raises_with_column_name(spark, tmp_path):
    df = sheet_rows(spark, EXAMPLE_ROWS).drop("linea_clave")
    with pytest.raises(ValueError, match="linea_clave"):
        normalize_sheets(df)
    df.write.parquet(str(tmp_path / "sheet_rows.parquet"))
    with pytest.raises(ValueError, match="linea_clave"):
        Tables(spark, str(tmp_path)).sheet_rows.count()


def test_null_workbook_id_raises(spark):
    with pytest.raises(SparkRuntimeException, match="workbook_id"):
        normalize_sheets(sheet_rows(spark, [street(workbook_id=None)])).collect()
