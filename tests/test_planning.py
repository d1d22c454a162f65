"""Tests for fact history and budget scenarios against hand-calculated results."""

import zipfile
from datetime import UTC, date, datetime, timedelta

import pytest

from tallyfold.plans.maintenance.history import FactHistory
from tallyfold.plans.models.scenarios import ScenarioAdjustment, simulate_budget
from tests.comparing import assert_same_rows, to_tuples


def test_point_in_time_history_handles_out_of_order_deliveries(spark, tmp_path):
    january, march, may = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 3, 5))
    # Version 2 is superseded at its own arrival timestamp, version 4 has no facts, and 9 was never delivered.
    versions = [
        (1, "a", january),
        (2, "a", march),
        (3, "a", march),
        (4, "a", may),
        (5, "b", march),
    ]
    deliveries = spark.createDataFrame(
        versions, "workbook_id bigint, file_name string, received_at timestamp"
    )
    sales = [(1, 10.0), (1, 10.0), (2, 7.0), (3, 25.0), (5, 100.0), (9, 1.0)]
    facts = spark.createDataFrame(sales, "workbook_id bigint, venta_neta_cop double")
    history = FactHistory(spark, str(tmp_path))
    for predicate in ("workbook_id IN (1, 4)", "workbook_id > 1"):
        history.record(facts, deliveries.where(predicate))

    epsilon = timedelta(microseconds=1)
    for timestamp, expected_ids in (
        (january - epsilon, []),
        (march - epsilon, [1, 1]),
        (march, [3, 5]),
        (may, [5]),
    ):
        assert (
            sorted(row.workbook_id for row in history.as_of(timestamp).collect())
            == expected_ids
        )
    assert sorted(to_tuples(history.sales_by_close(key=()))) == [
        (date(2024, 1, 1), 2, 20.0, 20.0, 0.0),
        (date(2024, 3, 1), 2, 125.0, 125.0, 20.0),
        (date(2024, 5, 1), 1, 100.0, 0.0, 25.0),
    ]


def test_scenario_adjustments_multiply_in_any_order_and_filters_never_match_null(spark):
    rows = [
        ("Compañia", "A", 10, 90, 10),
        ("Compra", None, 1, 8, 2),
        ("Calle", "A", 5, 5, 5),
    ]
    facts = spark.createDataFrame(
        rows, ["tipo_venta", "marca", "ppto_neto_kg", "ppto_neto_cop", "ppto_dctos"]
    )
    adjustments = [
        ScenarioAdjustment(price=2),
        ScenarioAdjustment(price=1.5, discount=0.5, where={"marca": "A"}),
        ScenarioAdjustment(volume=0.5),
    ]
    result = simulate_budget(
        facts, {"base": [], "one": adjustments, "other": adjustments[::-1]}, key=[]
    )
    assert_same_rows(
        to_tuples(result),
        [
            ("base", 11.0, 12.0, 98.0),
            ("one", 5.5, 9.5, 150.5),
            ("other", 5.5, 9.5, 150.5),
        ],
    )
    with pytest.raises(ValueError, match="brand"):
        simulate_budget(
            facts, {"typo": [ScenarioAdjustment(where={"brand": "A"})]}, key=[]
        )
