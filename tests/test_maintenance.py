"""Tests that maintenance operations leave the fact table with the same rows as a fresh load."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyfold.operators.recode import rules_from_mapping
from tallyfold.plans.load.facts import build_facts
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.plans.maintenance.loads import FactLoader, refresh_channels
from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import StoredTable
from tests.builders import (
    EXAMPLE_LOOKUP,
    EDGE_CASE_RULES,
    START_TIME,
    lookup,
    make_edge_case_rows,
    sheet_rows,
)
from tests.comparing import assert_same_table

OLD_LOOKUP = [
    *EXAMPLE_LOOKUP,
    ("Hotel", "A", "B"),
    ("Hotel", "A", "B"),
    ("tienda", "C", "D"),
    (None, "E", "F"),
]
NEW_LOOKUP = [
    *EXAMPLE_LOOKUP,
    ("Hotel", "A", "B"),
    ("Pasteleria", "G", None),
    ("Pastelería", "H", "I"),
    (None, "E", "J"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    dfs = (
        sheet_rows(spark, make_edge_case_rows(300)),
        rules_from_mapping(spark, EDGE_CASE_RULES),
        lookup(spark, OLD_LOOKUP),
    )
    return [stage(df.coalesce(1), "input") for df in dfs]


@pytest.fixture(scope="module")
def fresh_facts(inputs):
    rows, rules, lookup_df = inputs
    return stage(build_facts(normalize_sheets(rows, rules), lookup_df), "fresh")


@pytest.fixture
def loader(spark, inputs, tmp_path):
    return FactLoader(StoredTable(spark, str(tmp_path / "facts")), *inputs)


def test_load_resumes_after_failure_between_write_and_commit(
    loader, fresh_facts, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    first_run = loader.load_in_instalments(3)
    assert 0 < next(first_run).count() < 6
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "publish_text", raise_connection_error)
        next(first_run)

    restarted = replace(
        loader, table=StoredTable(loader.table.spark, loader.table.path)
    )
    assert restarted.load_pending() == 1
    assert restarted.load_pending() == 0
    assert_same_table(restarted.table.read(), fresh_facts)


def test_initial_load_with_no_rows_creates_empty_table(loader):
    replace(loader, rows=loader.rows.where("false")).load_pending()
    assert loader.table.read().isEmpty()


@pytest.fixture
def deliveries(spark):
    def make_deliveries(*versions):
        rows = [
            (workbook_id, file_name, START_TIME + timedelta(days=day))
            for workbook_id, file_name, day in versions
        ]
        return spark.createDataFrame(
            rows, "workbook_id bigint, file_name string, received_at timestamp"
        )

    return make_deliveries


def test_merge_replaces_appended_versions(loader, fresh_facts, deliveries):
    loader.append(deliveries((1, "a", 1), (3, "b", 1), (4, "b", 2)))
    loader.merge_deliveries(deliveries((2, "a", 2), (4, "b", 2)))
    assert_same_table(loader.table.read(), fresh_facts.where("workbook_id IN (2, 4)"))
    assert {row.workbook_id for row in loader.pending_workbooks().collect()} == {5, 6}


def test_merge_keeps_only_latest_version_per_file(loader, fresh_facts, deliveries):
    # Workbook 9 replaces workbook 3 even though it has no rows.
    loader.merge_deliveries(deliveries((1, "a", 1), (3, "b", 1), (5, "c", 1)))
    loader.merge_deliveries(deliveries((2, "a", 1), (9, "b", 2)))
    loads_before = loader.table.loads()
    loader.merge_deliveries(deliveries((2, "a", 1), (1, "a", 1), (4, "c", 0)))
    assert loader.table.loads() == loads_before
    assert_same_table(loader.table.read(), fresh_facts.where("workbook_id IN (2, 5)"))


def test_restatement_rewrites_only_affected_purchases(loader, fresh_facts):
    loader.table.append(build_facts(normalize_sheets(loader.rows), loader.lookup))
    affected = loader.restate_purchases()
    assert 6 not in [row.workbook_id for row in affected.collect()]
    rewritten = loader.table.spark.read.parquet(f"{loader.table.path}/rows/load_no=2")
    assert rewritten.where("tipo_venta <> 'Compra'").isEmpty()
    assert_same_table(loader.table.read(), fresh_facts)


def test_refresh_channels_rebuilds_lookup_fan_out_idempotently(
    spark, loader, fresh_facts
):
    loader.table.append(fresh_facts)
    for _ in range(2):
        refresh_channels(loader.table, lookup(spark, NEW_LOOKUP))
        assert len(loader.table.loads()) == 2
    expected = build_facts(
        normalize_sheets(loader.rows, loader.rules), lookup(spark, NEW_LOOKUP)
    )
    assert_same_table(loader.table.read(), expected)
