"""Tests that building facts scans only the staged rows it needs and preserves edge-case rows."""

import pytest

from tallyfold.plans.load.facts import build_facts, outlet_facts, build_purchase_facts
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.sources.staging import STAGING_PARTITION_COLUMN, stage
from tests.builders import (
    EXAMPLE_LOOKUP,
    lookup,
    make_edge_case_rows,
    purchase,
    row,
    sheet_rows,
    street,
)
from tests.comparing import assert_same_table
from tests.scans import count_scanned_rows


def test_allocation_does_not_scan_direct_sales(spark):
    df = sheet_rows(
        spark, [purchase(), street(), *[row("GC")] * 10, street()]
    ).coalesce(1)
    facts = build_facts(normalize_sheets(df), lookup(spark, EXAMPLE_LOOKUP))
    # Expected scans: the purchase (1), street weights (2), street totals (2), and direct and street facts (12).
    assert count_scanned_rows(facts, "tallyfold-normalized") == [1, 2, 2, 12]


def test_partitioned_staging_restores_session_config(spark):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    staged = stage(
        spark.range(6, numPartitions=1).selectExpr(
            "id", f"id % 2 = 0 AS {STAGING_PARTITION_COLUMN}"
        ),
        "numbers",
    )
    assert count_scanned_rows(
        staged.where(STAGING_PARTITION_COLUMN), "tallyfold-numbers"
    ) == [3]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


@pytest.mark.parametrize(
    "cells", [[], [row("GC")], [purchase(None, row_id=1)] * 2, make_edge_case_rows(200)]
)
def test_staging_preserves_blank_and_duplicate_rows_for_any_sheet_mix(spark, cells):
    normalized = normalize_sheets(sheet_rows(spark, cells))
    lookup_df = lookup(spark, EXAMPLE_LOOKUP)
    unstaged = outlet_facts(normalized, lookup_df).unionByName(
        build_purchase_facts(normalized, lookup_df)
    )
    assert_same_table(build_facts(normalized, lookup_df), unstaged)
