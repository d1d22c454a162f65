"""Ingestion monitoring: deliveries, daily volumes and workbook completeness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.operators.joins import null_safe_join
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.plans.maintenance.deliveries import get_latest_versions
from tallyfold.schema import ITEM_MONTH_KEY, KNOWN_SHEETS, PURCHASE_SHEET, STREET_SHEET
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import StoredTable
from tallyfold.streaming.batches import (
    WorkbookBatch,
    for_each_batch,
    for_each_workbook_batch,
    upsert_changes,
)


def maintain_latest_deliveries(
    deliveries: DataFrame, rows: DataFrame, registry: StoredTable
) -> DataStreamWriter:
    """Upsert each file's latest version into ``registry``, with row counts and sales from the static ``rows``."""
    workbook_totals = (
        filter_by_sheets(rows, KNOWN_SHEETS)
        .groupBy("workbook_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                f"sum(if(sheet = '{STREET_SHEET}', 0, venta_neta_cop)) AS company_cop"
            ),
        )
    )
    workbook_totals = stage(workbook_totals, "workbook-sizes")

    def upsert_batch(updates: DataFrame, label: str) -> None:
        entries = null_safe_join(
            updates, workbook_totals, ["workbook_id"], "left"
        ).selectExpr(
            "file_name",
            "workbook_id",
            "received_at",
            "n_versions AS n_deliveries",
            "coalesce(n_rows, 0) AS n_rows",
            "coalesce(company_cop, 0) AS company_cop",
        )
        upsert_changes(registry, entries, ["file_name"], label)

    return for_each_batch(get_latest_versions(deliveries), registry.path, upsert_batch)


def maintain_daily_intake(rows: DataFrame, intake: StoredTable) -> DataStreamWriter:
    """Maintain row counts and peso totals per UTC day and sheet in ``intake``. Late rows count by event time."""
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in ITEM_MONTH_KEY)
    daily_totals = rows.groupBy(
        F.window("extracted_at", "1 day")["start"].alias("day_start"), "sheet"
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({is_incomplete}) AS incomplete_rows"),
        F.expr("count_if(venta_neta_cop < 0) AS return_rows"),
        F.expr("coalesce(sum(venta_neta_cop), 0) AS venta_neta_cop"),
    )

    def upsert_batch(updates: DataFrame, label: str) -> None:
        upsert_changes(intake, updates, ("day_start", "sheet"), label)

    return for_each_batch(daily_totals, intake.path, upsert_batch)


def _sessionize(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each workbook's time slots into sessions. The window runs over pre-aggregated slots, not raw rows."""
    over_clause = "OVER (PARTITION BY workbook_id ORDER BY first_at)"
    gap_micros = f"unix_micros(first_at) - unix_micros(lag(last_at) {over_clause})"
    return (
        slots.selectExpr(
            "*",
            f"{gap_micros} > {gap_minutes * 60_000_000} AS after_pause",
            f"bool_or(has_purchases) {over_clause} AND bool_or(has_street) {over_clause} AS ready",
        )
        .selectExpr("*", f"count_if(after_pause) {over_clause} AS burst")
        .groupBy("workbook_id", "burst")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("bool_or(ready) AS ready"),
        )
        .drop("burst")
    )


def maintain_workbook_readiness(
    rows: DataFrame, sessions: StoredTable, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain each workbook's arrival ``sessions``. A workbook is ``ready`` once both agent sheets have arrived.

    Rows are pre-aggregated into time slots in an auxiliary table. A slot is a tumbling window as long as the gap,
    so it never spans two sessions. A late row updates its slot, and the workbook's slots are sessionized again.
    """

    def aggregate_slots(intervals: DataFrame) -> DataFrame:
        return intervals.groupBy("workbook_id", "slot").agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("bool_or(has_purchases) AS has_purchases"),
            F.expr("bool_or(has_street) AS has_street"),
        )

    def update_sessions(batch: WorkbookBatch) -> None:
        events = batch.rows.selectExpr(
            "workbook_id",
            f"window(extracted_at, '{gap_minutes} minutes').start AS slot",
            "extracted_at AS first_at",
            "extracted_at AS last_at",
            "1L AS n_rows",
            f"sheet = '{PURCHASE_SHEET}' AS has_purchases",
            f"sheet = '{STREET_SHEET}' AS has_street",
        )
        batch.store(
            sessions,
            _sessionize(
                batch.fold(sessions.beside("slots"), events, aggregate_slots),
                gap_minutes,
            ),
        )

    return for_each_workbook_batch(rows, sessions.path, update_sessions)
