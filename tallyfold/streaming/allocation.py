"""Incrementally update the allocation as a workbook's purchase and street rows arrive separately.

A row updates its key no matter how late it arrives, so per-key state can never be evicted. The state is
therefore stored as sums in a Parquet table alongside the result, rather than in the executors' state
store. Both tables are range-partitioned by workbook. Each micro-batch reads and rewrites only the affected
partitions, and aggregates and allocates only the affected workbooks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.operators.hints import hint_exchange_reuse
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.plans.load.allocate import allocate_by_type
from tallyfold.plans.load.facts import condensed_purchase_facts
from tallyfold.plans.load.normalize import (
    normalize_sheets,
    filter_by_sale_types,
    filter_by_sheets,
)
from tallyfold.plans.load.reconcile import reconcile_by
from tallyfold.schema import (
    AGENT_SHEETS,
    ALLOCATION_KEY,
    IDENTITY_COLUMNS,
    MEASURES,
    SALE_TYPE_PURCHASE,
    SALES_MEASURES,
    SALE_TYPE_STREET,
)
from tallyfold.sources.stored import StoredTable
from tallyfold.streaming.batches import WorkbookBatch, for_each_workbook_batch


def _aggregate_agent_rows(
    batch: WorkbookBatch, rules: DataFrame | None, result_table: StoredTable
) -> DataFrame:
    """Aggregate all agent rows of the batch's workbooks to the allocation grain. Street rows need no identity columns."""
    agent_rows = filter_by_sale_types(
        normalize_sheets(batch.rows, rules), SALE_TYPE_PURCHASE, SALE_TYPE_STREET
    ).selectExpr(
        "tipo_venta",
        *ALLOCATION_KEY,
        "tipologia",
        *(
            f"if(tipo_venta = '{SALE_TYPE_PURCHASE}', {name}, NULL) AS {name}"
            for name in IDENTITY_COLUMNS
        ),
        *MEASURES,
    )
    grain = ("tipo_venta", *ALLOCATION_KEY, "tipologia", *IDENTITY_COLUMNS)
    return batch.fold_sums(
        result_table.beside("agent_sums"), agent_rows, grain, MEASURES
    )


def _repartition_by_key(agent_totals: DataFrame) -> DataFrame:
    """Shuffle once by key for all allocation groupings and joins; partial aggregation cannot shrink the totals further."""
    return agent_totals.repartition(*ALLOCATION_KEY)


def maintain_allocation(
    rows: DataFrame, rules: DataFrame | None, allocation_table: StoredTable
) -> DataStreamWriter:
    """Maintain allocated sales per allocation key and outlet type in ``allocation_table``."""

    def process_batch(batch: WorkbookBatch) -> None:
        agent_totals = _aggregate_agent_rows(batch, rules, allocation_table)
        batch.store(
            allocation_table,
            allocate_by_type(_repartition_by_key(agent_totals)).drop("n_pairs"),
        )

    return for_each_workbook_batch(
        filter_by_sheets(rows, AGENT_SHEETS), allocation_table.path, process_batch
    )


def maintain_reconciliation(
    rows: DataFrame,
    rules: DataFrame | None,
    lookup: DataFrame,
    report_table: StoredTable,
) -> DataStreamWriter:
    """Maintain the reconciliation of loaded and source purchases per workbook and measure in ``report_table``."""

    def process_batch(batch: WorkbookBatch) -> None:
        agent_totals = _aggregate_agent_rows(batch, rules, report_table)
        # Discounts are not allocated, so they skip the shuffle by key and are summed along with the source totals.
        purchase_totals = hint_exchange_reuse(
            sum_by(
                filter_by_sale_types(agent_totals, SALE_TYPE_PURCHASE),
                ("workbook_id", "tipo_venta", "formato"),
                MEASURES,
            )
        )
        facts = condensed_purchase_facts(
            _repartition_by_key(agent_totals),
            lookup,
            purchase_totals.drop(*SALES_MEASURES),
        )
        batch.store(
            report_table, reconcile_by(facts, purchase_totals, ("workbook_id",))
        )

    return for_each_workbook_batch(
        filter_by_sheets(rows, AGENT_SHEETS), report_table.path, process_batch
    )


def maintain_unmatched_purchases(
    rows: DataFrame,
    rules: DataFrame | None,
    alerts_table: StoredTable,
    grace_hours: int = 24,
) -> DataStreamWriter:
    """Maintain ``alerts_table`` with purchases that have no street sale for their key by ``grace_hours`` after purchase.

    A purchase is listed on arrival and removed as soon as a matching street sale arrives whose event
    time is no later than the end of the grace period.
    """
    within_grace_period = f"unix_micros(first_sale_at) - unix_micros(extracted_at) <= {grace_hours * 3_600_000_000}"

    def get_first_sales(sales: DataFrame) -> DataFrame:
        return sales.groupBy(*ALLOCATION_KEY).agg(
            F.expr("min(first_sale_at) AS first_sale_at")
        )

    def process_batch(batch: WorkbookBatch) -> None:
        agent_rows = normalize_sheets(batch.rows, rules)
        sales = filter_by_sale_types(agent_rows, SALE_TYPE_STREET).selectExpr(
            *ALLOCATION_KEY, "extracted_at AS first_sale_at"
        )
        first_sales = batch.fold(
            alerts_table.beside("first_street_sales"), sales, get_first_sales
        )
        purchases = filter_by_sale_types(agent_rows, SALE_TYPE_PURCHASE).select(
            "row_id", *ALLOCATION_KEY, "extracted_at", "venta_neta_cop"
        )
        batch.fold(
            alerts_table,
            purchases,
            lambda rows: null_safe_join(
                rows, first_sales, ALLOCATION_KEY, "left_anti", within_grace_period
            ),
        )

    return for_each_workbook_batch(rows, alerts_table.path, process_batch)
