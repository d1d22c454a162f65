"""Queries that replay each streaming job over a folder of tables, with restarts, and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load.folder import OutputFolder
from tallyfold.plans.maintenance.summaries import WORKBOOK_METRICS, summarize_files
from tallyfold.schema import ALLOCATION_KEY, CODE_COLUMNS, ITEM_MONTH_KEY
from tallyfold.sources.staging import create_temp_folder, stage
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.workbooks import scan_lookup
from tallyfold.streaming import allocation, loading, monitoring
from tallyfold.streaming.replay import replay


def stream_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbook files as a stream and return each file's status and metrics."""
    inputs = PipelineInputs(spark, data_dir)
    output = OutputFolder(spark, create_temp_folder(spark, "output"))
    lookup = stage(scan_lookup(inputs.lookup_workbook), "lookup")
    replay(
        inputs.workbook_files,
        "modified_at",
        lambda files: loading.load_arriving_workbooks(
            files, lookup, inputs.recode_rules, output, inputs.headers
        ),
    )
    return summarize_files(output.files.read(), output.facts.read()).select(
        "file_id", "status", *WORKBOOK_METRICS
    )


def stream_direct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and street sales facts, appended as rows arrive."""
    inputs = PipelineInputs(spark, data_dir)
    folder = create_temp_folder(spark, "outlet-facts")
    replay(
        inputs.sheet_rows,
        "extracted_at",
        lambda rows: loading.append_outlet_facts(rows, inputs.lookup, folder),
    )
    return spark.read.parquet(f"{folder}/facts")


def stream_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation per key and outlet type, updated as purchase and street rows arrive."""
    inputs = PipelineInputs(spark, data_dir)
    table = StoredTable.temporary(spark, "allocation")
    replay(
        inputs.sheet_rows,
        "extracted_at",
        lambda rows: allocation.maintain_allocation(rows, inputs.recode_rules, table),
    )
    return table.read()


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each workbook's loaded purchases against the source as its rows arrive."""
    inputs = PipelineInputs(spark, data_dir)
    report = StoredTable.temporary(spark, "reconciliation")
    replay(
        inputs.sheet_rows,
        "extracted_at",
        lambda rows: allocation.maintain_reconciliation(
            rows, inputs.recode_rules, inputs.lookup, report
        ),
    )
    return report.read()


def stream_unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase rows with no matching street sales within a day."""
    inputs = PipelineInputs(spark, data_dir)
    alerts = StoredTable.temporary(spark, "alerts")
    required_columns = dict.fromkeys(
        (
            "row_id",
            "sheet",
            "extracted_at",
            *ALLOCATION_KEY,
            *CODE_COLUMNS,
            "venta_neta_cop",
        )
    )
    history = inputs.sheet_rows.select(*required_columns)
    replay(
        history,
        "extracted_at",
        lambda rows: allocation.maintain_unmatched_purchases(
            rows, inputs.recode_rules, alerts
        ),
    )
    return alerts.read().select(
        "row_id", "workbook_id", "extracted_at", "cod_cliente", "venta_neta_cop"
    )


def stream_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each file, updated as delivery events arrive."""
    inputs = PipelineInputs(spark, data_dir)
    registry = StoredTable.temporary(spark, "register")
    replay(
        inputs.workbooks,
        "workbook_id",
        lambda deliveries: monitoring.maintain_latest_deliveries(
            deliveries, inputs.sheet_rows, registry
        ),
    )
    return registry.read()


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts (total, incomplete and sales returns) and peso totals per day and sheet."""
    history = PipelineInputs(spark, data_dir).sheet_rows.select(
        "extracted_at", "sheet", *ITEM_MONTH_KEY, "venta_neta_cop"
    )
    intake = StoredTable.temporary(spark, "intake")
    replay(
        history,
        "extracted_at",
        lambda rows: monitoring.maintain_daily_intake(rows, intake),
    )
    return intake.read()


def stream_workbook_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's arrival sessions and whether it was ready for allocation after each one."""
    history = PipelineInputs(spark, data_dir).sheet_rows.select(
        "workbook_id", "sheet", "extracted_at"
    )
    sessions = StoredTable.temporary(spark, "bursts")
    replay(
        history,
        "extracted_at",
        lambda rows: monitoring.maintain_workbook_readiness(rows, sessions),
    )
    return sessions.read()
