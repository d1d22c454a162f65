"""Load and reconciliation queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load import allocate, facts, folder, reconcile
from tallyfold.schema import DIMENSIONS, DISCOUNT_MEASURES, MEASURES, PURCHASE_SHEET
from tallyfold.sources import workbooks
from tallyfold.sources.staging import create_temp_folder, stage_from_files
from tallyfold.sources.stored import StoredTable


def normalize_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the known sheets, cleaned, typed and tagged by sale type, with purchases recoded."""
    normalized = PipelineInputs(spark, data_dir).normalized
    return normalized.selectExpr(
        "row_id", "workbook_id", "sheet", *DIMENSIONS, *MEASURES, "tipo_venta"
    )


def discount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discounts on agents' purchases per allocation key and identity."""
    rows = allocate.as_discount_rows(
        allocate.aggregate_purchases(PipelineInputs(spark, data_dir).normalized)
    )
    return rows.selectExpr("workbook_id", *DIMENSIONS, *DISCOUNT_MEASURES, "tipo_venta")


def allocate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate agents' purchases to outlet types in proportion to street sales, adding discount rows and channels."""
    inputs = PipelineInputs(spark, data_dir)
    return facts.build_purchase_facts(inputs.normalized, inputs.lookup).drop(
        *facts.LINEAGE_COLUMNS
    )


def consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fact table for all workbooks, registering it as the ``consolidado`` view."""
    return facts.read_facts(
        PipelineInputs(spark, data_dir).store_facts(), facts.FACT_VIEW
    )


def reconcile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored purchase totals against the source and return the saved report."""
    inputs = PipelineInputs(spark, data_dir)
    table = inputs.store_facts()
    report = reconcile.reconcile_purchases(table.read(), inputs.sheet_rows)
    return reconcile.save_reconciliation(report, f"{table.path}/reconciliation.csv")


def validate_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each input file and record rejected files in a quarantine table."""
    inputs = PipelineInputs(spark, data_dir)
    validation_results = stage_from_files(
        workbooks.validate_workbooks(inputs.workbook_files, inputs.headers), "verdicts"
    )
    folder.quarantine_rejected(
        validation_results, StoredTable.temporary(spark, "quarantine")
    )
    return validation_results


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the known sheets of all valid workbooks into one typed DataFrame, without cleaning."""
    inputs = PipelineInputs(spark, data_dir)
    scan = workbooks.scan_workbooks(inputs.restored_files(), inputs.headers)
    folder.quarantine_rejected(
        scan.verdicts, StoredTable.temporary(spark, "quarantine")
    )
    return scan.rows


def sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the purchase sheet from each workbook in which that sheet is valid."""
    inputs = PipelineInputs(spark, data_dir)
    return workbooks.scan_sheet(
        inputs.workbook_files, PURCHASE_SHEET, inputs.headers
    ).rows


def sheet_scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for each workbook's purchase sheet, without loading anything."""
    inputs = PipelineInputs(spark, data_dir)
    return workbooks.compute_sheet_totals(
        inputs.workbook_files, PURCHASE_SHEET, inputs.headers
    )


def lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the channel lookup from its workbook and clean it."""
    return workbooks.scan_lookup(PipelineInputs(spark, data_dir).lookup_workbook)


def rename_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the headers found across the folder map to columns, to help detect new spellings."""
    inputs = PipelineInputs(spark, data_dir)
    return workbooks.summarize_header_usage(inputs.workbook_files, inputs.header_map)


def consolidate_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder of workbooks and return the stored fact table."""
    inputs = PipelineInputs(spark, data_dir)
    output = folder.OutputFolder(spark, create_temp_folder(spark, "output"))
    lookup = workbooks.scan_lookup(inputs.lookup_workbook)
    folder.load_workbooks(
        inputs.restored_files(),
        lookup,
        inputs.recode_rules,
        output,
        headers=inputs.headers,
    )
    return facts.read_facts(output.facts).withColumnRenamed("workbook_id", "file_id")


def load_and_reconcile_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the folder of workbooks and return the saved reconciliation report."""
    inputs = PipelineInputs(spark, data_dir)
    input_folder, register = inputs.restore_input_folder()
    return folder.load_and_reconcile(
        spark,
        input_folder,
        inputs.restore_lookup_file(),
        inputs.recode_rules,
        create_temp_folder(spark, "output"),
        headers=inputs.headers,
        register=register,
    )
