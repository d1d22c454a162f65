"""End-to-end pipeline from a folder of workbooks to the fact table and the reconciliation report."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.load.facts import build_facts
from tallyfold.plans.load.normalize import normalize_sheets
from tallyfold.plans.load.reconcile import reconcile_purchases, save_reconciliation
from tallyfold.schema import STANDARD_HEADERS
from tallyfold.sources.folders import read_files, read_folder
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.workbooks import (
    WorkbookScan,
    get_rejected_files,
    scan_lookup,
    scan_workbooks,
)

logger = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 100


class OutputFolder:
    """Outputs of a load: the fact table, validation results by file ID and name, and the reconciliation report."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.facts = StoredTable(spark, f"{path}/facts")
        self.files = StoredTable(spark, f"{path}/files")
        self.report_path = f"{path}/reconciliation.csv"


def record_validation_results(
    validation_results: DataFrame, table: StoredTable, label: str | None = None
) -> None:
    """Append all validation results to ``table`` and log up to ``MAX_LOGGED_REJECTIONS`` rejected files."""
    table.append(validation_results, label)
    for file in (
        get_rejected_files(validation_results)
        .orderBy("file_name")
        .take(MAX_LOGGED_REJECTIONS)
    ):
        logger.warning(
            "%s is not loaded (%s: %s); see %s",
            file.file_name,
            file.status,
            file.detail,
            table.path,
        )


def quarantine_rejected(validation_results: DataFrame, quarantine: StoredTable) -> None:
    """Record each rejected file and its rejection reason in the quarantine table."""
    record_validation_results(get_rejected_files(validation_results), quarantine)


def load_workbooks(
    files: DataFrame,
    lookup: DataFrame,
    rules: DataFrame | None,
    output: OutputFolder,
    *,
    headers: Mapping[str, str] = STANDARD_HEADERS,
    strict: bool = False,
    label: str | None = None,
) -> WorkbookScan:
    """Append facts from the valid files, using ``file_id`` as ``workbook_id``, and record all validation results.

    With ``strict``, an invalid workbook fails the load before anything is stored.
    """
    scan = scan_workbooks(files, headers, strict=strict)
    record_validation_results(scan.verdicts, output.files, label)
    normalized = normalize_sheets(
        scan.rows.withColumnRenamed("file_id", "workbook_id"), rules
    )
    output.facts.append(build_facts(normalized, lookup), label)
    return scan


def load_and_reconcile(
    spark: SparkSession,
    input_folder: str,
    lookup_file: str,
    rules: DataFrame | None,
    output_folder: str,
    *,
    headers: Mapping[str, str] = STANDARD_HEADERS,
    strict: bool = False,
    register: DataFrame | None = None,
) -> DataFrame:
    """Load a folder, then reconcile the entire fact table against that folder and save the report.

    The load appends and is not idempotent: a second run on the same folder doubles the report's loaded totals.
    ``register`` is passed through to ``read_folder``.
    """
    output = OutputFolder(spark, output_folder)
    files = read_folder(spark, input_folder, register)
    lookup = scan_lookup(read_files(spark, lookup_file))
    scan = load_workbooks(files, lookup, rules, output, headers=headers, strict=strict)
    return save_reconciliation(
        reconcile_purchases(output.facts.read(), scan.rows), output.report_path
    )


def reconcile_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    headers: Mapping[str, str] = STANDARD_HEADERS,
) -> DataFrame:
    """Reconcile the stored facts against a folder's valid workbooks and save the report, without loading."""
    output = OutputFolder(spark, output_folder)
    scan = scan_workbooks(read_folder(spark, input_folder), headers)
    return save_reconciliation(
        reconcile_purchases(output.facts.read(), scan.rows), output.report_path
    )
