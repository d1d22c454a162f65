"""Fact table maintenance queries over a directory of input tables. Each load query uses its own new table."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load.facts import build_facts
from tallyfold.plans.load.normalize import normalize_sheets, filter_by_sale_types
from tallyfold.plans.maintenance import deliveries, history, loads, summaries
from tallyfold.schema import SALE_TYPE_PURCHASE
from tallyfold.sources.staging import create_temp_folder
from tallyfold.sources.stored import StoredTable
from tallyfold.sources.workbooks import scan_lookup


def _create_loader_for_new_table(inputs: PipelineInputs) -> loads.FactLoader:
    table = StoredTable.temporary(inputs.spark, "facts")
    return loads.FactLoader(
        table, inputs.sheet_rows, inputs.recode_rules, inputs.lookup
    )


def append_repeated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first deliveries, then all subsequent ones, and return totals per file and sale type."""
    inputs = PipelineInputs(spark, data_dir)
    loader = _create_loader_for_new_table(inputs)
    loader.append(deliveries.get_first_versions(inputs.workbooks))
    loader.append(deliveries.get_subsequent_versions(inputs.workbooks))
    workbook_totals = null_safe_join(
        summaries.summarize_by_sale_type(loader.table.read()),
        inputs.workbooks,
        ["workbook_id"],
    )
    return sum_by(
        workbook_totals.selectExpr("*", "1 AS n_workbooks"),
        ("file_name", "tipo_venta"),
        ("n_workbooks", "n_rows", "venta_neta_cop", "dctos_act"),
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's totals after a load interrupted halfway, a restart and a no-op rerun."""
    loader = _create_loader_for_new_table(PipelineInputs(spark, data_dir))
    next(loader.load_in_instalments(2), None)
    loader.load_pending()
    loader.load_pending()
    return summaries.summarize_by_sale_type(loader.table.read())


def reload_corrected_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per file after upserting subsequent deliveries over the first ones."""
    inputs = PipelineInputs(spark, data_dir)
    loader = _create_loader_for_new_table(inputs)
    loader.merge_deliveries(deliveries.get_first_versions(inputs.workbooks))
    loader.merge_deliveries(deliveries.get_subsequent_versions(inputs.workbooks))
    workbook_totals = null_safe_join(
        summaries.summarize_workbooks(loader.table.read()),
        inputs.workbooks,
        ["workbook_id"],
    )
    file_totals = sum_by(workbook_totals, ["file_name"], summaries.WORKBOOK_METRICS)
    latest_versions = deliveries.get_latest_versions(inputs.workbooks).select(
        "file_name", "workbook_id", "n_versions"
    )
    return latest_versions.join(file_totals, "file_name", "left").fillna(0)


def refresh_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel totals before and after refreshing the stored facts with the newer lookup."""
    inputs = PipelineInputs(spark, data_dir)
    table = inputs.store_facts()
    before = table.read()
    loads.refresh_channels(table, scan_lookup(inputs.lookup_workbook))
    return summaries.compare_snapshots(
        before, table.read(), ("tipo_venta", "canal", "sub_canal")
    )


def restate_after_recoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the recode rules to a table loaded without them and report purchase changes per affected workbook."""
    inputs = PipelineInputs(spark, data_dir)
    loader = _create_loader_for_new_table(inputs)
    loader.table.append(build_facts(normalize_sheets(inputs.sheet_rows), inputs.lookup))
    before = filter_by_sale_types(loader.table.read(), SALE_TYPE_PURCHASE)
    affected_workbooks = loader.restate_purchases()
    comparison = summaries.compare_snapshots(
        before,
        filter_by_sale_types(loader.table.read(), SALE_TYPE_PURCHASE),
        ["workbook_id"],
    )
    return affected_workbooks.join(comparison, "workbook_id")


def duplicate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with duplicate content, which would be double-counted if loaded."""
    return deliveries.find_duplicate_workbooks(
        PipelineInputs(spark, data_dir).sheet_rows
    )


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each subsequent delivery of a file against its previous version."""
    inputs = PipelineInputs(spark, data_dir)
    return deliveries.diff_deliveries(inputs.sheet_rows, inputs.workbooks)


def sales_as_of_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales as of each month-end close, with the changes from late-arriving and corrected deliveries."""
    inputs = PipelineInputs(spark, data_dir)
    fact_history = history.FactHistory(spark, create_temp_folder(spark, "history"))
    fact_history.record(build_facts(inputs.normalized, inputs.lookup), inputs.workbooks)
    return fact_history.sales_by_close()
