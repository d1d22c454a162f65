"""Entry points that compute approximate metrics and the audit sample from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.estimates import sampling, sketches
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.sources.stored import StoredTable


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per brand from stored sketches that support incremental loads."""
    sketch_table = StoredTable.temporary(spark, "reach")
    sketch_table.append(
        sketches.build_reach_sketches(PipelineInputs(spark, data_dir).sheet_rows)
    )
    return sketches.estimate_customer_reach(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price-per-kilo quantiles for each sheet and category."""
    return sketches.estimate_price_quantiles(PipelineInputs(spark, data_dir).sheet_rows)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that account for a large share of the rows in a load."""
    return sketches.find_frequent_customers(PipelineInputs(spark, data_dir).sheet_rows)


def purchase_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, amount-weighted sample of each office's purchases to audit against invoices."""
    return sampling.purchase_audit_sample(PipelineInputs(spark, data_dir).sheet_rows)
