"""Entry points that run group shares, alternative allocations and diagnostics on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import shares
from tallyfold.plans.allocation import diagnostics, variants
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load.normalize import filter_by_sheets, standardize
from tallyfold.schema import ALLOCATION_KEY, SALES_MEASURES, STREET_SHEET


def share_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the allocation weights: each street row's share of its allocation key's total, per sales measure."""
    street_df = standardize(
        filter_by_sheets(PipelineInputs(spark, data_dir).sheet_rows, [STREET_SHEET])
    )
    shares_df = shares.share_of_group(street_df, ALLOCATION_KEY, SALES_MEASURES)
    return shares_df.selectExpr(
        "row_id", "group_rows", *(f"share_{name}" for name in SALES_MEASURES)
    )


def allocate_proportionally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total price across its line items in proportion to extended price."""
    inputs = PipelineInputs(spark, data_dir)
    line_items_df = inputs.read(
        "lineitem", "l_orderkey bigint, l_linenumber int, l_extendedprice double"
    )
    orders_df = inputs.read(
        "orders", "o_orderkey bigint, o_totalprice double"
    ).withColumnRenamed("o_orderkey", "l_orderkey")
    allocated_df = shares.allocate_proportionally(
        line_items_df, orders_df, ["l_orderkey"], "l_extendedprice", "o_totalprice"
    )
    return allocated_df.select("l_orderkey", "l_linenumber", "share", "allocated")


def purchases_by_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the agent purchases allocated to each outlet type."""
    return diagnostics.purchases_by_outlet_type(
        PipelineInputs(spark, data_dir).normalized
    )


def allocation_gap_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each workbook's gap between source and loaded purchases into its four causes."""
    inputs = PipelineInputs(spark, data_dir)
    return diagnostics.gap_by_cause(inputs.normalized, inputs.lookup)


def allocation_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exception report of purchases that the allocation loses or distorts."""
    return diagnostics.allocation_exceptions(PipelineInputs(spark, data_dir).normalized)


def unstable_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose street weights net to nearly zero, giving outlet types very large offsetting amounts."""
    return diagnostics.unstable_allocations(PipelineInputs(spark, data_dir).normalized)


def unused_street_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street sales with no matching purchase, and report whether an old code or another workbook is the cause."""
    inputs = PipelineInputs(spark, data_dir)
    return diagnostics.unused_street_sales(inputs.normalized, inputs.recode_rules)


def reconcile_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded and source purchases per agent to identify agents with unreliable totals."""
    inputs = PipelineInputs(spark, data_dir)
    return diagnostics.reconcile_by_agent(inputs.condensed_facts, inputs.normalized)


def allocate_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate purchases to outlet types, preserving source totals."""
    return variants.allocate_conserving(PipelineInputs(spark, data_dir).normalized)


def allocate_whole_pesos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate purchases to outlet types in whole pesos that reconcile exactly, for posting to the ledger."""
    return variants.allocate_whole_pesos(PipelineInputs(spark, data_dir).normalized)


def allocate_with_earlier_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate purchases to outlet types, forward-filling weights for months without street sales."""
    return variants.allocate_with_earlier_weights(
        PipelineInputs(spark, data_dir).normalized
    )


def allocate_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate purchases to outlet types, falling back to coarser product levels until street sales are found."""
    return variants.allocate_with_fallback(PipelineInputs(spark, data_dir).normalized)
