"""Sales and budget report queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.numbers import sums
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.load.facts import read_facts
from tallyfold.plans.reporting import agents, channels, company, variance
from tallyfold.schema import MEASURES
from tallyfold.sources.staging import create_temp_folder


def budget_attainment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales with budget for every combination of office, channel and month, including all subtotals."""
    return channels.build_budget_attainment_cube(
        PipelineInputs(spark, data_dir).condensed_facts
    )


def discounts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise actual and budgeted discounts per sector and attributed channel."""
    return channels.summarize_discounts_by_channel(
        PipelineInputs(spark, data_dir).condensed_facts
    )


def monthly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot consolidated sales per channel and brand into one column per month."""
    return channels.pivot_monthly_sales(PipelineInputs(spark, data_dir).condensed_facts)


def explain_budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices of office, channel, product and month that best explain the budget variance."""
    return variance.explain_budget_variance(
        PipelineInputs(spark, data_dir).condensed_facts
    )


def product_growth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth at every level of the product hierarchy."""
    return company.build_product_growth_rollup(
        PipelineInputs(spark, data_dir).sheet_rows
    )


def year_to_date_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales and budget per office and category, with the year-end outlook."""
    return company.compute_year_to_date_budget(
        PipelineInputs(spark, data_dir).sheet_rows
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year sales change into price, volume, new and lost business effects."""
    inputs = PipelineInputs(spark, data_dir)
    return company.build_price_volume_bridge(inputs.sheet_rows, inputs.recode_rules)


def top_budget_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the largest budget shortfalls in each office."""
    inputs = PipelineInputs(spark, data_dir)
    return company.find_top_budget_shortfalls(inputs.sheet_rows, inputs.recode_rules)


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales and classify them as A, B or C by cumulative share."""
    inputs = PipelineInputs(spark, data_dir)
    return company.classify_customers_abc(inputs.sheet_rows, inputs.recode_rules)


def agent_stock_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's purchases with its resales to show inventory buildup or drawdown."""
    inputs = PipelineInputs(spark, data_dir)
    return agents.compute_inventory_buildup(inputs.sheet_rows, inputs.recode_rules)


def outlet_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each agent's outlet mix between consecutive reported months."""
    return agents.compute_outlet_mix_shift(PipelineInputs(spark, data_dir).sheet_rows)
