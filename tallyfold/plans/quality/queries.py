"""Data quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.operators import totals
from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.quality import audits, profile
from tallyfold.schema import DIMENSIONS, MEASURES


def column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each measure per raw sheet, in long format, as control totals for a load."""
    return totals.column_totals(
        PipelineInputs(spark, data_dir).sheet_rows, ["sheet"], MEASURES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sheet column for null, distinct and negative values and maximum text length."""
    return profile.profile_columns(
        PipelineInputs(spark, data_dir).sheet_rows, (*DIMENSIONS, *MEASURES)
    )


def cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned values that multiple raw spellings map to."""
    return profile.find_cleaning_collisions(PipelineInputs(spark, data_dir).sheet_rows)


def product_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes that map to multiple names."""
    return profile.find_product_code_conflicts(
        PipelineInputs(spark, data_dir).sheet_rows
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose price per kilo is far from the product median, e.g. because of a data entry error."""
    return profile.find_price_outliers(PipelineInputs(spark, data_dir).sheet_rows)


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which outlet types have missing, duplicate, conflicting or unused channel lookup entries."""
    inputs = PipelineInputs(spark, data_dir)
    return audits.audit_lookup_coverage(inputs.sheet_rows, inputs.lookup)


def recode_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows each rule recodes or leaves unchanged, and flag unreachable and chained rules."""
    inputs = PipelineInputs(spark, data_dir)
    return audits.audit_recode_rule_usage(inputs.sheet_rows, inputs.recode_rules)
