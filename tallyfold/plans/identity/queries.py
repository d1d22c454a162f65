"""Entry points that run the customer entity resolution jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.identity import customers, suggestions
from tallyfold.plans.inputs import PipelineInputs


def resolve_recode_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained recode rules to their final values and flag cycles."""
    return customers.resolve_recode_chains(PipelineInputs(spark, data_dir).recode_rules)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer code's names and tax IDs with their effective month ranges."""
    return customers.customer_history(PipelineInputs(spark, data_dir).sheet_rows)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer codes that belong to the same business and total each group's sales."""
    inputs = PipelineInputs(spark, data_dir)
    return customers.identity_groups(inputs.sheet_rows, inputs.recode_rules)


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer codes whose names are exact or fuzzy matches."""
    return customers.find_similar_names(PipelineInputs(spark, data_dir).sheet_rows)


def suggest_recode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest recode rules for agent codes that appear to have been replaced, learning from the existing rules."""
    inputs = PipelineInputs(spark, data_dir)
    return suggestions.suggest_recode_rules(inputs.sheet_rows, inputs.recode_rules)
