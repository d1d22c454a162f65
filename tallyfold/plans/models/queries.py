"""Model queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.plans.inputs import PipelineInputs
from tallyfold.plans.models import budget, outlets, sales, scenarios


def predict_outlet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each direct customer's outlet type, to impute the missing values that leave sales without a channel."""
    return outlets.predict_outlet_type(PipelineInputs(spark, data_dir).sheet_rows)


def predict_outlet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each agent's fourth-quarter outlet mix, so purchases can be allocated before street sales arrive."""
    inputs = PipelineInputs(spark, data_dir)
    return outlets.predict_outlet_mix(inputs.sheet_rows, inputs.recode_rules)


def cluster_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into up to five segments by the outlet types they resell to."""
    return outlets.cluster_agents(PipelineInputs(spark, data_dir).sheet_rows)


def forecast_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fourth-quarter sales per office and category from the first nine months."""
    return sales.forecast_sales(PipelineInputs(spark, data_dir).sheet_rows)


def impute_missing_kilos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kilos from sales amount and product, to impute missing weights on street rows."""
    return sales.impute_kilos(PipelineInputs(spark, data_dir).sheet_rows)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how volume growth responds to the discount rate per category, to inform the discount budget."""
    return sales.fit_discount_response(PipelineInputs(spark, data_dir).sheet_rows)


def balance_outlet_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each office's purchase budget across categories and outlet types."""
    return budget.balance_outlet_budget(PipelineInputs(spark, data_dir).sheet_rows)


def simulate_budget_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the budget under the baseline, price rise and discount cut scenarios."""
    return scenarios.simulate_budget(
        PipelineInputs(spark, data_dir).condensed_facts, scenarios.PLANNING_SCENARIOS
    )
