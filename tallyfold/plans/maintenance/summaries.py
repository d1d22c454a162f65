"""Control totals for a stored fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import sums
from tallyfold.operators.joins import null_safe_join
from tallyfold.schema import (
    SALE_TYPE_DIRECT,
    MEASURES,
    SALE_TYPE_PURCHASE,
    SALE_TYPE_STREET,
)

_SALES_BY_TYPE = {
    "direct_cop": SALE_TYPE_DIRECT,
    "purchase_cop": SALE_TYPE_PURCHASE,
    "street_cop": SALE_TYPE_STREET,
}
WORKBOOK_METRICS = ("n_rows", *_SALES_BY_TYPE)


def summarize_by_sale_type(facts: DataFrame) -> DataFrame:
    """Return the row count and measure totals per workbook and sale type."""
    return facts.groupBy("workbook_id", "tipo_venta").agg(
        F.expr("count(*) AS n_rows"), *sums(MEASURES)
    )


def summarize_workbooks(facts: DataFrame) -> DataFrame:
    """Return each workbook's row count and its net sales pivoted by sale type."""
    sales_aggregates = (
        F.expr(f"sum(if(tipo_venta = '{sale_type}', venta_neta_cop, 0)) AS {name}")
        for name, sale_type in _SALES_BY_TYPE.items()
    )
    return facts.groupBy("workbook_id").agg(
        F.expr("count(*) AS n_rows"), *sales_aggregates
    )


def summarize_files(validation_results: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each file's validation result to its ``summarize_workbooks`` metrics, using 0 if it loaded no rows."""
    metrics = summarize_workbooks(facts).withColumnRenamed("workbook_id", "file_id")
    return null_safe_join(validation_results, metrics, ["file_id"], "left").fillna(
        0, subset=WORKBOOK_METRICS
    )


def compare_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare row counts and net sales per key between two fact snapshots, using 0 for a side with no rows."""
    return (
        before.selectExpr(*key, "venta_neta_cop", "false AS is_after")
        .union(after.selectExpr(*key, "venta_neta_cop", "true AS is_after"))
        .groupBy(*key)
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
            F.expr("sum(if(is_after, 0, venta_neta_cop)) AS cop_before"),
            F.expr("sum(if(is_after, venta_neta_cop, 0)) AS cop_after"),
        )
    )
