"""Data profiling for the raw sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfold.functions.text import clean_text
from tallyfold.operators.columns import clean_text_columns
from tallyfold.operators.combine import union_batches
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.medians import exact_median
from tallyfold.operators.totals import sum_by_cleaned_keys
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.schema import (
    BLANK_TEXTS,
    KNOWN_SHEETS,
    PRODUCT_CODE_COLUMNS,
    PRODUCT_LEVELS,
    TEXT_DIMENSIONS,
)
from tallyfold.sources.staging import stage


def _value_counts(
    rows: DataFrame, group_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    unpivoted = rows.unpivot(
        list(group_columns), list(value_columns), "column_name", "value"
    )
    return unpivoted.groupBy(*group_columns, "column_name", "value").agg(
        F.expr("count(*) AS n")
    )


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, exact distinct and negative counts and the maximum text length per sheet and column."""
    columns_by_type: dict = {}
    for name in columns:
        columns_by_type.setdefault(rows.schema[name].dataType, []).append(name)

    def profile_column_group(column_names: Sequence[str], is_text: bool) -> DataFrame:
        metrics = {
            "n_rows": "sum(n)",
            "n_null": "sum(if(value IS NULL, n, 0))",
            "n_distinct": "count(value)",
            "max_length": "max(length(value))" if is_text else "int(NULL)",
            "n_negative": "bigint(NULL)" if is_text else "sum(if(value < 0, n, 0))",
        }
        grouped_counts = _value_counts(rows, ["sheet"], column_names).groupBy(
            "sheet", "column_name"
        )
        return grouped_counts.agg(
            *(F.expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items())
        )

    return union_batches(
        profile_column_group(column_names, isinstance(data_type, StringType))
        for data_type, column_names in columns_by_type.items()
    )


def find_cleaning_collisions(rows: DataFrame) -> DataFrame:
    """Find cleaned values that multiple raw spellings map to, with the most frequent spelling for display."""
    return (
        _value_counts(filter_by_sheets(rows, KNOWN_SHEETS), [], TEXT_DIMENSIONS)
        .withColumn("cleaned", clean_text("value"))
        .groupBy("column_name", "cleaned")
        .agg(
            F.expr("count(*) AS n_spellings"),
            F.expr("sum(n) AS n_rows"),
            F.expr("min_by(value, (value IS NULL, -n, value)) AS usual_spelling"),
        )
        .where("n_spellings > 1")
    )


def find_product_code_conflicts(rows: DataFrame) -> DataFrame:
    """Find product codes that map to multiple names. These matter because purchases are joined on product name."""
    stack_args = ", ".join(
        f"'{level}', {code_column}, {level}"
        for level, code_column in zip(PRODUCT_LEVELS, PRODUCT_CODE_COLUMNS)
    )
    unpivoted = filter_by_sheets(rows, KNOWN_SHEETS).selectExpr(
        "workbook_id",
        f"stack({len(PRODUCT_LEVELS)}, {stack_args}) AS (product_level, code, product_name)",
    )
    rows_with_code = unpivoted.where("code IS NOT NULL")
    counts_by_workbook = sum_by_cleaned_keys(
        rows_with_code,
        ["product_name"],
        ("product_level", "code", "workbook_id"),
        n_rows="count(*)",
    )
    code_window = "PARTITION BY product_level, code"
    return (
        counts_by_workbook.where(f"product_name NOT IN {BLANK_TEXTS}")
        .groupBy("product_level", "code", "product_name")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("count(*) AS n_workbooks"))
        .selectExpr(
            "*",
            f"row_number() OVER ({code_window} ORDER BY n_rows DESC, product_name) = 1 AS is_usual",
            f"count(*) OVER ({code_window}) AS n_names",
        )
        .where("n_names > 1")
        .drop("n_names")
    )


def get_priced_rows(rows: DataFrame) -> DataFrame:
    """Return rows from the known sheets with positive sales and kilos, adding their ``price`` per kilo."""
    positive_sales = filter_by_sheets(rows, KNOWN_SHEETS).where(
        "venta_neta_cop > 0 AND venta_neta_kg > 0"
    )
    return positive_sales.selectExpr("*", "venta_neta_cop / venta_neta_kg AS price")


def find_price_outliers(
    rows: DataFrame, mad_threshold: float = 10, min_rows: int = 5
) -> DataFrame:
    """Find rows priced more than ``mad_threshold`` median absolute deviations from their sheet and product's median."""
    # Cleaned text never contains '|', and one composite key is cheaper to sort and join on than six columns.
    product_key_sql = f"concat_ws('|', sheet, {', '.join(PRODUCT_LEVELS)}) AS product"
    cleaned = clean_text_columns(get_priced_rows(rows), PRODUCT_LEVELS)
    prices = stage(cleaned.selectExpr("row_id", "price", product_key_sql), "prices")

    medians = exact_median(prices, ["product"], "price").where(
        f"n_values >= {min_rows}"
    )
    medians = stage(medians.selectExpr("product", "median AS median_price"), "medians")
    deviations = null_safe_join(prices, medians, ["product"]).selectExpr(
        "*", "abs(price - median_price) AS deviation"
    )
    mad_by_product = exact_median(deviations, ["product"], "deviation")
    mad_by_product = stage(
        mad_by_product.selectExpr("product", "median AS mad"), "spreads"
    )
    outliers = null_safe_join(
        deviations,
        mad_by_product,
        ["product"],
        also=f"mad > 0 AND deviation > {mad_threshold} * mad",
    )
    return outliers.select("row_id", "price", "median_price", "mad")
