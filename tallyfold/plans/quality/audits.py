"""Audits of the manually maintained lookup and recode rules against the sheet data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import clean_text
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by_cleaned_keys
from tallyfold.plans.load.normalize import filter_by_sheets
from tallyfold.schema import (
    AGENT_OUTLET_TYPE,
    AGENT_SHEETS,
    KNOWN_SHEETS,
    PURCHASE_SHEET,
    RECODED_COLUMNS,
)

_IS_PURCHASE = f"sheet = '{PURCHASE_SHEET}'"


def audit_lookup_coverage(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Classify each outlet type in the sheets or cleaned lookup as missing, unused, conflicting, repeated or ok."""
    outlet_sales = filter_by_sheets(rows, KNOWN_SHEETS).selectExpr(
        f"if({_IS_PURCHASE}, '{AGENT_OUTLET_TYPE}', tipologia) AS tipologia",
        "venta_neta_cop",
    )
    usage = sum_by_cleaned_keys(
        outlet_sales,
        ["tipologia"],
        n_rows="count(*)",
        venta_neta_cop="sum(venta_neta_cop)",
    )
    lookup_counts = lookup.groupBy("tipologia").agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count(DISTINCT canal, sub_canal) AS n_channels"),
    )
    metric_columns = ["n_rows", "venta_neta_cop", "n_entries", "n_channels"]
    return (
        usage.join(lookup_counts, "tipologia", "full")
        .fillna(0, subset=metric_columns)
        .selectExpr(
            "tipologia",
            """CASE WHEN n_entries = 0 THEN 'missing'
                    WHEN n_rows = 0 THEN 'unused'
                    WHEN n_channels > 1 THEN 'conflict'
                    WHEN n_entries > 1 THEN 'repeated'
                    ELSE 'ok' END AS status""",
            *metric_columns,
        )
    )


def audit_recode_rule_usage(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the purchase rows each rule recodes and the matching street rows it leaves unchanged.

    A rule is ``unreachable`` if no cleaned value can equal its old value, and ``chained`` if its
    new value matches another rule. The load does not apply rules transitively.
    """
    usage = sum_by_cleaned_keys(
        filter_by_sheets(rows, AGENT_SHEETS).unpivot(
            ["sheet", "venta_neta_cop"],
            list(RECODED_COLUMNS),
            "column_name",
            "old_value",
        ),
        ["old_value"],
        ["column_name"],
        purchase_rows=f"count_if({_IS_PURCHASE})",
        purchase_cop=f"sum(if({_IS_PURCHASE}, venta_neta_cop, 0))",
        street_rows=f"count_if(NOT {_IS_PURCHASE})",
    )
    source_values = rules.selectExpr(
        "column_name", "old_value AS new_value", "true AS has_rule"
    ).distinct()
    rules_with_usage = null_safe_join(
        rules, usage, ("column_name", "old_value"), "left"
    )
    return (
        null_safe_join(
            rules_with_usage, source_values, ("column_name", "new_value"), "left"
        )
        .withColumn("cleaned", clean_text("old_value"))
        .selectExpr(
            "column_name",
            "old_value",
            "new_value",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("purchase_rows", "purchase_cop", "street_rows")
            ),
            "cleaned <> old_value AS unreachable",
            "coalesce(has_rule AND new_value <> old_value, false) AS chained",
        )
    )
