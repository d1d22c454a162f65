"""Reconcile loaded purchase totals against the source sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import join_with_suffixes
from tallyfold.operators.totals import column_totals, sum_by, unpivot_totals
from tallyfold.plans.load.normalize import filter_by_sale_types, filter_by_sheets
from tallyfold.schema import MEASURES, SALE_TYPE_PURCHASE, PURCHASE_SHEET
from tallyfold.sources.reports import write_report

# Row order of the saved report.
REPORT_ORDER = [
    "PPTO_NETO_COP",
    "VENTA_NETA_COP",
    "VENTA_NETA_ANT_COP",
    "VENTA_NETA_KG",
    "VENTA_NETA_ANT_KG",
    "PPTO_NETO_KG",
    "DCTOS_ACT",
    "PPTO_DCTOS",
]


def compute_loaded_totals(facts: DataFrame) -> DataFrame:
    """Sum every measure over the purchase facts into a single row. Totals are null if there are no purchases."""
    return sum_by(filter_by_sale_types(facts, SALE_TYPE_PURCHASE), (), MEASURES)


def source_totals(rows: DataFrame) -> DataFrame:
    """Sum the raw purchase rows into one row per measure. Totals are 0 if there are no purchases."""
    return column_totals(
        filter_by_sheets(rows, [PURCHASE_SHEET]), measures=MEASURES
    ).drop("n_values")


def compare_totals(loaded: DataFrame, source: DataFrame) -> DataFrame:
    """Join two (``variable``, ``total``) tables on ``variable``, dropping measures present on only one side."""
    return join_with_suffixes(loaded, source, ["variable"], ("_calculado", "_real"))


def reconcile_purchases(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the loaded total (``total_calculado``) and source total (``total_real``) for each measure.

    There is no pass/fail check: the allocation loses amounts and duplicate lookup entries inflate them.
    """
    return compare_totals(
        unpivot_totals(compute_loaded_totals(facts), (), MEASURES), source_totals(rows)
    )


def reconcile_by(
    facts: DataFrame, normalized: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare loaded and source totals for each ``key`` that has purchases, using 0 for a missing side."""
    sides = [
        filter_by_sale_types(side, SALE_TYPE_PURCHASE).selectExpr(
            *key, *(f"{name} AS {prefix}_{name}" for name in MEASURES)
        )
        for side, prefix in ((facts, "loaded"), (normalized, "real"))
    ]
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    totals = sum_by(combined, key, combined.columns[len(key) :])
    return unpivot_totals(
        totals,
        key,
        MEASURES,
        total_calculado="coalesce(loaded_{0}, 0)",
        total_real="coalesce(real_{0}, 0)",
    )


def save_reconciliation(report: DataFrame, path: str) -> DataFrame:
    """Write the report to a CSV file, sorted by ``REPORT_ORDER``, and return the saved report."""
    return write_report(
        report, path, F.array_position(F.lit(REPORT_ORDER), F.col("variable"))
    )
