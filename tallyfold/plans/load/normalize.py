"""Normalize raw sheet rows. Only recoding can trigger a shuffle, and only of the purchase rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import clean_texts, stringify
from tallyfold.operators.columns import (
    cast_columns,
    clean_text_columns,
    fill_measures,
    require_columns,
    with_constant_columns,
)
from tallyfold.operators.recode import recode_values
from tallyfold.operators.totals import sum_by
from tallyfold.schema import (
    CODE_COLUMNS,
    DIMENSIONS,
    SALE_TYPE_DIRECT,
    DIRECT_SHEETS,
    DISCOUNT_MEASURES,
    MEASURES,
    SALE_TYPE_PURCHASE,
    PURCHASE_SHEET,
    RECODED_COLUMNS,
    SALE_TYPE_STREET,
    STREET_SHEET,
)


def filter_by_sheets(rows: DataFrame, sheets: Sequence[str]) -> DataFrame:
    """Return the rows whose sheet name exactly matches one of ``sheets``."""
    return rows.where(F.col("sheet").isin(*sheets))


def filter_by_sale_types(rows: DataFrame, *sale_types: str) -> DataFrame:
    """Return the normalized rows or facts whose ``tipo_venta`` is one of ``sale_types``."""
    return rows.where(F.col("tipo_venta").isin(*sale_types))


def standardize(rows: DataFrame) -> DataFrame:
    """Clean text dimensions, cast numeric dimensions to strings and fill missing values.

    The code columns are required. Other missing dimensions default to 'nan' and missing measures to 0.
    A null ``workbook_id`` fails the job, since the row cannot be assigned to a batch.
    """
    require_columns(rows, ("workbook_id", "sheet", *CODE_COLUMNS))
    expected_types = {
        **dict.fromkeys(DIMENSIONS, "string"),
        **dict.fromkeys(MEASURES, "double"),
    }
    actual_types = dict(rows.dtypes)
    if missing_column_exprs := [
        f"{dtype}(NULL) AS {name}"
        for name, dtype in expected_types.items()
        if name not in actual_types
    ]:
        rows = rows.selectExpr("*", *missing_column_exprs)
    if casts := {
        name: dtype
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    }:
        rows = cast_columns(rows, casts)
    text_columns = [name for name in DIMENSIONS if name not in casts]
    column_exprs = {
        # The last argument is unreachable; it makes the column non-nullable so that joins need no null checks.
        "workbook_id": F.expr(
            "coalesce(workbook_id, raise_error('a row has no workbook_id'), 0L)"
        ),
        **dict(zip(text_columns, clean_texts(*text_columns))),
        **{name: stringify(name) for name in DIMENSIONS if name in casts},
    }
    return fill_measures(rows.withColumns(column_exprs), MEASURES)


def normalize_outlet_rows(rows: DataFrame) -> DataFrame:
    """Select direct and street rows, which already have an outlet type, and tag them with their sale type.

    Street discounts belong to the agent, so they are set to 0.
    """
    is_street = f"sheet = '{STREET_SHEET}'"
    return filter_by_sheets(rows, (*DIRECT_SHEETS, STREET_SHEET)).withColumns(
        {
            **{
                name: F.expr(f"if({is_street}, 0, {name})")
                for name in DISCOUNT_MEASURES
            },
            "tipo_venta": F.expr(
                f"if({is_street}, '{SALE_TYPE_STREET}', '{SALE_TYPE_DIRECT}')"
            ),
        }
    )


def purchase_rows(rows: DataFrame) -> DataFrame:
    """Select purchase rows and set their outlet type to null; the allocation assigns it later."""
    purchases = filter_by_sheets(rows, [PURCHASE_SHEET]).withColumn(
        "tipologia", F.expr("string(NULL)")
    )
    return with_constant_columns(purchases, {"tipo_venta": SALE_TYPE_PURCHASE})


def route_by_sheet(rows: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Apply sheet-specific transformations and drop rows from unknown sheets. Only purchases are recoded."""
    purchases = purchase_rows(rows)
    if rules is not None:
        purchases = recode_values(purchases, rules, RECODED_COLUMNS)
    return purchases.unionByName(normalize_outlet_rows(rows))


def normalize_sheets(rows: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Standardize and route raw rows to produce the input for the allocation and the fact table.

    Cleaning runs before recoding, so rules must refer to cleaned values. Spark cleans only the
    columns and sheets that the downstream plan reads.
    """
    return route_by_sheet(standardize(rows), rules)


def normalize_totals(
    rows: DataFrame,
    rules: DataFrame,
    text_columns: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return partial sums of ``measures`` by normalized ``text_columns`` and ``is_purchase`` for reports to roll up.

    Rows are pre-aggregated by raw value, so each distinct combination is cleaned and recoded only once.
    """
    flagged = rows.selectExpr(
        *text_columns, *measures, f"sheet = '{PURCHASE_SHEET}' AS is_purchase"
    )
    raw_totals = fill_measures(
        sum_by(flagged, ("is_purchase", *text_columns), measures), measures
    )
    recode_columns = [name for name in RECODED_COLUMNS if name in text_columns]
    return recode_values(
        clean_text_columns(raw_totals, text_columns),
        rules,
        recode_columns,
        where="is_purchase",
    )
