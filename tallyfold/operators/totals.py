"""Grouped sums in wide and long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallyfold.functions.names import quoted
from tallyfold.functions.numbers import sums
from tallyfold.operators.columns import clean_text_columns, columns_of_type


def sum_by(df: DataFrame, key: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure by key. An empty key returns a single row of grand totals."""
    return df.groupBy(*map(quoted, key)).agg(*sums(measures))


def sum_by_dimensions(df: DataFrame) -> DataFrame:
    """Group by all string columns and sum all numeric columns."""
    return sum_by(df, columns_of_type(df, StringType), columns_of_type(df, NumericType))


def group_total(df: DataFrame, key: Sequence[str], measure: str) -> DataFrame:
    """Sum a single measure by key, as ``total``."""
    return df.groupBy(*map(quoted, key)).agg(F.sum(quoted(measure)).alias("total"))


def sum_by_cleaned_keys(
    df: DataFrame,
    texts: Sequence[str],
    extra_keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Group by the cleaned ``texts`` columns and the unmodified ``extra_keys`` columns.

    ``aggregates`` maps output names to additive SQL aggregates, such as sums and counts; null results become 0.
    Rows are pre-aggregated by raw value, so the scan stays in the JVM and only distinct values are cleaned.
    """
    preaggregated_df = df.groupBy(*map(quoted, [*extra_keys, *texts])).agg(
        *(
            F.expr(f"coalesce({aggregate}, 0) AS {name}")
            for name, aggregate in aggregates.items()
        )
    )
    return sum_by(
        clean_text_columns(preaggregated_df, texts),
        [*extra_keys, *texts],
        list(aggregates),
    )


def unpivot_totals(
    wide_df: DataFrame, key: Sequence[str], measures: Sequence[str], **values: str
) -> DataFrame:
    """Unpivot to one row per key and measure, with the uppercased measure name as ``variable``.

    Each entry in ``values`` is a SQL template for one output column, with ``{0}`` as the measure placeholder.
    The default is the measure itself, as ``total``. Null totals are kept.
    """
    templates = values or {"total": "`{0}`"}

    def build_struct_expr(measure: str) -> str:
        fields = ", ".join(
            f"{template.format(measure)} AS {name}"
            for name, template in templates.items()
        )
        return f"struct({measure.upper()!r} AS variable, {fields})"

    return wide_df.selectExpr(
        *map(quoted, key),
        f"inline(array({', '.join(map(build_struct_expr, measures))}))",
    )


def column_totals(
    df: DataFrame, key: Sequence[str] = (), measures: Sequence[str] | None = None
) -> DataFrame:
    """Return each measure's sum and non-null count in long format. Defaults to all numeric non-key columns."""
    if measures is None:
        measures = [
            name for name in columns_of_type(df, NumericType) if name not in key
        ]
    count_exprs = [
        F.expr(f"count({quoted(name)}) AS {quoted('n_' + name)}") for name in measures
    ]
    wide_df = df.groupBy(*map(quoted, key)).agg(*sums(measures), *count_exprs)
    return unpivot_totals(
        wide_df, key, measures, total="double(coalesce(`{0}`, 0))", n_values="`n_{0}`"
    )
