"""Column projections. None of these transformations requires a shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StringType,
    StructType,
)

from tallyfold.functions.names import quoted
from tallyfold.functions.text import clean_texts


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of ``data_type`` or its subtypes, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_by_type(df: DataFrame, data_type: type[DataType]) -> DataFrame:
    """Select the columns of one type: ``StringType`` for dimensions, ``NumericType`` for measures."""
    return df.selectExpr(*map(quoted, columns_of_type(df, data_type)))


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact match; other columns keep their names.

    Columns that end up with the same name are coalesced from left to right.
    """
    sources_by_target: dict[str, list[str]] = {}
    for position, name in enumerate(df.columns):
        sources_by_target.setdefault(names.get(name, name), []).append(f"c{position}")
    positional_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return positional_df.selectExpr(
        *(
            f"coalesce({', '.join(sources)}) AS {quoted(target)}"
            for target, sources in sources_by_target.items()
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns, which must exist.

    Whole numbers cast to string are formatted as plain digits, so that a code stored as 7.0000001E7 still
    matches '70000001'.
    """
    require_columns(df, types)
    fractional_cols = columns_of_type(df, FractionalType)

    def build_cast_expr(name: str, target_type: str) -> str:
        column = quoted(name)
        if target_type != "string" or name not in fractional_cols:
            return f"cast({column} AS {target_type})"
        digits_expr = f"cast(try_cast({column} AS decimal(38, 0)) AS string)"
        return f"coalesce(if({column} % 1 = 0, {digits_expr}, NULL), cast({column} AS string))"

    return df.withColumns(
        {
            name: F.expr(build_cast_expr(name, target_type))
            for name, target_type in types.items()
        }
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, requiring them to exist so that a typo cannot silently leave one in a grouping key."""
    require_columns(df, names)
    return df.drop(*names)


def with_constant_columns(
    df: DataFrame, values: Mapping[str, str | float]
) -> DataFrame:
    """Add or overwrite columns with literal values."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def fill_measures(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN with 0 in ``measures`` (default: all numeric columns)."""
    names = columns_of_type(df, NumericType) if measures is None else measures
    return df.fillna(0, subset=[quoted(name) for name in names]) if names else df


def split_measures(
    df: DataFrame, first_measures: Sequence[str], second_measures: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return two projections of the same rows, each with only one of the two sets of measures."""
    return drop_columns(df, second_measures), drop_columns(df, first_measures)


def clean_text_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Normalize ``columns`` (default: all string columns) to plain letters, digits and whitespace."""
    names = columns_of_type(df, StringType) if columns is None else columns
    return df.withColumns(dict(zip(names, clean_texts(*map(quoted, names)))))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``. Missing columns are null; extra ones raise an error."""
    extra_cols = [name for name in df.columns if name not in schema.names]
    if extra_cols:
        raise ValueError(f"the table has no columns named: {', '.join(extra_cols)}")
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({quoted(field.name) if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )
