"""Rule-based value replacement by exact match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.names import quoted
from tallyfold.operators.joins import skew_join_condition

RULES_SCHEMA = "column_name string, old_value string, new_value string"


def rules_from_mapping(
    spark: SparkSession, mapping: Mapping[str, Mapping[str, str | None]]
) -> DataFrame:
    """Build a rules DataFrame from a manually maintained ``{column: {old: new}}`` mapping."""
    rules = [
        (column, old, new)
        for column, replacements in mapping.items()
        for old, new in replacements.items()
    ]
    return spark.createDataFrame(rules, RULES_SCHEMA)


def recode_values(
    df: DataFrame, rules: DataFrame, columns: Sequence[str], where: str = "true"
) -> DataFrame:
    """Replace each value that equals a rule's ``old_value``, in rows that satisfy the SQL condition ``where``.

    Replacements are applied once, not transitively, and a rule with a null ``new_value`` is a no-op.
    Conflicting rules fail the job. The rules table can be arbitrarily large. It is aggregated to one row per
    old value, so all columns share the same lookup and Spark can eliminate the join for an unused column.
    """
    lookup = rules.groupBy(F.expr("old_value AS _old")).agg(
        F.expr("map_from_entries(collect_set((column_name, new_value))) AS _targets")
    )
    for name in columns:
        column = quoted(name)
        recoded = F.expr(f"coalesce(if({where}, _targets[{name!r}], NULL), {column})")
        joined = df.join(
            lookup, F.expr(skew_join_condition([column], ["_old"])), "left"
        )
        df = joined.withColumn(name, recoded).drop("_old", "_targets")
    return df
