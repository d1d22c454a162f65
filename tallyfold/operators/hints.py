"""Query planner hints. None of them affects query results."""

from pyspark.sql import DataFrame


def hint_no_broadcast(df: DataFrame) -> DataFrame:
    """Request a sort-merge join for a side that grows with the input, regardless of its estimated size."""
    return df.hint("merge")


def hint_exchange_reuse(aggregated_df: DataFrame) -> DataFrame:
    """Let the plan branches that read an aggregate share its scan and shuffle.

    Spark reuses an exchange only between identical subplans, and per-branch column pruning makes them
    differ. A no-op filter that references every column prevents the pruning.
    """
    return aggregated_df.dropna(thresh=0)


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to all shuffle partitions before a row fan-out; sizing by the current data would give too few."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )
