"""Replay of historical data through a streaming job, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import create_temp_folder, stage


def _write_periods(
    history: DataFrame, order_by: str, n_periods: int, folder: str
) -> list[str]:
    """Write ``history`` as consecutive periods of roughly equal size and return their folder names in order.

    Each period is filtered and written separately, because a partitioned write would sort a task's rows in memory.
    """
    quantiles = F.percentile_approx(
        order_by, [i / n_periods for i in range(1, n_periods)]
    )
    # The boundaries are approximate, so materialize them to ensure that every write uses the same values.
    boundaries = stage(history.agg(quantiles.alias("cuts")), "cuts").scalar()
    period = sum(
        (
            F.when(F.get(boundaries, i) < F.col(order_by), 1).otherwise(0)
            for i in range(n_periods - 1)
        ),
        F.lit(0),
    )
    non_empty_periods = sorted(
        period_id for (period_id,) in history.select(period).distinct().collect()
    )
    # Even an empty history must produce one batch, which creates the job's tables.
    folder_names = {
        period_id: f"period={period_id}" for period_id in non_empty_periods or [0]
    }
    for period_id, name in folder_names.items():
        history.where(period == period_id).write.parquet(
            f"{folder}/{name}", compression="zstd"
        )
    return list(folder_names.values())


def replay(
    history: DataFrame,
    order_by: str,
    job: Callable[[DataFrame], DataStreamWriter],
    n_periods: int = 3,
) -> None:
    """Replay all of ``history`` through ``job`` in order of the numeric or timestamp column ``order_by``.

    Periods are moved into a landing folder one at a time. For each, the job restarts from its checkpoint,
    processes the new data and stops, just as a scheduled run would.
    """
    spark = history.sparkSession
    folder = create_temp_folder(spark, "replay")
    landing_path = f"{folder}/landing"
    Location(spark, landing_path).make_folder()
    writer = job(
        spark.readStream.schema(history.schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_path)
    )
    for name in _write_periods(history, order_by, n_periods, f"{folder}/history"):
        Location(spark, f"{folder}/history/{name}").move_to(
            Location(spark, f"{landing_path}/{name}")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
