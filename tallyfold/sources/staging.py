"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from tallyfold.sources.filesystem import Location

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_FILE_BYTES_PER_BATCH = 1 << 20

# Boolean column that ``stage`` partitions by, so that a filter on it scans only one of the two partitions.
STAGING_PARTITION_COLUMN = "_staged_apart"

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_HALF_ROW_GROUP_BYTES = 64 << 20


def _get_staging_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyfold-"))
    return configured_dir or sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Location(spark, _get_staging_root(spark)).make_temporary_child(
        f"tallyfold-{purpose}"
    )


def _write_partitioned(df: DataFrame, path: str) -> None:
    """Write both partitions concurrently to avoid a sort, buffering half a default row group for each."""
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached, so it must exceed the two open files.
    conf.set(_MAX_FILE_WRITERS_CONF, 3)
    try:
        df.write.partitionBy(STAGING_PARTITION_COLUMN).option(
            "parquet.block.size", _HALF_ROW_GROUP_BYTES
        ).parquet(path)
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to a staging table and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning and gives the planner the
    actual size for broadcast decisions. The table is partitioned by ``STAGING_PARTITION_COLUMN``, if present.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, purpose)}/rows"
    if STAGING_PARTITION_COLUMN in df.columns:
        _write_partitioned(df, path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_from_files(df: DataFrame, purpose: str) -> DataFrame:
    """Stage a DataFrame that passes file contents to Python, limiting Arrow batches to about 1 MB or one file.

    Spark's default batches hold thousands of files, and a worker retains the memory of its largest batch.
    """
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(_ARROW_BATCH_BYTES_CONF)
    conf.set(_ARROW_BATCH_BYTES_CONF, _FILE_BYTES_PER_BATCH)
    try:
        return stage(df, purpose)
    finally:
        conf.set(_ARROW_BATCH_BYTES_CONF, original_batch_bytes)


def stage_with_metric(
    df: DataFrame, purpose: str, metric: Column
) -> tuple[DataFrame, int | None]:
    """Stage ``df`` and compute one aggregate over the result, for use in a loop's termination check."""
    staged_df = stage(df, purpose)
    return staged_df, staged_df.agg(metric).first()[0]
