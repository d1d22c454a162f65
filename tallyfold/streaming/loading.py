"""Streaming ingestion of facts from incoming files and rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.plans.load.facts import with_channels
from tallyfold.plans.load.folder import OutputFolder, load_workbooks
from tallyfold.plans.load.normalize import normalize_outlet_rows, standardize
from tallyfold.schema import FACT_COLUMNS, STANDARD_HEADERS
from tallyfold.sources.folders import FolderWatcher, defer_content_read
from tallyfold.sources.staging import create_temp_folder
from tallyfold.streaming.batches import for_each_batch


def load_arriving_workbooks(
    files: DataFrame,
    lookup: DataFrame,
    rules: DataFrame | None,
    output: OutputFolder,
    headers: Mapping[str, str] = STANDARD_HEADERS,
) -> DataStreamWriter:
    """Load each incoming workbook once, recording rejected files without failing the stream.

    Allocation never crosses workbooks, so each micro-batch is a regular, stateless load.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        load_workbooks(batch_df, lookup, rules, output, headers=headers, label=label)

    # Micro-batches get no column pruning: every column is computed, whether or not the load uses it.
    return for_each_batch(defer_content_read(files), output.path, load_batch)


def watch_and_load(
    folder: str,
    lookup: DataFrame,
    rules: DataFrame | None,
    output: OutputFolder,
    headers: Mapping[str, str] = STANDARD_HEADERS,
    poll_interval: str | None = None,
) -> None:
    """Load the entries of ``folder`` that no earlier run has seen, and keep polling if ``poll_interval`` is set."""
    spark = lookup.sparkSession
    watcher = FolderWatcher(spark, folder, f"{output.path}/arrivals")
    writer = load_arriving_workbooks(
        watcher.files(), lookup, rules, output, headers
    ).trigger(availableNow=True)

    def poll_and_load(_: DataFrame, __: int) -> None:
        watcher.look()
        writer.start().awaitTermination()

    writer.start().awaitTermination()
    if poll_interval:
        timer = (
            spark.readStream.format("rate")
            .load()
            .writeStream.trigger(processingTime=poll_interval)
        )
        timer.foreachBatch(poll_and_load).start(
            checkpointLocation=create_temp_folder(spark, "clock")
        ).awaitTermination()


def append_outlet_facts(
    rows: DataFrame, lookup: DataFrame, folder: str
) -> DataStreamWriter:
    """Append pre-allocation facts for direct and street rows to the Parquet table ``<folder>/facts``."""
    facts = with_channels(normalize_outlet_rows(standardize(rows)), lookup).selectExpr(
        "row_id", *FACT_COLUMNS
    )
    return facts.writeStream.format("parquet").options(
        path=f"{folder}/facts", checkpointLocation=f"{folder}/checkpoint"
    )
