"""Exactly-once micro-batch writes to stored tables."""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyfold.operators.combine import union_batches
from tallyfold.operators.joins import null_safe_join
from tallyfold.operators.totals import sum_by
from tallyfold.sources.filesystem import Location
from tallyfold.sources.staging import stage
from tallyfold.sources.stored import COPIED_COLUMN, StoredTable

# A table that is updated by every batch is compacted once readers have to scan this many loads.
MAX_LIVE_LOADS = 32

# Number of consecutive workbook ids in each range partition. Existing tables depend on this value.
WORKBOOKS_PER_RANGE = 64

# A range with more rows to aggregate than this is treated as skewed and spread across tasks.
CROWDED_RANGE_ROWS = 250_000


def for_each_batch(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``handler(batch_df, label)`` for every micro-batch, checkpointing under ``folder``.

    After a failure Spark retries the last batch with the same label. Stored table writes that pass the label
    are idempotent: they are skipped if already committed. The label includes the checkpoint's query id, so
    a table rejects a stream that has lost its checkpoint and would restart its batch ids at 0.
    """
    checkpoint = f"{folder}/checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream disables AQE in its cloned session, but the joins rely on it for skewed keys.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        query_id = json.loads(
            Location(batch_df.sparkSession, f"{checkpoint}/metadata").read_text()
        )["id"]
        handler(batch_df, f"{query_id}/batch-{batch_id}")

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )


class WorkbookBatch:
    """The ``rows`` of one micro-batch, with methods to update stored tables for the affected workbooks.

    Other workbooks in the same range partitions are copied unchanged, not recomputed.
    """

    def __init__(self, rows: DataFrame, label: str):
        self.rows, self._label = rows, label
        row_counts = stage(rows.groupBy("workbook_id").count(), "revised")
        self._workbooks = row_counts.select("workbook_id")
        self._range = F.expr(f"coalesce(workbook_id div {WORKBOOKS_PER_RANGE}, 0)")
        self._rows_per_range = dict(
            row_counts.groupBy(self._range).sum("count").collect()
        )
        self._ranges = sorted(self._rows_per_range)
        self._listed: dict[tuple[str, int, bool], DataFrame] = {}

    def store(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite the data for this batch's workbooks in ``table`` with ``rows``."""
        self._rewrite(table, rows.withColumn("partition", self._range))

    def fold(
        self,
        table: StoredTable,
        new_rows: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``aggregate`` to ``new_rows`` plus these workbooks' stored rows, then store and return the result."""
        self.store(table, aggregate(self._with_stored(table, new_rows)))
        return self._stored(table, "left_semi", copies=False)

    def fold_sums(
        self,
        table: StoredTable,
        new_rows: DataFrame,
        key: Sequence[str],
        measures: Sequence[str],
    ) -> DataFrame:
        """Like ``fold``, for sums by a nearly unique ``key`` that includes the workbook.

        The aggregation reuses the shuffle that repartitions each range for writing. Only skewed ranges take two
        shuffles, to spread them across all tasks: they are summed by key, then repartitioned into chunks. Skew
        is estimated from the batch's own row counts, so ``new_rows`` should not have more rows than the batch.
        """
        rows = self._with_stored(table, new_rows).withColumn("partition", self._range)
        grain = (*key, "partition")
        is_skewed = F.col("partition").isin(self._crowded_ranges(table))
        partitioned_sums = sum_by(
            rows.where(~is_skewed).repartition("partition"), grain, measures
        )
        self._rewrite(
            table, sum_by(rows.where(is_skewed), grain, measures), partitioned_sums
        )
        return self._stored(table, "left_semi", copies=False)

    def _crowded_ranges(self, table: StoredTable) -> list[int]:
        row_counts = Counter(self._rows_per_range)
        if table.loads():
            row_counts.update(
                dict(
                    self._stored(table, "left_semi")
                    .groupBy(self._range)
                    .count()
                    .collect()
                )
            )
        return [
            range_id
            for range_id, row_count in row_counts.items()
            if row_count > CROWDED_RANGE_ROWS
        ]

    def _rewrite(
        self, table: StoredTable, unpartitioned: DataFrame, *partitioned: DataFrame
    ) -> None:
        if table.loads():
            partitioned += (
                self._stored(table, "left_anti").withColumns(
                    {"partition": self._range, COPIED_COLUMN: F.lit(True)}
                ),
            )
        table.rewrite_partitions(
            unpartitioned,
            self._ranges,
            self._label,
            union_batches(partitioned) if partitioned else None,
        )

    def _with_stored(self, table: StoredTable, new_rows: DataFrame) -> DataFrame:
        return (
            new_rows.unionByName(self._stored(table, "left_semi"))
            if table.loads()
            else new_rows
        )

    def _stored(self, table: StoredTable, how: str, copies: bool = True) -> DataFrame:
        # Listing the files of many partitions triggers a Spark job, so cache the listing per table version.
        cache_key = (table.path, table.loads()[-1].number, copies)
        if cache_key not in self._listed:
            self._listed[cache_key] = table.read_partitions(self._ranges, copies)
        return null_safe_join(
            self._listed[cache_key], self._workbooks, ["workbook_id"], how
        )


def for_each_workbook_batch(
    rows: DataFrame, folder: str, handler: Callable[[WorkbookBatch], None]
) -> DataStreamWriter:
    """Like ``for_each_batch``, for rows whose results are range-partitioned by ``workbook_id``."""
    return for_each_batch(
        rows, folder, lambda batch_df, label: handler(WorkbookBatch(batch_df, label))
    )


def upsert_changes(
    table: StoredTable, updates: DataFrame, key: Sequence[str], label: str
) -> None:
    """Upsert the rows that a batch changed in a streaming aggregate, compacting the table when needed."""
    if table.has_load(label):
        # The aggregate's state advances only when its batch is computed, so a retried batch must still run.
        updates.write.format("noop").mode("append").save()
    else:
        table.upsert(updates, key, label)
    if len(table.live_loads()) >= MAX_LIVE_LOADS:
        table.compact()
