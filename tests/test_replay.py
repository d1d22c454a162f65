"""Tests that replay delivers each row exactly once and in order, without buffering a task's rows in memory."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyfold.streaming.replay import replay


@pytest.mark.parametrize(
    ("moments", "expected"),
    [
        ([6, 5, None, 4, 3, 2, 1], [[1, 2, None], [3, 4], [5, 6]]),
        ([7, 7, 7], [[7, 7, 7]]),
        ([], [[]]),
    ],
)
def test_replay_batches_by_event_time_without_partitioned_write(
    spark, tmp_path, monkeypatch, moments, expected
):
    batches = []

    def collect_batch(batch_df, _):
        batches.append(
            sorted((event_time for (event_time,) in batch_df.collect()), key=str)
        )

    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    history = spark.createDataFrame(
        [(event_time,) for event_time in moments], "moment bigint"
    )
    replay(
        history,
        "moment",
        lambda df: df.writeStream.foreachBatch(collect_batch).options(
            checkpointLocation=tmp_path
        ),
    )
    assert batches == expected
