"""Test that jobs return the same rows after repeated loss of shuffle output, simulating executor failures."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from tallyfold.llm import queries
from tests.comparing import assert_same_rows, to_tuples


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister all map output once per job. Yield a set that is populated with the retried stage IDs on exit."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    seen_job_ids = set()
    retried_stage_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                seen_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
            future.result()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job_id in seen_job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    retried_stage_ids.update(
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.bpe_round_trip, queries.nearest_embeddings]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, job):
    input_dir = str(data_root / "sf0.001")
    expected = to_tuples(job(spark, input_dir))
    # The failure may be injected too late to affect the job, so repeat until it triggers a stage retry.
    for _ in range(10):
        with losing_shuffles(spark) as retried_stage_ids:
            assert_same_rows(to_tuples(job(spark, input_dir)), expected)
        if retried_stage_ids:
            break
    assert retried_stage_ids
