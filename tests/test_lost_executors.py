"""Tests that ID-generating queries return the same result when shuffle output is lost and tasks are retried."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from loomhouse.registry import QUERIES
from loomhouse.session import settings
from loomhouse.statements import statement
from tests.support import assert_matches_sql
from tests.test_queries import GENERATED_IDS

SHUFFLE_HEAVY_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering all shuffle output once per job, after some tasks have completed."""
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark.sparkContext._jsc.sc()
    affected_job_ids = set()
    stop_event = threading.Event()

    def is_early_in_final_stage(job_id: int) -> bool:
        final_stage = tracker.getStageInfo(max(tracker.getJobInfo(job_id).stageIds))
        return (
            final_stage is not None
            and 0 < final_stage.numCompletedTasks < final_stage.numTasks / 2
        )

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            for job_id in filter(
                is_early_in_final_stage,
                set(tracker.getActiveJobsIds()) - affected_job_ids,
            ):
                jvm_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    jvm_context.env().executorId()
                )
                affected_job_ids.add(job_id)

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "name", ["merge_fact_order", "report_first_build", "report_row_numbering"]
)
def test_shuffle_output_loss_does_not_change_results(spark, sample_dir, name):
    with settings(spark, SHUFFLE_HEAVY_CONF), losing_shuffle_output(
        spark
    ) as affected_job_ids:
        result_df = QUERIES[name](spark, sample_dir)
    assert affected_job_ids
    assert_matches_sql(
        result_df, sample_dir, statement(name), GENERATED_IDS.get(name, ())
    )
