"""Fault-tolerance tests for the corpus jobs under repeated loss of the worker holding their shuffle files."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import corpus_pipeline
from loanloom.llm import queries
from tests.support import assert_rows_equal, collect_rows, started_together

JOBS = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.embedding_duplicates,
    queries.nearest_embeddings,
    queries.document_shards,
    queries.archived_pages,
]


@contextmanager
def losing_shuffle_files(spark) -> Iterator[None]:
    """Simulate repeated worker loss, at most once per Spark job so that stage retries are not exhausted."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        affected_job_ids: set[int] = set()
        while not stop_event.wait(0.5):
            if (
                active_job_ids := set(tracker.getActiveJobsIds())
            ) and not active_job_ids & affected_job_ids:
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids = active_job_ids

    with started_together({"losses": inject_worker_loss}) as futures:
        try:
            yield
        finally:
            stop_event.set()
            futures["losses"].result()


def test_results_are_unchanged_after_stage_retries(spark, data_root):
    tracker = spark.sparkContext.statusTracker()

    def run_job(job) -> list[tuple]:
        return collect_rows(job(spark, str(data_root / "sf0.01")))

    def run_all_jobs() -> list[list[tuple]]:
        with started_together({job: partial(run_job, job) for job in JOBS}) as futures:
            return [futures[job].result() for job in JOBS]

    expected = run_all_jobs()
    baseline_job_ids = set(tracker.getJobIdsForGroup())
    with losing_shuffle_files(spark):
        actual = run_all_jobs()

    jobs = filter(
        None,
        map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - baseline_job_ids),
    )
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert any(stage.currentAttemptId for stage in stages)
    for actual_rows, expected_rows in zip(actual, expected, strict=True):
        assert_rows_equal(actual_rows, expected_rows)
