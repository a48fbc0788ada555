"""Test that simulated executor loss (killed tasks, lost shuffle output) does not change results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

import corpus_pipeline
from creditloom.llm import queries

FAILURE_REASON = "a loss that is made up for the test"
# Space out the failures: Spark aborts a stage after repeated shuffle fetch failures.
JOBS_BETWEEN_FAILURES = 5


@contextmanager
def losing_work(spark):
    """Periodically kill tasks and unregister all shuffle outputs. Yield failure counts by type."""
    context = spark.sparkContext._jsc.sc()
    dag_scheduler = context.dagScheduler()
    task_scheduler = context.taskScheduler()
    host = context.env().blockManager().blockManagerId().host()
    failure_counts, stop_event = Counter(), Event()

    def inject_failures():
        task_threshold = 0
        job_threshold = dag_scheduler.numTotalJobs() + 1
        while not stop_event.wait(0.02):
            task_id = task_scheduler.nextTaskId() - 1
            n_jobs = dag_scheduler.numTotalJobs()
            if task_id > task_threshold and context.killTaskAttempt(
                task_id, False, FAILURE_REASON
            ):
                failure_counts["tasks"] += 1
                task_threshold = task_id + 8
            if n_jobs > job_threshold:
                dag_scheduler.workerRemoved("made-up-worker", host, FAILURE_REASON)
                failure_counts["shuffles"] += 1
                job_threshold = n_jobs + JOBS_BETWEEN_FAILURES

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield failure_counts
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("query", [queries.token_files, corpus_pipeline.run])
def test_results_are_unchanged_after_task_and_shuffle_failures(spark, data_dir, query):
    expected = sorted(query(spark, data_dir).collect())
    with losing_work(spark) as failure_counts:
        actual = sorted(query(spark, data_dir).collect())
    assert failure_counts["tasks"] and failure_counts["shuffles"]
    assert actual == expected
