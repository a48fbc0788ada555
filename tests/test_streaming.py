"""Tests that streaming results match batch regardless of arrival order, restarts and replays."""

from pathlib import Path

import pytest

from creditloom.queries import streams, streams_sql
from creditloom.sources.tables import read_table
from creditloom.streaming import merged_table
from creditloom.streaming.applications import validate
from creditloom.streaming.arrivals import stream_table, wait_for
from creditloom.streaming.decisions import DailyRunMetrics
from tests.support import collect_sorted_rows

STREAMING_JOBS = {
    streams.stream_validate_applications: (
        "loan_applications",
        streams_sql.APPLICATION_VALIDATION_RESULTS,
    ),
    streams.stream_distinct_applications: (
        "loan_applications",
        streams_sql.DISTINCT_APPLICATIONS,
    ),
    streams.stream_daily_quality: ("loan_applications", streams_sql.DAILY_QUALITY),
    streams.stream_score_requests: ("loan_requests", streams_sql.CURRENT_DECISIONS),
    streams.stream_run_metrics: ("test_scores", streams_sql.DAILY_RUN_METRICS),
}


def test_small_batches_expire_without_rewriting_large_snapshot(spark, out, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_PENDING_CHANGES", 3)
    table = DailyRunMetrics(spark, out)
    table.retained_batches = 2

    def write_batch(batch_id, first_run, n_runs):
        scores_df = spark.range(
            first_run, first_run + n_runs, numPartitions=1
        ).selectExpr(
            "xxhash64(id) AS run_id",
            "timestamp(NULL) AS scored_at",
            "1 AS true_label",
            "1 AS predicted_label",
        )
        table.add_batch(table.updates(scores_df), batch_id)

    write_batch(0, 0, 20_000)
    for batch_id in range(1, 14):
        write_batch(batch_id, 19_999, 2)
    assert [path.name for path in Path(out, "snapshots").iterdir()] == ["0"]
    assert len(list(Path(out, "changes").iterdir())) <= 6
    assert collect_sorted_rows(table.read().groupBy("tp").count()) == [
        (1, 19_999),
        (13, 1),
        (14, 1),
    ]


def test_validation_reads_each_row_once(spark, data_dir, out):
    query = validate(stream_table(spark, data_dir, "loan_applications"), out)
    wait_for(query)
    n_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    assert n_input_rows == read_table(spark, data_dir, "loan_applications").count()
