"""Counts maintained from a stream: late rows, rows ahead of time, restarts and repeated batches."""

from datetime import datetime, timezone

from capsight.config import ProfileConfig
from capsight.sources.tables import QUERY_LOG
from capsight.streaming import querylog_stream as qs

CFG = ProfileConfig()


def _row(query_id, time, kind="Select", outcome="QueryFinish", exception=""):
    values = dict.fromkeys(QUERY_LOG.names)
    values.update(query_id=query_id, node_host="h", event_time=time.replace(tzinfo=timezone.utc), type=outcome, is_initial_query=1,
                  query_kind=kind, databases=["business"], tables=["t"], query="q", exception=exception, exception_code=0)
    return tuple(values[name] for name in QUERY_LOG.names)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, QUERY_LOG).coalesce(1).write.mode("append").parquet(folder)


def _totals(spark, log, out, count=qs.read_counts):
    qs.maintain(qs.log_stream(spark, log, max_files_per_trigger=1), count, CFG, out).awaitTermination()
    return {r["start_time"]: r["queries"] for r in qs.current_totals(spark, count, CFG, out).collect()}


def test_no_row_is_lost_or_counted_twice(spark, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    noon, ahead, year_late = datetime(2025, 3, 1, 12), datetime(2025, 8, 1), datetime(2024, 3, 1, 12)
    _arrive(spark, log, [_row("clock ahead", ahead), _row("a", noon)])
    assert _totals(spark, log, out) == {noon: 1, ahead: 1}
    # After a stop, new files go on from there; "a" is collected again.
    _arrive(spark, log, [_row("a", noon), _row("b", noon.replace(minute=29)), _row("late", year_late)])
    assert _totals(spark, log, out) == {noon: 2, ahead: 1, year_late: 1}
    # With its progress lost, the stream repeats all batches into the same folder.
    (tmp_path / "out" / "progress").rename(tmp_path / "lost-progress")
    assert _totals(spark, log, out) == {noon: 2, ahead: 1, year_late: 1}


def test_failures_are_counted_by_kind(spark, tmp_path):
    log, noon = str(tmp_path / "log"), datetime(2025, 3, 1, 12)
    _arrive(spark, log, [_row("a", noon), _row("b", noon, outcome="ExceptionWhileProcessing", exception="Timed out"), _row("c", noon, kind="Drop")])
    qs.maintain(qs.log_stream(spark, log), qs.failure_counts, CFG, str(tmp_path / "out")).awaitTermination()
    (r,) = qs.current_totals(spark, qs.failure_counts, CFG, str(tmp_path / "out")).collect()
    assert (r["query_kind"], r["queries"], r["failures"], r["denials"], r["timeouts"]) == ("Select", 2, 1, 0, 1)


def test_totals_of_nothing_are_empty(spark, tmp_path):
    assert qs.current_totals(spark, qs.read_counts, CFG, str(tmp_path / "out")).collect() == []
