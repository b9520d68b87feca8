"""Counts, write volumes and profiles per user group of the query log against hand-worked cases."""

from datetime import datetime, timezone

import pytest

from capsight.config import NON_HUMAN
from capsight.operators import querylog as ql
from tests.test_querylog import CFG, log_rows


def at(minute, second=0):
    return datetime(2024, 1, 30, 12, minute, second, tzinfo=timezone.utc)


def test_user_groups(spark):
    users = spark.createDataFrame([("analyst",), ("Analyst",), ("svc",), (None,)], "user string")
    assert [r["user_group"] for r in ql.with_user_group(users, "analyst").collect()] == ["analyst", NON_HUMAN, NON_HUMAN, NON_HUMAN]


def test_reads_per_table_half_hour_and_group(spark):
    log = log_rows(spark, [
        dict(query_id="a", user="analyst", event_time=at(0)), dict(query_id="b", event_time=at(29, 59)), dict(query_id="c", event_time=at(30)),
        dict(query_id="other database", databases=["other"], tables=["other.t"]),
        dict(query_id="failed", type="ExceptionWhileProcessing"), dict(query_id="write", query_kind="Insert")])
    reads = [(r["table"], r["start_time"].minute, r["end_time"].minute, r["queries"]) for r in ql.reads_by_table(log, CFG).collect()]
    assert sorted(reads) == [("business.t", 0, 30, 2), ("business.t", 30, 0, 1)]
    groups = {(r["user_group"], r["start_time"].minute): r["queries"] for r in ql.reads_by_user_group(log, CFG).collect()}
    assert groups == {("analyst", 0): 1, (NON_HUMAN, 0): 1, (NON_HUMAN, 30): 1}


def test_latency_per_group(spark):
    log = log_rows(spark, [dict(query_id="a", user="analyst", query_duration_ms=10, read_bytes=5, memory_usage=7),
                           dict(query_id="b", user="analyst", query_duration_ms=30, read_bytes=6, memory_usage=2),
                           dict(query_id="c", query_duration_ms=100, read_bytes=1, memory_usage=1)])
    got = {r["user_group"]: (r["queries"], r["p50_ms"], r["avg_ms"], r["sum_read_bytes"], r["max_memory_usage_bytes"]) for r in ql.latency_by_user_group(log, CFG).collect()}
    assert got == {"analyst": (2, 20.0, 20.0, 11, 7), NON_HUMAN: (1, 100.0, 100.0, 1, 1)}


def test_failures_per_kind_and_group(spark):
    failed = dict(type="ExceptionWhileProcessing", exception_code=1)
    log = log_rows(spark, [dict(query_id="fine"), dict(query_id="denied", exception="no permission", **failed),
                           dict(query_id="late", exception="Timeout exceeded", **failed),
                           dict(query_id="full", exception="disk is full", query_kind="Insert", user="analyst", **failed)])
    counts = ("queries", "failures", "denials", "timeouts")
    assert {r["query_kind"]: tuple(r[c] for c in counts) for r in ql.failure_profile(log, CFG).collect()} == {"Select": (3, 2, 1, 1), "Insert": (1, 1, 0, 0)}
    groups = {(r["user_group"], r["query_kind"]): tuple(r[c] for c in counts) for r in ql.failures_by_user_group(log, CFG).collect()}
    assert groups == {(NON_HUMAN, "Select"): (3, 2, 1, 1), ("analyst", "Insert"): (1, 1, 0, 0)}


def test_slow_shapes_rank_within_their_group(spark):
    log = log_rows(spark, [dict(query_id="a", query="SELECT 1 FROM a", query_duration_ms=50, user="analyst"),
                           dict(query_id="b", query="SELECT 1 FROM a", query_duration_ms=10),
                           dict(query_id="c", query="SELECT 2 FROM c", query_duration_ms=20), dict(query_id="d", query="SELECT 3 FROM b", query_duration_ms=20)])
    got = [(r["user_group"], r["rank"], r["normalized_query"]) for r in ql.slow_queries_by_user_group(log, CFG, n=2).collect()]
    assert sorted(got) == sorted([("analyst", 1, "SELECT ? FROM a"), (NON_HUMAN, 1, "SELECT ? FROM b"), (NON_HUMAN, 2, "SELECT ? FROM c")])


def test_writes_per_table(spark):
    log = log_rows(spark, [dict(query_id="a", query_kind="Insert", written_rows=5), dict(query_id="b", query_kind="Insert", written_rows=7),
                           dict(query_id="c", query_kind="Insert", written_rows=1, event_time=at(30)), dict(query_id="read")])
    got = sorted((r["table"], r["start_time"].minute, r["queries"], r["rows"]) for r in ql.writes_by_table(log, CFG).collect())
    assert got == [("business.t", 0, 2, 12), ("business.t", 30, 1, 1)]


def volumes(df):
    return [(r["start_time"].day, r["start_time"].hour, r["queries"], r["written_rows"], r["written_bytes"], r["method"]) for r in df.orderBy("start_time").collect()]


def test_written_volume_from_the_best_source(spark):
    log = log_rows(spark, [dict(query_id="a", query_kind="Insert", written_rows=5, written_bytes=50), dict(query_id="b", query_kind="Insert", written_rows=7, written_bytes=70)])
    parts = spark.createDataFrame([("h1", "business", 1, at(0), 10, 100), ("h1", "business", 1, at(59), 1, 2), ("h2", "business", 1, at(0), 10, 100),
                                   ("h1", "business", 0, at(0), 9, 9), ("h1", "other", 1, at(0), 9, 9)],
                                  "node_host string, database string, active int, modification_time timestamp, rows long, bytes_on_disk long")
    events = spark.createDataFrame([("NewPart", "business", at(0), 3, 30), ("NewPart", "business", at(9), 4, 40), ("MergeParts", "business", at(0), 9, 9),
                                    ("NewPart", "other", at(0), 9, 9), ("NewPart", "business", at(0).replace(day=1), 9, 9)],
                                   "event_type string, database string, event_time timestamp, rows long, bytes_on_disk long")
    first = spark.createDataFrame([("h1",)], "host_name string")
    assert volumes(ql.written_volume(CFG, log, events, parts)) == [(30, 12, 2, 12, 120, "query_log.written_bytes")]
    assert volumes(ql.written_volume(CFG, log.drop("written_bytes"), events, parts)) == [(30, 0, 2, 7, 70, "part_log.new_part")]
    assert volumes(ql.written_volume(CFG, None, events.drop("rows", "bytes_on_disk"))) == [(30, 0, 2, 0, 0, "part_log.new_part")]
    assert volumes(ql.written_volume(CFG, parts=parts, first_replica_hosts=first)) == [(30, 0, 2, 11, 102, "parts.modification_time")]
    with pytest.raises(ValueError):
        ql.written_volume(CFG)
