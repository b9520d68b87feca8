"""Query-log operators against hand-worked cases."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.functions.columns import fingerprint
from capsight.operators import querylog as ql
from capsight.sources.tables import QUERY_LOG, read_table

CFG = ProfileConfig(as_of=datetime(2024, 1, 31, tzinfo=timezone.utc), human_user="analyst")


def log_rows(spark, rows):
    """Rows given as dicts over the query-log schema; missing columns are null."""
    base = dict(query_id="q", node_host="h", event_date=None, event_time=datetime(2024, 1, 30, 12, tzinfo=timezone.utc),
                type="QueryFinish", is_initial_query=1, query_kind="Select", databases=["business"],
                tables=["business.t"], query="SELECT 1", user="svc", initial_user="svc", query_duration_ms=1,
                read_rows=0, read_bytes=0, written_rows=0, written_bytes=0, result_rows=0, memory_usage=0,
                exception_code=0, exception="")
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[f.name] for f in QUERY_LOG.fields))
    return spark.createDataFrame(data, QUERY_LOG)


def test_fingerprint(spark):
    q = "SELECT c1 FROM t2 WHERE a IN (1, 2, 3) AND b = 'x'"
    got = spark.createDataFrame([(q,), ("SELECT  'it''s'\n,\t42 ",)], "q string").select(fingerprint("q")).collect()
    assert got[0][0] == "SELECT c1 FROM t2 WHERE a IN (?..) AND b = ?"
    assert got[1][0] == "SELECT ?.."


def test_latency_percentiles_and_bucket_edge(spark):
    t0 = datetime(2024, 1, 30, 0, 0, 5, tzinfo=timezone.utc)
    rows = [dict(query_id=f"q{i}", query_duration_ms=d, event_time=t0) for i, d in enumerate([10, 20, 30, 40, 1000])]
    rows.append(dict(query_id="edge1", event_time=datetime(2024, 1, 30, 0, 29, 59, tzinfo=timezone.utc)))
    rows.append(dict(query_id="edge2", event_time=datetime(2024, 1, 30, 0, 30, 0, tzinfo=timezone.utc)))
    out = ql.latency_profile(log_rows(spark, rows), CFG).orderBy("start_time").collect()
    assert len(out) == 2
    first = out[0]
    assert first["queries"] == 6
    second = out[1]
    assert second["queries"] == 1 and second["start_time"].minute == 30
    only = ql.latency_profile(log_rows(spark, rows[:5]), CFG).collect()[0]
    assert only["p50_ms"] == pytest.approx(30)
    assert only["p95_ms"] == pytest.approx(808)
    assert only["p99_ms"] == pytest.approx(961.6)
    assert only["avg_ms"] == pytest.approx(220)


def test_outcome_flags(spark):
    rows = [dict(query_id="a", exception="permission check timed out", exception_code=1,
                 type="ExceptionWhileProcessing"),
            dict(query_id="b", exception=None, exception_code=None),
            dict(query_id="c", exception="Timeout exceeded", exception_code=0)]
    got = {r["query_id"]: r for r in ql.classify_queries(log_rows(spark, rows), CFG).collect()}
    assert (got["a"]["is_failure"], got["a"]["is_denied"], got["a"]["is_timeout"]) == (True, True, True)
    assert (got["b"]["is_failure"], got["b"]["is_denied"], got["b"]["is_timeout"]) == (False, False, False)
    assert got["c"]["is_failure"] and got["c"]["is_timeout"]


def test_positional_and_qualified_pairs(spark):
    rows = [dict(databases=["business"], tables=["business.a", "business.b"]),
            dict(query_id="z", databases=[], tables=["x"]),
            dict(query_id="y", databases=["business", "other"], tables=["c", "other.d", "b.e"])]
    df = log_rows(spark, rows)
    pos = ql.positional_table_refs(df, CFG).collect()
    assert sorted((r["query_id"], r["pos"], r["table"]) for r in pos) == [("q", 1, "business.a"), ("y", 1, "c")]
    qual = ql.qualified_table_refs(df, CFG).collect()
    assert sorted((r["query_id"], r["table_name"]) for r in qual) == [("q", "a"), ("q", "b"), ("y", "c")]


def test_scope_dedupes_exact_copies_only(spark):
    rows = [dict(query_id="a"), dict(query_id="a"), dict(query_id="a", exception=None),
            dict(query_id="late", event_time=datetime(2024, 1, 31, 0, 0, 1, tzinfo=timezone.utc)),
            dict(query_id="old", event_time=datetime(2024, 1, 23, 23, 59, 59, tzinfo=timezone.utc)),
            dict(query_id="edge", event_time=datetime(2024, 1, 24, 0, 0, 0, tzinfo=timezone.utc)),
            dict(query_id="sub", is_initial_query=0),
            dict(query_id="u", user=None, initial_user="analyst")]
    s = ql.scope_log(log_rows(spark, rows), CFG).collect()
    ids = sorted(r["query_id"] for r in s)
    assert ids == ["a", "a", "edge", "u"]
    assert all(r["exception"] == "" and r["exception_code"] == 0 for r in s)
    assert [r["user"] for r in s if r["query_id"] == "u"] == ["analyst"]


def test_slow_queries_rank_and_ties(spark):
    rows = [dict(query_id=f"q{i}", query=f"SELECT {i} FROM t{i % 3}", query_duration_ms=100 * (i % 3))
            for i in range(9)]
    out = ql.slow_queries(log_rows(spark, rows), CFG, n=2).collect()
    assert [r["rank"] for r in out] == [1, 2]
    assert out[0]["normalized_query"] == "SELECT ? FROM t2"
    assert out[0]["queries"] == 3


def test_normalize_time(spark):
    df = spark.createDataFrame([("datetime", "2025-03-09T12:00:00.5Z"), ("int64_unix_seconds", "1741521600"),
                                ("int64_unix_milliseconds", "1741521600999"),
                                ("int64_unix_nanoseconds", "1741521600999999999"),
                                ("int64_unix_microseconds", "-1"), ("string", "2025-03-09 12:00:00"),
                                ("string", "not a time"), ("unknown", "1")], "t string, v string")
    got = ql.normalize_event_time(df, "v", F.col("t")).collect()
    secs = [None if r["event_time_norm"] is None else int(r["event_time_norm"].timestamp()) for r in got]
    assert secs == [1741521600, 1741521600, 1741521600, 1741521600, -1, 1741521600, None, None]


def test_fingerprint_of_very_long_texts(spark):
    numbers = "SELECT a FROM t WHERE x IN (" + ", ".join(map(str, range(100_000))) + ")"
    quotes = "SELECT '" + "''" * 100_000 + "' , 'b'"
    df = spark.createDataFrame([(0, numbers), (1, quotes), (2, "SELECT 'it''s', 'a'")], "i int, q string")
    got = [r["f"] for r in df.select("i", fingerprint("q").alias("f")).orderBy("i").collect()]
    assert got == ["SELECT a FROM t WHERE x IN (?..)", "SELECT ?..", "SELECT ?.."]


def test_cleaned_log_is_the_same_after_a_second_run(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/sf0.001", "query_log")
    first = ql.ingest_query_log(raw, str(tmp_path / "log")).count()
    assert first == raw.distinct().count()
    again = ql.ingest_query_log(raw, str(tmp_path / "log"))
    assert again.count() == first
    # Its days only serve to skip partitions.
    assert ql.scope_log(again, ProfileConfig(), dedupe=False).count() == ql.scope_log(raw, ProfileConfig()).count()
