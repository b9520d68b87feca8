"""Jobs that plan a move, against hand-worked cases and plain loops. All rows are made up."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from capsight.config import ProfileConfig
from capsight.operators import moving
from capsight.operators.concurrency import query_concurrency
from capsight.operators.registry import load_registry
from tests.test_querylog import log_rows

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
CFG = ProfileConfig(as_of=AS_OF, cluster="c", human_user="analyst")
TOPOLOGY = [("c", 1, 1, "h1"), ("c", 1, 2, "h2"), ("c", 2, 1, "h3"), ("c", 2, 2, "h4"), ("other", 1, 3, "h9")]
PARTS = "node_host string, database string, table string, partition string, name string, active int, rows long, bytes_on_disk long, data_uncompressed_bytes long"


def topology(spark):
    return spark.createDataFrame(TOPOLOGY, "cluster string, shard_num int, replica_num int, host_name string")


def at(*clock):
    return datetime(2024, 1, 30, *clock, tzinfo=timezone.utc)


def test_queries_running_at_once(spark):
    rows = [dict(query_id="long", event_time=at(11, 10), query_duration_ms=70 * 60_000, memory_usage=100),
            # Ends as the next starts, so the two never run together.
            dict(query_id="first", event_time=at(10, 20), query_duration_ms=60_000, memory_usage=5),
            dict(query_id="second", event_time=at(10, 21), query_duration_ms=60_000, memory_usage=7),
            dict(query_id="failed", type="ExceptionWhileProcessing", event_time=at(10, 21), query_duration_ms=1000, memory_usage=1),
            dict(query_id="instant", event_time=at(10, 20, 30), query_duration_ms=0, memory_usage=999),
            dict(query_id="insert", query_kind="Insert", event_time=at(12), query_duration_ms=60_000, memory_usage=3)]
    got = {(r["query_kind"], r["start_time"].astimezone(timezone.utc)): r for r in query_concurrency(log_rows(spark, rows + rows[:1]), CFG).collect()}
    assert {k: (r["peak_queries"], r["peak_memory_bytes"]) for k, r in got.items()} == {
        ("Select", at(10)): (3, 108), ("Select", at(10, 30)): (1, 100), ("Select", at(11)): (1, 100), ("Insert", at(11, 30)): (1, 3)}
    assert got["Select", at(10)]["avg_queries"] == pytest.approx((30 + 2 + 1 / 60) / 30)
    assert got["Select", at(11)]["avg_queries"] == pytest.approx(10 / 30)


def test_concurrency_is_that_of_a_loop_over_all_instants(spark):
    pick = random.Random(2)
    spans = [(pick.randrange(0, 7200) + 60, pick.choice([0, 1, 5, 1800, 4000]), pick.randrange(9)) for _ in range(300)]
    start = AS_OF - timedelta(days=7)
    rows = [dict(query_id=str(i), event_time=start + timedelta(seconds=end), query_duration_ms=length * 1000, memory_usage=memory) for i, (end, length, memory) in enumerate(spans)]
    want = defaultdict(lambda: [0, 0, 0])
    for second in range(7300):
        running = [memory for end, length, memory in spans if end - length <= second < end]
        if running:
            bucket = want[second // 1800]
            bucket[:] = max(bucket[0], len(running)), bucket[1] + len(running), max(bucket[2], sum(running))
    got = {(r["start_time"].astimezone(timezone.utc) - start) // timedelta(minutes=30): r for r in query_concurrency(log_rows(spark, rows), CFG).collect()}
    assert {k: (r["peak_queries"], round(r["avg_queries"] * 1800), r["peak_memory_bytes"]) for k, r in got.items()} == {k: tuple(v) for k, v in want.items()}


def test_parts_missing_on_a_replica(spark):
    rows = [("h1", "d", "t", "p", "both", 1, 10, 100, 0), ("h2", "d", "t", "p", "both", 1, 10, 100, 0),
            ("h1", "d", "t", "p", "one", 1, 7, 70, 0), ("h1", "d", "t", "p", "old", 1, 5, 50, 0), ("h2", "d", "t", "p", "old", 0, 5, 50, 0),
            # The same name in another shard is another part.
            ("h4", "d", "t", "p", "one", 1, 3, 30, 0), ("h1", "d", "t", "p", "gone", 0, 1, 1, 0),
            ("h1", "system", "s", "p", "x", 1, 1, 1, 0), ("h9", "d", "t", "p", "far", 1, 1, 1, 0)]
    got = moving.replica_gaps(spark.createDataFrame(rows, PARTS), topology(spark), "c").collect()
    assert sorted(map(tuple, got)) == [(1, 2, "h2", "d", "t", 2, 12, 120), (2, 1, "h3", "d", "t", 1, 3, 30)]


def test_history_that_queries_reach(spark):
    cfg = CFG.replace(as_of=datetime(2025, 3, 10, tzinfo=timezone.utc), database="business")
    # 9.5 days back reaches 28 February at noon.
    log = log_rows(spark, [dict(event_time=datetime(2025, 3, 9, tzinfo=timezone.utc), query="SELECT 1 FROM t WHERE ts > now() - interval 228 hour")])
    registry = spark.createDataFrame([("business", "t", "ts", "datetime", 1)], "database string, table string, time_column string, time_type string, position int")
    names = ["2025-02-27", "2025-02-28", "2025-02-28", "202501", "202502", "202503", "2025-02-30", "all", "2025-02-01\n"]
    rows = [("h1", "business", "t", name, str(i), 1, 1, 10**i, 0) for i, name in enumerate(names)]
    rows += [("h1", "business", "unread", "2025-03-09", "a", 1, 1, 5, 0), ("h1", "business", "unread", "x", "b", 1, 1, 6, 0), ("h1", "business", "unread", "202502", "c", 0, 1, 7, 0)]
    got = moving.history_to_move(log, registry, spark.createDataFrame(rows, PARTS), topology(spark), cfg).collect()
    assert sorted(map(tuple, got)) == [("t", Decimal("9.50"), 8, 6, 111_111_111, 111_110_110), ("unread", Decimal("0.00"), 2, 1, 11, 6)]


def test_order_of_moving(spark):
    tables = [("h1", "business", name, "MergeTree", "MergeTree") for name in ("a", "b", "c")]
    tables += [("h2", "business", "a_all", "Distributed", "Distributed('c', 'business', 'a', rand())"), ("h1", "business", "v", "View", "")]
    parts = [("h1", "business", "a", "p", "1", 1, 4, 50, 9), ("h1", "business", "b", "p", "1", 1, 2, 20, 9), ("h1", "business", "c", "p", "1", 1, 2, 20, 9)]
    log = [dict(query_id="1", tables=["business.a", "business.a_all", "a"], event_time=at(9)), dict(query_id="2", tables=["a_all"], event_time=at(10)),
           dict(query_id="3", tables=["other.a", "A", "b"], event_time=at(8)), dict(query_id="4", query_kind="Insert", tables=["business.c"], written_rows=12)]
    got = moving.migration_order(log_rows(spark, log), spark.createDataFrame(tables, "node_host string, database string, name string, engine string, engine_full string"),
                                 spark.createDataFrame(parts, PARTS), topology(spark), CFG).collect()
    rows = sorted((r["table_name"], r["total_rows"], r["size_bytes"], r["reads"], r["last_read"] and r["last_read"].astimezone(timezone.utc), r["writes"], r["written_rows"], r["size_rank"], r["read_rank"]) for r in got)
    assert rows == [("a", 4, 50, 2, at(10), 0, 0, 3, 3), ("b", 2, 20, 1, at(8), 0, 0, 1, 2), ("c", 2, 20, 0, None, 1, 12, 1, 1)]


def test_when_filesystems_run_full(spark):
    metric, day = "node_filesystem_avail_bytes", timedelta(days=1)

    def series(name, *points, **more):
        return [(metric, {"device": name, "__name__": metric, **more}, AS_OF - day + hours * day / 24, float(value)) for hours, value in points]

    rows = series("shrinks", (24, 80), (0, 100), (12, 90), (12, 85), (6, "nan")) + series("grows", (0, 1), (24, 2)) + series("still", (0, 7), (1, 7), (9, 7))
    rows += series("once", (3, 5)) + series("memory", (0, 9), (24, 1), fstype="tmpfs") + series("old", (-24 * 8, 3))
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    got = {r["labels"]["device"]: tuple(r)[1:] for r in moving.disk_full_forecast(samples, CFG).collect()}
    assert set(got) == {"shrinks", "grows", "still", "once"}
    assert got["shrinks"] == pytest.approx((3, 80, -20, 4))
    assert got["grows"] == pytest.approx((2, 2, 1, None))
    assert got["still"] == (3, 7, 0, None) and got["once"] == (1, 5, None, None)


def test_registry_entries(spark, tmp_path):
    entries = [dict(database=" 'business', ", table='"t"', time_column="ts", query_column="`day`,", time_type="datetime", position="3"),
               dict(database="business", table="t", time_column="other", position="4"), dict(database="business", table="T", time_column="ts", position="5"),
               dict(database="business", table="u", query_time_column="day", position="1"), dict(database="business", table="''", time_column="ts", position="2")]
    schema = "entry map<string,string>"
    got = load_registry(spark.createDataFrame([(e,) for e in entries], schema), str(tmp_path / "rejected"))
    assert sorted(map(tuple, got.collect())) == [("business", "T", "ts", "ts", None, None, 5), ("business", "t", "ts", "day", "datetime", None, 3)]
    rejected = spark.read.parquet(str(tmp_path / "rejected")).select("position", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, "incomplete"), (2, "incomplete"), (4, "repeated")]
    with pytest.raises(ValueError, match="no usable entry"):
        load_registry(spark.createDataFrame([(entries[3],)], schema), str(tmp_path / "none"))
