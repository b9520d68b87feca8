"""Profile evaluation on hand-made samples, and checks on physical plans."""

import re
from datetime import datetime, timedelta, timezone

import pytest

from capsight.config import ProfileConfig
from capsight.operators import profiles as pr
from capsight.plans import jobs
from capsight.sources.tables import METRIC_SAMPLES

AS_OF = datetime(2025, 3, 10, tzinfo=timezone.utc)


def _samples(spark, rows):
    return spark.createDataFrame([(m, lb, AS_OF - timedelta(seconds=s), v) for m, lb, s, v in rows], METRIC_SAMPLES)


def test_server_gauge_sums_both_names(spark):
    cfg = ProfileConfig(as_of=AS_OF, history=timedelta(minutes=10))
    rows = [("ClickHouseMetrics_Merge", {"instance": "10.1.0.1:9363"}, 250, 2.0),
            ("ClickHouseMetrics_Merges", {"instance": "10.1.0.1:9363"}, 245, 3.0),
            ("ClickHouseMetrics_Query", {"instance": "10.1.0.2:9363"}, 250, 7.0)]
    out = pr.server_gauges(_samples(spark, rows), cfg).collect()
    at = {(r["metric"], r["labels"]["instance"]) for r in out if r["ts"] == (AS_OF - timedelta(minutes=4)).replace(tzinfo=None)}
    assert ("clickhouse_merges_avg", "10.1.0.1") in at and ("clickhouse_queries_max", "10.1.0.2") in at
    merges = [r["value"] for r in out if r["metric"] == "clickhouse_merges_avg"]
    assert set(merges) == {5.0}
    assert all(r["labels"]["cluster"] == "ch_main" for r in out)


def test_counter_profile_avg_and_max(spark):
    # A steady counter of 1 unit per second on one pod; step 4 min, rate window 2 min.
    cfg = ProfileConfig(as_of=AS_OF, history=timedelta(minutes=20), step=timedelta(minutes=4))
    lbl = {"namespace": "dw", "container": "db", "pod": "p1"}
    rows = [("container_cpu_usage_seconds_total", lbl, s, float(2000 - s)) for s in range(0, 1300, 30)]
    rows += [("container_cpu_usage_seconds_total", dict(lbl, container="POD"), s, 1e9) for s in range(0, 1300, 30)]
    out = pr.pod_usage(_samples(spark, rows), cfg).collect()
    cpu = [r for r in out if r["metric"].startswith("pod_cpu_usage_percent")]
    assert cpu and all(r["value"] == pytest.approx(100.0) for r in cpu)
    assert {r["labels"]["pod"] for r in cpu} == {"p1"}


def test_filesystem_usage_percent_and_zero_size(spark):
    cfg = ProfileConfig(as_of=AS_OF, history=timedelta(minutes=10))
    fs = {"instance": "10.0.0.1:9100", "device": "/dev/sda1", "fstype": "ext4"}
    tmp = dict(fs, fstype="tmpfs")
    rows = [("node_filesystem_size_bytes", fs, 130, 200.0), ("node_filesystem_free_bytes", fs, 130, 50.0),
            ("node_filesystem_avail_bytes", fs, 130, 40.0), ("node_filesystem_size_bytes", tmp, 130, 1.0)]
    nodes = spark.createDataFrame([("10.0.0.1",)], "internal_ip string")
    out = {(r["metric"], r["ts"]): r["value"] for r in pr.filesystem_usage(_samples(spark, rows), cfg, nodes).collect()}
    t = (AS_OF - timedelta(minutes=2)).replace(tzinfo=None)
    assert out[("cluster_filesystem_used_bytes", t)] == 150.0
    assert out[("cluster_filesystem_used_percent", t)] == pytest.approx(80.0)
    assert len(out) == 4


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mean_and_maximum_of_gauges_come_from_one_pass(spark):
    rows = [("ClickHouseMetrics_Merge", {"instance": "10.1.0.1:9363"}, 250, 2.0)]
    plan = _plan(pr.server_gauges(_samples(spark, rows), ProfileConfig(as_of=AS_OF)))
    assert len(re.findall(r"Scan ExistingRDD\[metric#\d+,labels", plan)) == 1


def test_plans_stay_in_the_jvm_and_push_down(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    for name in ("latency_profile", "range_distribution", "server_gauges", "table_stats", "slow_queries_by_user_group"):
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    plan = _plan(jobs.latency_profile(spark, root))
    assert "EqualTo(is_initial_query,1)" in plan and "In(query_kind, [Insert,Select])" in plan
    assert "GreaterThanOrEqual(event_time," in plan and "LessThanOrEqual(event_time," in plan
    plan = _plan(jobs.server_gauges(spark, root))
    assert "In(metric, [ClickHouseMetrics_GlobalThreadActive" in plan and "GreaterThanOrEqual(ts," in plan
    assert "query_duration_ms" not in plan


@pytest.mark.parametrize("missing", [None, "read_time_seconds", "write_time_seconds", "reads_completed", "writes_completed"])
def test_await_needs_all_its_counters(spark, missing):
    # Each counter grows steadily: 0.01 s busy and 2 operations a second, reads and writes alike.
    cfg = ProfileConfig(as_of=AS_OF, history=timedelta(minutes=8))
    lbl = {"instance": "10.0.0.1:9100", "device": "sda"}
    rows = [(f"node_disk_{name}_total", lbl, s, rate * (2000 - s)) for s in range(0, 800, 30) for name, rate in
            (("read_time_seconds", 0.01), ("write_time_seconds", 0.01), ("reads_completed", 2.0), ("writes_completed", 2.0)) if name != missing]
    got = [r["value"] for r in pr.combined_disk_await(_samples(spark, rows), cfg).collect()]
    assert (got == []) if missing else (got and all(v == pytest.approx(5.0) for v in got))
