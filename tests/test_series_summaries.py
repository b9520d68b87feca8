"""Sums, summaries and machine profiles of metric series against hand-worked cases."""

from datetime import timedelta

import pytest

from capsight.config import ProfileConfig
from capsight.functions.columns import display_key
from capsight.operators import nodes as nd
from capsight.operators import profiles as pr
from capsight.operators import series as S
from tests.test_nodes_validate import nodes
from tests.test_profiles_and_plans import AS_OF, _samples
from tests.test_series import SEC, grid, samples

DAY = 86_400
CFG = ProfileConfig(as_of=AS_OF, history=timedelta(minutes=20))


def seconds(row):
    return int(row["ts"].timestamp())


def steady(metric, labels, per_second, length=3000):
    """Readings of a counter every half minute up to the end of the lookback."""
    return [(metric, labels, s, per_second * (length - s)) for s in range(0, length, 30)]


def test_display_keys(spark):
    cases = [({"instance": "i", "device": "d", "pod": "p"}, "instance=i device=d"), ({"pod": "p", "device": "d"}, "pod=p device=d"), ({"pod": "p", "instance": "i"}, "instance=i"),
             ({"host": "h", "x": "1"}, "host=h"), ({"b": "2", "a": "1"}, "a=1,b=2"), ({"__name__": "m"}, "all"), ({}, "all")]
    got = spark.createDataFrame([(labels,) for labels, _ in cases], "labels map<string,string>").select(display_key("labels")).collect()
    assert [r[0] for r in got] == [key for _, key in cases]


def test_sum_by_label(spark):
    df = samples(spark, [("g", {"host": "a", "disk": "1"}, 110, 2.0), ("g", {"host": "a", "disk": "2"}, 115, 3.0), ("g", {"host": "b"}, 119, 7.0), ("g", {"disk": "3"}, 119, 1.0), ("h", {"host": "a"}, 119, 9.0)])
    got = S.series_sum_by(df, grid([120, 240]), 50 * SEC, ["host"], metrics=["g"]).collect()
    assert sorted((r["metric"], r["host"], seconds(r), r["value"]) for r in got) == [("g", "", 120, 1.0), ("g", "a", 120, 5.0), ("g", "b", 120, 7.0)]


def test_windows_over_sums(spark):
    rows = [("g", {"pod": "p", "container": "1"}, t, v) for t, v in ((60, 1.0), (120, 3.0), (180, 5.0), (240, 7.0))]
    df = samples(spark, [*rows, ("g", {"pod": "p", "container": "2"}, 60, 10.0)])
    got = S.subquery_over_time(df, grid([120, 240]), 120 * SEC, 60 * SEC, 50 * SEC, ["g"], ["pod"]).collect()
    # Sums each minute: 11, 3, 5, 7.
    assert sorted((r["pod"], seconds(r), r["avg_value"], r["max_value"]) for r in got) == [("p", 120, 7.0, 11.0), ("p", 240, 6.0, 7.0)]


def test_latest_value_of_each_series(spark):
    a = {"instance": "a"}
    df = samples(spark, [("g", a, 10, 9.0), ("g", a, 20, 1.0), ("g", a | {"job": "x"}, 20, 2.0), ("g", a, 30, float("nan")), ("g", a, 40, None), ("g", {}, 5, 4.0)])
    got = sorted((r["display_key"], seconds(r), r["value"]) for r in S.latest_values(df).collect())
    assert got == [("all", 5, 4.0), ("instance=a", 20, 2.0)]


def test_summary_of_means_and_peaks(spark):
    a = {"instance": "a"}
    df = samples(spark, [("cpu_avg", a, 0, 1.0), ("cpu_avg", a, 60, 3.0), ("cpu_max", a, 0, 9.0), ("cpu_max", a, 60, 4.0), ("cpu", a, 0, 99.0), ("io_max", a, 0, 5.0)])
    assert sorted(tuple(r) for r in S.series_summary(df).collect()) == [("cpu", "instance=a", 2.0, 9.0), ("io", "instance=a", None, 5.0)]


def test_trailing_days_end_at_each_metrics_newest_point(spark):
    df = samples(spark, [("m", {}, day * DAY, float(day)) for day in (10, 8, 7, 6)] + [("m", {}, 7 * DAY - 1, 0.0), ("n", {}, DAY, 1.0)])
    assert sorted((r["metric"], r["value"]) for r in S.trailing_window(df, days=3).collect()) == [("m", 7.0), ("m", 8.0), ("m", 10.0), ("n", 1.0)]


def test_rows_written_per_log_type(spark):
    writer = {"process": "writer", "log_type": "events"}
    rows = [row for host in ("a", "b") for row in steady("ingest_rows_written_total", writer | {"host": host}, 1.0, 9000)]
    rows += steady("ingest_rows_written_total", writer | {"log_type": "debug_trace"}, 5.0) + steady("ingest_rows_written_total", {"process": "reader", "log_type": "events"}, 5.0)
    got = pr.table_write_volume(_samples(spark, rows), CFG.replace(history=timedelta(hours=1))).collect()
    assert got and {r["labels"]["log_type"] for r in got} == {"events"}
    assert all(r["value"] == pytest.approx(3600) for r in got)
    assert {r["ts"].minute for r in got} == {0, 30}


def test_disk_rates_of_pods(spark):
    pod = {"namespace": "dw", "pod": "p", "device": "sda"}
    rows = [*steady("container_fs_reads_bytes_total", pod | {"container": "db"}, 3e6), *steady("container_fs_reads_bytes_total", pod | {"container": "log"}, 1e6),
            *steady("container_fs_writes_total", pod | {"container": "db"}, 20.0), *steady("container_fs_writes_total", pod | {"container": "db", "namespace": "other"}, 500.0)]
    got = pr.pod_disk_io(_samples(spark, rows), CFG).collect()
    assert {(r["metric"], round(r["value"], 6)) for r in got} == {("pod_read_mbps_avg", 4.0), ("pod_read_mbps_max", 4.0), ("pod_write_iops_avg", 20.0), ("pod_write_iops_max", 20.0)}
    assert {(r["labels"]["pod"], r["labels"]["device"]) for r in got} == {("p", "sda")}


def test_disk_rates_of_known_machines(spark):
    disk = {"instance": "10.0.0.1:9100", "device": "sda"}
    rows = [*steady("node_disk_read_bytes_total", disk, 2e6), *steady("node_disk_reads_completed_total", disk, 8.0), *steady("node_disk_read_bytes_total", disk | {"instance": "10.9.9.9:9100"}, 7e6)]
    got = pr.node_usage(_samples(spark, rows), CFG, nodes(spark)).collect()
    values = {(r["metric"], r["labels"]["instance"], round(r["value"], 6)) for r in got}
    assert {("node_disk_read_mbps_avg", "10.0.0.1", 2.0), ("node_disk_read_iops_max", "10.0.0.1", 8.0)} <= values
    assert {instance for _, instance, _ in values} == {"10.0.0.1"}


def test_filesystem_of_size_zero_has_no_percentage(spark):
    mount = {"instance": "10.0.0.1:9100", "device": "/dev/sda1", "fstype": "ext4"}
    rows = [(f"node_filesystem_{name}_bytes", mount, 130, 0.0) for name in ("size", "free", "avail")]
    got = pr.filesystem_usage(_samples(spark, rows), CFG, nodes(spark)).collect()
    assert {(r["metric"], r["value"]) for r in got} == {(f"cluster_filesystem_{name}_bytes", 0.0) for name in ("total", "free", "used")}


def test_machine_summaries(spark):
    machine = {"instance": "10.0.0.1:9100"}
    rows = [*steady("node_cpu_seconds_total", machine | {"cpu": "0", "mode": "user"}, 0.5), *steady("node_cpu_seconds_total", machine | {"cpu": "1", "mode": "system"}, 0.25),
            *steady("node_cpu_seconds_total", machine | {"cpu": "0", "mode": "idle"}, 0.5),
            *steady("node_network_receive_bytes_total", machine | {"device": "eth0"}, 4e6), *steady("node_network_receive_bytes_total", machine | {"device": "lo"}, 9e6),
            *steady("node_network_transmit_bytes_total", machine | {"device": "eth0"}, 1e6)]
    rows += [(f"node_memory_{name}_bytes", machine, s, value) for s in range(0, 1500, 60) for name, value in (("MemAvailable", 25.0), ("MemTotal", 100.0))]
    metrics, machines = _samples(spark, rows), nodes(spark)

    def figures(summary, *columns):
        return {r["internal_ip"]: tuple(r[c] if r[c] is None else round(r[c], 6) for c in columns) for r in summary(machines, metrics, CFG).collect()}

    assert figures(nd.node_cpu_summary, "cpu_requests_cores", "cpu_usage_avg", "cpu_usage_max") == {"10.0.0.1": (1.5, 75.0, 75.0), "10.0.0.10": (None, None, None)}
    assert figures(nd.node_memory_summary, "memory_requests_gib", "memory_usage_avg", "memory_usage_max") == {"10.0.0.1": (2.0, 75.0, 75.0), "10.0.0.10": (None, None, None)}
    assert figures(nd.node_network_summary, "rx_mbps_avg", "rx_mbps_max", "tx_mbps_avg", "tx_mbps_max") == {"10.0.0.1": (4.0, 4.0, 1.0, 1.0), "10.0.0.10": (None,) * 4}


def test_top_series_by_latest_value(spark):
    df = samples(spark, [("m", {"host": "a"}, 0, 100.0), ("m", {"host": "a"}, 60, 5.0), ("m", {"host": "b"}, 60, 9.0), ("m", {"host": "c"}, 60, 5.0), ("n", {"host": "c"}, 0, 1.0)])
    got = sorted((r["metric"], r["series_rank"], r["display_key"], r["value"]) for r in nd.top_series(df, n=2).collect())
    assert got == [("m", 1, "host=b", 9.0), ("m", 2, "host=a", 5.0), ("m", 2, "host=a", 100.0), ("n", 1, "host=c", 1.0)]
