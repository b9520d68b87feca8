"""Machine operators and export validation against hand-worked cases."""

import os
import re
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.operators import nodes as nd
from capsight.sources.tables import CLUSTER_NODES, METRIC_SAMPLES

CFG = ProfileConfig(history=timedelta(minutes=20))
DESCRIPTION = ("Name: n1\nAllocated resources:\n  (Total limits may be over 100 percent.)\n"
               "  Resource  Requests  Limits\n  cpu     1500m (18%)  4 (50%)\n"
               "  memory  2048Mi (6%)  8Gi (25%)\nEvents:\n  cpu 9 (9%) 9 (9%)\n")


def nodes(spark):
    rows = [("n1", "10.0.0.1", "", "", "16", "1048576", "1500m", "1G", "", DESCRIPTION,
             [{"mapper_name": " vg-data ", "device": "dm-0"}, {"mapper_name": "vg-data", "device": "dm-9"},
              {"mapper_name": "", "device": "dm-1"}]),
            ("n2", "10.0.0.10", "", "", "abc", "64Gi", "15.5", "1073741824", "", None, [])]
    return spark.createDataFrame(rows, CLUSTER_NODES)


def test_inventory_and_capacity(spark):
    inv = {r["name"]: r for r in nd.node_inventory(nodes(spark)).collect()}
    n1 = inv["n1"]
    assert (n1["cpu_requests"], n1["cpu_requests_percent"], n1["cpu_limits"], n1["cpu_limits_percent"]) == ("1500m", 18, "4", 50)
    assert (n1["memory_requests"], n1["memory_limits_percent"]) == ("2048Mi", 25)
    assert inv["n2"]["cpu_requests"] is None
    cap = {r["name"]: r for r in nd.node_capacity(nd.node_inventory(nodes(spark))).collect()}
    assert cap["n1"]["cpu_requests_cores"] == pytest.approx(1.5)
    assert cap["n1"]["memory_requests_gib"] == pytest.approx(2.0)
    assert cap["n1"]["memory_capacity_gib"] == pytest.approx(1.0)
    assert cap["n1"]["memory_allocatable_gib"] is None
    assert cap["n2"]["cpu_capacity_cores"] is None and cap["n2"]["cpu_allocatable_cores"] == 15.5


def test_device_resolution_and_primary(spark):
    t = datetime(2025, 3, 9, tzinfo=timezone.utc)
    rows = [("node_filesystem_size_bytes", {"instance": "10.0.0.1:9100", "device": "/dev/mapper/vg-data", "fstype": "ext4"}, t, 100.0),
            ("node_filesystem_size_bytes", {"instance": "10.0.0.1:9100", "device": "/dev/sda1", "fstype": "ext4"}, t, 50.0),
            ("node_filesystem_size_bytes", {"instance": "10.0.0.1:9100", "device": "tmpfs", "fstype": "tmpfs"}, t, 900.0),
            ("node_disk_read_bytes_total", {"instance": "10.0.0.1:9100", "device": "dm-0"}, t, 1.0),
            ("node_disk_read_bytes_total", {"instance": "10.0.0.1:9100", "device": "sda"}, t, 1.0),
            ("node_load1", {"instance": "10.0.0.10:9100"}, t, 1.0)]
    s = spark.createDataFrame(rows, METRIC_SAMPLES)
    res = {r["device"]: r["resolved_device"] for r in nd.device_resolution(s, nodes(spark)).collect()}
    assert res == {"/dev/mapper/vg-data": "dm-0", "/dev/sda1": "sda1", "tmpfs": "tmpfs"}
    prim = nd.primary_device(s).collect()
    assert [(r["instance"], r["device"]) for r in prim] == [("10.0.0.1", "/dev/mapper/vg-data")]
    kept = nd.primary_device_series(s, nodes(spark)).collect()
    assert sorted((r["metric"], r["labels"].get("device")) for r in kept) == [
        ("node_disk_read_bytes_total", "dm-0"), ("node_filesystem_size_bytes", "/dev/mapper/vg-data"), ("node_load1", None)]


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_inventory_ignores_lines_after_an_empty_block(spark):
    text = "Allocated resources:\nEvents:\n  cpu 9 (9%) 9 (9%)\n"
    row = ("n1", "10.0.0.1", "", "", "", "", "", "", "", text, [])
    (r,) = nd.node_inventory(spark.createDataFrame([row], CLUSTER_NODES)).collect()
    assert r["cpu_requests"] is None and r["cpu_limits_percent"] is None


def test_charts_show_the_primary_device_in_chart_units(spark):
    t = datetime(2025, 3, 9, tzinfo=timezone.utc)
    size = [("node_filesystem_size_bytes", {"instance": "10.0.0.1:9100", "device": d, "fstype": "ext4"}, t, v)
            for d, v in (("/dev/mapper/vg-data", 100.0), ("/dev/sda1", 50.0))]
    machine = {"instance": "10.0.0.1"}
    rows = [("node_disk_read_mbps_avg", machine | {"device": "dm-0"}, t, 1.0), ("node_disk_read_mbps_avg", machine | {"device": "sda1"}, t, 2.0),
            ("node_disk_usage_percent_max", machine | {"device": "/dev/mapper/vg-data"}, t, 3.0), ("node_disk_usage_percent_max", machine | {"device": "/dev/sda1"}, t, 4.0),
            ("node_swap_usage_percent_avg", machine, t, 5.0), ("clickhouse_http_connections_avg", machine, t, 6.0),
            ("clickhouse_tcp_connections_avg", machine, t, 7.0), ("pod_memory_usage_bytes_avg", {"pod": "p"}, t, 8.0 * 2**30),
            ("table_written_rows", {}, t, 9.0), ("table_written_rows", {}, t.replace(day=5), 10.0)]
    got = nd.chart_series(spark.createDataFrame(rows, METRIC_SAMPLES), spark.createDataFrame(size, METRIC_SAMPLES), nodes(spark), ProfileConfig())
    assert sorted((r["family"], r["value"]) for r in got.collect()) == [("machine", 1.0), ("machine", 3.0), ("pod", 8.0), ("server", 7.0), ("writes", 9.0)]


def disk_samples():
    """A machine with a large data disk behind a device mapper and a small system disk; readings every minute for 10 minutes."""
    end = CFG.as_of - timedelta(minutes=4)
    rows = []
    for minute in range(11):
        at = end - timedelta(minutes=10 - minute)
        for disk, reads_per_second in (("sda", 50.0), ("sdb", 3.0)):
            # Reads double in the last minutes.
            count = 60 * reads_per_second * (minute + max(0, minute - 8))
            rows.append(("node_disk_reads_completed_total", {"instance": "10.0.0.1:9100", "device": disk}, at, count))
    for device, fstype, size, free in (("/dev/sda", "ext4", 10.0, 5.0), ("/dev/mapper/data", "xfs", 400.0, 100.0), ("tmpfs", "tmpfs", 900.0, 900.0)):
        for metric, gib in (("node_filesystem_size_bytes", size), ("node_filesystem_free_bytes", free)):
            rows.append((metric, {"instance": "10.0.0.1:9100", "device": device, "fstype": fstype}, end - timedelta(minutes=5), 1.0))
            rows.append((metric, {"instance": "10.0.0.1:9100", "device": device, "fstype": fstype}, end, gib * 2**30))
    return rows


def test_storage_summary_of_the_primary_disk(spark):
    machines = spark.createDataFrame([("10.0.0.1", [("data", "sdb")]), ("10.0.0.10", [])], "internal_ip string, device_map array<struct<mapper_name string, device string>>")
    samples = spark.createDataFrame(disk_samples(), "metric string, labels map<string,string>, ts timestamp, value double")
    summary = nd.node_storage_summary(machines, samples, CFG)
    got = {r["internal_ip"]: r for r in summary.collect()}
    main = got["10.0.0.1"]
    assert (main["device"], main["resolved_device"], main["total_gib"], main["free_gib"], main["free_percent"]) == ("/dev/mapper/data", "sdb", 400, 100, 25)
    # Four two-minute steps at 3 reads a second and one at 6.
    assert (main["read_iops_avg"], main["read_iops_max"]) == (pytest.approx(3.6), pytest.approx(6))
    assert all(v is None for k, v in got["10.0.0.10"].asDict().items() if k != "internal_ip")


def test_machine_summaries_shuffle_little(spark):
    machines = spark.createDataFrame([("10.0.0.1", [("data", "sdb")])], "internal_ip string, device_map array<struct<mapper_name string, device string>>")
    samples = spark.createDataFrame(disk_samples(), "metric string, labels map<string,string>, ts timestamp, value double")
    for summary in (nd.node_storage_summary, nd.node_network_summary):
        plan = summary(machines, samples, CFG)._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"\bExchange ", plan)) <= 15
