"""Machine report: inventory, capacity, devices and per-machine usage summaries.

Machine tables are small dimensions (one row per machine).  Metric samples
are facts: they are reduced to per-instance figures before they meet the
machine table, and any table broadcast against them is row-count checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.functions.columns import GIB, display_key, label, micros, series_key, strip_port
from capsight.operators import profiles as pr
from capsight.operators import series as S
from capsight.operators.sizing import broadcast_if_small

# Start of the resource block of a captured machine description, and its end.
ALLOCATED_BLOCK = r"(?s)(?:^|\n)Allocated resources:[^\n]*(.*?)(?:\nEvents:|$)"
# A resource line: name, request, (request %), limit, (limit %).
RESOURCE_LINE = r"^{name}[ \t]+(\S+)[ \t]+\((\d+)%\)[ \t]+(\S+)[ \t]+\((\d+)%\)[ \t]*$"

# Binary unit suffixes of memory quantities and their byte factors.
MEMORY_UNITS = {"Ki": 1 << 10, "Mi": 1 << 20, "Gi": 1 << 30, "Ti": 1 << 40}
NUMBER = r"[0-9]+(?:\.[0-9]+)?"

FS_SIZE, FS_FREE = "node_filesystem_size_bytes", "node_filesystem_free_bytes"


def _resource(block: Column, name: str) -> list[Column]:
    line = F.regexp_extract(block, rf"(?m)^[ \t]*({name}(?:[ \t][^\n]*)?)$", 1)
    pattern = RESOURCE_LINE.format(name=name)
    parts = [F.regexp_extract(line, pattern, i) for i in (1, 2, 3, 4)]
    return [F.when(parts[0] != "", parts[0]), F.when(parts[1] != "", parts[1].try_cast("int")),
            F.when(parts[2] != "", parts[2]), F.when(parts[3] != "", parts[3].try_cast("int"))]


def node_inventory(nodes: DataFrame) -> DataFrame:
    """Machines with CPU and memory requests and limits read from their description text."""
    has_block = F.col("description").rlike(r"(?:^|\n)Allocated resources:")
    block = F.when(has_block, F.regexp_extract(F.col("description"), ALLOCATED_BLOCK, 1))
    cpu, mem = _resource(block, "cpu"), _resource(block, "memory")
    names = ["requests", "requests_percent", "limits", "limits_percent"]
    return nodes.select("name", "internal_ip", "cpu_capacity", "memory_capacity", "cpu_allocatable",
                        "memory_allocatable",
                        *[c.alias(f"cpu_{n}") for c, n in zip(cpu, names)],
                        *[c.alias(f"memory_{n}") for c, n in zip(mem, names)])


def cpu_cores(q: Column) -> Column:
    """Cores of a CPU quantity: ``1500m`` is 1.5; a plain number is cores; else null."""
    t = F.trim(q)
    milli = F.regexp_extract(t, rf"^({NUMBER})m$", 1)
    return (F.when(milli != "", milli.try_cast("double") / F.lit(1000.0))
            .when(t.rlike(rf"^{NUMBER}$"), t.try_cast("double")))


def memory_gib(q: Column, bare_unit: int) -> Column:
    """GiB of a memory quantity with a binary suffix; a plain number counts ``bare_unit`` bytes."""
    t = F.trim(q)
    num = F.regexp_extract(t, rf"^({NUMBER})(Ki|Mi|Gi|Ti)?$", 1)
    unit = F.regexp_extract(t, rf"^({NUMBER})(Ki|Mi|Gi|Ti)?$", 2)
    factor = F.lit(float(bare_unit))
    for suffix, f in MEMORY_UNITS.items():
        factor = F.when(unit == suffix, F.lit(float(f))).otherwise(factor)
    return F.when(num != "", num.try_cast("double") * factor / F.lit(GIB))


def node_capacity(inventory: DataFrame) -> DataFrame:
    """CPU quantities in cores and memory quantities in GiB.

    Bare memory numbers are bytes for requests and limits but KiB for
    capacity and allocatable, as machine descriptions report them.
    """
    return inventory.select(
        "name", "internal_ip",
        *[cpu_cores(F.col(f"cpu_{k}")).alias(f"cpu_{k}_cores") for k in ("capacity", "allocatable", "requests", "limits")],
        memory_gib(F.col("memory_capacity"), 1024).alias("memory_capacity_gib"),
        memory_gib(F.col("memory_allocatable"), 1024).alias("memory_allocatable_gib"),
        memory_gib(F.col("memory_requests"), 1).alias("memory_requests_gib"),
        memory_gib(F.col("memory_limits"), 1).alias("memory_limits_gib"))


def strip_device(device: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(device, r"^/dev/", ""), r"^mapper/", "")


def device_map_entries(nodes: DataFrame) -> DataFrame:
    """Usable device-mapper entries per machine: trimmed, non-empty, first of a repeated name."""
    e = nodes.select("internal_ip", F.posexplode("device_map").alias("pos", "e"))
    e = e.select("internal_ip", "pos", F.trim("e.mapper_name").alias("mapper_name"), F.trim("e.device").alias("mapped"))
    e = e.filter(F.col("mapper_name").isNotNull() & (F.col("mapper_name") != "")
                 & F.col("mapped").isNotNull() & (F.col("mapped") != ""))
    first = e.groupBy("internal_ip", "mapper_name").agg(F.min_by("mapped", "pos").alias("mapped"))
    return first


def resolve_devices(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``resolved_device`` to (instance, device) pairs through each machine's device map."""
    m = broadcast_if_small(device_map_entries(nodes))
    p = pairs.withColumn("_stripped", strip_device(F.col("device")))
    j = p.join(m, (p["instance"] == m["internal_ip"]) & (p["_stripped"] == m["mapper_name"]), "left")
    return j.select(*pairs.columns, F.coalesce(F.col("mapped"), F.col("_stripped")).alias("resolved_device"))


def filesystem_devices(samples: DataFrame) -> DataFrame:
    s = samples.filter(F.col("metric") == FS_SIZE)
    return s.select(strip_port(label("labels", "instance")).alias("instance"),
                    F.col("labels")["device"].alias("device")).filter(F.col("device").isNotNull()).distinct()


def device_resolution(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    return resolve_devices(filesystem_devices(samples), nodes)


def primary_device(samples: DataFrame) -> DataFrame:
    """Per instance, the real filesystem with the largest latest size: its main data device."""
    s = samples.filter((F.col("metric") == FS_SIZE) & F.col("value").isNotNull() & ~F.isnan("value")
                       & pr.fstype_not_in(pr.PSEUDO_FS_MOUNTS))
    latest = s.groupBy(strip_port(label("labels", "instance")).alias("instance"),
                       F.col("labels")["device"].alias("device")).agg(
        F.max(F.struct(micros("ts").alias("t"), F.col("value"))).alias("m"))
    latest = latest.select("instance", "device", F.col("m.value").alias("total_bytes"))
    w = Window.partitionBy("instance").orderBy(F.col("total_bytes").desc(), F.col("device").asc_nulls_last())
    return latest.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def primary_devices(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """``instance, primary, resolved``: each machine's main device and its block device name."""
    p = primary_device(samples)
    r = resolve_devices(p.select("instance", "device"), nodes)
    return r.select("instance", F.col("device").alias("primary"), F.col("resolved_device").alias("resolved"))


def primary_device_series(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep disk and filesystem series of each machine's primary device; others pass through."""
    prim = broadcast_if_small(primary_devices(samples, nodes))
    keyed = samples.withColumn("_inst", strip_port(label("labels", "instance")))
    j = keyed.join(prim, keyed["_inst"] == prim["instance"], "left")
    dev = F.col("labels")["device"]
    disk = F.col("metric").startswith("node_disk_")
    fs = F.col("metric").startswith("node_filesystem_")
    keep = (F.when(disk, F.col("resolved").isNotNull() & (dev == F.col("resolved")))
            .when(fs, F.col("primary").isNotNull() & (dev.isNull() | (dev == F.col("primary"))))
            .otherwise(F.lit(True)))
    return j.filter(F.coalesce(keep, F.lit(False))).select("metric", "labels", "ts", "value")


def _usage(samples: DataFrame, measures: tuple[pr.Measure, ...], inputs: dict[str, Column], cfg: ProfileConfig, nodes: DataFrame,
           by: tuple[str, ...] = ("instance",)) -> DataFrame:
    """Per machine, or per machine and device: the mean of each measure's average values and the peak of its largest.

    All measures are summed up in one aggregation, into columns named after them.
    """
    profile = pr.Profile(measures, inputs, strip_instance_port=True)
    mean, peak = pr.profile_frames(samples, profile, cfg, S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us, skip_latest=True), nodes)
    values = mean.withColumn("is_mean", F.lit(True)).unionByName(peak.withColumn("is_mean", F.lit(False)))
    labels = F.map_from_entries("key")
    keys = [strip_port(labels[name]).alias(name) if name == "instance" else labels[name].alias(name) for name in by]
    columns = []
    for measure in measures:
        own = F.col("measure") == measure.name
        columns.append(F.avg(F.when(own & F.col("is_mean"), F.col("value"))).alias(f"{measure.name}_avg"))
        columns.append(F.max(F.when(own & ~F.col("is_mean"), F.col("value"))).alias(f"{measure.name}_max"))
    return values.groupBy(*keys).agg(*columns)


def node_cpu_summary(nodes: DataFrame, samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    cpu = "node_cpu_seconds_total"
    usage = _usage(samples, (pr.Measure("cpu_usage", "counter", (cpu,), ("instance",), pr.scaled(cpu, 100.0)),),
                   {cpu: label("labels", "mode") != "idle"}, cfg, nodes)
    cap = node_capacity(node_inventory(nodes))
    j = cap.join(usage, cap["internal_ip"] == usage["instance"], "left")
    return j.select("internal_ip", "cpu_allocatable_cores", "cpu_requests_cores", "cpu_limits_cores",
                    "cpu_usage_avg", "cpu_usage_max")


def node_memory_summary(nodes: DataFrame, samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    a, t = "node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"
    usage = _usage(samples, (pr.Measure("memory_usage", "derived", (a, t), None, pr.used_percent(a, t)),), {}, cfg, nodes)
    cap = node_capacity(node_inventory(nodes))
    j = cap.join(usage, cap["internal_ip"] == usage["instance"], "left")
    return j.select("internal_ip", "memory_allocatable_gib", "memory_requests_gib", "memory_limits_gib",
                    "memory_usage_avg", "memory_usage_max")


def node_network_summary(nodes: DataFrame, samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    rx, tx = "node_network_receive_bytes_total", "node_network_transmit_bytes_total"
    nic = pr.real_interface()
    usage = _usage(samples, (pr.Measure("rx_mbps", "counter", (rx,), ("instance",), pr.scaled(rx, 1e-6)),
                             pr.Measure("tx_mbps", "counter", (tx,), ("instance",), pr.scaled(tx, 1e-6))),
                   {rx: nic, tx: nic}, cfg, nodes)
    j = nodes.select("internal_ip").join(usage, F.col("internal_ip") == usage["instance"], "left")
    return j.select("internal_ip", "rx_mbps_avg", "rx_mbps_max", "tx_mbps_avg", "tx_mbps_max")


# Disk measures of the storage summary, by name in the machine profile.
STORAGE_MEASURES = ("disk_io_util_percent", "disk_read_await_ms", "disk_write_await_ms", "disk_read_mbps",
                    "disk_write_mbps", "disk_read_iops", "disk_write_iops")


def primary_filesystems(samples: DataFrame) -> DataFrame:
    """(instance, device, total_gib, free_gib): each machine's main data device as in :func:`primary_device`, with its latest sizes."""
    s = samples.filter(F.col("metric").isin(FS_SIZE, FS_FREE) & F.col("value").isNotNull() & ~F.isnan("value"))
    point, is_size = F.struct(micros("ts").alias("t"), F.col("value")), F.col("metric") == FS_SIZE
    latest = s.groupBy(strip_port(label("labels", "instance")).alias("instance"), F.col("labels")["device"].alias("device")).agg(
        F.max(F.when(is_size & pr.fstype_not_in(pr.PSEUDO_FS_MOUNTS), point)).alias("real"),
        F.max(F.when(is_size, point)).alias("size"), F.max(F.when(~is_size, point)).alias("free"))
    w = Window.partitionBy("instance").orderBy(F.col("real.value").desc(), F.col("device").asc_nulls_last())
    main = latest.where("real is not null").withColumn("place", F.row_number().over(w)).where("place = 1")
    return main.select("instance", "device", (F.col("size.value") / GIB).alias("total_gib"), (F.col("free.value") / GIB).alias("free_gib"))


def node_storage_summary(nodes: DataFrame, samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Per machine, for its primary device: latest total and free GiB, free %, and disk I/O figures."""
    disks = resolve_devices(primary_filesystems(samples), nodes)
    profile = pr.node_profile(cfg)
    usage = _usage(samples, tuple(m for m in profile.measures if m.name in STORAGE_MEASURES), profile.inputs, cfg, nodes, by=("instance", "device"))
    usage = usage.withColumnsRenamed({"instance": "_instance", "device": "_device"})
    out = nodes.select("internal_ip").join(disks, F.col("internal_ip") == F.col("instance"), "left")
    out = out.join(usage, (F.col("instance") == F.col("_instance")) & (F.col("resolved_device") == F.col("_device")), "left")
    figures = [F.col(f"{name}_{kind}").alias(f"{name.removeprefix('disk_')}_{kind}") for name in STORAGE_MEASURES for kind in ("avg", "max")]
    free_percent = F.when(F.col("total_gib") > 0, F.lit(100.0) * F.col("free_gib") / F.col("total_gib")).alias("free_percent")
    return out.select("internal_ip", "device", "resolved_device", "total_gib", "free_gib", *figures, free_percent)


# --- chart data ------------------------------------------------------------------

WRITTEN = "table_written_rows"


def charted_metrics(cfg: ProfileConfig) -> list[tuple[str, str, float, str | None]]:
    """(metric, family, divisor to the chart unit, kind of device) of every charted profile output."""
    profiles = (("machine", pr.node_profile(cfg)), ("pod", pr.pod_profile(cfg)), ("server", pr.server_profile(cfg)))
    rows = [(f"{profile.prefix}{m.name}_{statistic}", family, m.chart_divisor, m.device)
            for family, profile in profiles for m in profile.measures if m.charted for statistic in ("avg", "max")]
    mounts = [(f"cluster_filesystem_{name}", "filesystem", 1.0, None)
              for name in ("total_bytes", "free_bytes", "used_bytes", "used_percent")]
    return [*rows, *mounts, (WRITTEN, "writes", 1.0, None)]


def chart_series(profiles: DataFrame, samples: DataFrame, nodes: DataFrame, cfg: ProfileConfig,
                 trailing_days: int = 3) -> DataFrame:
    """Chart-ready series from profile outputs, tagged with their family.

    Each measure's definition says whether it is charted, in which unit, and
    whether only the machine's primary device is of interest.  Of the write
    volume the last ``trailing_days`` are kept.
    """
    rules = profiles.sparkSession.createDataFrame(
        charted_metrics(cfg), "metric string, family string, divisor double, device_kind string")
    # One row per charted metric, some dozens.
    charted = profiles.join(F.broadcast(rules), "metric").withColumn("value", F.col("value") / F.col("divisor"))
    own = primary_devices(samples, nodes).withColumnRenamed("instance", "_machine")
    device = label("labels", "device")
    shown = (F.when(F.col("device_kind") == pr.DISK, device == F.col("resolved"))
             .when(F.col("device_kind") == pr.MOUNT, F.col("primary").isNotNull() & device.isin(F.lit(""), F.col("primary")))
             .otherwise(F.lit(True)))
    charted = charted.join(broadcast_if_small(own), label("labels", "instance") == F.col("_machine"), "left").where(shown)
    charted = charted.select("family", "metric", "labels", "ts", "value")
    writes = S.trailing_window(charted.where(F.col("metric") == WRITTEN).drop("family"), trailing_days)
    return charted.where(F.col("metric") != WRITTEN).unionByName(writes.withColumn("family", F.lit("writes")))


def top_series(chart: DataFrame, n: int = 10) -> DataFrame:
    """Per metric, every point of the ``n`` series with the highest latest value (ties by display key)."""
    c = chart.withColumn("series_key", series_key("labels"))
    latest = c.groupBy("metric", "series_key").agg(
        F.max(F.struct(micros("ts").alias("t"), F.col("value"))).alias("m"))
    latest = latest.withColumn("display_key", display_key(F.map_from_entries("series_key")))
    w = Window.partitionBy("metric").orderBy(F.col("m.value").desc(), F.col("display_key").asc())
    top = latest.withColumn("series_rank", F.row_number().over(w)).filter(F.col("series_rank") <= n)
    top = top.select("metric", "series_key", "series_rank", "display_key")
    return c.join(top, ["metric", "series_key"], "inner").drop("series_key")
