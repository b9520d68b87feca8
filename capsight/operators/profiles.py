"""Resource profiles: derived metric series from raw samples.

Each profile is a list of :class:`Measure` definitions evaluated by
:func:`evaluate`.  A measure has an ``_avg`` and a ``_max`` series per step,
made in one of four styles:

* ``counter``: ``_avg`` is the formula over rates with window ``step`` at
  each grid time; ``_max`` is the maximum, over the epoch-aligned inner
  times of the step, of the formula over rates with window ``rate_window``.
* ``derived``: the formula over point values at inner times; ``_avg`` and
  ``_max`` are their mean and maximum per step.
* ``raw``: mean and maximum of each series' raw samples per step.
* ``mixed``: ``_avg`` is the sum of each series' mean per step; ``_max`` the
  maximum over inner times of the summed point values.

Formulas are data, so a profile does one counter pass, one point pass and
one raw pass over the samples whatever its number of measures, rather than
one scan per output metric.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.functions.columns import GIB, at_least, label, strip_port
from capsight.operators import series as S
from capsight.operators.sizing import tasks_for
from capsight.session import materialize

Formula = Callable[[dict[str, Column]], Column]

# Block devices that are not real disks: loop and RAM devices.
VIRTUAL_DISKS = "loop.*|ram.*"
# Network interface name prefixes of loopback, container and overlay links.
VIRTUAL_INTERFACE_PREFIXES = ("cali", "veth", "cni", "flannel", "tun", "docker", "kube", "virbr", "br-", "vxlan",
                              "genev", "weave", "wg", "tap")
# Filesystem types left out of the machine disk-usage measure.
PSEUDO_FS_USAGE = ("tmpfs", "overlay")
# Filesystem types that are not real mounts.
PSEUDO_FS_MOUNTS = ("tmpfs", "overlay", "shm", "autofs", "cgroup", "nsfs")


DISK, MOUNT = "disk", "mount"


@dataclass(frozen=True)
class Measure:
    """One derived measure; ``formula=None`` sums every operand series.

    The last three fields say how it is charted: the divisor to its chart unit,
    the kind of device (``DISK`` or ``MOUNT``) of which only each machine's primary
    one is shown, and whether it is charted at all.
    """

    name: str
    style: str
    operands: tuple[str, ...]
    by: tuple[str, ...] | None
    formula: Formula | None = None
    chart_divisor: float = 1.0
    device: str | None = None
    charted: bool = True


@dataclass(frozen=True)
class Profile:
    """A set of measures with the sample filters of their inputs and output labelling."""

    measures: tuple[Measure, ...]
    inputs: dict[str, Column] = field(default_factory=dict)
    prefix: str = ""
    static: dict[str, str] = field(default_factory=dict)
    strip_instance_port: bool = True

    def operand_metrics(self, styles: Sequence[str]) -> list[str]:
        out: list[str] = []
        for m in self.measures:
            if m.style in styles:
                out += [o for o in m.operands if o not in out]
        return out


def _where(profile: Profile, metrics: Sequence[str]) -> Column:
    cond = F.lit(False)
    for m in metrics:
        cond = cond | ((F.col("metric") == m) & profile.inputs.get(m, F.lit(True)))
    return cond


def _key_entry(by: tuple[str, ...] | None, strip: bool) -> Column:
    """A measure's grouping key as sorted label entries (the type of ``series_key``)."""
    if by is None:
        return F.col("series_key")
    m = F.map_from_entries(F.col("series_key"))
    entries = []
    for k in sorted(by):
        v = F.coalesce(m[k], F.lit(""))
        if strip and k == "instance":
            v = strip_port(v)
        entries.append(F.struct(F.lit(k).alias("key"), v.alias("value")))
    return F.array(*entries)


def _operand_table(spark, measures: Sequence[Measure]) -> DataFrame:
    """(metric, measure, operand index) for every operand: a table as small as the profile definition."""
    rows = [(o, m.name, i) for m in measures for i, o in enumerate(m.operands)]
    return spark.createDataFrame(rows, "metric string, measure string, op int")


def _combine_all(per_series: DataFrame, measures: Sequence[Measure], strip: bool, value: str = "value") -> DataFrame:
    """Every measure's value per key and time in one aggregation: ``measure, key, t, value``.

    Each per-series row is routed to the measures that use its metric through
    a broadcast of the (tiny) operand table; a conditional sum per operand
    position replaces a join per operand.  A missing operand or a null/NaN
    result yields no row.
    """
    ops = F.broadcast(_operand_table(per_series.sparkSession, measures))
    j = per_series.join(ops, "metric")
    key = None
    for m in measures:
        k = _key_entry(m.by, strip)
        key = F.when(F.col("measure") == m.name, k) if key is None else key.when(F.col("measure") == m.name, k)
    width = max(len(m.operands) for m in measures)
    g = j.groupBy("measure", key.alias("key"), "t").agg(
        F.sum(value).alias("_all"),
        *[F.sum(F.when(F.col("op") == i, F.col(value))).alias(f"_op{i}") for i in range(width)])
    v = None
    for m in measures:
        if m.formula is None:
            expr = F.col("_all")
        else:
            expr = m.formula({o: F.col(f"_op{i}") for i, o in enumerate(m.operands)})
        v = F.when(F.col("measure") == m.name, expr) if v is None else v.when(F.col("measure") == m.name, expr)
    out = g.select("measure", "key", "t", v.alias("value"))
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def _outer(inner: DataFrame, outer: S.Grid, window_us: int) -> DataFrame:
    return S.outer_over_inner(inner, ["measure", "key"], outer, window_us)


def profile_values(samples: DataFrame, profile: Profile, cfg: ProfileConfig, outer: S.Grid,
                   nodes: DataFrame | None = None) -> DataFrame:
    """All measures of a profile as ``measure, key, t, kind, value``; ``kind`` is ``avg`` or ``max``.

    One counter pass, one point pass and one raw pass, whatever the number
    of measures; each pass aggregates all its measures at once.
    """
    step, rw, stale = cfg.step_us, cfg.rate_window_us, cfg.staleness_us
    inner = S.inner_grid(outer, step, rw)
    strip = profile.strip_instance_port
    base = samples if nodes is None else S.on_known_nodes(samples, nodes)
    frames = []

    def add(values: DataFrame, kind: str, value: str = "value") -> None:
        frames.append(values.select("measure", "key", "t", F.lit(kind).alias("kind"), F.col(value).alias("value")))

    def by_style(*styles):
        return [m for m in profile.measures if m.style in styles]

    counters = by_style("counter")
    if counters:
        metrics = profile.operand_metrics(["counter"])
        lo = min(outer.start_us - step, inner.start_us - rw) - stale
        p = S.prepare(base, metrics, lo, outer.end_us, where=_where(profile, metrics))
        pairs = materialize(S.counter_pairs(p, stale, tasks=tasks_for(samples)))
        add(_combine_all(S.windowed_rate(pairs, outer, step), counters, strip), "avg")
        add(_outer(_combine_all(S.windowed_rate(pairs, inner, rw), counters, strip), outer, step), "max", "max_value")

    pointed = by_style("derived", "mixed")
    if pointed:
        metrics = profile.operand_metrics(["derived", "mixed"])
        p = S.prepare(base, metrics, inner.start_us - stale, outer.end_us, where=_where(profile, metrics))
        o = _outer(_combine_all(S.point_values(p, inner, stale), pointed, strip), outer, step)
        # Mean and maximum leave as two rows of one pass, not as two passes.
        both = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_value").alias("value")) for kind in ("avg", "max")))
        derived = [m.name for m in pointed if m.style == "derived"]
        frames.append(o.select("measure", "key", "t", F.inline(both))
                      .filter((F.col("kind") == "max") | F.col("measure").isin(derived)))

    raws = by_style("raw", "mixed")
    if raws:
        metrics = profile.operand_metrics(["raw", "mixed"])
        p = S.prepare(base, metrics, outer.start_us - step, outer.end_us, where=_where(profile, metrics))
        ot = S.over_time(p, outer, step)
        add(_combine_all(ot, raws, strip, value="avg_value"), "avg")
        only_raw = [m for m in raws if m.style == "raw"]
        if only_raw:
            add(_combine_all(ot, only_raw, strip, value="max_value"), "max")

    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_frames(samples: DataFrame, profile: Profile, cfg: ProfileConfig, outer: S.Grid,
                   nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The values of a profile as two frames, ``(avg, max)``, each ``measure, key, t, value``."""
    values = profile_values(samples, profile, cfg, outer, nodes)
    avg, mx = (values.filter(F.col("kind") == kind).drop("kind") for kind in ("avg", "max"))
    return avg, mx


def measure_values(samples: DataFrame, profile: Profile, cfg: ProfileConfig, outer: S.Grid,
                   nodes: DataFrame | None = None) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per measure: (avg rows, max rows), keyed by the measure's labels (or ``series_key``) and ``t``."""
    avg, mx = profile_frames(samples, profile, cfg, outer, nodes)
    out = {}
    for m in profile.measures:
        if m.by is None:
            cols = [F.col("key").alias("series_key")]
        else:
            km = F.map_from_entries(F.col("key"))
            cols = [km[k].alias(k) for k in m.by]

        def pick(df):
            return df.filter(F.col("measure") == m.name).select(*cols, "t", "value")
        out[m.name] = (pick(avg), pick(mx))
    return out


def evaluate(samples: DataFrame, profile: Profile, cfg: ProfileConfig, outer: S.Grid | None = None,
             nodes: DataFrame | None = None) -> DataFrame:
    """All ``<prefix><measure>_avg`` and ``_max`` series of a profile, as samples."""
    outer = outer or S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us, skip_latest=True)
    values = profile_values(samples, profile, cfg, outer, nodes)
    metric = F.concat(F.lit(profile.prefix), F.col("measure"), F.lit("_"), F.col("kind"))
    series = values.select(metric.alias("metric"), F.map_from_entries(F.col("key")).alias("labels"),
                           F.timestamp_micros("t").alias("ts"), F.col("value").cast("double"))
    return S.relabel(series, None, profile.static, profile.strip_instance_port)


# --- formulas ----------------------------------------------------------------

def scaled(op: str, k: float) -> Formula:
    return lambda ops: ops[op] * F.lit(k)


def used_percent(avail: str, total: str, floor: float | None = None) -> Formula:
    def f(ops: dict[str, Column]) -> Column:
        den = ops[total] if floor is None else at_least(ops[total], floor)
        return F.lit(100.0) * (F.lit(1.0) - F.try_divide(ops[avail], den))
    return f


def await_ms(time_ops: Sequence[str], count_ops: Sequence[str]) -> Formula:
    def f(ops: dict[str, Column]) -> Column:
        t = sum((ops[o] for o in time_ops[1:]), ops[time_ops[0]])
        n = sum((ops[o] for o in count_ops[1:]), ops[count_ops[0]])
        return F.lit(1000.0) * F.try_divide(t, at_least(n, 0.001))
    return f


# --- label filters -------------------------------------------------------------

def containers_of(namespace: str) -> Column:
    c = label("labels", "container")
    return (label("labels", "namespace") == namespace) & (c != "") & (c != "POD")


def real_disk() -> Column:
    return ~label("labels", "device").rlike(f"^(?:{VIRTUAL_DISKS})$")


def real_interface() -> Column:
    d = label("labels", "device")
    c = d != "lo"
    for p in VIRTUAL_INTERFACE_PREFIXES:
        c = c & ~d.startswith(p)
    return c


def fstype_not_in(types: Sequence[str]) -> Column:
    return ~label("labels", "fstype").isin(list(types))


# --- profiles ------------------------------------------------------------------

def pod_profile(cfg: ProfileConfig) -> Profile:
    ns = cfg.namespace
    cont, ns_only = containers_of(ns), label("labels", "namespace") == ns
    cpu, thr = "container_cpu_usage_seconds_total", "container_cpu_cfs_throttled_seconds_total"
    ws, mu = "container_memory_working_set_bytes", "container_memory_usage_bytes"
    rx, tx = "container_network_receive_bytes_total", "container_network_transmit_bytes_total"
    return Profile(
        measures=(
            Measure("cpu_usage_percent", "counter", (cpu,), ("pod",), scaled(cpu, 100.0)),
            Measure("cpu_throttle_percent", "counter", (thr,), ("pod",), scaled(thr, 100.0)),
            Measure("memory_usage_bytes", "mixed", (ws,), ("pod",), chart_divisor=GIB),
            Measure("memory_usage_bytes_total", "mixed", (mu,), ("pod",), chart_divisor=GIB),
            Measure("net_rx_mbps", "counter", (rx,), ("pod",), scaled(rx, 1e-6)),
            Measure("net_tx_mbps", "counter", (tx,), ("pod",), scaled(tx, 1e-6)),
        ),
        inputs={cpu: cont, thr: cont, ws: cont, mu: cont, rx: ns_only, tx: ns_only},
        prefix="pod_", static={"cluster": cfg.cluster, "namespace": ns}, strip_instance_port=False)


def pod_disk_profile(cfg: ProfileConfig) -> Profile:
    cont = containers_of(cfg.namespace)
    rb, wb = "container_fs_reads_bytes_total", "container_fs_writes_bytes_total"
    ro, wo = "container_fs_reads_total", "container_fs_writes_total"
    by = ("pod", "device")
    return Profile(
        measures=(
            Measure("read_mbps", "counter", (rb,), by, scaled(rb, 1e-6)),
            Measure("write_mbps", "counter", (wb,), by, scaled(wb, 1e-6)),
            Measure("read_iops", "counter", (ro,), by, scaled(ro, 1.0)),
            Measure("write_iops", "counter", (wo,), by, scaled(wo, 1.0)),
        ),
        inputs={rb: cont, wb: cont, ro: cont, wo: cont}, prefix="pod_", static={}, strip_instance_port=False)


# Database-server gauges and the metric names each one sums (servers expose either name).
SERVER_GAUGES = (
    ("merges", ("ClickHouseMetrics_Merge", "ClickHouseMetrics_Merges")),
    ("queries", ("ClickHouseMetrics_Query", "ClickHouseMetrics_Queries")),
    ("global_threads_active", ("ClickHouseMetrics_GlobalThreadActive",)),
    ("parts_active", ("ClickHouseMetrics_PartsActive",)),
    ("memory_tracking", ("ClickHouseMetrics_MemoryTracking",)),
    ("tcp_connections", ("ClickHouseMetrics_TCPConnection",)),
    ("http_connections", ("ClickHouseMetrics_HTTPConnection",)),
    ("mysql_connections", ("ClickHouseMetrics_MySQLConnection",)),
    ("postgresql_connections", ("ClickHouseMetrics_PostgreSQLConnection",)),
    ("interserver_connections", ("ClickHouseMetrics_InterserverConnection",)),
)


BYTE_GAUGES = ("memory_tracking",)
# Connections of protocols that are hardly used: kept in the profile, left out of charts.
MINOR_GAUGES = ("http_connections", "mysql_connections", "postgresql_connections", "interserver_connections")


def server_profile(cfg: ProfileConfig, where: Column | None = None) -> Profile:
    measures = tuple(Measure(name, "derived", ops, ("instance",), chart_divisor=GIB if name in BYTE_GAUGES else 1.0,
                             charted=name not in MINOR_GAUGES) for name, ops in SERVER_GAUGES)
    inputs = {o: (where if where is not None else F.lit(True)) for _, ops in SERVER_GAUGES for o in ops}
    return Profile(measures, inputs, prefix="clickhouse_", static={"cluster": cfg.cluster})


def node_profile(cfg: ProfileConfig) -> Profile:
    n = "node_"
    cpu = n + "cpu_seconds_total"
    avail, total = n + "memory_MemAvailable_bytes", n + "memory_MemTotal_bytes"
    fs_avail, fs_size = n + "filesystem_avail_bytes", n + "filesystem_size_bytes"
    swap_free, swap_total = n + "memory_SwapFree_bytes", n + "memory_SwapTotal_bytes"
    rb, wb = n + "disk_read_bytes_total", n + "disk_written_bytes_total"
    rt, wt = n + "disk_read_time_seconds_total", n + "disk_write_time_seconds_total"
    rc, wc = n + "disk_reads_completed_total", n + "disk_writes_completed_total"
    io = n + "disk_io_time_seconds_total"
    rx, tx = n + "network_receive_bytes_total", n + "network_transmit_bytes_total"
    inst, dev = ("instance",), ("instance", "device")
    disk, fs, nic = real_disk(), fstype_not_in(PSEUDO_FS_USAGE), real_interface()
    return Profile(
        measures=(
            Measure("cpu_usage_percent", "counter", (cpu,), inst, scaled(cpu, 100.0)),
            Measure("memory_usage_percent", "derived", (avail, total), None, used_percent(avail, total)),
            Measure("disk_usage_percent", "derived", (fs_avail, fs_size), None, used_percent(fs_avail, fs_size),
                    device=MOUNT),
            Measure("load1", "raw", (n + "load1",), None),
            Measure("load5", "raw", (n + "load5",), None),
            Measure("load15", "raw", (n + "load15",), None),
            Measure("swap_usage_percent", "derived", (swap_free, swap_total), None,
                    used_percent(swap_free, swap_total, floor=1.0), charted=False),
            Measure("disk_read_mbps", "counter", (rb,), dev, scaled(rb, 1e-6), device=DISK),
            Measure("disk_write_mbps", "counter", (wb,), dev, scaled(wb, 1e-6), device=DISK),
            Measure("disk_read_await_ms", "counter", (rt, rc), dev, await_ms([rt], [rc]), device=DISK),
            Measure("disk_write_await_ms", "counter", (wt, wc), dev, await_ms([wt], [wc]), device=DISK),
            Measure("disk_io_util_percent", "counter", (io,), dev, scaled(io, 100.0), device=DISK),
            Measure("disk_read_iops", "counter", (rc,), dev, scaled(rc, 1.0), device=DISK),
            Measure("disk_write_iops", "counter", (wc,), dev, scaled(wc, 1.0), device=DISK),
            Measure("net_rx_mbps", "counter", (rx,), inst, scaled(rx, 1e-6)),
            Measure("net_tx_mbps", "counter", (tx,), inst, scaled(tx, 1e-6)),
        ),
        inputs={cpu: label("labels", "mode") != "idle", fs_avail: fs, fs_size: fs, rb: disk, wb: disk, rt: disk,
                wt: disk, rc: disk, wc: disk, io: disk, rx: nic, tx: nic},
        prefix="node_", static={"cluster": cfg.cluster})


def combined_await_profile(cfg: ProfileConfig) -> Profile:
    rt, wt = "node_disk_read_time_seconds_total", "node_disk_write_time_seconds_total"
    rc, wc = "node_disk_reads_completed_total", "node_disk_writes_completed_total"
    disk = real_disk()
    return Profile((Measure("ms", "counter", (rt, wt, rc, wc), ("instance", "device"), await_ms([rt, wt], [rc, wc])),),
                   inputs={rt: disk, wt: disk, rc: disk, wc: disk}, prefix="disk_await_", static={},
                   strip_instance_port=False)


# --- profiles with their own shape --------------------------------------------

def table_write_volume(samples: DataFrame, cfg: ProfileConfig, counter: str = "ingest_rows_written_total",
                       process: str = "writer", excluded_log_type: str = "debug_trace") -> DataFrame:
    """Rows written per log type and bucket, from the ingest writer's counter.

    The increase of each series over each bucket, summed per log type and
    stamped at the bucket's end.
    """
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.bucket_us)
    where = (label("labels", "process") == process) & (label("labels", "log_type") != excluded_log_type)
    p = S.prepare(samples, [counter], grid.start_us - cfg.bucket_us - cfg.staleness_us, grid.end_us, where=where)
    inc = S.windowed_increase(S.counter_pairs(p, cfg.staleness_us, tasks=tasks_for(samples)), grid, cfg.bucket_us)
    summed = inc.groupBy(*S.key_columns(["log_type"]), "t").agg(F.sum("increase").alias("value"))
    return S.to_samples(summed, "table_written_rows", ["log_type"],
                        {"cluster": cfg.cluster, "db": cfg.database, "process": process})


def filesystem_usage(samples: DataFrame, cfg: ProfileConfig, nodes: DataFrame | None = None) -> DataFrame:
    """Point-in-time total, free, used bytes and used percent of every real mount."""
    size, free, avail = "node_filesystem_size_bytes", "node_filesystem_free_bytes", "node_filesystem_avail_bytes"
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us, skip_latest=True)
    base = samples if nodes is None else S.on_known_nodes(samples, nodes)
    p = S.prepare(base, [size, free, avail], grid.start_us - cfg.staleness_us, grid.end_us,
                  where=fstype_not_in(PSEUDO_FS_MOUNTS))
    pts = S.point_values(p, grid, cfg.staleness_us)
    measures = [
        Measure("cluster_filesystem_total_bytes", "derived", (size,), None, lambda o: o[size]),
        Measure("cluster_filesystem_free_bytes", "derived", (free,), None, lambda o: o[free]),
        Measure("cluster_filesystem_used_bytes", "derived", (size, free), None, lambda o: o[size] - o[free]),
        Measure("cluster_filesystem_used_percent", "derived", (avail, size), None, used_percent(avail, size)),
    ]
    vals = _combine_all(pts, measures, strip=False)
    out = vals.select(F.col("measure").alias("metric"), F.map_from_entries("key").alias("labels"),
                      F.timestamp_micros("t").alias("ts"), F.col("value").cast("double"))
    return S.relabel(out, None, {"cluster": cfg.cluster}, strip_instance_port=True)


def server_gauges(samples: DataFrame, cfg: ProfileConfig, where: Column | None = None) -> DataFrame:
    return evaluate(samples, server_profile(cfg, where), cfg)


def pod_usage(samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return evaluate(samples, pod_profile(cfg), cfg)


def pod_disk_io(samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return evaluate(samples, pod_disk_profile(cfg), cfg)


def node_usage(samples: DataFrame, cfg: ProfileConfig, nodes: DataFrame | None = None) -> DataFrame:
    return evaluate(samples, node_profile(cfg), cfg, nodes=nodes)


def combined_disk_await(samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    return evaluate(samples, combined_await_profile(cfg), cfg)


def metric_profiles(samples: DataFrame, cfg: ProfileConfig, nodes: DataFrame | None = None) -> DataFrame:
    """Every profile's output series as one sample set."""
    parts = [table_write_volume(samples, cfg), pod_usage(samples, cfg), server_gauges(samples, cfg),
             node_usage(samples, cfg, nodes), filesystem_usage(samples, cfg, nodes)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
