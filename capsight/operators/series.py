"""Labelled time series: selection, relabelling, grids, counters and windows.

Samples are long-format rows ``(metric, labels, ts, value)``.  A series is
a metric plus its label set without ``__name__``; because Spark cannot join,
window or deduplicate on maps, the identity used everywhere is
``series_key``, the label entries sorted by key.

Evaluation happens on a :class:`Grid` of epoch-aligned times.  A window
``(t - w, t]`` is stamped ``t``.  Instead of joining samples to the grid (or
windowing whole series), each sample is exploded onto the few grid times
whose window holds it, and results are aggregated per (series, time): the
work is partitioned by series *and* time, so one long, hot series spreads
over many tasks.  Counter pairing needs each sample's predecessor; it runs
as a window over (series, hour chunk), where each chunk also gets the last samples
of the chunk before, for the same reason.

Semantics: null and NaN values are dropped; of two samples with the same
series and time the larger value stays; a counter sample pairs with its
predecessor when the gap is at most ``staleness``; the delta is the
difference, or the new value after a decrease (a reset); nothing is
extrapolated; a window or grid time without data yields no row; a
division by zero yields no row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.functions.columns import at_least, anchored, col_, display_key, label, micros, series_key, strip_port, without_name
from capsight.operators.sizing import broadcast_if_small, tasks_for

HOUR_US = 3_600_000_000


@dataclass(frozen=True)
class Grid:
    """Evaluation times ``start, start + step, ..., end`` in epoch microseconds."""

    start_us: int
    end_us: int
    step_us: int

    @classmethod
    def trailing(cls, as_of_us: int, history_us: int, step_us: int, skip_latest: bool = False) -> "Grid":
        """Times ``E - k*step`` for ``k`` in ``[0 or 1, ceil(history/step) - 1]``, ``E`` being ``as_of`` floored to step."""
        e = as_of_us - as_of_us % step_us
        n = -(-history_us // step_us)
        return cls(e - (n - 1) * step_us, e - (1 if skip_latest else 0) * step_us, step_us)

    @classmethod
    def multiples_within(cls, lo_exclusive_us: int, hi_us: int, step_us: int) -> "Grid":
        """All multiples of ``step`` in ``(lo, hi]``."""
        return cls((lo_exclusive_us // step_us + 1) * step_us, hi_us - hi_us % step_us, step_us)

    @property
    def empty(self) -> bool:
        return self.end_us < self.start_us

    def times_for(self, ts_us: Column, window_us: int) -> Column:
        """Array of grid times ``t`` with ``t - window < ts <= t``."""
        st, sp = F.lit(self.start_us), F.lit(self.step_us)
        lo = F.greatest(ts_us + F.pmod(st - ts_us, sp), st)
        last = ts_us + F.lit(window_us - 1)
        hi = F.least(last - F.pmod(last - st, sp), F.lit(self.end_us))
        return F.when(lo <= hi, F.sequence(lo, hi, sp)).otherwise(F.array().cast("array<bigint>"))


def prepare(samples: DataFrame, metrics: Sequence[str] | None = None, lo_us: int | None = None,
            hi_us: int | None = None, where: Column | None = None) -> DataFrame:
    """Filter and key raw samples: ``metric, series_key, ts_us, value``.

    Metric and time bounds are plain column predicates, so they reach the
    Parquet scan; null and NaN values are dropped.
    """
    s = samples
    if metrics is not None:
        s = s.filter(F.col("metric").isin(list(metrics)))
    if lo_us is not None:
        s = s.filter(F.col("ts") >= F.timestamp_micros(F.lit(lo_us)))
    if hi_us is not None:
        s = s.filter(F.col("ts") <= F.timestamp_micros(F.lit(hi_us)))
    s = s.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    if where is not None:
        s = s.filter(where)
    return s.select("metric", series_key("labels").alias("series_key"), micros("ts").alias("ts_us"), "value")


def dedupe(prepared: DataFrame) -> DataFrame:
    """One sample per series and time, the larger value winning."""
    return prepared.groupBy("metric", "series_key", "ts_us").agg(F.max("value").alias("value"))


def with_labels(df: DataFrame, key: str = "series_key") -> DataFrame:
    return df.withColumn("labels", F.map_from_entries(F.col(key)))


def counter_pairs(prepared: DataFrame, staleness_us: int, chunk_us: int = HOUR_US,
                  tasks: int | None = None) -> DataFrame:
    """Reset-corrected deltas between each counter sample and its predecessor.

    Adds ``delta`` and ``gap_s``; samples without a predecessor at most
    ``staleness`` earlier drop out.  Samples are read once and hash-partitioned once by
    (series, chunk) over ``tasks`` tasks if given; deduplication and the ``lag`` window
    reuse that partitioning.
    """
    chunk_us = max(chunk_us, staleness_us)

    def chunk_of(ts: Column) -> Column:
        return F.floor(ts / F.lit(chunk_us)).cast("bigint")

    ts = F.col("ts_us")
    # A sample that can precede one of the next chunk also goes there.
    keyed = prepared.withColumn("chunk", F.explode(F.sequence(chunk_of(ts), chunk_of(ts + F.lit(staleness_us)))))
    keyed = keyed.repartition(*([tasks] if tasks else []), "metric", "series_key", "chunk")
    d = keyed.groupBy("metric", "series_key", "chunk", "ts_us").agg(F.max("value").alias("value"))
    w = Window.partitionBy("metric", "series_key", "chunk").orderBy("ts_us")
    d = d.withColumn("p_ts", F.lag("ts_us").over(w)).withColumn("p_value", F.lag("value").over(w))
    d = d.filter((F.col("chunk") == chunk_of(ts)) & F.col("p_ts").isNotNull() & (ts - F.col("p_ts") <= F.lit(staleness_us)))
    delta = F.when(F.col("value") >= F.col("p_value"), F.col("value") - F.col("p_value")).otherwise(F.col("value"))
    return d.select("metric", "series_key", "ts_us", delta.alias("delta"),
                    ((F.col("ts_us") - F.col("p_ts")) / F.lit(1_000_000.0)).alias("gap_s"))


def windowed_increase(pairs: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Per series and grid time: ``increase`` and summed ``elapsed`` seconds of the pairs in the window."""
    x = pairs.withColumn("t", F.explode(grid.times_for(F.col("ts_us"), window_us)))
    return x.groupBy("metric", "series_key", "t").agg(F.sum("delta").alias("increase"),
                                                       F.sum("gap_s").alias("elapsed"))


def windowed_rate(pairs: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    inc = windowed_increase(pairs, grid, window_us)
    return inc.select("metric", "series_key", "t", F.try_divide("increase", "elapsed").alias("value"))


def point_values(prepared: DataFrame, grid: Grid, staleness_us: int) -> DataFrame:
    """Per series and grid time, the value of the latest sample in ``(t - staleness, t]``.

    Equal times resolve to the larger value, which is the same as
    deduplicating first.
    """
    x = prepared.withColumn("t", F.explode(grid.times_for(F.col("ts_us"), staleness_us)))
    g = x.groupBy("metric", "series_key", "t").agg(F.max(F.struct("ts_us", "value")).alias("m"))
    return g.select("metric", "series_key", "t", F.col("m.value").alias("value"))


def over_time(prepared: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Per series and grid time, unweighted mean and maximum of the samples in the window."""
    x = dedupe(prepared).withColumn("t", F.explode(grid.times_for(F.col("ts_us"), window_us)))
    return x.groupBy("metric", "series_key", "t").agg(F.avg("value").alias("avg_value"),
                                                       F.max("value").alias("max_value"))


def outer_over_inner(inner: DataFrame, keys: Sequence[str], outer: Grid, window_us: int,
                     value: str = "value") -> DataFrame:
    """Mean and maximum, per outer window, of values evaluated at inner times ``t``."""
    x = inner.withColumn("_u", F.col("t")).drop("t").withColumn("t", F.explode(outer.times_for(F.col("_u"), window_us)))
    return x.groupBy(*keys, "t").agg(F.avg(value).alias("avg_value"), F.max(value).alias("max_value"))


def inner_grid(outer: Grid, window_us: int, resolution_us: int) -> Grid:
    """Epoch-aligned inner times covering every outer window ``(t - window, t]``."""
    return Grid.multiples_within(outer.start_us - window_us, outer.end_us, resolution_us)


def key_columns(by: Sequence[str] | None) -> list[Column]:
    """Grouping columns taken from ``series_key``: named labels ('' if missing), or the whole key."""
    if by is None:
        return [F.col("series_key")]
    m = F.map_from_entries(F.col("series_key"))
    return [F.coalesce(m[k], F.lit("")).alias(k) for k in by]


def combine(per_series: DataFrame, by: Sequence[str] | None, operands: Sequence[str],
            formula: Callable[[dict[str, Column]], Column], value: str = "value") -> DataFrame:
    """Sum each operand metric per key and time, then evaluate ``formula``.

    One conditional aggregation replaces a join per operand.  A missing
    operand makes its sum null, and a null or NaN result yields no row.
    """
    aggs = [F.sum(F.when(F.col("metric") == m, F.col(value))).alias(f"_op{i}") for i, m in enumerate(operands)]
    g = per_series.groupBy(*key_columns(by), "t").agg(*aggs)
    v = formula({m: F.col(f"_op{i}") for i, m in enumerate(operands)})
    keys = ["series_key"] if by is None else list(by)
    out = g.select(*keys, "t", v.alias("value"))
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def to_samples(df: DataFrame, metric: "str | Column", by: Sequence[str] | None,
               static: dict[str, str] | None = None, strip_instance_port: bool = False,
               value: str = "value") -> DataFrame:
    """Render keyed results as samples ``(metric, labels, ts, value)``."""
    if by is None:
        labels = F.map_from_entries(F.col("series_key"))
    elif by:
        labels = F.map_from_arrays(F.array(*[F.lit(k) for k in by]), F.array(*[F.col(k) for k in by]))
    else:
        labels = F.create_map().cast("map<string,string>")
    out = df.select((F.lit(metric) if isinstance(metric, str) else metric).alias("metric"),
                    labels.alias("labels"), F.timestamp_micros(F.col("t")).alias("ts"),
                    F.col(value).cast("double").alias("value"))
    return relabel(out, None, static, strip_instance_port)


# --- single operators --------------------------------------------------------

def relabel(samples: DataFrame, name: str | None = None, static: dict[str, str] | None = None,
            strip_instance_port: bool = False) -> DataFrame:
    """Rename the metric, drop ``__name__``, add constant labels, cut the instance port."""
    labels = without_name("labels")
    if static:
        keys = list(static)
        labels = F.map_concat(F.map_filter(labels, lambda k, v: ~k.isin(keys)),
                              F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(static[k]))]))
    if strip_instance_port:
        labels = F.transform_values(labels, lambda k, v: F.when(k == "instance", strip_port(v)).otherwise(v))
    metric = F.lit(name) if name is not None else F.col("metric")
    return samples.select(metric.alias("metric"), labels.alias("labels"), "ts", "value")


@dataclass(frozen=True)
class Matcher:
    """A label matcher: ``=``, ``!=``, ``=~`` or ``!~`` (patterns match the whole value)."""

    label: str
    op: str
    value: str

    def column(self, labels: "Column | str" = "labels") -> Column:
        v = label(labels, self.label)
        if self.op == "=":
            return v == F.lit(self.value)
        if self.op == "!=":
            return v != F.lit(self.value)
        if self.op == "=~":
            return v.rlike(anchored(self.value))
        if self.op == "!~":
            return ~v.rlike(anchored(self.value))
        raise ValueError(f"unknown matcher op {self.op!r}")


def matches_all(matchers: Sequence[Matcher], labels: "Column | str" = "labels") -> Column:
    c = F.lit(True)
    for m in matchers:
        c = c & m.column(labels)
    return c


def on_known_nodes(samples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Samples whose instance, minus one trailing port, is a known machine IP exactly."""
    ips = broadcast_if_small(nodes.select(F.col("internal_ip").alias("_ip")).distinct())
    keyed = samples.withColumn("_inst", strip_port(label("labels", "instance")))
    return keyed.join(ips, keyed["_inst"] == ips["_ip"], "left_semi").drop("_inst")


def select_series(samples: DataFrame, metric: str | None = None, matchers: Sequence[Matcher] = (),
                  nodes: DataFrame | None = None, metric_pattern: str | None = None) -> DataFrame:
    """Samples of one metric (or name pattern) passing every matcher, optionally on known machines only."""
    s = samples
    if metric is not None:
        s = s.filter(F.col("metric") == metric)
    if metric_pattern is not None:
        s = s.filter(F.col("metric").rlike(anchored(metric_pattern)))
    if matchers:
        s = s.filter(matches_all(matchers))
    if nodes is not None:
        s = on_known_nodes(s, nodes)
    return s


def series_display_keys(samples: DataFrame) -> DataFrame:
    """Distinct metric and display key, with the series merged under each and their samples."""
    s = samples.select("metric", display_key("labels").alias("display_key"), series_key("labels").alias("k"))
    return s.groupBy("metric", "display_key").agg(F.count_distinct("k").alias("series"),
                                                  F.count(F.lit(1)).alias("samples"))


def grid_assignment(samples: DataFrame, grid: Grid, window_us: int) -> DataFrame:
    """Each usable sample attached to every grid time whose window holds it; repeats stay."""
    s = samples.filter(F.col("ts") > F.timestamp_micros(F.lit(grid.start_us - window_us)))
    s = s.filter((F.col("ts") <= F.timestamp_micros(F.lit(grid.end_us)))
                 & F.col("value").isNotNull() & ~F.isnan("value"))
    x = s.withColumn("grid_time", F.explode(grid.times_for(micros("ts"), window_us)))
    return x.select("metric", "labels", F.timestamp_micros("grid_time").alias("grid_time"), "ts", "value")


def _render(df: DataFrame, *cols: str) -> DataFrame:
    return with_labels(df).select("metric", "labels", F.timestamp_micros("t").alias("ts"), *cols)


def counter_increase(samples: DataFrame, grid: Grid, window_us: int, staleness_us: int,
                     metrics: Sequence[str] | None = None) -> DataFrame:
    """Reset-corrected growth of each counter series per window."""
    p = prepare(samples, metrics, grid.start_us - window_us - staleness_us, grid.end_us,
                where=F.col("metric").endswith("_total") if metrics is None else None)
    inc = windowed_increase(counter_pairs(p, staleness_us, tasks=tasks_for(samples)), grid, window_us)
    return _render(inc, "increase")


def counter_rate(samples: DataFrame, grid: Grid, window_us: int, staleness_us: int,
                 metrics: Sequence[str] | None = None) -> DataFrame:
    """Per-second growth of each counter series per window: summed deltas over summed gaps."""
    p = prepare(samples, metrics, grid.start_us - window_us - staleness_us, grid.end_us,
                where=F.col("metric").endswith("_total") if metrics is None else None)
    r = windowed_rate(counter_pairs(p, staleness_us, tasks=tasks_for(samples)), grid, window_us).withColumnRenamed("value", "rate")
    return _render(r.filter(F.col("rate").isNotNull()), "rate")


def gauge_over_time(samples: DataFrame, grid: Grid, window_us: int, metrics: Sequence[str] | None = None) -> DataFrame:
    """Mean and maximum of each gauge series' raw samples per window."""
    p = prepare(samples, metrics, grid.start_us - window_us, grid.end_us,
                where=~F.col("metric").endswith("_total") if metrics is None else None)
    return _render(over_time(p, grid, window_us), "avg_value", "max_value")


def grid_samples(samples: DataFrame, grid: Grid, staleness_us: int, metrics: Sequence[str] | None = None,
                 where: Column | None = None) -> DataFrame:
    """Point-in-time value of every series at each grid time."""
    p = prepare(samples, metrics, grid.start_us - staleness_us, grid.end_us, where=where)
    return _render(point_values(p, grid, staleness_us), "value")


def series_ratio(samples: DataFrame, grid: Grid, staleness_us: int, numerator: str, denominator: str,
                 floor: float | None = None) -> DataFrame:
    """``numerator / denominator`` of point-sampled series with equal labels and time.

    Unmatched points drop; ``floor`` clamps the divisor from below; a zero
    divisor yields no row.
    """
    p = prepare(samples, [numerator, denominator], grid.start_us - staleness_us, grid.end_us)
    pts = point_values(p, grid, staleness_us)

    def ratio(ops: dict[str, Column]) -> Column:
        den = ops[denominator]
        if floor is not None:
            den = at_least(den, floor)
        return F.try_divide(ops[numerator], den)

    r = combine(pts, None, [numerator, denominator], ratio)
    return with_labels(r).select("labels", F.timestamp_micros("t").alias("ts"), F.col("value").alias("ratio"))


def series_sum_by(samples: DataFrame, grid: Grid, staleness_us: int, by: Sequence[str],
                  metric_prefix: str | None = None, metrics: Sequence[str] | None = None) -> DataFrame:
    """Sum point-sampled series per metric, named labels and grid time."""
    where = F.col("metric").startswith(metric_prefix) if metric_prefix else None
    p = prepare(samples, metrics, grid.start_us - staleness_us, grid.end_us, where=where)
    pts = point_values(p, grid, staleness_us)
    g = pts.groupBy("metric", *key_columns(by), "t").agg(F.sum("value").alias("value"))
    return g.select("metric", *by, F.timestamp_micros("t").alias("ts"), "value")


def subquery_over_time(samples: DataFrame, outer: Grid, window_us: int, resolution_us: int, staleness_us: int,
                       metrics: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Mean and maximum per outer window of ``sum by (by)`` of point values on an inner grid."""
    inner = inner_grid(outer, window_us, resolution_us)
    p = prepare(samples, metrics, inner.start_us - staleness_us, inner.end_us)
    pts = point_values(p, inner, staleness_us)
    summed = pts.groupBy(*key_columns(by), "t").agg(F.sum("value").alias("value"))
    o = outer_over_inner(summed, list(by), outer, window_us)
    return o.select(*by, F.timestamp_micros("t").alias("ts"), "avg_value", "max_value")


def latest_values(samples: DataFrame) -> DataFrame:
    """Latest value per metric and display key; equal times resolve to the larger value."""
    s = samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    g = s.groupBy("metric", display_key("labels").alias("display_key")).agg(
        F.max(F.struct(micros("ts").alias("ts_us"), F.col("value"))).alias("m"))
    return g.select("metric", "display_key", F.timestamp_micros("m.ts_us").alias("ts"), F.col("m.value").alias("value"))


def series_summary(samples: DataFrame) -> DataFrame:
    """Per measure and display key: mean of the ``_avg`` series and peak of the ``_max`` series."""
    s = samples.filter(F.col("metric").endswith("_avg") | F.col("metric").endswith("_max"))
    s = s.select(F.regexp_replace("metric", "_(avg|max)$", "").alias("measure"),
                 F.col("metric").endswith("_avg").alias("is_avg"),
                 display_key("labels").alias("display_key"), "value")
    return s.groupBy("measure", "display_key").agg(
        F.avg(F.when(F.col("is_avg"), F.col("value"))).alias("avg_value"),
        F.max(F.when(~F.col("is_avg"), F.col("value"))).alias("max_value"))


def trailing_window(samples: DataFrame, days: int = 3) -> DataFrame:
    """Points at or after each metric's newest time minus ``days``."""
    # One row per metric; adaptive execution broadcasts it once its measured size is known.
    newest = samples.groupBy("metric").agg(F.max("ts").alias("_newest"))
    j = samples.join(newest, "metric")
    return j.filter(F.col("ts") >= F.col("_newest") - F.expr(f"INTERVAL {int(days)} DAYS")).drop("_newest")


def ingest_samples(raw: DataFrame, path: str) -> DataFrame:
    """Clean raw samples once and write them partitioned by metric and UTC day.

    Null and NaN values drop; ``__name__`` leaves the labels; of samples with
    equal metric, series and time the larger value stays.  Late rows land in
    the day of their own ``ts``.  Partitions are overwritten dynamically, so
    a rerun or a restart replaces the days it writes.  Rows are dealt by ranges of
    (metric, day, series), so a hot metric takes as many tasks as its rows ask for.
    Returns the written table, read back.
    """
    dated = prepare(raw).withColumn(
        "utc_date", F.date_from_unix_date(F.floor(F.col("ts_us") / F.lit(86_400_000_000)).cast("int")))
    dealt = dated.repartitionByRange(tasks_for(raw), "metric", "utc_date", "series_key")
    d = dealt.groupBy("metric", "utc_date", "series_key", "ts_us").agg(F.max("value").alias("value"))
    out = d.select("metric", "series_key", F.map_from_entries("series_key").alias("labels"),
                   F.timestamp_micros("ts_us").alias("ts"), "value", "utc_date")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("metric", "utc_date").parquet(path))
    back = raw.sparkSession.read.parquet(path)
    return back.select("metric", "series_key", "labels", "ts", "value", "utc_date")
