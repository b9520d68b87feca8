"""Time-series operators against hand-worked cases."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from capsight.operators import series as S
from capsight.operators import sizing
from capsight.sources.tables import METRIC_SAMPLES

E = datetime(1970, 1, 1, tzinfo=timezone.utc)


def samples(spark, rows):
    return spark.createDataFrame(
        [(m, lbl, datetime.fromtimestamp(t, timezone.utc), v) for m, lbl, t, v in rows], METRIC_SAMPLES)


# One counter series: (second, value) with a reset between 120 and 180.
COUNTER = [(0, 10.0), (60, 40.0), (120, 100.0), (180, 20.0), (240, 50.0)]
SEC = 1_000_000


def grid(times):
    return S.Grid(times[0] * SEC, times[-1] * SEC, (times[1] - times[0]) * SEC)


def by_ts(rows, col):
    return {int(r["ts"].timestamp()): r[col] for r in rows}


def test_counter_increase_and_rate(spark):
    df = samples(spark, [("c_total", {"a": "1"}, t, v) for t, v in COUNTER])
    g = grid([120, 240, 360, 480, 600])
    inc = by_ts(S.counter_increase(df, g, 120 * SEC, 300 * SEC).collect(), "increase")
    assert inc == {120: 90.0, 240: 50.0}
    rate = by_ts(S.counter_rate(df, g, 120 * SEC, 300 * SEC).collect(), "rate")
    assert rate[120] == pytest.approx(0.75)
    assert rate[240] == pytest.approx(50 / 120)
    assert set(rate) == {120, 240}


def test_counter_pairs_cross_chunk_boundary(spark):
    # Chunks of 100 s force pairs to cross chunk edges; results must not change.
    df = samples(spark, [("c_total", {}, t, v) for t, v in COUNTER])
    p = S.prepare(df)
    pairs = S.counter_pairs(p, 300 * SEC, chunk_us=100 * SEC)
    got = sorted((r["ts_us"] // SEC, r["delta"], r["gap_s"]) for r in pairs.collect())
    assert got == [(60, 30.0, 60.0), (120, 60.0, 60.0), (180, 20.0, 60.0), (240, 30.0, 60.0)]


def test_counter_pairs_read_the_samples_once(spark):
    df = samples(spark, [("c_total", {}, t, v) for t, v in COUNTER])
    plan = S.counter_pairs(S.prepare(df), 300 * SEC)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 1


def test_staleness_breaks_pairs(spark):
    df = samples(spark, [("c_total", {}, 0, 1.0), ("c_total", {}, 400, 5.0), ("c_total", {}, 460, 8.0)])
    pairs = S.counter_pairs(S.prepare(df), 300 * SEC).collect()
    assert [(r["ts_us"] // SEC, r["delta"]) for r in pairs] == [(460, 3.0)]


def test_over_time_and_grid_samples(spark):
    df = samples(spark, [("g", {"a": "1"}, t, v) for t, v in COUNTER])
    g = grid([120, 240, 360, 480, 600])
    ot = S.gauge_over_time(df, g, 120 * SEC).collect()
    assert by_ts(ot, "avg_value") == {120: 70.0, 240: 35.0}
    assert by_ts(ot, "max_value") == {120: 100.0, 240: 50.0}
    pts = by_ts(S.grid_samples(df, g, 300 * SEC).collect(), "value")
    assert pts == {120: 100.0, 240: 50.0, 360: 50.0, 480: 50.0}


def test_duplicates_nan_and_name_label(spark):
    rows = [("g", {"a": "1"}, 60, 1.0), ("g", {"a": "1", "__name__": "g"}, 60, 3.0),
            ("g", {"a": "1"}, 90, float("nan")), ("g", {"a": "1"}, 100, None)]
    df = samples(spark, rows)
    ot = S.gauge_over_time(df, grid([120, 240]), 120 * SEC).collect()
    assert [(r["avg_value"], r["labels"]) for r in ot] == [(3.0, {"a": "1"})]


def test_grid_trailing():
    g = S.Grid.trailing(1000 * SEC + 7, 600 * SEC, 120 * SEC)
    assert (g.start_us, g.end_us) == (480 * SEC, 960 * SEC)
    g1 = S.Grid.trailing(1000 * SEC, 600 * SEC, 120 * SEC, skip_latest=True)
    assert (g1.start_us, g1.end_us) == (480 * SEC, 840 * SEC)


def test_window_edge_belongs_to_earlier_time(spark):
    df = samples(spark, [("g", {}, 120, 1.0)])
    rows = S.grid_assignment(df, grid([120, 240]), 120 * SEC).collect()
    assert [int(r["grid_time"].timestamp()) for r in rows] == [120]


def test_relabel_and_selection(spark):
    df = samples(spark, [("m", {"instance": "10.0.0.1:9100", "__name__": "m", "device": "loop0"}, 0, 1.0),
                         ("m", {"instance": "10.0.0.10:9100", "device": "sda"}, 0, 2.0),
                         ("m", {"instance": "10.0.0.1:9100", "device": "sda"}, 0, 3.0)])
    nodes = spark.createDataFrame([("10.0.0.1",)], "internal_ip string")
    sel = S.select_series(df, "m", [S.Matcher("device", "!~", "loop.*|ram.*")], nodes).collect()
    assert [r["value"] for r in sel] == [3.0]
    rl = S.relabel(df, "n", {"cluster": "c1"}, True).orderBy("value").collect()
    assert rl[0]["labels"] == {"instance": "10.0.0.1", "device": "loop0", "cluster": "c1"}
    assert rl[0]["metric"] == "n"


def test_ratio_needs_both_series(spark):
    rows = [("n", {"a": "1"}, 120, 6.0), ("d", {"a": "1"}, 120, 0.5), ("n", {"a": "2"}, 120, 7.0), ("d", {"a": "3"}, 120, 8.0)]
    got = S.series_ratio(samples(spark, rows), grid([120, 240]), 60 * SEC, "n", "d", floor=1.0).collect()
    assert [(r["labels"], r["ratio"]) for r in got] == [({"a": "1"}, 6.0)]


def test_large_tables_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    samples = spark.createDataFrame([("n_total", {"i": str(i)}, datetime(2025, 3, 9, 0, m, tzinfo=timezone.utc), float(m))
                                     for i in range(50) for m in range(4)], METRIC_SAMPLES)
    assert sizing.tasks_for(samples) == 20
    pairs = S.counter_pairs(S.prepare(samples), 300_000_000, tasks=sizing.tasks_for(samples))
    assert pairs.rdd.getNumPartitions() == 20 and {r["delta"] for r in pairs.collect()} == {1.0} and pairs.count() == 150
