"""The collection run: every profile written as one result folder with a manifest.

Layout: ``<out>/<section>/<dataset>.csv/`` for tables and
``<out>/<section>/<dataset>.prom/`` for metric series, plus
``<out>/manifest.json`` (a JSON array, one entry per dataset).  Validation
reports go to ``<out>/_validation/``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.config import ProfileConfig
from capsight.operators import catalog as cat
from capsight.operators import nodes as nd
from capsight.operators import profiles as pr
from capsight.operators import querylog as ql
from capsight.operators import timerange as tr
from capsight.operators import validate as va
from capsight.session import materialize
from capsight.sources.exports import read_export, write_table
from capsight.sources.promtext import read_prom_text, write_prom_text
from capsight.sources.tables import read_table, table_path

MANIFEST = "manifest.json"
VALIDATION_DIR = "_validation"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()), T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


@dataclass(frozen=True)
class Dataset:
    section: str
    name: str
    build: Callable[["Inputs"], DataFrame]
    kind: str = "csv"
    order_by: tuple[str, ...] = ()
    needs: tuple[tuple[str, str], ...] = ()
    critical: bool = False


class Inputs:
    """Input tables of one run, read lazily and shared by every dataset."""

    def __init__(self, spark: SparkSession, root: str, cfg: ProfileConfig):
        self.spark, self.root, self.cfg = spark, root, cfg
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def columns(self, name: str) -> set[str]:
        return set(self.spark.read.parquet(table_path(self.root, name)).columns)

    @property
    def log(self) -> DataFrame:
        """The scoped log shared by every log profile: deduplicated once and checkpointed.

        It holds initial queries of the profiled database in the lookback,
        of every kind and type a profile uses; each profile narrows it
        further without deduplicating again.
        """
        if "_log" not in self._cache:
            history = max(self.cfg.history_us, self.cfg.range_history_us)
            scoped = ql.scope_log(self.table("query_log"), self.cfg, ql.READ_WRITE_KINDS, ql.OUTCOME_TYPES,
                                  history_us=history)
            self._cache["_log"] = materialize(scoped)
        return self._cache["_log"]

    @property
    def stats(self) -> DataFrame:
        if "_stats" not in self._cache:
            self._cache["_stats"] = cat.table_stats(self.table("catalog_tables"), self.table("storage_parts"),
                                                    self.table("cluster_hosts"), self.cfg.cluster)
        return self._cache["_stats"]


def _slow(by_group: bool):
    def build(x: Inputs) -> DataFrame:
        return ql.slow_queries(x.log, x.cfg, by_user_group=by_group, prescoped=True)
    return build


def _latency(by_group: bool):
    def build(x: Inputs) -> DataFrame:
        return ql.latency_profile(x.log, x.cfg, by_user_group=by_group, prescoped=True)
    return build


def _range(x: Inputs) -> DataFrame:
    refs = tr.attach_time_column(
        ql.qualified_pairs(ql.with_user_group(ql.scope_log(x.log, x.cfg, ("Select",), ql.FINISHED,
                                                       history_us=x.cfg.range_history_us, dedupe=False),
                                              x.cfg.human_user), x.cfg.database),
        x.table("time_registry"))
    return tr.range_distribution(tr.estimate_range_days(tr.time_bound_evidence(refs)))


LOG_NEEDS = (("query_log", "tables"), ("query_log", "query_duration_ms"))

DATASETS: tuple[Dataset, ...] = (
    Dataset("cluster", "cluster_overview",
            lambda x: cat.cluster_overview(x.table("cluster_hosts"), x.table("cluster_nodes"), x.cfg.cluster)),
    Dataset("cluster", "node_inventory", lambda x: nd.node_inventory(x.table("cluster_nodes")), order_by=("name",)),
    Dataset("cluster", "storage_volumes",
            lambda x: cat.storage_volumes(x.table("disk_space"), x.table("cluster_hosts"), x.cfg.cluster),
            order_by=("node_host", "-total_space")),
    Dataset("tables", "table_stats", lambda x: x.stats, critical=True,
            order_by=("-compressed_size_bytes", "database", "table")),
    Dataset("tables", "table_ttl", lambda x: cat.table_ttl(x.table("catalog_tables"), x.cfg.database),
            order_by=("database", "table")),
    Dataset("tables", "parts_snapshot",
            lambda x: cat.parts_snapshot(x.table("storage_parts"), x.table("cluster_hosts"), x.cfg.cluster),
            order_by=("-sum_bytes_on_disk", "database", "table")),
    Dataset("tables", "merges_snapshot", lambda x: cat.merges_snapshot(x.table("active_merges")),
            order_by=("-merges_running", "node_host")),
    Dataset("tables", "mutations_snapshot", lambda x: cat.mutations_snapshot(x.table("table_mutations")),
            order_by=("-mutations_not_done", "database", "table")),
    Dataset("schemas", "column_catalog", lambda x: cat.column_catalog(x.table("catalog_columns")),
            order_by=("database", "table", "column")),
    Dataset("schemas", "view_definitions", lambda x: cat.view_definitions(x.table("catalog_tables")),
            order_by=("database", "view")),
    Dataset("schemas", "server_settings_listing", lambda x: cat.server_settings(x.table("server_settings")),
            order_by=("name",)),
    Dataset("traffic", "reads_by_table",
            lambda x: ql.count_reads(ql.scope_log(x.log, x.cfg, ("Select",), ql.FINISHED, dedupe=False), x.cfg),
            order_by=("database", "table", "start_time"), needs=LOG_NEEDS, critical=True),
    Dataset("traffic", "reads_by_user_group",
            lambda x: ql.count_reads(ql.scope_log(x.log, x.cfg, ("Select",), ql.FINISHED, dedupe=False), x.cfg, True),
            order_by=("user_group", "database", "table", "start_time"), needs=LOG_NEEDS),
    Dataset("traffic", "latency_profile", _latency(False), order_by=("query_kind", "start_time"), needs=LOG_NEEDS),
    Dataset("traffic", "latency_by_user_group", _latency(True), order_by=("user_group", "query_kind", "start_time"),
            needs=LOG_NEEDS),
    Dataset("traffic", "failure_profile",
            lambda x: ql.count_failures(ql.scope_log(x.log, x.cfg, ql.READ_WRITE_KINDS, ql.OUTCOME_TYPES,
                                                     dedupe=False), x.cfg),
            order_by=("query_kind", "start_time"), needs=LOG_NEEDS),
    Dataset("traffic", "failures_by_user_group",
            lambda x: ql.count_failures(ql.scope_log(x.log, x.cfg, ql.READ_WRITE_KINDS, ql.OUTCOME_TYPES,
                                                     dedupe=False), x.cfg, True),
            order_by=("user_group", "query_kind", "start_time"), needs=LOG_NEEDS),
    Dataset("traffic", "slow_queries", _slow(False), order_by=("rank",), needs=LOG_NEEDS),
    Dataset("traffic", "slow_queries_by_user_group", _slow(True), order_by=("user_group", "rank"), needs=LOG_NEEDS),
    Dataset("traffic", "range_distribution", _range, order_by=("-query_count", "user_group", "table_name"),
            needs=LOG_NEEDS),
    Dataset("resources", "table_write_volume", lambda x: pr.table_write_volume(x.table("metric_samples"), x.cfg),
            kind="prom"),
    Dataset("resources", "pod_usage", lambda x: pr.pod_usage(x.table("metric_samples"), x.cfg), kind="prom"),
    Dataset("resources", "server_gauges", lambda x: pr.server_gauges(x.table("metric_samples"), x.cfg), kind="prom"),
    Dataset("resources", "node_usage",
            lambda x: pr.node_usage(x.table("metric_samples"), x.cfg, x.table("cluster_nodes")), kind="prom"),
    Dataset("resources", "filesystem_usage",
            lambda x: pr.filesystem_usage(x.table("metric_samples"), x.cfg, x.table("cluster_nodes")), kind="prom"),
)


def _order(spec: tuple) -> list:
    """Sort columns from names; a leading '-' means descending."""
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c) for c in spec]


def dataset_path(out: str, d: Dataset) -> str:
    return f"{out.rstrip('/')}/{d.section}/{d.name}.{d.kind}"


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through the cluster's file system (driver side, metadata-sized)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def _write(df: DataFrame, path: str, kind: str = "csv", order_by: tuple[str, ...] = ()) -> int:
    """Write a result; returns its number of rows, counted by the tasks that write them."""
    counted = Observation()
    df = df.orderBy(*_order(order_by)) if order_by else df
    df = df.observe(counted, F.count(F.lit(1)).alias("rows"))
    if kind == "prom":
        write_prom_text(df, path)
    else:
        write_table(df, path, "csv")
    return counted.get["rows"]


def profile_bundle(spark: SparkSession, root: str, out: str, cfg: ProfileConfig,
                   datasets: tuple[Dataset, ...] = DATASETS, validate: bool = True) -> DataFrame:
    """Compute and write every dataset, then the manifest; optionally validate the folder.

    A dataset whose input lacks a required column is ``skipped``; a failure
    is recorded as ``failed``, except in a critical dataset (table stats,
    the log scan), which ends the run.
    """
    x = Inputs(spark, root, cfg)
    entries = []
    for d in datasets:
        path = dataset_path(out, d)
        missing = [c for t, c in d.needs if c not in x.columns(t)]
        if missing:
            entries.append((d.section, d.name, path, "skipped", 0))
            continue
        try:
            entries.append((d.section, d.name, path, "written", _write(d.build(x), path, d.kind, d.order_by)))
        except Exception:
            if d.critical:
                raise
            entries.append((d.section, d.name, path, "failed", 0))
    manifest = [dict(zip(MANIFEST_SCHEMA.names, e)) for e in entries]
    write_text_file(spark, f"{out.rstrip('/')}/{MANIFEST}", json.dumps(manifest, indent=2))
    if validate:
        export_validation(spark, out)
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def export_validation(spark: SparkSession, out: str, limit: int = 500) -> DataFrame:
    """Classify every file of a written folder, count metric coverage, write both reports; return the summary."""
    skip = (MANIFEST, VALIDATION_DIR + "/")
    files = va.file_status(spark, out, exclude_prefixes=skip)
    coverage = va.metric_coverage(spark, out, exclude_prefixes=skip)
    base = f"{out.rstrip('/')}/{VALIDATION_DIR}"
    write_table(files, f"{base}/export_file_status.tsv", "tsv", order_by=["relative_path"])
    write_table(coverage, f"{base}/metric_coverage.tsv", "tsv", order_by=["file", "metric"])
    files = read_export(spark, f"{base}/export_file_status.tsv",
                        T.StructType([T.StructField("relative_path", T.StringType()),
                                      T.StructField("status", T.StringType()),
                                      T.StructField("bytes", T.LongType())]), sep="\t")
    coverage = read_export(spark, f"{base}/metric_coverage.tsv",
                           T.StructType([T.StructField("file", T.StringType()), T.StructField("metric", T.StringType()),
                                         T.StructField("status", T.StringType()),
                                         T.StructField("sample_lines", T.LongType())]), sep="\t")
    return va.validation_summary(files, coverage, limit)


# --- report stage ------------------------------------------------------------------

def _read_csv(spark: SparkSession, out: str, section: str, name: str, schema: T.StructType) -> DataFrame:
    return read_export(spark, f"{out.rstrip('/')}/{section}/{name}.csv", schema)


STATS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("database", T.StringType()), ("table", T.StringType()), ("engine", T.StringType()),
    ("total_rows", T.LongType()), ("compressed_size_bytes", T.LongType()), ("uncompressed_size_bytes", T.LongType()))])
TTL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("database", T.StringType()), ("table", T.StringType()), ("ttl_expression", T.StringType()),
    ("ttl_value", T.IntegerType()), ("ttl_unit", T.StringType()))])
RANGE_SCHEMA = T.StructType([T.StructField("user_group", T.StringType()), T.StructField("table_name", T.StringType()),
                             T.StructField("query_count", T.LongType()),
                             T.StructField("matched_query_count", T.LongType())] +
                            [T.StructField(f"p{p}_days", T.DecimalType(9, 2)) for p in (50, 80, 90, 95, 99, 100)])


def _usage_summary(profiles: DataFrame, metric: str, label_col: str = "instance") -> DataFrame:
    s = profiles.filter(F.col("metric").isin(f"{metric}_avg", f"{metric}_max"))
    s = s.select(F.col("labels")[label_col].alias("instance"), F.col("metric").endswith("_avg").alias("a"), "value")
    return s.groupBy("instance").agg(F.avg(F.when(F.col("a"), F.col("value"))).alias("avg"),
                                     F.max(F.when(~F.col("a"), F.col("value"))).alias("max"))


def workload_report(spark: SparkSession, out: str, samples: DataFrame, nodes: DataFrame, cfg: ProfileConfig,
                    report_dir: str | None = None) -> DataFrame:
    """Report tables computed from a written result folder; returns an index of what was written.

    Reads the written table stats, retention, range distribution and metric
    series back, and writes node, storage, retention, largest-table,
    widest-range and chart tables under ``report/``.
    """
    report_dir = report_dir or f"{out.rstrip('/')}/report"
    stats = _read_csv(spark, out, "tables", "table_stats", STATS_SCHEMA)
    ttl = _read_csv(spark, out, "tables", "table_ttl", TTL_SCHEMA)
    dist = _read_csv(spark, out, "traffic", "range_distribution", RANGE_SCHEMA)
    # The usage summaries and the charts read the profiles several times over, and the top series read the charts.
    profiles = materialize(read_prom_text(spark, f"{out.rstrip('/')}/resources/*.prom"))
    cap = nd.node_capacity(nd.node_inventory(nodes))
    cpu = _usage_summary(profiles, "node_cpu_usage_percent")
    mem = _usage_summary(profiles, "node_memory_usage_percent")
    rx = _usage_summary(profiles, "node_net_rx_mbps")
    tx = _usage_summary(profiles, "node_net_tx_mbps")
    node_table = (cap.join(cpu.withColumnRenamed("avg", "cpu_usage_avg").withColumnRenamed("max", "cpu_usage_max"),
                           cap["internal_ip"] == cpu["instance"], "left").drop("instance")
                  .join(mem.withColumnRenamed("avg", "memory_usage_avg").withColumnRenamed("max", "memory_usage_max"),
                        F.col("internal_ip") == mem["instance"], "left").drop("instance")
                  .join(rx.withColumnRenamed("avg", "rx_mbps_avg").withColumnRenamed("max", "rx_mbps_max"),
                        F.col("internal_ip") == rx["instance"], "left").drop("instance")
                  .join(tx.withColumnRenamed("avg", "tx_mbps_avg").withColumnRenamed("max", "tx_mbps_max"),
                        F.col("internal_ip") == tx["instance"], "left").drop("instance"))
    chart = materialize(nd.chart_series(profiles, samples, nodes, cfg))
    reports = {
        "nodes": node_table,
        "node_storage": nd.node_storage_summary(nodes, samples, cfg),
        "table_census": cat.table_census(stats, cfg.database),
        "ttl_exceptions": cat.ttl_exceptions(ttl, cfg.expected_ttl),
        "largest_tables": cat.largest_tables(stats, cfg.database),
        "other_database_tables": cat.other_tables(stats, cfg.database),
        "widest_ranges": tr.widest_ranges(dist),
        "chart_series": chart,
        "top_series": nd.top_series(chart),
    }
    rows = []
    for name, df in reports.items():
        path = f"{report_dir}/{name}.csv"
        rows.append((name, path, _write(df, path)))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def metric_profiles(spark: SparkSession, samples: DataFrame, nodes: DataFrame, cfg: ProfileConfig,
                    out: str) -> DataFrame:
    """Evaluate every metric profile, write them as one exposition dataset, and read it back."""
    write_prom_text(pr.metric_profiles(samples, cfg, nodes), out)
    return read_prom_text(spark, out)
