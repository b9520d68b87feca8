"""One job per profile: ``job(spark, root) -> DataFrame``.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Run
parameters come from :class:`~capsight.config.ProfileConfig`, overridable per
session with ``capsight.<field>`` Spark conf keys (for example
``capsight.as_of=2025-03-10T00:00:00Z``).  Jobs are lazy: nothing runs until
the caller acts on the returned DataFrame, except for jobs whose product is
written files, which write them and return a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from capsight.config import ProfileConfig
from capsight.operators import catalog as cat
from capsight.operators import landing, moving, servers
from capsight.operators import nodes as nd
from capsight.operators import profiles as pr
from capsight.operators import querylog as ql
from capsight.operators import series as S
from capsight.operators import timerange as tr
from capsight.operators.concurrency import query_concurrency as running_queries
from capsight.plans import bundle as bd
from capsight.session import materialize, prepare_session, run_folder
from capsight.sources.exports import read_export, write_by_table, write_statement_logs, write_table
from capsight.sources.promtext import write_prom_text
from capsight.sources.tables import QUERY_LOG, read_table


def config(spark: SparkSession) -> ProfileConfig:
    prepare_session(spark)
    return ProfileConfig.from_spark(spark)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_log")


# --- query log -------------------------------------------------------------

def scoped_log(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    s = ql.scope_log(_log(spark, root), cfg, ql.READ_WRITE_KINDS, ql.FINISHED)
    return s.select("query_id", "node_host", "event_time", "type", "query_kind", "databases", "tables",
                    "query", "user", "query_duration_ms", "read_bytes", "memory_usage", "exception_code",
                    "exception")


def classify_queries(spark: SparkSession, root: str) -> DataFrame:
    return ql.classify_queries(_log(spark, root), config(spark))


def query_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return ql.query_fingerprints(_log(spark, root), config(spark))


def positional_table_refs(spark: SparkSession, root: str) -> DataFrame:
    return ql.positional_table_refs(_log(spark, root), config(spark))


def qualified_table_refs(spark: SparkSession, root: str) -> DataFrame:
    return ql.qualified_table_refs(_log(spark, root), config(spark))


def reads_by_table(spark: SparkSession, root: str) -> DataFrame:
    return ql.reads_by_table(_log(spark, root), config(spark))


def reads_by_user_group(spark: SparkSession, root: str) -> DataFrame:
    return ql.reads_by_user_group(_log(spark, root), config(spark))


def latency_profile(spark: SparkSession, root: str) -> DataFrame:
    return ql.latency_profile(_log(spark, root), config(spark))


def latency_by_user_group(spark: SparkSession, root: str) -> DataFrame:
    return ql.latency_by_user_group(_log(spark, root), config(spark))


def approx_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    return ql.latency_profile(_log(spark, root), config(spark), approximate=True)


def failure_profile(spark: SparkSession, root: str) -> DataFrame:
    return ql.failure_profile(_log(spark, root), config(spark))


def failures_by_user_group(spark: SparkSession, root: str) -> DataFrame:
    return ql.failures_by_user_group(_log(spark, root), config(spark))


def query_shape_changes(spark: SparkSession, root: str) -> DataFrame:
    return ql.query_shape_changes(_log(spark, root), config(spark))


def slow_queries(spark: SparkSession, root: str) -> DataFrame:
    return ql.slow_queries(_log(spark, root), config(spark))


def slow_queries_by_user_group(spark: SparkSession, root: str) -> DataFrame:
    return ql.slow_queries_by_user_group(_log(spark, root), config(spark))


def writes_by_table(spark: SparkSession, root: str) -> DataFrame:
    return ql.writes_by_table(_log(spark, root), config(spark))


def written_volume(spark: SparkSession, root: str) -> DataFrame:
    return ql.written_volume(config(spark), log=_log(spark, root))


def query_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return running_queries(_log(spark, root), config(spark))


# --- planning a move -------------------------------------------------------

def replica_gaps(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return moving.replica_gaps(read_table(spark, root, "storage_parts"), read_table(spark, root, "cluster_hosts"), cfg.cluster)


def history_to_move(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    registry, parts, clusters = (read_table(spark, root, name) for name in ("time_registry", "storage_parts", "cluster_hosts"))
    return moving.history_to_move(_log(spark, root), registry, parts, clusters, cfg)


def migration_order(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    tables, parts, clusters = (read_table(spark, root, name) for name in ("catalog_tables", "storage_parts", "cluster_hosts"))
    return moving.migration_order(_log(spark, root), tables, parts, clusters, cfg)


def disk_full_forecast(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return moving.disk_full_forecast(read_table(spark, root, "metric_samples"), cfg)


def tables_used_together(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return moving.tables_used_together(_log(spark, root), read_table(spark, root, "catalog_tables"), read_table(spark, root, "cluster_hosts"), cfg)


def server_inventory(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    listings = (read_table(spark, root, name) for name in ("cluster_hosts", "build_options", "disk_space", "storage_parts", "active_merges", "table_mutations"))
    return servers.server_inventory(*listings, cfg.cluster)


def host_differences(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    listings = (read_table(spark, root, name) for name in ("cluster_hosts", "catalog_tables", "catalog_columns", "server_settings", "build_options"))
    return servers.host_differences(*listings, cfg.cluster)


def target_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the lake tables; also creates the tables, empty, in a folder of this run."""
    cfg = config(spark)
    listings = (read_table(spark, root, name) for name in ("catalog_columns", "catalog_tables", "cluster_hosts"))
    columns = materialize(landing.target_columns(*listings, cfg.cluster, cfg.database))
    landing.create_tables(columns, run_folder(spark, "target-tables"), cfg.database)
    return columns


def creation_order(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return landing.creation_order(read_table(spark, root, "catalog_tables"), read_table(spark, root, "cluster_hosts"), cfg.cluster)


# --- time ranges -----------------------------------------------------------

def _estimates(spark: SparkSession, root: str) -> DataFrame:
    return tr.range_day_estimates(_log(spark, root), read_table(spark, root, "time_registry"), config(spark))


def registered_table_refs(spark: SparkSession, root: str) -> DataFrame:
    refs = tr.registered_table_refs(_log(spark, root), read_table(spark, root, "time_registry"), config(spark))
    return refs.select("query_id", "node_host", "event_time", "user_group", "table_name", "search_column",
                       "time_type")


def time_bound_evidence(spark: SparkSession, root: str) -> DataFrame:
    refs = tr.registered_table_refs(_log(spark, root), read_table(spark, root, "time_registry"), config(spark))
    ev = tr.time_bound_evidence(refs)
    return ev.select("query_id", "node_host", "event_time", "user_group", "table_name", "time_type", "epoch_lo",
                     "epoch_hi", "date_lo", "date_hi", "days", "hours", "any_lo", "dates")


def range_day_estimates(spark: SparkSession, root: str) -> DataFrame:
    return _estimates(spark, root).select("query_id", "node_host", "event_time", "user_group", "table_name",
                                          "rule", "estimated_days")


def range_distribution(spark: SparkSession, root: str) -> DataFrame:
    return tr.range_distribution(_estimates(spark, root))


def approx_range_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The range distribution from a fixed-size sketch per group, for groups too large for exact percentiles."""
    return tr.range_distribution(_estimates(spark, root), approximate=True)


def widest_ranges(spark: SparkSession, root: str) -> DataFrame:
    return tr.widest_ranges(tr.range_distribution(_estimates(spark, root)))


def range_audit_logs(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the range estimate; also writes them as per-table statement logs."""
    audit = tr.range_audit(_estimates(spark, root))
    write_statement_logs(audit, run_folder(spark, "range-audit"))
    return audit


# --- exports ---------------------------------------------------------------

def per_table_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-table read counts as one CSV per table; report lines per file."""
    reads = ql.reads_by_table(_log(spark, root), config(spark))
    return write_by_table(reads.orderBy("database", "table", "start_time"), run_folder(spark, "per-table"))


CSV_EXPORT_COLUMNS = ("query_id", "node_host", "event_time", "type", "query", "user", "query_duration_ms",
                      "exception_code", "exception")


def csv_export_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write query-log rows as a headed CSV export and read them back typed."""
    config(spark)
    cols = list(CSV_EXPORT_COLUMNS)
    src = _log(spark, root).select(*cols)
    path = write_table(src, run_folder(spark, "csv-export"), "csv")
    schema = T.StructType([f for f in QUERY_LOG.fields if f.name in cols])
    schema = T.StructType([schema[c] for c in cols])
    return read_export(spark, path, schema)


# --- catalog and storage ---------------------------------------------------

def first_replica_parts(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    p = cat.first_replica_rows(read_table(spark, root, "storage_parts"), read_table(spark, root, "cluster_hosts"),
                               cfg.cluster)
    return p.select("node_host", "database", "table", "partition", "name", "active", "rows", "bytes_on_disk",
                    "data_uncompressed_bytes")


def _stats(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return cat.table_stats(read_table(spark, root, "catalog_tables"), read_table(spark, root, "storage_parts"),
                           read_table(spark, root, "cluster_hosts"), cfg.cluster)


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root)


def table_ttl(spark: SparkSession, root: str) -> DataFrame:
    return cat.table_ttl(read_table(spark, root, "catalog_tables"), config(spark).database)


def ttl_exceptions(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return cat.ttl_exceptions(cat.table_ttl(read_table(spark, root, "catalog_tables"), cfg.database),
                              cfg.expected_ttl)


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.column_catalog(read_table(spark, root, "catalog_columns"))


def view_definitions(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.view_definitions(read_table(spark, root, "catalog_tables"))


def server_settings_listing(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.server_settings(read_table(spark, root, "server_settings"))


def build_options(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.build_options(read_table(spark, root, "build_options"))


def storage_volumes(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return cat.storage_volumes(read_table(spark, root, "disk_space"), read_table(spark, root, "cluster_hosts"),
                               cfg.cluster)


def other_database_tables(spark: SparkSession, root: str) -> DataFrame:
    return cat.other_tables(_stats(spark, root), config(spark).database)


def parts_snapshot(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return cat.parts_snapshot(read_table(spark, root, "storage_parts"), read_table(spark, root, "cluster_hosts"),
                              cfg.cluster)


def merges_snapshot(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.merges_snapshot(read_table(spark, root, "active_merges"))


def mutations_snapshot(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return cat.mutations_snapshot(read_table(spark, root, "table_mutations"))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    return cat.table_census(_stats(spark, root), config(spark).database)


def cluster_overview(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return cat.cluster_overview(read_table(spark, root, "cluster_hosts"), read_table(spark, root, "cluster_nodes"),
                                cfg.cluster)


def largest_tables(spark: SparkSession, root: str) -> DataFrame:
    return cat.largest_tables(_stats(spark, root), config(spark).database)


# --- metric series -----------------------------------------------------------

def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metric_samples")


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cluster_nodes")


MINUTE_US = 60_000_000


def series_selection(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    matchers = [S.Matcher("device", "!~", pr.VIRTUAL_DISKS), S.Matcher("job", "=", "node-exporter")]
    return S.select_series(_samples(spark, root), "node_disk_read_bytes_total", matchers, _nodes(spark, root))


def series_relabel(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    src = _samples(spark, root).filter("metric = 'ClickHouseMetrics_TCPConnection'")
    return S.relabel(src, "tcp_connections", {"cluster": cfg.cluster}, strip_instance_port=True)


def series_display_keys(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return S.series_display_keys(_samples(spark, root))


def grid_assignment(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, 10 * MINUTE_US)
    return S.grid_assignment(_samples(spark, root), grid, 30 * MINUTE_US)


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.bucket_us)
    return S.counter_increase(_samples(spark, root), grid, cfg.bucket_us, cfg.staleness_us)


def counter_rate(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us)
    return S.counter_rate(_samples(spark, root), grid, cfg.rate_window_us, cfg.staleness_us)


def over_time(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    grid = S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us)
    return S.gauge_over_time(_samples(spark, root), grid, cfg.step_us)


def _point_grid(cfg: ProfileConfig) -> "S.Grid":
    return S.Grid.trailing(cfg.as_of_us, cfg.history_us, cfg.step_us, skip_latest=True)


def grid_samples(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return S.grid_samples(_samples(spark, root), _point_grid(cfg), cfg.staleness_us)


def series_ratio(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return S.series_ratio(_samples(spark, root), _point_grid(cfg), cfg.staleness_us,
                          "node_filesystem_avail_bytes", "node_filesystem_size_bytes", floor=1.0)


def series_sum_by(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return S.series_sum_by(_samples(spark, root), _point_grid(cfg), cfg.staleness_us, ["instance"],
                           metric_prefix="ClickHouseMetrics_")


def subquery_over_time(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    outer = S.Grid.trailing(cfg.as_of_us, cfg.history_us, 10 * MINUTE_US, skip_latest=True)
    return S.subquery_over_time(_samples(spark, root), outer, 10 * MINUTE_US, cfg.rate_window_us, cfg.staleness_us,
                                ["ClickHouseMetrics_Query", "ClickHouseMetrics_Queries"], ["instance"])


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return S.latest_values(_samples(spark, root))


def table_write_volume(spark: SparkSession, root: str) -> DataFrame:
    return pr.table_write_volume(_samples(spark, root), config(spark))


def trailing_window(spark: SparkSession, root: str) -> DataFrame:
    return S.trailing_window(pr.table_write_volume(_samples(spark, root), config(spark)), days=3)


def server_gauges(spark: SparkSession, root: str) -> DataFrame:
    return pr.server_gauges(_samples(spark, root), config(spark))


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.series_summary(pr.server_gauges(_samples(spark, root), config(spark)))


def filesystem_usage(spark: SparkSession, root: str) -> DataFrame:
    return pr.filesystem_usage(_samples(spark, root), config(spark), _nodes(spark, root))


def pod_usage(spark: SparkSession, root: str) -> DataFrame:
    return pr.pod_usage(_samples(spark, root), config(spark))


def node_usage(spark: SparkSession, root: str) -> DataFrame:
    return pr.node_usage(_samples(spark, root), config(spark), _nodes(spark, root))


def pod_disk_io(spark: SparkSession, root: str) -> DataFrame:
    return pr.pod_disk_io(_samples(spark, root), config(spark))


def combined_disk_await(spark: SparkSession, root: str) -> DataFrame:
    return pr.combined_disk_await(_samples(spark, root), config(spark))


# --- machines and devices ------------------------------------------------------

def node_inventory(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return nd.node_inventory(_nodes(spark, root))


def node_capacity(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return nd.node_capacity(nd.node_inventory(_nodes(spark, root)))


def node_cpu_summary(spark: SparkSession, root: str) -> DataFrame:
    return nd.node_cpu_summary(_nodes(spark, root), _samples(spark, root), config(spark))


def node_memory_summary(spark: SparkSession, root: str) -> DataFrame:
    return nd.node_memory_summary(_nodes(spark, root), _samples(spark, root), config(spark))


def node_network_summary(spark: SparkSession, root: str) -> DataFrame:
    return nd.node_network_summary(_nodes(spark, root), _samples(spark, root), config(spark))


def node_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    return nd.node_storage_summary(_nodes(spark, root), _samples(spark, root), config(spark))


def device_resolution(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return nd.device_resolution(_samples(spark, root), _nodes(spark, root))


def primary_device(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return nd.primary_device(_samples(spark, root))


def primary_device_series(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return nd.primary_device_series(_samples(spark, root), _nodes(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    samples, nodes = _samples(spark, root), _nodes(spark, root)
    # The charts read the profiles several times over.
    return nd.chart_series(materialize(pr.metric_profiles(samples, cfg, nodes)), samples, nodes, cfg)


def top_series(spark: SparkSession, root: str) -> DataFrame:
    return nd.top_series(materialize(chart_series(spark, root)))


# --- text formats, ingest, bundle ------------------------------------------------

def prom_text_write(spark: SparkSession, root: str) -> DataFrame:
    """Render every sample as an exposition line and write the lines as text files."""
    config(spark)
    return write_prom_text(_samples(spark, root), run_folder(spark, "prom-text"))


def query_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return ql.ingest_query_log(_log(spark, root), run_folder(spark, "query-log"))


def sample_ingest(spark: SparkSession, root: str) -> DataFrame:
    config(spark)
    return S.ingest_samples(_samples(spark, root), run_folder(spark, "samples"))


def profile_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The whole collection run into a fresh folder; returns the manifest."""
    return bd.profile_bundle(spark, root, run_folder(spark, "bundle"), config(spark))


def export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write a bundle, then validate it; returns the validation summary."""
    cfg = config(spark)
    out = run_folder(spark, "bundle")
    bd.profile_bundle(spark, root, out, cfg, validate=False)
    return bd.export_validation(spark, out)


def workload_report(spark: SparkSession, root: str) -> DataFrame:
    """Write a bundle, then build the report tables from what was written."""
    cfg = config(spark)
    out = run_folder(spark, "bundle")
    bd.profile_bundle(spark, root, out, cfg, validate=False)
    return bd.workload_report(spark, out, _samples(spark, root), _nodes(spark, root), cfg)


def metric_profiles(spark: SparkSession, root: str) -> DataFrame:
    cfg = config(spark)
    return bd.metric_profiles(spark, _samples(spark, root), _nodes(spark, root), cfg, run_folder(spark, "profiles"))
