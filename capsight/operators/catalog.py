"""Catalog and storage profiles: table sizes, retention, schemas, parts, merges.

Replicated tables exist once per replica, so storage figures are counted on
the first replica of each shard only.  The topology and catalog listings are
small dimensions; part listings are facts and are always aggregated before
they meet a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import SYSTEM_DATABASES
from capsight.functions.columns import GIB
from capsight.operators.sizing import broadcast_if_small

# Retention clause: from the first TTL to just before the last SETTINGS.
TTL_CLAUSE = r"(?s)(TTL.+)SETTINGS"
# First interval of a retention clause and its unit.
TTL_INTERVAL = r"toInterval(Year|Month|Week|Day|Hour|Minute|Second)\((\d+)\)"


def cluster_hosts(clusters: DataFrame, cluster: str, first_replica_only: bool = False) -> DataFrame:
    """Distinct ``host_name`` values of one cluster, optionally of replica 1 only."""
    c = clusters.filter(F.col("cluster") == cluster)
    if first_replica_only:
        c = c.filter(F.col("replica_num") == 1)
    return c.select("host_name").distinct()


def on_hosts(df: DataFrame, hosts: DataFrame, host_col: str = "node_host") -> DataFrame:
    """Rows of ``df`` whose host is one of ``hosts`` (a semi join; the host list is checked small)."""
    h = broadcast_if_small(hosts)
    return df.join(h, df[host_col] == h["host_name"], "left_semi")


def first_replica_rows(df: DataFrame, clusters: DataFrame, cluster: str, host_col: str = "node_host") -> DataFrame:
    """Rows held by the first replica of each shard, so replicated data counts once.

    The host a row describes is matched against the topology's host names,
    so hosts of other clusters and hosts absent from the topology drop out.
    """
    return on_hosts(df, cluster_hosts(clusters, cluster, first_replica_only=True), host_col)


def _non_system(df: DataFrame, col: str = "database") -> DataFrame:
    return df.filter(~F.col(col).isin(list(SYSTEM_DATABASES)))


def table_stats(tables: DataFrame, parts: DataFrame, clusters: DataFrame, cluster: str) -> DataFrame:
    """Rows and on-disk and uncompressed bytes of every non-system table of the cluster.

    Parts are summed per table before the join; tables without active
    first-replica parts (views, Distributed, empty tables) get zeros, and
    parts of tables missing from the catalog are ignored.
    """
    t = _non_system(on_hosts(tables, cluster_hosts(clusters, cluster))).select(
        "database", F.col("name").alias("table"), "engine").distinct()
    p = _non_system(first_replica_rows(parts.filter(F.col("active") == 1), clusters, cluster))
    sums = p.groupBy(F.col("database").alias("p_db"), F.col("table").alias("p_table")).agg(
        F.sum("rows").alias("r"), F.sum("bytes_on_disk").alias("c"), F.sum("data_uncompressed_bytes").alias("u"))
    j = t.join(sums, (t["database"] == sums["p_db"]) & (t["table"] == sums["p_table"]), "left")
    zero = F.lit(0).cast("bigint")
    return j.select("database", "table", "engine",
                    F.coalesce(F.col("r").cast("bigint"), zero).alias("total_rows"),
                    F.coalesce(F.col("c").cast("bigint"), zero).alias("compressed_size_bytes"),
                    F.coalesce(F.col("u").cast("bigint"), zero).alias("uncompressed_size_bytes"))


def table_ttl(tables: DataFrame, database: str) -> DataFrame:
    """Retention clause, first interval value and its unit of each MergeTree-family table.

    Rows from every host are kept distinct, so a host whose definition
    differs adds a row.  The unit is reported but not normalised: 180 hours
    and 180 days both have value 180.
    """
    mt = tables.filter((F.col("database") == database) & F.col("engine").endswith("MergeTree"))
    ef = F.col("engine_full")
    value = F.regexp_extract(ef, TTL_INTERVAL, 2)
    unit = F.regexp_extract(ef, TTL_INTERVAL, 1)
    return mt.select(
        "database", F.col("name").alias("table"),
        F.coalesce(F.regexp_extract(ef, TTL_CLAUSE, 1), F.lit("")).alias("ttl_expression"),
        F.when(value != "", value.try_cast("int")).alias("ttl_value"),
        F.when(unit != "", unit).alias("ttl_unit"),
    ).distinct()


def ttl_exceptions(ttl: DataFrame, expected: int = 180) -> DataFrame:
    """Tables whose retention value is not ``expected``, tables without retention included."""
    return ttl.filter(~F.col("ttl_value").eqNullSafe(F.lit(expected)))


def column_catalog(columns: DataFrame) -> DataFrame:
    """Distinct column definitions of every non-system table, over all hosts."""
    return _non_system(columns).select("database", "table", F.col("name").alias("column"), "type",
                                       "default_kind", "default_expression").distinct()


def view_definitions(tables: DataFrame) -> DataFrame:
    """One-line definition of every view and materialized view outside the system databases."""
    v = _non_system(tables.filter(F.col("engine").isin("View", "MaterializedView")))
    return v.select("database", F.col("name").alias("view"), "engine",
                    F.regexp_replace(F.col("create_table_query"), r"[\r\n\t]+", " ")
                    .alias("create_table_query_one_line")).distinct()


def server_settings(settings: DataFrame) -> DataFrame:
    """Distinct setting rows over all hosts; a value differing between hosts gives one row per value."""
    return settings.select("name", "value", "changed", "description").distinct()


def build_options(options: DataFrame) -> DataFrame:
    return options.select("name", "value").distinct()


def storage_volumes(disks: DataFrame, clusters: DataFrame, cluster: str) -> DataFrame:
    """Disks of the cluster's hosts with total, free and reserved space in bytes and GiB."""
    d = on_hosts(disks, cluster_hosts(clusters, cluster))
    return d.select("node_host", "name", "path", "total_space", "free_space", "keep_free_space",
                    (F.col("total_space") / F.lit(GIB)).alias("total_gib"),
                    (F.col("free_space") / F.lit(GIB)).alias("free_gib"),
                    (F.col("keep_free_space") / F.lit(GIB)).alias("reserved_gib"))


def other_tables(stats: DataFrame, database: str) -> DataFrame:
    return stats.filter(F.col("database") != database).select("database", "table").distinct()


def parts_snapshot(parts: DataFrame, clusters: DataFrame, cluster: str) -> DataFrame:
    """Active first-replica parts per table: count, exact distinct partitions, rows and bytes."""
    p = _non_system(first_replica_rows(parts.filter(F.col("active") == 1), clusters, cluster))
    return p.groupBy("database", "table").agg(
        F.count(F.lit(1)).alias("active_parts"),
        F.count_distinct("partition").alias("partitions"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("bytes_on_disk").cast("bigint").alias("sum_bytes_on_disk"),
        F.max("bytes_on_disk").cast("bigint").alias("max_part_bytes_on_disk"),
    )


def merges_snapshot(merges: DataFrame) -> DataFrame:
    """Running merges per host: how many, how many parts and their compressed bytes."""
    return merges.groupBy("node_host").agg(
        F.count(F.lit(1)).alias("merges_running"),
        F.sum("num_parts").cast("bigint").alias("merging_parts"),
        F.sum("total_size_bytes_compressed").cast("bigint").alias("merging_bytes_compressed"),
    )


def mutations_snapshot(mutations: DataFrame) -> DataFrame:
    """Unfinished mutations per table, counted once per replica that has not finished."""
    m = mutations.filter(F.col("is_done") == 0)
    return m.groupBy("database", "table").agg(
        F.count(F.lit(1)).alias("mutations_running"),
        F.count(F.lit(1)).alias("mutations_not_done"),
    )


def table_census(stats: DataFrame, database: str) -> DataFrame:
    """Empty and non-empty tables of ``database``, leaving out Distributed tables."""
    s = stats.filter((F.col("database") == database) & (F.col("engine") != "Distributed"))
    return s.agg(F.count_if(F.col("total_rows") == 0).alias("empty_tables"),
                 F.count_if(F.col("total_rows") > 0).alias("nonempty_tables"))


def cluster_overview(clusters: DataFrame, nodes: DataFrame, cluster: str) -> DataFrame:
    """Hosts, shards, replicas and expected hosts of the cluster, and the machine count."""
    c = clusters.filter(F.col("cluster") == cluster).agg(
        F.count_distinct("host_name").alias("hosts"),
        F.count_distinct("shard_num").alias("shards"),
        F.max("replica_num").cast("int").alias("replicas"),
    )
    m = nodes.agg(F.count_distinct("name").alias("machines"))
    return c.crossJoin(m).select(
        "hosts", "shards", "replicas",
        F.when(F.col("replicas").isNotNull(), F.col("shards") * F.col("replicas")).cast("bigint")
        .alias("expected_hosts"),
        "machines")


def largest_tables(stats: DataFrame, database: str, n: int = 10) -> DataFrame:
    """The ``n`` largest tables of ``database`` by uncompressed bytes, Distributed included."""
    order = [F.col("uncompressed_size_bytes").desc(), F.col("table").asc()]
    top = stats.filter(F.col("database") == database).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "database", "table", "engine", "total_rows",
                         (F.col("compressed_size_bytes") / F.lit(GIB)).alias("compressed_gib"),
                         (F.col("uncompressed_size_bytes") / F.lit(GIB)).alias("uncompressed_gib"))
