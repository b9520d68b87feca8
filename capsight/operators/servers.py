"""The cluster's servers side by side, and where they disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import SYSTEM_DATABASES
from capsight.operators.catalog import cluster_hosts, on_hosts

#: Build option that holds the server's version.
VERSION_OPTION = "VERSION_DESCRIBE"


def server_inventory(clusters: DataFrame, options: DataFrame, disks: DataFrame, parts: DataFrame, merges: DataFrame, mutations: DataFrame, cluster: str) -> DataFrame:
    """Version, disk space, stored data and pending work of each server, one row per place in the cluster.

    Every replica reports its own copy of the data.  A server that a listing lacks gets
    zeros, and no version if it reports none.
    """
    def per_host(rows: DataFrame, **measures: Column) -> DataFrame:
        return rows.groupBy(F.col("node_host").alias("host_name")).agg(*(m.alias(name) for name, m in measures.items()))

    servers = clusters.where(F.col("cluster") == cluster).select("shard_num", "replica_num", "host_name")
    listings = [
        per_host(options.where(F.col("name") == VERSION_OPTION), version=F.max("value")),
        per_host(disks, disk_total_bytes=F.sum("total_space"), disk_free_bytes=F.sum("free_space")),
        per_host(parts.where(F.col("active") == 1), active_parts=F.count("*"), data_bytes=F.sum("bytes_on_disk")),
        per_host(merges, merges_running=F.count("*")),
        per_host(mutations.where(F.col("is_done") == 0), mutations_not_done=F.count("*")),
    ]
    for listing in listings:
        servers = servers.join(listing, "host_name", "left")
    counts = ["disk_total_bytes", "disk_free_bytes", "active_parts", "data_bytes", "merges_running", "mutations_not_done"]
    return servers.fillna(0, counts).select("shard_num", "replica_num", "host_name", "version", *counts)


def host_differences(clusters: DataFrame, tables: DataFrame, columns: DataFrame, settings: DataFrame, options: DataFrame, cluster: str) -> DataFrame:
    """Tables, columns, settings and build options that aren't defined alike on all hosts, with the hosts of each definition.

    A null definition stands for the hosts that lack the item.  A column can only be lacking
    where its table has columns at all, so a missing table isn't reported again by column.
    """
    hosts = cluster_hosts(clusters, cluster)

    def items(kind: str, rows: DataFrame, item: Column, definition: Column, table: Column = F.lit("")) -> DataFrame:
        if "database" in rows.columns:
            rows = rows.where(~F.col("database").isin(*SYSTEM_DATABASES))
        return on_hosts(rows, hosts).select(F.lit(kind).alias("kind"), table.alias("table"), item.alias("item"), F.col("node_host").alias("host_name"), definition.alias("definition"))

    table = F.concat_ws(".", "database", "table")
    listed_columns = items("column", columns, F.concat_ws(".", table, "name"), F.concat_ws("|", "type", "default_kind", "default_expression"), table)
    listed = (items("table", tables, F.concat_ws(".", "database", "name"), F.col("engine_full"))
              .unionByName(items("setting", settings, F.col("name"), F.col("value")))
              .unionByName(items("build_option", options, F.col("name"), F.col("value"))).unionByName(listed_columns)).distinct()

    expected = hosts.select(F.explode(F.array(*map(F.lit, ("table", "setting", "build_option")))).alias("kind"), F.lit("").alias("table"), "host_name")
    expected = expected.unionByName(listed_columns.select("kind", "table", "host_name").distinct())
    everywhere = listed.select("kind", "table", "item").distinct().join(expected, ["kind", "table"])
    found = everywhere.join(listed, ["kind", "table", "item", "host_name"], "left")
    found = found.groupBy("kind", "item", "definition").agg(F.sort_array(F.collect_set("host_name")).alias("hosts"))
    found = found.withColumn("definitions", F.count("*").over(Window.partitionBy("kind", "item")))
    return found.where("definitions > 1").select("kind", "item", "definition", "hosts")
