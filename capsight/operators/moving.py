"""What a move of the profiled tables must know: missing copies, history to take along, order, room left.

Part listings and the query log are summed before they meet the catalog and the topology,
which are small listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import ALL_TABLES, SYSTEM_DATABASES, ProfileConfig
from capsight.functions.columns import micros, series_key
from capsight.operators.catalog import cluster_hosts, first_replica_rows, on_hosts, table_stats
from capsight.operators.profiles import PSEUDO_FS_MOUNTS, fstype_not_in
from capsight.operators.querylog import scope_log
from capsight.operators.sizing import broadcast_if_small
from capsight.operators.timerange import range_day_estimates, range_distribution
from capsight.session import materialize

DAY_US = 86_400_000_000


def replica_gaps(parts: DataFrame, clusters: DataFrame, cluster: str) -> DataFrame:
    """Per replica and table, the active parts of its shard that it lacks.

    A part is known by database, table and name within its shard.  An inactive row doesn't
    count as a copy.  Rows and bytes of a part are the largest that a replica states.
    """
    replicas = clusters.where(F.col("cluster") == cluster).select("shard_num", "replica_num", "host_name").distinct()
    held = parts.where((F.col("active") == 1) & ~F.col("database").isin(*SYSTEM_DATABASES))
    held = held.join(broadcast_if_small(replicas), held["node_host"] == replicas["host_name"])
    copies = held.groupBy("shard_num", "database", "table", "name").agg(
        F.collect_set("replica_num").alias("present"), F.max("rows").alias("rows"), F.max("bytes_on_disk").alias("bytes"))
    expected = replicas.groupBy("shard_num").agg(F.collect_list(F.struct("replica_num", "host_name")).alias("expected"))
    lacking = F.filter("expected", lambda replica: ~F.array_contains("present", replica["replica_num"]))
    missing = copies.join(broadcast_if_small(expected), "shard_num").select("shard_num", "database", "table", "rows", "bytes", F.inline(lacking))
    return missing.groupBy("shard_num", "replica_num", "host_name", "database", "table").agg(
        F.count("*").alias("missing_parts"), F.sum("rows").alias("missing_rows"), F.sum("bytes").alias("missing_bytes"))


def partition_end(partition: Column) -> Column:
    """The day after a partition's last one, for partitions by month (YYYYMM) or day (YYYY-MM-DD); null for any other text."""
    month = F.when(partition.rlike(r"^\d{6}\z"), F.add_months(F.try_to_date(partition, "yyyyMM"), 1))
    day = F.when(partition.rlike(r"^\d{4}-\d\d-\d\d\z"), F.date_add(F.try_to_date(partition, "yyyy-MM-dd"), 1))
    return F.coalesce(month, day)


def history_to_move(log: DataFrame, registry: DataFrame, parts: DataFrame, clusters: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Partitions and bytes of each table, and those of them that 99 % of its queries can reach.

    A partition is needed when it ends later than the needed days before ``as_of``, or when
    its name tells no date.  Tables that no query with a time range reads need 0 days.
    """
    reach = range_distribution(range_day_estimates(log, registry, cfg)).where(F.col("table_name") != ALL_TABLES)
    reach = reach.groupBy("table_name").agg(F.max("p99_days").alias("needed_days"))
    stored = first_replica_rows(parts.where((F.col("active") == 1) & (F.col("database") == cfg.database)), clusters, cfg.cluster)
    sizes = stored.groupBy(F.col("table").alias("table_name"), "partition").agg(F.sum("bytes_on_disk").alias("bytes"))
    sizes = sizes.join(reach, "table_name", "left").withColumn("needed_days", F.coalesce("needed_days", F.lit(0).cast("decimal(9,2)")))
    # Days have two decimals, so hundredths of a day are whole.
    cut_off = F.lit(cfg.as_of_us) - (F.col("needed_days") * 100).cast("long") * (DAY_US // 100)
    needed = F.coalesce(F.unix_date(partition_end(F.col("partition"))).cast("long") * DAY_US > cut_off, F.lit(True))
    return sizes.groupBy("table_name").agg(
        F.first("needed_days").alias("needed_days"), F.count("*").alias("partitions"), F.count_if(needed).alias("needed_partitions"),
        F.sum("bytes").alias("total_bytes"), F.coalesce(F.sum(F.when(needed, F.col("bytes"))), F.lit(0)).alias("needed_bytes"))


def read_names(tables: DataFrame, database: str) -> DataFrame:
    """(entry, table_name): what a query log may call each table of ``database``, directly or through a Distributed table."""
    own = tables.where(F.col("database") == database)
    target = F.regexp_extract("engine_full", rf"^Distributed\('[^']*', '{database}', '([^']*)'", 1)
    names = own.select("name", F.col("name").alias("table_name")).unionByName(own.select("name", target.alias("table_name")).where("table_name <> ''"))
    return names.select(F.explode(F.array("name", F.concat(F.lit(f"{database}."), "name"))).alias("entry"), "table_name").distinct()


def migration_order(log: DataFrame, tables: DataFrame, parts: DataFrame, clusters: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Size and last week's use of every MergeTree table, ranked by size and by reads from the smallest.

    A query counts once for each table it names, however often it names it.  Equal tables
    share the lowest rank, and the ranks after them are skipped.
    """
    stats = table_stats(tables, parts, clusters, cfg.cluster).where((F.col("database") == cfg.database) & F.col("engine").endswith("MergeTree"))
    stats = stats.groupBy(F.col("table").alias("table_name")).agg(F.max("total_rows").alias("total_rows"), F.max("compressed_size_bytes").alias("size_bytes"))

    # Queries that name the same tables are summed first: there are few such lists in a large log.
    lists = scope_log(log, cfg).groupBy("query_kind", F.array_sort(F.array_distinct("tables")).alias("entries")).agg(
        F.count("*").alias("queries"), F.max("event_time").alias("last"), F.sum("written_rows").alias("written"))
    named = lists.withColumn("entry", F.explode("entries")).join(broadcast_if_small(read_names(tables, cfg.database)), "entry")
    named = named.dropDuplicates(["query_kind", "entries", "table_name"])
    read, written = F.col("query_kind") == "Select", F.col("query_kind") == "Insert"
    use = named.groupBy("table_name").agg(
        F.sum(F.when(read, F.col("queries"))).alias("reads"), F.max(F.when(read, F.col("last"))).alias("last_read"),
        F.sum(F.when(written, F.col("queries"))).alias("writes"), F.sum(F.when(written, F.col("written"))).alias("written_rows"))
    ranked = stats.join(use, "table_name", "left").fillna(0, ["reads", "writes", "written_rows"])
    return ranked.select("table_name", "total_rows", "size_bytes", "reads", "last_read", "writes", "written_rows",
                         F.rank().over(Window.orderBy("size_bytes")).alias("size_rank"), F.rank().over(Window.orderBy("reads")).alias("read_rank"))


def tables_used_together(log: DataFrame, tables: DataFrame, clusters: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """How many queries use two MergeTree tables at once, and which share of each table's queries that is.

    A query uses a table however it names it, as in :func:`migration_order`.
    """
    stored = on_hosts(tables, cluster_hosts(clusters, cfg.cluster)).where((F.col("database") == cfg.database) & F.col("engine").endswith("MergeTree"))
    names = read_names(tables, cfg.database).join(stored.select(F.col("name").alias("table_name")), "table_name", "left_semi")

    # A large log has few different lists of tables, so they are summed before names are looked up.
    lists = scope_log(log, cfg).groupBy(F.array_sort(F.array_distinct("tables")).alias("entries")).agg(F.count("*").alias("queries"), F.max("event_time").alias("last"))
    named = lists.withColumn("entry", F.explode("entries")).join(broadcast_if_small(names), "entry")
    used = named.groupBy("entries").agg(F.sort_array(F.collect_set("table_name")).alias("used"), F.first("queries").alias("queries"), F.first("last").alias("last"))
    used = materialize(used.groupBy("used").agg(F.sum("queries").alias("queries"), F.max("last").alias("last")))

    alone = used.select(F.explode("used").alias("table"), "queries").groupBy("table").agg(F.sum("queries").alias("uses"))
    pairs = used.withColumn("table_a", F.explode("used")).withColumn("table_b", F.explode(F.filter("used", lambda t: t > F.col("table_a"))))
    pairs = pairs.groupBy("table_a", "table_b").agg(F.sum("queries").alias("queries"), F.max("last").alias("last_used"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("table").alias(f"table_{side}"), F.col("uses").alias(f"uses_{side}")), f"table_{side}")
    return pairs.select("table_a", "table_b", "queries", (F.col("queries") / F.col("uses_a")).alias("share_a"), (F.col("queries") / F.col("uses_b")).alias("share_b"), "last_used")


def disk_full_forecast(samples: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """When each filesystem runs full if free space goes on changing as in the lookback.

    The change is the slope of the least-squares line through all samples, null for a
    single one; its sums merge across tasks, and time is counted from ``as_of`` to keep
    them precise.  days_left is null unless free space shrinks.
    """
    lookback = micros("ts").between(cfg.as_of_us - cfg.history_us, cfg.as_of_us)
    free = samples.where((F.col("metric") == "node_filesystem_avail_bytes") & lookback & fstype_not_in(PSEUDO_FS_MOUNTS) & ~F.isnan("value"))
    free = free.groupBy(series_key("labels").alias("series"), "ts").agg(F.max("value").alias("value"))
    days = (micros("ts") - cfg.as_of_us) / DAY_US
    lines = free.groupBy("series").agg(
        F.count("*").alias("samples"), F.max_by("value", "ts").alias("available_bytes"), F.regr_slope("value", days).alias("change_per_day"))
    return lines.select(F.map_from_entries("series").alias("labels"), "samples", "available_bytes", "change_per_day",
                        F.when(F.col("change_per_day") < 0, F.col("available_bytes") / -F.col("change_per_day")).alias("days_left"))
