"""Catalog and storage operators against hand-worked cases."""

from capsight.operators import catalog as cat
from capsight.plans import jobs


def test_ttl_cases(spark):
    rows = [("h1", "business", "a", "ReplicatedMergeTree", "MergeTree ORDER BY d TTL d + toIntervalDay(180) SETTINGS x = 1"),
            ("h1", "business", "b", "MergeTree", "MergeTree ORDER BY d TTL d + toIntervalMonth(6)"),
            ("h1", "business", "c", "MergeTree", "MergeTree ORDER BY d SETTINGS x = 1"),
            ("h1", "business", "d", "MergeTree", "MergeTree TTL d + toIntervalHour(180) SETTINGS x = 1"),
            ("h2", "business", "d", "MergeTree", "MergeTree TTL d + toIntervalHour(180) SETTINGS x = 1"),
            ("h1", "business", "l", "MergeTree", "MergeTree TTL d +\n toIntervalDay(9)\nSETTINGS x = 1"),
            ("h1", "business", "v", "View", "View"),
            ("h1", "other", "e", "MergeTree", "MergeTree TTL d + toIntervalDay(1) SETTINGS x = 1")]
    tables = spark.createDataFrame(rows, "node_host string, database string, name string, engine string, engine_full string")
    ttl = {r["table"]: r for r in cat.table_ttl(tables, "business").collect()}
    assert set(ttl) == {"a", "b", "c", "d", "l"}
    assert (ttl["l"]["ttl_expression"], ttl["l"]["ttl_value"]) == ("TTL d +\n toIntervalDay(9)\n", 9)
    assert (ttl["a"]["ttl_expression"], ttl["a"]["ttl_value"], ttl["a"]["ttl_unit"]) == ("TTL d + toIntervalDay(180) ", 180, "Day")
    assert (ttl["b"]["ttl_expression"], ttl["b"]["ttl_value"], ttl["b"]["ttl_unit"]) == ("", 6, "Month")
    assert ttl["c"]["ttl_value"] is None
    exc = sorted(r["table"] for r in cat.ttl_exceptions(cat.table_ttl(tables, "business")).collect())
    assert exc == ["b", "c", "l"]


def test_table_stats_counts_replicas_once(spark):
    clusters = spark.createDataFrame([("c1", 1, 1, "h1"), ("c1", 1, 2, "h2"), ("c2", 1, 1, "h9")],
                                     "cluster string, shard_num int, replica_num int, host_name string")
    tables = spark.createDataFrame([("h1", "business", "t", "MergeTree"), ("h2", "business", "t", "MergeTree"),
                                    ("h2", "business", "empty", "MergeTree"), ("h1", "system", "s", "Log"),
                                    ("h9", "archive", "x", "MergeTree")],
                                   "node_host string, database string, name string, engine string")
    parts = spark.createDataFrame([("h1", "business", "t", "p1", 1, 100, 10, 50), ("h2", "business", "t", "p1", 1, 100, 10, 50),
                                   ("h1", "business", "t", "p0", 0, 7, 1, 1), ("h1", "business", "gone", "p", 1, 5, 1, 1)],
                                  "node_host string, database string, table string, partition string, active int, "
                                  "rows long, bytes_on_disk long, data_uncompressed_bytes long")
    stats = {r["table"]: r for r in cat.table_stats(tables, parts, clusters, "c1").collect()}
    assert set(stats) == {"t", "empty"}
    assert (stats["t"]["total_rows"], stats["t"]["compressed_size_bytes"]) == (100, 10)
    assert stats["empty"]["total_rows"] == 0
    census = cat.table_census(cat.table_stats(tables, parts, clusters, "c1"), "business").collect()[0]
    assert (census["empty_tables"], census["nonempty_tables"]) == (1, 1)
    ov = cat.cluster_overview(clusters, spark.createDataFrame([("n1",), ("n2",)], "name string"), "c1").collect()[0]
    assert (ov["hosts"], ov["shards"], ov["replicas"], ov["expected_hosts"], ov["machines"]) == (2, 1, 2, 2, 2)
    none = cat.cluster_overview(clusters, spark.createDataFrame([("n1",)], "name string"), "nope").collect()[0]
    assert (none["hosts"], none["shards"], none["replicas"], none["expected_hosts"]) == (0, 0, None, None)


def test_views_one_line(spark):
    tables = spark.createDataFrame([("h", "business", "v", "View", "CREATE VIEW v\r\n\tAS  SELECT 1\n")],
                                   "node_host string, database string, name string, engine string, create_table_query string")
    r = cat.view_definitions(tables).collect()[0]
    assert r["create_table_query_one_line"] == "CREATE VIEW v AS  SELECT 1 "


def test_build_options_of_all_hosts(spark, tmp_path):
    rows = [("h1", "VERSION", "24.3.1"), ("h2", "VERSION", "24.3.1"), ("h3", "VERSION", "24.3.2"), ("h1", "FLAGS", ' -O2 "a", b '), ("h2", "EMPTY", "")]
    spark.createDataFrame(rows, "node_host string, name string, value string").write.parquet(str(tmp_path / "build_options.parquet"))
    got = jobs.build_options(spark, str(tmp_path))
    assert got.columns == ["name", "value"]
    assert sorted(map(tuple, got.collect())) == sorted({row[1:] for row in rows})
