"""Catalog listings and storage snapshots against hand-worked cases."""
from capsight.operators import catalog as cat

GIB = 2**30


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def topology(spark):
    return spark.createDataFrame([("main", 1, 1, "h1"), ("main", 1, 2, "h2"), ("main", 2, 1, "h3"), ("spare", 1, 1, "h9")],
                                 "cluster string, shard_num int, replica_num int, host_name string")


def test_columns_of_all_hosts_once(spark):
    columns = spark.createDataFrame([("h1", "business", "t", "a", "Int8", "", ""), ("h2", "business", "t", "a", "Int8", "", ""),
                                     ("h3", "business", "t", "a", "Int16", "DEFAULT", "1"), ("h1", "system", "parts", "name", "String", "", "")],
                                    "node_host string, database string, table string, name string, type string, default_kind string, default_expression string")
    assert rows(cat.column_catalog(columns)) == [("business", "t", "a", "Int16", "DEFAULT", "1"), ("business", "t", "a", "Int8", "", "")]


def test_settings_that_differ_between_hosts(spark):
    settings = spark.createDataFrame([("h1", "threads", "8", 0, "d"), ("h2", "threads", "8", 0, "d"), ("h3", "threads", "16", 1, "d")],
                                     "node_host string, name string, value string, changed int, description string")
    assert rows(cat.server_settings(settings)) == [("threads", "16", 1, "d"), ("threads", "8", 0, "d")]


def test_disks_of_the_cluster(spark):
    disks = spark.createDataFrame([("h1", "default", "/d", 3 * GIB, GIB, GIB // 2), ("h2", "default", "/d", 4 * GIB, 0, 0), ("h9", "default", "/d", GIB, GIB, 0)],
                                  "node_host string, name string, path string, total_space long, free_space long, keep_free_space long")
    got = cat.storage_volumes(disks, topology(spark), "main").select("node_host", "total_gib", "free_gib", "reserved_gib")
    assert rows(got) == [("h1", 3.0, 1.0, 0.5), ("h2", 4.0, 0.0, 0.0)]


def test_active_parts_of_first_replicas(spark):
    parts = spark.createDataFrame([("h1", "business", "t", "202401", 1, 5, 50), ("h1", "business", "t", "202401", 1, 6, 60), ("h3", "business", "t", "202402", 1, 7, 10),
                                   ("h2", "business", "t", "202401", 1, 5, 50), ("h1", "business", "t", "202403", 0, 9, 90), ("h9", "business", "t", "202403", 1, 9, 90),
                                   ("h1", "system", "log", "all", 1, 9, 90)],
                                  "node_host string, database string, table string, partition string, active int, rows long, bytes_on_disk long")
    assert rows(cat.parts_snapshot(parts, topology(spark), "main")) == [("business", "t", 3, 2, 18, 120, 60)]


def test_running_merges_and_mutations(spark):
    merges = spark.createDataFrame([("h1", 3, 100), ("h1", 4, 50), ("h2", 2, 7)], "node_host string, num_parts long, total_size_bytes_compressed long")
    assert rows(cat.merges_snapshot(merges)) == [("h1", 2, 7, 150), ("h2", 1, 2, 7)]
    mutations = spark.createDataFrame([("h1", "b", "t", 0), ("h2", "b", "t", 0), ("h1", "b", "t", 1), ("h1", "b", "u", 1)], "node_host string, database string, table string, is_done int")
    assert rows(cat.mutations_snapshot(mutations)) == [("b", "t", 2, 2)]


def test_largest_and_other_tables(spark):
    stats = spark.createDataFrame([("b", "small", "MergeTree", 1, GIB, GIB), ("b", "y", "MergeTree", 2, GIB, 2 * GIB), ("b", "x", "Distributed", 0, 0, 2 * GIB), ("other", "huge", "MergeTree", 9, 9 * GIB, 9 * GIB)],
                                  "database string, table string, engine string, total_rows long, compressed_size_bytes long, uncompressed_size_bytes long")
    assert rows(cat.largest_tables(stats, "b", n=2)) == [(1, "b", "x", "Distributed", 0, 0.0, 2.0), (2, "b", "y", "MergeTree", 2, 1.0, 2.0)]
    assert rows(cat.other_tables(stats, "b")) == [("other", "huge")]
