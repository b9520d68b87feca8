"""Servers side by side, and preparing a new system, against hand-worked cases. All rows are made up."""

from datetime import datetime, timedelta, timezone
from urllib.parse import quote

import pytest

from capsight.config import ProfileConfig
from capsight.operators import landing, moving, servers
from capsight.operators.querylog import query_shape_changes
from tests.test_querylog import log_rows

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
CFG = ProfileConfig(as_of=AS_OF, cluster="c")
TABLES = "node_host string, database string, name string, engine string, engine_full string, create_table_query string"
COLUMNS = "node_host string, database string, table string, name string, type string, default_kind string, default_expression string, position int"


def topology(spark):
    return spark.createDataFrame([("c", 1, 1, "h1"), ("c", 1, 2, "h2"), ("c", 2, 1, "h3"), ("other", 1, 1, "h9")], "cluster string, shard_num int, replica_num int, host_name string")


def test_servers_side_by_side(spark):
    def listing(rows, schema):
        return spark.createDataFrame(rows, "node_host string, " + schema)

    got = servers.server_inventory(
        topology(spark), listing([("h1", "VERSION_DESCRIBE", "v1"), ("h1", "OTHER", "x"), ("h9", "VERSION_DESCRIBE", "v9")], "name string, value string"),
        listing([("h1", 10, 4), ("h1", 5, 1), ("h3", 0, 0)], "total_space long, free_space long"),
        listing([("h1", 1, 7), ("h1", 1, 8), ("h1", 0, 99), ("h2", 1, 7)], "active int, bytes_on_disk long"),
        spark.createDataFrame([("h2",), ("h2",)], "node_host string"),
        listing([("h1", 0), ("h1", 1)], "is_done int"), "c")
    assert sorted(map(tuple, got.collect())) == [(1, 1, "h1", "v1", 15, 5, 2, 15, 0, 1), (1, 2, "h2", None, 0, 0, 1, 7, 2, 0), (2, 1, "h3", None, 0, 0, 0, 0, 0, 0)]


def test_where_hosts_disagree(spark):
    tables = [(h, "d", "same", "Log", "Log", "") for h in ("h1", "h2", "h3")] + [("h1", "d", "t", "Log", "Log", ""), ("h3", "d", "t", "Log", "Log ", ""), ("h9", "d", "far", "Log", "Log", ""), ("h1", "system", "s", "Log", "Log", "")]
    columns = [("h1", "d", "t", "a", "Int8", "", "", 1), ("h3", "d", "t", "a", "Int8", "", "", 1), ("h3", "d", "t", "b", "Int8", "DEFAULT", "1", 2)]
    named = "node_host string, name string, value string"
    settings = spark.createDataFrame([("h1", "x", ""), ("h2", "x", "")], named)
    options = spark.createDataFrame([(h, "o", "1") for h in ("h1", "h2", "h3")], named)
    got = servers.host_differences(topology(spark), spark.createDataFrame(tables, TABLES), spark.createDataFrame(columns, COLUMNS), settings, options, "c")
    assert sorted(map(tuple, got.collect()), key=repr) == [
        ("column", "d.t.b", "Int8|DEFAULT|1", ["h3"]), ("column", "d.t.b", None, ["h1"]), ("setting", "x", "", ["h1", "h2"]), ("setting", "x", None, ["h3"]),
        ("table", "d.t", "Log ", ["h3"]), ("table", "d.t", "Log", ["h1"]), ("table", "d.t", None, ["h2"])]


@pytest.mark.parametrize("source, target", [
    ("Array(Nullable(UInt8))", "array<smallint>"), ("Map(LowCardinality(String), Array(Map(Int64, UInt64)))", "map<string,array<map<bigint,decimal(20,0)>>>"),
    ("DateTime64(3, 'UTC')", "timestamp"), ("DateTime", "timestamp"), ("Nullable(Decimal(38, 4))", "decimal(38,4)"), ("Decimal(39, 4)", "string"),
    ("Array(Enum8('a, (b' = 1, 'it\\'s)' = 2))", "array<string>"), ("Tuple(Int8, Int8)", "string"), ("FixedString(4)", "string"), ("UUID", "string"), ("int8", "string"), ("", "string"),
])
def test_lake_types(source, target):
    assert landing.lake_type(source) == target


def test_empty_tables_in_the_lake(spark, tmp_path):
    tables = [("h1", "d", "t/1", "ReplicatedMergeTree", "", ""), ("h1", "d", "v", "View", "", ""), ("h9", "d", "far", "MergeTree", "", "")]
    columns = [("h2", "d", "t/1", "a", "Int64", "", "", 2), ("h1", "d", "t/1", "a", "Int8", "", "", 2), ("h2", "d", "t/1", "A", "Array(String)", "", "", 2), ("h1", "d", "t/1", "odd `name`", "Date", "", "", 1),
               ("h1", "d", "t/1", "alias", "Int8", "ALIAS", "a", 0), ("h1", "d", "v", "a", "Int8", "", "", 1), ("h9", "d", "t/1", "far", "Int8", "", "", 1)]
    got = landing.target_columns(spark.createDataFrame(columns, COLUMNS), spark.createDataFrame(tables, TABLES), topology(spark), "c", "d")
    assert sorted(map(tuple, got.collect())) == [("t/1", 1, "odd `name`", "Date", "date"), ("t/1", 2, "A", "Array(String)", "array<string>"), ("t/1", 3, "a", "Int8", "tinyint")]
    landing.create_tables(got, str(tmp_path), "d")
    assert [p.name for p in tmp_path.iterdir()] == [quote("d.t/1", safe="")]
    spark.conf.set("spark.sql.caseSensitive", "true")
    table = spark.read.parquet(str(tmp_path / quote("d.t/1", safe="")))
    spark.conf.set("spark.sql.caseSensitive", "false")
    assert table.dtypes == [("odd `name`", "date"), ("A", "array<string>"), ("a", "tinyint")]


def test_order_of_creation(spark):
    def view(name, query):
        return ("h1", "d", name, "View", "", f"CREATE VIEW d.{name} AS {query}")

    rows = [("h1", "d", "t", "MergeTree", "MergeTree", "CREATE TABLE d.t"), ("h2", "d", "t_all", "Distributed", "Distributed('c', 'd', 't', rand())", "CREATE TABLE d.t_all"),
            view("over", "SELECT x FROM `d`.\"t_all\" JOIN d.t.x"), view("quoted", "SELECT 'it''s d.t' || 'd.t_all'"), view("longer", "SELECT 1 FROM d.t2, xd.t, a.d.t, D.t"),
            view("dashed", "SELECT 1 FROM d.with-dash"), ("h1", "d", "with-dash", "Log", "Log", ""), view("undashed", "SELECT 1 FROM d.with-dashes"),
            view("loop", "SELECT 1 FROM d.pool"), view("pool", "SELECT 1 FROM d.loop"), view("behind", "SELECT 1 FROM d.pool, d.t"),
            ("h9", "d", "far", "Log", "Log", ""), ("h1", "system", "s", "Log", "Log", "")]
    got = {r["name"]: (r["needs"], r["step"]) for r in landing.creation_order(spark.createDataFrame(rows, TABLES), topology(spark), "c").collect()}
    assert got == {"t": ([], 1), "t_all": (["d.t"], 2), "over": (["d.t", "d.t_all"], 3), "quoted": ([], 1), "longer": ([], 1), "with-dash": ([], 1), "dashed": (["d.with-dash"], 2),
                   "undashed": ([], 1), "loop": (["d.pool"], None), "pool": (["d.loop"], None), "behind": (["d.pool", "d.t"], None)}


def test_tables_used_together(spark):
    tables = [("h1", "business", n, "MergeTree", "MergeTree", "") for n in "xyz"] + [("h9", "business", "x_all", "Distributed", "Distributed('c', 'business', 'x', rand())", ""), ("h1", "business", "v", "View", "", "")]
    late = AS_OF - timedelta(hours=1)
    log = [dict(query_id="1", tables=["business.x", "y", "z"]), dict(query_id="2", tables=["business.x", "x_all", "v"]), dict(query_id="3", query_kind="Insert", tables=["x_all", "business.y"], event_time=late)]
    got = moving.tables_used_together(log_rows(spark, log), spark.createDataFrame(tables, TABLES), topology(spark), CFG).collect()
    assert sorted((r["table_a"], r["table_b"], r["queries"], round(r["share_a"], 3), r["share_b"]) for r in got) == [("x", "y", 2, 0.667, 1), ("x", "z", 1, 0.333, 1), ("y", "z", 1, 0.5, 1)]
    assert {r["last_used"].astimezone(timezone.utc) for r in got if r["queries"] == 2} == {late}


def test_changes_of_query_shapes(spark):
    day = timedelta(days=1)

    def runs(query, *found):
        return [dict(query_id=f"{query}{i}", query=query, event_time=AS_OF - days * day, query_duration_ms=ms) for i, (days, ms) in enumerate(found)]

    rows = runs("SELECT 1", (2, 10), (3, 20), (1, 30), (0, 30)) + runs("SELECT a", (7, 0), (0.5, 5)) + runs("SELECT A", (1.001, 4)) + runs("SELECT b", (7.001, 4))
    got = {r["normalized_query"]: tuple(r)[1:] for r in query_shape_changes(log_rows(spark, rows), CFG).collect()}
    assert got == {"SELECT ?": (2, 2, pytest.approx(19.5), 30, pytest.approx(30 / 19.5)), "SELECT a": (1, 1, 0, 5, None), "SELECT A": (1, 0, 4, None, None)}
