"""Sources and sinks: exact round trips and hand-worked parses."""

import glob
import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from capsight.sources import exports, matrix
from capsight.sources.replicas import scan_replicas


def test_matrix_json(spark):
    d = tempfile.mkdtemp(prefix="matrix-")
    with open(os.path.join(d, "a.json"), "w") as f:
        f.write('{"status":"success","data":{"result":[{"metric":{"__name__":"m","instance":"10.0.0.1:9100"},'
                '"values":[[1704067200,"1.5"],[1704067320.5,"2"]]}]}}')
    with open(os.path.join(d, "b.json"), "w") as f:
        f.write('{"status":"success","data":{"resultType":"matrix","result":[]}}')
    got = sorted(matrix.read_matrix_json(spark, d).collect(), key=lambda r: r["ts"])
    assert len(got) == 2
    assert got[1]["ts"].replace(tzinfo=timezone.utc).timestamp() * 1000 == 1704067320500
    assert got[0]["labels"] == {"instance": "10.0.0.1:9100"} and got[1]["value"] == 2.0


def test_several_tasks_read_one_response(spark, tmp_path):
    # Label values that look like parts of a response, made up for the test.
    series = [{"metric": {"__name__": "m", "metric": '{"metric":{', "i": f"{{{i}]}}"}, "values": [[1704067200 + k, str(i)] for k in range(50)]}
              for i in range(40)]
    layouts = {"compact": (",", ":"), "spaced": None}
    for name, separators in layouts.items():
        (tmp_path / f"{name}.json").write_text(json.dumps({"status": "success", "data": {"result": series}}, separators=separators))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for name in layouts:
            got = matrix.read_matrix_json(spark, str(tmp_path / f"{name}.json")).withColumn("task", F.spark_partition_id()).collect()
            want = sorted((s["metric"]["i"], s["metric"]["metric"], float(t), float(v)) for s in series for t, v in s["values"])
            assert sorted((r["labels"]["i"], r["labels"]["metric"], r["ts"].replace(tzinfo=timezone.utc).timestamp(), r["value"]) for r in got) == want
            assert len({r["task"] for r in got}) > 1 or name == "spaced"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_exports_go_to_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 4)
    df = spark.range(10).coalesce(1)
    path = exports.write_table(df, str(tmp_path / "ids.csv"))
    assert len(glob.glob(f"{path}/*.csv")) == 3
    assert sorted(r["id"] for r in exports.read_export(spark, path, df.schema).collect()) == list(range(10))


def test_csv_export_round_trip(spark):
    # Text with commas, quotes, tabs, new lines and non-ASCII, made up for the test.
    rows = [("a", 'x,"y"\nz\t', datetime(2025, 3, 9, 1, 2, 3, 456789, tzinfo=timezone.utc), 5, None),
            ("", "", None, None, ""), (None, " lead and trail ", datetime(2025, 3, 9, tzinfo=timezone.utc), -1, "é")]
    schema = "a string, b string, t timestamp, n bigint, e string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    exports.write_table(df, path, "csv")
    back = exports.read_export(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    reordered = exports.read_export(spark, path, spark.createDataFrame([], "e string, n bigint, missing int").schema)
    assert sorted(map(tuple, reordered.collect()), key=repr) == sorted([(None, 5, None), ("", None, None), ("é", -1, None)], key=repr)


def test_per_table_files(spark):
    df = spark.createDataFrame([("db", "a/b", 1), ("db", "a_b", 2), ("db", "c", 3)], "database string, table string, x int")
    path = os.path.join(tempfile.mkdtemp(prefix="pertable-"), "out")
    got = {r["file_key"]: r["rows"] for r in exports.write_by_table(df, path).collect()}
    assert got == {"db.a_b": 2, "db.c": 1}
    assert len(glob.glob(os.path.join(path, "file_key=db.a_b", "*.csv"))) == 1


def test_statements_of_a_large_table_are_written_by_several_tasks(spark, tmp_path):
    # Half of the statements name one table.
    n = 40_000
    audit = spark.range(n, numPartitions=8).selectExpr(
        "'db' table_db", f"if(id < {n // 2}, 'hot', concat('t', id % 7)) table_tbl", "if(id % 10 > 0, 1, 0) matched", "concat('SELECT ', sha2(string(id), 256)) query_text")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200kb")
    try:
        path = exports.write_statement_logs(audit, str(tmp_path / "out"))
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(os.path.join(path, "file_key=db.hot", "outcome=matched", "*.txt"))) > 1
    back = spark.read.text(path)
    assert back.count() == n and back.distinct().count() == n
    assert back.where("file_key = 'db.hot' and outcome = 'unmatched'").count() == n // 20


def test_replica_union(spark):
    a = spark.createDataFrame([("x", 1)], "name string, v int")
    b = spark.createDataFrame([(2, "x"), (2, "x")], "v int, name string")
    c = spark.createDataFrame([("y",)], "name string")
    got = sorted(map(tuple, scan_replicas({"h1": a, "h2": b, "h3": c}).select("node_host", "name", "v").collect()),
                 key=repr)
    assert got == sorted([("h1", "x", 1), ("h2", "x", 2), ("h2", "x", 2), ("h3", "y", None)], key=repr)
