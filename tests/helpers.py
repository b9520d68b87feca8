"""Comparison helpers shared by the tests."""

import math
import os

import duckdb

TABLES = ("query_log", "metric_samples", "storage_parts", "active_merges", "table_mutations", "cluster_nodes",
          "catalog_tables", "catalog_columns", "time_registry", "cluster_hosts", "disk_space", "server_settings")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(df_rows, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df_rows]


def assert_same(spark_rows, duck_rows, cols, tol=1e-9):
    a = sorted(rows_of(spark_rows, cols), key=repr)
    b = sorted(duck_rows, key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            v = _norm(v)
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    assert u is None and v is None, (c, x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol), (c, x, y)
            else:
                assert u == v, (c, x, y)
