"""Declared schemas of the input tables and a typed Parquet reader.

Reading with an explicit schema enforces the declared types, skips schema
inference, and lets the scan prune columns and push filters down.  A column
missing from older exports comes back as null and is absorbed by the
conforming step of each operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


QUERY_LOG = _schema(
    ("query_id", S), ("node_host", S), ("event_date", DT), ("event_time", TS), ("type", S),
    ("is_initial_query", I), ("query_kind", S), ("databases", T.ArrayType(S)),
    ("tables", T.ArrayType(S)), ("query", S), ("user", S), ("initial_user", S),
    ("query_duration_ms", L), ("read_rows", L), ("read_bytes", L), ("written_rows", L),
    ("written_bytes", L), ("result_rows", L), ("memory_usage", L), ("exception_code", I),
    ("exception", S),
)

METRIC_SAMPLES = _schema(("metric", S), ("labels", T.MapType(S, S)), ("ts", TS), ("value", D))

STORAGE_PARTS = _schema(
    ("node_host", S), ("database", S), ("table", S), ("partition", S), ("name", S), ("active", I),
    ("rows", L), ("bytes_on_disk", L), ("data_compressed_bytes", L), ("data_uncompressed_bytes", L),
    ("modification_time", TS),
)

ACTIVE_MERGES = _schema(
    ("node_host", S), ("database", S), ("table", S), ("elapsed", D), ("progress", D), ("num_parts", L),
    ("total_size_bytes_compressed", L), ("result_part_name", S), ("is_mutation", I), ("merge_type", S),
)

TABLE_MUTATIONS = _schema(
    ("node_host", S), ("database", S), ("table", S), ("mutation_id", S), ("command", S),
    ("create_time", TS), ("is_done", I), ("parts_to_do", L), ("latest_fail_reason", S),
)

DEVICE_MAP = T.ArrayType(T.StructType([T.StructField("mapper_name", S), T.StructField("device", S)]))

CLUSTER_NODES = _schema(
    ("name", S), ("internal_ip", S), ("os_image", S), ("kernel_version", S), ("cpu_capacity", S),
    ("memory_capacity", S), ("cpu_allocatable", S), ("memory_allocatable", S),
    ("creation_timestamp", S), ("description", S), ("device_map", DEVICE_MAP),
)

CATALOG_TABLES = _schema(
    ("node_host", S), ("database", S), ("name", S), ("uuid", S), ("engine", S), ("engine_full", S),
    ("create_table_query", S), ("metadata_modification_time", TS),
)

CATALOG_COLUMNS = _schema(
    ("node_host", S), ("database", S), ("table", S), ("name", S), ("type", S), ("default_kind", S),
    ("default_expression", S), ("position", I),
)

TIME_REGISTRY = _schema(
    ("database", S), ("table", S), ("time_column", S), ("time_type", S), ("time_format", S),
    ("query_time_column", S), ("position", I),
)

CLUSTER_HOSTS = _schema(
    ("cluster", S), ("shard_num", I), ("replica_num", I), ("host_name", S), ("host_address", S), ("port", I),
)

DISK_SPACE = _schema(
    ("node_host", S), ("name", S), ("path", S), ("total_space", L), ("free_space", L),
    ("keep_free_space", L), ("type", S),
)

BUILD_OPTIONS = _schema(("node_host", S), ("name", S), ("value", S))
SERVER_SETTINGS = _schema(
    ("node_host", S), ("name", S), ("value", S), ("changed", I), ("description", S), ("type", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "query_log": QUERY_LOG,
    "metric_samples": METRIC_SAMPLES,
    "storage_parts": STORAGE_PARTS,
    "active_merges": ACTIVE_MERGES,
    "table_mutations": TABLE_MUTATIONS,
    "cluster_nodes": CLUSTER_NODES,
    "catalog_tables": CATALOG_TABLES,
    "catalog_columns": CATALOG_COLUMNS,
    "time_registry": TIME_REGISTRY,
    "cluster_hosts": CLUSTER_HOSTS,
    "disk_space": DISK_SPACE,
    "server_settings": SERVER_SETTINGS,
    "build_options": BUILD_OPTIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of a table under an input folder: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}
