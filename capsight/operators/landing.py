"""Preparing a new system for the profiled tables: translated empty tables, and the order of creating everything."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.operators.catalog import _non_system, cluster_hosts, on_hosts
from capsight.session import materialize

#: Lake types of the server's plain types; types not named here are kept as text.
PLAIN_TYPES = {
    "Int8": "tinyint", "Int16": "smallint", "Int32": "int", "Int64": "bigint",
    "UInt8": "smallint", "UInt16": "int", "UInt32": "bigint", "UInt64": "decimal(20,0)",
    "Float32": "float", "Float64": "double", "Bool": "boolean",
    "Date": "date", "Date32": "date", "DateTime": "timestamp", "DateTime64": "timestamp",
}
_QUOTED_OR_MARK = re.compile(r"'(?:[^'\\]|\\.)*'|[(),]", re.DOTALL)


def _arguments(text: str) -> list[str]:
    """``text`` cut at its commas outside brackets and quotes."""
    cuts, depth = [-1], 0
    for found in _QUOTED_OR_MARK.finditer(text):
        depth += {"(": 1, ")": -1}.get(found[0], 0)
        if found[0] == "," and not depth:
            cuts.append(found.start())
    return [text[a + 1:b].strip() for a, b in zip(cuts, [*cuts[1:], len(text)])]


def lake_type(source: str) -> str:
    """The lake's type for a column type of the server; wrappers that only add nulls or a dictionary fall away."""
    name, bracket, rest = source.strip().partition("(")
    arguments = _arguments(rest[:-1]) if bracket else []
    match name, arguments:
        case "Nullable" | "LowCardinality", [inner]:
            return lake_type(inner)
        case "Array", [inner]:
            return f"array<{lake_type(inner)}>"
        case "Map", [key, value]:
            return f"map<{lake_type(key)},{lake_type(value)}>"
        case "Decimal", [precision, scale] if int(precision) <= 38:
            return f"decimal({int(precision)},{int(scale)})"
        case "DateTime" | "DateTime64", _:
            return "timestamp"
    return "string" if arguments else PLAIN_TYPES.get(name, "string")


def target_columns(columns: DataFrame, tables: DataFrame, clusters: DataFrame, cluster: str, database: str) -> DataFrame:
    """Columns of the lake table for each MergeTree table of ``database``, in order.

    Where hosts define a column differently, the alphabetically first host counts.  Alias
    columns store nothing and are left out.
    """
    hosts = cluster_hosts(clusters, cluster)
    stored = on_hosts(tables, hosts).where((F.col("database") == database) & F.col("engine").endswith("MergeTree")).select(F.col("name").alias("table")).distinct()
    listed = on_hosts(columns, hosts).where(F.col("database") == database).join(stored, "table", "left_semi")
    chosen = listed.groupBy(F.col("table").alias("table_name"), F.col("name").alias("column_name")).agg(
        F.min_by(F.struct("position", "type", "default_kind"), "node_host").alias("first"))
    place = F.row_number().over(Window.partitionBy("table_name").orderBy("first.position", "column_name"))
    return chosen.where(~F.col("first.default_kind").eqNullSafe("ALIAS")).select(
        "table_name", place.alias("ordinal"), "column_name", F.col("first.type").alias("source_type"),
        F.udf(lake_type, "string", useArrow=False)("first.type").alias("target_type"))


def create_tables(columns: DataFrame, folder: str, database: str) -> None:
    """An empty Parquet table ``folder/<database>.<table>`` for each table that ``columns`` describes.

    Special characters of a table's name are percent-encoded.  Names that differ only in
    case are different columns.
    """
    spark = columns.sparkSession
    described = columns.groupBy("table_name").agg(F.array_sort(F.collect_list(F.struct("ordinal", "column_name", "target_type"))).alias("fields"))
    tables = described.collect()
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")

    def create(table: str, fields: list) -> None:
        empty = spark.range(0).limit(0).select(*(F.lit(None).cast(kind).alias(name) for _, name, kind in fields))
        empty.write.parquet(f"{folder}/{quote(f'{database}.{table}', safe='')}")

    try:
        with ThreadPoolExecutor(8) as at_once:
            list(at_once.map(lambda row: create(*row), tables))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


#: What names consist of, unless they are quoted.
NAME_RUN = r"[\p{L}\p{N}_.]"
DISTRIBUTED_OVER = r"^Distributed\('[^']*', '([^']*)', '([^']*)'"


def direct_needs(tables: DataFrame) -> DataFrame:
    """(object, need), both (database, name): what each table or view is built on.

    That is the table behind a Distributed one, and every listed object that a definition
    names outside quoted text.
    """
    name = F.struct("database", "name")
    listed = tables.select(name.alias("object"), "engine_full", F.translate(F.regexp_replace("create_table_query", "'[^']*+'", "'"), '`"', "").alias("definition")).distinct()
    behind = listed.select("object", F.struct(*(F.regexp_extract("engine_full", DISTRIBUTED_OVER, i).alias(part) for i, part in ((1, "database"), (2, "name")))).alias("need"))
    known = tables.select(name.alias("need")).distinct()

    # A definition is cut into runs of name characters, and each run may start with a name that ends at one of its dots.
    parts = F.split("run", r"\.")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    runs = listed.withColumn("run", F.explode(F.array_distinct(F.regexp_extract_all("definition", F.lit(f"{NAME_RUN}++"), F.lit(0)))))
    full = F.concat_ws(".", "need.database", "need.name")
    names = known.select("need", full.alias("full"), F.regexp_extract(full, f"^{NAME_RUN}*", 0).alias("start"))
    named = runs.withColumn("start", F.explode(starts)).join(names, "start")
    # Names with other characters go on after the run.
    whole = F.concat(F.lit(rf"(?<!{NAME_RUN})\Q"), "full", F.lit(r"\E(?![\p{L}\p{N}_])"))
    named = named.where((F.col("full") == F.col("start")) | F.regexp_like("definition", whole))
    needs = behind.join(known, "need", "left_semi").unionByName(named.select("object", "need"))
    return needs.where("object <> need").distinct()


def creation_order(tables: DataFrame, clusters: DataFrame, cluster: str) -> DataFrame:
    """Each table and view with what it needs directly and the step at which it can be created.

    Objects of step 1 need nothing; the others come one step after the last thing they need.
    Objects in a cycle, and those that need them, have no step.
    """
    listed = _non_system(on_hosts(tables, cluster_hosts(clusters, cluster)))
    objects = listed.select(F.struct("database", "name").alias("object")).distinct()
    needs = open_needs = materialize(direct_needs(listed))
    steps, step, size = objects.withColumn("step", F.lit(1)), 1, needs.count()
    while size:
        # Whatever still needs something waits for another step; needs that wait for nothing are met.
        waiting, step = open_needs.select("object").distinct(), step + 1
        open_needs = materialize(open_needs.join(waiting.withColumnRenamed("object", "need"), "need", "left_semi"))
        size, before = open_needs.count(), size
        stuck = size == before
        steps = steps.unionByName(waiting.withColumn("step", F.lit(None if stuck else step).cast("int")))
        if stuck:
            break
    steps = steps.groupBy("object").agg(F.when(F.count("step") == F.count("*"), F.max("step")).alias("step"))
    lists = needs.groupBy("object").agg(F.sort_array(F.collect_set(F.concat_ws(".", "need.database", "need.name"))).alias("needs"))
    return steps.join(lists, "object", "left").select("object.*", F.coalesce("needs", F.array().cast("array<string>")).alias("needs"), "step")
