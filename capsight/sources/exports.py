"""Headed text exports: CSV/TSV writers and a typed, name-matched reader.

Exports quote fields with ``"`` and double inner quotes, write nulls as
``\\N`` and empty strings as ``""``, and keep leading and trailing white
space, so a write followed by :func:`read_export` loses nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"
# Characters allowed in a per-table file key; anything else becomes '_'.
UNSAFE_KEY_CHARS = r"[^A-Za-z0-9._-]"
# Text form of timestamps in exports (always UTC).
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# A file whose fields span lines is read by one task, so large exports go to several files.
ROWS_PER_FILE = 100_000


def _csv_writer(df: DataFrame, sep: str):
    return (df.write.mode("overwrite")
            .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("nullValue", NULL_TEXT).option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_TEXT + "XXX").option("maxRecordsPerFile", ROWS_PER_FILE))


def _render_times(df: DataFrame) -> DataFrame:
    """Timestamps as UTC text, independent of the session time zone."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            utc = F.to_utc_timestamp(F.col(f.name), F.current_timezone())
            out.append(F.date_format(utc, TIMESTAMP_TEXT).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_table(df: DataFrame, path: str, fmt: str = "csv", order_by: Sequence[Column | str] | None = None) -> str:
    """Write a result as headed CSV or TSV, or as Parquet. Returns ``path``.

    ``order_by`` is applied only here, at the sink: results stay unsorted
    while they are composed.
    """
    out = df.orderBy(*order_by) if order_by else df
    if fmt == "parquet":
        out.write.mode("overwrite").parquet(path)
    elif fmt in ("csv", "tsv"):
        _csv_writer(_render_times(out), "," if fmt == "csv" else "\t").csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def _from_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.concat(c, F.lit("Z")).try_cast("timestamp")
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, dtype)
    return c.try_cast(dtype)


def read_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Typed scan of a headed CSV or TSV export.

    Columns match the header by name in any order; ``\\N`` is null, a
    quoted empty field is ''; each value is cast to the declared type and a
    value that does not cast becomes null.  Declared columns missing from
    the file come back as null.  Quoted fields may span lines.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("nullValue", NULL_TEXT).option("mode", "PERMISSIVE")
           .csv(path))
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string")
        cols.append(_from_text(c, f.dataType).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def file_key(database: Column, table: Column) -> Column:
    """``database.table`` with every unsafe character replaced by ``_``."""
    return F.regexp_replace(F.concat(database, F.lit("."), table), UNSAFE_KEY_CHARS, "_")


def write_by_table(df: DataFrame, path: str, database: str = "database", table: str = "table") -> DataFrame:
    """One headed CSV per ``database.table`` key, under ``path/file_key=<key>/``.

    Keys that become equal after replacement share a file.  Each key is
    written by one task, so this sink is meant for per-table results (one
    row per table and bucket), not for raw facts.  Returns one row per key
    with the number of data lines written, counted from the files.
    """
    keyed = df.withColumn("file_key", file_key(F.col(database), F.col(table)))
    _csv_writer(_render_times(keyed.repartition("file_key")), ",").partitionBy("file_key").csv(path)
    spark = df.sparkSession
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
            .select(F.col("file_key").cast("string").alias("file_key")))
    return back.groupBy("file_key").agg(F.count(F.lit(1)).alias("rows"))


def write_statement_logs(audit: DataFrame, path: str) -> str:
    """Write audited statements as text, one per line, split by table and outcome.

    Lands in ``path/file_key=<db.table>/outcome=<matched|unmatched>/``,
    ordered by table within each file.  A table with many statements gets
    several files, each written by a task of its own.
    """
    keyed = (audit.withColumn("file_key", file_key(F.col("table_db"), F.col("table_tbl")))
             .withColumn("outcome", F.when(F.col("matched") == 1, "matched").otherwise("unmatched")))
    (keyed.hint("rebalance", "file_key", "outcome").sortWithinPartitions("file_key", "outcome", "table_db", "table_tbl")
     .select("file_key", "outcome", F.col("query_text").alias("value"))
     .write.mode("overwrite").partitionBy("file_key", "outcome").text(path))
    return path
