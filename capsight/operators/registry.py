"""Loading the time-column registry that users write, and setting unusable entries aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space and quotes around a value; at its end commas too.
AROUND = r"^[\s'\"`]+|[\s'\"`,]+$"


def _value(*keys: str) -> Column:
    """The first non-empty value that an entry holds under one of ``keys``, trimmed."""
    return F.coalesce(*(F.nullif(F.regexp_replace(F.try_element_at("entry", F.lit(key)), AROUND, ""), F.lit("")) for key in keys))


def read_entries(entries: DataFrame) -> DataFrame:
    """Fields of each configuration entry (``entry``, a map of text), with the ``reason`` for which it can't be used.

    An entry needs a database, a table and a time column.  Of several for the same table the
    one with the smallest position counts.
    """
    fields = entries.select(
        _value("database").alias("database"), _value("table").alias("table"), _value("time_column").alias("time_column"),
        _value("query_time_column", "query_column", "time_column").alias("search_column"), _value("time_type").alias("time_type"),
        _value("time_format").alias("time_format"), _value("position").cast("int").alias("position"))
    complete = F.col("database").isNotNull() & F.col("table").isNotNull() & F.col("time_column").isNotNull()
    place = F.row_number().over(Window.partitionBy("database", "table", complete).orderBy("position"))
    return fields.withColumn("reason", F.when(~complete, "incomplete").when(place > 1, "repeated"))


def load_registry(entries: DataFrame, rejected: str) -> DataFrame:
    """The usable entries, one per table; the others are written to the folder ``rejected`` with position and reason.

    ValueError when no entry is usable.
    """
    read = read_entries(entries)
    read.where("reason is not null").select("position", "reason", "database", "table").write.parquet(rejected)
    loaded = read.where("reason is null").drop("reason")
    if loaded.isEmpty():
        raise ValueError(f"no usable entry in the time-column registry; see {rejected}")
    return loaded
