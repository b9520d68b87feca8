"""How many queries run at once, from an event sweep over the query log.

A query's start adds it to what is running and its end takes it away.  Changes are summed
in time order within short slices; the few slices of a kind then hand their totals on to
the next, so no task reads all queries of a kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.config import ProfileConfig
from capsight.functions.columns import micros
from capsight.operators.querylog import READ_WRITE_KINDS, scope_log

RAN = ("QueryFinish", "ExceptionWhileProcessing")
SLICES_PER_BUCKET = 30


def running_spans(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """(query_kind, started, ended, memory_usage) of each query that ran in the lookback, in epoch microseconds."""
    ended = micros("event_time")
    started = F.greatest(ended - F.col("query_duration_ms") * 1000, F.lit(cfg.as_of_us - cfg.history_us))
    return scope_log(log, cfg, READ_WRITE_KINDS, RAN).select(
        "query_kind", started.alias("started"), ended.alias("ended"), "memory_usage").where("started < ended")


def query_concurrency(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Peak and average running queries and their peak joint memory, per query kind and bucket.

    A query runs from its start up to, not including, its end.  The average is the time
    that queries spent running in a bucket over the bucket's length.  Buckets in which no
    query runs give no row.
    """
    at, size = F.col("at"), F.lit(cfg.bucket_us)
    changes = running_spans(log, cfg).select("query_kind", F.inline(F.array(
        F.struct(F.col("started").alias("at"), F.lit(1).alias("queries"), F.col("memory_usage").alias("memory")),
        F.struct(F.col("ended").alias("at"), F.lit(-1).alias("queries"), (-F.col("memory_usage")).alias("memory")))))
    # Each bucket's first instant takes part without a change, for buckets in which queries only go on.
    first, last = (cfg.as_of_us - cfg.history_us) // cfg.bucket_us, cfg.as_of_us // cfg.bucket_us
    instants = log.sparkSession.range(first, last + 1).select(
        F.explode(F.array(*map(F.lit, READ_WRITE_KINDS))).alias("query_kind"), (F.col("id") * size).alias("at"), F.lit(0).alias("queries"), F.lit(0).alias("memory"))
    changes = changes.unionByName(instants).groupBy("query_kind", "at").agg(F.sum("queries").alias("queries"), F.sum("memory").alias("memory"))

    changes = changes.withColumns({"slice": F.expr(f"at * {SLICES_PER_BUCKET} div {cfg.bucket_us}"), "bucket": F.expr(f"at div {cfg.bucket_us}")})
    so_far = Window.partitionBy("query_kind", "bucket", "slice").orderBy("at")
    running = changes.withColumn("now", F.sum("queries").over(so_far)).withColumn("now_memory", F.sum("memory").over(so_far))
    slices = running.groupBy("query_kind", "bucket", "slice").agg(
        F.max("now").alias("most"), F.max("now_memory").alias("most_memory"), F.sum("queries").alias("queries"), F.sum("memory").alias("memory"),
        F.sum(F.col("queries") * ((F.col("bucket") + 1) * size - at)).alias("time"))

    before = Window.partitionBy("query_kind").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumns({name: F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("queries", "memory")})
    buckets = carried.groupBy("query_kind", "bucket").agg(
        F.max(F.col("most") + F.col("queries")).alias("peak_queries"), F.max(F.col("most_memory") + F.col("memory")).alias("peak_memory_bytes"),
        (F.sum("time") + F.min_by("queries", "slice") * size).alias("time"))
    return buckets.where("time > 0").select(
        "query_kind", F.timestamp_micros(F.col("bucket") * size).alias("start_time"), F.timestamp_micros((F.col("bucket") + 1) * size).alias("end_time"),
        "peak_queries", (F.col("time") / size).alias("avg_queries"), "peak_memory_bytes")
