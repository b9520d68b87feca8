"""Read counts and failure counts maintained from the query log read as a stream.

A row may arrive long after its event time, and servers with a wrong clock log
rows ahead of it, so no bucket is ever closed.  Each micro-batch keeps its rows
under ``rows/batch=<id>``, by UTC day.  The days it touched are then counted anew
from all rows kept of them, rows equal in every column once, and replace those
days in ``totals``.

A repeated batch replaces its own rows and counts the same days again.  With the
stream's progress beside them, a restarted stream neither loses nor double-counts
rows.  A batch costs as much as the days it touches, however long the log is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from capsight.config import ProfileConfig
from capsight.functions.columns import bucket_bounds, utc_date
from capsight.operators.querylog import FINISHED, OUTCOME_TYPES, READ_WRITE_KINDS, conform_log, outcome_flags, \
    positional_pairs, scope_log
from capsight.sources.tables import QUERY_LOG

Count = Callable[[DataFrame, ProfileConfig], DataFrame]


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The query log as a stream of new files under ``path`` (a folder or glob)."""
    r = spark.readStream.schema(QUERY_LOG)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _bucketed(rows: DataFrame, cfg: ProfileConfig) -> DataFrame:
    start, end = bucket_bounds("event_time", cfg.bucket_us)
    return rows.withColumns({"start_time": start, "end_time": end})


def read_counts(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Finished Selects per profiled table and bucket, over all event times."""
    scoped = scope_log(log, cfg, ("Select",), FINISHED, lookback=False)
    pairs = _bucketed(positional_pairs(scoped, cfg.database), cfg)
    return pairs.groupBy("database", "table", "start_time", "end_time").agg(F.count("*").alias("queries"))


def failure_counts(log: DataFrame, cfg: ProfileConfig) -> DataFrame:
    """Selects and Inserts and their failures per kind and bucket, over all event times."""
    scoped = scope_log(log, cfg, READ_WRITE_KINDS, OUTCOME_TYPES, lookback=False)
    fail = F.col("is_failure")
    return _bucketed(outcome_flags(scoped), cfg).groupBy("query_kind", "start_time", "end_time").agg(
        F.count("*").alias("queries"), F.count_if(fail).alias("failures"),
        F.count_if(fail & F.col("is_denied")).alias("denials"),
        F.count_if(fail & F.col("is_timeout")).alias("timeouts"))


def _with_day(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add("day", DateType())


def maintain(stream: DataFrame, count: Count, cfg: ProfileConfig, out: str, available_now: bool = True):
    """Keep the totals of ``count`` under ``out`` current with ``stream``; returns the started query.

    With ``available_now`` it stops once the input present at start is counted.
    """
    columns, schema = stream.columns, _with_day(stream.schema)
    day = utc_date(bucket_bounds("event_time", cfg.bucket_us)[0])

    def take(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{out}/rows/batch={batch_id}"
        batch.withColumn("day", day).write.mode("overwrite").partitionBy("day").parquet(own)
        touched = [r[0] for r in spark.read.schema(schema).parquet(own).select("day").distinct().collect()]
        if touched:
            kept = spark.read.schema(schema).parquet(f"{out}/rows").where(F.col("day").isin(touched)).select(*columns)
            (count(kept, cfg).withColumn("day", utc_date("start_time"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out}/totals"))

    # Only rows that some total can use are kept.
    used = stream.where((F.col("is_initial_query") == 1) & F.col("query_kind").isin(*READ_WRITE_KINDS)
                        & F.array_contains("databases", cfg.database))
    writer = used.writeStream.option("checkpointLocation", f"{out}/progress").foreachBatch(take)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, count: Count, cfg: ProfileConfig, out: str) -> DataFrame:
    """The totals as of the last batch; empty as long as no batch had rows."""
    schema = count(spark.createDataFrame([], QUERY_LOG), cfg).schema
    spark.createDataFrame([], _with_day(schema)).write.mode("ignore").partitionBy("day").parquet(f"{out}/totals")
    return spark.read.schema(_with_day(schema)).parquet(f"{out}/totals").select(*schema.names)
