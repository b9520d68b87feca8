"""Streaming jobs: bring maintained counts up to date with the query log under ``root``.

A job reads the log files that it hasn't seen, waits until they are counted, and
returns the whole table of totals.  Rows, totals and progress stay in a folder
named after the log and the settings, so the next call goes on from there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from capsight.plans.jobs import config
from capsight.session import checkpoint_dir
from capsight.streaming import querylog_stream as qs


def _up_to_date(spark: SparkSession, root: str, name: str, count: qs.Count, out: str | None) -> DataFrame:
    cfg = config(spark)
    path = os.path.join(root, "query_log.parquet*")
    settings = hashlib.sha256(f"{path} {cfg.database} {cfg.bucket}".encode()).hexdigest()[:16]
    out = out or f"{checkpoint_dir(spark).rstrip('/')}/capsight-streams/{name}-{settings}"
    qs.maintain(qs.log_stream(spark, path), count, cfg, out).awaitTermination()
    return qs.current_totals(spark, count, cfg, out)


def reads_by_table_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Finished Selects per profiled table and half hour, over all log files seen so far."""
    return _up_to_date(spark, root, "reads", qs.read_counts, out)


def failure_profile_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Failures, denials and timeouts per query kind and half hour, over all log files seen so far."""
    return _up_to_date(spark, root, "failures", qs.failure_counts, out)
