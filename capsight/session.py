"""Session settings the profiles rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so dates and rendered times are UTC days.

    All bucket and grid arithmetic is done on epoch integers and does not
    depend on the zone; only text rendering and ``to_date`` do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster must name it in ``spark.checkpoint.dir``; only a session in one
    process may leave it unset, and then gets a fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="capsight-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written output, under the checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/capsight-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where one intermediate feeds several branches of a plan: it is
    computed once instead of once per branch, and its lineage is cut, so a
    lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return df.checkpoint(eager=True)
