"""One system table exported separately from every host, read as one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_replicas(per_host: Mapping[str, DataFrame], host_col: str = "node_host") -> DataFrame:
    """Union per-host datasets by column name, tagging each row with its host.

    Columns missing from a host's dataset become null; duplicates stay.
    """
    out = None
    for host, df in per_host.items():
        tagged = df.withColumn(host_col, F.lit(host))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no host datasets given")
    return out
