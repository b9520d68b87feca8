"""capsight: workload and capacity profiling of an analytical database cluster, on Spark.

The package turns query logs, catalog and storage snapshots and labelled metric
samples into traffic, latency, failure, time-range, storage and resource
profiles.  Every operator is a function from DataFrames to a DataFrame, so the
whole profile is one lazy Spark plan that Catalyst optimises end to end.
"""

from capsight.config import ProfileConfig

__all__ = ["ProfileConfig"]
