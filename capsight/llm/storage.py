"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from capsight.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The copy cuts the lineage, so a lost executor costs a re-read, and its file
    sizes tell Spark whether it is small enough to broadcast.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the fields that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
