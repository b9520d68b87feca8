"""Saved range-query responses (``matrix`` JSON) flattened into samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capsight.functions.columns import without_name

# How a series begins in a response.  Labels are text, so nothing else in a response reads like this.
SERIES_START = '{"metric":{'

MATRIX_RESPONSE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("resultType", T.StringType()),
        T.StructField("result", T.ArrayType(T.StructType([
            T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
            T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
        ]))),
    ])),
])


def flatten_matrix(docs: DataFrame) -> DataFrame:
    """One sample per ``[seconds, "value"]`` pair of parsed responses.

    Seconds arrive as JSON numbers (text such as ``1.7040672005E9``) and are
    rounded to whole milliseconds; the last point of every series is kept.
    """
    # Labels and values part here, so that a point's row holds its labels and not the whole series.
    series = docs.select(F.inline_outer("data.result"))
    points = series.select(F.col("metric").alias("m"), F.explode("values").alias("p"))
    secs = F.get(F.col("p"), 0).try_cast("double")
    ms = F.round(secs * F.lit(1000.0)).cast("bigint")
    value = F.get(F.col("p"), 1)
    v = F.when(F.upper(value) == "NAN", F.lit(float("nan"))).otherwise(value.try_cast("double"))
    return points.select(F.col("m")["__name__"].alias("metric"), without_name("m").alias("labels"),
                         F.timestamp_millis(ms).alias("ts"), v.alias("value"))


def split_documents(text: Column) -> Column:
    """The response document that one piece of a file stands for.

    A file is cut before each series, so a piece holds the rest of one series, or
    what precedes the first.  A file laid out differently stays one piece.
    """
    whole = F.ltrim(text).startswith("{")
    opened = F.when(whole, text).otherwise(F.concat(F.lit('{"data":{"result":[' + SERIES_START), text))
    # The comma before the next series goes, and whatever the cut left open is closed.
    return F.concat(F.regexp_replace(opened, r",\s*$", ""), F.lit("]}}"))


def read_matrix_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved response files, one JSON document per file.

    A large document is read by several tasks, each holding one series at a time.
    """
    pieces = spark.read.option("lineSep", SERIES_START).text(path)
    return flatten_matrix(pieces.select(F.from_json(split_documents(F.col("value")), MATRIX_RESPONSE)["data"].alias("data")))
