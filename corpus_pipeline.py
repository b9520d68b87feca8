"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  ``STAGES`` lists them as (name,
function of (spark, documents, folder of tables)); ``run`` applies them to the
documents of a folder.  All stages but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm.exact_dedup import drop_exact_copies
from capsight.llm.language_id import fit_languages, predict_languages
from capsight.llm.mixing import mixed_rows
from capsight.llm.packing import pack_documents
from capsight.llm.shingle_join import drop_similar
from capsight.llm.storage import stored

#: Mean probability below which no language is recognised.
LEAST_SCORE = 0.4


def recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language; a missing ``lang`` is filled in.  Texts without a letter go."""
    predicted = predict_languages(docs, fit_languages(docs))
    kept = predicted.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles or more."""
    return drop_similar(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; a document appears as often as the mix takes it."""
    return mixed_rows(docs, weights=(5, 2, 1), budget_ratio=1.5, max_epochs=2.0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024, one row per piece of a document."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language", recognised),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each returns is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
