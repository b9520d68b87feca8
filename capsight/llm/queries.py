"""The operators over a folder of corpus tables, each with the parameters of a production run.

Every job takes (spark, root) and reads whole tables of that folder: documents,
pages, embeddings, labels.  Checksums and lengths stand for texts and tokens, so
that a result can be compared without them.  Where a model is fitted, a fold of
documents chosen by their id is held out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm.exact_dedup import mark_exact_copies
from capsight.llm.excerpts import fold
from capsight.llm.html_text import extract_text
from capsight.llm.language_id import fit_languages, predict_languages
from capsight.llm.lm_score import score_texts
from capsight.llm.mixing import mix_sources
from capsight.llm.packing import pack_documents
from capsight.llm.periodic_runs import find_runs
from capsight.llm.pieces import encode_pieces
from capsight.llm.quality import fit_quality, score_quality
from capsight.llm.sharding import shard_by_bytes
from capsight.llm.shingle_join import similar_groups
from capsight.llm.vector_dedup import similar_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, each with its place in the shard."""
    sharded = shard_by_bytes(_table(spark, root, "documents"), shards=16)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in sequences of at most 1024, one row per piece of a document."""
    packed = pack_documents(_table(spark, root, "documents"), capacity=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the labels is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    predicted = predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), fit_languages(docs.where(~held_out)))
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under word counts and under the n-gram model; a tenth is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return score_texts(docs, held_out=fold("doc_id", 10) == 0)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    extracted = extract_text(_table(spark, root, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that a document is of good quality; a third of the labels is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    model = fit_quality(docs.where(~held_out), _table(spark, root, "labels").where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and the one vector kept of each."""
    return similar_vectors(_table(spark, root, "embeddings"), threshold=0.9)


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles overlap by 90 % or more."""
    return similar_groups(_table(spark, root, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of 1.5 times the corpus, sources weighing 5, 2, 1 in turn and repeated twice at most."""
    mixed = mix_sources(_table(spark, root, "documents"), weights=(5, 2, 1), budget_ratio=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source", "times")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the row that stays of its group of identical texts."""
    marked = mark_exact_copies(_table(spark, root, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_sha256")).alias("text_sha256"))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document and what they decode to, as digests."""
    encoded = encode_pieces(_table(spark, root, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated phrases: how many, the one repeated most often, and digests of all and of the collapsed text."""
    found = find_runs(docs, least=24, repeats=3)
    # Exponents are compared as fractions; runs come by start and period, so the first of equal ones wins.
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.withColumn("most", F.when(F.size("runs") > 0, most))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
