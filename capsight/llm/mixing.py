"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the word budget.  Complete epochs come first; the
rest is filled by Efraimidis-Spirakis sampling: a document's key is an
exponential variable divided by its quality weight, and the documents with the
smallest keys are taken until their running sum reaches the budget.

The running sum has two levels.  Sums per (source, key range) are added up
first; only the one range per source in which the budget ends is ordered row by
row.  Ranges are even in the key's logarithm, so that none holds more than a
thousandth of the documents of any one weight.  A source with a third of all rows is
thus never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges per doubling of the key.
RANGES = 512


def word_count(text: str | Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_text_share(text: str | Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters, digits and white space, squared."""
    text = F.col(text) if isinstance(text, str) else text
    plain = 1 - F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(plain * plain, F.lit(0.0)), F.lit(0.1))


def key_range(key: Column) -> Column:
    """Number of a sampling key's range, in the order of the keys."""
    return F.floor(F.log2(key + 1e-300) * RANGES).cast("int")


def source_targets(sizes: DataFrame, budget_ratio: float, max_epochs: float) -> DataFrame:
    """Word target of each source from (source, source_size, weight), one row per source.

    The budget is shared by weight; no source gets more than ``max_epochs`` times
    its size, and what it can't take goes to the others by weight.  Sources in
    order of size per weight fill up first, which settles all rounds of resharing
    at once.
    """
    by_need = Window.orderBy(F.col("_cap") / F.col("weight"), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget_ratio - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    shared = (sizes.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_level", level)
              .withColumn("_level", F.max(F.when(F.col("_cap") > F.col("_level") * F.col("weight"), F.col("_level"))).over(everything)))
    target = F.when(F.col("_level").isNull(), F.col("_cap")).otherwise(F.least("_cap", F.col("_level") * F.col("weight")))
    return shared.select("source", "source_size", target.alias("target"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``sources`` with a weight each: ``weights`` repeated over the names by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), budget_ratio: float = 1.5, max_epochs: float = 2.0,
                quality: Column | None = None, seed: int = 17, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with size (words), source_size, target and times (how often the mix takes the document).

    ``budget_ratio`` is the size of the mix against all words.  Null texts have no
    words; null is a source of its own.  Keys depend on id, text and ``seed`` only,
    so reruns agree; rows alike in id and text are taken alike.  A source of no
    words has target 0.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "times")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / (plain_text_share(text) if quality is None else quality)
    keyed = docs.withColumns({"size": word_count(text), "_key": key})
    keyed = keyed.withColumn("_range", key_range(F.col("_key")))
    rows = stored(keyed.select(F.col(source).alias("source"), "size", "_key", "_range"), "mix-keys")

    ranges = stored(rows.groupBy("source", "_range").agg(F.sum("size").alias("_words")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = stored(source_targets(cycled_weights(sizes, weights), budget_ratio, max_epochs), "mix-targets")
    plan = targets.withColumn("_epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long"))
    plan = plan.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")).withColumnRenamed("source", "_source")

    same = F.col("source").eqNullSafe(F.col("_source"))
    upto = Window.partitionBy("source").orderBy("_range")
    ends = (ranges.withColumn("_end", F.sum("_words").over(upto)).join(plan.select("_source", "_rest"), same).where("_end > _rest")
            .groupBy("source").agg(F.min(F.struct("_range", (F.col("_end") - F.col("_words")).alias("before"), "_rest")).alias("_last")))
    ends = ends.select(F.col("source").alias("_source"), "_last.*").withColumnRenamed("_range", "_last")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("_key"))
    # A document belongs to the mix if the budget covers at least half of it, so a source misses its target by half a document at most.
    cuts = (rows.join(ends, same & (F.col("_range") == F.col("_last"))).withColumn("_middle", F.col("before") + running - F.col("size") / 2)
            .groupBy(F.col("source").alias("_cut_source")).agg(F.max(F.when(F.col("_middle") <= F.col("_rest"), F.col("_key"))).alias("_cut")))
    plan = plan.join(ends.select(F.col("_source").alias("_end_source"), "_last"), F.col("_source").eqNullSafe(F.col("_end_source")), "left")
    plan = plan.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left")
    plan = stored(plan.select("_source", "source_size", "target", "_epochs", "_last", "_cut"), "mix-plan")

    taken = F.coalesce((F.col("_range") < F.col("_last")) | ((F.col("_range") == F.col("_last")) & (F.col("_key") <= F.col("_cut"))), F.lit(False))
    mixed = keyed.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    return mixed.withColumn("times", F.col("_epochs") + taken.cast("long")).select(*docs.columns, "size", "source_size", "target", "times")


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as the mix takes it, with its own columns."""
    taken = mix_sources(docs, **options).where("times > 0")
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select(*docs.columns)
