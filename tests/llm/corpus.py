"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def odd_texts():
    """Null, empty, blank, very long, repeated, non-ASCII and tied texts."""
    long = sentence(1, 30_000)
    return [None, "", " \t\n", long, long + " more", "one", "One", "one", "two words", sentence(2, 60), sentence(2, 60), "Ünï ßtraße 漢字 🙂", "a\x00b", "..."]


def documents(spark, texts, **clashing):
    """Documents with ids from 0, and constant columns under the names and types given."""
    from pyspark.sql import functions as F

    rows = [(i, text, "en" if i % 3 else None, None if i % 4 == 3 else f"s{i % 4}", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return docs.withColumns({name: F.lit(value) for name, value in clashing.items()})
