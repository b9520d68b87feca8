"""Language, quality and n-gram models: held-out accuracy, exact counts and odd texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from capsight.llm.language_id import fit_languages, predict_languages
from capsight.llm import lm_score
from capsight.llm.lm_score import score_texts
from capsight.llm.quality import fit_quality, score_quality
from tests.llm.corpus import documents, odd_texts, sentence

#: Frequent words of three languages.
WORDS = {"en": "the of and with that this from which have there would their", "de": "der die und nicht mit auf für werden eine über auch nach", "es": "el los que una por con para está pero más también año"}


def _prose(lang, seed, words=40):
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice(WORDS[lang].split()) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rows = [(i, _prose(lang, i, 5 + i % 60), lang) for i in range(300) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 > 0"))
    found = predict_languages(docs.where("doc_id % 4 = 0").withColumn("score", F.lit("clash")), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.95 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r for r in predict_languages(documents(spark, odd_texts()), model).collect()}
    for i, text in enumerate(odd_texts()):
        assert (odd[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
    assert predict_languages(docs.where("false"), fit_languages(docs.where("false"))).collect() == []


def test_quality_of_unseen_texts(spark):
    # Made-up junk: shouting and symbols.
    texts = [_prose("en", i) if i % 2 else re.sub(" ", " !!$ ", _prose("en", i).upper()) for i in range(600)]
    docs = documents(spark, texts, quality="clash")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(1000, None)], "doc_id long, quality int")
    model = fit_quality(docs.where("doc_id % 3 > 0"), labels)
    found = score_quality(docs.where("doc_id % 3 = 0"), model).collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in found) > 0.95 * len(found)
    odd = score_quality(documents(spark, odd_texts()), model).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in odd)
    assert score_quality(docs.where("false"), fit_quality(docs.where("false"), labels)).collect() == []


def test_scores_follow_exact_counts(spark):
    texts = odd_texts() + [sentence(i, 50, 80) for i in range(200)]
    docs = documents(spark, texts, score="clash")
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), None] for text in texts]
    counts = Counter(t for i, found in enumerate(tokens) if i % 10 for t in found)
    total = sum(counts.values())
    for i, found in enumerate(tokens):
        r = rows[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in found))
        assert r["score"] < 0
    assert score_texts(docs.where("false"), F.lit(False)).collect() == []


def test_scores_are_those_of_a_dictionary_of_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "GROUP_BYTES", 3000)
    texts = [sentence(i % 150, 60, 300) for i in range(300)] + ["", None]
    docs = documents(spark, texts, content="clash", frequent="clash", row="clash")
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    train = [found for i, found in enumerate(tokens) if i % 10]
    words = Counter(t for found in train for t in found)
    pairs = Counter(pair for found in train for pair in zip([None, *found], found))
    total = sum(words.values())

    def quantised(count):
        return count if count < 2 else 2 ** int(math.log2(count)) * lm_score.MIDDLE

    off = []
    for i, found in enumerate(tokens):
        expected = 0.0
        for before, word in zip([None, *found], found):
            context, alone = quantised(words[before]), (quantised(words[word]) + 0.1) / (total + 0.1 * (len(words) + 1))
            expected += math.log10((min(quantised(pairs[before, word]), context) + lm_score.PAIR_PRIOR * alone) / (context + lm_score.PAIR_PRIOR))
        assert (rows[i]["content"], rows[i]["frequent"], rows[i]["row"]) == ("clash",) * 3
        off.append(rows[i]["score"] / expected - 1)
    # The filter puts about one n-gram in a hundred a level too high: on average one in each of these texts.
    assert max(map(abs, off)) < 0.05 and sum(map(abs, off)) < 0.01 * len(off)
    assert any(abs(x) < 1e-9 for x in off)


def test_word_order_matters_to_the_model(spark):
    fixed = "the cat sat on the mat and looked at the dog"
    docs = documents(spark, [fixed] * 50 + [" ".join(sorted(fixed.split()))])
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") >= 49).collect()}
    assert rows[49]["base_score"] == pytest.approx(rows[50]["base_score"])
    assert rows[49]["score"] > rows[50]["score"]
