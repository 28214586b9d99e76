"""Quality scores on texts made up for the tests, some of them shouted, repeated or full of signs."""

import random

from starmart.llm.quality import best_quantile, good_from, preference_pairs, score_quality, text_features

import numpy as np
from pyspark.sql import functions as F

WORDS = "a river runs past the old mill where people of the village meet on summer evenings to talk sing and eat bread with cheese".split()


def made_up_text(draw, good):
    words = draw.choices(WORDS, k=draw.randint(8, 200))
    if good:
        return " ".join(words).capitalize() + "."
    return draw.choice([" ".join(words).upper() + "!!!", " ".join(w + "$$" for w in words), " ".join([words[0]] * len(words))])


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(4)
    quality = {i: int(draw.random() < 0.7) for i in range(600)}
    texts = [(i, made_up_text(draw, good), "x", 5) for i, good in quality.items()]
    odd = [(700, None, None, 1), (701, "", None, 1), (702, " \n", "", 1), (None, "Some words.", "", 1), (5, texts[5][1], "x", 5), (703, "word " * 300_000, "", 0)]
    docs = spark.createDataFrame(texts + odd, "doc_id long, text string, features string, quality int")
    labels = spark.createDataFrame([*quality.items(), (1, None), (None, 1), (800, 0), (702, 7)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == len(texts) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    held = [r for r in found if r["held_out"] and r["doc_id"] in quality]
    assert len(held) > 100 and sum(r["predicted"] == quality[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert {r["predicted"] for r in found if r["doc_id"] == 703} == {0}


def test_without_both_kinds_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [(r["score"], r["predicted"]) for r in score_quality(docs, labels).collect()] == [(0.5, 0)] * 2
    assert score_quality(docs.where("false"), labels).count() == 0


def test_quantile_with_the_fewest_errors():
    scores, good = np.array([5.0, 1.0, 2.0, 4.0, 0.0, 3.0]), np.array([True, False, True, True, False, False])
    assert best_quantile(scores, good, np.array([1, 1, 3, 1, 1, 1.0])) == 1.5
    assert best_quantile(scores, good, np.array([1, 1, 1, 1, 1, 3.0])) == 3.5


def test_features_of_marks_and_letters():
    assert len(text_features(None)) == len(text_features("Ünï çödé \U0001f600 文字")) == 10


def test_every_labelled_document_is_learned_from(spark):
    """Of 90,000 labelled documents each meets one of the other kind, also the many of the frequent kind."""
    rows = spark.range(90_000).select(F.col("id").alias("doc_id"), (F.col("id") % 3 > 0).cast("int").alias("quality"), F.array(F.col("id").cast("double")).alias("features"))
    pairs = preference_pairs(rows, {0: 30_000, 1: 60_000})
    met = pairs.agg(F.count_distinct("better"), F.count_distinct("worse"), F.count("*")).first()
    assert tuple(met) == (60_000, 30_000, 4 * 60_000)


def test_bound_counts_all_labelled_documents(spark):
    rows = spark.range(50_000).select((F.col("id") >= 20_000).cast("int").alias("quality"), F.array(F.col("id") / 50_000).alias("features"))
    assert abs(good_from(rows, F.col("features")[0], np.array([1.0])) - 0.4) < 1e-4
