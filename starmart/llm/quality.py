"""Score the quality of texts by a ranking learned from pairs of better and worse documents.

In the model of Bradley and Terry a document has a score, and the chance that one is preferred to another follows from
the difference of their scores. Scores are weighted sums of a text's features, so the weights come from a logistic
regression, without intercept, over the differences between the features of a preferred document and another one.
As in a tournament, every labelled document meets some of the other kind. The score above which a document counts as good
is a quantile of all labelled documents' scores.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from functools import cache, reduce
from operator import add, eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.language import held_out
from starmart.llm.tables import stored
from starmart.operators.joins import join_small

#: Documents of the other kind that a labelled one meets, at least; more if this makes fewer pairs than PAIRS.
OPPONENTS, PAIRS = 4, 40_000
#: Documents that one task numbers, about, and up to which the rarer kind is sent to all tasks.
NUMBERED = 20_000
#: Steps in which labelled documents' scores are counted.
STEPS = 1 << 16
#: The score at the bound between documents predicted to be bad and good.
BOUND = 0.7

LETTER, CAPITAL, DIGIT, SPACE, PUNCTUATION, SYMBOL = range(6)


@cache
def character_kinds() -> np.ndarray:
    """The kind of each code point; marks count as letters."""
    kinds = np.full(0x110000, SYMBOL, np.uint8)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isupper():
            kinds[code] = CAPITAL
        elif letter.isalpha() or unicodedata.category(letter)[0] == "M":
            kinds[code] = LETTER
        elif letter.isnumeric():
            kinds[code] = DIGIT
        elif letter.isspace():
            kinds[code] = SPACE
        elif letter in ".,;:?!'\"()-¿¡«»“”‘’„–—…、。":
            kinds[code] = PUNCTUATION
    return kinds


def text_features(text: str | None) -> list[float]:
    """What a whole text is like, whatever its language; null counts as empty."""
    text = text or ""
    kinds = np.bincount(character_kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], minlength=6)
    words, lines, data = text.split(), [line for line in text.splitlines() if line.strip()], text.encode("utf-8", "replace")
    letters, marks, n = kinds[LETTER] + kinds[CAPITAL], max(1, len(text) - kinds[SPACE]), len(words)
    # A few more words in the denominator, so that short texts don't look repetitive.
    shares = [
        kinds[CAPITAL] / (letters + 10), kinds[SYMBOL] / marks, kinds[DIGIT] / marks, kinds[PUNCTUATION] / marks,
        sum(map(eq, words, words[1:])) / (n + 10), (max(Counter(words).values(), default=1) - 1) / (n + 10),
        (len(lines) - len(set(lines))) / (len(lines) + 3), min(1.0, len(zlib.compress(data, 1)) / (len(data) + 1)),
    ]
    # Every feature is between 0 and 1, so a text longer than all labelled ones is nothing unheard of.
    return [n / (n + 100), marks / (marks + 5 * n + 1)] + [math.sqrt(share) for share in shares]


def features(text: Column) -> Column:
    """The features as an array."""
    return F.pandas_udf(lambda texts: pd.Series(list(map(text_features, texts)), dtype=object), "array<double>")(text)


def numbered(labelled: DataFrame, count: int) -> DataFrame:
    """Add number, which counts the documents of each quality from 0 without gaps; `count` is how many there are in all."""
    parts = labelled.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1 + count // NUMBERED)))
    sizes = parts.groupBy("quality", "part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy("quality").orderBy("part")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("quality", "part").orderBy("doc_id")) - 1
    placed = parts.withColumn("place", place).join(F.broadcast(sizes.select("quality", "part", before.alias("before"))), ["quality", "part"])
    return placed.withColumn("number", F.col("before") + F.col("place")).select(*labelled.columns, "number")


def preference_pairs(labelled: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Pairs of a document with quality 1 and one with quality 0: their features as better and worse, and a number.

    `labelled` has doc_id, quality and features, and `counts` documents of each quality. Documents are dealt in turn into
    groups, in which all of one kind meet all of the other; so every document meets some, and pairs grow with the documents.
    """
    rare, frequent = sorted((0, 1), key=counts.get)
    groups = max(1, counts[rare] // max(OPPONENTS, PAIRS // counts[frequent]))
    dealt = numbered(labelled, sum(counts.values())).withColumn("group", F.col("number") % groups)
    side = lambda quality: dealt.where(F.col("quality") == quality).select("group", F.col("features").alias(("worse", "better")[quality]), "number")
    return join_small(side(frequent), side(rare).drop("number"), "group", bound_rows=counts[rare], limit=NUMBERED)


def preference_weights(labelled: DataFrame) -> np.ndarray | None:
    """Weights of the features and of their squares, learned from :func:`preference_pairs`.

    Without documents of both kinds there is nothing to learn: None.
    """
    counts = dict(labelled.groupBy("quality").count().collect())
    if len(counts) < 2:
        return None
    squares = lambda name: F.concat(name, F.transform(name, lambda x: x * x))
    difference = F.zip_with(squares("better"), squares("worse"), lambda a, b: a - b)
    # Half of the pairs are told as won and half as lost, which comes to the same.
    won = F.col("number") % 2 == 0
    pairs = preference_pairs(labelled, counts).select(difference.alias("difference"), won.alias("won"))
    told = F.transform("difference", lambda x: F.when(F.col("won"), x).otherwise(-x))
    rows = pairs.select(array_to_vector(told).alias("features"), F.col("won").cast("double").alias("label"))
    return LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50).fit(rows).coefficients.toArray()


def best_quantile(scores: np.ndarray, good: np.ndarray, weights: np.ndarray) -> float:
    """The score at the quantile that parts good from bad with the least weight on the wrong side.

    Of several such quantiles, the middle one."""
    order = np.argsort(scores, kind="stable")
    scores, good, weights = scores[order], good[order], weights[order]
    wrong = np.append(0, np.cumsum(np.where(good, weights, -weights)))  # of the documents below, good ones less bad ones
    places = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    place = int(places[len(places) // 2])
    return float(scores[max(0, place - 1) : place + 1].mean())


def good_from(labelled: DataFrame, rank: Column, weights: np.ndarray) -> float:
    """The :func:`best_quantile` of all labelled documents' scores `rank`, which are counted in STEPS steps."""
    # Features are between 0 and 1, so these are the lowest and the highest score there can be.
    lowest, highest = float(np.minimum(weights, 0).sum()), float(np.maximum(weights, 0).sum())
    step = max(highest - lowest, 1e-9) / STEPS
    place = F.floor((rank - lowest) / step).alias("place")
    seen = labelled.groupBy(place).agg(F.sum(2 * F.col("quality") - 1).alias("more_good")).toPandas()
    more_good = seen["more_good"].to_numpy()
    return best_quantile(lowest + step * (seen["place"].to_numpy() + 0.5), more_good > 0, np.abs(more_good))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of BOUND) for every row of documents.

    Learns from all documents that are not held out and have a quality of 0 or 1 in `labels`; other labels, and null ids,
    teach nothing. Null texts are scored like empty ones, repeated rows each on their own. If the labels don't show both
    kinds, every score is 0.5. An empty table gives no rows.
    """
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    described = stored(documents.select("doc_id", features(F.col("text")).alias("features")), "text-features")
    known = labels.where(F.col("quality").isin(0, 1) & ~out).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # A document that comes more than once teaches once.
    once = described.join(known, "doc_id").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("features").alias("features"))
    labelled = stored(once, "quality-features")
    weights = preference_weights(labelled)
    if weights is None:
        score = F.lit(0.5)
    else:
        plain, squared = np.split(weights, 2)
        rank = reduce(add, [F.col("features")[i] * (float(w) + F.col("features")[i] * float(v)) for i, (w, v) in enumerate(zip(plain, squared))])
        bound = good_from(labelled, rank, weights) - math.log(BOUND / (1 - BOUND))
        score = 1 / (1 + F.exp(bound - rank))
    scored = described.select("doc_id", out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= BOUND).cast("int"))
