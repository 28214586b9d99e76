"""Identify a text's language with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one vector by
multiplying the letters' vectors, each rotated by its place in the run; a text is the bundle (sum)
of the vectors of its runs, and a language the bundle of all its labelled texts. A text gets the language
whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letters share this many vectors by code point; 0 stands for anything between words.
LETTER_VECTORS = 251
#: Texts are added up in whole parts of their length-one vectors, so that the sums don't depend on the order.
PARTS = 1 << 32
#: A text is unlike a language below this share of the median score that the language's texts of about its length reach.
#: Unrelated letters stay under it, and texts that repeat a single word don't.
LEAST_SHARE = 0.2
#: Lengths are told apart by powers of two of letters, from 16 to 1024; shorter texts say too little to be judged.
SHORTEST, LONGEST = 5, 11
#: Excerpts of a length that its median needs.
LEAST_EXCERPTS = 10


@cache
def letter_numbers() -> np.ndarray:
    """The vector number of each code point, 0 for what isn't a letter; capitals count as small."""
    numbers = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            numbers[code] = 1 + ord(letter.lower()[0]) % LETTER_VECTORS
    return numbers


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors as first, second and third of a run: each a rotation of the next."""
    third = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTER_VECTORS + 1, DIMENSIONS))
    return np.roll(third, 2, axis=1), np.roll(third, 1, axis=1), third


def length_class(text: str) -> int:
    """The number of binary digits of the text's number of letters, LONGEST at most."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return min(LONGEST, int(np.count_nonzero(letter_numbers()[codes])).bit_length())


def text_vector(text: str | None) -> np.ndarray | None:
    """The bundle of a whole text's runs; None without any letter."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    letters = letter_numbers()[codes]
    if not letters.any():
        return None
    letters = np.concatenate(([0], letters, [0])).astype(np.uint8)
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)].astype(np.uint32)
    if len(letters) < 3:
        letters = np.append(letters, [0])
    runs = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    runs, counts = np.unique(runs[letters[1:-1] > 0], return_counts=True)
    first, second, third = letter_vectors()
    bundle = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(runs), 4096):
        part = runs[at : at + 4096]
        bound = first[part >> 16] * second[part >> 8 & 255] * third[part & 255]
        bundle += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return bundle


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each value of lang, from all of its texts.

    Rows without a language or without letters teach nothing.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if (vector := text_vector(text)) is not None and vector.any():
                    # Each text weighs the same, however long it is.
                    sums[lang] = sums.get(lang, 0) + np.rint(vector * (PARTS / np.linalg.norm(vector).astype(np.float64)))
        yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]}, dtype=object)

    texts = labelled.where("lang is not null and text is not null").select("lang", "text")
    bundles = texts.mapInPandas(bundle, "lang string, bundle array<double>")
    sums = bundles.groupBy("lang").agg(Summarizer.sum(array_to_vector("bundle")).alias("bundle"))
    profiles = {row["lang"]: row["bundle"].toArray() for row in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def least_scores(labelled: DataFrame, profiles: dict[str, np.ndarray]) -> dict[int, float]:
    """The score below which a text is unlike every language, by length class.

    It follows from the scores of excerpts of all labelled texts, which should not be those that the profiles were
    learned from. Lengths of which there are too few excerpts have the bound of the next shorter ones, if any.
    """
    labelled = labelled.where(F.col("lang").isin(list(profiles)) & F.col("text").isNotNull())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for lang, text in zip(batch["lang"], batch["text"]):
                for length in range(SHORTEST, LONGEST + 1):
                    excerpt = text[: 3 << length - 2]
                    if (vector := text_vector(excerpt)) is not None and vector.any() and length_class(excerpt) == length:
                        found.append((length, float(profiles[lang] @ vector / np.linalg.norm(vector))))
            yield pd.DataFrame(found, columns=["length", "score"]).astype({"length": "int32", "score": "float64"})

    scores = labelled.select("lang", "text").mapInPandas(score, "length int, score double")
    # Equal scores are counted first, so that the median of any number of excerpts needs little memory.
    counts = scores.groupBy("length", F.round("score", 4).alias("score")).agg(F.count("*").alias("n"))
    medians = counts.groupBy("length").agg(F.percentile("score", 0.5, F.col("n")).alias("median"), F.sum("n").alias("excerpts"))
    known = {row["length"]: LEAST_SHARE * row["median"] for row in medians.where(F.col("excerpts") >= LEAST_EXCERPTS).collect()}
    least: dict[int, float] = {}
    for length in range(SHORTEST, LONGEST + 1):
        least[length] = known.get(length, least.get(length - 1, 0.0))
    return least


def language_of(text: Column, profiles: dict[str, np.ndarray], least: dict[int, float] | None = None) -> Column:
    """A struct of lang_pred and score (the cosine, at least 0) for each whole text.

    A text that is null or has no letters, or any text where no profile was learned, is `und` with
    score 0. With `least`, so is a text whose score is under that of its length class, but it keeps its score.
    Ties go to the language that sorts first.
    """
    languages = list(profiles)
    matrix = np.stack(list(profiles.values())).astype(np.float32) if profiles else np.zeros((0, DIMENSIONS), np.float32)

    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            vector = text_vector(text) if languages else None
            if vector is None or not vector.any():
                found.append((UNDETERMINED, 0.0))
                continue
            cosines = matrix @ vector / np.linalg.norm(vector)
            best = int(cosines.argmax())
            unlike = bool(least) and cosines[best] < least.get(length_class(text), 0.0)
            found.append((UNDETERMINED if unlike else languages[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, for measuring accuracy: a quarter by its id's CRC-32."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identify_languages(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; learned from those not held out."""
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    profiles = learn_profiles(documents.where(~out))
    found = documents.select("doc_id", out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
