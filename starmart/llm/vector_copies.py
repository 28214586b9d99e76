"""Find near-duplicate embeddings with a pivot-permutation index.

A sample of the vectors serves as pivots. Each vector is described by its nearest pivots; near vectors have
nearly the same ones. The inverted lists are kept per pair of pivots, so vectors that meet in a list have at
least two nearest pivots in common, and the number of lists in which they meet tells how many. Candidates are
then compared by cosine.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import stored
from starmart.llm.top_matches import finite

#: Nearest pivots that describe a vector, and how many of them candidates share.
NEAREST, SHARED = 8, 2
#: Pivots are this many times the root of the number of vectors, so lists stay short as tables grow.
PIVOTS_PER_ROOT, MOST_PIVOTS = 3.0, 16384


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def apart(pivots: np.ndarray, least: float) -> np.ndarray:
    """The pivots without those that are near an earlier one: in a crowd of near vectors, which of its own members
    are nearest would depend on chance."""
    kept = np.empty_like(pivots)
    count = 0
    for pivot in pivots:
        if not count or (kept[:count] @ pivot).max() < least:
            kept[count] = pivot
            count += 1
    return kept[:count]


def pivot_pairs(vector: Column, pivots: np.ndarray) -> Column:
    """The pairs among a vector's nearest pivots, each as one number."""
    first, second = np.array(list(combinations(range(min(NEAREST, len(pivots))), 2)) or [(0, 0)]).T

    def nearest(vectors: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(vectors), 1024):
            closeness = unit(vectors.iloc[at : at + 1024]) @ pivots.T
            few = min(NEAREST, len(pivots))
            best = np.sort(np.argpartition(-closeness, few - 1, axis=1)[:, :few], axis=1).astype(np.int64)
            found += list(best[:, first] * len(pivots) + best[:, second])
        return pd.Series(found, dtype=object)

    return F.pandas_udf(nearest, "array<bigint>")(vector)


def cosine(one: str, other: str) -> Column:
    """Cosine in double precision."""
    compare = lambda a, b: pd.Series(np.einsum("ij,ij->i", unit(a), unit(b)) if len(a) else [], dtype="float64")
    return F.pandas_udf(compare, "double")(one, other)


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least `least`.

    Returns per vector: vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id that links reach)
    and kept (whether it is that vector). Vectors that are null, zero, or hold null or non-finite components link
    with nothing, nor do those without a label. Equal vectors are one in the index, and their links are counted, not listed.
    """
    usable = F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    distinct = embeddings.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.select("*", F.size("embedding").alias("width")), "distinct-vectors")
    rows = distinct.count()
    if not rows:
        return embeddings.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # Most vectors have the same length; the others are few and compared directly.
    width = distinct.groupBy("width").count().orderBy(F.desc("count"), "width").first()["width"]
    wanted = min(MOST_PIVOTS, math.ceil(PIVOTS_PER_ROOT * math.sqrt(rows)))
    sample = distinct.where(F.col("width") == width).orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").toPandas()
    pairs = pivot_pairs(F.col("embedding"), apart(unit(sample["embedding"]), 0.8))
    lists = distinct.where(F.col("width") == width).select("label", "id", pairs.alias("pairs")).select("label", "id", F.explode("pairs").alias("pair"))
    lists = stored(lists, "pivot-lists")
    met = lists.join(lists.select("label", "pair", F.col("id").alias("other")), ["label", "pair"]).where("id < other")
    # s common pivots make s (s - 1) / 2 common pairs.
    candidates = met.groupBy("id", "other").count().where(F.col("count") >= SHARED * (SHARED - 1) // 2)
    odd = distinct.where(F.col("width") != width).select("label", "width", "id")
    candidates = candidates.select("id", "other").union(odd.join(odd.withColumnRenamed("id", "other"), ["label", "width"]).where("id < other").select("id", "other"))

    vectors = distinct.select("id", "embedding", "copies")
    others = vectors.select(F.col("id").alias("other"), F.col("embedding").alias("other_embedding"), F.col("copies").alias("other_copies"))
    compared = candidates.join(vectors, "id").join(others, "other").withColumn("cosine", cosine("embedding", "other_embedding"))
    links = stored(compared.where(F.col("cosine") >= least).select("id", "other", "copies", "other_copies"), "vector-links")

    linked = links.select("id", F.col("other_copies").alias("n")).union(links.select("other", "copies")).groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
    named = distinct.join(linked, "id", "left").join(components, "id", "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("_links"), F.coalesce("component_id", "id").alias("_component"),
    )
    joined = embeddings.join(named, (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("_component", "vec_id")
    return joined.select("vec_id", F.coalesce("_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
