"""Exact search for the vectors with the largest integer inner products, without random access.

Every block of vectors has a sorted list per dimension. A search reads all lists in step, each from the end that
raises the score. A value that was read is known; one that wasn't lies between the last value read and the
list's far end. These bounds give each vector a lower and an upper score. Reading stops when few vectors can
still be among the best, and only theirs are scored in full.

At a common depth the bounds of many queries at once are products of matrices: what is known of a list is its values
clipped at the last one read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.whole_scores import first_places, whole, whole_scores

#: Vectors whose lists one task holds, and queries that it answers.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
#: Shares of the lists after which the bounds are compared, and how many vectors for each wanted one may be left.
DEPTHS, LEFT = (0.25, 0.5, 0.75), 8


def finite(vector: str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def bounds(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper scores of all vectors for each query after `depth` values of each list.

    `lists` has the sorted values of each dimension, a row for each place. Positive weights read from the large
    end, negative ones from the small end.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    large, small = lists[-depth], lists[depth - 1]
    upper = up @ np.maximum(vectors, large).T + down @ np.minimum(vectors, small).T
    lower = up @ np.where(vectors >= large, vectors, lists[0]).T + down @ np.where(vectors <= small, vectors, lists[-1]).T
    return lower, upper


def best_of_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of each query's k best vectors, ties going to smaller ids. All are positions."""
    lists, found = np.sort(vectors, axis=0), []

    def settle(some: np.ndarray, left: np.ndarray) -> None:
        for query, scores in zip(some.tolist(), whole_scores(queries[some], vectors[left])):
            found.extend((query, int(left[i]), int(scores[i])) for i in first_places(scores, ids[left], k))

    waiting = np.arange(len(queries))
    # Bounds are sums of doubles, which are exact only up to some size; beyond it every list is read to the end.
    exact = vectors.shape[1] * np.abs(vectors).max() * np.abs(queries).max() < 2.0**53
    for depth in DEPTHS if exact and len(vectors) > LEFT * k else ():
        lower, upper = bounds(queries[waiting], vectors, lists, max(1, int(depth * len(vectors))))
        enough = np.partition(lower, len(vectors) - k, axis=1)[:, len(vectors) - k]
        can_reach = upper >= enough[:, None]
        done = can_reach.sum(axis=1) <= LEFT * k
        for at in np.flatnonzero(done):
            settle(waiting[at : at + 1], np.flatnonzero(can_reach[at]))
        waiting = waiting[~done]
        if not len(waiting):
            break
    for at in range(0, len(waiting), 64):  # read to the end, every score is known
        settle(waiting[at : at + 64], np.arange(len(vectors)))
    return found


MATCH = "query_id bigint, vec_id bigint, score bigint"


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest scores for each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding, whose components become floor(scale * x). A vector isn't matched with its own
    vec_id, nor with one of another length. Vectors that are null, empty or hold null or non-finite components take no part,
    nor do rows without a vec_id. Of rows that repeat a vec_id the one with the smallest vector counts; scores beyond a bigint
    are held at its ends; an empty table gives no rows. Ties go to the smaller vec_id. Queries and vectors meet in blocks of bounded size.
    """
    usable = [t.where(finite("embedding") & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")) for t in (vectors, queries)]
    rows = [t.agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding")) for t in usable]
    sizes = [max(1, -(-t.count() // most)) for t, most in zip(rows, (BLOCK_VECTORS, BLOCK_QUERIES))]

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), every)

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        # One more than wanted, as a query may find itself.
        found = best_of_block(whole(asked["embedding"], scale), whole(block["embedding"], scale), ids, k + 1)
        return pd.DataFrame([(query_ids[q], ids[v], score) for q, v, score in found], columns=["query_id", "vec_id", "score"])

    keys = ("width", "block", "query_block")
    blocks = dealt(rows[0], "block", sizes[0], "query_block", sizes[1]).groupBy(*keys)
    asked = dealt(rows[1], "query_block", sizes[1], "block", sizes[0]).groupBy(*keys)
    found = blocks.cogroup(asked).applyInPandas(search, MATCH).where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
