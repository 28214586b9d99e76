"""Mine hard negatives: for an anchor and one of its best matches, strong matches of another label that score a bit lower.

Vectors are scored against anchors in blocks. The pairs that can matter are packed into keys of anchor, descending
score and id, which one shuffle deals by anchor and sorts. A single pass along the sorted keys does the rest: a positive
opens a window of scores, and the negatives that follow fall into the open windows. No anchor's pairs are held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.top_matches import finite
from starmart.llm.whole_scores import first_places, whole, whole_scores

#: Vectors and anchors that one task scores against each other, and anchors scored at once.
BLOCK_VECTORS, BLOCK_ANCHORS, AT_ONCE = 8192, 4096, 128

PAIRS = "anchor_id bigint, vec_id bigint, score bigint"
MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def negatives_in_windows(keys: Iterable[tuple], negatives: int, least: int, most: int) -> Iterator[tuple]:
    """Rows of MINED from sorted keys (anchor, ~score, whether a negative, id).

    At equal scores positives come first, so their windows are open in time.
    """
    for anchor, pairs in groupby(keys, itemgetter(0)):
        windows: list[list[int]] = []
        for _, descending, is_negative, vector in pairs:
            score = ~descending
            if not is_negative:
                windows.append([vector, score, 0])
                continue
            # Scores only fall from here, so a window that they have left or filled stays shut.
            windows = [w for w in windows if w[2] < negatives and least * w[1] <= 100 * score]
            for window in windows:
                if 100 * score <= most * window[1]:
                    window[2] += 1
                    yield anchor, window[0], window[2], vector, window[1], score


def scored_in_blocks(vectors: DataFrame, anchors: DataFrame, together: list[str], scale: int, pick: Callable) -> DataFrame:
    """Pairs that `pick` chooses from each anchor's scores in each block of vectors.

    Only rows equal in the columns `together` meet. `pick` gets one anchor (a named tuple), the block's ids and labels, and
    the scores, and returns places in the block.
    """
    sizes = [max(1, -(-table.count() // most)) for table, most in ((vectors, BLOCK_VECTORS), (anchors, BLOCK_ANCHORS))]

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own), every).groupBy(*together, "block", "anchor_block")

    def score(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), np.int64)]
        if len(block) and len(asked):
            ids, labels, components = block["vec_id"].to_numpy(), block["label"].to_numpy(), whole(block["embedding"], scale)
            for at in range(0, len(asked), AT_ONCE):
                some = asked.iloc[at : at + AT_ONCE]
                for anchor, scores in zip(some.itertuples(), whole_scores(whole(some["embedding"], scale), components)):
                    places = pick(anchor, ids, labels, scores)
                    found.append(np.stack([np.full(len(places), anchor.vec_id), ids[places], scores[places]]))
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor_id", "vec_id", "score"])

    blocks = dealt(vectors, "block", sizes[0], "anchor_block", sizes[1])
    return blocks.cogroup(dealt(anchors, "anchor_block", sizes[1], "block", sizes[0])).applyInPandas(score, PAIRS)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score `least` to `most` percent of the positive.

    `vectors` has vec_id, label and embedding; `anchor` tells from these columns which rows are anchors. Scores are inner
    products of floor(scale * x). An anchor's positives are the `positives` other rows of its label that score highest.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; higher scores come first,
    ties by smaller vec_id. A pair without such negatives has no row.

    Rows with a null vec_id or label take no part, nor do vectors that are null, empty or hold null or non-finite components.
    Vectors of different lengths don't meet. Of rows that repeat a vec_id the one with the smallest label and vector
    counts. An empty table gives no rows; other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")
    row = F.struct("label", "embedding", F.coalesce(anchor, F.lit(False)).alias("is_anchor"))
    rows = vectors.where(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = stored(rows.select("vec_id", "row.*", F.size("row.embedding").alias("width")), "negatives-vectors")
    anchors, rows = stored(rows.where("is_anchor").drop("is_anchor"), "negatives-anchors"), rows.drop("is_anchor")

    def pick_positives(one, ids, labels, scores):
        others = np.flatnonzero(ids != one.vec_id)
        return others[first_places(scores[others], ids[others], positives)]

    # The first positives of a block hold those of all blocks; the rank limit is applied before rows are shuffled.
    found = scored_in_blocks(rows, anchors, ["width", "label"], scale, pick_positives)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = stored(found.withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"), "negatives-positives")

    def pick_negatives(one, ids, labels, scores):
        others, places = np.flatnonzero(labels != one.label), set()
        for positive in map(int, one.positive_scores):
            low, high = -(-least * positive // 100), most * positive // 100
            inside = others[(scores[others] >= low) & (scores[others] <= high)]
            places.update(inside[first_places(scores[inside], ids[inside], negatives)].tolist())
        return np.array(sorted(places), np.int64)

    opened = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positive_scores"))
    below = scored_in_blocks(rows, anchors.join(opened, "vec_id"), ["width"], scale, pick_negatives)
    pairs = stored(best.withColumn("negative", F.lit(False)).union(below.withColumn("negative", F.lit(True))), "negatives-pairs")

    spark = vectors.sparkSession
    keys = pairs.rdd.map(lambda pair: ((pair.anchor_id, ~pair.score, pair.negative, pair.vec_id), None))
    ordered = keys.repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: hash(key[0]))
    return spark.createDataFrame(ordered.keys().mapPartitions(lambda part: negatives_in_windows(part, negatives, least, most)), MINED)
