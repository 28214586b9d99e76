"""The tree of conversations that begin alike, with what each shared beginning would save.

Conversations are sorted by their turns and dealt to blocks. Within a block, each conversation's number of turns in common
with the one before it fills a sparse table of range minima. From that table every candidate prefix finds the first and
last conversation that have it by a binary search to either side, on its own; counts and sums over such an interval are
differences of running totals. A prefix whose interval reaches a block's edge leaves one part per block, and these parts
are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.operators.joins import join_small

#: Conversations in a block, about, and how far apart ids listed in one row may be.
BLOCK_CONVERSATIONS, LISTED_IDS = 8192, 4096
#: Bytes of a turn's digest, whose sequence is what conversations are sorted by.
DIGEST = 16

NODES = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    shared bigint, above bigint, ends_sha256 string, node binary, parent binary"""
NO_ENDS = hashlib.sha256(b"").hexdigest()


class RangeMinima:
    """Minima of all runs of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << len(self.levels) - 1):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum from each first to its last place, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.levels[k][first[some]], self.levels[k][last[some] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from each start to the right (step 1) or left (-1), are at least `least`."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            run = self.levels[k]
            at = start + count if step > 0 else start - count - (1 << k) + 1
            inside = (at >= 0) & (at < len(run))
            count += np.where(inside & (run[np.where(inside, at, 0)] >= least), 1 << k, 0)
        return count


def common_turns(key: bytes, other: bytes) -> int:
    """The number of turns with which both begin."""
    if not (n := min(len(key), len(other)) // DIGEST):
        return 0
    alike = (np.frombuffer(key, np.uint64, 2 * n) == np.frombuffer(other, np.uint64, 2 * n)).reshape(n, 2).all(axis=1)
    return n if alike.all() else int(alike.argmin())


def block_nodes(block: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one block's conversations, or their parts, from rows sorted by place, key and conv_id.

    The block's own rows have place 1. One of place 0 has the last key of the block before, one of place 2 the first key of the
    next. Parts have a node digest, and children of parts a parent digest; the other nodes are complete.
    """
    keys, place = block["key"].tolist(), block["place"]
    rows = slice(int((place == 0).sum()), int((place < 2).sum()))
    # Turns in common with the conversation before and after each; -1 where there is none.
    common = np.array([-1, *map(common_turns, keys, keys[1:]), -1])
    shared, next_shared = common[:-1][rows], common[1:][rows]
    keys, ids, texts = keys[rows], block["conv_id"].iloc[rows].to_numpy(np.int64), block["chars"].iloc[rows].tolist()
    count, turns = len(keys), np.array([len(key) // DIGEST for key in keys])

    # Running totals of code points, one place for each depth of each conversation.
    chars = [np.concatenate(([0], np.cumsum(np.asarray(n, np.int64)))) for n in texts]
    shared_chars = np.array([chars[i][max(0, n)] for i, n in enumerate(shared)])
    leaves = np.concatenate(([0], np.cumsum(turns > next_shared)))
    saved = np.concatenate(([0], np.cumsum(shared_chars)))

    # Each prefix is a candidate where it first occurs in the block.
    inner = shared.copy()
    inner[0] = -1
    new = turns - inner
    first = np.repeat(np.arange(count), new)
    offset = np.cumsum(new) - new
    depth = np.arange(len(first)) - np.repeat(offset, new) + np.repeat(inner, new) + 1
    minima, smallest = RangeMinima(inner), RangeMinima(ids)

    def interval(place: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return place - minima.reach(place, depth, -1), place + minima.reach(place + 1, depth, 1)

    left, right = interval(first, depth)
    starts = depth > shared[left]  # no earlier block has the prefix
    part = ~starts | ((right == count - 1) & (depth <= next_shared[-1]))

    above = np.maximum(depth - 1, 0)
    parent_left, parent_right = interval(first, above)
    parent = offset[parent_left] + above - inner[parent_left] - 1
    children = np.bincount(parent[starts & (depth > 0)], minlength=len(first))

    prefix = lambda which: hashlib.blake2b(keys[first[which]][: DIGEST * depth[which]], digest_size=DIGEST).digest()
    digests = {int(which): prefix(which) for which in np.flatnonzero(part)}
    ends = block["ends_sha256"].iloc[rows].to_numpy()
    ended = starts & (turns[left] == depth)
    return pd.DataFrame({
        "conv_id": smallest.over(left, right), "depth": depth,
        "parent_conv_id": pd.Series(smallest.over(parent_left, parent_right)).where(depth > 0).astype("Int64"),
        "n_convs": right - left + 1, "n_children": children, "n_leaves": leaves[right + 1] - leaves[left],
        # What a node's first conversation shares with the one before it is none of the node's.
        "shared": saved[right + 1] - saved[left + starts], "above": [int(chars[i][d]) for i, d in zip(first, above)],
        "ends_sha256": np.where(ended, ends[left], None),
        "node": [digests.get(i) for i in range(len(first))], "parent": [digests.get(i) if d else None for i, d in zip(parent, depth)],
    })


def listed_ends(conversations: DataFrame) -> DataFrame:
    """For the smallest conv_id of each group of equal conversations: the SHA-256 of all their ids, ascending and comma-joined.

    Ids are joined into rows of at most LISTED_IDS first, and the rows of a group are read in order without being gathered.
    """
    group = F.sha2("key", 256).alias("same")
    rows = conversations.groupBy(group, F.floor(F.col("conv_id") / LISTED_IDS).alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    rows = rows.select("same", "part", F.col("ids")[0].alias("conv_id"), F.array_join("ids", ",").alias("ids"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same, first, state = None, None, None
        for batch in batches:
            done = []
            for group, conv_id, ids in zip(batch["same"], batch["conv_id"], batch["ids"]):
                if group == same:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((first, state.hexdigest()))
                same, first, state = group, conv_id, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["conv_id", "ends_sha256"])
        if state:
            yield pd.DataFrame([(first, state.hexdigest())], columns=["conv_id", "ends_sha256"])

    return rows.repartition("same").sortWithinPartitions("same", "part").select("same", "conv_id", "ids").mapInPandas(hashes, "conv_id bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the root (depth 0, before any turn) on.

    `turns` has conv_id, turn, role and text; `conversations` may name further conv_ids, which have no turns. Turns go by turn (null
    first), then role and text; null roles and texts count as empty. Returns, per node: conv_id (the smallest that begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes from here on), saved_tokens (code points of texts from here on
    that are repeats of an earlier conversation's) and ends_sha256 (of the comma-joined ids of the conversations that end here).

    Repeated rows are turns of their own. Rows without a conv_id take no part; other columns are ignored; without any
    conversation there are no rows. A conversation takes 24 bytes a turn in its block, whatever the length of its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text).cast("binary")))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), F.length(text).cast("bigint").alias("chars"), digest.alias("digest")).alias("said"))
    if conversations is not None:
        said = said.union(conversations.select("conv_id", F.lit(None).cast(said.schema["said"].dataType)))
    # collect_list leaves out the nulls of conversations without turns.
    listed = said.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))
    key = F.unhex(F.array_join(F.transform("said.digest", F.hex), ""))
    listed = stored(listed.select("conv_id", key.alias("key"), F.col("said.chars").alias("chars")), "conversations")
    listed = listed.join(listed_ends(listed), "conv_id", "left")

    blocks = max(1, -(-listed.count() // BLOCK_CONVERSATIONS))
    dealt = listed.repartitionByRange(blocks, "key", "conv_id").withColumn("block", F.spark_partition_id())
    dealt = stored(dealt, "conversation-blocks")
    # One row for each block, with the conversations at its edges.
    edges = dealt.groupBy("block").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    by_place = Window.orderBy("block")
    edges = edges.select("block", F.lag("last").over(by_place).alias("before"), F.lead("first").over(by_place).alias("after"))
    edges = edges.select("block", F.explode(F.array(F.struct(F.lit(0).alias("place"), F.col("before").alias("key")), F.struct(F.lit(2).alias("place"), F.col("after").alias("key")))).alias("edge"))
    neighbours = edges.where("edge.key is not null").select("block", "edge.place", "edge.key", F.lit(0).cast("bigint").alias("conv_id"))
    rows = dealt.select("*", F.lit(1).alias("place")).unionByName(neighbours, allowMissingColumns=True)

    find = lambda block: block_nodes(block.sort_values(["place", "key", "conv_id"], ignore_index=True))
    nodes = stored(rows.groupBy("block").applyInPandas(find, NODES), "conversation-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "shared")]
    parts = nodes.where("node is not null").groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, *[F.max(c).alias(c) for c in ("above", "ends_sha256", "parent")])
    parts = stored(parts, "shared-nodes")
    whole = nodes.where("node is null").unionByName(parts, allowMissingColumns=True)

    # A node whose parent is complete in its block knows it; its own id keeps these rows from meeting in one task.
    tie = F.coalesce("parent", F.hex("conv_id").cast("binary"))
    names = parts.select(F.col("node").alias("tie"), F.col("depth").alias("above_depth"), F.col("conv_id").alias("part_parent"))
    named = join_small(whole.withColumns({"tie": tie, "above_depth": F.col("depth") - 1}), names, ["tie", "above_depth"], "left", bound_rows=parts.count())
    saved = (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_tokens")
    return named.select("conv_id", "depth", F.coalesce("part_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
                        "n_leaves", saved, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
