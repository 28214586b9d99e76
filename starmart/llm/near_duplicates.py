"""Find near-duplicate documents with MinHash and tensored banding.

A document is its set of word shingles. Two small collections of MinHash bands are computed, and
each table's key combines a band of the first with a band of the second: 8 + 8 bands give 64
tables for the work of 16. Documents with a common key are candidates, and a link counts only
when their whole shingle sets are similar enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import stored
from starmart.llm.words import word_hashes

#: Bands in each of the two collections, and MinHash values in a band. At a similarity of 0.8 a pair
#: shares a key with probability (1 - (1 - 0.8 ** 2) ** 8) ** 2 = 0.9994.
BANDS, ROWS = 8, 2

_MIX = np.random.default_rng(11).integers(1 << 62, 1 << 63, (2 * BANDS * ROWS, 1), np.uint64) | np.uint64(1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of so many words; ASCII capitals count as small.

    A text of fewer words has one shingle, all of it; a text without words has none.
    """
    hashes = word_hashes((text or b"").lower().split())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    shingles = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = (shingles ^ hashes[i : len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """The MinHash bands of both collections, each folded into one 64-bit value."""
    least = np.full(len(_MIX), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 8192):
        mixed = shingles[at : at + 8192] * _MIX
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum(least, (mixed * np.uint64(0xD6E8FEB86659FD93)).min(axis=1))
    folded = np.zeros(2 * BANDS, np.uint64)
    for row in least.reshape(2 * BANDS, ROWS).T:
        folded = (folded ^ row) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return folded.view(np.int64)


SKETCH = "doc_id bigint, n_shingles bigint, content binary, bands array<bigint>"


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document: the size of its shingle set, a digest of the set and its bands."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                content = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                rows.append((doc_id, len(shingles), content, bands_of(shingles) if len(shingles) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "bands"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInPandas(sketch, SKETCH)


def table_keys(distinct: DataFrame) -> DataFrame:
    """(key, doc_id) for each table: a band of the first collection with one of the second."""
    first = distinct.select("doc_id", "bands", F.posexplode(F.slice("bands", 1, BANDS)).alias("i", "left"))
    both = first.select("doc_id", "i", "left", F.posexplode(F.slice("bands", BANDS + 1, BANDS)).alias("j", "right"))
    return both.select(F.xxhash64("i", "left", "j", "right").alias("key"), "doc_id")


#: Bands that candidates must have in common. A pair at 0.8 has fewer with probability 0.00002.
COMMON_BANDS = 3


def families(distinct: DataFrame) -> DataFrame:
    """(doc_id, family): documents joined by candidate links, which are not yet confirmed.

    In each table every document is linked to the smallest doc_id with its key, so a key costs as many links
    as it has documents.
    """
    centre = F.min("doc_id").over(Window.partitionBy("key")).alias("centre")
    stars = table_keys(distinct).select("doc_id", centre).where("doc_id != centre").distinct()
    one, other = distinct.select("doc_id", "bands"), distinct.select(F.col("doc_id").alias("centre"), F.col("bands").alias("others"))
    common = F.size(F.filter(F.zip_with("bands", "others", lambda x, y: x == y), lambda same: same))
    near = stars.join(one, "doc_id").join(other, "centre").where(common >= COMMON_BANDS)
    joined = connected_components(near.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")))
    return joined.select(F.col("id").alias("doc_id"), F.col("component_id").alias("family"))


#: Most documents and shingles, about, in half of what one task compares.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000


def dealt_in_blocks(members: DataFrame) -> DataFrame:
    """Add `left` and `right`: the block pairs of its family in which a document is compared.

    A family of one block is compared in one task. A larger one is cut into blocks by a hash, and each pair of
    blocks goes to a task of its own, so no task grows with the family.
    """
    sizes = members.groupBy("family").agg(
        F.greatest(
            F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1)
        ).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    dealt = members.join(sizes, "family").withColumn("own", own).withColumn("other", F.explode(others))
    return dealt.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other")).drop("own", "other", "blocks")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count[number] > 1
    number, owner = np.unique(number[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, 8192):
        at = slice(*np.searchsorted(number, [first, first + 8192]))
        held = np.zeros((len(sets), 8192), np.float32)
        held[owner[at], number[at] - first] = 1
        common += held @ held.T
    return common


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple[int, int]]:
    """Links from each document to one of its component, enough to hold the component together."""
    links, left = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        front = [root] if left[root] else []
        left[root] = False
        while front:
            near = np.flatnonzero(linked[front.pop()] & left)
            left[near] = False
            links += [(int(ids[i]), int(ids[root])) for i in near]
            front += near.tolist()
    return links


def confirmed_links(members: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) within families whose whole shingle sets are similar enough, as spanning trees."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        sets = [shingle_set(text, words) for text in group["text"]]
        size = np.array([len(s) for s in sets], np.float64)
        common = common_shingles(sets).astype(np.float64)
        linked = 100 * common >= percent * (size[:, None] + size - common)
        return pd.DataFrame(spanning_links(group["doc_id"].to_numpy(), linked), columns=["a", "b"], dtype="int64")

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    dealt = dealt_in_blocks(members.join(texts, "doc_id"))
    return dealt.groupBy("family", "left", "right").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word shingles are at least `percent` percent similar.

    Returns per document: doc_id, n_shingles, component_id (the smallest doc_id that links reach, itself included) and
    kept (whether it is that document). Texts that are null or have no words are linked with nothing. So are rows
    without a doc_id: they are kept, have no component_id and stand for no other document. Other doc_ids must be unique.
    """
    sketched = stored(sketches(documents, words), "shingle-sketches")
    # Documents with equal sets are one from here on; the smallest doc_id stands for them.
    distinct = stored(
        sketched.where("content is not null and doc_id is not null").groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one")).select("content", "one.*"),
        "distinct-sketches",
    )
    members = families(distinct).join(distinct.select("doc_id", "n_shingles"), "doc_id")
    components = connected_components(confirmed_links(members, documents, words, percent))
    named = distinct.join(components, distinct["doc_id"] == components["id"], "left").select(
        F.col("content").alias("_content"), F.coalesce("component_id", "doc_id").alias("_component")
    )
    labelled = sketched.join(named, (sketched["content"] == named["_content"]) & sketched["doc_id"].isNotNull(), "left")
    component = F.coalesce("_component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
