"""Hard negatives against a plain search over vectors made up for the tests."""

import math

import numpy as np

from starmart.llm import hard_negatives as mining
from starmart.llm.whole_scores import whole_scores

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block string, width string"


def plain_search(rows, is_anchor, positives=5, negatives=3):
    """All scores of every anchor, in Python's own integers."""
    usable = {}
    for vector, embedding, label in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1]), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in embedding):
            usable.setdefault(vector, (label, [math.floor(256 * float(np.float32(x))) for x in embedding]))
    found = set()
    for anchor, (label, a) in usable.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v, other) for v, (other, b) in usable.items() if v != anchor and len(a) == len(b))
        for positive, vector in [(-s, v) for s, v, other in scored if other == label][:positives]:
            fitting = [(-s, v) for s, v, other in scored if other != label and 50 * positive <= 100 * -s <= 95 * positive]
            found |= {(anchor, vector, i + 1, v, positive, s) for i, (s, v) in enumerate(fitting[:negatives])}
    return found


def test_equals_a_plain_search(spark, monkeypatch):
    # Small blocks, so that every anchor meets several.
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(5)
    # Whole quarters give many ties; vectors near zero give positives that score 0 or less.
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 6) / 4], int(rng.integers(0, 3))) for i in range(230)]
    rows += [(i, [0.0] * 6, i % 2) for i in range(230, 236)]
    nan = float("nan")
    rows += [rows[10], (None, [1.0] * 6, 1), (300, None, 1), (301, [], 1), (302, [nan] + [1.0] * 5, 1), (303, [None] + [1.0] * 5, 1),
             (304, [1.0] * 6, None), (305, [1.0, 2.0], 1), (310, [1.0, 2.0], 1), (311, [1.0, 1.0], 2), (312, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)
    found = mining.hard_negatives(table, mining.F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_search(rows, lambda v: v % 5 == 0)
    assert mining.hard_negatives(table.where("false"), mining.F.lit(True)).count() == 0


def test_scores_beyond_doubles_are_exact():
    rows = np.array([[2.0**40, 3.0], [1.0, 2.0], [-1e200, 0.0]])
    others = np.array([[2.0**20 + 1, 5.0], [1.0, 1.0]])
    assert whole_scores(rows, others).tolist() == [[(1 << 40) * ((1 << 20) + 1) + 15, (1 << 40) + 3], [(1 << 20) + 11, 3], [-(1 << 63)] * 2]
