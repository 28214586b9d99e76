"""The tree of shared conversation beginnings against a plain one; all chat turns are made up for the tests."""

import hashlib
import random

import pytest

from starmart.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, block string, key int"


def plain_tree(rows, more=()):
    """Every prefix of every conversation in a dictionary."""
    said = {c: [] for c in more}
    for conv, turn, role, text in rows:
        if conv is not None:
            said.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: tuple((role, text) for _, _, role, text in sorted(turns)) for conv, turns in said.items()}
    members = {}
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members.setdefault(said[conv][:depth], []).append(conv)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    return {
        (convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]), sum(not children[x] for x in below(node)),
         sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), hashlib.sha256(",".join(str(c) for c in convs if said[c] == node).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("size", [10_000, 40, 3])
def test_equals_a_plain_tree(spark, monkeypatch, size):
    monkeypatch.setattr(tree, "BLOCK_CONVERSATIONS", size)
    monkeypatch.setattr(tree, "LISTED_IDS", 8)
    draw = random.Random(size)
    texts = ["hi", "", None, "how are you \U0001f600", "\x00", "fine"]
    rows = [(conv * 3 - 50, turn, draw.choice(["user", None]) if turn else "user", draw.choice(texts[: 2 + turn])) for conv in range(150) for turn in range(draw.choice([1, 2, 3, 5]))]
    rows += [(1000 + i, turn, "user", "hi") for i in range(60) for turn in range(3)]  # equal conversations
    rows += [(2000, turn, "user", "hi") for turn in range(40)] + [(2001, None, "user", "hi"), (2001, 0, "user", "hi"), (2001, 0, "user", "hi"), (None, 1, "user", "hi")]
    more = [5000, 5001, 1000]
    found = tree.prefix_tree(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), spark.createDataFrame([(c,) for c in more], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_tree(rows, more)


def test_few_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tree.prefix_tree(none).count() == 0
    only = tree.prefix_tree(none, spark.createDataFrame([(7,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,9").hexdigest())]
