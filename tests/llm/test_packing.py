"""Packing against the tokenizers library and a plain sum of squares; texts and lengths are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.packing import added_tokens, pack_documents, place_by_sum_of_squares
from starmart.llm.queries import tokenizer_file


def test_ids_equal_those_of_the_library(spark):
    draw = random.Random(1)
    special = list(added_tokens(tokenizer_file("byte_bpe_50k.json")))
    parts = ["word ", "Ünï\n\n", "  ", "12345", "\U0001f600", "don't", "\x00", *special, special[0][:-1], " " + special[0]]
    texts = {i: "".join(draw.choices(parts, k=draw.choice([1, 5, 900]))) for i in range(60)} | {100: None, 101: ""}
    rows = [*texts.items(), (101, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), added_tokens(tokenizer_file("byte_bpe_50k.json"))).collect()
    library, found = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in packed)
    wanted = Counter()
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [(r["start"], r["length"]) for r in packed if r["doc_id"] == i][: 1 if i == 101 else None]
        assert sum(length for _, length in bounds) == len(ids)
        wanted.update((i, start, length, zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes())) for start, length in bounds)
    assert found == wanted
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert pack_documents(docs.where("false"), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_places_have_the_smallest_sum_of_squares():
    draw = random.Random(2)
    for _ in range(40):
        capacity = draw.randint(5, 30)
        lengths = [draw.randint(1, capacity) for _ in range(120)]
        bins, offsets = place_by_sum_of_squares(np.array(lengths), capacity)
        filled = []
        for length, chosen, offset in zip(lengths, bins.tolist(), offsets.tolist()):
            after = lambda at: sum(n * n for n in Counter(capacity - f - length * (i == at) for i, f in enumerate(filled) if f + length * (i == at) < capacity).values())
            fitting = {at: after(at) for at, f in enumerate(filled) if f + length <= capacity}
            if not fitting:
                filled.append(0)
            else:
                assert fitting[chosen] == min(fitting.values())
            assert filled[chosen] == offset
            filled[chosen] += length
