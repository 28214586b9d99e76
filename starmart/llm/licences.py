"""Find licence notices with a positional index of rare words.

Each notice is a phrase. The corpus tells how rare the phrases' words are; the rarest words of each
phrase are its entries in the index, with their places in the phrase. A text's words that have an
entry each propose where a phrase would start; where all entries of a phrase agree on a start, the
phrase's words are compared there.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A licence phrase; `key` is the part that must stand word by word, by default all of it."""

    label: str
    phrase: str
    key: str = ""


#: Short phrases whose every place is counted.
BASE_NOTICES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

#: Openings and mandatory phrases of public licences.
LICENCE_NOTICES = (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0 universal"),
    Notice("gpl-2.0", "gnu general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person obtaining a copy"),
    Notice("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
)

#: Rarest words of a phrase that the index holds.
ENTRIES = 3
#: Share of a phrase's words that must stand in their places, the key phrase aside.
MATCHED = 0.75

_WORD_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or 48 <= code <= 57 or 97 <= code <= 122 else 32
    for code in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text: runs of digits, letters a to z and characters beyond ASCII."""
    return (text or b"").translate(_WORD_BYTES).split()


def rarity(documents: DataFrame, notices: tuple[Notice, ...]) -> dict[bytes, float]:
    """Inverse document frequency over all documents, for the words of the notices."""
    vocabulary = frozenset(word for notice in notices for word in notice.phrase.encode().split())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            found[b""] += len(batch)
            for text in batch["text"]:
                found.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame({"word": list(found), "documents": list(found.values())})

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, documents bigint")
    totals = {bytes(row["word"]): row["total"] for row in counted.groupBy("word").agg(F.sum("documents").alias("total")).collect()}
    return {word: math.log((1 + totals.get(b"", 0)) / (1 + totals.get(word, 0))) for word in vocabulary}


class NoticeIndex:
    """Postings of the rarest words of each notice: word -> (notice number, place in the phrase)."""

    def __init__(self, notices: tuple[Notice, ...], idf: dict[bytes, float]) -> None:
        self.notices = notices
        self.phrases = [notice.phrase.encode().split() for notice in notices]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.entries, self.keys = [], []
        for number, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            key = (notice.key or notice.phrase).encode().split()
            start = next(i for i in range(len(phrase)) if phrase[i : i + len(key)] == key)
            self.keys.append((start, key))
            # Entries come from the key phrase, whose words must all be there.
            rarest = sorted(range(start, start + len(key)), key=lambda i: (-idf[phrase[i]], i))[:ENTRIES]
            self.entries.append(len(rarest))
            for place in rarest:
                self.postings[phrase[place]].append((number, place))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(notice number, first word of its key, share of the phrase matched) of each place."""
        present = self.postings.keys() & set(words)
        if not present:
            return []
        agreed: Counter[tuple[int, int]] = Counter()
        for at, word in enumerate(words):
            if word in present:
                agreed.update((number, at - place) for number, place in self.postings[word])
        found = []
        for (number, start), entries in agreed.items():
            key_start, key = self.keys[number]
            first = start + key_start
            if entries < self.entries[number] or first < 0 or words[first : first + len(key)] != key:
                continue
            phrase = self.phrases[number]
            there = sum(0 <= start + i < len(words) and words[start + i] == word for i, word in enumerate(phrase))
            found.append((number, first, there / len(phrase)))
        return found


RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def scan_licences(documents: DataFrame, base: tuple[Notice, ...] = BASE_NOTICES, more: tuple[Notice, ...] = LICENCE_NOTICES) -> DataFrame:
    """Licence notices in every whole text: doc_id, counts, places, labels and a score.

    n_base, first_word, last_word and base_labels tell of the `base` phrases, labels of all; the score is the largest
    share of a notice's words that was found. A null or empty text has no words, no labels and score 0.
    """
    index = NoticeIndex(base + more, rarity(documents, base + more))

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            found = index.find(words)
            places = [(start, index.notices[number].label) for number, start, _ in found if number < len(base)]
            base_labels = {label for _, label in places}
            good = [(index.notices[n].label, share) for n, _, share in found if n < len(base) or share >= MATCHED]
            rows.append((
                len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                ",".join(sorted(base_labels)), ",".join(sorted({label for label, _ in good})),
                max((share for _, share in good), default=0.0),
            ))
        table = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
        return table.astype({"first_word": "Int64", "last_word": "Int64"})

    scanned = F.pandas_udf(scan, RESULT)(F.col("text").cast("binary")).alias("found")
    return documents.select("doc_id", scanned).select("doc_id", "found.*")
