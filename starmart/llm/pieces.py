"""Encode texts into the pieces of a SentencePiece model, and decode them.

Words are marked with the space before them. The distinct words of a batch are sorted, which walks their trie
depth first: each word takes over the forward table of the prefix it shares with the one before and only
extends it. The table has, for each prefix, the last piece of its best segmentation.

In a model of merges the best segmentation is the one that merging leaves. Of the pieces that end a prefix only one
continues a segmentation of what precedes so that merging would keep both apart, so the table needs
no sums of scores, and the pieces are those of the SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words and pairs of pieces that a worker remembers; beyond this it starts afresh.
MOST_REMEMBERED = 600_000


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Matches the words of a text: runs of characters that pieces join, with the spaces before them.

    No piece reaches from one word into the next, so each has the pieces that it has within the text.
    Letters and punctuation are usually apart, which leaves far fewer different words.
    """
    kin: dict[str, set[str]] = {}
    for pair in {pair for piece in pieces for pair in zip(piece, piece[1:]) if SPACE not in pair}:
        joined = set(pair).union(*(kin.get(letter, ()) for letter in pair))
        for letter in joined:
            kin[letter] = joined
    groups = sorted({id(group): group for group in kin.values()}.values(), key=len, reverse=True)
    runs = [f"[{re.escape(''.join(sorted(group)))}]+" for group in groups]
    return re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+", re.S)


class Remembered(dict):
    """What a function returns for each key, found out when first asked for."""

    def __init__(self, find: Callable) -> None:
        self.find = find

    def __missing__(self, key):
        self[key] = found = self.find(key)
        return found


class Pieces:
    """A model's pieces, with what was found out about words so far."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.word = word_pattern(self.ids)
        # Pieces of two letters or more by their last three letters, or all they have, longest first.
        endings: dict[str, set[int]] = {}
        for piece in self.ids:
            endings.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {
            ending: sorted(found | ({2} if ending[-2:] in self.ids else set()), reverse=True)
            for ending, found in endings.items()
            if len(ending) > 1
        }
        self.decoded = [b""] * len(model)
        for piece, i in self.ids.items():
            self.decoded[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.decoded[i] = bytes([byte])
        # Whether merging leaves two neighbouring pieces as they are.
        self.apart = Remembered(lambda pair: self.merged(pair[0] + pair[1]) == [*pair])
        self.words: dict[str, bytes] = {}
        self.piece_ids = Remembered(self.bytes_of)

    def merged(self, text: str) -> list[str]:
        """A short text's pieces by merging the best-scored neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def bytes_of(self, piece: str) -> bytes:
        """The ids of a piece, or of its bytes if it is a letter that the model lacks."""
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes.get(byte, self.unknown) for byte in piece.encode("utf-8", "replace")]
        return np.array(ids, np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words along their trie. last[n] is the piece that ends the best segmentation of n letters."""
        ids, apart, lengths = self.ids, self.apart, self.lengths
        before, last = "", [""]
        for word in sorted(words):
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best = word[end - 1]
                for length in lengths.get(word[end - 3 if end > 3 else 0 : end]) or lengths.get(word[end - 2 if end > 2 else 0 : end], ()):
                    if length <= end and (piece := word[end - length : end]) in ids and (length == end or apart[last[end - length], piece]):
                        best = piece
                        break
                last.append(best)
            found, end = [], len(word)
            while end:
                found.append(self.piece_ids[last[end]])
                end -= len(last[end])
            self.words[word] = b"".join(reversed(found))
            before = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set().union(*words) - self.words.keys()
        if len(self.words) + len(new) > MOST_REMEMBERED:
            self.words.clear()
            new = set().union(*words)
        if len(self.apart) > MOST_REMEMBERED:
            self.apart.clear()
        self.learn(new)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, found)), np.int32) for found in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that marks its first word."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


_models: dict[str, Pieces] = {}


def model_of(file: str) -> Pieces:
    """The model of a file; one per worker process."""
    if file not in _models:
        _models[file] = Pieces(file)
    return _models[file]


#: Texts encoded together: more share more prefixes, fewer take less memory.
BATCH_TEXTS = 1000


def decoded(ids: Column, model_file: str) -> Column:
    """The text of an array of ids; null stays null."""

    def decode(rows: pd.Series) -> pd.Series:
        model = model_of(model_file)
        return pd.Series([None if ids is None else model.decode(np.asarray(ids)) for ids in rows], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


ENCODED = "doc_id bigint, ids array<int>, n_ids bigint, restored boolean"


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids, n_ids and `restored`: whether decoding the ids gives the text again.

    It doesn't where a text holds the mark for a space itself. Null texts count as empty.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_of(model_file)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at : at + BATCH_TEXTS]
                ids = model.encode(part["text"].tolist())
                restored = [model.decode(found) == text for found, text in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].tolist(), "ids": ids, "n_ids": [len(found) for found in ids], "restored": restored}).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(encode, ENCODED)
