"""Pack tokenised documents into fixed-length training sequences.

A document becomes its token ids and an end mark. Documents longer than a sequence are cut into
full pieces, of which only the first may be shorter. Each piece then goes where the
sum of squares over residual gaps (how many open sequences have each amount of room left) becomes
smallest, which keeps the gaps varied so that later pieces find a place that fits.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED_COLUMNS = PIECE_COLUMNS + ", sequence_id bigint, offset bigint"

#: Pieces packed together by one task. Each group leaves at most a few sequences unfilled.
GROUP_PIECES = 8192

_encoders: dict = {}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, such as an end-of-text mark, with their ids."""
    with open(tokenizer_json, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def byte_encoder(rank_file: str, added: Mapping[str, int]):
    """The byte-level BPE of a rank file with added tokens; one per worker process."""
    import tiktoken

    if (key := (rank_file, *sorted(added.items()))) not in _encoders:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))
    return _encoders[key]


def piece_bounds(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than the capacity."""
    first = tokens % capacity or min(tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, tokens, capacity)]


def token_pieces(documents: DataFrame, rank_file: str, added: Mapping[str, int], end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document: its place in the document, length and CRC-32 of its ids.

    A null text counts as empty and gives one piece that holds the end mark alone. An added
    token in the text becomes its own id.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(rank_file, added)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                # Lone surrogates can't come out of Spark's UTF-8, so every text encodes.
                ids = encoder.encode(text or "", allowed_special="all")
                ids.append(end_id)
                data = memoryview(np.array(ids, dtype="<u4").tobytes())
                rows += [
                    (doc_id, number, start, length, zlib.crc32(data[4 * start : 4 * (start + length)]))
                    for number, (start, length) in enumerate(piece_bounds(len(ids), capacity))
                ]
            table = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, PIECE_COLUMNS)


def place_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and offset of each length, taken in the given order.

    With N(g) open bins that have g places left, each length goes to the bin after which the sum of
    N(g) squared is smallest. A bin is opened only when no open one has room; ties go to the
    smallest gap, and among equal gaps to the bin used last.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        fits = count[length:]
        gaps = fits.nonzero()[0]
        if gaps.size:
            # Moving a bin from gap g to g - length changes the sum by 2 (N(g - length) - N(g) + 1). A bin that gets full
            # leaves the sum, which then changes by 1 less than this with N(0) = 0; so it goes first among equals.
            change = np.where(gaps == 0, 0, count[gaps]) - fits[gaps]
            gap = int(gaps[change.argmin()]) + length
            bins[i] = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, bins[i] = capacity, opened
            opened += 1
        offsets[i] = capacity - gap
        if gap > length:
            open_bins[gap - length].append(int(bins[i]))
            count[gap - length] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Add sequence_id and offset to pieces, which are packed in groups dealt by a hash of the piece."""

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = place_by_sum_of_squares(group["length"].to_numpy(), capacity)
        number = int(group["packing_group"].iloc[0])
        return group.drop(columns="packing_group").assign(sequence_id=(number << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(fill, PLACED_COLUMNS)


def pack_documents(documents: DataFrame, rank_file: str, added: Mapping[str, int] | None = None, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated
    rows are packed once each; an empty table gives no rows; other columns are ignored. The pieces'
    lengths are stored first, so a lost executor costs no second tokenisation.
    """
    pieces = stored(token_pieces(documents, rank_file, added or {}, end_id, capacity), "token-pieces")
    return pack_pieces(pieces, capacity, max(1, -(-pieces.count() // GROUP_PIECES)))
