"""Remove lines that repeat an earlier line of the corpus, as they are or with one unit changed.

The units of a line are its words. Where a word would be too much of it, in a line of few words, they are its letters.
Equal lines meet by a hash. For lines that differ in one unit (inserted, left out or replaced), each
line emits its deletion neighbourhood: hashes of the line without each of its units. Lines with a
variant in common are compared unit by unit, and the earliest stays.

Only lines that can have such a partner emit variants: if one unit differs, the first or
the last units of both lines are the same, so lines that share neither with any other line are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.words import word_hashes

#: Lines of fewer words are compared letter by letter.
LEAST_WORDS = 8
#: A letter is too much of lines with fewer letters, such as "Chapter 1": only equal ones repeat each other.
LEAST_LETTERS = 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def units_of(line: bytes) -> list[bytes]:
    """What a line is compared by; ASCII capitals count as small letters, and white space between words as one space.

    Letters have a space in front, which tells them from words of one letter.
    """
    words = line.lower().split()
    if len(words) >= LEAST_WORDS:
        return words
    return [b" " + letter.encode(errors="surrogateescape") for letter in b" ".join(words).decode(errors="surrogateescape")]


def has_neighbours(units: list[bytes]) -> bool:
    """Whether one unit is little enough of a line that lines without it are near."""
    return len(units) >= (LEAST_LETTERS if units and units[0].startswith(b" ") else LEAST_WORDS)


class LineHashes:
    """Hashes of any run of units of a text's lines."""

    def __init__(self, text: bytes) -> None:
        lines = [units_of(line) for line in text.split(b"\n")]
        self.compared = np.array([has_neighbours(line) for line in lines])
        words = word_hashes([unit for line in lines for unit in line])
        self.ends = np.cumsum([len(line) for line in lines])
        self.starts = self.ends - [len(line) for line in lines]
        powers = np.full(len(words) + 1, _FACTOR, np.uint64)
        self.inverse = np.full(len(words) + 1, _INVERSE, np.uint64)
        powers[0] = self.inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers[:-1])))

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the units from start to end, the same wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def without(self, line: int, places: np.ndarray) -> np.ndarray:
        """The hashes of a line without the unit at each of the places."""
        start, end = self.starts[line], self.ends[line]
        at = start + places
        before, after = self.sums[at] - self.sums[start], self.sums[end] - self.sums[at + 1]
        return (before + after * np.uint64(_INVERSE)) * self.inverse[start]


def mixed(hashes: np.ndarray, with_number: np.ndarray | int) -> np.ndarray:
    hashes = (hashes ^ np.asarray(with_number, np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def end_length(units: np.ndarray) -> np.ndarray:
    """How many units at a line's ends are compared: the largest power of two in half of it."""
    return 1 << (np.log2(np.maximum(units // 2, 1))).astype(np.int64)


LINES = "doc_id bigint, line_no int, compared boolean, content bigint, head bigint, tail bigint, other_head bigint, other_tail bigint"


def columns(schema: str, parts: list[tuple]) -> pd.DataFrame:
    """One table from parts that hold an array for each column."""
    names = [column.split()[0] for column in schema.split(", ")]
    return pd.DataFrame({name: np.concatenate(values) for name, values in zip(names, zip(*parts))}, columns=names)


def hashed_lines(documents: DataFrame) -> DataFrame:
    """One row per line that has words: its place, a hash of its words and hashes of its ends."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes = LineHashes(text)
                number = np.flatnonzero(hashes.ends > hashes.starts)
                start, end = hashes.starts[number], hashes.ends[number]
                units, ends = end - start, []
                # A partner may have one unit less, so its length of end is used too.
                for length in (end_length(units), np.minimum(end_length(units - 1), units)):
                    ends += [mixed(hashes.run(start, start + length), 2 * length), mixed(hashes.run(end - length, end), 2 * length + 1)]
                parts.append((np.full(len(units), doc_id), number, hashes.compared[number], mixed(hashes.run(start, end), units), *ends))
            yield columns(LINES, parts)

    texts = documents.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInPandas(read, LINES)


VARIANTS = "doc_id bigint, line_no int, variant bigint, role int, line binary"
#: What a variant is: the line itself, the line without a unit, or that with the unit's place.
WHOLE, SHORTER, REPLACED = 0, 1, 2


def deletion_variants(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The deletion neighbourhoods of chosen lines; the row of the whole line holds its text.

    `sides` has twice the number of each line that starts like another one, and one more than that where it
    ends like another one. Units within the common end need not be left out.
    """

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text, sides in zip(batch["doc_id"], batch["text"], batch["sides"]):
                numbers, lines = np.unique(sides // 2), text.split(b"\n")
                hashes = LineHashes(b"\n".join(lines[number] for number in numbers))
                for at, number in enumerate(numbers):
                    units = int(hashes.ends[at] - hashes.starts[at])
                    common = int(end_length(np.array(units - 1)))
                    first = common if 2 * number in sides and 2 * number + 1 not in sides else 0
                    last = units - common if 2 * number not in sides else units
                    places = np.arange(first, last)
                    shorter = hashes.without(at, places)
                    whole = mixed(hashes.run(hashes.starts[[at]], hashes.ends[[at]]), 2 * units)
                    placed = mixed(shorter + places.astype(np.uint64) * np.uint64(_FACTOR), 2 * units + 1)
                    rows = 2 * len(places) + 1
                    line = np.full(rows, None, object)
                    line[0] = lines[number]
                    parts.append((
                        np.full(rows, doc_id), np.full(rows, number), np.concatenate((whole, mixed(shorter, 2 * (units - 1)), placed)),
                        np.repeat([WHOLE, SHORTER, REPLACED], [1, len(places), len(places)]), line,
                    ))
            yield columns(VARIANTS, parts)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.join(chosen, "doc_id").mapInPandas(emit, VARIANTS)


def one_unit_apart(one: Column, other: Column) -> Column:
    """Whether two lines become equal by inserting, leaving out or replacing one unit at most."""

    def compare(lines: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for a, b in zip(lines, others):
            a, b = sorted((units_of(a), units_of(b)), key=len)
            same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
            found.append(a[same + (len(a) == len(b)) :] == b[same + 1 :])
        return pd.Series(found, dtype=bool)

    return F.pandas_udf(compare, "boolean")(one.cast("binary"), other.cast("binary"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, line_no (from 0), first_doc_id and first_line_no.

    Lines are in order of doc_id and place. `first` is the earliest equal line or, for the first of its
    kind, an earlier line that differs in one unit. Blank lines never repeat, and an empty table has no lines. Rows where
    doc_id is null are left alone. Of rows that share a doc_id, lines at the same place count as one line.
    """
    lines = stored(hashed_lines(documents), "line-hashes")
    place = F.struct("doc_id", "line_no")
    first = lines.groupBy("content").agg(F.min(place).alias("first"))
    equal = lines.join(first, "content").where(place != F.col("first")).select("doc_id", "line_no", "first")

    # Each end with the number of its line and side; a line's two lengths of end are often the same.
    ends = [F.struct((F.col("line_no") * 2 + side).alias("side"), F.col(end).alias("end")) for end, side in (("head", 0), ("tail", 1), ("other_head", 0), ("other_tail", 1))]
    kinds = lines.where("compared").groupBy("content").agg(F.min(F.struct("doc_id", "line_no", F.array_distinct(F.array(*ends)).alias("ends"))).alias("line"))
    ends = kinds.select("line.doc_id", F.inline("line.ends"))
    shared = ends.groupBy("end").count().where("count > 1")
    chosen = ends.join(shared, "end", "left_semi").groupBy("doc_id").agg(F.collect_set("side").alias("sides"))

    variants = stored(deletion_variants(documents, chosen), "line-variants")
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("role") == WHOLE, place)).alias("whole"), F.min(F.when(F.col("role") != WHOLE, place)).alias("other")
    )
    partner = F.when(F.col("role") == SHORTER, F.col("whole")).otherwise(F.col("other"))
    pairs = variants.join(earliest, "variant").withColumn("first", partner).where(F.col("first") < place)
    pairs = pairs.groupBy("doc_id", "line_no").agg(F.min("first").alias("first"))

    texts = variants.where(F.col("role") == WHOLE).select(place.alias("place"), "line")
    both = pairs.join(texts.withColumnRenamed("place", "first").withColumnRenamed("line", "first_line"), "first")
    both = both.join(texts, place == F.col("place")).where(one_unit_apart(F.col("line"), F.col("first_line")))
    found = equal.unionByName(both.select("doc_id", "line_no", "first"))
    return found.select("doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of `text`, and `repeated_lines`, their number.

    A text whose lines all repeat becomes empty; other texts keep their remaining lines as they were. Null
    texts stay null, and further columns stay as they are.
    """
    drop = repeated_lines(documents).groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    drop = drop.withColumnRenamed("doc_id", "_doc_id")
    joined = documents.join(drop, documents["doc_id"] == drop["_doc_id"], "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n", -1)), rest)[0])
    repeated = F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped"))
    return joined.withColumn("text", text).withColumn("repeated_lines", repeated).drop("_doc_id", "_dropped")
