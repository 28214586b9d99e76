"""Cleaning of feed files into staging rows.

Each file is cleaned on its own, as it was loaded one file at a time:

* the file's index column ``id`` is dropped;
* when its header has ``uniq_id``, only the first line (lowest ``line_no``) per
  ``uniq_id`` value stays, all null ``uniq_id`` values counting as one value; a
  ``uniq_id`` repeated in another file stays there too;
* when its header lacks ``status``, every line gets ``status = 'shipped'``; a null
  value in a present status column stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.schemas import DEFAULT_STATUS, FEED_COLUMNS

FILE_COLUMNS = ["file_id", "line_no", "batch_date", "shard", "kind", "delivery"]


def _line_key() -> list[Column]:
    """What lines of one file must share for only the first of them to stay."""
    return [F.col("file_id"), F.when(F.col("has_uniq_id"), F.col("uniq_id")), F.when(~F.col("has_uniq_id"), F.col("line_no"))]


def repeated_keys(lines: DataFrame) -> DataFrame:
    """Hashes, as key_hash, of the keys that several lines of a file have; a few others may share one."""
    return lines.groupBy(F.xxhash64(*_line_key()).alias("key_hash")).agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1").select("key_hash")


def first_line_per_key(lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Keep the first line per ``uniq_id`` within each file whose header has it.

    One window over (file, key) ordered by line number; lines of files without
    the column form one-line groups.  Spark applies the rank limit on each map
    partition before the shuffle, so a heavily repeated key (or the group of
    null keys) is cut down before it moves.

    ``repeated`` may give the :func:`repeated_keys`, if they are few enough to broadcast. Then
    only lines with such a key are compared, and the others don't move.
    """
    if "uniq_id" not in lines.columns:
        return lines
    if repeated is not None:
        hashed, repeated = lines.withColumn("key_hash", F.xxhash64(*_line_key())), F.broadcast(repeated)
        alone, several = (hashed.join(repeated, "key_hash", how).drop("key_hash") for how in ("left_anti", "left_semi"))
        return alone.unionByName(first_line_per_key(several))
    w = Window.partitionBy(*_line_key()).orderBy("line_no")
    return lines.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def with_status(lines: DataFrame) -> DataFrame:
    """Default a missing status column to 'shipped', keeping nulls of a present one."""
    if "status" in lines.columns:
        status = F.when(F.col("has_status"), F.col("status")).otherwise(F.lit(DEFAULT_STATUS))
    else:
        status = F.lit(DEFAULT_STATUS)
    return lines.withColumn("status", status)


def clean_lines(lines: DataFrame, feed: str, repeated: DataFrame | None = None) -> DataFrame:
    """Clean file lines (with file attributes attached) of one feed.

    ``repeated`` is passed on to :func:`first_line_per_key`.
    """
    cols = [n for n, _ in FEED_COLUMNS[feed] if n not in ("id", "status")]
    out = with_status(first_line_per_key(lines, repeated))
    return out.select(*FILE_COLUMNS, *cols, "status")


def staged_lines(tables, feed: str, *, batch_upto=None, batch_on=None,
                 kind: str | None = None) -> DataFrame:
    """Staging rows of a feed: the latest delivery of every file slot, cleaned.

    ``tables`` is a :class:`starmart.sources.feed_tables.FeedTables`.
    """
    lines = tables.file_lines(feed, batch_upto=batch_upto, batch_on=batch_on, kind=kind)
    return clean_lines(lines, feed)
