"""The landed feed files as tables: a file catalog plus one table of lines per feed.

An export root holds ``feed_files`` (one row per delivered CSV file, with its
header) and, per feed, a table of the files' lines with the columns bound by
header name (a column the header lacks is null).  This module reads them and
attaches each line's file attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.files import header_is_valid
from starmart.operators.joins import join_small
from starmart.schemas import LINE_TABLES

FILE_TABLE = "feed_files"


def file_catalog(feed_files: DataFrame) -> DataFrame:
    """Files with header flags and whether each is the delivery of its slot that counts.

    A slot is (feed, batch_date, shard).  ``is_latest`` marks its highest delivery with
    a valid header, so a re-delivery that can't be loaded leaves the earlier one in
    place; ``superseded`` tells that any higher delivery has landed.
    """
    valid = header_is_valid()
    slot = Window.partitionBy("feed", "batch_date", "shard")
    return feed_files.select(
        "file_id", "feed", "kind", "batch_date", "shard", "delivery", "file_name", "header",
        "landed_at",
        F.array_contains("header", "id").alias("has_id"),
        F.array_contains("header", "uniq_id").alias("has_uniq_id"),
        F.array_contains("header", "status").alias("has_status"),
        F.coalesce(valid & (F.col("delivery") == F.max(F.when(valid, F.col("delivery"))).over(slot)),
                   F.lit(False)).alias("is_latest"),
        (F.col("delivery") < F.max("delivery").over(slot)).alias("superseded"),
    )


class FeedTables:
    """Handle on one export root's file catalog and line tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def feed_files(self) -> DataFrame:
        return self.table(FILE_TABLE)

    def files(self) -> DataFrame:
        """The file catalog (one row per file), read anew so that it has files landed meanwhile."""
        return file_catalog(self.feed_files())

    def line_counts(self, feed: str, files: DataFrame, file_range: tuple | None = None) -> DataFrame:
        """Lines of each of the given files that has any."""
        lines = self.lines(feed, files, file_range).join(files.select("file_id"), "file_id", "left_semi")
        return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines_read"))

    def lines(self, feed: str, files: DataFrame | None = None, file_range: tuple | None = None) -> DataFrame:
        """A feed's lines; with ``files``, only those in the range of their ids.

        The range reaches the scan, which then skips the row groups of other files.
        ``file_range`` gives it where it is known.
        """
        lines = self.table(LINE_TABLES[feed])
        if files is None:
            return lines
        first, last = file_range or files.agg(F.min("file_id"), F.max("file_id")).first()
        return lines.where(F.col("file_id").between(first, last))

    def file_count(self) -> int:
        """Number of delivered files; bounds every file subset joined to lines."""
        return self.feed_files().count()

    def file_lines(self, feed: str, *, latest_only: bool = True, kind: str | None = None,
                   batch_upto=None, batch_on=None, files: DataFrame | None = None,
                   files_bound: int | None = None, file_range: tuple | None = None) -> DataFrame:
        """Lines of a feed's files with each line's file attributes.

        ``latest_only`` keeps the highest delivery per batch_date and shard;
        ``batch_upto``/``batch_on`` restrict batch dates; ``files`` may give an
        already filtered catalog, ``files_bound`` a bound on its rows (by
        default the number of delivered files) and ``file_range`` its smallest and
        largest ``file_id``.
        """
        cat = files if files is not None else self.files()
        cat = cat.where(F.col("feed") == feed)
        if latest_only:
            cat = cat.where("is_latest")
        if kind is not None:
            cat = cat.where(F.col("kind") == kind)
        if batch_upto is not None:
            cat = cat.where(F.col("batch_date") <= F.lit(batch_upto).cast("date"))
        if batch_on is not None:
            cat = cat.where(F.col("batch_date") == F.lit(batch_on).cast("date"))
        cat = cat.select("file_id", "batch_date", "shard", "kind", "delivery",
                         "has_uniq_id", "has_status")
        bound = files_bound if files_bound is not None else self.file_count()
        chosen = files is not None or kind is not None or batch_on is not None
        return join_small(self.lines(feed, cat if chosen else None, file_range), cat, "file_id", bound_rows=bound)
