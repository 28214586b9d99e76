"""Reading landed feed CSV files by header name.

Files of one feed may carry different headers: columns can be missing
(``id``, ``uniq_id``, ``status``) or in another order.  A CSV schema binds
columns by position, so files are grouped by header layout (known from the
file catalog) and each group is read with its own header as all-string
columns, then every column is cast by name to the feed schema.  A column the
header lacks is null.  Values pandas reads as missing are null here too.

Line numbers are recovered without pulling a file into one task: rows keep
their split (``_metadata.file_block_start``) and their order inside it
(``monotonically_increasing_id``); a small per-split count gives each split's
offset in its file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import join_small
from starmart.schemas import FEED_COLUMNS

# Cell values pandas' read_csv treats as missing by default.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]


def _path_key(c):
    return F.regexp_replace(c, "^file:/+", "/")


def _plain_path(p: str) -> str:
    return re.sub("^file:/+", "/", p)


def typed_columns(header: list[str], feed: str) -> list:
    """Feed columns cast by name from a layout's string columns (null when absent)."""
    cols = []
    for name, dtype in FEED_COLUMNS[feed]:
        if name in header:
            raw = F.col(f"`{name}`")
            value = F.when(raw.isin(*NULL_TOKENS), F.lit(None)).otherwise(raw)
            cols.append(value.try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return cols


def read_feed_csv(spark: SparkSession, files: DataFrame, feed: str, base: str = "",
                  multi_line: bool = False) -> DataFrame:
    """Lines of the catalog's CSV ``files`` of one feed, bound to the feed schema by name.

    ``files`` has ``file_id``, ``file_name`` (relative to ``base``), ``header`` and
    ``batch_date``.  ``multi_line`` allows quoted newlines but stops a file from
    being split.  Returns ``file_id``, ``line_no``, ``batch_date`` and the feed columns.
    """
    catalog = files.select("file_id", "file_name", "header", "batch_date").collect()
    layouts: dict[tuple, list] = {}
    for r in catalog:
        layouts.setdefault(tuple(r["header"]), []).append(r)
    parts = []
    for header, members in layouts.items():
        paths = [f"{base}{m['file_name']}" for m in members]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("multiLine", multi_line).option("mode", "PERMISSIVE").csv(paths))
        parts.append(raw.select(
            _path_key(F.col("_metadata.file_path")).alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
            *typed_columns(list(header), feed)))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    ids = spark.createDataFrame(
        [(_plain_path(f"{base}{r['file_name']}"), r["file_id"], r["batch_date"]) for r in catalog],
        "_path string, file_id bigint, batch_date date")
    lines = join_small(lines, ids, "_path", bound_rows=len(catalog))
    return with_line_numbers(lines).select(
        "file_id", "line_no", "batch_date", *[n for n, _ in FEED_COLUMNS[feed]])


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """1-based line numbers within each file from split offsets and in-split order."""
    splits = (lines.groupBy("file_id", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy("file_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = lines.join(splits.select("file_id", "_block", "_first", "_offset"),
                          ["file_id", "_block"])
    return numbered.withColumn(
        "line_no", (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint"))


def read_snapshot(spark: SparkSession, files: DataFrame, feed: str, base: str = "",
                  multi_line: bool = False) -> DataFrame:
    """Lines of a feed's snapshot files (``kind = 'snapshot'`` in the catalog ``files``)."""
    chosen = files.where((F.col("feed") == feed) & (F.col("kind") == "snapshot"))
    return read_feed_csv(spark, chosen, feed, base, multi_line)


def read_increment(spark: SparkSession, files: DataFrame, feed: str, ds, base: str = "",
                   multi_line: bool = False) -> DataFrame:
    """Lines of a feed's increment for business date ``ds``, latest delivery per shard.

    Fails when the catalog has no increment file of the feed for ``ds``.
    """
    slot = Window.partitionBy("shard")
    chosen = (files.where((F.col("feed") == feed) & (F.col("kind") == "increment")
                          & (F.col("batch_date") == F.lit(str(ds)).cast("date")))
              .withColumn("_top", F.max("delivery").over(slot))
              .where(F.col("delivery") == F.col("_top")).drop("_top"))
    if chosen.isEmpty():
        raise FileNotFoundError(f"no {feed} increment file for {ds}")
    return read_feed_csv(spark, chosen, feed, base, multi_line)
