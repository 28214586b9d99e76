"""File-level checks and reports over the delivered file catalog and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_small
from starmart.schemas import (FEED_COLUMNS, FEEDS, KNOWN_EXTRA_COLUMNS, OPTIONAL_COLUMNS,
                              REQUIRED_COLUMNS)


def arrival_lateness(files: DataFrame) -> DataFrame:
    """How late each increment file landed, and whether it landed out of order.

    ``hours_late`` counts from midnight at the start of the day after the batch
    date.  ``out_of_order`` is true when a file of the same feed and shard with a
    later batch date landed earlier; ``redelivered`` when a higher delivery of
    the same slot exists.  Windows are per feed and shard, a handful of files.
    """
    due = F.to_timestamp_ntz(F.date_add("batch_date", 1).cast("string"))
    micros = F.timestamp_diff("MICROSECOND", due, F.col("landed_at"))
    later = (Window.partitionBy("feed", "shard").orderBy(F.unix_date("batch_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    earliest_later = F.min("landed_at").over(later)
    out = files.select(
        "file_id", "feed", "kind", "batch_date",
        (micros.cast("double") / 3.6e9).alias("hours_late"),
        F.coalesce(earliest_later < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
        F.col("superseded").alias("redelivered"))
    return out.where(F.col("kind") == "increment").drop("kind")


def staging_reconciliation(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines that each slot's last load recorded against the lines that staging holds.

    A slot is complete when both agree and no line was written twice; a load that
    stopped midway recorded nothing.  Lines are counted per number first, so a large
    slot is reduced before it moves.
    """
    slot = ["feed", "batch_date", "shard"]
    recorded = ledger.groupBy(*slot).agg(F.max_by("lines_written", "load_id").alias("recorded_lines"))
    held = (staged.groupBy(*slot, "line_no").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*slot).agg(F.sum("n").alias("held_lines"), F.sum(F.col("n") - 1).alias("repeated_lines")))
    zero = F.lit(0).cast("bigint")
    both = recorded.join(held, slot, "full").withColumns(
        {c: F.coalesce(c, zero) for c in ("held_lines", "repeated_lines")})
    agrees = (F.col("recorded_lines") == F.col("held_lines")) & (F.col("repeated_lines") == 0)
    return both.select(*slot, "recorded_lines", "held_lines", "repeated_lines",
                       F.coalesce(agrees, F.lit(False)).alias("complete"))


def _feed_lists(mapping: dict[str, list[str]]):
    expr = None
    for feed in FEEDS:
        arr = F.array(*[F.lit(c) for c in mapping[feed]]) if mapping[feed] else \
            F.array().cast("array<string>")
        expr = F.when(F.col("feed") == feed, arr) if expr is None else expr.when(
            F.col("feed") == feed, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def missing_columns():
    """Required columns of the file's feed that its header lacks, sorted."""
    return F.array_sort(F.array_except(_feed_lists(REQUIRED_COLUMNS), F.col("header")))


def header_is_valid():
    """True when the file's header has every required column of its feed."""
    return F.size(missing_columns()) == 0


def header_checks(files: DataFrame) -> DataFrame:
    """Each file's header against its feed's columns.

    ``missing`` lists required columns the header lacks; ``unknown`` lists header
    columns that are neither required, optional nor known extras.  A file is
    valid when nothing is missing.
    """
    required = _feed_lists(REQUIRED_COLUMNS)
    allowed = F.array_union(
        F.array_union(required, F.array(*[F.lit(c) for c in OPTIONAL_COLUMNS])),
        _feed_lists(KNOWN_EXTRA_COLUMNS))
    missing = missing_columns()
    unknown = F.array_sort(F.array_except(F.col("header"), allowed))
    return files.select(
        "file_id", "feed", missing.alias("missing"), unknown.alias("unknown"),
        F.array_contains("header", "uniq_id").alias("has_uniq_id"),
        F.array_contains("header", "status").alias("has_status"),
        (F.size(missing) == 0).alias("valid"))


def load_counts(files: DataFrame, line_tables: dict[str, DataFrame], file_count: int) -> DataFrame:
    """Lines per file and lines its cleaning keeps, for every delivered file.

    With ``uniq_id`` in the header the kept count is the number of distinct
    values, all nulls counting as one; otherwise every line is kept.
    """
    per_file = None
    for feed, lines in line_tables.items():
        key = F.col("uniq_id") if "uniq_id" in lines.columns else F.lit(None).cast("string")
        counts = (lines.groupBy("file_id")
                  .agg(F.count(F.lit(1)).alias("lines_read"),
                       F.count_distinct(key).alias("_keys"),
                       F.max(key.isNull().cast("int")).alias("_null_key")))
        per_file = counts if per_file is None else per_file.unionByName(counts)
    out = join_small(files.select("file_id", "feed", "batch_date", "has_uniq_id"), per_file,
                     "file_id", "left", bound_rows=file_count)
    read = F.coalesce("lines_read", F.lit(0).cast("bigint"))
    staged = F.when(F.col("lines_read").isNull(), F.lit(0).cast("bigint")).when(
        F.col("has_uniq_id"), F.col("_keys") + F.col("_null_key")).otherwise(F.col("lines_read"))
    return out.select("file_id", "feed", "batch_date", read.alias("lines_read"),
                      staged.cast("bigint").alias("lines_staged")).withColumn(
        "duplicate_lines", F.col("lines_read") - F.col("lines_staged"))


def bound_by_header(lines: DataFrame, feed: str) -> DataFrame:
    """File lines with every column the file's header lacks set to null.

    ``lines`` carry the file's ``header``.  Columns are bound by name, so the
    order of the header does not matter.
    """
    cols = []
    for name, dtype in FEED_COLUMNS[feed]:
        value = F.col(name) if name in lines.columns else F.lit(None)
        cols.append(F.when(F.array_contains("header", name), value).cast(dtype).alias(name))
    return lines.select("file_id", "line_no", "batch_date", *cols)
