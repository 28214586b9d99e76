"""Insert-only dimensions: calendar, item, customer and city.

A dimension row is never updated.  New rows are found with SQL ``NOT IN``
semantics against the keys already loaded:

* an empty dimension admits every candidate, a null key included;
* otherwise a candidate enters only if its key is non-null and absent;
* once the dimension holds a null key, nothing enters any more.

Two ways are offered.  :func:`new_rows` runs one business date against the
stored dimension (an anti join).  :func:`admission_history` replays a range of
business dates in one set-based pass: every candidate gets the first date it
becomes visible, and the rules above decide on which date, if any, it enters.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, date_key
from starmart.operators.joins import join_small
from starmart.session import shared_root

log = logging.getLogger(__name__)

# Key column and candidate grouping of each dimension.
DIMENSION_KEYS = {
    "d_item": ("item_id", ["item_id", "item_name"]),
    "d_city": ("city_id", ["city_id", "city_name"]),
    "d_customer": ("customer_id", ["customer_id", "first_name", "last_name"]),
    "d_calendar": ("date_id", ["date_actual"]),
}


def item_candidates(orders: DataFrame) -> DataFrame:
    """Distinct (item_id, item_name) pairs; names compare exactly."""
    return orders.select("item_id", "item_name").distinct()


def city_candidates(orders: DataFrame) -> DataFrame:
    """Distinct (city_id, city_name) pairs; names compare exactly."""
    return orders.select("city_id", "city_name").distinct()


def customer_candidates(orders: DataFrame) -> DataFrame:
    """One row per (customer_id, first_name, last_name) with the largest city id."""
    return (orders.groupBy("customer_id", "first_name", "last_name")
            .agg(F.max("city_id").alias("city_id")))


def observed_dates(order_lines: DataFrame, activity_lines: DataFrame,
                   research_lines: DataFrame) -> DataFrame:
    """Distinct calendar dates of the three feeds; a null date is one row."""
    return (order_lines.select(F.to_date("date_time").alias("fact_date"))
            .unionByName(activity_lines.select(F.to_date("date_time").alias("fact_date")))
            .unionByName(research_lines.select(F.col("date_id").cast("date").alias("fact_date")))
            .distinct())


def calendar_rows(dates: DataFrame, date_col: str = "fact_date") -> DataFrame:
    """The 29 calendar attributes of every date."""
    return dates.select(*calendar_columns(F.col(date_col)))


def key_stats(existing: DataFrame, key: str) -> tuple[int, int]:
    """Row count and non-null key count of a dimension (one small aggregate)."""
    row = existing.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("nn")).first()
    return int(row["n"]), int(row["nn"])


def new_rows(candidates: DataFrame, existing: DataFrame, key: str, table: str = "",
             stats: tuple[int, int] | None = None) -> DataFrame:
    """Candidates that ``NOT IN`` admits against the dimension's existing keys.

    ``stats`` may pass the dimension's :func:`key_stats` when already known.  Keys of a dimension
    that is kept in buckets of its key stay where they are; only the candidates are shuffled.
    """
    n, nn = stats if stats is not None else key_stats(existing, key)
    if n == 0:
        if not candidates.where(F.col(key).isNull()).isEmpty():
            log.warning("a null %s enters %s; NOT IN will admit no later rows", key, table or "dimension")
        return candidates
    if nn < n:
        log.warning("%s holds a null %s; NOT IN admits no new rows", table or "dimension", key)
        return candidates.where(F.lit(False))
    keys = existing.select(key).distinct()
    return join_small(candidates.where(F.col(key).isNotNull()), keys, key, "left_anti",
                      bound_rows=n)


def admission_history(visible: DataFrame, key: Column, group: list[str],
                      values: dict[str, Column] | None = None) -> tuple[DataFrame, bool]:
    """Replay daily ``NOT IN`` admissions of candidates in one pass.

    ``visible`` has the candidate columns and ``day``, the business date on which
    each line becomes visible.  A group (the distinct candidate) first appears
    on the smallest such day; ``values`` are aggregated over the lines of that
    first day only, as the day's run would see them.  A group enters on its
    first day when its key first appears that day too; null keys enter only on
    the very first day, and if one does, nothing enters after it.

    The per-group table is checkpointed (written to the shared checkpoint
    folder), so the two scalars the rules need and the rows built from it do
    not re-run the staging pipeline.

    Returns the entering groups with ``first_loaded`` and whether a null key
    was admitted.
    """
    values = values or {}
    aggs = [c.alias(n) for n, c in values.items()] or [F.count(F.lit(1)).alias("_lines")]
    per_day = visible.groupBy(*group, "day").agg(*aggs)
    first = (per_day.groupBy(*group)
             .agg(F.min(F.struct("day", *values.keys())).alias("_first")))
    first = first.select(*group, F.col("_first.day").alias("first_loaded"),
                         *[F.col(f"_first.{n}").alias(n) for n in values])
    first = first.withColumn("_key", key)
    # Null keys need only the first-day test, so each null group has a window of its own.
    own = F.when(F.col("_key").isNull(), F.xxhash64(*group))
    key_first = F.min("first_loaded").over(Window.partitionBy("_key", own))
    shared_root(visible.sparkSession)
    first = first.withColumn("_key_first", key_first).checkpoint()
    row = first.agg(F.min("first_loaded").alias("d0")).first()
    first_day = row["d0"]
    if first_day is None:
        return first.where(F.lit(False)).drop("_key", "_key_first"), False
    on_first_day = F.col("first_loaded") == F.lit(first_day)
    null_admitted = not first.where(F.col("_key").isNull() & on_first_day).isEmpty()
    enters = (F.col("first_loaded") == F.col("_key_first")) & (
        F.col("_key").isNotNull() | on_first_day)
    if null_admitted:
        enters = enters & on_first_day
    return first.where(enters).drop("_key", "_key_first"), null_admitted


def in_range(lines: DataFrame, start, end) -> DataFrame:
    """Staged lines visible by ``end``, each with the ``day`` it becomes visible."""
    day = F.greatest(F.col("batch_date"), F.lit(start).cast("date"))
    return lines.withColumn("day", day).where(F.col("day") <= F.lit(end).cast("date"))


def item_history(orders: DataFrame, start, end) -> tuple[DataFrame, bool]:
    return admission_history(in_range(orders, start, end), F.col("item_id"),
                             ["item_id", "item_name"])


def city_history(orders: DataFrame, start, end) -> tuple[DataFrame, bool]:
    return admission_history(in_range(orders, start, end), F.col("city_id"),
                             ["city_id", "city_name"])


def customer_history(orders: DataFrame, start, end) -> tuple[DataFrame, bool]:
    return admission_history(in_range(orders, start, end), F.col("customer_id"),
                             ["customer_id", "first_name", "last_name"],
                             {"city_id": F.max("city_id")})


def calendar_history(orders: DataFrame, activity: DataFrame, research: DataFrame,
                     start, end) -> tuple[DataFrame, bool]:
    """Calendar dates as daily runs admit them, keyed by ``date_id``."""
    dates = (in_range(orders, start, end).select(F.to_date("date_time").alias("date_actual"), "day")
             .unionByName(in_range(activity, start, end)
                          .select(F.to_date("date_time").alias("date_actual"), "day"))
             .unionByName(in_range(research, start, end)
                          .select(F.col("date_id").cast("date").alias("date_actual"), "day")))
    return admission_history(dates, date_key(F.col("date_actual")), ["date_actual"])


def item_versions(orders: DataFrame) -> DataFrame:
    """Each name an item has carried and when it held; a name that returns is a new version.

    Lines are compared within an hour first. Only those that start a run of one name there go on
    to the comparison over an item's whole history, so a hot item is no burden to one task.
    """
    order = ["date_time", "file_id", "line_no"]
    lines = orders.select("item_id", "item_name", *order).dropna(subset=["item_id", "item_name", "date_time"])

    def starts(rows: DataFrame, *within) -> DataFrame:
        before = F.lag("item_name").over(Window.partitionBy("item_id", *within).orderBy(*order))
        return rows.withColumn("_before", before).where(~F.col("item_name").eqNullSafe(F.col("_before"))).drop("_before")

    versions = starts(starts(lines, F.date_trunc("hour", "date_time")))
    history = Window.partitionBy("item_id").orderBy(*order)
    until = F.lead("date_time").over(history)
    last = F.lead("item_name").over(history).isNull()
    return versions.select("item_id", F.row_number().over(history).alias("version"), "item_name",
                           F.col("date_time").alias("valid_from"), until.alias("valid_to"), last.alias("is_current"))
