"""Approximate distinct counts and heavy hitters for very large order logs.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
registers merge map-side, so a week or item with a huge number of lines costs
a fixed-size sketch instead of a shuffle of its distinct customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import iso_week, iso_year
from starmart.schemas import REFUNDED, SHIPPED
from starmart.session import shared_root

def line_date() -> Column:
    return F.to_date("date_time")


# Relative standard deviation of the HyperLogLog++ sketches (2^14 registers):
# a 5% error is five standard deviations.
SKETCH_RSD = 0.01



def approx_weekly_refunded_customers(orders: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Approximate distinct refunding customers per ISO week number (no year)."""
    return (orders.where(F.col("status") == REFUNDED)
            .groupBy(iso_week(line_date()).alias("week_number"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("refunded_count")))


def approx_item_buyers_weekly(orders: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Approximate distinct buyers per ISO week-year, week and item of shipped lines.

    Most items have a few buyers a week.  These sketches start small and grow with
    what they count, unlike those of ``approx_count_distinct``.
    """
    d = line_date()
    return (orders.where((F.col("status") == SHIPPED) & F.col("date_time").isNotNull())
            .groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("week"), "item_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", registers_log2)).alias("buyers")))


def heavy_hitter_items(orders: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Items holding at least ``threshold`` of all shipped lines, with their share.

    Line counts per item are exact (a partial aggregation bounded by the item
    catalogue) and checkpointed; the total comes back to the driver as one
    number, and the shares are taken from the checkpoint.
    """
    shared_root(orders.sparkSession)
    lines = orders.where(F.col("status") == SHIPPED)
    per_item = lines.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per_item.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per_item.select("item_id", F.lit(None).cast("double").alias("share")).where("false")
    share = F.col("n").cast("double") / F.lit(float(total))
    return (per_item.where(F.col("item_id").isNotNull())
            .select("item_id", share.alias("share"))
            .where(F.col("share") >= threshold))


def item_day_buyers(orders: DataFrame, registers_log2: int = 14) -> DataFrame:
    """A sketch of the buyers of each item on each day with shipped lines. Sketches merge, so they answer for any span of days."""
    lines = orders.where((F.col("status") == SHIPPED) & F.col("date_time").isNotNull())
    return lines.groupBy(line_date().alias("day"), "item_id").agg(F.hll_sketch_agg("customer_id", registers_log2).alias("buyers"))


def buyers_over_spans(daily: DataFrame, spans: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Approximate distinct buyers per item over the last days up to each month's end, from daily sketches alone.

    ``daily`` is what :func:`item_day_buyers` gives, best read from where it is stored. An item has a row for every month's end
    with sales of any item, if it was sold in the longest span before it.
    """
    ends = daily.select(F.last_day("day").alias("month_end")).distinct()
    inside = (F.col("day") <= F.col("month_end")) & (F.col("day") > F.date_sub("month_end", max(spans)))
    # A day counts for the month's ends of the next year at most, which are few, so they are listed with each day first.
    days = daily.select("day").distinct().join(F.broadcast(ends), inside)
    estimates = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("day") > F.date_sub("month_end", n), F.col("buyers")))), F.lit(0))
                 .cast("bigint").alias(f"buyers_{n}d") for n in spans]
    return daily.join(F.broadcast(days), "day").groupBy("month_end", "item_id").agg(*estimates)
