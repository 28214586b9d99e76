"""Join rows with what held at their time: the latest event of the same key at or before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import money_sum_or_zero
from starmart.operators.dimensions import item_versions
from starmart.operators.facts import is_shipped
from starmart.operators.joins import join_small


def as_of_join(rows: DataFrame, events: DataFrame, key: str, at: str, event: list[Column], name: str = "event") -> DataFrame:
    """``rows`` with a struct ``name`` of the latest event of their key at or before their time; null if there is none.

    Both tables have the columns ``key`` and ``at``. ``event`` lists what to take over; of events at one instant the one
    with the largest values counts, null being smallest. Rows and events are merged in time order and the last event is
    carried forward. That is done per key and day, so a hot key's rows are dealt to many tasks; each day starts with the
    last event of the days before, which is found among one event for each day. Rows without a key or time have no event.
    """
    day, known = F.to_date(at).alias("_day"), F.col(key).isNotNull() & F.col(at).isNotNull()
    found = F.struct(F.col(at).alias("_since"), *event).alias("_event")
    told = events.where(known).select(key, at, day, found)
    days = told.groupBy(key, "_day").agg(F.max("_event").alias("_last")).unionByName(rows.where(known).select(key, day).distinct(), allowMissingColumns=True)
    days = days.groupBy(key, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.withColumn("_event", F.last("_last", ignorenulls=True).over(earlier)).where("_event is not null")
    opening = opening.select(key, F.col("_day").cast(rows.schema[at].dataType).alias(at), "_day", "_event", F.lit(0).alias("_kind"))
    merged = opening.unionByName(told.withColumn("_kind", F.lit(1)))
    merged = merged.unionByName(rows.where(known).select("*", day, F.lit(2).alias("_kind")), allowMissingColumns=True)
    in_order = Window.partitionBy(key, "_day").orderBy(at, "_kind", "_event").rowsBetween(Window.unboundedPreceding, 0)
    joined = merged.withColumn(name, F.last("_event", ignorenulls=True).over(in_order)).where("_kind = 2")
    return joined.select(*rows.columns, name).unionByName(rows.where(~known), allowMissingColumns=True)


def sales_by_item_name(orders: DataFrame) -> DataFrame:
    """Monthly item sales under the name that the item carried at the time of sale, beside its current name."""
    versions = item_versions(orders)
    names = versions.select("item_id", F.col("valid_from").alias("date_time"), "version", F.col("item_name").alias("held_name"))
    sales = orders.where(is_shipped() & F.col("item_id").isNotNull() & F.col("date_time").isNotNull())
    sales = sales.select("item_id", "date_time", "quantity", "payment_amount")
    named = as_of_join(sales, names, "item_id", "date_time", [F.col("version"), F.col("held_name")], "then")
    month = F.trunc("date_time", "month").alias("month")
    monthly = named.groupBy(month, "item_id", F.col("then.held_name").alias("name_then")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"), money_sum_or_zero("payment_amount").alias("revenue"))
    current = versions.where("is_current").select("item_id", F.col("item_name").alias("current_name"))
    return join_small(monthly, current, "item_id", "left").select("month", "item_id", "name_then", "current_name", "lines", "quantity", "revenue")


def revenue_by_last_action(orders: DataFrame, activity: DataFrame, hours: int = 168) -> DataFrame:
    """Sales credited to their customer's last activity less than ``hours`` before, per day and action.

    Every sale counts in exactly one row; those without such an activity are in rows that are not credited.
    """
    sales = orders.where(is_shipped() & F.col("date_time").isNotNull()).select("customer_id", "date_time", "payment_amount")
    credit = as_of_join(sales, activity.select("customer_id", "date_time", "action_id"), "customer_id", "date_time", [F.col("action_id")], "last")
    recent = F.coalesce(F.timestamp_diff("MICROSECOND", F.col("last._since"), F.col("date_time")) < hours * 3_600_000_000, F.lit(False))
    return credit.groupBy(F.to_date("date_time").alias("order_date"), recent.alias("credited"), F.when(recent, F.col("last.action_id")).alias("action_id")).agg(
        F.count("*").alias("lines"), money_sum_or_zero("payment_amount").alias("revenue"))
