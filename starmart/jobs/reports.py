"""Reports over staged history: sales, customers, activity and research.

"Staged" lines are those a load writes to staging: the latest delivery of each
(feed, batch date, shard) file slot, each file cleaned on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import as_of, facts, reports, returning, sketches
from starmart.operators.cleaning import staged_lines
from starmart.schemas import ACTIVITY, ORDERS, RESEARCH
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return staged_lines(FeedTables(spark, root), ORDERS)


def daily_sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Shipped order lines, units and revenue per calendar day and city."""
    return reports.daily_sales_by_city(_orders(spark, root))


def weekly_item_sales(spark: SparkSession, root: str) -> DataFrame:
    """Shipped and refunded lines, units and revenue per ISO week-year, week and item."""
    return reports.weekly_item_sales(_orders(spark, root))


def top_items_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The ten items with the most shipped revenue in each ISO week."""
    return reports.top_items_weekly(_orders(spark, root), top=10)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: first and last shipped order, lines, items, revenue and refunds."""
    return reports.customer_order_history(_orders(spark, root))


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by week of first shipped order and how many buy in each later week."""
    return reports.weekly_cohort_retention(_orders(spark, root))


def refund_rate_by_item(spark: SparkSession, root: str) -> DataFrame:
    """Share of refunded lines among each item's shipped and refunded lines."""
    return reports.refund_rate_by_item(_orders(spark, root))


def orders_per_customer_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many customers have one, two, three or more shipped order lines."""
    return reports.orders_per_customer_histogram(_orders(spark, root))


def monthly_revenue_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Shipped revenue per month and city with the city's share of the month."""
    return reports.monthly_revenue_by_city(_orders(spark, root))


def activity_by_day_action(spark: SparkSession, root: str) -> DataFrame:
    """Staged activity events and distinct acting customers per day and action."""
    return reports.activity_by_day_action(staged_lines(FeedTables(spark, root), ACTIVITY))


def research_by_geo_month(spark: SparkSession, root: str) -> DataFrame:
    """Customer research sales per city and month from all staged research lines."""
    return reports.research_by_geo_month(staged_lines(FeedTables(spark, root), RESEARCH))


def customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Shipped order lines per customer over all staged history."""
    return reports.customer_order_totals(_orders(spark, root))


def weekly_customer_item_orders(spark: SparkSession, root: str) -> DataFrame:
    """Shipped lines and revenue per customer, item and ISO week number."""
    return reports.weekly_customer_item_orders(_orders(spark, root))


def weekly_refunded_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct refunding customers per ISO week number."""
    return reports.weekly_refunded_customers(_orders(spark, root))


def customer_types(spark: SparkSession, root: str) -> DataFrame:
    """Week, item and customer groups of shipped orders typed new or returning."""
    return facts.customer_types(_orders(spark, root))


def customer_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Write the weekly retention fact over all staged lines in full, and return what was written."""
    wh = Warehouse(spark, new_work_dir(spark, "retention"))
    wh.overwrite_retention(facts.retention_weekly(_orders(spark, root)))
    return wh.mart("f_customer_retention")


def customer_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The retention fact by month number and item."""
    return facts.retention_monthly(_orders(spark, root))


def customer_retention_weekly_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The weekly retention fact keeping the ISO week-year."""
    return facts.retention_weekly_by_year(_orders(spark, root))


def customer_retention_documented(spark: SparkSession, root: str) -> DataFrame:
    """Retention with buyers typed within each ISO week and refunds per item."""
    return facts.retention_documented(_orders(spark, root))


def customer_city_spread(spark: SparkSession, root: str) -> DataFrame:
    """Largest city id kept by the customer dimension against the latest order's city."""
    return reports.customer_city_spread(_orders(spark, root))


def item_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Item, city and customer ids with more than one spelling of their names."""
    return reports.name_conflicts(_orders(spark, root))


def late_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per increment batch: staged order lines dated before, on and after its date."""
    lines = staged_lines(FeedTables(spark, root), ORDERS, kind="increment")
    return reports.late_order_lines(lines)


def sales_late_gap(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per business date: sales fact lines and revenue against all finally staged."""
    tables = FeedTables(spark, root)
    start, end = load_window(tables, start, end)
    days = business_dates(spark, start, end)
    return reports.sales_late_gap(staged_lines(tables, ORDERS), days)


def approx_weekly_refunded_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct refunding customers per ISO week number."""
    return sketches.approx_weekly_refunded_customers(_orders(spark, root))


def approx_item_buyers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct buyers per ISO week-year, week and item."""
    return sketches.approx_item_buyers_weekly(_orders(spark, root))


def heavy_hitter_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with at least one percent of all shipped order lines."""
    return sketches.heavy_hitter_items(_orders(spark, root), threshold=0.01)


def load_window(tables: FeedTables, start=None, end=None):
    """Business dates of the load: the snapshot's batch date to the last increment's."""
    if start is not None and end is not None:
        return start, end
    row = (tables.feed_files()
           .agg(F.min(F.when(F.col("kind") == "snapshot", F.col("batch_date"))).alias("s"),
                F.max("batch_date").alias("e")).first())
    return start or row["s"], end or row["e"]


def business_dates(spark: SparkSession, start, end) -> DataFrame:
    """One row per business date from ``start`` to ``end``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date")))
                                 .alias("business_date"))


def activity_to_order_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per day and action, how many acting customers buy within a week."""
    return reports.activity_to_order_conversion(staged_lines(FeedTables(spark, root), ACTIVITY), _orders(spark, root))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each item, the ten other items whose buyers overlap most with its own."""
    return reports.items_bought_together(_orders(spark, root), top=10)


def predict_returning_customers(spark: SparkSession, root: str, cut_off: dt.date = dt.date(2026, 2, 9)) -> DataFrame:
    """Every customer known before the cut-off with the learned chance to buy again within four weeks."""
    wh = Warehouse(spark, new_work_dir(spark, "returning-customers"))
    return returning.returning_customers(wh.materialize("buying_days", returning.buying_days(_orders(spark, root))), cut_off)


def sales_by_item_name(spark: SparkSession, root: str) -> DataFrame:
    """Monthly item sales under the name that the item carried at the time of sale, beside its current name."""
    wh = Warehouse(spark, new_work_dir(spark, "named-sales"))
    columns = ["file_id", "line_no", "item_id", "item_name", "date_time", "status", "quantity", "payment_amount"]
    return as_of.sales_by_item_name(wh.materialize("orders", _orders(spark, root).select(*columns)))


def revenue_by_last_action(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per day, credited to the customer's last activity within the week before."""
    return as_of.revenue_by_last_action(_orders(spark, root), staged_lines(FeedTables(spark, root), ACTIVITY))


def approx_item_buyers_spans(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Approximate distinct buyers per item over the last 30, 90 and 365 days at each month's end.

    The sketches per day and item are stored in the warehouse first; the report, like one for any other span, reads only them.
    """
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "buyer-sketches"))
    return sketches.buyers_over_spans(wh.materialize("item_day_buyers", sketches.item_day_buyers(_orders(spark, root))))
