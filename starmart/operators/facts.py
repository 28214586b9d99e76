"""The sales fact and the customer retention fact.

Retention types customers by their shipped line count over all staged history:
exactly one shipped line makes a customer 'new', more make them 'returning',
so a later order turns earlier periods' 'new' into 'returning'.  The refund
columns count distinct customers with a refunded line in the period on any
item and repeat that count on every item row of the period; summing them over
items overcounts.  A period and item with only refunds has no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import count_when, money_sum, money_sum_or_zero
from starmart.functions.calendar import iso_week, iso_year
from starmart.operators.joins import join_small
from starmart.schemas import MONEY_SUM, REFUNDED, SHIPPED
from starmart.session import shared_root

def line_date() -> Column:
    """Calendar date of the line's event time."""
    return F.to_date("date_time")


def is_shipped() -> Column:
    return F.col("status") == SHIPPED


def is_refunded() -> Column:
    return F.col("status") == REFUNDED


NEW = "new"
RETURNING = "returning"


# Largest number of distinct values of each period key, null included.
WEEK_PERIODS = 54
MONTH_PERIODS = 13


def period_customer_item(orders: DataFrame, period: dict[str, Column]) -> DataFrame:
    """One pass over the order lines: per period, item and customer, shipped and refunded lines.

    Both the buyers' typing and the refund counts are derived from this one
    aggregate, so the staged lines are read, deduplicated and shuffled once.
    """
    return (orders.where(is_shipped() | is_refunded())
            .groupBy(*[c.alias(n) for n, c in period.items()], "item_id", "customer_id")
            .agg(count_when(is_shipped()).alias("orders_in_period"),
                 money_sum(F.when(is_shipped(), F.col("payment_amount"))).alias("period_revenue"),
                 count_when(is_refunded()).alias("refunded_lines")))


def classify(per: DataFrame) -> DataFrame:
    """Type each buyer's rows new or returning by their all-history shipped count.

    The all-history count per customer is the sum of the per-period counts,
    taken with a window over the already aggregated rows instead of a second
    scan and a join.
    """
    buyers = per.where((F.col("orders_in_period") > 0) & F.col("customer_id").isNotNull())
    total = F.sum("orders_in_period").over(Window.partitionBy("customer_id"))
    return buyers.withColumn("customer_type", F.when(total == 1, NEW).otherwise(RETURNING))


def classify_customers(orders: DataFrame, period: dict[str, Column]) -> DataFrame:
    """Shipped revenue per period, item and customer, typed new or returning."""
    return classify(period_customer_item(orders, period)).drop("orders_in_period",
                                                               "refunded_lines")


def customer_types(orders: DataFrame) -> DataFrame:
    """Per ISO week number (no year), item and customer: revenue and new/returning type."""
    typed = classify_customers(orders, {"week_number": iso_week(line_date())})
    return typed.select("week_number", "item_id", "customer_id",
                        F.col("period_revenue").alias("weekly_revenue"), "customer_type")


def _typed_revenue(kind: str) -> Column:
    value = F.when(F.col("customer_type") == kind, F.col("period_revenue")).otherwise(
        F.lit(0).cast(MONEY_SUM))
    return F.sum(value).cast(MONEY_SUM)


def retention(orders: DataFrame, period: dict[str, Column], period_name: str,
              refund_bound: int | None = None) -> DataFrame:
    """Retention per period and item for a period given as named column expressions.

    Buyers and refunds both come from one aggregate per period, item and
    customer.  It is checkpointed (written to the shared checkpoint folder), so
    the staged lines are read, deduplicated and aggregated once although two
    branches use the result.  ``refund_bound`` is a proven bound on the number
    of periods; without it adaptive execution decides the join at run time.
    """
    keys = list(period)
    shared_root(orders.sparkSession)
    per = period_customer_item(orders, period).checkpoint()
    fact = (classify(per).groupBy(*keys, "item_id")
            .agg(count_when(F.col("customer_type") == NEW).alias("new_customers_count"),
                 count_when(F.col("customer_type") == RETURNING)
                 .alias("returning_customers_count"),
                 _typed_revenue(NEW).alias("new_customers_revenue"),
                 _typed_revenue(RETURNING).alias("returning_customers_revenue")))
    refunds = (per.where(F.col("refunded_lines") > 0).groupBy(*keys)
               .agg(F.count_distinct("customer_id").alias("refunded")))
    joined = join_small(fact, refunds, keys, "left", bound_rows=refund_bound)
    refunded = F.coalesce("refunded", F.lit(0).cast("bigint"))
    return joined.select(
        F.lit(period_name).alias("period_name"), *keys, "item_id",
        "new_customers_count", "returning_customers_count",
        refunded.alias("refunded_customer_count"),
        "new_customers_revenue", "returning_customers_revenue",
        refunded.alias("customers_refunded"))


def retention_weekly(orders: DataFrame) -> DataFrame:
    """The retention fact by ISO week number without the year (weeks of years merge)."""
    return retention(orders, {"period_id": iso_week(line_date())}, "weekly",
                     refund_bound=WEEK_PERIODS)


def retention_monthly(orders: DataFrame) -> DataFrame:
    """The retention fact by calendar month number without the year."""
    return retention(orders, {"period_id": F.month(line_date()).cast("int")}, "monthly",
                     refund_bound=MONTH_PERIODS)


def retention_weekly_by_year(orders: DataFrame) -> DataFrame:
    """The weekly retention fact keeping the ISO week-year beside the week number."""
    out = retention(orders, {"iso_year": iso_year(line_date()),
                             "period_id": iso_week(line_date())}, "weekly")
    return out.select("period_name", "iso_year", "period_id", *out.columns[3:])


def retention_documented(orders: DataFrame) -> DataFrame:
    """Retention typed within each ISO week, with refunds counted per item.

    A customer is new in a week with exactly one shipped line in it (any item),
    else returning.  Per ISO year, week and item with a shipped or refunded line:
    distinct new and returning buyers of the item and their revenue, distinct
    refunding customers of the item and the number of refunded lines.
    """
    d = line_date()
    per = (orders.where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull()
                        & (is_shipped() | is_refunded()))
           .groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("week"),
                    "customer_id", "item_id")
           .agg(count_when(is_shipped()).alias("shipped"),
                F.sum(F.when(is_shipped(), F.col("payment_amount"))).alias("revenue"),
                count_when(is_refunded()).alias("refunded")))
    in_week = F.sum("shipped").over(Window.partitionBy("iso_year", "week", "customer_id"))
    per = per.withColumn("week_lines", in_week)
    buyer = F.col("shipped") > 0
    new = buyer & (F.col("week_lines") == 1)
    returning = buyer & (F.col("week_lines") != 1)
    return (per.groupBy("iso_year", "week", "item_id")
            .agg(count_when(new).alias("new_customers_count"),
                 count_when(returning).alias("returning_customers_count"),
                 count_when(F.col("refunded") > 0).alias("refunded_customer_count"),
                 money_sum_or_zero(F.when(new, F.col("revenue"))).alias("new_customers_revenue"),
                 money_sum_or_zero(F.when(returning, F.col("revenue")))
                 .alias("returning_customers_revenue"),
                 F.sum("refunded").alias("refunds")))


SALES_COLUMNS = ["date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount"]


def sales_fact_day(orders: DataFrame, calendar: DataFrame, ds) -> DataFrame:
    """One business date's shipped lines with their calendar key, not aggregated.

    ``orders`` are the lines staged by ``ds``.  The key is null when the
    calendar does not hold ``ds``.  Only the calendar row of ``ds`` takes part
    in the join, so the broadcast side has at most one row.
    """
    day = F.lit(ds).cast("date")
    lines = orders.where(is_shipped() & (line_date() == day))
    cal = (calendar.where(F.col("date_actual") == day)
           .select(F.col("date_actual").alias("_day"), "date_id").limit(1))
    out = lines.join(F.broadcast(cal), line_date() == F.col("_day"), "left")
    return out.select(*SALES_COLUMNS)


def sales_fact_range(orders: DataFrame, calendar_history: DataFrame, start, end) -> DataFrame:
    """The sales fact as daily runs from ``start`` to ``end`` leave it.

    A shipped line dated d enters on business date d when its batch arrived by
    d.  Its key is set when the calendar held d after that day's refresh:
    ``calendar_history`` has ``date_actual``, ``date_id`` and ``first_loaded``
    and should be materialized (it is counted to bound the broadcast).
    """
    d = line_date()
    lines = orders.where(is_shipped() & (d >= F.lit(start).cast("date"))
                         & (d <= F.lit(end).cast("date")) & (F.col("batch_date") <= d))
    cal = calendar_history.select(F.col("date_actual").alias("_day"), "first_loaded",
                                  F.col("date_id").alias("_key"))
    out = join_small(lines, cal, (d == F.col("_day")) & (F.col("first_loaded") <= d), "left",
                     bound_rows=calendar_history.count())
    return out.select(F.col("_key").alias("date_id"), *SALES_COLUMNS[1:],
                      d.alias("business_date"))


def restated_sales(orders: DataFrame) -> DataFrame:
    """Shipped lines of all history by their own date, each re-sent line once.

    Of the lines with one ``uniq_id`` the one from the latest batch counts, then that from the highest
    file, whatever its status: a later refund removes the sale. Lines without a ``uniq_id``
    all stay, each in a group of its own, so they don't meet in one task.
    """
    own = [F.when(F.col("uniq_id").isNull(), F.col(c)) for c in ("file_id", "line_no")]
    latest = Window.partitionBy("uniq_id", *own).orderBy(F.desc("batch_date"), F.desc("file_id"), "line_no")
    kept = orders.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return kept.where(is_shipped() & F.col("date_time").isNotNull()).select(
        "uniq_id", F.date_format("date_time", "yyyyMMdd").cast("int").alias("date_id"),
        "item_id", "customer_id", "city_id", "quantity", "payment_amount")
