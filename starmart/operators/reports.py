"""Reports over the staged order, activity and research lines.

Each function takes staged lines (see :func:`starmart.operators.cleaning.staged_lines`)
and returns an aggregate.  They filter first so Catalyst pushes predicates
below the aggregation, and aggregate with partial (map-side) aggregation, so
a hot key - one item or customer holding a large share of lines - is reduced
on every map task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import count_when, money_sum, money_sum_or_zero, sum_when
from starmart.functions.calendar import iso_week, iso_year, week_start
from starmart.schemas import MONEY_SUM, REFUNDED, SHIPPED

def line_date() -> Column:
    """Calendar date of the line's event time."""
    return F.to_date("date_time")


def is_shipped() -> Column:
    return F.col("status") == SHIPPED


def is_refunded() -> Column:
    return F.col("status") == REFUNDED




def shipped(lines: DataFrame) -> DataFrame:
    return lines.where(is_shipped())


def daily_sales_by_city(orders: DataFrame) -> DataFrame:
    """Shipped lines, units and revenue per calendar day and city."""
    return (shipped(orders).where(F.col("date_time").isNotNull())
            .groupBy(line_date().alias("sale_date"), "city_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("quantity"),
                 money_sum_or_zero("payment_amount").alias("revenue")))


def weekly_item_sales(orders: DataFrame) -> DataFrame:
    """Shipped and refunded lines, units and revenue per ISO week-year, week and item."""
    d = line_date()
    zero = F.lit(0)
    return (orders.where(F.col("date_time").isNotNull() & (is_shipped() | is_refunded()))
            .groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("week"), "item_id")
            .agg(count_when(is_shipped()).alias("shipped_lines"),
                 F.coalesce(sum_when(is_shipped(), F.col("quantity")), zero.cast("bigint"))
                 .alias("shipped_quantity"),
                 money_sum_or_zero(F.when(is_shipped(), F.col("payment_amount")))
                 .alias("shipped_revenue"),
                 count_when(is_refunded()).alias("refunded_lines"),
                 money_sum_or_zero(F.when(is_refunded(), F.col("payment_amount")))
                 .alias("refunded_revenue")))


def top_items_weekly(orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items by shipped revenue in each ISO week (ties: smaller item id)."""
    d = line_date()
    revenue = (shipped(orders)
               .where(F.col("date_time").isNotNull() & F.col("item_id").isNotNull()
                      & F.col("payment_amount").isNotNull())
               .groupBy(iso_year(d).alias("iso_year"), iso_week(d).alias("week"), "item_id")
               .agg(money_sum("payment_amount").alias("revenue")))
    w = Window.partitionBy("iso_year", "week").orderBy(F.col("revenue").desc(), "item_id")
    return (revenue.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("iso_year", "week", F.col("rank").cast("int"), "item_id", "revenue"))


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Per customer: first and last shipped order, shipped lines, items, revenue, refunds.

    Aggregated in two steps, first per customer and item, so the distinct item
    count needs no row expansion and a heavy customer is pre-aggregated.
    """
    per_item = (orders.where(F.col("customer_id").isNotNull() & (is_shipped() | is_refunded()))
                .groupBy("customer_id", "item_id")
                .agg(F.min(F.when(is_shipped(), F.col("date_time"))).alias("first_order"),
                     F.max(F.when(is_shipped(), F.col("date_time"))).alias("last_order"),
                     count_when(is_shipped()).alias("shipped_lines"),
                     sum_when(is_shipped(), F.col("payment_amount")).alias("revenue"),
                     count_when(is_refunded()).alias("refunded_lines")))
    return (per_item.groupBy("customer_id")
            .agg(F.min("first_order").alias("first_order"),
                 F.max("last_order").alias("last_order"),
                 F.sum("shipped_lines").alias("shipped_lines"),
                 F.count(F.when((F.col("shipped_lines") > 0), F.col("item_id")))
                 .alias("distinct_items"),
                 money_sum_or_zero("revenue").alias("revenue"),
                 F.sum("refunded_lines").alias("refunded_lines")))


def weekly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the week of their first shipped order, and their activity in later weeks.

    Weeks start on Monday.  Lines are first reduced to distinct (customer, week)
    pairs; the cohort week comes from a window per customer over those pairs,
    which holds at most one row per week of history.
    """
    weeks = (shipped(orders)
             .where(F.col("customer_id").isNotNull() & F.col("date_time").isNotNull())
             .select("customer_id", week_start(line_date()).alias("week"))
             .distinct())
    per_customer = Window.partitionBy("customer_id")
    cohorts = (weeks.withColumn("cohort_week", F.min("week").over(per_customer))
               .select("cohort_week",
                       (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")))
    active = cohorts.groupBy("cohort_week", "weeks_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    per_cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(per_cohort)
    return active.withColumn("cohort_size", size)


def refund_rate_by_item(orders: DataFrame) -> DataFrame:
    """Share of refunded lines among each item's shipped and refunded lines."""
    counts = (orders.where(is_shipped() | is_refunded())
              .groupBy("item_id")
              .agg(count_when(is_shipped()).alias("shipped_lines"),
                   count_when(is_refunded()).alias("refunded_lines")))
    rate = F.col("refunded_lines").cast("double") / (
        F.col("shipped_lines") + F.col("refunded_lines")).cast("double")
    return counts.withColumn("refund_rate", rate)


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Shipped lines per customer over all staged history (null customer is a group)."""
    return (shipped(orders).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders")))


def orders_per_customer_histogram(orders: DataFrame) -> DataFrame:
    """How many customers have each number of shipped lines."""
    totals = customer_order_totals(orders.where(F.col("customer_id").isNotNull()))
    return totals.groupBy("total_orders").agg(F.count(F.lit(1)).alias("customers"))


def monthly_revenue_by_city(orders: DataFrame) -> DataFrame:
    """Shipped revenue per month and city, with the city's share of the month."""
    revenue = (shipped(orders)
               .where(F.col("date_time").isNotNull() & F.col("payment_amount").isNotNull())
               .groupBy(F.trunc(line_date(), "month").alias("month"), "city_id")
               .agg(money_sum("payment_amount").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return revenue.withColumn("share", share)


def activity_by_day_action(activity: DataFrame) -> DataFrame:
    """Activity events, distinct acting customers and units per day and action."""
    return (activity.where(F.col("date_time").isNotNull())
            .groupBy(line_date().alias("activity_date"), "action_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("quantity").alias("quantity")))


def research_by_geo_month(research: DataFrame) -> DataFrame:
    """Research lines, units and amounts per city and month."""
    return (research.where(F.col("date_id").isNotNull())
            .groupBy("geo_id", F.trunc("date_id", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_qty").alias("sales_qty"),
                 money_sum("sales_amt").alias("sales_amt")))


def weekly_customer_item_orders(orders: DataFrame) -> DataFrame:
    """Shipped line count and revenue per customer, item and ISO week number (no year)."""
    return (shipped(orders)
            .groupBy("customer_id", "item_id", iso_week(line_date()).alias("week_number"))
            .agg(F.count(F.lit(1)).alias("orders_in_week"),
                 money_sum("payment_amount").alias("weekly_revenue")))


def weekly_refunded_customers(orders: DataFrame) -> DataFrame:
    """Distinct refunding customers per ISO week number (no year)."""
    return (orders.where(is_refunded())
            .groupBy(iso_week(line_date()).alias("week_number"))
            .agg(F.count_distinct("customer_id").alias("refunded_count")))


def late_order_lines(increment_orders: DataFrame) -> DataFrame:
    """Per increment batch: lines dated before, on and after its business date."""
    d = line_date()
    b = F.col("batch_date")
    return (increment_orders.groupBy("batch_date")
            .agg(count_when(d < b).alias("lines_early"),
                 count_when(d == b).alias("lines_on_time"),
                 count_when(d > b).alias("lines_ahead"),
                 count_when(d.isNull()).alias("lines_no_time"),
                 F.max(F.when(d < b, F.datediff(b, d))).cast("int").alias("max_days_late")))


def sales_late_gap(orders: DataFrame, business_dates: DataFrame) -> DataFrame:
    """Per business date: the sales fact's lines and revenue against all finally staged.

    ``business_dates`` holds one ``business_date`` per row.  A line dated d is in
    the fact for d only if its batch arrived by d; later batches' lines are late.
    """
    in_time = F.col("batch_date") <= line_date()
    per_day = (shipped(orders).where(F.col("date_time").isNotNull())
               .groupBy(line_date().alias("business_date"))
               .agg(count_when(in_time).alias("fact_lines"),
                    money_sum_or_zero(F.when(in_time, F.col("payment_amount")))
                    .alias("fact_revenue"),
                    F.count(F.lit(1)).alias("final_lines"),
                    money_sum_or_zero("payment_amount").alias("final_revenue")))
    zero_money = F.lit(0).cast(MONEY_SUM)
    return (business_dates.join(per_day, "business_date", "left")
            .select("business_date",
                    F.coalesce("fact_lines", F.lit(0).cast("bigint")).alias("fact_lines"),
                    F.coalesce("fact_revenue", zero_money).alias("fact_revenue"),
                    F.coalesce("final_lines", F.lit(0).cast("bigint")).alias("final_lines"),
                    F.coalesce("final_revenue", zero_money).alias("final_revenue"))
            .withColumn("late_lines", F.col("final_lines") - F.col("fact_lines")))


def customer_city_spread(orders: DataFrame) -> DataFrame:
    """Per customer: distinct cities, the largest city id, and the city of the latest line."""
    latest_key = F.when(F.col("date_time").isNotNull() & F.col("city_id").isNotNull(),
                        F.struct("date_time", "city_id"))
    per_city = (orders.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "city_id")
                .agg(F.max(latest_key).alias("latest")))
    out = (per_city.groupBy("customer_id")
           .agg(F.count("city_id").alias("cities"),
                F.max("city_id").alias("max_city_id"),
                F.max("latest").alias("latest")))
    latest_city = F.col("latest.city_id")
    return out.select(
        "customer_id", "cities", "max_city_id", latest_city.alias("latest_city_id"),
        F.coalesce(F.col("max_city_id") != latest_city, F.lit(False)).alias("differs"))


def name_conflicts(orders: DataFrame) -> DataFrame:
    """Item, city and customer ids seen with more than one spelling of their name."""
    def spelling(entity: str, key: str, name: str, second=F.lit(None).cast("string")):
        return F.struct(F.lit(entity).alias("entity"), F.col(key).alias("id"),
                        F.col(name).alias("name"), second.alias("n2"))

    # One pass over the lines: each gives its three names.
    names = F.array(spelling("item", "item_id", "item_name"), spelling("city", "city_id", "city_name"),
                    spelling("customer", "customer_id", "first_name", F.col("last_name")))
    distinct = (orders.select(F.inline(names))
                .where(F.col("id").isNotNull())
                .groupBy("entity", "id", "name", "n2").agg(F.lit(1).alias("_one")))
    shown = F.when(F.col("entity") == "customer",
                   F.concat(F.coalesce("name", F.lit("")), F.lit(" "),
                            F.coalesce("n2", F.lit("")))).otherwise(F.col("name"))
    per_id = (distinct.select("entity", "id", shown.alias("shown"))
              .groupBy("entity", "id")
              .agg(F.count(F.lit(1)).alias("name_count"),
                   F.sort_array(F.collect_list(F.struct(F.col("shown").isNull().alias("k"),
                                                        F.col("shown").alias("v"))))
                   .alias("sorted")))
    return (per_id.where(F.col("name_count") >= 2)
            .select("entity", "id", "name_count",
                    F.transform("sorted", lambda s: s["v"]).alias("names")))


def duplicate_uniq_ids(lines: DataFrame) -> DataFrame:
    """Order uniq_ids on two or more lines, with their files, payloads and batch span.

    A payload is compared by its digest, so long lines don't move. Exact repeats within a file
    collapse on the map side, and only ids on two or more lines reach the distinct counts.
    """
    text = [F.col(c).cast("string").alias(c) for c in (
        "date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
        "item_id", "item_name", "quantity", "payment_amount", "status")]
    payload = F.unhex(F.md5(F.to_json(F.struct(*text))))
    pre = (lines.where(F.col("uniq_id").isNotNull())
           .groupBy("uniq_id", "file_id", payload.alias("payload"))
           .agg(F.count(F.lit(1)).alias("n"), F.min("batch_date").alias("b0"),
                F.max("batch_date").alias("b1")))
    repeated = pre.withColumn("_lines", F.sum("n").over(Window.partitionBy("uniq_id"))).where("_lines >= 2")
    return (repeated.groupBy("uniq_id")
            .agg(F.sum("n").alias("lines"),
                 F.count_distinct("file_id").alias("files"),
                 F.count_distinct("payload").alias("payloads"),
                 F.min("b0").alias("first_batch_date"),
                 F.max("b1").alias("last_batch_date")))


# Items of a basket that are paired in one go: at most this many times as many rows from one row.
BASKET_BLOCK = 256


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Each two items of a basket once, the smaller first, with the basket's ``customers``.

    ``items`` is sorted and without repeats. It is cut into blocks, and every two blocks meet in a row of their own. These
    rows are dealt to a fixed number of tasks, since adaptive execution would judge them by their bytes and put
    them together again.
    """
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.sequence(F.lit(1), F.size("items"), F.lit(BASKET_BLOCK))
    blocks = F.transform(cuts, lambda at: F.slice("items", at, F.lit(BASKET_BLOCK)))
    dealt = (baskets.where(F.size("items") > 1).select("customers", blocks.alias("blocks"))
             .select("customers", "blocks", F.posexplode("blocks").alias("at", "block"))
             .select("customers", "block", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("later"))
             .repartition(tasks, "block", "later"))
    return (dealt.select("customers", "later", F.explode("block").alias("item_id"))
            .select("item_id", F.explode("later").alias("other_item_id"), "customers").where("item_id < other_item_id"))


def items_bought_together(orders: DataFrame, top: int = 10) -> DataFrame:
    """Per item, the other items whose buyers overlap most with its own.

    The overlap is the share of customers who bought both among those who bought either. Customers with
    the same items are counted as one basket first. A basket holds each item of the catalogue once at
    most, so one customer's pairs don't grow with their orders, and pairs are summed before the shuffle.
    A large basket's pairs are made in many tasks.
    """
    bought = (shipped(orders).where("customer_id is not null and item_id is not null")
              .select("customer_id", "item_id").distinct())
    baskets = (bought.groupBy("customer_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("customers")))
    buyers = baskets.select(F.explode("items").alias("item_id"), "customers").groupBy("item_id").agg(F.sum("customers").alias("buyers"))
    pairs = basket_pairs(baskets).groupBy("item_id", "other_item_id").agg(F.sum("customers").alias("shared_buyers"))
    both = F.inline(F.array(F.struct("item_id", "other_item_id", "shared_buyers"),
                            F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id"), "shared_buyers")))
    others = buyers.select(F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers"))
    either = F.col("buyers") + F.col("other_buyers") - F.col("shared_buyers")
    scored = (pairs.select(both).join(buyers, "item_id").join(others, "other_item_id")
              .withColumn("overlap", F.col("shared_buyers") / either))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("overlap"), "other_item_id"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("item_id", "rank", "other_item_id", "shared_buyers", "overlap"))


def activity_to_order_conversion(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day and action: customers acting, and those of them who buy within 168 hours after.

    An order on one of the six days in between always counts. On the day itself it must follow the
    day's first such activity, and on the seventh day precede the end of the last one's week. So
    each customer's days need only their first and last times, which Spark aggregates before
    the shuffle; neither orders nor activities are paired.
    """
    acting = (activity.where("customer_id is not null and date_time is not null")
              .groupBy("customer_id", F.to_date("date_time").alias("activity_date"), "action_id")
              .agg(F.min("date_time").alias("first_act"), F.max("date_time").alias("last_act")))
    bought = (shipped(orders).where("customer_id is not null and date_time is not null")
              .groupBy("customer_id", F.to_date("date_time").alias("order_date"))
              .agg(F.min("date_time").alias("first_order"), F.max("date_time").alias("last_order")))
    days = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("days")
    near = (bought.select("*", days).groupBy("customer_id", F.expr("date_sub(order_date, days)").alias("activity_date"))
            .agg(F.max(F.when(F.col("days") == 0, F.col("last_order"))).alias("same_day"),
                 F.max(F.col("days").between(1, 6)).alias("between"),
                 F.min(F.when(F.col("days") == 7, F.col("first_order"))).alias("seventh_day")))
    buys = (F.col("between") | F.coalesce(F.col("same_day") >= F.col("first_act"), F.lit(False))
            | F.coalesce(F.col("seventh_day") < F.col("last_act") + F.expr("interval 168 hours"), F.lit(False)))
    return (acting.join(near, ["customer_id", "activity_date"], "left").groupBy("activity_date", "action_id")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(buys).alias("buyers")))
