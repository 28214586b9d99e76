"""Schemas of the feeds, the staging tables and the mart tables.

Money is DECIMAL(14,2) on the way in; sums of it are DECIMAL(24,2).  Event
times are wall-clock times without a zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = "user_order_log"
ACTIVITY = "user_activity_log"
RESEARCH = "customer_research"
FEEDS = (ORDERS, ACTIVITY, RESEARCH)

# Table of raw lines holding each feed's file lines.
LINE_TABLES = {
    ORDERS: "order_log_rows",
    ACTIVITY: "activity_log_rows",
    RESEARCH: "research_rows",
}

MONEY = T.DecimalType(14, 2)
MONEY_SUM = T.DecimalType(24, 2)
DEFAULT_STATUS = "shipped"
SHIPPED = "shipped"
REFUNDED = "refunded"

# Columns a feed's CSV may carry, in the feed's usual order, with their types.
FEED_COLUMNS = {
    ORDERS: [
        ("id", T.LongType()),
        ("uniq_id", T.StringType()),
        ("date_time", T.TimestampNTZType()),
        ("city_id", T.LongType()),
        ("city_name", T.StringType()),
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("item_id", T.LongType()),
        ("item_name", T.StringType()),
        ("quantity", T.LongType()),
        ("payment_amount", MONEY),
        ("status", T.StringType()),
    ],
    ACTIVITY: [
        ("id", T.LongType()),
        ("uniq_id", T.StringType()),
        ("date_time", T.TimestampNTZType()),
        ("action_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("quantity", T.LongType()),
    ],
    RESEARCH: [
        ("id", T.LongType()),
        ("date_id", T.DateType()),
        ("category_id", T.LongType()),
        ("geo_id", T.LongType()),
        ("sales_qty", T.LongType()),
        ("sales_amt", MONEY),
    ],
}

# Columns a file of each feed must have to be loadable.
REQUIRED_COLUMNS = {
    ORDERS: ["date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
             "item_id", "item_name", "quantity", "payment_amount"],
    ACTIVITY: ["date_time"],
    RESEARCH: ["date_id"],
}
# Columns any feed may carry or lack.
OPTIONAL_COLUMNS = ["id", "uniq_id", "status"]
# Further columns known for a feed beyond the required ones.
KNOWN_EXTRA_COLUMNS = {
    ORDERS: [],
    ACTIVITY: ["action_id", "customer_id", "quantity"],
    RESEARCH: ["category_id", "geo_id", "sales_qty", "sales_amt"],
}

# The date column each feed contributes to the calendar.
FEED_DATE_COLUMN = {ORDERS: "date_time", ACTIVITY: "date_time", RESEARCH: "date_id"}


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def staged_columns(feed: str) -> list[tuple[str, T.DataType]]:
    """Columns of a staging table: the feed's columns without ``id``, with a status."""
    cols = [(n, t) for n, t in FEED_COLUMNS[feed] if n != "id"]
    if not any(n == "status" for n, _ in cols):
        cols.append(("status", T.StringType()))
    return cols


def staging_schema(feed: str) -> T.StructType:
    """Staging schema including the storage partition columns."""
    return struct(staged_columns(feed) + [("batch_date", T.DateType()), ("shard", T.IntegerType())])


CALENDAR_COLUMNS = [
    ("date_id", T.IntegerType()),
    ("date_actual", T.DateType()),
    ("epoch", T.LongType()),
    ("day_suffix", T.StringType()),
    ("day_name", T.StringType()),
    ("day_of_week", T.IntegerType()),
    ("day_of_month", T.IntegerType()),
    ("day_of_quarter", T.IntegerType()),
    ("day_of_year", T.IntegerType()),
    ("week_of_month", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("week_of_year_iso", T.StringType()),
    ("month_actual", T.IntegerType()),
    ("month_name", T.StringType()),
    ("month_name_abbreviated", T.StringType()),
    ("quarter_actual", T.IntegerType()),
    ("quarter_name", T.StringType()),
    ("year_actual", T.IntegerType()),
    ("first_day_of_week", T.DateType()),
    ("last_day_of_week", T.DateType()),
    ("first_day_of_month", T.DateType()),
    ("last_day_of_month", T.DateType()),
    ("first_day_of_quarter", T.DateType()),
    ("last_day_of_quarter", T.DateType()),
    ("first_day_of_year", T.DateType()),
    ("last_day_of_year", T.DateType()),
    ("mmyyyy", T.StringType()),
    ("mmddyyyy", T.StringType()),
    ("weekend_indr", T.BooleanType()),
]

MART_SCHEMAS = {
    "d_calendar": struct(CALENDAR_COLUMNS),
    "d_item": struct([("item_id", T.LongType()), ("item_name", T.StringType())]),
    "d_customer": struct([("customer_id", T.LongType()), ("first_name", T.StringType()),
                          ("last_name", T.StringType()), ("city_id", T.LongType())]),
    "d_city": struct([("city_id", T.LongType()), ("city_name", T.StringType())]),
    "f_sales": struct([("date_id", T.IntegerType()), ("item_id", T.LongType()),
                       ("customer_id", T.LongType()), ("city_id", T.LongType()),
                       ("quantity", T.LongType()), ("payment_amount", MONEY)]),
    "f_customer_retention": struct([
        ("period_name", T.StringType()), ("period_id", T.IntegerType()),
        ("item_id", T.LongType()), ("new_customers_count", T.LongType()),
        ("returning_customers_count", T.LongType()), ("refunded_customer_count", T.LongType()),
        ("new_customers_revenue", MONEY_SUM), ("returning_customers_revenue", MONEY_SUM),
        ("customers_refunded", T.LongType())]),
}
DIMENSIONS = ("d_calendar", "d_item", "d_customer", "d_city")
