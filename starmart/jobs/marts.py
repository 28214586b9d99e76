"""Mart jobs: dimension deltas, the daily refresh, the sales fact and backfills.

Jobs that change state build it in a new warehouse folder under the session's
shared checkpoint folder.  Jobs for one business date first bring staging and
marts to the state the earlier dates leave (in one pass each), then run that
date's refresh with real writes, and return what was written, read back.  The
``*_final`` jobs compute the end state of the load window straight from the
export, as the backfill would write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.jobs.files import DEFAULT_BUSINESS_DATE
from starmart.jobs.reports import load_window
from starmart.operators import dimensions as dims
from starmart.operators import facts
from starmart.operators.cleaning import clean_lines, staged_lines
from starmart.operators.files import header_is_valid
from starmart.operators.joins import join_small
from starmart.plans import marts, retention
from starmart.plans.loads import load_day, loadable_files, stage_history
from starmart.schemas import DIMENSIONS, FEEDS, MART_SCHEMAS, ORDERS
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse

# Business date of the bootstrap, for jobs that show the first day's additions.
BOOTSTRAP_DATE = "2026-03-01"

# What tells of a changed row of the retention fact, and the row itself.
CHANGE_COLUMNS = ["period_id", "item_id", "change", "new_customers_count", "returning_customers_count",
                  "refunded_customer_count", "new_customers_revenue", "returning_customers_revenue"]


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def prepare_day(spark: SparkSession, root: str, ds, purpose: str,
                tables=marts.MART_TABLES, feeds=FEEDS) -> Warehouse:
    """Staging and marts as the runs before ``ds`` left them, then ``ds``'s load.

    Batches before ``ds`` are staged and their marts built in one pass each;
    ``ds``'s files are then loaded by the daily load, so the refresh for ``ds``
    finds them in the load ledger as not yet read.  ``tables`` and ``feeds``
    limit the earlier state built to what the date's job reads.
    """
    export = FeedTables(spark, root)
    start, _ = load_window(export)
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    ds = _as_date(ds)
    before = ds - dt.timedelta(days=1)
    stage_history(export, wh, batch_upto=before, feeds=feeds)
    marts.backfill_marts(wh, start, before, tables=tables)
    load_day(export, wh, ds)
    return wh


def backfilled(spark: SparkSession, root: str, purpose: str) -> tuple[Warehouse, object, object]:
    """Staging and marts as the whole load window leaves them."""
    tables = FeedTables(spark, root)
    start, end = load_window(tables)
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    stage_history(tables, wh, batch_upto=end)
    marts.backfill_marts(wh, start, end)
    return wh, start, end


def _delta(spark, root, table, ds) -> DataFrame:
    feeds = FEEDS if table == "d_calendar" else (ORDERS,)
    wh = prepare_day(spark, root, ds, f"{table}-delta", tables=(table,), feeds=feeds)
    return marts.refresh_dimension(wh, table, ds)


def calendar_delta(spark: SparkSession, root: str, ds=DEFAULT_BUSINESS_DATE) -> DataFrame:
    """Calendar rows for dates first observed by ``ds``, appended to the calendar."""
    return _delta(spark, root, "d_calendar", ds)


def item_dim_delta(spark: SparkSession, root: str, ds=DEFAULT_BUSINESS_DATE) -> DataFrame:
    """New (item_id, item_name) rows for ``ds``, appended to the item dimension."""
    return _delta(spark, root, "d_item", ds)


def customer_dim_delta(spark: SparkSession, root: str, ds=BOOTSTRAP_DATE) -> DataFrame:
    """New customer rows for ``ds`` with their largest city id, appended to the dimension."""
    return _delta(spark, root, "d_customer", ds)


def city_dim_delta(spark: SparkSession, root: str, ds=BOOTSTRAP_DATE) -> DataFrame:
    """New (city_id, city_name) rows for ``ds``, appended to the city dimension."""
    return _delta(spark, root, "d_city", ds)


def sales_fact_day(spark: SparkSession, root: str, ds=DEFAULT_BUSINESS_DATE) -> DataFrame:
    """The day's shipped lines with their calendar key, written as the fact's ``ds`` slice."""
    wh = prepare_day(spark, root, ds, "sales-day", tables=DIMENSIONS)
    for table in ("d_calendar", "d_item", "d_customer", "d_city"):
        marts.refresh_dimension(wh, table, ds)
    return marts.refresh_sales_day(wh, ds).drop("business_date")


def refresh_mart_day(spark: SparkSession, root: str, ds=DEFAULT_BUSINESS_DATE) -> DataFrame:
    """Refresh all six mart tables for ``ds``; rows added and totals per table."""
    wh = prepare_day(spark, root, ds, "refresh")
    return marts.refresh_mart(wh, ds)


def backfill_business_days(spark: SparkSession, root: str) -> DataFrame:
    """Build staging and marts for the whole load window; rows each date added per table."""
    wh, start, end = backfilled(spark, root, "backfill")
    return marts.rows_added_by_day(wh, spark, start, end)


def _staged_window(spark, root):
    """Staged lines of the three feeds over the load window, read straight from the export."""
    tables = FeedTables(spark, root)
    start, end = load_window(tables)
    files = loadable_files(tables)
    staged = [clean_lines(tables.file_lines(f, files=files, batch_upto=end), f) for f in FEEDS]
    return staged, start, end


def item_dim_final(spark: SparkSession, root: str) -> DataFrame:
    """The item dimension after the snapshot day and every increment day."""
    (orders, _, _), start, end = _staged_window(spark, root)
    rows, _ = dims.item_history(orders, start, end)
    return rows.select(*MART_SCHEMAS["d_item"].fieldNames())


def customer_dim_final(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension after the snapshot day and every increment day."""
    (orders, _, _), start, end = _staged_window(spark, root)
    rows, _ = dims.customer_history(orders, start, end)
    return rows.select(*MART_SCHEMAS["d_customer"].fieldNames())


def city_dim_final(spark: SparkSession, root: str) -> DataFrame:
    """The city dimension after the snapshot day and every increment day."""
    (orders, _, _), start, end = _staged_window(spark, root)
    rows, _ = dims.city_history(orders, start, end)
    return rows.select(*MART_SCHEMAS["d_city"].fieldNames())


def _calendar_history(spark, root):
    (orders, activity, research), start, end = _staged_window(spark, root)
    cal, _ = dims.calendar_history(orders, activity, research, start, end)
    return cal.withColumn("date_id", date_key(F.col("date_actual"))), orders, start, end


def calendar_final(spark: SparkSession, root: str) -> DataFrame:
    """Calendar keys after every day of the window, with the date that added each."""
    cal, _, _, _ = _calendar_history(spark, root)
    return cal.select("date_id", "date_actual", "first_loaded")


def sales_fact_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales fact after every business date of the window."""
    cal, orders, start, end = _calendar_history(spark, root)
    return facts.sales_fact_range(orders, cal, start, end).select(*facts.SALES_COLUMNS)


def sales_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per business date: sales fact rows whose keys the dimensions do not hold.

    Insert-only dimensions under ``NOT IN`` stop growing once a null key is
    admitted, so later facts can point at items, customers or cities the
    dimensions never received.  Counts the fact rows of each date with a null
    or absent item, customer, city or date key, over the window's end state.
    """
    (orders, activity, research), start, end = _staged_window(spark, root)
    # Five tables are built from the orders, so they are cleaned and written once.
    wh = Warehouse(spark, new_work_dir(spark, "orphan-keys"))
    orders = wh.materialize("orders", orders.select(
        "batch_date", "date_time", "status", "quantity", "payment_amount", "item_id", "item_name",
        "city_id", "city_name", "customer_id", "first_name", "last_name"))
    cal, _ = dims.calendar_history(orders, activity, research, start, end)
    cal = cal.withColumn("date_id", date_key(F.col("date_actual")))
    sales = facts.sales_fact_range(orders, cal, start, end)
    keys = {
        "item": (dims.item_history(orders, start, end)[0], "item_id"),
        "customer": (dims.customer_history(orders, start, end)[0], "customer_id"),
        "city": (dims.city_history(orders, start, end)[0], "city_id"),
        "date": (cal, "date_id"),
    }
    for name, (dim, key) in keys.items():
        present = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn(
            f"_has_{name}", F.lit(True))
        # The histories are checkpointed, so counting the key set is cheap; a key
        # set too large to broadcast is joined by sort-merge, where adaptive
        # execution splits a hot key's partition (the key side has no repeats).
        sales = join_small(sales, present, key, "left", bound_rows=present.count())
    missing = {name: F.count_if(F.col(f"_has_{name}").isNull()).alias(f"missing_{name}")
               for name in keys}
    return (sales.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("sales_rows"), *missing.values()))


def item_dim_history(spark: SparkSession, root: str) -> DataFrame:
    """The item dimension with history: each name an item has carried and when it held."""
    return dims.item_versions(staged_lines(FeedTables(spark, root), ORDERS))


def restate_sales_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the whole sales fact by all shipped lines on their own date, re-sent lines once.

    Returns the restated lines with their ``uniq_id``, which the fact itself doesn't have.
    """
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "restated-sales"))
    lines = wh.materialize("restated_sales", facts.restated_sales(staged_lines(FeedTables(spark, root), ORDERS)))
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("business_date")
    wh.write_sales(lines.select("*", day).hint("rebalance", "business_date"))
    return lines


def landed_winners(catalog: DataFrame) -> DataFrame:
    """Files that replace their slot's lines on the date they land (``landed_on``): no higher delivery was there by then."""
    landed_on = F.to_date("landed_at")
    so_far = Window.partitionBy("feed", "batch_date", "shard").orderBy(F.unix_date(landed_on)).rangeBetween(Window.unboundedPreceding, 0)
    ranked = catalog.select("*", landed_on.alias("landed_on"), F.max("delivery").over(so_far).alias("_highest"))
    return ranked.where(F.col("delivery") == F.col("_highest")).drop("_highest").withColumn("is_latest", F.lit(True))


def retention_fact_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the retention fact current as order files land, and list the rows that each day's run changes.

    Every date on which order files land has a run, which merges the slots of these files into the fact. A late or
    re-delivered file can change rows of any week. Returns run_date, the row's week and item, what happened to it, and the
    row after the run.
    """
    tables = FeedTables(spark, root)
    wh = Warehouse(spark, warehouse or new_work_dir(spark, "retention-changes"))
    order_files = tables.files().where(F.col("feed") == ORDERS)
    winners = wh.materialize("landed_orders", landed_winners(order_files.where(header_is_valid())).coalesce(1))
    days = [r["day"] for r in order_files.select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    if not days:
        fact = wh.mart(retention.TABLE)
        return retention.changed_rows(fact, fact).select(F.lit(None).cast("date").alias("run_date"), *CHANGE_COLUMNS)
    listed = f"{wh.root}/work/retention_changes"
    for day in days:
        files = winners.where(F.col("landed_on") == F.lit(day))
        before = wh.mart(retention.TABLE)
        lines = clean_lines(tables.file_lines(ORDERS, files=files, files_bound=files.count()), ORDERS)
        if wh.versions(retention.TABLE):
            retention.merge_slots(wh, files, lines, day)
        else:
            retention.rebuild(wh, lines, day)
        changes = retention.changed_rows(before, wh.mart(retention.TABLE))
        changes.coalesce(1).write.mode("overwrite").parquet(f"{listed}/run_date={day}")
    return spark.read.option("basePath", listed).parquet(listed).select("run_date", *CHANGE_COLUMNS)
