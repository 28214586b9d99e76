"""Files staged as they land, with a stop and restart, leave what the batch jobs leave."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.jobs import marts
from starmart.operators.cleaning import staged_lines
from starmart.schemas import FEEDS, ORDERS
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse
from starmart.streaming import outputs
from starmart.streaming.ingest import MANIFEST_SCHEMA, LandedFileStager, run_ingest
from tests.compare import normalized, spark_rows


def test_stream_ends_where_batch_jobs_end(spark, sf0001):
    tables = FeedTables(spark, sf0001)
    work = new_work_dir(spark, "stream-test")
    wh = Warehouse(spark, f"{work}/warehouse")
    refresh = outputs.SalesFactRefresher(wh, dt.date(2026, 3, 1), dt.date(2026, 3, 8))
    staged = []

    def on_staged(dates):
        staged.append(dates)
        refresh(dates)

    def ingest():
        run_ingest(spark, f"{work}/manifest", tables, wh, f"{work}/checkpoint", FEEDS, on_staged)

    files = tables.feed_files().select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields])
    # Later deliveries land first in one wave, so the earlier ones must not replace them.
    for wave in ("landed_at >= '2026-03-05'", "landed_at < '2026-03-05'"):
        files.where(wave).coalesce(1).write.mode("append").parquet(f"{work}/manifest")
        ingest()
    assert len(staged) == 2
    ingest()
    assert len(staged) == 2, "a restart without new files stages nothing"

    for feed in FEEDS:
        columns = [c for c in wh.staging(feed).columns if c != "shard"]
        assert normalized(spark_rows(wh.staging(feed).select(*columns))) == normalized(spark_rows(staged_lines(tables, feed).select(*columns)))
    counts = {(r.feed, r.batch_date): (r.files, r.lines_staged) for r in outputs.feed_counts(wh).collect()}
    slots = tables.files().where("is_latest").groupBy("feed", "batch_date").count().collect()
    assert {k: n for k, (n, _) in counts.items()} == {(r["feed"], r["batch_date"]): r["count"] for r in slots}
    assert sum(n for _, n in counts.values()) == sum(wh.staging(feed).count() for feed in FEEDS)
    assert normalized(spark_rows(outputs.sales_fact(wh))) == normalized(spark_rows(marts.sales_fact_all_days(spark, sf0001)))


def test_a_late_file_rewrites_only_its_dates(spark, sf0001):
    tables, end = FeedTables(spark, sf0001), dt.date(2026, 3, 8)
    wh = Warehouse(spark, new_work_dir(spark, "touched-test"))
    refresh, rewritten = outputs.SalesFactRefresher(wh, dt.date(2026, 3, 1), end), []
    replace = wh.replace_sales_days
    wh.replace_sales_days = lambda days, rows: rewritten.append(days) or replace(days, rows)
    stage = LandedFileStager(tables, wh, FEEDS, refresh)
    files = tables.feed_files().select(*[F.col(f.name).cast(f.dataType) for f in MANIFEST_SCHEMA.fields])
    late = (F.col("feed") == ORDERS) & (F.col("batch_date") == "2026-03-04")
    stage(files.where(~late), 0)
    stage(files.where(late), 1)
    of_late = {r["day"] for r in wh.staging(ORDERS).where("batch_date = '2026-03-04'").select(F.to_date("date_time").alias("day")).distinct().collect()}
    assert set(rewritten[1]) == {day for day in of_late if day and dt.date(2026, 3, 4) <= day <= end} and len(rewritten[1]) < len(rewritten[0])
    assert normalized(spark_rows(outputs.sales_fact(wh))) == normalized(spark_rows(marts.sales_fact_all_days(spark, sf0001)))


def test_a_date_without_sales_left_is_emptied(spark):
    wh = Warehouse(spark, new_work_dir(spark, "empty-day-test"))
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    row = "int(20260301) date_id, 1L item_id, 2L customer_id, 3L city_id, 4L quantity, cast(5 as decimal(14,2)) payment_amount"
    both = spark.sql(f"select {row}, explode(array(date'2026-03-01', date'2026-03-02')) business_date")
    wh.replace_sales_days([first, second], both)
    assert wh.mart("f_sales").count() == 2
    wh.replace_sales_days([first, second], both.where("business_date = date'2026-03-02'"))
    assert [r["business_date"] for r in wh.mart("f_sales").collect()] == [second]
