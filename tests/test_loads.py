"""Staging loads: counts against the staging rules, replays and interrupted runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from starmart.jobs.sql import statement
from starmart.plans import loads as plans
from starmart.schemas import FEEDS
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse
from tests.compare import duckdb_rows

FEED_OF = {"staged_orders": "user_order_log", "staged_activity": "user_activity_log",
           "staged_research": "customer_research"}


def staged_per_date(root):
    prefix = statement("source_dates").split("SELECT CAST(date_time")[0]
    out = {}
    for view, feed in FEED_OF.items():
        _, rows = duckdb_rows(root, prefix + f" SELECT batch_date, count(*) FROM {view} GROUP BY 1")
        out.update({(feed, d): n for d, n in rows})
    return out


def test_stop_before_the_ledger_is_found(spark, sf0001, monkeypatch):
    """A load that wrote staging but stopped before recording it is known as partly loaded, until it runs again."""
    tables = FeedTables(spark, sf0001)
    wh = Warehouse(spark, new_work_dir(spark, "stop-test"))
    day = dt.date(2026, 3, 1)

    def stop(rows):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(wh, "record_loads", stop)
        with pytest.raises(InterruptedError):
            plans.load_day(tables, wh, day)
    assert wh.staging(FEEDS[0]).count() > 0 and wh.ledger().count() == 0
    assert plans.partly_loaded_dates(wh) == [day]
    assert plans.load_day(tables, wh, day) == plans.SNAPSHOT
    assert plans.partly_loaded_dates(wh) == []


def test_missing_increment_fails(spark, sf0001):
    wh = Warehouse(spark, new_work_dir(spark, "missing-test"))
    tables = FeedTables(spark, sf0001)
    try:
        plans.load_feed(tables, wh, "user_order_log", plans.INCREMENT, "2030-01-01")
    except FileNotFoundError:
        return
    raise AssertionError("a missing increment must fail")


def test_header_only_file_empties_partition(spark, sf001):
    wh = Warehouse(spark, new_work_dir(spark, "empty-test"))
    day = dt.date(2026, 3, 5)
    # Three made-up rows standing in for what an earlier load staged for the date.
    stale = spark.range(3).select(F.lit("x").alias("uniq_id"), F.lit(0).alias("shard"))
    stale = stale.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                           for f in wh.staging("customer_research").schema.fields
                           if f.name not in ("batch_date",)]).withColumn("shard", F.lit(0))
    wh.replace_staging_day("customer_research", day, stale)
    assert wh.staging("customer_research").count() == 3
    wh.record_loads(plans.load_feed(FeedTables(spark, sf001), wh, "customer_research",
                                    plans.INCREMENT, day))
    assert Warehouse(spark, wh.root).staging("customer_research").count() == 0
