"""The retention fact merged slot by slot equals one built from all staged lines; replacing a table is one step."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.jobs import marts as jobs
from starmart.operators.cleaning import clean_lines
from starmart.operators.facts import retention_weekly
from starmart.schemas import ORDERS, staging_schema
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse

FIRST = dt.date(2026, 3, 1)


def made_up_lines(draw, day, shard, count):
    """Order lines of a few customers, so that many of them change their type; some values are missing."""
    rows = []
    for _ in range(count):
        at = dt.datetime.combine(day, dt.time(12)) - dt.timedelta(days=draw.choice([0, 0, 1, 9, 30]))
        values = {"date_time": draw.choice([at] * 9 + [None]), "customer_id": draw.choice([None, *range(12), *range(100, 130)]), "item_id": draw.choice([None, 1, 2, 3]),
                  "payment_amount": draw.choice([None, 5, 7]), "status": draw.choice(["shipped", "shipped", "refunded", None]), "batch_date": day, "shard": shard}
        rows.append(tuple(values.get(c) for c in staging_schema(ORDERS).fieldNames()))
    return rows


def test_a_stopped_replacement_leaves_the_old_rows(spark):
    wh = Warehouse(spark, new_work_dir(spark, "switch-test"))
    names = spark.range(100).select(F.col("id").alias("item_id"), F.lit("old").alias("item_name"), F.lit(FIRST).alias("loaded_on"))
    wh.write_dimension("d_item", names)
    reader = Warehouse(spark, wh.root)
    assert reader.mart("d_item").count() == 100
    # Some tasks have written their rows when another one fails.
    stopping = names.repartition(8).withColumn("item_name", F.when(F.col("item_id") == 77, F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        wh.write_dimension("d_item", stopping)
    for handle in (reader, wh, Warehouse(spark, wh.root)):
        assert {r["item_name"] for r in handle.mart("d_item").collect()} == {"old"} and handle.mart("d_item").count() == 100
    wh.write_dimension("d_item", names.withColumn("item_name", F.lit("new")))
    wh.append_dimension("d_item", names.limit(1).withColumn("item_id", F.lit(500).cast("bigint")), FIRST)
    assert reader.mart("d_item").where("item_name = 'old'").count() == 100, "an open handle keeps to the rows that it saw"
    assert Warehouse(spark, wh.root).mart("d_item").count() == 101


def test_changes_of_all_runs_add_up(spark, sf0001):
    tables, after = FeedTables(spark, sf0001), {}
    changes = jobs.retention_fact_changes(spark, sf0001).collect()
    files = {r["file_id"]: r for r in tables.files().where("feed = 'user_order_log'").collect()}
    days = sorted({f["landed_at"].date() for f in files.values()})
    assert len(days) > 5 and {r["run_date"] for r in changes} <= set(days)
    for day in days:
        for r in [r for r in changes if r["run_date"] == day]:
            key = r["period_id"], r["item_id"]
            assert (key in after) == (r["change"] != "added")
            after.pop(key, None)
            if r["change"] != "removed":
                after[key] = tuple(r)[4:]
        if day in (days[0], days[4], days[-1]):
            slots = {}
            for f in sorted(files.values(), key=lambda f: f["delivery"]):
                if f["landed_at"].date() <= day:
                    slots[f["batch_date"], f["shard"]] = f["file_id"]
            chosen = tables.files().where(F.col("file_id").isin(list(slots.values()))).withColumn("is_latest", F.lit(True))
            fact = retention_weekly(clean_lines(tables.file_lines(ORDERS, files=chosen), ORDERS)).select("period_id", "item_id", *jobs.CHANGE_COLUMNS[3:])
            assert after == {tuple(r)[:2]: tuple(r)[2:] for r in fact.collect()}
