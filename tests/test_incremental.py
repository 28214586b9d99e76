"""The daily path and the one-pass backfill end in the same state; replays change nothing."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.dimensions import DIMENSION_KEYS, customer_candidates, item_candidates, key_stats, new_rows
from starmart.operators.joins import BROADCAST_ROW_LIMIT
from starmart.plans.loads import stage_history
from starmart.schemas import FEEDS, MART_SCHEMAS, ORDERS
from starmart.session import new_work_dir
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse
from tests.compare import normalized

START, END = dt.date(2026, 3, 1), dt.date(2026, 3, 8)


def state(wh: Warehouse):
    out = {}
    for feed in FEEDS:
        out[feed] = normalized(tuple(r) for r in wh.staging(feed).collect())
    for table, schema in MART_SCHEMAS.items():
        cols = schema.fieldNames()
        out[table] = normalized(tuple(r) for r in wh.mart(table).select(*cols).collect())
    return out


def test_large_dimension_stays_in_its_buckets(spark, sf0001):
    """With room for 20 rows a bucket, the customers outgrow their buckets as they would at full size."""
    tables = FeedTables(spark, sf0001)
    kept = {}
    for bucket_rows in (20, BROADCAST_ROW_LIMIT):
        wh = Warehouse(spark, new_work_dir(spark, "bucket-test"), bucket_rows=bucket_rows)
        stage_history(tables, wh, batch_upto=END)
        for table in ("d_customer", "d_item"):
            orders = wh.staging(ORDERS).where(F.col("customer_id").isNotNull() & F.col("item_id").isNotNull())
            source = customer_candidates(orders) if table == "d_customer" else item_candidates(orders)
            key = DIMENSION_KEYS[table][0]
            for day, part in enumerate((F.col(key) % 10 == 0, F.col(key) % 3 == 0, F.lit(True)), 1):
                n, _ = stats = key_stats(wh.mart(table), key)
                wh.deal_dimension(table, key, n)
                wh.append_dimension(table, new_rows(source.where(part), wh.mart(table), key, stats=stats), f"2026-03-0{day}")
        again = Warehouse(spark, wh.root, bucket_rows=bucket_rows)
        kept[bucket_rows] = {t: normalized(tuple(r) for r in again.mart(t).collect()) for t in ("d_customer", "d_item")}
        if bucket_rows == 20:
            bucketed = again
    assert kept[20] == kept[BROADCAST_ROW_LIMIT] and len(kept[20]["d_customer"]) > 40
    assert bucketed.versions("d_customer")[-1]["buckets"] >= 4

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        candidates = spark.range(1000).select(F.col("id").alias("customer_id"))
        rows = new_rows(candidates, bucketed.mart("d_customer"), "customer_id", stats=(BROADCAST_ROW_LIMIT + 1,) * 2)
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert "Bucketed: true" in plan and len(exchanges) == 1, plan
    assert plan.index("Exchange") < plan.index("Range (") < plan.index("FileScan")
