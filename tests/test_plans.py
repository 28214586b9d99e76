"""Plan shape: no Python UDFs or cartesian products, pruned scans, map-side limits."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs import calendar, files, reports
from starmart.operators.reports import basket_pairs

JOBS = [reports.customer_retention_weekly, reports.customer_retention_weekly_by_year,
        reports.weekly_item_sales, reports.top_items_weekly, reports.customer_order_history,
        reports.weekly_cohort_retention, reports.monthly_revenue_by_city,
        reports.activity_by_day_action, reports.customer_city_spread, reports.item_name_conflicts,
        reports.approx_item_buyers_weekly, files.duplicate_uniq_ids, files.staged_load_counts,
        calendar.cal_day]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.daily_sales_by_city(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.daily_sales_by_city(spark, sf001)
    plan = plan_text(df)
    scan = [line for line in plan.splitlines() if "order_log_rows" in line][0]
    for unused in ("first_name", "item_name", "city_name", "last_name"):
        assert unused not in scan, unused


def test_retention_reads_the_lines_once(spark, sf001):
    df = reports.customer_retention_weekly(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("order_log_rows") + final.count("ReusedExchange") <= 1


def test_large_basket_is_paired_in_many_tasks(spark):
    items = list(range(0, 3 * 1500, 3))
    baskets = spark.createDataFrame([(items, 2), ([1, 4], 5), ([7], 9), ([], 1)], "items array<bigint>, customers bigint")
    pairs = basket_pairs(baskets).withColumn("task", F.spark_partition_id())
    by_task = pairs.groupBy("task").agg(F.count("*").alias("pairs")).collect()
    total = len(items) * (len(items) - 1) // 2 + 1
    assert sum(r["pairs"] for r in by_task) == total == pairs.select("item_id", "other_item_id").distinct().count()
    assert len(by_task) > 4 and max(r["pairs"] for r in by_task) < total / 2
    assert pairs.where("customers = 5").select("item_id", "other_item_id").collect() == [(1, 4)]
