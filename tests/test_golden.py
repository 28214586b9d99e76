"""A two-day example worked out by hand from the retention rules.

The rows are made up for the test: a snapshot without a status column and an
increment with refunds, a repeated uniq_id, a late line and a null status.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from starmart.jobs import reports

D = decimal.Decimal
SNAP = [
    ("u1", "2024-01-09 10:00:00", 1, "Alder", 10, "Ann", "Lee", 100, "tea", 1, "10.00", None),
    ("u2", "2025-01-06 09:00:00", 2, "Birch", 10, "Ann", "Lee", 100, "tea", 2, "20.00", None),
    ("u2", "2025-01-06 09:00:00", 2, "Birch", 10, "Ann", "Lee", 100, "tea", 9, "99.00", None),
    ("u3", "2025-01-06 12:00:00", 1, "Alder", 20, "Bo", "Kim", 100, "tea", 1, "5.00", None),
    ("u4", "2024-12-30 08:00:00", 1, "Alder", 30, "Cy", "Fox", 200, "jam", 1, "7.00", None),
]
INC = [
    ("u5", "2025-01-07 11:00:00", 3, "Cedar", 30, "Cy", "Fox", 200, "jam", 1, "8.00", "shipped"),
    ("u6", "2025-01-07 12:00:00", 1, "Alder", 20, "Bo", "Kim", 100, "tea", 1, "5.00", "refunded"),
    ("u7", "2025-01-07 13:00:00", 1, "Alder", 20, "Bo", "Kim", 300, "oil", 1, "4.00", "refunded"),
    ("u8", "2025-01-07 14:00:00", 2, "Birch", 40, "Di", "Roe", 200, "jam", 1, "3.00", None),
    ("u9", "2025-01-05 23:59:59", 2, "Birch", 50, "Ed", "Poe", 100, "tea", 1, "6.00", "shipped"),
    ("u10", "2025-01-07 15:00:00", 2, "Birch", 10, "Ann", "Lee", 200, "jam", 1, "2.00", "shipped"),
    ("u11", "2025-01-07 16:00:00", 1, "Alder", 20, "Bo", "Kim", 100, "tea", 1, "1.00", "refunded"),
]
ORDER_COLS = ["id", "uniq_id", "date_time", "city_id", "city_name", "customer_id", "first_name",
              "last_name", "item_id", "item_name", "quantity", "payment_amount"]


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    files = [
        (1, "user_order_log", "snapshot", dt.date(2025, 1, 6), 0, 1, "snap.csv", ORDER_COLS),
        (2, "user_order_log", "increment", dt.date(2025, 1, 7), 0, 1, "inc.csv",
         ORDER_COLS + ["status"]),
    ]
    file_schema = ("file_id bigint, feed string, kind string, batch_date date, shard int, "
                   "delivery int, file_name string, header array<string>")
    ff = spark.createDataFrame(files, file_schema)
    ff.selectExpr("*", "timestamp_ntz'2025-01-08 00:00:00' AS landed_at").write.parquet(
        f"{root}/feed_files.parquet")
    rows = []
    for fid, lines in ((1, SNAP), (2, INC)):
        for i, r in enumerate(lines, start=1):
            rows.append((fid, i, i, r[0], dt.datetime.fromisoformat(r[1]), r[2], r[3], r[4], r[5],
                         r[6], r[7], r[8], r[9], D(r[10]), r[11]))
    schema = T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
        T.StructField("id", T.LongType()), T.StructField("uniq_id", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()), T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()), T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("item_id", T.LongType()), T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.LongType()), T.StructField("payment_amount", T.DecimalType(14, 2)),
        T.StructField("status", T.StringType())])
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/order_log_rows.parquet")
    return root


def test_retention_golden(spark, golden_root):
    got = sorted(tuple(r) for r in reports.customer_retention_weekly(spark, golden_root).collect())
    want = [
        ("weekly", 1, 100, 1, 0, 0, D("6.00"), D("0.00"), 0),
        ("weekly", 1, 200, 0, 1, 0, D("0.00"), D("7.00"), 0),
        ("weekly", 2, 100, 1, 1, 1, D("5.00"), D("30.00"), 1),
        ("weekly", 2, 200, 0, 2, 1, D("0.00"), D("10.00"), 1),
    ]
    assert got == want


def test_documented_retention_golden(spark, golden_root):
    got = sorted(tuple(r) for r in
                 reports.customer_retention_documented(spark, golden_root).collect())
    want = [
        (2024, 2, 100, 1, 0, 0, D("10.00"), D("0.00"), 0),
        (2025, 1, 100, 1, 0, 0, D("6.00"), D("0.00"), 0),
        (2025, 1, 200, 1, 0, 0, D("7.00"), D("0.00"), 0),
        (2025, 2, 100, 1, 1, 1, D("5.00"), D("20.00"), 2),
        (2025, 2, 200, 1, 1, 0, D("8.00"), D("2.00"), 0),
        (2025, 2, 300, 0, 0, 1, D("0.00"), D("0.00"), 1),
    ]
    assert got == want


def test_dedup_keeps_first_line(spark, golden_root):
    from starmart.operators.cleaning import staged_lines
    from starmart.sources.feed_tables import FeedTables
    staged = staged_lines(FeedTables(spark, golden_root), "user_order_log")
    assert staged.count() == 11
    u2 = staged.where("uniq_id = 'u2'").collect()
    assert len(u2) == 1 and u2[0].payment_amount == D("20.00")
    assert staged.where("uniq_id = 'u8'").first().status is None
    assert staged.where("uniq_id = 'u1'").first().status == "shipped"
