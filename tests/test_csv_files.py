"""Reading feed CSV files by header name.

The files are made up for the test: reordered columns, a missing status
column, doubled quotes, NA tokens, accents, spaces and a header-only file.
"""

import datetime as dt
import decimal

from starmart.sources.csv_files import read_feed_csv

SNAPSHOT = (
    "id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,"
    "quantity,payment_amount\n"
    '1,u1,2025-01-06 09:00:00,1,Åland,10, Ann ,Lee,100,"tea, ""green""",2,20.00\n'
    "2,u2,2025-01-06 10:00:00,2,Birch,NA,Bo,,200,jam,1,NA\n"
)
INCREMENT = (
    "status,uniq_id,payment_amount,quantity,item_name,item_id,last_name,first_name,customer_id,"
    "city_name,city_id,date_time\n"
    "shipped,u3,8.00,1,jam,200,Fox,Cy,30,Cedar,3,2025-01-07 11:00:00\n"
    "refunded,u4,5.00,1,tea,100,Kim,Bo,20,Alder,1,2025-01-07 12:00:00\n"
    ",u5,3.00,1,jam,200,Roe,Di,40,Birch,2,2025-01-07 14:00:00\n"
)
EMPTY = "uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount,status\n"


def _catalog(spark, tmp_path):
    rows = []
    for fid, name, text, day in ((1, "snap.csv", SNAPSHOT, dt.date(2025, 1, 6)),
                                 (2, "inc.csv", INCREMENT, dt.date(2025, 1, 7)),
                                 (3, "empty.csv", EMPTY, dt.date(2025, 1, 8))):
        (tmp_path / name).write_text(text, encoding="utf-8")
        rows.append((fid, name, text.splitlines()[0].split(","), day))
    return spark.createDataFrame(rows, "file_id bigint, file_name string, header array<string>, "
                                       "batch_date date")


def test_bound_by_header_name(spark, tmp_path):
    cat = _catalog(spark, tmp_path)
    rows = {(r.file_id, r.line_no): r for r in
            read_feed_csv(spark, cat, "user_order_log", base=f"{tmp_path}/").collect()}
    assert len(rows) == 5
    first = rows[(1, 1)]
    assert first.city_name == "Åland" and first.first_name == " Ann "
    assert first.item_name == 'tea, "green"' and first.payment_amount == decimal.Decimal("20.00")
    assert first.status is None and first.date_time == dt.datetime(2025, 1, 6, 9, 0)
    second = rows[(1, 2)]
    assert second.customer_id is None and second.payment_amount is None
    assert second.last_name is None
    inc = rows[(2, 1)]
    assert (inc.status, inc.customer_id, inc.city_id, inc.item_name) == ("shipped", 30, 3, "jam")
    assert inc.id is None
    assert rows[(2, 3)].status is None


def test_line_numbers_survive_split_files(spark, tmp_path):
    body = "".join(f"{i},u{i},2025-01-06 09:00:00,1,A,{i},F,L,1,x,1,1.00\n" for i in range(1, 3001))
    header = ("id,uniq_id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,"
              "item_name,quantity,payment_amount")
    (tmp_path / "big.csv").write_text(header + "\n" + body)
    cat = spark.createDataFrame([(9, "big.csv", header.split(","), dt.date(2025, 1, 6))],
                                "file_id bigint, file_name string, header array<string>, "
                                "batch_date date")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_feed_csv(spark, cat, "user_order_log", base=f"{tmp_path}/")
        got = sorted((r.line_no, r.id) for r in df.select("line_no", "id").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, i) for i in range(1, 3001)]


def test_snapshot_and_increment_readers(spark, tmp_path):
    import pytest

    from starmart.sources.csv_files import read_increment, read_snapshot
    cat = _catalog(spark, tmp_path).selectExpr(
        "*", "'user_order_log' AS feed",
        "CASE WHEN file_id = 1 THEN 'snapshot' ELSE 'increment' END AS kind",
        "1 AS delivery", "0 AS shard")
    assert read_snapshot(spark, cat, "user_order_log", f"{tmp_path}/").count() == 2
    inc = read_increment(spark, cat, "user_order_log", "2025-01-07", f"{tmp_path}/")
    assert inc.count() == 3
    assert read_increment(spark, cat, "user_order_log", "2025-01-08", f"{tmp_path}/").count() == 0
    with pytest.raises(FileNotFoundError):
        read_increment(spark, cat, "user_order_log", "2025-02-01", f"{tmp_path}/")
