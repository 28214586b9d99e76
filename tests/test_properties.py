"""Properties that hold whatever the data: invariants and partition independence."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import facts
from starmart.operators.cleaning import first_line_per_key, repeated_keys
from tests.compare import normalized

LINE = T.StructType([
    T.StructField("date_time", T.TimestampNTZType()), T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("payment_amount", T.DecimalType(14, 2)),
    T.StructField("status", T.StringType())])

lines = st.lists(st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 12, 20),
                                      max_value=dt.datetime(2025, 1, 10))),
    st.one_of(st.none(), st.integers(1, 6)),
    st.integers(1, 4),
    st.one_of(st.none(), st.decimals(min_value=0, max_value=100, places=2)),
    st.sampled_from(["shipped", "refunded", None, "Shipped"])), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=lines)
def test_retention_revenue_adds_up(spark, rows):
    df = spark.createDataFrame(rows, LINE)
    fact = facts.retention_weekly(df)
    got = fact.agg(F.sum(F.coalesce("new_customers_revenue", F.lit(0)))
                   + F.sum(F.coalesce("returning_customers_revenue", F.lit(0)))).first()[0]
    want = sum((r[3] for r in rows if r[4] == "shipped" and r[1] is not None and r[3] is not None),
               decimal.Decimal(0))
    assert (got or 0) == want
    buyers = {(r[1]) for r in rows if r[4] == "shipped" and r[1] is not None}
    per_customer = {}
    for r in rows:
        if r[4] == "shipped" and r[1] is not None:
            per_customer[r[1]] = per_customer.get(r[1], 0) + 1
    typed = facts.customer_types(df).select("customer_id", "customer_type").distinct().collect()
    assert {r.customer_id for r in typed} == buyers
    for r in typed:
        assert r.customer_type == ("new" if per_customer[r.customer_id] == 1 else "returning")


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    from starmart.jobs import reports
    old = spark.conf.get("spark.sql.shuffle.partitions")
    out = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(normalized(tuple(r) for r in
                                  reports.customer_retention_weekly(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert out[0] == out[1]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.sampled_from("abc")),
                               st.booleans()), min_size=1, max_size=30))
def test_first_line_per_key_brute_force(spark, keys):
    rows = [(fid, i, uid, has) for i, (fid, uid, has) in enumerate(keys, start=1)]
    has_uid = {}
    for fid, _, _, has in rows:
        has_uid.setdefault(fid, has)
    rows = [(fid, line, uid if has_uid[fid] else None, has_uid[fid]) for fid, line, uid, _ in rows]
    df = spark.createDataFrame(rows, "file_id long, line_no long, uniq_id string, has_uniq_id boolean")
    got = sorted(tuple(r) for r in first_line_per_key(df).select("file_id", "line_no").collect())
    seen, want = set(), []
    for fid, line, uid, has in rows:
        if not has:
            want.append((fid, line))
        elif (fid, uid) not in seen:
            seen.add((fid, uid))
            want.append((fid, line))
    assert got == sorted(want)


def test_only_lines_with_a_repeated_key_are_compared(spark):
    """Files with and without keys, null keys, and a line that comes twice."""
    rows = [(1, i, f"k{i}", True) for i in range(50)] + [(1, 60, "k7", True), (1, 61, None, True), (1, 62, None, True), (1, 8, "k8", True)]
    rows += [(2, i, None, False) for i in range(50)] + [(2, 9, None, False), (3, 1, "k7", True), (3, 2, None, True)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, uniq_id string, has_uniq_id boolean")
    repeated = repeated_keys(lines)
    assert repeated.count() == 4
    first = [sorted(map(tuple, first_line_per_key(lines, keys).select("file_id", "line_no").collect())) for keys in (None, repeated)]
    assert first[0] == first[1] and len(first[0]) == 51 + 50 + 2
