"""Mart jobs against a one-date-at-a-time replay written in plain Python."""

import datetime as dt

import pytest

from starmart.jobs import marts
from tests.brute_force import date_id, replay
from tests.compare import normalized

DS = dt.date(2026, 3, 7)


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, replay(root)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_dimension_finals(spark, case):
    root, (dims, _, _, _) = case
    assert rows(marts.item_dim_final(spark, root)) == normalized(dims["d_item"])
    assert rows(marts.city_dim_final(spark, root)) == normalized(dims["d_city"])
    assert rows(marts.customer_dim_final(spark, root)) == normalized(dims["d_customer"])


def test_calendar_final(spark, case):
    root, (dims, loaded, _, _) = case
    want = [(date_id(r[0]), r[0], loaded["d_calendar"][r]) for r in dims["d_calendar"]]
    assert rows(marts.calendar_final(spark, root)) == normalized(want)


def test_sales_fact_all_days(spark, case):
    root, (_, _, sales, _) = case
    want = [r for day in sales.values() for r in day]
    assert rows(marts.sales_fact_all_days(spark, root)) == normalized(want)


def test_backfill_counts(spark, case):
    root, (_, _, _, per_day) = case
    want = [(d, t, v[t]) for d, v in per_day.items()
            for t in ("d_calendar", "d_item", "d_customer", "d_city", "f_sales")]
    assert rows(marts.backfill_business_days(spark, root)) == normalized(want)


def test_deltas(spark, case):
    root, (dims, loaded, _, _) = case
    item = [r for r in dims["d_item"] if loaded["d_item"][r] == DS]
    assert rows(marts.item_dim_delta(spark, root, DS)) == normalized(item)
    boot = dt.date(2026, 3, 1)
    city = [r for r in dims["d_city"] if loaded["d_city"][r] == boot]
    assert rows(marts.city_dim_delta(spark, root, boot)) == normalized(city)
    cust = [r for r in dims["d_customer"] if loaded["d_customer"][r] == boot]
    assert rows(marts.customer_dim_delta(spark, root, boot)) == normalized(cust)
    cal = marts.calendar_delta(spark, root, DS)
    assert normalized([(r.date_actual,) for r in cal.collect()]) == normalized(
        [r for r in dims["d_calendar"] if loaded["d_calendar"][r] == DS])


def test_sales_fact_day(spark, case):
    root, (_, _, sales, _) = case
    assert rows(marts.sales_fact_day(spark, root, DS)) == normalized(sales[DS])


def test_sales_orphan_keys(spark, case):
    root, (dims, _, sales, _) = case
    have = {"item": {r[0] for r in dims["d_item"] if r[0] is not None},
            "customer": {r[0] for r in dims["d_customer"] if r[0] is not None},
            "city": {r[0] for r in dims["d_city"] if r[0] is not None},
            "date": {date_id(r[0]) for r in dims["d_calendar"] if r[0] is not None}}
    want = []
    for d, rows in sales.items():
        if not rows:
            continue
        miss = [sum(1 for r in rows if r[i] is None or r[i] not in have[k])
                for k, i in (("item", 1), ("customer", 2), ("city", 3), ("date", 0))]
        want.append((d, len(rows), *miss))
    assert rows_of(marts.sales_orphan_keys(spark, root)) == normalized(want)


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])
