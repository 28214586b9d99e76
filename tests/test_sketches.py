"""Approximate queries against exact counts from the staging rules."""

import math

import pytest

from starmart.jobs import reports
from starmart.jobs.sql import statement
from tests.compare import duckdb_rows

PREFIX = statement("source_dates").split("SELECT CAST(date_time")[0]


def within(estimate, exact, tolerance=0.05):
    lo, hi = math.floor(exact * (1 - tolerance)), math.ceil(exact * (1 + tolerance))
    return lo <= estimate <= hi


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_refunded_customers(spark, request, which):
    root = request.getfixturevalue(which)
    _, exact = duckdb_rows(root, PREFIX + """
        SELECT CAST(week(date_time) AS INT), count(DISTINCT customer_id) FROM staged_orders
        WHERE status = 'refunded' GROUP BY 1""")
    exact = dict(exact)
    got = {r.week_number: r.refunded_count
           for r in reports.approx_weekly_refunded_customers(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert within(got[k], v), (k, got[k], v)
        if v == 0:
            assert got[k] == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_item_buyers(spark, request, which):
    root = request.getfixturevalue(which)
    _, exact = duckdb_rows(root, PREFIX + """
        SELECT CAST(isoyear(date_time) AS INT), CAST(week(date_time) AS INT), item_id,
               count(DISTINCT customer_id)
        FROM staged_orders WHERE status = 'shipped' AND date_time IS NOT NULL GROUP BY 1, 2, 3""")
    exact = {(a, b, c): n for a, b, c, n in exact}
    got = {(r.iso_year, r.week, r.item_id): r.buyers
           for r in reports.approx_item_buyers_weekly(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], v) for k, v in exact.items())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters(spark, request, which):
    root = request.getfixturevalue(which)
    _, rows = duckdb_rows(root, PREFIX + """
        SELECT item_id, count(*) * 1.0 / sum(count(*)) OVER () FROM staged_orders
        WHERE status = 'shipped' GROUP BY item_id""")
    true_share = {k: float(v) for k, v in rows}
    got = {r.item_id: r.share for r in reports.heavy_hitter_items(spark, root).collect()}
    for k, share in true_share.items():
        if k is not None and share >= 0.01:
            assert k in got
    for k, share in got.items():
        assert true_share[k] >= 0.005
        assert abs(share - true_share[k]) <= 0.001


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_item_buyers_spans(spark, request, which):
    root = request.getfixturevalue(which)
    _, exact = duckdb_rows(root, PREFIX + """
        , shipped AS (SELECT item_id, customer_id, CAST(date_time AS DATE) AS day FROM staged_orders WHERE status = 'shipped' AND date_time IS NOT NULL)
        SELECT month_end, item_id, count(DISTINCT customer_id) FILTER (day > month_end - 30),
               count(DISTINCT customer_id) FILTER (day > month_end - 90), count(DISTINCT customer_id)
        FROM shipped JOIN (SELECT DISTINCT last_day(day) AS month_end FROM shipped) ON day <= month_end AND day > month_end - 365
        GROUP BY ALL""")
    exact = {r[:2]: r[2:] for r in exact}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.approx_item_buyers_spans(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(within(estimate, count) for key in exact for estimate, count in zip(got[key], exact[key]))
