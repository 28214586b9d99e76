"""The returning-customer model: how well it ranks, and that it doesn't look past the cut-off."""

import datetime as dt

from starmart.jobs import reports
from starmart.operators.returning import buying_days, returning_customers

CUT_OFF = dt.date(2026, 2, 9)


def made_up_orders(spark, rows):
    return spark.createDataFrame(
        [(c, d and dt.datetime.fromisoformat(d), 1, None, s) for c, d, s in rows],
        "customer_id long, date_time timestamp_ntz, item_id long, payment_amount decimal(14,2), status string")


def test_returning_customers_outscore_others(spark, sf001):
    found = reports.predict_returning_customers(spark, sf001).toPandas()
    assert found["customer_id"].is_unique and found["score"].between(0, 1).all()
    rank, back = found["score"].rank(), found["returned"]
    pairs = back.sum() * (~back).sum()
    assert (rank[back].sum() - back.sum() * (back.sum() + 1) / 2) / pairs >= 0.75


def test_scores_use_no_later_line(spark):
    early = [(c, f"2025-{1 + m:02d}-{1 + c:02d}", "shipped") for c in range(20) for m in range(c % 12 + 1)]
    early += [(c, "2026-01-20", "shipped") for c in range(8, 20)] + [(99, "2026-01-20", "refunded"), (None, "2026-01-20", "shipped"), (98, None, "shipped")]
    later = [(c, "2026-02-09", "shipped") for c in (1, 2, 50)] + [(3, "2026-03-09", "shipped")]
    before = {r["customer_id"]: r for r in returning_customers(buying_days(made_up_orders(spark, early)), CUT_OFF).collect()}
    after = {r["customer_id"]: r for r in returning_customers(buying_days(made_up_orders(spark, early + later)), CUT_OFF).collect()}
    assert set(before) == set(after) == set(range(20))
    assert all(abs(before[c]["score"] - after[c]["score"]) < 1e-9 for c in before)
    assert {c for c in after if after[c]["returned"]} == {1, 2} and not any(r["returned"] for r in before.values())


def test_nothing_to_learn_from(spark):
    days = buying_days(made_up_orders(spark, [(1, "2026-02-01", "shipped")]))
    assert [tuple(r) for r in returning_customers(days, CUT_OFF).collect()] == [(1, False, 0.5)]
    assert returning_customers(days.limit(0), CUT_OFF).count() == 0
