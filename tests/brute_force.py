"""A plain-Python replay of the daily loads and mart refreshes, one date at a time.

Staged lines come from the DuckDB statement of the staging rules; everything
after that is ordinary Python over tuples, following the rules literally:
``NOT IN`` admission against the rows admitted so far, and the sales fact of a
date taken from the lines staged by that date.
"""

from __future__ import annotations

import datetime as dt

from starmart.jobs.sql import statement
from tests.compare import duckdb_rows

STAGED = "WITH @staged_lines@ SELECT * FROM {}"


def staged(root):
    out = {}
    for name in ("staged_orders", "staged_activity", "staged_research"):
        text = statement("source_dates").split("SELECT CAST(date_time")[0]
        cols, rows = duckdb_rows(root, text + f" SELECT * FROM {name}")
        out[name] = [dict(zip(cols, r)) for r in rows]
    return out


def date_id(d):
    return None if d is None else d.year * 10000 + d.month * 100 + d.day


def as_date(ts):
    return None if ts is None else ts.date()


def not_in(cands, dim, key):
    """Candidates admitted by NOT IN against the rows already in ``dim``."""
    if not dim:
        return list(cands)
    keys = [key(r) for r in dim]
    if any(k is None for k in keys):
        return []
    ks = set(keys)
    return [c for c in cands if key(c) is not None and key(c) not in ks]


def replay(root, start=dt.date(2026, 3, 1), end=dt.date(2026, 3, 8)):
    s = staged(root)
    orders, activity, research = s["staged_orders"], s["staged_activity"], s["staged_research"]
    dims = {"d_calendar": [], "d_item": [], "d_customer": [], "d_city": []}
    loaded = {t: {} for t in dims}
    sales = {}
    per_day = {}
    d = start
    while d <= end:
        o = [r for r in orders if r["batch_date"] <= d]
        a = [r for r in activity if r["batch_date"] <= d]
        rs = [r for r in research if r["batch_date"] <= d]
        dates = ({as_date(r["date_time"]) for r in o} | {as_date(r["date_time"]) for r in a}
                 | {r["date_id"] for r in rs})
        cands = {
            "d_calendar": [(x,) for x in dates],
            "d_item": list({(r["item_id"], r["item_name"]) for r in o}),
            "d_city": list({(r["city_id"], r["city_name"]) for r in o}),
        }
        groups = {}
        for r in o:
            k = (r["customer_id"], r["first_name"], r["last_name"])
            c = r["city_id"]
            if k not in groups:
                groups[k] = c
            elif c is not None and (groups[k] is None or c > groups[k]):
                groups[k] = c
        cands["d_customer"] = [k + (c,) for k, c in groups.items()]
        keyf = {"d_calendar": lambda r: date_id(r[0]), "d_item": lambda r: r[0],
                "d_city": lambda r: r[0], "d_customer": lambda r: r[0]}
        added = {}
        for t in ("d_calendar", "d_item", "d_customer", "d_city"):
            new = not_in(cands[t], dims[t], keyf[t])
            dims[t].extend(new)
            for r in new:
                loaded[t][r] = d
            added[t] = len(new)
        in_cal = any(r[0] == d for r in dims["d_calendar"])
        sales[d] = [(date_id(d) if in_cal else None, r["item_id"], r["customer_id"], r["city_id"],
                     r["quantity"], r["payment_amount"])
                    for r in o if r["status"] == "shipped" and as_date(r["date_time"]) == d]
        added["f_sales"] = len(sales[d])
        per_day[d] = dict(added, totals={t: len(v) for t, v in dims.items()},
                          sales_total=sum(len(v) for v in sales.values()))
        d += dt.timedelta(days=1)
    return dims, loaded, sales, per_day
