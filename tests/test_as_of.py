"""Rows joined with the latest event before them, against a plain search; the rows are made up for the test."""

import datetime as dt
import random

from starmart.operators.as_of import as_of_join, F


def test_equals_a_plain_search(spark):
    draw = random.Random(3)
    time = lambda: draw.choice([None] + [dt.datetime(2026, 1, 1) + dt.timedelta(hours=draw.choice([0, 6, 24, 24 * 30]) * draw.randint(0, 5))] * 9)
    key = lambda: draw.choice([None, 1, 1, 1, 2, 3])
    rows, events = [(i, key(), time()) for i in range(200)], [(key(), time(), draw.choice([None, 1, 2])) for _ in range(40)]
    table = spark.createDataFrame(rows, "id int, key int, at timestamp_ntz")
    found = as_of_join(table, spark.createDataFrame(events, "key int, at timestamp_ntz, value int"), "key", "at", [F.col("value")], "found").collect()

    def latest(key, at):
        before = [(t, v is not None, v) for k, t, v in events if None not in (key, at, t) and k == key and t <= at]
        return max(before, key=lambda e: (e[0], e[1], e[2] or 0))[::2] if before else None

    assert sorted((r["id"], r["found"] and tuple(r["found"])) for r in found) == [(i, latest(k, at)) for i, k, at in rows]
