"""Calendar attributes against SQL and against Python's datetime over 1960-2100."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns
from starmart.jobs import calendar
from starmart.jobs.sql import statement
from tests.compare import assert_same_rows, duckdb_rows

JOBS = ["cal_keys", "cal_day", "cal_week", "cal_month_year", "cal_bounds", "cal_text_flags",
        "source_dates"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_calendar_job_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = getattr(calendar, name)(spark, root)
    cols, rows = duckdb_rows(root, statement(name))
    assert_same_rows(df, cols, rows)


DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def python_calendar(d: dt.date) -> tuple:
    """The 29 attributes computed with the standard library only."""
    iso = d.isocalendar()
    q = (d.month - 1) // 3 + 1
    q_start = dt.date(d.year, 3 * (q - 1) + 1, 1)
    q_end = (dt.date(d.year + (q == 4), (3 * q) % 12 + 1, 1) - dt.timedelta(days=1))
    m_end = (dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) - dt.timedelta(days=1))
    monday = d - dt.timedelta(days=d.weekday())
    suffix = "th" if d.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
    return (
        d.year * 10000 + d.month * 100 + d.day, d, (d - dt.date(1970, 1, 1)).days * 86400,
        suffix, DAY_NAMES[d.weekday()], d.weekday() + 1, d.day, (d - q_start).days + 1,
        d.timetuple().tm_yday, (d.day - 1) // 7 + 1, iso[1], f"{iso[0]}-W{iso[1]:02d}",
        d.month, MONTHS[d.month - 1], MONTHS[d.month - 1][:3], q,
        ["First", "Second", "Third", "Fourth"][q - 1], d.year,
        monday, monday + dt.timedelta(days=6), d.replace(day=1), m_end, q_start, q_end,
        dt.date(d.year, 1, 1), dt.date(d.year, 12, 31),
        f"{d.month:02d}{d.year:04d}", f"{d.month:02d}{d.day:02d}{d.year:04d}", d.weekday() >= 5,
    )


def test_calendar_sweep_matches_python(spark):
    start, end = dt.date(1960, 1, 1), dt.date(2100, 12, 31)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r[1]: tuple(r) for r in days.select(*calendar_columns(F.col("d"))).collect()}
    assert len(got) == (end - start).days + 1
    d = start
    while d <= end:
        assert got[d] == python_calendar(d), d
        d += dt.timedelta(days=1)


def test_null_date_defaults(spark):
    row = (spark.range(1).select(F.lit(None).cast("date").alias("d"))
           .select(*calendar_columns(F.col("d"))).first().asDict())
    assert row.pop("day_suffix") == "th"
    assert row.pop("quarter_name") == "Fourth"
    assert all(v is None for v in row.values())


@pytest.mark.parametrize("day,epoch,suffix,dow,doq,wom,iso,monday,weekend", [
    ("2020-12-31", 1609372800, "st", 4, 92, 5, "2020-W53", "2020-12-28", False),
    ("2021-01-03", 1609632000, "rd", 7, 3, 1, "2020-W53", "2020-12-28", True),
    ("2024-02-29", 1709164800, "th", 4, 60, 5, "2024-W09", "2024-02-26", False),
    ("2024-12-30", 1735516800, "th", 1, 91, 5, "2025-W01", "2024-12-30", False),
    ("2025-05-11", 1746921600, "th", 7, 41, 2, "2025-W19", "2025-05-05", True),
    ("2025-05-22", 1747872000, "nd", 4, 52, 4, "2025-W21", "2025-05-19", False),
])
def test_calendar_edge_dates(spark, day, epoch, suffix, dow, doq, wom, iso, monday, weekend):
    r = (spark.range(1).select(F.lit(day).cast("date").alias("d"))
         .select(*calendar_columns(F.col("d"))).first())
    assert (r.epoch, r.day_suffix, r.day_of_week, r.day_of_quarter, r.week_of_month,
            r.week_of_year_iso, str(r.first_day_of_week), r.weekend_indr) == (
        epoch, suffix, dow, doq, wom, iso, monday, weekend)
    assert r.year_actual == int(day[:4])
