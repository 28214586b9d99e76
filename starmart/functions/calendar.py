"""Calendar attributes of a date as Spark column expressions.

All are built-in functions, so they run inside whole-stage code generation.
Weeks follow ISO 8601: they start on Monday and week 1 holds the year's first
Thursday.  For a null date every attribute is null except ``day_suffix``
('th') and ``quarter_name`` ('Fourth'), which fall through to their default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the quarters, first to fourth.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")


def _col(d) -> Column:
    return F.col(d) if isinstance(d, str) else d


def date_key(d) -> Column:
    """The date as the integer yyyymmdd (2025-01-06 gives 20250106)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_seconds(d) -> Column:
    """Seconds from 1970-01-01 00:00 to the date's midnight, without a time zone."""
    return F.unix_date(_col(d)).cast("bigint") * F.lit(86400)


def day_suffix(d) -> Column:
    """English ordinal suffix of the day of month: st, nd, rd or th (11-13 take th)."""
    day = F.dayofmonth(_col(d))
    return (F.when(day.isin(11, 12, 13), "th")
            .when(day % 10 == 1, "st")
            .when(day % 10 == 2, "nd")
            .when(day % 10 == 3, "rd")
            .otherwise("th"))


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.trunc(_col(d), "week")


def iso_week(d) -> Column:
    """ISO 8601 week number, 1-53, without its year."""
    return F.weekofyear(_col(d)).cast("int")


def iso_year(d) -> Column:
    """ISO week-year: the calendar year of the Thursday of the date's ISO week."""
    return F.year(F.date_add(week_start(d), 3)).cast("int")


def quarter_name(d) -> Column:
    q = F.quarter(_col(d))
    return (F.when(q == 1, QUARTER_NAMES[0]).when(q == 2, QUARTER_NAMES[1])
            .when(q == 3, QUARTER_NAMES[2]).otherwise(QUARTER_NAMES[3]))


def key_columns(d) -> list[Column]:
    d = _col(d)
    return [date_key(d).alias("date_id"), d.alias("date_actual"), epoch_seconds(d).alias("epoch")]


def day_columns(d) -> list[Column]:
    d = _col(d)
    return [
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (F.datediff(d, F.trunc(d, "quarter")) + 1).cast("int").alias("day_of_quarter"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
    ]


def week_columns(d) -> list[Column]:
    d = _col(d)
    return [
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        iso_week(d).alias("week_of_year"),
        F.concat(iso_year(d).cast("string"), F.lit("-W"),
                 F.lpad(iso_week(d).cast("string"), 2, "0")).alias("week_of_year_iso"),
    ]


def month_year_columns(d) -> list[Column]:
    d = _col(d)
    return [
        F.month(d).cast("int").alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        quarter_name(d).alias("quarter_name"),
        F.year(d).cast("int").alias("year_actual"),
    ]


def bound_columns(d) -> list[Column]:
    d = _col(d)
    quarter_start = F.trunc(d, "quarter")
    return [
        week_start(d).alias("first_day_of_week"),
        F.date_add(week_start(d), 6).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
    ]


def text_flag_columns(d) -> list[Column]:
    d = _col(d)
    return [
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.date_format(d, "MMddyyyy").alias("mmddyyyy"),
        (F.weekday(d) >= 5).alias("weekend_indr"),
    ]


def calendar_columns(d) -> list[Column]:
    """All 29 calendar dimension columns, in the dimension's column order."""
    return (key_columns(d) + day_columns(d) + week_columns(d) + month_year_columns(d)
            + bound_columns(d) + text_flag_columns(d))
