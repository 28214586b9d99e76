"""Calendar jobs: observed dates and their calendar attributes.

The calendar dimension holds only dates seen in the feeds, so it can have
gaps.  The attribute jobs cover every date in any line of any file, as
delivered and before cleaning; ``source_dates`` uses the staged lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.operators.cleaning import staged_lines
from starmart.operators.dimensions import observed_dates
from starmart.schemas import ACTIVITY, ORDERS, RESEARCH
from starmart.sources.feed_tables import FeedTables


def all_observed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null dates of every order, activity and research line, uncleaned."""
    t = FeedTables(spark, root)
    dates = observed_dates(t.lines(ORDERS), t.lines(ACTIVITY), t.lines(RESEARCH))
    return dates.where(F.col("fact_date").isNotNull())


def _attributes(spark, root, columns) -> DataFrame:
    d = F.col("fact_date")
    return all_observed_dates(spark, root).select(d.alias("date_actual"), *columns(d))


def cal_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key columns of the calendar (date_id yyyymmdd and epoch seconds) per observed date."""
    d = F.col("fact_date")
    return all_observed_dates(spark, root).select(
        d.alias("date_actual"), cal.date_key(d).alias("date_id"),
        cal.epoch_seconds(d).alias("epoch"))


def cal_day(spark: SparkSession, root: str) -> DataFrame:
    """Day-level calendar attributes per observed date."""
    return _attributes(spark, root, cal.day_columns)


def cal_week(spark: SparkSession, root: str) -> DataFrame:
    """Week-level calendar attributes (ISO weeks) per observed date."""
    return _attributes(spark, root, cal.week_columns)


def cal_month_year(spark: SparkSession, root: str) -> DataFrame:
    """Month, quarter and year attributes per observed date."""
    return _attributes(spark, root, cal.month_year_columns)


def cal_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last days of the week, month, quarter and year per observed date."""
    return _attributes(spark, root, cal.bound_columns)


def cal_text_flags(spark: SparkSession, root: str) -> DataFrame:
    """Text keys (mmyyyy, mmddyyyy) and the weekend flag per observed date."""
    return _attributes(spark, root, cal.text_flag_columns)


def source_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dates across the staged order, activity and research lines (null included)."""
    t = FeedTables(spark, root)
    return observed_dates(staged_lines(t, ORDERS), staged_lines(t, ACTIVITY),
                          staged_lines(t, RESEARCH))
