"""Small aggregate building blocks shared by the reports and facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_SUM


def money_sum(c) -> Column:
    """Sum of a money column as DECIMAL(24,2); null when every value is null."""
    return F.sum(c).cast(MONEY_SUM)


def money_sum_or_zero(c) -> Column:
    """Sum of a money column as DECIMAL(24,2); 0.00 when there is nothing to sum."""
    return F.coalesce(F.sum(c).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def count_when(cond) -> Column:
    """Number of rows where ``cond`` holds, as BIGINT."""
    return F.count_if(cond).cast("bigint")


def sum_when(cond, c) -> Column:
    """Sum of ``c`` over rows where ``cond`` holds (null when none is summed)."""
    return F.sum(F.when(cond, c))
