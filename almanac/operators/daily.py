"""Daily derived values and exact-order-free aggregates.

Averages are taken as an exact DECIMAL sum divided by the count, so a mean
does not depend on the order in which partitions happen to be combined and
reruns give bit-identical results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import calendar
from almanac.sources import schemas as S

MORNING, NOON, EVENING = S.TEMPERATURE_MEASURES[:3]
DAY_MAX, DAY_MIN, DAY_MEAN = S.TEMPERATURE_MEASURES[3:]

# Type used for exact sums of doubles.  A value too large for it, 1e26 and more,
# is no reading of any instrument: sums and means leave it out.
SUM_TYPE = "decimal(38,12)"


def mean(col: Column) -> Column:
    """Mean of the non-NULL values, independent of summation order; NULL if none."""
    exact = col.try_cast(SUM_TYPE)
    total = F.sum(exact).cast("double")
    n = F.count(exact)
    return F.when(n > 0, total / n)


def exact_sum(col: Column) -> Column:
    return F.sum(col.try_cast(SUM_TYPE)).cast("double")


def window_sum(col: Column, window) -> Column:
    """Order-independent sum of ``col`` over a window frame."""
    return F.sum(col.try_cast(SUM_TYPE)).over(window).cast("double")


def daily_mean() -> Column:
    """Mean of morning, noon and evening when all three are present, else NULL."""
    m, n, e = F.col(MORNING), F.col(NOON), F.col(EVENING)
    return F.when(m.isNotNull() & n.isNotNull() & e.isNotNull(), (m + n + e) / F.lit(3.0))


def obs_date() -> Column:
    return calendar.safe_date(F.col("year"), F.col("month"), F.col("day"))


def with_date(rows: DataFrame) -> DataFrame:
    """Rows with a real Gregorian date, plus ``obs_date``; other rows are dropped."""
    return rows.where(calendar.is_real_date(F.col("year"), F.col("month"), F.col("day"))).withColumn(
        "obs_date", obs_date()
    )


def with_daily_mean(rows: DataFrame) -> DataFrame:
    """Dated temperature rows with ``daily_mean``."""
    return with_date(rows).withColumn("daily_mean", daily_mean())


def day_number(date: Column) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    return F.unix_date(date)
