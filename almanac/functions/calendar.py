"""Calendar expressions for integer year, month and day columns.

The archive keeps impossible dates (30 February, day 0, month 13) as they
were written, so every date-based analysis first checks the proleptic
Gregorian calendar with plain arithmetic; ``make_date`` is only called on
rows that pass, so it never throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def days_in_year(year: Column) -> Column:
    return F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) is a date of the proleptic Gregorian calendar."""
    return F.coalesce(
        year.isNotNull()
        & month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month)),
        F.lit(False),
    )


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE of (year, month, day), NULL when it is not a real date."""
    return F.when(is_real_date(year, month, day), F.make_date(year, month, day))
