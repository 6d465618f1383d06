"""Annual temperature figures as they were known at earlier times.

Every day has periods in which its values held.  The periods are joined to the
analysis times that they cover, but not one by one: times part the calendar into
bins, days of one site and year whose values entered and left in the same bins
count alike at every time, and are summed up first.  What is spread over the
times is one row for each such group, not one for each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import daily
from almanac.plans.current import kept_with_delivery
from almanac.plans.history import revision_history
from almanac.plans.load import Inputs
from almanac.sources import schemas as S

YEAR = ["site_id", S.STATION, "year"]


def month_ends(deliveries: DataFrame) -> list[int]:
    """The start of the month after each delivery, each once, in microseconds since 1970."""
    after = F.unix_micros(F.expr("date_trunc('MONTH', delivered_at) + INTERVAL 1 MONTH"))
    # a row for each month in which something was delivered
    return [r[0] for r in deliveries.where("delivered_at is not null").select(after).distinct().collect()]


def _micros(time: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone is taken as UTC."""
    aware = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return (aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def stats_at(history: DataFrame, times: list[int]) -> DataFrame:
    """Annual figures at each of ``times`` from the periods of every day's values.

    A period holds from ``valid_from`` on and until before ``valid_to``.
    """
    times = sorted(set(times))
    known = F.lit(times) if times else F.array().cast("array<bigint>")

    def times_before(moment: Column) -> Column:
        return F.size(F.filter(known, lambda t: t < F.unix_micros(moment)))

    exact = F.col("daily_mean").try_cast(daily.SUM_TYPE)
    spans = daily.with_daily_mean(history).select(
        *YEAR, "daily_mean", daily.DAY_MAX, daily.DAY_MIN,
        times_before(F.col("valid_from")).alias("first"),
        F.coalesce(F.when(F.col("valid_to").isNotNull(), times_before(F.col("valid_to"))), F.lit(len(times))).alias("end"),
    )
    alike = spans.where("first < end").groupBy(*YEAR, "first", "end").agg(
        F.count(F.lit(1)).alias("days"), F.count("daily_mean").alias("mean_days"), F.count(exact).alias("_n"), F.sum(exact).alias("_sum"),
        F.max(daily.DAY_MAX).alias("highest_max"), F.min(daily.DAY_MIN).alias("lowest_min"),
    )
    spread = alike.withColumn("_at", F.explode(F.sequence("first", F.col("end") - 1)))
    mean = F.sum("_sum").cast("double") / F.sum("_n")
    out = spread.groupBy("_at", *YEAR).agg(
        F.sum("days").alias("days"),
        F.sum("mean_days").alias("mean_days"),
        F.when(F.sum("_n") > 0, F.when(F.abs(mean) < 1e-9, F.lit(0.0)).otherwise(mean)).alias("annual_mean"),
        F.max("highest_max").alias("highest_max"),
        F.min("lowest_min").alias("lowest_min"),
    )
    return out.select(F.timestamp_micros(F.get(known, F.col("_at"))).alias("as_of"), *[c for c in out.columns if c != "_at"])


def annual_stats_as_known(spark: SparkSession, root: str, times: list[dt.datetime] | None = None) -> DataFrame:
    """The annual temperature figures that each analysis time would have given.

    By default these are the ends of all months in which files were delivered.
    """
    inputs = Inputs.read(spark, root)
    moments = month_ends(inputs.deliveries) if times is None else [_micros(t) for t in times]
    return stats_at(revision_history(kept_with_delivery(inputs, "temperature"), S.TEMPERATURE_MEASURES), moments)
