"""How hot a day each site must expect once in many years.

The highest temperature of each year follows an extreme value distribution.  It
is fitted by L-moments, sums over the sorted values in which one odd year weighs
little, and read off at the chances of one in 10, 50 and 100 years.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.weather import daily_temperatures

COVERED_DAYS, LEAST_YEARS = 300, 5
RETURN_YEARS = (10, 50, 100)
LEVELS = "level_10 double, level_50 double, level_100 double"


def l_moments(values: list[float]) -> tuple[float, float, float]:
    """The first three unbiased sample L-moments."""
    x, n = np.sort(np.asarray(values, float)), len(values)
    i = np.arange(n)
    b0, b1, b2 = x.mean(), (i * x).sum() / (n * (n - 1)), (i * (i - 1) * x).sum() / (n * (n - 1) * (n - 2))
    return b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0


def _log_gamma(k: float) -> float:
    """log Gamma(1 + k), exact also where k is nearly 0."""
    if abs(k) > 1e-3:
        return math.lgamma(1 + k)
    return k * (-0.5772156649015329 + k * (math.pi**2 / 12 + k * (-1.2020569031595942 / 3 + k * math.pi**4 / 360)))


def _skewness(k: float) -> float:
    """Third L-moment over the second of the distribution with shape ``k``; falls from 1 to -1."""
    ratio = math.log(3) / math.log(2) if k == 0 else math.expm1(-k * math.log(3)) / math.expm1(-k * math.log(2))
    return 2 * ratio - 3


def fit_extremes(values: list[float]) -> tuple[float, float, float] | None:
    """Place, width and shape of the distribution with the L-moments of ``values``.

    None when all values, or all but one, are equal: no distribution has those.
    """
    x = sorted(values)
    if x[0] == x[-2] or x[1] == x[-1]:
        return None
    mean, width, third = l_moments(x)
    low, high = -1 + 1e-12, 1.0
    while _skewness(high) > third / width:
        high *= 2
    for _ in range(100):
        k = (low + high) / 2
        low, high = (k, high) if _skewness(k) > third / width else (low, k)
    if k == 0:
        k = 1e-300
    # both moments over the width: (1 - 2^-k) Gamma(1+k) / k, and (1 - Gamma(1+k)) / k
    scale = width / (-math.expm1(-k * math.log(2)) / k * math.exp(_log_gamma(k)))
    return mean + scale * math.expm1(_log_gamma(k)) / k, scale, k


def return_levels(values: list[float]) -> list[float | None]:
    """What is exceeded with probability 1/10, 1/50 and 1/100."""
    fitted = fit_extremes(values)
    if fitted is None:
        return [None] * len(RETURN_YEARS)
    place, scale, k = fitted
    return [place - scale * math.expm1(k * math.log(-math.log1p(-1 / t))) / k for t in RETURN_YEARS]


def heat_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """Return levels of the highest temperature, for sites with at least five covered years."""
    days = daily_temperatures(spark, root).where("max_temp is not null")
    years = days.groupBy("site_id", "year").agg(F.count_distinct("obs_date").alias("_days"), F.max("max_temp").alias("_top"))
    # one value a year, so a site's list is bounded by the calendar
    sites = years.where(F.col("_days") >= COVERED_DAYS).groupBy("site_id").agg(F.sort_array(F.collect_list("_top")).alias("_tops"))

    @F.pandas_udf(LEVELS)
    def levels(tops: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([return_levels(list(t)) for t in tops], columns=[c.split()[0] for c in LEVELS.split(", ")], dtype=float)

    found = sites.where(F.size("_tops") >= LEAST_YEARS).withColumn("_levels", levels("_tops"))
    out = found.select("site_id", F.size("_tops").cast("long").alias("years"), F.array_max("_tops").alias("highest"), "_levels.*")
    return out.select("site_id", "years", "highest", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in out.columns[3:]])
