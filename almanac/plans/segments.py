"""Each site's series as the periods of steady level that fit it best.

All breaks of a series are placed together: of all ways to part it, the one is
taken whose squared distances from the periods' means, plus a price for each
break, are least.  A single comparison of two windows misses breaks that lie close
together and can't say how many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.models import monthly_levels

SERIES = ["family", "site_id"]
SEGMENTS = (
    "family string, site_id long, segment int, first_month date, last_month date, months int, mean_anomaly double, shift double"
)


def best_breaks(values: np.ndarray, price: float, shortest: int) -> list[int]:
    """Where the periods after the first start, for the least total cost.

    ``cost[t]`` is that of the best parting of the first ``t`` values.  A start that
    is already dearer than a break at ``t`` stays so, and isn't tried any more once
    a period from ``t`` on is long enough.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))
    cost, previous = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -price
    starts, until = np.array([0]), np.array([n + 1])
    for t in range(shortest, n + 1):
        if t >= 2 * shortest:
            starts, until = np.append(starts, t - shortest), np.append(until, n + 1)
        open_ = until > t
        starts, until = starts[open_], until[open_]
        within = cost[starts] + squares[t] - squares[starts] - (sums[t] - sums[starts]) ** 2 / (t - starts)
        best = int(np.argmin(within))
        cost[t], previous[t] = within[best] + price, starts[best]
        until = np.where(within >= cost[t], np.minimum(until, t + shortest), until)
    breaks, t = [], n
    while previous[t] > 0:
        t = int(previous[t])
        breaks.append(t)
    return breaks[::-1]


def noise(values: np.ndarray) -> float:
    """Spread of the values about their level: from the median step, which breaks hardly change."""
    return float(np.median(np.abs(np.diff(values)))) / (0.6745 * math.sqrt(2)) if len(values) > 1 else 0.0


def level_segments(months: DataFrame, strictness: float = 6.0, shortest: int = 24) -> DataFrame:
    """Periods of steady level of every series in ``months``.

    ``months`` has ``family``, ``site_id``, ``year``, ``month`` and ``level``, a row
    a month; months without a level don't count.  Levels are taken as anomalies from
    their calendar month's mean.  A break must save ``strictness`` times the variance
    of the noise times the logarithm of the series' length, and no period has fewer
    than ``shortest`` months; a shorter series is one period.
    """
    anomaly = F.col("level") - F.avg("level").over(Window.partitionBy(*SERIES, "month"))  # one row a year
    dated = months.where(F.col("level").isNotNull()).select(*SERIES, F.make_date("year", "month", F.lit(1)).alias("at"), anomaly.alias("anomaly"))

    def part(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("at")
        values, at = series["anomaly"].to_numpy(), series["at"].to_numpy()
        # equal values have no noise; a price of rounding errors keeps them together
        price = max(strictness * noise(values) ** 2 * math.log(len(values)), 1e-9)
        edges = [0, *best_breaks(values, price, shortest), len(values)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame(
            {
                "family": series["family"].iloc[0],
                "site_id": series["site_id"].iloc[0],
                "segment": range(1, len(edges)),
                "first_month": at[edges[:-1]],
                "last_month": at[[b - 1 for b in edges[1:]]],
                "months": np.diff(edges),
                "mean_anomaly": means,
                "shift": [None, *np.diff(means)],
            }
        )

    # a row a month, so a series is bounded by the calendar
    return dated.groupBy(*SERIES).applyInPandas(part, SEGMENTS)


def steady_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods of steady temperature and air pressure of every site (see :func:`level_segments`)."""
    return level_segments(monthly_levels(spark, root))
