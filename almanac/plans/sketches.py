"""Distributions of daily temperature over any period, from sketches kept for each month.

A sketch sums up many values in little space, and sketches of parts merge into
that of the whole.  The table of monthly sketches grows with sites and months, not
with readings; a new period, or a group of sites, is answered from it alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.plans.weather import daily_temperatures
from almanac.sources import catalog
from almanac.sources import schemas as S

SKETCH_TABLE = f"{S.DATABASE}.monthly_temperature_sketches"
MONTH = ["site_id", "year", "month"]
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}

# Climate normals cover 30 years and start in each year that ends in 1.
NORMAL_PERIODS = [(dt.date(first, 1, 1), dt.date(first + 29, 12, 1)) for first in range(1751, 2000, 10)]


def monthly_sketches(days: DataFrame) -> DataFrame:
    """Per site and month: the number of daily means, a sketch of their dates and one of their values.

    Days without a ``mean_temp`` don't count.
    """
    known = days.where(F.col("mean_temp").isNotNull())
    return known.groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("means"),
        F.hll_sketch_agg(F.unix_date("obs_date")).alias("dates"),
        F.kll_sketch_agg_double("mean_temp").alias("temperatures"),
    )


def refresh_months(days: DataFrame, months: DataFrame, name: str = SKETCH_TABLE) -> DataFrame:
    """Build the sketches of ``months`` (site, year, month) anew from ``days``; all others stay.

    A month that ``days`` no longer has leaves the table.  The table is small, so it
    is written whole and then switched: readers see it before or after the change.
    """
    months = months.select(*MONTH).distinct()
    kept = days.sparkSession.table(name).join(months, MONTH, "left_anti")
    return catalog.publish_flat(kept.unionByName(monthly_sketches(days.join(months, MONTH, "left_semi"))), name)


def period_figures(sketches: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Figures of each site, and of all together (``site_id`` NULL), for ``periods``.

    A period goes from its first month to its last, both included; periods may
    overlap.  ``dates`` is the approximate number of days on which any of the
    sites has a daily mean.  The ranks of the quantiles are off by about 1 %.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in sorted(set(periods))])
    if not periods:
        spans = F.array().cast("array<struct<first_month: date, last_month: date>>")
    month = F.make_date("year", "month", F.lit(1))
    covered = F.filter(spans, lambda p: month.between(F.trunc(p["first_month"], "month"), p["last_month"]))
    parts = sketches.select("site_id", "means", "dates", "temperatures", F.inline(covered))
    period = ["first_month", "last_month"]
    merged = parts.groupingSets([[*period, "site_id"], period], *period, "site_id").agg(
        F.sum("means").alias("means"),
        F.hll_sketch_estimate(F.hll_union_agg("dates")).alias("dates"),
        F.kll_merge_agg_double("temperatures").alias("_all"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("_all", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select(*period, "site_id", "means", "dates", *quantiles)


def normal_period_quantiles(spark: SparkSession, root: str, name: str = SKETCH_TABLE) -> DataFrame:
    """Store the monthly sketches, and answer all 30-year normal periods from them."""
    return period_figures(catalog.publish_flat(monthly_sketches(daily_temperatures(spark, root)), name), NORMAL_PERIODS)
