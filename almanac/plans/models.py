"""Statistical models over the current daily series.

Models are fitted from distributed sufficient statistics: Spark aggregates
the sums of products of the features (a k x k matrix and a k-vector, k
small), and only those few numbers reach the driver, where the normal
equations are solved.  Predictions are then plain column expressions.
Clustering uses Spark ML's distributed k-means.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import daily
from almanac.operators.joins import broadcast_if_small
from almanac.plans.current import current_of
from almanac.plans.load import Inputs
from almanac.plans.sites import nearest_neighbours
from almanac.plans.weather import daily_temperatures, daily_weather
from almanac.session import ensure_checkpoint_dir, stored
from almanac.sources import schemas as S
from almanac.sources import tables

NOON = daily.NOON
SERIES = ["site_id", S.STATION]
# Stands in for a NULL station type in join keys (no station is named so).
NO_STATION = ""


def _series_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_station_key", F.coalesce(F.col(S.STATION), F.lit(NO_STATION)))


def fit_least_squares(df: DataFrame, features: list[str], target: str, ridge: float = 1e-9) -> np.ndarray:
    """Coefficients of the least-squares fit of ``target`` on ``features``.

    One aggregate pass computes X'X and X'y; the k x k system is solved on
    the driver.
    """
    k = len(features)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(features) for j, b in enumerate(features) if j >= i]
    sums += [F.sum(F.col(a) * F.col(target)).alias(f"xy_{i}") for i, a in enumerate(features)]
    row = df.agg(*sums).collect()[0].asDict()
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return np.linalg.solve(xx + ridge * np.eye(k), xy)


def predict(coef: np.ndarray, features: list[str]) -> Column:
    return sum((F.lit(float(c)) * F.col(f) for c, f in zip(coef, features)), F.lit(0.0))


def _dated_noon(spark: SparkSession, root: str) -> DataFrame:
    cur = daily.with_daily_mean(current_of(Inputs.read(spark, root), "temperature"))
    return _series_key(cur.where(F.col(NOON).isNotNull())).select(
        *SERIES, "_station_key", "obs_date", "year", "month", F.col(NOON).alias("noon")
    )


# Days of a series that one task sorts together.
BLOCK_DAYS = 2048


def _with_lags(days: DataFrame, lags: int = 3) -> DataFrame:
    """Rows that also have noon on each of the ``lags`` previous calendar days.

    A series is cut into blocks of days, so a long one is spread over many tasks.
    The last days of a block are also dealt to the next one, as its first days
    look back at them; so all lags take one shuffle.
    """
    block = F.floor(F.col("_day") / BLOCK_DAYS)
    places = F.array_distinct(F.array(block, F.floor((F.col("_day") + lags) / BLOCK_DAYS)))
    dealt = days.withColumn("_day", F.unix_date("obs_date")).withColumn("_block", F.explode(places))
    order = Window.partitionBy("site_id", "_station_key", "_block").orderBy("_day")
    before = {f"noon_{k}": F.max("noon").over(order.rangeBetween(-k, -k)) for k in range(1, lags + 1)}
    return dealt.withColumns(before).where(F.col("_block") == block).dropna(subset=list(before)).drop("_day", "_block")


FORECAST_FEATURES = ["one", "noon_1", "noon_2", "noon_3", "season_sin", "season_cos"]


def _forecast_features(df: DataFrame) -> DataFrame:
    angle = F.dayofyear("obs_date") * F.lit(2 * math.pi / 365.25)
    return df.withColumn("one", F.lit(1.0)).withColumn("season_sin", F.sin(angle)).withColumn("season_cos", F.cos(angle))


def forecast_next_day_noon(spark: SparkSession, root: str, split_year: int = 2000) -> DataFrame:
    """Predict each day's noon temperature from the three previous days.

    A linear autoregression with a seasonal cycle is fitted on years before
    ``split_year`` and evaluated on every later day whose three previous
    days have noon readings.
    """
    rows = _forecast_features(_with_lags(stored(_dated_noon(spark, root))))
    coef = fit_least_squares(rows.where(F.col("year") < split_year), FORECAST_FEATURES, "noon")
    test = rows.where(F.col("year") >= split_year)
    return test.select(
        *SERIES,
        "obs_date",
        F.col("noon").alias("actual_noon"),
        predict(coef, FORECAST_FEATURES).alias("predicted_noon"),
    )


# ------------------------------------------------------------ imputation

READINGS = ["morning_temp", "noon_temp", "evening_temp", "max_temp", "min_temp"]


def daily_readings(days: DataFrame) -> DataFrame:
    """One row per site and date with the mean of each reading over station types."""
    return days.groupBy("site_id", "obs_date").agg(*[F.avg(c).alias(c) for c in READINGS])


def monthly_normals(days: DataFrame) -> DataFrame:
    """``normal_<reading>`` per site and calendar month."""
    return days.groupBy("site_id", F.month("obs_date").alias("month")).agg(*[F.avg(c).alias(f"normal_{c}") for c in READINGS])


def with_neighbours(days: DataFrame, normals: DataFrame, near: DataFrame) -> DataFrame:
    """Every day that a site or one of its neighbours reported: the anomaly of each
    reading from its normal, and as ``their_<reading>`` its mean at the neighbours.

    Days are dealt by date, and a site's anomalies are handed to the sites around it
    within the task that has the date, so each day is shuffled once.
    """
    anomalies = [(F.col(c) - F.col(f"normal_{c}")).alias(c) for c in READINGS]
    known = days.repartition("obs_date").withColumn("month", F.month("obs_date")).join(normals, ["site_id", "month"]).select("site_id", "obs_date", *anomalies)
    itself = near.select("neighbour_id", F.col("neighbour_id").alias("_to"), F.lit(True).alias("_own")).distinct()
    asked = near.select("neighbour_id", F.col("site_id").alias("_to"), F.lit(False).alias("_own")).unionByName(itself)
    sent = known.join(broadcast_if_small(asked.withColumnRenamed("neighbour_id", "site_id")), "site_id", "left")
    # a site that is nobody's neighbour keeps its row for itself
    own = F.coalesce("_own", F.lit(True))
    return sent.groupBy(F.coalesce("_to", "site_id").alias("site_id"), "obs_date").agg(
        *[F.max(F.when(own, F.col(c))).alias(c) for c in READINGS], *[F.avg(F.when(~own, F.col(c))).alias(f"their_{c}") for c in READINGS]
    )


def _predictors(measure: str) -> list[Column]:
    """A reading's anomaly, ``own``, the mean anomaly of the site's other readings that day, and ``theirs``, that of its neighbours."""
    others = [F.col(c) for c in READINGS if c != measure]
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in others), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in others), F.lit(0.0))
    return [F.lit(measure).alias("measure"), F.col(measure).alias("anomaly"), F.when(n > 0, total / n).alias("own"), F.col(f"their_{measure}").alias("theirs")]


def impute(days: DataFrame, near: DataFrame) -> DataFrame:
    """Missing readings, predicted from the site's other readings of that day and its neighbours.

    Per site and reading a least-squares fit weighs both predictors; where only
    one is there, a fit to that one alone is used.  Readings that the site did not
    take at all that year are left missing.
    """
    days = stored(daily_readings(days))
    normals = broadcast_if_small(monthly_normals(days).checkpoint())
    rows = with_neighbours(days, normals, near)
    a, b, y = F.col("own"), F.col("theirs"), F.col("anomaly")
    pair = a.isNotNull() & b.isNotNull()
    sums = {"aa": a * a, "ab": a * b, "bb": b * b, "ay": a * y, "by": b * y}
    known = rows.select("site_id", F.inline(F.array(*[F.struct(*_predictors(c)) for c in READINGS]))).where(y.isNotNull())
    fits = known.groupBy("site_id", "measure").agg(
        *[F.sum(F.when(pair, product)).alias(name) for name, product in sums.items()],
        (F.sum(a * y) / F.nullif(F.sum(a * a), F.lit(0.0))).alias("own_alone"),
        (F.sum(b * y) / F.nullif(F.sum(b * b), F.lit(0.0))).alias("theirs_alone"),
        F.count(F.lit(1)).alias("fit_days"),
    )
    # predictors that move together don't tell their weights apart
    det = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
    apart = F.when(det > 1e-6 * F.col("aa") * F.col("bb"), det)
    weights = fits.select(
        "site_id",
        "measure",
        "fit_days",
        "own_alone",
        "theirs_alone",
        ((F.col("bb") * F.col("ay") - F.col("ab") * F.col("by")) / apart).alias("own_weight"),
        ((F.col("aa") * F.col("by") - F.col("ab") * F.col("ay")) / apart).alias("theirs_weight"),
    )
    # the years in which a site took a reading: some hundreds a site at most
    year = F.year("obs_date")
    taken = days.groupBy("site_id").agg(*[F.collect_set(F.when(F.col(c).isNotNull(), year)).alias(f"_years_{c}") for c in READINGS])
    cells = [F.struct(*_predictors(c), F.array_contains(f"_years_{c}", year).alias("_taken")) for c in READINGS]
    open_cells = rows.join(broadcast_if_small(taken.checkpoint()), "site_id").select("site_id", "obs_date", F.inline(F.array(*cells)))
    missing = open_cells.where(y.isNull() & F.col("_taken") & (a.isNotNull() | b.isNotNull()))
    placed = missing.join(weights, ["site_id", "measure"]).withColumn("month", F.month("obs_date")).join(normals, ["site_id", "month"])
    normal = F.coalesce(*[F.when(F.col("measure") == c, F.col(f"normal_{c}")) for c in READINGS])
    anomaly = F.coalesce(F.col("own_weight") * a + F.col("theirs_weight") * b, F.col("theirs_alone") * b, F.col("own_alone") * a)
    return placed.withColumn("imputed", normal + anomaly).where(F.col("imputed").isNotNull()).select(
        "site_id", "obs_date", "measure", "imputed", F.col("own").alias("own_anomaly"), F.col("theirs").alias("neighbour_anomaly"), "fit_days"
    )


def _near(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_if_small(nearest_neighbours(tables.read_sites(spark, root)).select("site_id", "neighbour_id"))


def impute_missing_readings_model(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing temperature readings of all times of day (see :func:`impute`)."""
    return impute(daily_temperatures(spark, root), _near(spark, root))


# -------------------------------------------------------- homogenization


def homogenize(months: DataFrame, near: DataFrame, min_months: int = 12) -> DataFrame:
    """Annual means adjusted for breaks between the ``segment``s of a site's series.

    ``months`` has one row per site, year and month: ``segment``, ``days`` and
    ``level``.  A segment's offset from the site's latest one is measured against
    each neighbour on its own, over months that both reported, and then averaged;
    so a neighbour that comes or goes isn't taken for a break.  A pair of segments
    needs ``min_months`` such months each, or the segment stays as it is.  A break
    that all neighbours share at the same time can't be told from a change of climate.

    Anomalies from the calendar month's normal are averaged, so a year with
    missing months isn't colder or warmer for it.  One row per site and year.
    """
    normals = Window.partitionBy("site_id", "month")  # one row a year
    months = months.withColumn("_normal", F.avg("level").over(normals)).withColumn("_a", F.col("level") - F.col("_normal"))
    theirs = months.select(F.col("site_id").alias("neighbour_id"), "year", "month", F.col("_a").alias("_b"))
    pairs = months.join(near, "site_id").join(theirs, ["neighbour_id", "year", "month"])
    segments = pairs.groupBy("site_id", "neighbour_id", "segment").agg(F.avg(F.col("_a") - F.col("_b")).alias("_diff"), F.count(F.lit(1)).alias("_n"))
    segments = segments.where(F.col("_n") >= min_months)
    last = months.groupBy("site_id").agg(F.max_by("segment", F.struct("year", "month")).alias("segment"))
    reference = segments.join(last, ["site_id", "segment"]).select("site_id", "neighbour_id", F.col("_diff").alias("_reference"))
    offsets = segments.join(reference, ["site_id", "neighbour_id"]).groupBy("site_id", "segment").agg(F.avg(F.col("_reference") - F.col("_diff")).alias("_offset"))
    adjusted = months.join(offsets, ["site_id", "segment"], "left").withColumn("_offset", F.coalesce("_offset", F.lit(0.0)))
    usual = months.groupBy("site_id", "month").agg(F.first("_normal").alias("_normal")).groupBy("site_id").agg(F.avg("_normal").alias("_usual"))
    years = adjusted.groupBy("site_id", "year").agg(
        F.sum("days").alias("days"), F.avg("_a").alias("_a"), F.avg("_offset").alias("adjustment"), F.max_by("segment", "days").alias("segment")
    )
    annual = F.col("_usual") + F.col("_a")
    return years.join(usual, "site_id").select(
        "site_id", "year", "segment", "days", annual.alias("annual_mean"), "adjustment", (annual + F.col("adjustment")).alias("homogenized_mean")
    )


def homogenize_series(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean temperatures of each site, adjusted where the layout of its files changed.

    A layout stands for a format era, and so for its instruments and station
    type.  A month's segment is the layout that gave most of its days.
    """
    inputs = Inputs.read(spark, root)
    cur = daily.with_daily_mean(current_of(inputs, "temperature")).where(F.col("daily_mean").isNotNull())
    days = cur.join(broadcast_if_small(inputs.deliveries.select("file_id", "layout")), "file_id")
    parts = days.groupBy("site_id", "year", "month", "layout").agg(F.sum("daily_mean").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    months = parts.groupBy("site_id", "year", "month").agg(
        F.max_by("layout", F.struct("_n", "layout")).alias("segment"), F.sum("_n").alias("days"), (F.sum("_sum") / F.sum("_n")).alias("level")
    )
    return homogenize(months.checkpoint(), _near(spark, root))


# ---------------------------------------------------------- change points

# Smallest shift reported: degrees, and hPa.
SHIFT_THRESHOLD = {"temperature": 1.5, "pressure": 3.0}


def change_points(months: DataFrame, span_months: int = 24) -> DataFrame:
    """Months in which a series' level shifts.

    ``months`` has ``family``, ``site_id``, ``year``, ``month`` and ``level``.
    Levels are compared with the normal of their calendar month.  For each month
    the mean of the ``span_months`` from it on is set against that of those
    before it; a shift is reported where it exceeds the family's threshold and is
    the largest within ``span_months`` either side.
    """
    key = ["family", "site_id"]
    order = Window.partitionBy(*key).orderBy("_m")  # a row a month
    before, after = order.rangeBetween(-span_months, -1), order.rangeBetween(0, span_months - 1)
    anomaly = F.col("level") - F.avg("level").over(Window.partitionBy(*key, "month"))
    scored = months.withColumn("anomaly", anomaly).withColumn("_m", F.col("year") * 12 + F.col("month") - 1).select(
        *key,
        "year",
        "month",
        "_m",
        F.avg("anomaly").over(before).alias("before_mean"),
        F.avg("anomaly").over(after).alias("after_mean"),
        F.count("anomaly").over(before).cast("int").alias("months_before"),
        F.count("anomaly").over(after).cast("int").alias("months_after"),
    ).withColumn("shift", F.col("after_mean") - F.col("before_mean"))
    least = F.coalesce(*[F.when(F.col("family") == family, F.lit(limit)) for family, limit in SHIFT_THRESHOLD.items()])
    enough = F.least("months_before", "months_after") >= span_months // 2
    peak = F.max(F.abs("shift")).over(order.rangeBetween(-span_months, span_months))
    found = scored.where(enough).withColumn("_peak", peak).where((F.abs("shift") >= least) & (F.abs("shift") == F.col("_peak")))
    return found.select(
        *key, F.make_date("year", "month", F.lit(1)).alias("change_date"), "before_mean", "after_mean", "shift", "months_before", "months_after"
    )


def monthly_levels(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and air pressure of each site and month, a row for each family.

    Readings of all eras and station types make one series a site: temperatures
    in degrees and pressures in hPa, those of the early barometer included.
    """
    days = daily_weather(spark, root)
    hpa = F.array_compact(F.array("morning_hpa", "noon_hpa", "evening_hpa"))
    pressure = F.aggregate(hpa, F.lit(0.0), lambda total, v: total + v) / F.nullif(F.size(hpa), F.lit(0))
    levels = F.array(
        F.struct(F.lit("temperature").alias("family"), F.col("mean_temp").alias("value")), F.struct(F.lit("pressure").alias("family"), pressure.alias("value"))
    )
    values = days.select("site_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), F.inline(levels)).where(F.col("value").isNotNull())
    return values.groupBy("family", "site_id", "year", "month").agg(daily.mean(F.col("value")).alias("level"))


def detect_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a site's temperature or air pressure shifts (see :func:`change_points`)."""
    return change_points(monthly_levels(spark, root))


# ------------------------------------------------------------- clusters


def site_climate_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group sites into climate types by their twelve monthly normals.

    Sites with a normal for every calendar month are clustered with Spark
    ML's k-means on the 12-vector of normals.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cur = daily.with_daily_mean(current_of(Inputs.read(spark, root), "temperature")).where(
        F.col("daily_mean").isNotNull()
    )
    normals = cur.groupBy("site_id").pivot("month", list(range(1, 13))).agg(daily.mean(F.col("daily_mean")))
    months = [str(m) for m in range(1, 13)]
    # one row a site, read by the count, the fit and the result
    ensure_checkpoint_dir(spark)
    complete = normals.dropna(subset=months).checkpoint()
    n_sites = complete.count()
    if n_sites == 0:
        return complete.select("site_id", F.lit(None).cast("int").alias("cluster"))
    features = VectorAssembler(inputCols=months, outputCol="features").transform(complete)
    model = KMeans(k=max(1, min(k, n_sites)), seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    clustered = model.transform(features)
    return clustered.select(
        "site_id",
        F.col("cluster").cast("int").alias("cluster"),
        *[F.col(m).alias(f"normal_{int(m):02d}") for m in months],
    )
