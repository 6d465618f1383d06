"""Climate analyses over the loaded and current daily series.

Inputs are either the kept rows of the loads (every delivery, duplicates
included) or the current series (one row per site, date and station type,
latest delivery winning), always computed lazily from the raw archive.
Dates that are not real Gregorian dates are ignored by every date-based
analysis.  NULL station types form their own group throughout.

Scale notes.  Grouped summaries are plain ``groupBy`` aggregates with
map-side partial aggregation.  Per-series windows (rolling means, runs,
gaps, top years) are partitioned by series over the *current* rows, which
hold at most one row per calendar day, so a window partition is bounded by
the length of the calendar (about 366 rows a year), never by how many
copies or revisions a site delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import calendar, units
from almanac.operators import daily
from almanac.operators.daily import DAY_MAX, DAY_MIN, NOON, mean
from almanac.plans.current import current_of, current_of_both
from almanac.plans.load import Inputs, kept_of_both, kept_rows
from almanac.sources import schemas as S

SERIES = ["site_id", S.STATION]
# A year counts for trends and rankings when it has this many daily means.
WELL_COVERED_DAYS = 300


def _current_temperature(spark: SparkSession, root: str) -> DataFrame:
    return daily.with_daily_mean(current_of(Inputs.read(spark, root), "temperature"))


def _current_pressure(spark: SparkSession, root: str) -> DataFrame:
    return daily.with_date(current_of(Inputs.read(spark, root), "pressure"))


# ----------------------------------------------------------- loaded rows


def noon_mean_by_year(kept: DataFrame, by_site: bool = True) -> DataFrame:
    """Observations and mean noon temperature per (site,) year and station type."""
    keys = (["site_id"] if by_site else []) + ["year", S.STATION]
    noon = F.col(NOON)
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(noon).alias("noon_rows"),
        mean(noon).alias("noon_mean"),
    )


def yearly_noon_mean_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Observations and mean noon temperature per site, year and station type."""
    return noon_mean_by_year(kept_rows(Inputs.read(spark, root), "temperature"))


# --------------------------------------------------------- current series


def daily_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """One daily mean per site, station type and date."""
    cur = _current_temperature(spark, root)
    return cur.select(
        "site_id",
        S.STATION,
        "obs_date",
        "daily_mean",
        F.col(DAY_MAX).alias("day_max"),
        F.col(DAY_MIN).alias("day_min"),
    )


def _temperature_summary(cur: DataFrame, keys: list[str], mean_name: str) -> DataFrame:
    return cur.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("daily_mean").alias("mean_days"),
        mean(F.col("daily_mean")).alias(mean_name),
        F.max(DAY_MAX).alias("highest_max"),
        F.min(DAY_MIN).alias("lowest_min"),
    )


def monthly_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    cur = _current_temperature(spark, root)
    return _temperature_summary(cur, SERIES + ["year", "month"], "monthly_mean")


def annual_temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    cur = _current_temperature(spark, root)
    return _temperature_summary(cur, SERIES + ["year"], "annual_mean")


def monthly_pressure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly air pressure per site, station type and unit; units never mix."""
    cur = _current_pressure(spark, root).where(F.col("air_pressure_unit").isNotNull())
    readings = cur.select(
        *SERIES,
        "year",
        "month",
        "air_pressure_unit",
        F.explode(F.array(*[F.col(c) for c in S.PRESSURE_MEASURES[:3]])).alias("reading"),
    ).where(F.col("reading").isNotNull())
    return readings.groupBy(*SERIES, "year", "month", "air_pressure_unit").agg(
        F.count(F.lit(1)).alias("readings"),
        mean(F.col("reading")).alias("mean_pressure"),
        F.min("reading").alias("min_pressure"),
        F.max("reading").alias("max_pressure"),
    )


def climatology(cur: DataFrame, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Normal daily mean per site and calendar month over a reference period."""
    ref = cur.where(F.col("year").between(first_year, last_year) & F.col("daily_mean").isNotNull())
    return ref.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("year").alias("years"),
        mean(F.col("daily_mean")).alias("normal_mean"),
    )


def monthly_climatology(spark: SparkSession, root: str, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    return climatology(_current_temperature(spark, root), first_year, last_year)


def daily_anomalies(spark: SparkSession, root: str, first_year: int = 1961, last_year: int = 1990) -> DataFrame:
    """Daily mean minus the site's normal for the calendar month.

    The normals have at most twelve rows per site; they are joined on
    (site_id, month) by a shuffle that the optimizer may turn into a
    broadcast when they are small.
    """
    cur = _current_temperature(spark, root)
    normals = climatology(cur, first_year, last_year).select("site_id", "month", "normal_mean")
    days = cur.where(F.col("daily_mean").isNotNull())
    return days.join(normals, ["site_id", "month"]).select(
        "site_id",
        S.STATION,
        "obs_date",
        "daily_mean",
        "normal_mean",
        (F.col("daily_mean") - F.col("normal_mean")).alias("anomaly"),
    )


def rolling_mean_temperature(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Trailing mean of the daily mean over ``days`` calendar days per series."""
    cur = _current_temperature(spark, root).where(F.col("daily_mean").isNotNull())
    cur = cur.withColumn("_day", daily.day_number(F.col("obs_date")))
    w = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(-(days - 1), 0)
    return cur.select(
        *SERIES,
        "obs_date",
        F.count("daily_mean").over(w).cast("int").alias("window_days"),
        (daily.window_sum(F.col("daily_mean"), w) / F.count("daily_mean").over(w)).alias("rolling_mean"),
    )


def record_extremes_by_calendar_day(spark: SparkSession, root: str) -> DataFrame:
    """Record high maximum and low minimum per site and calendar day, with the
    earliest year each record was reached."""
    cur = _current_temperature(spark, root).where(F.col(DAY_MAX).isNotNull() | F.col(DAY_MIN).isNotNull())
    hi = F.max(F.when(F.col(DAY_MAX).isNotNull(), F.struct(F.col(DAY_MAX).alias("v"), (-F.col("year")).alias("y"))))
    lo = F.min(F.when(F.col(DAY_MIN).isNotNull(), F.struct(F.col(DAY_MIN).alias("v"), F.col("year").alias("y"))))
    agg = cur.groupBy("site_id", "month", "day").agg(hi.alias("hi"), lo.alias("lo"))
    return agg.select(
        "site_id",
        "month",
        "day",
        F.col("hi.v").alias("record_max"),
        (-F.col("hi.y")).alias("record_max_year"),
        F.col("lo.v").alias("record_min"),
        F.col("lo.y").alias("record_min_year"),
    )


def well_covered_years(cur: DataFrame) -> DataFrame:
    """Annual mean per site and year over all station types, for years with
    at least 300 daily means."""
    means = cur.where(F.col("daily_mean").isNotNull()).groupBy("site_id", "year").agg(
        mean(F.col("daily_mean")).alias("annual_mean"), F.count(F.lit(1)).alias("mean_days")
    )
    return means.where(F.col("mean_days") >= WELL_COVERED_DAYS)


def warmest_years_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` warmest well-covered years of each site."""
    years = well_covered_years(_current_temperature(spark, root))
    w = Window.partitionBy("site_id").orderBy(F.col("annual_mean").desc(), F.col("year").asc())
    ranked = years.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("site_id", "rank", "year", "annual_mean", "mean_days")


def decadal_trend(spark: SparkSession, root: str, min_years: int = 10) -> DataFrame:
    """Least-squares warming trend per site, in degrees per decade."""
    years = well_covered_years(_current_temperature(spark, root))
    x, y = F.col("year").cast("double"), F.col("annual_mean")
    fit = years.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    return fit.where(F.col("years") >= min_years).select(
        "site_id",
        F.col("years").cast("int").alias("years"),
        "first_year",
        "last_year",
        (F.col("slope") * 10).alias("slope_per_decade"),
        "intercept",
    )


def warm_spells(spark: SparkSession, root: str, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive days with a daily maximum >= ``threshold``."""
    cur = _current_temperature(spark, root).where(F.col(DAY_MAX) >= threshold)
    day = daily.day_number(F.col("obs_date"))
    w = Window.partitionBy(*SERIES).orderBy("obs_date")
    runs = cur.withColumn("_run", day - F.row_number().over(w))
    spells = runs.groupBy(*SERIES, "_run").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max(DAY_MAX).alias("peak_max"),
    )
    return spells.where(F.col("days") >= min_days).drop("_run")


def frost_days_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Frost days (min < 0) and ice days (max < 0) per site, station and year."""
    cur = daily.with_date(current_of(Inputs.read(spark, root), "temperature", [DAY_MIN, DAY_MAX]))
    cur = cur.where(F.col(DAY_MIN).isNotNull() | F.col(DAY_MAX).isNotNull())
    return cur.groupBy(*SERIES, "year").agg(
        F.count(DAY_MIN).alias("min_days"),
        F.count(F.when(F.col(DAY_MIN) < 0.0, 1)).alias("frost_days"),
        F.count(DAY_MAX).alias("max_days"),
        F.count(F.when(F.col(DAY_MAX) < 0.0, 1)).alias("ice_days"),
    )


def growing_degree_days(spark: SparkSession, root: str, base: float = 5.0) -> DataFrame:
    """Annual sum of max(daily mean - base, 0) per site and station type."""
    cur = _current_temperature(spark, root).where(F.col("daily_mean").isNotNull())
    excess = F.greatest(F.col("daily_mean") - F.lit(base), F.lit(0.0))
    return cur.groupBy(*SERIES, "year").agg(
        F.count(F.lit(1)).alias("mean_days"), daily.exact_sum(excess).alias("gdd")
    )


def first_autumn_frost(spark: SparkSession, root: str) -> DataFrame:
    """First date from 1 July on with a daily minimum below zero."""
    cur = _current_temperature(spark, root).where((F.col("month") >= 7) & F.col(DAY_MIN).isNotNull())
    return cur.groupBy(*SERIES, "year").agg(
        F.min(F.when(F.col(DAY_MIN) < 0.0, F.col("obs_date"))).alias("first_frost"),
        F.count(F.lit(1)).alias("days_checked"),
    )


def diurnal_range_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statistics of the daily range (max - min) per site and station type."""
    cur = _current_temperature(spark, root)
    rng = (F.col(DAY_MAX) - F.col(DAY_MIN)).alias("range")
    ranges = cur.select(*SERIES, "year", "month", rng).where(F.col("range").isNotNull())
    return ranges.groupBy(*SERIES, "year", "month").agg(
        F.count(F.lit(1)).alias("range_days"),
        mean(F.col("range")).alias("mean_range"),
        F.min("range").alias("min_range"),
        F.max("range").alias("max_range"),
    )


def temperature_histogram(spark: SparkSession, root: str, width: float = 2.0) -> DataFrame:
    """Days per site, decade and ``width``-degree bin of the daily mean."""
    cur = _current_temperature(spark, root).where(F.col("daily_mean").isNotNull())
    binned = cur.select(
        "site_id",
        (F.col("year") - F.pmod(F.col("year"), F.lit(10))).alias("decade"),
        (F.lit(width) * F.floor(F.col("daily_mean") / F.lit(width))).cast("double").alias("bin_low"),
    )
    return binned.groupBy("site_id", "decade", "bin_low").agg(F.count(F.lit(1)).alias("days"))


def _previous_day(cur: DataFrame, value: Column, name: str) -> DataFrame:
    """(series, obs_date) -> value of the series on the previous calendar day."""
    return cur.where(value.isNotNull()).select(
        *SERIES, F.date_add(F.col("obs_date"), 1).alias("obs_date"), value.alias(name)
    )


def day_to_day_jumps(spark: SparkSession, root: str, limit: float = 15.0) -> DataFrame:
    """Noon temperatures that differ by more than ``limit`` from the previous day.

    The previous day is found by an equi-join on (series, date + 1), which
    hashes on the date too, so no task ever holds a whole series.
    """
    cur = _current_temperature(spark, root)
    today = cur.where(F.col(NOON).isNotNull()).select(*SERIES, "obs_date", F.col(NOON).alias("noon"))
    prev = _previous_day(cur, F.col(NOON), "previous_noon")
    joined = today.join(prev, [today[c].eqNullSafe(prev[c]) for c in SERIES + ["obs_date"]]).select(
        *[today[c] for c in SERIES], today["obs_date"], "noon", "previous_noon"
    )
    jumps = joined.withColumn("jump", F.col("noon") - F.col("previous_noon"))
    return jumps.where(F.abs(F.col("jump")) > limit)


def manual_vs_automatic(spark: SparkSession, root: str) -> DataFrame:
    """Automatic minus manual readings on days both stations reported, per month."""
    cur = _current_temperature(spark, root)
    cols = ["site_id", "year", "month", "day", "obs_date"]
    vals = [NOON, DAY_MAX, DAY_MIN]
    man = cur.where(F.col(S.STATION) == "manual").select(*cols, *[F.col(v).alias(f"m_{i}") for i, v in enumerate(vals)])
    aut = cur.where(F.col(S.STATION) == "automatic").select(
        *cols, *[F.col(v).alias(f"a_{i}") for i, v in enumerate(vals)]
    )
    pairs = man.join(aut, cols)
    diff = [F.col(f"a_{i}") - F.col(f"m_{i}") for i in range(3)]
    return pairs.groupBy("site_id", "year", "month").agg(
        F.count(F.lit(1)).alias("paired_days"),
        mean(diff[0]).alias("mean_noon_diff"),
        mean(diff[1]).alias("mean_max_diff"),
        mean(diff[2]).alias("mean_min_diff"),
        F.max(F.abs(diff[0])).alias("max_abs_noon_diff"),
    )


def fill_short_gaps(spark: SparkSession, root: str, max_gap: int = 3) -> DataFrame:
    """Linear interpolation of noon across runs of at most ``max_gap`` missing days.

    Each series' dates with a noon value are ordered; consecutive pairs more
    than one day apart bound a gap, and the missing dates are generated with
    ``sequence`` -- only for gaps up to ``max_gap`` days, so output stays
    proportional to the gaps filled.
    """
    cur = _current_temperature(spark, root).where(F.col(NOON).isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("obs_date")
    nxt = cur.select(
        *SERIES,
        F.col("obs_date").alias("a_date"),
        F.col(NOON).alias("a_noon"),
        F.lead("obs_date").over(w).alias("b_date"),
        F.lead(NOON).over(w).alias("b_noon"),
    )
    gaps = nxt.withColumn("gap_days", F.datediff("b_date", "a_date") - 1).where(
        F.col("gap_days").between(1, max_gap)
    )
    filled = gaps.select(
        *SERIES,
        "a_date",
        "a_noon",
        "b_date",
        "b_noon",
        "gap_days",
        F.explode(F.sequence(F.date_add("a_date", 1), F.date_sub("b_date", 1))).alias("obs_date"),
    )
    frac = F.datediff("obs_date", "a_date") / F.datediff("b_date", "a_date")
    return filled.select(
        *SERIES,
        "obs_date",
        (F.col("a_noon") + (F.col("b_noon") - F.col("a_noon")) * frac).alias("noon_filled"),
        F.col("gap_days").cast("int").alias("gap_days"),
    )


def site_yearly_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of calendar days present per family, site, station type and year."""
    rows = daily.with_date(kept_of_both(Inputs.read(spark, root)))
    out = rows.groupBy("family", *SERIES, "year").agg(F.count_distinct("obs_date").cast("int").alias("days_present"))
    out = out.withColumn("days_in_year", calendar.days_in_year(F.col("year")))
    return out.withColumn("completeness", F.col("days_present") / F.col("days_in_year"))


# ------------------------------------------------------------- pressure


def pressure_drop_days(spark: SparkSession, root: str, drop: float = 10.0) -> DataFrame:
    """Days on which air pressure fell by ``drop`` hPa or more, morning to evening."""
    cur = _current_pressure(spark, root)
    unit = F.col("air_pressure_unit")
    morning = units.to_hpa(F.col("air_pressure_morning"), unit)
    evening = units.to_hpa(F.col("air_pressure_evening"), unit)
    days = cur.select(*SERIES, "obs_date", morning.alias("morning_hpa"), evening.alias("evening_hpa")).where(
        F.col("morning_hpa").isNotNull() & F.col("evening_hpa").isNotNull()
    )
    days = days.withColumn("drop_hpa", F.col("evening_hpa") - F.col("morning_hpa"))
    return days.where(F.col("drop_hpa") <= -drop)


def temperature_pressure_correlation(spark: SparkSession, root: str, min_pairs: int = 30) -> DataFrame:
    """Pearson correlation of daily mean temperature and daily mean pressure
    (hPa) per site and calendar month."""
    columns = [*S.TEMPERATURE_MEASURES[:3], *S.PRESSURE_MEASURES[:3], "air_pressure_unit"]
    both = daily.with_daily_mean(current_of_both(Inputs.read(spark, root), columns))
    unit = F.col("air_pressure_unit")
    hpa = [units.to_hpa(F.col(c), unit) for c in S.PRESSURE_MEASURES[:3]]
    present = [F.when(h.isNotNull(), 1).otherwise(0) for h in hpa]
    total = sum((F.coalesce(h, F.lit(0.0)) for h in hpa), F.lit(0.0))
    count = present[0] + present[1] + present[2]
    values = both.select(*SERIES, "obs_date", "month", "daily_mean", F.when(count > 0, total / count).alias("pressure"))
    # a day has at most one row of each family
    pairs = values.groupBy(*SERIES, "obs_date", "month").agg(F.max("daily_mean").alias("daily_mean"), F.max("pressure").alias("pressure"))
    pairs = pairs.where(F.col("daily_mean").isNotNull() & F.col("pressure").isNotNull())
    out = pairs.groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("daily_mean", "pressure").alias("r")
    )
    return out.where(F.col("pairs") >= min_pairs)


# ------------------------------------------------------- approximations


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the daily mean per site
    and calendar month (relative rank error about 1/accuracy)."""
    cur = _current_temperature(spark, root).where(F.col("daily_mean").isNotNull())
    q = F.percentile_approx("daily_mean", [0.05, 0.5, 0.95], accuracy)
    out = cur.groupBy("site_id", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("site_id", "month", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q05", "q50", "q95"])])


def approx_distinct_days(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct observed dates per site (HyperLogLog++), with the
    exact row count, over all kept temperature rows with a real date."""
    rows = daily.with_date(kept_rows(Inputs.read(spark, root), "temperature"))
    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("obs_date", rsd).alias("approx_days")
    )


def sample_current_days(spark: SparkSession, root: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Independent ``fraction`` sample (Bernoulli) of current temperature rows."""
    cur = current_of(Inputs.read(spark, root), "temperature")
    return cur.sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_pressure_hpa(cur: DataFrame) -> DataFrame:
    """Per dated current pressure row: mean of its air pressure readings in hPa."""
    unit = F.col("air_pressure_unit")
    hpa = [units.to_hpa(F.col(c), unit) for c in S.PRESSURE_MEASURES[:3]]
    present = sum((F.when(h.isNotNull(), 1).otherwise(0) for h in hpa), F.lit(0))
    total = sum((F.coalesce(h, F.lit(0.0)) for h in hpa), F.lit(0.0))
    return cur.select(*SERIES, "obs_date", "month", F.when(present > 0, total / present).alias("pressure_hpa")).where(
        F.col("pressure_hpa").isNotNull()
    )


def pressure_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean air pressure (hPa) minus the site's normal for the calendar month.

    The normal is the mean daily pressure of the site and calendar month over
    all years and station types; it has at most twelve rows per site.
    """
    days = daily_pressure_hpa(_current_pressure(spark, root))
    normals = days.groupBy("site_id", "month").agg(mean(F.col("pressure_hpa")).alias("normal_hpa"))
    return days.join(normals, ["site_id", "month"]).select(
        *SERIES,
        "obs_date",
        "pressure_hpa",
        "normal_hpa",
        (F.col("pressure_hpa") - F.col("normal_hpa")).alias("anomaly_hpa"),
    )


def station_pair_bias(spark: SparkSession, root: str) -> DataFrame:
    """Automatic minus manual readings per site and calendar month over all
    paired days, as a correction table between the two station types."""
    cur = _current_temperature(spark, root)
    cols = ["site_id", "obs_date", "month"]
    vals = [NOON, DAY_MAX, DAY_MIN]
    man = cur.where(F.col(S.STATION) == "manual").select(*cols, *[F.col(v).alias(f"m_{i}") for i, v in enumerate(vals)])
    aut = cur.where(F.col(S.STATION) == "automatic").select(
        *cols, *[F.col(v).alias(f"a_{i}") for i, v in enumerate(vals)]
    )
    diff = [F.col(f"a_{i}") - F.col(f"m_{i}") for i in range(3)]
    return man.join(aut, cols).groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("paired_days"),
        mean(diff[0]).alias("noon_bias"),
        mean(diff[1]).alias("max_bias"),
        mean(diff[2]).alias("min_bias"),
    )
