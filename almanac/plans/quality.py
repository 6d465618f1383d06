"""Data-quality reports over the raw lines, the deliveries and the kept rows.

Every report reads the raw archive and is computed as distributed
aggregates and joins; lines are always identified by (file_id, line_no), so
a row landed twice counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import calendar, units
from almanac.functions import lines as L
from almanac.operators import daily, parse
from almanac.operators.ordered import with_previous
from almanac.plans.load import Inputs, classified_lines, files_of, kept_of_both, kept_rows
from almanac.sources import catalog
from almanac.sources import schemas as S

NATURAL_KEY = ["site_id", "year", "month", "day", S.STATION]


# ------------------------------------------------------------------ lines


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per whitespace token of every distinct raw line."""
    lines = parse.distinct_lines(Inputs.read(spark, root).obs_lines.select("file_id", "line_no", "value"))
    tok = parse.with_tokens(lines).where(~L.is_blank(F.col("value"), F.col(parse.TRIMMED)))
    return tok.select("file_id", "line_no", F.posexplode(F.col(parse.TOKENS)).alias("position", "token")).select(
        "file_id", "line_no", F.col("position").cast("int"), "token"
    )


def line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line with its layout, family, token count and outcome."""
    classified = classified_lines(Inputs.read(spark, root))
    return classified.select(
        "file_id",
        "line_no",
        "site_id",
        "layout",
        "family",
        parse.token_count().alias("token_count"),
        F.col(parse.OUTCOME).alias("outcome"),
    )


def rejected_lines(inputs: Inputs) -> DataFrame:
    """Every distinct line no load keeps, with the first reason."""
    classified = classified_lines(inputs)
    return classified.where(F.col(parse.OUTCOME) != L.KEPT).select(
        "file_id", "line_no", "site_id", "layout", "family", F.col(parse.OUTCOME).alias("reason"), "value"
    )


QUARANTINE_TABLE = f"{S.DATABASE}.rejected_lines"


def quarantine_rejected_lines(
    spark: SparkSession, root: str, location: str | None = None, name: str = QUARANTINE_TABLE
) -> DataFrame:
    """Write every rejected line, with its reason, as a table beside the loaded ones."""
    location = location or catalog.default_location(spark, name)
    catalog.create_database(spark)
    rows = rejected_lines(Inputs.read(spark, root))
    rows.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(name)
    return catalog.read_table(spark, name)


def validate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Problems of each delivered file: unknown layout, empty, line count mismatch."""
    inputs = Inputs.read(spark, root)
    stored = (
        inputs.obs_lines.select("file_id", "line_no")
        .groupBy("file_id")
        .agg(F.count_distinct("line_no").alias("stored_lines"))
    )
    files = files_of(inputs).join(stored, "file_id", "left").withColumn(
        "stored_lines", F.coalesce(F.col("stored_lines"), F.lit(0)).cast("long")
    )
    problems = F.array(
        F.when(F.col("family").isNull(), F.lit("unknown_layout")),
        F.when(F.col("stored_lines") == 0, F.lit("empty_file")),
        F.when(
            F.col("declared_lines").isNotNull() & (F.col("declared_lines") != F.col("stored_lines")),
            F.lit("line_count_mismatch"),
        ),
    )
    out = files.select(
        "file_id", "site_id", "layout", F.explode(problems).alias("problem"), "declared_lines", "stored_lines"
    )
    return out.where(F.col("problem").isNotNull())


def late_landed_lines(spark: SparkSession, root: str, late_seconds: int = 3600) -> DataFrame:
    """Per file: lines landed more than ``late_seconds`` after delivery."""
    inputs = Inputs.read(spark, root)
    lines = parse.distinct_lines(inputs.obs_lines.select("file_id", "line_no", "received_at"))
    files = inputs.deliveries.select("file_id", "site_id", "delivered_at")
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("delivered_at"))
    joined = lines.join(files, "file_id").withColumn("_delay", delay)
    out = joined.groupBy("file_id", "site_id").agg(
        F.count(F.when(F.col("_delay") > late_seconds * 1_000_000, 1)).alias("late_lines"),
        F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )
    return out.where(F.col("late_lines") > 0)


# ------------------------------------------------------------- kept rows


def duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one kept row, with how many variants."""
    key = ["family", *NATURAL_KEY]
    rows = kept_of_both(Inputs.read(spark, root), parse.ALL_MEASURES).select(*key, "file_id", F.struct(*parse.ALL_MEASURES).alias("_m"))
    # two distinct counts shuffle every row three times, so days with one row leave before them
    several = rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*key))).where("_rows >= 2")
    return several.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("files"), F.count_distinct("_m").alias("variants")
    )


def impossible_dates(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows whose year, month and day are not a real Gregorian date."""
    rows = kept_of_both(Inputs.read(spark, root))
    bad = ~calendar.is_real_date(F.col("year"), F.col("month"), F.col("day"))
    return rows.where(bad).select("file_id", "line_no", "family", "site_id", "year", "month", "day")


def out_of_era_lines(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows whose year lies outside their declared layout's years."""
    rows = kept_of_both(Inputs.read(spark, root), keep=["layout", "first_year", "last_year"])
    out = rows.where((F.col("year") < F.col("first_year")) | (F.col("year") > F.col("last_year")))
    return out.select("file_id", "line_no", "site_id", "layout", "year", "first_year", "last_year")


def missing_day_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive calendar days with no kept row, inside each series' span.

    Dates are first reduced to distinct dates per series (bounded by the
    calendar), then consecutive dates are paired with ``lead``.
    """
    rows = daily.with_date(kept_of_both(Inputs.read(spark, root)))
    dates = rows.select("family", "site_id", S.STATION, "obs_date").distinct()
    w = Window.partitionBy("family", "site_id", S.STATION).orderBy("obs_date")
    pairs = dates.withColumn("_next", F.lead("obs_date").over(w))
    gaps = pairs.where(F.datediff("_next", "obs_date") > 1)
    return gaps.select(
        "family",
        "site_id",
        S.STATION,
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "obs_date") - 1).cast("int").alias("days"),
    )


def era_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and declared layout: files, kept rows, rejected lines and years."""
    inputs = Inputs.read(spark, root)
    files = files_of(inputs).where(F.col("family").isNotNull())
    per_file = files.groupBy("site_id", "layout").agg(F.count(F.lit(1)).alias("files"))
    classified = classified_lines(inputs).where(F.col("family").isNotNull())
    year = L.key_int(parse.key_token(L.YEAR))
    kept = F.col(parse.OUTCOME) == L.KEPT
    lines = classified.groupBy("site_id", "layout").agg(
        F.count(F.when(kept, 1)).alias("kept_rows"),
        F.count(F.when(~kept, 1)).alias("rejected_lines"),
        F.min(F.when(kept, year)).alias("min_year"),
        F.max(F.when(kept, year)).alias("max_year"),
    )
    out = per_file.join(lines, ["site_id", "layout"], "left")
    return out.select(
        "site_id",
        "layout",
        "files",
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        "min_year",
        "max_year",
    )


def missing_value_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing readings per layout, year and measure the layout lists."""
    rows = kept_of_both(Inputs.read(spark, root), parse.ALL_MEASURES, keep=["layout", "fields"])
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).isNull().alias("missing")) for c in parse.ALL_MEASURES])
    listed = F.filter(cells, lambda c: F.array_contains(F.col("fields"), c["measure"]))
    cells = rows.select("layout", "year", F.inline(listed))
    out = cells.groupBy("layout", "year", "measure").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("missing"), 1)).alias("missing")
    )
    return out.withColumn("missing_share", F.col("missing") / F.col("rows"))


def range_consistency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Temperature rows whose readings contradict their own daily max and min."""
    rows = kept_rows(Inputs.read(spark, root), "temperature")
    mx, mn, est = F.col(daily.DAY_MAX), F.col(daily.DAY_MIN), F.col(daily.DAY_MEAN)
    readings = [F.col(c) for c in S.TEMPERATURE_MEASURES[:3]]
    above = reduce(lambda a, b: a | b, [F.coalesce(r > mx, F.lit(False)) for r in readings])
    below = reduce(lambda a, b: a | b, [F.coalesce(r < mn, F.lit(False)) for r in readings])
    rules = F.array(
        F.when(F.coalesce(mn > mx, F.lit(False)), F.lit("min_above_max")),
        F.when(above, F.lit("reading_above_max")),
        F.when(below, F.lit("reading_below_min")),
        F.when(F.coalesce((est < mn) | (est > mx), F.lit(False)), F.lit("mean_outside_range")),
    )
    out = rows.select("file_id", "line_no", "site_id", "year", "month", "day", F.explode(rules).alias("rule"))
    return out.where(F.col("rule").isNotNull())


# ----------------------------------------------------------- long forms


def _time_of_day(name: str) -> str:
    for part in ("morning", "noon", "evening"):
        if part in name:
            return part
    return "day"


def measure_unit(name: str) -> Column:
    if name.startswith("air_pressure_reduced") or name.startswith("barometer_obs_"):
        return F.col("barometer_obs_unit")
    if name.startswith("air_pressure_"):
        return F.col("air_pressure_unit")
    return F.lit(units.DEG_C)


def observations_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-NULL reading of both loaded tables."""
    rows = kept_of_both(Inputs.read(spark, root), parse.ALL_MEASURES + S.UNIT_LABELS)
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.lit(_time_of_day(c)).alias("time_of_day"),
                F.col(c).alias("value"),
                measure_unit(c).alias("unit"),
            )
            for c in parse.ALL_MEASURES
        ]
    )
    read = F.filter(cells, lambda c: c["value"].isNotNull())
    out = rows.select("file_id", "line_no", "site_id", "year", "month", "day", S.STATION, F.inline(read))
    return out.select(
        "file_id", "line_no", "measure", "site_id", "year", "month", "day", S.STATION, "time_of_day", "value", "unit"
    )


def pressure_readings_hpa(spark: SparkSession, root: str) -> DataFrame:
    """Every pressure reading (not barometer temperatures) converted to hPa."""
    rows = kept_rows(Inputs.read(spark, root), "pressure")
    kinds = [("air_pressure", "air_pressure_{}"), ("barometer", "barometer_obs_{}"), ("reduced", "air_pressure_reduced_to_0_degC_{}")]
    cells = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(tod).alias("time_of_day"),
                F.col(pattern.format(tod)).alias("value"),
                measure_unit(pattern.format(tod)).alias("unit"),
            )
            for kind, pattern in kinds
            for tod in ("morning", "noon", "evening")
        ]
    )
    out = rows.select("file_id", "line_no", "site_id", "year", "month", "day", S.STATION, F.inline(cells))
    out = out.where(F.col("value").isNotNull()).withColumn("hpa", units.to_hpa(F.col("value"), F.col("unit")))
    return out.select(
        "file_id", "line_no", "kind", "time_of_day", "site_id", "year", "month", "day", S.STATION, "value", "unit", "hpa"
    )


# Inclusive plausible bounds per unit label.
PLAUSIBLE = {
    units.DEG_C: (-60.0, 50.0),
    units.HPA: (870.0, 1085.0),
    units.MM_HG: (650.0, 815.0),
    units.SWEDISH_INCH: (22.0, 28.0),
}


def implausible_values(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside physically plausible bounds for their unit."""
    long = observations_long(spark, root)
    bounds = None
    for unit, (lo, hi) in PLAUSIBLE.items():
        cond = (F.col("unit") == unit) & ((F.col("value") < lo) | (F.col("value") > hi))
        bounds = cond if bounds is None else bounds | cond
    return long.where(bounds).select("file_id", "line_no", "site_id", "measure", "value", "unit")


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Readings that a later delivery of the same day changed.

    Kept temperature rows are ordered per natural key (site, date, station
    type) by delivery time, file and line; each row is compared with the
    previous one, measure by measure (NULL versus a number is a change, two
    NULLs are not).  The previous row is found with range partitioning
    (:func:`almanac.operators.ordered.with_previous`), so a day delivered
    very many times is spread over several tasks.
    """
    rows = kept_rows(Inputs.read(spark, root), "temperature", keep=["delivered_at"])
    measures = S.TEMPERATURE_MEASURES
    paired = with_previous(rows, NATURAL_KEY, ["delivered_at", "file_id", "line_no"], measures).where("has_prev")
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"prev_{m}").alias("old_value"), F.col(m).alias("new_value"))
            for m in measures
        ]
    )
    changes = paired.select(*NATURAL_KEY, "file_id", "line_no", F.inline(cells))
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "site_id", "year", "month", "day", S.STATION, "file_id", "line_no", "measure", "old_value", "new_value"
    )
