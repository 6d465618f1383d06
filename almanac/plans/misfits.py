"""Deliveries that are not what they claim to be.

A file whose sender declared the wrong format era loads as wrong values, and a
site that delivers another site's readings makes one station count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import lines as L
from almanac.operators import daily, parse
from almanac.operators.joins import broadcast_if_small
from almanac.plans.load import Inputs
from almanac.plans.quality import PLAUSIBLE, measure_unit
from almanac.session import stored

# Dates of a month on which two sites must agree for it to count as copied.
COPIED_DAYS = 20


def _bound(field: Column, end: int) -> Column:
    """The lowest (0) or highest (1) plausible value of a layout's field."""
    of_unit = {m: F.coalesce(*[F.when(measure_unit(m) == unit, bounds[end]) for unit, bounds in PLAUSIBLE.items()]) for m in parse.ALL_MEASURES}
    return F.coalesce(*[F.when(field == m, bound) for m, bound in of_unit.items()])


def fitting_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """``file_id, line_no, value_hash, layout`` for every line and each layout of either family that it fits.

    A line fits when it has exactly the layout's tokens, a year of its era, and
    in every field a plausible value or the mark for a missing one.
    """
    low, high = F.transform("fields", lambda f: _bound(f, 0)), F.transform("fields", lambda f: _bound(f, 1))
    eras = layouts.select(F.col("layout").alias("fit"), "width", "first_year", "last_year", low.alias("low"), high.alias("high"))
    tokens = L.split_tokens(L.trim_line(F.coalesce("value", F.lit(""))))
    number = F.transform("tokens", lambda t: F.when(t == L.MISSING, F.lit(float("nan"))).otherwise(L.finite_number(t)))
    line = ["file_id", "line_no", "value_hash"]
    read = lines.select("file_id", "line_no", F.xxhash64("value").alias("value_hash"), tokens.alias("tokens"))
    read = read.select(*line, "tokens", F.size("tokens").alias("width"), number.alias("number"))
    keys = [L.token_at(F.col("tokens"), i) for i in (L.YEAR, L.MONTH, L.DAY)]

    def plausible(place: Column) -> Column:
        value = F.get("number", place + L.FIRST_MEASURE)
        return F.coalesce(F.isnan(value) | value.between(F.get("low", place), F.get("high", place)), F.lit(False))

    # lines are dealt to layouts by their number of tokens
    same_width = read.join(F.broadcast(eras), "width")
    fits = L.key_int(keys[0]).between(F.col("first_year"), F.col("last_year")) & L.is_key_token(keys[1]) & L.is_key_token(keys[2])
    return same_width.where(fits & F.forall(F.sequence(F.lit(0), F.size("low") - 1), plausible)).select(*line, F.col("fit").alias("layout"))


def misdeclared_layouts(inputs: Inputs) -> DataFrame:
    """Files of which more lines fit another layout than the declared one."""
    # lines that landed twice are told by their hash, so that no text is shuffled
    fits = fitting_lines(inputs.obs_lines, inputs.layouts).distinct().groupBy("file_id", "layout").agg(F.count(F.lit(1)).alias("n"))
    # a dozen layouts a file at most
    best = fits.groupBy("file_id").agg(F.max("n").alias("best_fit"), F.collect_list(F.struct("layout", "n")).alias("_fits"))
    declared = inputs.deliveries.select("file_id", "site_id", F.col("layout").alias("declared_layout"))
    own = F.filter("_fits", lambda f: f["layout"] == F.col("declared_layout"))
    found = declared.join(best, "file_id").withColumn("declared_fit", F.coalesce(F.get(own, F.lit(0))["n"], F.lit(0)).cast("long"))
    names = F.transform(F.filter("_fits", lambda f: f["n"] == F.col("best_fit")), lambda f: f["layout"])
    # used twice, and a few rows only
    wrong = stored(found.where("best_fit > declared_fit").withColumn("best_layouts", F.sort_array(names)))
    lines = inputs.obs_lines.join(broadcast_if_small(wrong.select("file_id")), "file_id", "left_semi")
    counts = lines.select("file_id", "line_no", F.xxhash64("value").alias("value_hash")).distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return wrong.join(counts, "file_id").select("file_id", "site_id", "declared_layout", "lines", "declared_fit", "best_fit", "best_layouts")


def copied_series(current: DataFrame) -> DataFrame:
    """Pairs of sites with months in which one has the other's readings.

    ``current`` has current temperature rows.  Two sites agree on a date when
    both have a row with the same three readings.  Sites that agree on 20 dates of
    a month agree on two days running somewhere in it, as at most 11 dates lie
    between.  So pairs are looked for by their readings of two days, which
    hardly ever match by chance, and only those found are compared date by date.
    """
    readings = [daily.MORNING, daily.NOON, daily.EVENING]
    rows = daily.with_date(current).where(" and ".join(f"`{c}` is not null" for c in readings))
    month = F.trunc("obs_date", "month").alias("month")
    # adding zero makes a negative zero equal to zero also in the hash
    # read five times
    days = stored(rows.select("site_id", month, "obs_date", F.xxhash64(*[F.col(c) + F.lit(0.0) for c in readings]).alias("read")).distinct())
    after = days.select("site_id", "month", F.date_sub("obs_date", 1).alias("obs_date"), F.col("read").alias("next"))
    blocks = days.join(after, ["site_id", "month", "obs_date"])
    a, b = (blocks.select(F.col("site_id").alias(f"site_{s}"), "month", "obs_date", "read", "next") for s in "ab")
    likely = a.join(b, ["month", "obs_date", "read", "next"]).where("site_a < site_b").select("site_a", "site_b", "month").distinct()
    first = likely.join(days.withColumnRenamed("site_id", "site_a"), ["site_a", "month"])
    agreed = first.join(days.withColumnRenamed("site_id", "site_b"), ["site_b", "month", "obs_date", "read"])
    months = agreed.groupBy("site_a", "site_b", "month").agg(F.count_distinct("obs_date").alias("days")).where(F.col("days") >= COPIED_DAYS)
    return months.groupBy("site_a", "site_b").agg(
        F.count(F.lit(1)).alias("copied_months"), F.sum("days").alias("equal_days"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )
