"""Model-based queries, checked by their laws and by held-out accuracy."""

from __future__ import annotations

import math
import os
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from almanac.plans import models
from almanac.sources import schemas as S
from tests.compare import shuffles
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_dir(), "sf0.01")


def test_forecast_beats_persistence(spark, mid_dir):
    out = models.forecast_next_day_noon(spark, mid_dir)
    assert out.columns == ["site_id", "weather_station_type", "obs_date", "actual_noon", "predicted_noon"]
    assert out.where(F.year("obs_date") < 2000).count() == 0
    lagged = models._with_lags(models._dated_noon(spark, mid_dir)).where(F.col("year") >= 2000)
    scored = out.join(
        lagged.select("site_id", F.col("weather_station_type"), "obs_date", "noon_1"),
        [out["site_id"] == lagged["site_id"], out["obs_date"] == lagged["obs_date"],
         out["weather_station_type"].eqNullSafe(lagged["weather_station_type"])],
    )
    row = scored.agg(
        F.avg(F.abs(F.col("actual_noon") - F.col("predicted_noon"))).alias("model"),
        F.avg(F.abs(F.col("actual_noon") - F.col("noon_1"))).alias("persistence"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    assert row["n"] == out.count() > 0
    assert row["model"] <= row["persistence"]


def test_all_lags_take_one_shuffle_across_blocks(spark):
    # made-up readings around the end of a block, with one day missing
    first = date(1970, 1, 1) + timedelta(days=models.BLOCK_DAYS - 5)
    rows = [(1, "", first + timedelta(days=i), float(i)) for i in range(12) if i != 8]
    out = models._with_lags(spark.createDataFrame(rows, "site_id long, _station_key string, obs_date date, noon double"))
    assert len(shuffles(out)) == 1
    found = sorted((r.noon, r.noon_1, r.noon_2, r.noon_3) for r in out.collect())
    assert found == [(i, i - 1, i - 2, i - 3) for i in (3, 4, 5, 6, 7)]


def test_least_squares_recovers_known_coefficients(spark):
    # made-up rows: y = 2 + 3 x exactly
    df = spark.createDataFrame([(1.0, float(x), 2.0 + 3.0 * x) for x in range(20)], "one double, x double, y double")
    coef = models.fit_least_squares(df, ["one", "x"], "y")
    assert coef[0] == pytest.approx(2.0) and coef[1] == pytest.approx(3.0)


def _days(first: date, n: int) -> list[date]:
    return [first + timedelta(days=i) for i in range(n)]


def test_imputed_readings_are_close_to_those_held_out(spark):
    """Made-up weather that three sites share; each has its own level and some noise."""
    rng = random.Random(5)
    rows, held = [], {}
    for day in _days(date(1990, 1, 1), 730):
        shared = rng.gauss(0, 5)
        for site in (1, 2, 3):
            readings = [10.0 * site + shift + shared + rng.gauss(0, 0.5) for shift in (-2.0, 3.0, 0.0, 4.0, -4.0)]
            if site == 1 and day.day == 7:  # only noon is missing
                held[day, "noon_temp"], readings[1] = readings[1], None
            if site == 1 and day.day == 20:  # the whole day is missing
                held.update({(day, m): v for m, v in zip(models.READINGS, readings)})
                continue
            rows.append((site, day, *readings))
    days = spark.createDataFrame(rows, "site_id long, obs_date date, " + ", ".join(f"{m} double" for m in models.READINGS))
    near = spark.createDataFrame([(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a != b], "site_id long, neighbour_id long")
    found = {(r.obs_date, r.measure): r.imputed for r in models.impute(days, near).where("site_id = 1").collect()}
    assert found.keys() == held.keys()
    errors = [abs(found[k] - held[k]) for k in held]
    assert sum(errors) / len(errors) < 1.0  # the weather itself varies by 5


def test_neighbours_get_anomalies_without_a_shuffle_of_their_own(spark):
    # made-up readings of three sites; nobody is near site 3
    rows = [(site, date(2000, 1, day), *[float(site * day)] * 5) for site in (1, 2, 3) for day in (1, 2, 3)]
    days = spark.createDataFrame(rows, "site_id long, obs_date date, " + ", ".join(f"{m} double" for m in models.READINGS))
    near = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "site_id long, neighbour_id long")
    normals = F.broadcast(models.monthly_normals(days).checkpoint())
    out = models.with_neighbours(days, normals, near)
    assert shuffles(out) == ["obs_date"] + [k for k in shuffles(out) if "obs_date" not in k]
    found = {(r.site_id, r.obs_date.day): (r.noon_temp, r.their_noon_temp) for r in out.collect()}
    assert found == {(s, d): (s * (d - 2.0), {1: 2, 2: 1, 3: 1}[s] * (d - 2.0)) for s in (1, 2, 3) for d in (1, 2, 3)}


def test_imputation_runs_over_all_readings(spark, mid_dir):
    out = models.impute_missing_readings_model(spark, mid_dir)
    found = {r.measure: r.n for r in out.groupBy("measure").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert found.keys() == set(models.READINGS)


def test_homogenization_removes_a_planted_break_only(spark):
    """Made-up months: site 1 reads two degrees low before 1980, and a warm neighbour appears in 1990."""
    rng = random.Random(3)
    rows = []
    for year in range(1960, 2000):
        for month in range(1, 13):
            climate = 0.02 * (year - 1960) + 8 * math.cos(month / 2) + rng.gauss(0, 1)
            for site in (1, 2, 3, 4):
                if (site == 4 and year < 1990) or (site == 1 and year == 1970 and month > 6):
                    continue
                low = -2.0 if site == 1 and year < 1980 else 0.0
                rows.append((site, year, month, "old" if year < 1980 else "new", 30, climate + low + 5.0 * (site == 4) + rng.gauss(0, 0.2)))
    months = spark.createDataFrame(rows, "site_id long, year int, month int, segment string, days long, level double")
    near = spark.createDataFrame([(a, b) for a in (1, 2, 3, 4) for b in (1, 2, 3, 4) if a != b], "site_id long, neighbour_id long")
    out = models.homogenize(months, near.where("site_id <> 1 or neighbour_id <> 1")).collect()
    assert len({(r.site_id, r.year) for r in out}) == len(out) == 3 * 40 + 10
    site = {r.year: r for r in out if r.site_id == 1}
    assert all(abs(site[y].adjustment - 2.0) < 0.2 for y in range(1960, 1980))
    assert all(site[y].adjustment == 0 for y in range(1980, 2000))


def test_homogenized_series_has_one_row_a_site_and_year(spark, mid_dir):
    out = models.homogenize_series(spark, mid_dir)
    assert out.count() == out.select("site_id", "year").distinct().count() > 0


def test_change_points_are_the_planted_ones(spark):
    """Made-up series: one shifts by three degrees in June 1950, one stays, one shifts by less than counts."""
    rng = random.Random(9)
    rows = []
    for site, shift in ((1, 3.0), (2, 0.0), (3, 0.5)):
        for m in range(1940 * 12, 1960 * 12):
            year, month = divmod(m, 12)
            level = 10 * math.cos(month / 2) + rng.gauss(0, 0.3) + (shift if (year, month) >= (1950, 5) else 0.0)
            rows.append(("temperature", site, year, month + 1, level))
    found = models.change_points(spark.createDataFrame(rows, "family string, site_id long, year int, month int, level double")).collect()
    assert [(r.site_id, r.change_date) for r in found] == [(1, date(1950, 6, 1))]
    assert abs(found[0]["shift"] - 3.0) < 0.3


def test_change_points_and_clusters_run(spark, mid_dir):
    assert models.detect_change_points(spark, mid_dir).columns[:3] == ["family", "site_id", "change_date"]
    clusters = models.site_climate_clusters(spark, mid_dir).collect()
    assert clusters and all(r["cluster"] is not None for r in clusters)


def test_clusters_compute_the_normals_once(spark, monkeypatch):
    # made-up readings of five sites, one a month
    rows = [(site, None, 2000, month, 1, *[float(site + month)] * 3) for site in range(5) for month in range(1, 13)]
    columns = ["site_id long", f"{S.STATION} string", *[f"{k} int" for k in S.KEYS], *[f"{m} double" for m in S.TEMPERATURE_MEASURES[:3]]]
    current, read = spark.createDataFrame(rows, ", ".join(columns)), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(models, "current_of", lambda inputs, family: current.mapInArrow(counted, current.schema))
    assert models.site_climate_clusters(spark, os.path.join(data_dir(), "sf0.001")).count() == 5
    assert read.value == len(rows)
