"""Climate analyses compared with reference SQL on the smallest tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from almanac.plans import climate, climate_sql, current
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (current.upsert_temperature_revisions, climate_sql.UPSERT_TEMPERATURE_REVISIONS, ["site_id", "year", "month", "day"]),
    (current.upsert_pressure_revisions, climate_sql.UPSERT_PRESSURE_REVISIONS, ["site_id", "year", "month", "day"]),
    (climate.yearly_noon_mean_by_station, climate_sql.YEARLY_NOON_MEAN_BY_STATION, None),
    (climate.daily_mean_temperature, climate_sql.DAILY_MEAN_TEMPERATURE, ["site_id", "weather_station_type", "obs_date"]),
    (climate.monthly_temperature_stats, climate_sql.MONTHLY_TEMPERATURE_STATS, None),
    (climate.annual_temperature_stats, climate_sql.ANNUAL_TEMPERATURE_STATS, None),
    (climate.monthly_pressure_stats, climate_sql.MONTHLY_PRESSURE_STATS, None),
    (climate.monthly_climatology, climate_sql.MONTHLY_CLIMATOLOGY, None),
    (climate.daily_anomalies, climate_sql.DAILY_ANOMALIES, ["site_id", "weather_station_type", "obs_date"]),
    (climate.rolling_mean_temperature, climate_sql.ROLLING_MEAN_TEMPERATURE, ["site_id", "weather_station_type", "obs_date"]),
    (climate.record_extremes_by_calendar_day, climate_sql.RECORD_EXTREMES_BY_CALENDAR_DAY, ["site_id", "month", "day"]),
    (climate.warmest_years_top_k, climate_sql.WARMEST_YEARS_TOP_K, ["site_id", "rank"]),
    (climate.decadal_trend, climate_sql.DECADAL_TREND, ["site_id"]),
    (climate.warm_spells, climate_sql.WARM_SPELLS, ["site_id", "weather_station_type", "start_date"]),
    (climate.frost_days_per_year, climate_sql.FROST_DAYS_PER_YEAR, None),
    (climate.growing_degree_days, climate_sql.GROWING_DEGREE_DAYS, None),
    (climate.first_autumn_frost, climate_sql.FIRST_AUTUMN_FROST, ["site_id", "weather_station_type", "year"]),
    (climate.diurnal_range_stats, climate_sql.DIURNAL_RANGE_STATS, None),
    (climate.temperature_histogram, climate_sql.TEMPERATURE_HISTOGRAM, None),
    (climate.day_to_day_jumps, climate_sql.DAY_TO_DAY_JUMPS, ["site_id", "weather_station_type", "obs_date"]),
    (climate.manual_vs_automatic, climate_sql.MANUAL_VS_AUTOMATIC, ["site_id", "year", "month"]),
    (climate.fill_short_gaps, climate_sql.FILL_SHORT_GAPS, ["site_id", "weather_station_type", "obs_date"]),
    (climate.site_yearly_completeness, climate_sql.SITE_YEARLY_COMPLETENESS, None),
    (climate.pressure_drop_days, climate_sql.PRESSURE_DROP_DAYS, ["site_id", "weather_station_type", "obs_date"]),
    (climate.temperature_pressure_correlation, climate_sql.TEMPERATURE_PRESSURE_CORRELATION, ["site_id", "month"]),
    (climate.pressure_anomalies, climate_sql.PRESSURE_ANOMALIES, ["site_id", "weather_station_type", "obs_date"]),
    (climate.station_pair_bias, climate_sql.STATION_PAIR_BIAS, ["site_id", "month"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, small_dir, fn, sql, key):
    assert_same_rows(fn(spark, small_dir), small_dir, sql, key=key)


def test_approx_distinct_days_within_five_percent(spark, small_dir):
    got = {r["site_id"]: (r["rows"], r["approx_days"]) for r in climate.approx_distinct_days(spark, small_dir).collect()}
    _, rows = duckdb_rows(small_dir, climate_sql.APPROX_DISTINCT_DAYS_EXACT)
    assert len(got) == len(rows)
    for site, n, exact in rows:
        assert got[site][0] == n
        assert abs(got[site][1] - exact) <= 0.05 * exact


def test_quantiles_rank_error(spark, small_dir):
    q = climate.approx_temperature_quantiles(spark, small_dir).collect()
    means = (
        climate.daily_mean_temperature(spark, small_dir)
        .where(F.col("daily_mean").isNotNull())
        .select("site_id", F.month("obs_date").alias("month"), "daily_mean")
        .collect()
    )
    groups: dict = {}
    for r in means:
        groups.setdefault((r["site_id"], r["month"]), []).append(r["daily_mean"])
    assert len(q) == len(groups)
    for r in q:
        values = sorted(groups[(r["site_id"], r["month"])])
        n = len(values)
        assert r["n"] == n
        for p, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_sample_is_subset_within_bounds(spark, small_dir):
    cur = current.upsert_temperature_revisions(spark, small_dir)
    n = cur.count()
    sample = climate.sample_current_days(spark, small_dir, seed=7)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.0099) + 1
    assert sample.exceptAll(cur).count() == 0
    assert sample.distinct().count() == k


def test_upsert_merge_is_idempotent(spark, small_dir):
    first = sorted((tuple(r) for r in current.upsert_temperature_revisions(spark, small_dir).collect()), key=repr)
    second = sorted((tuple(r) for r in current.upsert_temperature_revisions(spark, small_dir).collect()), key=repr)
    assert first == second


def test_merge_keeps_the_latest_delivery_whatever_the_order(spark, small_dir, tmp_path):
    from almanac.plans.load import Inputs

    rows = current.kept_with_delivery(Inputs.read(spark, small_dir), "temperature")
    cutoff = rows.approxQuantile("file_id", [0.5], 0.0)[0]
    name = "weather_analysis_db.current_temperature_check"
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    base = str(tmp_path / "cur")
    # merge the later half of the files first, then the earlier half
    current.merge_into_table(spark, rows.where(F.col("file_id") > cutoff), "temperature", name, base)
    merged = current.merge_into_table(spark, rows.where(F.col("file_id") <= cutoff), "temperature", name, base)
    assert_same_rows(merged, small_dir, climate_sql.UPSERT_TEMPERATURE_REVISIONS, key=["site_id", "year", "month", "day"])
