"""Figures as known earlier, the temperature grid and return levels, against reference SQL and their laws."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from almanac.plans import climate, consolidate, current, extremes, known, load, misfits, text_load
from almanac.sources import schemas as S
from tests.compare import shuffles


def test_latest_figures_are_todays(spark, small_dir):
    late, early = dt.datetime(2030, 1, 1), dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)
    got = known.annual_stats_as_known(spark, small_dir, [late, early, late])
    today = climate.annual_temperature_stats(spark, small_dir).where("abs(coalesce(annual_mean, 1)) > 1e-9")
    assert got.select("as_of").distinct().count() == 1
    assert today.exceptAll(got.select(*today.columns)).isEmpty() and got.count() >= today.count() > 0
    assert known.annual_stats_as_known(spark, small_dir, []).isEmpty()


@pytest.mark.parametrize("shape", [-0.4, -1e-5, 1e-9, 0.2, 3.0])
def test_fitted_distribution_has_the_moments_of_the_values(shape):
    random = np.random.default_rng(3)
    values = list(30 + 2 * (1 - (-np.log(random.random(60))) ** shape) / shape)
    place, scale, k = extremes.fit_extremes(values)
    p = (np.arange(2_000_000) + 0.5) / 2_000_000
    x = place - scale * np.expm1(k * np.log(-np.log(p))) / k
    want = extremes.l_moments(values)
    assert np.allclose([x.mean(), (x * (2 * p - 1)).mean(), (x * (6 * p**2 - 6 * p + 1)).mean()], want, atol=2e-3 * want[1])
    levels = extremes.return_levels(values)
    assert levels[0] < levels[1] < levels[2] and np.allclose(extremes.return_levels([v + 7 for v in values]), np.array(levels) + 7)


def test_values_without_a_distribution():
    for values in ([30.0] * 5, [30.0] * 5 + [31.0], [29.0] + [30.0] * 5):
        assert extremes.return_levels(values) == [None] * 3
    assert None not in extremes.return_levels([29.0, 29.5] + [30.0] * 5)


def test_return_levels_of_sites(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")  # smaller tables have no site with enough covered years
    rows = extremes.heat_return_levels(spark, root).collect()
    assert rows and all(r.years >= 5 and (r.level_10 is None or r.level_10 < r.level_50 < r.level_100) for r in rows)
    days = extremes.daily_temperatures(spark, root).where("max_temp is not null")
    years = days.groupBy("site_id", "year").agg(F.countDistinct("obs_date").alias("n"), F.max("max_temp").alias("top")).where("n >= 300").collect()
    for r in rows[:5]:
        tops = [y.top for y in years if y.site_id == r.site_id]
        assert (r.years, r.highest) == (len(tops), max(tops)) and [r.level_10, r.level_50, r.level_100] == extremes.return_levels(tops)


def test_clean_archive_loads_as_the_current_rows(spark, small_dir, tmp_path):
    inputs = load.Inputs.read(spark, small_dir)
    for _ in range(2):  # the second run replaces the first one's files
        lines = consolidate.consolidate_archive(spark, small_dir, str(tmp_path / "clean"))
    for family in S.FAMILIES:
        names = [r.layout for r in inputs.layouts.where(F.col("family") == family).collect()]
        for name in names:
            os.makedirs(tmp_path / "clean" / f"layout={name}", exist_ok=True)
        paths = {name: str(tmp_path / "clean" / f"layout={name}") for name in names}
        report = text_load.load_text(spark, paths, inputs.layouts, family, f"{S.DATABASE}.clean_{family}").first()
        rows = spark.table(f"{S.DATABASE}.clean_{family}").select(*S.body_columns(family))
        want = current.current_of(inputs, family).select(*S.body_columns(family))
        assert report.rows_rejected == 0 and sorted(map(repr, rows.collect())) == sorted(map(repr, want.collect()))
    (site, layout) = lines.groupBy("site_id", "layout").count().orderBy(F.desc("count")).first()[:2]
    folder = tmp_path / "clean" / f"layout={layout}" / f"site_id={site}"
    (file,) = folder.glob("*.txt")
    own = lines.where((F.col("site_id") == site) & (F.col("layout") == layout)).orderBy("line_no").collect()
    assert file.read_text("utf-8").splitlines() == [r.value for r in own]


def _plain_storms(low, near):
    """Sets of low days joined by links, found by walking from one to the next."""
    left, out = set(low), []
    while left:
        todo = [left.pop()]
        storm = set(todo)
        while todo:
            site, date = todo.pop()
            met = {(s, d) for s, d in left if abs((d - date).days) <= 1 and (site, s) in near}
            left -= met
            storm |= met
            todo += met
        first = min((d, s) for s, d in storm)
        out.append((*first, max(d for _, d in storm), len({s for s, _ in storm}), len(storm), max(low[x] for x in storm)))
    return sorted(out)


def test_current_rows_take_one_shuffle(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    assert len(shuffles(current.current_of(inputs, "temperature"))) == len(shuffles(current.current_of_both(inputs, []))) == 1


def test_current_rows_shuffle_only_the_measures_asked_for(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    measures = S.TEMPERATURE_MEASURES[3:5]
    rows = current.current_of(inputs, "temperature", measures)
    assert rows.exceptAll(current.current_of(inputs, "temperature").select(*rows.columns)).isEmpty()
    assert set(rows.columns) == {"site_id", *S.KEYS, S.STATION, *measures, "file_id", "line_no", "delivered_at"}
    assert S.TEMPERATURE_MEASURES[0] not in climate.frost_days_per_year(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()


def test_clean_lines_take_one_shuffle_for_the_day_and_one_for_the_order(spark, small_dir):
    assert len(shuffles(consolidate.clean_lines(load.Inputs.read(spark, small_dir)))) == 2


def test_sites_are_compared_without_parsing_the_archive_again(spark, small_dir):
    pairs = misfits.copied_series(current.current_of(load.Inputs.read(spark, small_dir), "temperature"))
    assert not [f for f in pairs.inputFiles() if "obs_lines" in f]


def test_files_are_matched_with_layouts_without_shuffling_text(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    found = shuffles(misfits.misdeclared_layouts(inputs))
    # the lines are parsed once: what is left to do only counts them
    assert found and not [k for k in found if re.search(r"\b(value|layout)\b", k)]
