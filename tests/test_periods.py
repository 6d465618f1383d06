"""Steady periods against every possible parting, and sketched distributions against exact ones."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.plans import segments, sketches
from almanac.sources import catalog

LEVELS = "family string, site_id long, year int, month int, level double"


def _cost(values, breaks, price):
    edges = [0, *breaks, len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * len(breaks)


@pytest.mark.parametrize("shortest", [1, 2, 3])
def test_no_other_parting_costs_less(shortest):
    rng = np.random.default_rng(shortest)
    counts = set()
    for _ in range(60):
        n, price = int(rng.integers(1, 12)), float(rng.choice([0.05, 0.5, 3.0]))
        values = rng.normal(0, 0.3, n) + rng.integers(0, 3, n).cumsum() * rng.choice([0, 1])
        ways = [w for k in range(n) for w in combinations(range(1, n), k) if min(np.diff([0, *w, n])) >= shortest or not w]
        found = segments.best_breaks(values, price, shortest)
        assert tuple(found) in ways
        assert _cost(values, found, price) == pytest.approx(min(_cost(values, w, price) for w in ways))
        counts.add(len(found))
    assert len(counts) > 2


def test_segments_are_the_planted_ones(spark):
    """Made-up series: two breaks three years apart, none, a gap, equal levels, and a single month."""
    rng, rows = random.Random(4), []
    for m in range(1900 * 12, 1940 * 12):
        year, month = divmod(m, 12)
        season = 10 * np.cos(month / 2)
        low = -2.0 if 1920 <= year < 1923 else 0.0
        rows.append(("temperature", 1, year, month + 1, float(season + low + rng.gauss(0, 0.5))))
        rows.append(("pressure", 1, year, month + 1, float(season + rng.gauss(0, 0.5))))
        if not 1910 <= year < 1930:
            rows.append(("temperature", 2, year, month + 1, float(season + rng.gauss(0, 0.5) + 3 * (year >= 1930))))
        rows.append(("temperature", 3, year, month + 1, 7.1 if year != 1905 else None))
    rows.append(("temperature", 4, 1900, 1, 1.0))
    random.Random(1).shuffle(rows)
    found = segments.level_segments(spark.createDataFrame(rows, LEVELS)).orderBy("family", "site_id", "segment").collect()
    periods = {}
    for r in found:
        periods.setdefault((r.family, r.site_id), []).append((r.first_month.year, r.last_month.year, r.months))
    assert periods == {
        ("pressure", 1): [(1900, 1939, 480)],
        ("temperature", 1): [(1900, 1919, 240), (1920, 1922, 36), (1923, 1939, 204)],
        ("temperature", 2): [(1900, 1909, 120), (1930, 1939, 120)],
        ("temperature", 3): [(1900, 1939, 468)],
        ("temperature", 4): [(1900, 1900, 1)],
    }
    shifts = [r["shift"] for r in found if (r.family, r.site_id) == ("temperature", 1)]
    assert shifts[0] is None and abs(shifts[1] + 2) < 0.4 and abs(shifts[2] - 2) < 0.4
    assert segments.level_segments(spark.createDataFrame([], LEVELS)).isEmpty()


def test_steady_periods_cover_each_series_once(spark, small_dir):
    out = segments.steady_periods(spark, small_dir)
    months = segments.monthly_levels(spark, small_dir).groupBy("family", "site_id").count()
    covered = out.groupBy("family", "site_id").agg(F.sum("months").alias("count"))
    assert months.exceptAll(covered).isEmpty() and out.count() >= months.count() > 0


def _assert_close_to_exact(figures, days):
    """Every figure against the exact dates and ranks of the days that its period covers."""
    rows = figures.collect()
    for r in rows:
        first, end = r.first_month, (r.last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        inside = [(d, t) for s, d, t in days if first <= d < end and r.site_id in (None, s)]
        dates, values = {d for d, _ in inside}, np.sort([t for _, t in inside])
        assert r.means == len(inside) and abs(r.dates - len(dates)) <= 0.06 * len(dates)
        for name, rank in sketches.QUANTILES.items():
            low, high = (np.searchsorted(values, r[name], side) / len(values) for side in ("left", "right"))
            assert low - 0.04 <= rank <= high + 0.04 + 1 / len(values)
    return rows


def test_refreshing_changes_the_given_months_only(spark):
    """Made-up days of two sites; one month is corrected, one withdrawn and one is new."""
    schema = "site_id long, year int, month int, obs_date date, mean_temp double"

    def days(*months):
        rows = [(s, y, m, dt.date(y, m, d), level + d / 100) for s, y, m, level in months for d in range(1, 29)]
        return spark.createDataFrame([*rows, (1, 2000, 1, dt.date(2000, 1, 30), None)], schema)

    name = "default.sketches_refreshed"
    old = days((1, 2000, 1, 5.0), (1, 2000, 2, 5.0), (2, 2000, 1, 5.0))
    catalog.publish_flat(sketches.monthly_sketches(old), name)
    new = days((1, 2000, 1, 9.0), (2, 2000, 1, 7.0), (2, 2000, 3, 7.0))
    touched = spark.createDataFrame([(1, 2000, 1), (1, 2000, 2), (2, 2000, 3), (1, 2000, 1)], "site_id long, year int, month int")
    sketches.refresh_months(new, touched, name)
    year = [(dt.date(2000, 1, 1), dt.date(2000, 12, 1))]
    got = {r.site_id: (r.means, r.dates, int(r.q05), int(r.q95)) for r in sketches.period_figures(spark.table(name), year).collect()}
    assert got == {1: (28, 28, 9, 9), 2: (56, 56, 5, 7), None: (84, 56, 5, 9)}
    assert sketches.period_figures(spark.table(name), []).isEmpty()
    assert sketches.period_figures(spark.table(name), [(dt.date(1900, 1, 1), dt.date(1999, 12, 1))]).isEmpty()
