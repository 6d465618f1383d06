"""Quality reports and site queries compared with reference SQL."""

from __future__ import annotations

import pytest

from almanac.plans import quality, quality_sql, sites, sites_sql
from tests.compare import assert_same_rows

CASES = [
    (quality.tokenize_lines, quality_sql.TOKENIZE_LINES, ["file_id", "line_no", "position"]),
    (quality.line_outcomes, quality_sql.LINE_OUTCOMES, ["file_id", "line_no"]),
    (quality.validate_deliveries, quality_sql.VALIDATE_DELIVERIES, ["file_id", "problem"]),
    (quality.late_landed_lines, quality_sql.LATE_LANDED_LINES, ["file_id"]),
    (quality.duplicate_days, quality_sql.DUPLICATE_DAYS, None),
    (quality.impossible_dates, quality_sql.IMPOSSIBLE_DATES, ["file_id", "line_no"]),
    (quality.out_of_era_lines, quality_sql.OUT_OF_ERA_LINES, ["file_id", "line_no"]),
    (quality.missing_day_runs, quality_sql.MISSING_DAY_RUNS, None),
    (quality.era_coverage, quality_sql.ERA_COVERAGE, ["site_id", "layout"]),
    (quality.missing_value_rates, quality_sql.MISSING_VALUE_RATES, ["layout", "year", "measure"]),
    (quality.range_consistency_violations, quality_sql.RANGE_CONSISTENCY_VIOLATIONS, ["file_id", "line_no", "rule"]),
    (quality.observations_long, quality_sql.OBSERVATIONS_LONG, ["file_id", "line_no", "measure"]),
    (quality.pressure_readings_hpa, quality_sql.PRESSURE_READINGS_HPA, ["file_id", "line_no", "kind", "time_of_day"]),
    (quality.implausible_values, quality_sql.IMPLAUSIBLE_VALUES, ["file_id", "line_no", "measure"]),
    (quality.revision_changes, quality_sql.REVISION_CHANGES, ["file_id", "line_no", "measure"]),
    (sites.nearest_sites, sites_sql.NEAREST_SITES, ["site_id", "rank"]),
    (sites.neighbour_consistency_check, sites_sql.NEIGHBOUR_CONSISTENCY_CHECK, ["site_id", "obs_date"]),
    (sites.site_catalog, sites_sql.SITE_CATALOG, ["site_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, small_dir, fn, sql, key):
    assert_same_rows(fn(spark, small_dir), small_dir, sql, key=key)


def test_quarantine_table(spark, small_dir, tmp_path):
    out = quality.quarantine_rejected_lines(spark, small_dir, location=str(tmp_path / "q"))
    assert_same_rows(out, small_dir, quality_sql.QUARANTINE_REJECTED_LINES, key=["file_id", "line_no"])


def test_only_days_with_several_rows_are_counted_by_value(spark, small_dir):
    plan = quality.duplicate_days(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("_rows") < plan.index("Window")
