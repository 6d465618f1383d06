"""Maintenance of the published tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from almanac.plans import load, load_sql, maintenance
from almanac.sources import schemas as S
from tests.compare import assert_same_rows, duckdb_rows


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_read_years_prunes_partitions(spark, small_dir, tmp_path):
    out = maintenance.read_temperature_years(spark, small_dir, 1900, 1950, location=str(tmp_path / "t"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:200]
    sql = load_sql.LOAD_TEMPERATURE.replace("FROM temperature_rows", "FROM temperature_rows WHERE year BETWEEN 1900 AND 1950")
    assert_same_rows(out, small_dir, sql, key=["file_id", "line_no"])


def test_partition_row_counts_add_up(spark, small_dir):
    out = maintenance.partition_row_counts(spark, small_dir)
    totals = {r["table_name"]: r["n"] for r in out.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    _, expected = duckdb_rows(small_dir, load_sql.LOAD_ALL_REPORT)
    assert totals == {name: kept for name, _, _, kept, _, _ in expected}


def test_compaction_keeps_rows_and_leaves_one_file_per_partition(spark, small_dir, tmp_path):
    location = str(tmp_path / "t")
    load.load_family(spark, small_dir, "temperature", location)
    before = _bag(spark.table(S.TEMPERATURE_TABLE))
    after_df = maintenance.compact_table(spark, S.TEMPERATURE_TABLE)
    assert _bag(after_df) == before
    new_location = maintenance.catalog.table_location(spark, S.TEMPERATURE_TABLE).replace("file:", "")
    assert new_location.rstrip("/") != location
    for part in glob.glob(os.path.join(new_location, "year=*", "month=*")):
        assert len(glob.glob(os.path.join(part, "*.parquet"))) == 1


def test_publish_by_decade(spark, small_dir, tmp_path):
    out = maintenance.publish_by_decade(spark, small_dir, location=str(tmp_path / "d"))
    assert out.columns[-1] == "decade"
    names = os.listdir(tmp_path / "d")
    assert any(n.startswith("decade=") for n in names) and not any(n.startswith("year=") for n in names)
    sql = load_sql.LOAD_TEMPERATURE.replace('"month" FROM temperature_rows', '"month", year - year % 10 AS decade FROM temperature_rows')
    assert_same_rows(out.select(*out.columns), small_dir, sql, key=["file_id", "line_no"])


def test_reload_selected_months_touches_only_those(spark, small_dir, tmp_path):
    location = str(tmp_path / "t")
    load.load_family(spark, small_dir, "temperature", location)
    table = spark.table(S.TEMPERATURE_TABLE)
    months = [r for r in table.select("year", "month").distinct().orderBy("year", "month").limit(2).collect()]
    chosen = [(r["year"], r["month"]) for r in months]
    # tamper with a month that is not chosen: its rows must survive the reload untouched
    other = table.select("year", "month").distinct().orderBy(F.col("year").desc()).first()
    other_rows = _bag(table.where((F.col("year") == other["year"]) & (F.col("month") == other["month"])))
    empty_month = (1111, 1)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    report = maintenance.reload_months(spark, small_dir, chosen + [empty_month]).collect()[0]
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    after = spark.table(S.TEMPERATURE_TABLE)
    assert _bag(after.where((F.col("year") == other["year"]) & (F.col("month") == other["month"]))) == other_rows
    assert after.count() == table.count()
    assert report["rows_written"] == after.where(F.struct("year", "month").isin(*[F.struct(F.lit(y), F.lit(m)) for y, m in chosen])).count()
    assert report["rows_kept"] == report["rows_written"] and report["rows_read"] >= report["rows_kept"] > 0


def test_reload_of_a_loaded_copy_leaves_the_common_table_alone(spark, small_dir):
    load.load_family(spark, small_dir, "temperature")
    files = set(spark.table(S.TEMPERATURE_TABLE).inputFiles())
    out = maintenance.reload_selected_months(spark, small_dir)
    assert_same_rows(out, small_dir, load_sql.LOAD_TEMPERATURE, key=["file_id", "line_no"])
    assert set(spark.table(S.TEMPERATURE_TABLE).inputFiles()) == files and not files & set(out.inputFiles())
    assert all(os.path.exists(f.removeprefix("file://")) for f in files)
