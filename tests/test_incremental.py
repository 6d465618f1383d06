"""Incremental, resumable and merging loads end with exactly the full load's rows,
whatever arrived late and wherever an earlier run stopped."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from almanac.plans import climate_sql, current, incremental, load_sql
from almanac.sources import schemas as S
from tests.compare import assert_same_rows

LINE = ["file_id", "line_no"]


def archive(small_dir: str, root, lines: pa.Table, deliveries: pa.Table | None = None) -> str:
    """The small archive with only some of its landed lines and deliveries."""
    os.makedirs(root, exist_ok=True)
    pq.write_table(pq.read_table(f"{small_dir}/layouts.parquet"), f"{root}/layouts.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/deliveries.parquet") if deliveries is None else deliveries, f"{root}/deliveries.parquet")
    pq.write_table(lines, f"{root}/obs_lines.parquet")
    return str(root)


@pytest.fixture(scope="module")
def stages(tmp_path_factory):
    """An archive that grows: first without every third file and without late lines, then whole."""
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines, deliveries = (pq.read_table(f"{small_dir}/{n}.parquet") for n in ("obs_lines", "deliveries"))
    third = lambda ids: pc.equal(pc.subtract(ids, pc.multiply(pc.divide(ids, 3), 3)), 0)
    early = lines.filter(pc.and_(pc.invert(third(lines["file_id"])), pc.less(lines["line_no"], 40)))
    root = tmp_path_factory.mktemp("grows")
    first = archive(small_dir, root / "first", early, deliveries.filter(pc.invert(third(deliveries["file_id"]))))
    return first, archive(small_dir, root / "whole", lines)


def test_ingest_adds_late_files_and_late_lines_once(spark, stages, tmp_path):
    name, location = f"{S.DATABASE}.ingest_test", str(tmp_path / "t")
    first, whole = stages
    assert incremental.ingest(spark, first, location, name) > 0
    assert_same_rows(spark.table(name), first, load_sql.LOAD_TEMPERATURE, key=LINE)
    assert incremental.ingest(spark, whole, location, name) > 0
    assert_same_rows(spark.table(name), whole, load_sql.LOAD_TEMPERATURE, key=LINE)
    # a session whose catalog has lost the table finds the rows at its location
    spark.sql(f"DROP TABLE {name}")
    assert incremental.ingest(spark, whole, location, name) == 0
    assert_same_rows(spark.table(name), whole, load_sql.LOAD_TEMPERATURE, key=LINE)


def test_ingest_completes_an_append_that_stopped_half_way(spark, stages, tmp_path):
    name = f"{S.DATABASE}.half_test"
    incremental.catalog.create_external_table(spark, name, S.table_schema("temperature"), str(tmp_path / "t"))
    rows = incremental.kept_rows(incremental.Inputs.read(spark, stages[1]), "temperature")
    rows.where("line_no % 2 = 0").select(*spark.table(name).columns).write.insertInto(name)
    incremental.ingest(spark, stages[1], None, name)
    assert_same_rows(spark.table(name), stages[1], load_sql.LOAD_TEMPERATURE, key=LINE)


def test_resumable_load_after_stop(spark, small_dir, tmp_path):
    location = str(tmp_path / "r")
    partial = incremental.resumable_load(spark, small_dir, location, max_batches=2)
    assert incremental.commits(spark, location).select("batch").distinct().count() == 2 and partial.count() > 0
    final = incremental.resumable_load(spark, small_dir, location)
    assert_same_rows(final, small_dir, load_sql.LOAD_TEMPERATURE, key=LINE)
    # rerunning after completion changes nothing
    assert incremental.resumable_load(spark, small_dir, location).count() == final.count()


def test_the_lines_of_a_batch_are_staged_in_files_for_many_tasks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "STAGED_LINES_PER_FILE", 100)
    final = incremental.resumable_load(spark, small_dir, str(tmp_path / "r"), max_batches=1)
    staged = list((tmp_path / "r").glob("staged/*/batch=*/*.parquet"))
    assert final.count() > 0 and max(pq.read_metadata(f).num_rows for f in staged) <= 100


def test_resumable_load_takes_files_and_lines_added_to_committed_months(spark, stages, tmp_path):
    location = str(tmp_path / "r")
    incremental.resumable_load(spark, stages[0], location)
    final = incremental.resumable_load(spark, stages[1], location)
    assert_same_rows(final, stages[1], load_sql.LOAD_TEMPERATURE, key=LINE)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merges_from_two_folders_equal_one_merge(spark, small_dir, tmp_path, order):
    lines = pq.read_table(f"{small_dir}/obs_lines.parquet")
    odd = pc.equal(pc.bit_wise_and(lines["file_id"], 1), 1)
    roots = [archive(small_dir, tmp_path / "a", lines.filter(odd)), archive(small_dir, tmp_path / "b", lines.filter(pc.invert(odd)))]
    name = f"{S.DATABASE}.merged_{order[0]}{os.getpid()}"
    for i in order:
        merged = current.upsert_revisions(spark, roots[i], "temperature", name)
    assert_same_rows(merged, small_dir, climate_sql.UPSERT_TEMPERATURE_REVISIONS, key=["site_id", "year", "month", "day"])
    # a session without the catalog entry goes on from the last version
    spark.sql(f"DROP VIEW {name}")
    merged = current.upsert_revisions(spark, roots[0], "temperature", name)
    assert_same_rows(merged, small_dir, climate_sql.UPSERT_TEMPERATURE_REVISIONS, key=["site_id", "year", "month", "day"])
