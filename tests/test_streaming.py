"""Streaming jobs: final results, and restarts that neither lose nor repeat rows."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from almanac.plans import climate_sql, load_sql
from almanac.streaming import lines as streaming
from almanac.streaming import lines_sql
from tests.compare import assert_same_rows


JOBS = {
    "dedup": (streaming.stream_dedup_landed_lines, lines_sql.STREAM_DEDUP_LANDED_LINES, ["file_id", "line_no"]),
    "load": (streaming.stream_load_lines, load_sql.LOAD_TEMPERATURE, ["file_id", "line_no"]),
    "counts": (streaming.stream_reject_counts, lines_sql.STREAM_REJECT_COUNTS, ["window_start", "family", "outcome"]),
    "current": (streaming.stream_current_upsert, climate_sql.UPSERT_TEMPERATURE_REVISIONS, ["site_id", "year", "month", "day"]),
    "completion": (streaming.stream_file_completion, lines_sql.STREAM_FILE_COMPLETION, ["file_id"]),
}


@pytest.mark.parametrize("job", JOBS)
def test_old_lines_that_arrive_after_new_ones_are_not_lost(spark, small_dir, tmp_path, job):
    run, sql, key = JOBS[job]
    root = str(tmp_path / "in")
    later, earlier = _split_input(small_dir, root, 2, newest_first=True)
    os.rename(later + ".pending", later)
    run(spark, root, out_dir=str(tmp_path / "job"))
    os.rename(earlier + ".pending", earlier)
    out = run(spark, root, out_dir=str(tmp_path / "job"))
    assert_same_rows(out, small_dir, sql, key=key)


def _split_input(small_dir: str, root: str, parts: int, newest_first: bool = False) -> list[str]:
    """Copy the small tables to ``root``, with obs_lines split into ``parts`` files."""
    os.makedirs(os.path.join(root, "obs_lines.parquet"))
    for name in ("deliveries", "layouts"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(os.path.join(small_dir, "obs_lines.parquet"))
    if newest_first:
        table = table.sort_by([("received_at", "descending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(root, "obs_lines.parquet", f"part-{i}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path + ".pending")
    return paths


def test_restart_continues_without_loss_or_repeat(spark, small_dir, tmp_path):
    root = str(tmp_path / "in")
    pending = _split_input(small_dir, root, 3)
    out_dir = str(tmp_path / "job")
    os.rename(pending[0] + ".pending", pending[0])
    streaming.stream_load_lines(spark, root, out_dir=out_dir)
    for path in pending[1:]:
        os.rename(path + ".pending", path)
    out = streaming.stream_load_lines(spark, root, out_dir=out_dir)
    assert_same_rows(out, small_dir, load_sql.LOAD_TEMPERATURE, key=["file_id", "line_no"])


def test_later_batches_read_no_stored_lines(spark, small_dir, tmp_path, monkeypatch):
    root, seen = str(tmp_path / "in"), []
    for path in _split_input(small_dir, root, 3):
        os.rename(path + ".pending", path)
    compare = streaming.append_missing
    monkeypatch.setattr(streaming, "append_missing", lambda *args: seen.append(1) or compare(*args))
    out = streaming.stream_load_lines(spark, root, out_dir=str(tmp_path / "job"), files_per_trigger=1)
    assert_same_rows(out, small_dir, load_sql.LOAD_TEMPERATURE, key=["file_id", "line_no"])
    assert len(seen) == 1 and len(os.listdir(tmp_path / "job" / "checkpoint" / "commits")) >= 3


def test_a_month_gets_few_files_however_many_tasks_a_batch_has(spark, small_dir, tmp_path):
    root = str(tmp_path / "in")
    for path in _split_input(small_dir, root, 1):
        os.rename(path + ".pending", path)
    streaming.stream_load_lines(spark, root, out_dir=str(tmp_path / "job"))
    months = list((tmp_path / "job" / "table").glob("year=*/month=*"))
    files = list((tmp_path / "job" / "table").glob("year=*/month=*/*.parquet"))
    assert months and len(files) < 1.5 * len(months)


def test_file_completion_keeps_bits_for_lines_and_counts_copies_once(spark, small_dir, tmp_path):
    root, job = str(tmp_path / "in"), tmp_path / "job"
    for path in _split_input(small_dir, root, 2):
        shutil.copy(path + ".pending", path.replace("part-", "again-"))
        os.rename(path + ".pending", path)
    out = streaming.stream_file_completion(spark, root, out_dir=str(job), files_per_trigger=1)
    assert_same_rows(out, small_dir, lines_sql.STREAM_FILE_COMPLETION, key=["file_id"])
    assert not list(job.glob("**/checkpoint/state"))
    landed = pq.read_table(os.path.join(root, "obs_lines.parquet")).num_rows
    assert spark.read.parquet(str(next(job.glob("**/landed")))).count() < landed / 10
