"""Loads compared with reference SQL, plus the sink behaviour of a full load."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from almanac.functions import lines as L
from almanac.operators import audit, daily
from almanac.plans import load, load_sql, text_load
from almanac.sources import schemas as S
from tests.compare import assert_same_rows, duckdb_rows, shuffles


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (load.load_temperature, load_sql.LOAD_TEMPERATURE, ["file_id", "line_no"]),
        (load.load_pressure, load_sql.LOAD_PRESSURE, ["file_id", "line_no"]),
        (load.load_temperature_text, load_sql.LOAD_TEMPERATURE_TEXT, ["file_id", "line_no"]),
        (load.load_pressure_text, load_sql.LOAD_PRESSURE_TEXT, ["file_id", "line_no"]),
    ],
)
def test_load_matches_reference(spark, small_dir, tmp_path, fn, sql, key):
    out = fn(spark, small_dir, location=str(tmp_path / "table"))
    assert_same_rows(out, small_dir, sql, key=key)


def test_load_all_report(spark, small_dir, tmp_path):
    report = load.load_all(spark, small_dir, str(tmp_path / "t"), str(tmp_path / "p"))
    assert_same_rows(report, small_dir, load_sql.LOAD_ALL_REPORT, key=["table_name"])


def test_typed_and_text_forms_have_the_same_rows(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    typed = load.kept_rows(inputs, "temperature").select("file_id", "line_no")
    text = load.kept_rows(inputs, "temperature", typed=False).select("file_id", "line_no")
    assert typed.exceptAll(text).count() == 0 and text.exceptAll(typed).count() == 0


def test_loads_of_both_forms_at_once_keep_their_own_rows(spark, small_dir):
    forms = {load.load_pressure: load_sql.LOAD_PRESSURE, load.load_pressure_text: load_sql.LOAD_PRESSURE_TEXT}
    with ThreadPoolExecutor(4) as pool:
        loads = [(pool.submit(form, spark, small_dir), sql) for form, sql in [*forms.items()] * 2]
        for loaded, sql in loads:
            assert_same_rows(loaded.result(), small_dir, sql)
    # the table is one of them, its columns and files from the same load
    table = spark.table(S.PRESSURE_TABLE)
    typed = dict(table.dtypes)["day"] == "int"
    assert_same_rows(table, small_dir, load_sql.LOAD_PRESSURE if typed else load_sql.LOAD_PRESSURE_TEXT)


def test_rerun_is_idempotent_and_table_is_external(spark, small_dir, tmp_path):
    location = str(tmp_path / "temp")
    first = load.load_family(spark, small_dir, "temperature", location).collect()
    second = load.load_family(spark, small_dir, "temperature", location).collect()
    assert first == second
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {S.TEMPERATURE_TABLE}").collect()
    kinds = {r["col_name"]: r["data_type"] for r in detail}
    assert kinds.get("Type") == "EXTERNAL"
    assert kinds.get("Location", "").rstrip("/").endswith("temp")
    assert any(name.startswith("year=") for name in os.listdir(location))


def test_full_reload_removes_stale_partitions(spark, small_dir, tmp_path):
    location = str(tmp_path / "temp")
    load.load_family(spark, small_dir, "temperature", location)
    stale = os.path.join(location, "year=1111", "month=1")
    os.makedirs(stale)
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        load.load_family(spark, small_dir, "temperature", location)
        assert not os.path.exists(os.path.join(location, "year=1111"))
        os.makedirs(stale, exist_ok=True)
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_strict_load_refuses_and_keeps_old_table(spark, small_dir, tmp_path):
    location = str(tmp_path / "temp")
    load.load_family(spark, small_dir, "temperature", location)
    before = spark.table(S.TEMPERATURE_TABLE).count()
    with pytest.raises(load.MalformedLinesError):
        load.load_family(spark, small_dir, "temperature", location, on_malformed="fail")
    assert spark.table(S.TEMPERATURE_TABLE).count() == before
    fatal = load.strict_load_temperature(spark, small_dir, location)
    assert_same_rows(fatal, small_dir, load_sql.STRICT_LOAD_TEMPERATURE, key=["file_id", "line_no"])


def test_fatal_lines_are_tokenized_once_and_no_others_are_shuffled(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    twice = load.Inputs(inputs.obs_lines.union(inputs.obs_lines), inputs.deliveries, inputs.layouts)
    assert ["reason" in keys for keys in shuffles(load.fatal_lines(twice, "temperature"))] == [True]
    plan = load.fatal_lines(inputs, "temperature")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1
    assert_same_rows(load.fatal_lines(twice, "temperature"), small_dir, load_sql.STRICT_LOAD_TEMPERATURE)


def test_fatal_lines_of_odd_texts(spark, small_dir, tmp_path):
    root = str(tmp_path / "archive")
    (file, site), *_ = _files_of_family(small_dir, "temperature")
    # made-up landed lines: no text, only white space, too short, a bad year, a missing day, a usable line
    values = [None, " \t ", "1790 3", "17x0 3 4" + " 1.0" * 9, "1790 3 NaN" + " 1.0" * 9, "1790 3 4" + " 1.0" * 9]
    _write_archive(root, small_dir, [(file, site, v) for v in values] + [(None, site, ""), (-1, site, "")])
    found = load.fatal_lines(load.Inputs.read(spark, root), "temperature").orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in found] == [(1, L.BLANK_LINE), (2, L.BLANK_LINE), (3, L.SHORT_LINE), (4, L.BAD_KEY)]


def test_location_overlapping_input_is_refused(spark, small_dir):
    with pytest.raises(ValueError):
        load.load_family(spark, small_dir, "temperature", os.path.join(small_dir, "out"))


def test_unknown_on_malformed_mode(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        load.load_family(spark, small_dir, "temperature", str(tmp_path / "x"), on_malformed="skip")


def test_plan_has_no_python_and_one_scan(spark, small_dir):
    rows = load.family_rows(load.Inputs.read(spark, small_dir), "temperature")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("obs_lines" in line for line in scans) == 1


def test_reject_counts_add_up(spark, small_dir):
    cols, rows = duckdb_rows(
        small_dir,
        f"WITH {load_sql.CLASSIFIED_LINES_CTE} SELECT outcome, count(*) FROM classified "
        "WHERE family = 'temperature' GROUP BY 1",
    )
    expected = dict(rows)
    got = {
        r["_outcome"]: r["count"]
        for r in load.family_rows(load.Inputs.read(spark, small_dir), "temperature")
        .groupBy("_outcome")
        .count()
        .collect()
    }
    assert got == expected


def test_era_readers(spark, small_dir):
    assert_same_rows(load.read_temperature_era(spark, small_dir), small_dir, load_sql.READ_TEMPERATURE_ERA, key=["file_id", "line_no"])
    assert_same_rows(load.read_pressure_era(spark, small_dir), small_dir, load_sql.READ_PRESSURE_ERA, key=["file_id", "line_no"])
    with pytest.raises(KeyError):
        load.read_era(spark, small_dir, "temperature_1500_1600")


def test_union_of_eras_is_the_load(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    eras = [r["layout"] for r in inputs.layouts.where("family = 'temperature'").collect()]
    union = None
    for name in eras:
        part = load.read_era(spark, small_dir, name)
        union = part if union is None else union.unionByName(part)
    full = load.kept_rows(inputs, "temperature")
    assert union.exceptAll(full).count() == 0 and full.exceptAll(union).count() == 0


def _write_archive(root, small_dir, lines):
    """A small archive: the real deliveries and layouts, and made-up landed lines."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    import shutil
    import datetime as dt

    os.makedirs(root, exist_ok=True)
    for name in ("deliveries", "layouts"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    when = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "file_id": pa.array([f for f, _, _ in lines], pa.int64()),
            "site_id": pa.array([s for _, s, _ in lines], pa.int64()),
            "line_no": pa.array(list(range(1, len(lines) + 1)), pa.int32()),
            "value": pa.array([v for _, _, v in lines], pa.string()),
            "received_at": pa.array([when] * len(lines), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(root, "obs_lines.parquet"))


def _files_of_family(small_dir, family, width=None):
    narrow = f" AND l.width = {width}" if width else ""
    _, rows = duckdb_rows(
        small_dir,
        "SELECT d.file_id, d.site_id FROM deliveries d JOIN layouts l ON d.layout = l.layout "
        f"WHERE l.family = '{family}'{narrow} ORDER BY 1 LIMIT 2",
    )
    return rows


def test_every_line_rejected_gives_empty_table_and_counts(spark, small_dir, tmp_path):
    root = str(tmp_path / "archive")
    # made-up landed lines, all blank or short
    lines = [(f, s, v) for f, s in _files_of_family(small_dir, "temperature") for v in ("", "   ", "1790 3 4")]
    _write_archive(root, small_dir, lines)
    report = load.load_family(spark, root, "temperature", str(tmp_path / "t")).collect()[0]
    assert (report["rows_read"], report["rows_rejected"], report["rows_kept"], report["rows_written"]) == (6, 6, 0, 0)
    assert report["ok"]
    table = spark.table(S.TEMPERATURE_TABLE)
    assert table.count() == 0 and table.columns == S.table_columns("temperature")


def test_load_all_tries_both_then_raises(spark, small_dir, tmp_path):
    root = str(tmp_path / "archive")
    lines = [(f, s, "1900 3 4 751.1 752.2 753.3") for f, s in _files_of_family(small_dir, "pressure", width=6)]
    _write_archive(root, small_dir, lines)
    # the temperature location overlaps the input folder, so that load fails before writing
    with pytest.raises(ValueError):
        load.load_all(spark, root, os.path.join(root, "inside"), str(tmp_path / "p"))
    assert spark.table(S.PRESSURE_TABLE).count() == len(lines)
    report = load.load_all(spark, root, os.path.join(root, "inside"), str(tmp_path / "p"), raise_on_failure=False)
    oks = {r["table_name"]: r["ok"] for r in report.collect()}
    assert oks == {S.TEMPERATURE_TABLE: False, S.PRESSURE_TABLE: True}


def test_reconcile_flags_a_table_that_lost_rows(spark, small_dir, tmp_path):
    load.load_all(spark, small_dir, str(tmp_path / "t"), str(tmp_path / "p"))
    assert all(r["ok"] for r in load.reconcile_load_counts(spark, small_dir).collect())
    first = spark.table(S.PRESSURE_TABLE).select("year", "month").orderBy("year", "month").first()
    spark.sql(
        f"INSERT OVERWRITE TABLE {S.PRESSURE_TABLE} PARTITION (year={first['year']}, month={first['month']}) SELECT "
        + ", ".join("NULL" for _ in range(len(S.table_columns("pressure")) - 2))
        + " WHERE false"
    )
    spark.catalog.refreshTable(S.PRESSURE_TABLE)
    with pytest.raises(audit.IntegrityError):
        load.reconcile_load_counts(spark, small_dir)
    report = load.reconcile_load_counts(spark, small_dir, raise_on_mismatch=False).collect()
    assert not {r["table_name"]: r["ok"] for r in report}[S.PRESSURE_TABLE]


def test_text_sources_need_known_layouts_and_paths():
    with pytest.raises(KeyError):
        text_load.check_paths({"temperature_1500_1600": "/x"}, ["temperature_1756_1858"])
    with pytest.raises(ValueError):
        text_load.check_paths({"temperature_1756_1858": ""}, ["temperature_1756_1858"])
    with pytest.raises(ValueError):
        text_load.check_paths({}, ["temperature_1756_1858"])


def test_refused_files_are_listed(spark, tmp_path):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # the smallest size with a misspelt layout
    load.list_refused_files(spark, load.Inputs.read(spark, mid_dir), "temperature")
    listed = spark.table(load.refused_table("temperature"))
    _, expected = duckdb_rows(
        mid_dir, "SELECT count(*) FROM deliveries d LEFT JOIN layouts l ON d.layout = l.layout WHERE l.layout IS NULL"
    )
    assert listed.count() == expected[0][0] > 0


def test_loads_that_run_at_once_do_not_disturb_each_other(spark, small_dir):
    with ThreadPoolExecutor(2) as pool:
        temperature, pressure = pool.map(lambda job: job(spark, small_dir), [load.load_temperature, load.load_pressure])
    assert_same_rows(temperature, small_dir, load_sql.LOAD_TEMPERATURE, key=["file_id", "line_no"])
    assert_same_rows(pressure, small_dir, load_sql.LOAD_PRESSURE, key=["file_id", "line_no"])


def test_text_files_load_into_a_partitioned_table(spark, small_dir, tmp_path):
    """Twenty made-up lines, three of them without a usable day."""
    good = [f"1990 1 {day} -1.5 2.0 NaN 3.1 -2.0 0.4" for day in range(1, 18)]
    (tmp_path / "lines.txt").write_text("\n".join([*good, "", "NaN 1 2 1 1 1 1 1 1", "19x0 1 2 1 1 1 1 1 1"]) + "\n")
    layouts = spark.read.parquet(f"{small_dir}/layouts.parquet")
    (tmp_path / "none.txt").write_text("")
    eras = [r.layout for r in layouts.where("family = 'temperature'").collect()]
    paths = {era: str(tmp_path / ("lines.txt" if era == "temperature_1961_2012" else "none.txt")) for era in eras}
    name = "weather_analysis_db.text_test"
    report = text_load.load_text(spark, paths, layouts, "temperature", name).first()
    assert (report.rows_read, report.rows_kept, report.rows_written) == (20, 17, 17)
    rows = spark.table(name).orderBy("day").collect()
    assert [r.day for r in rows] == list(range(1, 18)) and rows[0].evening_temperature_observation_in_deg_C is None
    with pytest.raises(KeyError):
        text_load.load_text(spark, {"temperature_1790": "nowhere"}, layouts, "temperature", name)


def test_a_line_terminator_in_a_key_and_huge_values_abort_nothing(spark):
    tokens = spark.createDataFrame([("1790\u0085",), ("1790",), ("17900",)], "t string")
    assert [r[0] for r in tokens.select(L.is_key_token(F.col("t"))).collect()] == [False, True, False]
    assert [r[0] for r in tokens.select(L.key_int(F.col("t"))).collect()] == [None, 1790, None]
    values = spark.createDataFrame([(1e30,), (2.0,), (4.0,), (None,)], "v double")
    assert values.agg(daily.mean(F.col("v"))).first()[0] == 3.0


def test_a_load_shuffles_rows_once_and_drops_copies_in_their_month(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    twice = load.Inputs(inputs.obs_lines.unionByName(inputs.obs_lines), inputs.deliveries, inputs.layouts)
    for typed in (True, False):
        rows = load.rows_by_month(twice, "temperature", typed)
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        once = load.family_rows(inputs, "temperature", typed)
        assert rows.count() == once.count() and rows.exceptAll(once).isEmpty()


def test_reconciled_counts_are_not_computed_again_when_read(spark, small_dir, tmp_path):
    load.load_all(spark, small_dir, str(tmp_path / "t"), str(tmp_path / "p"))
    assert "parquet" not in load.reconcile_load_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString().lower()
