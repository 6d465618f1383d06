"""Daily weather, revisions, withdrawals and refused files against reference SQL, and their laws."""

from __future__ import annotations

import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from almanac.plans import current, history, history_sql, load
from almanac.sources import catalog
from almanac.sources import schemas as S
from tests.compare import assert_same_rows, shuffles


def test_refused_files_are_recovered_once(spark, odd_dir):
    for _ in range(2):
        assert_same_rows(history.recover_refused_files(spark, odd_dir), odd_dir, history_sql.RECOVER_REFUSED_FILES)
    inputs = load.Inputs.read(spark, odd_dir)
    before = spark.table(S.PRESSURE_TABLE).count()
    found = history.recover_refused(spark, inputs).agg(F.sum("loaded_rows")).first()[0]
    assert spark.table(S.PRESSURE_TABLE).count() == before
    kept = sum(load.kept_rows(inputs, family).count() for family in S.FAMILIES)
    assert before + spark.table(S.TEMPERATURE_TABLE).count() == kept + found


def _last_files_of_one_site(inputs):
    """Two files of one site and layout that share days, the later one last."""
    rows = current.kept_with_delivery(inputs, "temperature").select("site_id", "file_id", "delivered_at", *S.KEYS).distinct()
    a, b = rows.alias("a"), rows.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("site_id", *S.KEYS)]
    older = F.struct("a.delivered_at", "a.file_id") < F.struct("b.delivered_at", "b.file_id")
    shared = a.join(b, [*same, older]).groupBy("a.file_id", "b.file_id").count().orderBy(F.desc("count"), "a.file_id", "b.file_id")
    return list(shared.first()[:2])


def test_withdrawing_one_by_one_or_together_is_the_same(spark, small_dir):
    inputs = load.Inputs.read(spark, small_dir)
    older, newer = _last_files_of_one_site(inputs)
    ways = {"weather_analysis_db.less_a": [[older, newer, -1]], "weather_analysis_db.less_b": [[newer], [older]], "weather_analysis_db.less_c": [[older], [newer], [newer]]}
    found = {}
    for name, steps in ways.items():
        current.upsert_revisions(spark, small_dir, "temperature", name)
        for step in steps:
            history.withdraw(inputs, spark.createDataFrame([(f,) for f in step], "file_id long"), "temperature", name, "weather_analysis_db.none")
        # a later merge of all deliveries doesn't bring them back
        found[name] = [sorted(map(repr, df.collect())) for df in (spark.table(name), current.upsert_revisions(spark, small_dir, "temperature", name))]
    rest = replace(inputs, deliveries=inputs.deliveries.where(~F.col("file_id").isin(older, newer)))
    want = sorted(map(repr, current.current_of(rest, "temperature").collect()))
    assert want and all(rows == want for pair in found.values() for rows in pair)


@pytest.mark.parametrize("typed", [True, False])
def test_withdrawal_from_a_table_without_file_ids(spark, small_dir, typed):
    inputs = load.Inputs.read(spark, small_dir)
    files = _last_files_of_one_site(inputs)
    body, name = S.body_columns("temperature"), f"weather_analysis_db.loaded_text_{typed}".lower()
    rows = load.kept_rows(inputs, "temperature", typed)
    catalog.publish(rows.select(*body), name, rows.select(*body).schema)
    gone, rest = spark.createDataFrame([(f,) for f in files], "file_id long"), rows.where(~F.col("file_id").isin(files))
    for _ in range(2):
        history.withdraw(inputs, gone, "temperature", "weather_analysis_db.none", name)
        left, want = (sorted(repr(r).replace("=-0.0", "=0.0") for r in df.select(*body).collect()) for df in (spark.table(name), rest))
        assert left == want
    spark.sql(f"DROP TABLE {name}")


def test_revised_days_are_dealt_once(spark, small_dir):
    dealt = [k for k in shuffles(history.delivery_revision_stats(spark, small_dir)) if k != "file_id"]
    assert [k for k in dealt if "year" in k and "delivered_at" not in k] and not [k for k in dealt if "value" in k or "_range" in k]
