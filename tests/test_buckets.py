"""Bucketed tables: a change writes the buckets it touches, and shows as a whole or not at all."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from almanac.session import ensure_checkpoint_dir
from almanac.sources import catalog
from almanac.sources.buckets import BucketedTable, ChangedMeanwhile

SCHEMA = T.StructType().add("site", "long").add("year", "integer").add("value", "double").add("at", "integer")
KEY = ["site", "year"]


@pytest.fixture
def table(spark, tmp_path, request):
    ensure_checkpoint_dir(spark)
    name = f"weather_analysis_db.buckets_{request.node.name}"
    yield BucketedTable(spark, name, SCHEMA, ("site",), str(tmp_path / "t"))
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_merge_writes_only_the_buckets_it_changes(spark, table):
    first = [(s, y, float(s), 1) for s in range(1, 60) for y in (2000, None)]
    table.upsert(spark.createDataFrame(first, SCHEMA), KEY, ["at"])
    version, before = table.last()
    changed = [(5, None, -1.0, 2), (5, 2000, -2.0, 0), (9, 2000, 9.0, 1)]  # newer, older and the same age
    table.upsert(spark.createDataFrame(changed, SCHEMA), KEY, ["at"])
    number, after = table.last()
    assert number == version + 1 and sum(a != b for a, b in zip(before, after)) == 1 and len(before) == len(after)
    want = sorted([r for r in first if r[:2] != (5, None)] + [changed[0]], key=repr)
    assert _rows(table.read()) == want == _rows(spark.table(table.name))
    table.upsert(spark.createDataFrame(changed, SCHEMA), KEY, ["at"])
    assert table.last() == (number, after)


def test_a_stopped_change_leaves_the_last_version(spark, table, monkeypatch):
    table.upsert(spark.createDataFrame([(1, 1, 1.0, 1), (2, 2, 2.0, 1)], SCHEMA), KEY, ["at"])
    before = _rows(table.read())

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # after the data are written, before the manifest is
        patch.setattr(spark, "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            table.write(spark.range(1).selectExpr("1L site", "1 year", "9D value", "9 at"), [0], 1)
    assert len(os.listdir(os.path.join(table.location, "data"))) == 2
    assert _rows(table.read()) == before == _rows(spark.table(table.name))
    with pytest.raises(ChangedMeanwhile):
        table.write(table.read(), [0], since=0)


def test_empty_tables(spark, table):
    assert table.last() == (0, []) and table.read().isEmpty()
    table.upsert(spark.createDataFrame([], SCHEMA), KEY, ["at"])
    assert table.read().isEmpty() and spark.table(table.name).isEmpty() and spark.table(table.name).columns == SCHEMA.names


def test_a_published_table_is_switched_in_one_step(spark):
    name, schema = "weather_analysis_db.switched", T.StructType.fromDDL("n long, year int, month int")
    seen = set()
    for size in (3, 5):
        catalog.publish(spark.range(size).selectExpr("id n", "2000 year", "cast(id as int) month"), name, schema)
        seen.add(catalog.table_location(spark, name))
        assert spark.table(name).count() == size
    text = T.StructType.fromDDL("n string, year int, month int")  # other columns: declared anew
    catalog.publish(spark.range(2).selectExpr("'x' n", "1 year", "1 month"), name, text)
    assert len(seen) == 2 and [f.dataType.typeName() for f in spark.table(name).schema] == ["string", "integer", "integer"]
    spark.sql(f"DROP TABLE {name}")
