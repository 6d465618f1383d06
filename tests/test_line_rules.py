"""Line rules on small rows built here: one line per layout, edge cases,
the keyed-cleansing operators and whitespace properties.

All lines and values below are made up for the tests.
"""

from __future__ import annotations

import os
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.functions import lines as L
from almanac.operators import conform
from almanac.plans import text_load
from almanac.sources import schemas as S
from almanac.sources import tables


@pytest.fixture(scope="module")
def layouts(spark, small_dir):
    return tables.read_layouts(spark, small_dir).cache()


def _parse(spark, layouts, family, rows, typed=True):
    lines = spark.createDataFrame(rows, "k int, layout string, value string")
    out = text_load.parse_text_lines(lines, layouts, family, ids=["k"], typed=typed)
    return {r["k"]: r.asDict() for r in out.collect()}


ONE_LINE_PER_LAYOUT = [
    ("temperature_1756_1858", "1790 3 4 -1.1 2.2 0.3", {"morning_temperature_observation_in_deg_C": -1.1, "noon_temperature_observation_in_deg_C": 2.2, "evening_temperature_observation_in_deg_C": 0.3, "day_max_temperature_in_deg_c": None}),
    ("temperature_1859_1960", "1900 3 4 -1.1 2.2 0.3 4.4 -5.5", {"day_max_temperature_in_deg_c": 4.4, "day_min_temperature_in_deg_c": -5.5, "day_estimated_temperature_mean_in_deg_c": None}),
    ("temperature_1961_2012", "1980 3 4 -1.1 2.2 0.3 4.4 -5.5 0.6", {"day_estimated_temperature_mean_in_deg_c": 0.6, "weather_station_type": None}),
    ("temperature_2013_manual", "2015 3 4 -1.1 2.2 0.3 4.4 -5.5 0.6", {"weather_station_type": "manual", "noon_temperature_observation_in_deg_C": 2.2}),
    ("temperature_2013_automatic", "2015 3 4 -1.1 2.2 0.3 4.4 -5.5 0.6", {"weather_station_type": "automatic"}),
    ("pressure_1756_1858", "1790 3 4 25.1 11.0 25.2 12.0 25.3 13.0", {"barometer_obs_morning": 25.1, "barometer_obs_noon": 25.2, "barometer_obs_evening": 25.3, "barometer_temperature_obs_morning": 11.0, "barometer_temperature_obs_evening": 13.0, "barometer_obs_unit": "Swedish inches (29.69 mm)", "barometer_temperature_obs_unit": "degC", "air_pressure_morning": None}),
    ("pressure_1859_1861", "1860 3 4 25.1 11.0 24.7 25.2 12.0 24.8 25.3 13.0 24.9", {"barometer_obs_evening": 25.3, "barometer_temperature_obs_evening": 13.0, "air_pressure_reduced_to_0_degC_morning": 24.7, "air_pressure_reduced_to_0_degC_evening": 24.9}),
    ("pressure_1862_1937", "1900 3 4 751.1 752.2 753.3", {"air_pressure_morning": 751.1, "air_pressure_evening": 753.3, "air_pressure_unit": "mm Hg", "barometer_obs_unit": None}),
    ("pressure_1938_1960", "1950 3 4 1001.1 1002.2 1003.3", {"air_pressure_noon": 1002.2, "air_pressure_unit": "hPa"}),
    ("pressure_1961_2012", "1980 3 4 1001.1 1002.2 1003.3", {"air_pressure_unit": "hPa", "weather_station_type": None}),
    ("pressure_2013_manual", "2015 3 4 1001.1 1002.2 1003.3", {"weather_station_type": "manual"}),
    ("pressure_2013_automatic", "2015 3 4 1001.1 1002.2 1003.3", {"weather_station_type": "automatic"}),
]


@pytest.mark.parametrize("layout,line,expected", ONE_LINE_PER_LAYOUT, ids=[c[0] for c in ONE_LINE_PER_LAYOUT])
def test_each_layout_binds_each_position(spark, layouts, layout, line, expected):
    family = layout.split("_")[0]
    row = _parse(spark, layouts, family, [(1, layout, line)])[1]
    assert row["_outcome"] == "kept"
    assert (row["year"], row["month"], row["day"]) == (int(line.split()[0]), 3, 4)
    for column, value in expected.items():
        assert row[column] == value, column


EDGE_CASES = [
    (1, "\t 1790  3\t4 1.0 2.0 3.0 ", "kept", {"morning_temperature_observation_in_deg_C": 1.0, "evening_temperature_observation_in_deg_C": 3.0}),
    (2, "1790 3 4 NaN NaN NaN", "kept", {"noon_temperature_observation_in_deg_C": None}),
    (3, "1790 3 4 1.0 2.0 3.0 99", "kept", {"evening_temperature_observation_in_deg_C": 3.0}),
    (4, "1790 3 4 x 2.0 3.0", "kept", {"morning_temperature_observation_in_deg_C": None}),
    (5, "1790 03 04 1.0 2.0 3.0", "kept", {"month": 3, "day": 4}),
    (6, "1790 2 30 1.0 2.0 3.0", "kept", {"day": 30}),
    (7, None, "blank_line", {}),
    (8, "", "blank_line", {}),
    (9, "   ", "blank_line", {}),
    (10, "1790 3 1.0 2.0 3.0", "short_line", {}),
    (11, "1790 NaN 4 1.0 2.0 3.0", "missing_key", {}),
    (12, "17x6 3 4 1.0 2.0 3.0", "bad_key", {}),
    (13, "1790\u00a03 4 1.0 2.0 3.0 4.0", "bad_key", {}),  # a no-break space stays inside the first token
    (14, "1790 3 4 -- 9.9.9 -999.9", "kept", {"morning_temperature_observation_in_deg_C": None, "noon_temperature_observation_in_deg_C": None, "evening_temperature_observation_in_deg_C": -999.9}),
    (15, "１７９０ 3 4 1.0 2.0 3.0", "bad_key", {}),
    (16, "1790 3 4 1.0 2.0 3.0\r", "kept", {"evening_temperature_observation_in_deg_C": 3.0}),
    (17, "\x0b1790 3 4 +1.5 .5 5.", "kept", {"morning_temperature_observation_in_deg_C": 1.5, "noon_temperature_observation_in_deg_C": 0.5, "evening_temperature_observation_in_deg_C": 5.0}),
    (18, "1790 3 4 1e5 Infinity 1.5d", "kept", {"morning_temperature_observation_in_deg_C": None, "noon_temperature_observation_in_deg_C": None, "evening_temperature_observation_in_deg_C": None}),
]


def test_edge_cases(spark, layouts):
    rows = [(k, "temperature_1756_1858", v) for k, v, _, _ in EDGE_CASES] + [(99, "temperature_1756_1858", "1790 3 4 1.0 2.0 3.0")] * 2
    got = _parse(spark, layouts, "temperature", rows)
    for k, _, outcome, values in EDGE_CASES:
        assert got[k]["_outcome"] == outcome, (k, got[k]["_outcome"])
        for column, value in values.items():
            assert got[k][column] == value, (k, column)
    text = _parse(spark, layouts, "temperature", rows, typed=False)
    assert text[4]["morning_temperature_observation_in_deg_C"] == "x"
    assert text[5]["month"] == "03"
    assert text[1]["day_max_temperature_in_deg_c"] == "NaN"
    assert text[1]["weather_station_type"] == "NaN"


def test_duplicate_valid_lines_are_both_kept(spark, layouts):
    lines = spark.createDataFrame([(1, "temperature_1756_1858", "1790 3 4 1.0 2.0 3.0")] * 2, "k int, layout string, value string")
    rows = text_load.kept_text_rows(lines, layouts, "temperature", ids=["k"])
    assert rows.count() == 2


def test_unknown_layout_is_never_kept(spark, layouts):
    got = _parse(spark, layouts, "temperature", [(1, "temperature_1756_1859", "1790 3 4 1.0 2.0 3.0"), (2, None, "1790 3 4 1.0 2.0 3.0")])
    assert {got[1]["_outcome"], got[2]["_outcome"]} == {"unknown_layout"}


def test_twenty_lines_in_seventeen_out(spark, layouts):
    # twenty made-up manual-station days of 2013; three have 'NaN' as month, day or year
    lines = []
    for d in range(1, 21):
        year, month, day = "2013", "1", str(d)
        if d == 10:
            month = "NaN"
        if d == 15:
            day = "NaN"
        if d == 18:
            year = "NaN"
        lines.append((d, "temperature_2013_manual", f"{year}  {month}  {day}  -1.{d % 10}  0.{d % 7}  -2.{d % 5}  1.{d % 3}  -3.{d % 9}  -0.{d % 4}"))
    got = _parse(spark, layouts, "temperature", lines)
    assert len(got) == 20
    assert sum(r["_outcome"] == "kept" for r in got.values()) == 17


def test_keyed_cleansing_operators(spark):
    rows = []
    i = 0
    for column in ("year", "month", "day", "reading"):
        for bad in (None, "", "NaN"):
            values = {"year": "1790", "month": "3", "day": "4", "reading": "1.0"}
            values[column] = bad
            i += 1
            rows.append((i, values["year"], values["month"], values["day"], values["reading"]))
    df = spark.createDataFrame(rows, "k int, year string, month string, day string, reading string")
    assert conform.require_keys(df, S.KEYS).count() == 3
    nulled = conform.empty_to_null(df, S.KEYS)
    assert nulled.where(F.col("year").isNull()).count() == 2
    assert conform.drop_null_rows(nulled, S.KEYS).count() == 12 - 6


def test_shaping_operators(spark):
    df = spark.createDataFrame([("1790", "1.0")], "year string, a string")
    schema = S.table_schema("temperature", typed=False)
    padded = conform.pad_columns(conform.tag_station(df, None), schema, "NaN")
    assert padded.columns[:3] == ["year", "a", S.STATION]
    ordered = conform.order_columns(padded.drop("a"), schema)
    assert ordered.columns == schema.names
    with pytest.raises(ValueError):
        conform.order_columns(df, schema)
    tagged = conform.tag_units(df, {"air_pressure_unit": "hPa"}).collect()[0]
    assert tagged["air_pressure_unit"] == "hPa"


WHITESPACE = " \t\r\n\x0b\x0c"
TOKEN = st.text(alphabet=string.ascii_letters + string.digits + ".-+ ", min_size=1, max_size=6)


@settings(max_examples=30, deadline=None)
@given(tokens=st.lists(TOKEN, min_size=1, max_size=8), gaps=st.lists(st.text(alphabet=WHITESPACE, min_size=1, max_size=3), min_size=9, max_size=9),
       edges=st.tuples(st.text(alphabet=WHITESPACE + "\x00\x01", max_size=3), st.text(alphabet=WHITESPACE + "\x1f", max_size=3)))
def test_extra_whitespace_changes_no_token(spark, tokens, gaps, edges):
    line = edges[0] + "".join(t + g for t, g in zip(tokens, gaps))[: -len(gaps[len(tokens) - 1])] + edges[1]
    df = spark.createDataFrame([(line,)], "value string")
    got = df.select(L.split_tokens(L.trim_line(F.col("value"))).alias("t")).collect()[0]["t"]
    assert got == tokens


def test_source_order_changes_nothing(spark, layouts):
    rows = [(k, "temperature_1756_1858", f"1790 3 {k} 1.{k} 2.0 3.0") for k in range(1, 9)]
    first = _parse(spark, layouts, "temperature", rows)
    second = _parse(spark, layouts, "temperature", list(reversed(rows)))
    assert first == second


def test_odd_tables_load(spark):
    odd = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), "testdata", "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from almanac.plans import load
    from tests.compare import assert_same_rows
    from almanac.plans import load_sql

    inputs = load.Inputs.read(spark, odd)
    assert_same_rows(load.kept_rows(inputs, "temperature"), odd, load_sql.LOAD_TEMPERATURE, key=["file_id", "line_no"])
    assert_same_rows(load.kept_rows(inputs, "pressure"), odd, load_sql.LOAD_PRESSURE, key=["file_id", "line_no"])
