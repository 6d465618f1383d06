"""Declared schemas of the raw archive tables and of the published tables.

Every schema is spelled out here once; readers never infer types.  The
published tables keep the column names and order of the historical weather
tables (note the ``deg_C`` / ``deg_c`` spelling difference, which readers of
those tables depend on), with the line identity (``file_id``, ``line_no``,
``site_id``) in front and the partition columns ``year`` and ``month`` last.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

OBS_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("layout", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
    ]
)

LAYOUTS = T.StructType(
    [
        T.StructField("layout", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("first_year", T.IntegerType()),
        T.StructField("last_year", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("station_type", T.StringType()),
        T.StructField("air_pressure_unit", T.StringType()),
        T.StructField("barometer_obs_unit", T.StringType()),
        T.StructField("barometer_temperature_obs_unit", T.StringType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("opened_year", T.IntegerType()),
    ]
)

# ---------------------------------------------------------- published tables

DATABASE = "weather_analysis_db"
TEMPERATURE_TABLE = f"{DATABASE}.air_temperature_data"
PRESSURE_TABLE = f"{DATABASE}.air_pressure_data"

# The line identity carried in front of every published row.
LINE_ID = ["file_id", "line_no", "site_id"]

# Temperature measures, in table order.
TEMPERATURE_MEASURES = [
    "morning_temperature_observation_in_deg_C",
    "noon_temperature_observation_in_deg_C",
    "evening_temperature_observation_in_deg_C",
    "day_max_temperature_in_deg_c",
    "day_min_temperature_in_deg_c",
    "day_estimated_temperature_mean_in_deg_c",
]

# Pressure columns in table order: measures interleaved with their unit labels.
PRESSURE_BODY = [
    "air_pressure_morning",
    "air_pressure_noon",
    "air_pressure_evening",
    "air_pressure_unit",
    "barometer_obs_morning",
    "barometer_obs_noon",
    "barometer_obs_evening",
    "barometer_obs_unit",
    "barometer_temperature_obs_morning",
    "barometer_temperature_obs_noon",
    "barometer_temperature_obs_evening",
    "barometer_temperature_obs_unit",
    "air_pressure_reduced_to_0_degC_morning",
    "air_pressure_reduced_to_0_degC_noon",
    "air_pressure_reduced_to_0_degC_evening",
]

UNIT_LABELS = ["air_pressure_unit", "barometer_obs_unit", "barometer_temperature_obs_unit"]
PRESSURE_MEASURES = [c for c in PRESSURE_BODY if c not in UNIT_LABELS]

STATION = "weather_station_type"
PARTITION_BY = ["year", "month"]
KEYS = ["year", "month", "day"]


def body_columns(family: str) -> list[str]:
    """Columns bound from a line, in table order, without the line identity."""
    body = TEMPERATURE_MEASURES if family == "temperature" else PRESSURE_BODY
    return ["day"] + body + [STATION] + PARTITION_BY


def table_columns(family: str) -> list[str]:
    """Published column order of a family's table."""
    return LINE_ID + body_columns(family)


def measure_columns(family: str) -> list[str]:
    """Measure columns (numbers, not labels) of a family's table."""
    return TEMPERATURE_MEASURES if family == "temperature" else PRESSURE_MEASURES


def label_columns(family: str) -> list[str]:
    """Label columns that come from the layout rather than from the line."""
    return [STATION] if family == "temperature" else UNIT_LABELS + [STATION]


def table_name(family: str) -> str:
    return TEMPERATURE_TABLE if family == "temperature" else PRESSURE_TABLE


def table_schema(family: str, typed: bool = True) -> T.StructType:
    """Schema of a family's published table, typed or in the all-string form."""
    fields = []
    for name in table_columns(family):
        if name in ("file_id", "site_id"):
            dtype = T.LongType()
        elif name == "line_no":
            dtype = T.IntegerType()
        elif not typed:
            dtype = T.StringType()
        elif name in ("day", "year", "month"):
            dtype = T.IntegerType()
        elif name in measure_columns(family):
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


FAMILIES = ("temperature", "pressure")
