"""Column spec of the forecast feed: the one place that names every field.

The FLAT and HISTORY schemas and both projections (document -> FLAT, FLAT -> HISTORY)
are generated from these lists, so a field added here flows through every layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Label written into FLAT.source for every row.
SOURCE_LABEL = "Weather API"

# End date of an open (current) version.
OPEN_END_DATE = "9999-12-31"

# Location members read from the document: (FLAT column, JSON member under "location").
LOCATION_FIELDS = [
    ("country", "country"),
    ("region", "region"),
    ("latitude", "lat"),
    ("longitude", "lon"),
    ("local_time", "localtime"),
    ("localtime_epoch", "localtime_epoch"),
    ("timezone_id", "tz_id"),
]

# Sun and moon members of each forecast day's "astro" object, in FLAT order.
ASTRO_FIELDS = [
    "is_moon_up",
    "is_sun_up",
    "moon_illumination",
    "moon_phase",
    "moonrise",
    "moonset",
    "sunrise",
    "sunset",
]

# Members of each element of a forecast day's "hour" array, in FLAT order.
HOUR_FIELDS = [
    "chance_of_rain",
    "chance_of_snow",
    "cloud",
    "dewpoint_c",
    "dewpoint_f",
    "feelslike_c",
    "feelslike_f",
    "gust_kph",
    "gust_mph",
    "heatindex_c",
    "heatindex_f",
    "humidity",
    "is_day",
    "precip_in",
    "precip_mm",
    "pressure_in",
    "pressure_mb",
    "temp_c",
    "temp_f",
    "time",
    "time_epoch",
    "uv",
    "vis_km",
    "vis_miles",
    "will_it_rain",
    "will_it_snow",
    "wind_degree",
    "wind_dir",
    "wind_kph",
    "wind_mph",
    "windchill_c",
    "windchill_f",
]

LOCATION_COLUMNS = [name for name, _ in LOCATION_FIELDS]

# FLAT: 49 text columns and the write time.
FLAT_TEXT_COLUMNS = ["filename", "source"] + LOCATION_COLUMNS + ASTRO_FIELDS + HOUR_FIELDS
FLAT_COLUMNS = FLAT_TEXT_COLUMNS + ["dw_createts"]

# Fields that stay text in HISTORY; every other non-key attribute becomes decimal(12,2).
TEXT_ATTRIBUTES = {
    "localtime_epoch",
    "timezone_id",
    "moon_phase",
    "moonrise",
    "moonset",
    "sunrise",
    "sunset",
    "time_epoch",
    "wind_dir",
}

# Columns a FLAT row must have to be kept (empty text passes).
REQUIRED_COLUMNS = ["country", "region", "local_time", "time"]

# The 34 FLAT columns cast to decimal(12,2) in HISTORY.
NUMERIC_COLUMNS = [
    c
    for c in ["latitude", "longitude"] + ASTRO_FIELDS + HOUR_FIELDS
    if c not in TEXT_ATTRIBUTES and c != "time"
]

DECIMAL = T.DecimalType(12, 2)

# HISTORY attribute columns in table order (after the four key columns).
HISTORY_ATTRIBUTES = (
    ["latitude", "longitude", "localtime_epoch", "timezone_id"]
    + ASTRO_FIELDS
    + [f for f in HOUR_FIELDS if f != "time"]
)

AUDIT_COLUMNS = [
    "dw_create_ts",
    "dw_last_update_ts",
    "dw_first_effective_dt",
    "dw_last_effective_dt",
    "dw_source_create_nm",
    "dw_logical_delete_ind",
    "dw_current_version_ind",
]

HISTORY_COLUMNS = ["country", "region", "forecast_date", "time"] + HISTORY_ATTRIBUTES + AUDIT_COLUMNS

# Declared (unenforced) key of HISTORY; it omits the hour.
HISTORY_KEY = ["country", "region", "forecast_date", "dw_first_effective_dt", "dw_last_effective_dt"]

# A location is an exact (country, region) pair.
LOCATION_KEY = ["country", "region"]

# HISTORY columns that the table declares NOT NULL.
HISTORY_NOT_NULL = ["country", "region", "forecast_date", "time", "dw_first_effective_dt", "dw_last_effective_dt"]

# Longest file name RAW accepts.
RAW_FILENAME_MAX = 2000


def _history_type(column: str) -> T.DataType:
    if column in ("country", "region", "dw_source_create_nm") or column in TEXT_ATTRIBUTES:
        return T.StringType()
    if column in ("forecast_date", "dw_first_effective_dt", "dw_last_effective_dt"):
        return T.DateType()
    if column in ("time", "dw_create_ts", "dw_last_update_ts"):
        return T.TimestampType()
    if column in ("dw_logical_delete_ind", "dw_current_version_ind"):
        return T.BooleanType()
    return DECIMAL


RAW_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("src_json", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

FLAT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLAT_TEXT_COLUMNS]
    + [T.StructField("dw_createts", T.TimestampType())]
)

HISTORY_SCHEMA = T.StructType([T.StructField(c, _history_type(c)) for c in HISTORY_COLUMNS])

# RAW rows as the loader writes them: with each document's position in its file.
RAW_LOADED_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("doc_index", T.IntegerType()),
        T.StructField("src_json", T.StringType()),
        T.StructField("created_ts", T.TimestampType()),
    ]
)

# Files rejected by a load, with the reason.
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Files that an ingest has judged, whatever came of it.
HANDLED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_ts", T.TimestampType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)

# RAW documents that give HISTORY no row, with the reason.
LOST_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("doc_index", T.IntegerType()),
        T.StructField("created_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Values that kept a file out of HISTORY, with how many rows have them.
QUARANTINED_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("filename", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
