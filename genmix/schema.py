"""Column layouts of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Loaded fuel rows: one row per FuelTotal element of a loaded report.
FUEL_OUTPUT = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("output_mwh", T.LongType()),
    T.StructField("output_quality", T.IntegerType()),
])
FUEL_OUTPUT_COLUMNS = [f.name for f in FUEL_OUTPUT.fields]

# The generation table: the parsed record plus fuel class and hour start.
RECORD_COLUMNS = ["day", "hour", "fuel_type", "output_mwh", "output_quality"]
DERIVED_COLUMNS = ["generation_type", "timestamp"]
GENERATION_COLUMNS = RECORD_COLUMNS + DERIVED_COLUMNS
GENERATION = T.StructType(
    [FUEL_OUTPUT[c] for c in RECORD_COLUMNS]
    + [T.StructField("generation_type", T.StringType()),
       T.StructField("timestamp", T.TimestampNTZType())])

# Loaded fuel rows with the derived columns (fact table of the analytics).
FUEL_GENERATION_COLUMNS = FUEL_OUTPUT_COLUMNS + DERIVED_COLUMNS

REPORT_LOG = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("revision", T.IntegerType()),
])

GRID_AREAS = T.StructType([
    T.StructField("area_id", T.LongType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("operator_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("joined_on", T.DateType()),
])

REPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("area_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "fuel_output": FUEL_OUTPUT,
    "report_log": REPORT_LOG,
    "grid_areas": GRID_AREAS,
    "report_files": REPORT_FILES,
}

# Rows loaded from landed XML files, tagged with the file they came from.
LOADED_REPORT_COLUMNS = ["file_id"] + RECORD_COLUMNS

# Keyed readings (current view and merge target).
READING_COLUMNS = ["area_id", "day", "hour", "fuel_type", "output_mwh", "output_quality",
                   "report_id"]
GRAIN = ["area_id", "day", "hour", "fuel_type"]
