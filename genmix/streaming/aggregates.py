"""Live aggregates over loaded fuel rows as they arrive.

Each takes a streaming DataFrame of fuel rows and returns the streaming
aggregate; ``sinks.publish_each_batch`` keeps it published. No watermark is
set: late rows of any age must still count, so every group stays in the
state store. Hourly totals have too many groups for that: ``sinks.store_each_batch``
stores them batch by batch, and ``read_hourly_totals`` adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genmix.functions.fuel import NUCLEAR, RENEWABLE
from genmix.operators.generation import GENERATION_SQL, with_generation_columns
from genmix.operators.kpi import class_sum
from genmix.sources.snapshots import SnapshotStore


def hourly_by_area_type(rows: DataFrame) -> DataFrame:
    """Per area, hour start and class: total output and row count."""
    g = with_generation_columns(rows).where(F.col("timestamp").isNotNull())
    return g.groupBy("area_id", "timestamp", "generation_type").agg(
        F.sum("output_mwh").alias("total_output"), F.count(F.lit(1)).alias("n_rows"))


HOURLY_TOTALS = T.StructType([
    T.StructField("area_id", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("generation_type", T.StringType()), T.StructField("total_output", T.LongType()),
    T.StructField("n_rows", T.LongType())])


def read_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals of all ``hourly_by_area_type`` parts that ``sinks.store_each_batch`` stored below ``root``."""
    parts = SnapshotStore(spark, root).read_loads("data", HOURLY_TOTALS)
    return parts.groupBy("area_id", "timestamp", "generation_type").agg(
        F.sum("total_output").alias("total_output"), F.sum("n_rows").alias("n_rows"))


def daily_generation(rows: DataFrame) -> DataFrame:
    """Per hour-start date: nuclear and renewable conditional sums."""
    g = with_generation_columns(rows)
    return g.groupBy(F.to_date("timestamp").alias("date")).agg(
        class_sum(NUCLEAR).alias("nuclear_generation"),
        class_sum(RENEWABLE).alias("renewable_generation"))


def latest_timestamp_by_area(rows: DataFrame) -> DataFrame:
    """Per area: the latest hour start and the number of rows."""
    g = with_generation_columns(rows)
    return g.groupBy("area_id").agg(F.max("timestamp").alias("latest_timestamp"),
                                    F.count(F.lit(1)).alias("n_rows"))


def report_health(rows: DataFrame) -> DataFrame:
    """Per report: rows, rows without a day and rows with an output."""
    return rows.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("null_days"),
        F.count("output_mwh").alias("n_outputs"))


QUALITY_ALERTS = T.StructType([T.StructField("report_id", T.LongType()),
                               T.StructField("alert", T.StringType()),
                               T.StructField("n_rows", T.LongType())])


def quality_alerts(health: DataFrame) -> DataFrame:
    """Alerts that hold for a report: 'timestamps_missing' and 'outputs_missing'."""
    alerts = F.array(
        F.when(F.col("null_days") > 0, F.lit("timestamps_missing")),
        F.when(F.col("n_outputs") == 0, F.lit("outputs_missing")))
    return (health.select("report_id", "n_rows", F.explode(alerts).alias("alert"))
            .where(F.col("alert").isNotNull())
            .select("report_id", "alert", "n_rows"))


# DuckDB statements for the final results, which equal the same aggregates over
# the whole table.
_G = f"({GENERATION_SQL}) g"
STREAM_HOURLY_BY_TYPE_SQL = (
    "SELECT area_id, timestamp, generation_type, sum(output_mwh)::BIGINT AS total_output, "
    f"count(*) AS n_rows FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3")
STREAM_DAILY_GENERATION_SQL = (
    "SELECT CAST(timestamp AS DATE) AS date, "
    "sum(CASE WHEN generation_type = 'Nuclear' THEN output_mwh ELSE 0 END)::BIGINT "
    "AS nuclear_generation, "
    "sum(CASE WHEN generation_type = 'Renewable' THEN output_mwh ELSE 0 END)::BIGINT "
    f"AS renewable_generation FROM {_G} GROUP BY 1")
STREAM_LATEST_TIMESTAMP_BY_AREA_SQL = (
    f"SELECT area_id, max(timestamp) AS latest_timestamp, count(*) AS n_rows FROM {_G} "
    "GROUP BY 1")
STREAM_QUALITY_ALERTS_SQL = (
    "WITH h AS (SELECT report_id, count(*) AS n_rows, count(*) FILTER (WHERE day IS NULL) "
    "AS null_days, count(output_mwh) AS n_outputs FROM fuel_output GROUP BY 1) "
    "SELECT report_id, 'timestamps_missing' AS alert, n_rows FROM h WHERE null_days > 0 "
    "UNION ALL SELECT report_id, 'outputs_missing', n_rows FROM h WHERE n_outputs = 0")
