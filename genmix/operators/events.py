"""Operational signals: outage days, renewable streaks and outlying fuel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmix.functions.fuel import NUCLEAR, RENEWABLE
from genmix.functions.numeric import ratio_half_up, ratio_half_up_sql
from genmix.operators.generation import GENERATION_SQL
from genmix.operators.joins import join_aggregate
from genmix.operators.kpi import class_sum


def nuclear_outage_days(g: DataFrame, threshold: float = 80) -> DataFrame:
    """Area-days whose nuclear output is below ``threshold`` % of the area's best day."""
    daily = (g.where((F.col("generation_type") == NUCLEAR) & F.col("timestamp").isNotNull())
             .groupBy("area_id", F.to_date("timestamp").alias("date"))
             .agg(F.sum("output_mwh").alias("nuclear_generation"))
             .where(F.col("nuclear_generation").isNotNull()))
    peaks = daily.groupBy("area_id").agg(F.max("nuclear_generation").alias("area_peak"))
    return (daily.join(peaks, "area_id")
            .where(F.col("area_peak") > 0)
            .withColumn("percent_of_peak",
                        ratio_half_up(F.col("nuclear_generation"), F.col("area_peak")))
            .where(F.col("percent_of_peak") < F.lit(float(threshold)))
            .select("area_id", "date", "nuclear_generation", "area_peak", "percent_of_peak"))


def renewable_exceeds_nuclear_streaks(g: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates with renewable above nuclear output.

    Qualifying dates are numbered within each area; consecutive dates share
    ``date - number``. The window runs over one row per area and date.
    """
    daily = (g.where(F.col("timestamp").isNotNull())
             .groupBy("area_id", F.to_date("timestamp").alias("date"))
             .agg(class_sum(RENEWABLE).alias("renewable"), class_sum(NUCLEAR).alias("nuclear")))
    qualifying = daily.where(F.col("renewable") > F.col("nuclear"))
    numbered = qualifying.withColumn(
        "run", F.date_sub(F.col("date"),
                          F.row_number().over(Window.partitionBy("area_id").orderBy("date"))))
    return (numbered.groupBy("area_id", "run")
            .agg(F.min("date").alias("streak_start"), F.max("date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("n_days"))
            .where(F.col("n_days") >= min_days)
            .select("area_id", "streak_start", "streak_end", "n_days"))


def output_anomaly_scores(rows: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Fuel rows whose output is more than ``threshold`` standard deviations from its mean.

    Mean and population deviation are per (area, fuel name as published).
    They come from one aggregate (one row per area and fuel) that is joined
    back to the rows; see ``join_aggregate`` for how that join is planned.
    """
    stats = (rows.where(F.col("output_mwh").isNotNull())
             .groupBy("area_id", "fuel_type")
             .agg(F.avg("output_mwh").alias("mean_output"),
                  F.stddev_pop("output_mwh").alias("deviation"))
             .where(F.col("deviation") > 0))
    scored = join_aggregate(rows.where(F.col("output_mwh").isNotNull()), stats,
                            ["area_id", "fuel_type"])
    z = (F.col("output_mwh") - F.col("mean_output")) / F.col("deviation")
    return (scored.withColumn("z", z)
            .where(F.abs(F.col("z")) > F.lit(float(threshold)))
            .select("area_id", "report_id", "day", "hour", "fuel_type", "output_mwh",
                    "mean_output", "z"))


# DuckDB statements over the table views that state what the operators return.
_G = f"({GENERATION_SQL}) g"
NUCLEAR_OUTAGE_DAYS_SQL = (
    "WITH d AS (SELECT area_id, CAST(timestamp AS DATE) AS date, sum(output_mwh)::BIGINT "
    f"AS nuclear_generation FROM {_G} WHERE generation_type = 'Nuclear' AND timestamp IS NOT NULL "
    "GROUP BY 1, 2 HAVING sum(output_mwh) IS NOT NULL), "
    "p AS (SELECT *, max(nuclear_generation) OVER (PARTITION BY area_id) AS area_peak FROM d), "
    "q AS (SELECT *, "
    f"{ratio_half_up_sql('nuclear_generation', 'area_peak')} AS percent_of_peak "
    "FROM p WHERE area_peak > 0) "
    "SELECT area_id, date, nuclear_generation, area_peak, percent_of_peak FROM q "
    "WHERE percent_of_peak < 80")
RENEWABLE_EXCEEDS_NUCLEAR_STREAKS_SQL = (
    "WITH d AS (SELECT area_id, CAST(timestamp AS DATE) AS date, "
    "sum(CASE WHEN generation_type = 'Renewable' THEN output_mwh ELSE 0 END) AS r, "
    "sum(CASE WHEN generation_type = 'Nuclear' THEN output_mwh ELSE 0 END) AS n "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2), "
    "q AS (SELECT area_id, date, date - CAST(row_number() OVER (PARTITION BY area_id "
    "ORDER BY date) AS INTEGER) AS run FROM d WHERE r > n) "
    "SELECT area_id, min(date) AS streak_start, max(date) AS streak_end, "
    "CAST(count(*) AS INTEGER) AS n_days FROM q GROUP BY area_id, run HAVING count(*) >= 3")
OUTPUT_ANOMALY_SCORES_SQL = (
    "WITH s AS (SELECT area_id, fuel_type, avg(output_mwh) AS mean_output, "
    "stddev_pop(output_mwh) AS deviation FROM fuel_output WHERE output_mwh IS NOT NULL "
    "GROUP BY 1, 2 HAVING stddev_pop(output_mwh) > 0), "
    "z AS (SELECT f.area_id, f.report_id, f.day, f.hour, f.fuel_type, f.output_mwh, "
    "s.mean_output, (f.output_mwh - s.mean_output) / s.deviation AS z FROM fuel_output f "
    "JOIN s ON f.area_id = s.area_id AND f.fuel_type IS NOT DISTINCT FROM s.fuel_type "
    "WHERE f.output_mwh IS NOT NULL) SELECT * FROM z WHERE abs(z) > 4")
