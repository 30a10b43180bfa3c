"""Daily, monthly and hourly generation series.

Every series is a hash aggregate on its time key (partial aggregation on
each partition before the shuffle, so a hot area or hour cannot overload
one task). Windows appear only after aggregation, over series whose length
is bounded by the calendar (dates or hours), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmix.functions.fuel import LOW_CARBON_CLASSES, NUCLEAR, RENEWABLE
from genmix.functions.numeric import ratio_half_up, ratio_half_up_sql
from genmix.operators.generation import (
    DEFAULT_END, DEFAULT_RANGE_SQL, DEFAULT_START, GENERATION_SQL, in_date_range,
    low_carbon_only,
)
from genmix.operators.kpi import class_sum


def _date():
    """The hour start's date."""
    return F.to_date("timestamp")


def daily_generation(g: DataFrame) -> DataFrame:
    """Nuclear and renewable MWh per hour-start date, in date order.

    A date with only other classes gives 0 and 0; rows without a timestamp
    form one row whose date is NULL.
    """
    return (g.groupBy(_date().alias("date"))
            .agg(class_sum(NUCLEAR).alias("nuclear_generation"),
                 class_sum(RENEWABLE).alias("renewable_generation"))
            .orderBy("date"))


def daily_generation_ranged(g: DataFrame, start: dt.date | str = DEFAULT_START,
                            end: dt.date | str = DEFAULT_END) -> DataFrame:
    """``daily_generation`` over the rows of a date range."""
    return daily_generation(in_date_range(g, start, end))


def daily_series_long(daily: DataFrame) -> DataFrame:
    """Daily nuclear and renewable totals in long form: date, variable, value."""
    return daily.unpivot("date", ["nuclear_generation", "renewable_generation"],
                         "variable", "value")


def low_carbon_share_daily(g: DataFrame) -> DataFrame:
    """Per date: total, low-carbon MWh and the low-carbon share (half up, 2 decimals)."""
    daily = (g.where(F.col("timestamp").isNotNull())
             .groupBy(_date().alias("date"))
             .agg(F.sum("output_mwh").alias("total_generation"),
                  class_sum(LOW_CARBON_CLASSES).alias("low_carbon_generation")))
    return daily.withColumn(
        "low_carbon_share",
        ratio_half_up(F.col("low_carbon_generation"), F.col("total_generation")))


def monthly_generation_by_type(g: DataFrame) -> DataFrame:
    """Per month (first day) and class: total MWh and row count."""
    return (g.where(F.col("timestamp").isNotNull())
            .groupBy(F.trunc(_date(), "month").alias("month"), "generation_type")
            .agg(F.sum("output_mwh").alias("total_generation"),
                 F.count(F.lit(1)).alias("n_rows")))


def daily_generation_by_area(g: DataFrame) -> DataFrame:
    """Per area, date and class: total MWh and row count."""
    return (g.where(F.col("timestamp").isNotNull())
            .groupBy("area_id", _date().alias("date"), "generation_type")
            .agg(F.sum("output_mwh").alias("total_generation"),
                 F.count(F.lit(1)).alias("n_rows")))


def cumulative_generation(g: DataFrame) -> DataFrame:
    """Per date and class: the day's MWh and the year-to-date running total.

    The running total is a window over one class and year of daily rows
    (at most 366 rows per window partition).
    """
    daily = (g.where(F.col("timestamp").isNotNull())
             .groupBy(_date().alias("date"), "generation_type")
             .agg(F.sum("output_mwh").alias("daily_generation")))
    ytd = (Window.partitionBy("generation_type", F.year("date")).orderBy("date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ytd_generation", F.sum("daily_generation").over(ytd))


def rolling_low_carbon_share(g: DataFrame, days: int = 7) -> DataFrame:
    """Low-carbon share over the ``days`` calendar dates ending with each date.

    Each date's totals are sent to the ``days`` window dates they belong to
    and summed there, so the rolling sum is one more hash aggregate instead
    of a window over the whole series.
    """
    daily = (g.where(F.col("timestamp").isNotNull())
             .groupBy(_date().alias("date"))
             .agg(F.sum("output_mwh").alias("total"),
                  F.sum(F.when(F.col("generation_type").isin(*LOW_CARBON_CLASSES),
                               F.col("output_mwh"))).alias("low_carbon")))
    spread = daily.select(F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
                          "date", "total", "low_carbon")
    rolled = (spread.groupBy(F.date_add("date", F.col("offset")).alias("date"))
              .agg(F.sum("low_carbon").alias("low_carbon_7d"),
                   F.sum("total").alias("total_7d"),
                   F.min("offset").alias("nearest")))
    # Only dates with rows of their own (offset 0) are reported.
    return (rolled.where(F.col("nearest") == 0).drop("nearest")
            .withColumn("low_carbon_share_7d",
                        ratio_half_up(F.col("low_carbon_7d"), F.col("total_7d"))))


def hourly_by_type(g: DataFrame) -> DataFrame:
    """Nuclear and renewable MWh per hour start (NULL hour start is its own hour)."""
    return (low_carbon_only(g)
            .groupBy("timestamp", "generation_type")
            .agg(F.sum("output_mwh").alias("total_output")))


def peak_by_type(hourly: DataFrame) -> DataFrame:
    """The largest hourly total of each class present."""
    return hourly.groupBy("generation_type").agg(F.max("total_output").alias("maximum_output"))


def relative_output(g: DataFrame) -> DataFrame:
    """Each hourly class total as a percentage of the class's peak, in time order.

    The peaks hold at most one row per class, so they are broadcast to the
    hourly totals; the hourly aggregate's shuffle is shared by both sides.
    """
    hourly = hourly_by_type(g)
    peaks = peak_by_type(hourly)
    return (hourly.join(F.broadcast(peaks), "generation_type")
            .select("timestamp", "generation_type", "total_output", "maximum_output",
                    ratio_half_up(F.col("total_output"), F.col("maximum_output"))
                    .alias("percent_of_maximum"))
            .orderBy("timestamp", "generation_type"))


def relative_output_ranged(g: DataFrame, start: dt.date | str = DEFAULT_START,
                           end: dt.date | str = DEFAULT_END) -> DataFrame:
    """``relative_output`` with the peak taken within a date range."""
    return relative_output(in_date_range(g, start, end))


def _hourly_class_totals(g: DataFrame) -> DataFrame:
    """Per hour start and class, the MWh total; hours without a total are dropped."""
    return (g.where(F.col("timestamp").isNotNull())
            .groupBy("timestamp", "generation_type")
            .agg(F.sum("output_mwh").alias("total_output"))
            .where(F.col("total_output").isNotNull()))


def hour_of_day_profile(g: DataFrame) -> DataFrame:
    """Mean hourly class total by clock hour (0 to 23) and the number of hours."""
    return (_hourly_class_totals(g)
            .groupBy(F.hour("timestamp").alias("hour_of_day"), "generation_type")
            .agg(F.avg("total_output").alias("mean_output"),
                 F.count(F.lit(1)).alias("n_hours")))


def peak_hour_per_day(g: DataFrame) -> DataFrame:
    """Per date and class, the hour start with the largest total (earliest on ties)."""
    hourly = _hourly_class_totals(g)
    # Within a date the hour start is fixed by its clock hour, so the largest
    # (total, -clock hour) picks the earliest of the tied hours.
    best = F.max_by(F.struct("timestamp", "total_output"),
                    F.struct(F.col("total_output"), -F.hour("timestamp")))
    return (hourly.groupBy(_date().alias("date"), "generation_type")
            .agg(best.alias("peak"))
            .select("date", "generation_type", F.col("peak.timestamp").alias("peak_timestamp"),
                    F.col("peak.total_output").alias("peak_output")))


def hourly_class_totals_wide(g: DataFrame) -> DataFrame:
    """Per hour start: nuclear, renewable, fossil and other MWh side by side, and the total."""
    return (g.where(F.col("timestamp").isNotNull())
            .groupBy("timestamp")
            .agg(class_sum("Nuclear").alias("nuclear"),
                 class_sum("Renewable").alias("renewable"),
                 class_sum("Fossil").alias("fossil"),
                 class_sum("Other").alias("other"),
                 F.sum("output_mwh").alias("total")))


def top_renewable_hours(g: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hours with the largest renewable total, ranked (earlier hour first on ties).

    The top-k is taken per partition and merged, so only k rows per task
    reach the final ranking.
    """
    hourly = (g.where((F.col("generation_type") == RENEWABLE) & F.col("timestamp").isNotNull())
              .groupBy("timestamp").agg(F.sum("output_mwh").alias("total_output"))
              .where(F.col("total_output").isNotNull()))
    top = hourly.orderBy(F.desc("total_output"), F.asc("timestamp")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("total_output"), F.asc("timestamp")))
    return top.select(rank.cast("int").alias("rank"), "timestamp", "total_output")


def ramp_rates(g: DataFrame) -> DataFrame:
    """Hour-to-hour change of each class's total within each area.

    Hourly totals are aggregated first; the previous total comes from a lag
    over each area and class in time order, used only when it is exactly one
    hour earlier. The window runs over aggregated hours, at most one row per
    hour of the calendar for an area and class, and the table is read once.
    """
    hourly = (g.where(F.col("timestamp").isNotNull())
              .groupBy("area_id", "generation_type", "timestamp")
              .agg(F.sum("output_mwh").alias("total_output")))
    in_time = Window.partitionBy("area_id", "generation_type").orderBy("timestamp")
    prev_ts = F.lag("timestamp").over(in_time)
    prev_total = F.lag("total_output").over(in_time)
    one_hour_before = prev_ts == F.timestamp_add("HOUR", F.lit(-1), F.col("timestamp"))
    return hourly.select("area_id", "generation_type", "timestamp", "total_output",
                         F.when(one_hour_before, F.col("total_output") - prev_total)
                         .alias("ramp"))


# DuckDB statements over a ``fuel_output`` view that state what the operators return.
_G = f"({GENERATION_SQL}) g"
_NUC = "sum(CASE WHEN generation_type = 'Nuclear' THEN output_mwh ELSE 0 END)::BIGINT"
_REN = "sum(CASE WHEN generation_type = 'Renewable' THEN output_mwh ELSE 0 END)::BIGINT"
DAILY_GENERATION_SQL = (
    f"SELECT CAST(timestamp AS DATE) AS date, {_NUC} AS nuclear_generation, "
    f"{_REN} AS renewable_generation FROM {_G} GROUP BY 1 ORDER BY 1")
DAILY_GENERATION_RANGED_SQL = (
    f"SELECT CAST(timestamp AS DATE) AS date, {_NUC} AS nuclear_generation, "
    f"{_REN} AS renewable_generation FROM {_G} WHERE {DEFAULT_RANGE_SQL} GROUP BY 1 ORDER BY 1")
DAILY_SERIES_LONG_SQL = (
    f"SELECT date, 'nuclear_generation' AS variable, nuclear_generation AS value "
    f"FROM ({DAILY_GENERATION_SQL}) d UNION ALL "
    f"SELECT date, 'renewable_generation', renewable_generation FROM ({DAILY_GENERATION_SQL}) d")
LOW_CARBON_SHARE_DAILY_SQL = (
    "SELECT date, total_generation, low_carbon_generation, "
    f"{ratio_half_up_sql('low_carbon_generation', 'total_generation')} AS low_carbon_share "
    "FROM (SELECT CAST(timestamp AS DATE) AS date, sum(output_mwh)::BIGINT AS total_generation, "
    "sum(CASE WHEN generation_type IN ('Nuclear', 'Renewable') THEN output_mwh ELSE 0 END)"
    f"::BIGINT AS low_carbon_generation FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1) d")
MONTHLY_GENERATION_BY_TYPE_SQL = (
    "SELECT CAST(date_trunc('month', CAST(timestamp AS DATE)) AS DATE) AS month, "
    "generation_type, sum(output_mwh)::BIGINT AS total_generation, count(*) AS n_rows "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2")
DAILY_GENERATION_BY_AREA_SQL = (
    "SELECT area_id, CAST(timestamp AS DATE) AS date, generation_type, "
    "sum(output_mwh)::BIGINT AS total_generation, count(*) AS n_rows "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3")
CUMULATIVE_GENERATION_SQL = (
    "SELECT date, generation_type, daily_generation, sum(daily_generation) OVER ("
    "PARTITION BY generation_type, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW)::BIGINT AS ytd_generation FROM (SELECT CAST(timestamp AS DATE) AS date, "
    "generation_type, sum(output_mwh)::BIGINT AS daily_generation "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2) d")
ROLLING_7DAY_LOW_CARBON_SQL = (
    "WITH d AS (SELECT CAST(timestamp AS DATE) AS date, sum(output_mwh) AS total, "
    "sum(CASE WHEN generation_type IN ('Nuclear', 'Renewable') THEN output_mwh END) AS lc "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1), "
    "w AS (SELECT a.date, sum(b.lc)::BIGINT AS low_carbon_7d, sum(b.total)::BIGINT AS total_7d "
    "FROM d a JOIN d b ON b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date GROUP BY a.date) "
    "SELECT date, low_carbon_7d, total_7d, "
    f"{ratio_half_up_sql('low_carbon_7d', 'total_7d')} AS low_carbon_share_7d FROM w")
HOURLY_BY_TYPE_SQL = (
    "SELECT timestamp, generation_type, sum(output_mwh)::BIGINT AS total_output "
    f"FROM {_G} WHERE generation_type IN ('Nuclear', 'Renewable') GROUP BY 1, 2")
PEAK_BY_TYPE_SQL = (
    "SELECT generation_type, max(total_output) AS maximum_output "
    f"FROM ({HOURLY_BY_TYPE_SQL}) h GROUP BY 1")
RELATIVE_OUTPUT_SQL = (
    "SELECT h.timestamp, h.generation_type, h.total_output, p.maximum_output, "
    f"{ratio_half_up_sql('h.total_output', 'p.maximum_output')} AS percent_of_maximum "
    f"FROM ({HOURLY_BY_TYPE_SQL}) h JOIN ({PEAK_BY_TYPE_SQL}) p USING (generation_type) "
    "ORDER BY h.timestamp, h.generation_type")
_HOURLY_RANGED_SQL = (
    "SELECT timestamp, generation_type, sum(output_mwh)::BIGINT AS total_output "
    f"FROM {_G} WHERE generation_type IN ('Nuclear', 'Renewable') AND {DEFAULT_RANGE_SQL} "
    "GROUP BY 1, 2")
RELATIVE_OUTPUT_RANGED_SQL = (
    "SELECT h.timestamp, h.generation_type, h.total_output, p.maximum_output, "
    f"{ratio_half_up_sql('h.total_output', 'p.maximum_output')} AS percent_of_maximum "
    f"FROM ({_HOURLY_RANGED_SQL}) h JOIN (SELECT generation_type, max(total_output) "
    f"AS maximum_output FROM ({_HOURLY_RANGED_SQL}) x GROUP BY 1) p USING (generation_type) "
    "ORDER BY h.timestamp, h.generation_type")
_HOURLY_CLASS_SQL = (
    "SELECT timestamp, generation_type, sum(output_mwh)::BIGINT AS total_output "
    f"FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2 HAVING sum(output_mwh) IS NOT NULL")
HOUR_OF_DAY_PROFILE_SQL = (
    "SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, generation_type, "
    "avg(total_output) AS mean_output, count(*) AS n_hours "
    f"FROM ({_HOURLY_CLASS_SQL}) h GROUP BY 1, 2")
PEAK_HOUR_PER_DAY_SQL = (
    "SELECT date, generation_type, timestamp AS peak_timestamp, total_output AS peak_output "
    "FROM (SELECT CAST(timestamp AS DATE) AS date, generation_type, timestamp, total_output, "
    "row_number() OVER (PARTITION BY CAST(timestamp AS DATE), generation_type "
    f"ORDER BY total_output DESC, timestamp) AS rn FROM ({_HOURLY_CLASS_SQL}) h) r WHERE rn = 1")
HOURLY_CLASS_TOTALS_WIDE_SQL = (
    "SELECT timestamp, " + ", ".join(
        f"sum(CASE WHEN generation_type = '{c}' THEN output_mwh ELSE 0 END)::BIGINT AS {c.lower()}"
        for c in ("Nuclear", "Renewable", "Fossil", "Other"))
    + f", sum(output_mwh)::BIGINT AS total FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1")
TOP_RENEWABLE_HOURS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_output DESC, timestamp) AS INTEGER) AS rank, "
    "timestamp, total_output FROM (SELECT timestamp, sum(output_mwh)::BIGINT AS total_output "
    f"FROM {_G} WHERE generation_type = 'Renewable' AND timestamp IS NOT NULL GROUP BY 1 "
    "HAVING sum(output_mwh) IS NOT NULL) h ORDER BY total_output DESC, timestamp LIMIT 10")
RAMP_RATES_SQL = (
    "WITH h AS (SELECT area_id, generation_type, timestamp, sum(output_mwh)::BIGINT "
    f"AS total_output FROM {_G} WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT h.area_id, h.generation_type, h.timestamp, h.total_output, "
    "h.total_output - p.total_output AS ramp FROM h LEFT JOIN h p ON p.area_id = h.area_id "
    "AND p.generation_type = h.generation_type "
    "AND p.timestamp = h.timestamp - INTERVAL 1 HOUR")


def low_carbon_share_by_area_daily(g: DataFrame) -> DataFrame:
    """Per area and date: total, low-carbon MWh and the low-carbon share (half up, 2 decimals)."""
    daily = (g.where(F.col("timestamp").isNotNull())
             .groupBy("area_id", _date().alias("date"))
             .agg(F.sum("output_mwh").alias("total_generation"),
                  class_sum(LOW_CARBON_CLASSES).alias("low_carbon_generation")))
    return daily.withColumn(
        "low_carbon_share",
        ratio_half_up(F.col("low_carbon_generation"), F.col("total_generation")))


LOW_CARBON_SHARE_BY_AREA_DAILY_SQL = (
    "SELECT area_id, date, total_generation, low_carbon_generation, "
    f"{ratio_half_up_sql('low_carbon_generation', 'total_generation')} AS low_carbon_share "
    "FROM (SELECT area_id, CAST(timestamp AS DATE) AS date, sum(output_mwh)::BIGINT "
    "AS total_generation, sum(CASE WHEN generation_type IN ('Nuclear', 'Renewable') "
    f"THEN output_mwh ELSE 0 END)::BIGINT AS low_carbon_generation FROM {_G} "
    "WHERE timestamp IS NOT NULL GROUP BY 1, 2) d")
