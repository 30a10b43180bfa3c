"""Current readings of all areas side by side: at the same instant, and a year apart."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.functions.fuel import FUEL_CLASS_SQL
from genmix.functions.numeric import ratio_half_up
from genmix.functions.time import HOUR_START_SQL, hour_start
from genmix.operators.generation import DEFAULT_END, DEFAULT_START, check_range, with_generation_columns
from genmix.operators.joins import join_aggregate
from genmix.operators.readings import CURRENT_READINGS_SQL, latest_versions, with_landing

# Hours count as standard time all year; these are the offsets of this day.
STANDARD_TIME_ON = dt.datetime(2024, 1, 1)


def standard_offsets(areas: DataFrame) -> DataFrame:
    """Per area, the seconds its clocks are ahead of UTC in standard time (area_id, utc_offset).

    NULL when the area's time zone is missing or no IANA name. The zones and
    their offsets (some 600) come from the time zone database of this machine.
    """
    offsets = [(name, int(STANDARD_TIME_ON.replace(tzinfo=zoneinfo.ZoneInfo(name)).utcoffset().total_seconds()))
               for name in sorted(zoneinfo.available_timezones()) if name != "localtime"]
    zones = areas.sparkSession.createDataFrame(offsets, "time_zone string, utc_offset long")
    return areas.join(F.broadcast(zones), "time_zone", "left").select("area_id", "utc_offset")


def dated_readings(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Current readings with class, hour start and its ``date``.

    They are dealt to tasks by area and that date, so what is added up per area
    and hour start needs no further shuffle.
    """
    keyed = with_landing(rows, log).withColumn("date", F.to_date(hour_start(F.col("day"), F.col("hour"))))
    return with_generation_columns(latest_versions(keyed, ["landed_at", "report_id"], day="date"))


def system_hourly_utc(rows: DataFrame, log: DataFrame, areas: DataFrame) -> DataFrame:
    """Output per class of all areas at the same UTC hour, from current readings.

    Readings without a day, or of an area without a known time zone, add up
    under a NULL hour, so all rows together hold the output of every reading.
    Areas are summed one by one first. That leaves one row per area at an hour, so
    only the areas under a NULL hour have to be told apart to count them.
    """
    by_area = dated_readings(rows, log).groupBy("area_id", "date", "timestamp", "generation_type").agg(
        F.sum("output_mwh").alias("output"))
    hour = F.timestamp_add("SECOND", -F.col("utc_offset"), F.col("timestamp"))
    by_hour = join_aggregate(by_area, standard_offsets(areas), ["area_id"], "left").withColumn("hour_utc", hour)
    return by_hour.groupBy("hour_utc", "generation_type").agg(
        F.sum("output").alias("total_output"),
        (F.count("hour_utc") + F.count_distinct(F.when(F.col("hour_utc").isNull(), F.col("area_id")))).alias("n_areas"))


def year_earlier(day: dt.date) -> dt.date:
    """The same date one year before; 29 February becomes 28 February."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def year_over_year(rows: DataFrame, log: DataFrame, start: dt.date | str = DEFAULT_START,
                   end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Each area's generation per class in ``[start, end]`` and in the same dates a year earlier.

    Both ranges come from one scan, bounded by day. Dates are those of hour
    starts; in ranges of more than a year a reading may count on both sides.
    """
    start, end = check_range(start, end)
    day = dt.timedelta(days=1)

    def within(column: str, low: dt.date, high: dt.date):
        return F.col(column).between(F.lit(low), F.lit(high))

    earlier = year_earlier(start), year_earlier(end)
    near = (within("day", start - day, end + day) | within("day", earlier[0] - day, earlier[1] + day)
            | (F.col("hour") < 0) | (F.col("hour") > 25))
    g = dated_readings(rows.where(near), log)
    hours = (g.withColumns({"now": within("date", start, end), "before": within("date", *earlier)})
             .where("now OR before").groupBy("area_id", "date", "generation_type", "timestamp", "now", "before")
             .agg(F.sum("output_mwh").alias("output")))
    total = hours.groupBy("area_id", "generation_type").agg(
        F.sum(F.when(F.col("now"), F.col("output"))).alias("generation"),
        F.sum(F.when(F.col("before"), F.col("output"))).alias("generation_year_earlier"),
        F.count_if("now").alias("n_hours"), F.count_if("before").alias("n_hours_year_earlier"))
    change = F.when(F.col("generation_year_earlier") > 0, ratio_half_up(
        F.col("generation") - F.col("generation_year_earlier"), "generation_year_earlier"))
    return total.select("area_id", "generation_type", "generation", "generation_year_earlier",
                        change.alias("change_percent"), "n_hours", "n_hours_year_earlier")


# DuckDB statements over the table views that state what the operators return.
_CURRENT = f"SELECT *, {FUEL_CLASS_SQL} AS generation_type, {HOUR_START_SQL} AS timestamp FROM ({CURRENT_READINGS_SQL}) r"
SYSTEM_HOURLY_UTC_SQL = (
    f"WITH g AS ({_CURRENT}), z AS (SELECT area_id, (timezone(time_zone, TIMESTAMP '2024-01-01') AT TIME ZONE 'UTC') "
    "- TIMESTAMP '2024-01-01' AS behind FROM grid_areas) "
    "SELECT timestamp + behind AS hour_utc, generation_type, sum(output_mwh)::BIGINT AS total_output, "
    "count(DISTINCT area_id) AS n_areas FROM g LEFT JOIN z USING (area_id) GROUP BY 1, 2")
GENERATION_YEAR_OVER_YEAR_SQL = (
    f"WITH g AS ({_CURRENT}), f AS (SELECT *, timestamp::DATE BETWEEN '2026-01-01' AND '2026-08-19' AS now, "
    "timestamp::DATE BETWEEN '2025-01-01' AND '2025-08-19' AS before FROM g), "
    "t AS (SELECT area_id, generation_type, (sum(output_mwh) FILTER (WHERE now))::BIGINT AS generation, "
    "(sum(output_mwh) FILTER (WHERE before))::BIGINT AS generation_year_earlier, "
    "count(DISTINCT timestamp) FILTER (WHERE now) AS n_hours, "
    "count(DISTINCT timestamp) FILTER (WHERE before) AS n_hours_year_earlier FROM f WHERE now OR before GROUP BY 1, 2) "
    "SELECT area_id, generation_type, generation, generation_year_earlier, CASE WHEN generation_year_earlier > 0 THEN "
    "round((generation - generation_year_earlier)::DECIMAL(38, 6) * 100 / generation_year_earlier, 2)::DOUBLE END "
    "AS change_percent, n_hours, n_hours_year_earlier FROM t")
