"""Generation mix: totals and shares per fuel name, class and area.

Totals are hash aggregates. A share needs the grand total too; it is taken
with an unpartitioned window over the already aggregated rows (one row per
fuel name or class), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmix.functions.fuel import LOW_CARBON_CLASSES
from genmix.functions.numeric import (
    pct_half_even_sql, ratio_half_up, ratio_half_up_sql, with_pct_half_even,
)
from genmix.operators.generation import (
    DEFAULT_END, DEFAULT_RANGE_SQL, DEFAULT_START, GENERATION_SQL, in_date_range,
)
from genmix.operators.kpi import class_sum


def _all():
    """An unpartitioned window, used only over aggregated rows."""
    return Window.partitionBy()


def generation_mix(g: DataFrame, start: dt.date | str = DEFAULT_START,
                   end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Total per published fuel name in a range and its share of the range's total.

    Fuel names are kept exactly as published (a NULL name is one group); the
    share is rounded half up on the exact ratio. Largest first, NULL last.
    """
    per_fuel = (in_date_range(g, start, end)
                .groupBy("fuel_type")
                .agg(F.sum("output_mwh").alias("total_generation")))
    grand = F.sum("total_generation").over(_all())
    return (per_fuel
            .select("fuel_type", "total_generation",
                    ratio_half_up(F.col("total_generation"), grand).alias("percentage_of_total"))
            .orderBy(F.desc_nulls_last("total_generation"), F.asc_nulls_last("fuel_type")))


def totals_by(g: DataFrame, key: str) -> DataFrame:
    """Total MWh per non-NULL ``key``, largest first; an all-NULL group totals 0."""
    return (g.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.coalesce(F.sum("output_mwh"), F.lit(0).cast("bigint")).alias("output_mwh"))
            .orderBy(F.desc("output_mwh"), F.asc(key)))


def shares_by(g: DataFrame, key: str) -> DataFrame:
    """``totals_by`` plus each group's share of the sum (half to even, 2 decimals)."""
    totals = totals_by(g, key).withColumn("_total", F.sum("output_mwh").over(_all()))
    return (with_pct_half_even(totals, "percentage", F.col("output_mwh"), F.col("_total"))
            .drop("_total")
            .orderBy(F.desc("output_mwh"), F.asc(key)))


def output_variability(g: DataFrame) -> DataFrame:
    """Mean (half up, 2 decimals), minimum and maximum of single fuel rows per low-carbon class."""
    return (g.where(F.col("generation_type").isin(*LOW_CARBON_CLASSES))
            .groupBy("generation_type")
            .agg(F.sum("output_mwh").alias("s"), F.count("output_mwh").alias("n"),
                 F.min("output_mwh").alias("minimum_generation"),
                 F.max("output_mwh").alias("maximum_generation"))
            .select("generation_type",
                    ratio_half_up(F.col("s"), F.col("n"), scale=1).alias("average_generation"),
                    "minimum_generation", "maximum_generation"))


def generation_mix_by_area(g: DataFrame, areas: DataFrame,
                           start: dt.date | str = DEFAULT_START,
                           end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Per area and class in a range: total MWh and share of the area's total.

    The area total is a window per area over at most four class rows.
    """
    per_class = (in_date_range(g, start, end)
                 .groupBy("area_id", "generation_type")
                 .agg(F.sum("output_mwh").alias("total_generation")))
    area_total = F.sum("total_generation").over(Window.partitionBy("area_id"))
    codes = areas.select("area_id", "area_code")
    return (per_class
            .withColumn("percentage_of_area",
                        ratio_half_up(F.col("total_generation"), area_total))
            .join(codes, "area_id", "left")
            .select("area_id", "area_code", "generation_type", "total_generation",
                    "percentage_of_area"))


def area_low_carbon_ranking(g: DataFrame, areas: DataFrame, k: int = 20,
                            start: dt.date | str = DEFAULT_START,
                            end: dt.date | str = DEFAULT_END) -> DataFrame:
    """The ``k`` areas with the highest low-carbon share in a range, ranked.

    Ties go to the larger total, then the smaller area id. Areas without a
    share (no output or a zero total) are left out.
    """
    per_area = (in_date_range(g, start, end)
                .groupBy("area_id")
                .agg(F.sum("output_mwh").alias("total_generation"),
                     class_sum(LOW_CARBON_CLASSES).alias("low_carbon"))
                .withColumn("low_carbon_share",
                            ratio_half_up(F.col("low_carbon"), F.col("total_generation")))
                .where(F.col("low_carbon_share").isNotNull()))
    order = [F.desc("low_carbon_share"), F.desc("total_generation"), F.asc("area_id")]
    top = per_area.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(areas.select("area_id", "area_code"), "area_id", "left")
            .select("rank", "area_id", "area_code", "low_carbon_share", "total_generation")
            .orderBy("rank"))


# DuckDB statements over the table views that state what the operators return.
_G = f"({GENERATION_SQL}) g"
GENERATION_MIX_SQL = (
    "SELECT fuel_type, total_generation, "
    f"{ratio_half_up_sql('total_generation', 'sum(total_generation) OVER ()')} "
    "AS percentage_of_total FROM (SELECT fuel_type, sum(output_mwh)::BIGINT AS total_generation "
    f"FROM {_G} WHERE {DEFAULT_RANGE_SQL} GROUP BY 1) f "
    "ORDER BY total_generation DESC NULLS LAST, fuel_type NULLS LAST")
TOTALS_BY_FUEL_SQL = (
    "SELECT fuel_type, coalesce(sum(output_mwh), 0)::BIGINT AS output_mwh FROM fuel_output "
    "WHERE fuel_type IS NOT NULL GROUP BY 1 ORDER BY output_mwh DESC, fuel_type")
SHARES_BY_FUEL_SQL = (
    "SELECT fuel_type, output_mwh, "
    f"{pct_half_even_sql('output_mwh', 'sum(output_mwh) OVER ()')} AS percentage "
    f"FROM ({TOTALS_BY_FUEL_SQL}) t ORDER BY output_mwh DESC, fuel_type")
TOTALS_BY_TYPE_SQL = (
    "SELECT generation_type, coalesce(sum(output_mwh), 0)::BIGINT AS output_mwh "
    f"FROM {_G} GROUP BY 1 ORDER BY output_mwh DESC, generation_type")
SHARES_BY_TYPE_SQL = (
    "SELECT generation_type, output_mwh, "
    f"{pct_half_even_sql('output_mwh', 'sum(output_mwh) OVER ()')} AS percentage "
    f"FROM ({TOTALS_BY_TYPE_SQL}) t ORDER BY output_mwh DESC, generation_type")
OUTPUT_VARIABILITY_SQL = (
    "SELECT generation_type, "
    f"{ratio_half_up_sql('sum(output_mwh)', 'count(output_mwh)', scale=1)} AS average_generation, "
    "min(output_mwh) AS minimum_generation, max(output_mwh) AS maximum_generation "
    f"FROM {_G} WHERE generation_type IN ('Nuclear', 'Renewable') GROUP BY 1")
GENERATION_MIX_BY_AREA_SQL = (
    "SELECT p.area_id, a.area_code, p.generation_type, p.total_generation, "
    f"{ratio_half_up_sql('p.total_generation', 'sum(p.total_generation) OVER (PARTITION BY p.area_id)')}"
    " AS percentage_of_area FROM (SELECT area_id, generation_type, sum(output_mwh)::BIGINT "
    f"AS total_generation FROM {_G} WHERE {DEFAULT_RANGE_SQL} GROUP BY 1, 2) p "
    "LEFT JOIN grid_areas a USING (area_id)")
AREA_LOW_CARBON_RANKING_SQL = (
    "WITH s AS (SELECT area_id, total_generation, "
    f"{ratio_half_up_sql('low_carbon', 'total_generation')} AS low_carbon_share FROM ("
    "SELECT area_id, sum(output_mwh)::BIGINT AS total_generation, sum(CASE WHEN generation_type "
    "IN ('Nuclear', 'Renewable') THEN output_mwh ELSE 0 END)::BIGINT AS low_carbon "
    f"FROM {_G} WHERE {DEFAULT_RANGE_SQL} GROUP BY 1) x) "
    "SELECT CAST(row_number() OVER (ORDER BY low_carbon_share DESC, total_generation DESC, "
    "s.area_id) AS INTEGER) AS rank, s.area_id, a.area_code, low_carbon_share, total_generation "
    "FROM s LEFT JOIN grid_areas a USING (area_id) WHERE low_carbon_share IS NOT NULL "
    "ORDER BY rank LIMIT 20")
