"""Dashboard headline figures: freshness, KPI totals, shares and cards.

Each is a single global aggregate (partial sums on every partition, one
final merge), so the cost is one scan however large the table is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.functions.fuel import FOSSIL, LOW_CARBON_CLASSES, NUCLEAR, OTHER, RENEWABLE
from genmix.functions.numeric import mwh_text, pct_half_even_sql, with_pcts_half_even
from genmix.functions.time import freshness_label
from genmix.operators.generation import (
    DEFAULT_END, DEFAULT_RANGE_SQL, DEFAULT_START, GENERATION_SQL, in_date_range,
)


def class_sum(classes: tuple[str, ...] | str, value: str = "output_mwh"):
    """Sum of ``value`` over rows of the given classes and 0 over all other rows.

    NULL only when every row of the group is in those classes with a NULL value.
    """
    classes = (classes,) if isinstance(classes, str) else classes
    return F.sum(F.when(F.col("generation_type").isin(*classes), F.col(value))
                 .otherwise(F.lit(0)))


def latest_timestamp(g: DataFrame) -> DataFrame:
    """One row: the greatest hour start in the table (NULL when there is none)."""
    return g.agg(F.max("timestamp").alias("latest_timestamp"))


def freshness(g: DataFrame) -> DataFrame:
    """One row: the latest hour start and its display label."""
    return latest_timestamp(g).select(
        "latest_timestamp", freshness_label(F.col("latest_timestamp")).alias("label"))


def kpi_totals(g: DataFrame, start: dt.date | str = DEFAULT_START,
               end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Grand total and low-carbon, nuclear, renewable, fossil and other MWh for a range."""
    kept = in_date_range(g, start, end)
    return kept.agg(
        F.sum("output_mwh").alias("total_generation"),
        class_sum(LOW_CARBON_CLASSES).alias("low_carbon_generation"),
        class_sum(NUCLEAR).alias("nuclear_generation"),
        class_sum(RENEWABLE).alias("renewable_generation"),
        class_sum(FOSSIL).alias("fossil_generation"),
        class_sum(OTHER).alias("other_generation"))


def kpi_shares(totals: DataFrame) -> DataFrame:
    """Six percentages of the total (half to even, 2 decimals) with their MWh."""
    total = F.col("total_generation")
    parts = [
        ("low_carbon", F.col("low_carbon_generation")),
        ("fossil_other", F.col("fossil_generation") + F.col("other_generation")),
        ("nuclear", F.col("nuclear_generation")),
        ("renewable", F.col("renewable_generation")),
        ("fossil", F.col("fossil_generation")),
        ("other", F.col("other_generation")),
    ]
    # MWh first, then each percentage from the MWh columns in staged steps.
    amounts = totals.select(total.alias("_total"),
                            *[mwh.cast("bigint").alias(f"{name}_mwh") for name, mwh in parts])
    shares = with_pcts_half_even(
        amounts, {name: (F.col(f"{name}_mwh"), F.col("_total")) for name, _ in parts})
    cols = []
    for name, _ in parts:
        cols += [F.col(name), F.col(f"{name}_mwh")]
    return shares.select(*cols)


# Card label and the share it shows.
KPI_CARDS = [("LOW-CARBON", "low_carbon"), ("FOSSIL / OTHER", "fossil_other"),
             ("NUCLEAR", "nuclear"), ("RENEWABLE", "renewable"), ("GAS", "fossil"),
             ("OTHER", "other")]


def kpi_cards(shares: DataFrame) -> DataFrame:
    """Six rows: label, percentage, MWh and display text such as '1,234,567 MWh'."""
    cards = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(src).alias("percentage"),
                 F.col(f"{src}_mwh").alias("mwh"))
        for label, src in KPI_CARDS])
    return (shares.select(F.inline(cards))
            .select("label", "percentage", "mwh", mwh_text(F.col("mwh")).alias("mwh_text")))


_KPI_SUMS_SQL = """
  sum(output_mwh)::BIGINT AS total_generation,
  sum(CASE WHEN generation_type IN ('Nuclear', 'Renewable') THEN output_mwh ELSE 0 END)::BIGINT
    AS low_carbon_generation,
  sum(CASE WHEN generation_type = 'Nuclear' THEN output_mwh ELSE 0 END)::BIGINT
    AS nuclear_generation,
  sum(CASE WHEN generation_type = 'Renewable' THEN output_mwh ELSE 0 END)::BIGINT
    AS renewable_generation,
  sum(CASE WHEN generation_type = 'Fossil' THEN output_mwh ELSE 0 END)::BIGINT
    AS fossil_generation,
  sum(CASE WHEN generation_type = 'Other' THEN output_mwh ELSE 0 END)::BIGINT
    AS other_generation"""

LATEST_TIMESTAMP_SQL = f"SELECT max(timestamp) AS latest_timestamp FROM ({GENERATION_SQL}) g"
FRESHNESS_LABEL_SQL = (
    "SELECT latest_timestamp, CASE WHEN latest_timestamp IS NULL THEN NULL ELSE "
    "strftime(latest_timestamp, '%B %d, %Y at %H:%M') END AS label "
    f"FROM ({LATEST_TIMESTAMP_SQL}) t")
KPI_TOTALS_SQL = f"SELECT {_KPI_SUMS_SQL} FROM ({GENERATION_SQL}) g WHERE {DEFAULT_RANGE_SQL}"
KPI_SHARES_SQL = (
    "SELECT "
    + ", ".join(
        f"{pct_half_even_sql(mwh, 'total_generation')} AS {name}, {mwh} AS {name}_mwh"
        for name, mwh in [
            ("low_carbon", "low_carbon_generation"),
            ("fossil_other", "(fossil_generation + other_generation)"),
            ("nuclear", "nuclear_generation"), ("renewable", "renewable_generation"),
            ("fossil", "fossil_generation"), ("other", "other_generation")])
    + f" FROM ({KPI_TOTALS_SQL}) t")
KPI_CARDS_SQL = (
    f"WITH s AS ({KPI_SHARES_SQL}) "
    "SELECT label, percentage, mwh, CASE WHEN mwh IS NULL THEN NULL "
    "ELSE format('{:,d}', mwh) || ' MWh' END AS mwh_text FROM ("
    + " UNION ALL ".join(
        f"SELECT '{label}' AS label, {src} AS percentage, {src}_mwh AS mwh FROM s"
        for label, src in KPI_CARDS)
    + ") c")
