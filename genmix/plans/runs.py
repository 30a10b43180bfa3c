"""Whole report runs: the analysis, the dashboard and the archived summary.

A run computes several results over one generation table, writes each as
its own table below an output folder (so the dashboard or a notebook reads
finished tables) and returns them, read back, as one long table of
(section, row) with each row as JSON.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.operators import generation as gen
from genmix.operators import kpi, mix, series


def analysis_sections(g: DataFrame) -> dict[str, DataFrame]:
    """Daily nuclear and renewable series, variability per class, relative hourly output."""
    return {
        "daily_generation": series.daily_generation(g),
        "output_variability": mix.output_variability(g),
        "relative_output": series.relative_output(g),
    }


def dashboard_sections(g: DataFrame, start: dt.date | str = gen.DEFAULT_START,
                       end: dt.date | str = gen.DEFAULT_END) -> dict[str, DataFrame]:
    """Freshness label, KPI cards, daily series, relative output and mix for a range."""
    gen.check_range(start, end)
    return {
        "freshness": kpi.freshness(g),
        "kpi_cards": kpi.kpi_cards(kpi.kpi_shares(kpi.kpi_totals(g, start, end))),
        "daily_generation": series.daily_generation_ranged(g, start, end),
        "relative_output": series.relative_output_ranged(g, start, end),
        "generation_mix": mix.generation_mix(g, start, end),
    }


def archive_summary_sections(g: DataFrame) -> dict[str, DataFrame]:
    """Table shape, totals and shares per fuel name and per class (archived null rules)."""
    return {
        "dataset_profile": gen.dataset_profile(g),
        "totals_by_fuel": mix.totals_by(g, "fuel_type"),
        "shares_by_fuel": mix.shares_by(g, "fuel_type"),
        "totals_by_type": mix.totals_by(g, "generation_type"),
        "shares_by_type": mix.shares_by(g, "generation_type"),
    }


def write_sections(sections: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each section to ``out/<section>`` and return all of them as (section, row)."""
    spark = next(iter(sections.values())).sparkSession
    parts = []
    for name, df in sections.items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.parquet(path)
        written = spark.read.schema(df.schema).parquet(path)
        row = F.to_json(F.struct(*written.columns), {"ignoreNullFields": "false"})
        parts.append(written.select(F.lit(name).alias("section"), row.alias("row")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
