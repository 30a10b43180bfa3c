"""Physical plans: pushed filters, pruned columns, no Python UDFs, shared scans."""

from __future__ import annotations

import re

import pytest

from genmix.operators import generation as gen
from genmix.operators import kpi, mix, quality, series
from genmix.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.fixture(scope="module")
def g(spark, data_dir):
    return gen.generation_table(tables.fuel_output(spark, f"{data_dir}/sf0.001"))


def test_date_range_reaches_the_scan(g):
    text = _formatted(kpi.kpi_totals(g, "2026-01-01", "2026-01-31"))
    scan = text[text.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].split("\n")[0]
    assert "day" in pushed and "2025-12-31" in pushed and "2026-02-01" in pushed


def test_scans_read_only_needed_columns(g):
    text = _formatted(series.daily_generation(g))
    schema = text[text.index("ReadSchema"):].split("\n")[0]
    for needed in ("day", "hour", "fuel_type", "output_mwh"):
        assert needed in schema
    for unused in ("area_id", "report_id", "output_quality"):
        assert unused not in schema


def _final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0]


def _tree(text: str) -> str:
    return text.split("\n\n")[0]


def test_relative_output_scans_once(g):
    final = _final_plan(series.relative_output(g))
    assert "BroadcastHashJoin" in final
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_generation_mix_single_scan(g):
    assert _tree(_formatted(mix.generation_mix(g))).count("Scan parquet") == 1


def test_ramp_rates_scans_once(g):
    final = _final_plan(series.ramp_rates(g))
    assert final.count("FileScan parquet") == 1
    assert "Window" in final


def _shuffled_by(df) -> list[list[str]]:
    """The columns of each shuffle by hash, without the number of parts."""
    return [re.sub(r"#\d+L?", "", keys).split(", ")[:-1]
            for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", _plan(df))]


def test_checked_rows_are_shuffled_once_unless_copies_abound(spark, data_dir):
    rows = quality.with_reasons(tables.fuel_output(spark, f"{data_dir}/sf0.001"))
    assert {tuple(keys) for keys in _shuffled_by(rows) if keys[-1] != "_from"} == {("area_id", "day")}
