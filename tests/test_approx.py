"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from genmix.operators import approx
from genmix.operators.generation import generation_table
from genmix.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_within_one_percent_rank(spark, data_dir, folder):
    g = generation_table(tables.fuel_output(spark, f"{data_dir}/{folder}"))
    result = {r["generation_type"]: r for r in approx.approx_output_quantiles(g).collect()}
    values = (g.where(F.col("output_mwh").isNotNull())
              .groupBy("generation_type").agg(F.sort_array(F.collect_list("output_mwh")).alias("v"))
              .collect())
    assert {r["generation_type"] for r in values} == set(result)
    for row in values:
        v = row["v"]
        n = len(v)
        got = result[row["generation_type"]]
        assert got["n_values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[name]
            positions = [i + 1 for i, x in enumerate(v) if x == value]
            assert positions, f"{name} {value} is not an output of the class"
            target = q * n
            assert any(abs(p - target) <= 0.01 * n + 1 for p in positions)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_grains_within_five_percent(spark, data_dir, folder):
    rows = tables.fuel_output(spark, f"{data_dir}/{folder}")
    got = {r["area_id"]: r for r in approx.approx_distinct_grain(rows).collect()}
    exact = {r["area_id"]: r for r in rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("day", "hour", "fuel_type")).alias("d")).collect()}
    assert set(got) == set(exact)
    for area, row in exact.items():
        assert got[area]["n_rows"] == row["n"]
        assert abs(got[area]["approx_grains"] - row["d"]) <= 0.05 * row["d"]
        assert got[area]["approx_grains"] <= row["n"]


def test_sampled_mix_close_to_exact_shares(spark, data_dir):
    g = generation_table(tables.fuel_output(spark, f"{data_dir}/sf0.01"))
    est = {r["generation_type"]: r["estimated_share"]
           for r in approx.approx_generation_mix_sample(g, fraction=0.2).collect()}
    exact = g.groupBy("generation_type").agg(F.sum("output_mwh").alias("s")).collect()
    total = sum(r["s"] or 0 for r in exact)
    for r in exact:
        assert abs(est[r["generation_type"]] - 100.0 * (r["s"] or 0) / total) < 2.0
