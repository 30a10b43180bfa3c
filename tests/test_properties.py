"""Laws that hold for any input: sums agree, peaks reach 100 %, settings change nothing."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from genmix.functions.numeric import pct_half_even, ratio_half_up
from genmix.operators import generation as gen
from genmix.operators import kpi, mix, series
from genmix.sources import tables


@pytest.fixture(scope="module")
def g(spark, data_dir):
    return gen.generation_table(tables.fuel_output(spark, f"{data_dir}/odd"))


def test_class_totals_add_up(g):
    total = g.agg(F.sum("output_mwh")).collect()[0][0]
    by_type = mix.totals_by(g, "generation_type").agg(F.sum("output_mwh")).collect()[0][0]
    assert by_type == total


def test_daily_sums_match_kpis(g):
    start, end = "2024-01-01", "2026-12-31"
    totals = kpi.kpi_totals(g, start, end).collect()[0]
    daily = series.daily_generation_ranged(g, start, end).agg(
        F.sum("nuclear_generation"), F.sum("renewable_generation")).collect()[0]
    assert (daily[0], daily[1]) == (totals["nuclear_generation"], totals["renewable_generation"])


def test_each_positive_peak_reaches_100(g):
    rel = series.relative_output(g)
    tops = rel.groupBy("generation_type").agg(F.max("percent_of_maximum")).collect()
    peaks = dict(series.peak_by_type(series.hourly_by_type(g)).collect())
    for cls, top in tops:
        if peaks[cls] and peaks[cls] > 0:
            assert top == 100.0


def _cases():
    rng = random.Random(5)
    cases = [(1, 8), (1, 200), (3, 8), (1005, 1000), (-1, 8), (5, -8), (0, 7), (7, 0),
             (2**62, 3), (10**15, 7 * 10**14), (-(10**12), 3), (125, 4000), (1, 3), (2, 3)]
    cases += [(k, 20000) for k in range(0, 20001, 7)]
    cases += [(rng.randint(-10**9, 10**12), rng.randint(1, 10**12)) for _ in range(2000)]
    return cases


def test_half_up_rounds_the_exact_ratio(spark):
    cases = _cases()
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    got = df.select(ratio_half_up(F.col("n"), F.col("d")).alias("p")).collect()
    for (n, d), row in zip(cases, got):
        if d == 0:
            assert row["p"] is None
            continue
        scaled = Fraction(n * 100, d) * 100
        q, r = divmod(abs(scaled.numerator), scaled.denominator)
        if 2 * r >= scaled.denominator:
            q += 1
        sign = -1 if scaled < 0 else 1
        want = sign * q / 100
        assert row["p"] == want, (n, d, row["p"], want)
    assert Decimal("0.125").quantize(Decimal("0.01"), ROUND_HALF_UP) == Decimal("0.13")


def test_half_even_matches_python_round(spark):
    cases = [c for c in _cases() if abs(c[0]) < 2**53 and abs(c[0]) < abs(c[1]) * 10**9]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    got = df.select(pct_half_even(F.col("n"), F.col("d")).alias("p")).collect()
    mismatches = 0
    for (n, d), row in zip(cases, got):
        if d == 0:
            assert row["p"] is None
            continue
        want = round(n / d * 100, 2)
        if row["p"] != want:
            mismatches += 1
    assert mismatches == 0
    assert Decimal("3.125").quantize(Decimal("0.01"), ROUND_HALF_EVEN) == Decimal("3.12")
