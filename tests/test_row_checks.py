"""Row checks, revisions and forecast features against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from genmix.operators import quality
from genmix.schema import FUEL_OUTPUT

DAY = dt.date(2026, 3, 1)


def test_every_row_gets_its_first_failing_check(spark):
    good = (1, 1, DAY, 1, "GAS", 5, 0)
    rows = [good, good, good, (1, 1, None, 25, None, None, 0), (1, 1, DAY, 0, "GAS", 5, 0),
            (1, 1, DAY, 25, "GAS", 5, 0), (1, 1, DAY, None, "GAS", 5, 0), (1, 1, DAY, 1, None, 5, 0),
            (1, 1, DAY, 1, "gas", 5, 0), (1, 1, DAY, 1, "GAS", None, 0), (1, 1, DAY, 1, "GAS", None, 0)]
    checked = quality.with_reasons(spark.createDataFrame(rows, FUEL_OUTPUT)).collect()
    assert Counter(tuple(r)[:-1] for r in checked) == Counter(rows)
    assert Counter(r.reason for r in checked) == {
        None: 1, "exact_repeat": 2, "null_day": 1, "hour_out_of_range": 3, "null_fuel": 1,
        "unknown_fuel": 1, "null_output": 2}


def test_large_group_of_copies_keeps_every_row(spark):
    n = 2 * quality.COPIES_PER_LOT + 1
    copies = spark.range(n).select(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(
        (1, 1, DAY, 1, "GAS", 5, 0), FUEL_OUTPUT.fields, strict=True)))
    counts = {r["reason"]: r["count"] for r in quality.with_reasons(copies).groupBy("reason").count().collect()}
    assert counts == {None: 1, "exact_repeat": n - 1}
