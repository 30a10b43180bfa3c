"""The checked broadcast join gives the same rows whether or not it broadcasts."""

from __future__ import annotations

from pyspark.sql import functions as F

from genmix.operators.joins import join_aggregate
from genmix.sources import tables


def test_same_rows_with_and_without_broadcast(spark, data_dir):
    rows = tables.fuel_output(spark, f"{data_dir}/odd")
    stats = rows.groupBy("area_id", "fuel_type").agg(F.count(F.lit(1)).alias("n"))
    small = join_aggregate(rows, stats, ["area_id", "fuel_type"])
    large = join_aggregate(rows, stats, ["area_id", "fuel_type"], max_broadcast_bytes=0)
    assert small.columns == rows.columns + ["n"]
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    got_small = sorted(map(tuple, small.collect()), key=repr)
    got_large = sorted(map(tuple, large.collect()), key=repr)
    assert got_small == got_large
    # Every row finds its group, rows with a NULL fuel name included.
    assert len(got_small) == rows.count()
    assert small.where(F.col("fuel_type").isNull()).count() == \
        rows.where(F.col("fuel_type").isNull()).count()
