"""Approximate summaries: quantile sketches, distinct-count sketches and sampling.

Each is a mergeable sketch aggregate (partial per partition, merged after
the shuffle), so it costs one scan and a tiny shuffle at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genmix.functions.numeric import with_pct_half_even

# Sketch size for percentile_approx: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_output_quantiles(g: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per class: exact count of outputs and approximate p50, p90 and p99 of single rows."""
    q = F.percentile_approx("output_mwh", [0.5, 0.9, 0.99], accuracy)
    return (g.where(F.col("output_mwh").isNotNull())
            .groupBy("generation_type")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select("generation_type", "n_values",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_grain(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per area: exact row count and an estimate of distinct (day, hour, fuel) grains.

    The grain is counted as a struct, so NULL fields are values; the estimate
    is capped at the row count.
    """
    grains = F.approx_count_distinct(F.struct("day", "hour", "fuel_type"), rsd)
    return (rows.groupBy("area_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), grains.alias("approx"))
            .select("area_id", "n_rows", F.least("approx", "n_rows").alias("approx_grains")))


def approx_generation_mix_sample(g: DataFrame, fraction: float = 0.05,
                                 seed: int = 7) -> DataFrame:
    """Class shares estimated from a Bernoulli sample of rows.

    Every partition samples its own rows, so the preview costs a scan but
    only a ``fraction`` of the rows reach the aggregate. Totals are scaled
    up by ``1 / fraction``; shares are rounded half to even to 2 decimals.
    """
    sampled = g.sample(withReplacement=False, fraction=fraction, seed=seed)
    per_class = sampled.groupBy("generation_type").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.sum("output_mwh").alias("sampled_generation"))
    totals = per_class.withColumn("_total", F.sum("sampled_generation").over(Window.partitionBy()))
    shares = with_pct_half_even(totals, "estimated_share", F.col("sampled_generation"),
                                F.col("_total"))
    return shares.select(
        "generation_type", "sampled_rows",
        (F.col("sampled_generation") / F.lit(fraction)).alias("estimated_generation"),
        "estimated_share", F.lit(fraction).alias("fraction"))
