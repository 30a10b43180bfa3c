"""Data-quality checks on loaded fuel rows and on whole loads.

All checks are aggregates with partial (map-side) aggregation, so a hot
area, report or group of exact copies is combined on every partition
before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmix.functions.fuel import KNOWN_FUELS, normalize_fuel_name
from genmix.operators.generation import GENERATION_SQL
from genmix.operators.readings import by_area_day
from genmix.schema import FUEL_OUTPUT_COLUMNS, GRAIN

# The load rules, in the order a load is checked.
RULES = ("not_empty", "timestamps_present", "outputs_present", "min_records")
DEFAULT_MIN_RECORDS = 10000
# Copies of one row that a task writes in a row.
COPIES_PER_LOT = 10000


class ValidationError(ValueError):
    """A load broke a validation rule."""

    def __init__(self, rule: str, observed: int, detail: str = ""):
        self.rule = rule
        self.observed = observed
        super().__init__(f"load rejected by rule {rule!r} (observed {observed}){detail}")


def validation_report(g: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """The four load rules computed from one aggregate: rule, observed, passed."""
    counts = g.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("timestamp").isNull()).alias("nulls"),
                   F.count("output_mwh").alias("outputs"))
    n, nulls, outputs = F.col("n"), F.col("nulls"), F.col("outputs")
    def rule(name, observed, passed):
        return F.struct(F.lit(name).alias("rule"), observed.alias("observed"),
                        passed.alias("passed"))
    rows = F.array(rule("not_empty", n, n > 0),
                   rule("timestamps_present", nulls, nulls == 0),
                   rule("outputs_present", outputs, outputs > 0),
                   rule("min_records", n, n >= F.lit(min_records)))
    return counts.select(F.inline(rows)).select(
        "rule", F.col("observed").cast("bigint"), "passed")


@dataclass(frozen=True)
class LoadCheck:
    passed: bool
    rule: str | None
    observed: dict[str, int]


def check_load(g: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> LoadCheck:
    """Run ``validation_report`` (one job, one row per rule to the driver) and check it."""
    rows = {r["rule"]: r for r in validation_report(g, min_records).collect()}
    observed = {rule: int(rows[rule]["observed"]) for rule in RULES}
    for rule in RULES:
        if not rows[rule]["passed"]:
            return LoadCheck(False, rule, observed)
    return LoadCheck(True, None, observed)


def validate(g: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> LoadCheck:
    """Raise ``ValidationError`` for the first failing rule; otherwise return the outcome."""
    outcome = check_load(g, min_records)
    if not outcome.passed:
        raise ValidationError(outcome.rule, outcome.observed[outcome.rule])
    return outcome


def failed_rule(n_rows: Column, null_timestamps: Column, n_outputs: Column,
                min_records: int) -> Column:
    """The first failing load rule for a load's counts, NULL when all pass."""
    return (F.when(n_rows == 0, F.lit("not_empty"))
            .when(null_timestamps > 0, F.lit("timestamps_present"))
            .when(n_outputs == 0, F.lit("outputs_present"))
            .when(n_rows < F.lit(min_records), F.lit("min_records")))


def validation_by_report(rows: DataFrame, log: DataFrame,
                         min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """The load rules applied to each logged report on its own."""
    per_report = rows.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("null_timestamps"),
        F.count("output_mwh").alias("n_outputs"))
    ids = log.select("report_id").distinct()
    zero = F.lit(0).cast("bigint")
    out = (ids.join(per_report, "report_id", "left")
           .select("report_id",
                   F.coalesce("n_rows", zero).alias("n_rows"),
                   F.coalesce("null_timestamps", zero).alias("null_timestamps"),
                   F.coalesce("n_outputs", zero).alias("n_outputs")))
    return out.withColumn("failed_rule", failed_rule(
        F.col("n_rows"), F.col("null_timestamps"), F.col("n_outputs"), min_records))


def null_rate_profile(rows: DataFrame) -> DataFrame:
    """Per area: rows and counts of missing or out-of-range values."""
    return rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("day").isNull()).alias("null_day"),
        F.count_if(F.col("fuel_type").isNull()).alias("null_fuel"),
        F.count_if(F.col("output_mwh").isNull()).alias("null_output"),
        F.count_if(F.col("output_quality").isNull()).alias("null_quality"),
        F.count_if(~F.col("hour").between(1, 24)).alias("bad_hour"),
        F.count_if(F.col("output_mwh") < 0).alias("negative_output"))


def quality_code_distribution(g: DataFrame) -> DataFrame:
    """Per class and quality code: rows, rows without output, and total output."""
    return g.groupBy("generation_type", "output_quality").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("output_mwh").isNull()).alias("n_null_output"),
        F.sum("output_mwh").alias("total_output"))


def row_check(rows: DataFrame) -> Column:
    """The first basic check a fuel row breaks, NULL when it passes them all."""
    fuel = F.col("fuel_type")
    return (F.when(F.col("day").isNull(), F.lit("null_day"))
            .when(~F.coalesce(F.col("hour").between(1, 24), F.lit(False)),
                  F.lit("hour_out_of_range"))
            .when(fuel.isNull(), F.lit("null_fuel"))
            .when(~fuel.isin(*KNOWN_FUELS), F.lit("unknown_fuel"))
            .when(F.col("output_mwh").isNull(), F.lit("null_output")))


def with_reasons(rows: DataFrame) -> DataFrame:
    """Every fuel row with ``reason``: its first failing check, or NULL when clean.

    Beyond the row checks, every copy of an identical row except one is an
    'exact_repeat'. Identical rows are counted where an area's day is and written
    out again from their count. Groups of more than ``COPIES_PER_LOT`` copies are
    dealt out in lots, so no task writes a large group alone.
    """
    cols = list(rows.columns)
    counted = by_area_day(rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    is_large = F.col("_n") > COPIES_PER_LOT
    few = counted.where(~is_large).select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    lots = (counted.where(is_large)
            .withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_n"), F.lit(COPIES_PER_LOT))))
            .repartition(*cols, "_from"))
    last = F.least(F.col("_n"), F.col("_from") + (COPIES_PER_LOT - 1))
    copies = few.unionByName(lots.select(*cols, F.explode(F.sequence("_from", last)).alias("_copy")))
    reason = F.coalesce(row_check(rows), F.when(F.col("_copy") > 1, F.lit("exact_repeat")))
    return copies.select(*cols, reason.alias("reason"))


def fuel_name_variants(rows: DataFrame) -> DataFrame:
    """Per published fuel name: its normalized name, row count and whether it is exact."""
    return (rows.where(F.col("fuel_type").isNotNull())
            .groupBy("fuel_type").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("fuel_type", normalize_fuel_name(F.col("fuel_type")).alias("normalized_fuel"),
                    "n_rows", (F.col("fuel_type") == normalize_fuel_name(F.col("fuel_type")))
                    .alias("is_exact")))


def missing_hours_report(rows: DataFrame) -> DataFrame:
    """Area-days with missing hours (1 to 24) or hours lacking some of the day's fuels.

    Rows are first reduced to one row per (area, day, hour) with the hour's
    distinct fuel count; each area-day then holds at most 25 of those, so
    the per-day arrays are small and bounded.
    """
    valid = F.col("hour").between(1, 24)
    per_hour = (rows.where(F.col("day").isNotNull())
                .groupBy("area_id", "day", F.when(valid, F.col("hour")).alias("h"))
                .agg(F.count_distinct("fuel_type").alias("n_fuels")))
    per_day = per_hour.groupBy("area_id", "day").agg(
        F.collect_list(F.when(F.col("h").isNotNull(), F.struct("h", "n_fuels")))
        .alias("hours"))
    most = F.aggregate(F.col("hours"), F.lit(0).cast("bigint"),
                       lambda acc, x: F.greatest(acc, x["n_fuels"]))
    present = F.transform("hours", lambda x: x["h"])
    missing = F.filter(F.sequence(F.lit(1), F.lit(24)),
                       lambda h: ~F.array_contains(present, h))
    incomplete = F.size(F.filter("hours", lambda x: x["n_fuels"] < most))
    out = per_day.select("area_id", "day", F.size("hours").cast("int").alias("n_hours"),
                         missing.alias("missing_hours"),
                         incomplete.cast("int").alias("n_incomplete_hours"))
    return out.where((F.size("missing_hours") > 0) | (F.col("n_incomplete_hours") > 0))


def duplicate_grain_report(rows: DataFrame) -> DataFrame:
    """Grains (area, day, hour, fuel) seen more than once and how their rows differ.

    One aggregate keyed by the grain counts its rows and collects its
    distinct (report, output, quality) rows, so the collected set holds one
    entry per distinct row, never its copies.
    """
    distinct_rows = F.collect_set(F.struct("report_id", "output_mwh", "output_quality"))
    per_grain = by_area_day(rows).groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("n_rows"), distinct_rows.alias("distinct_rows"),
        F.min("output_mwh").alias("min_output"), F.max("output_mwh").alias("max_output"))
    d = F.col("distinct_rows")
    outputs = F.filter(F.transform(d, lambda r: r["output_mwh"]), lambda o: o.isNotNull())
    return (per_grain.where(F.col("n_rows") >= 2)
            .select(*GRAIN, "n_rows",
                    F.size(F.array_distinct(F.transform(d, lambda r: r["report_id"])))
                    .cast("bigint").alias("n_reports"),
                    (F.col("n_rows") - F.size(d)).cast("bigint").alias("n_exact_repeats"),
                    F.size(F.array_distinct(outputs)).cast("bigint").alias("n_outputs"),
                    "min_output", "max_output"))


def dedupe_exact_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equal to NULL)."""
    return by_area_day(rows).dropDuplicates()


def report_summary(rows: DataFrame, log: DataFrame) -> DataFrame:
    """One line per logged report: days covered, rows, missing outputs, total and landing lag."""
    reports = log.dropDuplicates(["report_id"]).select("report_id", "area_id", "landed_at")
    per_report = rows.groupBy("report_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("output_mwh").isNull()).alias("n_null_outputs"),
        F.sum("output_mwh").alias("total_output"))
    zero = F.lit(0).cast("bigint")
    return (reports.join(per_report, "report_id", "left")
            .select("report_id", "area_id", "landed_at", "first_day", "last_day",
                    F.coalesce("n_rows", zero).alias("n_rows"),
                    F.coalesce("n_null_outputs", zero).alias("n_null_outputs"),
                    "total_output",
                    F.date_diff(F.to_date("landed_at"), F.col("last_day")).cast("int")
                    .alias("lag_days")))


def area_freshness(areas: DataFrame, log: DataFrame, g: DataFrame) -> DataFrame:
    """Per area: latest hour start loaded, latest landing time and number of reports."""
    latest = g.groupBy("area_id").agg(F.max("timestamp").alias("latest_timestamp"))
    landed = log.groupBy("area_id").agg(F.max("landed_at").alias("latest_landed_at"),
                                        F.count_distinct("report_id").alias("n_reports"))
    return (areas.select("area_id", "area_code")
            .join(latest, "area_id", "left")
            .join(landed, "area_id", "left")
            .select("area_id", "area_code", "latest_timestamp", "latest_landed_at",
                    F.coalesce("n_reports", F.lit(0).cast("bigint")).alias("n_reports")))


# DuckDB statements over the table views that state what the operators return.
_G = f"({GENERATION_SQL}) g"
_ALL_COLS = ", ".join(FUEL_OUTPUT_COLUMNS)
VALIDATION_REPORT_SQL = (
    "WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE timestamp IS NULL) AS nulls, "
    f"count(output_mwh) AS outputs FROM {_G}) "
    "SELECT 'not_empty' AS rule, n AS observed, n > 0 AS passed FROM c UNION ALL "
    "SELECT 'timestamps_present', nulls, nulls = 0 FROM c UNION ALL "
    "SELECT 'outputs_present', outputs, outputs > 0 FROM c UNION ALL "
    "SELECT 'min_records', n, n >= 10000 FROM c")
VALIDATION_BY_REPORT_SQL = (
    "WITH p AS (SELECT report_id, count(*) AS n_rows, count(*) FILTER (WHERE day IS NULL) "
    "AS null_timestamps, count(output_mwh) AS n_outputs FROM fuel_output GROUP BY 1), "
    "r AS (SELECT DISTINCT report_id FROM report_log), "
    "j AS (SELECT r.report_id, coalesce(n_rows, 0) AS n_rows, coalesce(null_timestamps, 0) "
    "AS null_timestamps, coalesce(n_outputs, 0) AS n_outputs FROM r LEFT JOIN p USING (report_id)) "
    "SELECT *, CASE WHEN n_rows = 0 THEN 'not_empty' WHEN null_timestamps > 0 THEN "
    "'timestamps_present' WHEN n_outputs = 0 THEN 'outputs_present' WHEN n_rows < 10000 THEN "
    "'min_records' END AS failed_rule FROM j")
NULL_RATE_PROFILE_SQL = (
    "SELECT area_id, count(*) AS n_rows, count(*) FILTER (WHERE day IS NULL) AS null_day, "
    "count(*) FILTER (WHERE fuel_type IS NULL) AS null_fuel, "
    "count(*) FILTER (WHERE output_mwh IS NULL) AS null_output, "
    "count(*) FILTER (WHERE output_quality IS NULL) AS null_quality, "
    "count(*) FILTER (WHERE hour NOT BETWEEN 1 AND 24) AS bad_hour, "
    "count(*) FILTER (WHERE output_mwh < 0) AS negative_output FROM fuel_output GROUP BY 1")
QUALITY_CODE_DISTRIBUTION_SQL = (
    "SELECT generation_type, output_quality, count(*) AS n_rows, "
    "count(*) FILTER (WHERE output_mwh IS NULL) AS n_null_output, "
    f"sum(output_mwh)::BIGINT AS total_output FROM {_G} GROUP BY 1, 2")
_KNOWN_SQL = ", ".join(f"'{f}'" for f in KNOWN_FUELS)
QUARANTINE_BAD_ROWS_SQL = (
    f"SELECT {_ALL_COLS}, reason FROM (SELECT *, CASE WHEN day IS NULL THEN 'null_day' "
    "WHEN hour IS NULL OR hour NOT BETWEEN 1 AND 24 THEN 'hour_out_of_range' "
    "WHEN fuel_type IS NULL THEN 'null_fuel' "
    f"WHEN fuel_type NOT IN ({_KNOWN_SQL}) THEN 'unknown_fuel' "
    "WHEN output_mwh IS NULL THEN 'null_output' "
    f"WHEN row_number() OVER (PARTITION BY {_ALL_COLS}) > 1 THEN 'exact_repeat' END AS reason "
    "FROM fuel_output) q WHERE reason IS NOT NULL")
_NORMALIZED_SQL = "upper(regexp_replace(fuel_type, '[\\p{Zs}\\p{Zl}\\p{Zp}\\p{Cc}\\p{Cf}]', '', 'g'))"
FUEL_NAME_VARIANTS_SQL = (
    f"SELECT fuel_type, {_NORMALIZED_SQL} AS normalized_fuel, count(*) AS n_rows, "
    f"fuel_type = {_NORMALIZED_SQL} AS is_exact FROM fuel_output WHERE fuel_type IS NOT NULL "
    "GROUP BY 1")
MISSING_HOURS_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT area_id, day FROM fuel_output WHERE day IS NOT NULL), "
    "h AS (SELECT area_id, day, hour, count(DISTINCT fuel_type) AS n FROM fuel_output "
    "WHERE day IS NOT NULL AND hour BETWEEN 1 AND 24 GROUP BY 1, 2, 3), "
    "a AS (SELECT area_id, day, list(hour) AS hours, max(n) AS most, count(*) AS n_hours "
    "FROM h GROUP BY 1, 2), "
    "i AS (SELECT h.area_id, h.day, count(*) FILTER (WHERE h.n < a.most) AS inc "
    "FROM h JOIN a USING (area_id, day) GROUP BY 1, 2), "
    "s AS (SELECT d.area_id, d.day, CAST(coalesce(a.n_hours, 0) AS INTEGER) AS n_hours, "
    "CAST(list_filter(range(1, 25), lambda x: NOT list_contains(coalesce(a.hours, []), x)) "
    "AS INTEGER[]) AS missing_hours, CAST(coalesce(i.inc, 0) AS INTEGER) AS n_incomplete_hours "
    "FROM d LEFT JOIN a USING (area_id, day) LEFT JOIN i USING (area_id, day)) "
    "SELECT * FROM s WHERE len(missing_hours) > 0 OR n_incomplete_hours > 0")
DUPLICATE_GRAIN_REPORT_SQL = (
    f"WITH d AS (SELECT {_ALL_COLS}, count(*) AS c FROM fuel_output GROUP BY ALL) "
    "SELECT area_id, day, hour, fuel_type, sum(c)::BIGINT AS n_rows, "
    "count(DISTINCT report_id) AS n_reports, (sum(c) - count(*))::BIGINT AS n_exact_repeats, "
    "count(DISTINCT output_mwh) AS n_outputs, min(output_mwh) AS min_output, "
    "max(output_mwh) AS max_output FROM d GROUP BY 1, 2, 3, 4 HAVING sum(c) >= 2")
DEDUPE_EXACT_ROWS_SQL = f"SELECT DISTINCT {_ALL_COLS} FROM fuel_output"
REPORT_SUMMARY_SQL = (
    "WITH r AS (SELECT DISTINCT report_id, area_id, landed_at FROM report_log), "
    "p AS (SELECT report_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_rows, "
    "count(*) FILTER (WHERE output_mwh IS NULL) AS n_null_outputs, sum(output_mwh)::BIGINT "
    "AS total_output FROM fuel_output GROUP BY 1) "
    "SELECT r.report_id, r.area_id, r.landed_at, first_day, last_day, coalesce(n_rows, 0) "
    "AS n_rows, coalesce(n_null_outputs, 0) AS n_null_outputs, total_output, "
    "CAST(CAST(r.landed_at AS DATE) - last_day AS INTEGER) AS lag_days "
    "FROM r LEFT JOIN p USING (report_id)")
AREA_FRESHNESS_SQL = (
    "WITH t AS (SELECT area_id, max(timestamp) AS latest_timestamp "
    f"FROM {_G} GROUP BY 1), "
    "l AS (SELECT area_id, max(landed_at) AS latest_landed_at, count(DISTINCT report_id) "
    "AS n_reports FROM report_log GROUP BY 1) "
    "SELECT a.area_id, a.area_code, latest_timestamp, latest_landed_at, "
    "coalesce(n_reports, 0) AS n_reports FROM grid_areas a LEFT JOIN t USING (area_id) "
    "LEFT JOIN l USING (area_id)")


def landing_lag_by_area(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Per area: reports with a day, and the median and 90th percentile landing lag in days.

    The lag of a report is the days from its last day to the date it landed
    (as in ``report_summary``); percentiles interpolate between reports.
    """
    lags = report_summary(rows, log).where(F.col("lag_days").isNotNull())
    return lags.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.percentile(F.col("lag_days"), F.lit(0.5)).alias("median_lag_days"),
        F.percentile(F.col("lag_days"), F.lit(0.9)).alias("p90_lag_days"),
        F.max("lag_days").alias("max_lag_days"))


LANDING_LAG_BY_AREA_SQL = (
    f"SELECT area_id, count(*) AS n_reports, quantile_cont(lag_days, 0.5) AS median_lag_days, "
    "quantile_cont(lag_days, 0.9) AS p90_lag_days, max(lag_days) AS max_lag_days "
    f"FROM ({REPORT_SUMMARY_SQL}) s WHERE lag_days IS NOT NULL GROUP BY 1")
