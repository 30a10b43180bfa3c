"""The generation table and its row filters.

``with_generation_columns`` adds the fuel class and the hour start to loaded
fuel rows; every analytic operator works on that shape. The filters keep
rows by date range or class and stay narrow (no shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.functions.fuel import FUEL_CLASS_SQL, LOW_CARBON_CLASSES, classify_fuel
from genmix.functions.time import HOUR_START_SQL, hour_start
from genmix.schema import FUEL_GENERATION_COLUMNS, GENERATION_COLUMNS

# The dashboard's default report range, both ends included.
DEFAULT_START = dt.date(2026, 1, 1)
DEFAULT_END = dt.date(2026, 8, 19)


def with_generation_columns(rows: DataFrame) -> DataFrame:
    """Add ``generation_type`` (fuel class) and ``timestamp`` (hour start)."""
    return (rows.withColumn("generation_type", classify_fuel(F.col("fuel_type")))
            .withColumn("timestamp", hour_start(F.col("day"), F.col("hour"))))


def generation_table(fuel_rows: DataFrame) -> DataFrame:
    """Loaded fuel rows with class and hour start, one row per input row."""
    return with_generation_columns(fuel_rows).select(*FUEL_GENERATION_COLUMNS)


def record_generation_table(records: DataFrame) -> DataFrame:
    """Parsed report records (day, hour, fuel, output, quality) with class and hour start."""
    return with_generation_columns(records).select(*GENERATION_COLUMNS)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def check_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    """Parse a date range; a start after the end is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    return s, e


def in_date_range(g: DataFrame, start: dt.date | str = DEFAULT_START,
                  end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Rows whose hour start's date lies in ``[start, end]``.

    The test is on the hour start's date, never on ``day``. When the frame
    still carries ``day`` and ``hour``, an implied bound on ``day`` is added
    so the Parquet scan can skip row groups: for hours 0 to 25 the hour
    start's date is within one day of ``day``; other hours are always read.
    A ``year`` partition column, when present, is pruned the same way.
    """
    s, e = check_range(start, end)
    cond = F.to_date("timestamp").between(F.lit(s), F.lit(e))
    cols = set(g.columns)
    if {"day", "hour"} <= cols:
        near = F.col("day").between(F.lit(s - dt.timedelta(days=1)),
                                    F.lit(e + dt.timedelta(days=1)))
        cond = (near | (F.col("hour") < 0) | (F.col("hour") > 25)) & cond
    if "year" in cols:
        cond = F.col("year").between(F.lit(s.year), F.lit(e.year)) & cond
    return g.where(cond)


def low_carbon_only(g: DataFrame) -> DataFrame:
    """Rows classed Nuclear or Renewable."""
    return g.where(F.col("generation_type").isin(*LOW_CARBON_CLASSES))


# Preview order; day and hour last only break ties between equal hour starts.
PREVIEW_ORDER = ["timestamp", "area_id", "report_id", "fuel_type", "output_mwh",
                 "output_quality", "day", "hour"]


def preview(g: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs last).

    Planned as a per-partition top-n followed by a merge of n rows each, so
    the table is never sorted as a whole.
    """
    keys = [c for c in (order_by or PREVIEW_ORDER) if c in g.columns]
    return g.orderBy(*[F.col(c).asc_nulls_last() for c in keys]).limit(n)


def dataset_profile(g: DataFrame) -> DataFrame:
    """Row count, column count and column names of a table, in one row."""
    names = g.columns
    return g.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in names]).alias("column_names"))


# DuckDB statements over a ``fuel_output`` view that state what the operators return.
GENERATION_SQL = (f"SELECT *, {FUEL_CLASS_SQL} AS generation_type, "
                  f"{HOUR_START_SQL} AS timestamp FROM fuel_output")
DEFAULT_RANGE_SQL = ("CAST(timestamp AS DATE) BETWEEN DATE '2026-01-01' "
                     "AND DATE '2026-08-19'")
GENERATION_TABLE_SQL = GENERATION_SQL
DATE_RANGE_FILTER_SQL = f"SELECT * FROM ({GENERATION_SQL}) g WHERE {DEFAULT_RANGE_SQL}"
LOW_CARBON_FILTER_SQL = (f"SELECT * FROM ({GENERATION_SQL}) g "
                         "WHERE generation_type IN ('Nuclear', 'Renewable')")
DATASET_PROFILE_SQL = (
    "SELECT count(*) AS n_rows, 9 AS n_columns, ['area_id', 'report_id', 'day', 'hour', "
    "'fuel_type', 'output_mwh', 'output_quality', 'generation_type', 'timestamp'] "
    "AS column_names FROM fuel_output")
PREVIEW_ROWS_SQL = (
    f"SELECT * FROM ({GENERATION_SQL}) g ORDER BY timestamp NULLS LAST, area_id NULLS LAST, "
    "report_id NULLS LAST, fuel_type NULLS LAST, output_mwh NULLS LAST, "
    "output_quality NULLS LAST, day NULLS LAST, hour NULLS LAST LIMIT 10")
