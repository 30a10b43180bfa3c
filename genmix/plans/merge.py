"""Merging reports into a keyed readings table, month by month.

The table holds one current set of rows per grain (area, day, hour, fuel name as
published): the distinct rows of the last landed report with that grain, with its
landing time. What is merged later only replaces what landed earlier, so
reports, or parts of them, can be merged in any order, together or again, with
the same result.

A version of the table is a list of months and the folder that holds each one.
A merge rewrites the months it touches and takes over the folders of all others.
The new list is written last, as one marker, so readers see the table before or
after a merge. The ids of merged reports are stored with each merge, so a rerun
or restart merges only new reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genmix.operators.joins import join_aggregate
from genmix.operators.readings import by_day_range, latest_versions, report_order
from genmix.schema import FUEL_OUTPUT, READING_COLUMNS
from genmix.sources.snapshots import SnapshotStore, load_id

LANDED = T.StructField("landed_at", T.TimestampNTZType())
READINGS = T.StructType([*(FUEL_OUTPUT[c] for c in READING_COLUMNS), LANDED])
MERGED = T.StructType([T.StructField("report_id", T.LongType()), LANDED])
NO_MONTH = "none"


def month_of(day: Column | str) -> Column:
    """The part of the table that a day belongs to, such as 2026-01; readings without a day have their own."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(NO_MONTH)).alias("month")


def current_parts(store: SnapshotStore) -> dict[str, str]:
    """The folder of every month in the current version."""
    marker = store.current()
    return marker.info["months"] if marker else {}


def read_parts(spark: SparkSession, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], READINGS)
    return spark.read.schema(READINGS).parquet(*parts)


def stage_merge(store: SnapshotStore, incoming: DataFrame) -> tuple[str, dict[str, str], list[str]]:
    """Write the months that ``incoming`` touches, merged with what they hold, to a new folder.

    Returns the folder, the table's months after the merge and the touched ones.
    The new version still has to be marked. Months are bounded by the calendar, and
    each task writes a few days in a row, so the rows are shuffled only once.
    """
    touched = sorted(r["month"] for r in incoming.select(month_of("day")).distinct().collect())
    parts = current_parts(store)
    old = read_parts(store.spark, [parts[m] for m in touched if m in parts])
    path = store.new_snapshot_path("readings")
    merged = latest_versions(old.unionByName(incoming.select(*READINGS.fieldNames())), ["landed_at", "report_id"],
                             deal=by_day_range)
    merged.select(*READINGS.fieldNames(), month_of("day")).write.partitionBy("month").parquet(path)
    return path, parts | {m: f"{path}/month={m}" for m in touched}, touched


def merge_reports(rows: DataFrame, log: DataFrame, root: str,
                  reports_per_merge: int | None = None) -> str | None:
    """Merge every report of ``log`` not yet merged into the readings table below ``root``.

    Reports are merged in landing order, all pending ones in one merge or
    ``reports_per_merge`` at a time. Returns the folder that the last merge of
    this call wrote, or None when there was nothing to merge.
    """
    spark = rows.sparkSession
    store = SnapshotStore(spark, root)
    pending = report_order(log).join(store.read_loads("merged", MERGED), "report_id", "left_anti")
    if reports_per_merge is None:
        steps = [pending] if pending.limit(1).count() else []
    else:
        ordered = [tuple(r) for r in pending.orderBy("landed_at", "report_id").select(*MERGED.names).collect()]
        steps = [spark.createDataFrame(ordered[k:k + reports_per_merge], MERGED)
                 for k in range(0, len(ordered), reports_per_merge)]
    path = None
    for step in steps:
        path, months, _ = stage_merge(store, join_aggregate(rows, step, ["report_id"]))
        step.select(*MERGED.names).write.parquet(f"{store.root}/merged/load={load_id(path)}")
        store.commit(path, {"months": months})
    return path


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current readings table below ``root`` (empty when nothing was merged)."""
    parts = current_parts(SnapshotStore(spark, root))
    return read_parts(spark, list(parts.values())).select(*READING_COLUMNS)


# DuckDB statement for the readings after merging every report: per grain, the
# distinct rows of the last landed report that holds it.
MERGE_REVISED_READINGS_SQL = (
    "WITH k AS (SELECT DISTINCT f.*, o.landed_at FROM fuel_output f JOIN (SELECT report_id, "
    "max(landed_at) AS landed_at FROM report_log GROUP BY 1) o USING (report_id)), "
    "w AS (SELECT area_id, day, hour, fuel_type, arg_max(report_id, (landed_at, report_id)) "
    "AS report_id FROM k GROUP BY ALL) "
    "SELECT k.area_id, k.day, k.hour, k.fuel_type, k.output_mwh, k.output_quality, k.report_id "
    "FROM k JOIN w ON k.report_id = w.report_id AND k.area_id IS NOT DISTINCT FROM w.area_id "
    "AND k.day IS NOT DISTINCT FROM w.day AND k.hour IS NOT DISTINCT FROM w.hour "
    "AND k.fuel_type IS NOT DISTINCT FROM w.fuel_type")
