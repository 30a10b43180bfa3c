"""Daily totals that stay right while revised reports stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from genmix.functions.fuel import FUEL_CLASS_SQL
from genmix.functions.time import HOUR_START_SQL
from genmix.operators.generation import with_generation_columns
from genmix.operators.readings import CURRENT_READINGS_SQL, with_landing
from genmix.plans.merge import current_parts, month_of, read_parts, stage_merge
from genmix.sources.snapshots import SnapshotStore, load_id
from genmix.streaming.sinks import batch_key, start

TOTALS = T.StructType([
    T.StructField("area_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("generation_type", T.StringType()), T.StructField("total_generation", T.LongType()),
    T.StructField("n_readings", T.LongType())])


def _totals_path(store: SnapshotStore, readings_part: str) -> str:
    """Where the totals of a month's readings are stored, for ``.../load=<id>/month=<month>``."""
    return f"{store.root}/totals/load={load_id(readings_part)}/{readings_part.rsplit('/', 1)[1]}"


def revised_daily_generation(rows: DataFrame, log: DataFrame, root: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain daily totals per area and class of current readings below ``root``.

    Each batch is merged into a stored readings table, where a later report's
    value takes the place of an earlier one; then the totals of the months it
    touched are computed anew from their readings, so replaced values no longer
    count. One marker publishes both. ``log`` gives the landing times; a report's entry
    has to be there before its rows arrive.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(batch.sparkSession, root)
        key = batch_key(checkpoint, batch_id)
        if store.committed(key):
            return
        path, months, touched = stage_merge(store, with_landing(batch, log))
        readings = with_generation_columns(read_parts(batch.sparkSession, [months[m] for m in touched]))
        (readings.groupBy(month_of("day"), "area_id", F.to_date("timestamp").alias("date"), "generation_type")
         .agg(F.sum("output_mwh").alias("total_generation"), F.count("*").alias("n_readings"))
         .write.partitionBy("month").parquet(f"{store.root}/totals/load={load_id(path)}"))
        store.commit(path, {"months": months}, key=key)

    return start(rows, handle, checkpoint, available_now=available_now)


def read_revised_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals after the last finished batch; readings without a day are left out.

    Hours past midnight belong to the next date, so two months may add to one date.
    """
    store = SnapshotStore(spark, root)
    parts = [_totals_path(store, part) for part in current_parts(store).values()]
    stored = spark.read.schema(TOTALS).parquet(*parts) if parts else spark.createDataFrame([], TOTALS)
    return stored.where("date IS NOT NULL").groupBy("area_id", "date", "generation_type").agg(
        F.sum("total_generation").alias("total_generation"), F.sum("n_readings").alias("n_readings"))


# DuckDB statement for the totals once all rows have arrived.
STREAM_REVISED_DAILY_GENERATION_SQL = (
    f"SELECT area_id, {HOUR_START_SQL}::DATE AS date, {FUEL_CLASS_SQL} AS generation_type, "
    "sum(output_mwh)::BIGINT AS total_generation, count(*) AS n_readings "
    f"FROM ({CURRENT_READINGS_SQL}) r WHERE day IS NOT NULL GROUP BY 1, 2, 3")
