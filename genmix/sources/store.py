"""Writing result tables that are split by a status column."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders that a task writes to side by side; with more of them it sorts the rest of its rows.
OPEN_FOLDERS = 8


@dataclass(frozen=True)
class Split:
    clean_path: str
    quarantine_path: str
    clean: DataFrame
    quarantine: DataFrame


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write partitioned tables row by row, where Spark would sort all their rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_split(rows_with_reason: DataFrame, out: str, reason: str = "reason",
                partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> Split:
    """Write rows without a reason to ``out/clean`` and the others to ``out/quarantine``.

    Both tables come from one job: the rows are written once, partitioned by
    their status (and then by ``partition_by``), so the input is computed a
    single time.
    """
    status = F.when(F.col(reason).isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    spark = rows_with_reason.sparkSession
    with unsorted_writes(spark):
        (rows_with_reason.withColumn("status", status)
         .write.mode(mode).partitionBy("status", *partition_by).parquet(out))
    clean_path, quarantine_path = f"{out}/status=clean", f"{out}/status=quarantine"
    cols = list(rows_with_reason.columns)
    schema = rows_with_reason.schema
    return Split(clean_path, quarantine_path,
                 read_or_empty(spark, clean_path, schema).drop(reason),
                 read_or_empty(spark, quarantine_path, schema).select(*cols))


def read_or_empty(spark, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written there."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
