"""Reading the stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genmix.schema import TABLE_SCHEMAS
from genmix.session import n_executors


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root`` (a Parquet file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema (no inference pass)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_in_turn(files: DataFrame) -> DataFrame:
    """Let each executor scan one part of a table of whole documents at a time.

    A Parquet row group may keep all its documents in one dictionary page, which takes
    hundreds of MB once unpacked. A scan on every core would hold as many of them at once.
    """
    return files.coalesce(n_executors(files.sparkSession))


def fuel_output(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fuel_output")


def report_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_log")


def grid_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_areas")


def report_files(spark: SparkSession, root: str) -> DataFrame:
    return read_in_turn(read_table(spark, root, "report_files"))
