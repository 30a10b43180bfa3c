"""Linking rows within groups, and the connected components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genmix.session import run_dir

# Largest table of (id, component) pairs, in rows of 16 bytes, that is sent to every task.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder, which outlives executors."""
    path = run_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(pairs: DataFrame) -> DataFrame:
    """Mark a saved table of few narrow columns for broadcast if it is small enough."""
    return F.broadcast(pairs) if pairs.count() <= BROADCAST_ROWS else pairs


def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from batches sorted by their first column, and group offsets."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        new = waiting and waiting[-1].column(0)[-1].as_py() != keys[0]
        if not new and not len(change):
            waiting.append(batch)
            continue
        last = int(change[-1]) if len(change) else 0
        if last or waiting:
            yield whole_groups([*waiting, batch.slice(0, last)])
        waiting = [batch.slice(last)]
    if waiting:
        yield whole_groups(waiting)


def whole_groups(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column(0).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def in_blocks(df: DataFrame, key: str, row_id: str, size: str | Column, most: int) -> DataFrame:
    """Deal rows to groups (``task_key``) in which all pairs of rows of one ``key`` meet.

    Groups whose ``size`` adds up to at most ``most`` stay whole. Larger ones
    are split into blocks by a hash of ``row_id``, and every two blocks meet, so
    no group holds more than about twice ``most``. To count each pair once, take
    rows of the same ``block`` only in groups that are ``one_block``.
    """
    large = (df.groupBy(key).agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
             .where("blocks > 1"))
    block = F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.struct(
                            F.xxhash64(key, F.least(i, "block"), F.greatest(i, "block")).alias("k"),
                            (i == F.col("block")).alias("one")))
    return (df.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", block).withColumn("meet", F.explode(meets))
            .withColumns({"task_key": F.col("meet.k"), "one_block": F.col("meet.one")})
            .drop("blocks", "meet"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component (smallest member) of every node of ``edges`` (columns a and b, long).

    Alternates between pointing each node's larger neighbours and its smaller
    ones at its smallest neighbour until nothing changes. Every step is one
    aggregate and one join by node, so a node with very many links is combined
    before the shuffle, and its rows can be split. Links never reach the driver.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("e")).select("e.*").where("a != b").distinct()
        edges = saved(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = edges.select("a", F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct()).toDF("node", "component")


def grouped_links(n: int, neighbours) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, row) that connect the rows of a group as all their links would.

    ``neighbours(row, others)`` tells which of ``others`` a row is linked with.
    Rows are visited breadth first and compared only with rows not reached yet.
    """
    left, a, b = np.arange(n), [], []
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
            continue
        row = queue.pop()
        found = neighbours(row, left)
        if found.any():
            hit = left[found]
            a.append(np.full(len(hit), row))
            b.append(hit)
            queue.extend(hit.tolist())
            left = left[~found]
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(a), np.concatenate(b)
