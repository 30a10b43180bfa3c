"""Near-duplicate vectors through a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), nearest
first. Inverted lists hold, for each label and pivot, the vectors that name
it. Two vectors of a list that share enough pivots are compared by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.links import connected_components, in_blocks, key_runs, saved
from genmix.llm.vectors import finite_vector, matrix, unit_rows

PIVOTS = 128       # most reference points
SAMPLE_ROWS = 4096  # vectors, about, that the pivots are chosen from
APART = 0.8        # cosine that two pivots stay below, so that no dense group holds many of them
NEAREST = 8        # pivots that describe a vector
SHARED = 3         # pivots that two vectors must share to be compared
LIST_ROWS = 4096   # longer inverted lists are compared in blocks of this many
STEP = 256         # rows compared with a list at a time


def spread(unit: np.ndarray) -> np.ndarray:
    """The first rows, at most PIVOTS, that are far from every row taken before them."""
    taken, left = [], unit
    while len(left) and len(taken) < PIVOTS:
        taken.append(left[0])
        left = left[left @ left[0] < APART]
    return np.array(taken)


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``nearest``: the numbers of each vector's nearest pivots, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = matrix(batch.column(3), pivots.shape[1]) @ pivots.T
                order = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(order) + 1) * order.shape[1], pa.int32()),
                    pa.array(order.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists],
                                                 [*batch.schema.names, "nearest"])

    return vectors.mapInArrow(run, "vec_id long, copies long, same string, vector array<double>, "
                                   "nearest array<int>")


def list_links(pivot: np.ndarray, nearest: np.ndarray, rows: np.ndarray, block: np.ndarray,
               one_block: np.ndarray, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row of one inverted list is linked with, and the smallest row it reaches.

    A pair belongs to the list of the smallest pivot it shares, so that it is
    found once however many lists hold it. Only the links of STEP rows are held
    at a time, because a dense list has nearly as many links as pairs.
    """
    named = np.zeros((len(rows), PIVOTS), np.float32)
    named[np.arange(len(rows))[:, None], nearest] = 1
    before = named.copy()
    before[:, pivot[0]:] = 0
    at = np.arange(len(rows))
    links, root = np.zeros(len(rows)), at
    for first in range(0, len(rows), STEP):
        part = slice(first, first + STEP)
        found = (named[part] @ named.T >= min(SHARED, nearest.shape[1])) & (before[part] @ before.T == 0)
        found &= rows[part] @ rows.T >= cosine
        x, y = np.nonzero(found)
        x = x + first
        kept = (x < y) & (one_block[x] | (block[x] != block[y]))
        x, y = x[kept], y[kept]
        if len(x):
            links += np.bincount(x, copies[y], len(rows)) + np.bincount(y, copies[x], len(rows))
            root = roots(len(rows), np.concatenate([at, x]), np.concatenate([root, y]))
    return links, root


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row each of n rows reaches by links."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    label_column: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal labels whose cosine is at least ``cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    with it), ``component_id`` (smallest id reachable) and ``kept``. A vector
    that is null, zero or of another length, that holds null or non-finite
    components, or whose label is null, is linked with nothing. Ids are
    integers, unique and not null; other columns are ignored. Equal vectors are
    combined first and counted by their number. No link is wrong; how many are
    found follows from PIVOTS, NEAREST and SHARED.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    usable = finite_vector("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    same = F.concat_ws(":", F.size("vector"), "label")
    usable_rows = rows.where(usable).withColumn("same", same)
    classes = saved(usable_rows.groupBy("same", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("vec_id", "copies", "same", "vector"))
    parts = -(-classes.count() // SAMPLE_ROWS)
    sample = (classes.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))) == 0)
              .select(F.xxhash64("vec_id").alias("place"), "vector").toArrow().sort_by("place"))
    if not sample.num_rows:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = spread(unit_rows(matrix(sample.column(1))))
    lists = (describe(classes, pivots).withColumn("pivot", F.explode("nearest"))
             .withColumn("list", F.xxhash64("same", "pivot")).withColumn("one", F.lit(1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in key_runs(batches):
            ids, copies, pivot, block = (table.column(c).to_numpy() for c in
                                         ("vec_id", "copies", "pivot", "block"))
            one_block = table.column("one_block").to_numpy()
            nearest = table.column("nearest").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            for first, last in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                if last - first < 2:
                    continue
                own = slice(first, last)
                unit = unit_rows(matrix(table.column("vector").slice(first, last - first)))
                links, root = list_links(pivot[own], nearest[own], unit, block[own], one_block[own],
                                         copies[own], cosine)
                some = np.flatnonzero(links)
                if not len(some):
                    continue
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own][some]), pa.array(links[some].astype(np.int64)),
                     pa.array(ids[own][root[some]])], ["vec_id", "links", "root"])

    found = saved(
        in_blocks(lists, "list", "vec_id", "one", LIST_ROWS)
        .select("task_key", "vec_id", "copies", "pivot", "block", "one_block", "nearest", "vector")
        .repartition("task_key").sortWithinPartitions("task_key")
        .mapInArrow(run, "vec_id long, links long, root long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labels = (classes.join(links, "vec_id", "left")
              .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
              .select("same", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    linked = usable_rows.join(labels, ["same", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
