"""Exact search for the highest inner products of integer vectors.

Queries and candidates are dealt to tiles: a block of queries meets a shard of
candidates in one matrix product, and only each query's best rows leave the
tile. The lists of a query are then merged in a tree, a few tiles at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genmix.llm.vectors import finite_vector, matrix

SHARD_ROWS = 4096    # candidates of a tile, about
BLOCK_ROWS = 1024    # queries of a tile, about
MERGED_TILES = 16    # lists of a query that are merged at a time
QUERY_STEP = 128     # queries multiplied at a time within a tile


def tile_best(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best rows of a shard: query ids, row ids and scores.

    Products are exact: doubles where every sum and its tie-break stay below
    2**53, Python integers otherwise (cut to the range of a long).
    """
    order = np.argsort(ids)
    shard, ids = shard[order], ids[order]
    n = len(ids)
    bound = np.abs(queries).max(initial=0) * np.abs(shard).max(initial=0) * max(1, shard.shape[1])
    exact = (bound + 1) * n < 2 ** 53
    out = []
    for first in range(0, len(queries), QUERY_STEP):
        own = slice(first, first + QUERY_STEP)
        if exact:
            score = queries[own] @ shard.T
            place = score * n - np.arange(n)  # one order for score and smaller id
        else:
            whole = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(x.shape)
            score = np.clip(whole(queries[own]) @ whole(shard).T, -2 ** 63, 2 ** 63 - 1)
            place = score * n - np.arange(n)
        own_row = np.searchsorted(ids, query_ids[own])
        hit = (own_row < n) & (ids[np.minimum(own_row, n - 1)] == query_ids[own])
        place[np.flatnonzero(hit), own_row[hit]] = -np.inf
        best = np.argsort(-place, axis=1)[:, :k] if n <= 4 * k or not exact else \
            np.argpartition(-place, k, axis=1)[:, :k]
        q = np.repeat(np.arange(len(best)), best.shape[1])
        best = best.ravel()
        kept = ~(hit[q] & (own_row[q] == best))
        q, best = q[kept], best[kept]
        out.append((query_ids[own][q], ids[best], score[q, best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def search(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables have ``vec_id`` (long, unique) and ``vector`` (numbers without
    a fraction). Returns ``query_id, rank, vec_id, score``; equal scores rank by
    the smaller id, a query never finds its own id, and gets all candidates if
    there are fewer than k. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as filled up with zeros.
    Every query must meet every candidate, so the work grows with their
    product; a tile's memory does not.
    """
    vector = F.col("vector").cast("array<double>")
    usable = lambda df: df.where(finite_vector("vector")).select("vec_id", vector.alias("vector"))
    queries, candidates = usable(queries), usable(candidates)
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New names on one side: Spark mixes up a cogroup's columns when both come from one table.
    left = (queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
            .withColumnsRenamed({"vec_id": "query_id", "vector": "query_vector"}))
    right = candidates.withColumn("shard", part(shards)).withColumn("block", every(blocks))

    def run(key: tuple, own: pa.Table, shard: pa.Table) -> pa.Table:
        names = ["query_id", "tile", "vec_id", "score"]
        if not own.num_rows or not shard.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64())], names)
        width = max(pc.max(pc.list_value_length(x)).as_py()
                    for x in (own["query_vector"], shard["vector"]))
        query, row, score = tile_best(matrix(own["query_vector"], width), own["query_id"].to_numpy(),
                                      matrix(shard["vector"], width), shard["vec_id"].to_numpy(), k)
        return pa.table([query, np.full(len(query), key[1].as_py(), np.int32), row, score], names)

    best = (left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
            .applyInArrow(run, "query_id long, tile int, vec_id long, score long"))
    order = [F.desc("score"), F.asc("vec_id")]
    while shards > MERGED_TILES:
        shards = -(-shards // MERGED_TILES)
        best = best.withColumn("tile", F.floor(F.col("tile") / MERGED_TILES).cast("int"))
        merged = W.partitionBy("query_id", "tile").orderBy(*order)
        best = best.withColumn("rank", F.row_number().over(merged)).where(f"rank <= {k}").drop("rank")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(*order))
    return (best.withColumn("rank", rank).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
