"""Joining fact rows to an aggregate whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.session import shared_dir

# Largest aggregate, in bytes of its values, that is sent whole to every executor.
BROADCAST_BYTE_LIMIT = 64 << 20


def value_bytes(df: DataFrame) -> int:
    """Bytes of all values: the length of texts, 8 for each other column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    row = sum(texts, F.lit(8 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row)).first()[0] or 0


def join_aggregate(facts: DataFrame, aggregate: DataFrame, keys: list[str],
                   how: str = "inner", max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT
                   ) -> DataFrame:
    """Join fact rows to a per-key aggregate of them, NULL keys equal to NULL keys.

    The aggregate is computed once and saved to the shared checkpoint folder
    (reliable, survives executor loss), then measured. When its values take at
    most ``max_broadcast_bytes`` it is broadcast, so the fact rows are joined
    where they are read and never shuffled. Otherwise a shuffle join is used,
    and adaptive execution splits partitions of hot keys.
    """
    shared_dir(aggregate.sparkSession)
    saved = aggregate.checkpoint(eager=True)
    small = value_bytes(saved) <= max_broadcast_bytes
    right = F.broadcast(saved) if small else saved
    f = facts.alias("f")
    a = right.alias("a")
    cond = None
    for k in keys:
        term = F.col(f"f.{k}").eqNullSafe(F.col(f"a.{k}"))
        cond = term if cond is None else cond & term
    extra = [F.col(f"a.{c}") for c in saved.columns if c not in keys]
    return f.join(a, cond, how).select(*[F.col(f"f.{c}") for c in facts.columns], *extra)
