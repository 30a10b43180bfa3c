"""Vectors of list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(column: str) -> Column:
    """Whether a list of numbers is not null and holds finite numbers only."""
    return F.coalesce(F.forall(column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """One row of doubles per list; shorter lists are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(pc.list_value_length(column), dtype=np.int64)
    values = np.asarray(column.flatten(), dtype=np.float64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    if width is None or width == out.shape[1]:
        return out
    fitted = np.zeros((len(out), width))
    shared = min(width, out.shape[1])
    fitted[:, :shared] = out[:, :shared]
    return fitted


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component first, so no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
