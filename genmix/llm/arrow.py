"""Helpers for functions that work on Arrow record batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Texts are worked on in chunks of about this many bytes, so a task's memory
# follows the chunk (or one very long text), not the record batch.
CHUNK_BYTES = 1 << 20
# Largest record batch that Spark sends to a worker, but for a single longer row.
BATCH_BYTES = 8 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bounded_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that sends texts to workers in batches of few bytes.

    By default a batch may take so much that the copies on both sides fill an
    executor. A limit that the session already states is kept.
    """
    conf = docs.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, str(BATCH_BYTES))
    return docs


def frees_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task give back what it has freed when it ends.

    Worker processes live on for later stages, and without this they keep the
    memory of their largest task. Only the GNU C library needs it.
    """
    def task(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (first, end) of ``column`` with at most ``limit`` bytes, or one row."""
    return row_chunks(np.asarray(pc.binary_length(column).fill_null(0)), limit)


def row_chunks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges (first, end) of rows whose sizes add up to at most ``limit``, or one row."""
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, end
        first = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and n + 1 offsets (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def list_column(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per row from its flat values and n + 1 offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def schema_with(df: DataFrame, name: str, kind: str) -> str:
    """The columns of ``df`` and a new one, which must not be there yet."""
    if name.lower() in [c.lower() for c in df.columns]:
        raise ValueError(f"the table already has a column {name!r}; choose another name")
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields),
                      f"`{name}` {kind}"])
