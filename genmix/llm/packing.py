"""Packing documents into training sequences with little padding.

Documents are cut at sequence length; what is left of each is cut into pieces
and dealt to windows by Karmarkar-Karp multiway differencing: the two partial
partitions with the largest imbalance are merged so that large sums meet small
ones, until one partition with near-equal windows is left. When a window holds
more than a sequence, the number of windows rises and the deal is made anew.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import bounded_batches, frees_memory, text_chunks
from genmix.llm.wordtable import word_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
# What a document leaves after its full sequences is cut into pieces of at most
# this size: smaller pieces fill windows better, larger ones keep text together.
PIECE_TOKENS = 512
# Documents are dealt in groups of about this many tokens, which bounds a task's memory.
GROUP_TOKENS = 1 << 19


def balanced_windows(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal items to ``windows`` windows by largest differencing.

    Returns the window of each item and each window's sum.
    """
    # A partial partition: ascending sums, and the first and last item of each
    # window's chain (-1: empty). Chains are linked through `after`.
    after = np.full(len(sizes) + 1, -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        heap.append((-size, i, (np.array([size]), np.array([i]), np.array([i]))))
    heapq.heapify(heap)
    number = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = len(a[0]) + len(b[0]) - windows  # windows that are filled on both sides
        if shared > 0:
            low_a, low_b = slice(0, shared), slice(shared - 1, None, -1)
            after[a[2][low_a]] = b[1][low_b]
            joined = (a[0][low_a] + b[0][low_b], a[1][low_a], b[2][low_b])
            parts = [(j, x[shared:], y[shared:]) for j, x, y in zip(joined, a, b, strict=True)]
        else:
            parts = list(zip(a, b, strict=True))
        sums, heads, tails = (np.concatenate(x) for x in parts)
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        least = sums[0] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[-1]), number, (sums, heads[order], tails[order])))
        number += 1
    sums, heads, _ = heap[0][2]
    window_of = np.zeros(len(sizes), np.int64)
    at, window = heads, np.arange(len(heads))
    while len(at):
        window_of[at] = window
        at = after[at]
        at, window = at[at >= 0], window[at >= 0]
    return window_of, sums


def deal(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Window of each item and the number of windows, none above ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window_of, sums = balanced_windows(sizes, windows)
        if sums[-1] <= capacity:
            return window_of, len(sums)
        windows += max(1, windows // 200)


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, piece: int = PIECE_TOKENS
         ) -> tuple[np.ndarray, ...]:
    """Cut documents of the given lengths and pack them.

    Returns each piece's document, start, length, window and offset. Full
    sequences come first in a document; empty documents get no piece.
    """
    full = lengths // capacity
    rest = lengths - full * capacity
    parts = full + -(-rest // piece)
    doc = np.repeat(np.arange(len(lengths)), parts)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
    whole = k < full[doc]
    start = np.where(whole, k * capacity, full[doc] * capacity + (k - full[doc]) * piece)
    length = np.minimum(np.where(whole, capacity, piece), lengths[doc] - start)
    window = np.cumsum(whole) - 1
    n_whole = int(whole.sum())
    if n_whole < len(doc):
        window[~whole] = n_whole + deal(length[~whole], capacity)[0]
    order = np.lexsort((start, doc, window))
    doc, start, length, window = doc[order], start[order], length[order], window[order]
    before = np.cumsum(length) - length
    first = np.concatenate([[True], window[1:] != window[:-1]]) if len(doc) else whole
    offset = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(doc))))
    return doc, start, length, window, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", end_id: int = END_OF_DOCUMENT,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode documents, end each with ``end_id`` and pack them into sequences.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token
    lies in exactly one piece; pieces of a sequence follow each other without a
    gap. A null or empty text packs its end token alone. Repeated rows are
    packed once each. Other columns are ignored. Sequences are filled within a
    task, so nothing is shuffled and no group of documents has to meet.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 33
        group: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        tokens = 0
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                part = batch.slice(first, end - first)
                ids, offsets = table.encode([x or "" for x in part.column(1).to_pylist()])
                ids = np.insert(ids, offsets[1:], end_id)
                lengths = np.diff(offsets) + 1
                group.append((part.column(0), ids, lengths))
                tokens += len(ids)
                if tokens >= GROUP_TOKENS:
                    out, used = packed_rows(group, sequence_tokens, next_sequence)
                    yield out
                    next_sequence, group, tokens = next_sequence + used, [], 0
                    pa.default_memory_pool().release_unused()
        if group:
            yield packed_rows(group, sequence_tokens, next_sequence)[0]

    return bounded_batches(docs).select(F.col(id_column).alias("doc_id"), F.col(text_column)).mapInArrow(
        frees_memory(run), f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long")


def packed_rows(group: list, sequence_tokens: int, first_sequence: int
                ) -> tuple[pa.RecordBatch, int]:
    """Pack a group of (document ids, token ids, token counts); also the sequences used."""
    doc_ids = pa.concat_arrays([x[0] for x in group])
    ids = np.concatenate([x[1] for x in group]).astype("<u4")
    lengths = np.concatenate([x[2] for x in group])
    doc, start, length, window, offset = pack(lengths, sequence_tokens)
    at = 4 * ((np.cumsum(lengths) - lengths)[doc] + start)
    data = memoryview(ids).cast("B")
    pieces = [data[a:a + n] for a, n in zip(at.tolist(), (4 * length).tolist(), strict=True)]
    columns = [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length),
               pa.array(pieces, pa.binary()), pa.array(lengths[doc]),
               pa.array(first_sequence + window), pa.array(offset)]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(columns, names), int(window.max()) + 1
