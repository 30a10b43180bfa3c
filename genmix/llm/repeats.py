"""Removing passages that occur more than once, found by suffix sorting.

Every string of ``length`` bytes has an anchor: the k-gram with the least hash
in it, the first one on a tie. Equal strings have equal anchors, so only text
around anchors that occur more than once can repeat. Neighbouring strings with
one anchor form a slice. Slices that are equal as a whole repeat; the others
with a shared anchor are sorted by their suffixes, and neighbours in that order
with a common prefix of ``length`` bytes repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import bounded_batches, frees_memory, row_chunks, text_bytes, text_chunks
from genmix.llm.hashing import prefix_sums, span_hashes
from genmix.llm.links import key_runs, saved

SORTED_BYTES = 4 << 20   # text of one anchor that a task sorts; beyond it, strings are counted by hash
TOGETHER_BYTES = 1 << 20  # small groups are sorted together up to this size
DIRECT_ROWS = 1 << 15    # suffixes that are sorted directly at a time


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def anchored_slices(data: np.ndarray, offsets: np.ndarray, length: int
                    ) -> tuple[np.ndarray, ...]:
    """Text, first start, number of starts, anchor hash and content hash of each slice."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    k = length // 3
    sums = prefix_sums(data)
    at = np.arange(len(data) - k + 1)
    grams = span_hashes(sums, at, at + k)
    bits = np.uint64(max(1, int(len(grams)).bit_length()))
    place = np.uint64((1 << int(bits)) - 1)
    anchor = (sliding_least((grams >> bits << bits) | at.astype(np.uint64), length - k + 1)
              & place).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + length <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
    begin = np.flatnonzero(first)
    count = np.add.reduceat(inside, begin, dtype=np.int64) if len(begin) else none
    content = span_hashes(sums, begin, begin + count - 1 + length)
    return text[begin], begin - offsets[text[begin]], count, grams[anchor[begin]], content


def slices(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                part = batch.slice(first, end - first)
                text, start, count, anchor, content = anchored_slices(*text_bytes(part.column(1)), length)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), pa.array(start), pa.array(count),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["doc_id", "start", "count", "anchor", "content"])

    return docs.mapInArrow(frees_memory(run), "doc_id long, start long, count long, anchor long, content long")


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, exact to ``depth`` bytes.

    Two-stage sorting: suffixes smaller than their successor are sorted
    directly. Each other one follows from its successor: a scan of the buckets
    of first bytes, in order, puts it behind those already placed in its bucket.
    ``text`` must end with ``depth`` zero bytes.
    """
    n = len(text)
    differs = np.append(text[1:] != text[:-1], True)
    run_end = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text, 0)[run_end] < np.append(text, 0)[run_end + 1]
    smaller[run_end == n - 1] = False
    direct = np.flatnonzero(smaller)
    windows = np.lib.stride_tricks.as_strided(
        np.concatenate([text, np.zeros(depth, np.uint8)]), (n, depth), (1, 1))
    heads = text[direct].astype(np.int64) * 65536 + text[direct + 1].astype(np.int64) * 256 + \
        np.append(text, 0)[direct + 2]
    direct = direct[np.argsort(heads, kind="stable")]
    heads = np.sort(heads)
    edges = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else heads
    sizes = np.diff(np.append(edges, len(heads)))
    for a, b in row_chunks(sizes, DIRECT_ROWS):
        own = slice(edges[a], edges[b] if b < len(edges) else None)
        keys = np.ascontiguousarray(windows[direct[own]]).view(f"S{depth}").ravel()
        direct[own] = direct[own][np.argsort(keys)]
    by_byte = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        directly = False
        while True:
            order.append(wave)
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            to = text[before]
            for other in np.unique(to[to != byte]):
                waiting[other].append(before[to == other])
            if directly:
                break
            wave = before[to == byte]
            if not len(wave):
                wave, directly = direct[by_byte[byte]:by_byte[byte + 1]], True
    return np.concatenate(order)


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Of the ``valid`` positions, those whose next ``length`` bytes start another valid one too."""
    padded = np.concatenate([text, np.zeros(length, np.uint8)])
    windows = np.lib.stride_tricks.as_strided(padded, (len(text) + 1, length), (1, 1))
    order = suffix_order(padded, length)
    is_valid = np.zeros(len(padded), bool)
    is_valid[valid] = True
    order = order[is_valid[order]]
    same = np.zeros(len(order) + 1, bool)
    for first in range(1, len(order), DIRECT_ROWS):
        own = slice(first, min(len(order), first + DIRECT_ROWS))
        a, b = (np.ascontiguousarray(windows[order[x]]).view(f"S{length}").ravel()
                for x in (own, slice(own.start - 1, own.stop - 1)))
        same[own] = a == b
    return np.sort(order[same[:-1] | same[1:]])


def slice_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each wanted slice (doc_id, start, count, anchor)."""
    by_doc = saved(wanted.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count", "anchor")).alias("wanted")))
    joined = docs.join(by_doc, "doc_id")
    return joined.select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w")
                         ).select(F.col("w.anchor").alias("anchor"), "doc_id", "w.start", "w.count",
                                  F.substring("text", F.col("w.start").cast("int") + 1,
                                              (F.col("w.count") + length - 1).cast("int")).alias("bytes"))


def sorted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, end) of repeated strings among slices that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in key_runs(batches):
            doc, start, count = (table.column(c).to_numpy() for c in ("doc_id", "start", "count"))
            data, offsets = text_bytes(table.column("bytes").combine_chunks())
            for a, b in row_chunks(np.diff(offsets[begins]), TOGETHER_BYTES):
                rows = np.arange(begins[a], begins[b])
                own = offsets[rows] - offsets[rows[0]]
                n = count[rows]
                row = np.repeat(np.arange(len(rows)), n)
                step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                valid = own[row] + step
                found = repeated_starts(data[offsets[rows[0]]:offsets[rows[-1] + 1]], valid, length)
                if not len(found):
                    continue
                hit = np.searchsorted(valid, found)
                row, step = rows[row[hit]], step[hit]
                new = np.append(True, (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1))[:len(row)]
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(row)) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc[row[head]]), pa.array(start[row[head]] + step[head]),
                     pa.array(start[row[head]] + step[tail] + length)], ["doc_id", "start", "end"])

    return (texts.select("anchor", "doc_id", "start", "count", "bytes").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(frees_memory(run), "doc_id long, start long, end long"))


def counted_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more text than a task sorts: each string is counted by its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, count = (batch.column(i).to_numpy() for i in range(3))
            data, offsets = text_bytes(batch.column(3))
            row = np.repeat(np.arange(len(doc)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[row] + step
            hashes = span_hashes(prefix_sums(data), at, at + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(doc[row]), pa.array(start[row] + step)],
                ["string", "doc_id", "start"])

    strings = texts.select("doc_id", "start", "count", "bytes").mapInArrow(
        frees_memory(run), "string long, doc_id long, start long")
    often = strings.groupBy("string").count().where("count > 1").select("string")
    return strings.join(often, "string", "left_semi").select(
        "doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, start, end) that together cover every repeated string."""
    found = saved(slices(docs, length))
    # Both sides of a join by anchor are stored, so that Spark can split a frequent anchor's rows.
    often = saved(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    shared = saved(found.join(often, "anchor", "left_semi"))
    distinct = saved(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "count")).alias("first")))
    equal = shared.join(distinct.where("copies > 1").select("anchor", "content"),
                        ["anchor", "content"], "left_semi")
    unlike = saved(distinct.groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum(F.col("first.count") + length).alias("bytes")).where("n > 1")
        .select("anchor", (F.col("bytes") > SORTED_BYTES).alias("large")))
    wanted = saved(distinct.join(unlike, "anchor").select("first.*", "anchor", "large"))
    spans = (equal.select("doc_id", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))
             .unionByName(sorted_repeats(slice_texts(docs, wanted.where("NOT large"), length), length)))
    large = wanted.where("large")
    if large.isEmpty():
        return spans
    return spans.unionByName(counted_repeats(slice_texts(docs, large, length), length))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 400, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are taken as UTF-8 bytes; strings never cross documents, may repeat
    within one and may overlap, and are judged on the input. Returns one row per
    document: ``doc_id``, ``n_bytes``, ``spans`` (maximal removed runs as start
    and end), ``kept`` (the remaining bytes) and ``carried`` (the columns named
    in ``carry``). A null or short text has no spans. Ids are integers, unique
    and not null.
    """
    whole = bounded_batches(docs).select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"),
        (F.struct(*carry) if carry else F.lit(None).cast("int")).alias("carried"))
    docs = whole.drop("carried")
    spans = saved(repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text, own in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py()
                if own.is_valid:
                    flat = own.values.flatten()
                    merged = merged_spans(*(x.to_numpy() for x in flat))
                    edges = [0, *merged.ravel().tolist(), len(data)]
                    data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    runs.append([{"start": a, "end": b} for a, b in merged.tolist()])
                else:
                    runs.append([])
                kept.append(data)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                 pa.array(runs, kind), pa.array(kept, pa.binary()), batch.column(3)],
                ["doc_id", "n_bytes", "spans", "kept", "carried"])

    kind = whole.schema["carried"].dataType.simpleString()
    return (whole.withColumn("text", F.col("text").cast("binary"))
            .join(spans, "doc_id", "left").select("doc_id", "text", "spans", "carried")
            .mapInArrow(frees_memory(run), "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, "
                             f"kept binary, carried {kind}"))


def merged_spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Maximal runs (start, end) that the given spans cover."""
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.append(True, start[1:] > reach[:-1])
    last = np.append(first[1:], True)
    return np.stack([start[first], reach[last]], 1)
