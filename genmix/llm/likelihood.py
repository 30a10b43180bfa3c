"""Text likelihood under a subword lattice.

A word's probability is the sum over all ways to split it into pieces of an
existing vocabulary. The pieces' probabilities start from their rank in the
vocabulary and follow their counts in the training texts. A word that occurs in
the training texts adds one more edge to the lattice, from its start to its
end, weighted by its count.

The corpus is read once. Each task turns its texts into rows of word numbers
and a table of the distinct words behind them; words are counted and scored
once for the whole corpus, and the scores return to the texts by number.
"""

from __future__ import annotations

import base64
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import text_bytes, text_chunks
from genmix.llm.hashing import prefix_sums, span_hashes
from genmix.llm.links import saved
from genmix.llm.words import lower_bytes, word_spans
from genmix.llm.wordtable import word_table

CHUNK_TOKENS = 2_000_000  # words of the texts that share a table of distinct words
RANK_WEIGHT = 1000.0      # training pieces that the vocabulary's own ranks count as
LATTICE_WORDS = 100_000   # words that are scored at a time


def numbered(docs: DataFrame) -> DataFrame:
    """Chunks of texts as word numbers, each with its distinct words.

    ``docs`` has doc_id, text and train. A chunk's row: ``chunk``, ``doc_ids``,
    ``n_words`` (per text), ``numbers`` (compressed), and for every distinct
    word its ``hashes``, ``words`` and ``counts`` (occurrences in training texts).
    """

    def chunk_row(number: int, parts: list) -> pa.RecordBatch:
        tokens = np.concatenate([p[2] for p in parts])
        train = np.concatenate([np.repeat(p[1], p[3]) for p in parts])
        distinct, inverse, total = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-total, kind="stable")  # frequent words get small numbers
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        hashes = np.concatenate([p[4] for p in parts])
        known, first = np.unique(hashes, return_index=True)
        words = pa.chunked_array([p[5] for p in parts]).take(pa.array(first[order])).combine_chunks()
        counts = np.bincount(inverse, train, minlength=len(distinct))[order].astype(np.int64)
        planes = place[inverse].astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
        values = [number, pa.concat_arrays([p[0] for p in parts]),
                  pa.array(np.concatenate([p[3] for p in parts])),
                  zstandard.ZstdCompressor().compress(planes),
                  pa.array(distinct[order].view(np.int64)), words, pa.array(counts)]
        columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
                   if isinstance(v, pa.Array) else pa.array([v]) for v in values]
        return pa.RecordBatch.from_arrays(
            columns, ["chunk", "doc_ids", "n_words", "numbers", "hashes", "words", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, tokens = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                part = batch.slice(first, end - first)
                data, offsets = text_bytes(part.column(1))
                data = np.insert(lower_bytes(data), offsets, 32)
                starts, ends = word_spans(data)
                text = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
                hashes = span_hashes(prefix_sums(data), starts, ends)
                distinct, one = np.unique(hashes, return_index=True)
                raw = data.tobytes()
                words = pa.array([raw[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(),
                                                           strict=True)], pa.binary())
                parts.append((part.column(0), part.column(2).to_numpy(zero_copy_only=False), hashes,
                              np.bincount(text, minlength=part.num_rows), distinct, words))
                tokens += len(hashes)
                if tokens >= CHUNK_TOKENS:
                    yield chunk_row(number, parts)
                    number, parts, tokens = number + 1, [], 0
        if parts:
            yield chunk_row(number, parts)

    return docs.select("doc_id", "text", "train").mapInArrow(
        run, "chunk long, doc_ids array<long>, n_words array<long>, numbers binary, "
             "hashes array<long>, words array<binary>, counts array<long>")


@dataclass
class Pieces:
    """Log probabilities (natural) of the vocabulary's pieces by their hash, and of a word's end.

    ``sizes`` are the distinct lengths of pieces in bytes, in ascending order.
    """

    hashes: np.ndarray
    logs: np.ndarray
    stop: float
    sizes: list[int]

    def words(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word, over all its splits into pieces."""
        data, offsets = text_bytes(words)
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        starts, size = offsets[:-1][order], size[order]
        sums = prefix_sums(data)
        # Forward sums of the last positions, each for the words that are long enough.
        reach = deque([np.zeros(len(size))], maxlen=self.sizes[-1])
        out = np.zeros(len(size))
        for at in range(1, int(size.max(initial=0)) + 1):
            active = int(np.searchsorted(-size, -at, "right"))
            total = np.full(active, -np.inf)
            for length in self.sizes:
                if length > at:
                    break
                end = starts[:active] + at
                found = span_hashes(sums, end - length, end)
                place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[place] == found)
                before = reach[-length][hit]
                total[hit] = np.logaddexp(total[hit], before + self.logs[place[hit]])
            reach.append(total)
            ended = slice(int(np.searchsorted(-size, -at, "left")), active)
            out[order[ended]] = total[ended] + self.stop
        return out


def learn_pieces(words: DataFrame, tokenizer_path: str, ranks_path: str) -> Pieces:
    """Piece probabilities from the training words' own splits and the vocabulary's ranks.

    ``words`` has ``word`` and its training ``count``. One number per piece of
    the vocabulary comes back to the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = word_table(tokenizer_path), np.zeros(0)
        for batch in batches:
            texts = [" " + w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            ids, offsets = table.encode(texts)
            own = np.bincount(ids, np.repeat(batch.column(1).to_numpy(), np.diff(offsets)))
            longer, shorter = (own, total) if len(own) > len(total) else (total, own)
            longer[:len(shorter)] += shorter
            total = longer
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    # Each word counts once: the lattice is needed for new words, which look like rare ones.
    known = words.where("count > 0").select("word", F.lit(1).alias("count"))
    counted = (known.mapInArrow(run, "id long, n double")
               .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    with open(ranks_path, "rb") as f:
        vocabulary = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, f)}
    counts = dict(zip(counted["id"].to_pylist(), counted["n"].to_pylist(), strict=True))
    weights: dict[bytes, float] = {}
    scale = RANK_WEIGHT / sum(1 / (r + 1) for r in vocabulary)
    for rank, piece in vocabulary.items():
        piece = piece.removeprefix(b" ")  # pieces at a word's start have a blank
        if piece:
            weights[piece] = weights.get(piece, 0) + counts.get(rank, 0) + scale / (rank + 1)
    data, offsets = text_bytes(pa.array(list(weights), pa.binary()))
    hashes = span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])
    order = np.argsort(hashes)
    ends = known.count() + RANK_WEIGHT / 3
    total = sum(weights.values()) + ends
    return Pieces(hashes[order], np.log(np.array(list(weights.values())) / total)[order],
                  math.log(ends / total), sorted({len(piece) for piece in weights}))


def score(docs: DataFrame, tokenizer_path: str, ranks_path: str) -> DataFrame:
    """Log10 probability of each text, and that of a word model as a base.

    ``docs`` has ``doc_id`` (long), ``text`` and ``train`` (whether the model
    learns from it). A text's tokens are its words (lower-case A-Z, cut at white
    space) and one end. Returns ``doc_id, n_tokens, n_known`` (tokens that
    occur in training texts), ``train_tokens, base_score, score``. A null or
    empty text has its end only. Other columns are ignored.

    base_score adds log10((c + 1) / (N + V + 1)) over tokens, c being the token's
    count, N all and V the distinct training tokens.
    """
    chunks = saved(numbered(docs))
    each = chunks.select("chunk", F.posexplode(F.arrays_zip("hashes", "words", "counts")).alias("number", "w"))
    words = saved(each.groupBy(F.col("w.hashes").alias("hash")).agg(
        F.first("w.words").alias("word"), F.sum("w.counts").alias("count")))
    ends = docs.where("train").count()
    totals = words.where("count > 0").agg(F.sum("count"), F.count("*")).first()
    n, v = (totals[0] or 0) + ends, totals[1] + (ends > 0)
    pieces = learn_pieces(words, tokenizer_path, ranks_path)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, LATTICE_WORDS):
                part = batch.slice(first, LATTICE_WORDS)
                count = part.column(2).to_numpy()
                lattice = np.log(max(v, 1)) + pieces.words(part.column(1))
                with np.errstate(divide="ignore"):
                    model = np.logaddexp(np.log(count), lattice) - np.log(n + max(v, 1) + 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count), pa.array(model / np.log(10))],
                    ["hash", "count", "model"])

    scored = words.mapInArrow(score_words, "hash long, count long, model double")
    returned = (each.select("chunk", "number", F.col("w.hashes").alias("hash")).join(scored, "hash")
                .select("chunk", "number", "count", "model"))
    end_base, end_model = (math.log10((ends + 1) / (n + x + 1)) for x in (v, max(v, 1)))

    def text_scores(key: tuple, chunk: pa.Table, table: pa.Table) -> pa.Table:
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        size = chunk["n_words"].combine_chunks().flatten().to_numpy()
        planes = zstandard.ZstdDecompressor().decompress(chunk["numbers"][0].as_py())
        numbers = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()
        place = np.empty(table.num_rows, np.int64)
        place[table["number"].to_numpy()] = np.arange(table.num_rows)
        count = table["count"].to_numpy()[place]
        text = np.repeat(np.arange(len(size)), size)
        add = lambda values: np.bincount(text, values[numbers], minlength=len(size))
        return pa.table([
            chunk["doc_ids"].combine_chunks().flatten(), size + 1,
            add(count > 0).astype(np.int64) + int(ends > 0), np.full(len(size), n, np.int64),
            add(np.log10((count + 1) / (n + v + 1))) + end_base,
            add(table["model"].to_numpy()[place]) + end_model], names)

    texts = chunks.select(F.col("chunk").alias("own_chunk"), "doc_ids", "n_words", "numbers")
    return texts.groupBy("own_chunk").cogroup(returned.groupBy("chunk")).applyInArrow(
        text_scores, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double")
