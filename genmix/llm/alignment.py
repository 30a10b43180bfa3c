"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers cut a text's bytes into tokens; tokens that overlap are linked.
The documents are encoded once and their ids stored. A first pass over these
aligns them and finds the pairs of ids that are linked.
The distinct pairs get numbers by minimal perfect hashing, and the documents
that hold each pair are counted in dense vectors with a place for every number,
which are added up in a tree. A second pass aligns the documents again and
looks the counts up under the pairs' numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from genmix.llm.arrow import list_column, row_chunks, text_bytes, text_chunks
from genmix.llm.links import saved
from genmix.llm.perfect_hash import PerfectHash
from genmix.llm.wordtable import END, WordTable

BUCKET_PAIRS = 1 << 18      # pairs whose numbers come from one hash function, about
BLOCK = 1024                # numbers whose counts travel in one row
PART_ROWS = 4_000_000       # counted rows that go into one dense vector, about
FAN_IN = 32                 # vectors that are added up at a time
HELD_PAIRS = 2_000_000      # pairs that a task holds before it hands them on
BROADCAST_PAIRS = 4_000_000  # pairs, about 13 bytes each, that are sent to every task
MULTIPLIER = 1_640_531_527  # spreads pairs over buckets
CHUNK_TOKENS = 200_000  # tokens of the first tokenizer that are aligned at a time
ID = np.dtype(np.uint16)
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level piece stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PieceWords:
    """Encodes separate words, which begin with a blank, with a ``sentencepiece`` file."""

    def __init__(self, path: str):
        self.pieces = SentencePieceProcessor(model_file=path)
        self.blank = [self.pieces.piece_to_id("▁")]

    def encode(self, words: list[str], **_) -> SimpleNamespace:
        found = self.pieces.encode([w[1:] for w in words], num_threads=1)  # it adds a blank to each
        found = [x if len(w) > 1 else self.blank for x, w in zip(found, words, strict=True)]
        return SimpleNamespace(ids=[i for x in found for i in x],
                               word_ids=[k for k, x in enumerate(found) for _ in x])


class PieceTable(WordTable):
    """Encodes texts that begin with a blank with a ``sentencepiece`` file, each distinct word once.

    A word is a run of blanks and what follows up to the next blank. No piece
    goes on over a blank, so a word's ids are the same alone and in a text.
    """

    def __init__(self, path: str):
        self.tokenizer = PieceWords(path)
        self.drops_space, self.specials = False, {}
        self.clear()

    def _words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.ones(len(codes) + 1, bool)
        begins[1:-1] = (codes[1:] == 32) & (codes[:-1] != 32) | (codes[1:] == END)
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        kept = codes[starts] != END
        return starts[kept], ends[kept]


@dataclass
class Aligned:
    """Tokens of some texts, one text after another, and how they overlap."""

    texts: np.ndarray    # numbers of the texts that have tokens
    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray   # last byte of each token, plus one
    b_ends: np.ndarray
    text_ends: np.ndarray
    both: np.ndarray     # whether both tokenizers end a token at a byte position
    links: np.ndarray    # end of every overlap of two tokens
    pairs: np.ndarray    # id pair of every overlap

    def counts(self, ends: np.ndarray) -> np.ndarray:
        """How many of the byte positions in ``ends`` lie in each text."""
        return np.diff(np.searchsorted(ends, self.text_ends, "right"), prepend=0)


class Aligner:
    def __init__(self, byte_level_path: str, piece_path: str):
        self.a_words, self.b_words = WordTable(byte_level_path), PieceTable(piece_path)
        self.a_words.specials = {}  # their strings are plain text
        values, tokenizer, pieces = byte_characters(), self.a_words.tokenizer, self.b_words.tokenizer.pieces
        self.a_bytes = [bytes(values.get(c, 0) for c in tokenizer.id_to_token(i))
                        for i in range(tokenizer.get_vocab_size())]
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{piece_path} has pieces that go on over a blank")
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << 16:
            raise ValueError("a vocabulary has more than 65,536 ids")
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Both tokenizers' ids of each text, as bytes; none if it is null or empty, or if one alters it."""
        data = [" " + text if text else "" for text in texts]
        sides, same = [], np.ones(len(data), bool)
        for words, names in ((self.a_words, self.a_bytes), (self.b_words, self.b_bytes)):
            ids, offsets = words.encode(data)
            whole = [names[i] for i in ids.tolist()]
            for i, text in enumerate(data):
                same[i] &= b"".join(whole[offsets[i]:offsets[i + 1]]) == text.encode()
            sides.append((ids, offsets))
        return tuple(id_bytes(ids[np.repeat(same, np.diff(offsets))], np.diff(offsets) * same)
                     for ids, offsets in sides)

    def align(self, a_ids: pa.Array, b_ids: pa.Array) -> Aligned:
        a, b = (text_bytes(x)[0].view(ID).astype(np.int64) for x in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        lengths = np.asarray(pc.binary_length(a_ids)) // ID.itemsize
        texts = np.flatnonzero(lengths)
        text_ends = a_ends[np.cumsum(lengths[texts]) - 1]
        a_here, b_here = np.zeros((2, int(a_ends[-1]) + 1 if len(a) else 1), bool)
        a_here[a_ends], b_here[b_ends] = True, True
        links = np.flatnonzero(a_here | b_here)
        # A token overlaps another up to the next end of either.
        a_link = a[np.cumsum(a_here, dtype=np.int32)[links] - a_here[links]]
        b_link = b[np.cumsum(b_here, dtype=np.int32)[links] - b_here[links]]
        return Aligned(texts, a, b, a_ends, b_ends, text_ends, a_here & b_here, links,
                       a_link * len(self.b_bytes) + b_link)

    def group_texts(self, found: Aligned) -> list[str]:
        """Each text's ids in groups that both tokenizers end alike: ``a1,a2|b1;a3|b2,b3``."""
        ends = np.flatnonzero(found.both)
        before = np.cumsum(found.both, dtype=np.int32) - found.both
        a_through = np.searchsorted(found.a_ends, ends, "right")
        b_through = np.searchsorted(found.b_ends, ends, "right")
        a_at = np.arange(len(found.a)) + np.concatenate([[0], b_through])[before[found.a_ends]]
        b_at = np.arange(len(found.b)) + a_through[before[found.b_ends]]
        closes = found.both[found.b_ends].astype(np.int64)
        closes[np.searchsorted(found.b_ends, found.text_ends)] = 2
        a_names, b_names = id_names(len(self.a_bytes), ",|"), id_names(len(self.b_bytes), ",; ")
        names = np.empty(len(found.a) + len(found.b), object)
        names[a_at] = a_names[found.a, found.both[found.a_ends].astype(np.int64)]
        names[b_at] = b_names[found.b, closes]
        edges = np.cumsum(np.concatenate([[0], found.counts(found.a_ends) + found.counts(found.b_ends)]))
        return ["".join(names[x:y].tolist()).rstrip() for x, y in zip(edges[:-1], edges[1:], strict=True)]


def id_bytes(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The ids of each text, two bytes each, from all ids one after another."""
    offsets = np.concatenate([[0], np.cumsum(counts * ID.itemsize)]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, ID))])


@lru_cache(2)
def aligner(byte_level_path: str, piece_path: str) -> Aligner:
    """The aligner of this worker process."""
    return Aligner(byte_level_path, piece_path)


@lru_cache(4)
def id_names(size: int, marks: str) -> np.ndarray:
    """Every id in decimal, followed by each of the marks."""
    return np.array([[f"{i}{mark}" for mark in marks] for i in range(size)], object)


def added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sums of their counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))[:len(pairs)]
    return pairs[first], np.add.reduceat(counts[order], first) if len(pairs) else counts


def encoded(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """The ids that both tokenizers give each document: doc_id, a and b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level_path, piece_path)
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column(0), *own.encode(part.column(1).to_pylist())],
                                                 ["doc_id", "a", "b"])

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        run, "doc_id long, a binary, b binary")


def aligned_chunks(batch: pa.RecordBatch, own: Aligner) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """Rows with their columns a and b aligned, a limited number of tokens at a time."""
    sizes = np.asarray(pc.binary_length(batch.column("a")))
    for first, end in row_chunks(sizes, CHUNK_TOKENS * ID.itemsize):
        part = batch.slice(first, end - first)
        yield part, own.align(part.column("a"), part.column("b"))


def linked_pairs(ids: DataFrame, *paths: str) -> DataFrame:
    """Linked id pairs with the number of documents that hold them, for parts of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*paths)
        held, counts = np.zeros((2, 0), np.int64)
        waiting: list[np.ndarray] = []
        for batch in batches:
            for _, found in aligned_chunks(batch, own):
                text = np.repeat(np.arange(len(found.texts)), found.counts(found.links))
                waiting.append(np.unique((text << 32) | found.pairs) & 0xFFFFFFFF)
                if sum(map(len, waiting)) > HELD_PAIRS:
                    new = np.concatenate(waiting)
                    held, counts = added(np.concatenate([held, new]), np.concatenate([counts, np.ones_like(new)]))
                    waiting = []
                if len(held) > HELD_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n"])
                    held, counts = np.zeros((2, 0), np.int64)
        new = np.concatenate([np.zeros(0, np.int64), *waiting])
        held, counts = added(np.concatenate([held, new]), np.concatenate([counts, np.ones_like(new)]))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n"])

    return ids.select("a", "b").mapInArrow(run, "pair long, n long")


def hash_functions(pairs: DataFrame) -> DataFrame:
    """A perfect hash function per bucket, and the bucket's pairs in blocks by number."""

    def bucket_rows(bucket: int, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
        function = PerfectHash.build(pairs.view(np.uint64))
        ordered = np.empty_like(pairs)
        ordered[function.number(pairs.view(np.uint64))] = pairs
        bits = pa.array([[x.tobytes() for x in function.levels]], pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([-1]), bits, pa.nulls(1, pa.list_(pa.int64()))],
                                         names)
        blocks = -(-len(pairs) // BLOCK)
        edges = np.minimum(np.arange(blocks + 1) * BLOCK, len(pairs))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(bucket, blocks), pa.array(np.arange(blocks)), pa.nulls(blocks, pa.list_(pa.binary())),
             list_column(ordered, edges, pa.int64())], names)

    names = ["bucket", "block", "bits", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            keys, pairs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, end in runs(keys):
                if keys[first] != bucket:
                    if held:
                        yield from bucket_rows(bucket, np.concatenate(held))
                    bucket, held = int(keys[first]), []
                held.append(pairs[first:end])
        if held:
            yield from bucket_rows(bucket, np.concatenate(held))

    return (pairs.select("bucket", "pair").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "bucket long, block long, bits array<binary>, pairs array<long>"))


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of equal neighbours."""
    if not len(keys):
        return []
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(edges[:-1], edges[1:], strict=True))


def as_function(bits: list[bytes]) -> PerfectHash:
    return PerfectHash([np.frombuffer(x, np.uint64) for x in bits])


def count_vectors(seen: DataFrame, functions: DataFrame, parts: int) -> DataFrame:
    """Dense vectors of counts by number, in blocks, for each bucket and part of ``seen``."""

    def blocks(task: int, total: np.ndarray) -> pa.RecordBatch:
        number = -(-len(total) // BLOCK)
        edges = np.minimum(np.arange(number + 1) * BLOCK, len(total))
        return pa.RecordBatch.from_arrays(
            [pa.repeat(task // parts, number), pa.array(np.arange(number)), pa.repeat(task % parts, number),
             list_column(total, edges, pa.int64())], ["bucket", "block", "part", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, function, total = None, None, None
        for batch in batches:
            tasks, pairs, counts = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            for first, end in runs(tasks):
                if tasks[first] != task:  # its first row holds the function
                    if task is not None:
                        yield blocks(task, total)
                    task, function = int(tasks[first]), as_function(batch.column(1)[first].as_py())
                    total, first = np.zeros(function.size, np.int64), first + 1
                numbers = function.number(pairs[first:end].astype(np.int64).view(np.uint64))
                np.add.at(total, numbers, counts[first:end].astype(np.int64))
        if task is not None:
            yield blocks(task, total)

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    heads = functions.where("block = -1").select("bucket", part.alias("part"), "bits").selectExpr(
        f"bucket * {parts} + part AS task", "bits", "0L AS pair", "0L AS n")
    rows = seen.selectExpr(f"bucket * {parts} + pmod(xxhash64(pair, n), {parts}) AS task",
                           "CAST(NULL AS array<binary>) AS bits", "pair", "n")
    return (heads.unionByName(rows).repartition("task").sortWithinPartitions("task", F.col("bits").isNull())
            .mapInArrow(run, "bucket long, block long, part long, counts array<long>"))


def tree_sum(vectors: DataFrame, parts: int) -> DataFrame:
    """Add up the vectors of all parts, a few at a time."""
    while parts > 1:
        parts = -(-parts // FAN_IN)
        some = vectors.groupBy("bucket", "block", F.expr(f"part DIV {FAN_IN}").alias("part")).agg(
            F.collect_list("counts").alias("some"))
        vectors = some.select("bucket", "block", "part", F.aggregate(
            F.slice("some", 2, FAN_IN), F.get("some", F.lit(0)),
            lambda x, y: F.zip_with(x, y, lambda p, q: p + q)).alias("counts"))
    return vectors


def bucket_of(buckets: int) -> Column:
    """The bucket of a pair (see ``PairLookup``); the product fits into 63 bits."""
    return F.expr(f"shiftright(pair * {MULTIPLIER}L, 24) % {buckets}").alias("bucket")


class PairLookup:
    """Counts of pairs in one array, at the pairs' numbers."""

    def __init__(self, functions: list[PerfectHash], pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
        self.functions = functions
        self.offsets = np.cumsum([0, *(f.size for f in functions)])
        self.known = np.zeros(self.offsets[-1], np.uint32)
        self.values = np.zeros(self.offsets[-1], np.int64)
        at = self.numbers(pairs)
        self.known[at], self.values[at] = pairs, 2 * counts + best

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        bucket = (pairs * MULTIPLIER >> 24) % len(self.functions)
        found = np.empty(len(pairs), np.int64)
        for i, function in enumerate(self.functions):
            here = bucket == i
            found[here] = function.number(pairs[here].view(np.uint64)) + self.offsets[i]
        return found

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is the highest of its first id."""
        at = self.numbers(pairs)
        if (self.known[at] != pairs).any():
            raise ValueError("a linked pair was not counted; the documents have changed in between")
        return self.values[at] >> 1, self.values[at] & 1


@dataclass
class PairCounts:
    """Documents that hold each linked pair of ids, and the functions that number the pairs.

    ``counts`` has a_id, b_id, n (documents) and whether that is the most for its a_id.
    """

    counts: DataFrame
    functions: DataFrame
    buckets: int
    size: int

    def lookup(self) -> PairLookup:
        bits = {r.bucket: r.bits for r in self.functions.where("block = -1").select("bucket", "bits").collect()}
        rows = self.counts.select("pair", "n", "best").toArrow()
        return PairLookup([as_function(bits.get(i, [])) for i in range(self.buckets)],
                          *(rows.column(i).to_numpy() for i in range(3)))


def count_pairs(ids: DataFrame, byte_level_path: str, piece_path: str) -> PairCounts:
    """Count the documents, as ``encoded``, in which tokens of each pair of ids overlap."""
    seen = saved(linked_pairs(ids, byte_level_path, piece_path))
    pairs = saved(seen.select("pair").distinct())
    size = pairs.count()
    buckets = size // BUCKET_PAIRS + 1
    functions = saved(hash_functions(pairs.select("pair", bucket_of(buckets))))
    parts = seen.count() // (PART_ROWS * buckets) + 1
    vectors = tree_sum(count_vectors(seen.select("pair", "n", bucket_of(buckets)), functions, parts), parts)
    second = SentencePieceProcessor(model_file=piece_path).get_piece_size()
    counted = saved(functions.where("block >= 0").join(vectors, ["bucket", "block"])
                    .select(F.inline(F.arrays_zip("pairs", "counts"))).toDF("pair", "n")
                    .selectExpr("pair", f"pair DIV {second} AS a_id", f"pair % {second} AS b_id", "n"))
    highest = counted.groupBy("a_id").agg(F.max("n").alias("highest"))  # at most a row per id
    best = saved(counted.join(F.broadcast(highest), "a_id").withColumn("best", F.col("n") == F.col("highest"))
                 .drop("highest"))
    return PairCounts(best, functions, buckets, size)


def align(docs: DataFrame, byte_level_path: str, piece_path: str, id_column: str = "doc_id",
          text_column: str = "text", counted: PairCounts | None = None) -> DataFrame:
    """Align the tokens of a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` file (B).

    Both encode a blank and the text; strings of special tokens are plain text.
    Returns one row per document, other columns are ignored:

    - ``n_a``, ``n_b``: tokens
    - ``n_groups``, ``groups``: shortest runs that begin and end alike in both, with their ids as
      ``a1,a2|b1;a3|b2,b3``
    - ``n_links``: pairs of an A and a B token that overlap
    - ``count_sum``: over the links, the documents in which the link's ids are linked
    - ``n_best``: links whose count is the highest of their A id, ties included

    Counts come from ``counted``, or else from ``docs``. A null or empty text, or one that a
    tokenizer alters, has no tokens: zeros and empty ``groups``. Ids are unique and not null.
    """
    ids = saved(encoded(docs, byte_level_path, piece_path, id_column, text_column))
    counted = counted or count_pairs(ids, byte_level_path, piece_path)
    small = counted.size <= BROADCAST_PAIRS
    lookup = docs.sparkSession.sparkContext.broadcast(counted.lookup()) if small else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level_path, piece_path)
        for batch in batches:
            for part, found in aligned_chunks(batch, own):
                rows = part.num_rows
                per_text = found.counts(found.links)
                begins = np.cumsum(per_text) - per_text
                values = np.zeros((len(FIGURES), rows), np.int64)
                values[:4, found.texts] = (found.counts(found.a_ends), found.counts(found.b_ends),
                                           found.counts(np.flatnonzero(found.both)), per_text)
                if small and len(begins):
                    counts, best = lookup.value.find(found.pairs)
                    values[4:, found.texts] = np.add.reduceat(best, begins), np.add.reduceat(counts, begins)
                groups = np.full(rows, "", object)
                groups[found.texts] = own.group_texts(found)
                links = np.zeros(rows + 1, np.int64)
                links[found.texts + 1] = per_text
                pairs = pa.nulls(rows, pa.list_(pa.int64())) if small else list_column(
                    found.pairs, np.cumsum(links), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, values),
                     pa.array(groups, pa.string()), pairs], ["doc_id", *FIGURES, "groups", "pairs"])

    rows = ids.mapInArrow(
        run, f"doc_id long, {', '.join(f'{x} long' for x in FIGURES)}, groups string, pairs array<long>")
    if small:
        return rows.drop("pairs")
    rows = saved(rows)  # too many pairs to send them to every task: join them
    links = rows.select("doc_id", F.explode("pairs").alias("pair")).groupBy("doc_id", "pair").agg(
        F.count("*").alias("times"))
    sums = links.join(counted.counts, "pair").groupBy("doc_id").agg(
        F.sum(F.col("best").cast("long") * F.col("times")).alias("n_best"),
        F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return (rows.drop("pairs", "n_best", "count_sum").join(sums, "doc_id", "left").na.fill(0, ["n_best", "count_sum"])
            .select("doc_id", *FIGURES, "groups"))
