"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct word shingles. Documents are sent down
several independent trees: at each node a few minwise tokens are selected, and
a document follows a branch for each, named by its value there. Documents that
share much of their sets meet in some small node, where they are compared
exhaustively by their sketches. What meets that way is confirmed on full sets.
The number of trees follows from the similarity asked for and a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import bounded_batches, frees_memory, text_bytes, text_chunks
from genmix.llm.hashing import mix, powers, prefix_sums, span_hashes
from genmix.llm.links import (connected_components, grouped_links, in_blocks, key_runs, saved,
                              small_side)
from genmix.llm.words import lower_bytes, word_spans

TOKENS = 32       # minwise tokens of a sketch, 16 bits each
RECALL = 0.9999   # share of the pairs at the least similarity that the search has to find
BRANCHES = 2      # tokens selected at each node
NODE_ROWS = 50_000  # rows of a node that go to one task; more are split
SMALL_NODE = 64   # rows of a node that are compared at once
DEPTH = 8         # levels after which a node's rows are compared whatever their number
GROUP_SHINGLES = 4_000_000  # shingles that one task holds when sets are compared
_SEEDS = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def tokens_shared(similarity: float, recall: float = RECALL) -> int:
    """The number of tokens that nearly all pairs this similar share: a tenth of what may be missed is missed here."""
    missed, shared = 0.0, 0
    while shared < TOKENS:
        missed += math.comb(TOKENS, shared) * similarity ** shared * (1 - similarity) ** (TOKENS - shared)
        if missed > (1 - recall) / 10:
            break
        shared += 1
    return shared


def trees_needed(similarity: float, recall: float = RECALL) -> int:
    """Independent trees in which pairs this similar meet at least once with a chance of ``recall``.

    Two documents that are in a node meet below it unless they part, or don't
    meet further down, on each of the branches selected there.
    """
    meet = 1.0
    for _ in range(DEPTH):
        meet = 1 - (1 - similarity * meet) ** BRANCHES
    return 1 if meet >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text, and n + 1 offsets.

    Needs at most 1024 texts: hashes have 54 bits, the text's number is above them.
    """
    data, offsets = text_bytes(column)
    data = np.insert(lower_bytes(data), offsets, 32)
    starts, ends = word_spans(data)
    text = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right") - 1
    words = span_hashes(prefix_sums(data), starts, ends)
    count = np.bincount(text, minlength=len(column))
    first = np.cumsum(count) - count
    after = np.arange(len(words)) - first[text]
    factors = powers(int(_SEEDS[0]), width + 1)
    found = np.zeros(len(words), np.uint64)
    for k in range(width):
        inside = np.flatnonzero(after + k < count[text])
        found[inside] += words[inside + k] * factors[k + 1]
    # A text with fewer words than the width has one shingle: the whole sequence.
    kept = (after + width <= count[text]) | ((after == 0) & (count[text] < width))
    keys = (mix(found[kept]) >> np.uint64(10)) | (text[kept].astype(np.uint64) << np.uint64(54))
    keys = np.unique(keys)
    ends = np.searchsorted(keys >> np.uint64(54), np.arange(1, len(column) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << 54) - 1), np.concatenate([[0], ends])


def set_chunks(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for begin, end in text_chunks(column):
        for first in range(begin, end, 1024):
            last = min(end, first + 1024)
            yield first, last, *shingle_sets(column.slice(first, last - first), width)


def sketches(docs: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """Per document: set size, 128-bit digest of the set, and its minwise tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets, offsets in set_chunks(batch.column(1), width):
                size = np.diff(offsets)
                some = size > 0
                starts = offsets[:-1][some]
                tokens = np.zeros((len(size), TOKENS), np.uint16)
                digests = np.zeros((2, len(size)), np.uint64)
                if len(starts):
                    for i in range(TOKENS):
                        least = np.minimum.reduceat(sets * _SEEDS[i] + _SEEDS[-i - 1], starts)
                        tokens[some, i] = mix(least) >> np.uint64(48)
                    for i in range(2):
                        digests[i, some] = np.add.reduceat(mix(sets ^ _SEEDS[i]), starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(size),
                     *(pa.array(x.view(np.int64)) for x in digests),
                     pa.array([x.tobytes() for x in tokens], pa.binary())],
                    ["doc_id", "n_shingles", "digest_1", "digest_2", "tokens"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        frees_memory(run), "doc_id long, n_shingles long, digest_1 long, digest_2 long, tokens binary")


def token_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, TOKENS)


def branches(node: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The child nodes (rows x BRANCHES) that each row follows from its node."""
    picks = mix(node)
    first = (picks % np.uint64(TOKENS)).astype(np.int64)
    step = ((picks >> np.uint64(32)) % np.uint64(TOKENS - 1)).astype(np.int64) + 1
    children = []
    for i in range(BRANCHES):
        at = (first + i * step) % TOKENS
        value = tokens[np.arange(len(tokens)), at].astype(np.uint64)
        children.append(mix(node * np.uint64(31) + (value << np.uint64(8)) + at.astype(np.uint64)))
    return np.stack(children, 1)


def tree_nodes(classes: DataFrame, trees: int) -> DataFrame:
    """The second-level nodes of all trees: node, doc_id and tokens, one row for each path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = token_matrix(batch.column(1))
            for tree in range(trees):
                node = np.full(batch.num_rows, mix(np.array([tree + 1], np.uint64))[0])
                for child in branches(node, tokens).T:
                    for leaf in branches(child, tokens).T:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(leaf.view(np.int64)), *batch.columns],
                            ["node", "doc_id", "tokens"])

    return classes.select("doc_id", "tokens").mapInArrow(frees_memory(run), "node long, doc_id long, tokens binary")


def node_links(node: np.ndarray, tokens: np.ndarray, shared: int, depth: int = 2
               ) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows sorted by node that share at least ``shared`` tokens."""
    begins = np.concatenate([[0], np.flatnonzero(node[1:] != node[:-1]) + 1, [len(node)]])
    size = np.diff(begins)
    a, b = [], []
    small = np.repeat((size > 1) & (size <= SMALL_NODE), size)
    at = np.flatnonzero(small)
    for step in range(1, SMALL_NODE):
        at = at[at + step < len(node)]
        at = at[node[at + step] == node[at]]
        if not len(at):
            break
        near = (tokens[at] == tokens[at + step]).sum(1) >= shared
        a.append(at[near])
        b.append(at[near] + step)
    for k in np.flatnonzero(size > SMALL_NODE):
        rows = np.arange(begins[k], begins[k + 1])
        children = branches(node[rows], tokens[rows])
        largest = max(np.unique(c, return_counts=True)[1].max() for c in children.T)
        if depth >= DEPTH or largest > 0.7 * len(rows):  # alike rows, which no branch parts
            own = tokens[rows]
            x, y = grouped_links(len(rows), lambda i, left, own=own:
                                 (own[left] == own[i]).sum(1) >= shared)
            a.append(rows[x])
            b.append(rows[y])
            continue
        for child in children.T:
            order = np.argsort(child, kind="stable")
            x, y = node_links(child[order], tokens[rows[order]], shared, depth + 1)
            a.append(rows[order[x]])
            b.append(rows[order[y]])
    return (np.concatenate(a), np.concatenate(b)) if a else (at[:0], at[:0])


def candidate_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all documents which met in a node and look alike."""
    shared = tokens_shared(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in key_runs(batches):
            node = table.column(0).to_numpy().view(np.uint64)
            a, b = node_links(node, token_matrix(table.column(2)), shared)
            ids = table.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    # A group of near copies follows the same branches; its rows are dealt in blocks that meet in pairs.
    nodes = in_blocks(tree_nodes(classes, trees_needed(similarity)), "node", "doc_id", F.lit(1), NODE_ROWS).select(
        F.col("task_key").alias("node"), "doc_id", "tokens")
    return (nodes.repartition("node").sortWithinPartitions("node")
            .mapInArrow(frees_memory(run), "a long, b long").distinct())


def set_links(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets with 100 * intersection >= percent * union."""
    codes = np.unique(sets, return_inverse=True)[1]
    size = np.diff(offsets)
    marked = np.zeros(len(codes), bool)
    held = {"rows": None}

    def neighbours(row: int, left: np.ndarray) -> np.ndarray:
        if held["rows"] is None or len(left) < 0.7 * len(held["rows"]):
            held["rows"] = left
            held["codes"] = np.concatenate([codes[offsets[i]:offsets[i + 1]] for i in left])
            held["starts"] = np.cumsum(size[left]) - size[left]
        own = codes[offsets[row]:offsets[row + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[held["codes"]], held["starts"], dtype=np.int64)
        marked[own] = False
        shared = shared[np.searchsorted(held["rows"], left)]
        return 100 * shared >= percent * (size[row] + size[left] - shared)

    return grouped_links(len(size), neighbours)


def confirmed_links(docs: DataFrame, candidates: DataFrame, id_column: str, text_column: str,
                    width: int, percent: int) -> DataFrame:
    """Compare the full sets within each candidate component; links (a, b) that hold."""
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    members = in_blocks(candidates, "component", "node", "n_shingles", GROUP_SHINGLES)
    members = saved(members.select("node", "task_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, begins in key_runs(batches):
            ids, column = table.column(1).to_numpy(), table.column(2).combine_chunks()
            parts = list(set_chunks(column, width))
            sets = np.concatenate([x[2] for x in parts])
            size = np.concatenate([np.diff(x[3]) for x in parts])
            offsets = np.concatenate([[0], np.cumsum(size)])
            a, b = [], []
            for first, last in zip(begins[:-1], begins[1:], strict=True):
                own = offsets[first:last + 1]
                x, y = set_links(sets[own[0]:own[-1]], own - own[0], percent)
                a.append(ids[first + x])
                b.append(ids[first + y])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)),
                                              pa.array(np.concatenate(b))], ["a", "b"])

    return (texts.join(small_side(members), "node").select("task_key", "node", "text")
            .repartition("task_key").sortWithinPartitions("task_key")
            .mapInArrow(frees_memory(run), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have 100 * intersection >= percent * union.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable by links) and ``kept`` (doc_id = component_id).
    Texts are lower-cased (A-Z) and cut into words at white space; a text with
    fewer words than ``width`` has one shingle. A null text or one without
    words has none and is linked with nothing. Ids are integers, unique and not
    null; other columns are ignored. Equal sets are combined first, so a group
    of copies takes part once.
    """
    sketched = saved(sketches(bounded_batches(docs), id_column, text_column, width))
    digest = ["digest_1", "digest_2"]
    classes = saved(sketched.where("n_shingles > 0").groupBy(*digest).agg(
        F.min(F.struct("doc_id", "n_shingles", "tokens")).alias("c")).select(*digest, "c.*"))
    groups = connected_components(candidate_links(classes, percent / 100))
    candidates = groups.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    found = connected_components(confirmed_links(docs, candidates, id_column, text_column,
                                                 width, percent))
    labels = (classes.select(*digest, F.col("doc_id").alias("node")).join(found, "node", "left")
              .select(*digest, F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketched.join(labels, digest, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
