"""The prefix tree of all conversations: which beginnings they share, and what that saves.

A node is a distinct sequence of first turns. Conversations are sorted by their
turns and cut into shards; each shard's tree is encoded as balanced parentheses,
which gives every subtree's size, leaves and savings. Only the nodes above a
shard's first and last conversation (its spines) can go on in other shards.
Spines are sorted and folded in the same way, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genmix.llm.arrow import row_chunks
from genmix.llm.links import saved, small_side
from genmix.llm.parentheses import ParenthesesTree

SHARD_TURNS = 500_000  # turns whose tree is built at a time
SHARD_ROWS = 4         # conversations that a shard has at least, if there are as many
SPINE_ROWS = 64         # so few spines are always folded at once
PIECE_IDS = 500        # ids that one row of a node's ending conversations holds
BATCH_NODES = 50_000
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()

TURN = pa.struct([("a", pa.int64()), ("b", pa.int64()), ("chars", pa.int64())])
COUNTS = ["n_convs", "conv_id", "n_children", "n_leaves", "saved_chars"]
PART = pa.struct([*((name, pa.int64()) for name in COUNTS), ("key", pa.binary())])
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
FOLDED = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string()),
                    ("parent_key", pa.binary()), ("key", pa.binary()),
                    ("path", pa.list_(TURN)), ("parts", pa.list_(PART)),
                    ("first_id", pa.int64()), ("ids", pa.string())])
FOLDED_SQL = (", ".join(f"{name} long" for name in NODE) + ", ends_sha256 string, parent_key binary, key binary, "
              "path array<struct<a: long, b: long, chars: long>>, parts array<struct<"
              + ", ".join(f"{name}: long" for name in COUNTS) + ", key: binary>>, first_id long, ids string")


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its id and its turns in order, as digests with text lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.char_length(text).cast("long").alias("chars")).alias("said"))
    if ids is not None:
        silent = F.lit(None).cast(said.schema["said"].dataType)
        said = said.unionByName(ids.select(F.col("conv_id").cast("long"), silent.alias("said")))
    return said.groupBy("conv_id").agg(F.transform(
        F.array_sort(F.collect_list("said")), lambda t: F.struct(t["a"], t["b"], t["chars"])).alias("path"))


class Shard:
    """The tree of sorted paths. A path has one entry for each of its nodes, from the root on."""

    def __init__(self, path: pa.ListArray):
        lengths = np.asarray(pc.list_value_length(path)).astype(np.int64)
        self.turns = path.flatten()
        a, b, chars = (self.turns.field(i).to_numpy() for i in range(3))
        begin = np.cumsum(lengths) - lengths
        self.row = row = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.first = begin + np.arange(len(lengths))  # entry of each path's root
        self.last = self.first + lengths
        depth = np.arange(len(row)) - self.first[row]
        turn = np.arange(len(row)) - row - 1
        # Entries that repeat the path before, up to the first difference.
        at = np.flatnonzero((depth > 0) & (row > 0) & (depth <= lengths[row - 1]))
        before = begin[row[at] - 1] + depth[at] - 1
        same = depth == 0
        same[at] = (a[turn[at]] == a[before]) & (b[turn[at]] == b[before])
        differing = np.cumsum(~same)
        is_new = differing > differing[self.first[row]]
        is_new[0] = True
        # A repeated entry belongs to the latest node of its depth.
        number = np.where(is_new, np.cumsum(is_new) - 1, 0) + depth * len(row)
        order = np.argsort(depth, kind="stable")
        self.node = np.empty(len(row), np.int64)
        self.node[order] = np.maximum.accumulate(number[order]) - depth[order] * len(row)
        self.entry = np.flatnonzero(is_new)  # first entry of each node, in preorder
        self.depth = depth[self.entry]
        self.parent = np.where(self.depth > 0, self.node[self.entry - 1], -1)
        self.chars = np.zeros(len(self.depth), np.int64)
        self.chars[self.depth > 0] = chars[turn[self.entry[self.depth > 0]]]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over the entries of each node."""
        found = np.zeros(len(self.depth), np.int64)
        np.add.at(found, self.node, values)
        return found


def path_keys(turns: pa.StructArray) -> list[bytes]:
    """A key for every beginning of a path, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in np.stack([turns.field(0).to_numpy(), turns.field(1).to_numpy()], 1):
        digest.update(turn.tobytes())
        keys.append(digest.copy().digest())
    return keys


def record_batch(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in FOLDED],
        schema=FOLDED)


def end_digests(ids: np.ndarray, begins: np.ndarray) -> list[str]:
    """SHA-256 of each group's ids, joined by commas."""
    groups = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids).cast(pa.string()))
    return [hashlib.sha256(x.encode()).hexdigest() for x in pc.binary_join(groups, ",").to_pylist()]


def fold(table: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """Finish the nodes of one shard; hand on its spines unless it is the ``whole`` tree."""
    shard = Shard(table.column("path").combine_chunks())
    nodes = len(shard.depth)
    convs = table.column("conv_id").to_numpy() if "conv_id" in table.column_names else None
    if convs is not None:
        part = dict.fromkeys(COUNTS, np.zeros(len(shard.node), np.int64))
        part |= {"n_convs": np.ones(len(shard.node), np.int64), "conv_id": convs[shard.row]}
        keys = [*path_keys(table.column("path")[0].values), *path_keys(table.column("path")[-1].values)]
        keys, key_at = pa.array(keys, pa.binary()), np.zeros(nodes, np.int64)
        ends = np.concatenate([np.arange(shard.first[i], shard.last[i] + 1) for i in (0, -1)])
        key_at[shard.node[ends]] = np.arange(len(ends))
    else:
        parts = table.column("parts").combine_chunks().flatten()
        part = {name: parts.field(i).to_numpy() for i, name in enumerate(COUNTS)}
        keys, key_at = parts.field(len(COUNTS)), shard.entry
    count, children, leaves, savings = (shard.total(part[name]) for name in COUNTS if name != "conv_id")
    least = np.full(nodes, np.iinfo(np.int64).max)
    np.minimum.at(least, shard.node, part["conv_id"])

    spine = np.zeros(nodes, bool)
    if not whole:
        for i in (0, -1):
            spine[shard.node[shard.first[i]:shard.last[i] + 1]] = True
    tree = ParenthesesTree(shard.depth)
    savings = tree.subtree_sums(savings + np.where(spine, 0, (count - 1) * shard.chars))
    # A node that ends here is no leaf if it has children elsewhere, or may have.
    no_leaf = tree.is_leaf & (spine | (children > 0))
    leaves = tree.subtree_leaves() + tree.subtree_sums(leaves - no_leaf)
    children = children + np.bincount(shard.parent[1:], minlength=nodes)

    ends_at, digests = np.zeros(nodes, np.int64), [None if convs is None else EMPTY_SHA256]
    if convs is not None:
        end = shard.node[shard.last]
        begins = np.flatnonzero(np.concatenate([[True], end[1:] != end[:-1], [True]]))
        ends_at[end[begins[:-1]]] = np.arange(1, len(begins))
        digests += end_digests(convs, begins)
        for i in np.flatnonzero(spine[end[begins[:-1]]]):
            ids = convs[begins[i]:begins[i + 1]]
            pieces = [ids[k:k + PIECE_IDS] for k in range(0, len(ids), PIECE_IDS)]
            yield record_batch(len(pieces), key=pa.repeat(keys[int(key_at[end[begins[i]]])], len(pieces)),
                               first_id=pa.array([int(x[0]) for x in pieces]),
                               ids=pa.array([",".join(map(str, x.tolist())) for x in pieces]))
    digests = pa.array(digests, pa.string())
    done = np.flatnonzero(~spine)
    for at in (done[k:k + BATCH_NODES] for k in range(0, len(done), BATCH_NODES)):
        parent = shard.parent[at]
        open_parent = (parent >= 0) & spine[parent]
        yield record_batch(
            len(at), conv_id=pa.array(least[at]), depth=pa.array(shard.depth[at]),
            parent_conv_id=pa.array(least[parent], mask=(parent < 0) | open_parent),
            n_convs=pa.array(count[at]), n_children=pa.array(children[at]), n_leaves=pa.array(leaves[at]),
            saved_chars=pa.array(savings[at]), ends_sha256=digests.take(pa.array(ends_at[at])),
            parent_key=keys.take(pa.array(key_at[parent], mask=~open_parent)),
            **({} if convs is not None else {"key": keys.take(pa.array(key_at[at]))}))
    if whole:
        return

    # What hangs on a spine node itself, without the spine's own next nodes.
    below = np.flatnonzero(spine & (shard.parent >= 0))
    own = {"n_convs": count, "conv_id": least, "n_children": children.copy(), "n_leaves": leaves.copy(),
           "saved_chars": savings.copy()}
    np.subtract.at(own["n_children"], shard.parent[below], 1)
    np.subtract.at(own["n_leaves"], shard.parent[below], leaves[below])
    np.subtract.at(own["saved_chars"], shard.parent[below], savings[below])
    for i in (0, -1):
        at = shard.node[shard.first[i]:shard.last[i] + 1]
        told = ~spine[at]  # the second spine leaves out what the first one has told
        if told.all():
            continue
        spine[at] = False
        values = [pa.array(np.where(told, np.iinfo(np.int64).max if name == "conv_id" else 0, own[name][at]))
                  for name in COUNTS]
        parts = pa.StructArray.from_arrays([*values, keys.take(pa.array(key_at[at]))], fields=list(PART))
        begin = int(shard.first[i] - shard.row[shard.first[i]])
        turns = shard.turns.slice(begin, len(at) - 1)
        yield record_batch(1, path=pa.ListArray.from_arrays(pa.array([0, len(turns)], pa.int32()), turns),
                           parts=pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), parts))


def fold_shards(paths: DataFrame, whole: bool = False) -> DataFrame:
    """Fold rows that are sorted by path, shard by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, turns, rows = [], 0, 0
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("path"))) + 1
            for first, end in row_chunks(sizes, SHARD_TURNS):
                waiting.append(batch.slice(first, end - first))
                turns += int(sizes[first:end].sum())
                rows += end - first
                if not whole and turns >= SHARD_TURNS and rows >= SHARD_ROWS:
                    yield from fold(pa.Table.from_batches(waiting), whole)
                    waiting, turns, rows = [], 0, 0
        if rows:
            yield from fold(pa.Table.from_batches(waiting), whole)

    return paths.mapInArrow(run, FOLDED_SQL)


def joined_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each spine node, from their pieces in order.

    A digest has to pass over its ids one after another, so the pieces of one
    node are streamed through one task, which holds a batch of them at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "ends_sha256"]
        last, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()),
                                              pa.array([x[1] for x in done], pa.string())], names)
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], names)

    return (pieces.select("key", "first_id", "ids").repartition("key").sortWithinPartitions("key", "first_id")
            .mapInArrow(run, "key binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (first ``depth`` turns) of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text, in any order; other columns are
    ignored. ``ids`` may name conversations that have no turns. A node has:

    - ``conv_id``, ``parent_conv_id``: the smallest conversation with this beginning, and with
      the one a turn shorter (null for the root, which has depth 0)
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, distinct next
      turns, and nodes in its subtree (itself included) without a next turn
    - ``saved_chars``: characters saved when each beginning is stored once: over the subtree,
      the characters of a node's last text for every conversation but one
    - ``ends_sha256``: digest of the ids of conversations that end here, ascending, with commas

    Turns are ordered by number, null first; equal numbers are ordered by a digest
    of what was said, so a repeated row counts as a turn of its own. A null role or
    text is an empty one. Rows without a conv_id form one conversation with a null id,
    which is left out. Without any conversation there are no nodes. A task holds
    the digests of a single conversation's turns, 24 bytes each, but not its texts.
    """
    paths = saved(conversation_paths(turns, ids).where("conv_id IS NOT NULL"))
    folded = saved(fold_shards(paths.repartitionByRange("path", "conv_id")
                               .sortWithinPartitions("path", "conv_id").select("conv_id", "path")))
    nodes = folded.where("path IS NULL AND ids IS NULL")
    digests = joined_digests(folded.where("ids IS NOT NULL"))
    spines, above = folded.where("path IS NOT NULL").select("path", "parts"), None
    while True:
        entries, rows = spines.agg(F.coalesce(F.sum(F.size("parts")), F.lit(0)), F.count("*")).first()
        whole = entries <= SHARD_TURNS or rows <= SPINE_ROWS
        shards = 1 if whole else min(-(-entries // SHARD_TURNS), rows // SPINE_ROWS + 1)
        dealt = spines.repartition(1) if whole else spines.repartitionByRange(
            shards, "path", F.xxhash64("parts"))
        higher = saved(fold_shards(dealt.sortWithinPartitions("path"), whole))
        finished = higher.where("path IS NULL")
        above = finished if above is None else above.unionByName(finished)
        if whole:
            break
        spines = higher.where("path IS NOT NULL").select("path", "parts")
    above = saved(above.drop("ends_sha256").join(digests, "key", "left")
                  .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256))))
    parents = above.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return (nodes.unionByName(above).join(small_side(parents), "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
            .select(*NODE, "ends_sha256"))
