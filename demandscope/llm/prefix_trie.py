"""The trie of shared conversation openings, with totals of each subtree.

Conversations that start with the same turns share a path of nodes, whose work an inference
or training run can do once.  Totals flow from the leaves to the root by
time-forward processing: nodes are sorted by falling depth, and each one sends its totals to its parent
through a priority queue, in which they wait until the sorted stream reaches that parent.

Nodes with many conversations are few.  What hangs below them are subtrees of bounded size, the
shards: each is finished within one task.  The totals of their roots are then added up by
parent and passed on through the nodes above in the same way.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscope.llm.texts import WORD
from demandscope.session import checkpoint_root

ROOT = bytes(16)
FEWEST = 100  # conversations that a node needs at least to count as crowded
MOST_CROWDED = 100_000  # nodes that can be crowded; the driver and all tasks hold these
QUEUE = 100_000  # messages that a task keeps in memory
PACK = 1 << 20  # characters of ids that travel as one row

STEPS = "shard binary, depth int, node binary, parent binary, conv_id long, words long, last boolean"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above binary"


class Mailbox:
    """Messages in order of address.  Those beyond `limit` wait in sorted unnamed files, which vanish with the task."""

    def __init__(self, limit: int = QUEUE):
        self.limit, self.number, self.heap = limit, count(), []

    def send(self, address: tuple, message: tuple) -> None:
        heappush(self.heap, (address, next(self.number), message, None))
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for entry in sorted(e[:3] for e in self.heap if e[3] is None):
                pickle.dump(entry, file)
            file.seek(0)
            self.heap = [e for e in self.heap if e[3] is not None]
            self.limit = max(self.limit, 2 * len(self.heap))
            heapify(self.heap)
            self._refill(file)

    def _refill(self, file) -> None:
        try:
            heappush(self.heap, (*pickle.load(file), file))
        except EOFError:
            file.close()

    def receive(self, address: tuple) -> Iterator[tuple]:
        while self.heap and self.heap[0][0] == address:
            _, _, message, file = heappop(self.heap)
            if file:
                self._refill(file)
            yield message


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))])


def _walk(turns: Iterator[tuple], crowded: dict[bytes, int]) -> Iterator[tuple]:
    """The steps of each conversation from the root down; a shard is named after its top node, crowded nodes have none."""
    for conv, own in groupby(turns, key=lambda t: t[0]):
        node, depth, shard, step = ROOT, 0, None, (None, 0, ROOT, None, conv, 0)
        for _, digest, words in own:
            if digest is not None:
                yield (*step, False)
                parent, node, depth = node, hashlib.blake2b(node + digest, digest_size=16).digest(), depth + 1
                shard = shard or (None if node in crowded else node)
                step = (shard, depth, node, parent, conv, words)
        yield (*step, True)


def all_steps(turns: DataFrame) -> DataFrame:
    return turns.mapInArrow(lambda batches: _batches(_walk(_records(batches), {}), _arrow(STEPS)), STEPS)


def uncrowded_steps(turns: DataFrame, crowded) -> DataFrame:
    """Steps below the crowded nodes, and the last steps of conversations that end at one."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((s for s in _walk(_records(batches), crowded.value) if s[0] or s[-1]), _arrow(STEPS))

    return turns.mapInArrow(rows, STEPS)


def _nodes_of_steps(steps: Iterator[tuple]) -> Iterator[tuple]:
    """One record for each node from its steps, which come together and in order of conversation."""
    for (shard, depth, node), own in groupby(steps, key=lambda s: s[:3]):
        ends, first, n, closed = hashlib.sha256(), None, 0, False
        for *_, parent, conv, words, last in own:
            n += 1
            first = conv if first is None else first
            if last:
                ends.update(f",{conv}".encode() if closed else str(conv).encode())
                closed = True
        yield shard, depth, node, parent, first, n, words, ends.hexdigest(), 0, 0, 0


def pass_up(nodes: Iterator[tuple], crowded: dict[bytes, int], limit: int = QUEUE) -> Iterator[tuple]:
    """Result rows of nodes that come shard by shard and by falling depth.

    A node's row travels to its parent, which adds up the totals and completes the row with its own
    conversation.  The top of a shard finds its parent in `crowded`.
    """
    mail = Mailbox(limit)
    for shard, depth, node, parent, conv, n, words, ends, children, leaves, saved in nodes:
        for child in mail.receive((shard, -depth, node)):
            children, leaves, saved = children + 1, leaves + child[4], saved + child[5]
            yield child[0], child[1], conv, *child[2:], None
        row = (conv, depth, n, children, leaves if children else 1, saved + (n - 1) * words, ends)
        if parent is None or node == shard:
            yield conv, depth, crowded.get(parent), *row[2:], parent
        else:
            mail.send((shard, 1 - depth, parent), row)


def joined_ids(ends: DataFrame) -> DataFrame:
    """`node` and `ends`, the SHA-256 digest of the conversations that end there, for nodes where very many may.

    Ids are put in order and packed by all tasks; one task for each node then only reads the packs.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packs() -> Iterator[tuple]:
            for node, own in groupby(_records(batches), key=lambda r: r[0]):
                first, held, size = None, [], 0
                for _, conv in own:
                    first = conv if first is None else first
                    held.append(str(conv))
                    size += len(held[-1]) + 1
                    if size > PACK:
                        yield node, first, ",".join(held)
                        first, held, size = None, [], 0
                if held:
                    yield node, first, ",".join(held)

        return _batches(packs(), _arrow("node binary, first long, ids string"), 10)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for node, own in groupby(_records(batches), key=lambda r: r[0]):
                ends = hashlib.sha256(next(own)[2].encode())
                for _, _, ids in own:
                    ends.update(b"," + ids.encode())
                yield node, ends.hexdigest()

        return _batches(digests(), _arrow("node binary, ends string"))

    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    packed = ordered.mapInArrow(pack, "node binary, first long, ids string")
    return packed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends string")


def shared_openings(turns: DataFrame, *, silent: DataFrame | None = None, crowd: int | None = None, queue: int = QUEUE) -> DataFrame:
    """One row for each node of the trie of `turns` (`conv_id`, `turn`, `role`, `text`), the textless root included.

    `conv_id` is the node's smallest conversation and `parent_conv_id` its parent's, `n_convs` counts its conversations,
    `n_children` its children and `n_leaves` the childless nodes of its subtree.  `saved_tokens` are the words that
    sharing saves in the subtree, `ends_sha256` is a digest of the ids of conversations that end at the node.

    Turns are ordered by `turn`, null first, equal ones by role and text digest; a repeated row is a further turn.  Null roles and
    texts are empty.  `silent` holds conversations (`conv_id`) that may have no turn.  Rows without a conversation are left out, and
    without any conversation there is no root either.  A node is crowded with more than `crowd` conversations.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 32))
    short = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if silent is not None:
        short = short.unionByName(silent.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    short = short.where("conv_id is not null").checkpoint()
    crowd = crowd or max(FEWEST, short.count() // MOST_CROWDED)
    ordered = short.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest").select("conv_id", "digest", "words")

    counted = all_steps(ordered).groupBy("node", "parent", "depth", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    above = counted.where(f"n_convs > {crowd} or depth = 0").checkpoint()
    crowded = turns.sparkSession.sparkContext.broadcast({bytes(r.node): r.conv_id for r in above.select("node", "conv_id").collect()})

    steps = uncrowded_steps(ordered, crowded).checkpoint()
    order = ["shard", F.desc("depth"), "node", "conv_id"]
    shards = steps.where("shard is not null").repartition("shard").sortWithinPartitions(*order)
    below = shards.mapInArrow(lambda batches: _batches(pass_up(_nodes_of_steps(_records(batches)), crowded.value, queue), _arrow(NODES)), NODES).checkpoint()

    tops = below.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    nodes = above.join(tops, "node", "left").join(joined_ids(steps.where("shard is null")), "node", "left").select(
        F.lit(None).cast("binary").alias("shard"), "depth", "node", "parent", "conv_id", "n_convs", "words", F.coalesce("ends", F.sha2(F.lit(""), 256)),
        *(F.coalesce(c, F.lit(0)) for c in ("children", "leaves", "saved")),
    )
    upper = nodes.repartition(1).sortWithinPartitions(F.desc("depth"), "node")  # as many rows as there are crowded nodes
    upper = upper.mapInArrow(lambda batches: _batches(pass_up(_records(batches), {}, queue), _arrow(NODES)), NODES)
    return below.unionByName(upper).drop("above")
