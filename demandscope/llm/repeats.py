"""Removal of long strings that occur more than once, as a suffix array finds them.

No text is sorted whole.  Every string of the minimum length holds one anchor, its
lowest-hashed stretch of 32 bytes, and equal strings have equal anchors.  Only
around anchors that occur twice or more is text gathered, a piece for each anchor, and
equal pieces are counted, not kept.  The pieces of an anchor stand aligned in a Burrows-Wheeler
order, which is extended backward by one byte at a time for all of them at once.
Each extension lengthens the prefixes that neighbours have in common by one byte at most;
they are followed up to the minimum length and no further, and a start is a repeat where that is reached.

An anchor inside a common short line has as many different pieces as texts, too many for one task.  The
pieces of such crowded anchors are parted into their single strings, which need only be counted, in any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read

ANCHOR = 32
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i, 1])) for i in range(256)], np.uint32)
ROWS_AT_ONCE = 20_000
CROWD = 5_000  # different pieces from which on an anchor is likely taken as crowded; at 20 times as many it surely is
PIECES_HELD = 100_000  # distinct pieces that a task counts before it passes them on


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's strings of `length` bytes, and the first string that has each.

    The strings of an anchor start one after the other; an anchor is the leftmost of the lowest hashes.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolled, span = GEAR[data], 1
    while span < ANCHOR:  # the gears of the last 32 bytes, each shifted by its age
        older = rolled[:-span] << np.uint32(span)
        rolled = rolled.copy()
        rolled[span:] += older
        span *= 2
    lowest = rolled[ANCHOR - 1 :].astype(np.uint64) << np.uint64(32)
    lowest |= np.arange(len(lowest), dtype=np.uint64)
    window, span = length - ANCHOR + 1, 1
    while span < window:  # the lowest of each window, from windows of half its size
        step = min(span, window - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return at[first], first


def _anchor_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes, starts, counts, offsets, pieces = [], [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                at, first = anchors(np.frombuffer(data, np.uint8), length)
                if len(at):
                    keys.append(np.full(len(at), key))
                    hashes += [xxhash.xxh64_intdigest(data[a : a + ANCHOR]) for a in at.tolist()]
                    starts.append(first)
                    counts.append(np.diff(np.append(first, len(data) - length + 1)))
                    pieces += [xxhash.xxh64_intdigest(data[a : a + n + length - 1]) for a, n in zip(first.tolist(), counts[-1].tolist(), strict=True)]
                    offsets.append(at - first)
            if keys:
                columns = [np.concatenate(keys), np.array(hashes, np.uint64).view(np.int64), *(np.concatenate(c).astype(np.int32) for c in (starts, counts, offsets))]
                columns.append(np.array(pieces, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "start", "n", "offset", "piece_hash"])

    return rows


def _pieces(batches: Iterator[pa.RecordBatch], length: int, key_at: int, text_at: int) -> Iterator[tuple[int, dict, int, bytes]]:
    """Key, anchor, hash and text of the piece around each repeated anchor; the last column lists the anchors.

    A crowded anchor gives each of its strings as a piece, without the text.
    """
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            for key, text, found in zip(*(part.column(c).to_pylist() for c in (key_at, text_at, part.num_columns - 1)), strict=True):
                data = text.encode()
                for anchor in found:
                    if anchor["crowded"]:
                        for start in range(anchor["start"], anchor["start"] + anchor["n"]):
                            yield key, {"anchor": anchor["anchor"], "start": start, "n": 1, "offset": 0}, xxhash.xxh64_intdigest(data[start : start + length]) - (1 << 63), b""
                        continue
                    piece = data[anchor["start"] : anchor["start"] + anchor["n"] + length - 1]
                    yield key, anchor, xxhash.xxh64_intdigest(piece) - (1 << 63), piece


def _in_runs(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while run := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run, strict=True), schema, strict=True)], schema=schema)


def _places(length: int, *at: int):
    """Where each piece is found."""
    schema = pa.schema([("key", pa.int64()), ("anchor", pa.int64()), ("piece_hash", pa.int64()), ("start", pa.int32())])
    return lambda batches: _in_runs(((key, a["anchor"], h, a["start"]) for key, a, h, _ in _pieces(batches, length, *at)), schema)


def _distinct_pieces(length: int, *at: int):
    """Pieces with their numbers of copies, so that common ones leave a task once for many."""
    schema = pa.schema([("anchor", pa.int64()), ("piece_hash", pa.int64()), ("n", pa.int32()), ("offset", pa.int32()), ("piece", pa.binary()), ("copies", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        copies: dict[tuple, int] = {}
        for _, a, piece_hash, piece in _pieces(batches, length, *at):
            piece = (a["anchor"], piece_hash, a["n"], a["offset"], piece)
            copies[piece] = copies.get(piece, 0) + 1
            if len(copies) >= PIECES_HELD:
                yield from ((*piece, n) for piece, n in copies.items())
                copies.clear()
        yield from ((*piece, n) for piece, n in copies.items())

    return lambda batches: _in_runs(counted(batches), schema)


def repeated_starts(groups: np.ndarray, pieces: list[bytes], offsets: np.ndarray, length: int) -> np.ndarray:
    """For each piece and column, whether the string of `length` bytes from there is in another piece of its group.

    `groups` is ascending.  Pieces are aligned at their anchors, which stand in column `length - ANCHOR`.
    """
    left = length - ANCHOR
    columns = np.zeros((left + length, len(pieces)), np.uint16)  # 0: no text here
    for i, (piece, offset) in enumerate(zip(pieces, offsets.tolist(), strict=True)):
        columns[left - offset : left - offset + len(piece), i] = np.frombuffer(piece, np.uint8)
        columns[left - offset : left - offset + len(piece), i] += 1
    marked = np.zeros((left + 1, len(pieces)), bool)
    order, common = np.arange(len(pieces)), np.zeros(len(pieces), np.int32)
    for c in range(len(columns) - 1, -1, -1):
        key = groups[order] * 257 + columns[c][order]
        moved = np.argsort(key, kind="stable")
        before, after = moved[:-1], moved[1:]
        same = (key[before] == key[after]) & (columns[c][order[after]] > 0)
        shared = common[after]
        far = np.flatnonzero(same & (after > before + 1))
        if len(far):  # what two have in common is the least that all between them have
            ends = np.column_stack([before[far] + 1, after[far] + 1]).ravel()
            shared[far] = np.minimum.reduceat(np.append(common, 0), ends)[::2]
        order = order[moved]
        common = np.append(0, np.where(same, np.minimum(shared + 1, length), 0)).astype(np.int32)
        if c <= left:
            reached = common >= length
            marked[c, order[reached | np.append(reached[1:], False)]] = True
    return marked


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _repeat_rows(length: int):
    def resolve(rows: list[dict]) -> pa.RecordBatch:
        names = np.array([r["anchor"] for r in rows], np.int64)
        groups = np.cumsum(np.diff(names, prepend=names[0]) != 0)
        shared = np.bincount(groups)[groups] > 1
        own = [rows[i] for i in np.flatnonzero(shared)]
        found = iter(repeated_starts(groups[shared], [r["piece"] for r in own], np.array([r["offset"] for r in own], np.int64), length).T) if own else iter(())
        out = []
        for row, compared in zip(rows, shared.tolist(), strict=True):
            first = length - ANCHOR - row["offset"]
            marked = next(found)[first : first + row["n"]] if compared else None
            runs = [(0, row["n"])] if row["copies"] > 1 else _runs(marked) if compared else []
            out += [(row["anchor"], row["piece_hash"], a, b) for a, b in runs]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()], strict=True)], ["anchor", "piece_hash", "first", "last"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            counted = pc.equal(pc.binary_length(batch["piece"]), 0)  # strings of crowded anchors, all found more than once
            if strings := batch.filter(counted):
                ends = [pa.array(np.full(len(strings), i, np.int32)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([strings["anchor"], strings["piece_hash"], *ends], ["anchor", "piece_hash", "first", "last"])
            held += batch.filter(pc.invert(counted)).to_pylist()
            if len(held) >= ROWS_AT_ONCE:
                ready = len(held)
                while ready and held[ready - 1]["anchor"] == held[-1]["anchor"]:  # its group may go on
                    ready -= 1
                if ready:
                    yield resolve(held[:ready])
                    held = held[ready:]
        if held:
            yield resolve(held)

    return rows


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, runs = [], [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        data = (text or "").encode()
        left, at, n = [], 0, 0
        for span in sorted((s["first"], s["last"]) for s in found or ()):
            if not n or span[0] > at:
                left.append(data[at : span[0]])
                n += 1
            at = max(at, span[1])
        left.append(data[at:])
        kept.append(b"".join(left))
        removed.append(len(data) - len(kept[-1]))
        runs.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with a struct `repeats`: `kept` (the UTF-8 bytes left), `n_removed` and `n_spans`.

    Every byte is removed that a string of `length` bytes covers which also starts anywhere else, in the same
    text or another; copies all go, the first included.  Texts are judged as given.  Null texts count as
    empty.  A repeated row is one more text.  A column `repeats` of `docs` is replaced.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"strings must have {2 * ANCHOR} bytes at least")
    columns = [c for c in docs.columns if c != "repeats"]
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    # The one shuffle of the texts; both joins below use it.
    dealt = docs.select(*columns, key.alias("_key")).repartition("_key")
    found = docs.select(key.alias("key"), F.col(text_col)).mapInArrow(_anchor_rows(length), "key long, anchor long, start int, n int, offset int, piece_hash long")
    # Among many different hashes the lowest is low, however often each occurs.
    crowded = (F.col("times") > CROWD) & (F.col("lowest") < (1 << 64) // CROWD - (1 << 63))
    repeated = found.groupBy("anchor").agg(F.count("*").alias("times"), F.min("piece_hash").alias("lowest")).where("times > 1").select("anchor", crowded.alias("crowded"))
    # Repeated rows share a key and find the same anchors and spans, which are kept once.
    found = found.drop("piece_hash").join(repeated, "anchor").groupBy("key").agg(F.collect_set(F.struct("anchor", "start", "n", "offset", "crowded")).alias("_found"))
    around = dealt.join(found.withColumnRenamed("key", "_of"), F.col("_key") == F.col("_of")).drop("_of")
    at = (len(columns), columns.index(text_col))
    distinct = around.mapInArrow(_distinct_pieces(length, *at), "anchor long, piece_hash long, n int, offset int, piece binary, copies long")
    # All pieces of an anchor meet in one task, but strings of crowded anchors are dealt one by one.
    distinct = distinct.withColumn("string", F.when(F.octet_length("piece") == 0, F.col("piece_hash"))).repartition("anchor", "string")
    distinct = distinct.groupBy("anchor", "string", "piece_hash").agg(*[F.first(c).alias(c) for c in ("n", "offset", "piece")], F.sum("copies").alias("copies"))
    distinct = distinct.where("string is null or copies > 1").drop("string")
    runs = distinct.sortWithinPartitions("anchor").mapInArrow(_repeat_rows(length), "anchor long, piece_hash long, first int, last int")
    spans = around.mapInArrow(_places(length, *at), "key long, anchor long, piece_hash long, start int").join(runs, ["anchor", "piece_hash"])
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length - 1).alias("last"))
    spans = spans.groupBy("key").agg(F.collect_set(span).alias("_spans"))
    cut = F.arrow_udf(_cut, "kept binary, n_removed long, n_spans long")
    return dealt.join(spans.withColumnRenamed("key", "_of"), F.col("_key") == F.col("_of"), "left").select(*columns, cut(F.col(text_col), F.col("_spans")).alias("repeats"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that the corpus holds more than once."""
    docs = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
