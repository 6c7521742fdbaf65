"""SimHash near-duplicate groups.

Fingerprints are embedded as the numbers of set bits in short segments.  The Manhattan distance of
two such points is never above the bit distance, so all links lie between near points.
If two fingerprints differ in at most 4 bits, then they are within 2 in one half of the segments, or
within 1 in the other.  Each point goes to its own grid cell and to the cells next to it, so that such
pairs meet in a cell, and there their bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.components import components
from demandscope.llm.texts import read, slices
from demandscope.session import checkpoint_root

SEED = 42
SHINGLE = 4
MAX_BITS = 4
SEGMENTS = 16  # two-bit segments in each half
# For every byte value its eight bits as eight byte-wide counters in one number.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[a : b - 1], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist(), strict=False)])
    each = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    # Counters hold up to 255, so sums run over blocks of that many shingles.
    sums = np.add.reduceat(SPREAD[each], np.arange(0, len(each), 255), axis=0)
    ones = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(each)).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a signed long; null texts count as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [simhash(t.encode(), shingle) for run in slices(texts) for t in run.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


def _cells(fingerprint: Column) -> Column:
    """The grid cells of a fingerprint: per half its own and its neighbours' segment counts.

    In the first half cells one step up and down are entered, so points within 2 meet; in
    the second half one step up is enough for points within 1.  Steps off the grid are null.
    """
    low, high = fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)
    # Two-bit fields: 0, 1 or 2 bits set in each segment.
    low, high = (half - F.shiftright(half, 1).bitwiseAND(F.lit(0x55555555)) for half in (low, high))
    cells = [low, high + F.lit(1 << 32)]
    for k in range(SEGMENTS):
        field = F.shiftright(low, 2 * k).bitwiseAND(F.lit(3))
        cells += [F.when(field < 2, low + F.lit(1 << 2 * k)), F.when(field > 0, low - F.lit(1 << 2 * k))]
        field = F.shiftright(high, 2 * k).bitwiseAND(F.lit(3))
        cells.append(F.when(field < 2, high + F.lit((1 << 32) + (1 << 2 * k))))
    return F.array(*cells)


def _spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within `max_bits` that connect all that is connected among `points`, one per newly reached point."""
    links, left = [], points
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            links += [(int(at), int(p)) for p in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def _links_in_cells(max_bits: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.hstack([held, np.array([c.to_numpy() for c in batch.columns])])
                ready = int(np.searchsorted(held[0], held[0, -1])) if held.size else 0  # the last cell may go on
            else:
                ready = held.shape[1]
            cells, points = held[:, :ready]
            held = held[:, ready:]
            starts = np.flatnonzero(np.diff(cells, prepend=-1))
            sizes = np.diff(np.append(starts, len(cells)))
            pairs = starts[sizes == 2]
            near = pairs[np.bitwise_count((points[pairs] ^ points[pairs + 1]).view(np.uint64)) <= max_bits]
            links = [(points[near], points[near + 1])]
            for a, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                found = _spanning_links(points[a : a + n].view(np.uint64), max_bits)
                if found:
                    links.append(tuple(np.array(found, np.uint64).T.view(np.int64)))
            a, b = (np.concatenate(side) for side in zip(*links, strict=True))
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a`, `b` that connect all distinct `fingerprint`s within `max_bits` (4 at most) of each other.

    Within a cell a link is given for each newly reached fingerprint, not for every pair,
    so a large group costs about its size.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"cells meet for {MAX_BITS} differing bits at most")
    points = fingerprints.select("fingerprint").distinct()
    met = points.select(F.explode(_cells(F.col("fingerprint"))).alias("cell"), "fingerprint").where("cell is not null")
    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links_in_cells(max_bits), "a long, b long")


def near_groups(docs: DataFrame, *, shingle: int = SHINGLE, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, `fingerprint` (long) and `component_id`, the smallest id that links reach from it.

    Null and empty texts have fingerprint 0 and link like any other.  Rows that repeat an
    id give a row each; a group of nothing but null ids has a null component.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    roots = components(near_links(lowest, max_bits))
    classes = lowest.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    groups = classes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    classes = classes.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
