"""Document fingerprints from content-defined chunks.

A gear hash over the last bytes decides where a chunk ends, so an edit moves only the
chunks that it touches.  Up to the normal size an end needs more zero bits than after it,
which keeps chunk sizes close together.  A fingerprint is the set of chunk digests with
their lengths, and likeness is the part of a text, by length, whose chunks the other holds.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read

SMALLEST, NORMAL, LARGEST = 20, 64, 255  # chunk sizes in bytes
WINDOW = 16  # bytes that an end depends on
STRICT, LOOSE = 0b1111111 << 9, 0b11111 << 11  # zero bits asked for before and after the normal size
ENTRY = 10  # characters of one chunk in a fingerprint: eight of digest, two of length
RUN_CHARS = 2 << 20
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: the sum of the last 16 bytes' gears, each shifted by its age."""
    total = GEAR[data]
    span = 1
    while span < WINDOW:
        older = total[:-span] << np.uint32(span)
        total = total.copy()
        total[span:] += older
        span *= 2
    return total


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text: its distinct chunks in order of digest; "" for an empty text."""
    encoded = [t.encode() for t in texts]
    data = b"".join(encoded)
    if not data:
        return [""] * len(texts)
    hashed = gear_hash(np.frombuffer(data, np.uint8))
    ends = np.flatnonzero(hashed & np.uint32(LOOSE) == 0) + 1
    strict = ends[hashed[ends - 1] & np.uint32(STRICT) == 0].tolist()
    ends = ends.tolist()
    out, start = [], 0
    digest = xxhash.xxh32_hexdigest
    for text in encoded:
        stop, chunks = start + len(text), set()
        while start < stop:
            i = bisect_left(strict, start + SMALLEST)
            end = strict[i] if i < len(strict) else stop
            if end > start + NORMAL:
                i = bisect_left(ends, start + NORMAL)
                end = ends[i] if i < len(ends) else stop
            end = min(end, start + LARGEST, stop)
            chunks.add(f"{digest(data[start:end])}{end - start:02x}")
            start = end
        out.append("".join(sorted(chunks)))
    return out


def likeness(own: str, other: str) -> float:
    """The share of `own`, by length, whose chunks `other` has too; equal fingerprints have 1."""
    if own == other:
        return 1.0
    held = {other[i : i + ENTRY] for i in range(0, len(other), ENTRY)}
    chunks = [own[i : i + ENTRY] for i in range(0, len(own), ENTRY)]
    sizes = [int(c[-2:], 16) for c in chunks]
    return sum(n for c, n in zip(chunks, sizes, strict=True) if c in held) / max(1, sum(sizes))


def with_successors(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows `place`, `guest`, `id`, `text`, dealt so that each text and the next one share a partition.

    Partitions hold ranges of ids in descending order.  After the last text of a range comes
    a copy (`guest`) of the first text of the next, and after the very last that of the very first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = sorted(set(rows.select("id").approxQuantile("id", [i / parts for i in range(parts)], 0.1 / parts)))
    cuts = found[1:]  # the lowest id stays in the first range, where rows without an id follow it
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="id", outputCol="range")
    if not cuts:
        rows = rows.withColumn("range", F.lit(0.0))
    else:
        rows = ranges.setHandleInvalid("keep").transform(rows.withColumn("id", F.col("id")))
    rows = rows.withColumn("range", F.when(F.col("id").isNull(), 0).otherwise(F.col("range").cast("int")))
    firsts = sorted(tuple(r) for r in rows.groupBy("range").agg(F.max("id")).collect())
    # Ids fall, so the first text of a range follows the last one of the range above it.
    guests = [(first, firsts[(i + 1) % len(firsts)][0]) for i, (_, first) in enumerate(firsts) if first is not None]
    # One row per range, so never more than there are partitions.
    guests = spark.createDataFrame(guests, "first long, before int")
    rows = rows.join(F.broadcast(guests), F.col("id") == F.col("first"), "left")
    places = F.array(F.struct(F.col("range").alias("place"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("place"), F.lit(True).alias("guest")))
    rows = rows.withColumn("at", F.explode(F.filter(places, lambda p: p["place"].isNotNull()))).select("at.place", "at.guest", "id", "text")
    return rows.repartitionById(len(cuts) + 1, "place").sortWithinPartitions("place", "guest", F.desc("id"), "text")


def _compare(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Result rows for all texts but the last, each beside the text after it."""
    sizes = [len(t) for t in texts[:-1]]
    edited = [t[: n - n // 3] + after[: n // 3] for t, n, after in zip(texts, sizes, texts[1:], strict=False)]
    own, changed = fingerprints(texts), fingerprints(edited)
    return pa.RecordBatch.from_pydict(
        {
            "id": pa.array(ids[:-1], pa.int64()),
            "n_chars": pa.array(sizes, pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(own[:-1], pa.string()),
            "edited_fingerprint": pa.array(changed, pa.string()),
            "near_edited": pa.array([likeness(a, b) for a, b in zip(own, changed, strict=False)], pa.float64()),
            "near_next": pa.array([likeness(a, b) for a, b in zip(own, own[1:], strict=False)], pa.float64()),
        }
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, chars, place = [], [], 0, None
    for batch in batches:
        for at, guest, id_, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != place and texts:  # without a guest (all ids null) a last text follows itself
                yield _compare([*ids, None], [*texts, texts[-1]])
                ids, texts, chars = [], [], 0
            if guest and not texts:  # one of several equal first ids; the first of them has been used
                continue
            place = at
            ids.append(id_)
            texts.append(text)
            chars += len(text)
            if guest:
                yield _compare(ids, texts)
                ids, texts, chars = [], [], 0
            elif chars > RUN_CHARS and len(texts) > 1:
                yield _compare(ids, texts)
                ids, texts, chars = ids[-1:], texts[-1:], len(text)
    if texts:
        yield _compare([*ids, None], [*texts, texts[-1]])


def compare_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form, whose last third comes from the next document.

    Documents stand in descending order of id (null ids last, equal ids by text), and the first
    follows the last.  Null texts count as empty; two empty texts have likeness 1.  A lone
    document follows itself.
    """
    rows = with_successors(docs, id_col, text_col)
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(_compare_neighbours, schema).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edit and to a neighbour as a yardstick."""
    return compare_edits(read(spark, tables_dir, "documents"))
