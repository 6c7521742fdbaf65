"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts.  Most entries soon stop moving, so each part keeps its entry and
the exact distance to it.  If that entry stayed, only entries that moved can be nearer and
only those are compared; a part whose entry moved is compared with all.  Everything is
counted in whole numbers, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read
from demandscope.session import checkpoint_root, computed_once

RUN_ROWS = 4096
EXACT = 2.0**53  # up to here a double holds every whole number


def whole_vectors(column: pa.Array, scale: float, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a vector of finite numbers (of `length`, if given), and floor(scale * x) of each one.

    Without a `length` the vectors found may differ in length and come back end to end.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(over="ignore"):
        values = np.floor(values * scale)
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes), ~np.isfinite(values), len(sizes))
    good = (bad == 0) & (sizes > 0 if length is None else sizes == length)
    return good, values[np.repeat(good, sizes)]


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered `parts` (rows) and `entries` (columns)."""
    return (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and distance to each part's nearest entry, the lower number of equally near ones."""
    far = squared_distances(parts, entries)
    found = far.argmin(axis=1)
    return found, far[np.arange(len(parts)), found]


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """`nearest` again after some entries `moved`, from the `codes` and distances of before."""
    codes, far = codes.astype(np.int64), far.copy()
    lost = moved[codes]
    if lost.any():
        codes[lost], far[lost] = nearest(parts[lost], entries)
    active, kept = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(kept):
        other, distance = nearest(parts[kept], entries[active])
        other = active[other]
        closer = (distance < far[kept]) | ((distance == far[kept]) & (other < codes[kept]))
        codes[kept[closer]], far[kept[closer]] = other[closer], distance[closer]
    return codes, far


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _assign_first(books: np.ndarray, scale: float):
    """Give every part of every whole vector its nearest entry."""
    positions, _, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                run = batch.slice(start, RUN_ROWS)
                good, values = whole_vectors(run.column(2), scale, positions * width)
                if np.abs(values).max(initial=0) ** 2 * 4 * width * positions > EXACT:
                    raise ValueError("vector components are too large for exact distances")
                vectors = values.reshape(-1, positions, width)
                found = [nearest(vectors[:, p], books[p]) for p in range(positions)]
                codes, far = (np.stack(c, axis=1) if len(vectors) else np.zeros((0, positions)) for c in zip(*found, strict=True))
                kept = run.filter(pa.array(good))
                yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), _binary(vectors.astype(np.int32)), _binary(codes.astype(np.uint16)), _binary(far.astype(np.int64))], STATE)

    return rows


STATE = ["id", "label", "vector", "codes", "far"]


def _assign_again(books: np.ndarray, moved: np.ndarray):
    """Bring every part's entry and distance up to date after some entries moved."""
    positions, _, width = books.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                run = batch.slice(start, RUN_ROWS)
                vectors = _rows(run.column(2), np.int32, positions * width).reshape(-1, positions, width).astype(np.float64)
                codes = _rows(run.column(3), np.uint16, positions)
                far = _rows(run.column(4), np.int64, positions)
                found = [reassign(vectors[:, p], books[p], moved[p], codes[:, p], far[:, p]) for p in range(positions)]
                codes, far = (np.stack(c, axis=1) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([*run.columns[:3], _binary(codes.astype(np.uint16)), _binary(far.astype(np.int64))], STATE)

    return rows


def _sum_parts(shape: tuple[int, int, int]):
    """One row for each entry and component with the sum over the entry's parts in this task; the last component counts them."""
    positions, entries, width = shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                run = batch.slice(start, RUN_ROWS)
                vectors = _rows(run.column(0), np.int32, positions * width).reshape(-1, positions, width)
                codes = _rows(run.column(1), np.uint16, positions)
                for p in range(positions):
                    total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
                    for i in range(width):
                        total[p, :, i] += np.bincount(codes[:, p], vectors[:, p, i], entries).astype(np.int64)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total.ravel()[slots])], ["slot", "total"])

    return rows


def moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of its parts, components rounded down; unused entries stay.

    At most one number for each component of the codebooks comes back from the tasks' sums.
    """
    positions, entries, width = books.shape
    sums = state.select("vector", "codes").mapInArrow(_sum_parts(books.shape), "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(positions * entries * (width + 1), np.int64)
    for row in sums:
        total[row.slot] = row.total
    total = total.reshape(positions, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.astype(np.int64)).astype(np.float64)


def first_entries(vectors: DataFrame, parts: int, entries: int, scale: float, id_col: str, vector_col: str) -> np.ndarray:
    """Codebooks from the parts of the vectors with the lowest ids, equal ids by their components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    found = whole.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).orderBy("id", "vector")
    first = found.first()
    if first is None:
        return np.zeros((parts, 0, 0))
    length = len(first.vector)
    if length % parts:
        raise ValueError(f"vectors must have a multiple of {parts} components, not {length}")
    found = [np.floor(np.array(r.vector, np.float64) * scale) for r in found.where(F.size("vector") == length).limit(entries).collect()]
    return np.stack(found).reshape(-1, parts, length // parts).transpose(1, 0, 2)


def encode_vectors(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Rows `id`, `label`, `codes` (array, one entry number per part) and `error` (squared distance), and the codebooks.

    Vectors that are null or empty, have a null, infinite or NaN component, or differ in length from the one with the lowest id are
    left out.  Components count as floor(scale * x).  A null id is kept but never starts a codebook.
    Repeated rows count each time.  Without any vector the result is empty, and so are the codebooks.
    """
    checkpoint_root(vectors.sparkSession)
    books = first_entries(vectors, parts, entries, scale, id_col, vector_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    if not books.size:
        return rows.where("false").selectExpr("id", "label", "array(0) as codes", "0L as error"), books
    kind = rows.schema
    schema = f"id {kind['id'].dataType.simpleString()}, label {kind['label'].dataType.simpleString()}, vector binary, codes binary, far binary"
    state = rows.mapInArrow(_assign_first(books, scale), schema)
    for _ in range(rounds):
        state = state.checkpoint()
        new = moved_entries(state, books)
        moved = (new != books).any(axis=2)
        books = new
        state = state.mapInArrow(_assign_again(books, moved), schema)

    @F.arrow_udf("struct<codes: array<int>, error: long>")
    def unpacked(codes: pa.Array, far: pa.Array) -> pa.Array:
        numbers = _rows(codes, np.uint16, parts).astype(np.int32).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * parts, pa.int32()), pa.array(numbers))
        return pa.StructArray.from_arrays([lists, pa.array(_rows(far, np.int64, parts).sum(axis=1))], ["codes", "error"])

    return state.select("id", "label", unpacked("codes", "far").alias("_u")).select("id", "label", "_u.codes", "_u.error"), books


def document_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each and the summed error of its label to find topics that the codebooks serve badly."""
    coded, books = encode_vectors(read(spark, tables_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    coded = computed_once(coded)
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    rows = coded.join(of_label, F.col("label").eqNullSafe(F.col("_label")))
    return rows.select(F.col("id").alias("vec_id"), code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
