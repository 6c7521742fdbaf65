"""Helpers shared by the text operators: table access and work on Arrow columns of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# White space that separates words: blank and the five ASCII control spaces.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about `max_bytes`, nulls as empty texts.

    Numpy work on a run needs several times its bytes, so runs bound a task's memory
    (a single longer text makes a run of its own).
    """
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a null-free text column as one array, and the offset of each text in it."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    held = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    first = int(held[column.offset])
    return np.frombuffer(column.buffers()[2], np.uint8)[first : first + int(offsets[-1])], offsets
