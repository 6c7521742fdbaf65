"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices

BITS = 15  # n-grams are counted in 2**15 hash buckets
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
SMOOTHING = 0.5
RUN_BYTES = 1 << 20
PIECE = 1 << 20  # n-grams whose probabilities a task holds at once


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each character, one row per length.

    Also returned: where each text starts in these rows, and which texts hold a letter.
    Case is ignored, all that is not a letter counts as a gap, and texts stand far enough
    apart that no n-gram spans two.
    """
    texts = [t.lower() for t in texts]
    apart = "\0" * (max(LENGTHS) - 1)
    codes = np.frombuffer("".join(t + apart for t in texts).encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) + len(apart) for t in texts])[:-1]]).astype(np.int64)
    letter = _letters()[codes]
    spelled = np.logical_or.reduceat(letter, starts)
    codes = np.where(letter, codes, np.uint32(0))
    buckets, mixed = [], np.zeros(len(codes), np.uint32)
    for n in range(max(LENGTHS)):
        shifted = np.zeros_like(codes)
        shifted[: len(codes) - n] = codes[n:]
        mixed = (mixed ^ (shifted + np.uint32(n + 1))) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if n + 1 in LENGTHS:
            buckets.append((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
    return np.array(buckets), starts, spelled


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        done = 0
        for run in slices(batch.column(1), RUN_BYTES):
            own = langs[done : done + len(run)]
            done += len(run)
            buckets, starts, _ = hashed_ngrams(run.to_pylist())
            sizes = np.diff(np.append(starts, buckets.shape[1]))
            for lang in set(own):
                mine = buckets[:, np.repeat(own == lang, sizes)]
                counts[lang] = counts.get(lang, 0) + np.bincount(mine.ravel(), minlength=1 << BITS)
                docs[lang] = docs.get(lang, 0) + int((own == lang).sum())
    for lang, seen in counts.items():
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * (len(at) + 1), pa.string()), "bucket": pa.array(np.append(at, -1), pa.int32()), "n": pa.array(np.append(seen[at], docs[lang]), pa.int64())}
        )


def train(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and their log probabilities, one row per bucket and a last row of priors.

    Every row with a language is counted; tasks send sums per bucket, so the table that reaches the
    driver is bounded by languages times buckets, whatever the corpus.
    """
    rows = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col))
    sums = rows.mapInArrow(_count_languages, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    table = np.zeros(((1 << BITS) + 1, len(langs)))
    table[sums["bucket"].to_numpy(), [langs.index(x) for x in sums["lang"]]] = sums["n"].to_numpy()
    table[:-1] += SMOOTHING
    logs = np.log(table) - np.log(np.vstack([np.broadcast_to(table[:-1].sum(0), (1 << BITS, len(langs))), np.full((1, len(langs)), table[-1].sum())]))
    return langs, logs.astype(np.float32)


def summed(logs: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each text's rows of `logs`, taken piece by piece, so that a long text needs no more memory than others."""
    total = np.zeros((len(starts), logs.shape[1]))
    for at in range(0, len(buckets), PIECE):
        piece = buckets[at : at + PIECE]
        first, last = np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + len(piece))
        total[first:last] += np.add.reduceat(logs[piece], np.maximum(starts[first:last] - at, 0), axis=0)
    return total


def predictor(spark: SparkSession, model: tuple[list[str], np.ndarray]) -> Callable[[Column], Column]:
    """A column function from text to a struct of `lang` and `score`, the model's probability for it.

    Null texts and texts without a letter are `und` with score 0, as is every text if
    the model has seen no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, logs = shared.value
        named: list[str] = []
        scores: list[float] = []
        for run in slices(texts, RUN_BYTES):
            buckets, starts, spelled = hashed_ngrams(run.to_pylist())
            if not langs:
                spelled[:] = False
                langs, logs = [UNKNOWN], np.zeros(((1 << BITS) + 1, 1), np.float32)
            total = logs[-1].astype(np.float64) + sum(summed(logs, row, starts) for row in buckets)
            odds = np.exp(total - total.max(axis=1, keepdims=True))
            named += [langs[i] if ok else UNKNOWN for i, ok in zip(odds.argmax(axis=1), spelled, strict=True)]
            scores += np.where(spelled, odds.max(axis=1) / odds.sum(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(named, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that training leaves out."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the declared languages of three quarters of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    predict = predictor(spark, train(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
