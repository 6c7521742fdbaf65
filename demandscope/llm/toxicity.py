"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first: case, wide and styled forms, look-alike letters of other scripts
and digits written for letters all fall together, so a disguised word meets the same entry.  One
Aho-Corasick pass finds every entry of the lexicon; a listed exception phrase that covers
a match cancels it.  The summed weights, divided by the number of words, give a density,
and the share of toxic training texts at such a density is the score.

The lexicon, its weights, the exceptions and the shares come from labelled documents, of which
at most `SAMPLE` of each label are read.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices
from demandscope.session import checkpoint_root

SAMPLE = 8_000  # labelled documents of each label that training reads, at most
STEMS = range(4, 9)  # entries are whole words, or beginnings of words of these lengths
MIN_WEIGHT = 2.0  # log odds of an entry: seven times as frequent in toxic texts
MAX_CHANCE = 0.05  # expected number of lexicon entries that are there by chance
# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ø": "o", "đ": "d", "ł": "l",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "i"}
# A 1 stands for an i or an l, so these two are one letter after folding.
MERGED = {"l": "i"}


class Lexicon(NamedTuple):
    """Weighted entries, phrases that cancel matches inside them, and the toxic share by density.

    Entries are folded and start with a blank; one that ends with a blank is a whole word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    shares: tuple[float, ...] = (0.0, 1.0)


@lru_cache(1)
def _folding() -> np.ndarray:
    """For every code point the one it folds to; a blank for all that is no letter."""
    table = np.full(0x110000, ord(" "), np.uint32)
    for i in range(0x30000):
        c = chr(i).lower()[0]
        c = SUBSTITUTES.get(c) or unicodedata.normalize("NFKC", c)[0].lower()
        c = LOOKALIKES.get(c, c)
        if c.isalpha():
            table[i] = ord(MERGED.get(c, c))
    return table


def fold(texts: list[str]) -> list[str]:
    """Folded texts: words between single or repeated blanks, with a blank at both ends."""
    joined = "\n".join(f" {t} " for t in texts).encode("utf-32-le")
    codes = np.frombuffer(joined, np.uint32)
    ends = np.cumsum([len(t) + 3 for t in texts])
    folded = _folding()[codes].tobytes().decode("utf-32-le")
    return [folded[end - len(t) - 3 : end - 1] for t, end in zip(texts, ends.tolist(), strict=True)]


@lru_cache(4)
def _matcher(entries: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in entries:
        automaton.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()
    return automaton


def matches(lexicon: Lexicon, folded: str) -> list[tuple[int, int, float]]:
    """Start, end and weight of the entries found, without those inside an exception phrase."""
    found, excused = [], []
    if lexicon.weights:
        for end, (size, weight) in _matcher(tuple(lexicon.weights.items()), tuple(lexicon.exceptions)).iter(folded):
            (excused if weight is None else found).append((end + 1 - size, end + 1, weight))
    if excused:
        excused.sort()
        starts, furthest = [a for a, _, _ in excused], list(accumulate((b for _, b, _ in excused), max))
        # Of the phrases that start no later than a match, one holds it if the furthest end does.
        found = [m for m in found if (i := bisect_right(starts, m[0])) == 0 or furthest[i - 1] < m[1]]
    return found


def levels(lexicon: Lexicon, texts: list[str]) -> list[int]:
    """The step on the density scale: 0 without a match, then one per doubling of weight per word."""
    out = []
    for folded in fold(texts):
        weight = sum(m[2] for m in matches(lexicon, folded))
        words = folded.count(" ") + 1 if weight else 1
        out.append(0 if weight <= 0 else max(1, min(LEVELS - 1, round(math.log2(weight / words)) + LEVELS - 4)))
    return out


LEVELS = 24


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def _phrases(lexicon: Lexicon, folded: str) -> set[str]:
    """Each match with the word before it, and with the word after it."""
    out = set()
    for start, end, _ in matches(lexicon, folded):
        end = folded.find(" ", end - 1)
        before = folded[:start].rstrip().rfind(" ")
        after = folded.find(" ", end + 1)
        out |= {folded[max(before, 0) : end + 1], folded[start : after + 1 if after > 0 else end + 1]}
    return {p for p in out if len(p.split()) > 1}


def _tally(rows: DataFrame, found: Callable[[list[str]], Iterable[Iterable]], kind: str) -> DataFrame:
    """How many toxic and clean rows show each thing that `found` names for a text; summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            toxic, done = batch.column(0).to_pylist(), 0
            for run in slices(batch.column(1)):
                for label, things in zip(toxic[done:], found(run.to_pylist()), strict=False):
                    seen[label].update(things)
                done += len(run)
        keys = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_pydict({"term": pa.array(keys, {"string": pa.string(), "int": pa.int32()}[kind]), "clean": pa.array([seen[0][k] for k in keys], pa.int64()), "toxic": pa.array([seen[1][k] for k in keys], pa.int64())})

    return rows.mapInArrow(count, f"term {kind}, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _chance(toxic: int, clean: int, share: float) -> float:
    """The probability that at least `toxic` of all texts with a term are toxic if the term tells nothing."""
    n = toxic + clean
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share) for k in range(toxic, n + 1)]
    return sum(map(math.exp, logs))


def choose_entries(terms: list[tuple[str, int, int]], n_clean: int, n_toxic: int, tried: int) -> dict[str, float]:
    """Weights (log odds) of the terms that tell toxic texts beyond chance, one for each family of nested terms.

    Of terms that begin alike, the one with the highest weight times toxic texts stays; on a tie, the longest.
    """
    share = n_toxic / (n_toxic + n_clean)
    weight = lambda clean, toxic: math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
    weighed = [(term, toxic, clean, weight(clean, toxic)) for term, clean, toxic in terms]
    good = [(w * toxic, len(term), term, w) for term, toxic, clean, w in weighed if w > MIN_WEIGHT and _chance(toxic, clean, share) * tried < MAX_CHANCE]
    chosen: dict[str, float] = {}
    for _, _, term, w in sorted(good, reverse=True):
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen[term] = w
    return chosen


def rising(clean: list[int], toxic: list[int]) -> tuple[float, ...]:
    """The toxic share at each level, pooled where it would fall as the density rises."""
    pools: list[list[float]] = []
    for c, t in zip(clean, toxic, strict=True):
        pools.append([t + 0.02, c + t + 0.2, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return tuple(t / n for t, n, k in pools for _ in range(int(k)))


def _lowest_shingle(texts: pa.Array) -> pa.Array:
    """The lowest hash of four words in a row, which near copies of a text have in common."""
    out = []
    for text in pc.fill_null(texts, "").to_pylist():
        words = text.encode().split()
        out.append(min(xxhash.xxh64_digest(b" ".join(words[i : i + 4])) for i in range(max(1, len(words) - 3))))
    return pa.array(out, pa.binary())


def learn(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """A lexicon from `docs` whose id has a 0 or 1 in `labels`; other labels and ids are passed over.

    Without both kinds of labelled text the lexicon is empty and every score is 0.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1) and _id is not null")
    labels = labels.groupBy("_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda label: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE)
    sample = F.broadcast(pick(0).unionByName(pick(1)))  # two times SAMPLE ids at most
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(sample, "_id")
    # Copies of a text are no further evidence: of texts with the same lowest shingle hash one stays.
    rows = rows.withColumn("lowest", F.arrow_udf(_lowest_shingle, "binary")("text")).dropDuplicates(["toxic", "lowest"])
    rows = rows.select("toxic", "text").checkpoint()
    count = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_clean, n_toxic = count.get(0, 0), count.get(1, 0)
    if not n_clean or not n_toxic:
        return Lexicon({}, (), (0.0,) * LEVELS)

    # Terms of clean texts count only where toxic texts have them too, and often enough to tell.
    least = max(2, n_toxic // 500)
    terms = _tally(rows.where("toxic = 1"), lambda texts: map(_terms, fold(texts)), "string")
    tried = terms.count()
    common = {r["term"] for r in terms.where(F.col("toxic") >= least).collect()}
    both = _tally(rows, lambda texts: (_terms(t) & common for t in fold(texts)), "string").collect()
    weights = choose_entries([(r["term"], r["clean"], r["toxic"]) for r in both], n_clean, n_toxic, tried)

    plain = Lexicon(weights)
    phrases = _tally(rows, lambda texts: (_phrases(plain, t) for t in fold(texts)), "string").where("toxic = 0 and clean >= 3")
    lexicon = Lexicon(weights, tuple(sorted(r["term"] for r in phrases.collect())))
    by_level = {r["term"]: r for r in _tally(rows, lambda texts: ([k] for k in levels(lexicon, texts)), "int").collect()}
    held = lambda k, name: by_level[k][name] if k in by_level else 0
    # Both labels are sampled to the same size, so a share is that of a balanced corpus.
    return lexicon._replace(shares=rising([held(k, "clean") for k in range(LEVELS)], [held(k, "toxic") for k in range(LEVELS)]))


def scorer(spark: SparkSession, lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function: the toxicity of a text from 0 to 1; null texts count as empty."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        lexicon = shared.value
        return pa.array([lexicon.shares[k] for run in slices(texts) for k in levels(lexicon, run.to_pylist())], pa.float64())

    return score


def in_training(id_col: str = "doc_id") -> Column:
    """True for the four fifths of documents whose labels training may see."""
    return F.crc32(F.col(id_col).cast("string")) % 5 != 0


def document_scorer(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Callable[[Column], Column]:
    labels = read(spark, tables_dir, "labels").where(in_training())
    return scorer(spark, learn(docs, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of four fifths of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    score = document_scorer(spark, docs, tables_dir)
    scored = docs.select("doc_id", (~in_training()).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
