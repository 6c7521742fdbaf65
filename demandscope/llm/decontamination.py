"""Benchmark decontamination: find test items inside training documents.

Test items form a BM25 inverted index whose terms are pairs of neighbouring words, since
single words hardly tell passages apart.  Every passage of every document is a query, and
block-max WAND gives all items that score above a threshold, without scoring the others.
Scores are shares of what an item scores against itself, so one threshold suits all
lengths.  An item counts as leaked if both its question and its answer then show in the
passage, word sequence by word sequence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices

K1, B = 1.2, 0.75
THRESHOLD = 0.5  # retrieve items from half of their own score
OVERLAP = 0.5  # then ask for half of the question's and of the answer's word sequences
SEQUENCE = 3
POSTING_BLOCK = 64
ITEM_BLOCK = 20_000  # items in one index; larger test sets are searched index by index
HITS = "array<struct<item:string,score:double,question_overlap:double,answer_overlap:double>>"

# Every ASCII character but letters and digits parts words, and so do all other blanks, signs and symbols.
PARTING = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
# Characters above U+FFFF have a pattern of their own, since a set that holds any is searched one by one.
SIGNS, WIDE_SIGNS = (
    re.compile("[" + "".join(c for c in map(chr, codes) if category(c)[0] in "ZPS" or category(c) == "Cc") + "]+") for codes in (range(128, 0x10000), range(0x10000, 0x20000))
)
WIDE = re.compile("[\U00010000-\U0010ffff]")
# Scripts without blanks between words: Thai, Lao, Burmese, Khmer, Tai, Javanese, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9df\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def words(text: str | None) -> list[bytes]:
    """The words of a text in small letters; each character of a script without blanks is a word."""
    text = (text or "").lower()
    if not text.isascii():
        if WIDE.search(text):
            text = WIDE_SIGNS.sub(" ", text)
        text = UNSPACED.sub(r" \g<0> ", SIGNS.sub(" ", text))
    return text.encode().translate(PARTING).split()


class Postings(NamedTuple):
    """The items with a word in ascending order, the score it adds to each, and the highest of each block."""

    items: list[int]
    scores: list[float]
    highest: list[float]


class Item(NamedTuple):
    name: str
    question: list[tuple[bytes, ...]]
    answer: list[tuple[bytes, ...]]


class Index(NamedTuple):
    items: list[Item]
    words: dict[bytes, int]
    pairs: np.ndarray  # sorted codes of the terms: number of the first word times the number of words, plus the second's
    postings: list[Postings]
    bounds: np.ndarray  # the highest score of each term in any item
    longest: int


def sequences(tokens: list[bytes]) -> list[tuple[bytes, ...]]:
    return [tuple(tokens[i : i + SEQUENCE]) for i in range(max(1, len(tokens) - SEQUENCE + 1))] if tokens else []


class Statistics(NamedTuple):
    """Of all items: their number, their mean number of word pairs, and how many have each pair that more than one has."""

    items: int
    mean: float
    common: dict[bytes, int]


def item_words(question: str | None, answer: str | None) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The words of an item's question, of its answer and of both.

    An item without an answer of its own has its last quarter, three words at least, checked as one.
    """
    asked, answered = words(question), words(answer)
    if not answered:
        cut = len(asked) - max(SEQUENCE, len(asked) // 4)
        asked, answered = (asked[:cut], asked[cut:]) if cut > 0 else (asked, asked)
    return asked, answered, asked if answered is asked else [*asked, *answered]


def item_pairs(whole: list[bytes]) -> list[bytes]:
    return [b" ".join(pair) for pair in zip(whole, whole[1:], strict=False)]


def build_index(items: list[tuple[str, str, str | None]], corpus: Statistics | None = None) -> Index:
    """Index items given as name, question and answer, which are all items or a part of those that `corpus` describes.

    Items of a single word, answer included, are left out: no passage can be told to come from them.
    """
    split = [(name, *item_words(question, answer)) for name, question, answer in items]
    parts = [(name, asked, answered) for name, asked, answered, w in split if len(w) > 1]
    whole = [w for *_, w in split if len(w) > 1]
    if corpus is None:
        pairs = [item_pairs(w) for w in whole]
        corpus = Statistics(len(whole), sum(map(len, pairs)) / max(1, len(whole)), Counter(p for w in pairs for p in set(w)))
    known = {w: i for i, w in enumerate(sorted(set().union(*whole)))}
    counts = [Counter(known[a] * len(known) + known[b] for a, b in zip(w, w[1:], strict=False)) for w in whole]
    names = list(known)
    frequency = {t: corpus.common.get(names[t // len(known)] + b" " + names[t % len(known)], 1) for c in counts for t in c}
    found = defaultdict(list)
    for i, count in enumerate(counts):
        norm = K1 * (1 - B + B * count.total() / corpus.mean)
        scores = {t: math.log1p((corpus.items - frequency[t] + 0.5) / (frequency[t] + 0.5)) * n * (K1 + 1) / (n + norm) for t, n in count.items()}
        own = sum(scores.values())
        for t, s in scores.items():
            found[t].append((i, s / own))
    postings = []
    for term in sorted(found):
        at, scores = (list(x) for x in zip(*found[term], strict=True))
        postings.append(Postings(at, scores, [max(scores[i : i + POSTING_BLOCK]) for i in range(0, len(scores), POSTING_BLOCK)]))
    bounds = np.array([max(p.highest) for p in postings] or [0.0])
    return Index([Item(n, sequences(q), sequences(a)) for n, q, a in parts], known, np.array(sorted(found), np.int64), postings, bounds, max(map(len, whole), default=1))


def retrieve(index: Index, terms: list[int], threshold: float) -> list[tuple[int, float]]:
    """All items that score `threshold` or more for a passage with these distinct terms (block-max WAND)."""
    lists = [[index.postings[t], 0, float(index.bounds[t])] for t in terms]  # postings, position, highest score
    current = lambda c: c[0].items[c[1]]

    def advance(c: list, item: int) -> None:
        while c[1] < len(c[0].items) and c[0].items[c[1]] < item:
            # Whole blocks before the item are passed over.
            last = min((c[1] // POSTING_BLOCK + 1) * POSTING_BLOCK, len(c[0].items)) - 1
            c[1] = last + 1 if c[0].items[last] < item else c[1] + 1

    hits = []
    while True:
        lists = sorted((c for c in lists if c[1] < len(c[0].items)), key=current)
        bound, pivot = 0.0, None
        for c in lists:
            bound += c[2]
            if bound >= threshold:
                pivot = current(c)
                break
        if pivot is None:
            return hits
        reaching = [c for c in lists if current(c) <= pivot]
        for c in reaching:
            advance(c, pivot)
        reaching = [c for c in reaching if c[1] < len(c[0].items)]
        here = [c for c in reaching if current(c) == pivot]
        if sum(c[0].highest[c[1] // POSTING_BLOCK] for c in here) >= threshold:
            score = sum(c[0].scores[c[1]] for c in here)
            if score >= threshold:
                hits.append((pivot, score))
        for c in here:
            c[1] += 1


def search(index: Index, texts: list[str], threshold: float = THRESHOLD, overlap: float = OVERLAP) -> list[list[dict]]:
    """For each text the leaked items, each with its best passage's score and overlaps.

    A passage is two strides long and a stride holds the longest item, so each item lies whole in one.
    """
    stride = max(64, index.longest)
    tokens = [words(t) for t in texts]
    sizes = np.array([len(t) for t in tokens], np.int64)
    found: list[dict[str, dict]] = [{} for _ in texts]
    if not sizes.sum() or not len(index.pairs):
        return [[] for _ in texts]
    word = np.fromiter(map(index.words.get, chain.from_iterable(tokens), repeat(-1)), np.int64, int(sizes.sum()))
    # A pair counts for its second word's place; the first word of a text ends none.
    pair = np.append(-1, np.where((word[:-1] >= 0) & (word[1:] >= 0), word[:-1] * len(index.words) + word[1:], -1))
    pair[(np.cumsum(sizes) - sizes)[sizes > 0]] = -1
    at = np.flatnonzero(pair >= 0)
    terms = np.minimum(np.searchsorted(index.pairs, pair[at]), len(index.pairs) - 1)
    same = index.pairs[terms] == pair[at]
    at, terms = at[same], terms[same]
    # Strides are numbered through all texts, with one empty stride after each text.
    strides = -(-sizes // stride) + 1
    first = np.cumsum(strides) - strides
    ends = np.cumsum(sizes)
    doc = np.searchsorted(ends, at, side="right")
    stride_of = first[doc] + (at - ends[doc] + sizes[doc]) // stride
    entries = np.unique(stride_of * len(index.bounds) + terms)
    in_stride, term = entries // len(index.bounds), entries % len(index.bounds)
    bound = np.bincount(in_stride, index.bounds[term], int(strides.sum()) + 1)
    # No item can reach the threshold where the highest scores of all terms don't add up to it.
    for s in np.flatnonzero(bound[:-1] + bound[1:] >= threshold).tolist():
        doc = int(np.searchsorted(first, s, side="right")) - 1
        a, b = np.searchsorted(in_stride, [s, s + 2 if s + 1 < first[doc] + strides[doc] else s + 1])
        hits = retrieve(index, np.unique(term[a:b]).tolist(), threshold)
        if not hits:
            continue
        start = (s - int(first[doc])) * stride
        passage = tokens[doc][start : start + 2 * stride]
        # Parts of fewer words than a sequence are looked for as a whole.
        lengths = {len(part[0]) for i, _ in hits for part in (index.items[i].question, index.items[i].answer)}
        shown = set(chain.from_iterable(zip(*(passage[i:] for i in range(n)), strict=False) for n in lengths))
        for i, score in hits:
            item = index.items[i]
            question, answer = (sum(x in shown for x in part) / len(part) for part in (item.question, item.answer))
            if question >= overlap and answer >= overlap and score > found[doc].get(item.name, {"score": 0})["score"]:
                found[doc][item.name] = {"item": item.name, "score": score, "question_overlap": question, "answer_overlap": answer}
    return [list(f.values()) for f in found]


def item_statistics(items: DataFrame, question_col: str, answer_col: str | None) -> Statistics:
    @F.arrow_udf("array<binary>")
    def pairs(questions: pa.Array, answers: pa.Array) -> pa.Array:
        split = [item_words(q, a) for q, a in zip(questions.to_pylist(), answers.to_pylist(), strict=True)]
        return pa.array([item_pairs(whole) if len(whole) > 1 else None for *_, whole in split], pa.list_(pa.binary()))

    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    found = items.select(pairs(F.col(question_col), answer).alias("pairs")).where("pairs is not null")
    number, mean = found.agg(F.count("*"), F.avg(F.size("pairs"))).first()
    common = found.select(F.explode(F.array_distinct("pairs")).alias("pair")).groupBy("pair").count().where("count > 1")
    return Statistics(number, mean or 0.0, {bytes(r[0]): r[1] for r in common.toLocalIterator()})


def item_blocks(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> Iterator[list[tuple]]:
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col(id_col).cast("string"), F.col(question_col), answer).toLocalIterator()
    while block := [tuple(r) for r in islice(rows, ITEM_BLOCK)]:
        yield block


def searchers(spark: SparkSession, items: DataFrame, *, id_col: str = "item_id", question_col: str = "text", answer_col: str | None = None) -> list[Callable[[Column], Column]]:
    """Column functions from a text to the items that it leaks, one function per block of items."""

    def searcher(block: list[tuple]) -> Callable[[Column], Column]:
        shared = spark.sparkContext.broadcast(build_index(block, corpus))

        @F.arrow_udf(HITS)
        def leaks(texts: pa.Array) -> pa.Array:
            found = [hits for run in slices(texts) for hits in search(shared.value, run.to_pylist())]
            entry = pa.struct([("item", pa.string()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
            return pa.array(found, pa.list_(entry))

        return leaks

    corpus = item_statistics(items, question_col, answer_col)
    return [searcher(block) for block in item_blocks(items, id_col, question_col, answer_col)]


def find_leaks(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **item_cols: str) -> DataFrame:
    """One row for each document and test item found in it: id, `item_id`, `score` and both overlaps.

    Null and empty texts and items match nothing; repeated rows repeat their results; documents
    without a leak have no row.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, item_id string, score double, question_overlap double, answer_overlap double")
    for leaks in searchers(spark, items, **item_cols):
        hits = docs.select(F.col(id_col), F.explode(leaks(F.col(text_col))).alias("hit"))
        out = out.unionByName(hits.select(id_col, F.col("hit.item").alias("item_id"), "hit.score", "hit.question_overlap", "hit.answer_overlap"))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, *, text_col: str = "text", **item_cols: str) -> DataFrame:
    """The rows of `docs` whose text holds no test item, with their columns unchanged."""
    for leaks in searchers(docs.sparkSession, items, **item_cols):
        docs = docs.where(F.size(leaks(docs[text_col])) == 0)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training document that gives away a benchmark item, with the item."""
    leaks = find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return leaks.withColumn("item_id", F.col("item_id").cast("long"))
