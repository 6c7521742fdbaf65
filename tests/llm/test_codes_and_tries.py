"""Token places, vector codes and the trie of openings, each against a plain computation. All input is made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from demandscope.llm import encoding, prefix_trie, vector_codes

ODD = [None, "", " ", "\n", "  a   b  ", "héllo  ﬁ Ａ\tｶﾞ 日本𓀀\x00", "▁▁x ▁<s>", "word " * 3000, "word " * 3000, "x" * 50_000]


@pytest.fixture(scope="module")
def models(tmp_path_factory):
    """The plain model, and copies of it that rewrite characters and that also join blanks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], encoding.MODEL), "rb") as f:
        raw = f.read()

    def field(value):  # field 3 of the model file, with its length
        size, head = len(value), b"\x1a"
        while size > 127:
            head, size = head + bytes([size & 127 | 128]), size >> 7
        return head + bytes([size]) + value

    rules = field(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
    paths = []
    for i, proto in enumerate([raw, raw + rules, raw + rules + field(b"\x20\x01")]):
        paths.append(str(tmp_path_factory.mktemp("model") / f"{i}.model"))
        with open(paths[-1], "wb") as f:
            f.write(proto)
    return paths


def test_tokens_and_their_places_equal_the_tokenizer(spark, models):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, ids int")
    for path in models:
        whole = sentencepiece.SentencePieceProcessor(model_file=path)
        rows = {r.doc_id: r for r in encoding.encode_texts(docs, path).collect()}
        for i, text in enumerate(ODD):
            pieces = whole.encode(text or "", return_type="proto").pieces
            assert rows[i].ids == [whole.bos_id(), *(p.id for p in pieces), whole.eos_id()]
            assert list(zip(rows[i].bounds, rows[i].bounds[1:], strict=False)) == [(p.begin, p.end) for p in pieces]
            assert rows[i].decoded == whole.decode(rows[i].ids)
    assert encoding.encode_texts(docs.where("false"), models[0]).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    cut = np.floor(np.array(vectors) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = cut[:entries].copy()
    for last in [False] * rounds + [True]:
        far = ((cut[:, None] - books[None]) ** 2).sum(axis=-1)
        codes = far.argmin(axis=1)
        for p in range(parts if not last else 0):
            for e in range(len(books)):
                own = cut[codes[:, p] == e, p]
                books[e, p] = own.sum(axis=0) // len(own) if len(own) else books[e, p]
    return codes.tolist(), far.min(axis=1).sum(axis=1).tolist(), books


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_vector_codes_equal_a_full_search(spark, rounds):
    rnd = np.random.default_rng(12)
    # Few different values, so that many entries are equally near; the last rows repeat one vector.
    vectors = (rnd.integers(-3, 4, (400, 8)) / 256).tolist() + [[0.5] * 8] * 50
    rows = [(i, v, None if i % 3 else 1, "x") for i, v in enumerate(vectors)]
    broken = [None, [], [None] * 8, [float("nan")] * 8, [0.1] * 7 + [float("inf")]]
    rows += [(-1 - i, v, 1, "x") for i, v in enumerate(broken)] + [(3, [0.5] * 4, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    coded, books = vector_codes.encode_vectors(table, parts=4, entries=16, rounds=rounds)
    codes, errors, plain = plain_codes(vectors, 4, 16, rounds)
    assert [(r.id, r.codes, r.error) for r in coded.orderBy("id").collect()] == list(zip(range(450), codes, errors, strict=True))
    assert (books == plain.transpose(1, 0, 2)).all()


def test_vector_codes_of_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.encode_vectors(table)
    assert coded.count() == 0 and not books.size


def plain_trie(turns, silent):
    convs = {c: [] for c in silent}
    for conv, turn, role, text in turns:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(own)] for c, own in convs.items() if c is not None}
    members = {}
    for conv, own in convs.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(prefix_trie.WORD, n[-1][1])) for n in below if n)
        leaves = [n for n in below if not any(m[:-1] == n and m for m in members)]
        ends = ",".join(map(str, sorted(c for c in own if len(convs[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        children = sum(1 for n in below if len(n) == len(node) + 1)
        rows.append((min(own), len(node), parent, len(own), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("crowd,queue", [(None, 100), (1, 2), (20, 2), (10_000, 3)])
def test_trie_equals_a_plain_one(spark, crowd, queue):
    rnd = random.Random(13)
    turns = [(c, t, rnd.choice(["user", None]), rnd.choice(["hello there", "hi", "", None])) for c in range(150) for t in range(rnd.randint(0, 5))]
    turns += [(200 + c, t, "user", "the same words") for c in range(60) for t in range(3)]  # a third of all follow one path
    turns += [(300, None, "user", "first"), (300, 0, "user", "b"), (300, 7, "user", "c"), (300, 7, "user", "c"), (None, 1, "user", "lost")]
    turns += [(301, t, "user", str(t)) for t in range(40)]
    silent = [*range(150), 999]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, words int")
    idle = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    got = [tuple(r) for r in prefix_trie.shared_openings(table, silent=idle, crowd=crowd, queue=queue).collect()]
    assert sorted(got, key=repr) == sorted(plain_trie(turns, silent), key=repr)


def test_trie_of_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.shared_openings(none).count() == 0


def test_many_ids_are_packed_in_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PACK", 10)
    ends = spark.range(500, numPartitions=7).select(F.lit(b"n").alias("node"), F.col("id").alias("conv_id"))
    assert [r.ends for r in prefix_trie.joined_ids(ends).collect()] == [hashlib.sha256(",".join(map(str, range(500))).encode()).hexdigest()]
