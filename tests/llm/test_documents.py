"""Operators on single documents and their groups, against plain computations. All texts are made up for the tests."""

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark import cloudpickle

from demandscope.llm import chunk_prints, components, language_id, mixing, perplexity, repeats, simhash, token_counts, toxicity

ODD = [None, "", " ", "\n", "a", "\n\n  a\nb  ", "x\ty\x0bz\x00", "日本語 é́ ß", "▁▁x ▁", "<s> </s>", "word " * 3000, "word " * 3000]


def frame(spark, rows, schema="doc_id long, text string, key long, size string"):
    return spark.createDataFrame([(*r, 1, "x") if schema.endswith("size string") else r for r in rows], schema)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, list(enumerate(ODD)))


@pytest.fixture(scope="module")
def none(spark):
    return frame(spark, [])


def test_token_counts_equal_the_tokenizer(odd, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = token_counts.count_tokens(odd, model, limit=100).collect()
    assert [(r.n_bytes, r.n_tokens) for r in rows] == [(len((t or "").encode()), len(whole.encode(t or ""))) for t in ODD]
    assert [r.over_limit for r in rows] == [r.n_tokens > 100 for r in rows]
    assert token_counts.count_tokens(none, model).count() == 0


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(1)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 9)), rnd.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(900)]
    docs = frame(spark, rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: len(t.split()) for i, t, _, _ in rows}
    taken, targets, sizes = Counter(), {}, Counter()
    for r in mixed:
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 9 for s in targets) and max(r.copies for r in mixed) <= 3
    assert sum(targets.values()) == pytest.approx(sum(sizes.values())) and all(targets[s] <= 3 * sizes[s] for s in sizes)
    assert sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=lambda r: r.doc_id) == sorted(mixed, key=lambda r: r.doc_id)


def test_mix_of_odd_and_no_rows(spark, odd, none):
    source = lambda df: df.selectExpr("*", "cast(null as string) as source")
    assert {r.copies for r in mixing.mix_sources(source(odd)).collect()} <= {0, 1, 2, 3}
    assert mixing.mix_sources(source(none)).count() == 0


def test_shares_stop_at_their_limit():
    assert mixing.share_out([1, 100, 100], [5, 2, 1], 201, 3) == pytest.approx([3, 132, 66])


def test_language_of_unseen_texts(spark, odd, none):
    words = {"x": "thorn brath welth sting".split(), "y": "ouvé aileu mentré querie".split()}
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(words[lang], k=6)), lang) for i, lang in enumerate("xy" * 40)]
    model = language_id.train(frame(spark, rows[:60], "doc_id long, text string, lang string"))
    predict = language_id.predictor(spark, model)
    found = frame(spark, rows[60:], "doc_id long, text string, lang string").select("lang", predict("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0.5 < r.p.score <= 1 for r in found)
    assert [r[0].lang for r in odd.select(predict("text")).collect()][:4] == ["und"] * 4
    empty = language_id.predictor(spark, language_id.train(none.selectExpr("text", "text as lang")))
    assert {r[0].lang for r in odd.select(empty("text")).collect()} == {"und"}


def test_toxicity_learns_words_stems_and_disguises(spark, odd, none):
    rnd = random.Random(3)
    clean = lambda: "".join(rnd.choices("abcdefghjknopqrstuvwxyz", k=6))
    rows = [(i, " ".join([*(clean() for _ in range(20)), *([f"grimp{clean()}" if i % 4 == 1 else "vlotzo"] if i % 2 else [])]), i % 2) for i in range(400)]
    docs = frame(spark, rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    score = toxicity.scorer(spark, lexicon)
    tests = ["fine words only", "you grimpest thing", "a VL0TZ0 here", "vlоtzo", None, ""]  # the fourth has a Cyrillic letter
    got = [r[0] for r in frame(spark, list(enumerate(tests))).select(score("text")).collect()]
    assert [g >= 0.5 for g in got] == [False, True, True, True, False, False]
    assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    assert toxicity.learn(none, docs.select("doc_id", "toxic")).weights == {}


def test_exception_phrases_cancel_matches():
    lexicon = toxicity.Lexicon({" vlotzo ": 5.0}, (" old vlotzo ",))
    assert toxicity.matches(lexicon, " the old vlotzo ") == [] and len(toxicity.matches(lexicon, " the vlotzo ")) == 1


def test_exceptions_cost_no_more_than_their_number():
    lexicon = toxicity.Lexicon({" vlotzo ": 5.0}, (" old vlotzo ", " vlotzo old "))
    text = " old vlotzo old vlotzo x vlotzo y" * 20_000 + " "
    start = time.monotonic()
    assert len(toxicity.matches(lexicon, text)) == 20_000 and time.monotonic() - start < 5


def test_long_texts_are_summed_in_pieces(monkeypatch):
    rnd = np.random.default_rng(16)
    logs, buckets, starts = rnd.random((50, 3)).astype(np.float32), rnd.integers(0, 50, 1000), np.array([0, 1, 7, 300, 301, 950])
    whole = np.add.reduceat(logs[buckets].astype(float), starts)
    for piece in (1, 7, 299, 300, 5000):
        monkeypatch.setattr(language_id, "PIECE", piece)
        assert language_id.summed(logs, buckets, starts) == pytest.approx(whole)


def test_rows_without_an_id_follow_the_lowest_one(spark):
    texts = {3: "c" * 90, 1: "a" * 90, None: "n" * 90}
    rows = {r.doc_id: r for r in chunk_prints.compare_edits(frame(spark, list(texts.items()))).collect()}
    for own, after in ((3, 1), (1, None), (None, 3)):
        edited = texts[own][:60] + texts[after][:30]
        assert rows[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_rows_without_an_id_share_a_mix(spark):
    docs = spark.createDataFrame([(None, f"w{i} a b", s) for i in range(500) for s in "xy"], "doc_id long, text string, source string")
    taken = sum(r["copies"] * r["size"] for r in mixing.mix_sources(docs, share=0.5).collect())
    assert abs(taken - 1500) <= 6


def test_fingerprints_follow_edits(spark, odd, none):
    rnd = random.Random(4)
    texts = [*ODD, *("".join(rnd.choices("abcdefg hij", k=3000)) for _ in range(5))]
    rows = {r.doc_id: r for r in chunk_prints.compare_edits(frame(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[10].fingerprint == rows[11].fingerprint and rows[11].near_next == 1.0
    assert all(0.5 < rows[i].near_edited < 0.8 and rows[i].near_next < 0.1 for i in range(13, 17))
    assert chunk_prints.compare_edits(none).count() == 0


def plain_simhash(text):
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd, none):
    assert [simhash.simhash((t or "").encode()) for t in ODD] == [plain_simhash(t or "") for t in ODD]
    rows = simhash.near_groups(odd).collect()
    assert {r.doc_id: r.component_id for r in rows}[11] == 10 and {r.component_id for r in rows if r.doc_id < 4} == {0}
    assert simhash.near_groups(none).count() == 0


def test_near_links_connect_what_all_pairs_connect(spark):
    rnd = random.Random(5)
    points = {rnd.getrandbits(64) for _ in range(60)}
    for _ in range(400):
        p = rnd.choice(sorted(points))
        for b in rnd.sample(range(64), rnd.randint(1, 6)):
            p ^= 1 << b
        points.add(p)
    points = np.array(sorted(points), np.uint64)
    lowest = np.arange(len(points))
    for _ in points:
        new = np.array([lowest[np.bitwise_count(points ^ p) <= 4].min() for p in points])
        if (new == lowest).all():
            break
        lowest = new
    signed = points.view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    root = {r.node: r.root for r in components.components(links).collect()}
    got = [root.get(p, p) for p in signed]
    assert len(set(zip(got, lowest.tolist(), strict=True))) == len(set(got)) == len(set(lowest.tolist()))


def test_repeats_equal_brute_force(spark, odd, none):
    rnd, length = random.Random(6), 70
    shared = ["".join(rnd.choices("abé ", k=rnd.randint(50, 200))) for _ in range(6)]
    texts = [None, "", "x" * 200, "same " * 40, "same " * 40]
    texts += ["".join(rnd.choice([*shared, "".join(rnd.choices("abé ", k=40))]) for _ in range(5)) for _ in range(40)]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = repeats.remove_repeats(frame(spark, list(enumerate(texts))), length=length).orderBy("doc_id").collect()
    for d, row in zip(data, rows, strict=True):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            gone[i : i + length] |= seen[d[i : i + length]] > 1
        assert row.repeats.kept == bytes(b for b, g in zip(d, gone, strict=True) if not g)
        assert row.repeats.n_spans == (np.diff(np.append(0, gone.astype(int))) == 1).sum()
    assert repeats.remove_repeats(none).count() == 0


def without_repeats(texts, length):
    """What is left of each text without any string of `length` bytes that occurs twice."""
    data = [t.encode() for t in texts]
    seen, kept = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1)), []
    for d in data:
        gone = {i + j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(length)}
        kept.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return kept


def test_no_task_compares_all_pieces_of_a_common_line(spark, monkeypatch):
    rnd, compare = random.Random(9), repeats.repeated_starts
    word = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    short, long = word(60), word(90)
    texts = [word(80) + (short if i % 2 else long) + word(80) for i in range(400)] + [word(300)] * 3

    def compare_few(groups, *rest):
        assert np.bincount(groups).max() < 150
        return compare(groups, *rest)

    monkeypatch.setattr(repeats, "repeated_starts", compare_few)
    monkeypatch.setattr(repeats, "CROWD", 10, raising=False)
    cloudpickle.register_pickle_by_value(repeats)  # so that tasks use the function above
    try:
        rows = repeats.remove_repeats(frame(spark, list(enumerate(texts))), length=70).orderBy("doc_id").collect()
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    assert [r.repeats.kept for r in rows] == without_repeats(texts, 70)


def test_repeated_rows_cost_their_number(spark):
    rnd = random.Random(10)
    text = "".join(rnd.choices("abcdefgh ", k=2000))
    start = time.monotonic()
    rows = repeats.remove_repeats(frame(spark, [(None, text)] * 3000)).collect()
    assert len(rows) == 3000 and {(r.repeats.kept, r.repeats.n_spans) for r in rows} == {(b"", 1)}
    assert time.monotonic() - start < 60


def test_model_probabilities_add_up():
    counts = np.random.default_rng(7).poisson(0.5, [perplexity.SYMBOLS] * 3)
    assert np.exp(perplexity.kneser_ney(counts)).sum(axis=-1) == pytest.approx(1)


def test_perplexity_tells_junk(spark, odd, none):
    rnd = random.Random(8)
    good = lambda: " ".join(rnd.choices("the little words that make up good texts".split(), k=30))
    rows = [(i, good(), "en") for i in range(60)] + [(99, "%$# !!|| " * 30, "en"), (100, None, "en"), (101, "le texte", None)]
    docs = frame(spark, rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.keep for r in perplexity.judge(docs, docs.where("doc_id < 40")).collect()}
    assert sum(kept[i] for i in range(60)) >= 55 and not kept[99] and not kept[100] and kept[101]
    assert perplexity.judge(none.selectExpr("*", "text as lang"), docs).count() == 0


def test_perplexity_knows_word_order(spark):
    rnd = random.Random(11)
    order = [f"{a}{b}" for a in ("bre", "sto", "kli", "fan") for b in ("ta", "mo", "ri", "lu", "ne")]
    good = lambda: " ".join(w for i in rnd.choices(range(17), k=20) for w in order[i : i + 4])
    texts = [good() for _ in range(200)]
    mixed = [" ".join(rnd.sample(t.split(), 80)) for t in texts[100:]]
    docs = frame(spark, [(i, t, "en") for i, t in enumerate([*texts, *mixed])], "doc_id long, text string, lang string")
    kept = [r.keep for r in perplexity.judge(docs, docs.where("doc_id < 100")).orderBy("doc_id").collect()]
    assert sum(kept[100:200]) >= 90 and sum(kept[200:]) <= 5


def plain_perplexities(texts, trusted):
    """Perplexities by a model of pairs, each trusted text judged without its own; every word that is common is common without it too."""
    cut = [["", *perplexity.WORDS.findall(t), ""] for t in texts]
    good = [c for c, t in zip(cut, trusted, strict=True) if t]
    pairs = Counter(p for c in good for p in zip(c, c[1:], strict=False))
    by_count = Counter(pairs.values())
    taken = perplexity.discounts(*(by_count[k] for k in (1, 2, 3, 4)))
    total, kept, before = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        kept[a] += taken[min(n, 3)]
        before[b] += 1
    lower = perplexity.discounts(*(list(before.values()).count(k) for k in (1, 2, 3, 4)))
    share = sum(lower[min(n, 3)] for n in before.values()) / len(pairs)
    single = {w: (n - lower[min(n, 3)]) / len(pairs) + share / (len(before) + 1) for w, n in before.items()}
    for c, own in zip(cut, trusted, strict=True):
        mine, log_p = Counter(zip(c, c[1:], strict=False)) if own else Counter(), 0.0
        for a, b in zip(c, c[1:], strict=False):
            n = pairs[a, b] - mine[a, b]
            log_p += np.log((n - taken[min(n, 3)]) / total[a] * (n > 0) + kept[a] / total[a] * single[b])
        yield np.exp(-log_p / sum(len(w) + 1 for w in c))


def test_perplexity_equals_a_plain_computation(spark):
    rnd = random.Random(14)
    texts = [" ".join(rnd.choices("aa b ccc d eee f gg h".split(), [9, 7, 5, 3, 2, 2, 2, 1], k=40)) for _ in range(60)]
    docs = frame(spark, [(None if i % 7 == 0 else i % 50, t, i < 45 and i % 7 != 0) for i, t in enumerate(texts)], "id long, text string, trusted boolean")
    found = sorted(r.perplexity for r in perplexity.perplexities(docs.selectExpr("*", "'x' as lang").repartition(5)).collect())
    assert found == pytest.approx(sorted(plain_perplexities(texts, [i < 45 and i % 7 != 0 for i in range(60)])))


def test_rows_that_share_an_id_are_judged_alone(spark):
    rnd = random.Random(15)
    good = lambda: " ".join(rnd.choices("the little words that make up good texts".split(), k=30))
    rows = [(i, good(), "en") for i in range(60)] + [(None, good(), "en"), (None, "%$# !!|| " * 30, "en"), (3, "%$# !!|| " * 30, "en")]
    docs = frame(spark, rows, "doc_id long, text string, lang string")
    kept = Counter((r.doc_id, r.keep) for r in perplexity.judge(docs, docs.where("doc_id between 10 and 50")).collect() if r.doc_id in (None, 3))
    assert kept == {(None, True): 1, (None, False): 1, (3, True): 1, (3, False): 1}
