"""Stages of the corpus pipeline. All texts are made up for the tests."""

import random

import corpus_pipeline


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rnd = random.Random(1)
    a, b, c, d, e = (" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(5))
    rows = [
        (1, a), (1, a), (1, a),  # a repeated row
        (None, b), (None, b), (None, c),  # rows without an id
        (2, d), (3, d), (3, e),  # an id of two texts, one of them a copy
        (None, a),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (0, b), (0, c), (2, d), (3, e)])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_a_document_loaded_twice_reaches_later_stages(spark):
    text = " ".join(str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text, len(text))] * 2, "doc_id long, text string, n_chars int")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
    assert [tuple(r) for r in docs.collect()] == [(1, text, len(text))]
