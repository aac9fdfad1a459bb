"""Words, phrases and leading tokens found batch by batch, against plain Python.

The articles below are made up for the tests.
"""

from __future__ import annotations

import random

from tally.operators import tokens, words
from tests.compare import rows

SCHEMA = "line_id bigint, title string, text string"


def texts_of(spark, n=300, seed=1):
    rng = random.Random(seed)
    pieces = ["a", "b", "é", "the", "", "c d", "\t", "日本"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 9))) for _ in range(n)] + ["", " ", None]
    return texts, spark.createDataFrame([(i, f"t{i}", text) for i, text in enumerate(texts)], SCHEMA)


def test_few_phrases_pass_that_are_no_titles(spark):
    texts, articles = texts_of(spark)
    titles = ["a b", "é", "the  a", "日本 c d", " b", "absent"]
    bits = words.phrase_filter(spark.createDataFrame([(t,) for t in titles], "term string"), len(titles))
    found = {(row.line_id, row.phrase) for row in words.phrases_in(articles, bits, [1, 2, 3]).collect()}
    want = {(i, title) for i, text in enumerate(texts) for title in titles if text and f" {title} " in f" {text} "}
    assert want and want <= found
    assert len(found) < 1.05 * len(want)


def test_words_are_placed_within_their_text(spark):
    texts, articles = texts_of(spark)
    want = []
    for i, text in enumerate(texts):
        pieces = (text or "").split(" ")
        for word in {piece for piece in pieces if piece}:
            places = [at for at, piece in enumerate(pieces, 1) if piece == word]
            want.append((i, word, sum(map(bool, pieces)), places))
    found = [tuple(row) for row in words.placed_words(articles).collect()]
    assert sorted(found) == sorted(want)


def test_postings_by_file_are_not_gathered_to_be_compared(spark):
    articles = spark.createDataFrame([("f", 1, "a b a"), ("f", 1, "a b a"), ("g", 2, "b")], "dump_file string, line_id bigint, text string")
    postings = tokens.token_postings_by_file(articles)
    assert sorted(rows(postings)) == [("f", "a", 1), ("f", "b", 1), ("g", "b", 2)]
    plan = postings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate [line_id")
