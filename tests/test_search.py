"""Searches of articles and misspelled terms: reference SQL, and small cases worked out by hand.

The articles below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tally.operators import search, spellings
from tally.plans import articles as jobs
from tally.plans import articles_sql as sql
from tally.sources.tables import new_run_dir
from tests.compare import assert_same, rows
from tests.conftest import tables

SCALES = ["sf0.001", "sf0.01", "odd"]
SCHEMA = "line_id bigint, title string, text string"


def index_of(spark, out_dir, texts):
    articles = spark.createDataFrame([(i, f"t{i}", text) for i, text in enumerate(texts)], SCHEMA)
    return search.write_index(articles.union(articles.limit(2)), new_run_dir(spark, out_dir, "index"))


@pytest.mark.parametrize("scale", SCALES)
def test_searches_equal_reference_sql(spark, out_dir, scale):
    d = tables(scale)
    assert assert_same(jobs.phrase_search(spark, d, out_dir=out_dir), d, sql.PHRASE_IN_THE)
    for terms in ("languages", "tricky"):
        want = sql.RANKED_SEARCH.replace("{terms}", terms)
        assert assert_same(jobs.ranked_search(spark, d, terms, out_dir=out_dir), d, want, ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_misspelled_mentions_equal_reference_sql(spark, scale):
    d = tables(scale)
    for terms in ("languages", "tricky"):
        assert_same(jobs.misspelled_mentions(spark, d, terms), d, sql.MISSPELLED_MENTIONS.replace("{terms}", terms))


PHRASE_TEXTS = ["go go go on", "go  go", "to go on and go on", "Go on", "go on.", "", " go on"]


def test_phrases_of_any_length(spark, out_dir):
    index = index_of(spark, out_dir, PHRASE_TEXTS)

    def found(phrase):
        return {row.line_id: row.positions for row in search.find_phrase(index, phrase).collect()}

    assert found("go go") == {0: [1, 2]}
    assert found("go on") == {0: [3], 2: [2, 5], 6: [2]}
    assert found("to go on and go on") == {2: [1]}
    assert found("go") == {0: [1, 2, 3], 1: [1, 3], 2: [2, 5], 4: [1], 6: [2]}
    assert found("on go") == {}
    for phrase in ("", "go  on", " go", "go "):
        with pytest.raises(ValueError, match="one space"):
            search.find_phrase(index, phrase)


def score_all(texts: list[str], words: set[str], k: int) -> list[tuple]:
    """Score every text by itself and sort."""
    split = [[piece for piece in text.split(" ") if piece] for text in texts]
    mean = sum(map(len, split)) / len(split)
    having = {word: sum(word in pieces for pieces in split) for word in words}
    found = []
    for i, pieces in enumerate(split):
        present = words & set(pieces)
        if present:
            score = sum(
                math.log(1 + (len(texts) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * pieces.count(w)
                / (pieces.count(w) + 0.3 + 0.9 * len(pieces) / mean)
                for w in present
            )
            found.append((-round(score, 6), i))
    return [(rank, i, f"t{i}", -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]


def test_ranked_search_reads_few_blocks_and_misses_nothing(spark, out_dir):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(vocabulary, range(60, 0, -1), k=int(rng.lognormvariate(3.5, 1)))) for _ in range(3000)]
    index = index_of(spark, out_dir, texts)
    for words in ({"w59", "w58"}, {"w0", "w30", "absent"}, {"absent"}):
        found, read = search.best_articles(index, spark.createDataFrame([(w,) for w in words], "term string"), 10)
        assert rows(found) == score_all(texts, words, 10)
        n_blocks, n_read = read.first()
        assert n_read < 0.8 * n_blocks or words == {"absent"}


def test_postings_of_copies_are_stored_once_and_counted_in_their_block(spark, out_dir):
    index = index_of(spark, out_dir, ["a b a", "b", "", "c  c b"])
    postings = [(row.word, row.line_id, row.n_tokens, row.positions) for row in index.postings.collect()]
    assert sorted(postings) == [
        ("a", 0, 3, [1, 3]), ("b", 0, 3, [2]), ("b", 1, 1, [1]), ("b", 3, 3, [4]), ("c", 3, 3, [1, 3])]
    assert sum(row.n_docs for row in index.blocks.collect()) == len(postings)


def test_blocks_are_stored_with_their_postings(spark, out_dir):
    index = index_of(spark, out_dir, ["a b a", "b", "", "c  c b", "b a b"] * 30)
    assert set(index.blocks.inputFiles()) == set(index.postings.inputFiles())
    counts = Counter((row.word, row.block) for row in index.postings.collect())
    blocks = index.blocks.collect()
    assert {(row.word, row.block): row.n_docs for row in blocks} == counts and len(blocks) == len(counts)
    # Texts have 2 words on average: "a" adds most to "a b a", and "b" to the text "b".
    most = {word: max(row.most for row in blocks if row.word == word) for word in "ab"}
    assert most == pytest.approx({"a": 2 * 2.2 / (2 + 0.3 + 0.9 * 3 / 2), "b": 2.2 / (1 + 0.3 + 0.9 / 2)})


def test_search_in_no_articles(spark, out_dir):
    index = search.write_index(spark.createDataFrame([], SCHEMA), new_run_dir(spark, out_dir, "index"))
    assert search.find_phrase(index, "a b").count() == 0
    assert search.best_articles(index, spark.createDataFrame([("a",)], "term string"))[0].count() == 0


def one_edit_apart(a: str, b: str) -> bool:
    """Try every insertion, deletion and replacement."""
    letters = set(b)
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    edits |= {a[:i] + c + a[i + n:] for i in range(len(a) + 1) for c in letters for n in (0, 1) if i + n <= len(a)}
    return b in edits - {a}


def test_misspellings_equal_trying_every_edit(spark):
    rng = random.Random(7)
    words = sorted({"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(150)})
    terms = words[::9]
    got = spellings.misspellings(
        spark.createDataFrame([(w,) for w in words], "token string"), spark.createDataFrame([(t,) for t in terms], "term string")
    )
    want = [(t, w) for t in terms for w in words if w not in terms and one_edit_apart(t, w)]
    assert sorted(rows(got)) == sorted(want) and want
