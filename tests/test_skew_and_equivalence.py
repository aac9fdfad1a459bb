"""Hot keys, re-deliveries and equivalent formulations, against brute force.

The corpus is made up for the test: one term sits in a third of all articles and
one group of exact copies holds a third of all lines.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.functions import tokens as tokf
from tally.operators import audit
from tally.operators import mentions as ops
from tally.operators import tokens as tok
from tally.plans import survey as survey_jobs
from tally.streaming.common import landing_stream, write_batch_once
from tests.compare import rows
from tests.conftest import tables

N = 900


def _corpus():
    data = []
    for i in range(N):
        if i % 3 == 0:
            title, text = "Same", "hot copy of one article"
        else:
            words = ["hot"] if i % 3 == 1 else []
            words += [f"w{i % 17}", f"x{i % 5}", "the", "the"]
            title, text = f"T{i % 40}", " ".join(words)
        data.append((10_000 + i, title, text))
    data += data[:30]  # re-delivered copies of the first lines, same line ids
    return data


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(_corpus(), "line_id bigint, title string, text string")


def _brute_counts(terms):
    seen = {}
    for line_id, _, text in _corpus():
        seen[line_id] = set(text.split(" "))
    return {t: sum(1 for toks in seen.values() if t in toks) for t in terms}


@pytest.mark.parametrize("parts", [1, 7, 32])
def test_rankings_with_a_hot_term_match_brute_force(spark, corpus, parts):
    terms_list = ["hot", "the", "copy", "x1", "w3", "absent"]
    terms = spark.createDataFrame([(t,) for t in terms_list], "term string")
    articles = corpus.repartition(parts)
    want = _brute_counts(terms_list)
    dense = dict(rows(ops.rank_terms_dense(articles, terms)))
    assert dense == want
    sparse = rows(ops.rank_terms_by_sum(articles, terms))
    assert sparse == sorted(((t, n) for t, n in want.items() if n), key=lambda tn: (-tn[1], tn[0]))
    assert rows(ops.rank_terms_from_index(ops.inverted_index(articles, terms))) == sparse
    assert rows(ops.rank_terms_from_postings(ops.term_mentions(articles, terms))) == sparse


def test_mentions_equal_filtered_pairs(spark, corpus):
    terms = spark.createDataFrame([("hot",), ("the",), ("x2",)], "term string")
    pairs = ops.term_article_pairs(corpus, terms)
    texts = corpus.select("line_id", "text").dropDuplicates(["line_id"])
    filtered = pairs.join(texts, "line_id").where(tokf.mentions(F.col("text"), F.col("term")))
    assert sorted(rows(filtered.select("term", "line_id", "title"))) == sorted(rows(ops.term_mentions(corpus, terms)))
    assert pairs.count() == 3 * N


def test_hot_copy_group_is_whole(spark, corpus):
    got = rows(audit.duplicate_articles(corpus.repartition(16), width=64))
    copies = sorted(10_000 + i for i in range(N) if i % 3 == 0)
    hot = [r for r in got if r[1] == "Same"]
    assert hot == [(copies[0], "Same", len(copies), tuple(copies))]
    members = audit.duplicate_article_members(corpus).where(F.col("title") == "Same")
    assert sorted(r[1] for r in rows(members)) == copies


def test_token_frequencies_match_brute_force(spark, corpus):
    seen = {line_id: set(t for t in text.split(" ") if t) for line_id, _, text in _corpus()}
    want = Counter(t for toks in seen.values() for t in toks)
    got = dict(rows(tok.token_doc_frequency(corpus.repartition(5))))
    assert got == dict(want)


def test_published_wide_table_round_trips(spark, out_dir):
    d = tables("sf0.01")
    loaded = {(r["file_name"], r["line_no"]): r for r in survey_jobs.respondent_load(spark, d, out_dir).collect()}
    runs = [p for p in os.listdir(out_dir) if p.startswith("respondent_load-")]
    latest = max((os.path.join(out_dir, p) for p in runs), key=os.path.getmtime)
    wide = spark.read.parquet(os.path.join(latest, "respondents")).collect()
    assert len(wide) == len(loaded)
    for r in wide:
        fields = loaded[(r["file_name"], r["line_no"])]["fields"]
        assert r["respondent_id"] == loaded[(r["file_name"], r["line_no"])]["respondent_id"]
        assert [(f["name"], f["value"]) for f in fields] == [(k, r[k]) for k in wide[0].asDict() if k not in (
            "file_name", "line_no", "respondent_id")]


def test_long_term_lists_and_many_tokens_are_whole(spark):
    articles = spark.range(20).selectExpr("id as line_id", "'t' as title", "concat('w', id, ' v', id) as text")
    terms = spark.range(10_001).selectExpr("concat('t', id) as term")
    pairs = ops.term_article_pairs(articles, terms)
    assert pairs.schema["term"].dataType.simpleString() == "string"
    assert pairs.count() == 20 * 10_001
    assert tok.top_tokens_approx(articles, 0.01).count() == 40


def test_an_interrupted_batch_is_written_once(spark, out_dir):
    path = f"{out_dir}/batch_id=0"
    spark.range(10).write.parquet(path)
    os.remove(f"{path}/_SUCCESS")
    write_batch_once(spark.range(10), path)
    write_batch_once(spark.range(10), path)
    assert spark.read.parquet(path).count() == 10


def test_a_landing_table_may_be_a_folder(spark, out_dir):
    landing = f"{out_dir}/landing"
    spark.range(10).repartition(3).write.parquet(f"{landing}/dump_lines.parquet")
    stream = landing_stream(spark, landing, "dump_lines")
    query = stream.writeStream.format("memory").queryName("landed_folder").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("landed_folder").count() == 10


def _landed(spark, folder, files):
    """Made up for the test: survey files with a header and one respondent each."""
    lines = [(name, i, value) for name, values in files.items() for i, value in enumerate(values, 1)]
    columns = "file_name string, line_no bigint, value string"
    df = spark.createDataFrame(lines, columns).selectExpr(
        "xxhash64(file_name, line_no) as line_id", "file_name", "line_no", "timestamp'2026-02-02' as arrived_at", "value"
    )
    df.write.parquet(f"{folder}/respondent_lines.parquet")
    return folder


def test_report_over_files_with_different_headers(spark, out_dir):
    head = "tucaseid,telfs,tesex,teage,t010101,t050101,t020101"
    files = {"a.csv": [head, "1,1,1,30,600,60,60"], "b.csv": [f"{head},t020102", "2,1,1,30,600,60,60,480"]}
    report = survey_jobs.activity_report(spark, _landed(spark, f"{out_dir}/two", files)).collect()
    assert [tuple(r) for r in report] == [("working", "male", "active", 10.0, 1.0, 5.0)]
    empty = survey_jobs.activity_report(spark, _landed(spark, f"{out_dir}/none", {"a.csv": [head, "1,x"]}))
    assert empty.count() == 0
