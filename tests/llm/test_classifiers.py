"""Classifiers by their accuracy on held-out documents, and the pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from tally.llm import queries
from tally.llm.labelled import in_fold
from tally.llm.toxicity import Lexicon, TermAutomaton, ToxicityModel, score_toxicity, term_features
from tests.conftest import tables


def held_out_accuracy(spark, scored, folder: str, label: str) -> float:
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    row = scored.where("held_out").join(labels, "doc_id").selectExpr(f"avg(int(predicted = {label})) as share").first()
    return row.share


def test_quality_of_held_out_documents(spark):
    folder = tables("sf0.01")
    assert held_out_accuracy(spark, queries.quality_scores(spark, folder), folder, "quality") >= 0.95


def test_toxicity_of_held_out_documents(spark):
    folder = tables("sf0.01")
    assert held_out_accuracy(spark, queries.toxicity_scores(spark, folder), folder, "toxic") >= 0.95


def test_terms_are_found_within_one_edit():
    automaton = TermAutomaton(Lexicon(("villain", "cad"), ("knav",)))
    kinds = {word: automaton.match(word) for word in ("villain", "vilain", "villian", "villains", "cad", "cat", "knavery", "kna", "")}
    assert kinds == {
        "villain": 2, "vilain": 1, "villian": 1, "villains": 1, "cad": 2, "cat": 0, "knavery": 2, "kna": 0, "": 0,
    }


def test_documents_with_only_misspelled_terms_are_toxic(spark):
    """The texts are made up for the test."""
    scorer = queries.learn_toxicity(spark, tables("sf0.01")).scorer()
    assert scorer("what a stuipd idea from such an idoit and mroon") >= queries.THRESHOLD
    assert scorer("what a splendid idea from such a kind and gentle person") < queries.THRESHOLD


def test_quoted_terms_count_apart():
    count = term_features(TermAutomaton(Lexicon(("villain",), ())))
    abuse, quoted = count("you are a villain indeed"), count("the word “villain” is old")
    assert abuse[0] > 0 and abuse[2] == 0
    assert quoted[0] == 0 and quoted[2] > 0


def test_odd_texts_are_scored(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "villain " * 9000, 0)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, ToxicityModel(Lexicon(("villain",), ()), (1.0,) * 6, -3.0)).collect()}
    assert scores[1] == scores[2] < 0.1 and scores[3] > 0.9


def test_toxic_documents_are_dropped_whatever_the_stage_gets(spark):
    """None of the documents given is one that the classifier learns from."""
    folder = tables("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    toxic = labels.where(in_fold(labels["doc_id"], *queries.TOXICITY_FOLDS)).select("doc_id")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(toxic, "doc_id", "left_semi")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() <= 0.2 * docs.count()


def test_pipeline_keeps_columns_and_drops_rejected_documents(spark):
    folder = tables("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n_before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == columns
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.4 * n_before < kept < n_before
