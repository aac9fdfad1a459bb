"""Estimating jobs and models, checked against exact answers and held-out scores."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tally.plans import articles as text_jobs
from tally.plans import articles_sql as sql
from tally.plans import survey as survey_jobs
from tally.plans import survey_sql
from tests.compare import duck
from tests.conftest import tables

_N_LINES = sql._ARTICLES + "SELECT count(*) FROM articles"


def _n_lines(d: str) -> int:
    return duck(d, _N_LINES)[0][0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tokens_within_two_percent(spark, scale):
    d = tables(scale)
    exact = duck(d, sql._ARTICLES + sql._TOKENS + "SELECT count(DISTINCT token) FROM postings")[0][0]
    est = text_jobs.distinct_tokens_approx(spark, d).first()["n_tokens_est"]
    assert abs(est - exact) <= 0.02 * exact


def _rank_ok(values: list[float], estimate: float, q: float, tolerance: float) -> bool:
    """True when some position of ``estimate`` in the sorted values is near the exact rank."""
    ordered = sorted(values)
    n = len(ordered)
    target = q * n
    lo = sum(1 for v in ordered if v < estimate)
    hi = sum(1 for v in ordered if v <= estimate)
    return estimate in ordered and lo - tolerance * n <= target <= hi + tolerance * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, scale):
    d = tables(scale)
    lengths = [r[2] for r in duck(d, sql.TOKEN_STATS)]
    got = text_jobs.article_length_quantiles_approx(spark, d).first()
    for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert _rank_ok(lengths, got[col], q, 0.001), (col, got[col])


def test_family_hour_quantiles_within_rank_error(spark):
    d = tables("sf0.01")
    summary = duck(d, survey_sql.ACTIVITY_SUMMARY)
    got = survey_jobs.family_hours_quantiles_approx(spark, d).collect()
    assert len(got) == len({r[:3] for r in summary})
    for row in got:
        group = [r for r in summary if r[:3] == (row["working"], row["sex"], row["age"])]
        for i, family in enumerate(["primaryNeeds", "work", "other"]):
            values = [r[3 + i] for r in group if r[3 + i] is not None]
            for q in (0.5, 0.9):
                assert _rank_ok(values, row[f"{family}_p{int(q * 100)}"], q, 0.01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_tokens_report(spark, scale):
    d = tables(scale)
    n = _n_lines(d)
    exact = dict(duck(d, sql.TOKEN_DOC_FREQUENCY))
    got = {r["token"]: r["n_docs_est"] for r in text_jobs.top_tokens_approx(spark, d).collect()}
    for token, count in exact.items():
        if count >= 0.01 * n:
            assert token in got, token
        if count < 0.005 * n:
            assert token not in got, token
    for token, est in got.items():
        assert abs(est - exact[token]) <= 0.001 * n


def test_estimated_term_counts_within_tolerance(spark):
    d = tables("sf0.1")
    n = _n_lines(d)
    exact = dict(duck(d, sql.RANK_DENSE.replace("{terms}", "function_words")))
    got = dict(text_jobs.term_doc_count_approx(spark, d, "function_words").collect())
    assert set(got) == set(exact)
    for term, count in exact.items():
        assert abs(got[term] - count) <= 0.01 * n, term


def test_working_status_model_beats_chance_on_held_out_rows(spark):
    scored = survey_jobs.working_status_classifier(spark, tables("sf0.1"))
    labelled = scored.select(
        F.when(F.col("actual") == "working", 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("predicted") == "working", F.col("confidence")).otherwise(1 - F.col("confidence")).alias("score"),
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc > 0.7


def test_age_model_scores_every_held_out_row(spark):
    d = tables("sf0.1")
    scored = survey_jobs.age_group_classifier(spark, d).collect()
    assert scored and {r["predicted"] for r in scored} <= {"young", "active", "elder"}
    accuracy = sum(r["actual"] == r["predicted"] for r in scored) / len(scored)
    assert accuracy > 1 / 3
    n_all = duck(d, "SELECT count(*) FROM respondents")[0][0]
    assert 0.1 * n_all < len(scored) < 0.3 * n_all


def test_clusters_cover_every_row_and_reduce_spread(spark):
    d = tables("sf0.1")
    rows = survey_jobs.respondent_profile_clusters(spark, d).collect()
    assert len(rows) == duck(d, "SELECT count(*) FROM respondents")[0][0]
    complete = [r for r in rows if None not in (r["primaryNeeds"], r["work"], r["other"])]
    assert all(r["cluster"] is not None for r in complete)
    assert all(r["cluster"] is None for r in rows if r not in complete)

    def spread(group):
        dims = ["primaryNeeds", "work", "other"]
        means = [sum(r[k] for r in group) / len(group) for k in dims]
        return sum(sum((r[k] - m) ** 2 for k, m in zip(dims, means)) for r in group)

    within = sum(spread([r for r in complete if r["cluster"] == c]) for c in {r["cluster"] for r in complete})
    assert within < 0.7 * spread(complete)
    assert not math.isnan(within)
