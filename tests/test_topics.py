"""Keywords, title mentions, topics and ranking changes, against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from tally.plans import articles as jobs
from tally.plans import articles_sql as sql
from tests.compare import assert_same, rows
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, query", [
    (jobs.article_keywords, sql.ARTICLE_KEYWORDS), (jobs.title_mentions, sql.TITLE_MENTIONS),
    (jobs.term_report_changes, sql.RANKING_CHANGES.replace("{terms}", "languages")),
])
def test_jobs_match_reference(spark, job, query, scale):
    assert_same(job(spark, tables(scale)), tables(scale), query)


def test_changes_of_an_earlier_period_leave_out_later_terms(spark):
    early = jobs.term_report_changes(spark, tables("odd"), first_day=dt.date(2020, 1, 1), last_day=dt.date(2020, 1, 2))
    assert early.count() == 0


def by_matrix(articles: list[tuple]) -> dict[str, tuple]:
    """Solve the importance of all titles at once."""
    titles = sorted({title for _, title, _ in articles if title})
    links = np.array([
        [a != b and any(t == a and f" {b} " in f" {text} " for _, t, text in articles) for b in titles] for a in titles
    ], float)
    out = links.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, links / np.maximum(out, 1), 1 / len(titles))
    n = len(titles)
    ranks = np.linalg.solve(np.eye(n) - 0.85 * steps.T, np.full(n, 0.15 / n))
    return {title: (int(links[:, i].sum()), pytest.approx(ranks[i], rel=1e-5)) for i, title in enumerate(titles)}
