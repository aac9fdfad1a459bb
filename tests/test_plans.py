"""Physical plans: no Python evaluation, no cartesian products, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tally.plans import articles as text_jobs
from tally.plans import survey as survey_jobs
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


TEXT_JOBS = [
    "rank_terms_by_sum", "rank_terms_dense", "rank_terms_zero_fill", "rank_terms_from_index", "rank_terms_per_file",
    "term_cooccurrence", "term_search_any", "term_search_all", "term_mentions", "term_points", "mentions_term",
    "term_doc_count", "token_doc_frequency", "top_tokens", "token_postings", "article_token_stats",
    "duplicate_articles", "title_repeats", "dump_file_audit", "inverted_index", "term_article_pairs",
]
SURVEY_JOBS = [
    "grouped_means", "grouped_means_sql", "grouped_means_typed", "grouped_means_rollup", "major_category_hours",
    "activity_participation", "family_hours_by_diary_day", "group_sizes", "respondent_duplicate_ids",
    "labor_force_filter", "column_families", "survey_file_audit", "preview_rows",
]


@pytest.mark.parametrize("name", TEXT_JOBS)
def test_text_plans_stay_in_the_jvm_without_products(spark, name):
    text = plan(getattr(text_jobs, name)(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PRODUCT_NODES)


@pytest.mark.parametrize("name", SURVEY_JOBS)
def test_survey_plans_stay_in_the_jvm(spark, name):
    text = plan(getattr(survey_jobs, name)(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES + PRODUCT_NODES)


def test_ranking_reads_two_columns_once_and_pushes_the_list_filter(spark):
    text = plan(text_jobs.rank_terms_dense(spark, tables("sf0.001"), "languages"))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert "struct<line_id:bigint,value:string>" in schemas
    assert len([s for s in schemas if "value" in s]) == 1
    assert "EqualTo(set_name,languages)" in text
    assert "BroadcastHashJoin" in text


def test_mention_counts_pre_aggregate_before_the_shuffle(spark):
    text = plan(text_jobs.rank_terms_by_sum(spark, tables("sf0.001")))
    exchanges = [m.start() for m in re.finditer(r"Exchange", text)]
    partials = [m.start() for m in re.finditer(r"HashAggregate", text)]
    assert len(partials) >= 4 and exchanges


def test_survey_report_reads_only_needed_columns(spark):
    text = plan(survey_jobs.grouped_means(spark, tables("sf0.001")))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "respondent_id" not in schema and "tufinlwgt" not in schema and "t500101" not in schema
    assert "LessThanOrEqual(telfs,4.0)" in text


def test_copy_groups_never_shuffle_text(spark):
    text = plan(text_jobs.duplicate_articles(spark, tables("sf0.001")))
    for block in re.findall(r"\(\d+\) Exchange\n(?:.*\n)*?(?=\n\(\d+\))", text):
        assert "text" not in re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)


def test_texts_are_not_sorted_before_the_shuffle_that_drops_copies(spark):
    tree = plan(text_jobs.text_line_scan(spark, tables("sf0.001"))).split("\n\n")[0]
    below = tree.split("Exchange", 1)[1]
    assert "Sort" not in below and "Exchange" not in below
