"""Article dump jobs against reference SQL over the landed tables."""

from __future__ import annotations

import pytest

from tally.plans import articles as jobs
from tally.plans import articles_sql as sql
from tests.compare import assert_same
from tests.conftest import tables

SCALES = ["sf0.001", "sf0.01", "odd"]


def _terms(query: str, set_name: str = "languages") -> str:
    return query.replace("{terms}", set_name)


@pytest.mark.parametrize("scale", SCALES)
def test_text_lines(spark, scale):
    assert_same(jobs.text_line_scan(spark, tables(scale)), tables(scale), sql.TEXT_LINES)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine(spark, out_dir, scale):
    assert_same(jobs.dump_line_quarantine(spark, tables(scale), out_dir), tables(scale), sql.DUMP_QUARANTINE)


@pytest.mark.parametrize("scale", SCALES)
def test_article_load(spark, out_dir, scale):
    assert_same(jobs.article_load(spark, tables(scale), out_dir), tables(scale), sql.ARTICLE_LOAD)


def test_dump_articles_fails_on_a_bad_line(spark):
    with pytest.raises(Exception, match="does not fit the dump layout"):
        jobs.dump_articles(spark, tables("sf0.01")).collect()


@pytest.mark.parametrize("scale", SCALES)
def test_mentions_and_single_count(spark, scale):
    assert_same(jobs.mentions_term(spark, tables(scale)), tables(scale), sql.MENTIONS_THE)
    assert_same(jobs.term_doc_count(spark, tables(scale)), tables(scale), sql.DOC_COUNT_THE)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("set_name", ["languages", "tricky", "function_words"])
def test_rankings(spark, scale, set_name):
    d = tables(scale)
    want = _terms(sql.RANK_BY_SUM, set_name)
    assert_same(jobs.rank_terms_by_sum(spark, d, set_name), d, want, ordered=True)
    assert_same(jobs.sort_by_count(spark, d, set_name), d, want, ordered=True)
    assert_same(jobs.rank_terms_from_index(spark, d, set_name), d, want, ordered=True)
    assert_same(jobs.rank_terms_dense(spark, d, set_name), d, _terms(sql.RANK_DENSE, set_name), ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_pairs_mentions_points(spark, scale):
    d = tables(scale)
    assert_same(jobs.term_article_pairs(spark, d), d, _terms(sql.TERM_ARTICLE_PAIRS))
    assert_same(jobs.term_mentions(spark, d, "tricky"), d, _terms(sql.TERM_MENTIONS, "tricky"))
    assert_same(jobs.term_points(spark, d), d, _terms(sql.TERM_POINTS))


def test_empty_term_is_an_error(spark):
    with pytest.raises(ValueError, match="empty term"):
        jobs.rank_terms_by_sum(spark, tables("sf0.001"), "empty_term").collect()


@pytest.mark.parametrize("scale", SCALES)
def test_zero_fill_per_file_cooccurrence_search(spark, scale):
    d = tables(scale)
    assert_same(jobs.rank_terms_zero_fill(spark, d), d, sql.RANK_ZERO_FILL, ordered=True)
    assert_same(jobs.rank_terms_per_file(spark, d), d, _terms(sql.RANK_PER_FILE))
    assert_same(jobs.term_cooccurrence(spark, d, "function_words"), d, _terms(sql.COOCCURRENCE, "function_words"))
    assert_same(jobs.term_search_any(spark, d), d, _terms(sql.SEARCH_ANY))
    assert_same(jobs.term_search_all(spark, d), d, _terms(sql.SEARCH_ALL, "single"))
    assert_same(jobs.term_search_all(spark, d, "tricky"), d, _terms(sql.SEARCH_ALL, "tricky"))


@pytest.mark.parametrize("scale", SCALES)
def test_token_jobs(spark, scale):
    d = tables(scale)
    assert_same(jobs.article_token_stats(spark, d), d, sql.TOKEN_STATS)
    assert_same(jobs.token_postings(spark, d), d, sql.TOKEN_POSTINGS)
    assert_same(jobs.token_doc_frequency(spark, d), d, sql.TOKEN_DOC_FREQUENCY)
    assert_same(jobs.top_tokens(spark, d), d, sql.TOP_TOKENS, ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_reports_write_and_rank(spark, out_dir, scale):
    d = tables(scale)
    assert_same(jobs.term_report(spark, d, out_dir=out_dir), d, _terms(sql.RANK_BY_SUM), ordered=True)
    assert_same(jobs.term_report_dense(spark, d, out_dir=out_dir), d, _terms(sql.RANK_DENSE), ordered=True)
    assert_same(jobs.term_report_indexed(spark, d, out_dir=out_dir), d, _terms(sql.RANK_BY_SUM), ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_audits_and_duplicates(spark, scale):
    d = tables(scale)
    assert_same(jobs.dump_file_audit(spark, d), d, sql.DUMP_FILE_AUDIT)
    assert_same(jobs.duplicate_articles(spark, d), d, sql.DUPLICATE_ARTICLES)
    assert_same(jobs.title_repeats(spark, d), d, sql.TITLE_REPEATS)


@pytest.mark.parametrize("scale", SCALES)
def test_token_postings_by_file(spark, out_dir, scale):
    d = tables(scale)
    assert_same(jobs.token_postings_by_file(spark, d, out_dir), d, sql.TOKEN_POSTINGS_BY_FILE)


def test_token_postings_by_file_prunes_folders(spark, out_dir):
    index = jobs.token_postings_by_file(spark, tables("sf0.001"), out_dir)
    assert index.columns == ["dump_file", "token", "line_id"]
    assert dict(index.dtypes)["dump_file"] == "string"
    plan = index.where("dump_file = 'articles-main.dat'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dump_file" in plan


def test_partitioned_table_keeps_string_keys(spark, out_dir):
    from tally.sources.tables import new_run_dir, write_table

    df = spark.createDataFrame([("000123", "a", 1), ("000123", "b", 2), (None, "c", 3)], "f string, t string, n long")
    back = write_table(df, f"{new_run_dir(spark, out_dir, 'keys')}/t", partition_by=["f"])
    assert back.columns == ["f", "t", "n"]
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
