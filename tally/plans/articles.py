"""Jobs over the landed article dump.

Each job takes a folder of landed tables (``dump_lines.parquet``, ``term_sets.parquet``)
and returns a DataFrame.  Jobs that publish tables write them under ``out_dir`` (or
the session's checkpoint folder) into a fresh folder per run and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import audit, search, spellings
from tally.operators import mentions as ops
from tally.operators import tokens as tok
from tally.operators import topics
from tally.sources import dump
from tally.sources.tables import new_run_dir, read_table, spread, write_table
from tally.sources.terms import term_list


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def _articles(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return dump.article_rows(_lines(spark, tables_dir), *extra)


def _token_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles for jobs that explode every token, spread over all cores."""
    return dump.article_rows(spread(_lines(spark, tables_dir)))


def _terms(spark: SparkSession, tables_dir: str, set_name: str | None) -> DataFrame:
    return term_list(read_table(spark, tables_dir, "term_sets"), set_name)


def text_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump read as plain text, one row per landed line."""
    return dump.text_lines(_lines(spark, tables_dir))


def dump_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, text)`` per line; the query fails on a line that does not fit the layout."""
    return dump.strict_articles(_lines(spark, tables_dir))


def dump_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the lines that cannot be parsed, with the reason."""
    bad = dump.quarantine(_lines(spark, tables_dir))
    return write_table(bad, new_run_dir(spark, out_dir, "dump_quarantine"))


def article_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump into the articles table and the quarantine table; return the articles."""
    lines = _lines(spark, tables_dir)
    run = new_run_dir(spark, out_dir, "article_load")
    write_table(dump.quarantine(lines), f"{run}/quarantine")
    return write_table(dump.articles(lines), f"{run}/articles")


def mentions_term(spark: SparkSession, tables_dir: str, term: str = "The") -> DataFrame:
    return ops.mentions_term(_articles(spark, tables_dir), term)


def term_doc_count(spark: SparkSession, tables_dir: str, term: str = "The") -> DataFrame:
    return ops.term_doc_count(_articles(spark, tables_dir), term)


def term_article_pairs(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.term_article_pairs(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_mentions(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.term_mentions(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_points(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.term_points(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def rank_terms_by_sum(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.rank_terms_by_sum(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def sort_by_count(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    """The sparse ranking, ordered by count and then by term in binary order."""
    ranking = ops.rank_terms_by_sum(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))
    return ops.sort_by_count(ranking)


def rank_terms_dense(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.rank_terms_dense(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def rank_terms_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ranking of every non-empty term of every list, however long the combined list."""
    terms = _terms(spark, tables_dir, None).where(F.col("term") != F.lit(""))
    return ops.rank_terms_dense(_articles(spark, tables_dir), terms)


def inverted_index(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.inverted_index(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def rank_terms_from_index(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    """Rank terms by the length of their posting lists, counted from the flat index."""
    postings = ops.mention_rows(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))
    return ops.rank_terms_from_postings(postings)


def rank_terms_per_file(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    articles = _articles(spark, tables_dir, "dump_file")
    return ops.rank_terms_per_file(articles, _terms(spark, tables_dir, set_name))


def term_cooccurrence(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.term_cooccurrence(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_search_any(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    return ops.term_search_any(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_search_all(spark: SparkSession, tables_dir: str, set_name: str = "single") -> DataFrame:
    return ops.term_search_all(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_doc_count_approx(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    """Estimated article counts per term, in one pass over the dump."""
    return ops.term_doc_count_approx(_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def term_report(spark: SparkSession, tables_dir: str, set_name: str = "languages", out_dir: str | None = None,
                method: str = "sum") -> DataFrame:
    """Raw dump lines to a published ranking, with the unparseable lines quarantined.

    ``method`` picks how the counts are formed: ``sum`` (one point per mention,
    partial sums), ``dense`` (zero counts kept) or ``index`` (through the flat index).
    """
    lines = _lines(spark, tables_dir)
    terms = _terms(spark, tables_dir, set_name)
    run = new_run_dir(spark, out_dir, f"term_report_{method}")
    write_table(dump.quarantine(lines), f"{run}/quarantine")
    articles = dump.article_rows(lines)
    if method == "sum":
        ranking = ops.rank_terms_by_sum(articles, terms)
    elif method == "dense":
        ranking = ops.rank_terms_dense(articles, terms)
    elif method == "index":
        index = write_table(ops.term_mentions(articles, terms).select("term", "line_id"), f"{run}/index")
        ranking = ops.rank_terms_from_postings(index)
    else:
        raise ValueError(f"unknown ranking method {method!r}; use sum, dense or index")
    return ops.sort_by_count(write_table(ranking, f"{run}/ranking"))


def term_report_from_files(spark: SparkSession, path: str, terms: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Rank ``terms`` over the text dump files under ``path``, quarantining lines that do not parse.

    Each line of a file counts once, equal lines separately.
    """
    lines = dump.read_text_files(spark, path)
    run = new_run_dir(spark, out_dir, "term_report_from_files")
    write_table(dump.quarantine_rows(lines).select("dump_file", "value", "reason"), f"{run}/quarantine")
    mentions = ops.mention_rows_stream(dump.article_rows(lines), terms)
    return ops.sort_by_count(write_table(ops.rank_terms_from_postings(mentions), f"{run}/ranking"))


def term_report_changes(spark: SparkSession, tables_dir: str, set_name: str = "languages",
                        first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Compare the ranking at the end of two landing days (UTC): by default the latest and a week before."""
    day = F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000))
    lines = _lines(spark, tables_dir).withColumn("landed_day", day)
    epoch = dt.date(1970, 1, 1)
    last = (last_day - epoch).days if last_day else lines.agg(F.max("landed_day")).first()[0] or 0
    first = (first_day - epoch).days if first_day else last - 7
    articles = dump.article_rows(lines, "landed_day")
    return ops.ranking_changes(articles, _terms(spark, tables_dir, set_name), first, last)


def phrase_search(spark: SparkSession, tables_dir: str, phrase: str = "in the", out_dir: str | None = None) -> DataFrame:
    """Index the articles and find those that hold ``phrase`` word for word.

    ``search.find_phrase`` answers more phrases from the same index.
    """
    index = search.write_index(_token_articles(spark, tables_dir), new_run_dir(spark, out_dir, "phrase_search"))
    return search.find_phrase(index, phrase)


def ranked_search(spark: SparkSession, tables_dir: str, set_name: str = "languages", k: int = 10,
                  out_dir: str | None = None) -> DataFrame:
    """Index the articles and return the ``k`` most relevant to the words of a term list.

    How many blocks of the index that took is stored beside it, as ``read``.
    """
    run = new_run_dir(spark, out_dir, "ranked_search")
    index = search.write_index(_token_articles(spark, tables_dir), run)
    found, read = search.best_articles(index, _terms(spark, tables_dir, set_name), k)
    write_table(read, f"{run}/read")
    return found


def misspelled_mentions(spark: SparkSession, tables_dir: str, set_name: str = "languages") -> DataFrame:
    """Spellings one typing error away from a term, and the articles that each would add to it."""
    return spellings.misspelled_mentions(_token_articles(spark, tables_dir), _terms(spark, tables_dir, set_name))


def article_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most characteristic tokens of each article."""
    return topics.article_keywords(_token_articles(spark, tables_dir), k)


def article_topics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Topics of the dump with their leading words, and each article's main topic."""
    return topics.article_topics(_token_articles(spark, tables_dir), k)


def title_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article titles by the number of other articles that mention them."""
    return topics.title_mentions(_token_articles(spark, tables_dir))


def title_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article titles by how important the titles are that mention them."""
    return topics.title_importance(_token_articles(spark, tables_dir))


def term_report_dense(spark: SparkSession, tables_dir: str, set_name: str = "languages",
                      out_dir: str | None = None) -> DataFrame:
    return term_report(spark, tables_dir, set_name, out_dir, method="dense")


def term_report_indexed(spark: SparkSession, tables_dir: str, set_name: str = "languages",
                        out_dir: str | None = None) -> DataFrame:
    return term_report(spark, tables_dir, set_name, out_dir, method="index")


def article_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.article_token_stats(_token_articles(spark, tables_dir))


def token_doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.token_doc_frequency(_token_articles(spark, tables_dir))


def top_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return tok.top_tokens(_token_articles(spark, tables_dir), k)


def token_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.token_postings(_token_articles(spark, tables_dir))


def token_postings_by_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the flat token index partitioned by dump file and return it read back.

    The postings are range-partitioned on ``(dump_file, token)`` and
    sorted within each task, so a task writes into one or two folders (the number of
    files grows with the tasks, not with tasks times dump files), a file holding a
    large share of the lines is still split over many tasks by token range, and each
    written file covers a narrow token range (Parquet statistics then skip row groups
    for a token lookup).  Texts are split twice, first to sample the range bounds.  A filter on ``dump_file`` over the returned
    table prunes whole folders.
    """
    articles = dump.article_rows(spread(_lines(spark, tables_dir)), "dump_file")
    postings = (
        tok.token_postings_by_file(articles)
        .repartitionByRange("dump_file", "token")
        .sortWithinPartitions("dump_file", "token")
    )
    run = new_run_dir(spark, out_dir, "token_postings_by_file")
    return write_table(postings, f"{run}/postings", partition_by=["dump_file"])


def distinct_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.distinct_tokens_approx(_token_articles(spark, tables_dir))


def article_length_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.article_length_quantiles_approx(_articles(spark, tables_dir))


def top_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tok.top_tokens_approx(_token_articles(spark, tables_dir))


def dump_file_audit(spark: SparkSession, tables_dir: str, lag_seconds: int = audit.DEFAULT_LAG_SECONDS) -> DataFrame:
    return audit.dump_file_audit(_lines(spark, tables_dir), lag_seconds)


def duplicate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_articles(_articles(spark, tables_dir))


def title_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.title_repeats(_articles(spark, tables_dir))


def duplicate_article_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy groups in flat form: one row per member line, for groups of any size."""
    return audit.duplicate_article_members(_articles(spark, tables_dir))
