"""Term mentions and the rankings built on them.

An article mentions a term when the term equals one of its space-separated tokens.
Every ranking here starts from the same flat table of ``(term, line_id)`` mentions:

1. each article's distinct tokens are exploded and matched against the term list
   with a hash join (broadcast when the list is proven small), so no cross product
   of terms and articles is ever formed;
2. re-delivered copies of a line collapse on the narrow ``(term, line_id)`` key,
   with map-side partial aggregation, before anything else is shuffled;
3. counts per term are then a partial-plus-final aggregate whose shuffle holds at
   most one row per term and map task.

A hot term mentioned by a third of all articles is spread over tasks by the
``(term, line_id)`` key of step 2 and pre-aggregated before step 3, so no task
receives all of its rows.

``articles`` arguments are DataFrames with ``line_id``, ``title`` and ``text``; rows
sharing a ``line_id`` must be identical copies, and they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import tokens as tokf
from tally.sources.terms import checked_terms

# Size of the sketches behind estimated counts: 2^18 slots, a standard error of about 0.2%.
SKETCH_SIZE = 18


def _token_rows(articles: DataFrame, *keep: str) -> DataFrame:
    return articles.select("line_id", *keep, F.explode(tokf.distinct_tokens(F.col("text"))).alias("token"))


def mention_rows(articles: DataFrame, terms: DataFrame, *keep: str) -> DataFrame:
    """``(term, line_id, *keep)`` once per term and line id whose text mentions the term."""
    return mention_rows_stream(articles, terms, *keep).dropDuplicates(["term", "line_id"])


def mention_rows_stream(articles: DataFrame, terms: DataFrame, *keep: str) -> DataFrame:
    """Mentions of articles whose line ids are already unique (a deduplicated stream).

    Tokens are distinct within a text, so each line gives each term at most once and
    no further deduplication (or streaming state) is needed.
    """
    joinable, _ = checked_terms(terms)
    matched = _token_rows(articles, *keep).join(joinable, F.col("token") == F.col("term"), "inner")
    return matched.select("term", "line_id", *keep)


def term_article_pairs(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Every term with every article (the full product before any mention test).

    The product is the requested output here.  The term list is attached to each
    article as one array, the result of a subquery, and exploded in the same task, so
    the rows are generated where the article already is, without a join.
    """
    checked_terms(terms)
    all_terms = terms.agg(F.sort_array(F.collect_set("term"))).scalar()
    lines = articles.select("line_id", "title").dropDuplicates(["line_id"])
    return lines.withColumn("all_terms", all_terms).select(F.explode("all_terms").alias("term"), "line_id", "title")


def term_mentions(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, line_id, title)`` for every term mentioned by an article, once per pair."""
    return mention_rows(articles, terms, "title").select("term", "line_id", "title")


def term_points(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """One ``(term, point=1)`` row per term and mentioning article."""
    return mention_rows(articles, terms).select("term", F.lit(1).alias("point"))


def sort_by_count(ranking: DataFrame) -> DataFrame:
    """Highest count first; ties by term in binary code-point order."""
    return ranking.orderBy(F.col("n_docs").desc(), F.col("term").asc())


def rank_terms_by_sum(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Sum one point per mentioning article; unmentioned terms are left out."""
    points = term_points(articles, terms)
    ranking = points.groupBy("term").agg(F.sum("point").cast("long").alias("n_docs"))
    return sort_by_count(ranking)


def rank_terms_dense(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Every term of the list with its article count, zero counts included.

    The counts come from the sparse ranking and the term list is left-joined to it,
    so the plan stays one scan of the articles however long the list is.
    """
    counts = term_points(articles, terms).groupBy("term").agg(F.count("*").alias("n_docs"))
    dense = terms.join(counts, "term", "left").select(
        "term", F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("n_docs")
    )
    return sort_by_count(dense)


def term_doc_count(articles: DataFrame, term: str) -> DataFrame:
    """Exactly one row: the number of article line ids whose text mentions ``term``."""
    if term == "":
        raise ValueError("the empty term can never be a whole token")
    hits = articles.where(tokf.mentions(F.col("text"), term)).select("line_id").distinct()
    return hits.agg(F.count("*").cast("long").alias("n_docs"))


def mentions_term(articles: DataFrame, term: str) -> DataFrame:
    """For each article line id: its title and whether its text mentions ``term``."""
    if term == "":
        raise ValueError("the empty term can never be a whole token")
    flags = articles.select("line_id", "title", tokf.mentions(F.col("text"), term).alias("mentioned"))
    return flags.dropDuplicates(["line_id"])


def inverted_index(articles: DataFrame, terms: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """One row per mentioned term with its postings ``(line_id, title)`` ordered by line id.

    The posting lists are assembled in two levels: sorted partial lists per term and
    line-id range are built in parallel, then concatenated in range order.  A nested
    list is one value, so it must fit in one row; for an index of any size store the
    flat ``term_mentions`` table instead (see ``term_report_indexed``).
    """
    pairs = mention_rows(articles, terms, "title")
    ranged = pairs.withColumn("bucket", F.floor(F.col("line_id") / F.lit(bucket_width)))
    partial = ranged.groupBy("term", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "title"))).alias("part")
    )
    return partial.groupBy("term").agg(
        F.flatten(
            F.transform(
                F.sort_array(F.collect_list(F.struct("bucket", "part"))),
                lambda chunk: chunk["part"],
            )
        ).alias("postings")
    )


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """Posting-list length per term, highest first; terms with no postings have no row."""
    return sort_by_count(index.select("term", F.size("postings").cast("long").alias("n_docs")))


def rank_terms_from_postings(postings: DataFrame) -> DataFrame:
    """Ranking from a flat ``(term, line_id)`` index: a partial and final count per term."""
    return sort_by_count(postings.groupBy("term").agg(F.count("*").alias("n_docs")))


def ranking_changes(articles: DataFrame, terms: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """The rankings as they stood at the end of two landing days, side by side.

    ``articles`` carry ``landed_day``, and days count from 1970-01-01 (UTC).  Both counts
    come from one pass.  A term unmentioned by a day has count 0 and no rank; each rank is
    numbered over one row per term of the list.
    """
    def by(day: int) -> F.Column:
        return F.count_if(F.col("landed_day") <= F.lit(day))

    mentions = mention_rows(articles, terms, "landed_day")
    counts = mentions.groupBy("term").agg(by(first_day).alias("n_docs_first"), by(last_day).alias("n_docs_last"))

    def rank(n_docs: str) -> F.Column:
        order = Window.orderBy(F.col(n_docs).desc(), F.col("term").asc())
        return F.when(F.col(n_docs) > 0, F.row_number().over(order))

    ranked = counts.where((F.col("n_docs_first") > 0) | (F.col("n_docs_last") > 0)).select(
        "*", rank("n_docs_first").alias("rank_first"), rank("n_docs_last").alias("rank_last")
    )
    return ranked.withColumn("rank_change", F.col("rank_first") - F.col("rank_last"))


def rank_terms_per_file(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Ranking within each dump file; ``rank`` 1 for the highest count, ties by term."""
    counts = mention_rows(articles, terms, "dump_file").groupBy("dump_file", "term").agg(
        F.count("*").alias("n_docs")
    )
    order = Window.partitionBy("dump_file").orderBy(F.col("n_docs").desc(), F.col("term").asc())
    return counts.withColumn("rank", F.row_number().over(order))


def term_cooccurrence(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Articles mentioning both terms, for each pair ``term_a < term_b`` that occurs.

    The pairs of one article are bounded by the term list, not by the data: the
    article's matched terms are gathered (at most one per list entry) and paired.
    """
    per_line = mention_rows(articles, terms).groupBy("line_id").agg(
        F.array_sort(F.collect_list("term")).alias("matched")
    )
    pairs = per_line.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("matched"),
                    lambda a: F.transform(
                        F.filter(F.col("matched"), lambda b: b > a),
                        lambda b: F.struct(a.alias("term_a"), b.alias("term_b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.term_a").alias("term_a"), F.col("pair.term_b").alias("term_b")).agg(
        F.count("*").alias("n_docs")
    )


def term_search_any(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Articles mentioning at least one term, with the number of distinct terms each mentions."""
    return mention_rows(articles, terms, "title").groupBy("line_id").agg(
        F.first("title").alias("title"), F.count("*").cast("int").alias("n_terms")
    )


def term_search_all(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Articles mentioning every term of the list; an empty list is an error."""
    _, n_terms = checked_terms(terms, allow_empty_list=False)
    hits = term_search_any(articles, terms)
    return hits.where(F.col("n_terms") == F.lit(n_terms)).select("line_id", "title")


def term_doc_count_approx(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimated articles per term in one pass over all texts, zero counts included.

    Each task sketches the line ids that mention a term, so only one sketch per term and
    task is shuffled.  Re-delivered copies have the same id and count once.
    """
    sketch = F.hll_sketch_agg("line_id", F.lit(SKETCH_SIZE))
    counts = mention_rows_stream(articles, terms).groupBy("term").agg(F.hll_sketch_estimate(sketch).alias("n"))
    return terms.join(counts, "term", "left").select("term", F.coalesce("n", F.lit(0)).cast("long").alias("n_docs_est"))
