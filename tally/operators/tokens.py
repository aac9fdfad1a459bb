"""Token statistics over articles: frequencies, postings, lengths and their estimates.

``articles`` arguments are DataFrames with ``line_id`` and ``text`` in which rows
sharing a ``line_id`` are identical copies; each line id counts once.  Copies are
dropped on narrow keys (``line_id`` or ``(token, line_id)``) after the per-line work,
so the article texts themselves are not shuffled, except for :func:`token_postings_by_file`.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import tokens as tokf
from tally.sources.tables import one_per_line


def article_token_stats(articles: DataFrame) -> DataFrame:
    """Per line id: length in code points, number of tokens and of distinct tokens."""
    toks = tokf.tokens(F.col("text"))
    stats = articles.select(
        "line_id",
        F.length("text").cast("int").alias("n_chars"),
        F.size(toks).cast("int").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("int").alias("n_distinct_tokens"),
    )
    return stats.dropDuplicates(["line_id"])


def token_postings(articles: DataFrame) -> DataFrame:
    """The flat inverted index: one row per distinct ``(token, line_id)``."""
    rows = articles.select(F.explode(tokf.distinct_tokens(F.col("text"))).alias("token"), "line_id")
    return rows.dropDuplicates(["token", "line_id"])


def token_postings_by_file(articles: DataFrame) -> DataFrame:
    """The flat inverted index keyed by dump file: one row per distinct ``(dump_file, token, line_id)``.

    Copies of a line are dropped before its text is split, since a task would otherwise hold
    nearly all of its postings to compare them.  Stored partitioned by ``dump_file``, a search
    within some files reads only their postings instead of the whole index.
    """
    lines = one_per_line(articles.select("dump_file", "line_id", "text"))
    return lines.select("dump_file", F.explode(tokf.distinct_tokens(F.col("text"))).alias("token"), "line_id")


def token_doc_frequency(articles: DataFrame) -> DataFrame:
    """For every token, the number of line ids whose text contains it.

    The postings are deduplicated on ``(token, line_id)``, which spreads even a token
    found in every article over all tasks; the count per token is then a partial and
    final aggregate.
    """
    return token_postings(articles).groupBy("token").agg(F.count("*").alias("n_docs"))


def top_tokens(articles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tokens found in the most articles, ties by token, numbered from 1.

    The top ``k`` is taken per task and merged (a top-k, not a global sort); the rank
    is numbered over those ``k`` rows only.
    """
    freq = token_doc_frequency(articles)
    top = freq.orderBy(F.col("n_docs").desc(), F.col("token").asc()).limit(k)
    order = Window.orderBy(F.col("n_docs").desc(), F.col("token").asc())
    return top.withColumn("rank", F.row_number().over(order))


def distinct_tokens_approx(articles: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated number of distinct tokens over all texts (HyperLogLog++).

    Copies of a line cannot change a distinct count, so no deduplication is needed
    and the whole job is one pass with a fixed-size sketch per task.  The relative
    standard deviation 0.004 keeps the estimate within 2% in well over 99 runs of 100.
    """
    toks = articles.select(F.explode(tokf.tokens(F.col("text"))).alias("token"))
    return toks.agg(F.approx_count_distinct("token", rsd).cast("double").alias("n_tokens_est"))


def article_length_quantiles_approx(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentiles of tokens per article.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task; with
    ``accuracy`` 10,000 the rank error is at most 0.01% of the count.
    """
    stats = article_token_stats(articles)
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return stats.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_tokens_approx(articles: DataFrame, support: float = 0.01) -> DataFrame:
    """Tokens found in at least ``support`` of all articles, with their article counts.

    Re-delivered copies have to be dropped before counting, and that already brings each
    token's articles together in bounded memory.  So tokens are counted exactly, in
    partial counts that spill, and none is lost however many there are.
    """
    n_lines = articles.select("line_id").distinct().count()
    counts = token_postings(articles).groupBy("token").agg(F.count("*").alias("n_docs_est"))
    return counts.where(F.col("n_docs_est") >= F.lit(support * n_lines))
