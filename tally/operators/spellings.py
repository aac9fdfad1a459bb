"""Tokens that are one typing error away from a term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.mentions import mention_rows
from tally.operators.tokens import token_postings
from tally.sources.tables import join_side, store
from tally.sources.terms import ROW_OVERHEAD, checked_terms


def with_one_left_out(word: Column) -> Column:
    """A word and all that leaving out one of its characters gives.

    Two words share one of these whenever one insertion, deletion or replacement turns one
    into the other, so they meet in a join without being compared with all others.
    """
    def without(at: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))

    return F.array_distinct(F.concat(F.array(word), F.transform(F.sequence(F.lit(1), F.length(word)), without)))


def misspellings(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs of a ``term`` and a ``token`` exactly one edit away that is no listed term itself.

    ``words`` has the distinct non-empty ``token`` values.
    """
    _, n_terms = checked_terms(terms)
    forms = terms.select("term", F.explode(with_one_left_out(F.col("term"))).alias("form"))
    # Only words about as long as some term can be near it.
    lengths = terms.agg(F.coalesce(F.min(F.length("term")), F.lit(0)), F.coalesce(F.max(F.length("term")), F.lit(0))).first()
    near = words.where(F.length("token").between(lengths[0] - 1, lengths[1] + 1))
    near = near.select("token", F.explode(with_one_left_out(F.col("token"))).alias("form"))
    joinable = join_side(forms, F.octet_length("term") + F.octet_length("form") + F.lit(ROW_OVERHEAD))
    pairs = near.join(joinable, "form").select("term", "token").distinct().where(F.levenshtein("term", "token") == 1)
    return pairs.join(terms.select(F.col("term").alias("token")), "token", "left_anti").select("term", "token")


def misspelled_mentions(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """For each misspelling of a term, the articles that hold it and those that lack the term itself.

    ``articles`` has ``line_id`` and ``text``; rows with equal line ids are copies and count once.
    Case, accents and punctuation count.  An empty term raises ``ValueError``.
    """
    pairs = store(misspellings(token_postings(articles).select("token").distinct(), terms), "misspellings")
    both = pairs.select(F.explode(F.array("term", "token")).alias("term")).distinct()
    mentions = store(mention_rows(articles, both), "spelled-mentions")
    pair_side = join_side(pairs, F.octet_length("term") + F.octet_length("token") + F.lit(ROW_OVERHEAD))
    hits = mentions.withColumnRenamed("term", "token").join(pair_side, "token")
    spelled_right = mentions.select("term", "line_id", F.lit(True).alias("has_term"))
    return hits.join(spelled_right, ["term", "line_id"], "left").groupBy("term", "token").agg(
        F.count("*").alias("n_docs"), F.count_if(F.col("has_term").isNull()).alias("n_missed")
    )
