"""A stored index of articles that answers searches without reading their texts.

The index has three tables, of which the last is stored within the second:

* ``articles``: ``line_id``, ``title`` and ``n_tokens``, one row per article;
* ``postings``: for each word and article the positions where the word stands, ordered by
  word, so a search reads only the parts of the files that hold its words;
* ``blocks``: articles of similar length form a block, and for each word and block this
  table knows how many articles have the word and how much it can add to a score there.  The
  first posting of a word in a block has these columns too, so they need no shuffle.

Positions count the pieces of a text between spaces, empty pieces included, from 1.
``articles`` arguments hold ``line_id``, ``title`` and ``text``; rows with equal line ids are
copies and count once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import tokens as tokf
from tally.operators.words import placed_words
from tally.sources.tables import join_side, one_per_line, store, write_table
from tally.sources.terms import checked_terms

#: Articles of one length class that form a block, about.
BLOCK_ARTICLES = 64
#: Blocks that are scored first, to learn which score is good enough.
FIRST_BLOCKS = 8
#: Words up to which a search names them to the file reader, which then skips what holds none.
NAMED_WORDS = 1000
#: Saturation and length weight of the score, and the digits that scores are rounded to.
K1, B, DIGITS = 1.2, 0.75, 6


class ArticleIndex(NamedTuple):
    articles: DataFrame
    postings: DataFrame
    blocks: DataFrame


def _relevance(times: Column, n_tokens: Column, mean_tokens: float) -> Column:
    """What a word adds to an article's score, before its rarity counts: more for each repeat, less in long texts."""
    return times * (K1 + 1) / (times + K1 * (1 - B) + n_tokens * (K1 * B / mean_tokens))


def _mean_tokens(articles: DataFrame) -> tuple[int, float]:
    n_articles, mean = articles.agg(F.count("*"), F.avg("n_tokens")).first()
    return n_articles, mean or 1.0


def write_index(articles: DataFrame, folder: str) -> ArticleIndex:
    """Index articles under ``folder``.

    Copies of a line are dropped first, and a word's positions are gathered within its text, so
    postings are shuffled once, into the order in which they are stored.  Words found everywhere
    are spread over tasks by block, and a word's postings of one block stay in one task.
    """
    n_tokens = F.size(tokf.tokens(F.col("text"))).alias("n_tokens")
    known = write_table(articles.select("line_id", "title", n_tokens).dropDuplicates(["line_id"]), f"{folder}/articles")
    n_articles, mean = _mean_tokens(known)
    # Each class spans a fifth of its length, and its articles are dealt into blocks by a hash.
    length_class = F.floor(F.log2("n_tokens") * 4)
    share = F.pmod(F.xxhash64("line_id"), F.lit(-(-n_articles // (16 * BLOCK_ARTICLES)) or 1))
    block = F.concat_ws("-", length_class, share)
    placed = placed_words(one_per_line(articles.select("line_id", "text")))
    # The block follows from the other columns, so it is added after the shuffle.
    postings = placed.repartitionByRange("word", block).withColumn("block", block).sortWithinPartitions("word", "block", "line_id")
    together = Window.partitionBy("word", "block")
    relevance = _relevance(F.size("positions"), F.col("n_tokens"), mean)
    is_first = F.col("line_id").eqNullSafe(F.min("line_id").over(together))
    stored = write_table(postings.select(
        "*", F.when(is_first, F.count("*").over(together)).alias("n_docs"), F.when(is_first, F.max(relevance).over(together)).alias("most"),
    ), f"{folder}/postings")
    blocks = stored.where(F.col("n_docs").isNotNull()).select("word", "block", "n_docs", "most")
    return ArticleIndex(known, stored.drop("n_docs", "most"), blocks)


def find_phrase(index: ArticleIndex, phrase: str) -> DataFrame:
    """Articles that hold a phrase word for word: ``line_id``, ``title`` and its ``positions``, ascending.

    The positions of each word are shifted to where the phrase would start; those that all
    words agree on are its occurrences.  A phrase that is empty, or has two spaces in a row
    or one at an end, raises ``ValueError``.
    """
    words = phrase.split(tokf.SPACE)
    if not all(words):
        raise ValueError("a phrase is words with one space between them")

    def starts(at: int) -> Column:
        return F.transform("positions", lambda position: position - at)

    shifted = F.array_compact(F.array(*[F.when(F.col("word") == word, starts(at)) for at, word in enumerate(words)]))
    hits = index.postings.where(F.col("word").isin(words)).select("line_id", F.explode(shifted).alias("starts"))
    lines = hits.groupBy("line_id").agg(F.collect_list("starts").alias("starts")).where(F.size("starts") == len(words))
    common = F.aggregate("starts", F.element_at("starts", 1), F.array_intersect)
    found = lines.select("line_id", F.sort_array(common).alias("positions")).where(F.size("positions") > 0)
    return found.join(index.articles, "line_id").select("line_id", "title", "positions")


def best_articles(index: ArticleIndex, terms: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``k`` articles most relevant to some search words, and how much of the index that took.

    An article scores for each word it contains, more if the word is rare, repeated or the
    text short (the BM25 formula).  Scores are rounded to six decimals; ties go to the smaller
    line id.  ``terms`` has the distinct ``term`` values; an empty one raises ``ValueError``.

    The blocks that could hold the best scores are read first.  Of the others, only those are
    read that could still hold a score as good as the ``k``-th found there.  Returns ``rank,
    line_id, title, score`` and one row with ``n_blocks`` that hold a search word and ``n_read``.
    """
    known, n_terms = checked_terms(terms)
    n_articles, mean = _mean_tokens(index.articles)
    named = [row.term for row in terms.collect()] if n_terms <= NAMED_WORDS else None

    def of_words(table: DataFrame) -> DataFrame:
        return table if named is None else table.where(F.col("word").isin(named))

    summaries = store(of_words(index.blocks).join(known, F.col("word") == F.col("term")).drop("term"), "search-blocks")
    n = F.sum("n_docs")
    rarity = summaries.groupBy("word").agg(F.log(1 + (n_articles - n + 0.5) / (n + 0.5)).alias("rarity"))
    rarity = join_side(rarity, F.octet_length("word") + F.lit(48))
    bounds = store(
        summaries.join(rarity, "word").groupBy("block").agg(F.sum(F.col("rarity") * F.col("most")).alias("bound")), "search-bounds"
    )

    def scored(blocks: DataFrame) -> DataFrame:
        chosen = join_side(blocks.select("block"), F.octet_length("block") + F.lit(40))
        hits = of_words(index.postings).join(chosen, "block").join(rarity, "word")
        score = F.sum(F.col("rarity") * _relevance(F.size("positions"), F.col("n_tokens"), mean))
        return hits.groupBy("line_id").agg(F.round(score, DIGITS).alias("score")).orderBy(F.desc("score"), "line_id").limit(k)

    first = store(bounds.orderBy(F.desc("bound"), "block").limit(FIRST_BLOCKS), "search-first")
    leaders = store(scored(first), "search-leaders")
    n_found, worst = leaders.agg(F.count("*"), F.min("score")).first()
    rest = bounds.join(F.broadcast(first.select("block")), "block", "left_anti")
    if n_found == k:
        rest = rest.where(F.col("bound") >= worst - 10.0**-DIGITS)
    best = leaders.union(scored(rest)).orderBy(F.desc("score"), "line_id").limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "line_id")))
    found = F.broadcast(ranked).join(index.articles, "line_id").select("rank", "line_id", "title", "score").orderBy("rank")
    read = first.select("block").union(rest.select("block")).agg(F.count("*").alias("n_read"))
    return found, bounds.agg(F.count("*").alias("n_blocks")).join(read)
