"""Landing audits and duplicate detection over the article dump.

Copies of an article are found by grouping on its title and a SHA-256 digest of its
text (with the text length), so the shuffle carries 40-odd bytes per line instead
of the text itself.  Two different texts would have to collide in SHA-256 to be
merged, which is taken as impossible here.

A group of copies may hold a large share of all lines.  Its member list is built in
two levels: partial sorted lists per group and line-id range in parallel, then one
concatenation in range order, so the sorting and collecting are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import dump as dumpf
from tally.sources.tables import store

DEFAULT_LAG_SECONDS = 3600
RANGE_WIDTH = 1 << 20


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def dump_file_audit(lines: DataFrame, lag_seconds: int = DEFAULT_LAG_SECONDS) -> DataFrame:
    """Per dump file: rows, distinct lines, valid and invalid lines, late lines, last arrival."""
    late = (F.unix_micros("arrived_at") - F.unix_micros("written_at")) > F.lit(int(lag_seconds) * 1_000_000)
    per_row = lines.select(
        "dump_file", "line_id", "arrived_at",
        dumpf.is_valid(F.col("value")).alias("valid"), late.alias("late"),
    )
    per_line = per_row.groupBy("dump_file", "line_id").agg(
        F.count("*").alias("copies"), F.max("valid").alias("valid"), F.max("late").alias("late"),
        F.max("arrived_at").alias("arrived_at"),
    )
    return per_line.groupBy("dump_file").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count("*").alias("n_lines"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if("late").alias("n_late"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def _keyed(articles: DataFrame) -> DataFrame:
    return articles.select(
        "line_id", "title", text_digest(F.col("text")).alias("digest"), F.length("text").alias("n_chars")
    ).dropDuplicates(["line_id"])


def duplicate_articles(articles: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Groups of two or more line ids with equal title and text.

    Returns ``first_line_id`` (the smallest), ``title``, ``n_copies`` and ``line_ids``.
    Counts and member lists come out of the same two-level aggregate (per group and
    line-id range, then per group), so no join is needed and a group holding a large
    share of all lines is first split over tasks by range.
    """
    keys = ["title", "digest", "n_chars"]
    keyed = _keyed(articles).withColumn("_range", F.floor(F.col("line_id") / F.lit(width)))
    partial = keyed.groupBy(*keys, "_range").agg(
        F.count("*").alias("_n"), F.sort_array(F.collect_list("line_id")).alias("_part")
    )
    groups = partial.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_copies"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_range", "_part"))), lambda c: c["_part"]))
        .alias("line_ids"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("line_ids")[0].alias("first_line_id"), "title", "n_copies", "line_ids"
    )


def duplicate_article_members(articles: DataFrame) -> DataFrame:
    """The flat form of :func:`duplicate_articles`: one row per member line of a copy group.

    Members are joined to their group's count on the group key.  The counts are stored
    first, so that both sides are shuffled for the join and adaptive execution can split
    a group that holds a large share of lines.
    """
    keyed = _keyed(articles)
    keys = ["title", "digest", "n_chars"]
    groups = keyed.groupBy(*keys).agg(F.count("*").alias("n_copies"), F.min("line_id").alias("first_line_id"))
    dupes = store(groups.where(F.col("n_copies") >= 2), "copy-groups")
    return keyed.join(dupes, keys).select("first_line_id", "line_id", "title", "n_copies")


def title_repeats(articles: DataFrame) -> DataFrame:
    """Titles on two or more line ids, with how many distinct texts they carry."""
    keyed = _keyed(articles)
    texts = keyed.groupBy("title", "digest", "n_chars").agg(F.count("*").alias("n"))
    per_title = texts.groupBy("title").agg(F.sum("n").cast("long").alias("n_lines"), F.count("*").alias("n_texts"))
    return per_title.where(F.col("n_lines") >= 2)


def landing_spans(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Lines of a file that landed in the same stretch of ``gap_seconds``, as short bursts.

    They are close enough to each other to belong together.  A file that holds a large share
    of all lines is thus reduced before it is put in order.
    """
    stretch = F.floor(F.unix_micros("arrived_at") / (gap_seconds * 1_000_000))
    return lines.groupBy("dump_file", stretch.alias("stretch")).agg(
        F.min("arrived_at").alias("burst_start"), F.max("arrived_at").alias("burst_end"), F.count("*").alias("n_lines")
    ).drop("stretch")


def merged_bursts(bursts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join the bursts of each file that are no more than ``gap_seconds`` apart or overlap."""
    order = Window.partitionBy("dump_file").orderBy("burst_start", "burst_end")
    end_before = F.max("burst_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("burst_start") - F.unix_micros(end_before)
    opens = F.when(pause <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = bursts.withColumn("opens", opens).withColumn("burst", F.sum("opens").over(order))
    return numbered.groupBy("dump_file", "burst").agg(
        F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"), F.sum("n_lines").alias("n_lines")
    ).drop("burst")


def with_pauses(bursts: DataFrame) -> DataFrame:
    """Add ``pause_seconds`` since the file's burst before, null for its first."""
    end_before = F.lag("burst_end").over(Window.partitionBy("dump_file").orderBy("burst_start"))
    pause = (F.unix_micros("burst_start") - F.unix_micros(end_before)) / 1_000_000
    return bursts.withColumn("pause_seconds", pause)
