"""Streaming jobs over dump lines landing as Parquet files.

Each job is restartable: progress and the set of line ids already seen live in the
checkpoint, so running a job again with the same ``out``/``checkpoint`` folders
resumes where it stopped and never counts a line twice.  Each job drains everything
landed so far and returns its result table.  All take ``files_per_batch`` and
``redelivery_window`` (see ``_start``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import audit
from tally.operators import mentions as ops
from tally.sources import dump
from tally.sources.tables import read_table
from tally.sources.terms import term_list
from tally.streaming import common

ARTICLE_SCHEMA = (
    "line_id bigint, dump_file string, line_no bigint, written_at timestamp, arrived_at timestamp, "
    "title string, text string"
)
POSTING_SCHEMA = "term string, line_id bigint, title string"
RANKING_SCHEMA = "term string, n_docs bigint"
BURST_SCHEMA = "dump_file string, burst_start timestamp, burst_end timestamp, n_lines bigint"
PARTIAL_WINDOW_COUNTS = "term string, window_start timestamp, n bigint"


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job keeps its output tables and its checkpoints."""

    out: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, out_dir: str | None, job: str) -> StreamFolders:
        return cls(*common.run_dirs(spark, out_dir, job))


def _start(spark: SparkSession, landing_dir: str, folders: StreamFolders, job: str, store,
           files_per_batch: int = common.FILES_PER_BATCH, redelivery_window: str | None = None):
    """Start a stream over newly landed lines that hands ``store`` each batch with its id.

    ``files_per_batch`` bounds a batch.  ``redelivery_window`` tells how late a line can land
    again (such as ``"3 days"``), which bounds the ids to remember.
    """
    landed = common.landing_stream(spark, landing_dir, "dump_lines", files_per_batch)
    return common.batches_to(common.once_per_line(landed, redelivery_window), f"{folders.checkpoint}/{job}",
                             common.stream_name(job, folders.out), store)


def _quarantine(batch: DataFrame, batch_id: int, folders: StreamFolders) -> None:
    common.write_batch_once(dump.quarantine_rows(batch), common.batch_path(f"{folders.out}/quarantine", batch_id))


def _terms(spark: SparkSession, landing_dir: str, terms_dir: str | None, set_name: str) -> DataFrame:
    return term_list(read_table(spark, terms_dir or landing_dir, "term_sets"), set_name)


def article_load_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                        folders: StreamFolders | None = None, **options) -> DataFrame:
    """Ingest landed dump lines into the articles table, exactly once per line id."""
    folders = folders or StreamFolders.fresh(spark, out_dir, "article_stream")

    def store(batch: DataFrame, batch_id: int) -> None:
        articles = dump.article_rows(batch, "dump_file", "line_no", "written_at", "arrived_at")
        common.write_batch_once(articles.select(*dump.LINE_COLUMNS, "title", "text"),
                                common.batch_path(f"{folders.out}/articles", batch_id))
        _quarantine(batch, batch_id, folders)

    common.drain(_start(spark, landing_dir, folders, "articles", store, **options))
    return common.read_partials(spark, f"{folders.out}/articles", ARTICLE_SCHEMA).drop("batch_id")


def inverted_index_stream(spark: SparkSession, landing_dir: str, set_name: str = "languages",
                          out_dir: str | None = None, folders: StreamFolders | None = None,
                          terms_dir: str | None = None, **options) -> DataFrame:
    """Maintain the flat ``(term, line_id, title)`` index as dump lines land."""
    folders = folders or StreamFolders.fresh(spark, out_dir, "index_stream")
    terms = _terms(spark, landing_dir, terms_dir, set_name)

    def store(batch: DataFrame, batch_id: int) -> None:
        postings = ops.mention_rows_stream(dump.article_rows(batch), terms, "title")
        common.write_batch_once(postings, common.batch_path(f"{folders.out}/index", batch_id))

    common.drain(_start(spark, landing_dir, folders, "index", store, **options))
    return common.read_partials(spark, f"{folders.out}/index", POSTING_SCHEMA).drop("batch_id")


def term_report_stream(spark: SparkSession, landing_dir: str, set_name: str = "languages",
                       out_dir: str | None = None, folders: StreamFolders | None = None,
                       terms_dir: str | None = None, **options) -> DataFrame:
    """Keep the table ``ranking`` current as dump lines land; returns the ranking after draining."""
    folders = folders or StreamFolders.fresh(spark, out_dir, "ranking_stream")
    terms = _terms(spark, landing_dir, terms_dir, set_name)

    def store(batch: DataFrame, batch_id: int) -> None:
        mentions = ops.mention_rows_stream(dump.article_rows(batch), terms)
        counts = mentions.groupBy("term").agg(F.count("*").alias("n_docs"))
        common.add_to_totals(counts, f"{folders.out}/ranking", batch_id, RANKING_SCHEMA, ["term"])
        _quarantine(batch, batch_id, folders)

    common.drain(_start(spark, landing_dir, folders, "ranking", store, **options))
    return ops.sort_by_count(common.read_latest(spark, f"{folders.out}/ranking", RANKING_SCHEMA))


def term_counts_windowed(spark: SparkSession, landing_dir: str, set_name: str = "languages",
                         out_dir: str | None = None, folders: StreamFolders | None = None,
                         terms_dir: str | None = None, window: str = "1 hour", **options) -> DataFrame:
    """Articles per term and hour of writing over the dump read as a stream.

    Windows are never closed by a watermark: a line that lands days late still
    counts in the hour it was written, because its batch adds a partial count to
    that window.
    """
    folders = folders or StreamFolders.fresh(spark, out_dir, "windowed_stream")
    terms = _terms(spark, landing_dir, terms_dir, set_name)

    def store(batch: DataFrame, batch_id: int) -> None:
        pairs = ops.mention_rows_stream(dump.article_rows(batch, "written_at"), terms, "written_at")
        start = F.window("written_at", window).getField("start").alias("window_start")
        common.write_batch_once(pairs.groupBy("term", start).agg(F.count("*").alias("n")),
                                common.batch_path(f"{folders.out}/partials", batch_id))

    common.drain(_start(spark, landing_dir, folders, "windowed", store, **options))
    partials = common.read_partials(spark, f"{folders.out}/partials", PARTIAL_WINDOW_COUNTS)
    return partials.groupBy("term", "window_start").agg(F.sum("n").cast("long").alias("n_docs"))


def landing_bursts_stream(spark: SparkSession, landing_dir: str, gap_seconds: int = 3600, out_dir: str | None = None,
                          folders: StreamFolders | None = None, **options) -> DataFrame:
    """Keep the table ``bursts`` current: the runs of lines in which each dump file landed.

    A pause longer than ``gap_seconds`` ends a burst.  Bursts are never closed for good: a late
    line extends one or joins two, because each batch merges its own with those stored before.
    """
    folders = folders or StreamFolders.fresh(spark, out_dir, "bursts_stream")

    def store(batch: DataFrame, batch_id: int) -> None:
        known = common.read_batch(spark, f"{folders.out}/bursts", batch_id - 1, BURST_SCHEMA)
        both = known.unionByName(audit.landing_spans(batch, gap_seconds))
        common.write_batch_once(audit.merged_bursts(both, gap_seconds), common.batch_path(f"{folders.out}/bursts", batch_id))

    common.drain(_start(spark, landing_dir, folders, "bursts", store, **options))
    return audit.with_pauses(common.read_latest(spark, f"{folders.out}/bursts", BURST_SCHEMA))
