"""Article dump ingestion: raw landed lines to articles and a quarantine.

The landing system delivers each dump line as a row ``(line_id, dump_file, line_no,
written_at, arrived_at, value)``.  A re-delivered row repeats the whole row, line
id included, so rows sharing a ``line_id`` are copies.  Copies of an article under
*another* line id are separate articles and are kept.

Deduplication happens as late and as narrow as possible: per-line results are
computed row by row (a narrow, codegen-friendly projection), and only the small
per-line columns are shuffled to drop re-delivered copies.  Shuffling whole article
texts just to drop a fraction of a percent of rows would dominate the cost at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import dump as dumpf
from tally.sources.tables import one_per_line

LINE_COLUMNS = ["line_id", "dump_file", "line_no", "written_at", "arrived_at"]


def with_parse(lines: DataFrame, head: int = dumpf.HEAD_WIDTH, tail: int = dumpf.TAIL_WIDTH) -> DataFrame:
    """Add ``valid``, ``title`` and ``text`` (null unless valid) to raw dump lines."""
    value = F.col("value")
    valid = dumpf.is_valid(value, head, tail)
    return lines.select(
        "*",
        valid.alias("valid"),
        F.when(valid, dumpf.title(value, head)).alias("title"),
        F.when(valid, dumpf.text(value, tail)).alias("text"),
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path`` as ``(line_id, dump_file, line_no, value)``.

    Files carry no ids, so ``line_id`` only tells the lines of one scan apart, and
    ``line_no`` is null: a large file is read in pieces whose lines nobody has counted.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("dump_file"),
        F.lit(None).cast("long").alias("line_no"), "value",
    )


def article_rows(lines: DataFrame, *extra: str) -> DataFrame:
    """Valid lines as ``(line_id, title, text, *extra)``; re-delivered copies still present.

    Operators downstream project what they need and drop copies on their own narrow
    keys.  Use :func:`articles` for a table with one row per line id.
    """
    value = F.col("value")
    return lines.where(dumpf.is_valid(value)).select(
        "line_id", dumpf.title(value).alias("title"), dumpf.text(value).alias("text"), *extra
    )


def articles(lines: DataFrame) -> DataFrame:
    """One row per valid line id with its landing columns, title and text."""
    rows = article_rows(lines, "dump_file", "line_no", "written_at", "arrived_at")
    return one_per_line(rows).select(*LINE_COLUMNS, "title", "text")


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with the reason; copies are not dropped here."""
    reason = dumpf.invalid_reason(F.col("value"))
    return lines.select("line_id", "dump_file", "line_no", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """One row per line id that cannot be parsed, with the reason."""
    return quarantine_rows(lines).dropDuplicates(["line_id"])


def text_lines(lines: DataFrame) -> DataFrame:
    """The dump as plain text: one row per line id, value exactly as stored."""
    return one_per_line(lines.select("line_id", "dump_file", "line_no", "value")).drop("line_id")


def strict_articles(lines: DataFrame) -> DataFrame:
    """``(title, text)`` for every line id, failing the query on any line that does not parse."""
    value = F.col("value")
    reason = dumpf.invalid_reason(value)
    fail = F.raise_error(
        F.concat(
            F.lit("dump line "), F.col("line_id").cast("string"), F.lit(" of "), F.col("dump_file"),
            F.lit(" does not fit the dump layout: "), reason,
        )
    )
    checked = F.when(reason.isNull(), F.lit(True)).otherwise(fail)
    return (
        one_per_line(lines.select("line_id", "dump_file", "value"))
        .where(checked)
        .select(dumpf.title(value).alias("title"), dumpf.text(value).alias("text"))
    )
