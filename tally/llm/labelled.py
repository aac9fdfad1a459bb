"""Choosing labelled documents to learn from, and marking those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by the checksum of its id as text."""
    return F.crc32(id_col.cast("string")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts and labels of at most about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left out.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    total = known.count()
    share = int(min(1.0, rows / max(total, 1)) * 1_000_000)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(chosen, "doc_id").select("text", "label")
