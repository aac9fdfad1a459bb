"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it
kept.  ``run`` writes the result of every stage and starts the next one from the stored
table, so a lost executor costs at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.near_copies import near_copies
from tally.llm.packing import pack_documents
from tally.llm.quality import with_quality
from tally.llm.queries import THRESHOLD, learn_quality, learn_toxicity, tokenizer
from tally.llm.repeats import without_repeats
from tally.llm.toxicity import without_toxic
from tally.sources.tables import new_run_dir, read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier does not take for good ones."""
    scored = with_quality(docs, learn_quality(spark, tables_dir))
    return scored.where(F.col("score") >= THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return without_toxic(docs, learn_toxicity(spark, tables_dir), THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and that one once."""
    found = near_copies(docs)
    copies = found.where("not kept").select(F.col("doc_id").alias("copy id"))
    repeated = found.where("kept").groupBy(F.col("doc_id").alias("copy id")).count().where("count > 1").select("copy id")
    # Only rows whose id occurs more than once are compared, so the other texts are not shuffled.
    once = docs.join(copies.union(repeated), docs["doc_id"] == F.col("copy id"), "left_anti")
    several = docs.join(repeated, docs["doc_id"] == repeated["copy id"], "left_semi")
    return once.union(several.dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages that occur earlier out of the texts."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    folder = new_run_dir(spark, None, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
