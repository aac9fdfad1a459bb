"""The operators applied to whole tables of a folder.

Each query takes ``(spark, tables_dir)`` and reads ``documents``, ``labels`` or
``embeddings`` there.  Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.example_packing import pack_examples
from tally.llm.labelled import in_fold
from tally.llm.near_copies import near_copies
from tally.llm.packing import pack_documents
from tally.llm.quality import fit_quality, score_quality
from tally.llm.repeats import repeat_report
from tally.llm.token_counts import token_counts
from tally.llm.token_files import read_documents, write_token_files
from tally.llm.top_matches import quantised_top_matches
from tally.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tally.llm.vector_copies import vector_copies
from tally.llm.word_codec import round_trip
from tally.sources.tables import read_table

#: Scores from here on count as the label.
THRESHOLD = 0.7
#: Folds of the labelled documents: how many there are, and the one that is never learned from.
QUALITY_FOLDS = (4, 2)
TOXICITY_FOLDS = (3, 1)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of token ids and check what the files hold per document."""
    files = write_token_files(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return read_documents(files, "ids_crc32 bigint", lambda ids: (zlib.crc32(ids.astype("<u4")),))


def merge_automaton_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents and return digests of both."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def _marked(scored: DataFrame, folds: tuple[int, int]) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", in_fold(F.col("doc_id"), *folds).alias("held_out"), "score", predicted.alias("predicted"))


def learn_quality(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Learn from all labelled documents of the folder, whichever ones are scored later."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return fit_quality(read_table(spark, tables_dir, "documents"), labels.where(~in_fold(F.col("doc_id"), *QUALITY_FOLDS)))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of all documents by what the labelled ones teach."""
    docs = read_table(spark, tables_dir, "documents")
    return _marked(score_quality(docs, learn_quality(spark, tables_dir)), QUALITY_FOLDS)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of all documents and mark those over 512."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), 512)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into full sequences of 2,048 tokens and return a checksum of each piece's ids."""
    pieces = pack_examples(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 100 bytes that occur earlier and return what is left of each document."""
    return repeat_report(read_table(spark, tables_dir, "documents"), 100)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), words=3, percent=85)


def learn_toxicity(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Learn from all labelled documents of the folder, whichever ones are scored later."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(read_table(spark, tables_dir, "documents"), labels.where(~in_fold(F.col("doc_id"), *TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of all documents by what the labelled ones teach."""
    docs = read_table(spark, tables_dir, "documents")
    return _marked(score_toxicity(docs, learn_toxicity(spark, tables_dir)), TOXICITY_FOLDS)


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more and count their links."""
    return vector_copies(read_table(spark, tables_dir, "embeddings"), 0.9)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return quantised_top_matches(read_table(spark, tables_dir, "embeddings"), every=50, k=5)
