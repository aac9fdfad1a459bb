"""Scoring the quality of documents with a factorisation machine.

A document is described by its hashed words and by graded statistics of its structure,
which are hashed as well.  A factorisation machine weighs each of these features and,
through low-rank factors, every pair of them.  Spark's implementation sums the pairs
with the sum-of-squares identity, so a score takes time in proportion to the document.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.labelled import labelled_sample

WORD_FEATURES = 1 << 10
GRADE_FEATURES = 1 << 8
#: About how many labelled documents the model is fitted on at most.
SAMPLE_ROWS = 5_000


def _grade(name: str, value: Column, steps: int) -> Column:
    """A statistic as a word of its own, such as ``capitals=7``."""
    return F.concat(F.lit(f"{name}="), F.floor(value * steps).cast("string"))


def features(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``words`` (distinct, in lower case) and ``grades`` (structure statistics) of a text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("raw_words", F.filter(F.split(text, r"\s+"), lambda word: word != ""))
    counted = split.withColumn("words", F.array_distinct(F.transform("raw_words", F.lower)))
    size = F.length(text)
    n_words = F.greatest(F.size("raw_words"), F.lit(1))

    def share(kept: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kept}]+", "")) / F.greatest(size, F.lit(1))

    grades = F.array(
        _grade("capitals", share(r"\p{Lu}"), 10),
        _grade("symbols", share(r"#$%&*!|<>{}=_~^@\\+"), 20),
        _grade("digits", share(r"0-9"), 10),
        _grade("distinct", F.size("words") / n_words, 10),
        _grade("length", F.log2(size + F.lit(1.0)), 1),
        _grade("word length", F.log2(size / n_words + F.lit(1.0)), 2),
    )
    return counted.withColumn("grades", grades).drop("raw_words")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> PipelineModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 0 or 1) to score the texts of ``docs``.

    At most about ``sample_rows`` labelled documents are used, chosen by a hash of their id.
    """
    train = features(labelled_sample(docs, labels, sample_rows), "text")
    stages = [
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES, binary=True),
        Normalizer(inputCol="word_counts", outputCol="word_vector"),
        HashingTF(inputCol="grades", outputCol="grade_vector", numFeatures=GRADE_FEATURES, binary=True),
        VectorAssembler(inputCols=["word_vector", "grade_vector"], outputCol="features"),
        FMClassifier(
            labelCol="label", factorSize=4, maxIter=60, stepSize=0.1, regParam=0.01, initStd=0.01, seed=seed,
        ),
    ]
    return Pipeline(stages=stages).fit(train.select("words", "grades", "label"))


def with_quality(docs: DataFrame, model: PipelineModel, text_col: str = "text") -> DataFrame:
    """Put each row into a column ``row`` and add its ``score``, from 0 to 1, higher for better texts.

    Null and empty texts are scored like any other, as texts without words.
    """
    packed = docs.select(F.struct("*").alias("row"), docs[text_col].alias("text"))
    return model.transform(features(packed, "text")).select("row", vector_to_array("probability")[1].alias("score"))


def score_quality(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``."""
    scored = with_quality(docs.select(id_col, text_col), model, text_col)
    return scored.select(F.col("row")[id_col].alias(id_col), "score")
