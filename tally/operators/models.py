"""Models over the wide respondent table, trained and scored with Spark ML.

Training runs as distributed Spark ML jobs (tree aggregates of gradients, k-means||
initialisation), so nothing but model coefficients reaches the driver.  Rows are
split into training and held-out sets by a hash of ``respondent_id``, so every
version of one respondent falls on the same side and the held-out score is honest.
A missing minute value is read as no time spent when building features.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import survey as sv
from tally.operators import activity as act

HELD_OUT_SHARE = 0.2


def held_out(respondent_id: F.Column, share: float = HELD_OUT_SHARE, seed: int = 7) -> F.Column:
    """True for the respondents kept aside for scoring (a stable hash split)."""
    unit = F.xxhash64(F.lit(seed), respondent_id).bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))
    return unit < F.lit(share)


def _features(columns: list[str], output: str = "raw") -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="keep")


def _minutes(respondents: DataFrame, columns: list[str]) -> DataFrame:
    return respondents.na.fill(0.0, subset=columns)


def non_work_columns(columns: list[str]) -> list[str]:
    return [c for c in sv.activity_columns(columns) if sv.family_of(c) != "work"]


def category_hours(respondents: DataFrame, columns: list[str]) -> tuple[DataFrame, list[str]]:
    """Add one feature per two-digit major category: its hours over the given columns."""
    majors: dict[str, list[str]] = {}
    for name in columns:
        majors.setdefault(name[1:3], []).append(name)
    feats = [f"hours_{m}" for m in majors]
    filled = _minutes(respondents, columns)
    return filled.select("*", *[sv.hours(cols).alias(f"hours_{m}") for m, cols in majors.items()]), feats


def _classifier(features: list[str], label: str) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc"),
        _features(features),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.0),
    ])


def _scored(model, test: DataFrame, label: str) -> DataFrame:
    labels = model.stages[0].labels
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), (F.col("prediction") + 1).cast("int"))
    probs = vector_to_array("probability")
    return model.transform(test).select(
        "respondent_id", F.col(label).alias("actual"), predicted.alias("predicted"),
        F.array_max(probs).alias("confidence"),
    )


def working_status_classifier(respondents: DataFrame) -> DataFrame:
    """Predict working status from the minutes spent on non-work activities.

    The features are the hours per major category of every non-work activity column.

    Trains a logistic regression on the training respondents of the labor-force rows
    and returns one row per held-out row: ``respondent_id, actual, predicted,
    confidence``.
    """
    rows, features = category_hours(act.labor_force(respondents), non_work_columns(respondents.columns))
    rows = rows.withColumn("working", sv.working_label(F.col("telfs")))
    test_flag = held_out(F.col("respondent_id"))
    model = _classifier(features, "working").fit(rows.where(~test_flag))
    return _scored(model, rows.where(test_flag), "working")


def age_group_classifier(respondents: DataFrame) -> DataFrame:
    """Predict the young, active or elder label from a respondent's activity minutes.

    A multinomial logistic regression over the hours per major activity category; returns one row
    per held-out row: ``respondent_id, actual, predicted, confidence``.
    """
    rows, features = category_hours(respondents, sv.activity_columns(respondents.columns))
    rows = rows.withColumn("age", sv.age_label(F.col("teage")))
    test_flag = held_out(F.col("respondent_id"))
    model = _classifier(features, "age").fit(rows.where(~test_flag))
    return _scored(model, rows.where(test_flag), "age")


def respondent_profile_clusters(respondents: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster respondent rows by their daily hours in the three activity families.

    K-means over standardized ``(primaryNeeds, work, other)`` hours.  Rows whose
    hours are incomplete (a null minute value) cannot be placed and get a null
    cluster instead of being dropped.
    """
    hours = act.family_hours(respondents)
    complete = F.col("primaryNeeds").isNotNull() & F.col("work").isNotNull() & F.col("other").isNotNull()
    pipeline = Pipeline(stages=[
        _features(list(sv.FAMILIES)),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(hours.where(complete))
    placed = model.transform(hours)
    return placed.select(
        "respondent_id", *sv.FAMILIES, F.when(complete, F.col("cluster").cast("int")).alias("cluster")
    )


EFFECTS = ("working", "male", "young", "elder")
EFFECTS_SCHEMA = "family string, effect string, coefficient double, std_error double, n_rows bigint"


def _least_squares(cells: list, family: str) -> list[tuple]:
    """Fit one family's hours from the size, mean and variance of each combination of indicators."""
    cells = [c for c in cells if c[f"{family}_n"]]
    n = sum(c[f"{family}_n"] for c in cells)
    names = ("constant", *EFFECTS)
    design = np.array([[1.0, *(float(c[e]) for e in EFFECTS)] for c in cells]).reshape(-1, len(names))
    if not cells or np.linalg.matrix_rank(design) < len(names):
        return [(family, name, None, None, n) for name in names]
    size, mean, variance = (
        np.array([float(c[f"{family}_{stat}"]) for c in cells]) for stat in ("n", "mean", "variance")
    )
    inverse = np.linalg.inv(design.T @ (design * size[:, None]))
    fitted = inverse @ (design.T @ (size * mean))
    free = n - len(names)
    errors = [None] * len(names)
    if free:
        squares = float((size * (variance + (mean - design @ fitted) ** 2)).sum())
        errors = [float(e) for e in np.sqrt(np.diag(inverse) * squares / free)]
    return [(family, name, float(b), e, n) for name, b, e in zip(names, fitted, errors)]


def family_hours_effects(respondents: DataFrame) -> DataFrame:
    """Effect of working status, sex and age on daily family hours, each with the others fixed.

    Ordinary least squares of each family's hours on four indicators: working, male, young
    and elder, against people of active age.  Spark reduces the labor-force rows to the
    count, mean and variance of each combination of indicators.  Those dozen rows hold all
    that the fit needs, so it is exact however many respondents there are.  Coefficients are
    null where the data don't determine all of them; standard errors also where no row is spare.
    """
    telfs, teage = F.col("telfs"), F.col("teage")
    young = F.coalesce((teage >= 15) & (teage <= 22), F.lit(False))
    active = F.coalesce((teage >= 23) & (teage <= 55), F.lit(False))
    rows = act.labor_force(respondents).select(
        ((telfs >= 1) & (telfs < 3)).alias("working"), F.coalesce(F.col("tesex") == 1, F.lit(False)).alias("male"),
        young.alias("young"), (~young & ~active).alias("elder"), *act.family_hours_columns(respondents.columns),
    )
    stats = []
    for family in sv.FAMILIES:
        known = F.when(~F.isnan(family), F.col(family))
        stats += [F.count(known).alias(f"{family}_n"), F.avg(known).alias(f"{family}_mean"),
                  F.var_pop(known).alias(f"{family}_variance")]
    cells = rows.groupBy(*EFFECTS).agg(*stats).collect()
    effects = [row for family in sv.FAMILIES for row in _least_squares(cells, family)]
    return respondents.sparkSession.createDataFrame(effects, EFFECTS_SCHEMA)
