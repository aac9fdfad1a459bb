"""Estimates for the population behind the survey: sampling errors and calibrated weights."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import survey as sv
from tally.operators.activity import KEYS, family_hours_columns, labor_force
from tally.sources.tables import store

WEIGHT = "tufinlwgt"
CELL = ("sex", "age", "tudiaryday")
DIGITS = 6
#: Calibration ends when all totals are met this closely, or fails after so many rounds.
TOLERANCE, ROUNDS = 1e-9, 100_000


def _usable_weight() -> Column:
    """Finite and above zero.  NaN counts as larger than any number, so it fails as well."""
    return (F.col(WEIGHT) > 0) & (F.col(WEIGHT) < float("inf"))


def _labels() -> list[Column]:
    return [
        sv.working_label(F.col("telfs")).alias("working"), sv.sex_label(F.col("tesex")).alias("sex"),
        sv.age_label(F.col("teage")).alias("age"),
    ]


def _known_hours(respondents: DataFrame) -> DataFrame:
    """One row per usable respondent row and family with known hours: id, weight, group, family, hours."""
    kept = labor_force(respondents).where(_usable_weight()).select(
        "respondent_id", F.col(WEIGHT).alias("weight"), *_labels(), *family_hours_columns(respondents.columns)
    )
    hours = kept.unpivot(["respondent_id", "weight", *KEYS], list(sv.FAMILIES), "family", "hours")
    return hours.where(F.col("hours").isNotNull() & ~F.isnan("hours"))


def _estimates(hours: DataFrame) -> DataFrame:
    """Respondents, mean hours and standard error per group and family, unrounded."""
    keys = [*KEYS, "family"]
    per_id = store(
        hours.groupBy(*keys, "respondent_id").agg(
            F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("hours")).alias("weighted"),
        ), "respondent-sums",
    )
    means = per_id.groupBy(*keys).agg(
        F.count("*").alias("n_respondents"), F.sum("weight").alias("total"), F.sum("weighted").alias("weighted")
    ).withColumn("mean_hours", F.col("weighted") / F.col("total")).drop("weighted")
    # One row per group and family: a fixed, small number.
    apart = per_id.join(F.broadcast(means), keys).withColumn("e", F.col("weighted") - F.col("weight") * F.col("mean_hours"))
    squares = apart.groupBy(*keys, "n_respondents", "total", "mean_hours").agg(F.sum(F.col("e") * F.col("e")).alias("q"))
    r = F.col("n_respondents")
    error = F.when(r > 1, F.sqrt(r / (r - 1) * F.col("q")) / F.col("total"))
    return squares.select(*keys, "n_respondents", "mean_hours", error.alias("std_error"))


def mean_errors(respondents: DataFrame) -> DataFrame:
    """Weighted mean daily hours per group and family, with their standard errors.

    Respondents are the sampled units, so all rows of one id vary together.  With ``e`` the
    sum over an id's rows of weight times distance from the mean, ``r`` ids and total weight
    ``W``, the error is ``sqrt(r / (r - 1) * sum(e * e)) / W``: null for a single respondent.

    Kept are rows in or near the labor force with a finite weight above zero, and for each
    family those with known hours.  The sums per id are stored, since the means and the
    distances from them both start there.
    """
    rounded = {name: F.round(name, DIGITS) for name in ("mean_hours", "std_error")}
    return _estimates(_known_hours(respondents)).withColumns(rounded)


def wave_changes(before: DataFrame, after: Iterable[DataFrame]) -> DataFrame:
    """How mean daily hours differ between two samples, with the standard error of each change.

    ``before`` and each table of ``after`` are wide respondent tables; those of ``after`` may
    differ in their activity columns and count as one sample.  Means and their errors are
    those of :func:`mean_errors`.  The samples are taken as independent, so squared errors
    add up.  A group and family that only one sample has keeps its row, without a change.
    """
    hours = _known_hours(before)
    landed = reduce(DataFrame.union, map(_known_hours, after), hours.where("false"))
    keys = [*KEYS, "family"]
    old, new = (
        _estimates(sample).toDF(*keys, f"n_{side}", f"mean_{side}", f"error_{side}")
        for sample, side in ((hours, "before"), (landed, "after"))
    )
    error = F.sqrt(F.col("error_before") * F.col("error_before") + F.col("error_after") * F.col("error_after"))
    return old.join(new, keys, "full").select(
        *keys, *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_before", "n_after")),
        *(F.round(mean, DIGITS).alias(mean) for mean in ("mean_before", "mean_after")),
        F.round(F.col("mean_after") - F.col("mean_before"), DIGITS).alias("change"), F.round(error, DIGITS).alias("std_error"),
    )


def fit_margins(table: np.ndarray, cells: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors for the rows and columns of a table that give it the stated row and column totals.

    Iterative proportional fitting: rows and columns are scaled in turn until both fit.  Where
    no positive factors do it, ``ValueError`` is raised.
    """
    rows_by, columns_by = np.ones(len(table)), np.ones(table.shape[1])
    for _ in range(ROUNDS):
        rows_by = cells / (table @ columns_by)
        columns_by = columns / (rows_by @ table)
        if np.allclose(rows_by * (table @ columns_by), cells, rtol=TOLERANCE, atol=0):
            return rows_by, columns_by
    raise ValueError("no weights give every day of the week its share and keep the working people's")


def calibrated_weights(respondents: DataFrame) -> DataFrame:
    """Survey weights in which all days of the week count equally for each sex and age.

    Each weight is multiplied by a factor of its sex, age and diary day and by one of its
    working status, such that every sex and age keeps its total weight, spread evenly over the
    days that occur in it, and each working status keeps its own total.

    Rows without a finite weight above zero or a whole diary day from 1 to 7 are left out.
    Spark sums up the weights per combination of these labels, of which there are 84 at most;
    only those are fitted, and the factors go back to all rows.
    """
    day = F.col("tudiaryday")
    kept = respondents.where(_usable_weight() & day.isin(*map(float, range(1, 8)))).select(
        "respondent_id", "tudiaryday", *_labels(), WEIGHT
    )
    sums = kept.groupBy(*CELL, "working").agg(F.sum(WEIGHT).alias("total")).collect()
    schema = "sex string, age string, tudiaryday double, working string, factor double"
    factors = []
    if sums:
        cells = sorted({tuple(row[name] for name in CELL) for row in sums})
        statuses = sorted({row.working for row in sums})
        table = np.zeros((len(cells), len(statuses)))
        for row in sums:
            table[cells.index(tuple(row[name] for name in CELL)), statuses.index(row.working)] = row.total
        people = [cell[:2] for cell in cells]
        shares = np.array([sum(table[i].sum() for i, p in enumerate(people) if p == own) / people.count(own) for own in people])
        by_cell, by_status = fit_margins(table, shares, table.sum(axis=0))
        factors = [
            (*cell, status, float(a * b))
            for cell, a in zip(cells, by_cell, strict=True) for status, b in zip(statuses, by_status, strict=True)
        ]
    known = F.broadcast(respondents.sparkSession.createDataFrame(factors, schema))
    return kept.join(known, [*CELL, "working"]).select(
        "respondent_id", "tudiaryday", *KEYS, WEIGHT, (F.col(WEIGHT) * F.col("factor")).alias("weight")
    )
