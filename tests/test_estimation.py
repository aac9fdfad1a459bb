"""Errors, weights, patterns and histories of the survey: reference SQL and small cases worked out by hand.

The rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.operators import estimation, patterns
from tally.plans import survey as jobs
from tally.plans import survey_sql as sql
from tests.compare import assert_same, rows
from tests.conftest import tables

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_errors_and_history_equal_reference_sql(spark, out_dir, scale):
    d = tables(scale)
    assert assert_same(jobs.grouped_means_errors(spark, d), d, sql.GROUPED_MEANS_ERRORS)
    assert assert_same(jobs.respondent_as_of(spark, d, out_dir), d, sql.RESPONDENT_HISTORY)


@pytest.mark.parametrize("scale", SCALES)
def test_changes_and_implausible_diaries_equal_reference_sql(spark, scale):
    d = tables(scale)
    assert assert_same(jobs.survey_wave_changes(spark, d), d, sql.SURVEY_WAVE_CHANGES)
    assert_same(jobs.implausible_diaries(spark, d), d, sql.IMPLAUSIBLE_DIARIES)


COLUMNS = "respondent_id string, tufinlwgt double, telfs double, tesex double, teage double, t010101 double, t050101 double, t020101 double"


def test_errors_agree_with_drawing_respondents_again(spark):
    """The error of a mean is about how much it varies when respondents are drawn anew."""
    rng = np.random.default_rng(3)
    people = [(f"p{i}", float(rng.uniform(1, 5)), 5 * float(rng.normal()), int(rng.integers(1, 4))) for i in range(400)]
    data = [
        (name, weight, 1.0, 1.0, 30.0, 60 * (8 + own + float(rng.normal())), 60.0, None)
        for name, weight, own, n in people for _ in range(n)
    ]
    got = {row.family: row for row in estimation.mean_errors(spark.createDataFrame(data, COLUMNS)).collect()}
    assert set(got) == {"primaryNeeds", "work"}
    assert (got["work"].mean_hours, got["work"].std_error, got["work"].n_respondents) == (1.0, 0.0, 400)
    sums = {name: np.zeros(2) for name, *_ in people}
    for name, weight, _, _, _, minutes, *_ in data:
        sums[name] += weight, weight * minutes / 60
    sums = np.array(list(sums.values()))
    drawn = sums[rng.integers(0, 400, (4000, 400))].sum(axis=1)
    assert got["primaryNeeds"].std_error == pytest.approx((drawn[:, 1] / drawn[:, 0]).std(), rel=0.06)


def test_changes_between_samples(spark):
    """Columns may differ between the landed tables, and a group may be missing on one side."""
    def person(name, age, minutes):
        return name, 1.0, 1.0, 1.0, age, minutes, 60.0, None

    before = spark.createDataFrame([person("a", 30.0, 60.0), person("b", 30.0, 180.0), person("c", 70.0, 60.0)], COLUMNS)
    after = spark.createDataFrame([person("a", 30.0, 240.0), person("d", 30.0, 240.0)], COLUMNS)
    more = spark.createDataFrame([person("e", 18.0, 30.0)], COLUMNS).withColumnRenamed("t010101", "t010102")
    got = estimation.wave_changes(before, [after, more]).where("family = 'primaryNeeds'").orderBy("age").collect()
    # The two people before are one hour from their mean each: sqrt(2 / 1 * (1 + 1)) / 2 = 1.
    assert [tuple(r)[2:] for r in got] == [
        ("active", "primaryNeeds", 2, 2, 2.0, 4.0, 2.0, 1.0), ("elder", "primaryNeeds", 1, 0, 1.0, None, None, None),
        ("young", "primaryNeeds", 0, 1, None, 0.5, None, None),
    ]
    alone = estimation.wave_changes(before, []).collect()
    assert len(alone) == 4 and all(r.n_after == 0 and r.change is None for r in alone)


def test_error_of_one_respondent_is_unknown(spark):
    row = ("a", 2.0, 1.0, 1.0, 30.0, 60.0, 0.0, 0.0)
    unusable = [("b", w, *row[2:]) for w in (None, 0.0, -1.0, float("nan"), float("inf"))]
    got = estimation.mean_errors(spark.createDataFrame([row, row, *unusable], COLUMNS)).collect()
    assert [(r.n_respondents, r.std_error) for r in got] == [(1, None)] * 3


@pytest.mark.parametrize("scale", SCALES)
def test_calibrated_weights_meet_their_totals(spark, scale):
    got = jobs.calibrated_weights(spark, tables(scale)).toPandas()
    people = spark.read.parquet(f"{tables(scale)}/respondents.parquet")
    usable = people.where("tufinlwgt > 0 and tufinlwgt < double('infinity') and tudiaryday in (1, 2, 3, 4, 5, 6, 7)")
    assert len(got) == usable.count() and (got.weight > 0).all()
    by_day = got.groupby(["sex", "age", "tudiaryday"]).weight.sum()
    before = got.groupby(["sex", "age"]).tufinlwgt.sum() / got.groupby(["sex", "age"]).tudiaryday.nunique()
    assert all(total == pytest.approx(before[key[:2]], rel=1e-6) for key, total in by_day.items())
    assert np.allclose(got.groupby("working").weight.sum(), got.groupby("working").tufinlwgt.sum())
    # Within all labels the factor is the same, and it is one factor per cell times one per working status.
    factor = np.log(got.weight / got.tufinlwgt).groupby([got.sex, got.age, got.tudiaryday, got.working])
    assert (factor.max() - factor.min()).max() < 1e-9
    gaps = factor.mean().unstack("working").dropna()
    assert np.ptp(gaps["working"] - gaps["not working"]) < 1e-6


def test_weights_that_cannot_exist_are_an_error(monkeypatch):
    # Those who work answered on the first day only, yet the second day is to weigh more.
    monkeypatch.setattr(estimation, "ROUNDS", 1000)
    with pytest.raises(ValueError, match="no weights"):
        estimation.fit_margins(np.array([[5.0, 1.0], [0.0, 2.0]]), np.array([4.0, 4.0]), np.array([5.0, 3.0]))


def test_patterns_equal_counting_every_set(spark):
    rng = np.random.default_rng(5)
    names = [f"t0{i}0101" for i in range(1, 8)]
    values = np.where(rng.random((200, 7)) < np.linspace(0.2, 0.9, 7), 10.0, 0.0)
    table = [[None if x == 10.0 and rng.random() < 0.05 else float(x) for x in row] for row in values] + [[float("nan")] * 7] * 10
    got = {tuple(r.activities): (r.n_rows, r.lift) for r in patterns.activity_patterns(
        spark.createDataFrame(table, ", ".join(f"{name} double" for name in names)).select(*names[::-1], F.lit("x").alias("id"))
    ).collect()}
    done = np.array([[x is not None and x > 0 for x in row] for row in table])
    want = {}
    for size in range(2, 8):
        for chosen in combinations(range(7), size):
            together = int(done[:, chosen].all(axis=1).sum())
            if together >= 21:
                lift = together / 210 / prod(done[:, i].mean() for i in chosen)
                want[tuple(names[i] for i in chosen)] = together, pytest.approx(lift)
    assert got == want and any(len(s) > 3 for s in want)
