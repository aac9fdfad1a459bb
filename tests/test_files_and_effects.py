"""Jobs that read a folder of files, the current respondents and the least-squares effects."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.functions import survey as sv
from tally.operators import activity as act
from tally.operators import audit, models
from tally.plans import articles as text_jobs
from tally.plans import survey as jobs
from tally.plans import survey_sql as sql
from tests.compare import assert_same, rows
from tests.conftest import tables


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="tally-files-")
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(body)
    return folder


def test_report_from_csv_files_with_different_columns(spark):
    """Made up for the test: one file has an activity more, a repeated header and a bad line."""
    head = "tucaseid,telfs,tesex,teage,t010101,t050101,t020101"
    folder = _folder({
        "a.csv": f"{head}\n1,1,1,30,600,60,60\n",
        "b.csv": f"{head},t020102\n2,1,1,30,600,60,60,480\n\n{head},t020102\n3,1,1,30,x,60,60,480\n",
    })
    out = tempfile.mkdtemp(prefix="tally-out-")
    report = jobs.activity_report_from_files(spark, folder, out)
    assert rows(report) == [("working", "male", "active", 10.0, 1.0, 5.0)]
    bad = spark.read.parquet(f"{out}/activity_report_from_files-*/quarantine").collect()
    assert [(os.path.basename(r["file_name"]), r["reason"]) for r in bad] == [("b.csv", "not_a_number")]


def test_ranking_from_text_files_counts_equal_lines(spark):
    line = "<entry><title>A</title><text>Java and C++</text></entry>;"
    folder = _folder({"one.dat": f"{line}\n{line}\n", "two.dat": f"{line.replace('C++', 'x')}\nbroken\n"})
    terms = spark.createDataFrame([("Java",), ("C++",), ("Perl",)], "term string")
    assert rows(text_jobs.term_report_from_files(spark, folder, terms)) == [("Java", 3), ("C++", 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_respondents_match_reference(spark, scale):
    assert_same(jobs.respondent_latest(spark, tables(scale)), tables(scale), sql.RESPONDENT_LATEST)


def test_effects_match_a_fit_over_all_rows(spark):
    respondents = spark.read.parquet(os.path.join(tables("sf0.01"), "respondents.parquet"))
    got = {(r["family"], r["effect"]): r for r in models.family_hours_effects(respondents).collect()}
    summary = act.activity_summary(respondents).collect()
    for family in sv.FAMILIES:
        known = [r for r in summary if r[family] is not None]
        x = np.array([[1, r["working"] == "working", r["sex"] == "male", r["age"] == "young", r["age"] == "elder"]
                      for r in known], dtype=float)
        y = np.array([r[family] for r in known])
        fitted = np.linalg.lstsq(x, y, rcond=None)[0]
        spread = ((y - x @ fitted) ** 2).sum() / (len(y) - 5)
        errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * spread)
        for i, effect in enumerate(("constant", *models.EFFECTS)):
            row = got[family, effect]
            assert row["n_rows"] == len(y)
            assert row["coefficient"] == pytest.approx(fitted[i]) and row["std_error"] == pytest.approx(errors[i])
    few = {r["coefficient"] for r in models.family_hours_effects(respondents.limit(2)).collect()}
    assert few == {None} and models.family_hours_effects(respondents.where("false")).count() == 15


def test_a_hot_copy_group_is_split_in_the_join(spark):
    articles = spark.range(60_000).select(
        F.col("id").alias("line_id"), F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("title"),
        F.lit("text").alias("text"),
    )
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key) for key in lowered}
    for key, value in lowered.items():
        spark.conf.set(key, value)
    try:
        members = audit.duplicate_article_members(articles)
        assert len(members.collect()) == 30_000
        assert "skew=true" in members._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
