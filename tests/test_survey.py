"""Survey jobs against reference SQL over the landed tables."""

from __future__ import annotations

import pytest

from tally.plans import survey as jobs
from tally.plans import survey_sql as sql
from tests.compare import assert_same, rows
from tests.conftest import tables

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_labels_and_hours(spark, scale):
    d = tables(scale)
    assert_same(jobs.label_working(spark, d), d, sql.LABEL_WORKING)
    assert_same(jobs.label_sex(spark, d), d, sql.LABEL_SEX)
    assert_same(jobs.label_age(spark, d), d, sql.LABEL_AGE)
    assert_same(jobs.family_hours(spark, d), d, sql.FAMILY_HOURS)


@pytest.mark.parametrize("scale", SCALES)
def test_summary_forms(spark, scale):
    d = tables(scale)
    assert_same(jobs.activity_summary(spark, d), d, sql.ACTIVITY_SUMMARY)
    assert_same(jobs.activity_summary_typed(spark, d), d, sql.ACTIVITY_SUMMARY)
    got = assert_same(jobs.sort_by_keys(spark, d), d, sql.ACTIVITY_SUMMARY)
    keys = [r[:3] for r in got]
    assert keys == sorted(keys)
    assert_same(jobs.preview_rows(spark, d), d, sql.PREVIEW_ROWS, ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_grouped_means_three_ways(spark, out_dir, scale):
    d = tables(scale)
    want = assert_same(jobs.grouped_means(spark, d), d, sql.GROUPED_MEANS, ordered=True)
    assert len(want) <= 12
    assert rows(jobs.grouped_means_sql(spark, d)) == want
    assert rows(jobs.grouped_means_typed(spark, d)) == want
    assert rows(jobs.activity_report_from_table(spark, d, out_dir)) == want


@pytest.mark.parametrize("scale", SCALES)
def test_other_reports(spark, scale):
    d = tables(scale)
    assert_same(jobs.grouped_means_rollup(spark, d), d, sql.GROUPED_MEANS_ROLLUP)
    assert_same(jobs.group_sizes(spark, d), d, sql.GROUP_SIZES)
    assert_same(jobs.weighted_means(spark, d), d, sql.WEIGHTED_MEANS, ordered=True)
    assert_same(jobs.family_hours_by_diary_day(spark, d), d, sql.FAMILY_HOURS_BY_DIARY_DAY)
    assert_same(jobs.major_category_hours(spark, d), d, sql.MAJOR_CATEGORY_HOURS)
    assert_same(jobs.activity_participation(spark, d), d, sql.ACTIVITY_PARTICIPATION)
    assert_same(jobs.respondent_duplicate_ids(spark, d), d, sql.RESPONDENT_DUPLICATE_IDS)


@pytest.mark.parametrize("scale", SCALES)
def test_field_arrays(spark, scale):
    d = tables(scale)
    assert_same(jobs.labor_force_filter(spark, d), d, sql.LABOR_FORCE_FILTER)
    assert_same(jobs.column_families(spark, d), d, sql.COLUMN_FAMILIES_OTHER)


@pytest.mark.parametrize("scale", SCALES)
def test_line_ingestion(spark, out_dir, scale):
    d = tables(scale)
    assert_same(jobs.respondent_line_quarantine(spark, d, out_dir), d, sql.RESPONDENT_QUARANTINE)
    assert_same(jobs.respondent_load(spark, d, out_dir), d, sql.RESPONDENT_LOAD)
    assert_same(jobs.survey_file_audit(spark, d), d, sql.SURVEY_FILE_AUDIT)
    assert_same(jobs.activity_report(spark, d, out_dir), d, sql.ACTIVITY_REPORT_FROM_LINES, ordered=True)


def test_strict_readers_fail_on_bad_lines(spark):
    d = tables("sf0.01")
    with pytest.raises(Exception, match="non-numeric value in column|field count"):
        jobs.csv_wide_scan(spark, d).collect()
    with pytest.raises(Exception, match="non-numeric value in column"):
        jobs.cast_measures(spark, d).collect()
