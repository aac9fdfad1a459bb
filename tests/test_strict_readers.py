"""Strict CSV readers on landed lines cleaned by the test, against the load SQL."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tally.plans import survey as jobs
from tally.plans import survey_sql as sql
from tests.compare import assert_same
from tests.conftest import tables


def _cleaned(scale: str, drop: str, repeated_headers: bool = False) -> str:
    """A copy of the landed tables whose respondent lines omit the quarantined ``drop`` reasons."""
    headers = "" if repeated_headers else "OR kind = 'header_copy'"
    src = tables(scale)
    out = tempfile.mkdtemp(prefix="tally-clean-")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW respondent_lines AS SELECT * FROM read_parquet('{src}/respondent_lines.parquet')")
    bad = sql.RESPONDENT_QUARANTINE.replace(
        "SELECT file_name, line_no, value, reason FROM v WHERE reason IS NOT NULL",
        f"SELECT file_name, line_no FROM v WHERE reason IN ({drop}) {headers}",
    )
    con.execute(f"""
        COPY (SELECT * FROM respondent_lines
              WHERE (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({bad})))
        TO '{out}/respondent_lines.parquet' (FORMAT parquet)""")
    return out


def _load_without_position(query: str) -> str:
    return f"SELECT respondent_id, fields FROM ({query})"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_scan_reads_clean_files(spark, scale):
    d = _cleaned(scale, "'field_count', 'empty_measure', 'not_a_number'")
    assert_same(jobs.csv_wide_scan(spark, d), d, _load_without_position(sql.RESPONDENT_LOAD))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cast_measures_skips_short_lines_and_types_the_rest(spark, scale):
    d = _cleaned(scale, "'empty_measure', 'not_a_number'", repeated_headers=True)
    assert_same(jobs.cast_measures(spark, d), d, _load_without_position(sql.RESPONDENT_LOAD))


def test_cast_measures_names_the_bad_column(spark):
    with pytest.raises(Exception, match=r"in column t\d{6}|in column t[a-z]+"):
        jobs.cast_measures(spark, tables("sf0.01")).collect()
