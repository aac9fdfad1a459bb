"""Streaming jobs: land the tables in pieces, stop and restart, compare with a batch run."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.plans import articles_sql, survey_sql
from tally.streaming import dump_streams, survey_streams
from tally.streaming.dump_streams import StreamFolders
from tests.compare import assert_same, duck
from tests.conftest import tables

SCALE = "odd"


def _land(landing: str, table, name: str, start: int, stop: int, pieces: int, tag: str) -> None:
    """Write rows [start, stop) of an arrival-ordered table as ``pieces`` files, oldest first."""
    step = max(1, (stop - start + pieces - 1) // pieces)
    for i, lo in enumerate(range(start, stop, step)):
        pq.write_table(table.slice(lo, min(step, stop - lo)), os.path.join(landing, f"{name}-{tag}{i:02d}.parquet"))
        time.sleep(0.05)


def _landing(name: str) -> tuple[str, object]:
    landing = tempfile.mkdtemp(prefix="tally-landing-")
    shutil.copy(os.path.join(tables(SCALE), "term_sets.parquet"), landing)
    table = pq.read_table(os.path.join(tables(SCALE), f"{name}.parquet")).sort_by("arrived_at")
    return landing, table


def _folders() -> StreamFolders:
    root = tempfile.mkdtemp(prefix="tally-stream-")
    return StreamFolders(os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def _run_in_two_landings(name: str, job, folders: StreamFolders | None = None, **kwargs):
    """Land 60% of the table, run, land the rest and a re-delivered piece, run again."""
    landing, table = _landing(name)
    cut = int(table.num_rows * 0.6)
    folders = folders or _folders()
    _land(landing, table, name, 0, cut, 3, "a")
    job(landing_dir=landing, folders=folders, **kwargs).collect()
    _land(landing, table, name, cut, table.num_rows, 2, "b")
    _land(landing, table, name, 0, min(40, table.num_rows), 1, "again")
    return job(landing_dir=landing, folders=folders, **kwargs)


def test_article_stream_matches_batch(spark):
    got = _run_in_two_landings("dump_lines", lambda **k: dump_streams.article_load_stream(spark, **k))
    assert_same(got, tables(SCALE), articles_sql.ARTICLE_LOAD)


def test_index_stream_matches_batch(spark):
    got = _run_in_two_landings("dump_lines", lambda **k: dump_streams.inverted_index_stream(spark, **k))
    assert_same(got, tables(SCALE), articles_sql.TERM_MENTIONS.replace("{terms}", "languages"))


def test_ranking_stream_matches_batch(spark):
    folders = _folders()
    got = _run_in_two_landings(
        "dump_lines", lambda **k: dump_streams.term_report_stream(spark, set_name="function_words", **k), folders,
        files_per_batch=2,
    )
    query = articles_sql.RANK_BY_SUM.replace("{terms}", "function_words")
    assert_same(got, tables(SCALE), query, ordered=True)
    written = spark.read.parquet(f"{folders.out}/ranking")
    last = written.where(F.col("batch_id") == written.agg(F.max("batch_id")).first()[0])
    assert last.first()["batch_id"] >= 2
    assert_same(last.drop("batch_id"), tables(SCALE), query)


def test_windowed_counts_match_batch(spark):
    got = _run_in_two_landings(
        "dump_lines", lambda **k: dump_streams.term_counts_windowed(spark, set_name="function_words", **k)
    )
    assert_same(got, tables(SCALE), articles_sql.WINDOWED_COUNTS.replace("{terms}", "function_words"))


def test_landing_bursts_match_batch(spark):
    got = _run_in_two_landings("dump_lines", lambda **k: dump_streams.landing_bursts_stream(spark, **k), files_per_batch=2)
    assert_same(got, tables(SCALE), articles_sql.LANDING_BURSTS)


def test_a_late_line_joins_two_bursts(spark):
    landing, folders = tempfile.mkdtemp(prefix="tally-landing-"), _folders()

    def land(name, minutes):
        start = dt.datetime(2026, 2, 3, tzinfo=dt.timezone.utc)
        rows = {"line_id": [int(m) for m in minutes], "dump_file": ["a"] * len(minutes),
                "arrived_at": [start + dt.timedelta(minutes=m) for m in minutes]}
        pq.write_table(pa.table(rows), os.path.join(landing, f"dump_lines-{name}.parquet"))
        found = dump_streams.landing_bursts_stream(spark, landing, folders=folders).orderBy("burst_start").collect()
        return [(row.n_lines, row.pause_seconds) for row in found]

    assert land("1", [0, 60, 180, 300]) == [(2, None), (1, 7200.0), (1, 7200.0)]
    assert land("2", [0, 120]) == [(4, None), (1, 7200.0)]


def test_respondent_stream_matches_batch(spark):
    folders = _folders()
    got = _run_in_two_landings(
        "respondent_lines", lambda **k: survey_streams.respondent_load_stream(spark, **k), folders
    )
    loaded = {(r[0], r[1]): r for r in assert_same(got, tables(SCALE), survey_sql.RESPONDENT_LOAD)}
    wide = spark.read.parquet(f"{folders.out}/respondents").drop("layout", "batch_id").collect()
    assert len(wide) == len(loaded)
    for row in wide:
        _, _, respondent, fields = loaded[row["file_name"], row["line_no"]]
        assert (respondent, len(fields)) == (row["respondent_id"], len(row) - 3)
        assert all(row[name] == pytest.approx(value) for name, value in fields)


def test_report_stream_matches_batch(spark):
    got = _run_in_two_landings("respondent_lines", lambda **k: survey_streams.activity_report_stream(spark, **k))
    assert_same(got, tables(SCALE), survey_sql.ACTIVITY_REPORT_FROM_LINES, ordered=True)


def test_header_landing_after_its_data_is_held_back(spark):
    """Data lines that land before their file's header are typed once the header lands."""
    landing, table = _landing("respondent_lines")
    first = [i for i, n in enumerate(table.column("line_no").to_pylist()) if n == 1]
    others = [i for i in range(table.num_rows) if i not in set(first)]
    folders = _folders()
    pq.write_table(table.take(others), os.path.join(landing, "respondent_lines-0.parquet"))
    assert survey_streams.respondent_load_stream(spark, landing, folders=folders).count() == 0
    time.sleep(0.05)
    pq.write_table(table.take(first), os.path.join(landing, "respondent_lines-1.parquet"))
    got = survey_streams.respondent_load_stream(spark, landing, folders=folders)
    assert got.count() == len(duck(tables(SCALE), survey_sql.RESPONDENT_LOAD))
