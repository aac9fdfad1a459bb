"""Operators on small inputs built here, with whole expected results.

All rows below are made up for the tests: short invented articles, dump lines,
survey rows and broken CSV lines.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tally.operators import mentions as ops
from tally.sources import dump
from tests.compare import rows

# Notices on a village board.
NOTICES = [
    ("Harbour", "fog at dawn and fog at dusk"),
    ("Harbour", "tide table for the north pier"),
    ("Bakery", "fresh Rye bread unless the fog keeps us home"),
    ("", "tide tide tide"),
    ("Chess club", "the pawn; the knight and one more pawn"),
    ("Empty", ""),
]
WANTED = ["storm", "pier", "pawn", "tide", "fog", "Rye"]


def _notices(spark):
    return spark.createDataFrame([(i, *notice) for i, notice in enumerate(NOTICES, 1)], "line_id bigint, title string, text string")


def _terms(spark, terms):
    return spark.createDataFrame([(t,) for t in terms], "term string")


def test_rankings_order_ties_by_term_and_keep_or_drop_zeros(spark):
    notices, terms = _notices(spark), _terms(spark, WANTED)
    mentioned = [("fog", 2), ("tide", 2), ("Rye", 1), ("pawn", 1), ("pier", 1)]
    assert rows(ops.rank_terms_dense(notices, terms)) == [*mentioned, ("storm", 0)]
    assert rows(ops.rank_terms_by_sum(notices, terms)) == mentioned
    assert [rows(ops.term_doc_count(notices, term)) for term in ("fog", "the", "storm")] == [[(2,)], [(3,)], [(0,)]]


def test_index_lists_the_notices_of_each_term(spark):
    index = ops.inverted_index(_notices(spark), _terms(spark, WANTED))
    lists = {row.term: [posting.line_id for posting in row.postings] for row in index.collect()}
    assert lists == {"fog": [1, 3], "tide": [2, 4], "pier": [2], "Rye": [3], "pawn": [5]}
    assert rows(ops.rank_terms_from_index(index)) == [("fog", 2), ("tide", 2), ("Rye", 1), ("pawn", 1), ("pier", 1)]


TOKEN_TEXTS = ["Java Java Java", " a  Java ", "JavaScript", "java", "Java, then", "a\nJava", "a\tJava",
               "C# and C++", "CCC", "", None]


def test_tokens_are_space_separated_and_exact(spark):
    arts = spark.createDataFrame([(i, "t", x) for i, x in enumerate(TOKEN_TEXTS)], "line_id bigint, title string, text string")
    terms = _terms(spark, ["Java", "C++", "Perl"])
    assert rows(ops.rank_terms_dense(arts, terms)) == [("Java", 2), ("C++", 1), ("Perl", 0)]
    assert rows(ops.rank_terms_by_sum(arts, terms)) == [("Java", 2), ("C++", 1)]
    flags = {r["line_id"]: r["mentioned"] for r in ops.mentions_term(arts, "Java").collect()}
    assert [flags[i] for i in range(len(TOKEN_TEXTS))] == [True, True] + [False] * 9
    empty = arts.where(F.lit(False))
    assert rows(ops.rank_terms_dense(empty, terms)) == [("C++", 0), ("Java", 0), ("Perl", 0)]
    assert rows(ops.rank_terms_by_sum(empty, terms)) == []


def test_copies_count_once_per_line_id_but_other_ids_count(spark):
    arts = spark.createDataFrame(
        [(1, "t", "Java"), (1, "t", "Java"), (2, "t", "Java")], "line_id bigint, title string, text string"
    )
    assert rows(ops.rank_terms_by_sum(arts, _terms(spark, ["Java"]))) == [("Java", 2)]


DUMP_LINES = [
    ("<entry><title>A</title><text>Java rocks</text></entry>;", ("A", "Java rocks")),
    ("<entry><title></title><text></text></entry>;", ("", "")),
    ("<entry><title>B</title><text>x</title><text>y</text></entry>;", ("B", "x</title><text>y")),
    ("<entry><title>É</title><text>a &amp; b</text></entry>;", ("É", "a &amp; b")),
    ("<entry><title>no delimiter here</text></entry>;", "no_delimiter"),
    ("<t>A</title><text>delimiter too early</text></entry>;", "delimiter_too_early"),
    ("<entry><title>A</title><text>cut", "too_short"),
]


def _dump(spark, lines):
    data = [(i, "f.dat", i, None, None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(
        data, "line_id bigint, dump_file string, line_no bigint, written_at timestamp, arrived_at timestamp, value string"
    )


def test_dump_lines_parse_and_quarantine(spark):
    lines = _dump(spark, [v for v, _ in DUMP_LINES])
    parsed = {r["line_id"]: (r["title"], r["text"]) for r in dump.articles(lines).collect()}
    reasons = {r["line_id"]: r["reason"] for r in dump.quarantine(lines).collect()}
    for i, (_, want) in enumerate(DUMP_LINES):
        assert (parsed.get(i) if isinstance(want, tuple) else reasons.get(i)) == want


def test_strict_articles_fail_on_a_bad_line(spark):
    good = _dump(spark, [v for v, w in DUMP_LINES if isinstance(w, tuple)])
    assert len(dump.strict_articles(good).collect()) == 4
    with pytest.raises(Exception, match="does not fit the dump layout"):
        dump.strict_articles(_dump(spark, [v for v, _ in DUMP_LINES])).collect()


SURVEY_CSV = """respondent_id,telfs,tesex,teage,t010101,t110101,t180101,t050101,t180501,t020101,t180201,t500101
001,1,1,15,480,60,0,240,30,120,30,10
002,2,1,22,540,30,30,120,0,60,0,0
003,1,2,23,420,60,0,480,60,90,30,0
004,2,2,55,450,30,0,420,30,150,0,5
005,3,1,56,600,90,0,0,0,300,60,0
006,4,2,14,510,60,30,0,0,15,0,0
007,5,1,30,600,60,0,0,0,200,0,0
"""

SURVEY_REPORT = [
    ("not working", "female", "elder", 10.0, 0.0, 0.3),
    ("not working", "male", "elder", 11.5, 0.0, 6.0),
    ("working", "female", "active", 8.0, 8.3, 2.3),
    ("working", "male", "young", 9.5, 3.3, 1.8),
]


def _csv_folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="tally-csv-")
    for name, body in files.items():
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(body)
    return folder


def test_family_prefixes_and_wide_sums(spark):
    from tally.functions import survey as sv

    names = ["t010101", "t180101", "t180301", "t050101", "t180501", "t180201", "t020101", "t500101", "teage"]
    grouped = sv.classify_columns(names)
    assert grouped == {
        "primaryNeeds": ["t010101", "t180101", "t180301"],
        "work": ["t050101", "t180501"],
        "other": ["t180201", "t020101"],
    }
    with pytest.raises(ValueError, match="work"):
        sv.classify_columns(["t010101", "t020101"])
    wide_cols = [f"c{i}" for i in range(1500)]
    df = spark.range(3).select(*[F.col("id").cast("double").alias(c) for c in wide_cols])
    assert [r[0] for r in df.select(sv.balanced_sum([F.col(c) for c in wide_cols])).collect()] == [0.0, 1500.0, 3000.0]


def test_label_boundaries(spark):
    df = spark.createDataFrame(
        [(14.0, 1.0, 0.0), (22.5, 2.0, 1.0), (22.0, -1.0, 2.0), (55.0, None, 3.0), (None, float("nan"), None)],
        "teage double, tesex double, telfs double",
    )
    from tally.functions import survey as sv

    got = df.select(
        sv.age_label(F.col("teage")), sv.sex_label(F.col("tesex")), sv.working_label(F.col("telfs")),
        sv.in_labor_force(F.col("telfs")),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("elder", "male", "not working", True),
        ("elder", "female", "working", True),
        ("young", "female", "working", True),
        ("active", "female", "not working", True),
        ("elder", "female", "not working", False),
    ]
