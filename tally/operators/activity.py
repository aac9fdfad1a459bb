"""Time-use survey roll-ups over the wide respondent table.

The wide table has one row per diary day of a respondent: the id, coded
demographics (``telfs`` labor force status, ``tesex``, ``teage``, ``tudiaryday``) and
minutes per activity.  Rows are summarized into three labels and the daily hours
of three activity families, then averaged per label group.

Every report is a single scan and one hash aggregate with map-side partial
aggregation: each task pre-aggregates its rows into at most one row per group, so
a group holding a third of all respondents costs no more shuffle than any other.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions import survey as sv

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in sv.LABEL_COLUMNS]
    + [T.StructField(f, T.DoubleType(), True) for f in sv.FAMILIES]
)
KEYS = list(sv.LABEL_COLUMNS)
# Activity columns aggregated in one pass, few enough for compiled aggregates.
COLUMNS_PER_PASS = 36


def _labels() -> list[Column]:
    return [
        sv.working_label(F.col("telfs")).alias("working"),
        sv.sex_label(F.col("tesex")).alias("sex"),
        sv.age_label(F.col("teage")).alias("age"),
    ]


def family_hours_columns(columns: list[str]) -> list[Column]:
    grouped = sv.classify_columns(columns)
    return [sv.hours(grouped[family]).alias(family) for family in sv.FAMILIES]


def labor_force(respondents: DataFrame) -> DataFrame:
    """Rows of people in or near the labor force (``telfs <= 4``).

    The bare comparison (null and NaN fail it) is what Parquet can push to the scan.
    """
    return respondents.where(F.col("telfs") <= F.lit(4))


def activity_summary(respondents: DataFrame) -> DataFrame:
    """One row per kept respondent row: three labels and three family hours, unrounded."""
    return labor_force(respondents).select(*_labels(), *family_hours_columns(respondents.columns))


def family_hours(respondents: DataFrame) -> DataFrame:
    return respondents.select("respondent_id", *family_hours_columns(respondents.columns))


def label_working(respondents: DataFrame) -> DataFrame:
    return respondents.select("respondent_id", "telfs", sv.working_label(F.col("telfs")).alias("working"))


def label_sex(respondents: DataFrame) -> DataFrame:
    return respondents.select("respondent_id", "tesex", sv.sex_label(F.col("tesex")).alias("sex"))


def label_age(respondents: DataFrame) -> DataFrame:
    return respondents.select("respondent_id", "teage", sv.age_label(F.col("teage")).alias("age"))


def labor_force_filter(respondents: DataFrame) -> DataFrame:
    """Kept rows as ``(respondent_id, fields)`` with every other column in table order."""
    others = [c for c in respondents.columns if c != "respondent_id"]
    return labor_force(respondents).select("respondent_id", sv.fields_array(others).alias("fields"))


def column_families(respondents: DataFrame, family: str = "other") -> DataFrame:
    """One family's minute columns per row as ``(respondent_id, fields)``, in table order."""
    if family not in sv.FAMILY_PREFIXES:
        raise ValueError(f"unknown family {family!r}; use one of {', '.join(sv.FAMILIES)}")
    names = sv.classify_columns(respondents.columns)[family]
    return respondents.select("respondent_id", sv.fields_array(names).alias("fields"))


def summary_typed(summary: DataFrame) -> DataFrame:
    """Bind a summary to the record type by column name; a missing field is an error."""
    missing = [f.name for f in SUMMARY_SCHEMA.fields if f.name not in summary.columns]
    if missing:
        raise ValueError(f"the summary lacks the field(s) {', '.join(missing)}")
    return summary.to(SUMMARY_SCHEMA)


def _rounded_means() -> list[Column]:
    return [F.round(F.avg(f), 1).alias(f) for f in sv.FAMILIES]


def grouped_means(summary: DataFrame) -> DataFrame:
    """Mean daily hours per family for each (working, sex, age), rounded to one decimal."""
    return summary.groupBy(*KEYS).agg(*_rounded_means()).orderBy(*KEYS)


# The same report in SQL over a summary bound as ``summed``.
GROUPED_MEANS_SQL = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {summed}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def grouped_means_sql(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The grouped means written as SQL, with the summary passed as a bound relation."""
    return spark.sql(GROUPED_MEANS_SQL, summed=summary)


def grouped_means_sql_view(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """The grouped means as SQL over a temporary view of the summary, which has a name of its own and goes again."""
    view = f"summed_{uuid.uuid4().hex}"
    summary.createTempView(view)
    try:
        return spark.sql(GROUPED_MEANS_SQL.replace("{summed}", "IDENTIFIER(:view)"), args={"view": view})
    finally:
        spark.catalog.dropTempView(view)


def grouped_means_typed(summary: DataFrame) -> DataFrame:
    """The grouped means with a composite key; the record type goes in and comes out."""
    typed = summary_typed(summary)
    key = F.struct(*KEYS).alias("key")
    grouped = typed.groupBy(key).agg(*_rounded_means())
    return summary_typed(grouped.select("key.*", *sv.FAMILIES)).orderBy(*KEYS)


def sort_by_keys(summary: DataFrame) -> DataFrame:
    """Global sort on the three labels (binary order: active < elder < young)."""
    return summary.orderBy(*KEYS)


def preview_rows(summary: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows after sorting on every column, nulls first (a top-k)."""
    return summary.orderBy(*[F.col(c).asc_nulls_first() for c in summary.columns]).limit(n)


def grouped_means_rollup(summary: DataFrame) -> DataFrame:
    """Means with subtotals per (working, sex), per working status and overall."""
    return summary.rollup(*KEYS).agg(F.count("*").alias("n_rows"), *_rounded_means())


def weighted_means(respondents: DataFrame, weight: str = "tufinlwgt") -> DataFrame:
    """Population estimates: mean daily family hours per group, weighted by the survey weight.

    Each family's mean is ``sum(w * hours) / sum(w)`` over the group's rows whose hours
    and weight are both present, rounded half up to one decimal; ``n_rows`` counts the
    kept rows and ``weight`` sums their weights.
    """
    kept = labor_force(respondents).select(
        *_labels(), F.col(weight).alias("_w"), *family_hours_columns(respondents.columns)
    )
    aggs = [F.count("*").alias("n_rows"), F.sum("_w").alias("weight")]
    for family in sv.FAMILIES:
        usable = F.col(family).isNotNull() & F.col("_w").isNotNull()
        num = F.sum(F.when(usable, F.col(family) * F.col("_w")))
        den = F.sum(F.when(usable, F.col("_w")))
        aggs.append(F.round(F.when(den != 0, num / den), 1).alias(family))
    return kept.groupBy(*KEYS).agg(*aggs).orderBy(*KEYS)


def group_sizes(respondents: DataFrame) -> DataFrame:
    """Rows and distinct respondents behind each report cell."""
    kept = labor_force(respondents).select(*_labels(), "respondent_id")
    return kept.groupBy(*KEYS).agg(
        F.count("*").alias("n_rows"), F.countDistinct("respondent_id").alias("n_respondents")
    )


def family_hours_by_diary_day(respondents: DataFrame) -> DataFrame:
    """Rows and rounded mean family hours per diary weekday and working status."""
    kept = labor_force(respondents).select(
        "tudiaryday", sv.working_label(F.col("telfs")).alias("working"), *family_hours_columns(respondents.columns)
    )
    return kept.groupBy("tudiaryday", "working").agg(F.count("*").alias("n_rows"), *_rounded_means())


def family_hours_quantiles_approx(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of each family's hours per label group."""
    aggs = []
    for family in sv.FAMILIES:
        q = F.percentile_approx(family, [0.5, 0.9], accuracy)
        aggs += [q[0].alias(f"{family}_p50"), q[1].alias(f"{family}_p90")]
    return summary.groupBy(*KEYS).agg(*aggs)


def _unpivot(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    return df.unpivot(ids, columns, name, value)


def major_category_hours(respondents: DataFrame) -> DataFrame:
    """Mean daily hours per two-digit major category for each label group, unrounded."""
    activities = sv.activity_columns(respondents.columns)
    majors: dict[str, list[str]] = {}
    for name in activities:
        majors.setdefault(name[1:3], []).append(name)
    per_row = labor_force(respondents).select(
        *_labels(), *[sv.hours(cols).alias(f"m{major}") for major, cols in majors.items()]
    )
    long = _unpivot(per_row, KEYS, [f"m{m}" for m in majors], "major", "hours")
    long = long.withColumn("major", F.substring("major", 2, 2))
    return long.groupBy(*KEYS, "major").agg(F.avg("hours").alias("hours"))


def activity_participation(respondents: DataFrame) -> DataFrame:
    """Per activity and working status: rows, rows doing it, their share and mean minutes.

    The columns are aggregated as they are, some at a time, and only the few resulting
    rows are turned into one row per activity.
    """
    activities = sv.activity_columns(respondents.columns)
    kept = labor_force(respondents).select(
        sv.working_label(F.col("telfs")).alias("working"), *[F.col(a).cast("double") for a in activities]
    )
    parts = []
    for start in range(0, len(activities), COLUMNS_PER_PASS):
        per_activity = [
            F.struct(
                F.lit(name).alias("activity"), F.count(name).alias("n_rows"),
                F.count_if(F.col(name) > 0).alias("n_doing"),
                F.avg(F.when(F.col(name) > 0, F.col(name))).alias("mean_minutes"),
            )
            for name in activities[start:start + COLUMNS_PER_PASS]
        ]
        parts.append(kept.groupBy("working").agg(F.array(*per_activity).alias("stats")).select("working", F.inline("stats")))
    stats = reduce(DataFrame.unionByName, parts)
    share = F.when(F.col("n_rows") > 0, F.col("n_doing") / F.col("n_rows"))
    return stats.select("activity", "working", "n_rows", "n_doing", share.alias("share"), "mean_minutes")


def respondent_duplicate_ids(respondents: DataFrame) -> DataFrame:
    """Ids on two or more rows, with how many distinct versions of the row they have.

    A row's version is a digest of all its columns, so the shuffle carries ids and digests
    instead of whole rows.  Adding 0.0 makes a negative zero equal to zero.
    """
    values = [
        (F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).alias(f.name)
        for f in respondents.schema.fields
    ]
    keyed = respondents.select("respondent_id", F.sha2(F.to_json(F.struct(*values)), 256).alias("version"))
    versions = keyed.groupBy("respondent_id", "version").agg(F.count("*").alias("copies"))
    per_id = versions.groupBy("respondent_id").agg(
        F.sum("copies").cast("long").alias("n_rows"), F.count("*").alias("n_versions")
    )
    return per_id.where(F.col("n_rows") >= 2)
