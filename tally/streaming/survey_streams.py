"""Streaming ingestion of survey CSV lines landing as Parquet files.

A data line can only be validated against its file's header, and a file's lines
land in no fixed order: the header may come after some of its data lines, even in a
later micro-batch.  Each micro-batch therefore:

1. adds the headers it brings to those known so far (``headers``);
2. attaches them to its own lines and to the lines still waiting, and keeps those whose
   header has not landed yet waiting for the next batch (``parked``);
3. validates and types the rest: valid rows go to ``rows`` and, with one column per header
   field, to ``respondents``, bad lines to ``quarantine``;
4. adds the rows to the report's sums (``totals``) and renews the ``report``.

Every output of a batch is written once (a replay finds it committed), and the
line ids already seen live in the stream's checkpointed state, so stops and
restarts neither lose nor double a line.  Nothing is keyed by file, so a file that
holds a large share of all lines is spread over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import survey as sv
from tally.operators import activity as act
from tally.sources import survey as src
from tally.streaming import common
from tally.streaming.dump_streams import StreamFolders

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, arrived_at timestamp, value string"
HEADER_SCHEMA = "file_name string, header string"
STORED_ROW_SCHEMA = (
    "file_name string, line_no bigint, respondent_id string, "
    "fields array<struct<name:string,value:double>>, header string"
)
REPORT_SCHEMA = "working string, sex string, age string, primaryNeeds double, work double, other double"


def _partial_schema() -> str:
    cols = ["working string", "sex string", "age string"]
    for family in sv.FAMILIES:
        cols += [f"{family}_sum double", f"{family}_n bigint"]
    return ", ".join(cols)


def _family_hours(family: str) -> F.Column:
    def member(field):
        return sv.family_expr(field["name"]) == F.lit(family)

    chosen = F.filter("fields", member)
    total = F.aggregate(chosen, F.lit(0.0).cast("double"), lambda acc, field: acc + field["value"])
    return total / F.lit(60)


def report_partials(rows: DataFrame) -> DataFrame:
    """Per label group: sum and count of each family's hours over typed rows.

    The hours are computed from the ``(name, value)`` pairs, so the partials do not
    depend on the file layout.
    """
    values = F.map_from_entries("fields")
    per_row = rows.select(
        sv.working_label(values["telfs"]).alias("working"),
        sv.sex_label(values["tesex"]).alias("sex"),
        sv.age_label(values["teage"]).alias("age"),
        sv.in_labor_force(values["telfs"]).alias("kept"),
        *[_family_hours(family).alias(family) for family in sv.FAMILIES],
    ).where(F.col("kept"))
    aggs = []
    for family in sv.FAMILIES:
        aggs += [F.sum(family).alias(f"{family}_sum"), F.count(family).alias(f"{family}_n")]
    return per_row.groupBy(*act.KEYS).agg(*aggs)


def report_from_partials(partials: DataFrame) -> DataFrame:
    """The time-use report from stored partial sums: mean hours rounded to one decimal."""
    aggs = [F.sum(f"{family}_sum").alias(f"{family}_sum") for family in sv.FAMILIES]
    aggs += [F.sum(f"{family}_n").alias(f"{family}_n") for family in sv.FAMILIES]
    totals = partials.groupBy(*act.KEYS).agg(*aggs)
    means = [
        F.round(F.when(F.col(f"{f}_n") > 0, F.col(f"{f}_sum") / F.col(f"{f}_n")), 1).alias(f)
        for f in sv.FAMILIES
    ]
    return totals.select(*act.KEYS, *means).orderBy(*act.KEYS)


def _process(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession

    def before(table: str, schema: str) -> DataFrame:
        return common.read_batch(spark, f"{out}/{table}", batch_id - 1, schema)

    def write(df: DataFrame, table: str) -> None:
        common.write_batch_once(df, common.batch_path(f"{out}/{table}", batch_id))

    lines = batch.select("line_id", "file_name", "line_no", "arrived_at", "value")
    landed = before("headers", HEADER_SCHEMA).unionByName(src.headers(lines).select("file_name", "header"))
    write(landed.dropDuplicates(["file_name"]), "headers")
    heads = common.read_batch(spark, f"{out}/headers", batch_id, HEADER_SCHEMA)
    heads = heads.withColumn("names", src.split_fields(F.col("header")))
    joined = src.with_headers(lines.unionByName(before("parked", LINE_SCHEMA)), heads)
    write(joined.where(F.col("header").isNull()).select(*lines.columns), "parked")
    classified = src.classify(joined.where(F.col("header").isNotNull())).persist()
    try:
        write(src.valid_rows(classified), "rows")
        write(src.quarantine(classified), "quarantine")
    finally:
        classified.unpersist()
    rows = common.read_batch(spark, f"{out}/rows", batch_id, STORED_ROW_SCHEMA)
    for layout, table in src.wide_tables(rows).items():
        write(table, f"respondents/{layout}")
    totals = common.add_to_totals(report_partials(rows), f"{out}/totals", batch_id, _partial_schema(), act.KEYS)
    write(report_from_partials(totals), "report")


def start_respondent_stream(spark: SparkSession, landing_dir: str, folders: StreamFolders,
                            files_per_batch: int = common.FILES_PER_BATCH, redelivery_window: str | None = None):
    """Start the stream that validates, types, quarantines and reports landed survey lines."""
    landed = common.landing_stream(spark, landing_dir, "respondent_lines", files_per_batch)
    return common.batches_to(
        common.once_per_line(landed, redelivery_window), f"{folders.checkpoint}/respondents",
        common.stream_name("respondents", folders.out),
        lambda batch, batch_id: _process(batch, batch_id, folders.out),
    )


def respondent_load_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                           folders: StreamFolders | None = None, **options) -> DataFrame:
    """Ingest landed survey lines into the typed table, quarantining bad ones, exactly once.

    ``options`` are those of :func:`start_respondent_stream`.
    """
    folders = folders or StreamFolders.fresh(spark, out_dir, "respondent_stream")
    common.drain(start_respondent_stream(spark, landing_dir, folders, **options))
    rows = common.read_partials(spark, f"{folders.out}/rows", STORED_ROW_SCHEMA)
    return rows.select("file_name", "line_no", "respondent_id", "fields")


def activity_report_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                           folders: StreamFolders | None = None, **options) -> DataFrame:
    """Keep the time-use report current as survey files land; returns the report after draining.

    ``options`` are those of :func:`start_respondent_stream`.
    """
    folders = folders or StreamFolders.fresh(spark, out_dir, "report_stream")
    common.drain(start_respondent_stream(spark, landing_dir, folders, **options))
    return act.sort_by_keys(common.read_latest(spark, f"{folders.out}/report", REPORT_SCHEMA))
