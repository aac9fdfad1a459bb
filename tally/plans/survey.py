"""Jobs over the landed survey: CSV lines and the typed wide respondent table.

Each job takes a folder of landed tables (``respondent_lines.parquet``,
``respondents.parquet``) and returns a DataFrame.  Jobs that publish tables write
them under ``out_dir`` (or the session's checkpoint folder) into a fresh folder per
run and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import activity as act
from tally.operators import estimation, models, patterns
from tally.sources import survey as src
from tally.sources.tables import new_run_dir, read_table, write_table


def _respondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "respondents")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "respondent_lines")


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.activity_summary(_respondents(spark, tables_dir))


# Ingestion of landed CSV lines.

def csv_wide_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.wide_scan(_lines(spark, tables_dir))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.cast_measures(_lines(spark, tables_dir))


def respondent_line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the data lines that fail validation, with the first failing check."""
    bad = src.quarantine(src.classify_lines(_lines(spark, tables_dir)))
    return write_table(bad, new_run_dir(spark, out_dir, "respondent_quarantine"))


def _checked(classified: DataFrame, run: str) -> DataFrame:
    """Check the lines once, publish the quarantine and return the valid rows."""
    checked = write_table(src.checked_rows(classified), f"{run}/checked", partition_by=["valid"])
    write_table(checked.where("not valid").select("file_name", "line_no", "value", "reason"), f"{run}/quarantine")
    return checked.where("valid").select("file_name", "line_no", "respondent_id", "fields", "header")


def respondent_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every landed line; publish the typed wide table and the quarantine.

    Returns the valid lines as ``(file_name, line_no, respondent_id, fields)``.
    """
    run = new_run_dir(spark, out_dir, "respondent_load")
    rows = _checked(src.classify_lines(_lines(spark, tables_dir)), run)
    src.write_typed(rows, f"{run}/respondents")
    return rows.drop("header")


def respondent_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish and return one current row per respondent, from the file that landed last."""
    return write_table(src.latest_rows(_lines(spark, tables_dir)), new_run_dir(spark, out_dir, "respondent_latest"))


def respondent_as_of(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish and return each respondent's landed rows with the period in which each was current.

    ``sources.survey.rows_as_of`` picks the rows that a report of any past moment was made from.
    """
    return write_table(src.row_history(_lines(spark, tables_dir)), new_run_dir(spark, out_dir, "respondent_history"))


def implausible_diaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed diaries that pass the format checks although their minutes can't make up a day."""
    return src.implausible_diaries(_lines(spark, tables_dir))


def survey_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.file_audit(src.classify_lines(_lines(spark, tables_dir)))


def _report(spark: SparkSession, classified: DataFrame, run: str) -> DataFrame:
    """Publish quarantine, typed tables and report of classified lines; return the report."""
    rows = _checked(classified, run)
    # Files with different headers become different tables, and each is summarized by its own columns.
    summary = spark.createDataFrame([], act.SUMMARY_SCHEMA)
    for table in src.write_typed(rows, f"{run}/respondents"):
        summary = summary.union(act.activity_summary(table).select(*summary.columns))
    return act.sort_by_keys(write_table(act.grouped_means(summary), f"{run}/report"))


def activity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed CSV lines to the published time-use report.

    Validates the lines, quarantines the bad ones, publishes the typed respondent
    table and computes the report from that table.
    """
    classified = src.classify_lines(_lines(spark, tables_dir))
    return _report(spark, classified, new_run_dir(spark, out_dir, "activity_report"))


def activity_report_from_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The same report from the headered CSV files under ``path``, whose columns may differ."""
    return _report(spark, src.classify_files(spark, path), new_run_dir(spark, out_dir, "activity_report_from_files"))


# Reports over the typed wide table.

def activity_report_from_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    report = act.grouped_means(_summary(spark, tables_dir))
    return act.sort_by_keys(write_table(report, new_run_dir(spark, out_dir, "activity_report_from_table")))


def column_families(spark: SparkSession, tables_dir: str, family: str = "other") -> DataFrame:
    return act.column_families(_respondents(spark, tables_dir), family)


def label_working(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.label_working(_respondents(spark, tables_dir))


def label_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.label_sex(_respondents(spark, tables_dir))


def label_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.label_age(_respondents(spark, tables_dir))


def family_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.family_hours(_respondents(spark, tables_dir))


def labor_force_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.labor_force_filter(_respondents(spark, tables_dir))


def activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(spark, tables_dir)


def activity_summary_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.summary_typed(_summary(spark, tables_dir))


def grouped_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.grouped_means(_summary(spark, tables_dir))


def grouped_means_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.grouped_means_sql_view(spark, _summary(spark, tables_dir))


def grouped_means_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.grouped_means_typed(_summary(spark, tables_dir))


def sort_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.sort_by_keys(_summary(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.preview_rows(_summary(spark, tables_dir))


def grouped_means_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.grouped_means_rollup(_summary(spark, tables_dir))


def major_category_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.major_category_hours(_respondents(spark, tables_dir))


def activity_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.activity_participation(_respondents(spark, tables_dir))


def family_hours_by_diary_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.family_hours_by_diary_day(_respondents(spark, tables_dir))


def family_hours_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.family_hours_quantiles_approx(_summary(spark, tables_dir))


def weighted_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time-use report as population estimates, weighted by the survey weight."""
    return act.weighted_means(_respondents(spark, tables_dir))


def grouped_means_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted time-use report with the standard error of each mean."""
    return estimation.mean_errors(_respondents(spark, tables_dir))


def survey_wave_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes in time use from the stored survey to the newly landed files, with their sampling errors."""
    return estimation.wave_changes(_respondents(spark, tables_dir), src.latest_tables(_lines(spark, tables_dir)))


def calibrated_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey weights in which all days of the week count equally for each sex and age."""
    return estimation.calibrated_weights(_respondents(spark, tables_dir))


def activity_patterns(spark: SparkSession, tables_dir: str, support: float = 0.1) -> DataFrame:
    """Sets of activities that at least a tenth of all diary days hold together."""
    return patterns.activity_patterns(_respondents(spark, tables_dir), support)


def family_hours_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How working status, sex and age each shift daily family hours, the others staying fixed."""
    return models.family_hours_effects(_respondents(spark, tables_dir))


def group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.group_sizes(_respondents(spark, tables_dir))


def respondent_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.respondent_duplicate_ids(_respondents(spark, tables_dir))


# Models.

def working_status_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.working_status_classifier(_respondents(spark, tables_dir))


def age_group_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.age_group_classifier(_respondents(spark, tables_dir))


def respondent_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return models.respondent_profile_clusters(_respondents(spark, tables_dir), k)
