"""Whole audit runs that write their results, and the in-place leave check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.plans import audit as A
from rollcall.plans import clean as C
from rollcall.plans import follow_up as U
from rollcall.plans import ingest as I
from rollcall.plans import leaves as L
from rollcall.plans import postings as O
from rollcall.plans import reports as P
from rollcall.plans import sectors as S
from rollcall.schemas import ANNOTATED_COLUMNS, EXPORTS, REPORT_COLUMNS
from rollcall.session import is_complete, remove_own_folder, shared_dir
from rollcall.sources.report_sink import read_report, report_schema, write_report
from rollcall.sources.tables import as_text, require_columns
from rollcall.sources.text_exports import write_delimited

REPORT_FOLDER = "report"
REJECTS_FOLDER = "rejects"
SUMMARY_FOLDER = "summary"
UNUSABLE_FOLDER = "unusable_files"
FOLLOW_UP_FOLDER = "follow_up"
OPEN_FOLDER = "open"


def audit_run(spark: SparkSession, timeclock: DataFrame, postings: DataFrame, org_units: DataFrame,
              leaves: DataFrame, output: str, start, end, fmt: str = "parquet") -> DataFrame:
    """Run the audit and the leave check from raw exports and write the results.

    Every input column is read as text after checking the required columns
    (the error names the missing ones).  The unposted absences are placed
    once and checkpointed, so the report, the rejects and the counts are
    derived from one pass over the time clock.  ``output/report`` holds the
    annotated report partitioned by sheet, ``output/rejects`` the rejects
    and ``output/summary`` the run counts; each replaces earlier output and
    appears only when its write commits, so a rerun after a stop leaves
    neither partial nor duplicate rows.  Returns the report read back.
    """
    inputs = {"timeclock": timeclock, "postings": postings, "org_units": org_units, "leaves": leaves}
    typed = {}
    for name, df in inputs.items():
        require_columns(df, EXPORTS[name], name)
        typed[name] = as_text(df.select(*EXPORTS[name]))
    shared_dir(spark)
    unjustified = A.unjustified_in_period(C.clean_timeclock(typed["timeclock"]), start, end)
    unposted = A.unposted_absences(unjustified, C.posted_absences(typed["postings"]))
    dimension = S.sector_dimension(S.unit_code_candidates(typed["org_units"]))
    placed = A.place_absences(unposted, dimension).checkpoint()
    report = A.audit_report(placed)
    rejects = A.audit_rejects(placed)
    checked = L.leave_check(report, C.clean_leaves(typed["leaves"]))
    report_path = os.path.join(output, REPORT_FOLDER)
    write_report(checked, report_path, fmt)
    written = read_report(spark, report_path, fmt, ANNOTATED_COLUMNS)
    rejects.write.mode("overwrite").parquet(os.path.join(output, REJECTS_FOLDER))
    summary = P.report_summary(written.select(*REPORT_COLUMNS), rejects, written)
    summary.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, SUMMARY_FOLDER))
    return written


def audit_from_files(spark: SparkSession, folder: str, output: str, start, end, fmt: str = "parquet") -> DataFrame:
    """Run the audit on a folder of raw export files and write the results as ``audit_run`` does.

    ``output/unusable_files`` names each file that gave no rows, with its missing
    columns or the error met in reading it. Returns the report read back.
    """
    tables, unusable = I.read_raw_files(spark, folder)
    unusable.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, UNUSABLE_FOLDER))
    return audit_run(spark, **tables, output=output, start=start, end=end, fmt=fmt)


def leave_check_rewrite(spark: SparkSession, path: str, leaves: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Replace a written report in place with its leave-annotated form.

    The labelled rows are first written beside the report, to ``<path>-staged``,
    and the report is overwritten from that copy only once it is complete. If
    the overwrite stops halfway, the copy stays, and the next run finds the
    report incomplete and finishes from the copy.  An existing ``licenca``
    column is replaced.  CSV output writes days as ``dd/MM/yyyy``.  Running it
    twice gives the same rows.  Returns the rows read back from ``path``.
    """
    day_first, staged = fmt == "csv", f"{path.rstrip('/')}-staged"
    resumed = not is_complete(spark, path) and is_complete(spark, staged)
    if not resumed:
        report = read_report(spark, path, fmt, REPORT_COLUMNS, day_first_dates=day_first)
        L.leave_check(report, leaves).write.mode("overwrite").parquet(staged)
    write_report(spark.read.schema(report_schema(ANNOTATED_COLUMNS)).parquet(staged), path, fmt, day_first_dates=day_first)
    if not resumed:
        remove_own_folder(spark, staged)
    return read_report(spark, path, fmt, ANNOTATED_COLUMNS, day_first_dates=day_first)


def written_report(spark: SparkSession, report: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``report`` partitioned by sheet and return the rows read back."""
    write_report(report, path, fmt)
    return read_report(spark, path, fmt, REPORT_COLUMNS)



def postings_to_import(spark: SparkSession, to_post: DataFrame, path: str) -> DataFrame:
    """Write the absences still to be posted as a postings export, ready for import, and return its rows.

    ``path`` is a folder; what it held before is replaced. Once imported, the
    absences no longer appear as unposted.
    """
    postings = O.postings_to_import(to_post)
    write_delimited(postings, path, I.POSTINGS_PREFIX)
    return spark.read.schema(postings.schema).options(sep=";", header="true").csv(path)


def report_follow_up(spark: SparkSession, files: DataFrame, timeclock: DataFrame, posted: DataFrame, leaves: DataFrame,
                     output: str) -> DataFrame:
    """Check the absences in earlier report workbooks against today's exports, and write those still open apart.

    ``output/follow_up`` holds every row with its flags, which are also returned, and
    ``output/open`` the open ones, one partition per sheet name. Both replace earlier output.
    """
    checked = U.report_follow_up(I.labelled_report_rows(files, leaves), timeclock, posted)
    path = os.path.join(output, FOLLOW_UP_FOLDER)
    checked.write.mode("overwrite").parquet(path)
    written = spark.read.schema(checked.schema).parquet(path)
    write_report(written.where("open").withColumnRenamed("sheet_name", "sheet"), os.path.join(output, OPEN_FOLDER))
    return written
