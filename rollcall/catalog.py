"""One entry point per job, each taking a session and a folder of exports.

Each function reads the Parquet exports it needs from ``folder`` (files
named ``timeclock.parquet``, ``postings.parquet``, ``org_units.parquet``,
``leaves.parquet`` and ``export_files.parquet``) and returns the job's
result as a lazy DataFrame.  The audit period comes from the session
settings ``rollcall.period.start`` and ``rollcall.period.end`` (ISO dates),
and defaults to March 2025; ``rollcall.top_k`` sets the ranking depth, and
``rollcall.backlog.last_day`` the day up to which the posting backlog is counted.
``rollcall.habitual.days`` and ``rollcall.habitual.span`` say how many absence days
within how many calendar days make an absence habitual.
Jobs that write output do so in a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and return the rows read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import audit as A
from rollcall.plans import clean as C
from rollcall.plans import follow_up as U
from rollcall.plans import ingest as I
from rollcall.plans import leaves as L
from rollcall.plans import postings as O
from rollcall.plans import quality as Q
from rollcall.plans import reports as P
from rollcall.plans import run as R
from rollcall.plans import sectors as S
from rollcall.session import new_work_dir, shared_dir
from rollcall.sources.tables import Exports

DEFAULT_START = "2025-03-01"
DEFAULT_END = "2025-03-31"
DEFAULT_TOP_K = 10
DEFAULT_LAST_DAY = "2025-04-30"
DEFAULT_HABITUAL_DAYS = 20
DEFAULT_HABITUAL_SPAN = 180


def period(spark: SparkSession) -> tuple[str, str]:
    """The audit period set on the session, or the default one."""
    return (spark.conf.get("rollcall.period.start", DEFAULT_START),
            spark.conf.get("rollcall.period.end", DEFAULT_END))


def top_k(spark: SparkSession) -> int:
    return int(spark.conf.get("rollcall.top_k", str(DEFAULT_TOP_K)))


# --- building blocks shared by the entry points ---------------------------

def _clean_timeclock(x: Exports) -> DataFrame:
    return C.clean_timeclock(x.timeclock)


def _posted(x: Exports) -> DataFrame:
    return C.posted_absences(x.postings)


def _dimension(x: Exports) -> DataFrame:
    return S.sector_dimension(S.unit_code_candidates(x.org_units))


def _unjustified(spark: SparkSession, x: Exports) -> DataFrame:
    start, end = period(spark)
    return A.unjustified_in_period(_clean_timeclock(x), start, end)


def _placed(spark: SparkSession, x: Exports) -> DataFrame:
    unposted = A.unposted_absences(_unjustified(spark, x), _posted(x))
    return A.place_absences(unposted, _dimension(x))


def _report(spark: SparkSession, x: Exports) -> DataFrame:
    return A.audit_report(_placed(spark, x))


def _checked(spark: SparkSession, x: Exports) -> DataFrame:
    return L.leave_check(_report(spark, x), C.clean_leaves(x.leaves))


# --- typed exports and rules ------------------------------------------------

def clean_timeclock(spark: SparkSession, folder: str) -> DataFrame:
    """Typed time-clock lines."""
    return _clean_timeclock(Exports(spark, folder))


def clean_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Typed leaves with the report's key names."""
    return C.clean_leaves(Exports(spark, folder).leaves)


def posted_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Postings under the two unjustified-absence codes, one per job and day."""
    return _posted(Exports(spark, folder))


def id_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct id text of the exports with the integer it stands for."""
    x = Exports(spark, folder)
    tc, po, lv = x.timeclock, x.postings, x.leaves
    return C.id_text_values(tc.select("matricula"), tc.select("vinculo"), po.select("numfunc"),
                            po.select("numvinc"), lv.select("func"), lv.select("vinc"))


def day_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date text of the exports with the timestamp it stands for."""
    x = Exports(spark, folder)
    lv = x.leaves
    return C.day_first_dates(x.timeclock.select("data_frequencia"), x.postings.select("dtini"),
                             lv.select("data_inicial"), lv.select("data_final"))


# --- workplace register and sectors -----------------------------------------

def unit_code_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each code of each non-municipal unit as a candidate row."""
    return S.unit_code_candidates(Exports(spark, folder).org_units)


def sector_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workplace code."""
    return _dimension(Exports(spark, folder))


def sector_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Workplace codes offered by more than one candidate."""
    return S.sector_code_collisions(S.unit_code_candidates(Exports(spark, folder).org_units))


def school_sector_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Placement of every school sector text of the time clock."""
    x = Exports(spark, folder)
    return S.school_sector_lookup(x.timeclock, _dimension(x))


def region_of_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Region of every administrative sector text of the time clock."""
    return S.region_of_sector(Exports(spark, folder).timeclock)


def default_region_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Administrative sectors that fall to the central office."""
    return S.default_region_sectors(Exports(spark, folder).timeclock)


# --- the audit -------------------------------------------------------------

def unjustified_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Unjustified time-clock absences in the period."""
    return _unjustified(spark, Exports(spark, folder))


def unposted_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Unjustified absences in the period with no posting."""
    x = Exports(spark, folder)
    return A.unposted_absences(_unjustified(spark, x), _posted(x))


def posted_unjustified_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Unjustified absences in the period that were posted."""
    x = Exports(spark, folder)
    return A.posted_unjustified_absences(_unjustified(spark, x), _posted(x))


def postings_without_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Posted absences in the period with no time-clock absence."""
    x = Exports(spark, folder)
    start, end = period(spark)
    return A.postings_without_absence(_posted(x), _unjustified(spark, x), start, end)


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of unposted absences in the period."""
    return _report(spark, Exports(spark, folder))


def audit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unposted absences that cannot be placed in the report."""
    return A.audit_rejects(_placed(spark, Exports(spark, folder)))


def reject_unit_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Registered units named like the school sectors that the audit rejects."""
    return S.reject_unit_candidates(audit_rejects(spark, folder), Exports(spark, folder).org_units)


def misposted_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows posted under another contract or time of day."""
    x = Exports(spark, folder)
    return O.misposted_absences(_report(spark, x), _posted(x), _clean_timeclock(x))


def posting_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Days between each absence in the period and the postings that clear it."""
    x = Exports(spark, folder)
    return O.posting_delay(_unjustified(spark, x), x.postings, x.posting_times)


def posting_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Absences of the period not yet posted, per region and day."""
    x = Exports(spark, folder)
    placed = A.place_absences(_unjustified(spark, x), _dimension(x))
    last_day = spark.conf.get("rollcall.backlog.last_day", DEFAULT_LAST_DAY)
    return O.posting_backlog(placed, posting_delay(spark, folder), period(spark)[0], last_day)


def monthly_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit report for every month present in the time clock."""
    x = Exports(spark, folder)
    return A.monthly_audit_report(_clean_timeclock(x), _posted(x), _dimension(x))


# --- leave check -------------------------------------------------------------

def leave_check(spark: SparkSession, folder: str) -> DataFrame:
    """The report with the first covering leave of each row."""
    return _checked(spark, Exports(spark, folder))


def false_absences(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows covered by a leave."""
    return L.false_absences(leave_check(spark, folder))


def absences_to_post(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows with no covering leave."""
    return L.absences_to_post(leave_check(spark, folder))


def relevant_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves of the employees in the report."""
    x = Exports(spark, folder)
    return L.relevant_leaves(C.clean_leaves(x.leaves), _report(spark, x))


def posted_absences_on_leave(spark: SparkSession, folder: str) -> DataFrame:
    """Posted absences in the period on a day of leave."""
    x = Exports(spark, folder)
    start, end = period(spark)
    return L.posted_absences_on_leave(_posted(x), C.clean_leaves(x.leaves), start, end)


def multi_type_leave_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows covered by leaves of several types."""
    x = Exports(spark, folder)
    return L.multi_type_leave_cover(_report(spark, x), C.clean_leaves(x.leaves))


def leave_overlap_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose absences fall on leaves of several types, to target the cleanup of the leave register."""
    x = Exports(spark, folder)
    return L.leave_overlap_by_unit(_report(spark, x), C.clean_leaves(x.leaves))


def overlapping_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping leave pairs of one job."""
    return L.overlapping_leaves(C.clean_leaves(Exports(spark, folder).leaves))


def leave_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal spans of leave per job."""
    return L.leave_spans(C.clean_leaves(Exports(spark, folder).leaves))


def leave_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of the leave export."""
    return L.leave_quality(Exports(spark, folder).leaves)


# --- summaries of the report ---------------------------------------------------



def sheet_index(spark: SparkSession, folder: str) -> DataFrame:
    """The report's sheets in output order."""
    return P.sheet_index(audit_report(spark, folder))


def region_list(spark: SparkSession, folder: str) -> DataFrame:
    """Regions with at least one unposted absence."""
    return P.region_list(audit_report(spark, folder))


def sheet_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet names shared by several regions and kinds."""
    return P.sheet_name_collisions(sheet_index(spark, folder))


def report_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts of the audit; the placed absences are checkpointed and read three times."""
    x = Exports(spark, folder)
    shared_dir(spark)
    placed = _placed(spark, x).checkpoint()
    report = A.audit_report(placed)
    return P.report_summary(report, A.audit_rejects(placed), L.leave_check(report, C.clean_leaves(x.leaves)))


def leave_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Leave-labelled absences per sheet and in total."""
    return P.leave_counts(leave_check(spark, folder))


def leave_cover_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Covered absences per region, kind and leave type."""
    return P.leave_cover_by_type(leave_check(spark, folder))


def column_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Longest rendered value and display width per sheet and column."""
    return P.column_width_profile(leave_check(spark, folder))


def absences_by_region_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily unposted absences and absent jobs per region and kind."""
    return P.absences_by_region_day(audit_report(spark, folder))


def job_absence_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per job totals of unposted and covered absences."""
    return P.job_absence_totals(leave_check(spark, folder))


def top_units_by_absences(spark: SparkSession, folder: str) -> DataFrame:
    """The units with most unposted absences in each region."""
    return P.top_units_by_absences(audit_report(spark, folder), top_k(spark))


def absence_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of absences per job in each region."""
    return P.absence_count_percentiles(audit_report(spark, folder))


def approx_distinct_absentees(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct absent jobs per region and kind."""
    return P.approx_distinct_absentees(audit_report(spark, folder))


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive working days with an unposted absence."""
    return P.absence_streaks(audit_report(spark, folder))


def jobs_in_several_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs under two or more sector texts in the period."""
    start, end = period(spark)
    return P.jobs_in_several_sectors(clean_timeclock(spark, folder), start, end)


def posting_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Posted and unposted unjustified absences per month and kind."""
    x = Exports(spark, folder)
    return P.posting_rate_by_month(_clean_timeclock(x), _posted(x))


def absence_rate_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Share of unjustified lines per kind, region and unit in the period."""
    x = Exports(spark, folder)
    start, end = period(spark)
    return P.absence_rate_by_unit(_clean_timeclock(x), _dimension(x), start, end)


# --- quality --------------------------------------------------------------------

def timeclock_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of the time clock per workbook."""
    return Q.timeclock_quality(Exports(spark, folder).timeclock)


def repeated_timeclock_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of time-clock lines exported more than once."""
    return Q.repeated_timeclock_lines(Exports(spark, folder).timeclock)


def postings_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts of the postings export."""
    return Q.postings_quality(Exports(spark, folder).postings)


# --- raw export files --------------------------------------------------------------

def export_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Format, encoding, delimiter, sheets and header of each raw export file."""
    return I.export_file_profile(Exports(spark, folder).export_files)


def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Export files or report sheets lacking a required column."""
    return I.validate_required_columns(Exports(spark, folder).export_files)


def ingest_timeclock_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells of the time-clock workbooks."""
    return I.ingest_timeclock_workbooks(Exports(spark, folder).export_files)


def ingest_report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet row of the report workbooks."""
    return I.ingest_report_workbooks(Exports(spark, folder).export_files)


def ingest_delimited_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the semicolon postings and unit exports."""
    return I.ingest_delimited_exports(Exports(spark, folder).export_files)


def ingest_leave_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the leave exports."""
    return I.ingest_leave_exports(Exports(spark, folder).export_files)


def workbook_leave_check(spark: SparkSession, folder: str) -> DataFrame:
    """Leave labels for every row of every report workbook sheet."""
    x = Exports(spark, folder)
    return I.workbook_leave_check(x.export_files, C.clean_leaves(x.leaves))


# --- follow-up -------------------------------------------------------------------

def leaves_with_work(spark: SparkSession, folder: str) -> DataFrame:
    """Leaves during which the time clock shows hours worked: registered wrongly, or ended early."""
    x = Exports(spark, folder)
    return L.leaves_with_work(C.clean_leaves(x.leaves), _clean_timeclock(x))


def habitual_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs with many unjustified absence days within a rolling span, for disciplinary follow-up."""
    x = Exports(spark, folder)
    return U.habitual_absence(_clean_timeclock(x), C.clean_leaves(x.leaves),
                              int(spark.conf.get("rollcall.habitual.days", str(DEFAULT_HABITUAL_DAYS))),
                              int(spark.conf.get("rollcall.habitual.span", str(DEFAULT_HABITUAL_SPAN))))


def recovered_job_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The job behind each time-clock line whose employee or contract number is unreadable."""
    return U.recovered_job_ids(_clean_timeclock(Exports(spark, folder)))


def posted_amount_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Absences posted with another number of minutes than the time clock shows missing."""
    return O.posted_amount_differences(Exports(spark, folder).postings, unjustified_in_period(spark, folder))


# --- jobs that write -------------------------------------------------------------

def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit report written partitioned by sheet (Parquet), read back."""
    out = new_work_dir(spark, "write-report")
    return R.written_report(spark, audit_report(spark, folder), out,
                            spark.conf.get("rollcall.report.format", "parquet"))


def audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole audit from the four exports, written with rejects and counts, read back."""
    start, end = period(spark)
    raw = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
           for name in ("timeclock", "postings", "org_units", "leaves")}
    return R.audit_run(spark, raw["timeclock"], raw["postings"], raw["org_units"], raw["leaves"],
                       new_work_dir(spark, "audit-run"), start, end,
                       spark.conf.get("rollcall.report.format", "parquet"))


def leave_check_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report, then replace it in place with its leave-annotated form."""
    fmt = spark.conf.get("rollcall.report.format", "parquet")
    out = new_work_dir(spark, "leave-check-rewrite")
    R.written_report(spark, audit_report(spark, folder), out, fmt)
    return R.leave_check_rewrite(spark, out, C.clean_leaves(Exports(spark, folder).leaves), fmt)


def audit_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole audit from a folder of raw workbooks and delimited files to the written, leave-annotated report."""
    start, end = period(spark)
    return R.audit_from_files(spark, folder, new_work_dir(spark, "audit-from-files"), start, end)


def postings_to_import(spark: SparkSession, folder: str) -> DataFrame:
    """The absences still to be posted, written as a postings export for import."""
    return R.postings_to_import(spark, absences_to_post(spark, folder), new_work_dir(spark, "postings-to-import"))


def report_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each absence in the report workbooks sent out: posted, on leave or still open."""
    x = Exports(spark, folder)
    return R.report_follow_up(spark, x.export_files, _clean_timeclock(x), _posted(x), C.clean_leaves(x.leaves),
                              new_work_dir(spark, "report-follow-up"))
