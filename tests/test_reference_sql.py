"""The main jobs against independent DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from rollcall import catalog
from rollcall.plans import reference_sql as R
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("clean_timeclock", R.CLEAN_TIMECLOCK_SQL),
    ("clean_leaves", R.CLEAN_LEAVES_SQL),
    ("posted_absences", R.POSTED_ABSENCES_SQL),
    ("unjustified_in_period", R.UNJUSTIFIED_IN_PERIOD_SQL),
    ("unposted_absences", R.UNPOSTED_ABSENCES_SQL),
    ("unit_code_candidates", R.UNIT_CODE_CANDIDATES_SQL),
    ("sector_dimension", R.SECTOR_DIMENSION_SQL),
    ("audit_report", R.AUDIT_REPORT_SQL),
    ("audit_rejects", R.AUDIT_REJECTS_SQL),
    ("leave_check", R.LEAVE_CHECK_SQL),
    ("posted_unjustified_absences", R.POSTED_UNJUSTIFIED_ABSENCES_SQL),
    ("postings_without_absence", R.POSTINGS_WITHOUT_ABSENCE_SQL),
    ("region_of_sector", R.REGION_OF_SECTOR_SQL),
    ("default_region_sectors", R.DEFAULT_REGION_SECTORS_SQL),
    ("school_sector_lookup", R.SCHOOL_SECTOR_LOOKUP_SQL),
    ("sheet_index", R.SHEET_INDEX_SQL),
    ("region_list", R.REGION_LIST_SQL),
    ("leave_counts", R.LEAVE_COUNTS_SQL),
    ("leave_cover_by_type", R.LEAVE_COVER_BY_TYPE_SQL),
    ("false_absences", R.FALSE_ABSENCES_SQL),
    ("absences_to_post", R.ABSENCES_TO_POST_SQL),
    ("relevant_leaves", R.RELEVANT_LEAVES_SQL),
    ("absences_by_region_day", R.ABSENCES_BY_REGION_DAY_SQL),
    ("job_absence_totals", R.JOB_ABSENCE_TOTALS_SQL),
    ("top_units_by_absences", R.TOP_UNITS_BY_ABSENCES_SQL),
    ("report_summary", R.REPORT_SUMMARY_SQL),
    ("id_text_values", R.ID_TEXT_VALUES_SQL),
    ("day_first_dates", R.DAY_FIRST_DATES_SQL),
    ("timeclock_quality", R.TIMECLOCK_QUALITY_SQL),
    ("repeated_timeclock_lines", R.REPEATED_TIMECLOCK_LINES_SQL),
    ("postings_quality", R.POSTINGS_QUALITY_SQL),
    ("leave_quality", R.LEAVE_QUALITY_SQL),
    ("overlapping_leaves", R.OVERLAPPING_LEAVES_SQL),
    ("posted_absences_on_leave", R.POSTED_ABSENCES_ON_LEAVE_SQL),
    ("multi_type_leave_cover", R.MULTI_TYPE_LEAVE_COVER_SQL),
    ("posting_rate_by_month", R.POSTING_RATE_BY_MONTH_SQL),
    ("sector_code_collisions", R.SECTOR_CODE_COLLISIONS_SQL),
    ("jobs_in_several_sectors", R.JOBS_IN_SEVERAL_SECTORS_SQL),
    ("leave_spans", R.LEAVE_SPANS_SQL),
    ("absence_streaks", R.ABSENCE_STREAKS_SQL),
    ("column_width_profile", R.COLUMN_WIDTH_PROFILE_SQL),
    ("monthly_audit_report", R.MONTHLY_AUDIT_REPORT_SQL),
    ("posting_delay", R.POSTING_DELAY_SQL),
    ("posting_backlog", R.POSTING_BACKLOG_SQL),
    ("misposted_absences", R.MISPOSTED_ABSENCES_SQL),
    ("reject_unit_candidates", R.REJECT_UNIT_CANDIDATES_SQL),
    ("leaves_with_work", R.LEAVES_WITH_WORK_SQL),
    ("habitual_absence", R.HABITUAL_ABSENCE_SQL),
    ("recovered_job_ids", R.RECOVERED_JOB_IDS_SQL),
    ("posted_amount_differences", R.POSTED_AMOUNT_DIFFERENCES_SQL),
    ("postings_to_import", R.POSTINGS_TO_IMPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matches_reference_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(catalog, name)(spark, folder)
    assert_same_rows(spark_rows(df), duckdb_rows(folder, sql, df.columns), name)
