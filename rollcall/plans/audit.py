"""The absence audit: unjustified absences in a period that were never posted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import (
    classify_region,
    sector_code,
    sector_description,
    sector_kind,
    sheet_name,
    strip_unicode,
    unit_label,
)
from rollcall.functions.text import ADMIN, SCHOOL
from rollcall.schemas import ABSENCE_KEYS, REJECT_COLUMNS, REPORT_COLUMNS

# Marker text of an unjustified absence; case-sensitive.
UNJUSTIFIED = "INJUSTIFICADA"


def period_bound(day: str | dt.date) -> Column:
    """A period bound as a midnight ``timestamp_ntz``; a malformed date is an error."""
    if isinstance(day, dt.datetime):
        day = day.date()
    if not isinstance(day, dt.date):
        day = dt.date.fromisoformat(str(day))
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def unjustified_in_period(timeclock: DataFrame, start, end) -> DataFrame:
    """Clean time-clock lines marked unjustified whose day lies in ``[start, end]``.

    Bounds are midnight timestamps, so a later time on the last day falls
    outside; reversed bounds select nothing.  Repeats are kept.
    """
    lo, hi = period_bound(start), period_bound(end)
    return timeclock.where(F.col("mf").contains(UNJUSTIFIED) & F.col("data_frequencia").between(lo, hi))


def unposted_absences(unjustified: DataFrame, posted: DataFrame) -> DataFrame:
    """Absences with no posting for the same job and identical day timestamp."""
    return unjustified.join(posted.select(*ABSENCE_KEYS), ABSENCE_KEYS, "left_anti").select(*unjustified.columns)


def posted_unjustified_absences(unjustified: DataFrame, posted: DataFrame) -> DataFrame:
    """Absences that were posted, with the posted code and amount."""
    joined = unjustified.join(posted.select(*ABSENCE_KEYS, "frequencia", "qtd"), ABSENCE_KEYS, "inner")
    return joined.select(*unjustified.columns, "frequencia", "qtd")


def postings_without_absence(posted: DataFrame, unjustified: DataFrame, start, end) -> DataFrame:
    """Posted absences in the period with no unjustified time-clock absence that job and day."""
    lo, hi = period_bound(start), period_bound(end)
    in_period = posted.where(F.col("data_frequencia").between(lo, hi))
    return in_period.join(unjustified.select(*ABSENCE_KEYS).distinct(), ABSENCE_KEYS, "left_anti").select(*posted.columns)


def place_absences(unposted: DataFrame, dimension: DataFrame) -> DataFrame:
    """Give each unposted absence its kind, region, unit, sheet and placement status.

    Schools (sector text starting with a digit) are looked up in the sector
    dimension by the code before the first hyphen; administrative sectors
    get their region from the keyword rules.  ``status`` is ``ok`` for rows
    that belong in the report and otherwise the reason they are rejected.
    The dimension has one row per workplace code, and Spark chooses the join
    by its measured size.
    """
    kind = sector_kind("setor")
    school = kind == SCHOOL
    rows = unposted.select(
        "*", kind.alias("kind"),
        F.when(school, sector_code("setor")).alias("_code"),
        F.when(school, sector_description("setor")).alias("_desc"))
    dim = dimension.select(F.col("cod_setor").alias("_code"), F.col("dre").alias("_dre"),
                           F.col("municipio").alias("_municipio"))
    joined = rows.join(dim, "_code", "left")
    is_school = F.col("kind") == SCHOOL
    status = (F.when(F.col("kind").isNull(), "null_sector")
              .when(is_school & F.col("_code").isNull(), "bad_code")
              .when(is_school & F.col("_dre").isNull(), "no_region")
              .otherwise("ok"))
    dre = F.when(is_school, F.col("_dre")).otherwise(classify_region("setor"))
    placed = joined.select(
        "*", status.alias("status"), dre.alias("dre"),
        F.when(is_school, F.col("_municipio")).otherwise(F.lit(None).cast("string")).alias("municipio"),
        F.when(is_school, unit_label("_code", "_desc")).otherwise(strip_unicode("setor")).alias("unit"))
    return placed.withColumn("sheet", sheet_name("dre", "kind")).drop("_code", "_desc", "_dre", "_municipio")


def audit_report(placed: DataFrame) -> DataFrame:
    """Distinct report rows of the placed absences whose status is ``ok``."""
    return placed.where(F.col("status") == "ok").select(*REPORT_COLUMNS).distinct()


def audit_rejects(placed: DataFrame) -> DataFrame:
    """Distinct unposted absences left out of the report, with the reason."""
    return placed.where(F.col("status") != "ok").select(F.col("status").alias("reason"),
                                                        *REJECT_COLUMNS[1:]).distinct()


def monthly_audit_report(timeclock: DataFrame, posted: DataFrame, dimension: DataFrame) -> DataFrame:
    """The audit report for every calendar month present, each month its own period.

    A line belongs to the month of its day when its timestamp lies between
    that month's first midnight and last midnight, inclusive; the months are
    computed per row, so the whole table is audited in one plan.
    """
    month = F.trunc(F.col("data_frequencia").cast("date"), "month")
    last_midnight = F.last_day(month).cast("timestamp_ntz")
    in_month = (timeclock.where(F.col("mf").contains(UNJUSTIFIED) & F.col("data_frequencia").isNotNull())
                .withColumn("month", month)
                .where(F.col("data_frequencia") <= last_midnight))
    unposted = in_month.join(posted.select(*ABSENCE_KEYS), ABSENCE_KEYS, "left_anti")
    placed = place_absences(unposted, dimension)
    return placed.where(F.col("status") == "ok").select("month", *REPORT_COLUMNS).distinct()


__all__ = [
    "ADMIN", "SCHOOL", "audit_rejects", "audit_report", "monthly_audit_report", "period_bound",
    "place_absences", "postings_without_absence", "posted_unjustified_absences",
    "unjustified_in_period", "unposted_absences",
]
