"""Follow-up of single jobs: repeated absence, lost ids, and what became of absences already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import strip_unicode
from rollcall.plans.audit import UNJUSTIFIED
from rollcall.plans.leaves import label_first_leave
from rollcall.schemas import ABSENCE_KEYS, JOB_KEYS


def habitual_absence(timeclock: DataFrame, leaves: DataFrame, days: int, span: int) -> DataFrame:
    """Jobs with at least ``days`` unjustified absence days within ``span`` calendar days, and when they had them.

    Posted absences count too, days on leave do not. ``reached_on`` is the first day
    on which the limit is met, ``most`` the largest number of days within a span and
    ``most_on`` the first day with it. Dates are made distinct before the window,
    which so holds one row per job and date at most.
    """
    readable = (F.col("matricula") != 0) & (F.col("vinculo") != 0)
    marked = timeclock.where(readable & F.col("mf").contains(UNJUSTIFIED) & F.col("data_frequencia").isNotNull()) \
        .select(*ABSENCE_KEYS).distinct()
    absent = label_first_leave(marked, leaves, covered="_covered").where(~F.col("_covered"))
    dates = absent.select(*JOB_KEYS, F.col("data_frequencia").cast("date").alias("day")).distinct()
    recent = Window.partitionBy(*JOB_KEYS).orderBy(F.unix_date("day")).rangeBetween(1 - span, 0)
    counted = dates.select(*JOB_KEYS, "day", F.count(F.lit(1)).over(recent).alias("n")).where(F.col("n") >= days)
    most = F.min(F.struct((-F.col("n")).alias("less"), "day"))
    return counted.groupBy(*JOB_KEYS).agg(F.min("day").alias("reached_on"), F.max("n").alias("most"), most["day"].alias("most_on"))


def recovered_job_ids(timeclock: DataFrame) -> DataFrame:
    """The job of each line with an unreadable id, if other lines of that person and workplace name only one.

    Candidates must agree with the id that is readable. Each known job is entered under
    every form in which its ids can be lost, as 0, so a line finds all its candidates,
    already counted, in one row. A person is known by name, whatever its letter case,
    and exact sector text; lines without either have no candidates.
    """
    name = strip_unicode(F.upper("nome"))
    named = F.col("setor").isNotNull() & (name != "")
    lines = timeclock.select("source_order", "setor", *JOB_KEYS, F.when(named, name).alias("name"))
    broken = (F.col("matricula") == 0) | (F.col("vinculo") == 0)
    jobs = lines.where(~broken & F.col("name").isNotNull()).select("setor", "name", *JOB_KEYS).distinct()
    lost = lambda m, v: F.struct(m.alias("lost_matricula"), v.alias("lost_vinculo"))
    zero = F.lit(0).cast("bigint")
    forms = F.array(lost(F.col("matricula"), zero), lost(zero, F.col("vinculo")), lost(zero, zero))
    found = jobs.select("setor", "name", *JOB_KEYS, F.inline(forms)).groupBy("setor", "name", "lost_matricula", "lost_vinculo").agg(
        F.count(F.lit(1)).alias("candidates"), *[F.min(c).alias(f"found_{c}") for c in JOB_KEYS])
    # No name starts with a space, so nameless lines match nothing and still spread over all tasks.
    asked = lines.where(broken).select(
        "source_order", "setor", F.coalesce("name", F.concat(F.lit(" "), F.col("source_order").cast("string"))).alias("name"),
        *[F.col(c).alias(f"lost_{c}") for c in JOB_KEYS])
    only = F.col("candidates") == 1
    return asked.join(found, ["setor", "name", "lost_matricula", "lost_vinculo"], "left").select(
        "source_order", F.coalesce("candidates", zero).alias("candidates"), *[F.when(only, F.col(f"found_{c}")).alias(c) for c in JOB_KEYS])


def report_follow_up(reported: DataFrame, timeclock: DataFrame, posted: DataFrame) -> DataFrame:
    """Reported absences with three flags: ``still_marked``, ``posted`` since, and still ``open``.

    ``reported`` are rows of earlier report workbooks with today's leave labels, where
    ``complete`` says whether their sheet names job and day; other rows get three times
    false. Workbooks hold days without times, so calendar dates are compared.
    """
    day = F.col("data_frequencia").cast("date").alias("_day")
    marked = timeclock.where(F.col("mf").contains(UNJUSTIFIED)).select(*JOB_KEYS, day, F.lit(True).alias("still_marked"), F.lit(False).alias("posted"))
    cleared = posted.select(*JOB_KEYS, day, F.lit(False).alias("still_marked"), F.lit(True).alias("posted"))
    today = marked.unionByName(cleared).where(F.col("_day").isNotNull()).groupBy(*JOB_KEYS, "_day").agg(
        *[F.max(flag).alias(flag) for flag in ("still_marked", "posted")])
    rows = reported.withColumn("_day", F.when(F.col("complete"), F.col("data_frequencia").cast("date")))
    flag = lambda name: F.coalesce(name, F.lit(False))
    still_open = flag("still_marked") & ~flag("posted") & F.col("licenca").isNull()
    return rows.join(today, [*JOB_KEYS, "_day"], "left").select(
        *[c for c in reported.columns if c != "complete"], flag("still_marked").alias("still_marked"), flag("posted").alias("posted"),
        still_open.alias("open"))
