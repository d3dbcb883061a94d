"""How absences reach the personnel system: when they are posted, which postings are wrong, and what is still to be posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions import clock_minutes, parse_day_first
from rollcall.functions.text import CODE_DAY, CODE_MINUTES
from rollcall.operators import keep_first
from rollcall.plans.audit import UNJUSTIFIED, period_bound
from rollcall.plans.clean import unjustified_postings
from rollcall.schemas import ABSENCE_KEYS, REPORT_COLUMNS


def posting_delay(unjustified: DataFrame, postings: DataFrame, posting_times: DataFrame) -> DataFrame:
    """Each posting that clears one of the absences, with the days between the absence and its posting.

    Postings that repeat a job and day each have their own row. The delay counts
    calendar days, is negative for a posting entered ahead, and is null without a
    readable entry time.
    """
    clearing = unjustified_postings(postings).join(unjustified.select(*ABSENCE_KEYS).distinct(), ABSENCE_KEYS, "left_semi")
    times = posting_times.select(F.col("source_order").cast("bigint").alias("source_order"),
                                 parse_day_first("lancado_em").alias("posted_at"))
    delay = F.date_diff(F.col("posted_at").cast("date"), F.col("data_frequencia").cast("date"))
    return clearing.join(times, "source_order", "left").select("source_order", *ABSENCE_KEYS, "posted_at", delay.alias("delay_days"))


def posting_backlog(placed: DataFrame, delays: DataFrame, start, last_day) -> DataFrame:
    """Per kind, region and day, the absences that had happened but were not posted by the day's end.

    ``placed`` are the absences of a period with their region, posted or not, and
    ``delays`` the postings that clear them. An absence opens on its own day and
    closes on the day of its first posting; one whose postings all lack an entry
    time is left out. Openings and closings are summed per day first, so the running
    total sees one row per region and day, however many absences there are.
    """
    closed = delays.groupBy(*ABSENCE_KEYS).agg(F.lit(True).alias("posted"), F.min(F.col("posted_at").cast("date")).alias("closes"))
    absences = placed.where(F.col("status") == "ok").select("kind", "dre", *ABSENCE_KEYS).distinct()
    known = absences.join(closed, ABSENCE_KEYS, "left").where(F.col("posted").isNull() | F.col("closes").isNotNull())
    opens = F.col("data_frequencia").cast("date")
    change = lambda day, by: F.struct(day.alias("day"), F.lit(by).cast("bigint").alias("change"))
    # An absence posted ahead closes on the day it opens.
    closes = F.when(F.col("closes").isNotNull(), F.greatest("closes", opens))
    changes = known.select("kind", "dre", F.inline(F.array(change(opens, 1), change(closes, -1)))) \
        .groupBy("kind", "dre", "day").agg(F.sum("change").alias("change")).where(F.col("day").isNotNull())
    first, last = (period_bound(day).cast("date") for day in (start, last_day))
    days = F.explode(F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>")))
    calendar = changes.select("kind", "dre").distinct().select("kind", "dre", days.alias("day"), F.lit(0).cast("bigint").alias("change"))
    daily = changes.unionByName(calendar).where(F.col("day") <= last).groupBy("kind", "dre", "day").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("kind", "dre").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("kind", "dre", "day", F.sum("change").over(so_far).alias("open"))


def misposted_absences(report: DataFrame, posted: DataFrame, timeclock: DataFrame) -> DataFrame:
    """Report rows with a posting of the same employee and date that clears no absence at all.

    Such a posting differs from the absence in the contract or in the time of day.
    Postings that match some absence exactly are removed first, over all dates of
    the time clock, so the join by employee and date sees only what is left. An
    unreadable employee number is 0 and pairs with nothing.
    """
    marked = timeclock.where(F.col("mf").contains(UNJUSTIFIED)).select(*ABSENCE_KEYS)
    day = F.col("data_frequencia").cast("date").alias("_day")
    stray = posted.where((F.col("matricula") != 0) & F.col("data_frequencia").isNotNull()).join(marked, ABSENCE_KEYS, "left_anti")
    stray = stray.select("matricula", day, F.col("vinculo").alias("posted_vinculo"), F.col("data_frequencia").alias("posted_day"), "frequencia")
    return report.select("*", day).join(stray, ["matricula", "_day"]).select(*REPORT_COLUMNS, "posted_vinculo", "posted_day", "frequencia")


def posted_amount_differences(postings: DataFrame, unjustified: DataFrame) -> DataFrame:
    """Absences posted in minutes where no time-clock line of that job and day misses the same number of minutes.

    ``clock_minutes`` lists the different amounts on the lines, which are at most the
    6000 times of the form HH:MM. Postings without a readable amount, days without
    one in the time clock, and unreadable ids are left out.
    """
    readable = (F.col("matricula") != 0) & (F.col("vinculo") != 0)
    missing = unjustified.where(readable).select(*ABSENCE_KEYS, clock_minutes("saldo_faltante").alias("minutes")) \
        .where(F.col("minutes").isNotNull())
    clock = missing.groupBy(*ABSENCE_KEYS).agg(F.array_sort(F.collect_set("minutes")).alias("clock_minutes"))
    # The first posting of a job and day counts, so it is chosen before its code is looked at.
    first = keep_first(unjustified_postings(postings), ABSENCE_KEYS, ["source_order"], ["frequencia", "amount"])
    in_minutes = first.where(readable & (F.col("frequencia") == CODE_MINUTES) & F.col("amount").isNotNull())
    differs = ~F.array_contains(F.col("clock_minutes").cast("array<double>"), F.col("amount"))
    return in_minutes.join(clock, ABSENCE_KEYS).where(differs).select(
        "source_order", *ABSENCE_KEYS, F.col("amount").alias("posted_minutes"), "clock_minutes")


def postings_to_import(to_post: DataFrame) -> DataFrame:
    """One posting, in the columns of the postings export, for each job and day still to be posted.

    An absence is posted in minutes, the most that any of its lines misses, if all
    its lines are marked as proportional, and as one day otherwise. Rows with an
    unreadable id cannot be posted and are left out.
    """
    readable = (F.col("matricula") != 0) & (F.col("vinculo") != 0)
    absences = to_post.where(readable).groupBy(*ABSENCE_KEYS).agg(
        F.bool_and(F.col("mf").contains("PROPORCIONAL")).alias("partial"), F.max(clock_minutes("saldo_faltante")).alias("minutes"))
    midnight = F.date_format("data_frequencia", "HH:mm:ss") == "00:00:00"
    day = F.when(midnight, F.date_format("data_frequencia", "dd/MM/yyyy")).otherwise(F.date_format("data_frequencia", "dd/MM/yyyy HH:mm:ss"))
    return absences.select(
        F.col("matricula").alias("numfunc"), F.col("vinculo").alias("numvinc"), day.alias("dtini"),
        F.when(F.col("partial"), CODE_MINUTES).otherwise(CODE_DAY).alias("frequencia"),
        F.when(F.col("partial"), F.col("minutes")).otherwise(1).cast("bigint").alias("quantidade"))
