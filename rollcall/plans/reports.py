"""Summaries and follow-up views over the audit report and its leave labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import ADMIN, SCHOOL
from rollcall.operators import working_day_streaks
from rollcall.schemas import JOB_KEYS

# Columns measured by the width profile, in report order.
WIDTH_COLUMNS = ["dre", "municipio", "unit", "nome", "matricula", "vinculo", "mf", "data_frequencia",
                 "saldo_faltante", "licenca"]


def sheet_index(report: DataFrame) -> DataFrame:
    """Sheets in output order: regions ascending, schools before administration.

    There is one row per non-empty (dre, kind), so the global ordering
    window runs over a handful of rows after the distinct.
    """
    pairs = report.select("dre", "kind", "sheet").distinct()
    kind_order = F.when(F.col("kind") == SCHOOL, 0).otherwise(1)
    w = Window.orderBy(F.col("dre").asc_nulls_last(), kind_order)
    return pairs.select("dre", "kind", "sheet", F.row_number().over(w).cast("int").alias("position"))


def region_list(report: DataFrame) -> DataFrame:
    """Distinct non-null regions of both branches of the report."""
    schools = report.where(F.col("kind") == SCHOOL).select("dre")
    admin = report.where(F.col("kind") == ADMIN).select("dre")
    return schools.union(admin).where(F.col("dre").isNotNull()).distinct()


def sheet_name_collisions(index: DataFrame) -> DataFrame:
    """Sheet names shared by two or more (dre, kind) pairs, with the owners listed."""
    owners = F.sort_array(F.collect_list(F.concat_ws("|", "dre", "kind")))
    grouped = index.groupBy("sheet").agg(F.count(F.lit(1)).alias("pairs"), owners.alias("owners"))
    return grouped.where(F.col("pairs") >= 2)


def report_summary(report: DataFrame, rejects: DataFrame, checked: DataFrame) -> DataFrame:
    """Run counts of one audit, in one row.

    The three inputs are tagged and unioned, and one aggregation computes
    every count, so no join pairs the single-row results.
    """
    tagged = (report.select(F.lit("report").alias("_part"), "dre", "kind", F.lit(None).cast("string").alias("licenca"))
              .unionByName(rejects.select(F.lit("reject").alias("_part"), F.lit(None).cast("string").alias("dre"),
                                          F.lit(None).cast("string").alias("kind"),
                                          F.lit(None).cast("string").alias("licenca")))
              .unionByName(checked.select(F.lit("checked").alias("_part"), F.lit(None).cast("string").alias("dre"),
                                          F.lit(None).cast("string").alias("kind"), "licenca")))
    in_report = F.col("_part") == "report"
    counts = tagged.agg(
        F.count_distinct(F.when(in_report, F.col("dre"))).alias("regions"),
        F.count_distinct(F.when(in_report, F.struct("dre", "kind"))).alias("sheets"),
        F.count_if(in_report).alias("rows"),
        F.count_if(in_report & (F.col("kind") == SCHOOL)).alias("school_rows"),
        F.count_if(in_report & (F.col("kind") == ADMIN)).alias("admin_rows"),
        F.count_if(F.col("_part") == "reject").alias("rejects"),
        F.count_if((F.col("_part") == "checked") & F.col("licenca").isNotNull()).alias("covered"))
    return counts.select(*[F.col(c).cast("bigint").alias(c) for c in
                           ["regions", "sheets", "rows", "school_rows", "admin_rows", "rejects", "covered"]])


def leave_counts(checked: DataFrame) -> DataFrame:
    """Rows and leave-covered rows per sheet, plus a total row with a null sheet."""
    counts = checked.rollup("sheet").agg(F.count(F.lit(1)).alias("rows"), F.count("licenca").alias("covered"),
                                         F.grouping("sheet").alias("_total"))
    # An empty report has a total row too.
    none = checked.sparkSession.range(1).selectExpr("cast(null as string) sheet", "0L rows", "0L covered", "1Y _total")
    summed = counts.unionByName(none).groupBy("sheet", "_total")
    return summed.agg(F.sum("rows").alias("rows"), F.sum("covered").alias("covered")).drop("_total")


def leave_cover_by_type(checked: DataFrame) -> DataFrame:
    """Covered report rows per region, kind and exact leave type."""
    return (checked.where(F.col("licenca").isNotNull()).groupBy("dre", "kind", "licenca")
            .agg(F.count(F.lit(1)).alias("rows")))


def column_width_profile(checked: DataFrame, columns=WIDTH_COLUMNS) -> DataFrame:
    """Longest rendered value per sheet and column, header included, and its display width.

    Values are rendered as text (timestamps as ``yyyy-MM-dd HH:mm:ss``);
    nulls, empty strings and the number 0 are skipped.  One aggregate per
    sheet computes every column's maximum; the result is then unpivoted.
    """
    def rendered(c: str):
        dtype = dict(checked.dtypes)[c]
        if dtype.startswith("timestamp"):
            return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        value = F.col(c).cast("string")
        if dtype in ("bigint", "int", "double", "smallint", "tinyint", "float") or dtype.startswith("decimal"):
            return F.when(F.col(c) != 0, value)
        return F.when(value != "", value)

    lengths = checked.groupBy("sheet").agg(
        *[F.max(F.char_length(rendered(c))).alias(c) for c in columns])
    stacked = lengths.unpivot(["sheet"], list(columns), "column_name", "_longest")
    longest = F.greatest(F.coalesce(F.col("_longest"), F.lit(0)), F.char_length("column_name"))
    return stacked.select("sheet", "column_name", longest.cast("int").alias("max_length"),
                          ((longest + 2) * 1.2).cast("double").alias("width"))


def absences_by_region_day(report: DataFrame) -> DataFrame:
    """Report rows and distinct absent jobs per region, kind and day."""
    day = F.col("data_frequencia").cast("date").alias("day")
    return (report.groupBy("dre", "kind", day)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*JOB_KEYS).alias("jobs")))


def job_absence_totals(checked: DataFrame) -> DataFrame:
    """Per job: absences, distinct days, covered rows, first and last day, regions."""
    return checked.groupBy(*JOB_KEYS).agg(
        F.count(F.lit(1)).alias("absences"),
        F.count_distinct("data_frequencia").alias("days"),
        F.count("licenca").alias("covered"),
        F.min("data_frequencia").alias("first_day"),
        F.max("data_frequencia").alias("last_day"),
        F.count_distinct("dre").alias("regions"))


def top_units_by_absences(report: DataFrame, k: int) -> DataFrame:
    """The ``k`` units with most report rows in each region, ranked without gaps.

    Rows are counted per (dre, kind, unit) first, so the ranking window
    sees one row per unit, never the report rows themselves.
    """
    counts = report.groupBy("dre", "kind", "unit").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("dre").orderBy(F.desc("rows"), F.asc("kind"), F.asc_nulls_last("unit"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("dre", "rank", "kind", "unit", "rows")


def absence_count_percentiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: jobs, and approximate 50th, 90th and 99th percentiles of absences per job.

    ``percentile_approx`` keeps a bounded summary per region, so a region
    with very many jobs never gathers its rows in one place; the relative
    rank error is about ``1 / accuracy``.
    """
    per_job = report.groupBy("dre", *JOB_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy)
    grouped = per_job.groupBy("dre").agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q"))
    return grouped.select("dre", "jobs", *[F.col("_q")[i].cast("bigint").alias(name)
                                           for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct_absentees(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct absent jobs per (dre, kind), from a HyperLogLog++ sketch."""
    job = F.struct(*JOB_KEYS)
    return report.groupBy("dre", "kind").agg(F.approx_count_distinct(job, rsd).cast("double").alias("approx_jobs"))


def absence_streaks(report: DataFrame) -> DataFrame:
    """Runs of consecutive working days with an unposted absence, per job."""
    return working_day_streaks(report, JOB_KEYS, "data_frequencia").select(
        *JOB_KEYS, "streak_start", "streak_end", "days")


def jobs_in_several_sectors(timeclock: DataFrame, start, end) -> DataFrame:
    """Jobs seen under two or more exact sector texts on days of the period."""
    from rollcall.plans.audit import period_bound
    lo, hi = period_bound(start), period_bound(end)
    rows = timeclock.where(F.col("data_frequencia").between(lo, hi))
    # Distinct sectors per job first, so the collected list holds each text once.
    sectors = rows.where(F.col("setor").isNotNull()).select(*JOB_KEYS, "setor").distinct() \
        .groupBy(*JOB_KEYS).agg(F.sort_array(F.collect_list("setor")).alias("sectors"))
    lines = rows.groupBy(*JOB_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    several = sectors.where(F.size("sectors") >= 2)
    return several.join(lines, JOB_KEYS).select(*JOB_KEYS, "sectors", "lines")


def posting_rate_by_month(timeclock: DataFrame, posted: DataFrame) -> DataFrame:
    """Unjustified lines per month and kind, and how many of them were posted."""
    from rollcall.plans.audit import UNJUSTIFIED
    rows = timeclock.where(F.col("mf").contains(UNJUSTIFIED) & F.col("data_frequencia").isNotNull())
    keys = ["matricula", "vinculo", "data_frequencia"]
    marked = rows.join(posted.select(*keys, F.lit(True).alias("_posted")), keys, "left")
    kind = (F.when(F.col("setor").isNull(), "none").when(F.col("setor").rlike("^[0-9]"), SCHOOL)
            .otherwise(ADMIN))
    month = F.trunc(F.col("data_frequencia").cast("date"), "month")
    grouped = marked.groupBy(month.alias("month"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("_posted").alias("posted"))
    return grouped.select("month", "kind", "lines", "posted", (F.col("lines") - F.col("posted")).alias("unposted"),
                          (F.col("posted") / F.col("lines")).alias("rate"))


def absence_rate_by_unit(timeclock: DataFrame, dimension: DataFrame, start, end) -> DataFrame:
    """Share of time-clock lines that are unjustified absences per kind, region and unit."""
    from rollcall.plans.audit import UNJUSTIFIED, period_bound, place_absences
    lo, hi = period_bound(start), period_bound(end)
    rows = timeclock.where(F.col("setor").isNotNull() & F.col("data_frequencia").between(lo, hi))
    placed = place_absences(rows, dimension).where(F.col("status") == "ok")
    grouped = placed.groupBy("kind", "dre", "unit").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("mf").contains(UNJUSTIFIED)).alias("unjustified"))
    return grouped.select("kind", "dre", "unit", "lines", "unjustified",
                          (F.col("unjustified") / F.col("lines")).alias("rate"))
