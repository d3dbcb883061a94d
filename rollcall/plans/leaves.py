"""The leave check and the leave analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import clock_minutes, parse_day_first, to_id
from rollcall.operators import covered_points, covering_values, first_cover, merge_spans, overlapping_pairs
from rollcall.plans.audit import period_bound
from rollcall.schemas import JOB_KEYS, REPORT_COLUMNS, REPORT_KEY


def label_first_leave(rows: DataFrame, leaves: DataFrame, at: str = "data_frequencia",
                      out: str = "licenca", covered: str | None = None) -> DataFrame:
    """Add the ``tipo`` of the first covering leave in file order as ``out``.

    A leave covers a row of the same job when ``data_inicial <= at <=
    data_final``, both bounds present, times included.  A row no leave
    covers, or whose first cover has a null type, gets null.  With
    ``covered``, a boolean column also says whether any leave covers it.
    Any existing column named ``out`` (in any letter case) is replaced.
    """
    drop = [c for c in rows.columns if c.lower() == out.lower()]
    rows = rows.drop(*drop)
    labelled = first_cover(rows, leaves, JOB_KEYS, at, "data_inicial", "data_final", "source_order", "tipo",
                           out="_cover")
    cols = [c for c in rows.columns] + [F.col("_cover.value").alias(out)]
    if covered:
        cols.append(F.col("_cover").isNotNull().alias(covered))
    return labelled.select(*cols)


def leave_check(report: DataFrame, leaves: DataFrame) -> DataFrame:
    """Each report row with ``licenca``, the type of its first covering leave; same row count."""
    return label_first_leave(report, leaves).select(*REPORT_COLUMNS, "licenca")


def false_absences(checked: DataFrame) -> DataFrame:
    """Report rows covered by a leave with a type: absences not to post."""
    return checked.where(F.col("licenca").isNotNull())


def absences_to_post(checked: DataFrame) -> DataFrame:
    """Report rows with no leave label: the absences the regional offices must post."""
    return checked.where(F.col("licenca").isNull()).select(*REPORT_COLUMNS)


def relevant_leaves(leaves: DataFrame, report: DataFrame) -> DataFrame:
    """Leaves of employees present in the report, matched on employee number only."""
    return leaves.join(report.select("matricula").distinct(), "matricula", "left_semi").select(*leaves.columns)


def posted_absences_on_leave(posted: DataFrame, leaves: DataFrame, start, end) -> DataFrame:
    """Posted absences in the period on a day the job was on leave, with the first leave's type."""
    lo, hi = period_bound(start), period_bound(end)
    in_period = posted.where(F.col("data_frequencia").between(lo, hi))
    labelled = label_first_leave(in_period, leaves, covered="_covered")
    return labelled.where("_covered").select("matricula", "vinculo", "data_frequencia", "frequencia", "qtd",
                                             "licenca")


def leave_overlap_by_unit(report: DataFrame, leaves: DataFrame) -> DataFrame:
    """Per unit, how many report absences are covered by leaves of two or more distinct types."""
    several = multi_type_leave_cover(report, leaves)
    return several.groupBy("kind", "dre", "unit").agg(F.count(F.lit(1)).alias("absences"))


def multi_type_leave_cover(report: DataFrame, leaves: DataFrame) -> DataFrame:
    """Report rows covered by leaves of two or more distinct types, with the types sorted."""
    types = covering_values(report, leaves, JOB_KEYS, "data_frequencia", "data_inicial", "data_final", "tipo",
                            out="leave_types")
    several = types.where(F.size("leave_types") >= 2)
    return report.join(several, [*JOB_KEYS, "data_frequencia"], "inner").select(*REPORT_KEY, "leave_types")


def leaves_with_work(leaves: DataFrame, timeclock: DataFrame) -> DataFrame:
    """Leaves on whose days the time clock shows hours worked, with the number of such dates and the first and last.

    Jobs with an unreadable id, which read as 0, are left out. Overlapping leaves
    each count the dates they cover.
    """
    readable = (F.col("matricula") != 0) & (F.col("vinculo") != 0)
    worked = timeclock.where(readable & (clock_minutes("hora_executada") > 0))
    covered = covered_points(leaves.where(readable), worked, JOB_KEYS, "data_frequencia", "data_inicial", "data_final", "source_order")
    dates = covered.select("source_order", F.col("data_frequencia").cast("date").alias("_date")).distinct()
    found = dates.groupBy("source_order").agg(F.count(F.lit(1)).alias("worked_days"), F.min("_date").alias("first_worked"),
                                              F.max("_date").alias("last_worked"))
    # The leaves join by a shuffle: compressed they look small enough to broadcast through the driver.
    return leaves.join(found.hint("merge"), "source_order").select(*leaves.columns, "worked_days", "first_worked", "last_worked")


def overlapping_leaves(leaves: DataFrame) -> DataFrame:
    """Pairs of valid leaves of one job whose closed intervals share an instant."""
    pairs = overlapping_pairs(leaves, JOB_KEYS, "data_inicial", "data_final", "source_order", "tipo")
    return pairs.select("matricula", "vinculo", "first_order", "second_order",
                        F.col("first_value").alias("first_tipo"), F.col("second_value").alias("second_tipo"),
                        "overlap_start", "overlap_end")


def leave_spans(leaves: DataFrame) -> DataFrame:
    """Maximal spans covered by at least one valid leave, per job."""
    spans = merge_spans(leaves, JOB_KEYS, "data_inicial", "data_final")
    return spans.select("matricula", "vinculo", "span_start", "span_end", F.col("members").alias("leaves"))


def leave_quality(raw: DataFrame) -> DataFrame:
    """Data-quality counts of the leave export, in one row.

    Equal rows are grouped first (the partial aggregation keeps a hot group
    of copies on the map side), and the flags are summed over the groups.
    """
    value_cols = [c for c in raw.columns if c != "source_order"]
    typed = raw.select(*value_cols,
                       parse_day_first("data_inicial").alias("_start"),
                       parse_day_first("data_final").alias("_end"),
                       to_id("func").alias("_func"), to_id("vinc").alias("_vinc"))
    bad_id = (F.col("func").isNull() | F.col("vinc").isNull() | (F.col("_func") == 0) | (F.col("_vinc") == 0))
    flags = {
        "null_start": F.col("_start").isNull(),
        "null_end": F.col("_end").isNull(),
        "reversed": F.col("_end") < F.col("_start"),
        "bad_id": bad_id,
        "null_tipo": F.col("tipo").isNull(),
    }
    groups = typed.groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(test).alias(name) for name, test in flags.items()])
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in flags],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeated"))
