"""Data-quality counts of the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import parse_day_first, read_decimal, to_id
from rollcall.functions.text import POSTED_CODES

# Time-clock columns compared when looking for lines exported twice.
LINE_COLUMNS = ["setor", "nome", "matricula", "vinculo", "mf", "data_frequencia", "hora_executada",
                "saldo_faltante"]


def timeclock_quality(timeclock: DataFrame) -> DataFrame:
    """Per workbook: lines, unreadable ids and dates, missing markers and sectors, repeats.

    A line is a repeat when an earlier line (any workbook) has the same
    text in every column but the source order and workbook.  Every group of
    equal lines has exactly one first line, so the repeats of a workbook
    are its lines minus the groups whose first line it holds; this needs
    one aggregate over the groups and no join back to the lines.
    """
    counts = timeclock.groupBy("export_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(to_id("matricula") == 0).alias("bad_matricula"),
        F.count_if(to_id("vinculo") == 0).alias("bad_vinculo"),
        F.count_if(F.col("data_frequencia").isNull()).alias("null_date"),
        F.count_if(F.col("data_frequencia").isNotNull() & parse_day_first("data_frequencia").isNull())
        .alias("bad_date"),
        F.count_if(F.col("mf").isNull()).alias("null_mf"),
        F.count_if(F.col("setor").isNull()).alias("null_setor"))
    # Lines are shuffled before they are grouped, and by a digest of their text: few are repeated, so
    # grouping each split of the export first would only hold it sorted in memory.
    digest = F.unhex(F.sha2(F.to_json(F.array(*LINE_COLUMNS)), 256)).alias("_line")
    firsts = (timeclock.select(digest, "source_order", "export_name").repartition("_line").groupBy("_line")
              .agg(F.min(F.struct("source_order", "export_name")).alias("_first"))
              .groupBy(F.col("_first.export_name").alias("export_name"))
              .agg(F.count(F.lit(1)).alias("_firsts")))
    joined = counts.join(firsts, "export_name", "left")
    return joined.select("export_name", "lines", "bad_matricula", "bad_vinculo", "null_date", "bad_date",
                         "null_mf", "null_setor",
                         (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated"))


def _perhaps_repeated(timeclock: DataFrame) -> DataFrame:
    """All repeated lines, and few others.

    Only hashes of the lines are shuffled to find those that stand twice. They are marked in a
    table of 64 million bits at most, by which every task then keeps its lines. Another line
    that shares a bit is kept in vain.
    """
    line = F.xxhash64(*LINE_COLUMNS)
    marks = (timeclock.select(line.alias("_line")).groupBy("_line").count().where("count > 1")
             .groupBy(F.shiftrightunsigned("_line", 44).alias("_slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(_line, 38) & 63 as int))")).alias("_bits")))
    marked = (timeclock.withColumn("_line", line).withColumn("_slot", F.shiftrightunsigned("_line", 44))
              .join(F.broadcast(marks), "_slot"))
    return marked.where("shiftrightunsigned(_bits, cast(shiftrightunsigned(_line, 38) & 63 as int)) & 1 = 1").select(*timeclock.columns)


def repeated_timeclock_lines(timeclock: DataFrame) -> DataFrame:
    """Groups of two or more equal time-clock lines, with copies, first line and workbooks."""
    grouped = _perhaps_repeated(timeclock).groupBy(*LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("source_order").alias("first_order"),
        F.sort_array(F.collect_set("export_name")).alias("exports"))
    return grouped.where(F.col("copies") >= 2)


def postings_quality(postings: DataFrame, codes=POSTED_CODES) -> DataFrame:
    """Data-quality counts of the postings export, in one row."""
    kept = F.col("frequencia").isin(list(codes))
    key = F.struct(to_id("numfunc"), to_id("numvinc"), parse_day_first("dtini"))
    counts = postings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept"),
        F.count_if(F.col("frequencia").isNotNull() & ~kept).alias("other_code"),
        F.count_if(F.col("frequencia").isNull()).alias("null_code"),
        F.count_if(kept & parse_day_first("dtini").isNull()).alias("bad_date"),
        F.count_if(kept & read_decimal("quantidade").isNull()).alias("bad_quantity"),
        F.count_distinct(F.when(kept, key)).alias("_keys"))
    return counts.select("rows", "kept", "other_code", "null_code", "bad_date", "bad_quantity",
                         (F.col("kept") - F.col("_keys")).alias("repeated_keys"))
