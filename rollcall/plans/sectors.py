"""Workplace register, school sector lookup and region rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import (
    classify_region,
    sector_code,
    sector_description,
    strip_unicode,
    to_code,
    unit_label,
)
from rollcall.functions.regions import DEFAULT_REGION
from rollcall.operators import keep_first

# Unit type whose workplaces are run by municipalities and never audited.
MUNICIPAL_UNIT = "PREFEITURA MUNICIPAL"
# The two code columns of the register, the primary one first.
CODE_COLUMNS = ("cod_lotacao_seap", "cod_lotacao")


def unit_code_candidates(org_units: DataFrame, excluded_type: str = MUNICIPAL_UNIT) -> DataFrame:
    """Each code of each non-municipal unit as its own candidate row.

    A null unit type is kept.  A null, blank or non-integer code gives no row;
    repeated unit rows give repeated candidates.
    """
    kept = org_units.where(~F.col("tp_lotacao").eqNullSafe(excluded_type))
    stacked = kept.unpivot(["source_order", "dre", "municipio", "lotacao"], list(CODE_COLUMNS),
                           "code_column", "code_text")
    return (stacked.withColumn("cod_setor", to_code("code_text"))
            .where(F.col("cod_setor").isNotNull())
            .select(F.col("source_order").cast("bigint").alias("source_order"), "code_column", "cod_setor",
                    "dre", "municipio", "lotacao"))


def _code_priority() -> F.Column:
    """0 for the primary code column, 1 for the secondary one."""
    return F.when(F.col("code_column") == CODE_COLUMNS[0], 0).otherwise(1)


def sector_dimension(candidates: DataFrame) -> DataFrame:
    """One row per workplace code; a primary code beats a secondary one, then file order."""
    ranked = candidates.withColumn("_priority", _code_priority())
    first = keep_first(ranked, ["cod_setor"], ["_priority", "source_order"],
                       ["dre", "municipio", "lotacao", "code_column"])
    return first.select("cod_setor", "dre", "municipio", "lotacao", "code_column", "source_order")


def sector_code_collisions(candidates: DataFrame) -> DataFrame:
    """Codes offered by two or more candidates, with their variants and the winner."""
    ranked = candidates.withColumn("_priority", _code_priority())
    grouped = ranked.groupBy("cod_setor").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct(F.struct("dre", "municipio", "lotacao")).alias("variants"),
        F.min(F.struct("_priority", "source_order", "code_column")).alias("_winner"))
    return grouped.where(F.col("candidates") >= 2).select(
        "cod_setor", "candidates", "variants",
        F.col("_winner.source_order").alias("winner_source_order"),
        F.col("_winner.code_column").alias("winner_column"))


def school_sector_lookup(timeclock: DataFrame, dimension: DataFrame) -> DataFrame:
    """Code, description, label and region of each distinct school sector text.

    ``status`` is ``bad_code`` when the text before the first hyphen is not
    an integer, ``no_region`` when the code has no region in the register,
    and ``ok`` otherwise.
    """
    sectors = timeclock.select("setor").where(F.col("setor").rlike("^[0-9]")).distinct()
    coded = sectors.select("setor", sector_code("setor").alias("cod_setor"),
                           sector_description("setor").alias("descricao"))
    dim = dimension.select("cod_setor", "dre", "municipio")
    joined = coded.join(dim, "cod_setor", "left")
    status = (F.when(F.col("cod_setor").isNull(), "bad_code")
              .when(F.col("dre").isNull(), "no_region").otherwise("ok"))
    return joined.select("setor", "cod_setor", "descricao", unit_label("cod_setor", "descricao").alias("unit"),
                         "dre", "municipio", status.alias("status"))


def reject_unit_candidates(rejects: DataFrame, org_units: DataFrame) -> DataFrame:
    """The registered units named like each school sector whose absences were rejected.

    Names are compared without regard to letter case and outer white space. Rejects
    are counted per sector text before the join. A sector without a unit of its name
    stays, with null unit columns, and a unit listed twice is two candidates.
    """
    sectors = rejects.where(F.col("reason").isin("bad_code", "no_region")).groupBy("setor", "reason").agg(
        F.count(F.lit(1)).alias("rejects"))
    named = sectors.withColumn("_name", F.upper(strip_unicode(sector_description("setor"))))
    units = org_units.withColumn("_name", F.upper(strip_unicode("lotacao")))
    return named.join(units, "_name", "left").select(
        "setor", "reason", "rejects", F.col("source_order").cast("bigint").alias("source_order"), "tp_lotacao", "lotacao",
        "dre", "municipio", "cod_lotacao_seap", "cod_lotacao")


def region_of_sector(timeclock: DataFrame) -> DataFrame:
    """Region and cleaned unit label of each distinct administrative sector text."""
    sectors = timeclock.select("setor").where(F.col("setor").isNotNull() & ~F.col("setor").rlike("^[0-9]")) \
        .distinct()
    return sectors.select("setor", classify_region("setor").alias("dre"), strip_unicode("setor").alias("unit"))


def default_region_sectors(timeclock: DataFrame) -> DataFrame:
    """Administrative sectors no rule recognises, with their line counts.

    Lines are counted per exact text before the rules run, so the rules are
    evaluated once per distinct text rather than once per line.
    """
    counts = (timeclock.where(F.col("setor").isNotNull() & ~F.col("setor").rlike("^[0-9]"))
              .groupBy("setor").agg(F.count(F.lit(1)).alias("lines")))
    return counts.where(classify_region("setor") == DEFAULT_REGION).select("setor", "lines")
