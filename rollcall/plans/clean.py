"""Typed forms of the exports and the shared id and date rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions import parse_day_first, posted_quantity, read_decimal, to_id
from rollcall.functions.text import POSTED_CODES
from rollcall.operators import keep_first


def clean_timeclock(timeclock: DataFrame) -> DataFrame:
    """One typed row per time-clock line, repeats and bad values included.

    Ids follow the lenient id rule (bad or null ids read as 0) and the day
    follows the day-first rule (null where it does not parse); every other
    column is copied exactly as exported.
    """
    return timeclock.select(
        F.col("source_order").cast("bigint").alias("source_order"),
        "export_name", "setor", "nome",
        to_id("matricula").alias("matricula"),
        to_id("vinculo").alias("vinculo"),
        "mf",
        parse_day_first("data_frequencia").alias("data_frequencia"),
        "hora_executada", "saldo_faltante",
    )


def clean_leaves(leaves: DataFrame) -> DataFrame:
    """One typed row per leave with the report's key names; no row is dropped."""
    return leaves.select(
        F.col("source_order").cast("bigint").alias("source_order"),
        to_id("func").alias("matricula"),
        to_id("vinc").alias("vinculo"),
        "tipo",
        parse_day_first("data_inicial").alias("data_inicial"),
        parse_day_first("data_final").alias("data_final"),
    )


def unjustified_postings(postings: DataFrame, codes=POSTED_CODES) -> DataFrame:
    """Every posting whose code is exactly one of ``codes``, with its job, day and amount typed.

    ``amount`` is the number as posted, in days or minutes, and ``qtd`` the same in days or hours.
    """
    return postings.where(F.col("frequencia").isin(list(codes))).select(
        to_id("numfunc").alias("matricula"),
        to_id("numvinc").alias("vinculo"),
        parse_day_first("dtini").alias("data_frequencia"),
        "frequencia",
        posted_quantity("frequencia", "quantidade").alias("qtd"),
        read_decimal("quantidade").alias("amount"),
        F.col("source_order").cast("bigint").alias("source_order"),
    )


def posted_absences(postings: DataFrame, codes=POSTED_CODES) -> DataFrame:
    """Postings under the unjustified-absence codes, one row per job and day.

    Codes must match exactly.  Among postings of one (matricula, vinculo,
    day), where a null day is one value, the one first in the export wins;
    ``qtd`` is its amount in days, code 34 being converted from minutes.
    """
    first = keep_first(unjustified_postings(postings, codes), ["matricula", "vinculo", "data_frequencia"],
                       ["source_order"], ["frequencia", "qtd"])
    return first.select("matricula", "vinculo", "data_frequencia", "frequencia", "qtd", "source_order")


def id_text_values(*columns: DataFrame) -> DataFrame:
    """Every distinct non-null id text in the given one-column frames, with its value."""
    texts = None
    for df in columns:
        one = df.select(F.col(df.columns[0]).cast("string").alias("text"))
        texts = one if texts is None else texts.unionByName(one)
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", to_id("text").alias("value"))


def day_first_dates(*columns: DataFrame) -> DataFrame:
    """Every distinct non-null date text in the given one-column frames, read day first."""
    texts = None
    for df in columns:
        one = df.select(F.col(df.columns[0]).cast("string").alias("text"))
        texts = one if texts is None else texts.unionByName(one)
    distinct = texts.where(F.col("text").isNotNull()).distinct()
    return distinct.select("text", parse_day_first("text").alias("parsed"))
