"""Reading export tables from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import EXPORTS


class MissingColumnsError(ValueError):
    """An input lacks columns its job requires."""


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail naming every required column ``df`` lacks; otherwise return it unchanged."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def as_text(df: DataFrame, keep: Iterable[str] = ("source_order",)) -> DataFrame:
    """Every column as text, except those in ``keep`` (such as the source order)."""
    keep = set(keep)
    return df.select(*[F.col(c) if c in keep else F.col(c).cast("string").alias(c) for c in df.columns])


def read_export(spark: SparkSession, folder: str, name: str, text: bool = True) -> DataFrame:
    """Read export ``name`` from ``folder/name.parquet`` with its required columns.

    Only the columns the jobs use are selected, so the scan reads no others.
    With ``text`` (the default) each column but ``source_order`` is read as
    text, as the jobs expect raw exports.
    """
    columns = EXPORTS[name]
    df = require_columns(spark.read.parquet(os.path.join(folder, f"{name}.parquet")), columns, name)
    df = df.select(*columns)
    if text and name != "export_files":
        df = as_text(df)
    return df


class Exports:
    """The raw exports of one audit, read lazily from a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def timeclock(self) -> DataFrame:
        return read_export(self.spark, self.folder, "timeclock")

    @property
    def postings(self) -> DataFrame:
        return read_export(self.spark, self.folder, "postings")

    @property
    def org_units(self) -> DataFrame:
        return read_export(self.spark, self.folder, "org_units")

    @property
    def leaves(self) -> DataFrame:
        return read_export(self.spark, self.folder, "leaves")

    @property
    def posting_times(self) -> DataFrame:
        return read_export(self.spark, self.folder, "posting_times")

    @property
    def export_files(self) -> DataFrame:
        return read_export(self.spark, self.folder, "export_files")
