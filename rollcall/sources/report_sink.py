"""Writing the report partitioned by sheet, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions import parse_day_first
from rollcall.schemas import ANNOTATED_COLUMNS, REPORT_COLUMNS

_TYPES = {
    "matricula": T.LongType(), "vinculo": T.LongType(), "data_frequencia": T.TimestampNTZType(),
}


def report_schema(columns) -> T.StructType:
    """Schema of a written report with the given columns."""
    return T.StructType([T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in columns])


def _csv_day(c: str) -> F.Column:
    """A day as day-first text, with the time of day only when it is not midnight."""
    midnight = F.date_format(F.col(c), "HH:mm:ss") == "00:00:00"
    return F.when(midnight, F.date_format(F.col(c), "dd/MM/yyyy")) \
        .otherwise(F.date_format(F.col(c), "dd/MM/yyyy HH:mm:ss"))


def _csv_options(day_first: bool) -> dict[str, str]:
    # Nulls are written as \N and empty text as "", and no white space is
    # trimmed, so every value reads back as written.
    options = {"header": "true", "nullValue": "\\N", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return options


# Characters that would break a CSV line or a folder name, and how they are written.
_ESCAPES = {"\n": "\\n", "\r": "\\r", "\x00": "\\0"}
# Spark reads folders of these names as null, so such texts get a mark in front.
_NULL_FOLDERS, _MARK = ("", "__HIVE_DEFAULT_PARTITION__"), "\\e"


def _escaped(c: str) -> F.Column:
    """Text on one line: a CSV row with a line break could not be split among tasks."""
    text = F.replace(F.col(c), F.lit("\\"), F.lit("\\\\"))
    for char, written in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(written))
    return text


def _unescaped(c: F.Column | str) -> F.Column:
    def plain(part: F.Column) -> F.Column:
        for char, written in _ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(char))
        return part

    # Between two doubled backslashes every other backslash begins an escape.
    return F.array_join(F.transform(F.split(c, r"\\\\", -1), plain), "\\")


def _folder_name(c: str) -> F.Column:
    return F.when(F.col(c).isin(*_NULL_FOLDERS), F.concat(F.lit(_MARK), F.col(c))).otherwise(_escaped(c))


def _from_folder_name(c: str) -> F.Column:
    marked = F.col(c).startswith(_MARK)
    return F.when(marked, F.substring(c, len(_MARK) + 1, 1 << 30)).otherwise(_unescaped(c))


def _text_columns(columns) -> list[str]:
    return [c for c in columns if c not in _TYPES and c != "sheet"]


def write_report(df: DataFrame, path: str, fmt: str = "parquet", day_first_dates: bool = False) -> None:
    """Write ``df`` under ``path`` with one folder per ``sheet`` value that has rows.

    Earlier content of ``path`` is replaced as a whole (static overwrite),
    never appended to; files appear only when the job commits.  Rows are
    rebalanced by sheet, so that Spark splits a large sheet by its size.
    CSV keeps nulls apart from empty text and writes line breaks as ``\\n``. Folder
    names do the same, so that every sheet value reads back as it was.
    CSV days are text: ``yyyy-MM-dd HH:mm:ss``, or with ``day_first_dates``
    ``dd/MM/yyyy`` (plus `` HH:mm:ss`` when the time is not midnight, so no
    time is lost); both read back with the day-first rule.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported report format: {fmt}")
    if fmt == "csv":
        df = df.withColumns({c: _escaped(c) for c in _text_columns(df.columns)})
        if "data_frequencia" in df.columns:
            rendered = _csv_day("data_frequencia") if day_first_dates else \
                F.date_format("data_frequencia", "yyyy-MM-dd HH:mm:ss")
            df = df.withColumn("data_frequencia", rendered)
    df = df.withColumn("sheet", _folder_name("sheet"))
    writer = df.hint("rebalance", "sheet").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.partitionBy("sheet")
    if fmt == "csv":
        writer.options(**_csv_options(day_first_dates)).csv(path)
    else:
        writer.parquet(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet", columns=None,
                day_first_dates: bool = False) -> DataFrame:
    """Rows of a written report, with ``sheet`` recovered from the folder names."""
    if columns is None:
        columns = ANNOTATED_COLUMNS if _has_licenca(spark, path, fmt) else REPORT_COLUMNS
    schema = report_schema([c for c in columns if c != "sheet"] + ["sheet"])
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) if f.name == "data_frequencia"
                                    else f for f in schema.fields])
        df = spark.read.schema(text_schema).options(**_csv_options(day_first_dates)).csv(path)
        if "data_frequencia" in df.columns:
            df = df.withColumn("data_frequencia", parse_day_first("data_frequencia"))
        df = df.withColumns({c: _unescaped(c) for c in _text_columns(df.columns)})
    else:
        df = spark.read.schema(schema).parquet(path)
    return df.withColumn("sheet", _from_folder_name("sheet")).select(*columns)


def _has_licenca(spark: SparkSession, path: str, fmt: str) -> bool:
    if fmt == "csv":
        first = spark.read.option("header", "true").csv(path).columns
    else:
        first = spark.read.parquet(path).columns
    return any(c.lower() == "licenca" for c in first)
