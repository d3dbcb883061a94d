"""The column rules on hand-picked texts, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.functions import (
    REGION_RULES,
    classify_region,
    clock_minutes,
    parse_day_first,
    read_decimal,
    sector_code,
    sector_description,
    sector_kind,
    sheet_name,
    strip_unicode,
    to_code,
    to_id,
    unit_label,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_ids(spark):
    texts = ["001234", "1234.0", "12.9", "1e3", "S/N", "12a", "#REF!", " 42 ", "1,5", None, "-7.9",
             "99999999999999999999", "NaN", ""]
    assert _one(spark, to_id, texts) == [1234, 1234, 12, 1000, 0, 0, 0, 42, 0, 0, -7, 0, 0, 0]


def test_ids_with_exponents_keep_every_digit(spark):
    texts = {"1.23456789012e11": 123456789012, "99999.9999999999e-1": 9999, "-12.5E1": -125, ".5e1": 5, "5.e-1": 0, "0e99": 0, "000012e-1": 1,
             "9223372036854775807e0": 2**63 - 1, "922337203685477580.8e1": 0, "0.000000000000000000001e22": 10, "1e19": 0, "1e-99": 0,
             "1e99999999999": 0, "1e2147483647": 0, "1e-2147483648": 0, "12.99999999999999999999": 12, "-0.9": 0, "+7": 7, "1e": 0, "e5": 0}
    assert dict(zip(texts, _one(spark, to_id, list(texts)))) == texts


def test_strict_codes(spark):
    assert _one(spark, to_code, ["0101", " 202 ", "12.0", "123A", "", None]) == [101, 202, None, None, None, None]


def test_day_first_dates(spark):
    texts = ["03/02/2025", "3/2/2025 14:30", "3/2/2025 14:30:15", "2025-02-03 00:00:00", "2025-02-03",
             "31/02/2025", "00/01/2025", "15/03/25", "2025-13-01", "N/D", "29/02/2024", "1/1/2025 24:00",
             " 03/02/2025", "2025-2-3", "31/12/9999", None]
    expected = [dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 3, 14, 30), dt.datetime(2025, 2, 3, 14, 30, 15),
                dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 3), None, None, None, None, None,
                dt.datetime(2024, 2, 29), None, None, None, dt.datetime(9999, 12, 31), None]
    assert _one(spark, parse_day_first, texts) == expected


def test_clock_minutes(spark):
    texts = ["07:30", "7:05", "00:00", "99:59", "07:60", "007:30", " 07:30", "07:30\n", "-1:00", "7", "", None]
    assert _one(spark, clock_minutes, texts) == [450, 425, 0, 5999] + [None] * 8


def test_dot_decimal_amounts(spark):
    assert _one(spark, read_decimal, ["30", "30.0", "1,5", "NA", None, " 2.5 "]) == [30.0, 30.0, None, None, None, 2.5]


@pytest.mark.parametrize("keywords,region", REGION_RULES)
def test_every_region_keyword(spark, keywords, region):
    texts = [f"unidade de {k.lower()} sede" for k in keywords]
    assert _one(spark, classify_region, texts) == [region] * len(keywords)


def test_region_rule_order_and_accents(spark):
    texts = ["Polo Cuiabá e Sinop", "NUCLEO JUÍNA", "VÁRZEA GRANDE", "QUERÊNCIA", "DRESNP GABINETE", "X", None]
    assert _one(spark, classify_region, texts) == [
        "DRE METROPOLITANA", "ORGAO CENTRAL", "ORGAO CENTRAL", "ORGAO CENTRAL", "DRE SINOP", "ORGAO CENTRAL", None]


def test_sector_parts_and_labels(spark):
    texts = ["0505 - EE DELTA", "202-EE BETA-ANEXO", "0101", "123A-EE X", " 0707-EE Y", "COORD", None]
    df = spark.createDataFrame([(t,) for t in texts], "setor string")
    rows = df.select(sector_kind("setor").alias("k"), sector_code("setor").alias("c"),
                     sector_description("setor").alias("d"),
                     unit_label(sector_code("setor"), sector_description("setor")).alias("u")).collect()
    assert [tuple(r) for r in rows] == [
        ("school", 505, " EE DELTA", "505 -  EE DELTA"),
        ("school", 202, "EE BETA-ANEXO", "202 - EE BETA-ANEXO"),
        ("school", 101, None, None),
        ("school", None, "EE X", None),
        ("admin", 707, "EE Y", "707 - EE Y"),
        ("admin", None, None, None),
        (None, None, None, None),
    ]


def test_strip_unicode_and_sheet_names(spark):
    assert _one(spark, strip_unicode, ["  DRE SINOP  ", "  x\ty  "]) == ["DRE SINOP", "x\ty"]
    df = spark.createDataFrame([("DRE SINOP", "school"), ("DRE SINOP", "admin"),
                                ("DRE " + "X" * 40, "admin"), ("ORGAO CENTRAL", "school")], "dre string, kind string")
    assert [r[0] for r in df.select(sheet_name("dre", "kind")).collect()] == [
        "ESCOLA SINOP", "DRE SINOP", ("DRE " + "X" * 40)[:31], "ORGAO CENTRAL"]


def test_ids_truncate_and_dates_match_whole(spark):
    row = spark.sql("select '12.99999999999' as i, '-0.99999999999' as n, '03/02/2025\\n' as d").select(to_id("i"), to_id("n"), parse_day_first("d")).first()
    assert tuple(row) == (12, 0, None)
