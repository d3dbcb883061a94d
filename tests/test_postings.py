"""Postings that come late, twice or under another contract, on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.plans import audit as A
from rollcall.plans import postings as P
from rollcall.plans import sectors as S
from rollcall.schemas import REPORT_COLUMNS
from rollcall.streaming.audit_stream import _still_unposted

MARCH = [dt.datetime(2025, 3, day) for day in range(1, 32)]
CODE = "8 - FALTA INJUSTIFICADA"
LINE = "source_order long, setor string, matricula long, vinculo long, mf string, data_frequencia timestamp_ntz"
POSTING = "source_order long, numfunc string, numvinc string, dtini string, frequencia string, quantidade string"


@pytest.fixture(scope="module")
def absences(spark):
    rows = [(1, "GABINETE", 1, 1, "X", MARCH[2]), (2, "GABINETE", 1, 1, "X", MARCH[2]), (3, "GABINETE", 2, 1, "X", MARCH[2]),
            (4, "GABINETE", 3, 1, "X", MARCH[3]), (5, "GABINETE", 4, 1, "X", MARCH[3]), (6, "SINOP", 5, 1, "X", MARCH[3]), (7, None, 6, 1, "X", MARCH[3])]
    return spark.createDataFrame(rows, LINE)


@pytest.fixture(scope="module")
def delays(spark, absences):
    postings = [(1, "1", "1", "03/03/2025", CODE, "1"), (2, "1", "1", "03/03/2025", CODE, "1"), (3, "2", "1", "03/03/2025", CODE, "1"),
                (4, "3", "1", "04/03/2025", CODE, "1"), (5, "9", "1", "04/03/2025", CODE, "1"), (6, "5", "1", "04/03/2025", "9 - OUTRO", "1")]
    times = [(1, "06/03/2025 08:00"), (2, "05/03/2025 23:59"), (3, "soon"), (4, "01/03/2025"), (5, "05/03/2025"), (6, "05/03/2025")]
    return P.posting_delay(absences, spark.createDataFrame(postings, POSTING), spark.createDataFrame(times, "source_order long, lancado_em string"))


def test_posting_delay(delays):
    assert {(r.source_order, r.delay_days) for r in delays.collect()} == {(1, 3), (2, 2), (3, None), (4, -3)}


def test_posting_backlog(spark, absences, delays):
    units = spark.createDataFrame([], "cod_setor long, dre string, municipio string")
    placed = A.place_absences(absences, units)
    got = {(r.dre, r.day.day): r.open for r in P.posting_backlog(placed, delays, "2025-03-01", "2025-03-06").collect()}
    assert got == {**{("ORGAO CENTRAL", d): n for d, n in zip(range(1, 7), [0, 0, 1, 2, 1, 1])}, **{("DRE SINOP", d): int(d >= 4) for d in range(1, 7)}}
    assert P.posting_backlog(placed, delays, "2025-03-02", "2025-03-01").count() == 0
    short = P.posting_backlog(placed, delays, "2025-03-01", "2025-03-03").where("dre = 'DRE SINOP'").collect()
    assert [r.open for r in short] == [0, 0, 0]


def test_misposted_absences(spark):
    report = [("S", "admin", "D", None, "U", "N", m, v, "M", day, None) for m, v, day in [(1, 1, MARCH[2]), (0, 1, MARCH[2]), (2, 1, MARCH[2]), (3, 1, MARCH[2])]]
    report = spark.createDataFrame(report, ", ".join(f"{c} {'long' if c in ('matricula', 'vinculo') else 'timestamp_ntz' if c == 'data_frequencia' else 'string'}" for c in REPORT_COLUMNS))
    late = MARCH[2].replace(hour=14)
    posted = spark.createDataFrame([(1, 2, MARCH[2], "a"), (1, 1, late, "b"), (0, 2, MARCH[2], "c"), (2, 2, MARCH[2], "d"), (3, 0, MARCH[3], "e"), (3, 5, None, "f")],
                                   "matricula long, vinculo long, data_frequencia timestamp_ntz, frequencia string")
    lines = spark.createDataFrame([(1, "x", 2, 2, "FALTA INJUSTIFICADA", MARCH[2]), (2, "x", 1, 2, "PRESENTE", MARCH[2])], LINE)
    got = {(r.matricula, r.posted_vinculo, r.posted_day, r.frequencia) for r in P.misposted_absences(report, posted, lines).collect()}
    assert got == {(1, 2, MARCH[2], "a"), (1, 1, late, "b")}


def test_reject_unit_candidates(spark):
    rejects = spark.createDataFrame([("bad_code", "12A- ee São João ")] * 2 + [("no_region", "7 EE X"), ("no_region", "8-EE Y"), ("null_sector", None)], "reason string, setor string")
    units = [(i, "T", "D", "M", name, "1", "2") for i, name in enumerate(["EE SÃO JOÃO", " Ee são joão", "EE SAO JOAO", None])]
    units = spark.createDataFrame(units, "source_order long, tp_lotacao string, dre string, municipio string, lotacao string, cod_lotacao_seap string, cod_lotacao string")
    got = {(r.setor[:2], r.rejects, r.source_order) for r in S.reject_unit_candidates(rejects, units).collect()}
    assert got == {("12", 2, 0), ("12", 2, 1), ("7 ", 1, None), ("8-", 1, None)}


def test_postings_so_far_are_never_broadcast(spark, capsys):
    keys = "matricula long, vinculo long, data_frequencia timestamp_ntz, bucket int"
    seen = spark.createDataFrame([(1, 1, MARCH[2], 0), (2, 1, MARCH[2], 1)], keys)
    left = _still_unposted(seen, seen.where("matricula = 1"))
    assert [r.matricula for r in left.collect()] == [2]
    left.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
