"""A small hand-derived audit, with odd rows, checked row by row."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.plans import audit as A
from rollcall.plans import clean as C
from rollcall.plans import leaves as L
from rollcall.plans import reports as P
from rollcall.plans import sectors as S
from rollcall.schemas import LEAVES_COLUMNS, ORG_UNITS_COLUMNS, POSTINGS_COLUMNS, TIMECLOCK_COLUMNS

# Invented exports for a February 2025 audit.
ORG_UNITS = [
    ("ESCOLA ESTADUAL", "DRE SINOP", "SINOP", "EE ALFA", "101", "202"),
    ("ESCOLA ESTADUAL", "DRE JUINA", "JUINA", "EE BETA", "202", "303"),
    ("PREFEITURA MUNICIPAL", "DRE CACERES", "CACERES", "EM GAMA", "404", "404"),
    (None, "DRE MATUPA", "MATUPA", "EE DELTA", "505", "505"),
]
POSTINGS = [
    ("1", "1", "03/02/2025", "8 - FALTA INJUSTIFICADA", "1"),
    ("1", "1", "03/02/2025", "34 - FALTA INJUSTIFICADA PROPORCIONAL", "30"),
    ("2", "1", "04/02/2025", "34 - FALTA INJUSTIFICADA PROPORCIONAL", "90"),
    ("2", "1", "05/02/2025", "1 - OUTRO CODIGO", "1"),
    ("6", "1", "10/02/2025", "8 - FALTA INJUSTIFICADA", "1"),
]
UNJ = "FALTA INJUSTIFICADA"
TIMECLOCK = [
    ("A", "0101-EE ALFA", "P1", "001", "1", UNJ, "03/02/2025", "00:00", "08:00"),
    ("A", "0101-EE ALFA", "P1", "001", "2", UNJ, "03/02/2025", "00:00", "08:00"),
    ("A", "202-EE BETA-ANEXO", "P2", "2.0", "1", UNJ, "04/02/2025", "06:30", "01:30"),
    ("A", "202-EE BETA-ANEXO", "P2", "2.0", "1", UNJ, "05/02/2025", "00:00", "08:00"),
    ("A", "404-EM GAMA", "P3", "3", "1", UNJ, "06/02/2025", "00:00", "08:00"),
    ("A", "505 - EE DELTA", "P4", "4", "1", UNJ, "28/02/2025", "00:00", "08:00"),
    ("A", "0101-EE ALFA", "P1", "001", "1", "FALTA JUSTIFICADA", "07/02/2025", "00:00", "08:00"),
    ("A", "0101-EE ALFA", "P1", "001", "1", UNJ, "01/03/2025", "00:00", "08:00"),
    ("A", "0101-EE ALFA", "P1", "001", "1", UNJ, "31/02/2025", "00:00", "08:00"),
    ("A", "0101-EE ALFA", "P1", "001", "1", None, "11/02/2025", "08:00", "00:00"),
    ("B", "202-EE BETA-ANEXO", "P2", "2", "1", UNJ, "05/02/2025", "00:10", "08:00"),
    ("B", "Polo Cuiabá e Sinop", "P5", "5", "1", UNJ, "01/02/2025", "00:00", "08:00"),
    ("B", "DRESNP GABINETE", "P6", "6", "1", UNJ, "10/02/2025", "00:00", "08:00"),
    ("B", "DRESNP GABINETE", "P6", "6", "1", UNJ, "11/02/2025", "00:00", "08:00"),
    ("B", "NUCLEO JUÍNA", "P7", "abc", "1", UNJ, "12/02/2025", "00:00", "08:00"),
    ("B", None, "P8", "8", "1", UNJ, "12/02/2025", "00:00", "08:00"),
    ("B", "77X-EE SEM CODIGO", "P9", "9", "1", UNJ, "12/02/2025", "00:00", "08:00"),
]
LEAVES = [
    ("1", "1", "FERIAS", "01/02/2025", "28/02/2025"),
    ("2", "1", "SAUDE", "04/02/2025", "06/02/2025"),
    ("2", "1", "FERIAS", "01/02/2025", "10/02/2025"),
    ("4", "1", "PREMIO", "20/02/2025", "28/02/2025"),
    ("5", "1", "SAUDE", "01/01/2025", None),
    ("6", "1", "SAUDE", "11/02/2025", "11/02/2025"),
    ("6", "1", None, "09/02/2025", "09/02/2025"),
]


def _frame(spark, rows, columns, prefix=()):
    data = [(i, *prefix, *r) for i, r in enumerate(rows)]
    schema = ", ".join(["source_order bigint"] + [f"{c} string" for c in columns[1:]])
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def golden(spark):
    tc_rows = [(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8]) for r in TIMECLOCK]
    timeclock = spark.createDataFrame(
        [(i, "PONTO_CAPITAL" if r[0] == "A" else "PONTO_INTERIOR", *row)
         for i, (r, row) in enumerate(zip(TIMECLOCK, tc_rows))],
        ", ".join(["source_order bigint"] + [f"{c} string" for c in TIMECLOCK_COLUMNS[1:]]))
    postings = _frame(spark, POSTINGS, POSTINGS_COLUMNS)
    org_units = _frame(spark, ORG_UNITS, ORG_UNITS_COLUMNS)
    leaves = _frame(spark, LEAVES, LEAVES_COLUMNS)
    unjustified = A.unjustified_in_period(C.clean_timeclock(timeclock), "2025-02-01", "2025-02-28")
    posted = C.posted_absences(postings)
    dimension = S.sector_dimension(S.unit_code_candidates(org_units))
    placed = A.place_absences(A.unposted_absences(unjustified, posted), dimension)
    report = A.audit_report(placed)
    checked = L.leave_check(report, C.clean_leaves(leaves))
    return {"posted": posted, "dimension": dimension, "report": report, "checked": checked,
            "rejects": A.audit_rejects(placed)}


def test_sector_dimension_and_postings(golden):
    assert sorted(r.cod_setor for r in golden["dimension"].collect()) == [101, 202, 303, 505]
    winner = {r.cod_setor: r.lotacao for r in golden["dimension"].collect()}
    assert winner[202] == "EE BETA"  # primary code beats the earlier secondary one
    assert sorted(r.qtd for r in golden["posted"].collect()) == [1.0, 1.0, 1.5]


def test_report_rows(golden):
    got = sorted((r.sheet, r.kind, r.dre, r.municipio, r.unit, r.nome, r.matricula, r.vinculo,
                  r.data_frequencia.date(), r.licenca) for r in golden["checked"].collect())
    d = dt.date
    assert got == sorted([
        ("ESCOLA JUINA", "school", "DRE JUINA", "JUINA", "202 - EE BETA-ANEXO", "P2", 2, 1, d(2025, 2, 5), "SAUDE"),
        ("ESCOLA MATUPA", "school", "DRE MATUPA", "MATUPA", "505 -  EE DELTA", "P4", 4, 1, d(2025, 2, 28), "PREMIO"),
        ("DRE METROPOLITANA", "admin", "DRE METROPOLITANA", None, "Polo Cuiabá e Sinop", "P5", 5, 1,
         d(2025, 2, 1), None),
        ("ESCOLA SINOP", "school", "DRE SINOP", "SINOP", "101 - EE ALFA", "P1", 1, 2, d(2025, 2, 3), None),
        ("DRE SINOP", "admin", "DRE SINOP", None, "DRESNP GABINETE", "P6", 6, 1, d(2025, 2, 11), "SAUDE"),
        ("ORGAO CENTRAL", "admin", "ORGAO CENTRAL", None, "NUCLEO JUÍNA", "P7", 0, 1, d(2025, 2, 12), None),
    ])


def test_rejects(golden):
    got = sorted((r.reason, r.nome) for r in golden["rejects"].collect())
    assert got == [("bad_code", "P9"), ("no_region", "P3"), ("null_sector", "P8")]


def test_summary(golden):
    summary = P.report_summary(golden["report"], golden["rejects"], golden["checked"]).collect()[0]
    assert summary.asDict() == {"regions": 5, "sheets": 6, "rows": 6, "school_rows": 3, "admin_rows": 3,
                                "rejects": 3, "covered": 3}
    order = [(r.dre, r.kind) for r in P.sheet_index(golden["report"]).orderBy("position").collect()]
    assert order == [("DRE JUINA", "school"), ("DRE MATUPA", "school"), ("DRE METROPOLITANA", "admin"),
                     ("DRE SINOP", "school"), ("DRE SINOP", "admin"), ("ORGAO CENTRAL", "admin")]
