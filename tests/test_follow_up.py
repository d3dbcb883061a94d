"""Follow-up of jobs and of absences still to be posted, on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollcall import catalog
from rollcall.plans import audit as A
from rollcall.plans import clean as C
from rollcall.plans import follow_up as U
from rollcall.plans import leaves as L
from rollcall.plans import postings as P
from rollcall.plans import run as R
from rollcall.sources.tables import Exports
from tests.helpers import assert_same_rows, spark_rows

MARKED, PARTIAL = "FALTA INJUSTIFICADA", "FALTA INJUSTIFICADA PROPORCIONAL"
LEAVE = "source_order long, matricula long, vinculo long, tipo string, data_inicial timestamp_ntz, data_final timestamp_ntz"


def _day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=n)


def test_habitual_absence(spark):
    lines = [(1, 1, MARKED, _day(n)) for n in (0, 5, 9, 10, 30, 31, 32, 33)] + [(1, 1, MARKED, _day(0, 14)), (1, 1, MARKED, _day(0)), (1, 1, "PRESENTE", _day(1))]
    lines += [(2, 1, MARKED, _day(n)) for n in (0, 10, 20)] + [(0, 1, MARKED, _day(n)) for n in range(9)]
    lines += [(3, 1, MARKED, _day(n)) for n in (0, 1, 2)] + [(3, 1, MARKED, None), (3, 1, None, _day(3))]
    lines += [(4, 1, MARKED, _day(n, 8)) for n in (0, 1, 2)]
    leaves = [(1, 1, 1, None, _day(33), _day(33)), (2, 3, 1, "X", _day(2), _day(2)), (3, 3, 1, "X", _day(0), None), (4, 4, 1, "X", _day(2), _day(2))]
    timeclock = spark.createDataFrame(lines, "matricula long, vinculo long, mf string, data_frequencia timestamp_ntz")
    got = U.habitual_absence(timeclock, spark.createDataFrame(leaves, LEAVE), days=3, span=10)
    # Day 0 lies ten days before day 10, just outside a span of ten; a leave up to midnight leaves 8 o'clock uncovered.
    assert {tuple(r) for r in got.collect()} == {
        (1, 1, _day(9).date(), 3, _day(9).date()), (4, 1, _day(2).date(), 3, _day(2).date())}


def test_leaves_with_work(spark):
    lines = [(1, 1, _day(3), "08:00"), (1, 1, _day(3, 14), "04:00"), (1, 1, _day(3), "08:00"), (1, 1, _day(4), "00:00"), (1, 1, _day(5), None),
             (1, 1, _day(6), "0:01"), (1, 1, _day(7, 9), "08:00"), (0, 1, _day(3), "08:00"), (1, 1, None, "08:00"), (2, 1, _day(3), "8h")]
    leaves = [(1, 1, 1, "A", _day(3), _day(7)), (2, 1, 1, "A", _day(3), _day(7)), (3, 1, 1, None, _day(3, 1), _day(8)), (4, 1, 1, "B", _day(4), _day(5)),
              (5, 0, 1, "A", _day(3), _day(7)), (6, 2, 1, "A", _day(3), _day(7)), (7, 1, 1, "A", _day(3), None), (8, 1, 1, "A", _day(7), _day(3))]
    timeclock = spark.createDataFrame(lines, "matricula long, vinculo long, data_frequencia timestamp_ntz, hora_executada string")
    got = L.leaves_with_work(spark.createDataFrame(leaves, LEAVE), timeclock).collect()
    assert {(r.source_order, r.worked_days, r.first_worked, r.last_worked) for r in got} == {
        (1, 2, _day(3).date(), _day(6).date()), (2, 2, _day(3).date(), _day(6).date()), (3, 3, _day(3).date(), _day(7).date())}


def test_leaves_with_work_broadcasts_no_leaves(spark, capsys):
    day = F.lit(_day(0)).cast("timestamp_ntz")
    jobs = [(F.col("id") + 1).alias(c) for c in ("matricula", "vinculo")]
    leaves = spark.range(3).select(F.col("id").alias("source_order"), *jobs, F.lit("X").alias("tipo"), day.alias("data_inicial"), day.alias("data_final"))
    L.leaves_with_work(leaves, spark.range(3).select(*jobs, day.alias("data_frequencia"), F.lit("08:00").alias("hora_executada"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_recovered_job_ids(spark):
    lines = [("S", "Ana", 1, 1), ("S", " ANA\u00a0", 1, 1), ("S", "ANA", 1, 2), ("S", "BIA", 3, 1), ("T", "BIA", 4, 1), (None, "CID", 5, 1), ("S", " ", 6, 1),
             ("S", "ana", 1, 0), ("S", "ANA", 0, 2), ("S", "ANA", 0, 0), ("S", "BIA", 0, 0), ("S", "BIA", 4, 0), (None, "CID", 0, 1), ("S", " ", 0, 1),
             ("S", None, 0, 1), ("S ", "BIA", 0, 1), ("S", "BIÁ", 0, 1)]
    timeclock = spark.createDataFrame([(i, *row) for i, row in enumerate(lines)], "source_order long, setor string, nome string, matricula long, vinculo long")
    got = {r.source_order: (r.candidates, r.matricula, r.vinculo) for r in U.recovered_job_ids(timeclock).collect()}
    assert got == {7: (2, None, None), 8: (1, 1, 2), 9: (2, None, None), 10: (1, 3, 1), **{i: (0, None, None) for i in range(11, 17)}}


def test_posted_amount_differences(spark):
    minutes, whole = "34 - FALTA INJUSTIFICADA PROPORCIONAL", "8 - FALTA INJUSTIFICADA"
    postings = [(1, "1", minutes, "30"), (2, "2", minutes, "90.0"), (3, "3", minutes, "NA"), (4, "4", whole, "1"), (5, "4", minutes, "7"), (6, "0", minutes, "7"),
                (7, "5", minutes, "7"), (8, "6", minutes, "7"), (9, "7", minutes, "7.5")]
    postings = spark.createDataFrame([(o, job, "1", "02/01/2025", code, n) for o, job, code, n in postings],
                                     "source_order long, numfunc string, numvinc string, dtini string, frequencia string, quantidade string")
    lines = [(1, "01:30"), (1, "00:45"), (1, "01:30"), (1, "?"), (2, "01:30"), (2, "00:10"), (3, "01:00"), (4, "01:00"), (0, "01:00"), (5, None), (7, "00:07")]
    lines = spark.createDataFrame([(job, 1, _day(1), text) for job, text in lines], "matricula long, vinculo long, data_frequencia timestamp_ntz, saldo_faltante string")
    got = {(r.source_order, r.posted_minutes, tuple(r.clock_minutes)) for r in P.posted_amount_differences(postings, lines).collect()}
    assert got == {(1, 30.0, (45, 90)), (9, 7.5, (7,))}


def test_postings_to_import(spark):
    rows = [(1, PARTIAL, _day(1), "00:30"), (1, PARTIAL, _day(1), "07:30"), (1, PARTIAL, _day(1), "x"), (2, PARTIAL, _day(1, 14), None),
            (3, PARTIAL, _day(1), "01:00"), (3, MARKED, _day(1), "08:00"), (0, MARKED, _day(1), "08:00")]
    to_post = spark.createDataFrame([(job, 1, *rest) for job, *rest in rows], "matricula long, vinculo long, mf string, data_frequencia timestamp_ntz, saldo_faltante string")
    assert {tuple(r) for r in P.postings_to_import(to_post).collect()} == {
        (1, 1, "02/01/2025", "34 - FALTA INJUSTIFICADA PROPORCIONAL", 450), (2, 1, "02/01/2025 14:00:00", "34 - FALTA INJUSTIFICADA PROPORCIONAL", None),
        (3, 1, "02/01/2025", "8 - FALTA INJUSTIFICADA", 1)}


@pytest.fixture(scope="module")
def imported(spark, tiny_folder):
    """The written postings of the smallest exports, after an earlier and larger file in the same folder was replaced."""
    path, to_post = tempfile.mkdtemp(prefix="import-"), catalog.absences_to_post(spark, tiny_folder)
    R.postings_to_import(spark, to_post.unionByName(to_post.withColumn("matricula", F.col("matricula") + 10 ** 9)), path)
    return path, R.postings_to_import(spark, to_post, path)


def test_imported_postings_clear_the_report(spark, tiny_folder, imported):
    x = Exports(spark, tiny_folder)
    new = imported[1].select(F.monotonically_increasing_id().alias("source_order") + 10 ** 9, "*").toDF("source_order", *imported[1].columns)
    posted = C.posted_absences(x.postings.unionByName(new.select(*[F.col(c).cast("string" if c != "source_order" else "long").alias(c) for c in new.columns])))
    unposted = A.unposted_absences(catalog.unjustified_in_period(spark, tiny_folder), posted)
    report = A.audit_report(A.place_absences(unposted, catalog.sector_dimension(spark, tiny_folder)))
    checked = L.leave_check(report, C.clean_leaves(x.leaves))
    assert L.absences_to_post(checked).where("matricula <> 0 and vinculo <> 0").count() == 0
    assert_same_rows(spark_rows(L.false_absences(checked)), spark_rows(catalog.false_absences(spark, tiny_folder)))
