"""Readers and writers: exact round trips on small files the tests build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from rollcall.plans import run as R
from rollcall.schemas import REPORT_COLUMNS
from rollcall.sources.report_sink import read_report, write_report
from rollcall.sources.tables import MissingColumnsError
from pyspark.sql import functions as F
from tests.helpers import assert_same_rows, spark_rows


def _files(spark, items):
    return spark.createDataFrame(items, "file_name string, content binary")


def _workbook(*sheets: list[list[str | None]]) -> bytearray:
    """A small workbook of inline strings, made for the test; a None cell stays blank."""
    import io
    import zipfile
    names = [f"S{i}" for i, _ in enumerate(sheets, 1)]
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        listed = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets>{listed}</sheets></workbook>')
        links = "".join(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/{n}.xml"/>' for i, n in enumerate(names, 1))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{links}</Relationships>')
        for name, rows in zip(names, sheets):
            cell = lambda i, j, v: f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' if v is not None else ""
            body = "".join(f'<row r="{i}">{"".join(cell(i, j, v) for j, v in enumerate(row))}</row>' for i, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/{name}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return bytearray(out.getvalue())


def test_follow_up_of_report_workbooks(spark):
    header = ["NOME", "MATRICULA", "VINCULO", "MF", "DATA FREQUENCIA"]
    absence = lambda job, day: ["ANA", job, "1", "M", day]
    sheets = [[header, *[absence(job, "03/02/2025") for job in "11234"], absence("S/N", "03/02/2025"), absence("1", None), absence("5", "04/02/2025")],
              [["NOME", "MATRICULA", "DATA FREQUENCIA"], ["ANA", "1", "03/02/2025"]]]
    files = _files(spark, [("relatorio_ausencias_1.xlsx", _workbook(*sheets))])
    day, late = dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 3, 14)
    lines = [(1, 1, "FALTA INJUSTIFICADA", late), (1, 1, "FALTA INJUSTIFICADA", late), (1, 0, "FALTA INJUSTIFICADA", day), (2, 1, "FALTA INJUSTIFICADA", day),
             (3, 1, "FALTA INJUSTIFICADA", day), (4, 1, "PRESENTE", day), (0, 1, "FALTA INJUSTIFICADA", day), (1, 1, "FALTA INJUSTIFICADA", None), (5, 1, None, day)]
    keys = "matricula long, vinculo long, "
    timeclock = spark.createDataFrame(lines, keys + "mf string, data_frequencia timestamp_ntz")
    posted = spark.createDataFrame([(2, 1, late), (4, 1, day), (1, 1, None)], keys + "data_frequencia timestamp_ntz")
    leaves = spark.createDataFrame([(1, 3, 1, "FERIAS", day, day)], "source_order long, " + keys + "tipo string, data_inicial timestamp_ntz, data_final timestamp_ntz")
    out = tempfile.mkdtemp(prefix="follow-up-")
    for _ in range(2):  # a second run replaces the first
        got = R.report_follow_up(spark, files, timeclock, posted, leaves, out)
    flags = {(r.sheet_no, r.row_no): (r.still_marked, r.posted, r.open) for r in got.collect()}
    yes, no = True, False
    assert flags == {(1, 2): (yes, no, yes), (1, 3): (yes, no, yes), (1, 4): (yes, yes, no), (1, 5): (yes, no, no), (1, 6): (no, yes, no),
                     (1, 7): (yes, no, yes), (1, 8): (no, no, no), (1, 9): (no, no, no), (2, 2): (no, no, no)}
    assert sorted((r.sheet, r.row_no) for r in spark.read.parquet(os.path.join(out, R.OPEN_FOLDER)).collect()) == [("S1", 2), ("S1", 3), ("S1", 7)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_stopped_rewrite_is_finished_by_the_next_run(spark, tiny_folder, fmt, monkeypatch):
    from rollcall import catalog
    report, leaves = catalog.audit_report(spark, tiny_folder), catalog.clean_leaves(spark, tiny_folder)
    broken = report.limit(1).withColumn("nome", F.lit("A\\n\nB\r"))
    report = report.unionByName(broken).checkpoint()
    out = os.path.join(tempfile.mkdtemp(prefix="rewrite-"), "report")
    write_report(report, out, fmt, day_first_dates=True)

    def stop(df, path, fmt, day_first_dates):
        write_report(df.withColumn("nome", F.raise_error(F.lit("stopped"))), path, fmt, day_first_dates)

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        patched.setattr(R, "write_report", stop)
        R.leave_check_rewrite(spark, out, leaves, fmt)
    got = R.leave_check_rewrite(spark, out, leaves, fmt).select(*REPORT_COLUMNS)
    assert_same_rows(spark_rows(got), spark_rows(report), "rewritten report")


def test_rewrite_of_an_empty_report(spark, tiny_folder):
    from rollcall import catalog
    out = os.path.join(tempfile.mkdtemp(prefix="rewrite-"), "report")
    write_report(catalog.audit_report(spark, tiny_folder).limit(0), out)
    got = R.leave_check_rewrite(spark, out, catalog.clean_leaves(spark, tiny_folder))
    assert got.count() == 0
    from rollcall.plans.reports import leave_counts
    assert [tuple(r) for r in leave_counts(got).collect()] == [(None, 0, 0)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_sink_round_trip(spark, fmt, small_folder):
    from rollcall import catalog
    report = catalog.audit_report(spark, small_folder)
    extra = spark.createDataFrame([("X", "admin", "X", None, "", "N", 0, 0, "", dt.datetime(2025, 3, 1, 14, 30), None)],
                                  report.schema)
    both = report.unionByName(extra)
    out = tempfile.mkdtemp(prefix="sink-")
    write_report(both, out, fmt)
    back = read_report(spark, out, fmt, REPORT_COLUMNS)
    assert_same_rows(spark_rows(back), spark_rows(both), f"sink {fmt}")
    sheets = {n.split("=", 1)[1] for n in os.listdir(out) if n.startswith("sheet=")}
    assert len(sheets) == both.select("sheet").distinct().count()


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_odd_texts_survive_the_sink(spark, fmt):
    texts = ["", None, "__HIVE_DEFAULT_PARTITION__", "\\", "\\e", "\\n", "\n", "\\\n\\\\n", "a\x00b\\0", "\r\\", "a/b=c %2F", " x ", "2025", "\\N"]
    schema = "sheet string, kind string, dre string, municipio string, unit string, nome string, matricula long, vinculo long, mf string, data_frequencia timestamp_ntz, saldo_faltante string"
    rows = spark.createDataFrame([(t, "admin", t, None, t, t, i, 0, "", dt.datetime(2025, 3, 1), t) for i, t in enumerate(texts)], schema)
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "report")
    write_report(rows, out, fmt)
    assert_same_rows(spark_rows(read_report(spark, out, fmt, REPORT_COLUMNS)), spark_rows(rows), fmt)


def test_audit_run_replaces_output_and_checks_columns(spark, tiny_folder):
    from rollcall import catalog
    raw = {n: spark.read.parquet(os.path.join(tiny_folder, f"{n}.parquet"))
           for n in ("timeclock", "postings", "org_units", "leaves")}
    out = tempfile.mkdtemp(prefix="run-")
    first = spark_rows(R.audit_run(spark, *raw.values(), out, "2025-03-01", "2025-03-31"))
    second = spark_rows(R.audit_run(spark, *raw.values(), out, "2025-03-01", "2025-03-31"))
    assert first == second == spark_rows(catalog.leave_check(spark, tiny_folder))
    summary = spark.read.parquet(os.path.join(out, "summary")).collect()
    assert summary[0]["rows"] == sum(first.values())
    with pytest.raises(MissingColumnsError, match="nome"):
        R.audit_run(spark, raw["timeclock"].drop("nome"), *list(raw.values())[1:], out, "2025-03-01", "2025-03-31")


def test_leave_check_rewrite_twice(spark, tiny_folder):
    from rollcall import catalog
    from rollcall.plans.clean import clean_leaves
    from rollcall.sources.tables import read_export
    leaves = clean_leaves(read_export(spark, tiny_folder, "leaves"))
    expected = spark_rows(catalog.leave_check(spark, tiny_folder))
    for fmt in ("parquet", "csv"):
        out = tempfile.mkdtemp(prefix="rewrite-")
        R.written_report(spark, catalog.audit_report(spark, tiny_folder), out, fmt)
        once = spark_rows(R.leave_check_rewrite(spark, out, leaves, fmt))
        twice = spark_rows(R.leave_check_rewrite(spark, out, leaves, fmt))
        assert once == twice == expected
        if fmt == "csv":
            sample = [f for f in os.listdir(os.path.join(out, os.listdir(out)[-1])) if f.endswith(".csv")]
            assert sample

