"""Data-quality counts of the time clock, on small hand-made lines."""

from __future__ import annotations

from rollcall.plans.quality import LINE_COLUMNS, _perhaps_repeated, repeated_timeclock_lines, timeclock_quality


def _lines(spark, rows):
    text = ", ".join(f"{c} string" for c in LINE_COLUMNS)
    return spark.createDataFrame(rows, f"source_order bigint, export_name string, {text}")


def test_repeats_tell_null_from_text_and_keep_columns_apart(spark):
    rest = ("1", "1", "PRESENTE", "01/03/2025", "08:00", "00:00")
    rows = [(0, "A", "x", None, *rest), (1, "B", "x", None, *rest), (2, "B", None, "x", *rest), (3, "B", "x", "", *rest),
            (4, "B", "x", "null", *rest), (5, "A", 'x","y', "z", *rest), (6, "A", "x", 'y","z', *rest), (7, "A", "x", None, *rest)]
    got = {r.export_name: (r.lines, r.repeated) for r in timeclock_quality(_lines(spark, rows)).collect()}
    assert got == {"A": (4, 1), "B": (4, 1)}


def test_lines_are_shuffled_before_they_are_grouped(spark, capsys):
    timeclock_quality(_lines(spark, [(0, "A", *LINE_COLUMNS)])).explain()
    plan = capsys.readouterr().out.splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning(_line" in line]
    assert shuffles and all("Aggregate" not in plan[i + 1] for i in shuffles)


def test_only_lines_that_may_be_repeated_are_grouped(spark):
    rest = ("1", None, "PRESENTE", "01/03/2025", "08:00", "00:00")
    once = [(i, "A", f"x{i}", None, *rest) for i in range(500)]
    lines = _lines(spark, [*once, (500, "B", "x7", None, *rest), (501, "B", None, "x8", *rest), (502, "A", None, None, *rest), (503, "A", None, None, *rest)])
    assert _perhaps_repeated(lines).count() < 20
    got = {(r.setor, r.copies, r.first_order, *r.exports) for r in repeated_timeclock_lines(lines).collect()}
    assert got == {("x7", 2, 7, "A", "B"), (None, 2, 502, "A")}
