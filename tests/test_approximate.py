"""The approximate summaries against exact counts, within their stated bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from rollcall import catalog


def test_percentiles_within_rank_bound(spark, small_folder):
    report = catalog.audit_report(spark, small_folder).collect()
    per_job = defaultdict(lambda: defaultdict(int))
    for r in report:
        per_job[r.dre][(r.matricula, r.vinculo)] += 1
    got = {r.dre: r for r in catalog.absence_count_percentiles(spark, small_folder).collect()}
    assert set(got) == set(per_job)
    for dre, jobs in per_job.items():
        counts = sorted(jobs.values())
        n = len(counts)
        assert got[dre].jobs == n
        for q, value in ((0.5, got[dre].p50), (0.9, got[dre].p90), (0.99, got[dre].p99)):
            target = math.ceil(q * n)
            allowed = {counts[i - 1] for i in range(1, n + 1) if abs(i - target) <= 0.01 * n}
            assert value in allowed, (dre, q, value, sorted(allowed))


def test_approx_distinct_within_five_percent(spark, small_folder):
    report = catalog.audit_report(spark, small_folder).collect()
    exact = defaultdict(set)
    for r in report:
        exact[(r.dre, r.kind)].add((r.matricula, r.vinculo))
    got = {(r.dre, r.kind): r.approx_jobs for r in catalog.approx_distinct_absentees(spark, small_folder).collect()}
    assert set(got) == set(exact)
    for key, jobs in exact.items():
        assert abs(got[key] - len(jobs)) <= 0.05 * len(jobs), (key, got[key], len(jobs))
