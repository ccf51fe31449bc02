"""Matched person-trials of new users against a record-by-record greedy pass over the records
that SQL gives for the same tables."""

import statistics

import pytest

from compare import duck, tables_dir
from trialframe.plans import robustness_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_pairs_equal_a_greedy_pass_within_exact_keys(spark, scale):
    con = duck(tables_dir(scale))
    rows = con.execute(robustness_jobs.MATCHING_RECORDS).fetchall()
    caliper = 0.1 * statistics.stdev([r[3] for r in rows])
    controls = {}
    for r in rows:
        if not r[2]:
            controls.setdefault((r[1], *r[6:]), []).append(r)
    wanted = set()
    for r in sorted((r for r in rows if r[2]), key=lambda r: (-r[3], r[0])):
        free = controls.get((r[1], *r[6:]), [])
        near = [c for c in free if abs(c[3] - r[3]) <= caliper]
        if near:
            best = min(near, key=lambda c: (round(abs(c[3] - r[3]), 9), c[0]))
            free.remove(best)
            wanted |= {(r[0], r[1], 1, r[0], r[4], r[5]), (best[0], r[1], 0, r[0], best[4], best[5])}
    found = robustness_jobs.matched_analysis_set(spark, tables_dir(scale)).collect()
    assert {(r.person_id, r.trial, r.treatment, r.subclass, r.time, r.status) for r in found} == wanted
    assert len(found) == len(wanted) > 0
