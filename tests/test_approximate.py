"""Approximate summaries stay within their stated error of the exact values."""

import os

from compare import duck
from trialframe.plans import event_jobs


def test_distinct_persons_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = dict(duck(folder).execute(event_jobs.APPROX_DISTINCT_PERSONS_EXACT_SQL).fetchall())
    got = {r.indicator_prefix: r.approx_persons for r in event_jobs.approx_distinct_persons_by_group(spark, folder).collect()}
    assert set(got) == set(exact)
    for prefix, n in exact.items():
        assert abs(got[prefix] - n) <= 0.05 * n


def test_lab_quantiles_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    values = {}
    for r in event_jobs.harmonize_labs(spark, folder).filter("value IS NOT NULL").select("lab", "value").collect():
        values.setdefault(r.lab, []).append(r.value)
    out = event_jobs.approx_lab_quantiles(spark, folder).collect()
    assert {r.lab for r in out} == set(values)
    for r in out:
        vs = values[r.lab]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            share_le = sum(x <= v for x in vs) / len(vs)
            share_lt = sum(x < v for x in vs) / len(vs)
            assert share_le >= q - 0.01 and share_lt <= q + 0.01
