"""Bootstrap replicates are distributed as if their pairs were drawn one by one."""

import random
from collections import Counter

import numpy as np

from trialframe.plans.study_jobs import bootstrap_records


def made_up_records(spark, pairs=30, seed=3):
    rnd = random.Random(seed)
    rows = []
    for p in range(pairs):
        subclass = f"pair-{p:03d}"
        for arm in (0, 1):
            time = rnd.randint(1, 14)
            for analysis in (1, 2, 3, 4):
                status = rnd.choice([0, 0, 1, 2]) if analysis == 3 else rnd.choice([0, 0, 1])
                rows.append((analysis, subclass, 100 * p + arm, arm, time, status))
    return spark.createDataFrame(rows, "analysis int, subclass string, person_id long, treatment int, time int, status int")


def counts(rows):
    """(analysis, arm, time, status) -> count, by replicate."""
    found = {}
    for r in rows:
        found.setdefault(r.analysis % 1000, Counter())[r.analysis // 1000, r.treatment, r.time, r.status] += r.times
    return found


def test_replicates_have_the_mean_and_spread_of_drawn_pairs(spark):
    records = made_up_records(spark)
    found = counts(bootstrap_records(records, n_boot=600, seed=7).collect())
    full = found.pop(999)
    pairs = {}
    for r in records.collect():
        pairs.setdefault(r.subclass, []).append((r.analysis, r.treatment, r.time, r.status))
    assert full == Counter(e for entries in pairs.values() for e in entries)
    draw = np.random.default_rng(1)
    listed = list(pairs.values())
    direct = [Counter(e for i in draw.integers(len(listed), size=len(listed)) for e in listed[i]) for _ in range(600)]
    for entry, n in full.items():
        drawn, wanted = (np.array([c[entry] for c in some]) for some in (found.values(), direct))
        assert abs(drawn.mean() - n) < 5 * (wanted.std() / 600**0.5)
        assert 0.75 < drawn.std() / wanted.std() < 1.3
    # each replicate has as many pairs as the sample, and a pair's records stay together
    assert all(sum(c.values()) == sum(full.values()) for c in found.values())


def test_replicates_do_not_depend_on_partitioning(spark):
    records = made_up_records(spark)
    one, other = (counts(bootstrap_records(records.repartition(n), 20, 3).collect()) for n in (1, 6))
    assert one == other and len(one) == 21
    assert bootstrap_records(records.limit(0), 20, 3).count() == 0
