"""Block-level greedy matching against a record-by-record greedy pass, and distributed
exact ranking against a plain sort, on made-up records with heavy ties and a hot group."""

import random

import pytest

from trialframe.operators import matching, propensity, ranking


def brute_force(rows, caliper):
    """Record-level greedy: treated by descending score then key; nearest unused control
    of the same site within the caliper, ties by smaller key."""
    treated = sorted([r for r in rows if r[1] == 1], key=lambda r: (-r[2], r[0]))
    controls = [r for r in rows if r[1] == 0]
    used, pairs = set(), {}
    for key, _, score, site in treated:
        cands = [c for c in controls if c[3] == site and c[0] not in used and abs(c[2] - score) <= caliper]
        if not cands:
            continue
        best = min(cands, key=lambda c: (abs(c[2] - score), c[0]))
        used.add(best[0])
        pairs[key] = best[0]
    return pairs


def made_up_records(seed):
    rnd = random.Random(seed)
    scores = [-2.0, -1.5, -1.2, -0.4, 0.3]
    rows = []
    for key in rnd.sample(range(1, 100000), 400):
        site = 7 if rnd.random() < 0.5 else rnd.choice([1, 2, 3])  # one hot site
        rows.append((key, 1 if rnd.random() < 0.3 else 0, rnd.choice(scores), site))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_block_matching_equals_record_greedy(spark, seed):
    rows = made_up_records(seed)
    df = spark.createDataFrame(rows, "person_id long, treatment int, logit double, data_partner_id int")
    out = matching.match_nearest(df, ["data_partner_id"], "logit").collect()
    import statistics

    caliper = 0.1 * statistics.stdev([r[2] for r in rows])
    expected = brute_force(rows, caliper)
    got = {r.subclass: r.person_id for r in out if r.treatment == 0}
    assert got == expected
    assert len({r.person_id for r in out}) == len(out)


def test_exact_positions_match_sorting(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5]) if i % 3 else 2.0, "a" if i % 4 else "b") for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v double, g string")
    got = {r.k: r._pos for r in ranking.exact_positions(df, ["v", "k"], ["g"], buckets=16).collect()}
    for g in ("a", "b"):
        part = sorted([r for r in rows if r[2] == g], key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
        for pos, r in enumerate(part):
            assert got[r[0]] == pos


def test_quantile_bins_sizes(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(23)], "person_id long, value double")
    bins = [r.bin for r in ranking.quantile_bins(df, "value", "person_id", 7).orderBy("value", "person_id").collect()]
    assert [bins.count(b) for b in range(1, 8)] == [4, 4, 3, 3, 3, 3, 3]
    assert bins == sorted(bins)


def test_score_strata_keep_ties_together(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 2.0), (5, 3.0), (6, 4.0)], "person_id long, logit double")
    out = {r.person_id: r.stratum for r in propensity.score_strata(df, 2).collect()}
    assert [out[i] for i in range(1, 7)] == [1, 1, 1, 1, 2, 2]


def test_iptw_control_example(spark):
    df = spark.createDataFrame([(1, 0, 0.2), (2, 1, 0.2)], "person_id long, treatment int, p double")
    out = {r.person_id: r for r in propensity.iptw(df).collect()}
    assert out[1].iptw == pytest.approx(1.25)
    assert out[1].iptw_att == pytest.approx(0.25)
    assert out[2].iptw_att == 1.0


def quadratic_blocks(blocks, caliper):
    """Block greedy by a full scan of control blocks for every treated record."""
    treated = blocks[blocks["arm"] == 1].sort_values("score", ascending=False)
    controls = blocks[blocks["arm"] == 0].sort_values("score")
    c_scores = controls["score"].tolist()
    c_left = controls["count"].tolist()
    out = []
    for t_score, t_count in zip(treated["score"].tolist(), treated["count"].tolist()):
        for _ in range(t_count):
            best, best_d = -1, None
            for i, cs in enumerate(c_scores):
                d = abs(cs - t_score)
                if c_left[i] and d <= caliper and (best_d is None or d < best_d):
                    best, best_d = i, d
            if best < 0:
                break
            c_left[best] -= 1
            out.append((t_score, c_scores[best]))
    return sorted(out)


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_bisection_blocks_equal_quadratic_scan(seed):
    import pandas as pd

    rnd = random.Random(seed)
    rows = {}
    for _ in range(3000):
        score = round(rnd.gauss(0.0, 1.0), 2)  # rounding makes repeated scores
        arm = 1 if rnd.random() < 0.35 else 0
        rows[(score, arm)] = rows.get((score, arm), 0) + rnd.randint(1, 3)
    blocks = pd.DataFrame(
        [{"data_partner_id": 1, "score": s, "arm": a, "count": c} for (s, a), c in rows.items()]
    )
    # keys that rise with the score: of equally near controls, the one with the lower score is used first
    blocks["keys"] = [[s + i / 1000 for i in range(c)] for s, c in zip(blocks["score"], blocks["count"])]
    caliper = 0.03
    seg = matching.greedy_blocks(blocks, ["data_partner_id"], caliper)
    got = sorted(
        (t, c) for t, c, n in zip(seg["t_score"], seg["c_score"], seg["n"]) for _ in range(int(n))
    )
    assert got == quadratic_blocks(blocks, caliper)


def test_continuous_scores_equal_record_greedy(spark):
    rnd = random.Random(11)
    rows = []
    for key in rnd.sample(range(1, 1000000), 1500):
        site = 7 if rnd.random() < 0.5 else rnd.choice([1, 2, 3])  # one hot site
        rows.append((key, 1 if rnd.random() < 0.3 else 0, rnd.gauss(0.0, 1.0), site))
    df = spark.createDataFrame(rows, "person_id long, treatment int, logit double, data_partner_id int")
    out = matching.match_nearest(df, ["data_partner_id"], "logit").collect()
    import statistics

    caliper = 0.1 * statistics.stdev([r[2] for r in rows])
    expected = brute_force(rows, caliper)
    got = {r.subclass: r.person_id for r in out if r.treatment == 0}
    assert got == expected


def test_equally_near_controls_go_by_key(spark):
    rnd = random.Random(9)
    # scores on a grid of halves have equally near controls on both sides
    rows = [(key, int(rnd.random() < 0.25), rnd.randrange(2000) / 2, rnd.choice([7, 7, 1])) for key in rnd.sample(range(10**6), 1200)]
    df = spark.createDataFrame(rows, "person_id long, treatment int, logit double, data_partner_id int")
    found = {r.subclass: r.person_id for r in matching.match_nearest(df, ["data_partner_id"], "logit", caliper_sd=0.02).collect() if r.treatment == 0}
    import statistics

    assert found == brute_force(rows, 0.02 * statistics.stdev([r[2] for r in rows]))


@pytest.mark.parametrize("share,parts", [(0.1, 1000), (0.3, 100)])
def test_strata_fall_into_parts_that_share_no_pair(spark, share, parts):
    rnd = random.Random(6)
    rows = [(key, int(rnd.random() < share), rnd.gauss(0, 1), 1) for key in range(3000)]
    pairs = brute_force(rows, 0.1)
    df = spark.createDataFrame([(1, s, a, 1 - a, 0.1) for _, a, s, _ in rows], "data_partner_id int, score double, treated long, controls long, _caliper double")
    part = {r.score: r._part for r in matching.independent_parts(df, ["data_partner_id"], []).collect()}
    score = {key: s for key, _, s, _ in rows}
    assert len(part) == 3000 and all(part[score[t]] == part[score[c]] for t, c in pairs.items())
    assert len(set(part.values())) > parts
