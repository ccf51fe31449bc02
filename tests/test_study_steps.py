"""Single steps of the study on hand-built rows."""

import datetime as dt
import os
import random

import numpy as np
from pyspark.sql import functions as F

from trialframe.operators import ranking, reports, trials
from trialframe.plans import study_jobs

DAY = dt.date(2022, 3, 1)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_bins_of_several_values_equal_the_bins_of_each(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 5.0]), rnd.randrange(9), 7) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, a double, b int, c int")
    found = {r.k: r for r in ranking.quantile_bins_of(df, ["a", "b", "c"], "k", 7).collect()}
    for v in "abc":
        wanted = {r.k: r.bin for r in ranking.quantile_bins(df, v, "k", 7).collect()}
        assert {k: r[f"{v}_bin"] for k, r in found.items() if r[f"{v}_bin"]} == wanted


def test_trials_skip_days_that_the_calendar_lacks(spark):
    cohort = spark.createDataFrame([(1, days(0)), (2, days(2)), (3, days(9)), (4, days(-2))], "person_id long, index_date date")
    calendar = spark.createDataFrame([(days(d),) for d in (0, 0, 1, 3, 4, 6)], "date date")
    found = sorted((r.person_id, r.trial, (r.date - DAY).days) for r in trials.trial_spine(cohort, 4, calendar).collect())
    assert found == [(1, 1, 0), (1, 2, 1), (1, 3, 3), (2, 1, 3), (2, 2, 4), (4, 1, 0), (4, 2, 1)]
    assert trials.trial_spine(cohort, 4).count() == 16


def test_one_long_record_per_person(spark):
    rows = [(1, 2, 0, 5, 0), (1, 3, 1, 9, 1), (1, 4, 1, 8, 0), (2, 3, 0, 7, 2), (2, 1, 0, 6, 0)]
    df = spark.createDataFrame(rows, "person_id long, trial int, treatment int, time int, status int")
    assert sorted(map(tuple, trials.one_per_person(df).collect())) == [(1, 3, 1, 9, 1), (2, 1, 0, 6, 0)]


def test_table_one_tells_binary_from_other_values(spark):
    rows = [(1, 0, 1.0, 2, None), (1, 1, 3.5, 2, None), (0, 1, 2.0, 9, 4.0), (0, 0, None, 2, None), (0, 1, 6.0, 2, None)]
    df = spark.createDataFrame(rows, "treatment int, flag int, size double, pair int, once double")
    found = {(r.variable, r.arm): r for r in reports.table_one(df, ["flag", "size", "pair", "once"]).collect()}
    assert {v: found[v, 0].kind for v in ("flag", "size", "pair", "once")} == {"flag": "binary", "size": "continuous", "pair": "binary", "once": "binary"}
    assert (found["flag", 0].n, found["flag", 0]["count"], found["flag", 0].proportion) == (3, 2.0, 2 / 3)
    assert (found["size", 0].n, found["size", 0].mean, found["size", 0].sd) == (2, 4.0, 8**0.5)
    assert (found["treatment", 0].n, found["treatment", 1].n) == (3, 2)


def test_named_groups_are_the_or_of_their_flags(spark):
    prefixes = ["CCI_CANCER", "RISK_FACTOR_CANCER", "CCI_HIV", "CONTRAINDICATION_SEDATIVE", "STUDY_DRUG"]
    wide = spark.createDataFrame([(0, 1, 0, 0, 0), (1, 0, 0, 1, 1), (0, 0, 1, 0, 0)], ", ".join(f"{p.lower()} int" for p in prefixes))
    found = study_jobs.roll_up(wide, prefixes, study_jobs.FLAG_GROUPS | study_jobs.REPORTED_GROUPS).collect()
    assert [(r.cancer, r.hiv, r.contraindicated_drug, r.moderate_interaction, r.severe_interaction, r.risk_factor_any, r.study_drug) for r in found] == [
        (1, 0, 0, 0, 0, 1, 0), (1, 0, 1, 1, 0, 0, 1), (0, 1, 0, 0, 0, 0, 0)]


def test_person_days_hold_every_test_result(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from trialframe.plans.event_jobs import daily_test_results

    facts = study_jobs.person_day_facts(spark, folder)
    found = {(r.person_id, r.date): r for r in facts.where("test_positive + test_negative + antibody_positive + antibody_negative > 0").collect()}
    persons = {r.person_id for r in facts.select("person_id").distinct().collect()}
    wanted = [r for r in daily_test_results(spark, folder).collect() if r.person_id in persons and r.test_pos + r.test_neg + r.ab_pos + r.ab_neg]
    assert len(wanted) == len(found) and any(r.test_neg for r in wanted)
    for r in wanted:
        fact = found[r.person_id, r.date]
        assert (fact.test_positive, fact.test_negative, fact.antibody_positive, fact.antibody_negative) == (r.test_pos, r.test_neg, r.ab_pos, r.ab_neg)


def test_study_recovers_a_known_effect(spark):
    """Made-up person-trials: treatment depends on age and site, and halves the daily risk that age raises."""
    draw = np.random.default_rng(8)
    n = 12_000
    old, site, trial = draw.random(n) < 0.4, draw.integers(1, 4, n), draw.integers(1, 6, n)
    treated = draw.random(n) < 1 / (1 + np.exp(2.2 - 1.2 * old - 0.4 * (site == 2)))
    risk = 0.01 * (1 + 3 * old) * np.where(treated, 0.5, 1)
    day = draw.geometric(risk)
    rows = [(i, int(t), int(s), int(x), int(o), int(min(d, 14)), int(d <= 14)) for i, (t, s, x, o, d) in enumerate(zip(trial, site, treated, old, day))]
    df = spark.createDataFrame(rows, "person_id long, trial int, data_partner_id int, treatment int, risk_factor_old int, time int, status int")
    blank = {f"last_{lab}": F.lit(None).cast("double") for lab in ("alt", "egfr", "creatinine")}
    blank |= {f"{v}_bin": F.lit(1) for v in study_jobs.BIN_VARIABLES} | {"bmi_class": F.lit("UNDER_25"), "race": F.lit("White"), "sex": F.lit("FEMALE")}
    blank |= {"female": F.lit(1), "index_date": F.lit(DAY), "vaccination_count": F.lit(0)}
    for name in ("composite", "hosp_death", "hosp_cr", "death"):
        blank |= {f"{name}_time": F.col("time"), f"{name}_status": F.col("status")}
    eligible = df.withColumns(blank).persist()
    scored = study_jobs.scores(None, eligible)
    matched = study_jobs.matched_trials(scored)
    records = study_jobs._analysis_records(matched, eligible)
    hazard = {r.outcome: r for r in study_jobs.hazard_table(records).collect()}["composite"]
    pairs = matched.count() / 2
    assert pairs > 0.8 * treated.sum()
    assert hazard.converged and hazard.adjusted_LL < 0.5 < hazard.adjusted_UL and hazard.adjusted_UL < 0.75
    results = study_jobs.results_from(study_jobs.hazard_table(records), study_jobs.contrasts_from_curves(study_jobs.bootstrap_curves(records, 20)))
    found = {(r.Outcome, r.Statistic): r for r in results.collect()}
    ratio = found["composite", "Relative risk"]
    assert ratio.Lower_Limit < ratio.Estimate < ratio.Upper_Limit < 0.85
