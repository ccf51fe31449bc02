"""Boundary cases on hand-built rows (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialframe.functions.dates import repaired_birth_date
from trialframe.operators import labs, trials

D = dt.date


def test_birth_date_repairs(spark):
    rows = [(1980, None, None), (1980, 0, 0), (None, 5, 5), (1980, 2, 30)]
    df = spark.createDataFrame(rows, "y int, m int, d int")
    got = [r[0] for r in df.select(repaired_birth_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [D(1980, 7, 1), D(1980, 7, 7), None, None]


def test_rescale_examples(spark):
    rows = [("WBC", 7.2), ("WBC", 0.0), ("EGFR", 0.0), ("CRP", 50.0), ("PLT", 250.0), ("ALT", 30000.0)]
    df = spark.createDataFrame(rows, "lab string, v double")
    got = [r[0] for r in df.select(labs.rescaled_value(F.col("lab"), F.col("v"))).collect()]
    assert got == [7200.0, None, 0.0, 5.0, 250000.0, 30.0]


@pytest.mark.parametrize("lab,lo,hi,expected", [
    ("WBC", 5000.0, 7000.0, 6000.0), ("WBC", 5000.0, 12000.0, 12000.0), ("WBC", 1000.0, 12000.0, 1000.0),
    ("CRP", 2.0, 4.0, 4.0), ("CRP", 2.0, 8.0, 5.0), ("CRP", 20.0, 40.0, 20.0),
])
def test_daily_value_prefers_abnormal(spark, lab, lo, hi, expected):
    df = spark.createDataFrame([(1, D(2022, 1, 1), lab, (lo + hi) / 2, lo, hi, "MALE")],
                               "person_id long, date date, lab string, mean_value double, min_value double, max_value double, sex string")
    assert labs.daily_lab_value(df).first().value == pytest.approx(expected)


def test_lookback_window_edges(spark):
    index = D(2022, 6, 1)
    cohort = spark.createDataFrame([(1, index)], "person_id long, index_date date")
    t = index  # trial 1
    days = [t - dt.timedelta(91), t - dt.timedelta(90), t, t + dt.timedelta(1)]
    flags = spark.createDataFrame([(1, d, "CONTRAINDICATION_INDUCER") for d in days],
                                  "person_id long, date date, indicator_prefix string")
    for d, expected in zip(days, [0, 1, 1, 0]):
        one = flags.filter(F.col("date") == d)
        got = trials.lookback_flags(one, cohort).filter(F.col("trial") == 1).count()
        assert got == expected


def test_treatment_state_example(spark):
    index = D(2022, 6, 1)
    cohort = spark.createDataFrame([(1, index)], "person_id long, index_date date")
    spine = trials.trial_spine(cohort, 5)
    drug_days = spark.createDataFrame([(1, index + dt.timedelta(2)), (1, index + dt.timedelta(4))], "person_id long, date date")
    states = [r.state for r in trials.treatment_state(spine, drug_days).orderBy("trial").collect()]
    assert states == [0, 0, 1, 2, 4]


def test_outcome_horizon_edges(spark):
    t = D(2022, 6, 1)
    rows = [(t + dt.timedelta(13),), (t + dt.timedelta(14),)]
    df = spark.createDataFrame(rows, "e date")
    status, time = trials.time_and_status(F.col("e"), F.lit(D(2024, 1, 1)), F.lit(t), 14)
    got = [(r[0], r[1]) for r in df.select(status, time).collect()]
    assert got == [(1, 14), (0, 14)]


def test_bmi_examples(spark):
    members = spark.createDataFrame(
        [("body_mass_index", 1, True), ("body_weight", 2, True), ("body_height", 3, True)],
        "concept_set_name string, concept_id long, is_most_recent_version boolean",
    )
    day = D(2022, 1, 1)
    m = spark.createDataFrame(
        [(1, day, 2, 80.0), (1, day, 3, 2.0), (2, day, 2, 80.0), (3, day, 1, 29.5)],
        "person_id long, measurement_date date, measurement_concept_id long, harmonized_value_as_number double",
    )
    out = {r.person_id: r for r in labs.daily_bmi(m, members).collect()}
    assert out[1].bmi == pytest.approx(20.0) and out[1].obese == 0
    assert 2 not in out
    assert out[3].bmi_rounded == 30 and out[3].obese == 1


def _eligibility_rows(spark, rows):
    return spark.createDataFrame(rows, "date date, hosp_pre date, hosp_post date")


def test_event_free_windows(spark):
    from trialframe.plans.study_jobs import _event_free_before, _event_free_until

    t = D(2022, 6, 10)
    rows = [
        (t, t - dt.timedelta(10), None),  # pre-index stay 10 days before: fails
        (t, t - dt.timedelta(11), None),  # 11 days before: passes
        (t, None, t + dt.timedelta(1)),   # stay the day after: fails
        (t, None, t + dt.timedelta(2)),   # two days after: passes
        (t, None, None),                  # never: passes
    ]
    df = _eligibility_rows(spark, rows)
    keep = (_event_free_before("hosp_pre") & _event_free_until("hosp_post")).alias("keep")
    assert [r.keep for r in df.select(keep).collect()] == [False, True, False, True, True]


def test_subgroups(spark):
    from trialframe.plans.study_jobs import subgroup

    df = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 0)], "trial int, vaccination_count long")
    assert subgroup(df, "all").count() == 4
    assert [r.trial for r in subgroup(df, "early").collect()] == [1, 2]
    assert [r.trial for r in subgroup(df, "vax").collect()] == [2, 3]


def test_subgroup_pairs_split_every_person_trial(spark):
    from trialframe.plans.study_jobs import subgroup

    rows = [(t, v) for t in range(1, 6) for v in (0, 1, 3)]
    df = spark.createDataFrame(rows, "trial int, vaccination_count long")
    everything = sorted(subgroup(df, "all").collect())
    for first, second in (("vax", "unvax"), ("early", "late")):
        a, b = subgroup(df, first).collect(), subgroup(df, second).collect()
        assert not set(a) & set(b)
        assert sorted(a + b) == everything
