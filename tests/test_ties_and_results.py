"""Tied events in bounded memory, the post-acute outcome's dates, and complete reports."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators import trials
from trialframe.plans import study_jobs


def day(n):
    return dt.date(2022, 1, 1) + dt.timedelta(n)


def test_post_acute_outcome_happens_at_its_window_start(spark):
    records = spark.createDataFrame(
        [(p, 1, 1, "a", day(0), day(400), None) for p in (1, 2, 3)],
        "person_id long, trial int, treatment int, subclass string, date date, end_day date, death_date date",
    )
    found = spark.createDataFrame(
        [(1, day(90), 1, day(30)), (2, day(90), 1, None), (3, day(90), 0, None)],
        "person_id long, date date, long_covid int, window_start date",
    )
    rows = trials.long_horizon_records(records, found).orderBy("person_id").collect()
    assert [(r.status, r.time) for r in rows] == [(1, 30), (1, 90), (0, 180)]
    short = records.withColumn("end_day", F.lit(day(40)))
    months = trials.expand_person_months(short, found).groupBy("person_id").agg(F.count("*").alias("n"), F.sum("outcome").alias("y"))
    assert {tuple(r) for r in months.collect()} == {(1, 1, 1), (2, 2, 0), (3, 2, 0)}


def test_persons_stay_as_long_as_one_of_their_trials(spark):
    rows = spark.createDataFrame([(1, 1), (1, None), (2, 2), (2, 1), (3, 1)], "person_id long, first_failed_step int")
    left = study_jobs._remaining(rows, [("a", "", None), ("b", "", None)], 0).orderBy("position").collect()
    assert [(r.person_trials, r.persons) for r in left] == [(2, 2), (1, 1)]
    none = study_jobs._remaining(rows.limit(0), [("a", "", None)], 0).first()
    assert (none.person_trials, none.persons) == (0, 0)


def test_results_have_fifteen_rows_without_a_fit(spark):
    hazards = spark.createDataFrame([("death", 0.5, 0.2, 0.9)], "outcome string, HR double, adjusted_LL double, adjusted_UL double")
    risks = spark.createDataFrame([], "outcome string, statistic string, estimate double, lower_limit double, upper_limit double")
    rows = study_jobs.results_from(hazards, risks).orderBy("Rank_overall", "rank").collect()
    assert [r["rank"] for r in rows] == [*range(1, 11), *range(1, 6)]
    assert {(r.Outcome, r.Statistic, r.Estimate) for r in rows if r.Estimate is not None} == {("death", "Hazard ratio", 0.5)}


def test_every_outcome_gets_estimates_from_its_own_pairs(spark):
    # made-up pairs: the untreated member has its event more often; the post-acute outcome has other pairs
    def rows(analysis, pairs, horizon):
        return [
            (100 * analysis + 2 * i + arm, 1, f"{i}", arm, analysis, 1 + (3 * i + arm) % horizon, int(i % (4 if arm else 2) == 0), f"{i}-{arm}")
            for i in range(pairs) for arm in (0, 1)
        ]

    schema = "person_id long, trial int, subclass string, treatment int, analysis int, time int, status int, _row string"
    post_acute = spark.createDataFrame(rows(5, 24, 180), schema)
    records = spark.createDataFrame([r for a in (1, 2, 3, 4) for r in rows(a, 40, 14)], schema).unionByName(post_acute)
    curves = study_jobs.bootstrap_curves(records, n_boot=4).cache()
    results = study_jobs.results_from(study_jobs.hazard_table(records), study_jobs.contrasts_from_curves(curves)).collect()
    assert len(results) == 15 and all(r.Estimate is not None for r in results)
    assert all(r.Estimate < 1 for r in results if r.Statistic != "Risk reduction")
    alone = study_jobs.bootstrap_curves(post_acute, n_boot=4)
    last = (F.col("outcome") == "long_covid") & (F.col("timeline") == 180)
    together, apart = ({r.bootstrap: r.treatment for r in c.where(last).collect()} for c in (curves, alone))
    assert len(apart) == 5 and together == pytest.approx(apart)
