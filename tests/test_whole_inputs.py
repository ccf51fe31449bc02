"""Nothing is lost or kept stale: tables stored as folders, changed inputs, NULL sex, ties at edges."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators import propensity
from trialframe.plans import analysis_jobs, study_jobs
from trialframe.plans.context import StudyContext
from trialframe.sources.ingest import ingest_raw_extract
from trialframe.sources.tables import SCHEMAS
from trialframe.streaming.jobs import streaming_index_dates


@pytest.fixture
def copied(spark):
    """A copy of the smallest extract whose tables are folders of part files."""
    source, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tempfile.mkdtemp(prefix="run-")
    for name in SCHEMAS:
        os.mkdir(os.path.join(folder, f"{name}.parquet"))
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet", "part-0.parquet"))
    return folder


def test_changed_input_is_ingested_again(spark, copied):
    def deaths():
        return ingest_raw_extract(spark, copied).where("table_name = 'death'").first().rows_in

    first = deaths()
    folder = os.path.join(copied, "death.parquet")
    assert deaths() == first
    shutil.copyfile(os.path.join(folder, "part-0.parquet"), os.path.join(folder, "part-1.parquet"))
    assert deaths() == 2 * first


def test_every_record_is_scored(spark, sf001):
    ctx = StudyContext(spark, sf001)
    records = ctx.cohort.where((F.col("index_date") >= F.lit(spec.STUDY_START)) & F.col("age_at_index").isNotNull())
    assert analysis_jobs.propensity_logistic(spark, sf001).count() == records.count()


def test_one_arm_keeps_its_rows_without_scores(spark):
    rows = spark.createDataFrame([(1, 0.5, 0), (2, 1.5, 0)], "person_id long, x double, y int")
    assert [r.logit for r in propensity.fit_logistic(rows, ["x"], "y").collect()] == [None, None]


def test_scores_tied_at_an_edge_stay_in_the_lower_stratum(spark):
    # position 75 * 11 / 15 is exactly 55, where a run of tied scores begins after a lower one
    rows = [(i, float(i) if i < 55 else 55.0 if i < 60 else float(i), i % 2) for i in range(76)]
    found = propensity.score_strata(spark.createDataFrame(rows, "person_id long, logit double, treatment int"))
    assert {r.stratum for r in found.where("logit = 55").collect()} == {11}


def test_panel_holds_new_users_from_the_study_start(spark, sf001):
    panel = study_jobs.panel(StudyContext(spark, sf001))
    drug_days = StudyContext(spark, sf001).drug_days.withColumnRenamed("date", "drug_date")
    seen = panel.agg(F.min("index_date"), F.collect_set("sex")).first()
    assert seen[0] >= max(spec.STUDY_START, dt.date(2021, 12, 1)) and set(seen[1]) == {"FEMALE", "MALE"}
    assert panel.join(drug_days, "person_id").where("drug_date < index_date").limit(1).count() == 0


def test_pairs_agree_on_day_site_era_and_doses(spark):
    big, day = 9_000_000_000_000_000_000, dt.date(2022, 2, 1)
    rows = [
        (big, 1, 7, 1, 0.50, day, 2), (big + 1, 1, 7, 0, 0.50, day, 1), (big + 2, 1, 7, 0, 0.51, day, 2),
        (big + 3, 2, 7, 0, 0.50, day, 2), (big + 4, 1, 7, 0, 0.50, dt.date(2020, 4, 1), 2), (big + 5, 1, 8, 0, 9.0, day, 2),
    ]
    columns = "person_id long, trial int, data_partner_id int, treatment int, logit double, index_date date, vaccination_count long"
    matched = study_jobs.matched_trials(spark.createDataFrame(rows, columns)).collect()
    assert {(r.person_id - big, r.trial) for r in matched} == {(0, 1), (2, 1)}
