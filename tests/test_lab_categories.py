"""Codes of single lab values at the edges of their ranges, and in the trial panel."""

import os

import pytest
from pyspark.sql import functions as F

from trialframe.operators.labs import lab_category
from trialframe.plans import study_jobs

CASES = [
    ("DIABETES_A1C", 5.6, "MALE", "low"), ("DIABETES_A1C", 5.7, "MALE", "normal"), ("DIABETES_A1C", 12.0, "MALE", "normal"),
    ("HEMOGLOBIN", 12.5, "MALE", "low"), ("HEMOGLOBIN", 12.5, "FEMALE", "normal"), ("PLT", 149999.0, "MALE", "low"),
    ("EGFR", 89.0, "MALE", "low"), ("EGFR", 0.0, "MALE", None), ("ALT", 0.0, "MALE", "low"), ("CRP", 0.0, "MALE", "normal"),
    ("CRP", 10.1, "MALE", "high"), ("WBC", None, "MALE", None),
]


def test_values_at_the_edges_of_ranges(spark):
    rows = spark.createDataFrame(CASES, "lab string, value double, sex string, wanted string")
    found = rows.select("*", lab_category(F.col("lab"), F.col("value"), F.col("sex")).alias("found")).collect()
    assert [r.found for r in found] == [r.wanted for r in found]


@pytest.fixture(scope="module")
def panel(spark):
    return study_jobs.trial_panel(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_panel_has_categories_and_their_dummies(panel):
    rows = panel.select("last_alt", "alt_category", "alt_low", "alt_normal", "alt_high").collect()
    assert rows
    for r in rows:
        assert (r.alt_category is None) == (r.last_alt is None)
        assert [r.alt_low, r.alt_normal, r.alt_high] == [int(r.alt_category == c) for c in ("low", "normal", "high")]
