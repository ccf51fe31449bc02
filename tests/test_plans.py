"""Plan shape: no all-pairs joins or row-at-a-time Python in person-level plans, and the
large measurement scan reads only the columns it needs."""

import contextlib
import io
import os

import pytest

from trialframe.plans import analysis_jobs, event_jobs, trial_jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [
    event_jobs.harmonize_labs, event_jobs.daily_lab_stats, event_jobs.visit_utilization,
    event_jobs.stay_interval_flags, event_jobs.events_around_index, trial_jobs.lookback_flags,
    trial_jobs.last_lab_asof, trial_jobs.trial_outcomes, trial_jobs.treatment_state,
    analysis_jobs.cox_efron_fit,
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_all_pairs_or_row_python(spark, folder, job):
    text = plan_text(job(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text


def test_measurement_scan_is_pruned(spark, folder):
    text = plan_text(event_jobs.harmonize_labs(spark, folder))
    scans = [block for block in text.split("\n(") if "measurement.parquet" in block and "ReadSchema" in block]
    assert scans
    for block in scans:
        schema = block.split("ReadSchema:")[1].split("\n")[0]
        assert "unit_concept_name" not in schema and "measurement_concept_name" not in schema
        assert "IsNotNull(measurement_date)" in block
