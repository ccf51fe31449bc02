"""Odds ratios of treatment against a dense fit on records put together in SQL."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck
from test_logistic import dense_fit
from trialframe.functions.recode import race_group
from trialframe.plans.sql_parts import COHORT, CONCEPT_MAP, DRUG_DAYS, FLAGS
from trialframe.plans.trial_jobs import CHARLSON
from trialframe.plans.uptake_jobs import uptake_odds_ratios

RECORDS = f"""WITH {COHORT},{DRUG_DAYS},{CONCEPT_MAP},{FLAGS},{CHARLSON}
SELECT c.person_id IN (SELECT person_id FROM early) AS y, c.age_at_index / 10 - 5 AS age, c.gender_concept_name = 'FEMALE' AS female, cci_score,
       coalesce(c.sdoh2_by_preferred_county / 10 - 5, 0) AS deprivation, c.sdoh2_by_preferred_county IS NULL AS deprivation_unknown,
       EXISTS (SELECT 1 FROM observation o JOIN device_observation_codes k ON k.concept_id = o.observation_concept_id AND k.domain = 'observation'
               WHERE k.indicator_prefix = 'TOBACCO_SMOKER' AND o.person_id = c.person_id AND o.observation_date <= c.index_date) AS smoker,
       c.data_partner_id
FROM cohort c JOIN cci USING (person_id)
WHERE c.index_date >= DATE '2021-12-01' AND c.date_of_birth IS NOT NULL AND c.gender_concept_name IN ('FEMALE', 'MALE')
  AND NOT EXISTS (SELECT 1 FROM drug_days d WHERE d.person_id = c.person_id AND d.date < c.index_date) ORDER BY c.person_id"""
RACES = f"WITH {COHORT} SELECT person_id, race_concept_name FROM cohort"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_odds_ratios_equal_a_dense_fit(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = {r.term: r for r in uptake_odds_ratios(spark, folder).collect()}
    con = duck(folder)
    rows = con.sql(RECORDS).fetchall()
    ids = [r[0] for r in con.sql(RECORDS.replace("SELECT c.person_id IN", "SELECT c.person_id, c.person_id IN")).fetchall()]
    names = spark.createDataFrame(con.sql(RACES).fetchall(), "person_id long, race string")
    race = dict(names.select("person_id", race_group(F.col("race"))).collect())
    table = np.array([[float(v) for v in r] for r in rows])
    races = np.array([race[i] for i in ids])
    terms = {n: table[:, i + 1] for i, n in enumerate(["age", "female", "cci", "deprivation", "deprivation_unknown", "smoker"])}
    terms |= {f"race:{r}": races == r for r in set(races) - {"White"}}
    terms |= {f"site:{int(s)}": table[:, -1] == s for s in set(table[:, -1])}
    b, errors = dense_fit(np.c_[np.ones(len(rows)), np.stack(list(terms.values()), 1)], table[:, 0], 1.0)
    assert set(found) == set(terms)
    for name, coefficient, error in zip(terms, b[1:], errors[1:]):
        expected = np.exp([coefficient, coefficient - 1.959964 * error, coefficient + 1.959964 * error])
        assert np.allclose(found[name][1:], expected, rtol=1e-3), name
