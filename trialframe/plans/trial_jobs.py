"""Jobs over sequential trials: spine, look-backs, treatment state, outcomes and counts.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same result in DuckDB
SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators import labs, ranking, reports, trials
from trialframe.plans.context import StudyContext
from trialframe.plans.event_jobs import AROUND_INDEX, DEATHS, LAB_ROWS
from trialframe.plans.sql_parts import COHORT, CONCEPT_MAP, DRUG_DAYS, FLAGS, SPINE

BASE = f"{COHORT},{DRUG_DAYS},{SPINE}"


def trial_spine(spark: SparkSession, tables_dir: str, n_days: int = 6) -> DataFrame:
    """One row per cohort person and trial day, numbered from 1 at the index date."""
    return trials.trial_spine(StudyContext(spark, tables_dir).cohort, n_days)


TRIAL_SPINE_SQL = f"WITH {BASE} SELECT * FROM spine"


def lookback_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept groups recorded within each group's look-back window as of each trial date."""
    ctx = StudyContext(spark, tables_dir)
    return trials.lookback_flags(ctx.flags, ctx.cohort)


_WINDOW_CASE = (
    "CASE WHEN f.indicator_prefix = 'STUDY_DRUG' THEN f.date <= s.date - 1 "
    "WHEN f.indicator_prefix IN ('CONTRAINDICATION_INDUCER', 'CONTRAINDICATION_ANTIARRHYTHMIC', 'CONTRAINDICATION_SEDATIVE') "
    "THEN f.date BETWEEN s.date - 90 AND s.date "
    "WHEN f.indicator_prefix = 'OTHER_TREATMENT' THEN f.date BETWEEN s.date - 30 AND s.date "
    "ELSE f.date <= s.date END"
)

LOOKBACK_FLAGS_SQL = f"""WITH {BASE},{CONCEPT_MAP},{FLAGS}
SELECT DISTINCT s.person_id, s.trial, f.indicator_prefix FROM spine s JOIN flags f USING (person_id) WHERE {_WINDOW_CASE}"""


def last_lab_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lab's most recent daily mean on or before each trial date."""
    ctx = StudyContext(spark, tables_dir)
    out = trials.last_value_asof(ctx.lab_stats, ctx.cohort, ["lab"], "mean_value")
    return out.withColumnRenamed("value_date", "lab_date")


LAST_LAB_ASOF_SQL = f"""WITH {BASE},{CONCEPT_MAP},{LAB_ROWS},
st AS (SELECT person_id, date, lab, avg(value) AS mean_value FROM labs WHERE value IS NOT NULL GROUP BY ALL)
SELECT s.person_id, s.trial, st.lab, max(st.date) AS lab_date,
       arg_max(st.mean_value, st.date) AS value
FROM spine s JOIN st ON st.person_id = s.person_id AND st.date <= s.date GROUP BY s.person_id, s.trial, st.lab"""


def new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort persons without a study-drug start before their index date."""
    ctx = StudyContext(spark, tables_dir)
    return trials.new_users(ctx.cohort, ctx.drug_days)


NEW_USERS_SQL = f"""WITH {BASE}
SELECT person_id FROM cohort c WHERE NOT EXISTS
  (SELECT 1 FROM drug_days d WHERE d.person_id = c.person_id AND d.date < c.index_date)"""


def treatment_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day study-drug start and treatment state per person-trial."""
    return StudyContext(spark, tables_dir).treatment.select("person_id", "trial", "exposure", "state")


TREATMENT_STATE_SQL = f"WITH {BASE} SELECT person_id, trial, exposure, state FROM state"


def charlson_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charlson comorbidity index from conditions up to the index date, per cohort person."""
    return StudyContext(spark, tables_dir).charlson


def _has(p: str) -> str:
    return f"max(CASE WHEN f.indicator_prefix = '{p}' AND f.date <= c.index_date THEN 1 ELSE 0 END)"


_CCI = " + ".join(f"{w} * {_has(p)}" for p, w in spec.CHARLSON_SINGLE.items()) + " + " + " + ".join(
    f"CASE WHEN {_has(s)} = 1 THEN {ws} WHEN {_has(m)} = 1 THEN {wm} ELSE 0 END" for s, ws, m, wm in spec.CHARLSON_PAIRS
)

CHARLSON = f"""cci AS (SELECT c.person_id, CAST(coalesce({_CCI}, 0) AS INTEGER) AS cci_score
          FROM cohort c LEFT JOIN flags f USING (person_id) GROUP BY c.person_id)"""

CHARLSON_INDEX_SQL = f"WITH {BASE},{CONCEPT_MAP},{FLAGS},{CHARLSON} SELECT * FROM cci"


def trial_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up end, time and status of each outcome per person-trial (trials 1-5)."""
    return StudyContext(spark, tables_dir).outcomes


OUTCOMES = f"""{AROUND_INDEX},{DEATHS},
o1 AS (SELECT s.person_id, s.trial, s.date, c.run_date, a.hosp_post, a.ed_post, a.oxygen_post, d.death_date,
              least(greatest(c.run_date, d.death_date), DATE '2024-12-31') AS end_day,
              least(a.hosp_post, a.ed_post, a.oxygen_post, d.death_date) AS comp
       FROM spine s JOIN cohort c USING (person_id) LEFT JOIN around a USING (person_id)
       LEFT JOIN deaths d USING (person_id) WHERE s.trial <= 5),
o2 AS (SELECT *, datediff('day', date, coalesce(comp, end_day)) + 1 AS rc,
              datediff('day', date, coalesce(death_date, end_day)) + 1 AS rd,
              datediff('day', date, coalesce(hosp_post, end_day)) + 1 AS rh FROM o1),
o3 AS (SELECT person_id, trial, end_day, hosp_post, death_date,
              CASE WHEN comp IS NOT NULL AND rc <= 14 THEN 1 ELSE 0 END AS composite_status, least(rc, 14) AS composite_time,
              CASE WHEN death_date IS NOT NULL AND rd <= 14 THEN 1 ELSE 0 END AS death_status, least(rd, 14) AS death_time,
              CASE WHEN hosp_post IS NOT NULL AND rh <= 14 THEN 1 ELSE 0 END AS hosp_status, least(rh, 14) AS hosp_time
       FROM o2),
outcomes AS (SELECT person_id, trial, end_day, composite_status, composite_time, death_status, death_time,
                    hosp_status, hosp_time,
                    CASE WHEN hosp_status = 1 AND (death_date IS NULL OR hosp_post <= death_date) THEN 1
                         WHEN death_status = 1 THEN 2 ELSE 0 END AS hosp_cr_status,
                    least(hosp_time, death_time) AS hosp_cr_time FROM o3)"""

TRIAL_OUTCOMES_SQL = f"WITH {BASE},{OUTCOMES} SELECT * FROM outcomes"


def expand_person_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per follow-up day up to the composite event or the 14-day horizon."""
    return trials.expand_person_days(StudyContext(spark, tables_dir).outcomes)


EXPAND_PERSON_DAYS_SQL = f"""WITH {BASE},{OUTCOMES}
SELECT person_id, trial, CAST(k AS INTEGER) AS day,
       CASE WHEN k = composite_time AND composite_status = 1 THEN 1 ELSE 0 END AS outcome
FROM outcomes, range(1, 15) r(k) WHERE composite_time >= 1 AND k <= composite_time"""


def exclude_prevalent(spark: SparkSession, tables_dir: str, use_window_start: bool = True) -> DataFrame:
    """Cohort persons whose post-acute condition did not begin before their index date."""
    ctx = StudyContext(spark, tables_dir)
    return trials.exclude_prevalent(ctx.cohort, ctx.t.long_covid_dates, use_window_start)


EXCLUDE_PREVALENT_SQL = f"""WITH {COHORT}
SELECT person_id FROM cohort c WHERE NOT EXISTS (SELECT 1 FROM long_covid_dates l WHERE l.person_id = c.person_id
  AND coalesce(l.window_start, l.date) < c.index_date)"""


def quantile_bins(spark: SparkSession, tables_dir: str, n_bins: int = 7) -> DataFrame:
    """Seven equal-count bins of area deprivation over cohort persons, ties by person_id."""
    ctx = StudyContext(spark, tables_dir)
    persons = ctx.cohort.select("person_id", "sdoh2_by_preferred_county")
    return ranking.quantile_bins(persons, "sdoh2_by_preferred_county", "person_id", n_bins)


QUANTILE_BINS_SQL = f"""WITH {COHORT},
r AS (SELECT person_id, sdoh2_by_preferred_county AS value,
             row_number() OVER (ORDER BY sdoh2_by_preferred_county, person_id) - 1 AS pos, count(*) OVER () AS n
      FROM cohort WHERE sdoh2_by_preferred_county IS NOT NULL),
q AS (SELECT *, n // 7 AS q, n % 7 AS rr FROM r)
SELECT person_id, value, CAST(CASE WHEN pos < rr * (q + 1) THEN pos // (q + 1) + 1
                               ELSE rr + (pos - rr * (q + 1)) // q + 1 END AS INTEGER) AS bin FROM q"""


def arm_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct persons and person-trials per arm over the stand-in trials."""
    return reports.arm_sizes(StudyContext(spark, tables_dir).standin_trials)


ARM_SIZES_SQL = f"""WITH {BASE}
SELECT CAST(arm AS INTEGER) AS arm, count(DISTINCT person_id) AS persons, count(*) AS person_trials FROM standin GROUP BY arm"""


def site_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: cohort persons starting the study drug within five days of index, and shares."""
    ctx = StudyContext(spark, tables_dir)
    return reports.site_uptake(ctx.cohort, ctx.early_treated)


UPTAKE = """
uptake AS (SELECT data_partner_id, count(*) AS persons, count(e.person_id) AS treated
           FROM cohort c LEFT JOIN early e USING (person_id) GROUP BY data_partner_id)"""

SITE_UPTAKE_SQL = f"""WITH {BASE},{UPTAKE}
SELECT data_partner_id, persons, treated, treated / persons AS share_of_site,
       CASE WHEN (SELECT sum(treated) FROM uptake) > 0 THEN treated / (SELECT sum(treated) FROM uptake) END AS share_of_all
FROM uptake"""


def top_sites(spark: SparkSession, tables_dir: str, share: float = 0.8) -> DataFrame:
    """Sites that together hold ``share`` of treated persons, largest first."""
    return reports.top_sites(site_uptake(spark, tables_dir), share)


TOP_SITES_SQL = f"""WITH {BASE},{UPTAKE},
r AS (SELECT data_partner_id, CAST(row_number() OVER (ORDER BY treated DESC, data_partner_id) AS INTEGER) AS rank, treated,
             sum(treated) OVER (ORDER BY treated DESC, data_partner_id ROWS UNBOUNDED PRECEDING)
               / (SELECT sum(treated) FROM uptake) AS cum_share
      FROM uptake WHERE treated > 0)
SELECT * FROM r WHERE coalesce((SELECT max(cum_share) FROM r r2 WHERE r2.rank < r.rank), 0) < 0.8"""


def trials_entered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons entering the first stand-in trial and the mean number of trials they stay in."""
    return reports.trials_entered(StudyContext(spark, tables_dir).standin_trials)


TRIALS_ENTERED_SQL = f"""WITH {BASE},
p AS (SELECT person_id, max(trial) AS last FROM standin GROUP BY person_id HAVING min(trial) = 1)
SELECT count(*) AS persons, avg(last) AS mean_trials FROM p"""


def person_timeline(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Trial days of chosen persons with same-day drug start and ever-treated flag.

    Without ``ids`` every cohort person is shown.
    """
    ctx = StudyContext(spark, tables_dir)
    rows = ctx.treatment
    if ids is not None:
        rows = rows.filter(F.col("person_id").isin(list(ids)))
    from pyspark.sql import Window

    ever = F.max("exposure").over(Window.partitionBy("person_id"))
    return rows.select("person_id", "trial", "date", "exposure", ever.cast("int").alias("ever_treated"))


PERSON_TIMELINE_SQL = f"""WITH {BASE}
SELECT person_id, trial, date, exposure, max(exposure) OVER (PARTITION BY person_id) AS ever_treated FROM state"""


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome events over person-trials and over persons."""
    return reports.event_totals(StudyContext(spark, tables_dir).outcomes)


EVENT_TOTALS_SQL = f"""WITH {BASE},{OUTCOMES},
pp AS (SELECT person_id, sum(composite_status) AS c, max(composite_status) AS cp, sum(death_status) AS d,
              max(death_status) AS dp, sum(hosp_status) AS h, max(hosp_status) AS hp FROM outcomes GROUP BY person_id)
SELECT 'composite' AS outcome, coalesce(sum(c), 0) AS person_trial_events, coalesce(sum(cp), 0) AS person_events FROM pp
UNION ALL SELECT 'death', coalesce(sum(d), 0), coalesce(sum(dp), 0) FROM pp
UNION ALL SELECT 'hosp', coalesce(sum(h), 0), coalesce(sum(hp), 0) FROM pp"""


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-trials at risk and events per outcome and arm over the stand-in trials."""
    ctx = StudyContext(spark, tables_dir)
    rows = ctx.standin_trials.join(ctx.outcomes, ["person_id", "trial"])
    return reports.outcome_counts(rows)


OUTCOME_COUNTS_SQL = f"""WITH {BASE},{OUTCOMES},
j AS (SELECT s.arm, o.* FROM standin s JOIN outcomes o USING (person_id, trial))
SELECT 'composite' AS outcome, CAST(arm AS INTEGER) AS arm, count(*) AS at_risk, count(CASE WHEN composite_status = 1 THEN 1 END) AS events FROM j GROUP BY arm
UNION ALL SELECT 'death', arm, count(*), count(CASE WHEN death_status = 1 THEN 1 END) FROM j GROUP BY arm
UNION ALL SELECT 'hosp', arm, count(*), count(CASE WHEN hosp_status = 1 THEN 1 END) FROM j GROUP BY arm"""


def lab_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trial-day lab codes (normal, low, high), model dummies and the eGFR exclusion flag."""
    ctx = StudyContext(spark, tables_dir)
    values = labs.daily_lab_value(ctx.lab_stats)
    asof = trials.last_value_asof(values, ctx.cohort, ["lab"], "value")
    sexes = ctx.cohort.select("person_id", F.col("gender_concept_name").alias("sex"))
    return labs.lab_categories(asof.select("person_id", "trial", "lab", "value"), sexes)
