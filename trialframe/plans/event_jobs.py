"""Jobs over event tables: labs, tests, deaths, visits, stays and vaccinations.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same result in DuckDB
SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators import cohort as cohort_ops
from trialframe.operators import concepts, deaths, labs, visits
from trialframe.plans.context import StudyContext
from trialframe.plans.persist import persist_result
from trialframe.plans.sql_parts import COHORT, CONCEPT_MAP, CURRENT_MEMBERS, members_in


def harmonize_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study lab readings of cohort persons in one unit each (repeats kept)."""
    return StudyContext(spark, tables_dir).labs


_LAB_LIST = ", ".join(f"'{n}'" for n in spec.LAB_NAMES)

LAB_ROWS = f"""
labcodes AS (SELECT DISTINCT concept_id, indicator_prefix AS lab FROM cmap
             WHERE domain = 'measurement' AND indicator_prefix IN ({_LAB_LIST})),
rawlabs AS (SELECT m.measurement_id, m.person_id, m.measurement_date AS date, l.lab,
                   CASE WHEN l.lab = 'EGFR' THEN m.value_as_number ELSE m.harmonized_value_as_number END AS v0,
                   c.gender_concept_name AS sex
            FROM measurement m JOIN labcodes l ON l.concept_id = m.measurement_concept_id
            JOIN cohort c ON c.person_id = m.person_id
            WHERE m.measurement_date IS NOT NULL),
labs AS (SELECT measurement_id, person_id, date, lab,
                CASE WHEN lab = 'CRP' THEN v / 10 WHEN lab IN ('WBC', 'LYMPH') AND v <= 1000 THEN v * 1000
                     WHEN lab IN ('ALT', 'EGFR') AND v > 1000 THEN v / 1000 WHEN lab = 'PLT' THEN v * 1000
                     ELSE v END AS value, sex
         FROM (SELECT *, CASE WHEN v0 = 0 AND lab <> 'EGFR' THEN NULL ELSE v0 END AS v FROM rawlabs))"""

HARMONIZE_LABS_SQL = f"WITH {COHORT},{CONCEPT_MAP},{LAB_ROWS} SELECT * FROM labs"


def cap_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harmonised lab readings with values above the reportable maximum blanked."""
    return labs.cap_labs(StudyContext(spark, tables_dir).labs).select("measurement_id", "person_id", "date", "lab", "value")


_CAP_CASE = "CASE " + " ".join(f"WHEN lab = '{s.name}' THEN {s.cap}" for s in spec.LABS) + " END"

CAP_LABS_SQL = f"""WITH {COHORT},{CONCEPT_MAP},{LAB_ROWS}
SELECT measurement_id, person_id, date, lab, CASE WHEN value > {_CAP_CASE} THEN NULL ELSE value END AS value FROM labs"""


def daily_lab_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min, max and count of each lab's readings per person and day."""
    return StudyContext(spark, tables_dir).lab_stats.drop("sex")


DAILY_LAB_STATS_SQL = f"""WITH {COHORT},{CONCEPT_MAP},{LAB_ROWS}
SELECT person_id, date, lab, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(value) AS n
FROM labs WHERE value IS NOT NULL GROUP BY person_id, date, lab"""


def daily_lab_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per person, day and lab, preferring the abnormal reading."""
    return labs.daily_lab_value(StudyContext(spark, tables_dir).lab_stats)


def lab_daily_values(spark: SparkSession, tables_dir: str, cap: bool = False) -> DataFrame:
    """Raw measurements to one cleaned value per person, day and lab: extract and rescale,
    summarise the day, and pick the abnormal reading. Values above the reportable maximum
    are blanked first only when ``cap`` is set; the study leaves them as delivered."""
    ctx = StudyContext(spark, tables_dir)
    rows = labs.cap_labs(ctx.labs) if cap else ctx.labs
    return labs.daily_lab_value(labs.daily_lab_stats(rows))


def daily_test_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative viral and antibody tests per person and day."""
    ctx = StudyContext(spark, tables_dir)
    return labs.daily_test_results(ctx.t.measurement, ctx.members)


DAILY_TEST_RESULTS_SQL = f"""WITH {CURRENT_MEMBERS},
t AS (SELECT person_id, measurement_date AS date,
             measurement_concept_id IN {members_in('covid_pcr_antigen_tests')} AS is_test,
             measurement_concept_id IN {members_in('covid_antibody_tests')} AS is_ab,
             value_as_concept_id IN {members_in('result_positive')} AS is_pos,
             value_as_concept_id IN {members_in('result_negative')} AS is_neg
      FROM measurement WHERE measurement_date IS NOT NULL),
f AS (SELECT person_id, date,
             max(CASE WHEN is_test AND is_pos THEN 1 ELSE 0 END) AS test_pos,
             max(CASE WHEN is_test AND is_neg THEN 1 ELSE 0 END) AS test_neg,
             max(CASE WHEN is_ab AND is_pos THEN 1 ELSE 0 END) AS ab_pos,
             max(CASE WHEN is_ab AND is_neg THEN 1 ELSE 0 END) AS ab_neg
      FROM t GROUP BY person_id, date)
SELECT * FROM f WHERE test_pos + test_neg + ab_pos + ab_neg > 0"""


def death_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: death date range per source and from the first source that has one."""
    return StudyContext(spark, tables_dir).death_bounds


DEATH_BOUNDS = """
db AS (SELECT person_id,
  min(CASE WHEN datasource_type = 'Original death table' THEN death_date END) AS omop_min,
  max(CASE WHEN datasource_type = 'Original death table' THEN death_date END) AS omop_max,
  min(CASE WHEN datasource_type = 'SSA' THEN death_date END) AS ssa_min,
  max(CASE WHEN datasource_type = 'SSA' THEN death_date END) AS ssa_max,
  min(CASE WHEN datasource_type = 'PRIVATEOBIT' THEN death_date END) AS privateobit_min,
  max(CASE WHEN datasource_type = 'PRIVATEOBIT' THEN death_date END) AS privateobit_max,
  min(CASE WHEN datasource_type = 'OBITDOTCOM' THEN death_date END) AS obitdotcom_min,
  max(CASE WHEN datasource_type = 'OBITDOTCOM' THEN death_date END) AS obitdotcom_max
  FROM death GROUP BY person_id),
dbs AS (SELECT *, coalesce(omop_min, ssa_min, privateobit_min, obitdotcom_min) AS death_date_min,
               coalesce(omop_max, ssa_max, privateobit_max, obitdotcom_max) AS death_date_max
        FROM db WHERE coalesce(omop_min, ssa_min, privateobit_min, obitdotcom_min) IS NOT NULL)"""

DEATH_BY_SOURCE_SQL = f"WITH {DEATH_BOUNDS} SELECT * FROM dbs"


def death_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study death date of each cohort person with a plausible one; the table is written."""
    return persist_result(spark, StudyContext(spark, tables_dir).deaths, "death_dates")


DEATHS = f"""{DEATH_BOUNDS},
deaths AS (SELECT * FROM (
  SELECT d.person_id, d.death_date_min, d.death_date_max,
         CASE WHEN d.death_date_min >= c.index_date THEN d.death_date_min
              WHEN d.death_date_max >= c.index_date THEN d.death_date_max ELSE d.death_date_min END AS death_date,
         c.run_date
  FROM dbs d JOIN cohort c USING (person_id))
  WHERE death_date >= DATE '2018-01-01' AND death_date < run_date + 730)"""

DEATH_DATES_SQL = f"WITH {COHORT},{DEATHS} SELECT person_id, death_date_min, death_date_max, death_date FROM deaths"


def death_from_discharge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Death dates from the death table or from discharges to death; hospice flagged."""
    ctx = StudyContext(spark, tables_dir)
    return deaths.death_from_discharge(
        ctx.t.death, ctx.t.microvisits_to_macrovisits, ctx.members, ctx.t.person, ctx.t.manifest_safe_harbor
    )


DEATH_FROM_DISCHARGE_SQL = f"""WITH {CURRENT_MEMBERS},
site AS (SELECT DISTINCT p.person_id, m.run_date FROM person p JOIN manifest_safe_harbor m USING (data_partner_id)),
r AS (SELECT person_id, death_date AS date, 'table' AS src, FALSE AS hosp FROM death
      UNION ALL
      SELECT person_id, coalesce(visit_end_date, visit_start_date),
             CASE WHEN discharge_to_concept_id IN {members_in('discharge_deceased')} THEN 'discharge' ELSE 'hospice' END,
             discharge_to_concept_id IN {members_in('discharge_hospice')}
      FROM microvisits_to_macrovisits
      WHERE discharge_to_concept_id IN {members_in('discharge_deceased')}
         OR discharge_to_concept_id IN {members_in('discharge_hospice')}),
j AS (SELECT r.*, (r.date >= DATE '2018-01-01' AND r.date < s.run_date + 730) AS ok FROM r LEFT JOIN site s USING (person_id))
SELECT person_id,
       coalesce(min(CASE WHEN src = 'table' AND ok THEN date END), max(CASE WHEN src = 'discharge' AND ok THEN date END)) AS death_date,
       max(CASE WHEN src IN ('table', 'discharge') THEN 1 ELSE 0 END) AS deceased,
       max(CASE WHEN hosp THEN 1 ELSE 0 END) AS hospice
FROM j GROUP BY person_id"""


def events_around_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First hospital, ED and oxygen events on or after the index, and last ones before it."""
    return StudyContext(spark, tables_dir).around_index


_ED_LIST = ", ".join(f"'{n}'" for n in spec.ED_VISIT_NAMES)
_ED_ONLY_LIST = ", ".join(f"'{n}'" for n in spec.ED_ONLY_VISIT_NAMES)
_OXYGEN = " OR ".join(f"procedure_concept_id IN {members_in(s)}" for s in spec.SETS_OXYGEN)

AROUND_INDEX = f"""
ev AS (SELECT DISTINCT person_id, 'hosp' AS kind, visit_start_date AS date FROM microvisits_to_macrovisits
       WHERE visit_start_date IS NOT NULL AND macrovisit_start_date IS NOT NULL AND likely_hospitalization = 1
       UNION SELECT person_id, 'ed', visit_start_date FROM microvisits_to_macrovisits
       WHERE visit_start_date IS NOT NULL AND visit_concept_name IN ({_ED_LIST})
       UNION SELECT person_id, 'oxygen', procedure_date FROM procedure_occurrence
       WHERE procedure_date IS NOT NULL AND ({_OXYGEN})),
around AS (SELECT e.person_id,
  max(CASE WHEN kind = 'hosp' AND date < index_date THEN date END) AS hosp_pre,
  min(CASE WHEN kind = 'hosp' AND date >= index_date THEN date END) AS hosp_post,
  max(CASE WHEN kind = 'ed' AND date < index_date THEN date END) AS ed_pre,
  min(CASE WHEN kind = 'ed' AND date >= index_date THEN date END) AS ed_post,
  max(CASE WHEN kind = 'oxygen' AND date < index_date THEN date END) AS oxygen_pre,
  min(CASE WHEN kind = 'oxygen' AND date >= index_date THEN date END) AS oxygen_post
  FROM ev e JOIN cohort c USING (person_id) GROUP BY e.person_id)"""

EVENTS_AROUND_INDEX_SQL = f"WITH {COHORT},{AROUND_INDEX} SELECT * FROM around"


def first_recurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort person's first positive test more than 60 days after the index date."""
    ctx = StudyContext(spark, tables_dir)
    tests = cohort_ops.positive_tests(ctx.t.measurement, ctx.members)
    return (
        tests.join(ctx.cohort.select("person_id", "index_date"), "person_id")
        .filter(F.col("date") > F.date_add("index_date", 60))
        .groupBy("person_id", "index_date")
        .agg(F.min("date").alias("recurrence_date"))
    )


FIRST_RECURRENCE_SQL = f"""WITH {COHORT}
SELECT c.person_id, c.index_date, min(p.d) AS recurrence_date FROM pos p JOIN cohort c USING (person_id)
WHERE p.d > c.index_date + 60 GROUP BY c.person_id, c.index_date"""


def vaccine_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One numbered row per distinct vaccination date per person, with the dose count."""
    return deaths.vaccine_doses(StudyContext(spark, tables_dir).t.vaccine_fact)


VACCINE_DOSES_SQL = """WITH d AS (
  SELECT DISTINCT person_id, dose_date FROM (
    SELECT person_id, vax_date_1 AS dose_date FROM vaccine_fact UNION ALL SELECT person_id, vax_date_2 FROM vaccine_fact
    UNION ALL SELECT person_id, vax_date_3 FROM vaccine_fact UNION ALL SELECT person_id, vax_date_4 FROM vaccine_fact
    UNION ALL SELECT person_id, vax_date_5 FROM vaccine_fact) WHERE dose_date IS NOT NULL)
SELECT person_id, dose_date, CAST(row_number() OVER (PARTITION BY person_id ORDER BY dose_date) AS INTEGER) AS dose_number,
       CAST(count(*) OVER (PARTITION BY person_id) AS INTEGER) AS doses FROM d"""


def index_associated_visits(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """The ED visit and hospital stay tied to each person's first positive test."""
    ctx = StudyContext(spark, tables_dir)
    return visits.index_associated_visits(
        ctx.t.microvisits_to_macrovisits, ctx.cohort, ctx.t.condition_occurrence, ctx.members, strict=strict
    )


INDEX_ASSOCIATED_VISITS_SQL = f"""WITH {COHORT},
a AS (SELECT person_id, first_test_date - 1 AS lo, first_test_date + 14 AS hi FROM cohort WHERE first_test_date IS NOT NULL),
ok AS (SELECT DISTINCT a.person_id FROM a JOIN dx USING (person_id) WHERE dx.d BETWEEN a.lo AND a.hi),
r AS (SELECT a.person_id,
        (SELECT min(v.visit_start_date) FROM microvisits_to_macrovisits v WHERE v.person_id = a.person_id
           AND v.visit_concept_name IN ({_ED_ONLY_LIST}) AND v.macrovisit_start_date IS NULL
           AND v.visit_start_date BETWEEN a.lo AND a.hi) AS ed_date,
        (SELECT min(v.macrovisit_start_date) FROM microvisits_to_macrovisits v WHERE v.person_id = a.person_id
           AND v.likely_hospitalization = 1 AND v.macrovisit_start_date BETWEEN a.lo AND a.hi) AS stay_start,
        (SELECT min(v.macrovisit_end_date) FROM microvisits_to_macrovisits v WHERE v.person_id = a.person_id
           AND v.likely_hospitalization = 1 AND v.macrovisit_start_date BETWEEN a.lo AND a.hi) AS stay_end
      FROM a WHERE a.person_id IN (SELECT person_id FROM ok))
SELECT * FROM r WHERE ed_date IS NOT NULL OR stay_start IS NOT NULL OR stay_end IS NOT NULL"""


def stay_interval_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which diagnosis days fall inside a hospital stay, and the covering stay."""
    ctx = StudyContext(spark, tables_dir)
    return visits.stay_interval_flags(ctx.t.condition_occurrence, ctx.t.microvisits_to_macrovisits)


STAY_INTERVAL_FLAGS_SQL = """WITH
days AS (SELECT DISTINCT person_id, condition_start_date AS date FROM condition_occurrence WHERE condition_start_date IS NOT NULL),
stays AS (SELECT DISTINCT person_id, macrovisit_start_date AS s, macrovisit_end_date AS e FROM microvisits_to_macrovisits
          WHERE likely_hospitalization = 1 AND macrovisit_start_date IS NOT NULL AND macrovisit_end_date IS NOT NULL),
hit AS (SELECT d.person_id, d.date, min(s.s) AS s FROM days d JOIN stays s ON s.person_id = d.person_id AND d.date BETWEEN s.s AND s.e
        GROUP BY d.person_id, d.date),
hit2 AS (SELECT h.person_id, h.date, h.s, min(s.e) AS e FROM hit h JOIN stays s ON s.person_id = h.person_id AND s.s = h.s
         AND h.date BETWEEN s.s AND s.e GROUP BY h.person_id, h.date, h.s)
SELECT d.person_id, d.date, CASE WHEN h.s IS NULL THEN 0 ELSE 1 END AS in_stay, h.s AS stay_start, h.e AS stay_end
FROM days d LEFT JOIN hit2 h USING (person_id, date)"""


def visit_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit, stay and ED counts before and after the index date, and observation spans."""
    ctx = StudyContext(spark, tables_dir)
    return visits.visit_utilization(ctx.t.microvisits_to_macrovisits, ctx.cohort)


VISIT_UTILIZATION_SQL = f"""WITH {COHORT},
v AS (SELECT * FROM microvisits_to_macrovisits WHERE visit_start_date IS NOT NULL),
u AS (SELECT person_id, 'hospital' AS kind, min(visit_start_date) AS date FROM v
      WHERE macrovisit_start_date IS NOT NULL AND likely_hospitalization = 1 GROUP BY person_id, macrovisit_start_date
      UNION ALL SELECT * FROM (SELECT DISTINCT person_id, 'other', visit_start_date FROM v WHERE macrovisit_start_date IS NULL)
      UNION ALL SELECT * FROM (SELECT DISTINCT person_id, 'ed', visit_start_date FROM v WHERE visit_concept_name IN ({_ED_LIST}))),
j AS (SELECT u.*, c.index_date FROM u JOIN cohort c USING (person_id))
SELECT person_id,
  count(CASE WHEN date < index_date THEN 1 END) AS visits_before,
  count(CASE WHEN date > index_date THEN 1 END) AS visits_after,
  count(*) AS total_visits,
  count(CASE WHEN kind = 'hospital' AND date < index_date THEN 1 END) AS hosp_before,
  count(CASE WHEN kind = 'hospital' AND date > index_date THEN 1 END) AS hosp_after,
  count(CASE WHEN kind = 'hospital' THEN 1 END) AS hosp_total,
  count(CASE WHEN kind = 'ed' AND date < index_date THEN 1 END) AS ed_before,
  count(CASE WHEN kind = 'ed' AND date > index_date THEN 1 END) AS ed_after,
  count(CASE WHEN kind = 'ed' THEN 1 END) AS ed_total,
  CAST(max(CASE WHEN date <= index_date THEN date END) - min(CASE WHEN date <= index_date THEN date END) AS INTEGER) AS obs_days_before,
  CAST(max(CASE WHEN date >= index_date THEN date END) - min(CASE WHEN date >= index_date THEN date END) AS INTEGER) AS obs_days_after,
  CAST(max(date) - min(date) AS INTEGER) AS obs_days_total
FROM j GROUP BY person_id"""


def first_visit_per_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hospital stay with its end, first visit and hospital flag."""
    return visits.first_visit_per_stay(StudyContext(spark, tables_dir).t.microvisits_to_macrovisits)


FIRST_VISIT_PER_STAY_SQL = """
SELECT person_id, macrovisit_start_date, max(macrovisit_end_date) AS stay_end,
       min(visit_start_date) AS first_visit_start,
       arg_min(visit_concept_name, (visit_start_date, visit_occurrence_id)) FILTER (WHERE visit_start_date IS NOT NULL)
         AS first_visit_concept_name,
       max(CASE WHEN likely_hospitalization = 1 THEN 1 ELSE 0 END) AS hospital
FROM microvisits_to_macrovisits WHERE macrovisit_start_date IS NOT NULL
GROUP BY person_id, macrovisit_start_date"""


def approx_distinct_persons_by_group(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons with a dated event per concept group (HyperLogLog++,
    relative standard deviation ``rsd``), over all four coded domains."""
    ctx = StudyContext(spark, tables_dir)
    frames = [concepts.coded_events(ctx.t.get(d), d, ctx.concept_map) for d in spec.ALL_DOMAINS]
    events = frames[0]
    for f in frames[1:]:
        events = events.unionByName(f)
    return events.groupBy("indicator_prefix").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("approx_persons")
    )


APPROX_DISTINCT_PERSONS_EXACT_SQL = f"""WITH {CURRENT_MEMBERS},{CONCEPT_MAP},
e AS (SELECT e.person_id, m.indicator_prefix FROM condition_occurrence e JOIN cmap m ON m.domain = 'condition_occurrence'
        AND m.concept_id = e.condition_concept_id WHERE e.condition_start_date IS NOT NULL
      UNION ALL SELECT e.person_id, m.indicator_prefix FROM drug_exposure e JOIN cmap m ON m.domain = 'drug_exposure'
        AND m.concept_id = e.drug_concept_id WHERE e.drug_exposure_start_date IS NOT NULL
      UNION ALL SELECT e.person_id, m.indicator_prefix FROM procedure_occurrence e JOIN cmap m ON m.domain = 'procedure_occurrence'
        AND m.concept_id = e.procedure_concept_id WHERE e.procedure_date IS NOT NULL
      UNION ALL SELECT e.person_id, m.indicator_prefix FROM measurement e JOIN cmap m ON m.domain = 'measurement'
        AND m.concept_id = e.measurement_concept_id WHERE e.measurement_date IS NOT NULL)
SELECT indicator_prefix, count(DISTINCT person_id) AS persons FROM e GROUP BY indicator_prefix"""


def approx_lab_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of each harmonised lab, rank error at most 1/accuracy."""
    ctx = StudyContext(spark, tables_dir)
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        ctx.labs.filter(F.col("value").isNotNull())
        .groupBy("lab")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("lab", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
