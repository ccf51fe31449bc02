"""SQL fragments (DuckDB dialect) that state what the cohort-level jobs compute.

The jobs' tests run these over the same Parquet tables, registered as views under their
table names, and compare results with the Spark jobs. Fragments are WITH-clause members
and expressions shared by several of those statements.
"""

from __future__ import annotations


def months_between(later: str, earlier: str) -> str:
    """Months between two dates as Spark computes them unrounded: whole months when the
    days of month match or both are month-ends, else day differences over 31."""
    return (
        f"((year({later}) - year({earlier})) * 12 + (month({later}) - month({earlier})) + "
        f"CASE WHEN day({later}) = day({earlier}) OR ({later} = last_day({later}) AND {earlier} = last_day({earlier})) "
        f"THEN 0 ELSE (day({later}) - day({earlier})) / 31.0 END)"
    )


def whole_years(later: str, earlier: str) -> str:
    return f"CAST(floor({months_between(later, earlier)} / 12) AS INTEGER)"


def shift_int(col: str) -> str:
    return (
        f"CASE WHEN trim({col}) = '' OR lower(trim({col})) = 'na' THEN 0 "
        f"ELSE TRY_CAST(trim({col}) AS INTEGER) END"
    )


def members_in(set_name: str) -> str:
    return f"(SELECT concept_id FROM cur WHERE concept_set_name = '{set_name}')"


# Current code-list members.
CURRENT_MEMBERS = "cur AS (SELECT DISTINCT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version)"

# Index dates: first positive viral test, first diagnosis, earlier of the two.
INDEX_DATES = f"""
pos AS (SELECT person_id, measurement_date AS d FROM measurement
        WHERE measurement_date IS NOT NULL
          AND measurement_concept_id IN {members_in('covid_pcr_antigen_tests')}
          AND value_as_concept_id IN {members_in('result_positive')}),
dx AS (SELECT person_id, condition_start_date AS d FROM condition_occurrence
       WHERE condition_start_date IS NOT NULL AND condition_concept_id IN {members_in('covid_diagnosis')}),
idx AS (SELECT person_id, min(t) AS first_test_date, min(x) AS first_dx_date, least(min(t), min(x)) AS index_date
        FROM (SELECT person_id, d AS t, CAST(NULL AS DATE) AS x FROM pos
              UNION ALL SELECT person_id, CAST(NULL AS DATE), d FROM dx)
        WHERE person_id IN (SELECT person_id FROM person)
        GROUP BY person_id)"""

# One row per person: the smallest of its distinct rows.
PERSONS = """
p1 AS (SELECT * FROM (SELECT DISTINCT * FROM person)
       QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY year_of_birth NULLS FIRST,
           month_of_birth NULLS FIRST, day_of_birth NULLS FIRST, gender_concept_name NULLS FIRST,
           race_concept_name NULLS FIRST, ethnicity_concept_name NULLS FIRST, data_partner_id NULLS FIRST,
           five_digit_zip NULLS FIRST, sdoh2_by_preferred_county NULLS FIRST) = 1)"""

# Largest site date shift, and the upper bound of plausible birth dates.
SHIFT = f"""
shift AS (SELECT coalesce(max({shift_int('max_num_shift_days')}), 0) AS s FROM manifest_safe_harbor),
bound AS (SELECT CAST(DATE '2024-12-31' + CAST(s AS INTEGER) AS DATE) AS upper FROM shift)"""

_RAW_BIRTH = (
    "CASE WHEN year_of_birth IS NULL OR year_of_birth <= 0 THEN NULL ELSE "
    "CAST(try_strptime(printf('%04d-%02d-%02d', year_of_birth, "
    "CASE WHEN month_of_birth IS NULL OR month_of_birth = 0 THEN 7 ELSE month_of_birth END, "
    "CASE WHEN day_of_birth IS NULL THEN 1 WHEN day_of_birth = 0 THEN 7 ELSE day_of_birth END), '%Y-%m-%d') AS DATE) END"
)

BIRTHS = f"""
births AS (SELECT p1.*, CASE WHEN b >= DATE '1902-01-01' AND b <= (SELECT upper FROM bound) THEN b END AS date_of_birth
           FROM (SELECT *, {_RAW_BIRTH} AS b FROM p1) p1)"""

# The infected cohort of known sites.
COHORT = f"""
{CURRENT_MEMBERS},{INDEX_DATES},{PERSONS},{SHIFT},{BIRTHS},
cohort AS (SELECT b.person_id, b.data_partner_id, i.first_test_date, i.first_dx_date, i.index_date, m.run_date,
                  b.date_of_birth, {whole_years('i.index_date', 'b.date_of_birth')} AS age_at_index,
                  b.gender_concept_name, b.sdoh2_by_preferred_county, b.race_concept_name, b.ethnicity_concept_name
           FROM births b JOIN idx i USING (person_id) JOIN manifest_safe_harbor m USING (data_partner_id))"""

# Concept map over the four domain words.
CONCEPT_MAP = f"""
sheet AS (SELECT trim(concept_set_name) AS concept_set_name, indicator_prefix, domain FROM concept_sheet),
cmap AS (SELECT DISTINCT w.d AS domain, c.concept_id, s.indicator_prefix, s.concept_set_name
         FROM sheet s
         JOIN (VALUES ('condition_occurrence'), ('drug_exposure'), ('procedure_occurrence'), ('measurement')) w(d)
           ON contains(s.domain, w.d)
         JOIN cur c ON c.concept_set_name = s.concept_set_name)"""

# Per-day concept flags of cohort persons in conditions, drugs and procedures.
FLAGS = """
flags AS (SELECT DISTINCT person_id, date, indicator_prefix FROM (
    SELECT e.person_id, e.condition_start_date AS date, m.indicator_prefix FROM condition_occurrence e
      JOIN cmap m ON m.domain = 'condition_occurrence' AND m.concept_id = e.condition_concept_id
    UNION ALL
    SELECT e.person_id, e.drug_exposure_start_date, m.indicator_prefix FROM drug_exposure e
      JOIN cmap m ON m.domain = 'drug_exposure' AND m.concept_id = e.drug_concept_id
    UNION ALL
    SELECT e.person_id, e.procedure_date, m.indicator_prefix FROM procedure_occurrence e
      JOIN cmap m ON m.domain = 'procedure_occurrence' AND m.concept_id = e.procedure_concept_id)
  WHERE date IS NOT NULL AND person_id IN (SELECT person_id FROM cohort))"""

# Study-drug start days and early starters (start within index .. index + 4).
DRUG_DAYS = f"""
drug_days AS (SELECT DISTINCT person_id, drug_exposure_start_date AS date FROM drug_exposure
              WHERE drug_exposure_start_date IS NOT NULL AND drug_concept_id IN {members_in('study_antiviral')}),
early AS (SELECT DISTINCT c.person_id FROM cohort c JOIN drug_days d USING (person_id)
          WHERE d.date BETWEEN c.index_date AND c.index_date + 4)"""

ERA = """CASE WHEN {d} IS NULL THEN 'OTHER' WHEN {d} >= DATE '2024-01-01' THEN 'OMICRON_LATE'
  WHEN {d} >= DATE '2023-07-01' THEN 'OMICRON_E_HV' WHEN {d} >= DATE '2022-10-01' THEN 'OMICRON_X'
  WHEN {d} >= DATE '2021-12-16' THEN 'OMICRON_BA2' WHEN {d} >= DATE '2021-07-01' THEN 'DELTA'
  WHEN {d} >= DATE '2021-03-01' THEN 'ALPHA' ELSE 'PREALPHA' END"""

# Trial spine, treatment state and the stand-in trials (trials 1-5 up to initiation).
SPINE = """
spine AS (SELECT c.person_id, CAST(k AS INTEGER) AS trial, CAST(c.index_date + CAST(k - 1 AS INTEGER) AS DATE) AS date
          FROM cohort c, range(1, 7) r(k)),
expo AS (SELECT s.*, CASE WHEN d.person_id IS NULL THEN 0 ELSE 1 END AS exposure
         FROM spine s LEFT JOIN drug_days d ON d.person_id = s.person_id AND d.date = s.date),
run1 AS (SELECT *, sum(exposure) OVER (PARTITION BY person_id ORDER BY trial ROWS UNBOUNDED PRECEDING) AS r FROM expo),
state AS (SELECT person_id, trial, date, exposure,
                 CAST(sum(r) OVER (PARTITION BY person_id ORDER BY trial ROWS UNBOUNDED PRECEDING) AS BIGINT) AS state FROM run1),
standin AS (SELECT *, exposure AS arm FROM state WHERE trial <= 5 AND state <= 1)"""
