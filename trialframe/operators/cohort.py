"""Persons and the infected cohort: index dates, site facts, birth dates, ages, groups.

All person-level work is keyed on ``person_id``. Event tables are reduced with partial
(map-side) aggregation before any shuffle, so a very active person or a large site costs
one pre-aggregated row per task, not one row per event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.functions.dates import era_label, repaired_birth_date, whole_years_between
from trialframe.functions.recode import race_ethnicity, race_group, stable_uniform, text_as_int
from trialframe.operators.concepts import concept_ids

PERSON_FIELDS = (
    "year_of_birth", "month_of_birth", "day_of_birth", "gender_concept_name", "race_concept_name",
    "ethnicity_concept_name", "data_partner_id", "five_digit_zip", "sdoh2_by_preferred_county",
)


def distinct_persons(person: DataFrame) -> DataFrame:
    """One row per person_id. Repeated identical rows count once; if a person has
    differing rows, the smallest row (in column order) is kept, so reruns agree."""
    picked = person.groupBy("person_id").agg(F.min(F.struct(*PERSON_FIELDS)).alias("_p"))
    return picked.select("person_id", *[F.col(f"_p.{c}").alias(c) for c in PERSON_FIELDS])


def sample_persons(person: DataFrame, fraction: float = 1.0, seed: int = 111, blocked=()) -> DataFrame:
    """Distinct (person_id, data_partner_id) of known, unblocked sites; optionally a stable
    pseudo-random fraction whose draw depends only on (seed, person_id)."""
    rows = person.select("person_id", "data_partner_id").filter(F.col("data_partner_id").isNotNull())
    blocked = list(blocked)
    if blocked:
        rows = rows.filter(~F.col("data_partner_id").isin(blocked))
    if fraction < 1.0:
        rows = rows.filter(stable_uniform(seed, F.col("person_id")) < F.lit(fraction))
    return rows.dropDuplicates()


def positive_tests(measurement: DataFrame, members: DataFrame) -> DataFrame:
    """(person_id, date) of dated viral tests with a positive result."""
    tests = concept_ids(members, spec.SET_VIRAL_TEST).withColumnRenamed("concept_id", "measurement_concept_id")
    positive = concept_ids(members, spec.SET_RESULT_POSITIVE).withColumnRenamed("concept_id", "value_as_concept_id")
    return (
        measurement.select("person_id", F.col("measurement_date").alias("date"), "measurement_concept_id", "value_as_concept_id")
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(tests), "measurement_concept_id", "left_semi")
        .join(F.broadcast(positive), "value_as_concept_id", "left_semi")
        .select("person_id", "date")
    )


def diagnoses(conditions: DataFrame, members: DataFrame) -> DataFrame:
    """(person_id, date) of dated viral diagnoses."""
    codes = concept_ids(members, spec.SET_DIAGNOSIS).withColumnRenamed("concept_id", "condition_concept_id")
    return (
        conditions.select("person_id", F.col("condition_start_date").alias("date"), "condition_concept_id")
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(codes), "condition_concept_id", "left_semi")
        .select("person_id", "date")
    )


def index_dates(person: DataFrame, measurement: DataFrame, conditions: DataFrame, members: DataFrame) -> DataFrame:
    """First positive test, first diagnosis and the earlier of the two, per person.

    One union and one aggregation replace two aggregates and a full outer join.
    """
    events = positive_tests(measurement, members).withColumn("_test", F.lit(True)).unionByName(
        diagnoses(conditions, members).withColumn("_test", F.lit(False))
    )
    firsts = events.groupBy("person_id").agg(
        F.min(F.when(F.col("_test"), F.col("date"))).alias("first_test_date"),
        F.min(F.when(~F.col("_test"), F.col("date"))).alias("first_dx_date"),
    )
    known = person.select("person_id").filter(F.col("person_id").isNotNull())
    return firsts.join(known, "person_id", "left_semi").select(
        "person_id", "first_test_date", "first_dx_date",
        F.least("first_test_date", "first_dx_date").alias("index_date"),
    )


def max_shift_days(manifest: DataFrame):
    """The largest site date shift in days, as a scalar-subquery column."""
    return manifest.select(F.coalesce(F.max(text_as_int(F.col("max_num_shift_days"))), F.lit(0))).scalar()


def with_birth_and_age(persons: DataFrame, manifest: DataFrame, as_of: dt.date = spec.AS_OF) -> DataFrame:
    """Adds ``date_of_birth``, ``age_at_index`` (needs ``index_date``) and ``age``.

    Birth dates outside 1902-01-01 .. as_of + the largest site shift become NULL.
    """
    upper = F.date_add(F.lit(as_of), max_shift_days(manifest))
    dob = repaired_birth_date(F.col("year_of_birth"), F.col("month_of_birth"), F.col("day_of_birth"))
    out = persons.withColumn("_dob", dob).withColumn(
        "date_of_birth",
        F.when((F.col("_dob") >= F.lit(spec.BIRTH_FLOOR)) & (F.col("_dob") <= upper), F.col("_dob")),
    )
    return out.drop("_dob").withColumns(
        {
            "age_at_index": whole_years_between(F.col("index_date"), F.col("date_of_birth")),
            "age": whole_years_between(upper, F.col("date_of_birth")),
        }
    )


def covid_cohort(
    person: DataFrame,
    measurement: DataFrame,
    conditions: DataFrame,
    members: DataFrame,
    manifest: DataFrame,
    as_of: dt.date = spec.AS_OF,
) -> DataFrame:
    """One row per infected person of a known site with index date, extraction date,
    birth date, ages, sex and the person fields used downstream."""
    sites = manifest.select("data_partner_id", "run_date").dropDuplicates(["data_partner_id"])
    persons = distinct_persons(person)
    idx = index_dates(person, measurement, conditions, members)
    cohort = persons.join(idx, "person_id").join(F.broadcast(sites), "data_partner_id")
    return with_birth_and_age(cohort, manifest, as_of)


COHORT_COLUMNS = (
    "person_id", "data_partner_id", "first_test_date", "first_dx_date", "index_date", "run_date",
    "date_of_birth", "age_at_index", "gender_concept_name",
)


def birth_date_and_age(person: DataFrame, index: DataFrame, manifest: DataFrame, as_of: dt.date = spec.AS_OF) -> DataFrame:
    """Per distinct person: repaired birth date, age at index (NULL without one), age at the bound."""
    persons = distinct_persons(person).join(index.select("person_id", "index_date"), "person_id", "left")
    return with_birth_and_age(persons, manifest, as_of).select("person_id", "date_of_birth", "age_at_index", "age")


def race_ethnicity_groups(person: DataFrame) -> DataFrame:
    persons = distinct_persons(person)
    race = race_group(F.col("race_concept_name"))
    return persons.select(
        "person_id",
        race.alias("race"),
        race_ethnicity(race, F.col("ethnicity_concept_name")).alias("race_ethnicity"),
    )


def persons_with_site_manifest(person: DataFrame, manifest: DataFrame) -> DataFrame:
    """Persons of sites in the manifest, with extraction facts, ZIP and deprivation index."""
    zip5 = F.substring(F.trim(F.col("five_digit_zip")), 1, 5)
    sites = manifest.select(
        "data_partner_id", "run_date", text_as_int(F.col("max_num_shift_days")).alias("shift_days"), "shift_date_yn"
    ).dropDuplicates(["data_partner_id"])
    return (
        distinct_persons(person)
        .join(F.broadcast(sites), "data_partner_id")
        .select(
            "person_id", "data_partner_id", "run_date", "shift_days", "shift_date_yn",
            F.when(zip5.rlike("^[0-9]{5}$"), zip5).alias("zip5"),
            "sdoh2_by_preferred_county",
        )
    )


def fit_for_analysis(cohort: DataFrame, start: dt.date = spec.STUDY_START) -> DataFrame:
    """Cohort persons with a birth date, sex FEMALE or MALE and index on or after ``start``."""
    return cohort.filter(
        F.col("date_of_birth").isNotNull()
        & F.col("gender_concept_name").isin("FEMALE", "MALE")
        & (F.col("index_date") >= F.lit(start))
    )


def minimal_cohort(cohort: DataFrame, bmi_days: DataFrame, start: dt.date = spec.STUDY_START) -> DataFrame:
    """Cohort persons with a birth date, sex FEMALE or MALE and index on or after ``start``,
    with the last BMI date up to index + 4 (NULL when none)."""
    kept = fit_for_analysis(cohort, start).select("person_id", "index_date", "date_of_birth", "gender_concept_name")
    last_bmi = (
        bmi_days.select("person_id", "date")
        .join(kept.select("person_id", "index_date"), "person_id")
        .filter(F.col("date") <= F.date_add("index_date", 4))
        .groupBy("person_id")
        .agg(F.max("date").alias("last_bmi_date"))
    )
    return kept.join(last_bmi, "person_id", "left")


def persons_per_era(cohort: DataFrame) -> DataFrame:
    return (
        cohort.select("person_id", "data_partner_id", era_label(F.col("index_date")).alias("era"))
        .groupBy("data_partner_id", "era")
        .agg(F.countDistinct("person_id").alias("persons"))
    )
