"""Shared derived tables of one study run, built lazily from the raw tables.

Every job takes ``(spark, tables_dir)``, builds a ``StudyContext`` and asks it for the
frames it needs; a frame used by several later steps is defined once here so that all
jobs agree on it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators import cohort as cohort_ops
from trialframe.operators import concepts, deaths, labs, trials, visits
from trialframe.plans.persist import cut_lineage
from trialframe.sources.tables import StudyTables


class StudyContext:
    def __init__(self, spark: SparkSession, tables_dir: str, as_of: dt.date = spec.AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.as_of = as_of
        self.t = StudyTables(spark, tables_dir)

    # reference data
    @cached_property
    def members(self) -> DataFrame:
        return self.t.concept_set_members

    @cached_property
    def concept_map(self) -> DataFrame:
        return concepts.resolve_concepts(self.t.concept_sheet, self.members, spec.ALL_DOMAINS)

    # persons
    @cached_property
    def index(self) -> DataFrame:
        return cohort_ops.index_dates(self.t.person, self.t.measurement, self.t.condition_occurrence, self.members)

    @cached_property
    def cohort_plan(self) -> DataFrame:
        """The cohort as a plan over the raw tables (not yet computed)."""
        return cohort_ops.covid_cohort(
            self.t.person, self.t.measurement, self.t.condition_occurrence, self.members,
            self.t.manifest_safe_harbor, self.as_of,
        )

    @cached_property
    def cohort(self) -> DataFrame:
        """The cohort, checkpointed: most jobs read it several times and every later plan
        starts from it, so later plans start from the written rows instead of re-analysing
        the index-date plan. One row per person, small next to the event tables."""
        return cut_lineage(self.cohort_plan)

    # events
    @cached_property
    def flags(self) -> DataFrame:
        tables = {d: self.t.get(d) for d in spec.FLAG_DOMAINS}
        return concepts.domain_flags(tables, self.concept_map, self.cohort)

    @cached_property
    def labs(self) -> DataFrame:
        return labs.harmonize_labs(self.t.measurement, self.concept_map, self.cohort)

    @cached_property
    def lab_stats(self) -> DataFrame:
        return labs.daily_lab_stats(self.labs)

    @cached_property
    def bmi_days(self) -> DataFrame:
        return labs.daily_bmi(self.t.measurement, self.members)

    @cached_property
    def death_bounds(self) -> DataFrame:
        return deaths.death_by_source(self.t.death)

    @cached_property
    def deaths(self) -> DataFrame:
        return deaths.resolve_death(self.death_bounds, self.cohort)

    @cached_property
    def around_index(self) -> DataFrame:
        return visits.events_around_index(
            self.t.microvisits_to_macrovisits, self.t.procedure_occurrence, self.members, self.cohort
        )

    @cached_property
    def drug_days(self) -> DataFrame:
        return trials.drug_start_days(self.t.drug_exposure, self.members)

    # trials
    @cached_property
    def spine(self) -> DataFrame:
        return trials.trial_spine(self.cohort, 6)

    @cached_property
    def treatment(self) -> DataFrame:
        return trials.treatment_state(self.spine, self.drug_days)

    @cached_property
    def outcomes(self) -> DataFrame:
        return trials.trial_outcomes(self.spine, self.cohort, self.around_index, self.deaths, self.as_of)

    @cached_property
    def standin_trials(self) -> DataFrame:
        """Trials 1-5 up to the initiation day: rows after initiation (state > 1) dropped."""
        return self.treatment.filter((F.col("trial") <= 5) & (F.col("state") <= 1)).withColumn(
            "arm", F.col("exposure")
        )

    @cached_property
    def early_treated(self) -> DataFrame:
        """Cohort persons with a study-drug start in [index, index + 4]."""
        return (
            self.drug_days.join(self.cohort.select("person_id", "index_date"), "person_id")
            .filter(F.col("date").between(F.col("index_date"), F.date_add("index_date", 4)))
            .select("person_id")
            .dropDuplicates()
        )

    @cached_property
    def charlson(self) -> DataFrame:
        return trials.charlson_index(self.flags, self.cohort)
