"""Visits and hospital stays: utilisation, stays, index-associated visits, events near index.

Visit rows are first reduced to distinct (person, kind, date) units with map-side
aggregation; only those units meet the cohort, so a person with thousands of repeated
visit rows adds a bounded number of rows to each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators.concepts import concept_ids
from trialframe.operators.intervals import point_in_interval


def _is_hospital() -> Column:
    return F.col("macrovisit_start_date").isNotNull() & (F.col("likely_hospitalization") == 1)


def _is_ed() -> Column:
    return F.col("visit_concept_name").isin(*spec.ED_VISIT_NAMES)


def visit_units(visits: DataFrame) -> DataFrame:
    """Distinct visit units (person_id, kind, date) with kind hospital, other or ed.

    A hospital stay is dated by its earliest visit start; an other visit is one per day
    outside any stay; an emergency visit is one per day and is counted in addition.
    """
    rows = visits.filter(F.col("visit_start_date").isNotNull())
    hospital = (
        rows.filter(_is_hospital())
        .groupBy("person_id", "macrovisit_start_date")
        .agg(F.min("visit_start_date").alias("date"))
        .select("person_id", F.lit("hospital").alias("kind"), "date")
    )
    other = rows.filter(F.col("macrovisit_start_date").isNull()).select(
        "person_id", F.lit("other").alias("kind"), F.col("visit_start_date").alias("date")
    )
    ed = rows.filter(_is_ed()).select("person_id", F.lit("ed").alias("kind"), F.col("visit_start_date").alias("date"))
    return hospital.unionByName(other.unionByName(ed).dropDuplicates())


def visit_utilization(visits: DataFrame, cohort: DataFrame) -> DataFrame:
    """Counts of visit units before, after and overall, and observation spans, per person."""
    units = visit_units(visits).join(cohort.select("person_id", "index_date"), "person_id")
    d, idx = F.col("date"), F.col("index_date")

    def count(kind: str | None, cond: Column | None) -> Column:
        c = F.lit(True) if cond is None else cond
        if kind is not None:
            c = c & (F.col("kind") == kind)
        return F.count(F.when(c, 1))

    def span(cond: Column | None) -> Column:
        dd = d if cond is None else F.when(cond, d)
        return F.datediff(F.max(dd), F.min(dd))

    return units.groupBy("person_id").agg(
        count(None, d < idx).alias("visits_before"),
        count(None, d > idx).alias("visits_after"),
        count(None, None).alias("total_visits"),
        count("hospital", d < idx).alias("hosp_before"),
        count("hospital", d > idx).alias("hosp_after"),
        count("hospital", None).alias("hosp_total"),
        count("ed", d < idx).alias("ed_before"),
        count("ed", d > idx).alias("ed_after"),
        count("ed", None).alias("ed_total"),
        span(d <= idx).alias("obs_days_before"),
        span(d >= idx).alias("obs_days_after"),
        span(None).alias("obs_days_total"),
    )


def first_visit_per_stay(visits: DataFrame) -> DataFrame:
    """One row per (person, stay start): latest stay end, first visit and its name, hospital flag."""
    first = F.min(
        F.when(
            F.col("visit_start_date").isNotNull(),
            F.struct("visit_start_date", "visit_occurrence_id", "visit_concept_name"),
        )
    )
    return (
        visits.filter(F.col("macrovisit_start_date").isNotNull())
        .groupBy("person_id", "macrovisit_start_date")
        .agg(
            F.max("macrovisit_end_date").alias("stay_end"),
            first.alias("_first"),
            F.max(F.when(F.col("likely_hospitalization") == 1, 1).otherwise(0)).alias("hospital"),
        )
        .select(
            "person_id", "macrovisit_start_date", "stay_end",
            F.col("_first.visit_start_date").alias("first_visit_start"),
            F.col("_first.visit_concept_name").alias("first_visit_concept_name"),
            F.col("hospital").cast("int"),
        )
    )


def index_associated_visits(
    visits: DataFrame,
    cohort: DataFrame,
    conditions: DataFrame,
    members: DataFrame,
    before: int = 1,
    after: int = 14,
    strict: bool = True,
) -> DataFrame:
    """First ED-only visit and first hospital stay in [test - before, test + after].

    ``strict`` also requires a viral diagnosis dated in that band. Stay start and end
    are minimised separately.
    """
    anchor = cohort.filter(F.col("first_test_date").isNotNull()).select(
        "person_id",
        F.date_sub("first_test_date", before).alias("lo"),
        F.date_add("first_test_date", after).alias("hi"),
    )
    ed = (
        visits.filter(F.col("visit_concept_name").isin(*spec.ED_ONLY_VISIT_NAMES) & F.col("macrovisit_start_date").isNull())
        .select("person_id", F.col("visit_start_date").alias("date"))
        .filter(F.col("date").isNotNull())
        .dropDuplicates()
        .select("person_id", F.lit("ed").alias("kind"), "date", F.lit(None).cast("date").alias("end"))
    )
    stays = (
        visits.filter((F.col("likely_hospitalization") == 1) & F.col("macrovisit_start_date").isNotNull())
        .select("person_id", F.col("macrovisit_start_date").alias("date"), F.col("macrovisit_end_date").alias("end"))
        .dropDuplicates()
        .select("person_id", F.lit("stay").alias("kind"), "date", "end")
    )
    found = (
        ed.unionByName(stays)
        .join(anchor, "person_id")
        .filter(F.col("date").between(F.col("lo"), F.col("hi")))
    )
    if strict:
        codes = concept_ids(members, spec.SET_DIAGNOSIS).withColumnRenamed("concept_id", "condition_concept_id")
        dx = (
            conditions.select("person_id", F.col("condition_start_date").alias("dx_date"), "condition_concept_id")
            .filter(F.col("dx_date").isNotNull())
            .join(F.broadcast(codes), "condition_concept_id", "left_semi")
            .select("person_id", "dx_date")
            .dropDuplicates()
            .join(anchor, "person_id")
            .filter(F.col("dx_date").between(F.col("lo"), F.col("hi")))
            .select("person_id")
            .dropDuplicates()
        )
        found = found.join(dx, "person_id", "left_semi")
    out = found.groupBy("person_id").agg(
        F.min(F.when(F.col("kind") == "ed", F.col("date"))).alias("ed_date"),
        F.min(F.when(F.col("kind") == "stay", F.col("date"))).alias("stay_start"),
        F.min(F.when(F.col("kind") == "stay", F.col("end"))).alias("stay_end"),
    )
    return out.filter(F.col("ed_date").isNotNull() | F.col("stay_start").isNotNull() | F.col("stay_end").isNotNull())


def stay_interval_flags(conditions: DataFrame, visits: DataFrame) -> DataFrame:
    """Per diagnosis day: whether a hospital stay covers it, and the covering stay with the
    earliest start, then earliest end."""
    days = (
        conditions.select("person_id", F.col("condition_start_date").alias("date"))
        .filter(F.col("date").isNotNull())
        .dropDuplicates()
    )
    stays = (
        visits.filter(
            (F.col("likely_hospitalization") == 1)
            & F.col("macrovisit_start_date").isNotNull()
            & F.col("macrovisit_end_date").isNotNull()
        )
        .select("person_id", F.col("macrovisit_start_date").alias("s"), F.col("macrovisit_end_date").alias("e"))
        .dropDuplicates()
    )
    covered = (
        point_in_interval(days, stays, "person_id", "date", "s", "e")
        .groupBy("person_id", "date")
        .agg(F.min(F.struct("s", "e")).alias("_stay"))
    )
    return days.join(covered, ["person_id", "date"], "left").select(
        "person_id", "date",
        F.when(F.col("_stay").isNotNull(), 1).otherwise(0).alias("in_stay"),
        F.col("_stay.s").alias("stay_start"),
        F.col("_stay.e").alias("stay_end"),
    )


def events_around_index(visits: DataFrame, procedures: DataFrame, members: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per person and kind (hosp, ed, oxygen): last date before index, first on or after it."""
    dated = visits.filter(F.col("visit_start_date").isNotNull())
    hosp = dated.filter(_is_hospital()).select("person_id", F.lit("hosp").alias("kind"), F.col("visit_start_date").alias("date"))
    ed = dated.filter(_is_ed()).select("person_id", F.lit("ed").alias("kind"), F.col("visit_start_date").alias("date"))
    oxygen_codes = concept_ids(members, spec.SETS_OXYGEN).withColumnRenamed("concept_id", "procedure_concept_id")
    oxygen = (
        procedures.filter(F.col("procedure_date").isNotNull())
        .join(F.broadcast(oxygen_codes), "procedure_concept_id", "left_semi")
        .select("person_id", F.lit("oxygen").alias("kind"), F.col("procedure_date").alias("date"))
    )
    events = hosp.unionByName(ed).unionByName(oxygen).dropDuplicates()
    joined = events.join(cohort.select("person_id", "index_date"), "person_id")
    aggs = []
    for kind in ("hosp", "ed", "oxygen"):
        is_kind = F.col("kind") == kind
        aggs.append(F.max(F.when(is_kind & (F.col("date") < F.col("index_date")), F.col("date"))).alias(f"{kind}_pre"))
        aggs.append(F.min(F.when(is_kind & (F.col("date") >= F.col("index_date")), F.col("date"))).alias(f"{kind}_post"))
    return joined.groupBy("person_id").agg(*aggs)
