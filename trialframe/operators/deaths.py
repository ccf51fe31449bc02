"""Death dates from ranked sources and from discharges, and vaccination doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.functions.dates import plausible_date
from trialframe.operators.cohort import distinct_persons
from trialframe.operators.concepts import concept_ids


def death_by_source(death: DataFrame, sources=spec.DEATH_SOURCES) -> DataFrame:
    """Per person: min and max death date per source, and the first source's min and max."""
    aggs = []
    for label, short in sources:
        of_source = F.col("datasource_type") == label
        aggs.append(F.min(F.when(of_source, F.col("death_date"))).alias(f"{short}_min"))
        aggs.append(F.max(F.when(of_source, F.col("death_date"))).alias(f"{short}_max"))
    shorts = [s for _, s in sources]
    labels = [label for label, _ in sources]
    out = (
        death.filter(F.col("datasource_type").isin(labels) & F.col("death_date").isNotNull())
        .groupBy("person_id")
        .agg(*aggs)
        .withColumns(
            {
                "death_date_min": F.coalesce(*[F.col(f"{s}_min") for s in shorts]),
                "death_date_max": F.coalesce(*[F.col(f"{s}_max") for s in shorts]),
            }
        )
    )
    return out.filter(F.col("death_date_min").isNotNull())


def resolve_death(bounds: DataFrame, cohort: DataFrame) -> DataFrame:
    """The study death date: min if on or after index, else max if so, else min; kept
    only when plausible for the person's site."""
    j = bounds.select("person_id", "death_date_min", "death_date_max").join(
        cohort.select("person_id", "index_date", "run_date"), "person_id"
    )
    lo, hi, idx = F.col("death_date_min"), F.col("death_date_max"), F.col("index_date")
    chosen = F.when(lo >= idx, lo).when(hi >= idx, hi).otherwise(lo)
    return (
        j.withColumn("death_date", chosen)
        .filter(plausible_date(F.col("death_date"), F.col("run_date")))
        .select("person_id", "death_date_min", "death_date_max", "death_date")
    )


def death_from_discharge(death: DataFrame, visits: DataFrame, members: DataFrame, person: DataFrame, manifest: DataFrame) -> DataFrame:
    """Death date from the death table, else from a discharge to death; hospice flagged."""
    sites = distinct_persons(person).select("person_id", "data_partner_id").join(
        F.broadcast(manifest.select("data_partner_id", "run_date")), "data_partner_id"
    ).select("person_id", "run_date")
    deceased = concept_ids(members, spec.SET_DISCHARGE_DECEASED).select(F.col("concept_id").alias("discharge_to_concept_id"), F.lit(True).alias("_deceased"))
    hospice = concept_ids(members, spec.SET_DISCHARGE_HOSPICE).select(F.col("concept_id").alias("discharge_to_concept_id"), F.lit(True).alias("_hospice"))
    table_rows = death.select("person_id", F.col("death_date").alias("date"), F.lit("table").alias("src"))
    discharge_rows = (
        visits.select("person_id", F.coalesce("visit_end_date", "visit_start_date").alias("date"), "discharge_to_concept_id")
        .join(F.broadcast(deceased), "discharge_to_concept_id", "left")
        .join(F.broadcast(hospice), "discharge_to_concept_id", "left")
        .filter(F.col("_deceased").isNotNull() | F.col("_hospice").isNotNull())
        .select(
            "person_id", "date",
            F.when(F.col("_deceased").isNotNull(), "discharge").otherwise("hospice").alias("src"),
            F.coalesce(F.col("_hospice"), F.lit(False)).alias("_is_hospice"),
        )
    )
    rows = table_rows.withColumn("_is_hospice", F.lit(False)).unionByName(discharge_rows)
    rows = rows.join(sites, "person_id", "left").withColumn("_ok", plausible_date(F.col("date"), F.col("run_date")))
    out = rows.groupBy("person_id").agg(
        F.min(F.when((F.col("src") == "table") & F.col("_ok"), F.col("date"))).alias("table_date"),
        F.max(F.when((F.col("src") == "discharge") & F.col("_ok"), F.col("date"))).alias("discharge_date"),
        F.max(F.when(F.col("src").isin("table", "discharge"), 1).otherwise(0)).alias("deceased"),
        F.max(F.when(F.col("_is_hospice"), 1).otherwise(0)).alias("hospice"),
    )
    return out.select(
        "person_id",
        F.coalesce("table_date", "discharge_date").alias("death_date"),
        F.col("deceased").cast("int"),
        F.col("hospice").cast("int"),
    )


def vaccine_doses(vaccines: DataFrame) -> DataFrame:
    """One numbered row per distinct dose date per person, with the person's dose count."""
    cols = [c for c in vaccines.columns if c.startswith("vax_date_")]
    doses = (
        vaccines.select("person_id", F.explode(F.array(*cols)).alias("dose_date"))
        .filter(F.col("dose_date").isNotNull())
        .dropDuplicates()
    )
    by_person = Window.partitionBy("person_id")
    return doses.select(
        "person_id", "dose_date",
        F.row_number().over(by_person.orderBy("dose_date")).alias("dose_number"),
        F.count("*").over(by_person).cast("int").alias("doses"),
    )
