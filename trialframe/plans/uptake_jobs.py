"""Jobs on devices and observations, and on who gets the study drug.

Both tables are optional parts of an extract and come with their own list of codes. ``*_SQL``
constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.functions.recode import race_group
from trialframe.operators import concepts, trials
from trialframe.operators.cohort import fit_for_analysis
from trialframe.operators.design import Design
from trialframe.operators.logistic import fit_penalised
from trialframe.plans.context import StudyContext
from trialframe.plans.persist import cut_lineage, persist_result
from trialframe.plans.sql_parts import COHORT
from trialframe.spec import Z95

DEVICE_DOMAINS = ("device_exposure", "observation")


def device_observation_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort person and day, the concept groups present in device exposures and observations.
    Also writes the wide person-day table with one 0/1 column per prefix."""
    ctx = StudyContext(spark, tables_dir)
    codes = ctx.t.device_observation_codes
    found = concepts.domain_flags({d: ctx.t.get(d) for d in DEVICE_DOMAINS}, codes, ctx.cohort)
    flags = persist_result(spark, found, "device_observation_flags")
    prefixes = sorted({r[0] for r in codes.select("indicator_prefix").distinct().collect()})
    persist_result(spark, concepts.pivot_flags(flags, prefixes, ["person_id", "date"]), "person_day_device_flags")
    return flags


DEVICE_OBSERVATION_FLAGS_SQL = f"""WITH {COHORT}
SELECT DISTINCT person_id, date, indicator_prefix FROM (
  SELECT person_id, device_exposure_start_date AS date, indicator_prefix FROM device_exposure e
    JOIN device_observation_codes c ON c.domain = 'device_exposure' AND c.concept_id = e.device_concept_id
  UNION ALL
  SELECT person_id, observation_date, indicator_prefix FROM observation e
    JOIN device_observation_codes c ON c.domain = 'observation' AND c.concept_id = e.observation_concept_id)
WHERE date IS NOT NULL AND person_id IN (SELECT person_id FROM cohort)"""


def uptake_records(ctx: StudyContext) -> DataFrame:
    """New users fit for analysis, one row each: early treatment and the traits that may explain it."""
    persons = fit_for_analysis(ctx.cohort).join(trials.new_users(ctx.cohort, ctx.drug_days), "person_id", "left_semi")
    observed = {"observation": ctx.t.observation}
    smoking = ctx.t.device_observation_codes.where("indicator_prefix = 'TOBACCO_SMOKER'")
    smokers = concepts.domain_flags(observed, smoking, ctx.cohort).groupBy("person_id").agg(F.min("date").alias("smoked"))
    return (
        persons.join(ctx.early_treated.withColumn("treated", F.lit(1)), "person_id", "left")
        .join(ctx.charlson, "person_id", "left").join(smokers, "person_id", "left")
        .select(
            "person_id", "data_partner_id", F.coalesce("treated", F.lit(0)).alias("treated"),
            (F.col("age_at_index") / 10 - 5).alias("age"),
            (F.col("gender_concept_name") == "FEMALE").cast("int").alias("female"),
            F.coalesce("cci_score", F.lit(0)).alias("cci"),
            F.coalesce(F.col("sdoh2_by_preferred_county") / 10 - 5, F.lit(0.0)).alias("deprivation"),
            F.col("sdoh2_by_preferred_county").isNull().cast("int").alias("deprivation_unknown"),
            F.coalesce((F.col("smoked") <= F.col("index_date")).cast("int"), F.lit(0)).alias("smoker"),
            race_group(F.col("race_concept_name")).alias("race"),
        )
    )


def uptake_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutually adjusted odds ratios of a study-drug start within five days, with 95% limits: per ten years
    of age and ten points of deprivation, for other traits, for each race against White, and for
    each site. A normal prior with standard deviation 1 keeps them finite. NULL where
    all or none were treated."""
    records = cut_lineage(uptake_records(StudyContext(spark, tables_dir)))

    def levels(column: str) -> list:
        return sorted(r[0] for r in records.select(column).distinct().collect() if r[0] is not None)

    numbers = ["age", "female", "cci", "deprivation", "deprivation_unknown", "smoker"]
    categories = {"race": (F.col("race"), [r for r in levels("race") if r != "White"]), "site": (F.col("data_partner_id"), levels("data_partner_id"))}
    design = Design({name: F.col(name) for name in numbers}, categories)
    fit = fit_penalised(records, design, F.col("treated"), penalty=1.0)
    names = [name if level is None else f"{name}:{level}" for name, level in design.terms]
    found = [(None, None)] * len(names) if fit is None else zip(fit.coefficients[0].tolist(), fit.errors[0].tolist())
    terms = spark.createDataFrame([(name, *pair) for name, pair in zip(names, found)], "term string, b double, se double")
    return terms.select(
        "term", F.exp("b").alias("odds_ratio"), F.exp(F.col("b") - Z95 * F.col("se")).alias("lower"), F.exp(F.col("b") + Z95 * F.col("se")).alias("upper")
    )
