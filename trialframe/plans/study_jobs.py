"""The full study: person-day facts, trial panel, eligibility, propensity model, matched
pairs, hazard ratios, bootstrap risk curves and the ranked results table.

All person-level stages are Spark plans; Python sees only per-analysis count tables
(survival fits) and per-stratum score blocks (matching). ``study_end_to_end`` persists
each stage under a run name so that a stopped run resumes at the first unfinished stage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import __version__, spec
from trialframe.functions.dates import era_label
from trialframe.functions.recode import bmi_category, race_group
from trialframe.operators import labs, matching, ranking, reports, survival, trials, visits
from trialframe.operators.cohort import fit_for_analysis
from trialframe.operators.concepts import pivot_flags
from trialframe.operators.deaths import vaccine_doses
from trialframe.operators.design import Design
from trialframe.operators.logistic import fit_penalised
from trialframe.operators.projection import role_columns
from trialframe.plans.context import StudyContext
from trialframe.plans.persist import StageStore, cut_lineage
from trialframe.session import ship_package
from trialframe.sources.filesystem import content_key

# Named groups that OR raw concept flags together (sheet prefixes, upper case).
FLAG_GROUPS = {
    "study_drug": ["STUDY_DRUG"],
    "contraindicated_drug": ["CONTRAINDICATION_INDUCER", "CONTRAINDICATION_ANTIARRHYTHMIC", "CONTRAINDICATION_SEDATIVE"],
    "contraindicated_condition": ["CONTRAINDICATION_LIVER", "CONTRAINDICATION_KIDNEY"],
    "other_treatment": ["OTHER_TREATMENT"],
    "oxygen": ["SUPPLEMENTAL_OXYGEN", "HIGH_FLOW_OXYGEN", "NON_INVASIVE_VENTILATION"],
    "severe_interaction": ["CONTRAINDICATION_INDUCER", "CONTRAINDICATION_ANTIARRHYTHMIC"],
    "moderate_interaction": ["CONTRAINDICATION_SEDATIVE"],
}
# Further groups that the study itself does not use, for reports on person-days.
REPORTED_GROUPS = {
    "anti_arrhythmia_contraindicated_drug": ["CONTRAINDICATION_ANTIARRHYTHMIC"],
    "enzyme_inducer_contraindicated_drug": ["CONTRAINDICATION_INDUCER"],
    "sedative_contraindicated_drug": ["CONTRAINDICATION_SEDATIVE"],
    "severe_liver_disease": ["CONTRAINDICATION_LIVER", "CCI_SEVERE_LIVER"],
    "severe_kidney_disease": ["CONTRAINDICATION_KIDNEY"],
    "kidney_failure": ["PROCEDURE_DIALYSIS"],
    "cancer": ["RISK_FACTOR_CANCER", "CCI_CANCER", "CCI_METASTATIC"],
    "cerebrovascular_disease": ["CCI_CVD"],
    "chronic_kidney_disease": ["RISK_FACTOR_CKD", "CCI_KIDNEY"],
    "liver_disease": ["CCI_MILD_LIVER", "CCI_SEVERE_LIVER"],
    "lung_disease": ["RISK_FACTOR_COPD", "CCI_CPD"],
    "dementia": ["CCI_DEMENTIA"],
    "diabetes": ["RISK_FACTOR_DIABETES", "CCI_DIABETES", "CCI_DIABETES_COMPLICATED"],
    "disability": ["CCI_HEMIPLEGIA"],
    "heart_disease": ["RISK_FACTOR_HEART_FAILURE", "CCI_CHF", "CCI_MI", "CCI_PVD"],
    "hiv": ["CCI_HIV"],
    "immunocompromised": ["RISK_FACTOR_IMMUNO"],
    "obesity": ["RISK_FACTOR_OBESITY"],
    "rheumatologic_disease": ["CCI_RHEUM"],
    "peptic_ulcer": ["CCI_PUD"],
    "hypertension": ["RISK_FACTOR_HYPERTENSION"],
    "pregnancy": ["RISK_FACTOR_PREGNANCY"],
    "infection": ["COVID_DX"],
}
RISK_PREFIX = "RISK_FACTOR_"
# Test results of a day, and their names among the person-day facts.
TEST_FACTS = {"test_pos": "test_positive", "test_neg": "test_negative", "ab_pos": "antibody_positive", "ab_neg": "antibody_negative"}
OUTCOMES_14 = ("composite", "hosp_death", "hosp_cr", "death")


def _sheet_prefixes(ctx: StudyContext) -> list[str]:
    """Prefixes of sheet rows that apply to the flag domains (conditions, drugs, procedures);
    the sheet is small reference data, so its distinct prefixes are read once."""
    sheet = ctx.t.concept_sheet
    applies = None
    for d in spec.FLAG_DOMAINS:
        c = F.col("domain").contains(d)
        applies = c if applies is None else applies | c
    return sorted({r[0] for r in sheet.filter(applies).select("indicator_prefix").distinct().collect()})


def _greatest(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(0)
    if len(cols) == 1:
        return cols[0]
    return F.greatest(*cols)


def roll_up(wide: DataFrame, prefixes: list[str], named: dict[str, list[str]] = FLAG_GROUPS) -> DataFrame:
    """Adds the named groups and ``risk_factor_any`` as the OR of their member flags."""
    present = {p.lower() for p in prefixes}
    groups = {
        name: _greatest([F.col(m.lower()) for m in members if m.lower() in present])
        for name, members in named.items()
    }
    groups["risk_factor_any"] = _greatest([F.col(p.lower()) for p in prefixes if p.startswith(RISK_PREFIX)])
    return wide.withColumns({k: v.cast("int") for k, v in groups.items()})


def roll_up_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort person-day: one 0/1 column per sheet prefix plus the rolled-up groups."""
    ctx = StudyContext(spark, tables_dir)
    prefixes = _sheet_prefixes(ctx)
    return roll_up(pivot_flags(ctx.flags, prefixes, ["person_id", "date"]), prefixes, FLAG_GROUPS | REPORTED_GROUPS)


def person_day_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per cohort person-day: visits, concept flags, labs, BMI, tests,
    vaccine doses and death. Sources are stacked long and pivoted in one aggregation
    instead of a chain of full outer joins."""
    ctx = StudyContext(spark, tables_dir)
    cohort_ids = ctx.cohort.select("person_id")

    def long(df: DataFrame, name: Column | str, value: Column | None = None) -> DataFrame:
        n = F.lit(name) if isinstance(name, str) else name
        v = F.lit(1.0) if value is None else value.cast("double")
        return df.select("person_id", "date", n.alias("fact"), v.alias("value"))

    units = visits.visit_units(ctx.t.microvisits_to_macrovisits)
    tests = labs.daily_test_results(ctx.t.measurement, ctx.members)
    parts = [
        long(units, F.concat(F.lit("visit_"), F.col("kind"))),
        long(ctx.flags, F.lower("indicator_prefix")),
        long(labs.daily_lab_value(ctx.lab_stats), F.concat(F.lit("lab_"), F.lower("lab")), F.col("value")),
        long(ctx.bmi_days, "bmi", F.col("bmi")),
        *[long(tests.filter(F.col(flag) == 1), name) for flag, name in TEST_FACTS.items()],
        long(vaccine_doses(ctx.t.vaccine_fact).withColumnRenamed("dose_date", "date"), "vaccine_dose"),
        long(ctx.deaths.withColumnRenamed("death_date", "date"), "death"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    stacked = stacked.join(cohort_ids, "person_id", "left_semi")
    names = ["visit_hospital", "visit_other", "visit_ed"] + [p.lower() for p in _sheet_prefixes(ctx)]
    names += [f"lab_{n.lower()}" for n in spec.LAB_NAMES] + ["bmi", *TEST_FACTS.values(), "vaccine_dose", "death"]
    wide = stacked.groupBy("person_id", "date").pivot("fact", names).agg(F.max("value"))
    numeric = {f"lab_{n.lower()}" for n in spec.LAB_NAMES} | {"bmi"}
    return wide.select(
        "person_id", "date",
        *[(F.col(n) if n in numeric else F.coalesce(F.col(n), F.lit(0.0)).cast("int")).alias(n) for n in names],
    )


def baselines(ctx: StudyContext) -> DataFrame:
    """Covariates per person and trial day (6 trials) as known on the trial date."""
    prefixes = _sheet_prefixes(ctx)
    flags = trials.lookback_flags(ctx.flags, ctx.cohort)
    wide = roll_up(pivot_flags(flags, prefixes, ["person_id", "trial"]), prefixes)
    lab_values = labs.daily_lab_value(ctx.lab_stats)
    asof = trials.last_value_asof(lab_values, ctx.cohort, ["lab"], "value")
    lab_wide = asof.groupBy("person_id", "trial").pivot("lab", list(spec.LAB_NAMES)).agg(F.first("value"))
    lab_wide = lab_wide.select("person_id", "trial", *[F.col(n).alias(f"last_{n.lower()}") for n in spec.LAB_NAMES])
    egfr_dates = asof.filter(F.col("lab") == "EGFR").select("person_id", "trial", F.col("value_date").alias("egfr_date"))
    bmi = trials.last_value_asof(ctx.bmi_days, ctx.cohort, [], "bmi").select(
        "person_id", "trial", F.col("value").alias("last_bmi")
    )
    doses = vaccine_doses(ctx.t.vaccine_fact).select("person_id", F.col("dose_date").alias("date"), F.lit(1).alias("d"))
    dose_count = (
        trials.trial_spine(ctx.cohort)
        .join(doses.withColumnRenamed("date", "dose_date"), "person_id")
        .filter(F.col("dose_date") <= F.col("date"))
        .groupBy("person_id", "trial")
        .agg(F.count("*").alias("vaccination_count"))
    )
    spine = trials.trial_spine(ctx.cohort)
    out = (
        spine.join(wide, ["person_id", "trial"], "left")
        .join(lab_wide, ["person_id", "trial"], "left")
        .join(egfr_dates, ["person_id", "trial"], "left")
        .join(bmi, ["person_id", "trial"], "left")
        .join(dose_count, ["person_id", "trial"], "left")
    )
    flag_cols = [p.lower() for p in prefixes] + list(FLAG_GROUPS) + ["risk_factor_any"]
    out = out.fillna(0, subset=flag_cols + ["vaccination_count"])
    return out.withColumn("cci_score", charlson_score({p.lower() for p in prefixes}))


def charlson_score(present: set[str]) -> Column:
    """Charlson index from 0/1 part columns (lower-case prefixes); absent parts count 0."""

    def part(p: str) -> Column:
        return F.col(p.lower()) if p.lower() in present else F.lit(0)

    score = F.lit(0)
    for p, w in spec.CHARLSON_SINGLE.items():
        score = score + part(p) * w
    for severe, ws, mild, wm in spec.CHARLSON_PAIRS:
        score = score + F.when(part(severe) == 1, ws).when(part(mild) == 1, wm).otherwise(0)
    return score.cast("int")


def trial_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariates as known on each of six daily trial dates from the index date."""
    return baselines(StudyContext(spark, tables_dir))


def panel(ctx: StudyContext) -> DataFrame:
    """Person-trial panel: demographics, baselines, exposure and state, event dates, outcomes.

    It holds the persons fit for analysis who had not started the study drug before their
    index date."""
    population = fit_for_analysis(ctx.cohort).join(trials.new_users(ctx.cohort, ctx.drug_days), "person_id", "left_semi")
    persons = population.select(
        "person_id", "data_partner_id", "index_date", "run_date", "date_of_birth", "age_at_index",
        F.when(F.col("gender_concept_name") == "FEMALE", 1).otherwise(0).alias("female"),
        F.col("gender_concept_name").alias("sex"),
        race_group(F.col("race_concept_name")).alias("race"),
        "sdoh2_by_preferred_county",
    )
    first_fact = (
        visits.visit_units(ctx.t.microvisits_to_macrovisits).select("person_id", "date")
        .unionByName(ctx.flags.select("person_id", "date"))
        .unionByName(ctx.lab_stats.select("person_id", "date"))
        .unionByName(vaccine_doses(ctx.t.vaccine_fact).select("person_id", F.col("dose_date").alias("date")))
        .groupBy("person_id").agg(F.min("date").alias("first_fact_date"))
    )
    util = visits.visit_utilization(ctx.t.microvisits_to_macrovisits, ctx.cohort).select(
        "person_id", "visits_before", "hosp_before", "ed_before"
    )
    state = ctx.treatment.select("person_id", "trial", "exposure", "state")
    outcomes = ctx.outcomes
    hd = outcomes.select(
        "person_id", "trial",
        F.when((F.col("hosp_status") == 1) | (F.col("death_status") == 1), 1).otherwise(0).alias("hosp_death_status"),
        F.least("hosp_time", "death_time").alias("hosp_death_time"),
    )
    base = baselines(ctx)
    out = (
        base.join(persons, "person_id")
        .join(state, ["person_id", "trial"])
        .join(ctx.around_index, "person_id", "left")
        .join(ctx.deaths.select("person_id", "death_date"), "person_id", "left")
        .join(first_fact, "person_id", "left")
        .join(util, "person_id", "left")
        .join(outcomes, ["person_id", "trial"], "left")
        .join(hd, ["person_id", "trial"], "left")
    )
    categories = {
        f"{lab.lower()}_category": labs.lab_category(F.lit(lab), F.col(f"last_{lab.lower()}"), F.col("sex")) for lab in spec.LAB_NAMES
    }
    dummies = {
        f"{lab}_{level}": F.coalesce((F.col(f"{lab}_category") == level).cast("int"), F.lit(0))
        for lab, levels in (("alt", ("low", "normal", "high")), ("egfr", ("low", "normal")), ("creatinine", ("normal",))) for level in levels
    }
    return out.withColumns(categories).withColumns(dummies).withColumns({
        "age": F.floor(F.datediff("date", "date_of_birth") / 365.25).cast("int"),
        "bmi_class": bmi_category(F.col("last_bmi")),
        "egfr_exclusion": F.when((F.col("last_egfr") >= 0) & (F.col("last_egfr") < 30), 1).otherwise(0),
        "treatment": F.col("exposure"),
    })


def trial_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person-trial panel with baselines, same-day exposure, state and event dates."""
    return panel(StudyContext(spark, tables_dir))


# The ordered eligibility cascade. Each step is (label, description, condition kept).
# Steps 1-12 and 14-18 are row-local; step 13 (the site has a treated person among the
# rows left after step 12) and step 19 (top sites, after the quantile bins) look across
# rows, so the cascade runs as two row-local passes around step 13.
def _event_free_before(last: str) -> Column:
    """The last event before the index is more than 10 days before the trial date."""
    return F.col(last).isNull() | (F.date_sub("date", 10) > F.col(last))


def _event_free_until(first: str) -> Column:
    """No event from the index date up to the day after the trial date."""
    return F.col(first).isNull() | (F.col("date") < F.date_sub(F.col(first), 1))


def cascade_before_sites(long_horizon: bool = False) -> list[tuple[str, str, Column]]:
    c = F.col
    steps = [
        ("1", "trial day 1-5", c("trial") <= 5),
        ("2", "BMI known", c("last_bmi").isNotNull()),
        ("3", "eGFR within 365 days", c("egfr_date") >= F.date_sub("date", 365)),
        ("4", "adult", F.datediff("date", "date_of_birth") / 365.25 >= 18),
        ("5", "not treated earlier", c("state") <= 1),
        ("6", "alive at date + 1", c("death_date").isNull() | (c("death_date") > F.date_add("date", 1))),
        ("7", "no hospitalisation in the 10 days before", _event_free_before("hosp_pre")),
        ("8", "no hospitalisation from index to date + 1", _event_free_until("hosp_post")),
        ("9", "no recent or ongoing ED visit", _event_free_before("ed_pre") & _event_free_until("ed_post")),
        ("10", "no recent or ongoing oxygen", _event_free_before("oxygen_pre") & _event_free_until("oxygen_post")),
    ]
    if long_horizon:
        steps.append(("10a", "no post-acute condition before index", c("prevalent") == 0))
        steps.append(("10b", "no post-acute condition by the trial date", c("onset").isNull() | (c("onset") > c("date"))))
    steps += [
        ("11", "28 days of follow-up data", F.datediff("end_day", "date") + 1 >= 28),
        ("12", "a year of prior data", F.datediff("date", "first_fact_date") >= 365),
    ]
    return steps


def cascade_after_sites() -> list[tuple[str, str, Column]]:
    c = F.col
    return [
        ("14", "no contraindicated drug", c("contraindicated_drug") == 0),
        ("15", "no contraindicated condition", (c("contraindicated_condition") == 0) & (c("egfr_exclusion") == 0)),
        ("16", "no other treatment", c("other_treatment") == 0),
        ("17", "aged 65 or with a risk factor", (c("age") >= 65) | (c("risk_factor_any") == 1)),
        ("18", "deprivation index known", c("sdoh2_by_preferred_county").isNotNull()),
    ]


def first_failed_step(rows: DataFrame, steps) -> DataFrame:
    """Adds ``first_failed_step``: the position (1-based) of the first step a row fails;
    a NULL condition fails. NULL when the row passes every step."""
    expr = F.lit(None).cast("int")
    for pos in reversed(range(len(steps))):
        keep = steps[pos][2]
        expr = F.when(~F.coalesce(keep, F.lit(False)), F.lit(pos + 1)).otherwise(expr)
    return rows.withColumn("first_failed_step", expr)


def _remaining(marked: DataFrame, steps, offset: int) -> DataFrame:
    """Rows and persons left after each step of one pass. A person is left as long as any of
    their rows is, so each person is first reduced to the number of rows left per step."""
    failed = F.coalesce("first_failed_step", F.lit(len(steps) + 1))
    persons = marked.groupBy("person_id").agg(*[F.count_if(failed > pos + 1).alias(f"_{pos}") for pos in range(len(steps))])
    counts = [
        F.struct(
            F.lit(offset + pos + 1).alias("position"), F.lit(label).alias("step"), F.lit(desc).alias("description"),
            F.coalesce(F.sum(f"_{pos}"), F.lit(0)).alias("person_trials"), F.count_if(F.col(f"_{pos}") > 0).alias("persons"),
        )
        for pos, (label, desc, _) in enumerate(steps)
    ]
    return persons.agg(F.array(*counts).alias("a")).select(F.inline("a"))


def _left(df: DataFrame, position: int, label: str, desc: str) -> DataFrame:
    return df.agg(
        F.lit(position).alias("position"), F.lit(label).alias("step"), F.lit(desc).alias("description"),
        F.count("*").alias("person_trials"), F.countDistinct("person_id").alias("persons"),
    )


BIN_VARIABLES = ("visits_before", "hosp_before", "ed_before", "cci_score", "sdoh2_by_preferred_county", "age")


def apply_eligibility(ctx: StudyContext, rows: DataFrame, long_horizon: bool = False) -> tuple[DataFrame, DataFrame]:
    """Eligible person-trials (with quantile bins and outcomes) and the attrition table.

    ``rows`` is the written trial panel. ``long_horizon`` adds, after step 10, the exclusion of
    persons whose post-acute condition (or its window) began before the index date, and of
    person-trials that it precedes.
    """
    if long_horizon:
        persons = rows.select("person_id", "index_date").dropDuplicates()
        keep = trials.exclude_prevalent(persons, ctx.t.long_covid_dates).withColumn("prevalent", F.lit(0))
        rows = rows.join(keep, "person_id", "left").fillna(1, subset=["prevalent"])
        rows = rows.join(trials.post_acute_onset(ctx.t.long_covid_dates), "person_id", "left")
    first, second = cascade_before_sites(long_horizon), cascade_after_sites()
    marked_a = first_failed_step(rows, first)
    passed_a = marked_a.filter(F.col("first_failed_step").isNull()).drop("first_failed_step")
    treated_sites = passed_a.filter(F.col("treatment") == 1).select("data_partner_id").dropDuplicates()
    after_sites = passed_a.join(treated_sites, "data_partner_id", "left_semi")
    marked_b = cut_lineage(first_failed_step(after_sites, second))
    passed = marked_b.filter(F.col("first_failed_step").isNull()).drop("first_failed_step")
    keyed = passed.withColumn("_k", F.concat_ws("-", "person_id", "trial"))
    binned = keyed.join(ranking.quantile_bins_of(keyed, BIN_VARIABLES, "_k", 7), "_k", "left").drop("_k")
    # step 19: sites that together hold 80% of treated persons
    uptake = binned.filter(F.col("treatment") == 1).groupBy("data_partner_id").agg(
        F.countDistinct("person_id").alias("treated")
    )
    top = reports.top_sites(uptake, 0.8).select("data_partner_id")
    eligible = cut_lineage(binned.join(top, "data_partner_id", "left_semi"))
    n_first = len(first)
    attrition = (
        _remaining(marked_a, first, 0)
        .unionByName(_left(marked_b, n_first + 1, "13", "site has a treated person"))
        .unionByName(_remaining(marked_b, second, n_first + 1))
        .unionByName(_left(eligible, n_first + len(second) + 2, "19", "top sites by treated persons"))
    )
    return eligible, attrition


def session_store(spark: SparkSession, tables_dir: str) -> StageStore:
    """Stages shared by the study jobs of one Spark application over one input folder, so
    a second job of the same session reads the first one's eligible person-trials, scores
    and pairs instead of recomputing them."""
    key = content_key(spark, tables_dir)
    return StageStore(spark, f"session-{spark.sparkContext.applicationId}-{key}-v{__version__}")


def eligibility(ctx: StudyContext, long_horizon: bool = False, store: StageStore | None = None):
    """Eligible person-trials and attrition, staged in ``store`` (the session's by default)."""
    store = store or session_store(ctx.spark, ctx.tables_dir)
    tag = "long" if long_horizon else "main"
    built: dict[str, DataFrame] = {}

    def part(which: str) -> DataFrame:
        if not built:
            rows = store.stage("panel", lambda: panel(ctx))  # both samples start from it
            built["eligible"], built["attrition"] = apply_eligibility(ctx, rows, long_horizon)
        return built[which]

    eligible = store.stage(f"eligible-{tag}", lambda: part("eligible"))
    attrition = store.stage(f"attrition-{tag}", lambda: part("attrition"))
    return eligible, attrition


def eligible_person_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-trials passing the eligibility cascade, with quantile bins and outcomes; the
    attrition after each step is written next to it in the session's stages."""
    eligible, _ = eligibility(StudyContext(spark, tables_dir))
    return eligible


def long_covid_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long-horizon sample: eligibility with prevalent post-acute cases excluded."""
    eligible, _ = eligibility(StudyContext(spark, tables_dir), long_horizon=True)
    return eligible


# Race groups entered as predictors (White and Unknown are the reference).
RACE_LEVELS = (
    "Black or African American", "Asian", "Hispanic or Latino", "Native Hawaiian or Other Pacific Islander",
    "American Indian or Alaska Native", "Other",
)


def predictors(df: DataFrame) -> Design:
    """The study predictors. One level of every category is left out, so that no terms add up to 1."""
    risk = role_columns(df, prefixes=["risk_factor_"], exclude=["risk_factor_any"])
    categories = {"bmi": (F.col("bmi_class"), ["25_TO_30", "30_TO_40", "40_AND_OVER", "MISSING"])}
    categories |= {f"{variable}_bin": (F.col(f"{variable}_bin"), range(2, 8)) for variable in BIN_VARIABLES}
    categories["race"] = (F.col("race"), RACE_LEVELS)
    # labs from the last values as of the trial date; no level when the lab is missing, which
    # the eligible rows' eGFR never is
    for lab, levels in (("ALT", ["low", "normal", "high"]), ("EGFR", ["low"]), ("CREATININE", ["normal"])):
        categories[lab.lower()] = (labs.lab_category(F.lit(lab), F.col(f"last_{lab.lower()}"), F.col("sex")), levels)
    return Design({name: F.coalesce(name, F.lit(0)) for name in [*risk, "female"]}, categories)


def design_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Day indicators d1..d5 and day-by-predictor interactions over the study predictors, as columns."""
    terms = {"": F.lit(1.0)} | {f"_{name}": e for name, e in predictors(df).columns().items()}
    wide = {f"d{d}{name}": (F.col("trial") == d).cast("double") * e for d in range(1, 6) for name, e in terms.items()}
    return df.withColumns(wide), list(wide)


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The propensity design over eligible person-trials."""
    eligible, _ = eligibility(StudyContext(spark, tables_dir))
    designed, names = design_columns(eligible)
    return designed.select("person_id", "trial", "treatment", *names)


def scores(ctx: StudyContext, eligible: DataFrame) -> DataFrame:
    """Adds ``propensity`` and ``logit`` from the pooled model of treatment on trial days and
    day-by-predictor terms. It is penalised, because the terms often separate the arms completely,
    and no treated person-trial would then find a partner. Without both arms there are no scores."""
    found = predictors(eligible)
    design = Design({"day": F.lit(1.0), **found.numbers}, found.categories)
    fit = fit_penalised(eligible, design, F.col("treatment"), block=F.col("trial"))
    if fit is None:
        nothing = F.lit(None).cast("double")
        return eligible.withColumns({"propensity": nothing, "logit": nothing}).limit(0)
    scored = eligible.withColumn("logit", fit.logit(design, F.col("trial"))).where(F.col("logit").isNotNull())
    return scored.withColumn("propensity", 1 / (1 + F.exp(-F.col("logit")))).select(*eligible.columns, "propensity", "logit")


def propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled logistic model of initiation on day indicators and day-by-predictor terms."""
    ctx = StudyContext(spark, tables_dir)
    eligible, _ = eligibility(ctx)
    return scores(ctx, eligible).select("person_id", "trial", "data_partner_id", "treatment", "propensity", "logit")


def matched_trials(scored: DataFrame) -> DataFrame:
    """1:1 pairs exact on trial day, site, variant era and dose count, never the same person in a pair."""
    # unique and in the order of person and trial; ids may fill all of a bigint
    recs = scored.withColumn("_key", F.col("person_id").cast("decimal(20,0)") * 10 + F.col("trial").cast("int"))
    recs = recs.withColumn("era", era_label(F.col("index_date")))
    m = matching.match_nearest(recs, ["trial", "data_partner_id", "era", "vaccination_count"], "logit", key="_key")
    keyed = m.join(recs.select("_key", "person_id"), "_key")
    return keyed.select("person_id", "trial", "treatment", F.col("subclass").cast("string").alias("subclass"), "distance", "weights")


def _analysis_records(matched: DataFrame, eligible: DataFrame) -> DataFrame:
    j = matched.join(eligible.drop("treatment"), ["person_id", "trial"])
    stacks = {
        1: ("composite_time", "composite_status"),
        2: ("hosp_death_time", "hosp_death_status"),
        3: ("hosp_cr_time", "hosp_cr_status"),
        4: ("death_time", "death_status"),
    }
    parts = [
        j.select("person_id", "trial", "subclass", "treatment", F.lit(a).alias("analysis"),
                 F.col(t).alias("time"), F.col(s).alias("status"))
        for a, (t, s) in stacks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("time") >= 1).withColumn("_row", F.concat_ws("-", "person_id", "trial"))


OUTCOME_NAMES = {1: "composite", 2: "hosp_death", 3: "hosp_cr", 4: "death", 5: "long_covid"}


def hazard_table(records: DataFrame) -> DataFrame:
    """Per analysis: coef, HR, SE, pair-robust SE, z, P, limits and two-way limits.
    Analyses 3 and 5 are Fine-Gray (status 2 competes); the others Cox."""
    results = []
    for model, ids in (("cox", [1, 2, 4]), ("fine_gray", [3, 5])):
        rec = records.filter(F.col("analysis").isin(ids))
        if model == "cox":
            rec = rec.withColumn("status", F.when(F.col("status") == 1, 1).otherwise(0))
        counts = survival.event_counts(rec, "treatment", "time", "status", "analysis")
        fits = survival.fit_counts(counts, model)
        resid = survival.residual_table(counts, fits, model)
        v = survival.clustered_variance(rec, resid, fits, "treatment", "time", "status",
                                        ["subclass", "person_id", "_row"], "analysis")
        two_way = v.groupBy("analysis").agg(
            survival.two_way_variance().alias("V"),
            F.max(F.when(F.col("cluster") == "subclass", F.col("v"))).alias("v_pair"),
        )
        out = fits.join(two_way, "analysis", "left")
        robust = F.sqrt("v_pair")
        adj = F.when(F.col("V") >= 0, F.sqrt("V"))
        w = survival.wald_columns(F.col("coef"), robust)
        results.append(out.select(
            "analysis", F.lit("treatment").alias("variable"), "coef", F.col("hr").alias("HR"), F.col("se").alias("SE"),
            robust.alias("Robust_SE"), w["z"].alias("z"), w["p"].alias("P"), w["ll"].alias("LL"), w["ul"].alias("UL"),
            F.exp(F.col("coef") - spec.Z95 * adj).alias("adjusted_LL"), F.exp(F.col("coef") + spec.Z95 * adj).alias("adjusted_UL"),
            "n", "events", "converged",
        ))
    out = results[0].unionByName(results[1])
    names = F.create_map(*[x for k, v in OUTCOME_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("outcome", names[F.col("analysis")])


def _long_horizon(ctx: StudyContext, matched: DataFrame, eligible: DataFrame) -> DataFrame:
    rows = matched.join(eligible.select("person_id", "trial", "date", "end_day", "death_date"), ["person_id", "trial"])
    recs = trials.long_horizon_records(rows, ctx.t.long_covid_dates)
    return recs.filter(F.col("time") >= 1).select(
        "person_id", "trial", "subclass", "treatment", F.lit(5).alias("analysis"), "time", "status",
        F.concat_ws("-", "person_id", "trial").alias("_row"),
    )


# Analysis subgroups as SQL predicates over person-trials.
SUBGROUPS = {
    "all": "true",
    "vax": "vaccination_count > 0",
    "unvax": "vaccination_count = 0",
    "early": "trial <= 2",
    "late": "trial > 2",
}


def subgroup(trials_df: DataFrame, name: str = "all") -> DataFrame:
    """Person-trials of one analysis subgroup: all, vaccinated (a dose by the trial date),
    unvaccinated, early (trial days 1-2) or late (days 3-5)."""
    return trials_df.filter(SUBGROUPS[name])


def _post_acute_frames(ctx: StudyContext, store: StageStore, group: str = "all"):
    """Sample, matched pairs and 180-day records of the post-acute outcome. It has its own
    sample, so its scores are fitted and its pairs are matched apart from the 14-day outcomes."""
    sample, _ = eligibility(ctx, long_horizon=True, store=store)
    sample = subgroup(sample, group)
    scored = store.stage(f"scored-long-{group}", lambda: scores(ctx, sample))
    matched = store.stage(f"matched-long-{group}", lambda: matched_trials(scored))
    return sample, matched, _long_horizon(ctx, matched, sample)


def _study_frames(spark: SparkSession, tables_dir: str, store: StageStore | None = None, group: str = "all"):
    """Eligible person-trials of ``group``, scores, matched pairs and analysis records, each
    a stage of ``store`` (the session's stages by default). The records of the post-acute
    outcome come from its own sample and pairs."""
    ctx = StudyContext(spark, tables_dir)
    store = store or session_store(spark, tables_dir)
    eligible_all, _ = eligibility(ctx, store=store)
    eligible = subgroup(eligible_all, group)
    scored = store.stage(f"scored-{group}", lambda: scores(ctx, eligible))
    matched = store.stage(f"matched-{group}", lambda: matched_trials(scored))
    records = store.stage(
        f"records-{group}",
        lambda: _analysis_records(matched, eligible).unionByName(_post_acute_frames(ctx, store, group)[-1]),
    )
    return ctx, eligible, scored, matched, records


def hazard_ratio_table(spark: SparkSession, tables_dir: str, group: str = "all") -> DataFrame:
    """Hazard ratios of treated versus untreated for five outcomes on matched pairs."""
    _, _, _, _, records = _study_frames(spark, tables_dir, group=group)
    return hazard_table(records).orderBy("analysis")


def competing_risk_hazard_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subdistribution hazard ratios for hospitalisation and the post-acute outcome, death competing."""
    return hazard_ratio_table(spark, tables_dir).filter(F.col("analysis").isin(3, 5))


def fine_gray_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subdistribution HR for hospitalisation with death competing, robust and two-way limits."""
    return hazard_ratio_table(spark, tables_dir).filter(F.col("analysis") == 3)


def expand_person_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month follow-up rows of matched person-trials for the post-acute outcome."""
    ctx = StudyContext(spark, tables_dir)
    sample, matched, _ = _post_acute_frames(ctx, session_store(spark, tables_dir))
    rows = matched.join(sample.select("person_id", "trial", "date", "end_day", "death_date"), ["person_id", "trial"])
    return trials.expand_person_months(rows, ctx.t.long_covid_dates)


def long_horizon_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """180-day survival records for the post-acute outcome with death competing, one per matched person."""
    records = _post_acute_frames(StudyContext(spark, tables_dir), session_store(spark, tables_dir))[-1]
    return trials.one_per_person(records).drop("_row")


def post_acute_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post-acute outcome from its own sample, scores and pairs: subdistribution hazard
    ratio, relative risk and risk reduction at 180 days, with death competing."""
    store = session_store(spark, tables_dir)
    records = store.stage("records-long-all", lambda: _post_acute_frames(StudyContext(spark, tables_dir), store)[-1])
    results = results_from(hazard_table(records), contrasts_from_curves(bootstrap_curves(records)))
    return results.filter(F.col("Outcome") == OUTCOME_NAMES[5]).orderBy("Rank_overall", "rank")


#: Groups of pair signatures that are drawn in separate tasks.
DRAW_BLOCKS = 64


def bootstrap_records(records: DataFrame, n_boot: int = 99, seed: int = 2024) -> DataFrame:
    """Weighted records per replicate: (analysis * 1000 + replicate, treatment, time, status, times).
    Each replicate draws as many pairs as there are, with replacement; replicate 999 is the full
    sample with weight 1.

    A pair enters the fits only through its records' (analysis, arm, time, status). Pairs are
    counted by this signature, and each replicate's counts are drawn from the multinomial
    distribution, as drawing pair by pair would give them. It is drawn in two steps, first for blocks of
    signatures and then within each block, so no row is ever made for a drawn pair.
    """
    ship_package(records.sparkSession)
    entry = F.struct(*[F.col(c).cast("long").alias(c) for c in ("analysis", "treatment", "time", "status")])
    pairs = records.groupBy("subclass").agg(F.to_json(F.sort_array(F.collect_list(entry))).alias("signature"))
    counted = pairs.groupBy("signature").agg(F.count("*").alias("n"))
    counted = cut_lineage(counted.withColumn("block", F.pmod(F.xxhash64("signature"), F.lit(DRAW_BLOCKS)).cast("int")))
    sizes = dict(counted.groupBy("block").agg(F.sum("n")).collect())
    blocks, n = sorted(sizes), sum(sizes.values())
    shares = np.array([sizes[b] for b in blocks]) / max(n, 1)
    totals = dict(zip(blocks, np.random.default_rng(seed).multinomial(n, shares, n_boot).T)) if blocks else {}

    def drawn(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        names, first, of = np.unique(rows["signature"].to_numpy(str), return_index=True, return_inverse=True)
        counts = rows["n"].to_numpy()[first]
        times = np.random.default_rng([seed, block]).multinomial(totals[block], counts / counts.sum())
        entries, kind = np.unique(rows[["analysis", "treatment", "time", "status"]].to_numpy(), axis=0, return_inverse=True)
        order = np.argsort(kind, kind="stable")
        summed = np.add.reduceat(times[:, of[order]], np.searchsorted(kind[order], np.arange(len(entries))), axis=1)
        replicate, place = np.nonzero(summed)
        out = pd.DataFrame(entries[place], columns=["analysis", "treatment", "time", "status"])
        return out.assign(analysis=out["analysis"] * 1000 + replicate, times=summed[replicate, place])

    kind = "array<struct<analysis: long, treatment: long, time: long, status: long>>"
    listed = counted.select("block", "signature", "n", F.inline(F.from_json("signature", kind)))
    fields = ["analysis", "treatment", "time", "status", "times"]
    boot = listed.groupBy("block").applyInPandas(drawn, ", ".join(f"{c} long" for c in fields))
    full = records.select((F.col("analysis") * 1000 + 999).alias("analysis"), "treatment", "time", "status", F.lit(1).alias("times"))
    return boot.select(*[F.col(c).cast(full.schema[c].dataType) for c in fields]).unionByName(full)


def bootstrap_curves(records: DataFrame, n_boot: int = 99, seed: int = 2024, days: int = spec.HORIZON_DAYS) -> DataFrame:
    """Predicted survival per (outcome, replicate, day) for both arms, fitted on the
    per-replicate count tables of ``bootstrap_records``; replicate 999 is the full sample.
    The post-acute outcome has pairs of its own, which are drawn apart from the others."""
    short = bootstrap_records(records.filter(F.col("analysis") != 5), n_boot, seed)
    long = bootstrap_records(records.filter(F.col("analysis") == 5), n_boot, seed)
    curves = []
    for model, ids, horizon in (("cox", [1, 2, 4], days), ("fine_gray", [3], days),
                                ("fine_gray", [5], spec.LONG_HORIZON_DAYS)):
        part = (long if ids == [5] else short).filter(F.floor(F.col("analysis") / 1000).isin(ids))
        if model == "cox":
            part = part.withColumn("status", F.when(F.col("status") == 1, 1).otherwise(0))
        counts = survival.event_counts(part, "treatment", "time", "status", "analysis", weight="times")
        fits = survival.fit_counts(counts, model)
        curves.append(survival.predicted_curves(counts, fits, range(1, horizon + 1), model))
    out = curves[0].unionByName(curves[1]).unionByName(curves[2])
    names = F.create_map(*[x for kk, v in OUTCOME_NAMES.items() for x in (F.lit(kk), F.lit(v))])
    return out.select(
        names[F.floor(F.col("analysis") / 1000).cast("int")].alias("outcome"),
        (F.col("analysis") % 1000).cast("int").alias("bootstrap"),
        F.col("t").alias("timeline"),
        F.col("surv_treated").alias("treatment"),
        F.col("surv_control").alias("control"),
    )


def bootstrap_risk_curves(spark: SparkSession, tables_dir: str, n_boot: int = 99) -> DataFrame:
    """Predicted survival curves of both arms per outcome and bootstrap replicate (999 = full sample)."""
    _, _, _, _, records = _study_frames(spark, tables_dir)
    return bootstrap_curves(records, n_boot)


def incidence_from_curves(curves: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Cumulative incidence 1 - S per outcome, arm and day: full-sample estimate, replicate
    mean and percentile limits over the replicates."""
    long = curves.select(
        "outcome", "bootstrap", "timeline",
        F.inline(F.array(
            F.struct(F.lit("treatment").alias("arm"), (1 - F.col("treatment")).alias("incidence")),
            F.struct(F.lit("control").alias("arm"), (1 - F.col("control")).alias("incidence")),
        )),
    )
    reps = long.filter(F.col("bootstrap") != 999)
    point = long.filter(F.col("bootstrap") == 999).select("outcome", "timeline", "arm", F.col("incidence").alias("estimate"))
    bands = reps.groupBy("outcome", "timeline", "arm").agg(
        F.avg("incidence").alias("replicate_mean"),
        F.percentile("incidence", alpha / 2).alias("lower"),
        F.percentile("incidence", 1 - alpha / 2).alias("upper"),
    )
    return point.join(bands, ["outcome", "timeline", "arm"], "left")


def incidence_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative incidence per arm and day with bootstrap percentile limits."""
    return incidence_from_curves(bootstrap_risk_curves(spark, tables_dir))


def contrasts_from_curves(curves: DataFrame, horizon: int = spec.HORIZON_DAYS, comparisons: int = 1,
                          long_horizon: int = spec.LONG_HORIZON_DAYS) -> DataFrame:
    """Risk ratio (treated / control) and risk reduction (control - treated) at the
    outcome's horizon (the long horizon for the post-acute outcome): full-sample estimate
    with percentile limits at alpha = 0.05 / comparisons."""
    alpha = 0.05 / comparisons
    at_day = F.when(F.col("outcome") == "long_covid", F.lit(long_horizon)).otherwise(F.lit(horizon))
    at = curves.filter(F.col("timeline") == at_day).select(
        "outcome", "bootstrap",
        F.try_divide(1 - F.col("treatment"), 1 - F.col("control")).alias("rr"),
        ((1 - F.col("control")) - (1 - F.col("treatment"))).alias("rd"),
    )
    long = at.select("outcome", "bootstrap", F.inline(F.array(
        F.struct(F.lit("relative_risk").alias("statistic"), F.col("rr").alias("value")),
        F.struct(F.lit("risk_reduction").alias("statistic"), F.col("rd").alias("value")),
    )))
    point = long.filter(F.col("bootstrap") == 999).select("outcome", "statistic", F.col("value").alias("estimate"))
    limits = long.filter(F.col("bootstrap") != 999).groupBy("outcome", "statistic").agg(
        F.percentile("value", alpha / 2).alias("lower_limit"), F.percentile("value", 1 - alpha / 2).alias("upper_limit")
    )
    return point.join(limits, ["outcome", "statistic"], "left")


def risk_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk ratio and risk reduction at 14 days with bootstrap percentile limits."""
    return contrasts_from_curves(bootstrap_risk_curves(spark, tables_dir))


def cumulative_incidence_risks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outcome, the 14-day risk ratio and risk reduction with bootstrap limits."""
    return risk_contrasts(spark, tables_dir)


RANK = {"composite": 1, "hosp_death": 2, "hosp_cr": 3, "death": 4, "long_covid": 5}


def results_from(hazards: DataFrame, risks: DataFrame) -> DataFrame:
    """Stack risks (relative risk ranks 1-5, risk reduction 6-10; overall rank 1) and
    hazard ratios (ranks 1-5 with two-way limits; overall rank 2). All fifteen rows are there;
    an outcome without a fit has NULL estimates."""
    rank = F.create_map(*[x for k, v in RANK.items() for x in (F.lit(k), F.lit(v))])
    r = risks.select(
        F.col("outcome").alias("Outcome"),
        F.when(F.col("statistic") == "relative_risk", "Relative risk").otherwise("Risk reduction").alias("Statistic"),
        F.col("estimate").alias("Estimate"), F.col("lower_limit").alias("Lower_Limit"), F.col("upper_limit").alias("Upper_Limit"),
        (rank[F.col("outcome")] + F.when(F.col("statistic") == "risk_reduction", 5).otherwise(0)).alias("rank"),
        F.lit(1).alias("Rank_overall"),
    )
    h = hazards.select(
        F.col("outcome").alias("Outcome"), F.lit("Hazard ratio").alias("Statistic"), F.col("HR").alias("Estimate"),
        F.col("adjusted_LL").alias("Lower_Limit"), F.col("adjusted_UL").alias("Upper_Limit"),
        rank[F.col("outcome")].alias("rank"), F.lit(2).alias("Rank_overall"),
    )
    statistics = (("Relative risk", 0, 1), ("Risk reduction", 5, 1), ("Hazard ratio", 0, 2))
    rows = [
        F.struct(F.lit(outcome).alias("Outcome"), F.lit(name).alias("Statistic"), F.lit(place + after).alias("rank"), F.lit(overall).alias("Rank_overall"))
        for outcome, place in RANK.items() for name, after, overall in statistics
    ]
    found = r.unionByName(h).drop("rank", "Rank_overall")
    every = hazards.sparkSession.range(1).select(F.inline(F.array(*rows)))
    return every.join(found, ["Outcome", "Statistic"], "left").select(r.columns)


def results_table(spark: SparkSession, tables_dir: str, group: str = "all") -> DataFrame:
    """The ranked results table: relative risks, risk reductions and hazard ratios, in
    report order (risks first, then hazards; by rank within each)."""
    _, _, _, _, records = _study_frames(spark, tables_dir, group=group)
    curves = bootstrap_curves(records)
    return results_from(hazard_table(records), contrasts_from_curves(curves)).orderBy("Rank_overall", "rank")


def study_results_by_subgroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table for every analysis subgroup, stacked with a ``subgroup`` column.
    The eligibility cascade is shared; scores, matching and bootstrap are refit per group,
    since each subgroup is its own emulated trial."""
    parts = []
    for position, group in enumerate(SUBGROUPS):
        _, _, _, _, records = _study_frames(spark, tables_dir, group=group)
        table = results_from(hazard_table(records), contrasts_from_curves(bootstrap_curves(records)))
        parts.append(table.select(F.lit(group).alias("subgroup"), F.lit(position).alias("subgroup_rank"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("subgroup_rank", "Rank_overall", "rank")


def described(eligible: DataFrame) -> tuple[DataFrame, list[str]]:
    """Person-trials with race groups as 0/1 columns, and the names of all covariates to report."""
    races = {"race_" + level.lower().replace(" ", "_"): (F.col("race") == level).cast("int") for level in RACE_LEVELS}
    names = ["age", "female", *races, "sdoh2_by_preferred_county", "last_bmi", "vaccination_count"]
    names += ["visits_before", "hosp_before", "ed_before", "cci_score", "risk_factor_any"]
    names += role_columns(eligible, prefixes=["risk_factor_", "cci_"], exclude=names + [f"{v}_bin" for v in BIN_VARIABLES])
    names += [f"last_{lab.lower()}" for lab in spec.LAB_NAMES]
    return eligible.withColumns(races), names


def table_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariates per arm over eligible person-trials: counts and proportions for binary
    variables, means and SDs for the others."""
    eligible, _ = eligibility(StudyContext(spark, tables_dir))
    return reports.table_one(*described(eligible))


def baseline_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table one before and after matching side by side, with standardised mean differences."""
    _, eligible, _, matched, _ = _study_frames(spark, tables_dir)
    eligible, names = described(eligible)
    after_rows = matched.select("person_id", "trial").join(eligible, ["person_id", "trial"])
    pre = reports.table_one(eligible, names)
    post = reports.table_one(after_rows, names)
    smd_pre = reports.smd(reports.long_values(eligible, names)).withColumnRenamed("smd", "prematched_smd")
    smd_post = reports.smd(reports.long_values(after_rows, names)).withColumnRenamed("smd", "matched_smd")
    keys = ["variable", "arm", "kind"]
    joined = pre.select(*keys, *[F.col(c).alias(f"pre_{c}") for c in ("n", "count", "proportion", "mean", "sd")]).join(
        post.select(*keys, *[F.col(c).alias(f"post_{c}") for c in ("n", "count", "proportion", "mean", "sd")]), keys, "inner"
    )
    out = joined.join(smd_pre, "variable", "left").join(smd_post, "variable", "left")
    order = F.create_map(*[x for i, v in enumerate(names) for x in (F.lit(v), F.lit(i + 1))])
    return out.withColumn("rank", order[F.col("variable")]).orderBy("rank", "arm")


def study_end_to_end(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """The whole study from raw tables to the results table. Stages (eligible person-trials,
    scores, matched pairs, analysis records) are written under ``run_name``; a rerun with the
    same name reads finished stages and computes only what is missing."""
    run_name = run_name or f"study-{content_key(spark, tables_dir)}-v{__version__}"
    store = StageStore(spark, run_name)
    _, _, _, _, records = _study_frames(spark, tables_dir, store)
    curves = store.stage("curves", lambda: bootstrap_curves(records))
    hazards = store.stage("hazards", lambda: hazard_table(records))
    results = store.stage("results", lambda: results_from(hazards, contrasts_from_curves(curves)))
    return results.orderBy("Rank_overall", "rank")


def attrition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-trials and persons left after each step of the eligibility cascade."""
    _, attrition = eligibility(StudyContext(spark, tables_dir))
    return attrition.orderBy("position")


def pairs_per_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct matched pairs per arm and trial day of the study's matched person-trials."""
    _, _, _, matched, _ = _study_frames(spark, tables_dir)
    return matched.groupBy("trial", "treatment").agg(F.countDistinct("subclass").alias("pairs"))


def index_relative_flags(spark: SparkSession, tables_dir: str, window: int = 60) -> DataFrame:
    """Per cohort person-day with a visit or concept flag: on or before the index (pre),
    after it (post), death within 1..window-1 days after the index, inside the stay tied
    to the first positive test, and on the ED visit tied to it."""
    ctx = StudyContext(spark, tables_dir)
    days = (
        visits.visit_units(ctx.t.microvisits_to_macrovisits).select("person_id", "date")
        .unionByName(ctx.flags.select("person_id", "date"))
        .unionByName(ctx.lab_stats.select("person_id", "date"))
        .unionByName(vaccine_doses(ctx.t.vaccine_fact).select("person_id", F.col("dose_date").alias("date")))
        .dropDuplicates()
    )
    tied = visits.index_associated_visits(
        ctx.t.microvisits_to_macrovisits, ctx.cohort, ctx.t.condition_occurrence, ctx.members
    )
    rows = (
        days.join(ctx.cohort.select("person_id", "index_date"), "person_id")
        .join(ctx.deaths.select("person_id", "death_date"), "person_id", "left")
        .join(tied, "person_id", "left")
    )
    after = F.datediff("death_date", "index_date")
    return rows.select(
        "person_id", "date",
        (F.col("date") <= F.col("index_date")).cast("int").alias("pre"),
        (F.col("date") > F.col("index_date")).cast("int").alias("post"),
        F.coalesce((after >= 1) & (after < window), F.lit(False)).cast("int").alias("death_within_window"),
        F.coalesce(F.col("date").between(F.col("stay_start"), F.col("stay_end")), F.lit(False)).cast("int").alias("in_index_stay"),
        F.coalesce(F.col("date") == F.col("ed_date"), F.lit(False)).cast("int").alias("on_index_ed_visit"),
    )
