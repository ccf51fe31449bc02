"""Jobs for scores, matching and survival models on the cell-score design.

Scores here come from the saturated model of treatment on an (age band, sex) cell: each
record's score is its cell's treated share, a closed form that needs no iterative fit.
Matching, weights, strata and the Cox analyses run on those records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators import matching, propensity, reports, survival
from trialframe.plans.context import StudyContext
from trialframe.plans.persist import persist_result
from trialframe.plans.sql_parts import COHORT, DRUG_DAYS


def age_band():
    """Age at index as one of three bands; a missing age counts as the oldest."""
    age = F.col("age_at_index")
    return F.when(age < 50, "<50").when(age < 65, "50-64").otherwise(">=65")


def _sex_group():
    g = F.col("gender_concept_name")
    return F.when(g == "FEMALE", "FEMALE").when(g == "MALE", "MALE").otherwise("OTHER")


def cell_records(ctx: StudyContext) -> DataFrame:
    """Cohort persons indexed from the study start, with treatment (drug start within index
    .. index + 4), cell score p and logit; cells with p = 0 or 1 dropped."""
    records = (
        ctx.cohort.filter(F.col("index_date") >= F.lit(spec.STUDY_START))
        .join(ctx.early_treated.withColumn("treatment", F.lit(1)), "person_id", "left")
        .select(
            "person_id", "data_partner_id", "age_at_index", "gender_concept_name",
            F.coalesce("treatment", F.lit(0)).cast("int").alias("treatment"),
            age_band().alias("age_band"), _sex_group().alias("sex_group"),
        )
    )
    return propensity.cell_scores(records, ["age_band", "sex_group"]).persist(StorageLevel.MEMORY_AND_DISK)


CELL_RECORDS = f"""{COHORT},{DRUG_DAYS},
rec0 AS (SELECT c.person_id, c.data_partner_id, c.age_at_index, c.gender_concept_name,
                CASE WHEN e.person_id IS NULL THEN 0 ELSE 1 END AS treatment,
                CASE WHEN c.age_at_index < 50 THEN '<50' WHEN c.age_at_index < 65 THEN '50-64' ELSE '>=65' END AS age_band,
                CASE WHEN c.gender_concept_name IN ('FEMALE', 'MALE') THEN c.gender_concept_name ELSE 'OTHER' END AS sex_group
         FROM cohort c LEFT JOIN early e USING (person_id) WHERE c.index_date >= DATE '2021-12-01'),
cells AS (SELECT age_band, sex_group, avg(treatment) AS p FROM rec0 GROUP BY ALL),
rec AS (SELECT r.*, c.p, ln(c.p / (1 - c.p)) AS logit FROM rec0 r JOIN cells c USING (age_band, sex_group)
        WHERE c.p > 0 AND c.p < 1)"""


def match_nearest_neighbor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1:1 greedy nearest-neighbour pairs on the cell logit within each site; written."""
    ctx = StudyContext(spark, tables_dir)
    matched = matching.match_nearest(cell_records(ctx), ["data_partner_id"], "logit")
    return persist_result(spark, matched.drop("data_partner_id"), "matched_pairs")


def iptw_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-probability, stabilised and treated-population weights from the cell score."""
    ctx = StudyContext(spark, tables_dir)
    return propensity.iptw(cell_records(ctx)).select("person_id", "treatment", "p", "iptw", "sw", "iptw_att")


IPTW_WEIGHTS_SQL = f"""WITH {CELL_RECORDS},
q AS (SELECT *, CASE WHEN treatment = 1 THEN p ELSE 1 - p END AS q FROM rec),
m AS (SELECT treatment, avg(q) AS mq FROM q GROUP BY treatment)
SELECT person_id, treatment, p, 1 / q AS iptw, mq / q AS sw, CASE WHEN treatment = 1 THEN 1.0 ELSE p / (1 - p) END AS iptw_att
FROM q JOIN m USING (treatment)"""


def common_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logit range shared by both arms and the records inside and outside it."""
    return propensity.common_support(cell_records(StudyContext(spark, tables_dir)))


COMMON_SUPPORT_SQL = f"""WITH {CELL_RECORDS},
a AS (SELECT treatment, min(logit) AS lo, max(logit) AS hi FROM rec GROUP BY treatment),
b AS (SELECT max(lo) AS lower, min(hi) AS upper FROM a)
SELECT lower, upper, count(CASE WHEN logit BETWEEN lower AND upper THEN 1 END) AS inside,
       count(CASE WHEN NOT coalesce(logit BETWEEN lower AND upper, FALSE) THEN 1 END) AS outside
FROM rec, b GROUP BY lower, upper"""


def score_strata(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Strata of the logit cut at interpolated quantiles; tied scores share a stratum."""
    strata = propensity.score_strata(cell_records(StudyContext(spark, tables_dir)), n)
    return strata.select("person_id", "logit", "stratum")


STRATA = f"""{CELL_RECORDS},
edges AS (SELECT unnest(quantile_cont(logit, [{', '.join(str(k / 15) for k in range(1, 15))}])) AS e FROM rec),
strata AS (SELECT r.person_id, r.logit, r.treatment, CAST(1 + (SELECT count(*) FROM edges WHERE e < r.logit) AS INTEGER) AS stratum
           FROM rec r)"""

SCORE_STRATA_SQL = f"WITH {STRATA} SELECT person_id, logit, stratum FROM strata"


def stratum_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-stratum weights: untreated records weighted to the stratum's treated count."""
    strata = propensity.score_strata(cell_records(StudyContext(spark, tables_dir)), 15)
    return propensity.stratum_weights(strata).select("person_id", "stratum", "treatment", "weight")


STRATUM_WEIGHTS_SQL = f"""WITH {STRATA},
s AS (SELECT stratum, count(CASE WHEN treatment = 1 THEN 1 END) AS n1, count(CASE WHEN treatment = 0 THEN 1 END) AS n0
      FROM strata GROUP BY stratum)
SELECT person_id, stratum, treatment,
       CASE WHEN treatment = 1 THEN 1.0 WHEN n1 = 0 THEN 0.0 ELSE n1 / n0 END AS weight
FROM strata JOIN s USING (stratum)"""


def propensity_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic model of early drug start on age, sex and Charlson index."""
    ctx = StudyContext(spark, tables_dir)
    records = (
        ctx.cohort.filter((F.col("index_date") >= F.lit(spec.STUDY_START)) & F.col("age_at_index").isNotNull())
        .join(ctx.early_treated.withColumn("y", F.lit(1)), "person_id", "left")
        .join(ctx.charlson, "person_id", "left")
        .select(
            "person_id",
            F.coalesce("y", F.lit(0)).alias("y"),
            F.col("age_at_index").cast("double").alias("age"),
            F.when(F.col("gender_concept_name") == "FEMALE", 1.0).otherwise(0.0).alias("female"),
            F.coalesce("cci_score", F.lit(0)).cast("double").alias("cci"),
        )
    )
    scored = propensity.fit_logistic(records, ["age", "female", "cci"], "y", intercept=True)
    return scored.select("person_id", "propensity", "logit")


def _matched_with_covariates(spark: SparkSession, tables_dir: str):
    ctx = StudyContext(spark, tables_dir)
    records = cell_records(ctx).join(ctx.charlson, "person_id", "left").withColumn(
        "female", F.when(F.col("gender_concept_name") == "FEMALE", 1).otherwise(0)
    )
    matched = matching.match_nearest(records, ["data_partner_id"], "logit")
    return ctx, records, matched


BALANCE_VARIABLES = ("age_at_index", "female", "cci_score")


def covariate_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised mean differences of age, sex and Charlson index before and after matching."""
    _, records, matched = _matched_with_covariates(spark, tables_dir)
    before = reports.smd(reports.long_values(records, BALANCE_VARIABLES))
    after_rows = matched.select("person_id").join(records, "person_id")
    after = reports.smd(reports.long_values(after_rows, BALANCE_VARIABLES))
    names = spark.createDataFrame([(v,) for v in BALANCE_VARIABLES], "variable string")
    return (
        names.join(before.withColumnRenamed("smd", "prematched_smd"), "variable", "left")
        .join(after.withColumnRenamed("smd", "matched_smd"), "variable", "left")
    )


def balance_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covariate balance as a long table ranked by pre-matching imbalance."""
    return reports.balance_long(covariate_balance(spark, tables_dir)).orderBy("rank", F.col("sample").desc())


def matched_pairs_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs, matched rows per arm and unmatched treated records per site."""
    ctx = StudyContext(spark, tables_dir)
    records = cell_records(ctx)
    matched = matching.match_nearest(records, ["data_partner_id"], "logit")
    per_site = matched.groupBy("data_partner_id").agg(
        F.countDistinct("subclass").alias("pairs"),
        F.count(F.when(F.col("treatment") == 1, 1)).alias("treated_rows"),
        F.count(F.when(F.col("treatment") == 0, 1)).alias("control_rows"),
    )
    unmatched = (
        records.filter(F.col("treatment") == 1)
        .join(matched.select("person_id"), "person_id", "left_anti")
        .groupBy("data_partner_id")
        .agg(F.count("*").alias("unmatched_treated"))
    )
    return per_site.join(unmatched, "data_partner_id", "left").select(
        "data_partner_id", "pairs", "treated_rows", "control_rows",
        F.coalesce("unmatched_treated", F.lit(0)).alias("unmatched_treated"),
    )


# ---- Cox analyses on the stand-in trials -------------------------------------------------

def cox_records(ctx: StudyContext) -> DataFrame:
    """Stand-in person-trials (trials 1-5 up to initiation) with composite time and status."""
    return (
        ctx.standin_trials.join(ctx.outcomes, ["person_id", "trial"])
        .join(ctx.cohort.select("person_id", "data_partner_id"), "person_id")
        .filter(F.col("composite_time") >= 1)
        .select(
            "person_id", "trial", "data_partner_id",
            F.col("exposure").alias("x"),
            F.col("composite_time").alias("time"),
            F.col("composite_status").alias("status"),
        )
    )


def _cox(spark: SparkSession, tables_dir: str):
    ctx = StudyContext(spark, tables_dir)
    # read by the count table and again by the clustered sums
    records = cox_records(ctx).persist(StorageLevel.MEMORY_AND_DISK)
    counts = survival.event_counts(records, "x", "time", "status")
    fits = survival.fit_counts(counts, "cox")
    return records, counts, fits


def cox_efron_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cox model of time to the composite outcome on treatment, Efron ties. Without records
    the one row has n = 0 and converged = false."""
    _, _, fits = _cox(spark, tables_dir)
    # the maxima of one fit are its values, and those of no fit are NULL
    found = fits.agg(*[F.max(c).alias(c) for c in ("coef", "hr", "se", "n", "events", "converged")])
    return found.fillna(0, ["n", "events"]).fillna(False, ["converged"])


def _variances(spark: SparkSession, tables_dir: str, clusters):
    records, counts, fits = _cox(spark, tables_dir)
    resid = survival.residual_table(counts, fits, "cox")
    return survival.clustered_variance(records, resid, fits, "x", "time", "status", clusters)


def cluster_robust_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster-robust SE, z, p and 95% limits of the Cox coefficient, by site and by person."""
    v = _variances(spark, tables_dir, ["data_partner_id", "person_id"])
    se = F.sqrt("v")
    cols = survival.wald_columns(F.col("coef"), se)
    return v.select(
        "cluster", se.alias("robust_se"), cols["z"].alias("z"), cols["p"].alias("p"), cols["ll"].alias("ll"), cols["ul"].alias("ul")
    )


def two_way_cluster_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way clustered variance (site + person - record) and its 95% limits. With a single
    cluster of some kind the variance is undefined and the row holds NULLs."""
    v = _variances(spark, tables_dir, ["data_partner_id", "person_id", "_row"])
    total = v.groupBy("analysis", "coef").agg(survival.two_way_variance().alias("V"))
    se = F.when(F.col("V") >= 0, F.sqrt("V"))
    return total.select(
        se.alias("adjusted_se"),
        F.exp(F.col("coef") - spec.Z95 * se).alias("adjusted_ll"),
        F.exp(F.col("coef") + spec.Z95 * se).alias("adjusted_ul"),
    )


def predicted_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily model-based survival to the composite outcome for both arms, days 1-14."""
    _, counts, fits = _cox(spark, tables_dir)
    curves = survival.predicted_curves(counts, fits, range(1, spec.HORIZON_DAYS + 1), "cox")
    return curves.select("t", "surv_control", "surv_treated")
