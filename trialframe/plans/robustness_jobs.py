"""Jobs that check the main estimates by other designs: pairs of person-trials with their
follow-up, weighted incidence curves, and start-stop records with censoring weights.

All use the cell score: the treated share among records of the same trial day, age band and
sex. ``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.functions.dates import era_label
from trialframe.operators import matching, propensity, trials
from trialframe.operators.cohort import fit_for_analysis
from trialframe.operators.deaths import vaccine_doses
from trialframe.plans.analysis_jobs import age_band
from trialframe.plans.context import StudyContext
from trialframe.plans.persist import cut_lineage, persist_result
from trialframe.plans.sql_parts import ERA
from trialframe.plans.trial_jobs import BASE, OUTCOMES


def new_user_trials(ctx: StudyContext, time: str) -> DataFrame:
    """Scored person-trials, up to initiation, of new users fit for analysis whose follow-up
    ``time`` reaches the first day; records whose cell has one arm only are left out."""
    persons = fit_for_analysis(ctx.cohort).join(trials.new_users(ctx.cohort, ctx.drug_days), "person_id", "left_semi")
    persons = persons.select("person_id", "data_partner_id", "index_date", "age_at_index", "gender_concept_name")
    records = (
        ctx.standin_trials.select("person_id", "trial", "date", F.col("exposure").alias("treatment"))
        .join(persons, "person_id").join(ctx.outcomes, ["person_id", "trial"])
        .where(F.col(time) >= 1).withColumn("age_band", age_band())
    )
    return cut_lineage(propensity.cell_scores(records, ["trial", "age_band", "gender_concept_name"]))


def new_user_trials_sql(time: str) -> str:
    """WITH members that end in ``scored``, the same records."""
    return f"""{BASE},{OUTCOMES},
r AS (SELECT s.person_id, s.trial, s.date, s.exposure AS treatment, c.data_partner_id, c.index_date, c.gender_concept_name,
             CASE WHEN c.age_at_index < 50 THEN 1 WHEN c.age_at_index < 65 THEN 2 ELSE 3 END AS band, o.* EXCLUDE (person_id, trial)
      FROM standin s JOIN cohort c USING (person_id) JOIN outcomes o USING (person_id, trial)
      WHERE c.date_of_birth IS NOT NULL AND c.gender_concept_name IN ('FEMALE', 'MALE') AND c.index_date >= DATE '2021-12-01'
        AND o.{time} >= 1 AND NOT EXISTS (SELECT 1 FROM drug_days d WHERE d.person_id = c.person_id AND d.date < c.index_date)),
scored AS (SELECT * FROM (SELECT *, avg(treatment) OVER (PARTITION BY trial, band, gender_concept_name) AS p FROM r) WHERE p > 0 AND p < 1)"""


def matched_analysis_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1:1 pairs of new users' person-trials, exact on trial day, site, variant era and number
    of vaccine doses, with the composite outcome's time and status; written."""
    ctx = StudyContext(spark, tables_dir)
    doses = vaccine_doses(ctx.t.vaccine_fact).groupBy("person_id").agg(F.collect_set("dose_date").alias("_doses"))
    records = new_user_trials(ctx, "composite_time").join(doses, "person_id", "left").withColumns({
        "era": era_label(F.col("index_date")),
        "doses": F.when(F.col("_doses").isNull(), 0).otherwise(F.size(F.filter("_doses", lambda d: d <= F.col("date")))),
    })
    pairs = matching.match_nearest(records, ["trial", "data_partner_id", "era", "doses"], "logit")
    followed = pairs.join(records.select("person_id", "trial", "composite_time", "composite_status"), ["person_id", "trial"])
    matched = followed.select(
        "person_id", "trial", "treatment", "subclass", "distance", F.col("composite_time").alias("time"), F.col("composite_status").alias("status")
    )
    return persist_result(spark, matched, "matched_analysis_set")


# The records that are matched, with their exact keys and score.
MATCHING_RECORDS = f"""WITH {new_user_trials_sql('composite_time')},
dose AS (SELECT DISTINCT person_id, d FROM (SELECT person_id, unnest([vax_date_1, vax_date_2, vax_date_3, vax_date_4, vax_date_5]) AS d
                                            FROM vaccine_fact) WHERE d IS NOT NULL)
SELECT person_id, trial, treatment, ln(p / (1 - p)) AS distance, composite_time AS time, composite_status AS status, data_partner_id,
       {ERA.format(d='index_date')} AS era,
       (SELECT count(*) FROM dose WHERE dose.person_id = scored.person_id AND dose.d <= scored.date) AS doses
FROM scored"""


def weighted_incidence_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cumulative incidence of hospitalisation per arm, with death competing, crude and
    weighted by inverse treatment probability."""
    records = new_user_trials(StudyContext(spark, tables_dir), "hosp_cr_time")
    weight = F.when(F.col("treatment") == 1, 1 / F.col("p")).otherwise(1 / (1 - F.col("p")))
    parts = {}
    for name, value in (("crude", F.lit(1.0)), ("weighted", weight)):
        for event, status in (("all", None), ("hosp", 1), ("death", 2)):
            counted = value if status is None else F.when(F.col("hosp_cr_status") == status, value).otherwise(0.0)
            parts[f"{name}_{event}"] = F.sum(counted)
    by_day = records.groupBy(F.col("treatment").alias("arm"), F.col("hosp_cr_time").alias("t")).agg(*[v.alias(k) for k, v in parts.items()])
    # from here on, at most one row per arm and day
    days = by_day.groupBy("arm").agg(F.map_from_entries(F.collect_list(F.struct("t", F.struct(*parts)))).alias("_days"))
    days = days.select("arm", "_days", F.explode(F.sequence(F.lit(1), F.lit(spec.HORIZON_DAYS))).alias("t"))
    days = days.select("arm", "t", *[F.coalesce(F.col("_days")[F.col("t")][k], F.lit(0.0)).alias(k) for k in parts])
    arm = Window.partitionBy("arm")
    later, before = arm.orderBy(F.desc("t")), arm.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    for name in ("crude", "weighted"):
        days = days.withColumn(f"{name}_n", F.sum(f"{name}_all").over(later))
        ends = F.coalesce(F.try_divide(F.col(f"{name}_hosp") + F.col(f"{name}_death"), F.col(f"{name}_n")), F.lit(0.0))
        days = days.withColumn("_stays", F.greatest(1 - ends, F.lit(0.0)))
        free = F.coalesce(F.product("_stays").over(before), F.lit(1.0))
        days = days.withColumn("_rise", free * F.coalesce(F.try_divide(f"{name}_hosp", f"{name}_n"), F.lit(0.0)))
        days = days.withColumn(name, F.sum("_rise").over(arm.orderBy("t")))
    return days.select("arm", "t", F.col("crude_n").cast("long").alias("at_risk"), "crude", "weighted")


def _curve_sql(name: str, weight: str) -> str:
    return f"""{name}_n AS (SELECT g.arm, g.t, coalesce(sum({weight}), 0) AS n,
    coalesce(sum({weight}) FILTER (time = g.t AND status = 1), 0) AS h, coalesce(sum({weight}) FILTER (time = g.t AND status = 2), 0) AS d
    FROM grid g LEFT JOIN w ON w.arm = g.arm AND w.time >= g.t GROUP BY ALL),
{name}_s AS (SELECT *, coalesce(product(CASE WHEN n > 0 THEN 1 - (h + d) / n ELSE 1 END)
    OVER (PARTITION BY arm ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS s FROM {name}_n),
{name} AS (SELECT arm, t, n, sum(CASE WHEN n > 0 THEN s * h / n ELSE 0 END) OVER (PARTITION BY arm ORDER BY t) AS ci FROM {name}_s)"""


WEIGHTED_INCIDENCE_CURVES_SQL = f"""WITH {new_user_trials_sql('hosp_cr_time')},
w AS (SELECT treatment AS arm, hosp_cr_time AS time, hosp_cr_status AS status, CASE WHEN treatment = 1 THEN 1 / p ELSE 1 / (1 - p) END AS iptw
      FROM scored),
grid AS (SELECT arm, CAST(k AS INTEGER) AS t FROM (SELECT DISTINCT arm FROM w), range(1, 15) x(k)),
{_curve_sql('crude', 'CASE WHEN w.arm IS NULL THEN 0 ELSE 1 END')},
{_curve_sql('weighted', 'iptw')}
SELECT arm, t, c.n AS at_risk, c.ci AS crude, v.ci AS weighted FROM crude c JOIN weighted v USING (arm, t)"""


def kept_at_risk(rows: DataFrame, keys: list[str], horizon: int) -> DataFrame:
    """Start-stop records of (keys, treatment, time, status) rows, where status 2 is a competing event.

    Subjects with one stay at risk up to the horizon, one row per day, weighted by their
    arm's chance of not having been censored since. All others have one row of weight 1.
    """
    ends = rows.groupBy("treatment", F.col("time").alias("day")).agg(F.count("*").alias("n"), F.count_if(F.col("status") == 0).alias("censored"))
    at_risk = F.sum("n").over(Window.partitionBy("treatment").orderBy(F.desc("day")))
    stays = 1 - F.try_divide("censored", at_risk - (F.col("n") - F.col("censored")))
    stays = ends.select("treatment", "day", F.when(F.col("censored") == 0, 1.0).otherwise(stays).alias("stays"))
    # weights for every day of death and later day: at most arms x horizon^2 / 2 rows
    start = stays.groupBy("treatment").agg(F.map_from_entries(F.collect_list(F.struct("day", "stays"))).alias("_stays"))
    start = start.select("treatment", "_stays", F.explode(F.sequence(F.lit(1), F.lit(horizon - 1))).alias("day"))
    start = start.select("treatment", "day", F.coalesce(F.col("_stays")[F.col("day")], F.lit(1.0)).alias("stays"))
    weights = start.select("treatment", F.explode(F.sequence(F.lit(1), F.col("day"))).alias("time"), (F.col("day") + 1).alias("t_stop"), "stays")
    weight = F.product("stays").over(Window.partitionBy("treatment", "time").orderBy("t_stop"))
    weights = weights.select("treatment", "time", "t_stop", weight.alias("weight")).where("weight > 0")
    kept = rows.where("status = 2").join(F.broadcast(weights), ["treatment", "time"])
    own = rows.select(*keys, "treatment", F.lit(0).alias("t_start"), F.col("time").alias("t_stop"), "status", F.lit(1.0).alias("weight"))
    return own.unionByName(kept.select(*keys, "treatment", (F.col("t_stop") - 1).alias("t_start"), "t_stop", "status", "weight"))


def censoring_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-trials' records for hospitalisation within 14 days, with death competing: who died stays at
    risk with a weight from the arm's censoring curve."""
    ctx = StudyContext(spark, tables_dir)
    rows = ctx.standin_trials.join(ctx.outcomes, ["person_id", "trial"]).where("hosp_cr_time >= 1").select(
        "person_id", "trial", F.col("exposure").alias("treatment"), F.col("hosp_cr_time").alias("time"), F.col("hosp_cr_status").alias("status"))
    return kept_at_risk(cut_lineage(rows), ["person_id", "trial"], spec.HORIZON_DAYS)


def _at_risk_sql(keys: str, horizon: int) -> str:
    """The same records from ``r`` (keys, treatment, t, status)."""
    return f"""g AS (SELECT arm, CAST(s AS INTEGER) AS s,
             count(r.t) AS n, count(*) FILTER (r.t = s AND r.status = 0) AS c, count(*) FILTER (r.t = s AND r.status > 0) AS e
      FROM (SELECT unnest([0, 1]) AS arm), range(1, {horizon + 1}) x(s) LEFT JOIN r ON r.treatment = arm AND r.t >= s GROUP BY ALL),
w AS (SELECT b.arm, b.s AS died, k.s + 1 AS t_stop,
             product(CASE WHEN k.c = 0 THEN 1 ELSE 1 - k.c / (k.n - k.e) END) OVER (PARTITION BY b.arm, b.s ORDER BY k.s) AS weight
      FROM g b JOIN g k ON k.arm = b.arm AND k.s >= b.s)
SELECT {keys}, treatment, 0 AS t_start, t AS t_stop, status, 1.0 AS weight FROM r
UNION ALL SELECT {keys}, treatment, t_stop - 1, t_stop, status, weight FROM r JOIN w ON arm = treatment AND died = t
WHERE status = 2 AND t_stop <= {horizon} AND weight > 0"""


CENSORING_WEIGHTS_SQL = f"""WITH {BASE},{OUTCOMES},
r AS (SELECT s.person_id, s.trial, s.exposure AS treatment, o.hosp_cr_time AS t, o.hosp_cr_status AS status
      FROM standin s JOIN outcomes o USING (person_id, trial) WHERE o.hosp_cr_time >= 1),
{_at_risk_sql('person_id, trial', spec.HORIZON_DAYS)}"""


def subdistribution_records(spark: SparkSession, tables_dir: str, horizon: int = spec.LONG_HORIZON_DAYS) -> DataFrame:
    """Start-stop records of the post-acute outcome. Persons who died stay at risk up to the
    horizon, one row per day, weighted by the chance of not having been censored since."""
    ctx = StudyContext(spark, tables_dir)
    persons = ctx.cohort.where(F.col("index_date") >= F.lit(spec.STUDY_START)).select("person_id", "index_date")
    rows = (
        persons.join(trials.exclude_prevalent(ctx.cohort, ctx.t.long_covid_dates), "person_id", "left_semi")
        .join(ctx.early_treated.withColumn("treatment", F.lit(1)), "person_id", "left").fillna(0, ["treatment"])
        .join(trials.post_acute_onset(ctx.t.long_covid_dates), "person_id", "left")
        .join(ctx.deaths.select("person_id", "death_date"), "person_id", "left")
        .join(ctx.outcomes.where("trial = 1").select("person_id", "end_day"), "person_id", "left")
    )
    last = F.least("onset", "death_date", "end_day", F.date_add("index_date", horizon - 1))
    rows = rows.withColumn("last", last).select(
        "person_id", "treatment", (F.datediff("last", "index_date") + 1).alias("time"),
        F.when(F.col("last") == F.col("onset"), 1).when(F.col("last") == F.col("death_date"), 2).otherwise(0).alias("status"),
    )
    rows = cut_lineage(rows.where("time >= 1"))
    return kept_at_risk(rows, ["person_id"], horizon)


SUBDISTRIBUTION_RECORDS_SQL = f"""WITH {BASE},{OUTCOMES},
onset AS (SELECT person_id, min(coalesce(window_start, date)) AS l FROM long_covid_dates WHERE long_covid = 1 GROUP BY ALL),
a AS (SELECT c.person_id, c.index_date AS i, CASE WHEN e.person_id IS NULL THEN 0 ELSE 1 END AS treatment, l, d.death_date AS d,
             least(l, d.death_date, o.end_day, c.index_date + 179) AS last
      FROM cohort c LEFT JOIN early e USING (person_id) LEFT JOIN onset USING (person_id) LEFT JOIN deaths d USING (person_id)
      LEFT JOIN (SELECT person_id, end_day FROM outcomes WHERE trial = 1) o USING (person_id)
      WHERE c.index_date >= DATE '2021-12-01' AND NOT EXISTS
        (SELECT 1 FROM long_covid_dates x WHERE x.person_id = c.person_id AND coalesce(x.window_start, x.date) < c.index_date)),
r AS (SELECT person_id, treatment, datediff('day', i, last) + 1 AS t, CASE WHEN last = l THEN 1 WHEN last = d THEN 2 ELSE 0 END AS status
      FROM a WHERE last >= i),
{_at_risk_sql('person_id', spec.LONG_HORIZON_DAYS)}"""
