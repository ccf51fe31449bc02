"""Sequential trials: the person-trial spine, covariates as of each trial day, treatment
state, outcomes and follow-up expansions.

Trials start on consecutive days from each person's index date, so the spine is built
with ``sequence``/``explode`` per person instead of a join to a calendar, and look-backs
reduce each person's history to at most a few rows before expanding to trials.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators.concepts import concept_ids


def trial_spine(cohort: DataFrame, n_days: int = 6, calendar: DataFrame | None = None) -> DataFrame:
    """One row per person and trial 1..n_days; trial k starts on index_date + k - 1.

    With a ``calendar`` of dates, only days in it start a trial, and the trials of a person are
    numbered over these: a day without data is skipped, and later trials move up.
    """
    if calendar is not None:
        days = trial_spine(cohort, n_days).join(cohort.select("person_id", "index_date"), "person_id")
        # one row per day between the first and last date, with the number of calendar dates before it
        span = calendar.agg(F.explode(F.sequence(F.min("date"), F.date_add(F.max("date"), 1))).alias("date"))
        listed = span.join(calendar.select("date").distinct().withColumn("_held", F.lit(1)), "date", "left")
        places = listed.select("date", F.col("_held").isNotNull().alias("_held"), (
            F.count("_held").over(Window.partitionBy().orderBy("date")) - F.count("_held").over(Window.partitionBy("date"))).alias("_place"))
        first = places.select(F.col("date").alias("index_date"), F.col("_place").alias("_first"))
        numbered = days.join(places.where("_held").drop("_held"), "date").join(first, "index_date", "left")
        trial = F.col("_place") - F.coalesce("_first", F.lit(0)) + 1  # nothing lies before the calendar's first date
        return numbered.select("person_id", trial.cast("int").alias("trial"), "date")
    return cohort.select(
        "person_id", F.explode(F.sequence(F.lit(1), F.lit(n_days))).alias("trial"), "index_date"
    ).select("person_id", F.col("trial").cast("int"), F.date_add("index_date", F.col("trial") - 1).alias("date"))


def lookback_flags(
    flags: DataFrame,
    cohort: DataFrame,
    n_days: int = 6,
    windows: dict | None = None,
    default=spec.DEFAULT_LOOKBACK,
) -> DataFrame:
    """(person_id, trial, indicator_prefix) where the prefix occurs in its window as of
    the trial date t: from t - back (or all history) to t - gap.

    Each flag day maps to the contiguous range of trials whose window holds it, so the
    expansion is at most ``n_days`` rows per flag day; history older than the longest
    bounded window is first reduced to each prefix's earliest date.
    """
    windows = spec.LOOKBACK_WINDOWS if windows is None else windows
    back = F.lit(None).cast("int")
    gap = F.lit(default[1])
    for prefix, (b, g) in windows.items():
        is_p = F.col("indicator_prefix") == prefix
        back = F.when(is_p, F.lit(b).cast("int")).otherwise(back)
        gap = F.when(is_p, F.lit(g)).otherwise(gap)
    bounded = F.col("_back").isNotNull()
    history = flags.select("person_id", "date", "indicator_prefix").withColumns({"_back": back, "_gap": gap})
    unbounded_first = (
        history.filter(~bounded)
        .groupBy("person_id", "indicator_prefix", "_gap", "_back")
        .agg(F.min("date").alias("date"))
    )
    relevant = history.filter(bounded).unionByName(unbounded_first)
    joined = relevant.join(cohort.select("person_id", "index_date"), "person_id")
    offset = F.datediff(F.col("date"), F.col("index_date"))
    # trial k (date index + k - 1) holds the day when offset + gap <= k - 1 <= offset + back
    k_lo = F.greatest(offset + F.col("_gap") + 1, F.lit(1))
    k_hi = F.when(bounded, F.least(offset + F.col("_back") + 1, F.lit(n_days))).otherwise(F.lit(n_days))
    ranged = joined.select("person_id", "indicator_prefix", k_lo.alias("k_lo"), k_hi.alias("k_hi")).filter(
        F.col("k_lo") <= F.col("k_hi")
    )
    return (
        ranged.select("person_id", "indicator_prefix", F.explode(F.sequence("k_lo", "k_hi")).alias("trial"))
        .select("person_id", F.col("trial").cast("int"), "indicator_prefix")
        .dropDuplicates()
    )


def last_value_asof(daily: DataFrame, cohort: DataFrame, keys: list[str], value: str, n_days: int = 6) -> DataFrame:
    """Latest daily row on or before each trial date, per person and ``keys``.

    Returns (person_id, trial, *keys, value_date, value). Only the last pre-index row and
    the rows of the trial days themselves can matter, so each person and key contributes
    at most ``n_days + 1`` candidates before the expansion to trials.
    """
    rows = daily.select("person_id", *keys, "date", F.col(value).alias("_v")).join(
        cohort.select("person_id", "index_date"), "person_id"
    )
    rows = rows.filter(F.col("date") <= F.date_add("index_date", n_days - 1))
    before = (
        rows.filter(F.col("date") < F.col("index_date"))
        .groupBy("person_id", *keys, "index_date")
        .agg(F.max_by(F.struct("date", "_v"), "date").alias("_last"))
        .select("person_id", *keys, "index_date", F.col("_last.date").alias("date"), F.col("_last._v").alias("_v"))
    )
    during = rows.filter(F.col("date") >= F.col("index_date"))
    candidates = before.unionByName(during)
    k_lo = F.greatest(F.datediff("date", "index_date") + 1, F.lit(1))
    expanded = candidates.select(
        "person_id", *keys, "date", "_v", F.explode(F.sequence(k_lo, F.lit(n_days))).alias("trial")
    )
    return (
        expanded.groupBy("person_id", F.col("trial").cast("int").alias("trial"), *keys)
        .agg(F.max_by(F.struct("date", "_v"), "date").alias("_last"))
        .select("person_id", "trial", *keys, F.col("_last.date").alias("value_date"), F.col("_last._v").alias("value"))
    )


def drug_start_days(drugs: DataFrame, members: DataFrame, set_name: str = spec.SET_STUDY_DRUG) -> DataFrame:
    """Distinct (person_id, date) on which a drug of the named set starts."""
    codes = concept_ids(members, set_name).withColumnRenamed("concept_id", "drug_concept_id")
    return (
        drugs.select("person_id", F.col("drug_exposure_start_date").alias("date"), "drug_concept_id")
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(codes), "drug_concept_id", "left_semi")
        .select("person_id", "date")
        .dropDuplicates()
    )


def new_users(cohort: DataFrame, drug_days: DataFrame) -> DataFrame:
    """Cohort persons without a drug start before their index date."""
    prior = drug_days.join(cohort.select("person_id", "index_date"), "person_id").filter(F.col("date") < F.col("index_date"))
    return cohort.select("person_id").join(prior.select("person_id"), "person_id", "left_anti")


def treatment_state(spine: DataFrame, drug_days: DataFrame) -> DataFrame:
    """Same-day exposure and state = running sum of the running sum of exposure.

    State is 0 before initiation, 1 on the first initiation day and above 1 afterwards.
    """
    marked = spine.join(drug_days.withColumn("exposure", F.lit(1)), ["person_id", "date"], "left").withColumn(
        "exposure", F.coalesce(F.col("exposure"), F.lit(0)).cast("int")
    )
    upto = Window.partitionBy("person_id").orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = marked.withColumn("_run", F.sum("exposure").over(upto))
    return run.withColumn("state", F.sum("_run").over(upto).cast("long")).drop("_run")


def charlson_index(flags: DataFrame, cohort: DataFrame) -> DataFrame:
    """Charlson comorbidity index from flags on or before the index date; 0 when none."""
    prefixes = list(spec.CHARLSON_SINGLE) + [p for pair in spec.CHARLSON_PAIRS for p in (pair[0], pair[2])]
    present = (
        flags.filter(F.col("indicator_prefix").isin(prefixes))
        .join(cohort.select("person_id", "index_date"), "person_id")
        .filter(F.col("date") <= F.col("index_date"))
        .groupBy("person_id")
        .agg(F.collect_set("indicator_prefix").alias("_parts"))
    )

    def has(p: str) -> Column:
        return F.array_contains(F.col("_parts"), p)

    score = F.lit(0)
    for p, w in spec.CHARLSON_SINGLE.items():
        score = score + F.when(has(p), w).otherwise(0)
    for severe, ws, mild, wm in spec.CHARLSON_PAIRS:
        score = score + F.when(has(severe), ws).when(has(mild), wm).otherwise(0)
    scored = present.select("person_id", score.alias("cci_score"))
    return cohort.select("person_id").join(scored, "person_id", "left").select(
        "person_id", F.coalesce("cci_score", F.lit(0)).cast("int").alias("cci_score")
    )


def time_and_status(event: Column, end_day: Column, t: Column, horizon: int) -> tuple[Column, Column]:
    """(status, time) for one outcome: raw = datediff(coalesce(event, end), t) + 1;
    status 1 if the event exists and raw <= horizon; time capped at the horizon."""
    raw = F.datediff(F.coalesce(event, end_day), t) + 1
    status = F.when(event.isNotNull() & (raw <= horizon), 1).otherwise(0)
    return status, F.least(raw, F.lit(horizon))


def trial_outcomes(
    spine: DataFrame,
    cohort: DataFrame,
    around_index: DataFrame,
    deaths: DataFrame,
    as_of: dt.date = spec.AS_OF,
    horizon: int = spec.HORIZON_DAYS,
    max_trial: int = 5,
) -> DataFrame:
    """Follow-up end, and time and status of the composite, death, hospitalisation and
    hospitalisation with death competing, per person-trial."""
    rows = (
        spine.filter(F.col("trial") <= max_trial)
        .join(cohort.select("person_id", "run_date"), "person_id")
        .join(around_index.select("person_id", "hosp_post", "ed_post", "oxygen_post"), "person_id", "left")
        .join(deaths.select("person_id", "death_date"), "person_id", "left")
    )
    end_day = F.least(F.greatest("run_date", "death_date"), F.lit(as_of))
    rows = rows.withColumns(
        {"end_day": end_day, "composite_date": F.least("hosp_post", "ed_post", "oxygen_post", "death_date")}
    )
    t, e = F.col("date"), F.col("end_day")
    out = {}
    for name, date_col in (("composite", "composite_date"), ("death", "death_date"), ("hosp", "hosp_post")):
        status, time = time_and_status(F.col(date_col), e, t, horizon)
        out[f"{name}_status"] = status.cast("int")
        out[f"{name}_time"] = time.cast("int")
    rows = rows.withColumns(out)
    hosp_first = (F.col("hosp_status") == 1) & (F.col("death_date").isNull() | (F.col("hosp_post") <= F.col("death_date")))
    rows = rows.withColumns(
        {
            "hosp_cr_status": F.when(hosp_first, 1).when(F.col("death_status") == 1, 2).otherwise(0).cast("int"),
            "hosp_cr_time": F.least("hosp_time", "death_time").cast("int"),
        }
    )
    return rows.select(
        "person_id", "trial", "end_day", "composite_status", "composite_time", "death_status", "death_time",
        "hosp_status", "hosp_time", "hosp_cr_status", "hosp_cr_time",
    )


def expand_person_days(records: DataFrame, time: str = "composite_time", status: str = "composite_status", keys=("person_id", "trial")) -> DataFrame:
    """One row per follow-up day 1..time; ``outcome`` is 1 on the event day."""
    keys = list(keys)
    return (
        records.filter(F.col(time) >= 1)
        .select(*keys, F.col(time).alias("_t"), F.col(status).alias("_s"), F.explode(F.sequence(F.lit(1), F.col(time))).alias("day"))
        .select(*keys, F.col("day").cast("int"), F.when((F.col("day") == F.col("_t")) & (F.col("_s") == 1), 1).otherwise(0).alias("outcome"))
    )


def exclude_prevalent(cohort: DataFrame, long_covid: DataFrame, use_window_start: bool = True) -> DataFrame:
    """Cohort persons whose post-acute condition (or its window) did not start before index."""
    start = F.coalesce("window_start", "date") if use_window_start else F.col("date")
    prevalent = (
        long_covid.select("person_id", start.alias("start"))
        .join(cohort.select("person_id", "index_date"), "person_id")
        .filter(F.col("start") < F.col("index_date"))
        .select("person_id")
    )
    return cohort.select("person_id").join(prevalent, "person_id", "left_anti")


def post_acute_onset(long_covid: DataFrame) -> DataFrame:
    """(person_id, onset): the first day of a person's post-acute condition, which is the start
    of its window where one is given."""
    onset = F.min(F.coalesce("window_start", "date")).alias("onset")
    return long_covid.filter(F.col("long_covid") == 1).groupBy("person_id").agg(onset)


def expand_person_months(
    records: DataFrame,
    long_covid: DataFrame,
    horizon_days: int = 250,
) -> DataFrame:
    """Calendar-month follow-up rows for the post-acute outcome, cut at outcome or death.

    ``records`` has (person_id, trial, treatment, subclass, date, end_day, death_date).
    Follow-up runs from the trial date to the earliest of the outcome, death, the end of the
    data and date + horizon; one row per calendar month touched, numbered from 1, with
    ``outcome`` 1 in the month of the outcome.
    """
    outcome = post_acute_onset(long_covid).withColumnRenamed("onset", "outcome_date")
    r = records.join(outcome, "person_id", "left")
    r = r.filter(F.col("outcome_date").isNull() | (F.col("outcome_date") >= F.col("date")))
    stop = F.least("outcome_date", "death_date", "end_day", F.date_add("date", horizon_days))
    r = r.withColumn("_stop", stop).filter(F.col("_stop") >= F.col("date"))
    months = F.sequence(F.trunc("date", "month"), F.trunc("_stop", "month"), F.expr("INTERVAL 1 MONTH"))
    e = r.select(
        "person_id", "trial", "treatment", "subclass", "outcome_date", "_stop",
        F.posexplode(months).alias("_pos", "month"),
    )
    return e.select(
        "person_id", "trial", "treatment", "subclass", "month",
        (F.col("_pos") + 1).cast("int").alias("period"),
        F.when((F.col("outcome_date") <= F.col("_stop")) & (F.trunc("outcome_date", "month") == F.col("month")), 1)
        .otherwise(0).alias("outcome"),
    )


def one_per_person(records: DataFrame) -> DataFrame:
    """One record per matched person: of the first trial as treated or, for those never treated, the first."""
    order = F.struct("treatment", -F.col("trial"))
    others = [c for c in records.columns if c != "person_id"]
    best = records.groupBy("person_id").agg(F.max_by(F.struct(*others), order).alias("_best"))
    return best.select("person_id", "_best.*")


def long_horizon_records(
    records: DataFrame,
    long_covid: DataFrame,
    horizon: int = spec.LONG_HORIZON_DAYS,
) -> DataFrame:
    """Survival records for the post-acute outcome with death competing, one per matched
    person-trial: status 1 outcome, 2 death first, 0 neither; time capped at the horizon.

    ``records`` has (person_id, trial, treatment, subclass, date, end_day, death_date).
    The outcome happens at the start of its window when one is given.
    """
    lc = post_acute_onset(long_covid).withColumnRenamed("onset", "lc_date")
    r = records.join(lc, "person_id", "left")
    lc_raw = F.datediff(F.coalesce("lc_date", "end_day"), "date")
    death_raw = F.datediff(F.coalesce("death_date", "end_day"), "date") + 1
    lc_status = F.col("lc_date").isNotNull() & (lc_raw <= horizon) & (lc_raw >= 0)
    death_status = F.col("death_date").isNotNull() & (death_raw <= horizon)
    lc_time = F.least(lc_raw, F.lit(horizon))
    death_time = F.least(death_raw, F.lit(horizon))
    status = (
        F.when(lc_status & (~death_status | (F.col("lc_date") <= F.col("death_date"))), 1)
        .when(death_status, 2)
        .otherwise(0)
    )
    return r.select(
        "person_id", "trial", "treatment", "subclass",
        status.cast("int").alias("status"),
        F.least(lc_time, death_time).cast("int").alias("time"),
    )
