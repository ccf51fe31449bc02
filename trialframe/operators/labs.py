"""Lab values, test results and body mass from the measurement table.

Measurement is the largest table. Every operator here first keeps only rows whose
concept is in a small code list (a broadcast semi-join the scan feeds directly), so
the vital-sign bulk never reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators.concepts import current_members


def lab_codes(concept_map: DataFrame, labs=spec.LAB_NAMES) -> DataFrame:
    """(measurement_concept_id, lab) for the study labs, from the measurement domain."""
    return (
        concept_map.filter((F.col("domain") == "measurement") & F.col("indicator_prefix").isin(list(labs)))
        .select(F.col("concept_id").alias("measurement_concept_id"), F.col("indicator_prefix").alias("lab"))
        .dropDuplicates()
    )


def rescaled_value(lab: Column, v: Column) -> Column:
    """Bring one reading to the lab's standard unit; impossible zeros become NULL (not eGFR)."""
    v = F.when((v == 0) & (lab != "EGFR"), F.lit(None).cast("double")).otherwise(v)
    return (
        F.when(lab == "CRP", v / 10)
        .when(lab.isin("WBC", "LYMPH") & (v <= 1000), v * 1000)
        .when(lab.isin("ALT", "EGFR") & (v > 1000), v / 1000)
        .when(lab == "PLT", v * 1000)
        .otherwise(v)
    )


def harmonize_labs(measurement: DataFrame, concept_map: DataFrame, cohort: DataFrame) -> DataFrame:
    """One row per lab reading of a cohort person (repeats kept): unit-harmonised value and sex.

    eGFR uses the value as delivered, other labs the harmonised value.
    """
    rows = (
        measurement.select(
            "measurement_id", "person_id", F.col("measurement_date").alias("date"), "measurement_concept_id",
            "harmonized_value_as_number", "value_as_number",
        )
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(lab_codes(concept_map)), "measurement_concept_id")
    )
    raw = F.when(F.col("lab") == "EGFR", F.col("value_as_number")).otherwise(F.col("harmonized_value_as_number"))
    persons = cohort.select("person_id", F.col("gender_concept_name").alias("sex"))
    return rows.join(persons, "person_id").select(
        "measurement_id", "person_id", "date", "lab", rescaled_value(F.col("lab"), raw).alias("value"), "sex"
    )


def cap_labs(labs: DataFrame, specs=spec.LABS) -> DataFrame:
    """Values above the lab's highest reportable value become NULL."""
    cap = None
    for lab in specs:
        cap = (F.when if cap is None else cap.when)(F.col("lab") == lab.name, F.lit(lab.cap))
    above = F.col("value") > cap
    return labs.withColumn("value", F.when(above, F.lit(None).cast("double")).otherwise(F.col("value")))


def daily_lab_stats(labs: DataFrame) -> DataFrame:
    """Per (person, day, lab): mean, min, max and count of the non-NULL readings."""
    return (
        labs.filter(F.col("value").isNotNull())
        .groupBy("person_id", "date", "lab")
        .agg(
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("value").alias("n"),
            F.max("sex").alias("sex"),
        )
    )


def _normal(value: Column, low, high) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= low)
    if high is not None:
        cond = cond & (value <= high)
    return cond


def _choose(spec_: spec.LabSpec, mean: Column, lo: Column, hi: Column, low, high) -> Column:
    lo_ok, hi_ok = _normal(lo, low, high), _normal(hi, low, high)
    if spec_.both_abnormal == "farther":
        both_bad = F.when(F.lit(low) - lo > hi - F.lit(high), lo).otherwise(hi)
    elif spec_.both_abnormal == "min":
        both_bad = lo
    elif spec_.both_abnormal == "crp":
        both_bad = F.when(lo > high, lo).otherwise(hi)
    elif spec_.both_abnormal == "creatinine":
        both_bad = F.when(hi > high, hi).otherwise(mean)
    else:
        both_bad = hi
    both_ok = F.when(hi < 5, hi).otherwise(mean) if spec_.name == "CRP" else mean
    return (
        F.when(lo == hi, mean)
        .when(lo_ok & hi_ok, both_ok)
        .when(lo_ok, hi)
        .when(hi_ok, lo)
        .otherwise(both_bad)
    )


def daily_lab_value(stats: DataFrame, specs=spec.LABS) -> DataFrame:
    """One value per (person, day, lab) from the daily mean, min and max.

    Equal extremes or two normal readings give the mean (CRP: the max when it is under 5);
    one abnormal extreme is chosen over a normal one; with two abnormal extremes the lab's
    rule decides (the farther from the normal range, the lower, or as the spec says).
    Haemoglobin ranges depend on sex; for other sexes it is always the mean.
    """
    mean, lo, hi = F.col("mean_value"), F.col("min_value"), F.col("max_value")
    expr = None
    for s in specs:
        if s.name == "HEMOGLOBIN":
            (ml, mh), (fl, fh) = spec.HEMOGLOBIN_RANGES["MALE"], spec.HEMOGLOBIN_RANGES["FEMALE"]
            value = (
                F.when(F.col("sex") == "MALE", _choose(s, mean, lo, hi, ml, mh))
                .when(F.col("sex") == "FEMALE", _choose(s, mean, lo, hi, fl, fh))
                .otherwise(mean)
            )
        else:
            value = _choose(s, mean, lo, hi, s.low, s.high)
        expr = (F.when if expr is None else expr.when)(F.col("lab") == s.name, value)
    return stats.select("person_id", "date", "lab", expr.otherwise(mean).alias("value"))


def lab_category(lab: Column, value: Column, sex: Column) -> Column:
    """'normal', 'low' or 'high' against the lab's normal range; NULL when missing. Zero is a
    value only for CRP and ALT. A1c is low under 5.7 and never high."""
    missing = value.isNull() | ((value == 0) & ~lab.isin("CRP", "ALT"))
    expr = F.when(missing, F.lit(None).cast("string"))
    for s in spec.LABS:
        if s.name == "HEMOGLOBIN":
            (ml, mh), (fl, fh) = spec.HEMOGLOBIN_RANGES["MALE"], spec.HEMOGLOBIN_RANGES["FEMALE"]
            low = F.when(sex == "MALE", F.lit(ml)).otherwise(F.lit(fl))
            high = F.when(sex == "MALE", F.lit(mh)).otherwise(F.lit(fh))
        elif s.name == "PLT":
            low, high = F.lit(150000.0), F.lit(s.high)
        elif s.name == "DIABETES_A1C":
            low, high = F.lit(5.7), F.lit(float("inf"))
        else:
            low = F.lit(s.low) if s.low is not None else F.lit(float("-inf"))
            high = F.lit(s.high) if s.high is not None else F.lit(float("inf"))
        expr = expr.when((lab == s.name) & (value < low), F.lit("low")).when(
            (lab == s.name) & (value > high), F.lit("high")
        )
    return expr.otherwise(F.lit("normal"))


def lab_categories(asof_labs: DataFrame, sexes: DataFrame) -> DataFrame:
    """Trial-day lab codes and model dummies, one row per person-trial.

    ``asof_labs`` is (person_id, trial, lab, value). Dummies: ALT low/normal/high, eGFR
    normal/low, creatinine normal, all 0 when missing; ``egfr_exclusion`` flags
    0 <= eGFR < 30.
    """
    coded = asof_labs.join(sexes.select("person_id", "sex"), "person_id", "left").withColumn(
        "category", lab_category(F.col("lab"), F.col("value"), F.col("sex"))
    )

    def dummy(lab: str, cat: str) -> Column:
        return F.max(F.when((F.col("lab") == lab) & (F.col("category") == cat), 1).otherwise(0)).alias(
            f"{lab.lower()}_{cat}"
        )

    aggs = [F.max(F.when(F.col("lab") == s.name, F.col("category"))).alias(f"{s.name.lower()}_category") for s in spec.LABS]
    aggs += [dummy("ALT", "low"), dummy("ALT", "normal"), dummy("ALT", "high"), dummy("EGFR", "normal"), dummy("EGFR", "low"),
             dummy("CREATININE", "normal")]
    aggs.append(
        F.max(F.when((F.col("lab") == "EGFR") & (F.col("value") >= 0) & (F.col("value") < 30), 1).otherwise(0)).alias("egfr_exclusion")
    )
    return coded.groupBy("person_id", "trial").agg(*aggs)


def daily_test_results(measurement: DataFrame, members: DataFrame) -> DataFrame:
    """Per (person, day): positive/negative viral test and positive/negative antibody test."""
    cur = current_members(members)
    test_kind = (
        cur.filter(F.col("concept_set_name").isin(spec.SET_VIRAL_TEST, spec.SET_ANTIBODY_TEST))
        .select(
            F.col("concept_id").alias("measurement_concept_id"),
            F.when(F.col("concept_set_name") == spec.SET_VIRAL_TEST, "test").otherwise("ab").alias("kind"),
        )
        .dropDuplicates()
    )
    result_kind = (
        cur.filter(F.col("concept_set_name").isin(spec.SET_RESULT_POSITIVE, spec.SET_RESULT_NEGATIVE))
        .select(
            F.col("concept_id").alias("value_as_concept_id"),
            F.when(F.col("concept_set_name") == spec.SET_RESULT_POSITIVE, "pos").otherwise("neg").alias("result"),
        )
        .dropDuplicates()
    )
    rows = (
        measurement.select("person_id", F.col("measurement_date").alias("date"), "measurement_concept_id", "value_as_concept_id")
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(test_kind), "measurement_concept_id")
        .join(F.broadcast(result_kind), "value_as_concept_id")
        .select("person_id", "date", F.concat_ws("_", "kind", "result").alias("flag"))
    )

    def flag(name: str) -> Column:
        return F.max(F.when(F.col("flag") == name, 1).otherwise(0)).cast("int").alias(name)

    return rows.groupBy("person_id", "date").agg(flag("test_pos"), flag("test_neg"), flag("ab_pos"), flag("ab_neg"))


def daily_bmi(measurement: DataFrame, members: DataFrame) -> DataFrame:
    """One BMI per (person, day): recorded BMI, else same-day weight / height squared."""
    kinds = (
        current_members(members)
        .filter(F.col("concept_set_name").isin(spec.SET_BMI, spec.SET_WEIGHT, spec.SET_HEIGHT))
        .select(F.col("concept_id").alias("measurement_concept_id"), F.col("concept_set_name").alias("kind"))
        .dropDuplicates()
    )
    rows = (
        measurement.select("person_id", F.col("measurement_date").alias("date"), "measurement_concept_id",
                           F.col("harmonized_value_as_number").alias("v"))
        .filter(F.col("date").isNotNull())
        .join(F.broadcast(kinds), "measurement_concept_id")
    )

    def ranged(kind: str, bounds) -> Column:
        v = F.col("v")
        return F.max(F.when((F.col("kind") == kind) & (v >= bounds[0]) & (v <= bounds[1]), v))

    per_day = rows.groupBy("person_id", "date").agg(
        ranged(spec.SET_BMI, spec.BMI_RANGE).alias("recorded"),
        ranged(spec.SET_WEIGHT, spec.WEIGHT_RANGE).alias("weight"),
        ranged(spec.SET_HEIGHT, spec.HEIGHT_RANGE).alias("height"),
    )
    bmi = F.coalesce(F.col("recorded"), F.try_divide(F.col("weight"), F.col("height") * F.col("height")))
    lo, hi = spec.BMI_RANGE
    out = per_day.select("person_id", "date", bmi.alias("bmi")).filter((F.col("bmi") >= lo) & (F.col("bmi") <= hi))
    rounded = F.round("bmi").cast("int")
    return out.select("person_id", "date", "bmi", rounded.alias("bmi_rounded"), (rounded >= 30).cast("int").alias("obese"))
