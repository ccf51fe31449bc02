"""Counts, shares and covariate summaries reported by the study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arm_sizes(trials: DataFrame, arm: str = "arm") -> DataFrame:
    """Distinct persons and person-trials per arm."""
    return trials.groupBy(F.col(arm).cast("int").alias("arm")).agg(
        F.countDistinct("person_id").alias("persons"), F.count("*").alias("person_trials")
    )


def site_uptake(cohort: DataFrame, treated: DataFrame) -> DataFrame:
    """Per site: cohort persons, treated persons, treated share of the site and of all treated."""
    marked = cohort.select("person_id", "data_partner_id").join(
        treated.select("person_id").withColumn("_t", F.lit(1)), "person_id", "left"
    )
    per_site = marked.groupBy("data_partner_id").agg(
        F.count("*").alias("persons"), F.count("_t").alias("treated")
    )
    total = per_site.select(F.sum("treated")).scalar()
    return per_site.select(
        "data_partner_id", "persons", "treated",
        (F.col("treated") / F.col("persons")).alias("share_of_site"),
        F.when(total > 0, F.col("treated") / total).alias("share_of_all"),
    )


def top_sites(uptake: DataFrame, share: float = 0.8) -> DataFrame:
    """Sites holding ``share`` of treated persons, largest first (the per-site table is small)."""
    rows = uptake.filter(F.col("treated") > 0)
    order = Window.orderBy(F.col("treated").desc(), F.col("data_partner_id").asc())
    total = rows.select(F.sum("treated")).scalar()
    ranked = rows.select(
        "data_partner_id",
        F.row_number().over(order).cast("int").alias("rank"),
        "treated",
        (F.sum("treated").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) / total).alias("cum_share"),
    )
    # keep rows up to and including the first that reaches the share
    prev = F.lag("cum_share", 1, 0.0).over(Window.orderBy("rank"))
    return ranked.withColumn("_prev", prev).filter(F.col("_prev") < share).drop("_prev")


def trials_entered(trials: DataFrame) -> DataFrame:
    """Persons with a trial-1 row, and the mean of their highest trial number."""
    per_person = trials.groupBy("person_id").agg(
        F.min("trial").alias("_first"), F.max("trial").alias("_last")
    ).filter(F.col("_first") == 1)
    return per_person.agg(F.count("*").alias("persons"), F.avg("_last").alias("mean_trials"))


def event_totals(outcomes: DataFrame, names: Sequence[str] = ("composite", "death", "hosp")) -> DataFrame:
    """Events per outcome over person-trials and over persons (two-level aggregate)."""
    per_person = outcomes.groupBy("person_id").agg(
        *[F.sum(f"{o}_status").alias(f"{o}_pt") for o in names],
        *[F.max(f"{o}_status").alias(f"{o}_p") for o in names],
    )
    totals = per_person.agg(
        *[F.sum(f"{o}_pt").alias(f"{o}_pt") for o in names], *[F.sum(f"{o}_p").alias(f"{o}_p") for o in names]
    )
    stack = F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(f"{o}_pt"), F.lit(0)).cast("long").alias("person_trial_events"),
                 F.coalesce(F.col(f"{o}_p"), F.lit(0)).cast("long").alias("person_events"))
        for o in names
    ])
    return totals.select(F.inline(stack))


def outcome_counts(rows: DataFrame, arm: str = "arm", names: Sequence[str] = ("composite", "death", "hosp")) -> DataFrame:
    """At-risk rows and events per outcome and arm."""
    long = rows.select(
        F.col(arm).cast("int").alias("arm"),
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"{o}_status").alias("status")) for o in names])).alias("_o"),
    )
    return long.groupBy(F.col("_o.outcome").alias("outcome"), "arm").agg(
        F.count("*").alias("at_risk"), F.count(F.when(F.col("_o.status") == 1, 1)).alias("events")
    )


def smd(variable_rows: DataFrame, arm: str = "treatment") -> DataFrame:
    """Per variable: |treated mean - untreated mean| / treated sample SD (NULL if SD is 0 or undefined).

    ``variable_rows`` is long: (variable, arm, value); NULL values are skipped.
    """
    agg = variable_rows.filter(F.col("value").isNotNull()).groupBy("variable").agg(
        F.avg(F.when(F.col(arm) == 1, F.col("value"))).alias("_m1"),
        F.avg(F.when(F.col(arm) == 0, F.col("value"))).alias("_m0"),
        F.stddev_samp(F.when(F.col(arm) == 1, F.col("value"))).alias("_s1"),
    )
    return agg.select(
        "variable",
        F.when(F.col("_s1") > 0, F.abs(F.col("_m1") - F.col("_m0")) / F.col("_s1")).alias("smd"),
    )


def long_values(df: DataFrame, variables: Sequence[str], arm: str = "treatment") -> DataFrame:
    """(variable, arm, value) from wide numeric columns."""
    stack = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables])
    return df.select(F.col(arm).cast("int").alias(arm), F.inline(stack))


def table_one(df: DataFrame, variables: Sequence[str], arm: str = "treatment") -> DataFrame:
    """Per variable and arm: binary variables (at most 2 distinct values) as count and
    proportion of non-NULL rows; others with max > 0.01 as mean and sample SD."""
    ends = df.agg(*[F.struct(F.min(v).cast("double").alias("_min"), F.max(v).cast("double").alias("_max")).alias(v) for v in variables])
    ends = ends.select(F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"{v}._min").alias("_min"), F.col(f"{v}._max").alias("_max")) for v in variables])))
    # one row per variable; a value between both ends is a third one
    long = long_values(df, variables, arm).join(F.broadcast(ends), "variable")
    between = (F.col("value") > F.col("_min")) & (F.col("value") < F.col("_max"))
    stats = long.groupBy("variable", arm).agg(
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.count_if(between).alias("_between"), F.max("_max").alias("_max"),
    )
    joined = stats.withColumn("_between", F.sum("_between").over(Window.partitionBy("variable")))
    binary = F.col("_between") == 0
    described = joined.filter(binary | (F.col("_max") > 0.01)).select(
        "variable", F.col(arm).alias("arm"),
        F.when(binary, "binary").otherwise("continuous").alias("kind"),
        "n",
        F.when(binary, F.col("total")).alias("count"),
        F.when(binary, F.col("total") / F.col("n")).alias("proportion"),
        F.when(~binary, F.col("mean")).alias("mean"),
        F.when(~binary, F.col("sd")).alias("sd"),
    )
    sizes = df.groupBy(F.col(arm).cast("int").alias("arm")).agg(F.count("*").alias("n")).select(
        F.lit(arm).alias("variable"), "arm", F.lit("group size").alias("kind"), "n",
        F.lit(None).cast("double").alias("count"), F.lit(None).cast("double").alias("proportion"),
        F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("sd"),
    )
    return sizes.unionByName(described)


def balance_long(balance: DataFrame) -> DataFrame:
    """Two rows per variable (prematched, matched), ranked by prematched SMD descending."""
    kept = balance.filter(F.col("prematched_smd").isNotNull() & F.col("matched_smd").isNotNull())
    ranked = kept.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("prematched_smd").desc(), F.col("variable").asc())).cast("int")
    )
    return ranked.select(
        "variable", "rank",
        F.inline(F.array(
            F.struct(F.lit("prematched").alias("sample"), F.col("prematched_smd").alias("smd")),
            F.struct(F.lit("matched").alias("sample"), F.col("matched_smd").alias("smd")),
        )),
    ).select("variable", "sample", "smd", "rank")


def prevalence(flags_by_person: DataFrame, persons: DataFrame, group: str, item: str) -> DataFrame:
    """Per (group, item): persons with the item and their share of the group's persons."""
    sizes = persons.groupBy(group).agg(F.count("*").alias("_size"))
    counts = flags_by_person.groupBy(group, item).agg(F.countDistinct("person_id").alias("persons"))
    return counts.join(sizes, group).select(group, item, "persons", (F.col("persons") / F.col("_size")).alias("share"))


def within(col: Column, lo: Column, hi: Column) -> Column:
    return (col >= lo) & (col <= hi)
