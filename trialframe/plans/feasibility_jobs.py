"""Jobs that judge the data before a study: the quality of each site's delivery, the effect of
a code list update, and how many new users each drug would have.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same result in DuckDB
SQL for the tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import spec
from trialframe.operators.cohort import fit_for_analysis
from trialframe.plans.context import StudyContext
from trialframe.plans.trial_jobs import BASE, OUTCOMES
from trialframe.sources.ingest import EVENT_TABLES
from trialframe.sources.tables import CONCEPT_COLUMN, EVENT_DATE, StudyTables

# The concept column of each event table; deaths have none.
MAPPED_COLUMN = CONCEPT_COLUMN | {"microvisits_to_macrovisits": "visit_concept_id"}
DELIVERY_COUNTS = ("row_count", "repeats", "persons", "undated", "implausible", "unmapped")


def delivery(events: DataFrame, name: str, sites: DataFrame) -> DataFrame:
    """One row per site with rows in the event table ``name``: counts over distinct rows, first
    and last plausible date, and the number of months up to the site's extraction that have one.

    ``sites`` has one row (data_partner_id, run_date) per known site. Rows are first reduced to
    person-months, so that a large site's distinct counts are taken over few rows.
    """
    date, site = F.col(EVENT_DATE[name]), "data_partner_id"
    concept = F.col(MAPPED_COLUMN[name]) if name in MAPPED_COLUMN else F.lit(None)
    distinct = events.groupBy(*events.columns).agg(F.count("*").alias("_copies")).join(F.broadcast(sites), site, "left")
    late = F.coalesce(date >= F.date_add("run_date", spec.EXTRACTION_SLACK_DAYS), F.lit(False))
    implausible = (date < F.lit(spec.DATE_FLOOR)) | late
    rows = distinct.select(
        site, "person_id", "run_date", "_copies", date.isNull().alias("_undated"), F.coalesce(implausible, F.lit(False)).alias("_odd"),
        F.when(~implausible, date).alias("_date"), (concept.isNull() | (concept == 0)).alias("_unmapped"),
    )
    months = rows.groupBy(site, "person_id", "run_date", F.trunc("_date", "month").alias("_month")).agg(
        F.count("*").alias("row_count"), F.sum(F.col("_copies") - 1).alias("repeats"), F.count_if("_undated").alias("undated"),
        F.count_if("_odd").alias("implausible"), F.count_if("_unmapped").alias("unmapped"),
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"),
    )
    in_time = F.when(F.col("_month") <= F.col("run_date"), F.col("_month"))
    sums = [F.sum(c).alias(c) for c in ("row_count", "repeats", "undated", "implausible", "unmapped")]
    return months.groupBy(site).agg(
        *sums, F.countDistinct("person_id").alias("persons"), F.countDistinct(in_time).alias("_months"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
    )


def site_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and event table: repeats, missing and implausible dates, unmapped codes and
    months without data. Sites without rows in a table have a row of zeros for it."""
    tables = StudyTables(spark, tables_dir)
    sites = tables.manifest_safe_harbor.select("data_partner_id", "run_date")
    found = [delivery(tables.get(name), name, sites).withColumn("_own", F.lit(name)) for name in EVENT_TABLES]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*found, sites.select("data_partner_id")])
    # every row stands for its site in all tables, and brings its numbers to its own
    spread = every.withColumn("table_name", F.explode(F.array(*map(F.lit, EVENT_TABLES))))
    own = F.col("_own") == F.col("table_name")
    counts = [F.coalesce(F.sum(F.when(own, F.col(c))), F.lit(0)).alias(c) for c in (*DELIVERY_COUNTS, "_months")]
    dates = [F.max(F.when(own, F.col(c))).alias(c) for c in ("first_date", "last_date")]
    report = spread.groupBy("data_partner_id", "table_name").agg(*counts, *dates).join(F.broadcast(sites), "data_partner_id", "left")
    span = F.months_between(F.trunc("run_date", "month"), F.trunc("first_date", "month")).cast("int") + 1
    return report.withColumns({
        "unmapped": F.when(F.col("table_name").isin(list(MAPPED_COLUMN)), F.col("unmapped")),
        "silent_months": F.when(span <= 0, 0).otherwise(span - F.col("_months")).cast("int"),
    }).select("data_partner_id", "table_name", *DELIVERY_COUNTS, "first_date", "last_date", "silent_months")


def _delivery_sql(name: str) -> str:
    concept = f"coalesce({MAPPED_COLUMN[name]}, 0) = 0" if name in MAPPED_COLUMN else "FALSE"
    return f"""SELECT data_partner_id, '{name}' AS table_name, person_id, c, d, {concept} AS unmapped
  FROM (SELECT *, {EVENT_DATE[name]} AS d, count(*) AS c FROM {name} GROUP BY ALL)"""


SITE_QUALITY_REPORT_SQL = f"""WITH e AS ({' UNION ALL '.join(map(_delivery_sql, EVENT_TABLES))}),
j AS (SELECT e.*, m.run_date, coalesce(d < DATE '2018-01-01' OR d >= m.run_date + 730, FALSE) AS odd
      FROM e LEFT JOIN manifest_safe_harbor m USING (data_partner_id)),
s AS (SELECT data_partner_id, table_name, count(*) AS row_count, sum(c - 1) AS repeats, count(DISTINCT person_id) AS persons,
             count(*) FILTER (d IS NULL) AS undated, count(*) FILTER (odd) AS implausible, count(*) FILTER (unmapped) AS unmapped,
             min(d) FILTER (NOT odd) AS first_date, max(d) FILTER (NOT odd) AS last_date FROM j GROUP BY ALL),
grid AS (SELECT * FROM (SELECT data_partner_id FROM manifest_safe_harbor UNION SELECT data_partner_id FROM e)
         CROSS JOIN (SELECT unnest({list(EVENT_TABLES)}) AS table_name))
SELECT g.data_partner_id, g.table_name, coalesce(row_count, 0) AS row_count, coalesce(repeats, 0) AS repeats,
       coalesce(persons, 0) AS persons, coalesce(undated, 0) AS undated, coalesce(implausible, 0) AS implausible,
       CASE WHEN g.table_name <> 'death' THEN coalesce(unmapped, 0) END AS unmapped, first_date, last_date,
       CASE WHEN first_date IS NOT NULL AND m.run_date IS NOT NULL THEN
         (SELECT count(*) FROM range(date_trunc('month', first_date)::TIMESTAMP, m.run_date::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(mon)
          WHERE NOT EXISTS (SELECT 1 FROM j WHERE j.data_partner_id = g.data_partner_id AND j.table_name = g.table_name
                            AND NOT j.odd AND date_trunc('month', j.d) = r.mon)) END AS silent_months
FROM grid g LEFT JOIN s USING (data_partner_id, table_name) LEFT JOIN manifest_safe_harbor m USING (data_partner_id)"""


def version_changes(members: DataFrame) -> DataFrame:
    """Codes (concept_set_name, concept_id, old, new) of every set with an earlier version:
    whether the latest earlier version and the current one hold the code."""
    current = F.col("is_most_recent_version")
    last = members.where(~current).groupBy("concept_set_name").agg(F.max("version").alias("_last"))
    old = ~current & (F.col("version") == F.col("_last"))
    codes = members.join(F.broadcast(last), "concept_set_name").groupBy("concept_set_name", "concept_id")
    return codes.agg(F.bool_or(old).alias("old"), F.bool_or(current).alias("new")).where("old or new")


def code_list_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept set: codes added and dropped since the version before, and persons who gain
    or lose the set's flag by it. Code lists are reference data of fixed size."""
    tables = StudyTables(spark, tables_dir)
    codes = version_changes(tables.concept_set_members)
    held = {name: [column] for name, column in CONCEPT_COLUMN.items()} | {"microvisits_to_macrovisits": ["discharge_to_concept_id"]}
    held["measurement"] = ["measurement_concept_id", "value_as_concept_id"]
    events = reduce(DataFrame.unionByName, [
        tables.get(name).select("person_id", F.explode(F.array(*columns)).alias("concept_id")) for name, columns in held.items()
    ])
    persons = events.where("concept_id <> 0").join(F.broadcast(codes), "concept_id").groupBy("concept_set_name", "person_id").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new")
    )
    touched = persons.groupBy("concept_set_name").agg(
        F.count_if("old").alias("persons_before"), F.count_if("new").alias("persons_after"),
        F.count_if(F.expr("new and not old")).alias("persons_gained"), F.count_if(F.expr("old and not new")).alias("persons_lost"),
    )
    changes = codes.groupBy("concept_set_name").agg(
        F.count_if(F.expr("new and not old")).alias("codes_added"), F.count_if(F.expr("old and not new")).alias("codes_dropped")
    )
    return changes.join(touched, "concept_set_name", "left").fillna(0)


CODE_LIST_CHANGE_IMPACT_SQL = """WITH
v AS (SELECT concept_set_name, max(version) AS last FROM concept_set_members WHERE NOT is_most_recent_version GROUP BY ALL),
o AS (SELECT DISTINCT concept_set_name, concept_id FROM concept_set_members JOIN v USING (concept_set_name)
      WHERE NOT is_most_recent_version AND version = last),
n AS (SELECT DISTINCT concept_set_name, concept_id FROM concept_set_members WHERE is_most_recent_version),
e AS (SELECT DISTINCT * FROM (
        SELECT person_id, condition_concept_id AS concept_id FROM condition_occurrence
        UNION ALL SELECT person_id, drug_concept_id FROM drug_exposure
        UNION ALL SELECT person_id, procedure_concept_id FROM procedure_occurrence
        UNION ALL SELECT person_id, measurement_concept_id FROM measurement
        UNION ALL SELECT person_id, value_as_concept_id FROM measurement
        UNION ALL SELECT person_id, discharge_to_concept_id FROM microvisits_to_macrovisits) WHERE concept_id <> 0),
po AS (SELECT DISTINCT concept_set_name, person_id FROM e JOIN o USING (concept_id)),
pn AS (SELECT DISTINCT concept_set_name, person_id FROM e JOIN n USING (concept_id))
SELECT concept_set_name,
  (SELECT count(*) FROM (SELECT concept_id FROM n WHERE n.concept_set_name = v.concept_set_name
                         EXCEPT SELECT concept_id FROM o WHERE o.concept_set_name = v.concept_set_name)) AS codes_added,
  (SELECT count(*) FROM (SELECT concept_id FROM o WHERE o.concept_set_name = v.concept_set_name
                         EXCEPT SELECT concept_id FROM n WHERE n.concept_set_name = v.concept_set_name)) AS codes_dropped,
  (SELECT count(*) FROM po WHERE po.concept_set_name = v.concept_set_name) AS persons_before,
  (SELECT count(*) FROM pn WHERE pn.concept_set_name = v.concept_set_name) AS persons_after,
  (SELECT count(*) FROM pn ANTI JOIN po USING (concept_set_name, person_id) WHERE pn.concept_set_name = v.concept_set_name) AS persons_gained,
  (SELECT count(*) FROM po ANTI JOIN pn USING (concept_set_name, person_id) WHERE po.concept_set_name = v.concept_set_name) AS persons_lost
FROM v"""


def new_user_feasibility(spark: SparkSession, tables_dir: str, grace_days: int = 4) -> DataFrame:
    """Per drug: infected persons who first take it within the grace period from their index
    date, their sites and early outcomes, and persons who took it before."""
    ctx = StudyContext(spark, tables_dir)
    persons = fit_for_analysis(ctx.cohort).select("person_id", "data_partner_id", "index_date")
    firsts = (
        ctx.t.drug_exposure.where("drug_concept_id <> 0 and drug_exposure_start_date is not null")
        .groupBy("person_id", "drug_concept_id").agg(F.min("drug_exposure_start_date").alias("start"))
    )
    day = F.datediff("start", "index_date")
    users = firsts.join(persons, "person_id").withColumn("trial", day + 1).where(F.col("trial") <= grace_days + 1)
    events = ctx.outcomes.where("composite_status = 1 and composite_time >= 1").select("person_id", "trial", F.lit(True).alias("event"))
    starter = F.col("trial") >= 1
    return users.join(events, ["person_id", "trial"], "left").groupBy("drug_concept_id").agg(
        F.count_if(starter).alias("starters"), F.count_if(~starter).alias("prior_users"),
        F.countDistinct(F.when(starter, F.col("data_partner_id"))).alias("sites"), F.count("event").alias("events"),
    ).where("starters > 0")


NEW_USER_FEASIBILITY_SQL = f"""WITH {BASE},{OUTCOMES},
f AS (SELECT person_id, drug_concept_id, min(drug_exposure_start_date) AS start FROM drug_exposure
      WHERE drug_concept_id <> 0 AND drug_exposure_start_date IS NOT NULL GROUP BY ALL),
u AS (SELECT f.*, c.data_partner_id, c.index_date, start BETWEEN index_date AND index_date + 4 AS starter FROM f JOIN cohort c USING (person_id)
      WHERE date_of_birth IS NOT NULL AND gender_concept_name IN ('FEMALE', 'MALE') AND index_date >= DATE '2021-12-01')
SELECT drug_concept_id, count(*) FILTER (starter) AS starters, count(*) FILTER (start < index_date) AS prior_users,
       count(DISTINCT data_partner_id) FILTER (starter) AS sites,
       count(*) FILTER (starter AND o.composite_status = 1 AND o.composite_time >= 1) AS events
FROM u LEFT JOIN outcomes o ON o.person_id = u.person_id AND o.trial = datediff('day', u.index_date, u.start) + 1
GROUP BY drug_concept_id HAVING starters > 0"""
