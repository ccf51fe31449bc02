"""Ingest of the raw extract: declared schemas, exact repeats, quarantine, clean copies.

Per event table, one aggregation over whole rows counts the copies of each distinct row;
each distinct row is then classified kept or quarantined (with its reason) against its
site's extraction date, and written once, partitioned by that class, so the clean copy
and the quarantine are two folders of one write. Stages are keyed by a run name, so a
rerun after a stop reuses the tables already written and recomputes only the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe import __version__, spec
from trialframe.plans.persist import StageStore
from trialframe.sources.filesystem import content_key
from trialframe.sources.tables import EVENT_DATE, SCHEMAS, read_table, table_path

EVENT_TABLES = (
    "condition_occurrence", "drug_exposure", "procedure_occurrence", "measurement", "microvisits_to_macrovisits", "death",
)


class MissingColumnError(ValueError):
    pass


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a declared column is absent from the stored table."""
    present = {f.name for f in spark.read.parquet(table_path(root, name)).schema.fields}
    missing = [c for c, _ in SCHEMAS[name] if c not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks declared columns {missing}")


def classify(rows: DataFrame, name: str, manifest: DataFrame, floor: dt.date = spec.DATE_FLOOR,
             slack_days: int = spec.EXTRACTION_SLACK_DAYS) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_reason`` (NULL when the row is kept)."""
    cols = rows.columns
    distinct = rows.groupBy(*cols).agg(F.count("*").alias("_copies"))
    sites = manifest.select(F.col("data_partner_id").alias("_site"), F.col("run_date").alias("_run_date"))
    date = F.col(EVENT_DATE[name])
    joined = distinct.join(F.broadcast(sites), distinct["data_partner_id"] == F.col("_site"), "left")
    reason = (
        F.when(F.col("person_id").isNull(), "person_id missing")
        .when(date.isNull(), "event date missing")
        .when(F.col("_site").isNull(), "site not in manifest")
        .when(date < F.lit(floor), "event date before floor")
        .when(date >= F.date_add(F.col("_run_date"), slack_days), "event date after extraction")
    )
    return joined.select(*cols, "_copies", reason.alias("_reason"))


def ingest_raw_extract(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Read all twelve tables with their declared schemas, write clean and quarantined
    copies of the event tables, and return per event table the row accounting."""
    for name in SCHEMAS:
        check_columns(spark, tables_dir, name)
    run_name = run_name or f"ingest-{content_key(spark, tables_dir)}-v{__version__}"
    store = StageStore(spark, run_name)
    manifest = read_table(spark, tables_dir, "manifest_safe_harbor")
    summaries = []
    for name in EVENT_TABLES:
        def build(name=name):
            classified = classify(read_table(spark, tables_dir, name), name, manifest)
            return classified.withColumn("_status", F.when(F.col("_reason").isNull(), "kept").otherwise("quarantined"))

        written = store.stage(name, build)
        summaries.append(
            written.agg(
                F.lit(name).alias("table_name"),
                F.sum("_copies").cast("long").alias("rows_in"),
                F.sum(F.col("_copies") - 1).cast("long").alias("repeats"),
                F.count(F.when(F.col("_status") == "quarantined", 1)).alias("quarantined"),
                F.count(F.when(F.col("_status") == "kept", 1)).alias("kept"),
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def clean_copy(spark: SparkSession, stage_path: str) -> DataFrame:
    """The kept rows of an ingested table, in the declared columns."""
    return spark.read.parquet(stage_path).filter(F.col("_status") == "kept").drop("_copies", "_reason", "_status")


INGEST_RAW_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(sum(c) AS BIGINT) AS rows_in, CAST(sum(c - 1) AS BIGINT) AS repeats,
  count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS kept
FROM (SELECT d.c, (d.person_id IS NULL OR d.{EVENT_DATE[name]} IS NULL OR m.run_date IS NULL
        OR d.{EVENT_DATE[name]} < DATE '2018-01-01' OR d.{EVENT_DATE[name]} >= m.run_date + 730) AS bad
      FROM (SELECT *, count(*) AS c FROM {name} GROUP BY ALL) d
      LEFT JOIN manifest_safe_harbor m ON m.data_partner_id = d.data_partner_id)"""
    for name in EVENT_TABLES
)
