"""Incremental jobs: index dates and site-month counts kept current as rows arrive.

Both keep their exact state in Spark's checkpointed state store (a streaming
aggregation in update mode) and push the changed rows of each micro-batch into an
``UpsertLog``. No watermark is set because late rows must still count; the state is
one row per key (person, or site-month-person), not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from trialframe import spec
from trialframe.operators.concepts import concept_ids
from trialframe.session import new_run_folder
from trialframe.sources.tables import read_table
from trialframe.streaming.upserts import UpsertLog, read_stream

INDEX_SCHEMA = StructType([
    StructField("person_id", LongType()),
    StructField("first_test_date", DateType()),
    StructField("first_dx_date", DateType()),
    StructField("index_date", DateType()),
])

SITE_MONTH_SCHEMA = StructType([
    StructField("data_partner_id", IntegerType()),
    StructField("month", DateType()),
    StructField("person_id", LongType()),
    StructField("rows", LongType()),
])


def index_date_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming aggregate of first positive test and first diagnosis per known person."""
    members = read_table(spark, tables_dir, "concept_set_members")
    persons = read_table(spark, tables_dir, "person").select("person_id").dropDuplicates()
    tests = concept_ids(members, spec.SET_VIRAL_TEST).withColumnRenamed("concept_id", "measurement_concept_id")
    positive = concept_ids(members, spec.SET_RESULT_POSITIVE).withColumnRenamed("concept_id", "value_as_concept_id")
    dx_codes = concept_ids(members, spec.SET_DIAGNOSIS).withColumnRenamed("concept_id", "condition_concept_id")
    m = (
        read_stream(spark, tables_dir, "measurement", files_per_trigger)
        .filter(F.col("measurement_date").isNotNull())
        .join(F.broadcast(tests), "measurement_concept_id", "left_semi")
        .join(F.broadcast(positive), "value_as_concept_id", "left_semi")
        .select("person_id", F.col("measurement_date").alias("date"), F.lit(True).alias("_test"))
    )
    c = (
        read_stream(spark, tables_dir, "condition_occurrence", files_per_trigger)
        .filter(F.col("condition_start_date").isNotNull())
        .join(F.broadcast(dx_codes), "condition_concept_id", "left_semi")
        .select("person_id", F.col("condition_start_date").alias("date"), F.lit(False).alias("_test"))
    )
    events = m.unionByName(c).join(persons, "person_id", "left_semi")
    return events.groupBy("person_id").agg(
        F.min(F.when(F.col("_test"), F.col("date"))).alias("first_test_date"),
        F.min(F.when(~F.col("_test"), F.col("date"))).alias("first_dx_date"),
    ).withColumn("index_date", F.least("first_test_date", "first_dx_date"))


def run_to_current(spark: SparkSession, stream: DataFrame, folder: str, keys: list[str], schema: StructType) -> DataFrame:
    """Process everything available (restartable from ``folder``) and return the current table."""
    log = UpsertLog(spark, f"{folder}/table")

    def keep(df: DataFrame, batch_id: int) -> None:
        log.write_batch(df, batch_id)
        log.compact(keys, schema)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log.current(keys, schema)


def streaming_index_dates(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Index dates maintained from measurement and condition streams; ``folder`` holds the
    checkpoint and the upserted table, so a rerun with the same folder resumes."""
    folder = folder or new_run_folder(spark, "streaming_index_dates")
    return run_to_current(spark, index_date_stream(spark, tables_dir), folder, ["person_id"], INDEX_SCHEMA)


def site_month_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    rows = read_stream(spark, tables_dir, "measurement", files_per_trigger)
    return rows.groupBy(
        "data_partner_id", F.trunc("measurement_date", "month").alias("month"), "person_id"
    ).agg(F.count("*").alias("rows"))


def streaming_site_month_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Measurement rows and distinct persons per site and month, maintained from a stream."""
    folder = folder or new_run_folder(spark, "streaming_site_month_counts")
    per_person = run_to_current(
        spark, site_month_stream(spark, tables_dir), folder, ["data_partner_id", "month", "person_id"], SITE_MONTH_SCHEMA
    )
    return per_person.groupBy("data_partner_id", "month").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("person_id").alias("persons")
    )


STREAMING_SITE_MONTH_COUNTS_SQL = """
SELECT data_partner_id, CAST(date_trunc('month', measurement_date) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT person_id) AS persons
FROM measurement GROUP BY 1, 2"""
