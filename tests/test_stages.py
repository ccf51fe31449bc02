"""Resumable stages, idempotent upsert batches and partition-independent ranking."""

import os
import tempfile

from pyspark.sql import functions as F

from trialframe.operators import ranking
from trialframe.plans.persist import StageStore
from trialframe.streaming.upserts import UpsertLog


def test_finished_stage_is_read_not_rebuilt(spark):
    root = tempfile.mkdtemp(prefix="run-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("x", F.col("id") * 2)

    first = StageStore(spark, "study", root).stage("numbers", build)
    again = StageStore(spark, "study", root).stage("numbers", build)
    assert len(calls) == 1
    assert sorted(r.x for r in first.collect()) == sorted(r.x for r in again.collect()) == [0, 2, 4, 6, 8]


def test_interrupted_stage_is_written_to_a_new_attempt(spark):
    root = tempfile.mkdtemp(prefix="run-")
    store = StageStore(spark, "study", root)
    # an attempt folder without the success marker stands for a write that was stopped
    os.makedirs(os.path.join(store.base, "numbers", "attempt-0000"))
    out = store.stage("numbers", lambda: spark.range(3))
    assert out.count() == 3
    assert store.done("numbers").endswith("attempt-0001")


def test_replayed_batch_is_not_counted_twice(spark):
    log = UpsertLog(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "table"))
    batch = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    log.write_batch(batch, 0)
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    schema = batch.schema
    got = {r.k: r.v for r in log.current(["k"], schema).collect()}
    assert got == {1: 11, 2: 20}


def test_snapshots_replace_the_batches_before_them(spark):
    log = UpsertLog(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "table"))
    schema = spark.createDataFrame([], "k long, v long").schema
    expected = {}
    for batch in range(7):
        rows = [(batch % 3, batch), (10 + batch, batch)]
        log.write_batch(spark.createDataFrame(rows, schema), batch)
        expected.update(rows)
        if batch == 4:
            # a snapshot that was stopped while it was written has no success marker
            os.makedirs(os.path.join(log.folder, f"snapshot-{batch:012d}-attempt-000"))
        log.compact(["k"], schema, after=3)
        log.write_batch(spark.createDataFrame([(99, 99)], schema), batch)  # replayed
        assert {r.k: r.v for r in log.current(["k"], schema).collect()} == expected
        assert len(log._to_read()) <= 4
    assert sum("snapshot" in n for n in os.listdir(log.folder)) >= 2


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    a = {r.k: r._pos for r in ranking.exact_positions(df.repartition(3), ["v", "k"]).collect()}
    b = {r.k: r._pos for r in ranking.exact_positions(df.repartition(11, "v"), ["v", "k"], buckets=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(3000))
