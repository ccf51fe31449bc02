"""Writing stage results to the shared working folder and reading them back.

Writing a stage and reading it back cuts the lineage, so a lost executor recomputes from
the written files instead of from the raw tables. Every write goes to a folder no earlier
run has used; nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from trialframe.session import new_run_folder, work_root
from trialframe.sources.filesystem import child_names, exists


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return the checkpointed frame.

    The frame is kept in memory first, so the checkpoint write reuses the computed rows
    instead of running the plan a second time.
    """
    work_root(df.sparkSession)
    return df.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()


def persist_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder for ``name`` and return the written table."""
    path = new_run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class StageStore:
    """Named stages of one resumable run under ``<work root>/<run_name>/``.

    A stage counts as done when its folder holds Spark's ``_SUCCESS`` marker; a rerun with
    the same run name reads done stages instead of recomputing them. A stage whose write
    was interrupted is written again to a new attempt folder, never over the old one.
    """

    def __init__(self, spark: SparkSession, run_name: str, root: str | None = None):
        self.spark = spark
        self.base = f"{(root or work_root(spark)).rstrip('/')}/{run_name}"

    def _attempts(self, stage: str) -> list[str]:
        folder = f"{self.base}/{stage}"
        return [f"{folder}/{d}" for d in child_names(self.spark, folder) if d.startswith("attempt-")]

    def done(self, stage: str) -> str | None:
        for path in self._attempts(stage):
            if exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def stage(self, name: str, build) -> DataFrame:
        """The stage's table: read if a finished attempt exists, else built and written."""
        finished = self.done(name)
        if finished is None:
            attempt = f"{self.base}/{name}/attempt-{len(self._attempts(name)):04d}"
            df = build()
            writer = df.write.mode("errorifexists")
            if "_status" in df.columns:
                writer = writer.partitionBy("_status")
            writer.parquet(attempt)
            finished = attempt
        return self.spark.read.parquet(finished)
