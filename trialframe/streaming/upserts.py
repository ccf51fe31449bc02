"""An idempotent upsert log fed by ``foreachBatch``, and stream readers for raw tables.

Each micro-batch writes the rows whose value changed to its own folder, named by batch
id. A replayed batch (after a restart the engine re-runs the last uncommitted batch) finds
its folder complete and is skipped, so nothing is counted twice; a batch interrupted
mid-write is written again to a new attempt folder. The current table is the latest row
per key over all complete batch folders.

So that it need not read every batch ever written, the latest rows are written as a snapshot
from time to time. The table is then read from the newest complete snapshot and the batches after
it. Older folders stay as they are, so a stop while a snapshot is written loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trialframe.sources.filesystem import child_names, exists, is_folder
from trialframe.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its declared schema; new files are new rows.

    The table is one file, or a folder of part files to which more may be added."""
    schema = StructType([StructField(c, t) for c, t in SCHEMAS[name]])
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rpartition("/")[2]).parquet(tables_dir)


class UpsertLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _complete(self) -> list[str]:
        paths = [f"{self.folder}/{d}" for d in child_names(self.spark, self.folder)]
        return [p for p in paths if exists(self.spark, f"{p}/_SUCCESS")]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        prefix = f"batch-{batch_id:012d}"
        names = child_names(self.spark, self.folder)
        if any(f"{self.folder}/{n}" in self._complete() for n in names if n.startswith(prefix)):
            return
        attempts = [n for n in names if n.startswith(prefix)]
        path = f"{self.folder}/{prefix}-attempt-{len(attempts):03d}"
        df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    def _to_read(self) -> list[str]:
        """The newest complete snapshot, if any, and the complete batches after it."""
        names = [p.rpartition("/")[2] for p in self._complete()]
        snapshots = [n for n in names if n.startswith("snapshot-")]
        since = snapshots[-1].split("-")[1] if snapshots else ""
        batches = [n for n in names if n.startswith("batch-") and n.split("-")[1] > since]
        return [f"{self.folder}/{n}" for n in snapshots[-1:] + batches]

    def _latest(self, keys: list[str], values: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*self._to_read())
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch"), "_batch").alias("_v"))
        return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in [*values, "_batch"]])

    def compact(self, keys: list[str], schema: StructType, after: int = 20) -> None:
        """Writes a snapshot once ``after`` batches or more have come since the last one."""
        batches = [p for p in self._to_read() if "/batch-" in p]
        if len(batches) < after:
            return
        prefix = f"snapshot-{batches[-1].rpartition('/')[2].split('-')[1]}"
        attempts = [n for n in child_names(self.spark, self.folder) if n.startswith(prefix)]
        values = [f.name for f in schema.fields if f.name not in keys]
        self._latest(keys, values).write.mode("errorifexists").parquet(f"{self.folder}/{prefix}-attempt-{len(attempts):03d}")

    def current(self, keys: list[str], schema: StructType) -> DataFrame:
        """Latest row per key across complete batches."""
        if not self._complete():
            return self.spark.createDataFrame([], schema)
        return self._latest(keys, [f.name for f in schema.fields if f.name not in keys]).drop("_batch")
