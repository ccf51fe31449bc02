"""Tables written once and read back, so that lost executors never repeat the work above."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialframe.plans.persist import persist_result


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder of ``spark.checkpoint.dir`` and reread."""
    return persist_result(df.sparkSession, df, name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
