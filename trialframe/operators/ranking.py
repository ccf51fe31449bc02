"""Exact positions in a global order without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row to one task. Here
rows are range-partitioned on the sort keys (Spark samples them for the range bounds),
each range is numbered on its own, and range sizes (a small table) give the offsets.
The sort keys must be unique (add the row key as the last key), which keeps ranges
balanced however skewed the leading keys are.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_positions(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    buckets: int | None = None,
    kept: list[DataFrame] | None = None,
) -> DataFrame:
    """Adds ``_pos`` (0-based position by ``order`` within ``groups``) and ``_n`` (group size).

    Rows are range-partitioned on (groups, order): Spark samples the keys and cuts them
    into ``buckets`` contiguous ranges (default: the session's shuffle partitions), so the
    bucket of a row is its partition index. Rows are numbered within each (group, bucket)
    and bucket sizes, a table of at most groups x buckets rows, give the offsets. The
    range bounds are fixed once per shuffle, so a recomputed task gets the same buckets.

    The bucketed rows stay in the cache. With ``kept``, they are added to that list, for the
    caller to release once the result is written.
    """
    order, groups = list(order), list(groups)
    keys = groups + order
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # numbering and bucket sizes both read the bucketed rows: keep them once computed
    tagged = (
        df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
        .withColumn("_bucket", F.spark_partition_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if kept is not None:
        kept.append(tagged)
    sizes = tagged.groupBy(*groups, "_bucket").agg(F.count("*").alias("_size"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        *groups, "_bucket",
        (F.sum("_size").over(by_group.orderBy("_bucket")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(by_group).alias("_n"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in order])
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    # one row per (group, bucket): Spark broadcasts it when its size allows, and shuffles
    # it otherwise, since with many groups it grows with the data
    joined = numbered.join(offsets, [*groups, "_bucket"])
    return joined.withColumn("_pos", F.col("_offset") + F.col("_rn") - 1).drop("_bucket", "_rn", "_offset")


#: How two parts of a running value are put together; a part without rows is NULL.
_COMBINED = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def running(df: DataFrame, groups: Sequence[str], part: str, order: str, **values: tuple[str, Column, str]) -> DataFrame:
    """Adds, for each name, the "sum", "min" or "max" of an expression over the rows of the group that lie
    strictly "before" or "after" a row in ``order``.

    ``part`` numbers consecutive pieces of the order. Each piece is one window, so that a large group
    is spread over tasks; what lies outside a piece comes from a table with one row for each.
    """
    groups = list(groups)

    def frame(keys: list[str], by: str, side: str):
        return Window.partitionBy(*keys).orderBy(by if side == "before" else F.desc(by)).rowsBetween(Window.unboundedPreceding, -1)

    totals = df.groupBy(*groups, part).agg(*[_COMBINED[how][0](value).alias(name) for name, (how, value, _) in values.items()])
    outside = totals.select(*groups, part, *[
        _COMBINED[how][0](name).over(frame(groups, part, side)).alias(f"_outside_{name}") for name, (how, _, side) in values.items()
    ])
    found = {
        name: _COMBINED[how][1](_COMBINED[how][0](value).over(frame([*groups, part], order, side)), F.col(f"_outside_{name}"))
        for name, (how, value, side) in values.items()
    }
    return df.join(outside, [*groups, part]).withColumns(found).drop(*[f"_outside_{name}" for name in values])


def equal_count_bins(positioned: DataFrame, n_bins: int) -> Column:
    """Bin 1..n_bins from ``_pos``/``_n``: the first N mod n bins hold one extra row."""
    n, pos = F.col("_n"), F.col("_pos")
    q = F.floor(n / n_bins)
    r = n - q * n_bins
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(r + F.floor((pos - big) / q) + 1).cast("int")


def quantile_bins(df: DataFrame, value: str, key: str, n_bins: int = 7) -> DataFrame:
    """Equal-count bins of ``value`` ordered by (value, key); NULL values are left out."""
    rows = df.filter(F.col(value).isNotNull()).select(key, value)
    positioned = exact_positions(rows, [value, key])
    return positioned.select(key, F.col(value).alias("value"), equal_count_bins(positioned, n_bins).alias("bin"))


def quantile_bins_of(df: DataFrame, values: Sequence[str], key: str, n_bins: int = 7) -> DataFrame:
    """(key, <value>_bin, ...): the bins of ``quantile_bins`` for several values at once. All values are
    stacked and ordered in one shuffle. A NULL value has no bin; keys without any value are left out."""
    stacked = df.select(key, F.inline(F.array(*[F.struct(F.lit(v).alias("_of"), F.col(v).cast("double").alias("_value")) for v in values])))
    positioned = exact_positions(stacked.where(F.col("_value").isNotNull()), ["_value", key], ["_of"])
    binned = positioned.withColumn("_bin", equal_count_bins(positioned, n_bins))
    return binned.groupBy(key).agg(*[F.max(F.when(F.col("_of") == v, F.col("_bin"))).alias(f"{v}_bin") for v in values])


def interpolated_quantiles(df: DataFrame, value: str, key: str, probs: Sequence[float | Fraction]) -> list[float | None]:
    """Quantiles by linear interpolation between order statistics at position (N-1)p.

    A fraction gives the exact position, where a rounded p could fall just below a tied value.

    Only the two order statistics around each position reach the driver.
    """
    rows = df.filter(F.col(value).isNotNull()).select(key, value)
    positioned = exact_positions(rows, [value, key])
    n = positioned.select("_n").limit(1).collect()
    if not n:
        return [None for _ in probs]
    n = n[0][0]
    wanted = set()
    spots = []
    for p in probs:
        x = (n - 1) * p
        lo = int(x)
        hi = min(lo + 1, n - 1)
        wanted.update((lo, hi))
        spots.append((x, lo, hi))
    picked = dict(positioned.filter(F.col("_pos").isin(sorted(wanted))).select("_pos", value).collect())
    return [picked[lo] + float(x - lo) * (picked[hi] - picked[lo]) for x, lo, hi in spots]
