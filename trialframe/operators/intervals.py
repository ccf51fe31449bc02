"""Range joins without all-pairs products.

Points and intervals meet on a person key plus a coarse time bin, so the candidate pairs
per key are limited to intervals overlapping the point's bin instead of every interval
of the person. Each interval is repeated once per bin it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _bin(date_col, bin_days: int):
    return F.floor(F.unix_date(date_col) / bin_days).cast("long")


def point_in_interval(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
    bin_days: int = 32,
) -> DataFrame:
    """Pairs (point row, interval row) with ``start <= point <= end`` on equal ``key``.

    Both inputs keep their other columns; intervals must not share column names with
    points apart from ``key``.
    """
    binned_points = points.withColumn("_bin", _bin(F.col(point), bin_days))
    bins = F.sequence(_bin(F.col(start), bin_days), _bin(F.col(end), bin_days))
    binned_intervals = intervals.filter(F.col(start) <= F.col(end)).withColumn("_bin", F.explode(bins))
    joined = binned_points.join(binned_intervals, [key, "_bin"])
    return joined.filter((F.col(start) <= F.col(point)) & (F.col(point) <= F.col(end))).drop("_bin")
