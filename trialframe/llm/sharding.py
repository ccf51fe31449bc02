"""Shards cut from a Hilbert curve over document metadata, for pruning files by any of it.

Language, source and length are each quantised into 16 ranges of about equal weight. The
Hilbert curve through the resulting cube visits neighbouring cells one after the other, so a
run of the curve spans few values in every dimension. Documents are sorted by their place on
the curve and cut into runs of equal row counts; each run is a shard, and its files carry
narrow minimum and maximum values in all three columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import free_name, settled
from trialframe.operators.ranking import exact_positions, running

#: Bits per dimension of the curve; three dimensions give 4,096 cells.
CURVE_BITS = 4


def hilbert_cells(bits: int = CURVE_BITS) -> list[tuple[int, int, int, int]]:
    """(x, y, z, place) for every cell of the cube, in curve order.

    The bits of ``place`` are dealt to the three axes in turn and Gray-decoded; then, from
    the finest level up, each half-cube's turn or mirroring is undone.
    """
    cells = []
    for place in range(1 << 3 * bits):
        axis = [sum((place >> 3 * level + 2 - i & 1) << level for level in range(bits)) for i in range(3)]
        axis = [axis[0] ^ axis[2] >> 1, axis[1] ^ axis[0], axis[2] ^ axis[1]]
        for level in range(1, bits):
            low = (1 << level) - 1
            for i in (2, 1, 0):
                if axis[i] >> level & 1:
                    axis[0] ^= low
                else:
                    swap = (axis[0] ^ axis[i]) & low
                    axis[0], axis[i] = axis[0] ^ swap, axis[i] ^ swap
        cells.append((*axis, place))
    return cells


def text_levels(rows: DataFrame, names: list[str], n: int) -> dict[str, Column]:
    """Level of each text column, from 0 to 2 ** CURVE_BITS - 1, by the share of the ``n`` rows whose values are
    smaller. Equal values have one level, whatever they begin with.

    The distinct values are counted and put in order by Spark; the driver gets one value for each level.
    """
    steps = 1 << CURVE_BITS
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in names]))
    counts = rows.select(values).groupBy("name", "value").agg(F.count("*").alias("rows"))
    ordered = settled(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()), "metadata-values")
    below = running(ordered, ["name"], "part", "value", below=("sum", F.col("rows"), "before"))
    level = F.expr(f"below * {steps} div {max(n, 1)}").alias("level")
    firsts = below.groupBy("name", level).agg(F.min("value").alias("value")).where("level > 0").collect()

    def place(name: str) -> Column:
        cuts = [min((r.value for r in firsts if r.name == name and r.level >= k), key=str.encode, default=None) for k in range(1, steps)]
        return sum(((F.col(name) >= cut).cast("int") for cut in cuts if cut is not None), F.lit(0))

    return {name: place(name) for name in names}


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``curve_place``, ``shard`` and ``slot``, its place within the shard.

    Shards are runs of the curve whose row counts differ by one at most. Within a cell, equal
    texts stand side by side. NULL metadata counts as the lowest value, and a NULL text has
    size 1 and the checksum of an empty one. Only 45 quantiles reach the driver.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.coalesce("lang", F.lit("")).alias("x"), F.coalesce("source", F.lit("")).alias("y"), F.octet_length(text).cast("double").alias("z"),
    )
    steps = 1 << CURVE_BITS
    sizes = rows.agg(F.count("*").alias("n"), F.percentile_approx("z", [i / steps for i in range(1, steps)], 1000).alias("cuts")).first()
    level = text_levels(rows, ["x", "y"], sizes.n) | {"z": sum(((F.col("z") > cut).cast("int") for cut in sizes.cuts or []), F.lit(0))}
    curve = docs.sparkSession.createDataFrame(hilbert_cells(), "x int, y int, z int, curve_place int")
    placed = rows.withColumns(level).join(F.broadcast(curve), ["x", "y", "z"]).drop("x", "y", "z")
    ranked = exact_positions(placed, ["curve_place", "text_crc32", "doc_id"])
    return ranked.withColumn("shard", F.expr(f"cast(_pos * {shards} div _n as int)")).withColumn(
        "slot", F.col("_pos") - F.expr(f"(cast(shard as long) * _n + {shards - 1}) div {shards}")
    ).drop("_pos", "_n")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Writes ``docs`` to a new folder ``path``, one subfolder per shard, in curve order. Rows
    that share their id and text go to the same shard."""
    slot, checksum = free_name(docs, "slot"), free_name(docs, "text_crc32")
    places = assign_shards(docs, shards).groupBy("doc_id", F.col("text_crc32").alias(checksum)).agg(
        F.min("shard").alias("shard"), F.min("slot").alias(slot)
    )
    placed = docs.drop("shard").withColumn(checksum, F.crc32(F.coalesce("text", F.lit("")))).join(places, ["doc_id", checksum])
    placed.repartitionByRange("shard", slot).sortWithinPartitions("shard", slot).drop(slot, checksum).write.partitionBy(
        "shard"
    ).parquet(path)
