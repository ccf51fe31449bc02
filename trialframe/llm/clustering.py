"""K-means on integer vectors whose blocks of dimensions are kept as dictionary codes.

Vectors are gathered into chunks. In a chunk, each block of neighbouring dimensions has a
dictionary of its distinct subvectors, and a vector is one code per block; nothing is rounded
away. In each round the distance of every dictionary entry to every centroid's block is computed
once, and a vector's distance is the sum of the entries that its codes name. All sums are of
whole numbers, so results do not depend on how vectors are spread over tasks.

Only centroids and their sums, k times the number of dimensions, pass through Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import settled
from trialframe.session import ship_package

BLOCK = 2
#: Vectors that share dictionaries; their codes must fit 16 bits.
CHUNK_ROWS = 16_384


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def is_complete(vector: Column, dimensions: int) -> Column:
    """True for vectors with the right number of components, none of them NULL, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (blocks x rows) and, for each block, its distinct subvectors."""
    codes, entries = [], []
    for start in range(0, vectors.shape[1], BLOCK):
        block = vectors[:, start:start + BLOCK]
        code = np.zeros(len(block), np.int64)
        for column in block.T:
            low = column.min()
            _, first, code = np.unique(code * (column.max() - low + 1) + column - low, return_index=True, return_inverse=True)
        codes.append(code.astype(np.uint16))
        entries.append(block[first])
    return np.array(codes), entries


class Chunk:
    """One encoded chunk, as kept in a row of the written table."""

    def __init__(self, row: dict):
        self.ids, sizes = row["ids"], row["sizes"]
        self.codes = np.frombuffer(row["codes"], np.uint16).reshape(len(sizes), -1)
        values = np.frombuffer(row["entries"], np.int64)
        widths = [min(BLOCK, row["dimensions"] - BLOCK * b) for b in range(len(sizes))]
        ends = np.cumsum([0, *(s * w for s, w in zip(sizes, widths))])
        self.entries = [values[a:b].reshape(-1, w) for a, b, w in zip(ends, ends[1:], widths)]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for b, (code, entries) in enumerate(zip(self.codes, self.entries)):
            part = np.zeros((len(entries), len(centroids)), np.int64)
            for column, centre in zip(entries.T, centroids[:, BLOCK * b:].T):
                part += (column[:, None] - centre) ** 2
            total += part[code]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The clusters that have vectors here, their numbers of vectors and componentwise sums."""
        order = np.argsort(cluster, kind="stable")
        names, first, counts = np.unique(cluster[order], return_index=True, return_counts=True)
        blocks = [np.add.reduceat(entries[code[order]], first) for code, entries in zip(self.codes, self.entries)]
        return names, counts, np.concatenate(blocks, 1)


def _chunks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vectors`` (id, vector) as encoded chunks, written to the shared folder."""
    limit = int((2**63 / dimensions) ** 0.5 / 2)  # distances of smaller components fit 64 bits

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            values = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
            if np.abs(values).max() >= limit:
                raise ValueError(f"components of {limit} or more are too large for exact distances")
            codes, entries = encode(values)
            return pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays([0, len(values)], table["id"].combine_chunks()),
                "dimensions": pa.array([dimensions], pa.int32()), "codes": [codes.tobytes()],
                "entries": [b"".join(e.tobytes() for e in entries)],
                "sizes": pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
            })

        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                if waiting and sum(w.num_rows for w in waiting) + part.num_rows > CHUNK_ROWS:
                    yield chunk()
                    waiting.clear()
                waiting.append(part)
        if waiting:
            yield chunk()

    ids = vectors.schema["id"].dataType.simpleString()
    fields = f"ids array<{ids}>, dimensions int, codes binary, entries binary, sizes array<int>"
    return settled(vectors.mapInArrow(packed, fields), "vector-chunks")


def cluster_vectors(
    table: DataFrame, key: str, vector: str, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Rows (``key``, cluster, distance, cluster_inertia, inertia, centroid), one for each complete vector.

    Components are turned into floor(scale * x). The first centroids are the vectors whose keys have
    the smallest SHA-256 of "seed:key". Each round assigns vectors to the nearest centroid by
    squared distance, the smaller number among equally near ones, and moves each centroid that has
    vectors to the floor of their mean; a last assignment gives the result. Vectors with another number of
    components, or with one that is NULL or not finite, are left out. Repeated rows count, and are
    returned, as often as they occur. With fewer vectors than ``clusters`` each starts a cluster.
    """
    spark = table.sparkSession
    ship_package(spark)
    kept = table.where(is_complete(F.col(vector), dimensions)).select(F.col(key).alias("id"), whole_numbers(F.col(vector), scale).alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(rank, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dimensions)
    chunks = _chunks(kept, dimensions)

    def summed(centroids: np.ndarray) -> DataFrame:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    chunk = Chunk(row)
                    names, counts, sums = chunk.sums(chunk.nearest(centroids)[0])
                    yield pa.RecordBatch.from_pydict({"cluster": names.astype(np.int32), "n": counts, "sums": sums.tolist()})

        parts = chunks.mapInArrow(partial, "cluster int, n long, sums array<long>")
        return parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))

    for _ in range(rounds):
        moved = centroids.copy()
        for row in summed(centroids).collect():
            moved[row.cluster, row.pos] = row.total // row.n
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, row in zip(batch.column("ids"), batch.to_pylist()):
                cluster, distance = Chunk(row).nearest(centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    fields = f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"
    placed = settled(chunks.mapInArrow(assigned, fields), "clustered-vectors")
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # both tables have a row for each cluster at most
    found = placed.join(F.broadcast(inertia), "cluster").join(F.broadcast(centres), "cluster")
    total = inertia.agg(F.sum("cluster_inertia")).scalar()
    return found.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid")
