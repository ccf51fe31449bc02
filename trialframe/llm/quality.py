"""Text quality from a factorisation machine over hashed words and structure statistics.

Every distinct word is hashed into a bucket, and each statistic of the text (its length,
letters, marks, repeats) falls into one of sixteen ranges with an entry of its own. The score
sums a weight per entry and the inner products of the entries' factors over all pairs. By the
identity sum(<vi, vj>) = (|sum vi|^2 - sum |vi|^2) / 2 this takes time linear in the entries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import ship_package

BUCKETS = 1 << 13
FACTORS = 8
RANGES = 16
#: Labelled rows that are learnt from, at most.
MAX_TRAINING_ROWS = 6000
EPOCHS = 6
#: Texts scored together.
BATCH_ROWS = 256


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Length, mix of characters and repetition of a text."""
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, n = max(int(octets.sum()), 1), max(len(words), 1)
    upper, lower, digits = int(octets[65:91].sum()), int(octets[97:123].sum()), int(octets[48:58].sum())
    marks = int(octets[33:127].sum()) - upper - lower - digits
    again = sum(map(str.__eq__, words, words[1:]))
    return [
        float(len(text)), len(words) / size, upper / size, digits / size, marks / size, int(octets[10]) / n,
        int(octets[124]) / n, distinct / n, again / n, max(map(len, words), default=0),
    ]


class Instances:
    """Turns texts into word buckets and statistics, with a bounded cache of word hashes."""

    def __init__(self):
        self.buckets: dict[str, int] = {}

    def of(self, text: str) -> tuple[np.ndarray, list[float]]:
        words = text.lower().split()
        distinct, known = set(words), self.buckets
        if len(known) > 400_000:
            known.clear()
        for w in distinct.difference(known):
            known[w] = zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS
        return np.fromiter(map(known.__getitem__, distinct), np.int32, len(distinct)), statistics(text, words, len(distinct))


class FactorisationMachine:
    """Weights and factors for word buckets, followed by those for the statistics' ranges."""

    def __init__(self, edges: np.ndarray, seed: int = 11):
        size = BUCKETS + len(edges) * RANGES
        self.edges, self.bias = edges, 0.0
        self.weights = np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (size, FACTORS)).astype(np.float32)

    def entries(self, instances: list[tuple[np.ndarray, list[float]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry ids and values of all instances in a row, and where each instance begins."""
        ids, values, starts, at = [], [], [], 0
        for buckets, stats in instances:
            own = [BUCKETS + i * RANGES + int(np.searchsorted(e, s)) for i, (e, s) in enumerate(zip(self.edges, stats))]
            ids += buckets, np.array(own, np.int32)
            values += np.full(len(buckets), 1 / np.sqrt(max(len(buckets), 1)), np.float32), np.ones(len(own), np.float32)
            starts.append(at)
            at += len(buckets) + len(own)
        return np.concatenate(ids), np.concatenate(values), np.array(starts)

    def score(self, instances: list[tuple[np.ndarray, list[float]]]) -> np.ndarray:
        """Probability of label 1 for each instance."""
        return self._forward(*self.entries(instances))[0]

    def _forward(self, ids, values, starts):
        scaled = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2).sum(1) - np.add.reduceat((scaled**2).sum(1), starts)
        margin = self.bias + np.add.reduceat(self.weights[ids] * values, starts) + pairs / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30))), sums, scaled

    def fit(self, instances: list, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, seed: int = 5) -> None:
        """Logistic loss, by AdaGrad steps over small batches."""
        order, rng = np.arange(len(labels)), np.random.default_rng(seed)
        seen_w, seen_v = np.full(len(self.weights), 1e-6, np.float32), np.full(self.factors.shape, 1e-4, np.float32)
        for _ in range(epochs):
            rng.shuffle(order)
            for batch in np.array_split(order, max(1, len(order) // 64)):
                ids, values, starts = self.entries([instances[i] for i in batch])
                score, sums, scaled = self._forward(ids, values, starts)
                row = np.repeat(np.arange(len(batch)), np.diff([*starts, len(ids)]))
                step = ((score - labels[batch])[row] * values).astype(np.float32)
                used, place = np.unique(ids, return_inverse=True)
                grad_w = np.bincount(place, step, len(used)) / len(batch)
                each = step[:, None] * (sums[row] - scaled)
                grad_v = np.stack([np.bincount(place, each[:, k], len(used)) for k in range(FACTORS)], 1) / len(batch)
                seen_w[used] += grad_w**2
                seen_v[used] += grad_v**2
                self.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
                self.factors[used] -= rate / 4 * grad_v / np.sqrt(seen_v[used])
                self.bias -= rate * float((score - labels[batch]).mean())


def train_quality_model(training: DataFrame) -> FactorisationMachine:
    """Fits rows (text, label) of bounded number on the driver.

    Without rows of both labels every text scores the share of label 1, or 0.5 without rows.
    """
    ship_package(training.sparkSession)

    def parts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make = Instances()
        for array in texts:
            made = [make.of(t or "") for t in array.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([b for b, _ in made], pa.list_(pa.int32())), pa.array([s for _, s in made], pa.list_(pa.float64()))],
                ["buckets", "statistics"],
            )

    made = F.arrow_udf(parts, "struct<buckets: array<int>, statistics: array<double>>")(F.col("text"))
    rows = training.select("doc_id", "label", made.alias("x")).toArrow().sort_by("doc_id").to_pylist()
    instances = [(np.array(r["x"]["buckets"], np.int32), r["x"]["statistics"]) for r in rows]
    labels = np.array([r["label"] for r in rows], float)
    stats = np.array([s for _, s in instances]).reshape(len(rows), -1) if rows else np.zeros((1, len(statistics("", [], 0))))
    model = FactorisationMachine(np.quantile(stats, np.arange(1, RANGES) / RANGES, axis=0).T)
    if 0 < labels.sum() < len(labels):
        model.fit(instances, labels)
    else:
        model.factors[:] = 0
        model.bias = 0.0 if not len(labels) else 30.0 * (1 if labels[0] else -1)
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """Adds the probability that a text is of good quality; a NULL text counts as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        make = Instances()
        for array in texts:
            out = [np.empty(0)]
            for start in range(0, len(array), BATCH_ROWS):
                out.append(shared.value.score([make.of(t or "") for t in array.slice(start, BATCH_ROWS).to_pylist()]))
            yield pa.array(np.concatenate(out).astype(float))

    return docs.withColumn(column, F.arrow_udf(scores, "double")(F.col("text")))
