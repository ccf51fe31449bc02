"""Document fingerprints that keep every shingle hash below a fixed fraction of the range.

The sketch of a text grows with it, and the sketch of two joined texts is the union of
theirs. So the share of a short text that a much longer one contains can be estimated, which
sketches of fixed size cannot do. The smallest hash is always kept, so that no text with
words has an empty sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.session import ship_package

SHINGLE = 5
#: One of so many shingle hashes is kept.
SCALE = 8
#: Odd factors that mix the hashes of neighbouring words.
MIX = np.uint64(0x9E3779B97F4A7C15)


class Sketcher:
    """Sketches texts, with a bounded cache of word hashes per Python worker."""

    def __init__(self, shingle: int = SHINGLE, scale: int = SCALE):
        self.shingle, self.limit, self.words = shingle, np.uint64((1 << 64) // scale), {}

    def sketch(self, text: str) -> np.ndarray:
        """Sorted distinct kept hashes; a text with fewer words than a shingle has one shingle."""
        words, known = text.lower().split(), self.words
        if not words:
            return np.empty(0, np.uint64)
        if len(known) > 400_000:
            known.clear()
        for w in set(words).difference(known):
            known[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.shingle, len(words))
        mixed = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i:len(words) - width + 1 + i]) * MIX
            mixed ^= mixed >> np.uint64(29)
        kept = mixed[mixed < self.limit]
        return np.unique(kept) if len(kept) else mixed.min(keepdims=True)


def to_text(sketch: np.ndarray) -> str:
    """Sixteen hexadecimal digits for each kept hash."""
    return sketch.astype(">u8").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other contains. Two texts
    without words are alike (1), and one without words is unlike any other (0)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def with_sketches(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Adds fingerprints of text columns, given as {new column: text column}; a NULL text counts
    as empty. A text that also stands in the row before is sketched only once."""
    ship_package(docs.sparkSession)
    names = list(columns)

    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sketcher, known = Sketcher(), {}
        for batch in batches:
            found: list[list[str]] = [[] for _ in names]
            for row in batch:
                texts = [t or "" for t in row.as_py().values()]
                known = {t: known[t] if t in known else to_text(sketcher.sketch(t)) for t in texts}
                for column, t in zip(found, texts):
                    column.append(known[t])
            yield pa.StructArray.from_arrays([pa.array(column, pa.string()) for column in found], names)

    fields = ", ".join(f"`{name}`: string" for name in names)
    texts = F.struct(*[F.col(text).alias(name) for name, text in columns.items()])
    sketched = docs.withColumn("_sketches", F.arrow_udf(sketches, f"struct<{fields}>")(texts))
    return sketched.withColumns({name: F.col("_sketches")[name] for name in names}).drop("_sketches")


def with_containment(rows: DataFrame, left: str, right: str, column: str) -> DataFrame:
    """Adds the estimated containment between two fingerprint columns."""
    ship_package(rows.sparkSession)

    def compare(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in columns:
            yield pa.array([containment(from_text(x), from_text(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return rows.withColumn(column, F.arrow_udf(compare, "double")(F.col(left), F.col(right)))


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the document with the next smaller ``doc_id``; the
    smallest is followed by the largest. Derive further columns after this step: what is
    added before it is shuffled, and Python functions between shuffle and window cause a second one.

    Documents are dealt into id ranges of about equal count. The first document below each
    range is copied into it, so that every range finds all its neighbours by itself; the
    range bounds and these ids, one per partition, are all that reaches the driver.
    """
    n = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    cuts = sorted(set(ids.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 10 * n)).first()[0] or []))
    span = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    largest = sorted(tuple(r) for r in ids.groupBy(span.alias("span")).agg(F.max("doc_id")).collect())
    copies = {last: above[0] for (_, last), above in zip(largest, largest[1:])}
    if largest:
        top = largest[-1][1]
        copies[top] = largest[0][0]
    into = F.lit(None).cast("int")
    if copies:
        into = F.create_map(*[F.lit(x) for pair in copies.items() for x in pair])[F.col("doc_id")]
    places = F.filter(F.array(F.struct(span.alias("span"), F.lit(False).alias("copy")), F.struct(into.alias("span"), F.lit(True).alias("copy"))),
                      lambda p: p["span"].isNotNull())
    dealt = docs.withColumn("_place", F.explode(places)).withColumns({"_span": F.col("_place.span"), "_copy": F.col("_place.copy")})
    dealt = dealt.drop("_place").repartition(n // 2, "_span")
    order = Window.partitionBy("_span").orderBy("_copy", F.desc("doc_id"))
    followed = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return followed.where("not _copy").drop("_span", "_copy")
