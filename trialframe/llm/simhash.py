"""SimHash near-duplicates, compared per anchor of a covering code.

A 64-bit fingerprint takes each bit by majority over the hashes of its word shingles. Two
fingerprints link when at most four bits differ. To find all such pairs without comparing
everything, the 64 bits are cut into six blocks, and six choices of three blocks are taken
so that any four differing bits leave at most one of them inside some choice. On the 31
bits of a choice, the Hamming code's words are the anchors: every value lies within one bit
of one anchor (its home), so a value that differs by one more bit lies within two. Each
fingerprint therefore visits all anchors within two bits (1 or 16) and meets there every
partner whose home the anchor is. Each meeting is checked on all 64 bits.

Copies share a fingerprint and are compared once, through one row per distinct fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.components import components
from trialframe.llm.workspace import settled
from trialframe.session import ship_package

MAX_BITS = 4
#: Offset and width of the six blocks.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
#: For any way to spread four differing bits over the blocks, one of these holds at most one.
CHOICES = ((0, 1, 2), (0, 1, 3), (0, 4, 5), (1, 4, 5), (2, 3, 4), (2, 3, 5))
#: Length of the Hamming code whose words are the anchors.
CODE_BITS = 31


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all word shingles, repeats
    included. Only A-Z are lower-cased and only ASCII white space separates words. A text
    with fewer words than ``shingle`` has one shingle, one without words fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    each = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ each for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, column: str = "simhash") -> DataFrame:
    """Adds the fingerprint as a signed 64-bit ``column``; a NULL text has fingerprint 0."""
    ship_package(docs.sparkSession)

    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in array), np.uint64, len(array))
            yield pa.array(found.view(np.int64))

    return docs.withColumn(column, F.arrow_udf(prints, "long")(F.col("text")))


def _choice_bits(value: Column, blocks: tuple[int, ...]) -> Column:
    """The first 31 bits of the chosen blocks, side by side."""
    packed, at = F.lit(0).cast("long"), 0
    for offset, width in (BLOCKS[b] for b in blocks):
        bits = F.shiftrightunsigned(value, offset).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        packed, at = packed.bitwiseOR(F.shiftleft(bits, at)), at + width
    return packed.bitwiseAND(F.lit((1 << CODE_BITS) - 1).cast("long"))


def _syndrome(value: Column) -> Column:
    """0 for a code word, else the 1-based place of the bit that leads to the nearest one."""
    total = F.lit(0)
    for k in range(5):
        places = sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)
        odd = F.bit_count(value.bitwiseAND(F.lit(places).cast("long"))) % 2
        total = total + odd * (1 << k)
    return total


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``simhash`` values at most ``max_bits`` (up to 4) apart."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    choices = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), _choice_bits(F.col("simhash"), c).alias("bits"))
        for i, c in enumerate(CHOICES)
    ]))
    placed = prints.select("simhash", choices.alias("at")).select(
        "simhash", "at.choice", "at.bits", _syndrome(F.col("at.bits")).alias("off")
    )

    def flip(place: Column) -> Column:
        return F.when(place > 0, F.expr("1L") * F.pow(F.lit(2), place - 1).cast("long")).otherwise(F.lit(0).cast("long"))

    home = F.col("bits").bitwiseXOR(flip(F.col("off")))
    homes = placed.select("choice", home.alias("anchor"), F.col("simhash").alias("a"))
    second = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(CODE_BITS)), lambda i: i < i.bitwiseXOR(F.col("off"))),
        lambda i: F.col("bits").bitwiseXOR(flip(i)).bitwiseXOR(flip(i.bitwiseXOR(F.col("off")))),
    )
    visitors = placed.select(
        "choice", F.explode(F.concat(F.array(home), second)).alias("anchor"), F.col("simhash").alias("b")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return homes.join(visitors, ["choice", "anchor"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``, the smallest
    ``doc_id`` that can be reached over links, the document itself included.

    Documents without words share fingerprint 0 and so form one group. Rows that repeat a
    ``doc_id`` are kept; an empty table gives no rows.
    """
    prints = settled(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash"), "simhash")
    kinds = settled(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "simhash-kinds")
    links = linked_fingerprints(kinds, max_bits)
    named = (
        links.join(kinds.withColumnRenamed("simhash", "a").withColumnRenamed("first_id", "left"), "a")
        .join(kinds.withColumnRenamed("simhash", "b").withColumnRenamed("first_id", "right"), "b")
        .select("left", "right")
    )
    groups = components(named)
    labels = settled(
        kinds.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("simhash", F.coalesce("component", "first_id").alias("component_id")),
        "simhash-groups",
    )
    return prints.join(labels, "simhash")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group, that with the smallest ``doc_id``. Of rows
    that are equal in all columns one stays."""
    groups = near_duplicate_groups(docs, shingle, max_bits).groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("spare"), F.count("*").alias("n")
    )
    special = settled(groups.where("spare or n > 1"), "simhash-spare")
    once = docs.join(special.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(special.where("not spare").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(repeated.dropDuplicates())
