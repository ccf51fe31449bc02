"""Removes passages that repeat across a corpus, and keeps their first occurrence.

A unit is a line of ``UNIT`` words, whatever the line breaks and punctuation of the text. Units are
normalised (case and white space) and hashed. Of the units that begin within any ``STEP`` words in
a row only the one with the smallest hash counts, so that equal passages yield equal units wherever
they stand, and every repeat of ``MIN_WORDS`` holds at least one.

Units are grouped over the whole corpus, and the occurrence that comes first by document and place
stays. The words around a repeated unit are compared with those around the occurrence that is kept,
to find where the passage begins and ends. It goes if it has ``MIN_WORDS`` or more; shorter repeats,
such as licence notes or headings, stay in place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import free_name, settled
from trialframe.session import ship_package

MIN_WORDS = 50
STEP = 17
UNIT = MIN_WORDS - STEP + 1
#: Letters written without spaces between words, each of which counts as a word: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{UNSPACED}]")
_WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
#: An odd factor, and the one that undoes it modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
UNFACTOR = pow(FACTOR, -1, 1 << 64)
#: Words hashed together; a longer text is hashed alone.
BATCH_WORDS = 200_000


def words_of(text: str) -> list[str]:
    """The words in small letters."""
    return text.lower().split() if text.isascii() or not _UNSPACED.search(text) else [w.lower() for w in _WORD.findall(text)]


def _powers(factor: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, factor, np.uint64)])


def word_hashes(words: list[str]) -> np.ndarray:
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def unit_hashes(hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the unit that begins at each word, from the words' own; none for the last UNIT - 1 words."""
    if len(hashes) < UNIT:
        return hashes[:0]
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(FACTOR, len(hashes))[:-1])]
    found = (sums[UNIT:] - sums[:-UNIT]) * _powers(UNFACTOR, len(hashes) - UNIT)
    # mixed, so that the smallest hashes lie anywhere
    found = (found ^ (found >> np.uint64(32))) * np.uint64(FACTOR)
    return found ^ (found >> np.uint64(29))


def chosen_units(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(first words, hashes) of the units of each text that count."""
    split = [words_of(t) for t in texts]
    hashes = unit_hashes(word_hashes([w for words in split for w in words]))
    found, start = [], 0
    for words in split:
        own = hashes[start:start + max(len(words) - UNIT + 1, 0)]
        start += len(words)
        if len(own) > STEP:
            rows = np.lib.stride_tricks.sliding_window_view(own, STEP)
            places = np.unique(rows.argmin(1) + np.arange(len(rows)))
        else:
            places = np.array([own.argmin()] if len(own) else [], np.int64)
        found.append((places, own[places]))
    return found


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Neighbouring texts with about BATCH_WORDS words, judged by their length."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > 6 * BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def surroundings(text: str, units: list[int]) -> list[dict]:
    """Hashes, of two bytes each, of the up to STEP - 1 words before and after each unit."""
    hashes = word_hashes(words_of(text)).astype(np.uint16)
    ends = {u: (hashes[max(u - STEP + 1, 0):u], hashes[u + UNIT:u + UNIT + STEP - 1]) for u in units}
    return [{"word": u, "before": before.tobytes(), "after": after.tobytes()} for u, (before, after) in ends.items()]


def repeated_units(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word, hash, kept_doc_id, kept_word, before, after): units that occur again, by number of their
    first word, with the occurrence that is kept and its surroundings. NULL and short texts have none."""
    ship_package(docs.sparkSession)

    def units(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            found = [u for batch in _batches([t or "" for t in array.to_pylist()]) for u in chosen_units(batch)]
            offsets = np.cumsum([0, *(len(places) for places, _ in found)]).astype(np.int32)
            places, hashes = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
            fields = [pa.array(places.astype(np.int32)), pa.array(hashes.view(np.int64))]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["word", "hash"]))

    def around(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("word", pa.int32()), ("before", pa.binary()), ("after", pa.binary())]))
        for texts, kept in columns:
            yield pa.array([surroundings(t or "", k) for t, k in zip(texts.to_pylist(), kept.to_pylist())], kind)

    found = F.arrow_udf(units, "array<struct<word: int, hash: long>>")(F.col("text"))
    every = settled(docs.select("doc_id", F.explode(found).alias("u")).select("doc_id", "u.*"), "units")
    first = every.groupBy("hash").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = settled(first.select("hash", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.word").alias("kept_word")), "repeated-units")
    kept = first.groupBy(F.col("kept_doc_id").alias("doc_id")).agg(F.collect_set("kept_word").alias("kept"))
    found = F.arrow_udf(around, "array<struct<word: int, before: binary, after: binary>>")(F.col("text"), F.col("kept"))
    ends = docs.select("doc_id", "text").join(kept, "doc_id").select(F.col("doc_id").alias("kept_doc_id"), F.explode(found).alias("u"))
    ends = ends.groupBy("kept_doc_id", F.col("u.word").alias("kept_word")).agg(F.first("u.before").alias("before"), F.first("u.after").alias("after"))
    first = settled(first.join(ends, ["kept_doc_id", "kept_word"]), "kept-units")
    # what overlaps the kept occurrence is part of it
    return every.join(first, "hash").where((F.col("doc_id") != F.col("kept_doc_id")) | (F.col("word") >= F.col("kept_word") + MIN_WORDS))


def _alike(own: np.ndarray, kept: np.ndarray) -> int:
    """Number of equal words from the start of both on."""
    n = min(len(own), len(kept))
    other = np.flatnonzero(own[:n] != kept[:n])
    return int(other[0]) if len(other) else n


def passages(text: str, repeats: list[dict]) -> list[tuple[int, int, int]]:
    """(first word, word after the last, kept_doc_id) of each passage to remove, in order.

    A unit with another hash belongs to another text with the same id, and is passed over."""
    hashes = word_hashes(words_of(text))
    units, short = unit_hashes(hashes).view(np.int64), hashes.astype(np.uint16)
    # units that continue one another in the kept document as well, by the distance between both places
    chains: dict[tuple[int, int], list[dict]] = {}
    ended = []
    for r in sorted(repeats, key=lambda r: r["word"]):
        if r["word"] >= len(units) or units[r["word"]] != r["hash"]:
            continue
        chain = chains.setdefault((r["kept_doc_id"], r["kept_word"] - r["word"]), [r, r])
        if r["word"] > chain[1]["word"] + UNIT:
            ended.append(tuple(chain))
            chain[0] = r
        chain[1] = r
    spans = []
    for first, last in [*ended, *chains.values()]:
        start, end = first["word"], last["word"] + UNIT
        start -= _alike(short[max(start - STEP, 0):start][::-1], np.frombuffer(first["before"], np.uint16)[::-1])
        end += _alike(short[end:end + STEP], np.frombuffer(last["after"], np.uint16))
        spans.append((start, end, first["kept_doc_id"]))
    found: list[list[int]] = []
    for start, end, kept_doc_id in sorted(spans):
        # the same passage goes on, if need be in another document; chance alone makes no such overlap
        if found and found[-1][1] - start >= STEP:
            found[-1][1] = max(found[-1][1], end)
        else:
            found.append([start, end, kept_doc_id])
    long = [f for f in found if f[1] - f[0] >= MIN_WORDS]
    # neighbouring passages may share a few words
    return [(max(start, before[1]), end, kept) for before, (start, end, kept) in zip([(0, 0), *long], long) if end > before[1]]


def cut(text: str, repeats: list[dict]) -> tuple[str, list[dict]]:
    """``text`` without its repeated passages, and (start, end, kept_doc_id) of each of those."""
    found = passages(text, repeats)
    places = [w.span() for w in _WORD.finditer(text)] if found else []
    kept, removed, at = [], [], 0
    for first, after, kept_doc_id in found:
        start, end = places[first][0], places[after - 1][1]
        kept.append(text[at:start])
        removed.append({"start": start, "end": end, "kept_doc_id": kept_doc_id})
        # the white space after it goes too, but a line that keeps its beginning keeps its end
        begun = next((part[-1] for part in reversed(kept) if part), "\n") != "\n"
        at = end + (text[end:end + 1].isspace() and not (begun and text[end] == "\n"))
    return "".join([*kept, text[at:]]), removed


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All documents; ``text`` lacks the repeated passages, and ``removed`` lists them in order as
    (start, end, kept_doc_id), with offsets in the original text. Unchanged documents have an empty list.

    Rows that share a ``doc_id`` count as one document: what they have in common stays in each.
    Very long texts are read in full, each in one task. A column named ``removed`` is replaced.
    """
    units, result = (free_name(docs, name) for name in ("units", "result"))
    repeats = repeated_units(docs).groupBy("doc_id").agg(
        F.collect_list(F.struct("word", "hash", "kept_doc_id", "kept_word", "before", "after")).alias(units))
    kind = pa.struct([
        ("text", pa.string()),
        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kept_doc_id", pa.int64())]))),
    ])

    def cleaned(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in columns:
            pairs = zip(texts.to_pylist(), found.to_pylist())
            yield pa.array([dict(zip(("text", "removed"), cut(t, r) if r and t else (t, []))) for t, r in pairs], kind)

    spans = "array<struct<start: long, end: long, kept_doc_id: long>>"
    joined = docs.drop("removed").join(repeats, "doc_id", "left")
    # a filter on the result must not run the function a second time
    clean = F.arrow_udf(cleaned, f"struct<text: string, removed: {spans}>").asNondeterministic()
    joined = joined.withColumn(result, clean(F.col("text"), F.col(units)))
    return joined.withColumns({"text": F.col(f"{result}.text"), "removed": F.col(f"{result}.removed")}).drop(result, units)
