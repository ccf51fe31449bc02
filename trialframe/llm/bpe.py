"""Byte-pair encoding of whole texts with a public vocabulary file, and decoding.

Each short word is one contiguous array of parts with the merge rank of every neighbouring
pair beside it. The smallest rank is merged by deleting the boundary between its parts, and
only the two ranks next to it are looked up again. Words of similar length are laid out as
the rows of one matrix, so that numpy runs each step for thousands of words at once. Words
longer than ``SHORT_WORD`` symbols, where repeated scans would be quadratic, are merged from
a heap; the result is the same. A bounded cache answers words that a Python worker has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import free_name
from trialframe.session import ship_package

#: Symbols up to which a word is merged by scanning its rank array.
SHORT_WORD = 96
#: Words merged side by side in one matrix.
MATRIX_ROWS = 4096
#: Stretches of text kept per Python worker; a full cache is emptied and filled again.
CACHE_ENTRIES = 100_000
#: Texts encoded and answered together, so that their unseen words share matrices.
BATCH_ROWS = 256
#: Characters that Python counts as white space and the vocabulary's splitter does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
UNRANKED = 1 << 60


def byte_symbols() -> list[str]:
    """One printable character for each byte value, as byte-level vocabularies write them:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of a word-end BPE vocabulary file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words: str = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        end, symbols = model["end_of_word_suffix"], byte_symbols()
        self.inner = np.array([self.ids[s] for s in symbols])
        self.last = np.array([self.ids[s + end] for s in symbols])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([self.ids[a + b] for a, b in merges])

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids; UNRANKED for pairs that never merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], UNRANKED)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word's parts, as little-endian unsigned 32-bit integers."""
        out = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and len(words[order[-1]]) > SHORT_WORD:
            i = order.pop()
            out[i] = self._merge_long(words[i])
        for start in range(0, len(order), MATRIX_ROWS):
            rows = order[start:start + MATRIX_ROWS]
            for i, ids in self._merge_rows(np.array(rows), [words[i] for i in rows]):
                out[i] = ids
        return out

    def _merge_rows(self, names: np.ndarray, words: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Merges short words side by side; parts beyond a word's end are -1."""
        sizes = np.array([len(w) for w in words])
        width = max(int(sizes.max()), 2)
        filled = np.arange(width) < sizes[:, None]
        raw = np.zeros(filled.shape, np.uint8)
        raw[filled] = np.frombuffer(b"".join(words), np.uint8)
        parts = np.where(filled, self.inner[raw], -1)
        row = np.arange(len(words))
        parts[row, sizes - 1] = self.last[raw[row, sizes - 1]]
        beside = self.ranks(parts[:, :-1], parts[:, 1:])
        while len(names):
            at = beside.argmin(1)
            least = beside[np.arange(len(names)), at]
            done = least == UNRANKED
            if done.any():
                ended, kept = parts[done], parts[done] >= 0
                ids, ends = ended[kept].astype("<u4").tobytes(), kept.sum(1).cumsum() * 4
                yield from ((n, ids[a:b]) for n, a, b in zip(names[done], [0, *ends[:-1]], ends))
                names, parts, beside, at, least = (x[~done] for x in (names, parts, beside, at, least))
                if not len(names):
                    return
            row = np.arange(len(names))
            parts[row, at] = self.merged[least]
            kept = np.ones(parts.shape, bool)
            kept[row, at + 1] = False
            parts = np.pad(parts[kept].reshape(len(names), -1), ((0, 0), (0, 1)), constant_values=-1)
            beside = np.pad(beside[kept[:, 1:]].reshape(len(names), -1), ((0, 0), (0, 1)), constant_values=UNRANKED)
            beside[row, at] = self.ranks(parts[row, at], parts[row, at + 1])
            before = np.maximum(at - 1, 0)
            beside[row, before] = self.ranks(parts[row, before], parts[row, before + 1])

    def _merge_long(self, word: bytes) -> bytes:
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        ranks = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, a, b) for i, (r, a, b) in enumerate(zip(ranks, parts, parts[1:])) if r < UNRANKED]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue  # one of the two was merged meanwhile
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := int(self.ranks(np.int64(parts[a]), np.int64(parts[b])))) < UNRANKED:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()


class Codec:
    """Encodes and decodes lists of texts; made once per Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.words)
        self.specials = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")
        self.tokens = {i: t for t, i in (vocabulary.ids | vocabulary.special).items()}
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Adds stretches of text that hold neither white space nor special tokens."""
        lowered = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower().split("\n")
        split = [self.words.findall(p) for p in lowered]
        new = list({w for words in split for w in words})
        ids = dict(zip(new, self.vocabulary.merge([w.encode() for w in new])))
        for piece, words in zip(pieces, split):
            self.known[piece] = ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words])

    def _pieces(self, text: str) -> list[str]:
        """No token spans white space, so each stretch between white space stands alone."""
        pieces = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        if not self.specials.search(text):
            return pieces
        cut = re.compile(f"({self.specials.pattern})")
        return [part for piece in pieces for part in cut.split(piece) if part]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._pieces(t) for t in texts]
        if len(self.known) >= CACHE_ENTRIES:
            self.known = {}
        if not self.known:
            self.known = {t: np.uint32(i).tobytes() for t, i in self.vocabulary.special.items()}
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The tokens as written in the vocabulary, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Adds ``token_ids`` (binary: little-endian unsigned 32-bit ids), ``n_tokens`` and
    ``decoded`` to documents.

    ``vocabulary_path`` is read on the driver only and defaults to ``word_bpe_49k.json`` in
    the folder that TOKENIZER_DIR names. A NULL text counts as empty and has no tokens.
    Columns of the same three names are replaced; all other columns are kept.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(Vocabulary.read(path))

    def tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for array in texts:
            for start in range(0, len(array), BATCH_ROWS):
                ids = codec.encode([t or "" for t in array.slice(start, BATCH_ROWS).to_pylist()])
                decoded = pa.array(map(codec.decode, ids), pa.string())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

    coded = F.arrow_udf(tokens, "struct<ids: binary, decoded: string>")(F.col("text"))
    both = free_name(docs, "tokens")
    return docs.withColumn(both, coded).withColumns({
        "token_ids": F.col(f"{both}.ids"),
        "n_tokens": (F.octet_length(f"{both}.ids") / 4).cast("long"),
        "decoded": F.col(f"{both}.decoded"),
    }).drop(both)
