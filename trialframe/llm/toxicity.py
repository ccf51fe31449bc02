"""Toxicity from boosted trees over a few dense features, with isotonic calibration.

The features are densities: terms of a seed lexicon, terms learnt from labelled texts, terms
near words that address the reader, terms written with digits or symbols in them, capitals
and punctuation. Learnt terms are whole words or word beginnings that hardly occur outside
toxic texts; they carry the features over to languages and forms that the seeds lack.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.trees import probability_sql, steps_sql
from trialframe.llm.workspace import free_name, settled
from trialframe.session import ship_package

#: Insults in English, German, French and Spanish that the learnt lexicon starts from.
SEED_TERMS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown jerk bastard "
    "bitch asshole fool imbecile retard filth vermin "
    "dumm dummkopf trottel arschloch abschaum versager widerlich wertlos "
    "imbécile connard salope débile abruti ordure minable crétin "
    "idiota imbécil estúpido estúpida basura escoria inútil asqueroso cabrón".split()
)
#: Words that address the reader, in the same languages.
ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi ton ta vous votre tú usted eres tus vosotros".split())
#: Digits and symbols that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasii")
#: Labelled rows that are learnt from, at most. They also bound the number of learnt terms.
MAX_TRAINING_ROWS = 12_000
#: Parts of these rows; the features of each come from terms that the others taught.
FOLDS = 3
#: A learnt term occurs in so many different toxic texts, and in so few others by share.
MIN_TOXIC_TEXTS = 6
MIN_TOXIC_SHARE = 0.95
BEGINNINGS = (4, 5, 6, 7)
#: Words between a term and an address that still count as near.
NEAR = 5
BOOSTING_ROUNDS = 15
SEED, LEARNT, DISGUISED, ADDRESSED = 1, 2, 3, 4


def bare(word: str) -> str:
    """A lower-case word without punctuation at its ends."""
    return word if word.isalpha() else word.strip("\"'.,;:!?()[]{}<>*#%&$|/\\-_…«»“”„¡¿")


class Kinds(dict):
    """Kind of each lower-case word, looked up once per Python worker."""

    def __init__(self, learnt: frozenset[str]):
        super().__init__()
        self.learnt = learnt

    def __missing__(self, raw: str) -> int:
        if len(self) > 400_000:
            self.clear()
        word = bare(raw)
        kind = SEED if word in SEED_TERMS else ADDRESSED if word in ADDRESS else 0
        if not kind and (word in self.learnt or any(word[:n] + "-" in self.learnt for n in BEGINNINGS if len(word) >= n)):
            kind = LEARNT
        if not kind and word and not word.isalpha():
            plain = "".join(filter(str.isalpha, word.translate(DISGUISES)))
            kind = DISGUISED if plain in SEED_TERMS or plain in self.learnt else 0
        self[raw] = kind
        return kind


def dense_features(text: str, kinds: Kinds) -> list[float]:
    """Densities per word, and shares of capitals and marks per character."""
    words = text.lower().split()
    found = np.fromiter(map(kinds.__getitem__, words), np.int8, len(words))
    counts = np.bincount(found, minlength=5)
    terms, address = np.flatnonzero((found > 0) & (found < ADDRESSED)), np.flatnonzero(found == ADDRESSED)
    near = 0
    if len(terms) and len(address):
        after = np.searchsorted(address, terms)
        gap = np.minimum(np.abs(address[np.minimum(after, len(address) - 1)] - terms), np.abs(terms - address[np.maximum(after - 1, 0)]))
        near = int((gap <= NEAR).sum())
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    n, size = max(len(words), 1), max(len(text), 1)
    marks = int(octets[33:48].sum() + octets[58:65].sum())
    return [
        counts[SEED] / n, counts[LEARNT] / n, counts[DISGUISED] / n, float(min(len(terms), 10)), near / n,
        counts[ADDRESSED] / n, int(octets[65:91].sum()) / size, marks / size, int(octets[33]) / size,
    ]


def with_features(docs: DataFrame, terms: frozenset[str], column: str) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(terms)

    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = Kinds(shared.value)
        for array in texts:
            yield pa.array([dense_features(t.as_py() or "", kinds) for t in array], pa.list_(pa.float64()))

    return docs.withColumn(column, F.arrow_udf(features, "array<double>")(F.col("text")))


def learn_terms(training: DataFrame) -> frozenset[str]:
    """Words and word beginnings (ending in "-") found almost only in toxic texts.

    Copies would make all their rare words look toxic. So texts that share their smallest
    hash of four neighbouring words count once.
    """
    def words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in texts:
            keys, terms = [], []
            for text in array.to_pylist():
                every = [bare(w) for w in text.lower().split()]
                runs = map(" ".join, zip(every, every[1:], every[2:], every[3:]))
                keys.append(min(map(xxhash.xxh32_intdigest, runs), default=xxhash.xxh32_intdigest(" ".join(every))))
                distinct = {w for w in every if len(w) > 2}
                terms.append([*distinct, *{w[:n] + "-" for w in distinct for n in BEGINNINGS if len(w) > n}])
            yield pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(terms, pa.list_(pa.string()))], ["copy", "terms"])

    found = training.select("doc_id", "label", F.arrow_udf(words, "struct<copy: long, terms: array<string>>")("text").alias("w"))
    texts = found.groupBy("w.copy").agg(F.min_by(F.struct("label", "w.terms"), "doc_id").alias("t")).select("t.*")
    counts = texts.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    telling = counts.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n")))
    return frozenset(r.term for r in telling.select("term").collect())


@dataclass
class ToxicityModel:
    """Learnt terms, and the score as SQL over the feature array ``x``."""

    terms: frozenset[str]
    score_sql: str


def train_toxicity_model(training: DataFrame) -> ToxicityModel:
    """Fits rows (doc_id, text, label) of bounded number; a quarter of them calibrates.

    A text's own label never shapes the terms behind its features, so trees and calibration see
    them as they will be on new texts. The model then keeps the terms that all rows teach.

    Without rows of both labels in either part, every text scores the share of label 1, or 0
    without rows.
    """
    ship_package(training.sparkSession)
    training = settled(training, "toxicity-training")
    terms = learn_terms(training)
    fold = F.expr(f"pmod(xxhash64(text), {FOLDS})")
    parts = [with_features(training.where(fold == k), learn_terms(training.where(fold != k)), "x") for k in range(FOLDS)]
    rows = settled(reduce(DataFrame.union, parts).select("doc_id", "label", "x").coalesce(1), "toxicity-features")
    rows = rows.withColumn("calibrates", F.expr("pmod(xxhash64(doc_id), 4) = 0"))
    if rows.groupBy("calibrates").agg(F.countDistinct("label").alias("n")).where("n = 2").count() < 2:
        return ToxicityModel(terms, f"{float(rows.agg(F.avg('label')).first()[0] or 0)!r}D")
    trees = GBTClassifier(maxIter=BOOSTING_ROUNDS, maxDepth=3, seed=3).fit(
        rows.where("not calibrates").select("label", array_to_vector("x").alias("features"))
    )
    raw = probability_sql(trees, "x")
    held = rows.where("calibrates").select(F.expr("double(label)").alias("label"), F.expr(raw).alias("features"))
    fitted = IsotonicRegression().fit(held)
    steps = steps_sql("p", fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist())
    return ToxicityModel(terms, f"transform(array({raw}), p -> {steps})[0]")


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """Adds the calibrated probability that a text is toxic; a NULL text counts as empty."""
    features = free_name(docs, "features")
    scored = with_features(docs, model.terms, features)
    return scored.withColumn(column, F.expr(f"transform(array({features}), x -> {model.score_sql})[0]")).drop(features)


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    score = free_name(docs, "toxicity")
    return score_toxicity(docs, model, score).where(F.col(score) < threshold).select(docs.columns)
