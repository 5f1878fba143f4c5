"""Toxicity by a linear classifier of character n-grams, scaled by naive Bayes log-count ratios.

Insults come in many forms that share a few characters, also in languages that glue words together, so texts are
described by the n-grams that they hold. Each n-gram counts as much as toxic and clean training texts differ in it
(Wang and Manning, 2012); a logistic regression then weighs these scaled features against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table
from churnforge.session import materialize

#: Most labelled documents of each class that the classifier is fitted on.
LABELLED = 4_000
#: Lengths of the n-grams, in characters, and the hashed numbers that they share.
LENGTHS = (4, 5, 6)
BUCKETS = 2**18
#: N-grams that the classifier weighs, those that tell the classes apart best.
FEATURES = 2_048
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Characters of a long text that are looked at together.
CHUNK = 2**16
#: Tasks that count n-grams; the texts they read are bounded by ``LABELLED``.
COUNTERS = 12

_FACTORS = np.array([pow(0x9E3779B1, n + 1, 2**32) for n in range(max(LENGTHS))], np.uint32)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a whole text in lower case, a chunk at a time; runs of white space count as one space."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for first in range(0, len(codes), CHUNK):
        chunk = codes[first:first + CHUNK + max(LENGTHS) - 1]
        sums = np.zeros(len(chunk), np.uint32)
        for length in range(1, min(max(LENGTHS), len(chunk)) + 1):
            sums = sums[:len(chunk) - length + 1] + chunk[length - 1:] * _FACTORS[length - 1]
            if length in LENGTHS:
                mixed = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * length)
                yield (mixed >> np.uint32(14)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Hashed n-grams with their weights, and the log odds of a text that holds none of them."""

    grams: np.ndarray
    weights: np.ndarray
    shift: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        places = np.full(BUCKETS, len(self.grams), np.int16)
        places[self.grams] = np.arange(len(self.grams))
        weights = np.append(self.weights, 0.0)

        def score(text: str) -> float:
            odds = self.shift + float(weights[held_features(text, places, len(weights))].sum())
            return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

        return score


def held_features(text: str, places: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` features ``text`` holds, with the feature of each hashed n-gram in ``places``."""
    held = np.zeros(size, bool)
    for grams in ngrams(text):
        held[places[grams]] = True
    return held


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights, the intercept last, of a logistic regression with L2 penalty in which both classes weigh the same.

    Newton's method, each step solved by conjugate gradients without forming the matrix of second derivatives.
    """
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float32)
    y = labels.astype(np.float32)
    share = np.where(y == 1, len(y) / 2 / max(1, y.sum()), len(y) / 2 / max(1, (1 - y).sum())).astype(np.float32)
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-3).astype(np.float32)
    weights = np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = share * p * (1 - p) + 1e-6
        rest = x.T @ (share * (p - y)) + ridge * weights
        step, way, size = np.zeros_like(weights), rest.copy(), rest @ rest
        enough = size * 1e-4
        for _ in range(40):
            if size <= enough:
                break
            bent = x.T @ (curve * (x @ way)) + ridge * way
            far = size / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            size, before = rest @ rest, size
            way = rest + size / before * way
        largest = np.abs(step).max()
        weights -= step * min(1.0, 5 / (largest + 1e-9))
        if largest < 1e-3:
            break
    return weights.astype(float)


def gram_ratios(sample: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The ``FEATURES`` n-grams that tell the classes apart best: ``gram`` and ``ratio``, its log-count ratio.

    ``sample`` has ``text`` and ``toxic`` (0 or 1), with so many rows of each class. Counts are of texts that hold the
    n-gram, plus one. The best have the largest likelihood ratio; ties go to the smaller hash.
    """

    def start():
        def count(texts, labels):
            held = np.zeros((2, BUCKETS), np.int64)
            for text, label in zip(texts, labels):
                seen = np.zeros(BUCKETS, bool)
                for grams in ngrams(text or ""):
                    seen[grams] = True
                held[label] += seen
            found = np.flatnonzero(held.any(axis=0))
            return found, held[1][found], held[0][found]

        return count

    counts = (map_columns(sample.select("text", "toxic").coalesce(COUNTERS), start, {"gram": "long", "toxic": "long", "clean": "long"},
                          rows=10_000)
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    both = F.col("toxic") + F.col("clean")
    apart = sum((F.col(name) * F.log(F.greatest(F.col(name), F.lit(1)) * (toxic + clean) / (both * rows))
                 for name, rows in (("toxic", toxic), ("clean", clean))), F.lit(0.0))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    return counts.select("gram", ratio.alias("ratio"), apart.alias("apart")).orderBy(F.desc("apart"), "gram").limit(FEATURES)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from ``docs`` (doc_id, text) whose ``toxic`` in ``labels`` (doc_id, toxic) is 0 or 1; None without both.

    At most about ``LABELLED`` documents of each class take part, those with the smallest hash of doc_id, so reruns agree.
    A doc_id with several labels has the highest.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    most = F.when(F.col("toxic") == 1, min(1.0, LABELLED / sizes[1])).otherwise(min(1.0, LABELLED / sizes[0]))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(11)), 2) <= most * float(2**62))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    best = gram_ratios(sample, sizes[1], sizes[0]).toPandas()
    grams, ratios = best["gram"].to_numpy(), best["ratio"].to_numpy()

    def start():
        places = np.full(BUCKETS, len(grams), np.int16)
        places[grams] = np.arange(len(grams))
        return lambda ids, texts, toxic: (
            ids, toxic, [np.packbits(held_features(text or "", places, len(grams) + 1)[:-1]).tobytes() for text in texts])

    found = map_columns(sample.select("doc_id", "text", "toxic").coalesce(COUNTERS), start,
                        {"doc_id": "long", "toxic": "int", "held": "binary"}).toPandas().sort_values(["doc_id", "held"])
    held = np.unpackbits(np.frombuffer(b"".join(found["held"]), np.uint8).reshape(len(found), -1), axis=1, count=len(grams))
    weights = fit_logistic(held * ratios.astype(np.float32), found["toxic"].to_numpy())
    return ToxicityModel(grams, weights[:-1] * ratios, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC`` on) for each row of ``docs`` (doc_id, text).

    Other columns are ignored. Null and empty texts hold no n-gram and get the score of such a text; without a model every
    score is 0. Rows with a null doc_id and repeated rows are scored like any other.
    """

    def start():
        score = model.scorer() if model else lambda text: 0.0

        def rate(ids, texts):
            scores = [score(text or "") for text in texts]
            return ids, scores, [int(s >= TOXIC) for s in scores]

        return rate

    return map_columns(docs.select("doc_id", "text"), start, {"doc_id": "long", "score": "double", "predicted": "int"})


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity_model(docs.where(~held_out), read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
