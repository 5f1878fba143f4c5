"""Quality classifier by co-training: two views of a document teach each other.

One classifier sees what a text says: frequencies of character pairs and how varied its words are. The
other sees metadata of its page: source, language, length and layout. Starting from labelled documents, each names the
unlabelled ones that it is surest of, and the other learns from them in the next round. Calibrated on
labels that neither has seen, both views together score all documents.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_columns, read_table

#: Most labelled and most unlabelled documents that the classifiers are fitted on, the latter as a pool for pseudo-labels.
LABELLED, POOL = 6_000, 6_000
#: Rounds of exchange, and the share of the pool that a view labels in each.
ROUNDS, SHARE = 4, 0.05
#: Documents whose probability of good quality is below this are rejected.
LEAST_QUALITY = 0.5
PAIR_FEATURES, SOURCE_FEATURES, LANG_FEATURES = 256, 32, 8


def content_features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and the share of distinct words."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    pairs = np.bincount((data[:-1] * 2654435 + data[1:] * 40503 >> 5) % PAIR_FEATURES, minlength=PAIR_FEATURES)
    words = text.split()
    return np.append(np.sqrt(pairs / max(1, len(data) - 1)), len(set(words)) / max(1, len(words)) ** 0.8)


def page_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Hashed source and language, length, and layout: lines, capitals, digits, marks and the spread of word lengths."""
    features = np.zeros(SOURCE_FEATURES + LANG_FEATURES + 7)
    features[zlib.crc32((source or "").encode()) % SOURCE_FEATURES] = 0.3
    features[SOURCE_FEATURES + zlib.crc32((lang or "").encode()) % LANG_FEATURES] = 0.3
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(1, len(data))
    upper, lower = ((data >= a) & (data <= a + 25) for a in (65, 97))
    digit, space, high = (data >= 48) & (data <= 57), data <= 32, data >= 128
    marks = size - (upper | lower | digit | space | high).sum()
    gaps = np.diff(np.flatnonzero(space))
    features[-7:] = (np.log10(size) / 3, (data == 10).sum() / size * 20, upper.sum() / size * 2, digit.sum() / size * 4,
                     marks / size * 4, gaps.std() / 5 if len(gaps) else 0, gaps.mean() / 10 if len(gaps) else 0)
    return features


@dataclass
class LogisticView:
    """Logistic regression with L2 penalty, and the line that calibrates its margin."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.05) -> LogisticView:
        """Newton's method; the intercept, the last weight, is not penalised."""
        x = np.column_stack([features, np.ones(len(features))])
        ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
        weights = np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient = x.T @ (p - labels) + ridge @ weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-6 * np.eye(len(weights))
            step = np.linalg.solve(curve, gradient)
            weights -= step * min(1.0, 10 / (np.abs(step).max() + 1e-9))
        return cls(weights)

    def margin(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        line = LogisticView.fit(self.margin(features)[:, None], labels, penalty=1.0)
        self.slope, self.shift = map(float, line.weights)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.slope * self.margin(features) + self.shift, -30, 30)


@dataclass
class QualityModel:
    """Both views, and the log odds of good quality before either has looked."""

    content: LogisticView
    page: LogisticView
    prior: float

    def score(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities of good quality: of both views together, of the content and of the page."""
        a, b = self.content.log_odds(content), self.page.log_odds(page)
        return tuple(1 / (1 + np.exp(-np.clip(x, -50, 50))) for x in (a + b - self.prior, a, b))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> QualityModel | None:
    """Fit both views on rows whose label is 0 or 1, with the rows labelled -1 as the pool; None without both labels.

    Every fourth labelled row is left out of the rounds and calibrates the views.
    """
    known = np.flatnonzero(labels >= 0)
    held, seen = known[::4], np.setdiff1d(known, known[::4])
    if min(len(set(labels[held])), len(set(labels[seen]))) < 2:
        return None
    good = labels[seen].mean()
    taught = [dict(zip(seen, labels[seen])) for _ in views]
    pool = set(np.flatnonzero(labels < 0))
    for step in range(ROUNDS + 1):
        fitted = [LogisticView.fit(x[list(own)], np.array(list(own.values()), float)) for x, own in zip(views, taught)]
        free = np.array(sorted(pool), int)
        if step == ROUNDS or len(free) < 20:
            break
        each = max(2, int(SHARE * len(free)))
        for number, view in enumerate(fitted):
            order = free[np.argsort(view.margin(views[number][free]), kind="stable")]
            bad = max(1, round(each * (1 - good)))
            named = {row: 0 for row in order[:bad]} | {row: 1 for row in order[len(order) - (each - bad):]}
            taught[1 - number] |= named
            pool -= named.keys()
    for view, features in zip(fitted, views):
        view.calibrate(features[held], labels[held])
    return QualityModel(*fitted, prior=float(np.log(good / (1 - good))))


def _features(texts, sources, langs) -> tuple[np.ndarray, np.ndarray]:
    return (np.array([content_features(t or "") for t in texts]),
            np.array([page_features(t or "", s, lang) for t, s, lang in zip(texts, sources, langs)]))


def in_sample(most: int, rows: int) -> Column:
    """Whether a row is among about ``most`` of ``rows``, those with the smallest hash of doc_id."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(8)), 2) < F.lit(int(2**62 * min(1.0, most / max(1, rows))))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Co-train on at most about ``LABELLED`` rows with a label in ``labels`` (doc_id, quality 0 or 1) and ``POOL`` others.

    Both samples are those with the smallest hash of doc_id, so reruns agree. A doc_id with several labels has the lowest.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.where(in_sample(LABELLED, known.count()))
    rows = (docs.select("doc_id", "text", "source", "lang").join(F.broadcast(known), "doc_id", "left")
            .where(F.col("quality").isNotNull() | in_sample(POOL, docs.count())))

    def start():
        def measure(ids, texts, sources, langs, quality):
            content, page = _features(texts, sources, langs)
            rows = np.concatenate([content, page], axis=1).astype(np.float32)
            return ids, [-1 if q is None else q for q in quality], [row.tobytes() for row in rows]

        return measure

    found = map_columns(rows.select("doc_id", "text", "source", "lang", F.col("quality").cast("int").alias("quality")), start,
                        {"doc_id": "long", "label": "int", "features": "binary"}).toPandas().sort_values(["doc_id", "features"])
    if found.empty:
        return None
    features = np.frombuffer(b"".join(found["features"]), np.float32).reshape(len(found), -1).astype(float)
    return co_train((features[:, :PAIR_FEATURES + 1], features[:, PAIR_FEATURES + 1:]), found["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``quality``, ``content_quality``, ``page_quality`` and ``accepted`` for each row of ``docs``.

    ``docs`` has doc_id, text, source and lang, any of them null; other columns are ignored. Without a model every
    document is accepted with a null quality. Texts that are null or without words are rejected.
    """

    def start():
        def score(ids, texts, sources, langs):
            empty = [not (text and text.strip()) for text in texts]
            if model is None:
                nothing = [None] * len(ids)
                return ids, nothing, nothing, nothing, [not e for e in empty]
            both, content, page = model.score(*_features(texts, sources, langs)) if ids else ([], [], [])
            return ids, both, content, page, [bool(q >= LEAST_QUALITY) and not e for q, e in zip(both, empty)]

        return score

    return map_columns(docs.select("doc_id", "text", "source", "lang"), start,
                       {"doc_id": "long", "quality": "double", "content_quality": "double", "page_quality": "double",
                        "accepted": "boolean"})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def keep_good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` accepts, with all their columns."""

    def accepted(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        texts, sources, langs = ([None if pd.isna(v) else v for v in column] for column in (texts, sources, langs))
        worded = np.array([bool(text and text.strip()) for text in texts], bool)
        if model is None or not len(texts):
            return pd.Series(worded)
        parts = [model.score(*_features(texts[at:at + 500], sources[at:at + 500], langs[at:at + 500]))[0]
                 for at in range(0, len(texts), 500)]
        return pd.Series(worded & (np.concatenate(parts) >= LEAST_QUALITY))

    return docs.where(F.pandas_udf(accepted, "boolean")("text", "source", "lang"))
