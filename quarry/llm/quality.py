"""Select documents by a quality rating learned from graded examples.

Ratings are ordered grades. One score, a weighted sum of hashed text features,
is compared with a threshold for each step between grades (a cumulative-link
model with the logistic link), which gives the probability of each grade or
better. The model is fitted on a bounded sample and applied to every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SLOTS = 1 << 18
SAMPLE_DOCS = 8_000
MIN_DOCS = 4
MIN_TAIL = 0.5
GOOD = 2
_CACHED_TOKENS = 2_000_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SHAPE = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"),
          (re.compile(r"\d+"), "0"))


class TextFeatures:
    """Hashed features of a text, looking up every distinct token once.

    Each distinct token counts for the word in it; each token's shape (its
    letters and digits collapsed) counts by its share of all tokens; and the
    share of distinct tokens and the length count as steps.
    """

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.shapes: dict[str, int] = {}

    @staticmethod
    def _slot(kind: str, value: object) -> int:
        return zlib.crc32(f"{kind}:{value}".encode()) % SLOTS

    def _learn(self, token: str) -> None:
        shape = token
        for pattern, replacement in _SHAPE:
            shape = pattern.sub(replacement, shape)
        self.words[token] = self._slot("word", _NOT_LETTERS.sub("", token).lower())
        self.shapes[token] = self._slot("shape", shape[:8])

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(slots, values) of ``text``; a slot may come up more than once."""
        if len(self.words) > _CACHED_TOKENS:
            self.words.clear()
            self.shapes.clear()
        counts = Counter(text.split())
        for token in [t for t in counts if t not in self.words]:
            self._learn(token)
        n, total = len(counts), sum(counts.values())
        times = np.fromiter(counts.values(), np.float64, n)
        steps = [self._slot("distinct", n * 10 // max(total, 1)), self._slot("length", total.bit_length())]
        slots = np.concatenate([np.fromiter(map(self.words.__getitem__, counts), np.int64, n),
                                np.fromiter(map(self.shapes.__getitem__, counts), np.int64, n), steps])
        return slots, np.concatenate([np.ones(n), 4 * times / max(total, 1), [1.0, 1.0]])


_FEATURES = TextFeatures()


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ascending thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... in a row for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_ordinal(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 300,
                rate: float = 0.05, shrink: float = 1e-4) -> OrdinalModel:
    """Maximum-likelihood fit of a cumulative-link model, with small squared weights preferred.

    Features of fewer than MIN_DOCS texts get no weight. Fitting uses Adam on all
    rows at once, so equal input gives an equal model.
    """
    rows = np.repeat(np.arange(len(features), dtype=np.int32), [len(s) for s, _ in features])
    slots = np.concatenate([s for s, _ in features])
    values = np.concatenate([v for _, v in features])
    texts_with = np.zeros(SLOTS, np.int32)
    for own, _ in features:
        texts_with[np.unique(own)] += 1
    common = texts_with >= MIN_DOCS
    keep = common[slots]
    used, slots = np.unique(slots[keep], return_inverse=True)
    rows, values = rows[keep], values[keep]
    n, top = len(grades), int(grades.max(initial=0))
    shares = [(grades >= g).mean() for g in range(1, top + 1)]
    start = -np.log(np.clip(shares, 1e-3, 1 - 1e-3) / (1 - np.clip(shares, 1e-3, 1 - 1e-3)))
    # Thresholds are the first one and the logarithms of the gaps, which keeps them in order.
    params = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, tail = params[:len(used)], params[len(used):]
        thresholds = np.cumsum(np.r_[tail[:1], np.exp(tail[1:])])
        scores = np.bincount(rows, values * weights[slots], n)
        edges = np.r_[-np.inf, thresholds, np.inf]
        low = 1 / (1 + np.exp(np.clip(edges[grades] - scores, -50, 50)))
        high = 1 / (1 + np.exp(np.clip(edges[grades + 1] - scores, -50, 50)))
        likely = np.maximum(low - high, 1e-9)
        by_score = (low + high - 1) / n
        by_edge = (np.bincount(grades, low * (1 - low) / likely, top + 2)
                   - np.bincount(grades + 1, high * (1 - high) / likely, top + 2))[1:top + 1] / n
        later = np.cumsum(by_edge[::-1])[::-1]
        gradient = np.concatenate([np.bincount(slots, values * by_score[rows], len(used)) + shrink * weights,
                                   later[:1], later[1:] * np.exp(tail[1:])])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params = params - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[used] = params[:len(used)]
    tail = params[len(used):]
    return OrdinalModel(weights, np.cumsum(np.r_[tail[:1], np.exp(tail[1:])]))


def train_quality_model(docs: DataFrame, ratings: DataFrame, sample_docs: int = SAMPLE_DOCS) -> OrdinalModel | None:
    """Fit on at most ``sample_docs`` of the documents in ``ratings(doc_id, grade)``, grades from 0.

    The sample is small enough for one task to fit the model. None if there are
    fewer than two grades.
    """
    chosen = (ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_FEATURES.of(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": batch["grade"],
                                "slots": [s.astype(np.int32).tobytes() for s, _ in found],
                                "values": [v.astype(np.float32).tobytes() for _, v in found]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "grade"])
        features = [(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32))
                    for s, v in zip(rows["slots"], rows["values"])]
        model = fit_ordinal(features, rows["grade"].to_numpy(np.int64))
        return pd.DataFrame({"weights": [model.weights.astype(np.float32).tobytes()],
                             "thresholds": [model.thresholds.tolist()], "grades": [rows["grade"].nunique()]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The sample's ids are few by construction, so the texts are filtered where they are read.
    found = (texts.join(F.broadcast(chosen), "doc_id")
             .mapInPandas(extract, "doc_id long, grade int, slots binary, values binary")
             .groupBy().applyInPandas(fit, "weights binary, thresholds array<double>, grades int").first())
    if found is None or found["grades"] < 2:
        return None
    return OrdinalModel(np.frombuffer(found["weights"], np.float32), np.array(found["thresholds"]))


def rate_documents(docs: DataFrame, model: OrdinalModel, good: int = GOOD) -> DataFrame:
    """Add expected_grade and good_probability, that of grade ``good`` or better, to ``docs(text, ...)``.

    A null text is rated as an empty one. Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, good_probability double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        weights = shared.value.weights
        scores = []
        for text in texts:
            slots, values = _FEATURES.of(text or "")
            scores.append(weights[slots] @ values)
        tails = shared.value.tails(np.array(scores, np.float64))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "good_probability": tails[:, good - 1]})

    kept = [c for c in docs.columns if c not in ("expected_grade", "good_probability")]
    return docs.withColumn("_rated", rate("text")).select(
        *kept, F.col("_rated.expected_grade"), F.col("_rated.good_probability"))


def select_good(docs: DataFrame, ratings: DataFrame, min_tail: float = MIN_TAIL) -> DataFrame:
    """The rows of ``docs`` that are probably of the best grade, with their rating.

    Without at least two grades to learn from, nothing is rejected and ratings are null.
    """
    model = train_quality_model(docs, ratings)
    if model is None:
        return docs.withColumns({c: F.lit(None).cast("double") for c in ("expected_grade", "good_probability")})
    top = len(model.thresholds)
    return rate_documents(docs, model, min(GOOD, top)).where(F.col("good_probability") >= min_tail)


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from ``labels(doc_id, quality, toxic)``: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def good_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents worth training on: doc_id, expected_grade and good_probability."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return select_good(docs, label_grades(read_table(spark, base, "labels"))).drop("text")
