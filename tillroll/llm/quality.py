"""Document quality from positive and unlabelled texts.

Only texts trusted to be good are used as labels; everything else is unlabelled
web text, a mixture of good and bad.  A logistic model minimises the
non-negative unbiased risk: the loss of calling trusted texts bad, plus the loss
of calling unlabelled texts good after the share owed to the good texts among
them is taken off, never below zero.  That share, the class prior, is estimated
from the same samples.

Features describe a text's form, whatever its language: how often each kind of
character follows each other kind, how well the text compresses, and its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.common import bounded_sample, fold_of, per_text
from tillroll.sources.tables import read_named

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
TRUSTED_ROWS = 6_000
UNLABELLED_ROWS = 8_000

#: Kinds of bytes; any byte outside these groups is a symbol, any above 127 a letter beyond ASCII.
KINDS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\n\r",
    ".,;:?'\"-()",
    "!",
)
SYMBOL, BEYOND_ASCII = len(KINDS), len(KINDS) + 1
KIND_COUNT = len(KINDS) + 2


def _kind_table() -> np.ndarray:
    table = np.full(256, SYMBOL, dtype=np.uint8)
    table[128:] = BEYOND_ASCII
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    return table


def form_features() -> Callable[[str], np.ndarray]:
    """Function from a text to its feature vector."""
    kinds, compressor = _kind_table(), zstandard.ZstdCompressor(level=1)

    def features(text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace")
        kind = kinds[np.frombuffer(data, dtype=np.uint8)]
        pairs = np.bincount(kind[:-1] * KIND_COUNT + kind[1:], minlength=KIND_COUNT**2)
        compressed = (len(compressor.compress(data)) + 20) / (len(data) + 20)
        return np.concatenate(
            [np.sqrt(pairs / max(1, len(data) - 1)), [np.log(compressed), np.log1p(len(data))]]
        )

    return features


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 1500) -> np.ndarray:
    """Adam from the origin."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= 0.03 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from their feature rows.

    A classifier of trusted against unlabelled texts is fitted on one half.  On
    the other half, the texts above any score hold at least as large a part of
    the unlabelled as the prior times their part of the trusted, so the smallest
    ratio of the two parts, with an allowance for sampling error, bounds the
    prior; it is close to it where bad texts score low.
    """
    p, u = trusted[::2], unlabelled[::2]

    def gradient(w: np.ndarray) -> np.ndarray:
        return (_sigmoid(u @ w) @ u) / len(u) - ((1 - _sigmoid(p @ w)) @ p) / len(p) + 1e-3 * w

    w = _descend(gradient, trusted.shape[1], steps=500)
    p, u = np.sort(trusted[1::2] @ w), np.sort(unlabelled[1::2] @ w)
    cuts = np.quantile(p, np.linspace(0, 0.9, 91))
    above_p = 1 - np.searchsorted(p, cuts) / len(p)
    above_u = 1 - np.searchsorted(u, cuts) / len(u)
    slack = np.sqrt(np.log(20) / 2 / len(u)) + np.sqrt(np.log(20) / 2 / len(p))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


@dataclass
class QualityModel:
    """Linear model over standardised form features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for feature rows."""
        return _sigmoid((rows - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1])


def fit(trusted: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Minimise the non-negative unbiased risk over the two samples of feature rows."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))] for x in (trusted, unlabelled))
    prior = estimate_prior(p, u)

    def gradient(w: np.ndarray) -> np.ndarray:
        good, mixed = p @ w, u @ w
        as_bad = np.logaddexp(0, mixed).mean() - prior * np.logaddexp(0, good).mean()
        of_bad = (_sigmoid(mixed) @ u) / len(u) - prior * (_sigmoid(good) @ p) / len(p)
        of_good = -prior * ((1 - _sigmoid(good)) @ p) / len(p)
        return (of_good + of_bad if as_bad >= 0 else -of_bad) + 1e-4 * w

    return QualityModel(mean, scale, _descend(gradient, p.shape[1]), prior)


def train(
    docs: DataFrame,
    labels: DataFrame,
    trusted_rows: int = TRUSTED_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> QualityModel | None:
    """Fit on bounded samples outside the held-out fold; None when either sample is empty.

    Only rows labelled 1 are used as labels.
    """
    usable = F.col("doc_id").isNotNull() & (fold_of("doc_id", FOLDS) != HELD_OUT)
    trusted = bounded_sample(
        labels.where(usable & (F.col("quality") == 1)).select("doc_id"), "doc_id", trusted_rows
    )
    unlabelled = bounded_sample(docs.where(usable).select("doc_id"), "doc_id", unlabelled_rows)
    chosen = trusted.withColumn("trusted", F.lit(True)).unionByName(
        unlabelled.withColumn("trusted", F.lit(False))
    )

    def prepare():
        features = form_features()
        return lambda text: (features(text).astype("f4"),)

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("trusted", "text")
        .mapInArrow(
            per_text(prepare, ["features"], [pa.list_(pa.float32())]),
            "trusted boolean, features array<float>",
        )
        .toPandas()
    )
    samples = [np.stack(x) if len(x := rows.features[rows.trusted == t]) > 1 else None for t in (True, False)]
    return None if samples[0] is None or samples[1] is None else fit(*(x.astype(float) for x in samples))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)``: the probability that the whole text is good.

    A NULL text counts as empty.  Without a model (no labels) every score is 0.5.
    """
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))

    def prepare():
        features = form_features()
        return lambda text: (float(model.scores(features(text))),)

    return docs.select("doc_id", "text").mapInArrow(per_text(prepare, ["score"], [pa.float64()]), schema)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document."""
    return score(docs, train(docs, labels)).select(
        "doc_id",
        (fold_of("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose text scores at least ``threshold``, decided row by row."""
    model = train(docs, labels)
    if model is None:
        return docs

    def keep(batches):
        features = form_features()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            good = [bool(model.scores(features(x.as_py() or "")) >= threshold) for x in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the trusted labels outside the held-out fold."""
    return quality_scores(read_named(spark, root, "documents"), read_named(spark, root, "labels"))
