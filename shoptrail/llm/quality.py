"""A quality classifier learned from trusted good documents and unlabelled ones.

Positive-unlabelled learning: unlabelled text is a mixture of good and bad documents
with a known share of good ones, the class prior.  The risk on bad documents is the risk
of calling unlabelled text bad, less the part that its good documents have in it; this
difference is kept from falling below zero, so that the model cannot profit from
learning single documents by heart.

The score uses only how a text is written: which kinds of characters follow each other,
how often words repeat, and how long words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of each kind (good, unlabelled, labelled for the prior) that are used to fit.
SAMPLE_ROWS = 4000
THRESHOLD = 0.3
PRIOR = 0.8  # where no labelled rows tell it


def _kinds() -> np.ndarray:
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\f\v", "\n",
              ".,;:", "!?", "'\"-()", "|<>[]{}\\/_=", "#$%&*+@^`~"]
    kinds = np.full(256, len(groups), np.uint8)  # control and non-ASCII characters
    for kind, characters in enumerate(groups):
        kinds[list(characters.encode())] = kind
    return kinds


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS ** 2 + 4


def features(text: bytes | None) -> np.ndarray:
    """How a text is written; all zero for null and empty texts."""
    out = np.zeros(N_FEATURES, np.float32)
    if not text:
        return out
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(N_KINDS) + kinds[1:], minlength=N_KINDS ** 2)
    out[:-4] = np.sqrt(pairs / len(text))
    words = text.split()
    if words:
        n = len(words)
        out[-4:] = (sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.8,
                    np.log(len(text) / n), np.log1p(n) / 10)
    return out


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03,
        decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a logistic model.

    Returns the features' means and deviations, the weights and the bias.
    """
    mean, deviation = unlabelled.mean(0), unlabelled.std(0) + 0.01
    p, u = ((x - mean) / deviation for x in (good, unlabelled))
    p, u = (np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (p, u))
    w, first, second = (np.zeros(p.shape[1]) for _ in range(3))
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        at_p, at_u = sigmoid(p @ w), sigmoid(u @ w)
        as_bad = -np.log1p(-np.minimum(at_u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-9)).mean()
        slope = decay * w
        bad_slope = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
        if as_bad >= 0:
            slope = slope + prior * (p.T @ (at_p - 1)) / len(p) + bad_slope
        else:
            slope = slope - bad_slope
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return mean, deviation, w[:-1], float(w[-1])


def held_out(doc_id: str = "doc_id"):
    """Rows kept from training: one in five by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _sampled_features(rows: DataFrame, limit: int, total: int) -> np.ndarray:
    """Features of at most about ``limit`` of ``total`` rows, chosen by a hash of the id."""
    share = min(1.0, limit / max(total, 1))
    chosen = rows.filter(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["features"])

    found = chosen.select(F.col("text").cast("binary").alias("text")).mapInArrow(measure, "features binary").collect()
    return np.array([np.frombuffer(r.features, np.float32) for r in found], np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS):
    """Fit the classifier on documents outside the held-out fifth; None without good ones.

    ``labels`` has ``doc_id`` and ``quality``; rows with quality 1 are the trusted good
    documents, and the share of 1 among all labelled rows is the class prior.
    """
    labels = labels.filter(F.col("quality").isNotNull() & ~held_out())
    counts = labels.agg(F.sum((F.col("quality") == 1).cast("long")), F.count(F.lit(1))).first()
    good, labelled = counts[0] or 0, counts[1]
    if not good:
        return None
    texts = docs.filter(~held_out()).select("doc_id", "text")
    share = min(1.0, sample_rows / good)
    ids = labels.filter("quality = 1").filter(
        F.pmod(F.xxhash64(F.col("doc_id"), F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("doc_id")
    p = _sampled_features(texts.join(F.broadcast(ids), "doc_id", "left_semi"), 1, 1)
    u = _sampled_features(texts, sample_rows, docs.count())
    if not len(p) or not len(u):
        return None
    prior = min(0.98, good / labelled) if good < labelled else PRIOR
    return fit(p, u, prior)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the chance that the document is good, ``predicted`` 1 from the
    threshold on.  Null and empty texts get the score of a text without features.
    Without trusted good documents every score is 0.5.  Rows repeated in the table are
    scored one by one.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.full(batch.num_rows, 0.5)
            if model and batch.num_rows:
                mean, deviation, weights, bias = model
                x = np.array([features(text.as_py()) for text in batch.column(2)])
                found = 1 / (1 + np.exp(-np.clip((x - mean) / deviation @ weights + bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"),
                    F.col("text").cast("binary").alias("text"))
        .mapInArrow(score, "doc_id long, held_out boolean, score double")
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the classifier does not reject; rows without an id stay."""
    rejected = quality_scores(docs, labels, threshold).filter("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
