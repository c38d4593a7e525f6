"""A toxicity classifier learned from confirmed toxic documents and unlabelled ones.

Unlabelled text holds toxic documents too, in a known share, the class prior.  The risk
of the classifier is corrected for it, so that nobody has to confirm harmless documents.

The classifier looks at telling words and beginnings of words: those that stand in clearly
more of the confirmed toxic documents than of the unlabelled ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.quality import fit
from shoptrail.llm.words import letter_words, shingles

SAMPLE_ROWS = 6000   # most documents of each kind, toxic and unlabelled, that are used to fit
WORDS = 500          # telling words at most
LEAST_LIFT = 2.0     # how much more frequent a telling word is in toxic documents
LEAST_EVIDENCE = 30  # log likelihood ratio that rules out chance, also among millions of words
THRESHOLD = 0.7
PRIOR = 0.1          # where no labelled rows tell the share of toxic documents
LEAST_SHARE = 0.01   # share of the toxic documents that a telling word is in
BEGINNING = 4        # bytes of a word that stand for all its forms
_SLOTS = 1 << 20


class Model(NamedTuple):
    words: dict[bytes, int]
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    bias: float


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from training: one in three by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _chosen(total: int, limit: int) -> Column:
    """At most about ``limit`` of ``total`` rows, by a hash of their id."""
    share = min(1.0, limit / max(total, 1))
    return F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(_SLOTS)) < int(share * (_SLOTS - 1)) + 1


def terms(text: bytes | None) -> set[bytes]:
    """The different words of a text, and their beginnings, marked by a hyphen."""
    words = set(letter_words(text))
    return words | {word[:BEGINNING] + b"-" for word in words}


def features(text: bytes | None, words: dict[bytes, int]) -> np.ndarray:
    """Which telling words a text has, and how many."""
    out = np.zeros(len(words) + 1, np.float32)
    present = words.keys() & terms(text)
    if present:
        out[[words[w] for w in present]] = 1
        out[-1] = np.log1p(len(present))
    return out


def _one_of_copies(sample: DataFrame) -> DataFrame:
    """Of texts with the same least run of words only one, so that copies of a document
    don't make its words look telling."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(runs[0].view(np.int64)) if len(runs := shingles(text)) else None for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "toxic", "run"])

    return sample.mapInArrow(mark, "text binary, toxic boolean, run long").dropDuplicates(["toxic", "run"]).drop("run")


def _telling_words(sample: DataFrame, n_toxic: int, n_unlabelled: int) -> dict[bytes, int]:
    """Words whose share of toxic documents is clearly above that of unlabelled ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((word, toxic) for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                             for word in terms(text))
            keys = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.binary()), pa.array([k[1] for k in keys], pa.bool_()),
                 pa.array(list(counts.values()), pa.int64())], ["word", "toxic", "n"])

    counted = (sample.mapInArrow(count, "word binary, toxic boolean, n long").groupBy("word")
               .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("a"),
                    F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n"))).alias("b")))
    a, b = F.col("a"), F.col("b")
    total = n_toxic + n_unlabelled
    part = lambda n, size: F.when(n > 0, n * F.log(n * total / ((a + b) * size))).otherwise(0)
    best = (counted.withColumn("evidence", 2 * (part(a, n_toxic) + part(b, n_unlabelled)))
            .filter((F.col("evidence") >= LEAST_EVIDENCE) & (a >= LEAST_SHARE * n_toxic) & (a * (n_unlabelled + 1) >= LEAST_LIFT * n_toxic * b)))
    return {row.word: k for k, row in enumerate(best.orderBy(F.desc("evidence"), "word").limit(WORDS).collect())}


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit the classifier on documents outside the held-out third.

    ``labels`` has ``doc_id`` and ``toxic``; rows with toxic 1 are the confirmed
    documents, and their share of all labelled rows is the class prior.  None without
    confirmed documents or telling words."""
    labels = labels.filter(F.col("toxic").isNotNull() & ~held_out())
    toxic, labelled = labels.agg(F.count_if(F.col("toxic") == 1), F.count(F.lit(1))).first()
    if not toxic:
        return None
    texts = docs.filter(~held_out()).select("doc_id", F.col("text").cast("binary").alias("text"))
    ids = labels.filter("toxic = 1").filter(_chosen(toxic, sample_rows)).select("doc_id").distinct()
    confirmed = texts.join(F.broadcast(ids), "doc_id", "left_semi").select("text", F.lit(True).alias("toxic"))
    unlabelled = texts.filter(_chosen(texts.select("doc_id").count(), sample_rows)).select("text", F.lit(False).alias("toxic"))
    sample = _one_of_copies(confirmed.union(unlabelled)).persist()   # bounded; recomputed where an executor is lost
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    words = _telling_words(sample, sizes[True], sizes.get(False, 0)) if sizes.get(True) else {}
    if not words:
        sample.unpersist()
        return None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text, words).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "toxic"])

    rows = sample.mapInArrow(measure, "features binary, toxic boolean").collect()
    sample.unpersist()
    p, u = (np.array([np.frombuffer(r.features, np.float32) for r in rows if r.toxic == kind], np.float32) for kind in (True, False))
    return Model(words, *fit(p, u, min(0.9, toxic / labelled) if toxic < labelled else PRIOR))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the chance that the document is toxic, ``predicted`` 1 from the threshold
    on.  Null and empty texts get the score of a text without telling words.  Without a
    confirmed toxic document, or without telling words, every score is 0.  Rows repeated
    in the table are scored one by one.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros(batch.num_rows)
            if model and batch.num_rows:
                x = np.array([features(text.as_py(), model.words) for text in batch.column(2)])
                found = 1 / (1 + np.exp(-np.clip((x - model.mean) / model.deviation @ model.weights + model.bias, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())],
                                             ["doc_id", "held_out", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"),
                        F.col("text").cast("binary").alias("text"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
