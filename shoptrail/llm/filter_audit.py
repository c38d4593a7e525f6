"""What document filters remove, in every order in which they could run.

Every task keeps, per part of the corpus and range of documents, a sorted list of the
failing documents of each filter.  What a filter removes after others is its list
without the union of theirs.  Sizes add up over ranges, so no list leaves its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SALTS = 32           # copies of one text are looked up in this many groups
_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUED = bytes(range(0x80, 0xC0))   # bytes of UTF-8 that begin no character
COUNTS = ["kept", "removed", "redundant", "good_lost", "toxic_lost"]


def failures(text: bytes) -> int:
    """Bits of the filters that look at a text alone: few words (A), repeated words (B),
    capitals (C), symbols (D)."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUED))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * characters) << 2 | any(c in text for c in b"#$%&*|") << 3)


def _measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, bits of the first four filters, and a digest of the text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(failures, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["doc_id", "part", "bits", "digest"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        measure, "doc_id long, part string, bits int, digest binary")


def _with_copies(measured: DataFrame) -> DataFrame:
    """Adds the bit of filter E: the text also stands under a smaller id.  Copies of a
    text are merged and looked up in salted groups, so no task receives all of them."""
    salted = measured.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    least = (salted.groupBy("digest", "salt").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
             .groupBy("digest").agg(F.min("least").alias("least"), F.sum("n").alias("n"), F.collect_set("salt").alias("salts"))
             .filter("n > 1").select("digest", "least", F.explode("salts").alias("salt")))
    copy = F.coalesce(F.col("doc_id") > F.col("least"), F.lit(False))
    return salted.join(least, ["digest", "salt"], "left").select(
        "doc_id", "part", F.col("bits").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("bits"))


def without(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The entries of a sorted list that another sorted list does not have; each entry
    of the first is searched for in the second."""
    at = np.searchsorted(other, one)
    return one[other[np.minimum(at, len(other) - 1)] != one] if len(other) else one


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists, sorted."""
    new = without(other, one)
    return np.insert(one, np.searchsorted(one, new), new)


def range_counts(lists: list[np.ndarray], good: np.ndarray, toxic: np.ndarray, n: int) -> list[tuple[int, ...]]:
    """For every filter and every set of filters before it: filter, set, and ``COUNTS``
    over a range of ``n`` documents with these failing ones."""
    unions = [np.empty(0, np.int64)]
    for members in range(1, 1 << len(lists)):
        last = members.bit_length() - 1
        unions.append(merged(unions[members ^ 1 << last], lists[last]))
    out = []
    for k, failing in enumerate(lists):
        for before, union in enumerate(unions):
            if not before >> k & 1:
                lost = without(failing, union)
                rest = [len(lost) - len(without(lost, marked)) for marked in (good, toxic)]
                out.append((k, before, n - len(union) - len(lost), len(lost), len(failing) - len(lost), *rest))
    return out


def _counted(rows: DataFrame) -> DataFrame:
    """``part``, ``filter``, ``before`` (the set of earlier filters) and ``COUNTS``."""
    names = ["filter", "before", *COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array(batch.column(0).to_pylist(), object)
            bits, good, toxic = (c.to_numpy(zero_copy_only=False) for c in batch.columns[1:])
            for part in set(parts):
                own = parts == part   # documents of the range go by their place in it
                lists = [np.flatnonzero(own & (bits >> k & 1 == 1)) for k in range(len(FILTERS))]
                found = range_counts(lists, np.flatnonzero(own & good), np.flatnonzero(own & toxic), int(own.sum()))
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(found)), *map(pa.array, zip(*found))], ["part", *names])

    schema = "part string, " + ", ".join(f"{name} long" for name in names)
    return rows.mapInArrow(count, schema).groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (``lang``; null is the empty string), order of the five filters and step.

    ``kept`` documents are left after the step, ``removed`` go at it, ``redundant`` fail
    its filter but went before; ``good_lost`` and ``toxic_lost`` are the removed ones with
    that label.  ``unique_fails`` fail this filter only.  ``shapley`` is what the filter
    removes in all 120 orders together.

    Null texts count as empty.  Documents without an id are never copies of another.
    Rows repeated in the table count each time; repeated labels count once.  An empty
    table has no parts and gives no rows.
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad"))
    rows = _with_copies(_measured(docs)).join(marks, "doc_id", "left").select(
        "part", "bits", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("bad", F.lit(False)).alias("bad"))
    counts = _counted(rows)
    # A set of s earlier filters opens s! (4 - s)! of the orders.
    orders_of = F.element_at(F.array(*[F.lit(factorial(s) * factorial(len(FILTERS) - 1 - s)) for s in range(len(FILTERS))]),
                             F.bit_count("before") + 1)
    whole = counts.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders_of).alias("shapley"),
        F.sum(F.when(F.bit_count("before") == len(FILTERS) - 1, F.col("removed"))).alias("unique_fails"))
    steps = [("".join(order), step + 1, FILTERS.index(name), sum(1 << FILTERS.index(f) for f in order[:step]))
             for order in permutations(FILTERS) for step, name in enumerate(order)]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    return (counts.join(whole, ["part", "filter"]).join(F.broadcast(orders), ["filter", "before"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
