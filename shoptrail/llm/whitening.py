"""Whitening of embeddings: coordinates without correlation, each with variance 1.

Entries are taken as whole steps of 1/256, so that sums over all vectors are exact and do
not depend on their order.  Directions come from a QR factorisation of the centred rows:
every task reduces its rows to a triangle, triangles are reduced to one, and that one
gives the directions (see ``bidiagonal``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.bidiagonal import principal_directions
from shoptrail.llm.components import written

STEPS = 256          # steps of an entry to 1
COMPONENTS = 4
MERGE_TASKS = 32     # tasks that merge triangles before the last merge


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def whole_steps(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps.  Vectors that are null, are empty, or hold
    null or non-finite entries are left out."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & usable).select(
        "vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * STEPS).cast("long")).alias("x"))


def _triangle(rows: DataFrame, width: int, centre: np.ndarray | None) -> DataFrame:
    """One triangle per task: the R factor of its rows, which are centred first, or of its triangles."""
    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            part = (np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, width) if centre is None
                    else _matrix(batch.column(0), width) - centre)
            r = np.linalg.qr(np.vstack([r, part]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    return rows.mapInArrow(reduce_rows, "r binary")


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``vec_id``, ``component`` (from 1, by falling variance),
    ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Means and directions are those of the ``n`` distinct vectors.  ``deviation`` is the
    exact sum over the dimensions of (n x - sum)^2, null where a long can't hold it.
    ``explained`` is the component's share of the variance.  ``identity_error`` is how far
    the covariance of the whitened distinct vectors is from the identity at most.

    Only vectors of the most frequent length count (of equally frequent ones the longest).
    Directions without variance, beyond rounding, are no components; a table without usable
    vectors, or with one distinct vector only, gives no rows.  Repeated rows each get their own.
    """
    spark = vectors.sparkSession
    x = whole_steps(vectors, column)
    lengths = x.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        return spark.createDataFrame([], schema)
    width = lengths.width
    x = x.filter(F.size("x") == width)
    fit = written(x.select("x").distinct(), "distinct_vectors")
    sums = [F.sum(F.col("x")[k]) for k in range(width)]
    n, *total = fit.agg(F.count(F.lit(1)), *sums).first()
    total = np.array(total, np.int64)
    centre = total / n
    triangles = _triangle(_triangle(fit, width, centre).repartition(MERGE_TASKS), width, None).collect()
    r = np.linalg.qr(np.vstack([np.zeros((width, width))] + [np.frombuffer(t.r).reshape(-1, width) for t in triangles]), mode="r")
    variance = float((r ** 2).sum()) / n
    values, directions = principal_directions(r, min(components, width))
    values = values / n
    real = values > variance * 1e-20
    values, directions = values[real], directions[real]
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = (directions / np.sqrt(values)[:, None]).T
    error = _identity_error(fit, centre, projection, n)
    explained = (values / variance).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            size = float(n) * max(np.abs(rows).max(initial=0), 1) + np.abs(total).max()
            exact = np.int64 if width * size ** 2 < 2 ** 62 else object
            deviation = ((rows.astype(exact) * n - total.astype(exact)) ** 2).sum(1).tolist()
            deviation = [d if d < 2 ** 63 else None for d in deviation]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.array(list((rows - centre) @ projection), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    found = x.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>")
    return (found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained)), F.col("at") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def _identity_error(fit: DataFrame, centre: np.ndarray, projection: np.ndarray, n: int) -> float:
    """Largest distance of the whitened vectors' covariance from the identity, measured over all of them."""
    width, count = projection.shape

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count + 1, count))
        for batch in batches:
            white = (_matrix(batch.column(0), width) - centre) @ projection
            sums += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["at", "part"])

    found = fit.mapInArrow(products, "at int, part double").groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect()
    sums = np.array([row.part for row in found]).reshape(count + 1, count) / n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(count)).max())
