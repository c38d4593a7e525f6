"""Class masks as stretches: per image line, the longest runs of equal class.

A mask is built per image from the run lengths of its annotations and leaves the task as
stretches.  Resizing works on stretches alone, by integer arithmetic, so no step has a
row per pixel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH = "image_id long, y int, x_start int, x_end int, class_id int"


def paint(height: int, width: int, objects: list[tuple[int, list[int]]]) -> np.ndarray:
    """The class of every pixel: the largest of the objects that cover it, 0 elsewhere.
    An object has a class and its run lengths, off and on in turn, down each column."""
    mask = np.zeros(height * width, np.int32)
    for class_id, counts in objects:
        ends = np.minimum(np.cumsum(np.asarray(counts, np.int64)), len(mask))
        covered = np.repeat(np.arange(len(ends)) % 2 == 1, np.diff(ends, prepend=0))
        part = mask[:len(covered)]
        part[covered] = np.maximum(part[covered], class_id)
    return mask.reshape(width, height).T


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line, first and last pixel and class of the longest stretches of equal class."""
    first = np.ones(mask.shape, bool)
    first[:, 1:] = mask[:, 1:] != mask[:, :-1]
    y, x = np.nonzero(first)
    last = np.append(x[1:], 0) - 1
    last[last < 0] = mask.shape[1] - 1
    return y, x, last, mask[y, x]


def compose_masks(images: DataFrame, objects: DataFrame) -> DataFrame:
    """The stretches of every image (image_id, height, width) from its ``objects``
    (image_id, class_id, counts).  An image's objects are painted in one task."""
    per_image = objects.groupBy("image_id").agg(F.collect_list(F.struct("class_id", "counts")).alias("objects"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for image, height, width, found in zip(*(c for c in batch.columns)):
                if height.as_py() > 0 and width.as_py() > 0:
                    parts = stretches(paint(height.as_py(), width.as_py(), [(o["class_id"].as_py(), o["counts"].values.to_numpy())
                                                                          for o in found] if found.is_valid else []))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts[0]), image.as_py())),
                                                      *(pa.array(p.astype(np.int32)) for p in parts)],
                                                     ["image_id", "y", "x_start", "x_end", "class_id"])

    return images.select("image_id", "height", "width").join(per_image, "image_id", "left").mapInArrow(compose, STRETCH)


def _first_target(source: Column, size: Column, target: int) -> Column:
    """The first of ``target`` pixels whose source, of ``size`` pixels, is not before ``source``."""
    return F.call_function("div", source.cast("long") * target + size - 1, size).cast("int")


def resize_masks(masks: DataFrame, images: DataFrame, height: int, width: int) -> DataFrame:
    """Stretches of the masks at ``height`` by ``width``: target pixel (y, x) takes the
    class of source pixel (floor(y h / height), floor(x w / width))."""
    sized = masks.join(images.select("image_id", "height", "width"), "image_id")
    line = Window.partitionBy("image_id", "y").orderBy("first")
    kept = (
        sized.select("image_id", "height", "y", "class_id",
                     _first_target(F.col("x_start"), F.col("width"), width).alias("first"),
                     _first_target(F.col("x_end") + 1, F.col("width"), width).alias("next"),
                     _first_target(F.col("y"), F.col("height"), height).alias("top"),
                     _first_target(F.col("y") + 1, F.col("height"), height).alias("below"))
        .filter("first < next and top < below")
        # Where a stretch vanished, its neighbours may be of the same class.
        .withColumn("before", F.lag("class_id").over(line)).filter("before is null or before != class_id")
        .withColumn("x_end", F.coalesce(F.lead("first").over(line), F.lit(width)) - 1)
    )
    return kept.select("image_id", F.explode(F.sequence(F.col("top"), F.col("below") - 1)).alias("y"),
                       F.col("first").alias("x_start"), "x_end", "class_id")
