"""Nested annotation files: JSON documents that hold images, their annotations and the categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

IMAGES_PER_DOCUMENT = 500

DOCUMENT_SCHEMA = """
    images array<struct<image_id: long, file_name: string, height: int, width: int, split: string>>,
    annotations array<struct<ann_id: long, image_id: long, category_id: int, area: double, bbox: array<double>, iscrowd: int, counts: array<int>>>,
    categories array<struct<category_id: int, name: string, supercategory: string>>,
    fold int, part string"""


def write_fold_files(images: DataFrame, annotations: DataFrame, categories: DataFrame, path: str) -> DataFrame:
    """Write a training and a validation set for every fold, and read all back under
    the declared schema.

    ``images`` has a ``fold`` column.  The sets lie under ``fold=k/part=validation`` and
    ``fold=k/part=training``; each is a number of documents with some hundred images.
    The job fails if the images and annotations read are not as many as were written."""
    folds = sorted(row.fold for row in images.select("fold").distinct().collect())
    blocks = max(1, images.count() // IMAGES_PER_DOCUMENT)
    fields = {name: [c for c in frame.columns if c != "fold"] for name, frame in (("image", images), ("ann", annotations))}
    own = annotations.groupBy("image_id").agg(F.collect_list(F.struct(*fields["ann"])).alias("anns"))
    listed = images.select("image_id", "fold", F.struct(*fields["image"]).alias("image")).join(own, "image_id", "left")
    in_sets = listed.withColumn("own", F.col("fold")).withColumn("fold", F.explode(F.array(*map(F.lit, folds)))).withColumn(
        "part", F.when(F.col("own") == F.col("fold"), "validation").otherwise("training"))
    kinds = categories.agg(F.sort_array(F.collect_list(F.struct(*categories.columns))).alias("categories"))
    written = Observation()
    documents = (
        in_sets.groupBy("fold", "part", F.pmod(F.xxhash64("image_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list("image").alias("images"), F.flatten(F.collect_list("anns")).alias("annotations"))
        .join(F.broadcast(kinds)).select("images", "annotations", "categories", "fold", "part")
        .observe(written, F.sum(F.size("images")).alias("images"), F.sum(F.size("annotations")).alias("annotations"))
    )
    documents.write.partitionBy("fold", "part").option("ignoreNullFields", False).json(path)
    read = images.sparkSession.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST").json(path)
    counts = read.agg(F.sum(F.size("images")).alias("images"), F.sum(F.size("annotations")).alias("annotations")).first().asDict()
    if counts != written.get:
        raise RuntimeError(f"wrote {written.get}, but read {counts}")
    return read
