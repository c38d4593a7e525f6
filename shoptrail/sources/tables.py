"""Readers for the study's tables, always under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("row_seq", T.LongType()),
])

SERVICE_CODES_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

PRODUCT_CLUSTERS_SCHEMA = T.StructType([
    T.StructField("prod_id", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
])

CLASS_SCORES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("task", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
])

PIXEL_SCORES_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("head", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("logits", T.ArrayType(T.FloatType())),
])

INPUT_EVENTS_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("eventType", T.IntegerType()),
    T.StructField("timeInterval", T.DoubleType()),
    T.StructField("absX", T.DoubleType()),
    T.StructField("absY", T.DoubleType()),
    T.StructField("diffX", T.DoubleType()),
    T.StructField("diffY", T.DoubleType()),
    T.StructField("keyCode", T.IntegerType()),
])

VECTORS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

IMAGE_MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

SEG_IMAGES_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

SEG_ANNOTATIONS_SCHEMA = T.StructType([
    T.StructField("ann_id", T.LongType()),
    T.StructField("image_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("iscrowd", T.IntegerType()),
])

SEG_MASKS_SCHEMA = T.StructType([
    T.StructField("ann_id", T.LongType()),
    T.StructField("counts", T.ArrayType(T.IntegerType())),
])

SEG_CATEGORIES_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("supercategory", T.StringType()),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "service_codes": SERVICE_CODES_SCHEMA,
    "product_clusters": PRODUCT_CLUSTERS_SCHEMA,
    "class_scores": CLASS_SCORES_SCHEMA,
    "pixel_scores": PIXEL_SCORES_SCHEMA,
    "input_events": INPUT_EVENTS_SCHEMA,
    "vectors": VECTORS_SCHEMA,
    "image_manifest": IMAGE_MANIFEST_SCHEMA,
    "seg_images": SEG_IMAGES_SCHEMA,
    "seg_annotations": SEG_ANNOTATIONS_SCHEMA,
    "seg_masks": SEG_MASKS_SCHEMA,
    "seg_categories": SEG_CATEGORIES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, read under its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing values are NULL inside the library; NaN read from files becomes NULL."""
    exprs = [
        F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in df.columns
    ]
    return df.select(*exprs)


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase log with NaN money turned into NULL."""
    return nan_to_null(read_table(spark, folder, "order_lines"), ["price", "total"])


def service_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_codes")


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_clusters")


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned purchase log (as the ingest writes it): the declared columns
    plus the ``year_month`` partition column, so month-bounded filters prune partitions."""
    schema = T.StructType(ORDER_LINES_SCHEMA.fields + [T.StructField("year_month", T.StringType()),
                                                       T.StructField("is_cancel", T.BooleanType())])
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return nan_to_null(df, ["price", "total"])
