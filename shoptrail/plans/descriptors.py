"""Image-descriptor jobs over local feature vectors: power-mean pooling, class
prototypes and cosine scores, exact and approximate retrieval, label voting, Gram
(style) statistics and the angular-margin loss."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.functions.arrays import as_double
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.similarity import cosine_topk, ivf_topk
from shoptrail.session import cut_lineage
from shoptrail.sources import tables as src

# Largest number of class prototypes shipped to the tasks as a matrix.
PROTOTYPE_LIMIT = 100_000
# Rows of a group whose products one task adds up, at most.
GRAM_ROWS = 10_000


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "vectors").dropDuplicates(["vec_id"])


def power_mean(vectors: DataFrame, p: float = 3.0, floor: float = 1e-6) -> DataFrame:
    """GeM pooling per group: (mean over rows of max(x_d, floor)^p)^(1/p) per dimension.

    Rows are exploded to (group, dimension, value) and averaged, so a group's rows are
    combined map-side and never collected whole."""
    cells = vectors.select("group_id", "split", "label", F.posexplode("embedding").alias("d", "x"))
    pooled = cells.groupBy("group_id", "d").agg(
        F.avg(F.pow(F.greatest(F.col("x").cast("double"), F.lit(floor)), F.lit(p))).alias("_m"),
        F.first("split").alias("split"), F.first("label").alias("label"))
    return (pooled.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("d", F.pow("_m", F.lit(1.0 / p)).alias("v")))).alias("_s"),
        F.first("split").alias("split"), F.first("label").alias("label"))
        .select("group_id", "split", "label", F.transform("_s", lambda s: s["v"]).alias("descriptor")))


def power_mean_pool(spark: SparkSession, folder: str, p: float = 3.0) -> DataFrame:
    """One pooled descriptor per image group."""
    return power_mean(_vectors(spark, folder), p)


def prototypes(descriptors: DataFrame) -> DataFrame:
    """Element-wise mean descriptor of the gallery groups of each label."""
    cells = (descriptors.filter((F.col("split") == "gallery") & F.col("label").isNotNull())
             .select("label", F.posexplode("descriptor").alias("d", "x")))
    agg = cells.groupBy("label", "d").agg(F.avg("x").alias("x"))
    return agg.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("d", "x"))).alias("_s")).select(
        "label", F.transform("_s", lambda s: s["x"]).alias("prototype"))


def cosines_to(df: DataFrame, id_col: str, vec: str, protos: DataFrame) -> DataFrame:
    """Cosine of every row's vector with every prototype: (id, label, cosine), NULL when a
    norm is 0.  Prototypes (one per class, count checked) are shipped to the tasks as a
    matrix and scored with one matrix product per batch."""
    spark = df.sparkSession
    rows = protos.limit(PROTOTYPE_LIMIT + 1).collect()
    if len(rows) > PROTOTYPE_LIMIT:
        raise ValueError("too many prototypes to score against every row")
    if not rows:
        return spark.createDataFrame([], T.StructType([df.schema[id_col], T.StructField("label", T.IntegerType()),
                                                       T.StructField("cosine", T.DoubleType())]))
    labels = np.array([r.label for r in rows], dtype=np.int64)
    mat = np.array([np.asarray(r.prototype, dtype=np.float64) for r in rows])
    bc = spark.sparkContext.broadcast((labels, mat))
    schema = T.StructType([T.StructField(id_col, df.schema[id_col].dataType),
                           T.StructField("label", T.IntegerType()), T.StructField("cosine", T.DoubleType())])

    def score(batches, bc=bc, id_col=id_col):
        import numpy as np
        import pandas as pd
        labs, m = bc.value
        mn = np.linalg.norm(m, axis=1)
        for pdf in batches:
            if pdf.empty:
                continue
            q = np.vstack(pdf["_v"].map(lambda a: np.asarray(a, dtype=np.float64)).to_numpy())
            qn = np.linalg.norm(q, axis=1)
            dots = q @ m.T
            denom = np.outer(qn, mn)
            with np.errstate(divide="ignore", invalid="ignore"):
                cos = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), np.nan)
            ids = np.repeat(pdf[id_col].to_numpy(), len(labs))
            out = pd.DataFrame({id_col: ids, "label": np.tile(labs, len(pdf)).astype("int32"),
                                "cosine": cos.reshape(-1)})
            out["cosine"] = out["cosine"].where(~np.isnan(out["cosine"]), None)
            yield out

    return df.select(id_col, F.col(vec).cast("array<double>").alias("_v")).mapInPandas(score, schema)


def class_cosines(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of every image descriptor to every class prototype."""
    desc = power_mean_pool(spark, folder)
    return cosines_to(desc, "group_id", "descriptor", prototypes(desc))


def _split(desc: DataFrame, split: str) -> DataFrame:
    return desc.filter(F.col("split") == split)


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exact k nearest gallery groups by descriptor cosine for every query group."""
    desc = power_mean_pool(spark, folder)
    gallery = _split(desc, "gallery")
    nn = cosine_topk(_split(desc, "query"), gallery, "group_id", "group_id", "descriptor", k)
    labels = gallery.select(F.col("group_id").alias("neighbour_id"), F.col("label").alias("neighbour_label"))
    return nn.join(labels, "neighbour_id").select("query_id", "rank", "neighbour_id", "neighbour_label", "cosine")


def approx_nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Approximate k nearest gallery groups (k-means cells, probed cells scored exactly)."""
    desc = power_mean_pool(spark, folder)
    return ivf_topk(_split(desc, "query"), _split(desc, "gallery"), "group_id", "group_id", "descriptor", k)


def vote(neighbours: DataFrame) -> DataFrame:
    """Most frequent neighbour label per query; ties to the larger summed cosine, then
    the smaller label."""
    per = neighbours.groupBy("query_id", "neighbour_label").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("cosine").alias("_s"))
    best = per.groupBy("query_id").agg(F.max(F.struct("_c", "_s", (-F.col("neighbour_label")).alias("_nl"))).alias("_b"))
    return best.select("query_id", (-F.col("_b._nl")).cast("int").alias("predicted"),
                       F.col("_b._c").cast("int").alias("votes"))


def retrieve_label(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Label of each query group by a vote of its k nearest gallery groups."""
    return vote(nearest_vectors(spark, folder, k))


def retrieval_accuracy(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Leave-one-out retrieval accuracy on the gallery, per label and overall (label NULL)."""
    desc = power_mean_pool(spark, folder)
    gallery = _split(desc, "gallery")
    nn = cosine_topk(gallery, gallery, "group_id", "group_id", "descriptor", k, exclude_self=True)
    labels = gallery.select(F.col("group_id").alias("neighbour_id"), F.col("label").alias("neighbour_label"))
    pred = vote(nn.join(labels, "neighbour_id"))
    truth = gallery.select(F.col("group_id").alias("query_id"), "label")
    scored = truth.join(pred, "query_id", "left").select(
        "label", F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).alias("_ok"))
    per = scored.groupBy("label").agg(F.count(F.lit(1)).alias("groups"), F.count_if("_ok").alias("correct"))
    overall = scored.agg(F.count(F.lit(1)).alias("groups"), F.count_if("_ok").alias("correct")).select(
        F.lit(None).cast("int").alias("label"), "groups", "correct")
    return per.unionByName(overall).withColumn("accuracy", F.col("correct") / F.col("groups"))


def gram(vectors: DataFrame) -> DataFrame:
    """Per group, g(i, j) = mean over rows of x_i x_j for channel pairs i <= j.

    A group's vectors are far smaller than their products, so they meet in one task and
    only the means leave it.  Groups of more than ``GRAM_ROWS`` rows, with missing values
    or with vectors of several lengths add up their products where the rows are."""
    rows = vectors.select("group_id", as_double("embedding").alias("_e")).filter("_e is not null")
    size = F.size("_e")
    apart = (rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"), F.min(size).alias("_least"), F.max(size).alias("_most"),
                                          F.max(F.exists("_e", lambda x: x.isNull())).alias("_gaps"))
             .filter(F.col("group_id").isNull() | (F.col("_n") > GRAM_ROWS) | (F.col("_least") < F.greatest("_most", F.lit(1))) | F.col("_gaps"))
             .select(F.col("group_id").alias("_g")))
    apart = bounded_broadcast(cut_lineage(apart))
    same = F.col("group_id").eqNullSafe(F.col("_g"))

    def products(table):
        # Self-contained: executors need only numpy and pyarrow.
        import numpy as np
        import pyarrow as pa
        vectors = pa.concat_arrays(table["_e"].chunks)
        x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        i, j = np.triu_indices(x.shape[1])
        return pa.table({"group_id": pa.repeat(table["group_id"][0], len(i)), "i": i.astype(np.int32), "j": j.astype(np.int32),
                         "g": (x.T @ x / len(x))[i, j]})

    schema = T.StructType([vectors.schema["group_id"], T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                           T.StructField("g", T.DoubleType())])
    whole = rows.join(apart, same, "left_anti").groupBy("group_id").applyInArrow(products, schema)
    # Only the products leave a row, not copies of its vector.
    from_i = lambda x, i: F.transform(F.slice("_e", i + 1, F.size("_e")), lambda y, k: F.struct(
        i.alias("i"), (i + k).alias("j"), (x * y).alias("_x")))
    cells = rows.join(apart, same, "left_semi").select("group_id", F.inline(F.flatten(F.transform("_e", from_i))))
    return whole.unionByName(cells.groupBy("group_id", "i", "j").agg(F.avg("_x").alias("g")))


def gram_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Gram matrix (upper triangle) of each image group's feature channels."""
    return gram(_vectors(spark, folder)).select("group_id", F.col("i").cast("int"), F.col("j").cast("int"), "g")


def feature_distance(spark: SparkSession, folder: str, reference: int | None = None) -> DataFrame:
    """Content distance (matched positions) and style distance (Gram matrices) of every
    group to a reference group, default the smallest group id."""
    vec = _vectors(spark, folder)
    ref = reference if reference is not None else vec.agg(F.min("group_id")).first()[0]
    width = vec.select(F.max(F.size("embedding"))).first()[0]
    ref_rows = vec.filter(F.col("group_id") == F.lit(ref)).select("pos", F.col("embedding").alias("_r"))
    others = vec.filter(F.col("group_id") != F.lit(ref))
    matched = others.join(bounded_broadcast(ref_rows), "pos").select(
        "group_id", F.aggregate(F.zip_with(F.col("embedding").cast("array<double>"), F.col("_r").cast("array<double>"),
                                           lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x).alias("_sq"))
    content = matched.groupBy("group_id").agg((F.sum("_sq") / (F.lit(float(width)) * F.count(F.lit(1)))).alias("content"))
    g_ref = gram(vec.filter(F.col("group_id") == F.lit(ref))).select("i", "j", F.col("g").alias("_gr"))
    g_oth = gram(others)
    weight = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(F.lit(2.0))
    style = (g_oth.join(bounded_broadcast(g_ref), ["i", "j"])
             .groupBy("group_id").agg((F.sum(weight * (F.col("g") - F.col("_gr")) ** 2) /
                                       F.lit(4.0 * float(width) ** 2)).alias("style")))
    groups = others.select("group_id").distinct()
    return groups.join(content, "group_id", "left").join(style, "group_id", "left").select(
        "group_id", "content", "style")


def _adjusted_cosines(spark: SparkSession, folder: str, m: float) -> DataFrame:
    """Cosines of labelled gallery groups to all prototypes; the true class's clamped
    cosine c becomes cos(acos(c) + m), or c - m sin(pi - m) past the fold point."""
    desc = power_mean_pool(spark, folder)
    cos = cosines_to(desc.filter(F.col("split") == "gallery"), "group_id", "descriptor", prototypes(desc))
    truth = desc.filter((F.col("split") == "gallery") & F.col("label").isNotNull()).select(
        "group_id", F.col("label").alias("_t"))
    c = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cosine")))
    adjusted = F.when(c > F.lit(math.cos(math.pi - m)), F.cos(F.acos(c) + F.lit(m))).otherwise(
        c - F.lit(m * math.sin(math.pi - m)))
    return cos.filter(F.col("cosine").isNotNull()).join(truth, "group_id").select(
        "group_id", "_t", "label", F.when(F.col("label") == F.col("_t"), adjusted).otherwise(c).alias("_a"))


def margin_scores(spark: SparkSession, folder: str, s: float = 45.0, m: float = 0.1) -> DataFrame:
    """Scaled, adjusted cosines of labelled gallery groups as ``logits`` in label order,
    with ``label`` as the place of the true class in them."""
    per = _adjusted_cosines(spark, folder, m).groupBy("group_id", "_t").agg(
        F.array_sort(F.collect_list(F.struct("label", (F.lit(s) * F.col("_a")).alias("z")))).alias("_s"))
    place = F.array_position(F.transform("_s", lambda e: e["label"]), F.col("_t")).cast("int") - 1
    return per.select("group_id", place.alias("label"), F.transform("_s", lambda e: e["z"]).alias("logits")).filter("label >= 0")


def margin_logits(spark: SparkSession, folder: str, s: float = 45.0, m: float = 0.1) -> DataFrame:
    """Additive angular-margin softmax loss of each labelled gallery group: all adjusted
    cosines are scaled by s, and loss = -ln softmax at the true class."""
    per = _adjusted_cosines(spark, folder, m).groupBy("group_id", "_t").agg(
        F.max(F.when(F.col("label") == F.col("_t"), F.col("_a"))).alias("adjusted_cosine"),
        F.max(F.lit(s) * F.col("_a")).alias("_mx"),
        F.collect_list(F.lit(s) * F.col("_a")).alias("_l"))
    lse = F.col("_mx") + F.log(F.aggregate("_l", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("_mx"))))
    return per.filter(F.col("adjusted_cosine").isNotNull()).select(
        "group_id", F.col("_t").cast("int").alias("label"), "adjusted_cosine",
        (lse - F.lit(s) * F.col("adjusted_cosine")).alias("loss"))
