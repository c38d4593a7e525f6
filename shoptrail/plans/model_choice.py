"""Jobs that tell which models, heads and objectives to use, and where models fail."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.arrays import argmax_index, as_double, has_nan, nll_at
from shoptrail.operators import metrics as mt
from shoptrail.plans import descriptors, scores
from shoptrail.session import cut_lineage, scratch_path
from shoptrail.sources import tables as src
from shoptrail.sources.files import write_table


def class_errors(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall and F1 of every class that occurs as ``label`` or ``predicted``."""
    hit = (F.col("label") == F.col("predicted")).cast("int")
    sides = F.array(F.struct(F.col("label").alias("class_id"), F.lit(1).alias("_l"), F.lit(0).alias("_p"), hit.alias("_c")),
                    F.struct(F.col("predicted").alias("class_id"), F.lit(0).alias("_l"), F.lit(1).alias("_p"), F.lit(0).alias("_c")))
    counts = predictions.select(*by, F.inline(sides)).groupBy(*by, "class_id").agg(
        F.sum("_l").alias("labelled"), F.sum("_p").alias("predicted"), F.sum("_c").alias("correct"))
    return counts.select("*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "labelled").alias("recall"),
                         (2 * F.col("correct") / (F.col("labelled") + F.col("predicted"))).alias("f1"))


def attribute_error_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Where the mask, gender and age models fail: scores of every class over all labelled
    items (segment 'all') and apart for each gender that the same model predicts."""
    found = (scores.class_score_rows(spark, folder).filter(F.col("task").isin("mask", "gender", "age"))
             .select("item_id", "task", "model", "label", argmax_index("logits").alias("predicted")).filter("predicted is not null"))
    gender = found.filter("task = 'gender'").select("item_id", "model", F.col("predicted").cast("string").alias("_g"))
    coarse = lambda c: F.when(F.col("task") != "age", F.col(c)).when(F.col(c) < 3, 0).when(F.col(c) < 9, 1).otherwise(2).cast("int").alias(c)
    rows = found.filter("label is not null").join(gender, ["item_id", "model"], "left").select(
        "task", "model", coarse("label"), coarse("predicted"), F.explode(F.array_compact(F.array(F.lit("all"), "_g"))).alias("segment"))
    return class_errors(rows, ["task", "model", "segment"])


def object_class_losses(spark: SparkSession, folder: str, ignored: int = 0, classes: tuple[int, ...] = tuple(range(1, 12)),
                        smooth: float = 0.0, log_loss: bool = False, eps: float = 1e-7) -> DataFrame:
    """Dice, Jaccard and focal loss of each object class against the rest, per model and
    head.  Pixels with the ``ignored`` label are left out.  Dice and Jaccard are 0 for a
    class that no pixel has."""
    pixels = src.read_table(spark, folder, "pixel_scores").filter(F.col("label") != ignored)
    logit = lambda c: F.get("logits", F.lit(c)).cast("double").alias("z")
    cells = pixels.select("model", "head", "label", F.inline(F.array(*[F.struct(F.lit(c).alias("class_id"), logit(c)) for c in classes])))
    y = F.col("label") == F.col("class_id")
    toward = F.when(y, F.col("z")).otherwise(-F.col("z"))            # the logit of the right answer
    wrong = 1 / (1 + F.exp(toward))
    loss = F.log1p(F.exp(-F.abs(toward))) + F.greatest(-toward, F.lit(0.0))
    focus = F.when(toward < 0, 1.0).otherwise(4 * wrong * wrong)
    p = 1 / (1 + F.exp(-F.col("z")))
    sums = cells.groupBy("model", "head", "class_id").agg(
        F.count_if(y).alias("pixels"), F.coalesce(F.sum(F.when(y, p)), F.lit(0.0)).alias("py"), F.sum(p).alias("sp"),
        F.count_if(y).cast("double").alias("sy"), F.sum(focus * loss).alias("_f"), F.sum(focus).alias("_g"))
    key = ["model", "head", "class_id"]
    overlap = lambda kind: mt.dice_jaccard(sums, key, kind, smooth, eps, log_loss, 1).select(*key, F.col("loss").alias(f"{kind}_loss"))
    return (sums.select(*key, "pixels", (F.col("_f") / F.greatest("_g", F.lit(1e-6))).alias("focal_loss"))
            .join(overlap("dice"), key).join(overlap("jaccard"), key)
            .select(*key, "pixels", "dice_loss", "jaccard_loss", "focal_loss"))


def _of_models(losses: DataFrame) -> DataFrame:
    return losses.select(F.concat_ws("/", "task", "model").alias("member"), "loss")


# Objectives of the class models, and of the angular-margin classifier.
LOGIT_LOSSES = {
    "cross_entropy": scores.cross_entropy,
    "focal": lambda spark, folder: scores.focal_loss(spark, folder).filter("norm = 'rows'"),
    "label_smoothing": lambda spark, folder: scores.smoothed_cross_entropy(spark, folder).filter("variant = 1"),
    "f1": scores.soft_f1_loss,
}
MARGIN_LOSSES = ["ce", "focal", "f1focal"]


def _margin_losses(rows: DataFrame) -> DataFrame:
    """One row with a column for each of ``MARGIN_LOSSES``."""
    focal, _ = mt.focal_terms("logits", "label", 1.33, None)
    means = rows.agg(F.avg(nll_at("logits", "label")).alias("ce"), F.avg(focal).alias("focal"))
    f1 = mt.soft_f1_loss(rows.withColumn("_k", F.lit(0)), "logits", "label", ["_k"]).select(F.col("loss").alias("_f1"))
    return means.join(F.broadcast(f1)).select("ce", "focal", (0.4 * F.col("_f1") + 0.6 * F.col("focal")).alias("f1focal"))


def loss_by_name(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Values of the named training objectives, for the class models (source 'logits')
    and the angular-margin classifier (source 'margin').  A name that both know gives
    rows for both; an unknown name ends the job before it reads anything."""
    names = list(dict.fromkeys(names if names is not None else [*LOGIT_LOSSES, *MARGIN_LOSSES]))
    unknown = [n for n in names if n not in LOGIT_LOSSES and n not in MARGIN_LOSSES]
    if unknown:
        raise ValueError(f"unknown losses {unknown}; known: {sorted({*LOGIT_LOSSES, *MARGIN_LOSSES})}")
    parts = [_of_models(LOGIT_LOSSES[n](spark, folder)).select(F.lit("logits").alias("source"), "member", F.lit(n).alias("name"), "loss")
             for n in names if n in LOGIT_LOSSES]
    chosen = [n for n in names if n in MARGIN_LOSSES]
    if chosen:
        found = _margin_losses(cut_lineage(descriptors.margin_scores(spark, folder)))
        parts.append(found.select(F.lit("margin").alias("source"), F.lit("margin").alias("member"), F.inline(F.array(*[
            F.struct(F.lit(n).alias("name"), F.col(n).alias("loss")) for n in chosen]))).filter("loss is not null"))
    if not parts:
        return spark.createDataFrame([], "source string, member string, name string, loss double")
    return reduce(DataFrame.unionByName, parts)


def head_choice(pixels: DataFrame) -> DataFrame:
    """Per model, the mean IoU of its first four and of all five heads on labelled pixels,
    and the number of heads to use.  All five stay unless four are better."""
    place = ["model", "image_id", "y", "x"]
    labelled = pixels.filter(F.col("label").isNotNull() & (F.col("head") < 5))
    heads = labelled.groupBy(*place).agg(F.max("label").alias("label"), F.array_sort(F.collect_list(
        F.struct("head", as_double("logits").alias("l")))).alias("_h"))

    def mean_of(count: int):
        used = F.filter("_h", lambda h: h["head"] < count)
        total = F.aggregate(F.slice(used, 2, 5), F.get(used, F.lit(0))["l"], lambda a, h: F.zip_with(a, h["l"], lambda x, y: x + y))
        return F.struct(F.lit(count).alias("heads"), argmax_index(F.transform(total, lambda v: v / F.size(used))).alias("predicted"))

    rows = heads.select("model", "image_id", F.col("label").alias("truth"), F.inline(F.array(mean_of(4), mean_of(5))))
    group = ["model", "heads", "image_id"]
    images = mt.iou_per_image(mt.confusion(rows, "truth", "predicted", scores.SEG_CLASSES, group), group, scores.SEG_CLASSES)
    value = lambda count: F.avg(F.when(F.col("heads") == count, F.col("score"))).alias(f"miou_{count}")
    per_model = images.groupBy("model").agg(F.count_distinct("image_id").alias("images"), value(4), value(5))
    four = F.col("miou_4") > F.col("miou_5") + 1e-9
    return pixels.select("model").distinct().join(per_model, "model", "left").select(
        "model", F.coalesce("images", F.lit(0)).alias("images"), "miou_4", "miou_5", F.when(four, 4).otherwise(5).alias("heads"))


def ensemble_head_choice(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """How many heads of each segmentation model count, by validation images.  The test
    masks of the ensemble with that choice are written with a header under ``out_path``."""
    pixels = src.read_table(spark, folder, "pixel_scores")
    choice = cut_lineage(head_choice(pixels))
    used = pixels.join(F.broadcast(choice.select("model", "heads")), "model").filter("head < heads").drop("heads")
    write_table(scores.test_masks(spark, folder, used), out_path or scratch_path(spark, "chosen_heads"), "csv")
    return choice


def learned_blend(sessions: DataFrame, folds: int = 5, penalty: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Scores of every session by a logistic blend of its detectors that has not seen the
    session, and the weights of each fold (fold NULL: learned on all labelled sessions).

    ``sessions`` has item_id, model, label and two logits.  A detector without a row for
    a session says nothing there.  Without both labels to learn from, scores are NULL."""
    members = [r.model for r in sessions.select("model").distinct().orderBy("model").collect()]
    lean = F.get("logits", F.lit(1)).cast("double") - F.get("logits", F.lit(0))
    x = F.array(*[F.coalesce(F.max(F.when(F.col("model") == m, lean)), F.lit(0.0)) for m in members]).cast("array<double>")
    rows = sessions.groupBy("item_id").agg(F.max("label").cast("int").alias("label"), x.alias("x"))
    rows = cut_lineage(rows.withColumn("fold", F.when(F.col("label").isNotNull(), F.pmod("item_id", F.lit(folds)).cast("int"))))
    learner = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=1000)
    weights = []
    for fold in [None, *range(folds)]:
        seen = rows.filter(F.col("label").isin(0, 1) & (F.lit(True) if fold is None else F.col("fold") != fold))
        if seen.select("label").distinct().count() == 2:
            model = learner.fit(seen.select(F.col("label").cast("double"), array_to_vector("x").alias("features")))
            weights.append((fold, float(model.intercept), [float(w) for w in model.coefficients]))
    learned = sessions.sparkSession.createDataFrame(weights, "fold int, intercept double, weights array<double>")
    own = F.broadcast(learned.withColumnRenamed("fold", "_fold"))
    total = F.aggregate(F.zip_with("x", "weights", lambda a, w: a * w), F.col("intercept"), lambda a, v: a + v)
    scored = rows.join(own, F.col("fold").eqNullSafe(F.col("_fold")), "left").select(
        "item_id", "label", "fold", (1 / (1 + F.exp(-total))).alias("score"),
        F.aggregate("x", F.lit(0.0), lambda a, v: a + v).alias("plain_sum"))
    named = F.map_from_arrays(F.array(*map(F.lit, members)), F.col("weights")) if members else F.lit(None)
    return scored, learned.select("fold", "intercept", F.explode(named).alias("model", "weight")) if members else learned


def learned_detector_blend(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every session's score from detectors weighed by what other sessions teach.  The
    weights of each fold, and the AUC beside that of the plain sum, are written under
    ``out_path``."""
    sessions = scores.class_score_rows(spark, folder).filter((F.col("task") == "session") & ~has_nan("logits"))
    scored, weights = learned_blend(sessions)
    path = out_path or scratch_path(spark, "detector_blend")
    weights.write.parquet(f"{path}/weights")
    both = F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).alias("value")) for c in ("score", "plain_sum")])
    mt.roc_auc(scored.filter("label is not null").select("label", F.inline(both)), "label", "value", ["source"]).write.parquet(f"{path}/report")
    return scored.drop("plain_sum")
