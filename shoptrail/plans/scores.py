"""Jobs over classifier outputs (class_scores) and segmentation logits (pixel_scores):
predictions, probabilities, metrics, losses, votes, blends and submissions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.arrays import argmax_index, as_double, has_nan, log_softmax, nll_at, sigmoid, softmax
from shoptrail.operators import metrics as mt
from shoptrail.session import cut_lineage, scratch_path
from shoptrail.sources import tables as src
from shoptrail.sources.files import write_table

TWO_CLASS_TASKS = ["gender", "session"]
SEG_CLASSES = 12


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    """class_scores with exact repeats removed (rows equal in item, task and model are copies)."""
    return src.read_table(spark, folder, "class_scores").dropDuplicates(["item_id", "task", "model"])


def class_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item, task and model."""
    return _scores(spark, folder)


def _usable(df: DataFrame) -> DataFrame:
    """Labelled rows with no NaN logit and a label inside the logit range."""
    return df.filter(F.col("label").isNotNull() & ~has_nan("logits") & (F.col("label") >= 0)
                     & (F.col("label") < F.size("logits")))


def predicted_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the largest logit per scored item (lowest on ties, NULL on NaN)."""
    return _scores(spark, folder).select("item_id", "task", "model", "split", "label",
                                         argmax_index("logits").alias("predicted"))


def class_probabilities(spark: SparkSession, folder: str, kind: str = "softmax") -> DataFrame:
    """Softmax, log-softmax or sigmoid of each row's logits; NULL when a logit is NaN."""
    fn = {"softmax": softmax, "log_softmax": log_softmax, "sigmoid": sigmoid}[kind]
    df = _scores(spark, folder)
    return df.select("item_id", "task", "model", F.lit(kind).alias("kind"),
                     F.when(has_nan("logits"), F.lit(None)).otherwise(fn("logits")).alias("probs"))


def _two_class(spark: SparkSession, folder: str) -> DataFrame:
    df = _scores(spark, folder).filter(F.col("task").isin(TWO_CLASS_TASKS))
    return _usable(df).withColumn("score", F.element_at(softmax("logits"), 2))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of each model on each two-class task from labelled rows."""
    return mt.roc_auc(_two_class(spark, folder), "label", "score", ["task", "model"]).select(
        "task", "model", "n", "positives", "auc")


def binary_scores(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 of each model on each two-class task."""
    return mt.binary_scores(_two_class(spark, folder), "label", "score", threshold, ["task", "model"])


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Truth by predicted class counts for every task and model."""
    df = _scores(spark, folder).select("task", "model", "label", F.size("logits").alias("_n"),
                                       argmax_index("logits").alias("predicted"))
    out = mt.confusion(df, "label", "predicted", F.col("_n"), ["task", "model"])
    return out.select("task", "model", F.col("label").alias("truth"), "predicted", "count")


def cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean negative log-likelihood of the true class per task and model."""
    df = _usable(_scores(spark, folder))
    return df.groupBy("task", "model").agg(F.count(F.lit(1)).alias("rows"),
                                           F.avg(nll_at("logits", "label")).alias("loss"))


def smoothed_cross_entropy(spark: SparkSession, folder: str, eps: float = 0.1) -> DataFrame:
    """Label-smoothed cross-entropy per task and model, variants 1 and 2."""
    df = _usable(_scores(spark, folder))
    agg = df.groupBy("task", "model").agg(F.avg(mt.smoothed_nll("logits", "label", eps, 1)).alias("v1"),
                                          F.avg(mt.smoothed_nll("logits", "label", eps, 2)).alias("v2"))
    return agg.select("task", "model", F.explode(F.array(
        F.struct(F.lit(1).alias("variant"), F.col("v1").alias("loss")),
        F.struct(F.lit(2).alias("variant"), F.col("v2").alias("loss")))).alias("_e")).select(
        "task", "model", "_e.variant", "_e.loss")


def focal_loss(spark: SparkSession, folder: str, gamma: float = 2.0, weights: list[float] | None = None) -> DataFrame:
    """Focal loss per task and model, normalised by rows and by summed class weights."""
    df = _usable(_scores(spark, folder))
    term, w = mt.focal_terms("logits", "label", gamma, weights)
    agg = df.groupBy("task", "model").agg(F.sum(term).alias("_s"), F.count(F.lit(1)).alias("_n"), F.sum(w).alias("_w"))
    return agg.select("task", "model", F.explode(F.array(
        F.struct(F.lit("rows").alias("norm"), (F.col("_s") / F.col("_n")).alias("loss")),
        F.struct(F.lit("weights").alias("norm"), (F.col("_s") / F.col("_w")).alias("loss")))).alias("_e")).select(
        "task", "model", "_e.norm", "_e.loss")


def soft_f1_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Soft macro-F1 loss per task and model."""
    return mt.soft_f1_loss(_usable(_scores(spark, folder)), "logits", "label", ["task", "model"])


def majority_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Class predicted by most models per item and task, smallest class on ties."""
    pred = predicted_classes(spark, folder).filter(F.col("predicted").isNotNull())
    per = pred.groupBy("item_id", "task", "predicted").agg(F.count(F.lit(1)).alias("_c"))
    return per.groupBy("item_id", "task").agg(
        F.max(F.struct("_c", (-F.col("predicted")).alias("_np"))).alias("_b"),
        F.sum("_c").alias("models")).select(
        "item_id", "task", (-F.col("_b._np")).cast("int").alias("predicted"),
        F.col("_b._c").cast("int").alias("votes"), F.col("models").cast("int"))


def _summed_argmax(df: DataFrame) -> DataFrame:
    """Per (item, task): element-wise sum of the logits of all usable models, then argmax."""
    cells = df.filter(~has_nan("logits")).select("item_id", "task", F.posexplode(as_double("logits")).alias("i", "v"))
    summed = cells.groupBy("item_id", "task", "i").agg(F.sum("v").alias("v"))
    arr = summed.groupBy("item_id", "task").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_s"))
    return arr.select("item_id", "task", argmax_index(F.transform("_s", lambda s: s["v"])).alias("pred"))


def combine_attributes(scores: DataFrame, split: str) -> DataFrame:
    """ans = 6 B + 3 C + coarse(A) from summed mask, gender and age logits of one split;
    coarse(A) is 0 below 3, 1 below 9, else 2.  NULL when a task has no usable row."""
    df = scores.filter((F.col("split") == split) & F.col("task").isin("mask", "gender", "age"))
    pred = _summed_argmax(df)
    wide = pred.groupBy("item_id").agg(
        F.max(F.when(F.col("task") == "mask", F.col("pred"))).alias("b"),
        F.max(F.when(F.col("task") == "gender", F.col("pred"))).alias("c"),
        F.max(F.when(F.col("task") == "age", F.col("pred"))).alias("a"))
    items = df.select("item_id").distinct()
    coarse = F.when(F.col("a") < 3, 0).when(F.col("a") < 9, 1).when(F.col("a") >= 9, 2)
    return items.join(wide, "item_id", "left").select(
        "item_id", (F.lit(6) * F.col("b") + F.lit(3) * F.col("c") + coarse).cast("int").alias("ans"))


def attribute_submission(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """18-class answer per test image from combined attribute predictions; also written
    as a header CSV (item_id, ans) under the shared checkpoint folder or ``out_path``."""
    sub = combine_attributes(_scores(spark, folder), "test")
    path = out_path or scratch_path(spark, "attribute_submission")
    write_table(sub, path, "csv")
    return sub


def macro_scores(df: DataFrame, source: str, truth: str, pred: str) -> DataFrame:
    """Accuracy and macro F1 (classes present in truth or prediction) of one source."""
    tp = df.filter(F.col(truth) == F.col(pred)).groupBy(F.col(truth).alias("c")).agg(F.count(F.lit(1)).alias("tp"))
    tn = df.groupBy(F.col(truth).alias("c")).agg(F.count(F.lit(1)).alias("t"))
    pn = df.groupBy(F.col(pred).alias("c")).agg(F.count(F.lit(1)).alias("p"))
    per = tn.join(pn, "c", "full").join(tp, "c", "left").select(
        "c", F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("p", F.lit(0)).alias("p"), F.coalesce("tp", F.lit(0)).alias("tp"))
    f1 = F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / (F.col("t") + F.col("p")))
    macro = per.agg(F.avg(f1).alias("macro_f1")).withColumn("_k", F.lit(0))
    acc = df.agg(F.count(F.lit(1)).alias("items"), F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))
    return acc.withColumn("_k", F.lit(0)).join(macro, "_k").select(F.lit(source).alias("source"), "items", "accuracy", "macro_f1")


def attribute_val_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and macro F1 on validation images of the combined prediction and of
    each model's direct 18-class prediction."""
    scores = _scores(spark, folder)
    truth = (scores.filter((F.col("task") == "class") & (F.col("split") == "val") & F.col("label").isNotNull())
             .select("item_id", F.col("label").alias("truth")).distinct())
    combined = combine_attributes(scores, "val").filter(F.col("ans").isNotNull()).join(truth, "item_id")
    out = macro_scores(combined, "combined", "truth", "ans")
    direct = (scores.filter((F.col("task") == "class") & (F.col("split") == "val"))
              .select("item_id", "model", argmax_index("logits").alias("pred")).filter(F.col("pred").isNotNull())
              .join(truth, "item_id"))
    models = [r.model for r in direct.select("model").distinct().orderBy("model").collect()]
    for m in models:
        out = out.unionByName(macro_scores(direct.filter(F.col("model") == m), m, "truth", "pred"))
    return out


def model_trios(scores: DataFrame) -> DataFrame:
    """How well every choice of a mask, a gender and an age model tells the combined
    class of validation items.  Each item counts once per choice, all choices in one pass."""
    val = scores.filter(F.col("split") == "val")
    tasks = ["mask", "gender", "age"]
    usable = val.filter(F.col("task").isin(*tasks) & ~has_nan("logits") & (F.size("logits") > 0))
    models = {t: [] for t in tasks}
    for row in val.filter(F.col("task").isin(*tasks)).select("task", "model").distinct().orderBy("task", "model").collect():
        models[row.task].append(row.model)
    truth = val.filter((F.col("task") == "class") & F.col("label").isNotNull()).select("item_id", F.col("label").alias("truth")).distinct()
    # One map per item from task and model to the predicted index.
    found = usable.groupBy("item_id").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat_ws("/", "task", "model"), argmax_index("logits")))).alias("p"))
    full = found.filter(F.size("p") == sum(map(len, models.values()))).join(truth, "item_id")
    age = F.col("p")[F.concat(F.lit("age/"), F.col("age_model"))]
    trios = scores.sparkSession.createDataFrame(list(product(*models.values())), "mask_model string, gender_model string, age_model string")
    answer = (6 * F.col("p")[F.concat(F.lit("mask/"), F.col("mask_model"))] + 3 * F.col("p")[F.concat(F.lit("gender/"), F.col("gender_model"))]
              + F.when(age < 3, 0).when(age < 9, 1).otherwise(2))
    names = ["mask_model", "gender_model", "age_model"]
    listed = F.array(*[F.struct(*[F.lit(m).alias(n) for m, n in zip(trio, names)]) for trio in product(*models.values())])
    counts = (full.select("p", "truth", F.inline(listed)).select(*names, "truth", answer.alias("answer"))
              .groupBy(*names, "truth", "answer").agg(F.count(F.lit(1)).alias("n")))
    both = F.array(F.struct(F.col("truth").alias("c"), F.col("n").alias("t"), F.lit(0).cast("long").alias("a")),
                   F.struct(F.col("answer").alias("c"), F.lit(0).cast("long").alias("t"), F.col("n").alias("a")))
    per_class = (counts.select(*names, F.when(F.col("truth") == F.col("answer"), F.col("n")).otherwise(0).alias("hit"), F.inline(both))
                 .groupBy(*names, "c").agg(F.sum("t").alias("t"), F.sum("a").alias("a"), (F.sum("hit") / 2).alias("hit")))
    scored = per_class.groupBy(*names).agg(F.sum("t").alias("items"), F.sum("hit").cast("long").alias("correct"),
                                           F.avg(2 * F.col("hit") / (F.col("t") + F.col("a"))).alias("macro_f1"))
    none = F.lit(0).cast("long")
    return (trios.join(scored, names, "left")
            .select(*names, F.coalesce("items", none).alias("items"), F.coalesce("correct", none).alias("correct"),
                    (F.col("correct") / F.col("items")).alias("accuracy"), "macro_f1")
            .withColumn("place", F.rank().over(Window.orderBy(F.desc("correct")))))


def attribute_model_search(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Every trio of attribute models with its validation scores; the best trio's class
    of every test item is written with a header under ``out_path``."""
    scores = _scores(spark, folder)
    trios = cut_lineage(model_trios(scores))
    best = trios.orderBy("place", "mask_model", "gender_model", "age_model").first()
    if best:
        chosen = scores.filter((F.col("model") == F.when(F.col("task") == "mask", best.mask_model)
                                .when(F.col("task") == "gender", best.gender_model).otherwise(best.age_model)))
        write_table(combine_attributes(chosen, "test"), out_path or scratch_path(spark, "best_attribute_models"), "csv")
    return trios


def _sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _scores(spark, folder).filter((F.col("task") == "session") & ~has_nan("logits"))


def blend(sessions: DataFrame, mode: str = "sum", weights: dict[str, float] | None = None,
          member: str | None = None) -> DataFrame:
    """Element-wise combination of member logits per session: plain sum, weighted sum
    (weights normalised to 1) or one chosen member."""
    df = sessions
    if mode == "member":
        if member is None:
            raise ValueError("mode 'member' needs a model name")
        df = df.filter(F.col("model") == member)
        w = F.lit(1.0)
    elif mode == "weighted":
        if not weights:
            raise ValueError("mode 'weighted' needs per-model weights")
        total = float(sum(weights.values()))
        w = F.coalesce(*[F.when(F.col("model") == k, F.lit(v / total)) for k, v in weights.items()], F.lit(0.0))
        df = df.filter(F.col("model").isin(list(weights)))
    elif mode == "sum":
        w = F.lit(1.0)
    else:
        raise ValueError(f"unknown blend mode {mode!r}")
    cells = df.select("item_id", "model", w.alias("_w"), F.posexplode(as_double("logits")).alias("i", "v"))
    summed = cells.groupBy("item_id", "i").agg(F.sum(F.col("_w") * F.col("v")).alias("v"),
                                               F.count_distinct("model").alias("_m"))
    arr = summed.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("_s"),
                                        F.max("_m").alias("members"))
    logits = F.transform("_s", lambda s: s["v"])
    return arr.select("item_id", logits.alias("logits"), argmax_index(logits).alias("predicted"),
                      F.element_at(softmax(logits), 2).alias("probability"), F.col("members").cast("int"))


def blend_scores(spark: SparkSession, folder: str, mode: str = "sum", weights: dict[str, float] | None = None,
                 member: str | None = None) -> DataFrame:
    """Blended two-class session logits, predicted class and probability of class 1."""
    return blend(_sessions(spark, folder), mode, weights, member)


def blended_session_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and F1 of the summed blend and of each member against session labels."""
    sessions = _sessions(spark, folder)
    labels = sessions.filter(F.col("label").isNotNull()).select("item_id", "label").distinct()
    bl = blend(sessions).select("item_id", F.lit("blend").alias("source"), F.col("probability").alias("p"))
    members = sessions.select("item_id", F.col("model").alias("source"),
                              F.element_at(softmax("logits"), 2).alias("p"))
    rows = bl.unionByName(members).join(labels, "item_id")
    auc = mt.roc_auc(rows, "label", "p", ["source"])
    f1 = mt.binary_scores(rows, "label", "p", 0.5, ["source"]).select("source", "f1")
    return auc.join(f1, "source").select("source", "n", "auc", "f1")


# ---- segmentation scores -------------------------------------------------------------


def _pixels(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_table(spark, folder, "pixel_scores")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return _pixels(spark, folder).filter(F.col("label").isNotNull())


def mean_iou(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and head: IoU over classes present in each image, averaged over images."""
    px = _labelled(spark, folder).select("model", "head", "image_id", "label", argmax_index("logits").alias("pred"))
    conf = mt.confusion(px, "label", "pred", SEG_CLASSES, ["model", "head", "image_id"]).withColumnRenamed(
        "label", "truth").withColumnRenamed("pred", "predicted")
    per_img = mt.iou_per_image(conf, ["model", "head", "image_id"], SEG_CLASSES)
    return per_img.groupBy("model", "head").agg(F.count(F.lit(1)).alias("images"), F.avg("score").alias("miou"))


def pooled_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel accuracy, class accuracy, pooled mean IoU and frequency-weighted IoU."""
    px = _labelled(spark, folder).select("model", "head", "label", argmax_index("logits").alias("pred"))
    conf = mt.confusion(px, "label", "pred", SEG_CLASSES, ["model", "head"]).withColumnRenamed(
        "label", "truth").withColumnRenamed("pred", "predicted")
    return mt.pooled_iou_scores(conf, ["model", "head"])


def sigmoid_focal_loss(spark: SparkSession, folder: str, gamma: float = 2.0, alpha: float = 0.25) -> DataFrame:
    """One-vs-rest sigmoid focal loss per model and head."""
    return mt.sigmoid_focal(_labelled(spark, folder), ["model", "head"], gamma, alpha)


def dice_score(spark: SparkSession, folder: str, smooth: float = 0.0, eps: float = 1e-7,
               log_loss: bool = False) -> DataFrame:
    """Multiclass soft Dice score and loss per model and head."""
    sums = mt.class_sums(_labelled(spark, folder), ["model", "head"], SEG_CLASSES)
    return mt.dice_jaccard(sums, ["model", "head"], "dice", smooth, eps, log_loss, SEG_CLASSES)


def jaccard_score(spark: SparkSession, folder: str, smooth: float = 0.0, eps: float = 1e-7,
                  log_loss: bool = False) -> DataFrame:
    """Multiclass soft Jaccard score and loss per model and head."""
    sums = mt.class_sums(_labelled(spark, folder), ["model", "head"], SEG_CLASSES)
    return mt.dice_jaccard(sums, ["model", "head"], "jaccard", smooth, eps, log_loss, SEG_CLASSES)


def soft_iou_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Soft IoU loss per image, averaged over images, per model and head."""
    return mt.soft_iou_images(_labelled(spark, folder), ["model", "head"])


def combined_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Composite objectives: focal + Dice for segmentation members, 0.4 soft-F1 + 0.6
    focal (gamma 1.33) for classification members."""
    seg = sigmoid_focal_loss(spark, folder).join(dice_score(spark, folder).select("model", "head", F.col("loss").alias("_d")),
                                                 ["model", "head"])
    seg = seg.select(F.lit("seg").alias("kind"), F.concat_ws("/", "model", F.col("head").cast("string")).alias("member"),
                     (F.col("loss") + F.col("_d")).alias("loss"))
    df = _usable(_scores(spark, folder))
    term, _ = mt.focal_terms("logits", "label", 1.33, None)
    focal = df.groupBy("task", "model").agg(F.avg(term).alias("_f"))
    f1 = mt.soft_f1_loss(df, "logits", "label", ["task", "model"]).withColumnRenamed("loss", "_s")
    cls = focal.join(f1, ["task", "model"]).select(
        F.lit("cls").alias("kind"), F.concat_ws("/", "task", "model").alias("member"),
        (F.lit(0.4) * F.col("_s") + F.lit(0.6) * F.col("_f")).alias("loss"))
    return seg.unionByName(cls)


def deep_supervision_loss(spark: SparkSession, folder: str, smoothing: float = 0.1) -> DataFrame:
    """The segmentation training objective per model: label-smoothed cross-entropy summed
    over its heads, plus the binary cross-entropy of which classes are in an image.  The
    largest head-0 probability of a class in an image stands in for the presence branch."""
    px = _labelled(spark, folder).withColumn("_lp", log_softmax(as_double("logits")))
    every = F.aggregate("_lp", F.lit(0.0), lambda total, v: total - v)
    term = (1 - smoothing) * -F.get("_lp", F.col("label")) + smoothing / SEG_CLASSES * every
    heads = px.groupBy("model", "head").agg(F.avg(term).alias("_l")).groupBy("model").agg(F.sum("_l").alias("head_loss"))
    seen = px.filter("head = 0").groupBy("model", "image_id").agg(
        F.collect_set("label").alias("_t"), *[F.max(F.get("_lp", F.lit(c))).alias(f"_s{c}") for c in range(SEG_CLASSES)])
    floor = lambda log: F.greatest(log, F.lit(-100.0))
    losses = [-F.when(F.lit(c == 0) | F.array_contains("_t", F.lit(c)), floor(F.col(f"_s{c}")))
              .otherwise(floor(F.log1p(-F.exp(f"_s{c}")))) for c in range(SEG_CLASSES)]
    presence = seen.select("model", (sum(F.coalesce(l, F.lit(100.0)) for l in losses) / SEG_CLASSES).alias("_p")).groupBy("model").agg(
        F.avg("_p").alias("presence_loss"))
    images = px.groupBy("model").agg(F.count_distinct("image_id").alias("images"))
    return images.join(heads, "model").join(presence, "model", "left").select(
        "model", "images", "head_loss", "presence_loss", (F.col("head_loss") + F.col("presence_loss")).alias("loss"))


def gate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel class probabilities multiplied by the image's class presence (the largest
    head-0 probability of each class in the image), per model."""
    px = _pixels(spark, folder).withColumn("_p", softmax("logits"))
    cells = px.filter(F.col("head") == 0).select("image_id", "model", F.posexplode("_p").alias("c", "v"))
    pres = cells.groupBy("image_id", "model", "c").agg(F.max("v").alias("v"))
    pres_arr = pres.groupBy("image_id", "model").agg(F.array_sort(F.collect_list(F.struct("c", "v"))).alias("_s")) \
        .select("image_id", "model", F.transform("_s", lambda s: s["v"]).alias("_pres"))
    return px.join(pres_arr, ["image_id", "model"], "left").select(
        "image_id", "y", "x", "model", "head", F.zip_with("_p", "_pres", lambda a, b: a * b).alias("gated"))


def ensemble_classes(pixels: DataFrame, heads: int = 5) -> DataFrame:
    """Per pixel: mean of heads 0..heads-1 per model, summed over models, argmax."""
    cells = pixels.filter(F.col("head") < heads).select(
        "image_id", "y", "x", "model", F.posexplode(as_double("logits")).alias("c", "v"))
    per_model = cells.groupBy("image_id", "y", "x", "model", "c").agg(F.avg("v").alias("v"))
    summed = per_model.groupBy("image_id", "y", "x", "c").agg(F.sum("v").alias("v"))
    arr = summed.groupBy("image_id", "y", "x").agg(F.array_sort(F.collect_list(F.struct("c", "v"))).alias("_s"))
    return arr.select("image_id", "y", "x", argmax_index(F.transform("_s", lambda s: s["v"])).alias("cls"))


def ensemble_mean_iou(spark: SparkSession, folder: str) -> DataFrame:
    """Mean IoU of the head-averaged, model-summed ensemble on labelled images."""
    px = _labelled(spark, folder)
    ens = ensemble_classes(px)
    truth = px.select("image_id", "y", "x", "label").dropDuplicates(["image_id", "y", "x"])
    joined = ens.join(truth, ["image_id", "y", "x"])
    conf = mt.confusion(joined, "label", "cls", SEG_CLASSES, ["image_id"]).withColumnRenamed(
        "label", "truth").withColumnRenamed("cls", "predicted")
    per_img = mt.iou_per_image(conf, ["image_id"], SEG_CLASSES)
    return per_img.agg(F.count(F.lit(1)).alias("images"), F.avg("score").alias("miou"))


def resize_masks(classes: DataFrame, src_h: int, src_w: int, out_h: int, out_w: int, value: str = "cls") -> DataFrame:
    """Nearest-neighbour resampling of per-pixel class grids: target cell (r, c) takes the
    source pixel (floor(r src_h / out_h), floor(c src_w / out_w)).  Each source pixel is
    matched by an equi-join on its coordinates, so images are never gathered."""
    ys = [(r, (r * src_h) // out_h) for r in range(out_h)]
    xs = [(c, (c * src_w) // out_w) for c in range(out_w)]
    spark = classes.sparkSession
    ymap = spark.createDataFrame(ys, "r int, y int")
    xmap = spark.createDataFrame(xs, "c int, x int")
    return (classes.join(F.broadcast(ymap), "y").join(F.broadcast(xmap), "x")
            .select("image_id", F.col("r").alias("y"), F.col("c").alias("x"), value))


def mask_strings(classes: DataFrame) -> DataFrame:
    """Row-major class ids per image, joined by single spaces."""
    arr = classes.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct("y", "x", "cls"))).alias("_s"))
    return arr.select("image_id", F.array_join(F.transform("_s", lambda s: s["cls"].cast("string")), " ")
                      .alias("prediction_string"))


def test_masks(spark: SparkSession, folder: str, pixels: DataFrame, heads: int = 5) -> DataFrame:
    """Ensemble mask string of every test image (4 x 4 from the 8 x 8 grid)."""
    images = src.read_table(spark, folder, "seg_images").filter(F.col("split") == "test").select("image_id", "file_name")
    px = pixels.join(images.select("image_id"), "image_id", "left_semi")
    return mask_strings(resize_masks(ensemble_classes(px, heads), 8, 8, 4, 4)).join(images, "image_id").select(
        "image_id", "file_name", "prediction_string")


def mask_ensemble_submission(spark: SparkSession, folder: str, heads: int = 5, out_path: str | None = None) -> DataFrame:
    """Ensemble mask string per test image, also written as a header CSV under the shared
    checkpoint folder or ``out_path``."""
    sub = test_masks(spark, folder, _pixels(spark, folder), heads)
    path = out_path or scratch_path(spark, "mask_submission")
    write_table(sub, path, "csv")
    return sub


_DISTINCT_SCORES = "(select distinct on (item_id, task, model) * from class_scores)"
_ARGMAX = ("case when len(logits) = 0 or list_bool_or(list_transform(logits, lambda v: isnan(v))) then null "
           "else (list_position(logits, list_max(logits)) - 1)::int end")

PREDICTED_CLASSES_SQL = f"""
select item_id, task, model, split, label, {_ARGMAX} as predicted from {_DISTINCT_SCORES}
"""

CONFUSION_COUNTS_SQL = f"""
select task, model, label as truth, predicted, count(*) as count from (
  select task, model, label, len(logits) as n, {_ARGMAX} as predicted from {_DISTINCT_SCORES})
where label is not null and predicted is not null and label >= 0 and label < n
group by all
"""

CROSS_ENTROPY_SQL = f"""
with r as (select task, model, logits, label from {_DISTINCT_SCORES}
           where label is not null and label >= 0 and label < len(logits)
             and not list_bool_or(list_transform(logits, lambda v: isnan(v))))
select task, model, count(*) as rows,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda v: exp(v - list_max(logits)))))
           - logits[label + 1]) as loss
from r group by all
"""

MAJORITY_VOTE_SQL = f"""
with p as (select item_id, task, {_ARGMAX} as predicted from {_DISTINCT_SCORES}),
c as (select item_id, task, predicted, count(*) as votes from p where predicted is not null group by all)
select item_id, task, arg_max(predicted, votes * 1000 - predicted)::int as predicted, max(votes)::int as votes,
       sum(votes)::int as models
from c group by all
"""

MEAN_IOU_SQL = """
with px as (select distinct on (image_id, y, x, model, head) * from pixel_scores where label is not null),
p as (select model, head, image_id, label as t, (list_position(logits, list_max(logits)) - 1) as p from px),
cls as (select model, head, image_id, unnest(range(0, 12)) as c from (select distinct model, head, image_id from p)),
iou as (select cls.model, cls.head, cls.image_id, cls.c,
               count(*) filter (where p.t = cls.c and p.p = cls.c) as i,
               count(*) filter (where p.t = cls.c or p.p = cls.c) as u
        from cls join p using (model, head, image_id) group by all)
select model, head, count(distinct image_id) as images, avg(score) as miou from (
  select model, head, image_id, avg(i / u) as score from iou where u > 0 group by all) group by all
"""
