"""Evaluation metrics over prediction tables, as grouped aggregates.

Classification losses of the training code are re-aimed here as dataset-level scores
(no gradients) with an optional grouping key.  Segmentation metrics reduce pixels to
per-class sums or confusion counts before anything else, so no image is gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arrays import as_double, log_softmax, nll_at, softmax
from shoptrail.operators.quantiles import value_ranks


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: the chance a random positive outscores a random negative,
    ties counting one half.  Rows are counted per distinct score, the negatives below
    each score come from ``value_ranks`` (balanced even for a huge group), and the AUC
    is one sum.  Returns by..., n, positives, auc (NULL when a class is empty)."""
    by = by or []
    keys = by if by else ["_all"]
    data = df if by else df.withColumn("_all", F.lit(0))
    data = data.filter(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    per_score = data.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_w"))
    ranked, _ = value_ranks(per_score, keys, score, carry=["_pos"])
    part = ranked.groupBy(*keys).agg(
        F.sum(F.col("_pos") * (F.col("_start") + F.col("_w") * 0.5)).alias("_num"),
        F.sum("_pos").alias("positives"), F.sum("_w").alias("_neg"))
    out = part.select(*keys, (F.col("positives") + F.col("_neg")).cast("long").alias("n"),
                      F.col("positives").cast("long").alias("positives"),
                      F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
                             F.col("_num") / (F.col("positives") * F.col("_neg"))).alias("auc"))
    return out.drop("_all") if not by else out


def binary_scores(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                  by: list[str] | None = None) -> DataFrame:
    """Precision, recall and F1 with positive predictions at score > threshold."""
    by = by or []
    pred = F.col(score) > F.lit(float(threshold))
    truth = F.col(label) == 1
    agg = df.groupBy(*by).agg(F.count_if(pred & truth).alias("tp"), F.count_if(pred & ~truth).alias("fp"),
                              F.count_if(~pred & truth).alias("fn"))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    out = agg.select(*by, "tp", "fp", "fn", precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def confusion(df: DataFrame, truth: str, predicted: str, n: Column | int, by: list[str] | None = None) -> DataFrame:
    """Counts of (truth, predicted) pairs, dropping truths outside [0, n)."""
    by = by or []
    nn = F.lit(n) if isinstance(n, int) else n
    ok = F.col(truth).isNotNull() & F.col(predicted).isNotNull() & (F.col(truth) >= 0) & (F.col(truth) < nn)
    return df.filter(ok).groupBy(*by, truth, predicted).agg(F.count(F.lit(1)).alias("count"))


def iou_per_image(conf: DataFrame, group: list[str], classes: int) -> DataFrame:
    """Mean IoU of each image over classes present in truth or prediction, from the
    image's confusion counts."""
    truth_n = conf.groupBy(*group, F.col("truth").alias("c")).agg(F.sum("count").alias("_t"))
    pred_n = conf.groupBy(*group, F.col("predicted").alias("c")).agg(F.sum("count").alias("_p"))
    inter = conf.filter(F.col("truth") == F.col("predicted")).select(*group, F.col("truth").alias("c"),
                                                                       F.col("count").alias("_i"))
    per_class = (truth_n.join(pred_n, [*group, "c"], "full").join(inter, [*group, "c"], "left")
                 .select(*group, "c", F.coalesce("_t", F.lit(0)).alias("_t"), F.coalesce("_p", F.lit(0)).alias("_p"),
                         F.coalesce("_i", F.lit(0)).alias("_i")))
    union = F.col("_t") + F.col("_p") - F.col("_i")
    return (per_class.filter(union > 0).groupBy(*group)
            .agg(F.avg(F.col("_i") / union).alias("score")))


def pooled_iou_scores(conf: DataFrame, group: list[str]) -> DataFrame:
    """Pixel accuracy, mean class accuracy, mean IoU and frequency-weighted IoU from
    pooled confusion counts."""
    truth_n = conf.groupBy(*group, F.col("truth").alias("c")).agg(F.sum("count").alias("_t"))
    pred_n = conf.groupBy(*group, F.col("predicted").alias("c")).agg(F.sum("count").alias("_p"))
    inter = conf.filter(F.col("truth") == F.col("predicted")).select(*group, F.col("truth").alias("c"),
                                                                       F.col("count").alias("_i"))
    per_class = (truth_n.join(pred_n, [*group, "c"], "full").join(inter, [*group, "c"], "left")
                 .select(*group, "c", F.coalesce("_t", F.lit(0)).alias("_t"), F.coalesce("_p", F.lit(0)).alias("_p"),
                         F.coalesce("_i", F.lit(0)).alias("_i")))
    total = per_class.groupBy(*group).agg(F.sum("_t").alias("pixels"), F.sum("_i").alias("_correct"))
    union = F.col("_t") + F.col("_p") - F.col("_i")
    iou = F.when(union > 0, F.col("_i") / union)
    stats = per_class.join(total, group).groupBy(*group).agg(
        F.first("pixels").alias("pixels"), F.first("_correct").alias("_correct"),
        F.avg(F.when(F.col("_t") > 0, F.col("_i") / F.col("_t"))).alias("class_accuracy"),
        F.avg(iou).alias("miou"),
        F.sum(F.when(union > 0, F.col("_t") / F.col("pixels") * iou).otherwise(F.lit(0.0))).alias("fwiou"))
    return stats.select(*group, F.col("pixels").cast("long"), (F.col("_correct") / F.col("pixels")).alias("accuracy"),
                        "class_accuracy", "miou", "fwiou")


def row_nll(logits: str, label: str) -> Column:
    return nll_at(logits, label)


def smoothed_nll(logits: str, label: str, eps: float, variant: int) -> Column:
    """Label-smoothed cross-entropy of one row, in either of two variants."""
    lsm = log_softmax(logits)
    c = F.size(lsm)
    total = F.aggregate(lsm, F.lit(0.0), lambda acc, v: acc + v)
    at = F.element_at(lsm, F.col(label) + 1)
    if variant == 1:
        other = (total - at) * (F.lit(eps) / (c - 1))
        return -(F.lit(1.0 - eps) * at + other)
    return F.lit(1.0 - eps) * (-at) + (F.lit(eps) / c) * (-total)


def focal_terms(logits: str, label: str, gamma: float, weights: list[float] | None) -> tuple[Column, Column]:
    """(weighted focal loss of one row, the row's class weight)."""
    p = F.element_at(softmax(logits), F.col(label) + 1)
    nll = nll_at(logits, label)
    w = F.lit(1.0) if not weights else F.element_at(F.array(*[F.lit(float(x)) for x in weights]), F.col(label) + 1)
    return w * F.pow(F.lit(1.0) - p, F.lit(gamma)) * nll, w


def soft_f1_loss(df: DataFrame, logits: str, label: str, by: list[str], eps: float = 1e-7) -> DataFrame:
    """1 - mean over classes of soft F1 from softmax probabilities and one-hot labels."""
    probs = df.select(*by, F.col(label).alias("_y"), F.posexplode(softmax(logits)).alias("c", "p"))
    y = (F.col("c") == F.col("_y")).cast("double")
    per = probs.groupBy(*by, "c").agg(F.sum(F.col("p") * y).alias("tp"), F.sum(F.col("p") * (1 - y)).alias("fp"),
                                      F.sum((1 - F.col("p")) * y).alias("fn"))
    prec = F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(eps))
    rec = F.col("tp") / (F.col("tp") + F.col("fn") + F.lit(eps))
    f1 = F.lit(2.0) * prec * rec / (prec + rec + F.lit(eps))
    clamped = F.least(F.lit(1 - eps), F.greatest(F.lit(eps), f1))
    return per.groupBy(*by).agg((F.lit(1.0) - F.avg(clamped)).alias("loss"))


def class_sums(pixels: DataFrame, by: list[str], classes: int) -> DataFrame:
    """Per group and class: sum p*y, sum p, sum y over pixels, p = softmax, y = one-hot."""
    cells = pixels.select(*by, F.col("label").alias("_y"), F.posexplode(softmax("logits")).alias("c", "p"))
    y = (F.col("c") == F.col("_y")).cast("double")
    return cells.groupBy(*by, "c").agg(F.sum(F.col("p") * y).alias("py"), F.sum("p").alias("sp"),
                                       F.sum(y).alias("sy"))


def dice_jaccard(sums: DataFrame, by: list[str], kind: str, smooth: float = 0.0, eps: float = 1e-7,
                 log_loss: bool = False, classes: int = 12) -> DataFrame:
    """Multiclass soft Dice or Jaccard score and loss from per-class sums; classes with
    no truth pixel add 0 to the loss but count in its mean over all classes."""
    inter = F.col("py")
    card = F.col("sp") + F.col("sy")
    if kind == "dice":
        score = (F.lit(2.0) * inter + F.lit(smooth)) / F.greatest(card + F.lit(smooth), F.lit(eps))
    else:
        score = (inter + F.lit(smooth)) / F.greatest(card - inter + F.lit(smooth), F.lit(eps))
    present = F.col("sy") > 0
    loss_c = -F.log(score) if log_loss else F.lit(1.0) - score
    return sums.groupBy(*by).agg(
        F.avg(F.when(present, score)).alias(kind),
        (F.sum(F.when(present, loss_c).otherwise(F.lit(0.0))) / F.lit(float(classes))).alias("loss"))


def sigmoid_focal(pixels: DataFrame, by: list[str], gamma: float = 2.0, alpha: float = 0.25) -> DataFrame:
    """One-vs-rest sigmoid focal loss summed over classes, averaged over pixels."""
    cells = pixels.select(*by, F.col("label").alias("_y"), F.posexplode(as_double("logits")).alias("c", "z"))
    t = F.col("c") == F.col("_y")
    # ln p and ln(1 - p) from the logit without overflow
    log_p = -F.log1p(F.exp(-F.abs(F.col("z")))) + F.least(F.col("z"), F.lit(0.0))
    log_1mp = -F.log1p(F.exp(-F.abs(F.col("z")))) - F.greatest(F.col("z"), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    pt = F.when(t, p).otherwise(F.lit(1.0) - p)
    log_pt = F.when(t, log_p).otherwise(log_1mp)
    at = F.when(t, F.lit(alpha)).otherwise(F.lit(1.0 - alpha))
    term = -at * F.pow(F.lit(1.0) - pt, F.lit(gamma)) * log_pt
    per_group = cells.groupBy(*by).agg(F.sum(term).alias("_s"))
    counts = pixels.groupBy(*by).agg(F.count(F.lit(1)).alias("pixels"))
    return counts.join(per_group, by).select(*by, "pixels", (F.col("_s") / F.col("pixels")).alias("loss"))


def soft_iou_images(pixels: DataFrame, by: list[str], image: str = "image_id") -> DataFrame:
    """Mean over images of 1 - sum p y / (sum y + sum p - sum p y), all classes pooled."""
    pr = softmax("logits")
    py = F.element_at(pr, F.col("label") + 1)
    per_img = pixels.groupBy(*by, image).agg(F.sum(py).alias("_i"), F.count(F.lit(1)).alias("_y"),
                                             F.sum(F.aggregate(pr, F.lit(0.0), lambda a, v: a + v)).alias("_p"))
    loss = F.lit(1.0) - F.col("_i") / (F.col("_y") + F.col("_p") - F.col("_i"))
    return per_img.groupBy(*by).agg(F.count(F.lit(1)).alias("images"), F.avg(loss).alias("loss"))


METRICS = {}


def register(name: str):
    def wrap(fn):
        METRICS[name] = fn
        return fn
    return wrap


def evaluate(name: str, *args, **options) -> DataFrame:
    """Run a metric chosen by name; unknown names are errors."""
    if name not in METRICS:
        raise KeyError(f"unknown metric {name!r}; known: {sorted(METRICS)}")
    return METRICS[name](*args, **options)


register("roc_auc")(roc_auc)
register("binary_scores")(binary_scores)
register("confusion")(confusion)
register("soft_f1")(soft_f1_loss)
register("dice")(lambda sums, by, **kw: dice_jaccard(sums, by, "dice", **kw))
register("jaccard")(lambda sums, by, **kw: dice_jaccard(sums, by, "jaccard", **kw))
register("sigmoid_focal")(sigmoid_focal)
register("soft_iou")(soft_iou_images)
