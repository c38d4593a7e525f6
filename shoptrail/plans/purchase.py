"""The monthly purchase-prediction job and its parts: training frames, folds,
out-of-fold boosted trees, fold reports and importances, parameter sweep, the
period-set blend, the submission file and the log ingest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import shift_month
from shoptrail.operators import features as feat
from shoptrail.operators import labels as lab
from shoptrail.operators import model as mdl
from shoptrail.operators.drift import feature_drift as drift
from shoptrail.operators.metrics import roc_auc
from shoptrail.operators.prep import encode_strings
from shoptrail.session import cut_lineage, scratch_path
from shoptrail.sources import tables as src
from shoptrail.sources.files import write_predictions, write_table
from shoptrail.sources.ingest import ingest

TARGET_MONTH = "2011-12"
THRESHOLD = 300.0
FILL = -2.0
ACTIVITY = ["count_m", "sum_m", "mean_m", "band_code"]


@dataclass
class Frames:
    train: DataFrame        # customer_id, label, features array<double>
    test: DataFrame         # customer_id, features array<double>
    feature_names: list[str]


def multi_month_blocks(lines: DataFrame, months: list[str], periods: list[feat.Period]) -> DataFrame:
    """Period blocks of several reference months in one pass: lines are tagged with every
    (month, period) they fall in, so the windows and the aggregate run once for all.
    Returns the block rows with ``_month`` and ``period`` split back out."""
    bounds = {f"{m}/{p.label}": b for m in months for p, b in zip(periods, feat.period_bounds(m, periods).values())}
    blocks = feat.statistics_of(feat.tag_periods(lines, months[0], bounds))
    key = F.split("period", "/")
    return blocks.withColumn("_month", key[0]).withColumn("period", key[1])


def month_features(lines: DataFrame, months: list[str], periods: list[feat.Period],
                   blocks: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Per month and population customer: all period blocks as one array, in period
    order (NULL where the customer had no period line), and the activity features.
    ``blocks`` may hold these and more periods of the months (see ``multi_month_blocks``)."""
    blocks = blocks or multi_month_blocks(lines, months, periods)
    names = feat.feature_names()
    packed = blocks.select("_month", "customer_id", "period", F.array(*[F.col(n).cast("double") for n in names]).alias("_v"))
    per_cust = packed.groupBy("_month", "customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "_v"))).alias("_m"))
    empty = F.array_repeat(F.lit(None).cast("double"), len(names))
    arr = F.concat(*[F.coalesce(F.col("_m")[p.label], empty) for p in periods])
    out = feat.activity_of_months(lines, months).join(per_cust, ["_month", "customer_id"], "left")
    all_names = [f"p{p.label}_{n}" for p in periods for n in names]
    return out.select("_month", "customer_id", F.coalesce(arr, F.array_repeat(F.lit(None).cast("double"), len(all_names)))
                      .alias("_blocks"), "count_m", "sum_m", "mean_m", "band", "band_name"), all_names


def raw_frames(lines: DataFrame, train_month: str, test_month: str,
               periods: list[feat.Period], blocks: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Both months' unfilled feature rows (_f = 'train' or 'test'), band encoded over both."""
    both, names = month_features(lines, [train_month, test_month], periods, blocks)
    coded = encode_strings(both, ["band_name"], {"band_name": "band_code"})
    raw = coded.select(F.when(F.col("_month") == train_month, "train").otherwise("test").alias("_f"), "customer_id",
                       F.concat("_blocks", F.array(*[F.col(c).cast("double") for c in ACTIVITY])).alias("_raw"))
    return raw, names + ACTIVITY


def finish_frames(raw: DataFrame, names: list[str], labels: DataFrame, fill: float = FILL) -> Frames:
    """Fill missing values with ``fill`` and attach the training labels."""
    frame = raw.select("_f", "customer_id", F.transform("_raw", lambda v: F.coalesce(v, F.lit(float(fill))))
                       .alias("features"))
    train = frame.filter(F.col("_f") == "train").drop("_f").join(labels.select("customer_id", "label"), "customer_id")
    test = frame.filter(F.col("_f") == "test").drop("_f")
    return Frames(train.select("customer_id", "label", "features"), test, names)


def training_frames_of(lines: DataFrame, train_month: str, test_month: str, periods: list[feat.Period],
                       threshold: float = THRESHOLD, fill: float = FILL) -> Frames:
    """Labels, period blocks and activity features for a training and a test month;
    the band is encoded over both frames and missing values are filled with ``fill``."""
    raw, names = raw_frames(lines, train_month, test_month, periods)
    return finish_frames(raw, names, lab.spend_labels(lines, train_month, threshold), fill)


def _frames(spark: SparkSession, folder: str, target_month: str, periods: list[feat.Period] | None = None,
            threshold: float = THRESHOLD, fill: float = FILL, materialise: bool = True) -> Frames:
    lines = src.order_lines(spark, folder)
    fr = training_frames_of(lines, shift_month(target_month, -1), target_month, periods or feat.DEFAULT_PERIODS,
                            threshold, fill)
    if materialise:
        return Frames(cut_lineage(fr.train), cut_lineage(fr.test), fr.feature_names)
    return fr


def training_frames(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Both frames in one table: frame ('train' or 'test'), customer_id, label (NULL on
    test rows) and the feature array (eleven period blocks plus activity features)."""
    fr = _frames(spark, folder, target_month, materialise=False)
    return (fr.train.select(F.lit("train").alias("frame"), "customer_id", "label", "features")
            .unionByName(fr.test.select(F.lit("test").alias("frame"), "customer_id",
                                        F.lit(None).cast("int").alias("label"), "features")))


def stratified_folds(spark: SparkSession, folder: str, month: str = "2011-11", k: int = 10, seed: int = 42) -> DataFrame:
    """Fold of every training customer, keeping label shares."""
    labels = lab.spend_labels(src.order_lines(spark, folder), month)
    return mdl.stratified_folds(labels.select("customer_id", "label"), k, seed)


def _oof(spark: SparkSession, folder: str, target_month: str, k: int = 10, periods=None, threshold: float = THRESHOLD,
         fill: float = FILL, params: mdl.BoostParams | None = None) -> tuple[Frames, mdl.OofResult]:
    fr = _frames(spark, folder, target_month, periods, threshold, fill)
    return fr, mdl.oof_predict(fr.train, fr.test, fr.feature_names, k, params)


def oof_predict(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10) -> DataFrame:
    """Out-of-fold scores of training customers and fold-averaged test scores."""
    _, res = _oof(spark, folder, target_month, k)
    return res.scores


def fold_report(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10) -> DataFrame:
    """Per-fold, mean and pooled out-of-fold AUC of the purchase model."""
    fr, res = _oof(spark, folder, target_month, k)
    return mdl.fold_report(res.scores, fr.train)


def fold_importance(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10) -> DataFrame:
    """Normalised impurity-gain importance of every feature per fold and averaged."""
    _, res = _oof(spark, folder, target_month, k)
    return res.importances


def write_submission(scores: DataFrame, population: DataFrame, path: str) -> DataFrame:
    """Write the test scores onto the population template, and read the file back."""
    tests = scores.filter(F.col("frame") == "test").select("customer_id", F.col("score").alias("probability"))
    return write_predictions(population, tests, "customer_id", path).rows


def purchase_prediction_run(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10,
                            out_path: str | None = None) -> DataFrame:
    """End to end: declared-schema read, labels, eleven period blocks, activity
    features, encoding and fill, stratified folds, out-of-fold boosted trees, and a
    submission file of purchase probabilities for the target month's population."""
    fr, res = _oof(spark, folder, target_month, k)
    scores = cut_lineage(res.scores)
    path = out_path or scratch_path(spark, "purchase_submission")
    report = mdl.fold_report(scores, fr.train)
    report.write.parquet(path + "_fold_report")
    res.importances.write.parquet(path + "_importances")
    pop = lab.population(src.order_lines(spark, folder), target_month)
    return write_submission(scores, pop, path)


def parameter_sweep(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH,
                    fills: tuple[float, ...] = (0.0, -1.0, -2.0), thresholds: tuple[float, ...] = (300.0, 310.0, 320.0, 330.0),
                    fold_counts: tuple[int, ...] = (5, 10), params: mdl.BoostParams | None = None) -> DataFrame:
    """Pooled out-of-fold AUC of the purchase model for every fill, threshold and fold
    count.  The period blocks do not depend on the grid, so they are built and
    checkpointed once; each setting only relabels, refills and refits.  ``params`` holds
    for all settings."""
    lines = src.order_lines(spark, folder)
    train_month = shift_month(target_month, -1)
    raw, names = raw_frames(lines, train_month, target_month, feat.DEFAULT_PERIODS)
    raw = cut_lineage(raw.filter("_f = 'train'"))
    labels = [cut_lineage(lab.spend_labels(lines, train_month, t).select("customer_id", "label")) for t in thresholds]
    settings = [(n, k) for n in range(len(thresholds)) for k in fold_counts]
    counts = [k for _, k in settings]
    frames = [finish_frames(raw, names, labels[0], fill).train.select("customer_id", "features") for fill in fills]
    folds = mdl.with_folds([labels[n] for n, _ in settings], counts)
    trained = mdl.cross_validate(frames, [folds] * len(frames), counts, params)
    oof = reduce(DataFrame.unionByName, [trained.oof(d).withColumn("fill", F.lit(float(fill))) for d, fill in enumerate(fills)])
    auc = roc_auc(oof, "label", "score", ["fill", "labelling"])
    named = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("labelling") + 1)
    return auc.select("fill", named([float(thresholds[n]) for n, _ in settings]).alias("threshold"),
                      named(counts).alias("folds"), "positives", "auc")


def consecutive_periods(width: int, months: int = 22) -> list[feat.Period]:
    """Non-overlapping month periods of ``width`` counted back, the last one cut at ``months``."""
    out, near = [], 0
    while near < months:
        far = min(near + width, months)
        out.append(feat.Period("m", far, near))
        near = far
    return out


def period_model_blend(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10,
                       out_path: str | None = None) -> DataFrame:
    """Mean of the test probabilities of models on one-, two- and three-month period
    sets, with the pooled out-of-fold AUC of the mean oof scores; written as a header CSV."""
    lines, train_month = src.order_lines(spark, folder), shift_month(target_month, -1)
    sets = [consecutive_periods(width) for width in (1, 2, 3)]
    # Periods that several sets share are built once.
    blocks = cut_lineage(multi_month_blocks(lines, [train_month, target_month],
                                            list({p.label: p for periods in sets for p in periods}.values())))
    labels = cut_lineage(lab.spend_labels(lines, train_month, THRESHOLD).select("customer_id", "label"))
    frames = [finish_frames(*raw_frames(lines, train_month, target_month, periods, blocks), labels) for periods in sets]
    trained = mdl.cross_validate([fr.train.select("customer_id", "features") for fr in frames],
                                 [mdl.with_folds([labels], [k])] * len(frames), [k])
    mean = lambda parts: reduce(DataFrame.unionByName, parts).groupBy("key").agg(
        F.avg("score").alias("score"), F.max("label").alias("label"))
    oof = mean([trained.oof(d).select("key", "label", "score") for d in range(len(sets))])
    auc = roc_auc(oof, "label", "score").select("auc").first()[0]
    tests = mean([trained.mean_score(fr.test.select(F.col("customer_id").alias("key"), "features"), d)
                  .withColumn("label", F.lit(None).cast("int")) for d, fr in enumerate(frames)])
    out = cut_lineage(tests.select(F.col("key").alias("customer_id"), F.col("score").alias("probability"),
                                   F.lit(auc).cast("double").alias("oof_auc")))
    path = out_path or scratch_path(spark, "blend_submission")
    write_table(out, path, "csv")
    return out


def purchase_backtest(spark: SparkSession, folder: str, months: tuple[str, ...] = ("2011-09", "2011-10", "2011-11"),
                      k: int = 10, out_path: str | None = None) -> DataFrame:
    """How well the model would have ranked the big spenders of past months, beside the
    spend of the month before as a score.  Each month has its own models, trained on the
    month before it; the scores are written under ``out_path`` by month.  A month without
    customers has a row of zeros."""
    lines = src.order_lines(spark, folder)
    before = {m: shift_month(m, -1) for m in months}
    blocks = cut_lineage(multi_month_blocks(lines, sorted({*months, *before.values()}), feat.DEFAULT_PERIODS))
    frames, folds = [], []
    for month, past in before.items():
        labels = lab.spend_labels(lines, past, THRESHOLD)
        raw, names = raw_frames(lines, past, month, feat.DEFAULT_PERIODS, blocks)
        frames.append(finish_frames(cut_lineage(raw), names, labels))
        folds.append(mdl.with_folds([labels], [k]))
    trained = mdl.cross_validate([fr.train.select("customer_id", "features") for fr in frames], folds, [k])
    scored = []
    for n, (month, past) in enumerate(before.items()):
        score = trained.mean_score(frames[n].test.select(F.col("customer_id").alias("key"), "features"), n)
        labels = lab.spend_labels(lines, month, THRESHOLD).select("customer_id", "label", "year_month")
        spent = lab.spend_targets(lines, past).select("customer_id", F.col("amount").alias("spent_before"))
        scored.append(score.withColumnRenamed("key", "customer_id").join(labels, "customer_id").join(spent, "customer_id"))
    path = out_path or scratch_path(spark, "purchase_backtest")
    reduce(DataFrame.unionByName, scored).write.partitionBy("year_month").parquet(path)
    written = spark.read.schema("customer_id long, score double, label int, spent_before double, year_month string").parquet(path)
    aucs = [roc_auc(written, "label", score, ["year_month"]).withColumnRenamed("auc", name)
            for score, name in (("score", "auc"), ("spent_before", "baseline_auc"))]
    found = aucs[0].join(aucs[1].select("year_month", "baseline_auc"), "year_month")
    return (spark.createDataFrame([(m,) for m in months], "year_month string").join(found, "year_month", "left")
            .select("year_month", F.coalesce("n", F.lit(0)).alias("customers"),
                    F.coalesce("positives", F.lit(0)).alias("positives"), "auc", "baseline_auc"))


def feature_drift(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH) -> DataFrame:
    """Whether the features of the month to be scored still look like those of the month
    before it, on which the model is trained.  Nothing is filled in."""
    train_month = shift_month(target_month, -1)
    both, names = month_features(src.order_lines(spark, folder), [train_month, target_month], feat.DEFAULT_PERIODS)
    names = names + ["count_m", "sum_m", "mean_m", "band"]
    rows = cut_lineage(both.select("_month", F.concat("_blocks", F.array(*[F.col(c).cast("double") for c in names[-4:]])).alias("features")))
    return drift(rows.filter(F.col("_month") == train_month), rows.filter(F.col("_month") == target_month), names, names)


def feature_groups(names: list[str]) -> dict[str, set[str]]:
    """Groups of the purchase model's features, which may overlap."""
    base = {n: n if n in ACTIVITY else n.split("_", 2)[2] for n in names}     # without the period
    having = lambda test: {n for n, own in base.items() if test(n, own)}
    return {
        "history": having(lambda n, own: n.startswith("pm22_0_")),
        "running_sums": having(lambda n, own: own.startswith("cum_")),
        "order_times": having(lambda n, own: own in ("order_ts_first", "order_ts_last")),
        "differences": having(lambda n, own: own.startswith(tuple(f"{c}_" for c in feat.DIFF_COLUMNS))),
        "spread": having(lambda n, own: own.endswith(("_range", "_iqr"))),
        "activity": set(ACTIVITY),
    }


def feature_group_ablation(spark: SparkSession, folder: str, target_month: str = TARGET_MONTH, k: int = 10,
                           params: mdl.BoostParams | None = None) -> DataFrame:
    """What each group of features adds: pooled out-of-fold AUC of models trained without
    it, beside that of all features.  Customers and folds are the same throughout, and
    the trees of all these models grow together."""
    fr = _frames(spark, folder, target_month)
    left_out = {"none": set(), **feature_groups(fr.feature_names)}
    kept = [[i for i, n in enumerate(fr.feature_names) if n not in group] for group in left_out.values()]
    pick = lambda places: F.transform(F.lit(places), lambda i: F.get("features", i)).alias("features")
    frames = [fr.train.select("customer_id", pick(places)) for places in kept]
    trained = mdl.cross_validate(frames, [mdl.with_folds([fr.train], [k])] * len(frames), [k], params)
    oof = reduce(DataFrame.unionByName, [trained.oof(n).withColumn("left_out", F.lit(name)) for n, name in enumerate(left_out)])
    sizes = spark.createDataFrame([(name, len(places)) for name, places in zip(left_out, kept)], "left_out string, features int")
    return sizes.join(roc_auc(oof, "label", "score", ["left_out"]).select("left_out", "auc"), "left_out", "left")


def ingest_order_log(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Declared-schema load of the purchase log into a month-partitioned table, with
    quarantine and row-count reconciliation; returns the written table."""
    result = ingest(spark, src.table_path(folder, "order_lines"), out_path or scratch_path(spark, "order_log"))
    return result.table
