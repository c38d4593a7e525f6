"""Image manifest labelling, leakage-free holdout, oversampling, and the segmentation
annotation tables (COCO layout): flattened index, class presence and class masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import masks
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.model import stratified_folds
from shoptrail.operators.quantiles import value_ranks
from shoptrail.operators.windows import sorted_rank
from shoptrail.session import cut_lineage, scratch_path
from shoptrail.sources import tables as src
from shoptrail.sources.annotations import write_fold_files

SEG_CLASSES = 12


def path_labels(manifest: DataFrame) -> DataFrame:
    """Parse attributes from each path and say why a path cannot be labelled.

    B from the file name (first match of 'incorrect' -> 1, 'normal' -> 2, 'mask' -> 0),
    C from the folder's second '_' field ('fe' -> 0 else 1), A from its fourth field
    (0-29 -> 0, 30-59 -> 1, 60-200 -> 2).  Returns path, b, c, a, class18, multi_hot, reason."""
    parts = F.split("path", "/")
    name = F.try_element_at(parts, F.lit(-1))
    folder = F.when(F.size(parts) >= 2, F.try_element_at(parts, F.lit(-2)))
    fields = F.split(folder, "_")
    b = (F.when(name.contains("incorrect"), 1).when(name.contains("normal"), 2).when(name.contains("mask"), 0))
    age_txt = F.try_element_at(fields, F.lit(4))
    age = F.when(age_txt.rlike("^-?[0-9]+$"), age_txt.try_cast("long"))
    a = F.when((age >= 0) & (age <= 29), 0).when((age >= 30) & (age <= 59), 1).when((age >= 60) & (age <= 200), 2)
    c = F.when(F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit("")).contains("fe"), 0).otherwise(1)
    reason = (F.when(name.startswith("."), F.lit("not an image"))
              .when(b.isNull(), F.lit("no mask state in file name"))
              .when(folder.isNull() | (F.size(fields) != 4), F.lit("folder does not have four fields"))
              .when(age.isNull(), F.lit("age is not an integer"))
              .when(a.isNull(), F.lit("age outside 0-200")))

    def onehot(col: Column, k: int) -> list[Column]:
        return [(col == i).cast("int") for i in range(k)]

    multi = F.array(c.cast("int"), *onehot(b, 3), *onehot(a, 3))
    return manifest.select("path", b.cast("int").alias("b"), c.cast("int").alias("c"), a.cast("int").alias("a"),
                           (F.lit(6) * b + F.lit(3) * c + a).cast("int").alias("class18"),
                           multi.alias("multi_hot"), reason.alias("reason"))


def label_with(manifest: DataFrame, rule, name: str = "label") -> DataFrame:
    """Label each path with a caller-supplied rule: a function from the path Column to a
    label Column (built from Spark expressions, so it runs inside the query plan)."""
    return manifest.select("path", rule(F.col("path")).alias(name))


def label_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes, 18-class id and multi-hot vector of every labellable manifest path."""
    labelled = path_labels(src.read_table(spark, folder, "image_manifest").select("path").distinct())
    return labelled.filter(F.col("reason").isNull()).drop("reason")


LABEL_MANIFEST_SQL = """
with r as (select path, string_split(path, '/') as parts from (select distinct path from image_manifest)),
s as (select path, parts[-1] as name, case when len(parts) >= 2 then parts[-2] end as folder from r),
t as (select path, name, folder, string_split(folder, '_') as f,
             case when name like '%incorrect%' then 1 when name like '%normal%' then 2
                  when name like '%mask%' then 0 end as b
      from s),
u as (select *, case when regexp_matches(f[4], '^-?[0-9]+$') then f[4]::bigint end as age,
             case when coalesce(f[2], '') like '%fe%' then 0 else 1 end as c from t),
v as (select *, case when age between 0 and 29 then 0 when age between 30 and 59 then 1
                     when age between 60 and 200 then 2 end as a from u)
select path, b, c, a, 6 * b + 3 * c + a as class18,
       [c, (b = 0)::int, (b = 1)::int, (b = 2)::int, (a = 0)::int, (a = 1)::int, (a = 2)::int] as multi_hot
from v
where not starts_with(name, '.') and b is not null and folder is not null and len(f) = 4
  and age is not null and a is not null
"""


def manifest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest paths that cannot be labelled, with the reason."""
    labelled = path_labels(src.read_table(spark, folder, "image_manifest").select("path").distinct())
    return labelled.filter(F.col("reason").isNotNull()).select("path", "reason")


def grouped_holdout(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """80/20 split keeping each person's folder on one side: folders are ordered by a
    seeded hash and the first round(fraction x folders) form the holdout, so the share is
    exact and the assignment reproducible whatever the partitioning."""
    rows = label_manifest(spark, folder).select(
        "path", F.element_at(F.split("path", "/"), -2).alias("person_folder"), "class18")
    folders = rows.select("person_folder").distinct().select(
        "person_folder", F.xxhash64(F.lit(seed), "person_folder").alias("_h"), F.lit(0).alias("_g"))
    counted = folders.groupBy("_g", "_h").agg(F.count(F.lit(1)).alias("_w"))
    ranked, stats = value_ranks(counted, ["_g"], "_h", scale=lambda hashed: hashed)
    n = stats.select("_n").first()
    cut = int(round(fraction * (n[0] if n else 0)))
    side = folders.join(ranked.select("_h", "_start"), "_h").select(
        "person_folder", F.when(F.col("_start") < F.lit(cut), F.lit("holdout")).otherwise(F.lit("train")).alias("side"))
    return rows.join(side, "person_folder").select("path", "person_folder", "class18", "side")


def oversample_classes(spark: SparkSession, folder: str, minimum: int | None = None) -> DataFrame:
    """Repeat paths of classes below ``minimum`` (default the largest class's count):
    each path floor(m / n) times and the first (m mod n) paths by path once more."""
    rows = label_manifest(spark, folder).select("path", "class18")
    counts = rows.groupBy("class18").agg(F.count(F.lit(1)).alias("_n"))
    m = minimum if minimum is not None else (counts.agg(F.max("_n")).first()[0] or 0)
    ranked = sorted_rank(rows, ["class18"], "path", "_r").join(bounded_broadcast(counts), "class18")
    reps = F.when(F.col("_n") >= F.lit(m), F.lit(1)).otherwise(
        F.floor(F.lit(m) / F.col("_n")) + (F.col("_r") < (F.lit(m) % F.col("_n"))).cast("int"))
    return ranked.select("path", "class18", F.explode(F.sequence(F.lit(0), reps.cast("int") - 1)).alias("copy")) \
        .select("path", F.col("copy").cast("int"), "class18")


def training_folds(labelled: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Every image once per fold, as 'validation' or 'training', with its number of
    ``copies`` in that set.  All images of a person stay on one side.  Classes that are
    rare among a fold's training images are repeated until all are equally many."""
    images = labelled.withColumn("_p", F.element_at(F.split("path", "/"), -2))
    people = images.select("_p", (F.col("c") * 3 + F.col("a")).alias("label")).distinct()
    own = stratified_folds(people, folds, seed, "_p").select("_p", F.col("fold").alias("_own"))
    dealt = cut_lineage(images.join(own, "_p").select(
        F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"), "path", "_own", "class18",
        F.slice("multi_hot", 5, 3).alias("age_target")))
    training = dealt.filter("fold != _own")
    sizes = training.groupBy("fold", "class18").agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.groupBy("fold").agg(F.max("_n").alias("_m"))
    copies = F.floor(F.col("_m") / F.col("_n")) + (F.col("_r") < F.col("_m") % F.col("_n")).cast("int")
    repeated = (sorted_rank(training, ["fold", "class18"], "path", "_r").join(F.broadcast(sizes.join(largest, "fold")), ["fold", "class18"])
                .withColumn("role", F.lit("training")).withColumn("copies", copies.cast("int")))
    once = dealt.filter("fold = _own").withColumn("role", F.lit("validation")).withColumn("copies", F.lit(1))
    columns = ["fold", "path", "role", "copies", "class18", "age_target"]
    return once.select(*columns).unionByName(repeated.select(*columns))


def image_training_folds(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42, out_path: str | None = None) -> DataFrame:
    """Cross-validation sets of the labelled images (see ``training_folds``).  The training
    and validation manifest of each fold, copies written out, stand under ``out_path``."""
    sets = cut_lineage(training_folds(label_manifest(spark, folder), folds, seed))
    path = out_path or scratch_path(spark, "image_folds")
    (sets.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")
     .write.partitionBy("fold", "role").parquet(path))
    return sets


def _coco(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (src.read_table(spark, folder, "seg_images"), src.read_table(spark, folder, "seg_annotations"),
            src.read_table(spark, folder, "seg_categories"))


def coco_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per annotation of a listed image and known category, class = id + 1."""
    images, anns, cats = _coco(spark, folder)
    return (anns.join(images.select("image_id", "file_name", "split"), "image_id")
            .join(bounded_broadcast(cats.select("category_id", "name")), "category_id")
            .select("ann_id", "image_id", "file_name", "split", "category_id",
                    (F.col("category_id") + 1).alias("class_id"), "name"))


COCO_INDEX_SQL = """
select a.ann_id, a.image_id, i.file_name, i.split, a.category_id, a.category_id + 1 as class_id, c.name
from seg_annotations a join seg_images i using (image_id) join seg_categories c using (category_id)
"""


def coco_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Annotations left out of the index, with the reason (unlisted image, unknown category)."""
    images, anns, cats = _coco(spark, folder)
    no_img = anns.join(images.select("image_id"), "image_id", "left_anti").select(
        "ann_id", "image_id", "category_id", F.lit("image not listed").alias("reason"))
    no_cat = anns.join(cats.select("category_id"), "category_id", "left_anti").select(
        "ann_id", "image_id", "category_id", F.lit("unknown category").alias("reason"))
    return no_img.unionByName(no_cat)


def annotation_fold_files(spark: SparkSession, folder: str, folds: int = 5, seed: int = 42,
                          out_path: str | None = None) -> DataFrame:
    """Nested training and validation files for every fold of the labelled images, with
    one row per image as read back from the validation sets.  Annotations that fit no
    such image or no category are written to ``quarantine`` beside them, with the reason."""
    images, anns, cats = _coco(spark, folder)
    images = images.filter(F.col("split").isin("train", "val"))
    dealt = stratified_folds(images.select("image_id", F.lit(0).alias("label")), folds, seed, "image_id").drop("label")
    images = cut_lineage(images.join(dealt, "image_id"))
    anns = anns.join(src.read_table(spark, folder, "seg_masks"), "ann_id", "left")
    known = F.broadcast(cats.select("category_id", F.lit(True).alias("_c")))
    checked = anns.join(images.select("image_id", F.lit(True).alias("_i")), "image_id", "left").join(known, "category_id", "left")
    reason = F.when(F.col("_i").isNull(), "no labelled image").when(F.col("_c").isNull(), "unknown category")
    checked = checked.select(*anns.columns, reason.alias("reason"))
    path = out_path or scratch_path(spark, "annotation_folds")
    checked.filter("reason is not null").write.parquet(f"{path}/quarantine")
    read = write_fold_files(images, checked.filter("reason is null").drop("reason"), cats, f"{path}/sets").filter("part = 'validation'")
    classes = read.select(F.inline("annotations")).groupBy("image_id").agg(
        F.count(F.lit(1)).alias("annotations"), F.sort_array(F.collect_set(F.col("category_id") + 1)).alias("classes"))
    return (read.select("fold", F.inline("images")).join(classes, "image_id", "left")
            .select("image_id", "fold", "file_name", F.coalesce("annotations", F.lit(0).cast("long")).alias("annotations"),
                    F.coalesce("classes", F.array().cast("array<int>")).alias("classes")))


def class_presence(spark: SparkSession, folder: str) -> DataFrame:
    """12-class presence vector per image: background always 1, class k when an
    annotation of known category k - 1 exists."""
    images, anns, cats = _coco(spark, folder)
    known = anns.join(bounded_broadcast(cats.select("category_id")), "category_id", "left_semi")
    present = known.groupBy("image_id").agg(F.collect_set(F.col("category_id") + 1).alias("_k"))
    vec = F.array(F.lit(1), *[F.coalesce(F.array_contains("_k", F.lit(k)), F.lit(False)).cast("int")
                              for k in range(1, SEG_CLASSES)])
    out = images.select("image_id").join(present, "image_id", "left").select("image_id", vec.alias("presence"))
    return out.withColumn("classes", F.aggregate("presence", F.lit(0), lambda acc, v: acc + v).cast("int"))


CLASS_PRESENCE_SQL = """
with k as (select distinct image_id, category_id + 1 as cls from seg_annotations
           where category_id in (select category_id from seg_categories)),
s as (select image_id, list(cls) as ks from k group by image_id)
select i.image_id, [1] || list_transform(range(1, 12), lambda x: coalesce(list_contains(s.ks, x), false)::int) as presence,
       (1 + coalesce(len(s.ks), 0))::int as classes
from seg_images i left join s using (image_id)
"""


def _mask_parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Labelled images, and the objects of known category with their run lengths."""
    images, anns, cats = _coco(spark, folder)
    runs = src.read_table(spark, folder, "seg_masks").filter(F.col("counts").isNotNull())
    objects = (anns.join(bounded_broadcast(cats.select("category_id")), "category_id", "left_semi").join(runs, "ann_id")
               .select("image_id", (F.col("category_id") + 1).alias("class_id"), "counts"))
    return images.filter(F.col("split").isin("train", "val")), objects


def compose_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Class mask of every labelled image from the outlines of its annotations: the
    highest class wins, background is 0.  One row per stretch of equal class in a line."""
    return masks.compose_masks(*_mask_parts(spark, folder))


def resize_masks(spark: SparkSession, folder: str, height: int = 256, width: int = 256) -> DataFrame:
    """The class masks at one common size, by nearest neighbour."""
    images, objects = _mask_parts(spark, folder)
    return masks.resize_masks(masks.compose_masks(images, objects), images, height, width)
