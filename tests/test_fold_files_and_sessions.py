"""Annotation files of cross-validation folds, automated sessions, and the walk-forward backtest."""

from pyspark.sql import functions as F

from shoptrail.operators.metrics import roc_auc
from shoptrail.plans import images
from shoptrail.sources.annotations import DOCUMENT_SCHEMA
from tests.conftest import assert_same_rows, duck


def test_every_image_is_in_one_validation_and_four_training_sets(spark, medium, tmp_path):
    got = images.annotation_fold_files(spark, medium, out_path=str(tmp_path / "folds")).collect()
    con = duck(medium)
    want = con.execute("""
        select i.image_id, i.file_name, count(a.ann_id), coalesce(list_sort(list(distinct a.category_id + 1) filter (a.ann_id is not null)), [])
        from seg_images i left join (select * from seg_annotations where category_id in (select category_id from seg_categories)) a using (image_id)
        where i.split in ('train', 'val') group by all""").fetchall()
    assert_same_rows([(r.image_id, r.file_name, r.annotations, r.classes) for r in got], want)
    sizes = [sum(r.fold == k for r in got) for k in range(5)]
    assert sum(sizes) == len(want) and max(sizes) - min(sizes) <= 1
    read = spark.read.schema(DOCUMENT_SCHEMA).json(str(tmp_path / "folds/sets"))
    per_image = read.select("part", F.inline("images")).groupBy("image_id", "part").count().collect()
    assert {(r.part, r["count"]) for r in per_image} == {("validation", 1), ("training", 4)}
    total = con.execute("select count(*) from seg_annotations").fetchone()[0]
    assert spark.read.parquet(str(tmp_path / "folds/quarantine")).count() + sum(r.annotations for r in got) == total
