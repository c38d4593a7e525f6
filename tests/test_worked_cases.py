"""Hand-checked cases on a tiny built purchase log and small score tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.calendar import lookback_bounds
from shoptrail.operators import features as feat
from shoptrail.operators import labels as lab
from shoptrail.operators import lines as ln
from shoptrail.operators import metrics as mt
from shoptrail.operators.windows import running_sums
from shoptrail.plans import images
from tests.conftest import lines_frame


def by_customer(df, col):
    return {r.customer_id: r[col] for r in df.collect()}


def test_spend_labels_population_and_strict_threshold(worked):
    labels = lab.spend_labels(worked, "2011-11", 300)
    assert by_customer(labels, "label") == {1: 0, 2: 1, 3: 0}


def test_spend_targets_include_new_customers_and_inclusive_flag(worked):
    targets = lab.spend_targets(worked, "2011-11", 300)
    assert by_customer(targets, "flag") == {1: 1, 2: 1, 3: 0, 4: 1}


def test_lookback_bounds_are_exclusive(worked):
    rows = ln.lookback(worked, "2011-11", ("m", 1, 0)).select("row_seq").collect()
    assert sorted(r.row_seq for r in rows) == [3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("split", [False, True])
def test_running_total_of_product_in_file_order(worked, split):
    period = ln.lookback(worked, "2011-11", ("m", 1, 0))
    out = running_sums(period, block_rows=2, split=split).filter(F.col("product_id") == "20002")
    assert [r.cum_total_by_prod for r in out.orderBy("row_seq").collect()] == [10.0, 110.0, 90.0]


def test_period_statistics_of_one_customer(worked):
    tagged = feat.tag_periods(worked, "2011-11", {"m1_0": lookback_bounds("2011-11", "m", 1, 0)})
    for direct in (True, False):
        stats = feat.block_statistics(feat.enrich_lines(tagged, False), direct=direct)
        rows = {r.customer_id: r for r in stats.collect()}
        c1 = rows[1]
        assert c1.total_count == 3 and c1.total_sum == 70 and c1.total_median == 20
        assert c1.total_std == pytest.approx(15.2753, abs=1e-4)
        assert c1.total_skew == pytest.approx(0.9352, abs=1e-4)
        assert c1.total_range == 30 and c1.total_iqr == 15
        assert rows[2].total_skew is None
        c3 = rows[3]
        assert c3.total_diff_count == 0 and c3.total_diff_sum == 0 and c3.total_diff_mean is None


def test_activity_features_mean_per_active_month(worked):
    act = feat.activity_features(worked, "2011-11", 10)
    got = {r.customer_id: (r.count_m, r.sum_m, r.mean_m) for r in act.collect()}
    assert got == {1: (2, 520.0, 260.0), 2: (1, 118.0, 118.0), 3: (1, -20.0, -20.0)}


def test_months_over_threshold_stops_at_empty_month(worked):
    pop = lab.population(worked, "2011-11")
    stop = by_customer(feat.months_over_threshold(worked, "2011-11", 300, True, pop), "over_count")
    walk = by_customer(feat.months_over_threshold(worked, "2011-11", 300, False, pop), "over_count")
    assert stop[1] == 0 and walk[1] == 1


def test_manifest_path_labels(spark):
    df = spark.createDataFrame([("images/0001_female_x_45/incorrect_mask.jpg",)], "path string")
    row = images.path_labels(df).first()
    assert (row.b, row.c, row.a, row.class18, row.multi_hot, row.reason) == (1, 0, 1, 7, [0, 0, 1, 0, 0, 1, 0], None)


def test_manifest_quarantine_reasons(spark):
    # Paths made up for the test: a resource-fork file, an unparsable age and a bad folder.
    df = spark.createDataFrame([("a/0002_male_x_45/._mask1.jpg",), ("a/0003_male_x_/normal.jpg",),
                                ("a/0004_male/mask2.jpg",), ("a/0005_male_x_300/mask2.jpg",)], "path string")
    reasons = {r.path: r.reason for r in images.path_labels(df).collect()}
    assert reasons["a/0002_male_x_45/._mask1.jpg"] == "not an image"
    assert reasons["a/0003_male_x_/normal.jpg"] == "age is not an integer"
    assert reasons["a/0004_male/mask2.jpg"] == "folder does not have four fields"
    assert reasons["a/0005_male_x_300/mask2.jpg"] == "age outside 0-200"


def test_auc_and_binary_scores_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert mt.roc_auc(df, "label", "score").first().auc == pytest.approx(0.875)
    b = mt.binary_scores(df, "label", "score", 0.5).first()
    assert (b.precision, b.recall) == (1.0, 0.5) and b.f1 == pytest.approx(0.6667, abs=1e-4)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.5)], "label int, score double")
    assert mt.roc_auc(df, "label", "score").first().auc is None


def test_mean_iou_per_image_and_pooled(spark):
    rows = [("a", t, p) for t, p in zip([0, 0, 1, 1], [0, 1, 1, 1])] + [("b", 2, 2)] * 4
    df = spark.createDataFrame(rows, "image string, truth int, predicted int")
    conf = mt.confusion(df, "truth", "predicted", 12, ["image"])
    per = mt.iou_per_image(conf, ["image"], 12)
    assert per.agg(F.avg("score")).first()[0] == pytest.approx(0.7917, abs=1e-4)
    pooled = mt.pooled_iou_scores(mt.confusion(df.withColumn("model", F.lit("m")), "truth", "predicted", 12,
                                               ["model"]), ["model"])
    assert pooled.first().miou == pytest.approx(0.7222, abs=1e-4)


def test_features_do_not_see_the_reference_month(worked, spark):
    later = spark.createDataFrame([("9999", "20002", "x", 99, 1.0, 99.0, dt.datetime(2011, 11, 15, 9), 1, 99)],
                                  worked.schema)
    before = feat.period_blocks(worked, "2011-11", [feat.Period("m", 3, 0)])
    after = feat.period_blocks(worked.unionByName(later), "2011-11", [feat.Period("m", 3, 0)])
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_custom_statistic_joins_the_block(worked):
    tagged = feat.tag_periods(worked, "2011-11", {"m1_0": lookback_bounds("2011-11", "m", 1, 0)})
    stats = feat.block_statistics(feat.enrich_lines(tagged, False), direct=True,
                                  custom=[("total", "absmax", lambda c: F.max(F.abs(c)))])
    rows = {r.customer_id: r for r in stats.collect()}
    assert rows[1].total_absmax == 40.0 and rows[3].total_absmax == 20.0
    assert len(stats.columns) == 2 + 160 + 1


def test_key_slices_with_uneven_count(spark):
    from shoptrail.operators.explore import key_slices
    df = spark.createDataFrame([(i,) for i in (5, 3, 9, 1, 7, 3, 11, 13)], "customer_id bigint")
    got = sorted((r.slice, r.first_id, r.last_id, r.ids) for r in key_slices(df, "customer_id", 3).collect())
    # 7 distinct ids; slice i holds positions floor(7 i / 3) .. floor(7 (i + 1) / 3) - 1
    assert got == [(0, 1, 3, 2), (1, 5, 7, 2), (2, 9, 13, 3)]


def test_sorted_page_offset(worked, spark):
    from shoptrail.operators.explore import page
    labels = lab.spend_labels(worked, "2011-11")
    got = page(labels, "customer_id", 1, 5).collect()
    assert [(r.position, r.customer_id) for r in got] == [(1, 2), (2, 3)]
    assert page(labels, "customer_id", 5, 5).count() == 0


def test_money_that_cancels_out_is_not_negative(spark):
    from shoptrail.functions.money import money_sum

    rows = spark.createDataFrame([(x,) for x in (0.1, 0.2, 0.3, -0.6, 300.1, -0.1)], "total double")
    assert rows.agg(money_sum("total")).first()[0] == 300.0


def test_attributes_without_an_age_prediction_give_no_answer(spark):
    from shoptrail.plans.scores import combine_attributes

    rows = [(1, "mask", [0.0, 1.0, 0.0]), (1, "gender", [1.0, 0.0]), (1, "age", [float("nan")] * 10),
            (2, "mask", [0.0, 1.0, 0.0]), (2, "gender", [1.0, 0.0]), (2, "age", [0.0] * 9 + [1.0])]
    scores = spark.createDataFrame([(i, t, "m", "test", v) for i, t, v in rows],
                                   "item_id long, task string, model string, split string, logits array<double>")
    assert dict(combine_attributes(scores, "test").collect()) == {1: None, 2: 8}


def test_lines_without_customer_do_not_count_as_a_large_customer(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.operators.features.DIRECT_PERCENTILE_ROWS", 3)
    day = dt.datetime(2011, 10, 5, 9)
    rows = [(100 * n, f"{n}", f"{n}", day, None if n < 8 else n % 3, 1, 1.0, 1.0) for n in range(16)]
    tagged = lines_frame(spark, rows).withColumn("period", F.lit("d7_0"))
    assert feat.probe_sizes(tagged, block_rows=4) == (False, True)
    assert feat.probe_sizes(tagged, block_rows=2) == (True, True)
