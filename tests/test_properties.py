"""Properties of the operators that have no reference SQL: skew-safe paths equal the
plain ones, brute-force agreement, exact shares, and planted signals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import features as feat
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.windows import file_order_features
from shoptrail.plans import images
from shoptrail.sources import tables as src
from tests.conftest import assert_same_rows


def test_block_split_windows_equal_plain_windows(spark, medium):
    lines = src.order_lines(spark, medium)
    plain = file_order_features(lines, split=False)
    # blocks of 500 rows split every busy customer, product and order into many blocks
    split = file_order_features(lines, block_rows=500, split=True)
    assert_same_rows(split.collect(), plain.collect())


def test_bucketed_quantiles_equal_direct_percentile(spark, medium):
    lines = src.order_lines(spark, medium).select("customer_id", "total")
    direct = exact_quantiles(lines, ["customer_id"], "total", [0.25, 0.5, 0.75], direct=True)
    bucketed = exact_quantiles(lines, ["customer_id"], "total", [0.25, 0.5, 0.75], bucket_values=7, direct=False)
    assert_same_rows(bucketed.collect(), direct.collect())


def test_bucketed_period_statistics_equal_direct(spark, small):
    lines = src.order_lines(spark, small)
    tagged = feat.tag_periods(lines, "2011-11", feat.period_bounds("2011-11", [feat.Period("m", 6, 0)]))
    enriched = feat.enrich_lines(tagged, False)
    assert_same_rows(feat.block_statistics(enriched, False).collect(), feat.block_statistics(enriched, True).collect())


def test_grouped_holdout_keeps_people_together_with_exact_share(spark, medium):
    out = images.grouped_holdout(spark, medium).collect()
    sides = {}
    for r in out:
        sides.setdefault(r.person_folder, set()).add(r.side)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for s in sides.values() if "holdout" in s) / len(sides)
    assert abs(share - 0.2) <= 1 / len(sides)


def brute_topk(q, g, k, exclude_self=False):
    out = {}
    gi = sorted(g)
    gm = np.array([g[i] for i in gi], dtype=float)
    gm = gm / np.linalg.norm(gm, axis=1)[:, None]
    for qi, v in q.items():
        v = np.asarray(v, dtype=float)
        sims = gm @ (v / np.linalg.norm(v))
        order = sorted(range(len(gi)), key=lambda j: (-sims[j], gi[j]))
        out[qi] = [gi[j] for j in order if not (exclude_self and gi[j] == qi)][:k]
    return out


def test_purchase_model_beats_chance(spark, medium):
    from shoptrail.plans import purchase
    report = purchase.fold_report(spark, medium, k=5).filter(F.col("kind") == "pooled").first()
    assert report.auc > 0.5


def test_block_split_positions_equal_plain_row_number(spark, medium):
    from shoptrail.operators.windows import blocked_row_number
    lines = src.order_lines(spark, medium).select("order_id", "row_seq")
    plain = blocked_row_number(lines, ["order_id"], "row_seq", split=False)
    split = blocked_row_number(lines, ["order_id"], "row_seq", block_rows=300, split=True)
    assert_same_rows(split.collect(), plain.collect())


def test_two_month_pass_equals_separate_months(spark, small):
    from shoptrail.plans import purchase
    lines = src.order_lines(spark, small)
    periods = [feat.Period("d", 30, 14), feat.Period("m", 6, 0)]
    both = purchase.multi_month_blocks(lines, ["2011-11", "2011-12"], periods)
    shared, _ = purchase.month_features(lines, ["2011-11", "2011-12"], periods, both)
    for month in ("2011-11", "2011-12"):
        one, _ = purchase.month_features(lines, [month], periods)
        assert_same_rows(shared.filter(F.col("_month") == month).collect(), one.collect())


def test_sorted_rank_equals_row_number(spark, medium):
    from pyspark.sql import Window

    from shoptrail.operators.windows import sorted_rank
    df = src.order_lines(spark, medium).select("product_id", "order_id", "row_seq")
    got = sorted_rank(df, ["product_id"], "row_seq", "r", partitions=13)
    want = df.withColumn("r", (F.row_number().over(Window.partitionBy("product_id").orderBy("row_seq")) - 1)
                         .cast("long"))
    assert_same_rows(got.collect(), want.collect())


def test_oversampling_counts(spark, medium):
    out = images.oversample_classes(spark, medium)
    per = {r.class18: r["count"] for r in out.groupBy("class18").count().collect()}
    assert len(set(per.values())) == 1
    top = max(per.values())
    copies = out.groupBy("path").count().collect()
    assert max(r["count"] for r in copies) <= top


def test_approximate_distinct_counts_within_tolerance(spark, medium):
    from shoptrail.plans import explore
    from tests.conftest import duck
    got = {r.year_month: r for r in explore.approx_monthly_distinct(spark, medium).collect()}
    exact = duck(medium).execute(
        "select strftime(order_date, '%Y-%m'), count(*), count(distinct customer_id), count(distinct product_id), "
        "count(distinct order_id) from order_lines group by 1").fetchall()
    for month, lines, cust, prod, orders in exact:
        r = got[month]
        assert r.lines == lines
        for est, true in ((r.customers, cust), (r.products, prod), (r.orders, orders)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_approximate_quantiles_rank_error(spark, medium):
    from shoptrail.plans import explore
    from tests.conftest import duck
    rows = explore.approx_spend_quantiles(spark, medium).collect()
    con = duck(medium)
    for r in rows:
        totals = sorted(v for (v,) in con.execute(
            f"select total from order_lines where total is not null and strftime(order_date, '%Y-%m') = '{r.year_month}'"
        ).fetchall())
        n = len(totals)
        assert r.lines == n
        values = [r.p05, r.p25, r.p50, r.p75, r.p95]
        assert values == sorted(values)
        for q, v in zip([0.05, 0.25, 0.5, 0.75, 0.95], values):
            assert v in totals
            lo = totals.index(v)
            hi = n - 1 - totals[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n
