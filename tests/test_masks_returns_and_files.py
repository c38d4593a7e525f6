"""Masks, return matching, submissions, custom statistics and the model search, each
against a plain version on rows made up for the test."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import features as feat
from shoptrail.operators import masks
from shoptrail.operators.returns import match_returns
from shoptrail.plans import retail, scores
from tests.conftest import assert_same_rows, duck, lines_frame


def mask_tables(spark, seed=4):
    rng = random.Random(seed)
    sizes = {1: (7, 9), 2: (1, 5), 3: (6, 1), 4: (10, 4), 5: (3, 3)}
    objects = []
    for _ in range(14):
        image = rng.choice([1, 2, 3, 4])
        counts = [rng.choice([0, 3, 8])] + [rng.randint(1, 12) for _ in range(rng.randint(0, 9))]
        objects.append((image, rng.randint(1, 5), counts))
    objects += [(1, 3, []), (4, 2, [0, 2_000_000_000])]
    images = spark.createDataFrame([(i, h, w) for i, (h, w) in sizes.items()], "image_id long, height int, width int")
    return images, spark.createDataFrame(objects, "image_id long, class_id int, counts array<int>"), sizes, objects


def plain_masks(sizes, objects):
    out = {i: [[0] * w for _ in range(h)] for i, (h, w) in sizes.items()}
    for image, class_id, counts in objects:
        (h, w), at = sizes[image], 0
        for k, n in enumerate(counts):
            for p in range(at, min(at + n, h * w)):
                if k % 2:
                    out[image][p % h][p // h] = max(out[image][p % h][p // h], class_id)
            at += n
    return out


def plain_stretches(grids):
    rows = []
    for image, grid in grids.items():
        for y, line in enumerate(grid):
            x = 0
            for class_id, run in itertools.groupby(line):
                n = len(list(run))
                rows.append((image, y, x, x + n - 1, class_id))
                x += n
    return rows


def test_masks_equal_a_pixel_by_pixel_version(spark):
    images, objects, sizes, rows = mask_tables(spark)
    grids = plain_masks(sizes, rows)
    composed = masks.compose_masks(images, objects)
    assert_same_rows(composed.collect(), plain_stretches(grids))
    for height, width in ((4, 4), (13, 11), (1, 1)):
        want = {i: [[grids[i][y * h // height][x * w // width] for x in range(width)] for y in range(height)] for i, (h, w) in sizes.items()}
        assert_same_rows(masks.resize_masks(composed, images, height, width).collect(), plain_stretches(want))


def test_returns_equal_a_plain_stack(spark):
    rng, start = random.Random(9), dt.datetime(2011, 1, 1)
    rows = [(seq, "o", rng.choice(["p", "q"]), start + dt.timedelta(hours=rng.randint(0, 90) * 7), rng.choice([1, 2, None]),
             rng.choice([-7, -2, -1, 1, 2, 3, 5, 0]), 1.0, 1.0) for seq in range(400)]
    want, stacks = [], {}
    for seq, _, item, when, customer, quantity, *_ in sorted(rows, key=lambda r: (r[3], r[0])):
        if customer is None or not quantity:
            continue
        stack = stacks.setdefault((customer, item), [])
        if quantity > 0:
            stack += [(seq, when.date())] * quantity      # unit by unit
            continue
        taken = [stack.pop() if stack else (None, None) for _ in range(-quantity)]
        for (purchase, day), units in itertools.groupby(taken):
            want.append((seq, purchase, customer, item, len(list(units)), None if day is None else (when.date() - day).days))
    assert_same_rows(match_returns(lines_frame(spark, rows)).collect(), want)
    assert match_returns(lines_frame(spark, [])).count() == 0


def test_custom_statistic_takes_any_function(spark, small):
    spread = {(r.customer_id, r.feature): r.value for r in retail.custom_statistic(
        spark, small, name="range", function=lambda v: v[-1] - v[0]).collect()}
    built_in = retail.period_features(spark, small).filter(F.col("feature").rlike("^pm6_0_(quantity|price|total)_range$")).collect()
    assert spread == pytest.approx({(r.customer_id, r.feature): r.value for r in built_in})
    lines = lines_frame(spark, [(k, "o", "p", dt.datetime(2011, 1, 1), 1, q, 1.0, None) for k, q in enumerate([1, 1, 4, 9])])
    got = feat.custom_statistic(lines, ["quantity", "price", "total"], feat.median_deviation).collect()
    assert_same_rows(got, [(1, "quantity", 1.5), (1, "price", 0.0)])
    assert {r.value for r in feat.custom_statistic(lines, ["quantity"], lambda v: None).collect()} == {None}


def test_retention_equals_sql(spark, medium):
    want = duck(medium).execute(retail.CUSTOMER_RETENTION_SQL).fetchall()
    assert_same_rows(retail.customer_retention(spark, medium).collect(), want)


def test_model_trios_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    sizes, rows, guesses = {"mask": 3, "gender": 2, "age": 10}, [], {}
    truth = {i: int(rng.integers(0, 18)) for i in range(60)}
    for i, label in truth.items():
        rows.append((i, "class", "m1", "val", label, [0.0]))
        right = {"mask": label // 6, "gender": label // 3 % 2, "age": (0, 5, 9)[label % 3]}
        for task, n in sizes.items():
            for model in ("m1", "m2"):
                logits = rng.normal(size=n)
                logits[right[task]] += 1 + (model == "m2")
                broken = i == 7 and task == "age"
                rows.append((i, task, model, "val", None, [float("nan")] * n if broken else logits.tolist()))
                guesses[i, task, model] = None if broken else int(np.argmax(logits))
    table = spark.createDataFrame(rows, "item_id long, task string, model string, split string, label int, logits array<double>")
    items = [i for i in truth if i != 7]
    want = []
    for trio in itertools.product(("m1", "m2"), repeat=3):
        b, c, a = ([guesses[i, t, m] for i in items] for t, m in zip(sizes, trio))
        answer = [6 * x + 3 * y + (0 if z < 3 else 1 if z < 9 else 2) for x, y, z in zip(b, c, a)]
        real = [truth[i] for i in items]
        f1 = [2 * sum(p == t == k for p, t in zip(answer, real)) / (answer.count(k) + real.count(k)) for k in set(answer) | set(real)]
        want.append((*trio, len(items), sum(p == t for p, t in zip(answer, real)), np.mean(f1)))
    want = [(*w[:5], w[4] / w[3], float(w[5]), 1 + sum(o[4] > w[4] for o in want)) for w in want]
    assert_same_rows(scores.model_trios(table).collect(), want)
    empty = scores.model_trios(table.filter("task != 'class'")).collect()
    assert {(r["items"], r.accuracy, r.place) for r in empty} == {(0, None, 1)}
