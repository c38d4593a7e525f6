"""Recommendations, buying cycles, drift, folds and model choice against plain versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import buying
from shoptrail.operators.features import DEFAULT_PERIODS, feature_names
from shoptrail.plans import descriptors, habits, images, model_choice, purchase, scores
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["product_recommendations", "repurchase_reminders"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_habits_match_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such table folder")
    got = getattr(habits, name)(spark, folder).collect()
    assert_same_rows(got, duck(folder).execute(getattr(habits, name.upper() + "_SQL")).fetchall())


def test_recommendation_report(spark, medium, tmp_path):
    lists = habits.product_recommendations(spark, medium, out_path=str(tmp_path / "r"))
    report = {r.lists_from: r for r in spark.read.parquet(str(tmp_path / "r/report")).collect()}
    assert report["orders"].with_hit == lists.filter("bought").select("customer_id").distinct().count()
    # Best sellers the long way: build every customer's list.
    rows = duck(medium).execute("""
        select customer_id, order_id, substr(product_id, 1, 5), order_date < timestamp '2011-11-01' from order_lines
        where quantity > 0 and order_date < timestamp '2011-12-01' and product_id not in (select product_id from service_codes)""").fetchall()
    orders, owned, new = defaultdict(set), defaultdict(set), defaultdict(set)
    for customer, order, item, before in rows:
        if before:
            orders[item].add(order)
        if customer is not None:
            (owned if before else new)[customer].add(item)
    best = sorted(orders, key=lambda item: (-len(orders[item]), item))
    hits = sum(bool(set([i for i in best if i not in owned[c]][:10]) & new[c]) for c in new)
    assert (report["best sellers"].customers, report["best sellers"].with_hit) == (len(new), hits)


def test_recommendations_without_any_purchase(spark):
    none = spark.createDataFrame([], "customer_id long, order_id string, order_date timestamp_ntz, item string")
    assert buying.recommend(none).collect() == []


def test_recommendations_do_not_depend_on_blocks(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(int(c) if c else None, f"o{o}", f"i{i:02d}") for o, c in enumerate(rng.integers(0, 15, 60))
            for i in set(rng.integers(0, 23, 4).tolist())]
    bought = spark.createDataFrame(rows, "customer_id long, order_id string, item string")
    held = defaultdict(set)
    for _, order, item in rows:
        held[item].add(order)
    want = []
    for customer in {c for c, _, _ in rows if c}:
        own = {i for c, _, i in rows if c == customer}
        score = {b: round(sum(len(held[a] & held[b]) / (len(held[a]) * len(held[b])) ** 0.5 for a in own), 6) for b in held if b not in own}
        best = sorted((b for b in score if score[b] > 0), key=lambda b: (-score[b], b))[:4]
        want += [(customer, n, b, score[b]) for n, b in enumerate(best, 1)]
    monkeypatch.setattr(buying, "CUSTOMER_ROWS", 4)
    monkeypatch.setattr(buying, "CLOSENESS_CELLS", 40)
    assert_same_rows(buying.recommend(bought, 4).collect(), want)


def test_feature_groups():
    names = [f"p{p.label}_{n}" for p in DEFAULT_PERIODS for n in feature_names()] + purchase.ACTIVITY
    sizes = {group: len(found) for group, found in purchase.feature_groups(names).items()}
    # Per period: 9 running sums of 10 statistics, 4 differences of 9; range of 16 columns, iqr of 12.
    assert sizes == {"history": 160, "running_sums": 990, "order_times": 22, "differences": 396, "spread": 308, "activity": 4}


def test_image_training_folds(spark, medium):
    labelled = images.label_manifest(spark, medium)
    rows = images.training_folds(labelled).collect()
    person = lambda r: r.path.split("/")[-2]
    attributes = {r.path.split("/")[-2]: (r.c, r.a) for r in labelled.collect()}
    own, paths = {}, {r.path for r in rows}
    for fold in range(5):
        here = [r for r in rows if r.fold == fold]
        held = [r for r in here if r.role == "validation"]
        trained = [r for r in here if r.role == "training"]
        assert {r.path for r in here} == paths and len(here) == len(paths)
        assert not {person(r) for r in held} & {person(r) for r in trained}
        assert all(r.copies == 1 for r in held)
        originals, copies = Counter(r.class18 for r in trained), Counter()
        for r in trained:
            copies[r.class18] += r.copies
        assert set(copies.values()) == {max(originals.values())}
        own |= {person(r): fold for r in held}
    for kind in set(attributes.values()):
        dealt = Counter(own[p] for p, k in attributes.items() if k == kind)
        assert max(dealt.values()) - min(dealt[f] for f in range(5)) <= 1


def test_class_errors(spark):
    rows = [("m", 0, 0), ("m", 0, 1), ("m", 2, 1), ("m", 1, 1)]
    got = {r.class_id: tuple(r)[2:] for r in model_choice.class_errors(spark.createDataFrame(rows, "model string, label int, predicted int"), ["model"]).collect()}
    assert got == {0: (2, 1, 1, 1.0, 0.5, 2 / 3), 1: (1, 3, 1, 1 / 3, 1.0, 0.5), 2: (1, 0, 0, None, 0.0, 0.0)}


def test_attribute_errors_by_predicted_gender(spark, medium):
    rows = {(r.task, r.model, r.segment, r.class_id): r for r in model_choice.attribute_error_analysis(spark, medium).collect()}
    frame = duck(medium).execute("select distinct on (item_id, task, model) * from class_scores").df()
    frame = frame[[not np.isnan(v).any() for v in frame.logits]]
    frame["p"] = [int(np.argmax(v)) for v in frame.logits]
    model = frame.model[frame.task == "age"].iloc[0]
    gender = frame[(frame.task == "gender") & (frame.model == model)].set_index("item_id").p
    age = frame[(frame.task == "age") & (frame.model == model) & frame.label.notna()]
    coarse = lambda v: np.digitize(v, [3, 9])
    for segment in ("all", "0", "1"):
        own = age if segment == "all" else age[age.item_id.map(gender) == int(segment)]
        for c in range(3):
            r = rows.get(("age", model, segment, c))
            want = ((coarse(own.label) == c).sum(), (coarse(own.p) == c).sum(), ((coarse(own.label) == c) & (coarse(own.p) == c)).sum())
            assert want == ((r.labelled, r.predicted, r.correct) if r else (0, 0, 0))


def test_object_class_losses(spark, medium):
    frame = duck(medium).execute("select * from pixel_scores where label is not null and label <> 0").df()
    rows = model_choice.object_class_losses(spark, medium).collect()
    assert {(r.model, r["head"]) for r in rows} == set(zip(frame.model, frame["head"]))
    for r in rows[::7]:
        own = frame[(frame.model == r.model) & (frame["head"] == r["head"])]
        z = np.array(own.logits.tolist(), np.float64)[:, r.class_id]
        p, y = 1 / (1 + np.exp(-z)), (own.label == r.class_id).to_numpy()
        q = np.where(y, p, 1 - p)
        g = np.where(q < 0.5, 1, (2 * (1 - q)) ** 2)
        both, size = p[y].sum(), p.sum() + y.sum()
        want = [1 - 2 * both / size, 1 - both / (size - both)] if y.any() else [0, 0]
        assert r.pixels == y.sum()
        assert np.allclose([r.dice_loss, r.jaccard_loss, r.focal_loss], [*want, (g * -np.log(q)).sum() / max(g.sum(), 1e-6)])


def test_loss_by_name(spark, small):
    rows = {(r.source, r.member, r.name): r.loss for r in model_choice.loss_by_name(spark, small, ["ce", "focal", "f1focal"]).collect()}
    margin = descriptors.margin_logits(spark, small).agg({"loss": "avg"}).first()[0]
    assert np.isclose(rows["margin", "margin", "ce"], margin)
    items = descriptors.margin_scores(spark, small).collect()
    z = np.array([r.logits for r in items])
    p = np.exp(z - z.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    label = np.array([r.label for r in items])
    right = p[np.arange(len(p)), label]
    focal = np.mean((1 - right) ** 1.33 * -np.log(right))
    y = np.eye(p.shape[1])[label]
    precision, recall = (p * y).sum(0) / (p.sum(0) + 1e-7), (p * y).sum(0) / (y.sum(0) + 1e-7)
    f1 = 1 - np.clip(2 * precision * recall / (precision + recall + 1e-7), 1e-7, 1 - 1e-7).mean()
    assert np.isclose(rows["margin", "margin", "focal"], focal)
    assert np.isclose(rows["margin", "margin", "f1focal"], 0.4 * f1 + 0.6 * focal)
    assert {name for source, _, name in rows if source == "logits"} == {"focal"}
    with pytest.raises(ValueError):
        model_choice.loss_by_name(spark, small, ["ce", "hinge"])


def test_head_choice(spark):
    """Made-up pixels of one image: the fifth head spoils model 'a' and mends model 'b'."""
    rows = []
    for x in range(4):
        for head in range(5):
            right = [9.0 if c == x % 2 + 1 else 0.0 for c in range(12)]
            wrong = [9.0 if c == 5 else 0.0 for c in range(12)]
            rows += [("a", 1, 0, x, head, x % 2 + 1, [9 * v for v in wrong] if head == 4 else right),
                     ("b", 1, 0, x, head, x % 2 + 1, [9 * v for v in right] if head == 4 else wrong),
                     ("c", 2, 0, x, head, None, right)]
    pixels = spark.createDataFrame(rows, "model string, image_id long, y int, x int, head int, label int, logits array<float>")
    got = {r.model: tuple(r)[1:] for r in model_choice.head_choice(pixels).collect()}
    assert got == {"a": (1, 1.0, 0.0, 4), "b": (1, 0.0, 1.0, 5), "c": (0, None, None, 5)}


def test_learned_blend_minimises_its_objective(spark, medium):
    """At the minimum, the slope in every weight is nil; each fold learns from the others."""
    sessions = scores.class_score_rows(spark, medium).filter("task = 'session' and not exists(logits, v -> isnan(v))")
    scored, weights = model_choice.learned_blend(sessions)
    scored, lean = scored.collect(), defaultdict(dict)
    for r in sessions.collect():
        lean[r.item_id][r.model] = float(r.logits[1]) - float(r.logits[0])
    learned = defaultdict(dict)
    for r in weights.collect():
        learned[r.fold][None] = r.intercept
        learned[r.fold][r.model] = r.weight
    for fold, w in learned.items():
        members = [m for m in w if m is not None]
        seen = [r for r in scored if r.label is not None and (fold is None or r.fold != fold)]
        x = np.array([[lean[r.item_id].get(m, 0.0) for m in members] for r in seen])
        at = np.array([w[m] for m in members])
        off = 1 / (1 + np.exp(-(w[None] + x @ at))) - np.array([r.label for r in seen])
        assert np.allclose(off.mean(), 0, atol=1e-5) and np.allclose(x.T @ off / len(seen) + 0.02 * at, 0, atol=1e-4)
    for r in scored:
        w = learned[r.fold]
        assert r.fold == (None if r.label is None else r.item_id % 5)
        assert np.isclose(r.score, 1 / (1 + np.exp(-(w[None] + sum(w[m] * v for m, v in lean[r.item_id].items())))))


def test_buying_cycles(spark):
    day = lambda d, h=9: dt.datetime(2011, 10, d, h)
    rows = [(1, "A", day(1), "i"), (1, "A", day(1, 15), "i"), (1, "B", day(4), "i"), (1, "C", day(14), "i"), (1, "D", day(1), "j"), (None, "E", day(2), "i")]
    bought = spark.createDataFrame(rows, "customer_id long, order_id string, order_date timestamp_ntz, item string")
    (got,) = buying.buying_cycles(bought, F.lit(dt.date(2011, 11, 1))).collect()
    assert tuple(got) == (1, "i", 3, 6.5, dt.date(2011, 10, 14), 11.5)
