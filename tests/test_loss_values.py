"""Dataset-level losses against their formulas in numpy."""

import numpy as np
import pytest

from shoptrail.plans import scores
from tests.conftest import duck


def softmax(logits):
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


@pytest.fixture(scope="module")
def pixels(small):
    frame = duck(small).execute("select * from pixel_scores where label is not null").df()
    return frame, softmax(np.array(frame.logits.tolist(), np.float64)), frame.label.to_numpy()


def test_deep_supervision_loss(spark, small, pixels):
    frame, p, label = pixels
    term = 0.9 * -np.log(p[np.arange(len(p)), label]) + 0.1 / 12 * -np.log(p).sum(1)
    for row in scores.deep_supervision_loss(spark, small).collect():
        own = (frame.model == row.model).to_numpy()
        heads = sum(term[own & (frame["head"] == h)].mean() for h in frame["head"][own].unique())
        presence = []
        for image in frame.image_id[own].unique():
            at = own & (frame.image_id == image).to_numpy()
            s = p[at & (frame["head"] == 0)].max(0)
            t = np.isin(np.arange(12), label[at]) | (np.arange(12) == 0)
            presence.append(-np.maximum(np.log(np.where(t, s, 1 - s)), -100).mean())
        assert row.images == len(presence)
        assert np.allclose([row.head_loss, row.presence_loss, row.loss], [heads, np.mean(presence), heads + np.mean(presence)])


def test_soft_overlap_scores(spark, small, pixels):
    """Dice and Jaccard scores are means over the classes that occur."""
    frame, p, label = pixels
    one_hot = np.eye(12)[label]
    dice = {(r.model, r["head"]): r for r in scores.dice_score(spark, small).collect()}
    jaccard = {(r.model, r["head"]): r for r in scores.jaccard_score(spark, small).collect()}
    for (model, head), row in dice.items():
        own = ((frame.model == model) & (frame["head"] == head)).to_numpy()
        both, sizes = (p[own] * one_hot[own]).sum(0), (p[own] + one_hot[own]).sum(0)
        seen = one_hot[own].sum(0) > 0
        assert np.isclose(row.loss, ((1 - 2 * both / sizes) * seen).mean(), atol=1e-6)
        assert np.isclose(jaccard[model, head].loss, ((1 - both / (sizes - both)) * seen).mean(), atol=1e-6)


def test_classification_losses(spark, small):
    frame = duck(small).execute("select distinct on (item_id, task, model) * from class_scores where label is not null").df()
    focal = {(r.task, r.model): r for r in scores.focal_loss(spark, small).collect()}
    for (task, model), own in frame.groupby(["task", "model"]):
        own = own[[not np.isnan(v).any() and l < len(v) for v, l in zip(own.logits, own.label)]]
        p = softmax(np.array(own.logits.tolist()))[np.arange(len(own)), own.label]
        assert np.isclose(focal[task, model].loss, np.mean(-(1 - p) ** 2 * np.log(p)))
