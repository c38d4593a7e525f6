"""Pixel losses, gated scores and descriptor cosines against numpy."""

import numpy as np
import pytest

from shoptrail.plans import descriptors, scores
from tests.conftest import duck


@pytest.fixture(scope="module")
def pixels(small):
    frame = duck(small).execute("select * from pixel_scores").df()
    z = np.array(frame.logits.tolist(), np.float64)
    e = np.exp(z - z.max(1, keepdims=True))
    return frame, z, e / e.sum(1, keepdims=True)


def test_sigmoid_focal_and_soft_iou(spark, small, pixels):
    frame, z, p = pixels
    iou = {(r.model, r["head"]): r for r in scores.soft_iou_loss(spark, small).collect()}
    rows = scores.sigmoid_focal_loss(spark, small).collect()
    assert rows and len(rows) == len(iou)
    for r in rows:
        own = ((frame.model == r.model) & (frame["head"] == r["head"]) & frame.label.notna()).to_numpy()
        label = frame.label[own].astype(int).to_numpy()
        y = np.eye(12, dtype=bool)[label]
        s = 1 / (1 + np.exp(-z[own]))
        right, weight = np.where(y, s, 1 - s), np.where(y, 0.25, 0.75)
        assert r.pixels == own.sum()
        assert np.isclose(r.loss, (-weight * (1 - right) ** 2 * np.log(right)).sum() / own.sum())
        losses = []
        for image in frame.image_id[own].unique():
            at = (frame.image_id[own] == image).to_numpy()
            both = (p[own][at] * y[at]).sum()
            losses.append(1 - both / (y[at].sum() + p[own][at].sum() - both))
        assert iou[r.model, r["head"]].images == len(losses) and np.isclose(iou[r.model, r["head"]].loss, np.mean(losses))


def test_gated_scores(spark, small, pixels):
    frame, _, p = pixels
    got = {(r.image_id, r.y, r.x, r.model, r["head"]): r.gated for r in scores.gate_scores(spark, small).collect()}
    assert len(got) == len(frame)
    keys = list(zip(frame.image_id, frame.y, frame.x, frame.model, frame["head"]))
    for (image, model), own in frame.groupby(["image_id", "model"]):
        presence = p[own.index[own["head"] == 0]].max(0)
        for n in own.index[::37]:
            assert np.allclose(got[keys[n]], p[n] * presence)


def test_pooled_descriptors_and_class_cosines(spark, small):
    frame = duck(small).execute("select * from vectors").df()
    pooled, label = {}, {}
    for group, own in frame.groupby("group_id"):
        x = np.maximum(np.array(own.embedding.tolist(), np.float64), 1e-6)
        pooled[group] = (x ** 3).mean(0) ** (1 / 3)
        if own.split.iloc[0] == "gallery" and own.label.notna().iloc[0]:
            label[group] = int(own.label.iloc[0])
    for r in descriptors.power_mean_pool(spark, small).collect():
        assert np.allclose(r.descriptor, pooled[r.group_id])
    prototypes = {c: np.mean([pooled[g] for g, own in label.items() if own == c], 0) for c in set(label.values())}
    rows = descriptors.class_cosines(spark, small).collect()
    assert len(rows) == len(pooled) * len(prototypes)
    for r in rows:
        a, b = pooled[r.group_id], prototypes[r.label]
        assert np.isclose(r.cosine, a @ b / np.linalg.norm(a) / np.linalg.norm(b))
