"""Gram matrices and distances of feature maps against numpy."""

import numpy as np

from shoptrail.plans import descriptors
from tests.conftest import duck


def test_gram_matrices_and_distances(spark, small):
    frame = duck(small).execute("select group_id, pos, embedding from vectors").df()
    maps = {g: (own.pos.tolist(), np.array(own.embedding.tolist(), np.float64)) for g, own in frame.groupby("group_id")}
    grams = {g: x.T @ x / len(x) for g, (_, x) in maps.items()}
    width = next(iter(grams.values())).shape[0]
    got = {g: np.full((width, width), np.nan) for g in grams}
    for r in descriptors.gram_matrices(spark, small).collect():
        got[r.group_id][r.i, r.j] = r.g
    upper = np.triu_indices(width)
    assert all(np.allclose(got[g][upper], grams[g][upper]) for g in grams)
    assert all(np.isnan(got[g]).sum() == width * (width - 1) // 2 for g in grams)

    reference = min(maps)
    rows = {r.group_id: r for r in descriptors.feature_distance(spark, small).collect()}
    assert set(rows) == set(maps) - {reference}
    at = dict(zip(*maps[reference]))
    for g, r in rows.items():
        matched = [((x - at[pos]) ** 2).mean() for pos, x in zip(*maps[g]) if pos in at]
        assert np.isclose(r.content, np.mean(matched))
        assert np.isclose(r.style, ((grams[g] - grams[reference]) ** 2).sum() / (4 * width ** 2))


def test_gram_matrices_do_not_depend_on_how_groups_are_added_up(spark, monkeypatch):
    rows = [(1, [1.0, 2.0]), (1, [3.0, None]), (2, [1.0, 2.0]), (2, [3.0, 5.0]), (3, [2.0]), (3, [4.0, 1.0]), (4, None), (None, [2.0, 3.0])]
    vectors = spark.createDataFrame(rows, "group_id long, embedding array<float>")
    found = lambda: {(r.group_id, r.i, r.j): r.g for r in descriptors.gram(vectors).collect()}
    wanted = {(1, 0, 0): 5.0, (1, 0, 1): 2.0, (1, 1, 1): 4.0, (2, 0, 0): 5.0, (2, 0, 1): 8.5, (2, 1, 1): 14.5,
              (3, 0, 0): 10.0, (3, 0, 1): 4.0, (3, 1, 1): 1.0, (None, 0, 0): 4.0, (None, 0, 1): 6.0, (None, 1, 1): 9.0}
    assert found() == wanted
    monkeypatch.setattr(descriptors, "GRAM_ROWS", 1)
    assert found() == wanted
