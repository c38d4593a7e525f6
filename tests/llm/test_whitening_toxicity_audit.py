"""Whitening, toxicity and the filter audit on small built tables, against plain versions.

All texts are made up for the tests."""

from itertools import permutations

import numpy as np
import pytest

from shoptrail.llm import bidiagonal, filter_audit, toxicity, whitening
from tests.llm.test_corpus import prose

EMBEDDINGS = "vec_id long, embedding array<float>, x string, r string, n string"


def embeddings(spark, vectors):
    """An embeddings table with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", "y", "z") for i, v in vectors], EMBEDDINGS)


@pytest.mark.parametrize("scale", [np.ones(12), np.logspace(0, -5, 12), np.repeat([3.0, 1.0, 0.0], 4)])
def test_directions_equal_those_of_the_covariance(scale):
    rows = np.random.default_rng(2).normal(size=(90, 12)) * scale
    values, vectors = bidiagonal.principal_directions(np.linalg.qr(rows, mode="r"), 12)
    want = np.linalg.eigvalsh(rows.T @ rows)[::-1]
    assert np.allclose(values, want, rtol=1e-8, atol=1e-14 * want[0])
    assert np.allclose(vectors @ vectors.T, np.eye(12), atol=1e-12)
    assert np.allclose(rows.T @ (rows @ vectors.T), vectors.T * values, atol=1e-12 * want[0])


def test_equal_singular_values_have_orthogonal_vectors():
    values, vectors = bidiagonal.principal_directions(np.diag([3.0, 1, 3, 1, 3]), 5)
    assert np.allclose(values, [9, 9, 9, 1, 1]) and np.allclose(vectors @ vectors.T, np.eye(5))


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate((rng.normal(size=(70, 6)) @ rng.normal(size=(6, 6))).astype(np.float32))]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (102, [float("nan")] * 6), (103, [float("inf")] * 6), (104, []), (105, [1.0, 2.0])]
    again = [(200 + i, rows[0][1]) for i in range(40)]     # copies don't move the mean
    got = whitening.whiten(embeddings(spark, rows + odd + again)).collect()
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(int)
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(got) == 4 * 110 and {r.n for r in got} == {70} and got[0].identity_error < 1e-9
    for component in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == component}
        white = np.array([own[i].whitened for i in range(70)])
        assert abs(white.mean()) < 1e-9 and abs(white.var() - 1) < 1e-9
        direction = np.linalg.lstsq(x - x.mean(0), white, rcond=None)[0]
        assert np.isclose(1 / np.linalg.norm(direction) ** 2, variances[component - 1])
        assert np.isclose(own[3].explained, variances[component - 1] / variances.sum())
        assert own[203].whitened == own[0].whitened
    assert all(r.deviation == ((70 * x[r.vec_id] - x.sum(0)) ** 2).sum() for r in got if r.vec_id < 70)


def test_whitening_without_variance(spark):
    assert whitening.whiten(embeddings(spark, [])).count() == 0
    assert whitening.whiten(embeddings(spark, [(1, None)])).count() == 0
    assert whitening.whiten(embeddings(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    flat = whitening.whiten(embeddings(spark, [(i, [float(i), 1.0]) for i in range(5)])).collect()
    assert {r.component for r in flat} == {1}


def test_toxic_documents_are_told_from_unlabelled_ones(spark):
    insults = "zarg blik fump".split()
    docs, labels = [], []
    for i in range(1500):
        words = prose(i, 30 + i % 200).split()
        toxic = i % 6 == 0
        if toxic:
            words[i % len(words):i % len(words)] = [insults[i % 3]] * 2 + [insults[i % 2]]
        docs.append((i, " ".join(words), "s", "t"))
        if i % 2 == 0:
            labels.append((i, int(toxic)))
    table = spark.createDataFrame(docs + [(9000, None, "", ""), (9001, "", "", ""), (None, "zarg", "", ""), (5, "zarg", "", "")],
                                  "doc_id long, text string, score string, toxic string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.toxicity_scores(table, known).collect()
    assert len(got) == 1504 and all(0 <= r.score <= 1 for r in got)
    held = [(r.predicted, r.doc_id % 6 == 0) for r in got if r.held_out and r.doc_id < 1500]
    assert len(held) > 300 and np.mean([p == t for p, t in held]) > 0.97
    assert all(r.predicted == 0 for r in got if r.doc_id in (9000, 9001))
    assert {r.score for r in toxicity.toxicity_scores(table, known.limit(0)).collect()} == {0.0}
    assert toxicity.toxicity_scores(table.limit(0), known).count() == 0


def test_sorted_list_operations():
    rng = np.random.default_rng(1)
    for n, m in ((0, 5), (5, 0), (40, 30), (200, 3)):
        a, b = (np.unique(rng.integers(0, 300, k)) for k in (n, m))
        assert filter_audit.without(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
        assert filter_audit.merged(a, b).tolist() == sorted(set(a.tolist()) | set(b.tolist()))


def plain_audit(rows, marks):
    """Every order, run filter by filter."""
    def fails(i, text):
        words = text.split()
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}

    out = {}
    for part in {lang or "" for *_, lang in rows}:
        found = [(i, fails(i, text or "")) for i, text, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = found
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in found) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in found),
                    sum(marks.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(marks.get(i, (0, 0))[1] == 1 for i, _ in gone)]
    removed = {}
    for (part, order, step), counts in out.items():
        removed[part, order[step - 1]] = removed.get((part, order[step - 1]), 0) + counts[1]
    return {key: [*counts, removed[key[0], key[1][key[2] - 1]]] for key, counts in out.items()}


def test_filter_audit_equals_running_every_order(spark):
    rows, marks = [], {}
    for i in range(160):
        text = prose(i % 90, 150 + 3 * (i % 40)) if i % 4 else " ".join(["ka"] * 230)
        text = text.title() if i % 5 == 0 else text + " 5%" if i % 7 == 0 else text
        rows.append((i, text, ["en", "fr", None][i % 3]))
        if i % 2:
            marks[i] = (i % 3 % 2, int(i % 5 == 0) if i % 11 else None)
    rows += [(200, None, "en"), (201, "", "fr"), (None, "", "en"), (202, "É" * 30, "en"), (203, " \t\n", "xx")]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], "doc_id long, text string, lang string, part string, good string, bits string")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r[3:]) for r in filter_audit.audit_filters(docs, labels).collect()}
    assert got == plain_audit(rows, marks)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
