"""Principal directions of a triangular factor: bidiagonalisation, singular values by the
differential qd algorithm with shifts, and vectors from twisted factorisations.

Squared singular values come out with high relative accuracy, the small ones too, since
no covariance matrix is formed.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and superdiagonal of an upper bidiagonal form of a square matrix, and the
    reflectors that were applied to its columns."""
    a, columns = r.astype(np.float64).copy(), []
    for k in range(len(a)):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < len(a):
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            columns.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), columns


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int, float]:
    """One differential qd transformation; also the place and value of the first negative
    pivot, or -1 and the last pivot."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, off in enumerate(e):
        if d < 0:
            return new_q, new_e, k, d
        new_q.append(max(d + off, 1e-300))
        ratio = q[k + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    new_q.append(d)
    return new_q, new_e, -1 if d >= 0 else len(e), d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    top = max(float(np.max(np.abs(diagonal), initial=0)), float(np.max(np.abs(above), initial=0))) ** 2
    if not top:
        return np.zeros(len(diagonal))
    q, e = np.maximum(diagonal ** 2, top * 1e-40).tolist(), (above ** 2).tolist()
    total, found = 0.0, []
    while q:
        if not e or e[-1] <= EPS ** 2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        # The smaller value of the last two rows is a little too high a shift; what the
        # last pivot then falls short by leads to one just below the least value.
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0), q[-2] * e[-1], q[-1] + e[-1]
        shift = max(0.0, (a + c) / 2 - np.hypot((a - c) / 2, np.sqrt(b)))
        for attempt in range(5):
            new_q, new_e, failed, pivot = _qd_step(q, e, shift)
            if failed < 0:
                break
            shift = max(0.0, shift + pivot if failed == len(e) else shift / 4) if attempt < 3 else 0.0
        q, e, total = new_q, new_e, total + shift
        q[-1] = max(q[-1], 0.0)
    return np.sort(found)[::-1]


def _twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Candidates for the eigenvector of B'B at ``value``, best twist first."""
    n, tiny = len(diagonal), max(float(np.max(diagonal ** 2)), 1e-290) * EPS ** 3
    q, e = np.maximum(diagonal ** 2, tiny), above ** 2
    off = np.sign(diagonal[:-1]) * np.sign(above) * np.sqrt(q[:-1] * e)
    solid = lambda x: x if abs(x) >= tiny else tiny
    s, p, lower, upper = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, q[-1] - value
    for k in range(n - 1):
        pivot = solid(s[k] + q[k])
        lower[k], s[k + 1] = off[k] / pivot, e[k] * s[k] / pivot - value
    for k in range(n - 2, -1, -1):
        p[k + 1] = solid(p[k + 1])   # where the matrix falls apart, the part above starts anew
        pivot = solid(e[k] + p[k + 1])
        upper[k], p[k] = off[k] / pivot, q[k] * p[k + 1] / pivot - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for k in range(twist - 1, -1, -1):
            z[k] = -lower[k] * z[k + 1]
        for k in range(twist, n - 1):
            z[k + 1] = -upper[k] * z[k]
        yield z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and its right
    singular vectors for them, as rows.

    Vectors of values that lie close together are made orthogonal; where that leaves
    nothing of one, the next best twist is taken."""
    diagonal, above, reflectors = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)[:count]
    vectors: list[np.ndarray] = []
    for value in values:
        for z in _twisted_vectors(diagonal, above, value):
            for other in vectors * 2:
                z = z - (z @ other) * other
            if np.linalg.norm(z) > 0.1:
                break
        vectors.append(z / np.linalg.norm(z))
    out = np.array(vectors).reshape(len(values), len(r))
    for k in range(len(reflectors) - 1, -1, -1):
        out[:, k + 1:] -= 2 * np.outer(out[:, k + 1:] @ reflectors[k], reflectors[k])
    return values, out
