"""Array math on logit and embedding columns, written with Spark higher-order functions.

Everything is computed in double; arrays of float are widened first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_double(arr: Column | str) -> Column:
    return _c(arr).cast("array<double>")


def has_nan(arr: Column | str) -> Column:
    return F.exists(_c(arr), lambda v: F.isnan(v))


def argmax_index(arr: Column | str) -> Column:
    """0-based index of the largest element, lowest index on ties; NULL on NaN or empty."""
    a = as_double(arr)
    idx = F.array_position(a, F.array_max(a)) - 1
    return F.when((F.size(a) == 0) | has_nan(a), F.lit(None)).otherwise(idx.cast("int"))


def softmax(arr: Column | str) -> Column:
    """Numerically stable softmax: exponentials of logits minus their maximum."""
    a = as_double(arr)
    m = F.array_max(a)
    ex = F.transform(a, lambda v: F.exp(v - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def log_softmax(arr: Column | str) -> Column:
    a = as_double(arr)
    m = F.array_max(a)
    lse = m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return F.transform(a, lambda v: v - lse)


def sigmoid(arr: Column | str) -> Column:
    return F.transform(as_double(arr), lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v)))


def nll_at(arr: Column | str, index: Column | str) -> Column:
    """-ln softmax(logits)[index], computed as logsumexp minus the logit."""
    a = as_double(arr)
    m = F.array_max(a)
    lse = m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return lse - F.element_at(a, _c(index) + 1)


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(as_double(a), as_double(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    return F.sqrt(F.aggregate(as_double(a), F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a: Column | str, b: Column | str) -> Column:
    """dot(a, b) / (|a| |b|); NULL when either norm is 0."""
    na, nb = norm(a), norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(None)).otherwise(dot(a, b) / (na * nb))


def array_sum(arr: Column | str) -> Column:
    return F.aggregate(as_double(arr), F.lit(0.0), lambda acc, v: acc + v)
