"""Exact ranks and linearly interpolated percentiles per group, without gathering a
group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, so a
group holding a third of the data would land on one task.  ``value_ranks`` first counts
rows per (group, value) (a map-side combine), then splits each group's distinct values
into value-ordered buckets sized from the group's own distinct count (on an asinh scale
so heavy tails spread out), ranks inside each bucket and shifts by the bucket's offset
from a small per-(group, bucket) table.  ``exact_quantiles`` keeps only the rows whose
rank is needed.  When every group is known to be small, ``percentile`` with the
per-value counts as frequencies is used directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values per bucket before a group is split further.
BUCKET_VALUES = 1 << 20
# Largest group (distinct values) aggregated directly with ``percentile``.
DIRECT_VALUES = 1 << 20


def njoin(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is still a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def counted_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    v = F.col(value)
    return (df.filter(v.isNotNull() & ~F.isnan(v.cast("double")))
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")))


def value_ranks(counted: DataFrame, keys: list[str], value: str,
                bucket_values: int = BUCKET_VALUES, carry: list[str] | None = None,
                scale: Callable[[Column], Column] = F.asinh) -> tuple[DataFrame, DataFrame]:
    """Ranks of distinct values per group.  ``scale`` maps values to where they spread
    evenly; hashes do so as they are.

    Returns (ranked, stats): ranked has keys, value, ``_w`` (rows with that value),
    ``_start`` and ``_end`` (0-based half-open rank range of those rows in ascending
    order); stats has keys, ``_n`` (rows) and ``_nd`` (distinct values)."""
    x = scale(F.col(value).cast("double"))
    stats = counted.groupBy(*keys).agg(
        F.sum("_w").alias("_n"), F.count(F.lit(1)).alias("_nd"),
        F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    nb = F.greatest(F.lit(1).cast("long"), F.ceil(F.col("_nd") / F.lit(bucket_values)))
    scaled = (x - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * nb
    bucket = F.when(F.col("_hi") > F.col("_lo"),
                    F.least(nb - 1, F.greatest(F.lit(0).cast("long"), F.floor(scaled)))).otherwise(F.lit(0))
    carry = carry or []
    with_bucket = (njoin(counted, stats.select(*keys, "_lo", "_hi", "_nd"), keys)
                   .select(*keys, value, "_w", *carry, bucket.cast("long").alias("_b")))
    inner = (Window.partitionBy(*keys, "_b").orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = with_bucket.withColumn("_lc", F.sum("_w").over(inner))
    totals = with_bucket.groupBy(*keys, "_b").agg(F.sum("_w").alias("_bt"))
    offsets = totals.select(*keys, "_b", F.coalesce(
        F.sum("_bt").over(Window.partitionBy(*keys).orderBy("_b")
                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    ranked = (njoin(local, offsets, [*keys, "_b"])
              .select(*keys, value, "_w", *carry, (F.col("_off") + F.col("_lc") - F.col("_w")).alias("_start"),
                      (F.col("_off") + F.col("_lc")).alias("_end")))
    return ranked, stats.select(*keys, "_n", "_nd")


def _interpolate(p: float, values: str = "_m"):
    pos = F.lit(float(p)) * (F.col("_n") - 1)
    lo = F.element_at(values, F.floor(pos).cast("long"))
    hi = F.element_at(values, F.ceil(pos).cast("long"))
    return lo + (hi - lo) * (pos - F.floor(pos))


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, bucket_values: int = BUCKET_VALUES,
                    direct: bool | None = None) -> DataFrame:
    """One row per group with ``names[i]`` = the ``probs[i]`` percentile of ``value``
    (position q*(n-1) in ascending order, linear interpolation), NULL and NaN skipped.
    Groups with no value are absent.  Also returns ``_n``, the value count.

    ``direct`` forces the single-aggregate plan (True) or the bucketed one (False); by
    default it is chosen from the largest group's distinct count (one small job)."""
    names = names or [f"q{int(round(p * 100)):02d}" for p in probs]
    counted = counted_values(df, keys, value)
    if direct is None:
        biggest = counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nd")).agg(F.max("_nd")).first()[0]
        direct = biggest is None or biggest <= DIRECT_VALUES
    if direct:
        agg = counted.groupBy(*keys).agg(
            F.sum("_w").alias("_n"),
            F.percentile(F.col(value).cast("double"), [float(p) for p in probs], F.col("_w")).alias("_q"))
        return agg.select(*keys, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    ranked, stats = value_ranks(counted, keys, value, bucket_values)
    positions = []
    for p in probs:
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        positions += [F.floor(pos).cast("long"), F.ceil(pos).cast("long")]
    targets = stats.select(*keys, F.array_distinct(F.array(*positions)).alias("_targets"))
    hits = (njoin(ranked, targets, keys)
            .select(*keys, value, F.explode(F.filter(
                "_targets", lambda t: (t >= F.col("_start")) & (t < F.col("_end")))).alias("_t")))
    picked = hits.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_t", F.col(value).cast("double")))).alias("_m"))
    out = njoin(picked, stats.select(*keys, "_n"), keys)
    return out.select(*keys, "_n", *[_interpolate(p).alias(n) for p, n in zip(probs, names)])
