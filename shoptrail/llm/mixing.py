"""Mix document sources to target weights along a training curriculum.

Every source gets a share of the corpus's words by its weight, at most ``max_repeats``
times what it holds; what a small source cannot fill goes to the others by weight.
Within a run of training the sources do not arrive at a constant rate: each follows a
schedule of demand over training time.  The schedule is integrated, and the inverse of
that integral turns a document's place in its source into the time at which it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Relative demand at points of training time (0 start, 1 end), linear in between.
# The first leads early and fades, the second is steady, the third grows to the end.
SCHEDULES = (
    ((0.0, 1.5), (1.0, 0.5)),
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.4), (0.5, 0.8), (1.0, 2.0)),
)
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# A source is summed in this many slices of its shuffled order, so that no task holds it whole.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source; ``sizes`` has ``source`` and ``source_size``.

    Sources in order of their name (null last) take the weights in turn.  A source is
    full at ``max_repeats`` times its size.  With level L the targets are
    min(full, weight * L), and L is the largest level that any prefix of the sources,
    ordered by how soon they are full, leaves for the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("full_at", "rank")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes
        .withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("full", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("full") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
        .withColumn("target", F.least("full", F.col("weight") * F.col("level")))
        .select("source", "rank", "source_size", "target")
    )


def time_at_share(share: Column, schedule: tuple) -> Column:
    """Training time at which ``share`` of a source's total demand has been met: the
    inverse of the integral of a piecewise linear schedule."""
    pieces = list(zip(schedule[:-1], schedule[1:]))
    masses = [(b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in pieces]
    met, out = 0.0, F.lit(float(schedule[-1][0]))
    steps = []
    for ((t0, w0), (t1, w1)), mass in zip(pieces, masses):
        due = share * sum(masses) - met
        slope = (w1 - w0) / (t1 - t0)
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * due, F.lit(0.0)))
        steps.append((due < mass, t0 + 2 * due / (w0 + root)))
        met += mass
    for inside, time in reversed(steps):
        out = F.when(inside, time).otherwise(out)
    return out


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS,
             schedules: tuple = SCHEDULES, keep: tuple = ()) -> DataFrame:
    """One row per document with what the mix takes from it and when.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its
    source), ``taken`` (words, repeats counted), ``positions`` (training times in
    [0, 1), one per repeat) and the columns of ``docs`` named in ``keep``, packed in
    the struct ``doc``.

    Documents of a source are shuffled by a hash of their id, and pass after pass is
    taken until the target is met, so every source comes within one document of its
    target.  Null and empty texts have size 0 and take nothing; a null source is a
    source of its own; rows repeated in the table are documents of their own.
    An empty table gives an empty plan.
    """
    docs = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("doc_id").alias("shuffle"),
                       *([F.struct(*keep).alias("doc")] if keep else []))
    docs = docs.withColumn("slice", F.pmod("shuffle", F.lit(SLICES)))
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    slices = (slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "s.slice", "s.before", "t.rank", "t.source_size", "t.target"))

    so_far = (Window.partitionBy("source", "slice").orderBy("shuffle", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (
        docs.withColumn("upto", F.sum("size").over(so_far)).alias("d")
        .join(slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.slice") == F.col("s.slice")))
        .select("d.doc_id", "d.size", "s.source_size", "s.target", "s.rank", *(["d.doc"] if keep else []),
                (F.col("s.before") + F.col("d.upto") - F.col("d.size") / 2).alias("middle"))
    )
    passes = F.when((F.col("size") > 0) & (F.col("middle") < F.col("target")),
                    F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))).otherwise(0)
    share = lambda k: (F.col("middle") + k * F.col("source_size")) / F.col("target")

    def position(k: Column) -> Column:
        turn = F.col("rank") % len(schedules)
        at = time_at_share(share(k), schedules[-1])
        for i, schedule in enumerate(schedules[:-1]):
            at = F.when(turn == i, time_at_share(share(k), schedule)).otherwise(at)
        return at

    return (
        placed.withColumn("passes", passes.cast("int"))
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"),
                F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0), F.col("passes") - 1), position))
                .otherwise(F.array().cast("array<double>")).alias("positions"),
                *(["doc"] if keep else []))
    )


def training_order(docs: DataFrame, **params) -> DataFrame:
    """The documents as training reads them: each as often as the mix takes it, sorted
    by position over the whole result, with the columns of ``docs``.  Documents that
    the mix does not reach are left out."""
    plan = plan_mix(docs, keep=tuple(docs.columns), **params)
    return (plan.select("doc", F.explode("positions").alias("position"))
            .orderBy("position").select("doc.*"))
