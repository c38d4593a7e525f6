"""Per-customer look-back statistics: the feature blocks of the purchase model.

All periods of a reference month are computed in one pass: lines are tagged with
every period they fall in (a broadcast range join against a table of at most a few
dozen period bounds), the file-order windows run once with the period added to their
partition keys, and one aggregation by (period, customer) yields all statistics.
Exact medians and quartiles come from ``exact_quantiles`` on a narrow long table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.functions.calendar import (epoch_seconds, instant, lookback_bounds,
                                          parse_month)
from shoptrail.functions.money import money_sum
from shoptrail.functions.products import spend_band, spend_band_name
from shoptrail.operators.lines import month_prune
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.windows import BLOCK_ROWS, file_order_features


@dataclass(frozen=True)
class Period:
    """A look-back rule: ``far`` to ``near`` days ('d') or months ('m') before a month start."""
    unit: str
    far: int
    near: int

    @property
    def label(self) -> str:
        return f"{self.unit}{self.far}_{self.near}"


# The eleven look-back rules of the monthly purchase job.
DEFAULT_PERIODS = [Period("d", 7, 0), Period("d", 14, 7), Period("d", 30, 14), Period("m", 2, 1),
                   Period("m", 3, 2), Period("m", 6, 3), Period("m", 6, 0), Period("m", 9, 6),
                   Period("m", 12, 9), Period("m", 15, 12), Period("m", 22, 0)]

BASE_COLUMNS = ["quantity", "price", "total"]
CUM_COLUMNS = [f"cum_{v}_by_{k}" for k in ("cust", "prod", "order") for v in ("total", "quantity", "price")]
DIFF_COLUMNS = ["ts_diff", "quantity_diff", "price_diff", "total_diff"]
FULL_STATS = ["mean", "max", "min", "sum", "count", "std", "skew", "median", "range", "iqr"]
DIFF_STATS = [s for s in FULL_STATS if s != "iqr"]


def feature_names(label: str | None = None) -> list[str]:
    """The 160 feature names of one period block, in a fixed order."""
    names = []
    for c in BASE_COLUMNS + CUM_COLUMNS:
        names += [f"{c}_{s}" for s in FULL_STATS]
    for c in DIFF_COLUMNS:
        names += [f"{c}_{s}" for s in DIFF_STATS]
    names += ["order_id_nunique", "product_id_nunique", "order_ts_first", "order_ts_last"]
    if label is None:
        return names
    return [f"p{label}_{n}" for n in names]


def _moment_stats(c: str, stats: list[str]) -> list[Column]:
    x = F.col(c).cast("double")
    n = F.count(x)
    out = {
        "mean": F.avg(x), "max": F.max(x), "min": F.min(x),
        "sum": F.coalesce(F.sum(x), F.lit(0.0)), "count": n.cast("double"),
        "std": F.stddev_samp(x),
        # Bias-corrected sample skewness from Spark's population skewness; 0 for a
        # constant group, NULL below three values.
        "skew": F.when(n < 3, F.lit(None).cast("double"))
                 .when(F.max(x) == F.min(x), F.lit(0.0))
                 .otherwise(F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2)),
        "range": F.max(x) - F.min(x),
    }
    return [out[s].alias(f"{c}_{s}") for s in stats if s in out]


def tag_periods(lines: DataFrame, ref_month: str, periods: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Add ``period`` to each line for every period (start, end) it lies strictly inside.

    Lines are first restricted to the union of all periods (a pushed-down filter),
    then range-joined to the broadcast table of bounds; overlapping periods repeat a line.
    """
    spark = lines.sparkSession
    lo = min(b[0] for b in periods.values())
    hi = max(b[1] for b in periods.values())
    bounds = spark.createDataFrame(
        [(k, s, e) for k, (s, e) in periods.items()],
        T.StructType([T.StructField("period", T.StringType()),
                      T.StructField("_ps", T.TimestampNTZType()),
                      T.StructField("_pe", T.TimestampNTZType())]))
    scoped = month_prune(lines, lo, hi).filter((F.col("order_date") > instant(lo)) & (F.col("order_date") < instant(hi)))
    joined = scoped.join(F.broadcast(bounds),
                         (F.col("order_date") > F.col("_ps")) & (F.col("order_date") < F.col("_pe")))
    return joined.drop("_ps", "_pe")


# Largest group (lines of one customer in one period) aggregated with ``percentile``
# directly; above it the bucketed ``exact_quantiles`` keeps each task's share bounded.
DIRECT_PERCENTILE_ROWS = 1 << 21


def probe_sizes(tagged: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[bool, bool]:
    """(split, direct): whether file-order windows need block carries, and whether every
    (period, customer) group is small enough for direct percentile and distinct-set
    aggregates.

    Both depend on the largest group, not on the length of the log: carries and bucketed
    quantiles shuffle all lines several times more.  Lines without a customer are in no
    customer's group.  A group never has more rows than the tagged input, so a small input
    is settled by one count; only a large input pays for the exact per-group sizes."""
    if tagged.count() <= min(block_rows, DIRECT_PERCENTILE_ROWS):
        return False, True

    def largest(lines: DataFrame, *keys: str) -> int:
        return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0

    customer = largest(tagged.filter(F.col("customer_id").isNotNull()), "period", "customer_id")
    split = max(customer, largest(tagged, "period", "product_id"), largest(tagged, "order_id")) > block_rows
    return split, customer <= DIRECT_PERCENTILE_ROWS


def enrich_lines(tagged: DataFrame, split: bool | None = None) -> DataFrame:
    """Running sums and previous-line differences within each period, in file order."""
    return file_order_features(tagged, parts=["period"], split=split)


def block_statistics(enriched: DataFrame, direct: bool = False, custom: list | None = None) -> DataFrame:
    """One row per (period, customer) with the 160 statistics as columns (unprefixed).

    ``custom`` adds caller statistics: (column, name, builder) where builder maps the
    column to an aggregate Column (e.g. ``lambda c: F.kurtosis(c)``); the result is the
    column ``{column}_{name}`` after the 160.

    ``direct`` computes medians and quartiles inside the same aggregate with
    ``percentile`` (exact, buffer grows with a group's distinct values); otherwise they
    come from the bucketed ``exact_quantiles`` so no group is gathered in one task."""
    cust = enriched.filter(F.col("customer_id").isNotNull()).withColumn(
        "_ts", epoch_seconds("order_date"))
    keys = ["period", "customer_id"]
    value_cols = BASE_COLUMNS + CUM_COLUMNS + DIFF_COLUMNS
    aggs = []
    for c in BASE_COLUMNS + CUM_COLUMNS:
        aggs += _moment_stats(c, FULL_STATS)
    for c in DIFF_COLUMNS:
        aggs += _moment_stats(c, DIFF_STATS)
    aggs += [F.min_by("_ts", "row_seq").cast("double").alias("order_ts_first"),
             F.max_by("_ts", "row_seq").cast("double").alias("order_ts_last")]
    custom = custom or []
    aggs += [builder(F.col(c)).cast("double").alias(f"{c}_{name}") for c, name, builder in custom]
    extra_names = [f"{c}_{name}" for c, name, _ in custom]
    if direct:
        # Bounded groups: distinct sets and percentile buffers stay small, so everything
        # is one aggregate with no expand and no join.
        aggs += [F.size(F.collect_set("order_id")).cast("double").alias("order_id_nunique"),
                 F.size(F.collect_set("product_id")).cast("double").alias("product_id_nunique")]
        for c in value_cols:
            if c in DIFF_COLUMNS:
                aggs.append(F.percentile(F.col(c).cast("double"), 0.5).alias(f"{c}_median"))
            else:
                aggs.append(F.percentile(F.col(c).cast("double"), [0.25, 0.5, 0.75]).alias(f"_q_{c}"))
        moments = cust.groupBy(*keys).agg(*aggs)
        extra = []
        for c in value_cols:
            if c not in DIFF_COLUMNS:
                extra += [F.col(f"_q_{c}")[1].alias(f"{c}_median"),
                          (F.col(f"_q_{c}")[2] - F.col(f"_q_{c}")[0]).alias(f"{c}_iqr")]
        joined = moments.select("*", *extra)
        return joined.select(*keys, *[F.col(n) for n in feature_names() + extra_names])
    moments = cust.groupBy(*keys).agg(*aggs)
    # Distinct counts in their own aggregate: mixed with the wide one they would make
    # Spark expand every row once per distinct column.
    nunique = cust.groupBy(*keys).agg(
        F.count_distinct("order_id").cast("double").alias("order_id_nunique"),
        F.count_distinct("product_id").cast("double").alias("product_id_nunique"))
    long = cust.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).cast("double").alias("v")) for c in value_cols
    ])).alias("_kv")).select(*keys, "_kv.col", "_kv.v")
    quart = exact_quantiles(long, [*keys, "col"], "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                            direct=False)
    qaggs = []
    for c in value_cols:
        qaggs.append(F.max(F.when(F.col("col") == c, F.col("q50"))).alias(f"{c}_median"))
        if c not in DIFF_COLUMNS:
            qaggs.append(F.max(F.when(F.col("col") == c, F.col("q75") - F.col("q25"))).alias(f"{c}_iqr"))
    quart_wide = quart.groupBy(*keys).agg(*qaggs)
    joined = moments.join(quart_wide, on=keys, how="left").join(nunique, on=keys)
    return joined.select(*keys, *[F.col(n) for n in feature_names() + extra_names])


def statistics_of(tagged: DataFrame, split: bool | None = None, direct: bool | None = None) -> DataFrame:
    """Period statistics of period-tagged lines, choosing the plan from their sizes."""
    if split is None or direct is None:
        probed_split, probed_direct = probe_sizes(tagged)
        split = probed_split if split is None else split
        direct = probed_direct if direct is None else direct
    return block_statistics(enrich_lines(tagged, split), direct)


def median_deviation(values: np.ndarray) -> float:
    """Median distance of the values from their median."""
    return float(np.median(np.abs(values - np.median(values))))


def custom_statistic(lines: DataFrame, columns: list[str], function: Callable[[np.ndarray], float | None]) -> DataFrame:
    """``customer_id``, ``column`` and ``value``: any function of a customer's values.

    The function gets all non-null values of a column in ascending order, as doubles, and
    returns a number or None.  Values are counted before they are brought together, so a
    customer with very many lines arrives as its different values only."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
    counted = (lines.filter(F.col("customer_id").isNotNull()).select("customer_id", F.inline(pairs))
               .filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("customer_id", "column", "v").agg(F.count(F.lit(1)).alias("n")))
    groups = counted.groupBy("customer_id", "column").agg(F.array_sort(F.collect_list(F.struct("v", "n"))).alias("_g")).select(
        "customer_id", "column", F.col("_g.v").alias("v"), F.col("_g.n").alias("n"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [function(np.repeat(v.values.to_numpy(), n.values.to_numpy())) for v, n in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64(), from_pandas=True)],
                                             ["customer_id", "column", "value"])

    return groups.mapInArrow(apply, "customer_id long, column string, value double")


def period_bounds(ref_month: str, periods: list[Period]) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    return {p.label: lookback_bounds(ref_month, p.unit, p.far, p.near) for p in periods}


def period_blocks(lines: DataFrame, ref_month: str, periods: list[Period]) -> DataFrame:
    """Statistics of several look-back periods of one reference month: one row per
    (period label, customer) with 160 columns."""
    return statistics_of(tag_periods(lines, ref_month, period_bounds(ref_month, periods)))


def fixed_block(lines: DataFrame, start: dt.date, end: dt.date, label: str) -> DataFrame:
    bounds = {label: (dt.datetime(start.year, start.month, start.day),
                      dt.datetime(end.year, end.month, end.day))}
    return statistics_of(tag_periods(lines, "1970-01", bounds))


def to_long(blocks: DataFrame) -> DataFrame:
    """(customer_id, feature, value) with features named ``p{period}_{stat}``."""
    names = [c for c in blocks.columns if c not in ("period", "customer_id")]
    return blocks.select("customer_id", F.explode(F.array(*[
        F.struct(F.concat(F.lit("p"), F.col("period"), F.lit(f"_{n}")).alias("feature"),
                 F.col(n).alias("value")) for n in names])).alias("_kv")
    ).select("customer_id", "_kv.feature", "_kv.value")


def activity_of_months(lines: DataFrame, ref_months: list[str], months: int = 10) -> DataFrame:
    """``activity_features`` of several reference months (column ``_month``) from one
    pass over the log: one row per month and customer with a line before it."""
    refs = {m: parse_month(m) for m in ref_months}
    log_month = F.year("order_date") * 12 + F.month("order_date")
    aggs = [F.min("order_date").alias("_first")]
    for n, ref in enumerate(refs.values()):
        back = F.lit(ref.year * 12 + ref.month) - log_month   # 1 for the month before
        inside = (back >= 1) & (back <= months)
        # Active months are the bits that are set.
        aggs += [F.bit_count(F.bit_or(F.when(inside, F.call_function("shiftleft", F.lit(1).cast("long"), back)))).alias(f"_c{n}"),
                 money_sum(F.when(inside, F.col("total"))).alias(f"_s{n}")]
    last = max(refs.values())
    per_customer = (month_prune(lines, None, dt.datetime(last.year, last.month, 1))
                    .filter(F.col("customer_id").isNotNull() & (F.col("order_date") < instant(last)))
                    .groupBy("customer_id").agg(*aggs))
    rows = F.array(*[F.when(F.col("_first") < instant(ref), F.struct(
        F.lit(m).alias("_month"), F.coalesce(f"_c{n}", F.lit(0)).cast("int").alias("count_m"),
        F.coalesce(f"_s{n}", F.lit(0.0)).alias("sum_m"))) for n, (m, ref) in enumerate(refs.items())])
    out = per_customer.select("customer_id", F.inline(F.filter(rows, lambda r: r.isNotNull())))
    mean_m = F.when(F.col("count_m") > 0, F.col("sum_m") / F.col("count_m")).otherwise(F.lit(0.0))
    return out.withColumn("mean_m", mean_m).withColumn("band", spend_band("mean_m")).withColumn("band_name", spend_band_name("band"))


def activity_features(lines: DataFrame, ref_month: str, months: int = 10) -> DataFrame:
    """Active months, spend and mean spend per active month over the ``months`` calendar
    months before ``ref_month`` (never the month itself), and the mean's spend band."""
    return activity_of_months(lines, [ref_month], months).drop("_month")


def months_over_threshold(lines: DataFrame, ref_month: str, threshold: float = 300.0,
                          stop_at_gap: bool = True, population: DataFrame | None = None) -> DataFrame:
    """How many earlier months each customer's spend exceeded ``threshold``, walking back
    from ``ref_month`` and (by default) stopping at the first month the log has no line."""
    ref = parse_month(ref_month)
    before = lines.filter(F.col("order_date") < instant(ref)).withColumn(
        "_m", F.trunc(F.to_date("order_date"), "month"))
    months = before.groupBy("_m").agg(F.count(F.lit(1)).alias("_n"))
    ref_lit = F.lit(ref)
    spend = (before.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id", "_m").agg(money_sum("total").alias("_s")))
    over = spend.filter(F.col("_s") > F.lit(float(threshold)))
    if stop_at_gap:
        # Months present before ref, counted back (1 = the month before).  The walk
        # stops at the first absent month: the smallest gap between consecutive
        # present months.  The table has one row per calendar month, so it is tiny.
        back = months.select("_m", F.months_between(ref_lit, F.col("_m")).cast("int").alias("_back"))
        step = F.col("_back") - F.lag("_back", 1, 0).over(Window.orderBy("_back"))
        with_step = back.select("_m", "_back", step.alias("_step"))
        first_gap = F.min(F.when(F.col("_step") > 1, F.col("_back") - F.col("_step") + 1)).over(
            Window.partitionBy())
        walked = (with_step.select("_m", "_back", first_gap.alias("_gap"))
                  .filter(F.col("_gap").isNull() | (F.col("_back") < F.col("_gap"))).select("_m"))
        over = over.join(F.broadcast(walked), "_m", "left_semi")
    counts = over.groupBy("customer_id").agg(F.count(F.lit(1)).cast("int").alias("over_count"))
    if population is None:
        population = before.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (population.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce(F.col("over_count"), F.lit(0)).alias("over_count")))


def log_expand(df: DataFrame, columns: list[str], prefix: str = "ln2_") -> DataFrame:
    """Add ``ln(2x + 0.5)`` per column; NULL where the argument is not positive."""
    def ln2(c: str) -> Column:
        arg = F.lit(2.0) * F.col(c).cast("double") + F.lit(0.5)
        return F.when(arg > 0, F.log(arg)).alias(f"{prefix}{c}")
    return df.select("*", *[ln2(c) for c in columns])
