"""Exploration and segmentation operators over the purchase log: rollups, profiles,
histograms, top-k, slices, heavy-buyer sets and dense grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.functions.calendar import month_key
from shoptrail.functions.money import money_sum
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.quantiles import value_ranks


def monthly_customer_spend(lines: DataFrame) -> DataFrame:
    """Spend, lines and orders per (non-null customer, 'yyyy-MM' month)."""
    return (lines.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", month_key("order_date").alias("year_month"))
            .agg(money_sum("total").alias("spend"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


def cluster_of_lines(lines: DataFrame, clusters: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``cluster_id``: service codes get position + 7, other products the cluster of
    their five-character base id, else NULL.  Both dimension tables are size-checked
    before they are broadcast."""
    code_map = bounded_broadcast(codes.select(F.col("product_id").alias("_code"),
                                              (F.col("position") + 7).alias("_code_cluster")))
    cmap = bounded_broadcast(clusters.select(F.col("prod_id").alias("_base"),
                                             F.col("cluster_id").alias("_map_cluster")))
    out = (lines.join(code_map, F.col("product_id") == F.col("_code"), "left")
           .withColumn("_b", F.substring("product_id", 1, 5))
           .join(cmap, F.col("_b") == F.col("_base"), "left"))
    cluster = F.coalesce(F.col("_code_cluster"), F.when(F.col("_code").isNull(), F.col("_map_cluster")))
    return out.withColumn("cluster_id", cluster.cast("int")).drop(
        "_code", "_code_cluster", "_b", "_base", "_map_cluster")


def top_per_group(df: DataFrame, group: list[str], measure: str, tie: str, n: int) -> DataFrame:
    """Ranks 1..n per group by ``measure`` descending, ties by ``tie`` ascending.

    The rank filter lets Spark cut each partition to its local top n before the
    shuffle (window group limit), so large groups do not move whole."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), F.col(tie).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """First k rows by ``measure`` descending, ties by ``key``; a bounded top-k sort."""
    top = df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(measure).desc(), F.col(key).asc())).cast("int"))


def page(df: DataFrame, key: str, offset: int, n: int) -> DataFrame:
    """Rows offset..offset+n-1 of ``df`` in ``key`` order with their 0-based position; a
    bounded top-(offset + n) sort, then positions over at most n rows."""
    ordered = df.orderBy(key)
    sliced = ordered.offset(offset).limit(n) if offset else ordered.limit(n)
    return sliced.select((F.row_number().over(Window.orderBy(key)) - 1 + F.lit(offset)).cast("long").alias("position"),
                         *df.columns)


def histogram(values: DataFrame, value: str, bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width bins from the minimum to the maximum of ``value``: bin i (1..bins)
    holds lo <= v < hi, the maximum goes to the last bin, and a constant column goes to
    bin 1.  The edges come from one global min/max aggregate."""
    by = by or []
    row = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if row.lo is None:
        schema = T.StructType([*(values.schema[c] for c in by),
                               T.StructField("bin", T.IntegerType()), T.StructField("lo", T.DoubleType()),
                               T.StructField("hi", T.DoubleType()), T.StructField("count", T.LongType())])
        return values.sparkSession.createDataFrame([], schema)
    lo, hi = float(row.lo), float(row.hi)
    width = (hi - lo) / bins
    if hi > lo:
        b = F.least(F.lit(bins), F.floor((F.col(value) - F.lit(lo)) / F.lit(width)).cast("int") + 1)
    else:
        b = F.lit(1)
    counted = values.filter(F.col(value).isNotNull()).groupBy(*by, b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(*by, "bin",
                          (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                          (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi") if hi > lo
                          else F.lit(hi).alias("hi"),
                          "count")


def exceedance(lines: DataFrame, cuts: list[float]) -> DataFrame:
    """Lines and customer-months strictly above each cut: two single-row aggregates,
    each turned into one row per cut and joined on the cut."""
    def per_cut(df: DataFrame, col: str, name: str) -> DataFrame:
        agg = df.agg(*[F.count_if(F.col(col) > F.lit(float(c))).alias(f"c{i}") for i, c in enumerate(cuts)])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(float(c)).alias("cut"), F.col(f"c{i}").alias(name)) for i, c in enumerate(cuts)
        ])).alias("_e")).select("_e.*")
    return (per_cut(lines, "total", "line_count")
            .join(per_cut(monthly_customer_spend(lines), "spend", "customer_month_count"), "cut"))


def distinct_positions(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Distinct non-null values with their 0-based ascending position, ranked without a
    global single-task sort (see ``value_ranks``), and a one-row table with their count."""
    ids = df.select(F.lit(0).alias("_g"), column)
    counted = ids.filter(F.col(column).isNotNull()).select("_g", column).distinct().withColumn("_w", F.lit(1).cast("long"))
    ranked, stats = value_ranks(counted, ["_g"], column)
    return ranked.select(column, F.col("_start").alias("position")), stats.select(F.col("_n").alias("n"))


def key_slices(df: DataFrame, column: str, n: int) -> DataFrame:
    """Sorted distinct values cut into n contiguous slices: slice i holds positions
    floor(N i / n) <= j < floor(N (i + 1) / n).  One row per non-empty slice."""
    pos, total = distinct_positions(df, column)
    big_n = total.first()
    if big_n is None or big_n.n is None:
        return df.sparkSession.createDataFrame([], "slice int, first_id bigint, last_id bigint, ids bigint")
    total_n = int(big_n.n)
    # slice of position j = ceil((j + 1) n / N) - 1
    slice_of = (F.floor(((F.col("position") + 1) * F.lit(n) + F.lit(total_n - 1)) / F.lit(total_n)) - 1)
    return (pos.groupBy(slice_of.cast("int").alias("slice"))
            .agg(F.min(column).alias("first_id"), F.max(column).alias("last_id"),
                 F.count(F.lit(1)).alias("ids")))


def month_range(lines: DataFrame, ts: str = "order_date") -> tuple:
    """First and last calendar month (as dates) of the log: one global aggregate."""
    row = lines.agg(F.min(F.trunc(F.to_date(ts), "month")).alias("lo"),
                    F.max(F.trunc(F.to_date(ts), "month")).alias("hi")).first()
    return row.lo, row.hi


def month_calendar(spark, lo, hi) -> DataFrame:
    """One row per calendar month from lo to hi (dates), as 'yyyy-MM' and date."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month")))
                                 .alias("_m")).select("_m", F.date_format("_m", "yyyy-MM").alias("year_month"))


def top_value(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Most frequent non-null value per group, smallest on ties, with its count; two
    aggregates and an equi-join, no per-group sort."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    best = counts.groupBy(*keys).agg(F.max("_c").alias("_c"))
    return (counts.join(best, on=[*keys, "_c"])
            .groupBy(*keys).agg(F.min(value).alias("top"), F.first("_c").alias("top_freq")))



__all__ = ["monthly_customer_spend", "cluster_of_lines", "top_per_group", "top_k", "page", "histogram",
           "exceedance", "key_slices", "month_range", "month_calendar", "top_value"]
