"""File-order window operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(row_seq)`` sends every row of a key to one
task, so a wholesale customer or a best-selling product holding a third of the log
becomes a single straggler.  These operators split each key's rows into blocks of
file order (``row_seq // block_rows``) and compute the window inside each block.  The
running state a block inherits from earlier blocks of the same key (the sum of their
totals, or the last row of the previous block) comes from a small per-(key, block)
table aggregated straight from the input and joined back on (key, block).  The
result equals the unsplit window exactly.

When the whole input spans a single block (``block_rows`` at least the row_seq span)
there is nothing to carry, so the carry tables and their joins are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import epoch_seconds
from shoptrail.session import cut_lineage

# Rows of file order per block.  A key is split only when it spans several blocks.
BLOCK_ROWS = 1 << 22

RUNNING_SUM_KEYS = {"cust": "customer_id", "prod": "product_id", "order": "order_id"}
RUNNING_SUM_VALUES = ["total", "quantity", "price"]
DIFF_VALUES = ["_ts", "quantity", "price", "total"]


def single_block(lines: DataFrame, order: str = "row_seq", block_rows: int = BLOCK_ROWS) -> bool:
    """True when every row falls in the same file-order block (one cheap aggregate)."""
    row = lines.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if row.lo is None:
        return True
    return row.lo // block_rows == row.hi // block_rows


def _blk(order: str, block_rows: int) -> Column:
    return F.floor(F.col(order) / F.lit(block_rows)).cast("long")


def _sum_offsets(base: DataFrame, parts: list[str], cols: dict[str, str]) -> DataFrame:
    """Per (parts, block): the sums of all earlier blocks of the same parts."""
    totals = base.groupBy(*parts, "_blk").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in cols.items()])
    before = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*parts, "_blk", *[F.sum(f"_t_{out}").over(before).alias(f"_o_{out}") for out in cols])


def _carry_last(base: DataFrame, parts: list[str], order: str, cols: list[str]) -> DataFrame:
    """Per (parts, block): the last row (by ``order``) of the previous non-empty block."""
    last = base.groupBy(*parts, "_blk").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return last.select(*parts, "_blk",
                       F.lag("_last").over(Window.partitionBy(*parts).orderBy("_blk")).alias("_carry"))


def file_order_features(lines: DataFrame, parts: list[str] | None = None, order: str = "row_seq",
                        block_rows: int = BLOCK_ROWS, split: bool | None = None,
                        sums: bool = True, diffs: bool = True) -> DataFrame:
    """Add the nine running sums ``cum_{total,quantity,price}_by_{cust,prod,order}`` and
    the four previous-line differences ``ts_diff, quantity_diff, price_diff, total_diff``.

    ``parts`` are extra grouping columns (a period id) so everything restarts per period.
    Lines without a customer get NULL customer sums and differences but count in the
    product and order sums.  ``split`` forces (True) or skips (False) the block carry;
    by default it is decided from the row_seq span.
    """
    parts = parts or []
    if split is None:
        split = not single_block(lines, order, block_rows)
    base = lines.withColumn("_blk", _blk(order, block_rows) if split else F.lit(0).cast("long"))
    if diffs:
        base = base.withColumn("_ts", epoch_seconds("order_date"))
    out = base
    # The customer window runs last: a following aggregate by (parts, customer) can then
    # reuse its partitioning instead of shuffling again.
    keys = [("prod", "product_id"), ("order", "order_id"), ("cust", "customer_id")] if sums \
        else [("cust", "customer_id")]
    for tag, key in keys:
        w = Window.partitionBy(*parts, key, "_blk").orderBy(order)
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        new = []
        if sums:
            new += [F.sum(v).over(frame).alias(f"_l_cum_{v}_by_{tag}") for v in RUNNING_SUM_VALUES]
        if diffs and key == "customer_id":
            new += [F.lag(order).over(w).alias("_prev_order")]
            new += [F.lag(v).over(w).alias(f"_lp_{v}") for v in DIFF_VALUES]
        out = out.select("*", *new)
    if split:
        if sums:
            for tag, key in RUNNING_SUM_KEYS.items():
                cols = {f"cum_{v}_by_{tag}": v for v in RUNNING_SUM_VALUES}
                out = out.join(_sum_offsets(base, [*parts, key], cols), on=[*parts, key, "_blk"], how="left")
        if diffs:
            out = out.join(_carry_last(base, [*parts, "customer_id"], order, DIFF_VALUES),
                           on=[*parts, "customer_id", "_blk"], how="left")
    result = [F.col(c) for c in lines.columns]
    if sums:
        for tag, key in RUNNING_SUM_KEYS.items():
            for v in RUNNING_SUM_VALUES:
                name = f"cum_{v}_by_{tag}"
                val = F.col(f"_l_{name}")
                if split:
                    val = F.when(val.isNull() & F.col(f"_o_{name}").isNull(), F.lit(None)).otherwise(
                        F.coalesce(val, F.lit(0)) + F.coalesce(F.col(f"_o_{name}"), F.lit(0)))
                if key == "customer_id":
                    val = F.when(F.col(key).isNull(), F.lit(None)).otherwise(val)
                result.append(val.cast(lines.schema[v].dataType).alias(name))
    if diffs:
        nocust = F.col("customer_id").isNull()
        first = F.col("_prev_order").isNull()
        for v, name in zip(DIFF_VALUES, ["ts_diff", "quantity_diff", "price_diff", "total_diff"]):
            prev = F.col(f"_lp_{v}")
            if split:
                prev = F.when(first, F.col(f"_carry.{v}")).otherwise(prev)
            cur = F.col(v)
            kind = "long" if v in ("_ts", "quantity") else "double"
            result.append(F.when(nocust, F.lit(None)).otherwise(cur - prev).cast(kind).alias(name))
    return out.select(*result)


def running_sums(lines: DataFrame, parts: list[str] | None = None, order: str = "row_seq",
                 block_rows: int = BLOCK_ROWS, split: bool | None = None) -> DataFrame:
    """Nine running totals in file order: total, quantity and price by customer, by
    product and by order."""
    return file_order_features(lines, parts, order, block_rows, split, sums=True, diffs=False)


def line_diffs(lines: DataFrame, parts: list[str] | None = None, order: str = "row_seq",
               block_rows: int = BLOCK_ROWS, split: bool | None = None) -> DataFrame:
    """Change in time (whole seconds), quantity, price and total from the same
    customer's previous line in file order; NULL on the first line and without a customer."""
    return file_order_features(lines, parts, order, block_rows, split, sums=False, diffs=True)


def blocked_row_number(df: DataFrame, keys: list[str], order: str, out: str = "pos",
                       block_rows: int = BLOCK_ROWS, split: bool | None = None) -> DataFrame:
    """0-based position of each row within its key in ``order``, computed block-wise so
    a key holding a large share of rows is spread over many tasks."""
    if split is None:
        split = not single_block(df, order, block_rows)
    base = df.withColumn("_blk", _blk(order, block_rows) if split else F.lit(0).cast("long"))
    local = base.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order)))
    if not split:
        return local.select(*df.columns, (F.col("_rn") - 1).cast("long").alias(out))
    counts = base.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_blk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, [*keys, "_blk"])
            .select(*df.columns, (F.col("_off") + F.col("_rn") - 1).cast("long").alias(out)))


def sorted_rank(df: DataFrame, group: list[str], order: str, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """0-based rank of each row within its group by ``order`` (any sortable type, e.g.
    strings), without sorting a group in one task: rows are range-partitioned on
    (group, order) and materialised to the checkpoint folder (so partition ids are
    stable), each partition ranks its rows locally, and a group's rows in earlier
    partitions supply the offset from a small (partition, group) count table."""
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    parts = cut_lineage(df.repartitionByRange(n, *group, order).withColumn("_pid", F.spark_partition_id()))
    local = parts.withColumn("_lr", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(order)))
    counts = parts.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group])
            .select(*df.columns, (F.col("_off") + F.col("_lr") - 1).cast("long").alias(out)))
