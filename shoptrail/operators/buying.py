"""What customers buy together and again: recommendations from shared orders, and
buying cycles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.products import base_product
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.lines import drop_service_codes
from shoptrail.operators.windows import sorted_rank
from shoptrail.session import cut_lineage

CUSTOMER_ROWS = 10_000        # customers of a block, about
CANDIDATE_BLOCKS = 12         # blocks that even few items are dealt into
CLOSENESS_CELLS = 1 << 25     # cells of the closeness matrix in one task at most, about


def purchases(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Merchandise lines with a positive quantity; item = five-character base product."""
    return (drop_service_codes(lines, codes).filter(F.col("quantity") > 0)
            .select("customer_id", "order_id", "order_date", base_product("product_id").alias("item")))


def closeness(bought: DataFrame) -> DataFrame:
    """``item``, ``other`` and ``closeness``: orders with both items over the geometric
    mean of the orders with each.  Both directions of a pair are listed."""
    held = bought.select("order_id", "item").distinct()
    orders = held.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (held.join(held.withColumnRenamed("item", "other"), "order_id").filter("item < other")
             .groupBy("item", "other").agg(F.count(F.lit(1)).alias("_both")))
    others = orders.select(F.col("item").alias("other"), F.col("_n").alias("_m"))
    close = F.col("_both") / F.sqrt(F.col("_n").cast("double") * F.col("_m"))
    one_way = pairs.join(orders, "item").join(others, "other").select("item", "other", close.alias("closeness"))
    both_ways = F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    return one_way.select(F.inline(both_ways), "closeness")


def recommend(bought: DataFrame, k: int = 10) -> DataFrame:
    """Per customer, the ``k`` items never bought that are closest to all those bought:
    ``customer_id``, ``rank``, ``item``, ``score``.  Fewer rows where fewer items have
    any closeness; equal scores go by item.

    Customers and candidate items are dealt into blocks.  A task adds up, for the customers
    of one block, the rows of the closeness matrix of what they own, and passes on only
    their best candidates of its block."""
    items = sorted_rank(bought.filter("item is not null").select("item").distinct(), [], "item", "_i")
    items = cut_lineage(items.select("item", F.col("_i").cast("int").alias("_i")))
    coded = cut_lineage(bought.join(bounded_broadcast(items), "item").select("customer_id", "order_id", F.col("_i").alias("item")).distinct())
    owned = coded.filter("customer_id is not null").groupBy("customer_id").agg(F.collect_set("item").alias("owned"))
    n_items, customers = items.count(), owned.count()
    blocks = max(CANDIDATE_BLOCKS, -(-n_items ** 2 // CLOSENESS_CELLS))
    groups = max(1, -(-customers // CUSTOMER_ROWS))
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = owned.select(F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("_group"), "customer_id", "owned", upto(blocks).alias("_block"))
    close = closeness(coded).select(upto(groups).alias("_group"), "item", "other", "closeness", F.pmod("other", F.lit(blocks)).alias("_block"))

    def best(asked: pa.Table, close: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0), np.empty(0))]
        if len(asked) and len(close):
            block = asked.column("_block")[0].as_py()
            rows, at = np.unique(close.column("item").to_numpy(), return_inverse=True)
            matrix = np.zeros((len(rows) + 1, -(-(n_items - block) // blocks)))      # the last row is for items close to none
            matrix[at, close.column("other").to_numpy() // blocks] = close.column("closeness").to_numpy()
            place = np.full(n_items, len(rows))
            place[rows] = np.arange(len(rows))
            width, step = matrix.shape[1], max(1, CLOSENESS_CELLS // 8 // len(matrix))
            for part in asked.select(["customer_id", "owned"]).combine_chunks().to_batches(step):
                own, who = part.column(1).flatten().to_numpy(), np.repeat(np.arange(len(part)), part.column(1).value_lengths())
                owns = np.zeros((len(part), len(matrix)))
                owns[who, place[own]] = 1
                # Rounded half up; the small term keeps halves up however their sum was rounded.
                score = np.floor(owns @ matrix * 1e6 + 0.500001)
                here = own % blocks == block
                score[who[here], own[here] // blocks] = 0
                order = score * width - np.arange(width)      # equal scores go by item
                top = np.argpartition(-order, min(k, width) - 1)[:, :k]
                customer, nth = np.nonzero(np.take_along_axis(score, top, 1))
                other = top[customer, nth]
                found.append((part.column(0).to_numpy()[customer], other * blocks + block, score[customer, other] / 1e6))
        return pa.table({name: np.concatenate(column).astype(kind) for name, kind, column in
                         zip(("customer_id", "_i", "score"), (np.int64, np.int32, np.float64), zip(*found))})

    pair = ("_group", "_block")
    scored = asked.groupBy(*pair).cogroup(close.groupBy(*pair)).applyInArrow(best, "customer_id long, _i int, score double")
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("score"), "_i")
    return (scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .join(bounded_broadcast(items), "_i").select("customer_id", "rank", "item", "score"))


def best_seller_hits(before: DataFrame, after: DataFrame, k: int = 10) -> DataFrame:
    """Customers of ``after`` who buy one of the ``k`` best-selling items (by orders) that
    they had not bought before.  A new item's place among those not yet bought is its
    rank less the better-selling items already bought, so no list is built."""
    sold = before.groupBy("item").agg(F.count_distinct("order_id").alias("_n")).select("item", F.struct(-F.col("_n"), "item").alias("_o"))
    ranks = sorted_rank(sold, [], "_o", "_r").select("item", "_r")
    known = F.col("customer_id").isNotNull()
    seen = (before.filter(known).select("customer_id", "item", F.lit(1).alias("_owned"))
            .unionByName(after.filter(known).select("customer_id", "item", F.lit(0).alias("_owned")))
            .groupBy("customer_id", "item").agg(F.max("_owned").alias("_owned")).join(bounded_broadcast(ranks), "item"))
    owned_better = F.sum("_owned").over(Window.partitionBy("customer_id").orderBy("_r"))
    return (seen.withColumn("_place", F.col("_r") - owned_better).filter((F.col("_owned") == 0) & (F.col("_place") < k))
            .select("customer_id").distinct())


def buying_cycles(bought: DataFrame, today: Column, least_days: int = 3) -> DataFrame:
    """Customers and items with at least ``least_days`` buying days, the median days
    between them, and how many days the next purchase is overdue on ``today``.

    A customer's different days are gathered in one array, which cannot outgrow the
    calendar."""
    days = (bought.filter("customer_id is not null").groupBy("customer_id", "item")
            .agg(F.array_sort(F.collect_set(F.to_date("order_date"))).alias("_d")).withColumn("_n", F.size("_d"))
            .filter(F.col("_n") >= least_days))
    steps = F.zip_with(F.slice("_d", F.lit(2), F.col("_n") - 1), F.slice("_d", F.lit(1), F.col("_n") - 1), F.date_diff)
    middle = (F.get("_g", F.floor((F.col("_n") - 2) / 2).cast("int")) + F.get("_g", F.floor((F.col("_n") - 1) / 2).cast("int"))) / 2
    last = F.element_at("_d", -1)
    return (days.withColumn("_g", F.array_sort(steps)).withColumn("gap", middle.cast("double"))
            .select("customer_id", "item", F.col("_n").alias("buying_days"), "gap", last.alias("last_day"),
                    (F.date_diff(today, last) - F.col("gap")).alias("overdue")))
