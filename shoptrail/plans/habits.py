"""Jobs on buying habits: product recommendations and repurchase reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import parse_month
from shoptrail.operators import buying
from shoptrail.operators.lines import month_slice
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.session import cut_lineage, scratch_path
from shoptrail.sources import tables as src


def product_recommendations(spark: SparkSession, folder: str, month: str = "2011-11", k: int = 10,
                            out_path: str | None = None) -> DataFrame:
    """Ten products for every customer, from what stands in orders together, and whether
    the customer buys them in ``month``.

    The lists are written under ``out_path``.  ``report`` beside them holds the share of
    the month's customers who buy something from their list, and the same for lists of
    the best-selling items that they had not bought.  New customers have no list of the
    first kind and count as missed there."""
    lines, codes = src.order_lines(spark, folder), src.service_codes(spark, folder)
    # Repeated lines change nothing, so the log is read once for all that follows.
    before = cut_lineage(buying.purchases(month_slice(lines, "before", month), codes)
                         .select("customer_id", "order_id", "item").distinct())
    after = buying.purchases(month_slice(lines, "in", month), codes)
    new = after.filter("customer_id is not null").select("customer_id", "item", F.lit(True).alias("bought")).distinct()
    path = out_path or scratch_path(spark, "recommendations")
    (buying.recommend(before, k).join(new, ["customer_id", "item"], "left")
     .select("customer_id", "rank", "item", "score", F.coalesce("bought", F.lit(False)).alias("bought"))
     .write.parquet(f"{path}/lists"))
    lists = spark.read.parquet(f"{path}/lists")
    hits = {"orders": lists.filter("bought").select("customer_id").distinct(),
            "best sellers": buying.best_seller_hits(before, after, k)}
    report = new.select("customer_id").distinct()
    for name, found in hits.items():
        report = report.join(found.withColumn(name, F.lit(1)), "customer_id", "left")
    (report.agg(F.count(F.lit(1)).alias("customers"), *[F.count(name).alias(name) for name in hits])
     .select("customers", F.inline(F.array(*[F.struct(F.lit(name).alias("lists_from"), F.col(name).alias("with_hit"),
                                                      F.try_divide(F.col(name), F.col("customers")).alias("share")) for name in hits])))
     .write.parquet(f"{path}/report"))
    return lists


def repurchase_reminders(spark: SparkSession, folder: str, month: str = "2011-12", out_path: str | None = None) -> DataFrame:
    """Customers who buy an item again and again, their usual wait, and how overdue they
    are at the start of ``month``.  The usual gap of every item, the median of its
    customers' gaps, is written under ``out_path``."""
    lines = month_slice(src.order_lines(spark, folder), "before", month)
    path = out_path or scratch_path(spark, "repurchases")
    buying.buying_cycles(buying.purchases(lines, src.service_codes(spark, folder)), F.lit(parse_month(month))).write.parquet(f"{path}/customers")
    cycles = spark.read.parquet(f"{path}/customers")
    exact_quantiles(cycles, ["item"], "gap", [0.5], ["gap"]).select("item", "gap", F.col("_n").alias("customers")).write.parquet(f"{path}/items")
    return cycles


REPURCHASE_REMINDERS_SQL = """
with d as (select distinct customer_id, substr(product_id, 1, 5) as item, order_date::date as day from order_lines
           where customer_id is not null and quantity > 0 and order_date < timestamp '2011-12-01'
             and product_id not in (select product_id from service_codes)),
g as (select *, day - lag(day) over (partition by customer_id, item order by day) as gap from d)
select customer_id, item, count(*)::int as buying_days, median(gap)::double as gap, max(day) as last_day,
       (date '2011-12-01' - max(day)) - median(gap)::double as overdue
from g group by all having count(*) >= 3
"""

PRODUCT_RECOMMENDATIONS_SQL = """
with p as (select customer_id, order_id, order_date, substr(product_id, 1, 5) as item from order_lines
           where quantity > 0 and product_id not in (select product_id from service_codes)),
o as (select distinct order_id, item from p where order_date < timestamp '2011-11-01'),
n as (select item, count(*) as n from o group by item),
c as (select a.item, b.item as other, count(*) as both_n from o a join o b on a.order_id = b.order_id and a.item <> b.item group by all),
w as (select c.item, c.other, both_n / sqrt(x.n::double * y.n) as closeness
      from c join n x on x.item = c.item join n y on y.item = c.other),
own as (select distinct customer_id, item from p where customer_id is not null and order_date < timestamp '2011-11-01'),
s as (select customer_id, other as item, round(sum(closeness), 6) as score from own join w using (item) group by all),
r as (select s.*, row_number() over (partition by s.customer_id order by score desc, s.item) as rank
      from s anti join own on own.customer_id = s.customer_id and own.item = s.item where score > 0)
select customer_id, rank::int as rank, item, score,
       (customer_id, item) in (select (customer_id, item) from p where customer_id is not null
         and order_date >= timestamp '2011-11-01' and order_date < timestamp '2011-12-01') as bought
from r where rank <= 10
"""
