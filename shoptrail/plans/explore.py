"""Exploration and segmentation jobs over the purchase log, with reference SQL.

Jobs take (spark, folder) and optional parameters; SQL constants are DuckDB statements
over the same tables registered as views under their own names, stating the default
parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.calendar import epoch_seconds, month_key, shift_month
from shoptrail.functions.money import money_sum
from shoptrail.functions.products import base_product
from shoptrail.operators import explore as ex
from shoptrail.operators import labels as lab
from shoptrail.operators import lines as ln
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.sources import tables as src

MONTH = "2011-11"
MERCH_SQL = "(select * from order_lines where product_id is null or product_id not in (select product_id from service_codes))"


def _merch(spark: SparkSession, folder: str) -> DataFrame:
    return ln.drop_service_codes(src.order_lines(spark, folder), src.service_codes(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, revenue, lines and orders per five-character base product, merchandise only."""
    return (_merch(spark, folder).groupBy(base_product("product_id").alias("base_product"))
            .agg(F.sum("quantity").alias("quantity"), F.sum("total").alias("revenue"),
                 F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders")))


PRODUCT_SALES_SQL = f"""
select substr(product_id, 1, 5) as base_product, sum(quantity) as quantity, sum(total) as revenue,
       count(*) as lines, count(distinct order_id) as orders
from {MERCH_SQL} group by 1
"""


def monthly_rollup(spark: SparkSession, folder: str, dimensions: tuple[str, ...] = ("customer", "product", "cluster")) -> DataFrame:
    """Revenue and quantity per month for each customer, base product (service codes
    whole) and product cluster; one block of rows per requested dimension."""
    lines = src.order_lines(spark, folder)
    codes = src.service_codes(spark, folder)
    blocks = []
    if "customer" in dimensions:
        blocks.append(lines.filter(F.col("customer_id").isNotNull())
                      .select(F.lit("customer").alias("dimension"), F.col("customer_id").cast("string").alias("group_key"),
                              "order_date", "total", "quantity"))
    if "product" in dimensions:
        code_tab = bounded_broadcast(codes.select(F.col("product_id").alias("_code")))
        prod = lines.join(code_tab, F.col("product_id") == F.col("_code"), "left")
        blocks.append(prod.select(F.lit("product").alias("dimension"),
                                  F.when(F.col("_code").isNotNull(), F.col("product_id"))
                                  .otherwise(F.substring("product_id", 1, 5)).alias("group_key"),
                                  "order_date", "total", "quantity"))
    if "cluster" in dimensions:
        cl = ex.cluster_of_lines(lines, src.product_clusters(spark, folder), codes)
        blocks.append(cl.select(F.lit("cluster").alias("dimension"), F.col("cluster_id").cast("string").alias("group_key"),
                                "order_date", "total", "quantity"))
    allrows = blocks[0]
    for b in blocks[1:]:
        allrows = allrows.unionByName(b)
    return (allrows.groupBy("dimension", "group_key", month_key("order_date").alias("year_month"))
            .agg(F.sum("total").alias("revenue"), F.sum("quantity").alias("quantity")))


CLUSTER_SQL = """
(select o.*, coalesce(s.position + 7, case when s.product_id is null then c.cluster_id end) as cluster_id
 from order_lines o left join service_codes s on o.product_id = s.product_id
 left join product_clusters c on substr(o.product_id, 1, 5) = c.prod_id)
"""

MONTHLY_ROLLUP_SQL = f"""
select 'customer' as dimension, customer_id::varchar as group_key, strftime(order_date, '%Y-%m') as year_month,
       sum(total) as revenue, sum(quantity) as quantity
from order_lines where customer_id is not null group by all
union all
select 'product', case when product_id in (select product_id from service_codes) then product_id else substr(product_id, 1, 5) end,
       strftime(order_date, '%Y-%m'), sum(total), sum(quantity)
from order_lines group by all
union all
select 'cluster', cluster_id::varchar, strftime(order_date, '%Y-%m'), sum(total), sum(quantity)
from {CLUSTER_SQL} group by all
"""


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime net spend, lines, orders and first/last order time per customer."""
    return (src.order_lines(spark, folder).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")))


CUSTOMER_TOTALS_SQL = """
select customer_id, sum(total) as total, count(*) as lines, count(distinct order_id) as orders,
       min(order_date) as first_date, max(order_date) as last_date
from order_lines where customer_id is not null group by customer_id
"""


def monthly_spend_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of active customers' monthly spend, per month (exact, interpolated)."""
    spend = ex.monthly_customer_spend(src.order_lines(spark, folder))
    q = exact_quantiles(spend, ["year_month"], "spend", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    counts = spend.groupBy("year_month").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(q, "year_month", "left").select("year_month", "customers", "p25", "p50", "p75")


MONTHLY_SPEND_QUARTILES_SQL = """
with s as (select customer_id, strftime(order_date, '%Y-%m') as year_month, sum(total) as spend
           from order_lines where customer_id is not null group by all)
select year_month, count(*) as customers, quantile_cont(spend, 0.25) as p25,
       quantile_cont(spend, 0.5) as p50, quantile_cont(spend, 0.75) as p75
from s group by year_month
"""

NUMERIC_COLUMNS = ["quantity", "price", "total", "customer_id", "row_seq"]
STRING_COLUMNS = ["order_id", "product_id", "description"]


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, nulls, numeric summaries with exact quartiles, and string distinct/top values
    for every column of the purchase log, from a few whole-table aggregates."""
    lines = src.order_lines(spark, folder)
    all_cols = NUMERIC_COLUMNS + STRING_COLUMNS + ["order_date"]
    base = lines.agg(*[F.count(c).alias(f"n_{c}") for c in all_cols], F.count(F.lit(1)).alias("_rows"))
    counts = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("count"),
                 (F.col("_rows") - F.col(f"n_{c}")).alias("nulls")) for c in all_cols])).alias("_e")).select("_e.*")
    num_long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in NUMERIC_COLUMNS
    ] + [F.struct(F.lit("order_date").alias("column_name"),
                  epoch_seconds("order_date").cast("double").alias("v"))])).alias("_e")
    ).select("_e.*")
    moments = num_long.groupBy("column_name").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(num_long.filter(F.col("column_name") != "order_date"), ["column_name"], "v",
                            [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    str_long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("s")) for c in STRING_COLUMNS])).alias("_e")
    ).select("_e.*")
    distinct = str_long.filter(F.col("s").isNotNull()).groupBy("column_name").agg(
        F.count_distinct("s").alias("n_distinct"))
    top = ex.top_value(str_long, ["column_name"], "s")
    out = (counts.join(moments, "column_name", "left").join(quart.drop("_n"), "column_name", "left")
           .join(distinct, "column_name", "left").join(top, "column_name", "left"))
    is_date = F.col("column_name") == "order_date"
    return out.select(
        "column_name", "count", "nulls",
        F.when(is_date, None).otherwise(F.col("mean")).alias("mean"),
        F.when(is_date, None).otherwise(F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max", "n_distinct", "top", "top_freq")


COLUMN_PROFILE_SQL = """
with num as (
  select 'quantity' as column_name, quantity::double as v from order_lines union all
  select 'price', price from order_lines union all
  select 'total', total from order_lines union all
  select 'customer_id', customer_id::double from order_lines union all
  select 'row_seq', row_seq::double from order_lines),
st as (
  select 'order_id' as column_name, order_id as s from order_lines union all
  select 'product_id', product_id from order_lines union all
  select 'description', description from order_lines),
freq as (select column_name, s, count(*) as c from st where s is not null group by all),
top as (select column_name, min(s) as top, max(c) as top_freq from freq f
        where c = (select max(c) from freq g where g.column_name = f.column_name) group by column_name)
select column_name, count(v) as count, count(*) - count(v) as nulls, avg(v) as mean, stddev_samp(v) as std,
       min(v) as min, quantile_cont(v, 0.25) as p25, quantile_cont(v, 0.5) as p50,
       quantile_cont(v, 0.75) as p75, max(v) as max, null::bigint as n_distinct, null as top, null::bigint as top_freq
from num group by column_name
union all
select st.column_name, count(s), count(*) - count(s), null, null, null, null, null, null, null,
       count(distinct s), any_value(top.top), any_value(top.top_freq)
from st join top using (column_name) group by st.column_name
union all
select 'order_date', count(order_date), count(*) - count(order_date), null, null,
       epoch(min(order_date))::double, null, null, null, epoch(max(order_date))::double, null, null, null
from order_lines
"""


def spend_histogram(spark: SparkSession, folder: str, month: str = "2011-10", bins: int = 20) -> DataFrame:
    """Equal-width histogram of customer spend in ``month``, overall and by the next
    month's spend label ('0', '1', or 'none' outside that population)."""
    lines = src.order_lines(spark, folder)
    spend = ex.monthly_customer_spend(ln.month_slice(lines, "in", month)).select("customer_id", "spend")
    labels = lab.spend_labels(lines, shift_month(month, 1)).select("customer_id", "label")
    tagged = spend.join(labels, "customer_id", "left").select(
        "spend", F.coalesce(F.col("label").cast("string"), F.lit("none")).alias("_cohort"))
    both = tagged.select("spend", F.explode(F.array(F.lit("all"), F.col("_cohort"))).alias("cohort"))
    return ex.histogram(both, "spend", bins, by=["cohort"]).select("cohort", "bin", "lo", "hi", "count")


SPEND_HISTOGRAM_SQL = """
with s as (select customer_id, sum(total) as v from order_lines
           where customer_id is not null and order_date >= timestamp '2011-10-01' and order_date < timestamp '2011-11-01'
           group by customer_id),
lab as (select customer_id,
               (coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) > 300)::int as label
        from order_lines where customer_id is not null and order_date < timestamp '2011-12-01'
        group by customer_id having min(order_date) < timestamp '2011-11-01'),
mm as (select min(v) as mn, max(v) as mx, (max(v) - min(v)) / 20 as w from s),
t as (select s.v, coalesce(lab.label::varchar, 'none') as cohort from s left join lab using (customer_id)),
c as (select 'all' as cohort, v from t union all select cohort, v from t),
b as (select cohort, mm.mn, mm.mx, mm.w,
             case when mm.mx > mm.mn then least(20, floor((v - mm.mn) / mm.w)::int + 1) else 1 end as bin
      from c, mm)
select cohort, bin, mn + (bin - 1) * w as lo, case when mx > mn then mn + bin * w else mx end as hi, count(*) as count
from b group by cohort, bin, mn, mx, w
"""


def exceedance_counts(spark: SparkSession, folder: str,
                      cuts: tuple[float, ...] = (0, 100, 300, 1000, 5000, 10000)) -> DataFrame:
    """Lines and customer-months strictly above each cut value."""
    return ex.exceedance(src.order_lines(spark, folder), list(cuts)).select(
        "cut", "line_count", "customer_month_count")


EXCEEDANCE_COUNTS_SQL = """
with cuts(cut) as (values (0.0::double), (100.0), (300.0), (1000.0), (5000.0), (10000.0)),
cm as (select customer_id, strftime(order_date, '%Y-%m') m, sum(total) s from order_lines
       where customer_id is not null group by all)
select cut, (select count(*) from order_lines where total > cut) as line_count,
       (select count(*) from cm where s > cut) as customer_month_count
from cuts
"""


def negative_revenue_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Products, customers and months whose net revenue is below zero."""
    lines = src.order_lines(spark, folder)
    keyed = (lines.select(F.lit("product").alias("dimension"), F.col("product_id").alias("group_key"), "total")
             .unionByName(lines.filter(F.col("customer_id").isNotNull())
                          .select(F.lit("customer").alias("dimension"),
                                  F.col("customer_id").cast("string").alias("group_key"), "total"))
             .unionByName(lines.select(F.lit("month").alias("dimension"), month_key("order_date").alias("group_key"),
                                       "total")))
    return (keyed.groupBy("dimension", "group_key")
            .agg(money_sum("total").alias("net"), F.count(F.lit(1)).alias("lines"))
            .filter(F.col("net") < 0))


NEGATIVE_REVENUE_GROUPS_SQL = """
select * from (
  select 'product' as dimension, product_id as group_key, sum(total::decimal(18,2))::double as net, count(*) as lines from order_lines group by all
  union all
  select 'customer', customer_id::varchar, sum(total::decimal(18,2))::double, count(*) from order_lines where customer_id is not null group by all
  union all
  select 'month', strftime(order_date, '%Y-%m'), sum(total::decimal(18,2))::double, count(*) from order_lines group by all
) where net < 0
"""


def class_balance(spark: SparkSession, folder: str, month: str = MONTH) -> DataFrame:
    """Rows and share per class of the spend labels and of each image task's truth."""
    labels = lab.spend_labels(src.order_lines(spark, folder), month).select(
        F.lit("spend_label").alias("source"), F.col("label").alias("class"))
    scores = src.read_table(spark, folder, "class_scores")
    truth = (scores.filter(F.col("label").isNotNull()).select("item_id", "task", "label").distinct()
             .select(F.col("task").alias("source"), F.col("label").alias("class")))
    counts = labels.unionByName(truth).groupBy("source", "class").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("source").agg(F.sum("rows").alias("_t"))
    return counts.join(totals, "source").select("source", "class", "rows",
                                                (F.col("rows") / F.col("_t")).alias("share"))


CLASS_BALANCE_SQL = """
with l as (select 'spend_label' as source, label as class from (""" + """
select customer_id, (coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) > 300)::int as label
from order_lines where customer_id is not null and order_date < timestamp '2011-12-01'
group by customer_id having min(order_date) < timestamp '2011-11-01')
union all
select task, label from (select distinct item_id, task, label from class_scores where label is not null)),
c as (select source, class, count(*) as rows from l group by all)
select source, class, rows, rows / sum(rows) over (partition by source) as share from c
"""


def product_names(spark: SparkSession, folder: str) -> DataFrame:
    """The description on each base product's latest line with a description."""
    lines = src.order_lines(spark, folder)
    ordered = F.when(F.col("description").isNotNull(), F.col("row_seq"))
    return (lines.groupBy(base_product("product_id").alias("base_product"))
            .agg(F.max_by("description", ordered).alias("name")))


PRODUCT_NAMES_SQL = """
select substr(product_id, 1, 5) as base_product,
       arg_max(description, row_seq) filter (where description is not null) as name
from order_lines group by 1
"""


def sorted_page(spark: SparkSession, folder: str, month: str = MONTH, offset: int = 0, n: int = 100) -> DataFrame:
    """Rows offset..offset+n-1 of the month's labels in customer order, with positions."""
    labels = lab.spend_labels(src.order_lines(spark, folder), month)
    return ex.page(labels, "customer_id", offset, n).select("position", "customer_id", "total", "label")


SORTED_PAGE_SQL = """
select (row_number() over (order by customer_id) - 1)::bigint as position, customer_id, total, label from (
select customer_id,
       coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) as total,
       (coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) > 300)::int as label
from order_lines where customer_id is not null and order_date < timestamp '2011-12-01'
group by customer_id having min(order_date) < timestamp '2011-11-01') order by customer_id limit 100
"""


def top_k_report(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top k base products by quantity and top k customers by lifetime spend."""
    prods = ex.top_k(product_sales(spark, folder), "quantity", "base_product", k).select(
        F.lit("product").alias("dimension"), "rank", F.col("base_product").alias("group_key"),
        F.col("quantity").cast("double").alias("measure"))
    custs = ex.top_k(customer_totals(spark, folder), "total", "customer_id", k).select(
        F.lit("customer").alias("dimension"), "rank", F.col("customer_id").cast("string").alias("group_key"),
        F.col("total").alias("measure"))
    return prods.unionByName(custs)


TOP_K_REPORT_SQL = f"""
select * from (
 select 'product' as dimension, (row_number() over (order by quantity desc, base_product))::int as rank,
        base_product as group_key, quantity::double as measure
 from (select substr(product_id, 1, 5) as base_product, sum(quantity) as quantity from {MERCH_SQL} group by 1)
 qualify rank <= 20)
union all
select * from (
 select 'customer', (row_number() over (order by total desc, customer_id))::int as rank,
        customer_id::varchar, total
 from (select customer_id, sum(total) as total from order_lines where customer_id is not null group by 1)
 qualify rank <= 20)
"""


def top_customers_per_month(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The n biggest spenders of every month, ranked, ties by customer id."""
    spend = ex.monthly_customer_spend(src.order_lines(spark, folder))
    return ex.top_per_group(spend, ["year_month"], "spend", "customer_id", n).select(
        "year_month", "rank", "customer_id", "spend")


MONTHLY_SPEND_SQL = """(select customer_id, strftime(order_date, '%Y-%m') as year_month, sum(total) as spend
 from order_lines where customer_id is not null group by all)"""

TOP_CUSTOMERS_PER_MONTH_SQL = f"""
select year_month, (row_number() over (partition by year_month order by spend desc, customer_id))::int as rank,
       customer_id, spend
from {MONTHLY_SPEND_SQL} qualify rank <= 200
"""


def key_slices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Sorted distinct customer ids cut into n contiguous slices."""
    return ex.key_slices(src.order_lines(spark, folder), "customer_id", n).select(
        "slice", "first_id", "last_id", "ids")


KEY_SLICES_SQL = """
with ids as (select customer_id, row_number() over (order by customer_id) - 1 as j, count(*) over () as n
             from (select distinct customer_id from order_lines where customer_id is not null))
select (ceil((j + 1) * 10 / n) - 1)::int as slice, min(customer_id) as first_id, max(customer_id) as last_id,
       count(*) as ids
from ids group by 1
"""


def heavy_buyers(spark: SparkSession, folder: str, limit: float = 1000.0) -> DataFrame:
    """Per month, customers whose spend is strictly above ``limit``."""
    spend = ex.monthly_customer_spend(src.order_lines(spark, folder))
    return spend.filter(F.col("spend") > F.lit(float(limit))).select("year_month", "customer_id", "spend")


HEAVY_BUYERS_SQL = f"select year_month, customer_id, spend from {MONTHLY_SPEND_SQL} where spend > 1000"


def cohort_overlap(spark: SparkSession, folder: str, limit: float = 1000.0, run: int = 4) -> DataFrame:
    """For each start month S whose run S..S+run-1 lies in the log's month range: heavy
    buyers of S, and those heavy in every month of the run."""
    lines = src.order_lines(spark, folder)
    lo, hi = ex.month_range(lines)
    heavy = (lines.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_m"))
             .agg(money_sum("total").alias("_s")).filter(F.col("_s") > F.lit(float(limit))))
    # Each heavy month counts toward the runs that contain it: run starts m-run+1..m.
    starts = heavy.select("customer_id", "_m", F.explode(F.sequence(F.lit(0), F.lit(run - 1))).alias("_k")) \
        .select("customer_id", "_m", F.add_months("_m", -F.col("_k")).alias("_s0"))
    in_all = (starts.groupBy("_s0", "customer_id").agg(F.count(F.lit(1)).alias("_c"))
              .filter(F.col("_c") == run).groupBy("_s0").agg(F.count(F.lit(1)).alias("in_all")))
    in_first = heavy.groupBy(F.col("_m").alias("_s0")).agg(F.count(F.lit(1)).alias("in_first"))
    cal = ex.month_calendar(spark, lo, hi).filter(F.add_months("_m", run - 1) <= F.lit(hi)) \
        .select(F.col("_m").alias("_s0"), F.col("year_month").alias("start_month"))
    return (cal.join(in_first, "_s0", "left").join(in_all, "_s0", "left")
            .select("start_month", F.coalesce("in_first", F.lit(0)).alias("in_first"),
                    F.coalesce("in_all", F.lit(0)).alias("in_all")))


COHORT_OVERLAP_SQL = """
with h as (select customer_id, date_trunc('month', order_date) as m from order_lines
           where customer_id is not null group by all having sum(total) > 1000),
r as (select date_trunc('month', min(order_date)) lo, date_trunc('month', max(order_date)) hi from order_lines),
cal as (select unnest(generate_series(lo, hi - interval 3 month, interval 1 month)) as s from r)
select strftime(s, '%Y-%m') as start_month,
       (select count(*) from h where h.m = s) as in_first,
       (select count(*) from (select customer_id from h where h.m >= s and h.m <= s + interval 3 month
                              group by customer_id having count(*) = 4)) as in_all
from cal
"""


def heavy_buyer_persistence(spark: SparkSession, folder: str, limit: float = 1000.0, n: int = 200) -> DataFrame:
    """Per month: heavy (spend > limit) and top-n customers, and how many of each keep
    their status next month; NULL kept counts for the last month."""
    lines = src.order_lines(spark, folder)
    spend = (lines.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_m"))
             .agg(F.sum("total").alias("spend")))
    heavy = spend.filter(F.col("spend") > F.lit(float(limit))).select("customer_id", "_m")
    top = ex.top_per_group(spend, ["_m"], "spend", "customer_id", n).select("customer_id", "_m")

    def kept(sets):
        nxt = sets.select("customer_id", F.add_months("_m", -1).alias("_m"))
        return sets.join(nxt, ["customer_id", "_m"], "left_semi").groupBy("_m").agg(F.count(F.lit(1)).alias("k"))

    months = lines.select(F.trunc(F.to_date("order_date"), "month").alias("_m")).distinct()
    _, last_month = ex.month_range(lines)
    hcount = heavy.groupBy("_m").agg(F.count(F.lit(1)).alias("n_heavy"))
    tcount = top.groupBy("_m").agg(F.count(F.lit(1)).alias("n_top"))
    out = (months.join(hcount, "_m", "left").join(tcount, "_m", "left")
           .join(kept(heavy).withColumnRenamed("k", "heavy_kept"), "_m", "left")
           .join(kept(top).withColumnRenamed("k", "top_kept"), "_m", "left"))
    is_last = F.col("_m") == F.lit(last_month)
    return out.select(F.date_format("_m", "yyyy-MM").alias("year_month"),
                      F.coalesce("n_heavy", F.lit(0)).cast("long").alias("n_heavy"),
                      F.when(is_last, None).otherwise(F.coalesce("heavy_kept", F.lit(0))).cast("long").alias("heavy_kept"),
                      F.coalesce("n_top", F.lit(0)).cast("long").alias("n_top"),
                      F.when(is_last, None).otherwise(F.coalesce("top_kept", F.lit(0))).cast("long").alias("top_kept"))


HEAVY_BUYER_PERSISTENCE_SQL = """
with s as (select customer_id, date_trunc('month', order_date) as m, sum(total) as spend
           from order_lines where customer_id is not null group by all),
h as (select customer_id, m from s where spend > 1000),
t as (select customer_id, m from s qualify row_number() over (partition by m order by spend desc, customer_id) <= 200),
months as (select distinct date_trunc('month', order_date) as m from order_lines),
last as (select max(m) as lm from months)
select strftime(months.m, '%Y-%m') as year_month,
  (select count(*) from h where h.m = months.m) as n_heavy,
  case when months.m = (select lm from last) then null else
    (select count(*) from h a join h b on a.customer_id = b.customer_id and b.m = a.m + interval 1 month where a.m = months.m) end as heavy_kept,
  (select count(*) from t where t.m = months.m) as n_top,
  case when months.m = (select lm from last) then null else
    (select count(*) from t a join t b on a.customer_id = b.customer_id and b.m = a.m + interval 1 month where a.m = months.m) end as top_kept
from months
"""


def key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Base products sold without a cluster ('unmapped') and clustered ids never sold ('unsold')."""
    sold = _merch(spark, folder).groupBy(F.substring("product_id", 1, 5).alias("group_key")).agg(
        F.count(F.lit(1)).alias("lines"))
    mapped = src.product_clusters(spark, folder).select(F.col("prod_id").alias("group_key")).distinct()
    unmapped = sold.join(mapped, "group_key", "left_anti").select(F.lit("unmapped").alias("side"), "group_key", "lines")
    unsold = mapped.join(sold, "group_key", "left_anti").select(
        F.lit("unsold").alias("side"), "group_key", F.lit(0).cast("long").alias("lines"))
    return unmapped.unionByName(unsold)


KEY_COVERAGE_SQL = f"""
with sold as (select substr(product_id, 1, 5) as group_key, count(*) as lines from {MERCH_SQL} group by 1),
mapped as (select distinct prod_id as group_key from product_clusters)
select 'unmapped' as side, group_key, lines from sold where group_key not in (select group_key from mapped)
union all
select 'unsold', group_key, 0 from mapped where group_key not in (select group_key from sold where group_key is not null)
"""


def monthly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer by every month of the log's range, zero-filled spend and lines.

    Each customer row expands over the month sequence (the grid is the output itself);
    the month range comes from one global aggregate."""
    lines = src.order_lines(spark, folder)
    lo, hi = ex.month_range(lines)
    spend = ex.monthly_customer_spend(lines).select("customer_id", "year_month", "spend", "lines")
    custs = lines.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    grid = custs.select("customer_id", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 month"))).alias("_m")) \
        .select("customer_id", F.date_format("_m", "yyyy-MM").alias("year_month"))
    return grid.join(spend, ["customer_id", "year_month"], "left").select(
        "customer_id", "year_month", F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


MONTHLY_GRID_SQL = """
with r as (select date_trunc('month', min(order_date)) lo, date_trunc('month', max(order_date)) hi from order_lines),
cal as (select strftime(unnest(generate_series(lo, hi, interval 1 month)), '%Y-%m') as year_month from r),
c as (select distinct customer_id from order_lines where customer_id is not null),
s as (select customer_id, strftime(order_date, '%Y-%m') as year_month, sum(total) as spend, count(*) as lines
      from order_lines where customer_id is not null group by all)
select c.customer_id, cal.year_month, coalesce(s.spend, 0.0) as spend, coalesce(s.lines, 0) as lines
from c, cal left join s on s.customer_id = c.customer_id and s.year_month = cal.year_month
"""


def cluster_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The product cluster of every sold product id; service codes get their reserved ids."""
    ids = src.order_lines(spark, folder).filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    out = ex.cluster_of_lines(ids, src.product_clusters(spark, folder), src.service_codes(spark, folder))
    return out.select("product_id", "cluster_id", F.col("cluster_id").isNotNull().alias("mapped"))


CLUSTER_ASSIGNMENT_SQL = f"""
select product_id, any_value(cluster_id) as cluster_id, any_value(cluster_id) is not null as mapped
from {CLUSTER_SQL} where product_id is not null group by product_id
"""


def cluster_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and lines per product cluster and month (unmapped as NULL),
    flagging negative cluster-months."""
    lines = src.order_lines(spark, folder)
    cl = ex.cluster_of_lines(lines, src.product_clusters(spark, folder), src.service_codes(spark, folder))
    return (cl.groupBy("cluster_id", month_key("order_date").alias("year_month"))
            .agg(money_sum("total").alias("revenue"), F.sum("quantity").alias("quantity"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("negative", F.col("revenue") < 0))


CLUSTER_MONTHLY_REVENUE_SQL = f"""
select cluster_id, strftime(order_date, '%Y-%m') as year_month, sum(total) as revenue, sum(quantity) as quantity,
       count(*) as lines, sum(total) < 0 as negative
from {CLUSTER_SQL} group by all
"""


def unmapped_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids that map to no cluster, with their line counts (the cluster report's audit)."""
    lines = src.order_lines(spark, folder)
    cl = ex.cluster_of_lines(lines, src.product_clusters(spark, folder), src.service_codes(spark, folder))
    return cl.filter(F.col("cluster_id").isNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))


UNMAPPED_PRODUCTS_SQL = f"""
select product_id, count(*) as lines from {CLUSTER_SQL} where cluster_id is null group by product_id
"""

SUSPECT_CODES = ("ADJ", "ADJ2", "TESTA", "TESTB")


def suspect_customer_audit(spark: SparkSession, folder: str, codes: tuple[str, ...] = SUSPECT_CODES) -> DataFrame:
    """Customers with any line on the given codes, summarised over all of their lines."""
    lines = src.order_lines(spark, folder).filter(F.col("customer_id").isNotNull())
    on_code = F.col("product_id").isin(list(codes))
    summary = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.count_if(on_code).alias("code_lines"), F.sum("total").alias("net_total"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return summary.filter(F.col("code_lines") > 0)


SUSPECT_CUSTOMER_AUDIT_SQL = """
select customer_id, count(*) as lines, count(distinct order_id) as orders,
       count(*) filter (where product_id in ('ADJ', 'ADJ2', 'TESTA', 'TESTB')) as code_lines,
       sum(total) as net_total, min(order_date) as first_date, max(order_date) as last_date
from order_lines where customer_id is not null group by customer_id
having count(*) filter (where product_id in ('ADJ', 'ADJ2', 'TESTA', 'TESTB')) > 0
"""


def approx_monthly_distinct(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers, products and orders per month,
    with the exact line count; mergeable sketches, no per-value state."""
    lines = src.order_lines(spark, folder)
    return lines.groupBy(month_key("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders"))


def approx_spend_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (5, 25, 50, 75, 95) of line totals per month from a
    bounded-size quantile sketch; each value is one of the month's totals."""
    lines = src.order_lines(spark, folder).filter(F.col("total").isNotNull())
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = lines.groupBy(month_key("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.percentile_approx("total", probs, accuracy).alias("_q"))
    return agg.select("year_month", "lines", *[F.col("_q")[i].alias(n) for i, n in
                                               enumerate(["p05", "p25", "p50", "p75", "p95"])])
