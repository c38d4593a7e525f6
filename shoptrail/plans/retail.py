"""Purchase-log jobs: labels, look-back slices, file-order windows and feature blocks.

Each job takes a SparkSession and the folder holding the Parquet tables, reads what
it needs under declared schemas and returns a lazy DataFrame.  Parameters default
to the monthly study's settings.  Reference SQL (DuckDB dialect, tables as views
under their own names) sits beside the jobs it states.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.calendar import (add_months, instant, lookback_bounds, month_key, parse_month,
                                          shift_month)
from shoptrail.functions.money import money_sum
from shoptrail.operators import features as feat
from shoptrail.operators import labels as lab
from shoptrail.operators import lines as ln
from shoptrail.operators.joins import bounded_broadcast
from shoptrail.operators.metrics import roc_auc
from shoptrail.operators.prep import encode_strings, impute_long
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.returns import match_returns
from shoptrail.operators.windows import line_diffs as _line_diffs
from shoptrail.operators.windows import running_sums as _running_sums
from shoptrail.sources import tables as src

DEFAULT_MONTH = "2011-11"
DEFAULT_PERIOD = ("m", 6, 0)
THRESHOLD = 300.0
LINE_COLUMNS = ["row_seq", "order_id", "product_id", "quantity", "price", "total", "order_date",
                "customer_id"]


def spend_labels(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                 threshold: float = THRESHOLD) -> DataFrame:
    """Net spend in ``month`` and the over-threshold label for customers seen before it."""
    return lab.spend_labels(src.order_lines(spark, folder), month, threshold)


SPEND_LABELS_SQL = """
select customer_id, '2011-11' as year_month,
       coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) as total,
       (coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) > 300)::int as label
from order_lines
where customer_id is not null and order_date < timestamp '2011-12-01'
group by customer_id
having min(order_date) < timestamp '2011-11-01'
"""


def spend_targets(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Spend in ``month`` for customers seen up to its end, with the inclusive threshold flag."""
    return lab.spend_targets(src.order_lines(spark, folder), month, threshold)


SPEND_TARGETS_SQL = """
select customer_id, '2011-11' as year_month,
       coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) as amount,
       (coalesce(sum(total) filter (where order_date >= timestamp '2011-11-01'), 0.0) >= 300)::int as flag
from order_lines
where customer_id is not null and order_date < timestamp '2011-12-01'
group by customer_id
"""


def lookback_lines(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                   period: tuple[str, int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Lines strictly inside one look-back period of ``month``."""
    return ln.lookback(src.order_lines(spark, folder), month, period).select(*LINE_COLUMNS)


LOOKBACK_LINES_SQL = """
select row_seq, order_id, product_id, quantity, price, total, order_date, customer_id
from order_lines
where order_date > timestamp '2011-05-01' and order_date < timestamp '2011-11-01'
"""


def fixed_period_lines(spark: SparkSession, folder: str, start: dt.date = dt.date(2010, 11, 1),
                       end: dt.date = dt.date(2011, 11, 1)) -> DataFrame:
    """Lines strictly between two absolute midnights."""
    return ln.fixed_period(src.order_lines(spark, folder), start, end).select(*LINE_COLUMNS)


FIXED_PERIOD_LINES_SQL = """
select row_seq, order_id, product_id, quantity, price, total, order_date, customer_id
from order_lines
where order_date > timestamp '2010-11-01' and order_date < timestamp '2011-11-01'
"""


def month_slice_lines(spark: SparkSession, folder: str, op: str = "between",
                      month: str = "2010-12", month_to: str | None = DEFAULT_MONTH) -> DataFrame:
    """Lines before, in, or strictly between calendar months, tagged with the slice kind."""
    lines = ln.month_slice(src.order_lines(spark, folder), op, month, month_to)
    return lines.select("row_seq", "order_id", "product_id", "total", "order_date", "customer_id",
                        F.lit(op).alias("slice"))


MONTH_SLICE_LINES_SQL = """
select row_seq, order_id, product_id, total, order_date, customer_id, 'between' as slice
from order_lines
where strftime(order_date, '%Y-%m') > '2010-12' and strftime(order_date, '%Y-%m') < '2011-11'
"""


def merchandise_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log without postage, fee, adjustment and test lines."""
    lines = src.order_lines(spark, folder)
    return ln.drop_service_codes(lines, src.service_codes(spark, folder)).select(
        "row_seq", "order_id", "product_id", "description", "quantity", "price", "total",
        "order_date", "customer_id")


MERCHANDISE_LINES_SQL = """
select row_seq, order_id, product_id, description, quantity, price, total, order_date, customer_id
from order_lines
where product_id is null or product_id not in (select product_id from service_codes)
"""


def service_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per service code: lines, net amount, distinct customers and cancelling lines."""
    lines = src.order_lines(spark, folder)
    codes = src.service_codes(spark, folder)
    hits = ln.only_service_codes(lines, codes).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total").alias("net_total"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(ln.is_cancel("order_id")).alias("cancel_lines"))
    return (bounded_broadcast(codes.select("product_id", "position"))
            .join(hits, "product_id", "left")
            .select("product_id", "position",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("net_total", F.lit(0.0)).alias("net_total"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.coalesce("cancel_lines", F.lit(0)).cast("long").alias("cancel_lines")))


SERVICE_CODE_AUDIT_SQL = """
select s.product_id, s.position,
       count(o.row_seq) as lines,
       coalesce(sum(o.total), 0.0) as net_total,
       count(distinct o.customer_id) as customers,
       count(o.row_seq) filter (where o.order_id like 'C%') as cancel_lines
from service_codes s left join order_lines o on o.product_id = s.product_id
group by s.product_id, s.position
"""


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of customers whose lifetime net spend is negative, with that net spend."""
    lines = src.order_lines(spark, folder).filter(F.col("customer_id").isNotNull())
    net = lines.groupBy("customer_id").agg(money_sum("total").alias("net_total")) \
        .filter(F.col("net_total") < 0)
    return lines.join(net, "customer_id").select(
        "row_seq", "customer_id", "order_id", "product_id", "quantity", "total", "order_date",
        "net_total")


CUSTOMER_HISTORY_SQL = """
with net as (select customer_id, sum(total) as net_total from order_lines
             where customer_id is not null group by customer_id having sum(total) < 0)
select o.row_seq, o.customer_id, o.order_id, o.product_id, o.quantity, o.total, o.order_date,
       n.net_total
from order_lines o join net n using (customer_id)
"""


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: orders, cancelling orders, cancelled lines and value, cancel share."""
    lines = src.order_lines(spark, folder).withColumn("_c", ln.is_cancel("order_id"))
    agg = lines.groupBy(month_key("order_date").alias("year_month")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("_c"), F.col("order_id"))).alias("cancelled_orders"),
        F.count_if("_c").alias("cancelled_lines"),
        F.coalesce(F.sum(F.when(F.col("_c"), F.col("total"))), F.lit(0.0)).alias("cancelled_total"))
    return agg.withColumn("cancel_share", F.try_divide(F.col("cancelled_orders"), F.col("orders"))
                          .cast("double"))


CANCELLATION_SUMMARY_SQL = """
select strftime(order_date, '%Y-%m') as year_month,
       count(distinct order_id) as orders,
       count(distinct order_id) filter (where order_id like 'C%') as cancelled_orders,
       count(*) filter (where order_id like 'C%') as cancelled_lines,
       coalesce(sum(total) filter (where order_id like 'C%'), 0.0) as cancelled_total,
       (count(distinct order_id) filter (where order_id like 'C%'))::double / count(distinct order_id) as cancel_share
from order_lines group by 1
"""


def recency_by_label(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                     anchor: dt.date = dt.date(2009, 11, 1), threshold: float = THRESHOLD) -> DataFrame:
    """Whole days from an anchor to each customer's last order before ``month``, beside its label."""
    lines = src.order_lines(spark, folder)
    labels = lab.spend_labels(lines, month, threshold)
    last = (lines.filter(F.col("customer_id").isNotNull()
                         & (F.col("order_date") < instant(parse_month(month))))
            .groupBy("customer_id").agg(F.max("order_date").alias("last_order")))
    days = F.floor(F.timestamp_diff("SECOND", instant(anchor), F.col("last_order")) / F.lit(86400))
    return labels.join(last, "customer_id").select(
        "customer_id", "last_order", days.cast("int").alias("days_after_anchor"), "label")


RECENCY_BY_LABEL_SQL = """
with lab as (""" + SPEND_LABELS_SQL + """),
last as (select customer_id, max(order_date) as last_order from order_lines
         where customer_id is not null and order_date < timestamp '2011-11-01' group by customer_id)
select l.customer_id, t.last_order,
       floor(epoch(t.last_order - timestamp '2009-11-01') / 86400)::int as days_after_anchor, l.label
from lab l join last t using (customer_id)
"""


def running_sums(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                 period: tuple[str, int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Running totals of total, quantity and price by customer, product and order within
    one look-back period, in file order."""
    lines = ln.lookback(src.order_lines(spark, folder), month, period)
    out = _running_sums(lines)
    return out.select("row_seq", *feat.CUM_COLUMNS)


RUNNING_SUMS_SQL = """
with p as (""" + LOOKBACK_LINES_SQL + """)
select row_seq,
  case when customer_id is null then null else sum(total) over (partition by customer_id order by row_seq) end as cum_total_by_cust,
  case when customer_id is null then null else sum(quantity) over (partition by customer_id order by row_seq) end as cum_quantity_by_cust,
  case when customer_id is null then null else sum(price) over (partition by customer_id order by row_seq) end as cum_price_by_cust,
  sum(total) over (partition by product_id order by row_seq) as cum_total_by_prod,
  sum(quantity) over (partition by product_id order by row_seq) as cum_quantity_by_prod,
  sum(price) over (partition by product_id order by row_seq) as cum_price_by_prod,
  sum(total) over (partition by order_id order by row_seq) as cum_total_by_order,
  sum(quantity) over (partition by order_id order by row_seq) as cum_quantity_by_order,
  sum(price) over (partition by order_id order by row_seq) as cum_price_by_order
from p
"""


def line_diffs(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
               period: tuple[str, int, int] = DEFAULT_PERIOD) -> DataFrame:
    """Change in time, quantity, price and total from the customer's previous period line."""
    lines = ln.lookback(src.order_lines(spark, folder), month, period)
    return _line_diffs(lines).select("row_seq", "customer_id", "ts_diff", "quantity_diff",
                                     "price_diff", "total_diff")


LINE_DIFFS_SQL = """
with p as (""" + LOOKBACK_LINES_SQL + """),
w as (select *, lag(order_date) over w as pd, lag(quantity) over w as pq, lag(price) over w as pp,
             lag(total) over w as pt
      from p window w as (partition by customer_id order by row_seq))
select row_seq, customer_id,
  case when customer_id is null then null else epoch(order_date)::bigint - epoch(pd)::bigint end as ts_diff,
  case when customer_id is null then null else quantity - pq end as quantity_diff,
  case when customer_id is null then null else price - pp end as price_diff,
  case when customer_id is null then null else total - pt end as total_diff
from w
"""


def period_features(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                    period: tuple[str, int, int] = DEFAULT_PERIOD, label: str = "m6_0") -> DataFrame:
    """The 160 statistics of one look-back period per customer, in long form."""
    lines = src.order_lines(spark, folder)
    bounds = {label: lookback_bounds(month, *period)}
    blocks = feat.statistics_of(feat.tag_periods(lines, month, bounds))
    return feat.to_long(blocks)


def custom_statistic(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                     period: tuple[str, int, int] = DEFAULT_PERIOD, label: str = "m6_0", name: str = "mad",
                     function: Callable = feat.median_deviation) -> DataFrame:
    """A caller's own statistic of one look-back period per customer, named and shaped
    like the built-in ones."""
    lines = ln.lookback(src.order_lines(spark, folder), month, period)
    found = feat.custom_statistic(lines, feat.BASE_COLUMNS, function)
    return found.select("customer_id", F.concat(F.lit(f"p{label}_"), "column", F.lit(f"_{name}")).alias("feature"), "value")


def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units with the purchases that they undo."""
    return match_returns(src.order_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each joining month buy in every later month.  Months are
    numbered, so that months without any purchase count too."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    bought = (src.order_lines(spark, folder).filter(F.col("customer_id").isNotNull() & ~ln.is_cancel())
              .groupBy("customer_id").agg(F.collect_set(number).alias("months")))
    cohorts = bought.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = cohorts.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    last = active.agg(F.max("month").alias("last"))
    sizes = active.filter("first = month").select("first", F.col("active").alias("customers"))
    grid = sizes.join(F.broadcast(last)).select("first", "customers", F.explode(F.sequence("first", "last")).alias("month"))
    count = F.coalesce("active", F.lit(0))
    return grid.join(active, ["first", "month"], "left").select(
        F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM").alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"), "customers", count.alias("active"),
        (count / F.col("customers")).alias("share"))


CUSTOMER_RETENTION_SQL = """
with p as (select distinct customer_id, year(order_date) * 12 + month(order_date) - 1 as m from order_lines
           where customer_id is not null and not starts_with(order_id, 'C')),
c as (select customer_id, min(m) as f from p group by customer_id),
g as (select f, count(*) as customers, unnest(range(f, (select max(m) from p) + 1)) as m from c group by f)
select printf('%04d-%02d', g.f // 12, g.f % 12 + 1) as cohort, (g.m - g.f)::int as months_since, any_value(g.customers) as customers,
       count(p.customer_id) as active, count(p.customer_id) / any_value(g.customers) as share
from g left join (p join c using (customer_id)) p on p.f = g.f and p.m = g.m group by g.f, g.m
"""


def fixed_period_features(spark: SparkSession, folder: str, start: dt.date = dt.date(2010, 11, 1),
                          end: dt.date = dt.date(2011, 11, 1), label: str = "fixed") -> DataFrame:
    """The 160 statistics over an absolute date range, in long form."""
    return feat.to_long(feat.fixed_block(src.order_lines(spark, folder), start, end, label))


def activity_features(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                      months: int = 10) -> DataFrame:
    """Active months, spend, mean spend per active month and its band for the label population."""
    lines = src.order_lines(spark, folder)
    return feat.activity_features(lines, month, months)


def _activity_sql(month: str) -> str:
    """DuckDB statement of the activity features of one reference month."""
    ref = parse_month(month)
    lo = add_months(ref, -10)
    return """
with pop as (select distinct customer_id from order_lines
             where customer_id is not null and order_date < timestamp '{ref}'),
act as (select customer_id, count(distinct date_trunc('month', order_date))::int as count_m,
               sum(total) as s
        from order_lines where order_date >= timestamp '{lo}' and order_date < timestamp '{ref}'
          and customer_id is not null group by customer_id),
b as (select p.customer_id, coalesce(a.count_m, 0) as count_m, coalesce(a.s, 0.0) as sum_m,
             case when coalesce(a.count_m, 0) > 0 then a.s / a.count_m else 0.0 end as mean_m
      from pop p left join act a using (customer_id))
select customer_id, count_m, sum_m, mean_m,
  (case when mean_m < 0 then 0 when mean_m < 20 then 1 when mean_m < 40 then 2 when mean_m < 70 then 3
        when mean_m < 100 then 4 when mean_m < 150 then 5 when mean_m < 200 then 6 when mean_m < 250 then 7
        when mean_m < 270 then 8 when mean_m < 300 then 9 when mean_m < 325 then 10 when mean_m < 350 then 11
        when mean_m < 500 then 12 when mean_m < 1000 then 13 else 14 end)::int as band,
  (case when mean_m < 0 then 'minus' when mean_m < 20 then 'very low' when mean_m < 40 then 'low'
        when mean_m < 70 then 'middle-low' when mean_m < 100 then 'middle' when mean_m < 150 then 'middle-high'
        when mean_m < 200 then 'almost' when mean_m < 250 then 'high' when mean_m < 270 then 'higgh'
        when mean_m < 300 then 'hiigh' when mean_m < 325 then 'veeery high' when mean_m < 350 then 'very high'
        when mean_m < 500 then 'very hiigh' when mean_m < 1000 then 'super high' else 'epic high' end) as band_name
from b
""".format(ref=ref.isoformat(), lo=lo.isoformat())


ACTIVITY_FEATURES_SQL = _activity_sql("2011-11")

ENCODE_LABELS_SQL = f"""
with a as (select '2011-11' as year_month, customer_id, band_name from ({_activity_sql("2011-11")})
           union all
           select '2011-12', customer_id, band_name from ({_activity_sql("2011-12")})),
codes as (select band_name, (dense_rank() over (order by band_name) - 1)::int as band_code
          from (select distinct band_name from a))
select a.year_month, a.customer_id, a.band_name, codes.band_code from a join codes using (band_name)
"""


def months_over_threshold(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                          threshold: float = THRESHOLD, stop_at_gap: bool = True) -> DataFrame:
    """Earlier months over the threshold per customer, walking back until an empty month."""
    lines = src.order_lines(spark, folder)
    return feat.months_over_threshold(lines, month, threshold, stop_at_gap, lab.population(lines, month))


def log_expand_features(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Activity features with a ``ln(2x + 0.5)`` copy of each numeric one."""
    act = activity_features(spark, folder, month).select("customer_id", "count_m", "sum_m", "mean_m")
    return feat.log_expand(act, ["count_m", "sum_m", "mean_m"])


LOG_EXPAND_FEATURES_SQL = """
with a as (""" + ACTIVITY_FEATURES_SQL + """)
select customer_id, count_m, sum_m, mean_m,
  case when 2*count_m + 0.5 > 0 then ln(2*count_m + 0.5) end as ln2_count_m,
  case when 2*sum_m + 0.5 > 0 then ln(2*sum_m + 0.5) end as ln2_sum_m,
  case when 2*mean_m + 0.5 > 0 then ln(2*mean_m + 0.5) end as ln2_mean_m
from a
"""


def encode_labels(spark: SparkSession, folder: str, train_month: str = DEFAULT_MONTH,
                  test_month: str | None = None) -> DataFrame:
    """Integer codes of the band name, consistent across the training and test frames."""
    test_month = test_month or shift_month(train_month, 1)
    lines = src.order_lines(spark, folder)
    frames = [feat.activity_features(lines, m, 10)
              .select(F.lit(m).alias("year_month"), "customer_id", "band_name")
              for m in (train_month, test_month)]
    both = frames[0].unionByName(frames[1])
    return encode_strings(both, ["band_name"], suffix_map={"band_name": "band_code"})


def impute_features(spark: SparkSession, folder: str, period: tuple[str, int, int] = ("d", 30, 14),
                    strategy: str = "constant", train_month: str = DEFAULT_MONTH,
                    test_month: str | None = None, fill: float = -2.0) -> DataFrame:
    """Every population customer gets every period feature; gaps are filled with a
    constant or with statistics of the training month only."""
    test_month = test_month or shift_month(train_month, 1)
    lines = src.order_lines(spark, folder)
    label = f"{period[0]}{period[1]}_{period[2]}"
    frames = []
    for m in (train_month, test_month):
        blocks = feat.statistics_of(feat.tag_periods(lines, m, {label: lookback_bounds(m, *period)}))
        frames.append((m, lab.population(lines, m), feat.to_long(blocks)))
    return impute_long(spark, frames, feat.feature_names(label), strategy, fill, train_month)


def _period_features_sql(start: str, end: str, label: str) -> str:
    """DuckDB statement of the 160 statistics of one period, built from the feature list."""
    def stats(c: str, with_iqr: bool) -> list[str]:
        x = f"{c}::double"
        out = [f"avg({x}) as \"{c}_mean\"", f"max({x}) as \"{c}_max\"", f"min({x}) as \"{c}_min\"",
               f"coalesce(sum({x}), 0.0) as \"{c}_sum\"", f"count({x})::double as \"{c}_count\"",
               f"stddev_samp({x}) as \"{c}_std\"",
               f"case when count({x}) < 3 then null when max({x}) = min({x}) then 0.0 else skewness({x}) end as \"{c}_skew\"",
               f"quantile_cont({x}, 0.5) as \"{c}_median\"", f"max({x}) - min({x}) as \"{c}_range\""]
        if with_iqr:
            out.append(f"quantile_cont({x}, 0.75) - quantile_cont({x}, 0.25) as \"{c}_iqr\"")
        return out
    cols = []
    for c in feat.BASE_COLUMNS + feat.CUM_COLUMNS:
        cols += stats(c, True)
    for c in feat.DIFF_COLUMNS:
        cols += stats(c, False)
    cols += ["count(distinct order_id)::double as order_id_nunique",
             "count(distinct product_id)::double as product_id_nunique",
             "arg_min(epoch(order_date)::bigint, row_seq)::double as order_ts_first",
             "arg_max(epoch(order_date)::bigint, row_seq)::double as order_ts_last"]
    cum = []
    for tag, key in (("cust", "customer_id"), ("prod", "product_id"), ("order", "order_id")):
        for v in ("total", "quantity", "price"):
            cum.append(f"sum({v}) over (partition by {key} order by row_seq) as cum_{v}_by_{tag}")
    names = ", ".join(f'"{n}"' for n in feat.feature_names())
    return f"""
with p as (select * from order_lines
           where order_date > timestamp '{start}' and order_date < timestamp '{end}'),
w as (select *, {', '.join(cum)},
        epoch(order_date)::bigint - lag(epoch(order_date)::bigint) over c as ts_diff,
        quantity - lag(quantity) over c as quantity_diff,
        price - lag(price) over c as price_diff,
        total - lag(total) over c as total_diff
      from p window c as (partition by customer_id order by row_seq)),
a as (select customer_id, {', '.join(cols)} from w where customer_id is not null group by customer_id)
select customer_id, 'p{label}_' || feature as feature, value
from a unpivot include nulls (value for feature in ({names}))
"""


PERIOD_FEATURES_SQL = _period_features_sql("2011-05-01", "2011-11-01", "m6_0")
FIXED_PERIOD_FEATURES_SQL = _period_features_sql("2010-11-01", "2011-11-01", "fixed")


def submission_auc(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Exact AUC of a per-customer score file against the month's spend labels, joined
    on customer id.  The stand-in score file is each labelled customer's net total in
    the month before (0 if none)."""
    lines = src.order_lines(spark, folder)
    labels = lab.spend_labels(lines, month, threshold)
    prev = ln.month_slice(lines, "in", shift_month(month, -1)).filter(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.sum("total").alias("score"))
    scored = labels.join(prev, "customer_id", "left").select(
        "customer_id", "label", F.coalesce("score", F.lit(0.0)).alias("score"))
    return roc_auc(scored, "label", "score").select("n", "positives", "auc")


SUBMISSION_AUC_SQL = """
with lab as (""" + SPEND_LABELS_SQL + """),
prev as (select customer_id, sum(total) as score from order_lines
         where customer_id is not null and order_date >= timestamp '2011-10-01' and order_date < timestamp '2011-11-01'
         group by customer_id),
j as (select l.customer_id, l.label, coalesce(p.score, 0.0) as score from lab l left join prev p using (customer_id))
select count(*) as n, sum(label)::bigint as positives,
       (select avg(case when a.score > b.score then 1.0 when a.score = b.score then 0.5 else 0.0 end)
        from j a, j b where a.label = 1 and b.label = 0) as auc
from j
"""

MONTHS_OVER_THRESHOLD_SQL = """
with pop as (select distinct customer_id from order_lines
             where customer_id is not null and order_date < timestamp '2011-11-01'),
back as (select distinct datediff('month', date_trunc('month', order_date), date '2011-11-01') as b
         from order_lines where order_date < timestamp '2011-11-01'),
fm as (select min(x.b + 1) as fm from (select b from back union all select 0) x
       where x.b + 1 not in (select b from back)),
s as (select customer_id, datediff('month', date_trunc('month', order_date), date '2011-11-01') as b, sum(total) as t
      from order_lines where customer_id is not null and order_date < timestamp '2011-11-01' group by all),
o as (select customer_id, count(*) as c from s where t > 300 and b < (select fm from fm) group by customer_id)
select p.customer_id, coalesce(o.c, 0)::int as over_count from pop p left join o using (customer_id)
"""


def information_value(spark: SparkSession, folder: str, month: str = DEFAULT_MONTH,
                      threshold: float = THRESHOLD) -> DataFrame:
    """Weight of evidence per decile bin and information value of candidate features
    (activity features and months over threshold) against the month's spend label."""
    lines = src.order_lines(spark, folder)
    pop = lab.population(lines, month)
    labels = lab.spend_labels(lines, month, threshold).select("customer_id", "label")
    act = feat.activity_features(lines, month, 10).select("customer_id", "count_m", "sum_m", "mean_m")
    over = feat.months_over_threshold(lines, month, threshold, True, pop)
    rows = labels.join(act, "customer_id").join(over, "customer_id")
    names = ["count_m", "sum_m", "mean_m", "over_count"]
    long = rows.select("label", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("v")) for n in names])).alias("_e")
    ).select("label", "_e.feature", "_e.v")
    probs = [i / 10 for i in range(1, 10)]
    q = exact_quantiles(long, ["feature"], "v", probs, [f"e{i}" for i in range(1, 10)])
    edges = q.select("feature", F.array_sort(F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(1, 10)])))
                     .alias("_edges"))
    binned = long.join(F.broadcast(edges), "feature").select(
        "feature", "label", "_edges",
        (F.size(F.filter("_edges", lambda e: e < F.col("v"))) + 1).alias("bin"))
    inf = float("inf")
    per = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("bads"),
        F.first("_edges").alias("_edges"))
    w = Window.partitionBy("feature")
    goods_i = F.col("rows") - F.col("bads")
    good = F.sum(goods_i).over(w)
    bad = F.sum("bads").over(w)
    woe = F.when((goods_i > 0) & (F.col("bads") > 0),
                 F.log((goods_i / good) / (F.col("bads") / bad)))
    scored = per.select("feature", "bin", "rows", "bads", "_edges", woe.alias("woe"),
                        (goods_i / good - F.col("bads") / bad).alias("_d"))
    iv = F.sum(F.coalesce(F.col("_d") * F.col("woe"), F.lit(0.0))).over(w)
    lo = F.when(F.col("bin") == 1, F.lit(-inf)).otherwise(F.try_element_at("_edges", F.col("bin") - 1))
    hi = F.coalesce(F.try_element_at("_edges", F.col("bin")), F.lit(inf))
    return scored.select("feature", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                         "rows", "bads", "woe", iv.alias("iv"))


def _impute_constant_sql() -> str:
    """DuckDB statement of the constant (-2) fill of the d30-14 block for 2011-11 and 2011-12."""
    names = ", ".join(f"'{n}'" for n in feat.feature_names("d30_14"))
    parts = []
    for month, start, end in (("2011-11", "2011-10-02", "2011-10-18"), ("2011-12", "2011-11-01", "2011-11-17")):
        parts.append(f"""
select '{month}' as year_month, p.customer_id, n.feature, coalesce(f.value, -2.0) as value, f.value is null as imputed
from (select distinct customer_id from order_lines
      where customer_id is not null and order_date < timestamp '{month}-01') p
cross join (select unnest([{names}]) as feature) n
left join ({_period_features_sql(start, end, "d30_14")}) f on f.customer_id = p.customer_id and f.feature = n.feature""")
    return "\nunion all\n".join(parts)


IMPUTE_FEATURES_SQL = _impute_constant_sql()
