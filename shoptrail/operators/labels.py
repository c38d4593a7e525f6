"""Point-in-time labels and targets.

Each is one ``groupBy`` over the log up to the month's end: a conditional sum gives
the month's spend and ``min(order_date)`` decides membership, so no join is needed
and partial aggregation keeps hot customers cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.calendar import add_months, instant, parse_month
from shoptrail.functions.money import money_sum
from shoptrail.operators.lines import month_prune


def _month_spend(lines: DataFrame, month: str, population_end) -> DataFrame:
    m0 = parse_month(month)
    start, end = instant(m0), instant(add_months(m0, 1))
    in_month = (F.col("order_date") >= start) & (F.col("order_date") < end)
    m1 = add_months(m0, 1)
    lines = month_prune(lines, None, dt.datetime(m1.year, m1.month, 1))
    return (lines
            .filter(F.col("customer_id").isNotNull() & (F.col("order_date") < population_end))
            .groupBy("customer_id")
            .agg(F.min("order_date").alias("_first"),
                 F.coalesce(money_sum(F.when(in_month, F.col("total"))), F.lit(0.0)).alias("_spend")))


def spend_labels(lines: DataFrame, month: str, threshold: float = 300.0) -> DataFrame:
    """Every customer with a line before ``month``: their net spend in it and
    ``label = spend > threshold``.  Customers first seen in or after the month are absent."""
    start = instant(parse_month(month))
    return (_month_spend(lines, month, instant(add_months(parse_month(month), 1)))
            .filter(F.col("_first") < start)
            .select("customer_id",
                    F.lit(month).alias("year_month"),
                    F.col("_spend").alias("total"),
                    (F.col("_spend") > F.lit(float(threshold))).cast("int").alias("label")))


def spend_targets(lines: DataFrame, month: str, threshold: float = 300.0) -> DataFrame:
    """Every customer seen up to the end of ``month`` (new customers included): the
    month's spend and ``flag = spend >= threshold``."""
    return (_month_spend(lines, month, instant(add_months(parse_month(month), 1)))
            .select("customer_id",
                    F.lit(month).alias("year_month"),
                    F.col("_spend").alias("amount"),
                    (F.col("_spend") >= F.lit(float(threshold))).cast("int").alias("flag")))


def population(lines: DataFrame, month: str) -> DataFrame:
    """Distinct customers with a line before the first instant of ``month``."""
    return (lines.filter(F.col("customer_id").isNotNull()
                         & (F.col("order_date") < instant(parse_month(month))))
            .select("customer_id").distinct())
