"""Row selections over the purchase log: look-back periods, date ranges, month slices,
merchandise-only lines and cancellation flags.

All bounds are literal instants compared with the raw ``order_date`` so the filter
reaches the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.calendar import instant, lookback_bounds, parse_month, add_months
from shoptrail.operators.joins import bounded_broadcast


def month_prune(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """On a month-partitioned log (a ``year_month`` column), also bound the partition
    column so only the months that can hold matching rows are read."""
    if "year_month" not in df.columns:
        return df
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("year_month") >= F.lit(f"{start.year:04d}-{start.month:02d}"))
    if end is not None:
        cond = cond & (F.col("year_month") <= F.lit(f"{end.year:04d}-{end.month:02d}"))
    return df.filter(cond)


def between_strict(df: DataFrame, start: dt.datetime, end: dt.datetime,
                   ts: str = "order_date") -> DataFrame:
    """Rows with start < ts < end (both exclusive)."""
    return month_prune(df, start, end).filter((F.col(ts) > instant(start)) & (F.col(ts) < instant(end)))


def lookback(df: DataFrame, ref_month: str, period: tuple[str, int, int],
             ts: str = "order_date") -> DataFrame:
    """Lines inside one look-back period ``(unit, far, near)`` counted back from the
    first instant of ``ref_month``; a line exactly on a bound is in neither period."""
    unit, far, near = period
    start, end = lookback_bounds(ref_month, unit, far, near)
    return between_strict(df, start, end, ts)


def fixed_period(df: DataFrame, start: dt.date, end: dt.date, ts: str = "order_date") -> DataFrame:
    """Lines strictly between two midnights; empty when start >= end."""
    return between_strict(df, dt.datetime(start.year, start.month, start.day),
                          dt.datetime(end.year, end.month, end.day), ts)


def month_slice(df: DataFrame, op: str, month: str, month_to: str | None = None,
                ts: str = "order_date") -> DataFrame:
    """Lines before a month, in a month, or strictly between two months (calendar month
    of ``ts``), expressed as range filters on the raw timestamp."""
    m0 = parse_month(month)
    if op == "before":
        cond = F.col(ts) < instant(m0)
    elif op == "in":
        cond = (F.col(ts) >= instant(m0)) & (F.col(ts) < instant(add_months(m0, 1)))
    elif op == "between":
        if month_to is None:
            raise ValueError("'between' needs two months")
        m1 = parse_month(month_to)
        cond = (F.col(ts) >= instant(add_months(m0, 1))) & (F.col(ts) < instant(m1))
    else:
        raise ValueError(f"unknown month slice {op!r}")
    lo = None if op == "before" else dt.datetime(m0.year, m0.month, 1)
    hi = dt.datetime(m0.year, m0.month, 1) if op != "between" else dt.datetime(m1.year, m1.month, 1)
    return month_prune(df, lo, hi).filter(cond)


def is_cancel(order_id: Column | str = "order_id") -> Column:
    """A cancelling invoice number starts with an upper-case 'C'."""
    col = F.col(order_id) if isinstance(order_id, str) else order_id
    return F.coalesce(col.startswith("C"), F.lit(False))


def drop_service_codes(df: DataFrame, codes: DataFrame, key: str = "product_id") -> DataFrame:
    """Remove lines whose product id equals a service code exactly; NULL ids are kept."""
    codes = bounded_broadcast(codes.select(F.col("product_id").alias("_code")).distinct())
    return df.join(codes, F.col(key) == F.col("_code"), "left_anti")


def only_service_codes(df: DataFrame, codes: DataFrame, key: str = "product_id") -> DataFrame:
    codes = bounded_broadcast(codes.select(F.col("product_id").alias("_code")).distinct())
    return df.join(codes, F.col(key) == F.col("_code"), "left_semi")
