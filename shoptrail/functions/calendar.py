"""Calendar keys and instants for naive (zone-free) order timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def day_key(ts: Column | str) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def month_start(ts: Column | str) -> Column:
    """First instant of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a naive timestamp."""
    return F.timestamp_diff("SECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"),
                            F.col(ts) if isinstance(ts, str) else ts)


def log_epoch_seconds(ts: Column | str) -> Column:
    """Natural log of the epoch seconds, the scaled time axis used for trend plots."""
    return F.log(epoch_seconds(ts).cast("double"))


def parse_month(month: str) -> dt.date:
    """'yyyy-MM' to the first day of that month."""
    year, mon = month.split("-")
    return dt.date(int(year), int(mon), 1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1 if day.day == 1 else day.day)


def shift_month(month: str, months: int) -> str:
    start = add_months(parse_month(month), months)
    return f"{start.year:04d}-{start.month:02d}"


def instant(day: dt.date | dt.datetime) -> Column:
    """A literal naive timestamp at midnight of a date."""
    if not isinstance(day, dt.datetime):
        day = dt.datetime(day.year, day.month, day.day)
    return F.lit(day).cast("timestamp_ntz")


def lookback_bounds(ref_month: str, unit: str, far: int, near: int) -> tuple[dt.datetime, dt.datetime]:
    """(start, end) instants of a look-back period counted back from a month start.

    ``unit`` is 'd' (days) or 'm' (calendar months); both bounds are meant exclusive.
    """
    ref = parse_month(ref_month)
    if unit == "d":
        start = ref - dt.timedelta(days=far)
        end = ref - dt.timedelta(days=near)
    elif unit == "m":
        start = add_months(ref, -far)
        end = add_months(ref, -near)
    else:
        raise ValueError(f"period unit must be 'd' or 'm', got {unit!r}")
    return (dt.datetime(start.year, start.month, start.day),
            dt.datetime(end.year, end.month, end.day))
