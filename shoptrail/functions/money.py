"""Sums of money that can be compared with a limit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: str | Column) -> Column:
    """Sum of amounts in whole cents, exact whatever their order: returns that undo a
    sale sum to 0 and not to a trace below it."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast("decimal(18,2)")).cast("double")
