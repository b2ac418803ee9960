"""Exact arithmetic on monetary amounts and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"


def to_money_total(total: Column) -> Column:
    """Cast ``total`` to ``MONEY_TOTAL_TYPE``, replacing null with 0.00."""
    return F.coalesce(total, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    return to_money_total(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform floor division without converting to double. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: int) -> Column:
    return -floor_div(-dividend, divisor)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint, returning null if it is not a valid integer."""
    return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))
