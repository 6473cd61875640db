"""Money arithmetic.

Amounts are stored as doubles. Summing doubles gives results that depend on
the order of addition, which differs between runs of a distributed
aggregate; amounts are therefore taken to the cent as DECIMAL and summed
exactly, and only the final value is cast back to double. An amount that no
such DECIMAL holds (infinite, not a number, or beyond 10^26) joins the sum as
the double it is, so that nothing goes missing from a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"


def cents(amount: Column) -> Column:
    """An amount taken to the cent (half up); NULL when it does not fit."""
    return amount.try_cast(CENTS)


def _total(fits: Column, amount: Column) -> Column:
    """Sum of the exact amounts, joined by the doubles of those that do not fit; NULL if all NULL."""
    beyond = F.sum(F.when(fits.isNull(), amount))
    exact = F.sum(fits).cast("double")
    return F.when(beyond.isNull(), exact).otherwise(beyond + F.coalesce(exact, F.lit(0.0)))


def sum_cents(amount: Column) -> Column:
    """Exact sum of amounts taken to the cent, as a double; NULL if all NULL."""
    return _total(cents(amount), amount.cast("double"))


def line_amount(unit_price: Column, quantity: Column) -> Column:
    """Unit price taken to the cent times quantity, exact; NULL when it does not fit."""
    return cents(cents(unit_price) * quantity.cast("decimal(10,0)"))


def sum_lines(unit_price: Column, quantity: Column) -> Column:
    """Exact sum of price times quantity over lines, as a double; NULL if all NULL."""
    return _total(line_amount(unit_price, quantity), unit_price.cast("double") * quantity)
