"""Repair sales lines that should satisfy amount = quantity * price, using exact decimal arithmetic.

Apply both the amount and price repairs to the raw source values. Chaining them changes the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide, when


def _to_decimal(quantity: Column) -> Column:
    """Cast a quantity to decimal to avoid multiplication overflow and floating-point division."""
    return quantity.cast("decimal(10,0)")


def expected_amount(quantity: Column, price: Column) -> Column:
    """Return the quantity multiplied by the absolute price."""
    return _to_decimal(quantity) * F.abs(price)


def repaired_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the expected amount. When that is null, fall back to the source amount if it is positive."""
    return coalesce(expected_amount(quantity, price), when(amount > 0, amount))


def derived_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise amount / quantity (null if quantity is zero or null)."""
    return when(price > 0, price).otherwise(try_divide(amount, _to_decimal(quantity)))


def round_to_integer(amount: Column) -> Column:
    """Round to the nearest integer, with ties rounded away from zero."""
    return F.round(amount).cast("bigint")
