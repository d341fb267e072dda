"""Exact decimal arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def checked_cast(value: Column, sql_type: str, name: str) -> Column:
    """Cast to ``sql_type`` and alias as ``name``, raising on overflow even when ANSI mode is off."""
    result = value.try_cast(sql_type)
    message = F.concat(
        F.lit(f"numeric overflow: {name} "),
        value.cast("string"),
        F.lit(f" does not fit {sql_type}"),
    )
    return (
        F.when(value.isNotNull() & result.isNull(), F.raise_error(message))
        .otherwise(result)
        .alias(name)
    )


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean rounded to cents. ``avg`` rounds to six places first, so it can end up a cent too high."""
    return F.round(total / count, 2)


def multiply_by_rate(amount: Column, rate: Column) -> Column:
    """Multiply an amount of up to 24 digits by a rate with six decimal places, and round to cents.

    Spark reduces the scale of a product to six when its precision may exceed 38. With the amount in whole
    cents, the product's scale is already at most six, so no precision is lost before rounding.
    """
    cents = (amount * 100).cast("decimal(24,0)")
    return F.round(cents * rate, 0) * F.lit(Decimal("0.01"))
