"""Rounding and aggregation helpers whose results do not depend on partition order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, rint, when


def round_to_cents(value: Column) -> Column:
    """Round half away from zero to ``decimal(10,2)``.

    The first cast removes floating-point error, so 0.6 + 0.125 is treated as the tie 0.725.
    """
    return value.cast("decimal(24,10)").cast("decimal(10,2)")


def to_cents(value: Column) -> Column:
    """Convert a value with at most two decimal places to integer cents."""
    return rint(value.cast("double") * 100).cast("long")


def from_cents(cents: Column, precision: int = 10) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return (cents.cast("decimal(20,0)") / 100).cast(f"decimal({precision},2)")


def mean_of_cents(total_cents: Column, count: Column) -> Column:
    """Convert ``total_cents / count`` to a decimal amount, rounded once, half away from zero; null if count is 0."""
    abs_mean = call_function("div", 2 * F.abs(total_cents) + count, 2 * count)
    return when(
        count > 0, from_cents(when(total_cents < 0, -abs_mean).otherwise(abs_mean))
    )


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the exact mean of values with two decimal places, rounded to two places."""
    return mean_of_cents(F.sum(to_cents(value)), F.count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap a value at ``upper_bound``. Unlike ``least``, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)
