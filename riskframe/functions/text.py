"""String formatting for identifiers and report lines. Padding never truncates a value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    greatest,
    length,
    lit,
    lpad,
    rpad,
)


def pad_left(value: Column, width: int, fill: str = " ") -> Column:
    """Right-align a value in at least ``width`` characters."""
    text = value.cast("string")
    return lpad(text, greatest(length(text), lit(width)), lit(fill))


def pad_right(value: Column, width: int) -> Column:
    """Left-align a value in at least ``width`` characters."""
    text = value.cast("string")
    return rpad(text, greatest(length(text), lit(width)), lit(" "))


def prefixed_id(prefix: str, number: Column, digits: int = 0) -> Column:
    """Build a key such as ``API_USER_7`` or, with ``digits=3``, ``TXN_007``. Return null if ``number`` is null."""
    return concat(
        lit(prefix), pad_left(number, digits, "0") if digits else number.cast("string")
    )


def format_money(amount: Column) -> Column:
    """Format an amount with thousands separators and two decimals: ``12,500.00``."""
    return format_number(amount, 2)


def format_two_decimals(number: Column) -> Column:
    """Format a number with two decimals and no separators, rounded half away from zero: ``1234.57``."""
    return number.cast("decimal(38,2)").cast("string")


def fill_template(template: str, *values: Column, null_as: str | None = None) -> Column:
    """Substitute values into the ``{}`` placeholders of a template.

    Nulls are rendered as ``null_as``; if it is not set, any null value makes the whole result null.
    """
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [coalesce(value.cast("string"), lit(null_as)), lit(suffix)]
    return concat(*parts)
