"""Shared helpers for array expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, lit, transform, when


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # Use concat because it supports codegen, unlike the array filter function.
    empty = array()
    return concat(
        *[
            when(condition, lit([label])).otherwise(empty)
            for label, condition in conditions.items()
        ]
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return transform(array(expr), lambda x: func(x))[0]
