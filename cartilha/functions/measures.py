"""Arithmetic and aggregate expressions shared by the indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_DECIMALS = 2


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero or null.

    Divides before multiplying so that equal fractions give exactly the same result.
    """
    return F.try_divide(numerator, denominator) * 100


def percent_where(condition: Column) -> Column:
    """Compute the percentage of rows in each group that satisfy the condition."""
    return percent(F.count_if(condition), F.count("*"))


def weighted_mean(value_col: str, weight: Column) -> Column:
    """Compute each group's weighted mean, ignoring rows with a null value or weight."""
    return F.try_divide(
        F.sum(weight * F.col(value_col)), F.sum(F.when(F.isnotnull(value_col), weight))
    )


def round_published(value: Column) -> Column:
    """Round to the precision of the Gold tables, with ties rounded away from zero."""
    return F.round(value, PUBLISHED_DECIMALS)
