"""Cumulative operations on series stored as array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def forward_fill(values: Column, start: int) -> Column:
    """Forward-fill nulls in an array, using ``start`` for leading nulls."""
    filled = F.reverse(_suffix_scan(F.reverse(values), F.coalesce))
    with_default = F.transform(filled, lambda value: F.coalesce(value, F.lit(start)))
    return F.when(F.exists(values, F.isnull), with_default).otherwise(values)


def suffix_min(values: Column) -> Column:
    """Return the reverse cumulative minimum of an array that contains no nulls."""
    is_sorted = F.sort_array(values) == values
    return F.when(is_sorted, values).otherwise(_suffix_scan(values, F.least))


def _suffix_scan(values: Column, combine: Callable[..., Column]) -> Column:
    """Compute an inclusive suffix scan. ``combine`` must be associative and ignore nulls.

    Each pass doubles the range that an element covers. This avoids building the result one element
    at a time, which would copy the array on every append.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        shifted = F.slice(acc, F.pow(2, step).cast("int") + 1, F.size(acc))
        return F.zip_with(acc, shifted, lambda left, right: combine(left, right))

    last_step = F.floor(F.log2(F.size(values) + 1))
    return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)
