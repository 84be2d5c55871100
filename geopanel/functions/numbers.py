"""Numeric parsing for hand-edited text, and ratio expressions used by the analyses."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Fast path for nearly all values: these fit in 64 bits and can be cast directly.
_UNSIGNED_INT_PATTERN = r"^[0-9]{1,18}\z"
# Fractional digits that decimal(38, 19) would round, which could carry into the integer part.
_EXCESS_DECIMALS_PATTERN = r"(?<=\.[0-9]{19})[0-9]+ *\z"


def decimal_number(text: Column) -> Column:
    """Parse a finite double. Invalid input such as ``NaN``, ``1,204`` or ``1e999`` returns null."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_number(text: Column) -> Column:
    """Parse a bigint, truncating toward zero. Return null on invalid input or 64-bit overflow.

    `` 12 ``, ``12.9`` and ``1.2E1`` all parse to 12. The value is cast via decimal because a
    double would lose precision above 2^53.
    """
    magnitude = F.abs(text.try_cast("double"))
    exact = F.regexp_replace(text, _EXCESS_DECIMALS_PATTERN, "").try_cast(
        "decimal(38,19)"
    )
    truncated = F.when(magnitude < 1, 0).otherwise(exact.try_cast("bigint"))
    return F.when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN), truncated
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator even if the numerator is null."""
    return F.when(denominator == 0, 0.0).otherwise(numerator / denominator)


def per_capita(count: Column, population: Column, per: int = 1000) -> Column:
    """Return ``count`` for every ``per`` people, or null if the population is null or zero."""
    return F.try_divide(count.cast("double") * per, population)


def row_sum(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns)
