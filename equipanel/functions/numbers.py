"""Numeric parsing and arithmetic that never raises, with or without ANSI mode."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    get,
    isnan,
    lit,
    rint,
    shiftright,
    sort_array,
    when,
)

# Differences below this tolerance are treated as floating-point error.
EPSILON = 1e-9

# Matches a signed decimal or infinity with optional surrounding ASCII whitespace. Spark's cast is
# more lenient: it also accepts "1d", "NaN" and hexadecimal floats.
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)


def is_number(text: Column) -> Column:
    """Check whether a string is a valid number."""
    return text.rlike(_NUMBER_PATTERN)


def to_number(cell: Column) -> Column:
    """Parse a cell as a double; placeholders such as `..`, `<5` and `NaN` become null."""
    text = cell.cast("string")
    return when(is_number(text), text.try_cast("double"))


def to_year(cell: Column) -> Column:
    """Parse a cell as a year, truncating toward zero; null if non-numeric or it overflows int32."""
    return to_number(cell).try_cast("int")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return when(~isnan(value), value)


def has_value(value: Column) -> Column:
    """Check whether a value is neither null nor NaN; infinities count as present."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite; returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(is_finite(value), value)


def parity_goodness(ratio: Column, target: float = 1.0) -> Column:
    """Score a parity ratio as 1 minus its distance from the target, with no lower bound."""
    return 1 - F.abs(ratio - target)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, digits: int = 3) -> Column:
    """Round as NumPy does: scale in double precision, round half to even, scale back."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def round_score(score: Column, digits: int = 3) -> Column:
    """Round a computed score half to even, independent of summation order.

    A score within floating-point error of a halfway point is treated as an exact tie, so reruns
    publish the same digits.
    """
    scale = 10.0**digits
    return rint(round_half_even(score * scale, 12 - digits)) / scale


def score_sort_key(score: Column) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return floor(score * 1e9 + 0.5).cast("double")


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below `EPSILON` with exactly 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def count_true(flags: Iterable[Column]) -> Column:
    """Count the true flags in each row; the flags must be non-null."""
    return sum((flag.cast("bigint") for flag in flags), lit(0).cast("bigint"))


def array_median(values: Column) -> Column:
    """Return the exact median of a short array, averaging the middle two for even lengths."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower_idx = shiftright(size - 1, 1)
    upper_idx = shiftright(size, 1)
    return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2
