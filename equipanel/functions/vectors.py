"""Expressions over short arrays with one slot (element) per bucket, indicator or year.

Expressions are unrolled per slot instead of using higher-order functions, which keeps them inside
whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def array_over_slots(template: str, slots: int | range) -> Column:
    """Build an array from a SQL template, substituting each slot index for `{i}`.

    With an aggregate such as `avg(x) FILTER (WHERE slot = {i})` this pivots a group in a single
    partial and final aggregation, whereas `DataFrame.pivot` would shuffle twice.
    """
    terms = _expand_template(template, slots)
    if not terms:
        return F.slice(array_over_slots(template, 1), 1, 0)
    return expr(f"array({', '.join(terms)})")


def sum_slots(template: str, slots: int | range) -> Column:
    """Sum a SQL template over all slots, substituting each slot index for `{i}`."""
    return expr(
        " + ".join(f"({term})" for term in _expand_template(template, slots)) or "0"
    )


def _expand_template(template: str, slots: int | range) -> list[str]:
    indices = range(slots) if isinstance(slots, int) else slots
    return [template.format(i=index) for index in indices]
