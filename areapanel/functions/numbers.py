"""Parsing of numeric text cells and the study's arithmetic.

Cells arrive as text exactly as publishers give them. A cell is never
evaluated as code: it either matches a number pattern and is cast, or it
becomes NULL. The patterns are strict on purpose, because Spark's own string
to double cast also accepts Java forms such as ``1.5d`` or ``NaN``, and NaN
would sort after every number and move rows between classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number, optionally followed by a fraction made only of zeros
# ("12.0").
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"


# White space of any kind around a cell, no-break spaces included.
OUTER_SPACE = r"^[\s\x85\p{Z}]+|[\s\x85\p{Z}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Trimmed cell as a double; NULL when null, empty or not a plain number."""
    t = F.regexp_replace(_col(c), OUTER_SPACE, "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(c: Column | str) -> Column:
    """Trimmed cell as a bigint; ``12.0`` is accepted, anything else is NULL."""
    t = F.regexp_replace(_col(c), OUTER_SPACE, "")
    return F.when(
        t.rlike(WHOLE_PATTERN),
        F.regexp_replace(t, r"\.0+$", "").try_cast("bigint"),
    )


def parse_grouped_whole(c: Column | str) -> Column:
    """Whole number written with thousands separators: ``1,500`` gives 1500."""
    return parse_whole(F.regexp_replace(_col(c), ",", ""))


def rescale_area_code(c: Column | str, factor: int = 1000) -> Column:
    """Strip trailing county digits from a state code: 6000 gives 6."""
    c = _col(c)
    return ((c - c % F.lit(factor)) / F.lit(factor)).cast("bigint")


def rate_percent(events: Column | str, population: Column | str) -> Column:
    """Events per 100 people, ``100 * (events / population)``, unrounded.

    NULL when either side is NULL or the population is 0.
    """
    return F.lit(100.0) * F.try_divide(_col(events).cast("double"), _col(population).cast("double"))


def ratio_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """One percentage as a percentage of another; NULL for a zero divisor."""
    return F.lit(100.0) * F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Growth in percent, ``100 * (current / previous - 1)``; NULL when previous is 0."""
    return F.lit(100.0) * (
        F.try_divide(_col(current).cast("double"), _col(previous).cast("double")) - F.lit(1.0)
    )
