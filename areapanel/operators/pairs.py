"""Pairing each area's row of one period with its row of a later period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_periods(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    gap: int = 1,
    period: str = "period",
    first_period: int | None = None,
) -> DataFrame:
    """Self-join rows of period ``y`` to rows of the same ``key`` in ``y + gap``.

    Output columns are ``<c>_a`` from the earlier row and ``<c>_b`` from the
    later row for every name in ``columns`` (which must include ``key`` and
    ``period``). Missing periods are never bridged, and duplicate keys
    multiply, as with any inner join. Both conditions are equalities, so
    Spark runs a hash-partitioned equi-join on (key, period).
    """
    cols = list(dict.fromkeys([key, period, *columns]))
    left = df.select(*[F.col(c).alias(f"{c}_a") for c in cols])
    if first_period is not None:
        left = left.filter(F.col(f"{period}_a") == first_period)
    right = df.select(*[F.col(c).alias(f"{c}_b") for c in cols])
    if first_period is not None:
        right = right.filter(F.col(f"{period}_b") == first_period + gap)
    cond = (F.col(f"{key}_a") == F.col(f"{key}_b")) & (
        F.col(f"{period}_b") == F.col(f"{period}_a") + F.lit(gap)
    )
    return left.join(right, cond, "inner")
