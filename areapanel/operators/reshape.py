"""Reshaping between the publishers' wide layout and the long panel."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> None:
    """Fail when a needed column is absent, instead of producing NULLs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")


def unpivot_periods(
    df: DataFrame,
    ids: list[Column | str],
    column_for: Callable[[int], str],
    periods: Iterable[int],
    value_name: str,
    parse: Callable[[Column], Column],
    period_name: str = "period",
) -> DataFrame:
    """Turn one column per period into one row per input row and period.

    ``column_for(year)`` names the wide column of a period, e.g.
    ``lambda y: f"annual_{y}"``; each cell is converted by ``parse``. A
    period without its column is an error. NULL cells are kept as rows, and
    repeated input rows give repeated output rows.
    """
    periods = list(periods)
    names = [column_for(p) for p in periods]
    require_columns(df, names, "wide table")
    id_cols = [F.col(c) if isinstance(c, str) else c for c in ids]
    wide = df.select(*id_cols, *[parse(F.col(n)).alias(str(p)) for n, p in zip(names, periods)])
    id_names = wide.columns[: len(ids)]
    long = wide.unpivot(id_names, [str(p) for p in periods], period_name, value_name)
    return long.withColumn(period_name, F.col(period_name).cast("int"))


def keep_columns(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Keep an allow-list of columns in source order; absent names are ignored."""
    keep = set(keep)
    return df.select([c for c in df.columns if c in keep])


def period_suffixed_view(df: DataFrame, renames: list[tuple[str, str]]) -> DataFrame:
    """Select and rename columns, for the per-period layouts with the year in names."""
    require_columns(df, [src for src, _ in renames])
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])
