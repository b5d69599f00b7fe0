"""Class labels, class colours and layer names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill colour of each bivariate class '<covariate tile>.<rate tile>' of the
# 3x3 choropleth; any other class has no colour.
CLASS_COLORS = {
    "1.1": "#fffdf0",
    "1.2": "#e6f1e0",
    "1.3": "#d4e5f7",
    "2.1": "#fdf3ab",
    "2.2": "#bfdebe",
    "2.3": "#a1c7eb",
    "3.1": "#e6d201",
    "3.2": "#7ec6b0",
    "3.3": "#007fc4",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_label(first_tile: Column | str, second_tile: Column | str) -> Column:
    """Combine two tiles into a class string such as ``'2.3'``."""
    return F.concat(_col(first_tile).cast("string"), F.lit("."), _col(second_tile).cast("string"))


def class_color(bimode: Column | str, palette: dict[str, str] | None = None) -> Column:
    """Fill colour of a class; NULL for unknown or NULL classes."""
    palette = CLASS_COLORS if palette is None else palette
    pairs = []
    for k, v in palette.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.coalesce(_col(bimode), F.lit("")))


def period_label(period: Column | str) -> Column:
    """Last two digits of a year, zero-padded: 2007 gives ``'07'``."""
    return F.format_string("%02d", F.pmod(_col(period), F.lit(100)))


def layer_name(prefix: str, period: Column | str) -> Column:
    """Name of a level layer, e.g. ``<prefix>_geo_07``."""
    return F.concat(F.lit(f"{prefix}_geo_"), period_label(period))


def pair_layer_name(prefix: str, period_from: Column | str, period_to: Column | str) -> Column:
    """Name of a change layer, e.g. ``<prefix>_diff_geo_07_08``."""
    return F.concat(
        F.lit(f"{prefix}_diff_geo_"), period_label(period_from), F.lit("_"), period_label(period_to)
    )
