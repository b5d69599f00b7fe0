"""Map layers: level and change panels with boundary polygons and colours.

A layer is one period (or adjacent pair) of one study. All layers of a
family share one schema and are stored as one dataset partitioned by the
``layer`` column, so a map client reads one layer as one folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.functions import class_color, layer_name, pair_layer_name, title_case
from areapanel.functions.shapes import simplifier
from areapanel.operators import (
    attach_boundaries,
    bivariate_class,
    change_layer_names,
    inherit_catalog,
    level_layer_names,
    register_layers,
    select_geo_layers,
)
from areapanel.operators.geo import WGS84
from areapanel.plans import state
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow
from areapanel.sources.tables import BOUNDARY_COLUMNS

STATE_PREFIX = "state_suicide_unemployment"
COUNTY_PREFIX = "county_suicide_unemployment"
REPAIRED_PREFIX = "county_suicide_unemployment_repaired"

LAST_LATITUDE = 85.05  # north and south of it, web maps show nothing

STATE_LEVEL_LAYER_COLUMNS = ["layer", "ogc_fid", "geometry", "fid", *state.LEVEL_COLUMNS]
STATE_CHANGE_LAYER_COLUMNS = ["layer", "ogc_fid", "geometry", "fid", *state.CHANGE_COLUMNS]
COUNTY_LEVEL_LAYER_COLUMNS = [
    *BOUNDARY_COLUMNS["county_boundaries"], "layer", "area", "period", "population", "events",
    "rate_percent", "covariate_percent", "bimode",
]
COUNTY_CHANGE_LAYER_COLUMNS = [
    *BOUNDARY_COLUMNS["county_boundaries"], "layer", "area", "period_from", "period_to",
    "events_from", "events_to", "rate_percent_diff", "covariate_percent_diff", "bimode",
]
STYLED_COLUMNS = ["layer", "area", "geometry", "bimode", "fill_color", "legend", "srid"]


def state_level_layers(level_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """State levels with polygons, matched on the exact state name."""
    joined = attach_boundaries(level_rows, boundaries, "area", "state_name", ["ogc_fid", "geometry", "fid"])
    return joined.withColumn("layer", layer_name(STATE_PREFIX, "period")).select(*STATE_LEVEL_LAYER_COLUMNS)


def state_change_layers(change_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """State changes with polygons, matched on the exact state name."""
    joined = attach_boundaries(change_rows, boundaries, "area", "state_name", ["ogc_fid", "geometry", "fid"])
    return joined.withColumn(
        "layer", pair_layer_name(STATE_PREFIX, "period_from", "period_to")
    ).select(*STATE_CHANGE_LAYER_COLUMNS)


def matched_state_maps(level_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Rows of all state map layers, with boundary names title-cased like the study's."""
    named = boundaries.withColumn("state_name", title_case("state_name"))
    parts = (state_level_layers(level_rows, named), state_change_layers(state.changes(level_rows), named))
    columns = ["layer", "area", "area_code", "geometry", "bimode"]
    return parts[0].select(*columns).union(parts[1].select(*columns)).withColumn("fill_color", class_color("bimode"))


def county_level_layers(level_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """County levels with polygons and census attributes, matched on the 11-character code."""
    return _named_county_levels(attach_boundaries(level_rows, boundaries, "area_code", "geoid20",
                                                  BOUNDARY_COLUMNS["county_boundaries"]))


def county_change_layers(change_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """County changes with polygons and census attributes, matched on the code."""
    return _named_county_changes(attach_boundaries(change_rows, boundaries, "area_code", "geoid20",
                                                   BOUNDARY_COLUMNS["county_boundaries"]))


def _named_county_levels(drawn: DataFrame) -> DataFrame:
    return drawn.withColumn("layer", layer_name(COUNTY_PREFIX, "period")).select(*COUNTY_LEVEL_LAYER_COLUMNS)


def _named_county_changes(drawn: DataFrame) -> DataFrame:
    return drawn.withColumn(
        "layer", pair_layer_name(COUNTY_PREFIX, "period_from", "period_to")
    ).select(*COUNTY_CHANGE_LAYER_COLUMNS)


def drawn_counties(level_rows: DataFrame, change_rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """County boundaries with all ``levels`` and ``changes`` of their county, as lists.

    For :func:`layers_of_counties`: polygons are far larger than panel rows, and this joins them only once for all layers.
    """
    listed = lambda rows, name: rows.select("area_code", F.struct(*(c for c in rows.columns if c != "area_code")).alias(name))
    rows = listed(level_rows, "levels").unionByName(listed(change_rows, "changes"), allowMissingColumns=True)
    panel = rows.groupBy("area_code").agg(*(F.collect_list(c).alias(c) for c in ("levels", "changes")))
    return attach_boundaries(panel, boundaries, "area_code", "geoid20", BOUNDARY_COLUMNS["county_boundaries"])


def layers_of_counties(drawn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`county_level_layers` and :func:`county_change_layers`, from :func:`drawn_counties`."""
    rows = lambda name: drawn.select(*BOUNDARY_COLUMNS["county_boundaries"], F.inline(name))
    return _named_county_levels(rows("levels")), _named_county_changes(rows("changes"))


def layer_catalog(spark: SparkSession, catalog: DataFrame, boundary_table: str, prefix: str,
                  window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The inherited catalog minus the boundary table, plus every layer of the window."""
    names = level_layer_names(prefix, window.periods) + change_layer_names(prefix, window.periods)
    return register_layers(spark, inherit_catalog(catalog, boundary_table), names)


def styled(layers: DataFrame) -> DataFrame:
    """Map-ready rows: geometry, class, fill colour, legend label and SRID.

    Only rows of study map layers (by name pattern) are kept. The SRID is a
    label; coordinates are not transformed.
    """
    kept = select_geo_layers(layers, "layer")
    return kept.select(
        "layer", "area", "geometry", "bimode",
        class_color("bimode").alias("fill_color"),
        F.col("bimode").alias("legend"),
        F.lit(WGS84).alias("srid"),
    )


def union_layers(*layer_frames: DataFrame) -> DataFrame:
    """Rows of several layer families together, with the columns that all have."""
    parts = [f.select("layer", "area", "geometry", "bimode") for f in layer_frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def styled_union(*layer_frames: DataFrame) -> DataFrame:
    """Styled rows of several layer families together."""
    return styled(union_layers(*layer_frames))


def bounding_boxes(*layer_frames: DataFrame) -> DataFrame:
    """Box around each layer, from layers whose ``geometry`` is the box of each area's shape."""
    sides = {"min_lon": F.min, "min_lat": F.min, "max_lon": F.max, "max_lat": F.max}
    return select_geo_layers(union_layers(*layer_frames), "layer").groupBy("layer").agg(
        *(side(f"geometry.{name}").alias(name) for name, side in sides.items())
    )


def web_tiles(*layer_frames: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Map areas by the web map tiles that their boxes touch, for each zoom level from 0.

    ``geometry`` of the layers holds ``ogc_fid`` and ``box``, the box of the area's shape. Areas without a box are left out.
    """
    areas = select_geo_layers(union_layers(*layer_frames), "layer").select("layer", "geometry.*", "area", "bimode")
    sides = areas.where(F.col("box.min_lon").isNotNull()).withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    tiles = F.pow(F.lit(2.0), F.col("zoom"))

    def number(place: Column) -> Column:
        return F.greatest(F.lit(0), F.least(tiles - 1, F.floor(place))).cast("int")

    def column(lon: str) -> Column:
        return number(tiles * (F.col(lon) + 180) / 360)

    def row(lat: str) -> Column:
        angle = F.radians(F.greatest(F.lit(-LAST_LATITUDE), F.least(F.lit(LAST_LATITUDE), F.col(lat))))
        return number(tiles * (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2)

    columns = sides.withColumn("tile_x", F.explode(F.sequence(column("box.min_lon"), column("box.max_lon"))))
    both = columns.withColumn("tile_y", F.explode(F.sequence(row("box.max_lat"), row("box.min_lat"))))
    return both.select("layer", "zoom", "tile_x", "tile_y", "ogc_fid", "area", "bimode", class_color("bimode").alias("fill_color")).distinct()


def simplified_outlines(boundaries: dict[str, DataFrame], max_zoom: int = 8) -> DataFrame:
    """Outlines of all boundaries for each zoom level from 0, exact to one pixel of a web map.

    ``boundaries`` are named by their source. Unreadable shapes give null coordinates.
    """
    pixels = [360 / 256 / 2**zoom for zoom in range(max_zoom + 1)]
    rows = reduce(DataFrame.union, (b.select(F.lit(name).alias("source"), "ogc_fid", "geometry") for name, b in boundaries.items()))
    thin = rows.select("source", "ogc_fid", simplifier(pixels)(F.col("geometry")).alias("outlines"))
    zooms = thin.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    return zooms.select("source", "ogc_fid", "zoom", F.get("outlines", F.col("zoom")).alias("coordinates"))


def repaired_county_maps(smoothed: DataFrame, proposals: DataFrame, unemployment: DataFrame, boundaries: DataFrame) -> DataFrame:
    """County levels with polygons, drawn from steadied rates, and with misspelt names matched.

    ``smoothed`` are rates of ``estimates.smooth_rates``. A name without an unemployment row uses the row of
    the county that ``proposals`` (of ``names.repair_names``) propose for it, if there is just one.
    """
    key = ["area", "state_abbr"]
    single = proposals.where("proposed").groupBy(*key).agg(F.count("*").alias("n"), F.first("candidate").alias("candidate")).where("n = 1")
    named = smoothed.join(single.drop("n"), key, "left").withColumn("county", F.coalesce("candidate", "area"))
    covariate = unemployment.withColumnRenamed("area", "county")
    classed = bivariate_class(named.join(covariate, ["county", "state_abbr", "period"]), "covariate_percent", "smoothed_percent",
                              by=["state_abbr", "period"], tie_break=["area_code"], strategy="sharded")
    drawn = attach_boundaries(classed, boundaries, "area_code", "geoid20", ["geometry"])
    return drawn.select(
        layer_name(REPAIRED_PREFIX, "period").alias("layer"), "area", "area_code", "state_abbr", "period", "geometry", "smoothed_percent",
        "covariate_percent", "bimode", class_color("bimode").alias("fill_color"), F.col("events").isNull().alias("estimated"),
        F.col("candidate").isNotNull().alias("renamed"),
    )


def class_counts(styled_rows: DataFrame) -> DataFrame:
    """Legend counts: rows per layer and class, with the class colour."""
    return styled_rows.groupBy("layer", "bimode").agg(F.count(F.lit(1)).alias("areas")).select(
        "layer", "bimode", class_color("bimode").alias("fill_color"), "areas"
    )


def boundary_scan(boundaries: DataFrame, catalog: DataFrame, table: str = "county_boundaries") -> DataFrame:
    """Boundaries with the geometry type, SRID and format the catalog records for them.

    NULLs when the catalog has no entry for the table, and one row per entry
    when it has several. The catalog describes tables, not areas, so a table's
    few entries are read first and attached as values.
    """
    names = ["geometry_type", "srid", "geometry_format"]
    found = catalog.filter(F.col("f_table_name") == F.lit(table)).select(*names)
    kinds = [f.dataType for f in found.schema]
    entries = [tuple(r) for r in found.collect()] or [(None,) * len(names)]
    values = F.array(*(F.struct(*(F.lit(v).cast(t).alias(n) for v, t, n in zip(e, kinds, names))) for e in entries))
    return boundaries.select("ogc_fid", "geoid20", "namelsad20", "geometry", F.inline(values))
