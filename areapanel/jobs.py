"""Runnable jobs: each reads the raw tables of a data folder and returns a result.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet dataset per raw table (``cause_deaths.parquet`` and so on), and
returns a lazy DataFrame; jobs that must store results write them under the
session's shared folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areapanel.functions.shapes import box, geojson
from areapanel.operators import level_layer_names, register_layers, select_geo_layers
from areapanel.plans import county, effects, estimates, layers, names, quality, state, state_shapes, study, trends, year_tables
from areapanel.plans.window import DEFAULT_WINDOW, StudyWindow
from areapanel.session import cut_lineage, scratch_dir
from areapanel.sources import Tables, table_path, write_table
from areapanel.sources.geojson import read_geojson, write_geojson
from areapanel.streaming import feed

FULL_SPAN = StudyWindow(2005, 2019)


def _stored(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None,
            side: dict[str, DataFrame] | None = None) -> DataFrame:
    """Store a job's result (and side outputs beside it) in a fresh folder; return it read back."""
    out = scratch_dir(spark, name)
    for side_name, side_df in (side or {}).items():
        write_table(side_df, f"{out}/{side_name}")
    return study.store(spark, df, f"{out}/{name}", partition_by)


# State study ---------------------------------------------------------------

def state_unemployment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State unemployment rate per title-cased state and window year."""
    return state.unemployment_panel(Tables(spark, data_dir).state_unemployment)


def state_population_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State population per state and window year, with the state code."""
    return state.population_panel(Tables(spark, data_dir).state_population)


def state_suicide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """State suicide counts per state and window year; unparsed counts go to a quarantine table."""
    deaths = Tables(spark, data_dir).cause_deaths
    write_table(state.event_rejects(deaths), f"{scratch_dir(spark, 'state-suicide-panel')}/quarantine")
    return state.event_panel(deaths)


def state_suicide_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """State suicides per 100 people per year."""
    t = Tables(spark, data_dir)
    return state.suicide_rates(state.event_panel(t.cause_deaths), state.population_panel(t.state_population))


def _state_levels(spark: SparkSession, data_dir: str, window: StudyWindow = DEFAULT_WINDOW,
                  k: int = 3, cause: str | None = state.EVENT_CAUSE) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.state_study(t.cause_deaths, t.state_population, t.state_unemployment,
                             window=window, k=k, cause=cause)


def state_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """State suicide rate, unemployment, ratio and 3x3 class, ordered by period and area.

    The level table is stored partitioned by period and returned as read back.
    """
    return _stored(spark, "state_levels", _state_levels(spark, data_dir), ["period"]).orderBy("period", "area")


def state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between adjacent years per state, with a 3x3 class per pair, stored by period_from."""
    return _stored(spark, "state_changes", state.changes(_state_levels(spark, data_dir)), ["period_from"])


def state_levels_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state level study over 2005-2019."""
    return _state_levels(spark, data_dir, window=FULL_SPAN).orderBy("period", "area")


def state_changes_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state change study over every adjacent pair of 2005-2019."""
    return state.changes(_state_levels(spark, data_dir, window=FULL_SPAN))


def state_levels_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state level study with a 5x5 class."""
    return _state_levels(spark, data_dir, k=5).orderBy("period", "area")


def state_cause_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state level study run for every cause of death at once."""
    return _state_levels(spark, data_dir, cause=None)


def state_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per state between the window's first and last year, with a 3x3 class."""
    return state.window_change(_state_levels(spark, data_dir))


def state_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the least-squares slope of the suicide rate over the window years."""
    return trends.rate_trend(_state_levels(spark, data_dir))


def state_rate_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """State suicide-rate terciles per year, the rate half of the class on its own."""
    return trends.state_rate_terciles(state_suicide_rates(spark, data_dir))


def state_rate_joinpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from 2000 to 2019 in which each state's suicide rate changed its trend, and the yearly change between them."""
    t, window = Tables(spark, data_dir), StudyWindow(2000, 2019)
    rates = state.suicide_rates(state.event_panel(t.cause_deaths, window), state.population_panel(t.state_population, window))
    return state_shapes.rate_joinpoints(rates)


def state_natural_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """State levels in classes that follow the gaps between their values."""
    return state_shapes.natural_classes(cut_lineage(_state_levels(spark, data_dir)))


def state_changes_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2007-2008 state changes in the per-pair layout with years in column names."""
    return state.year_columns_of_changes(state.changes(_state_levels(spark, data_dir)), DEFAULT_WINDOW.first)


# County study --------------------------------------------------------------

def county_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed data rows of the county death extracts.

    The subtotal and footer rows left out are counted per extract file and
    stored beside the job's output.
    """
    raw = Tables(spark, data_dir).county_deaths
    write_table(county.excluded_row_counts(raw), f"{scratch_dir(spark, 'county-extract-rows')}/excluded_rows")
    return county.extract_rows(raw)


def _current(spark: SparkSession, data_dir: str, window: StudyWindow | None = None,
             intent: str | None = None, keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Current county rows, optionally only of one intent inside a window."""
    rows = county.extract_rows(Tables(spark, data_dir).county_deaths, keep_raw=keep_raw, repeats=True)
    return county.current_counts(county.study_rows(rows, window, intent))


def county_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current count per county, year and intent after all revisions.

    The extract rows are upserted into a stored current-counts table (keyed
    by area_code, period and intent, partitioned by period), which is
    returned as read back.
    """
    table = f"{scratch_dir(spark, 'county-current-counts')}/current_counts"
    feed.upsert_current_counts(spark, county.extract_rows(Tables(spark, data_dir).county_deaths, repeats=True), table)
    return feed.read_current_counts(spark, table)


def county_counts_as_of(spark: SparkSession, data_dir: str, dates: list[date] | None = None) -> DataFrame:
    """County counts as they were known on each date, answered from a stored history of all versions.

    Without ``dates``, on every January 1 from 2007 to 2023.
    """
    history = _stored(spark, "county_count_history", county.count_history(county.extract_rows(Tables(spark, data_dir).county_deaths)), ["period"])
    return county.counts_as_of(history, dates or [date(year, 1, 1) for year in range(2007, 2024)])


def _completed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT, keep_raw=("state", "deaths"))
    return estimates.complete_counts(current, state.event_panel(Tables(spark, data_dir).cause_deaths))


def county_counts_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """County suicide counts, with hidden ones estimated from what the state's total leaves over."""
    return _completed_counts(spark, data_dir)


def county_smoothed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """County suicide rates, with those of small counties moved towards their state's rate."""
    return estimates.smooth_rates(cut_lineage(_completed_counts(spark, data_dir)))


def county_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties that names in the death extracts may stand for if no unemployment row has them."""
    t = Tables(spark, data_dir)
    return names.repair_names(county.extract_rows(t.county_deaths), t.county_unemployment)


def county_unemployment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """County unemployment rate per county and window year."""
    return county.unemployment_panel(Tables(spark, data_dir).county_unemployment)


def _matched_rates(spark: SparkSession, data_dir: str, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The rows of the county levels without their classes, which changes don't need."""
    covariate = county.unemployment_panel(Tables(spark, data_dir).county_unemployment, window)
    return county.matched_rates(_current(spark, data_dir, window, county.EVENT_INTENT), covariate, window)


def _county_levels(spark: SparkSession, data_dir: str, intent: str | None = county.EVENT_INTENT,
                   pooled: bool = False, strategy: str = "sharded",
                   window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    t = Tables(spark, data_dir)
    current = _current(spark, data_dir, window, intent)
    return county.levels(current, county.unemployment_panel(t.county_unemployment, window), window=window,
                         intent=intent, pooled=pooled, strategy=strategy)


def county_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """County suicide rate, unemployment and a 3x3 class within each state and year, stored by period."""
    return _stored(spark, "county_levels", _county_levels(spark, data_dir), ["period"])


def county_levels_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """County levels classed over all counties of a year together.

    A year's ranking spans every state, so it uses the sharded exact tiles
    instead of one window task per year.
    """
    return _county_levels(spark, data_dir, pooled=True)


def approx_county_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """County levels for very large state-year groups.

    Ranks come from the sharded strategy, whose range bounds are sampled
    (approximate) cut points; the positions counted inside each shard make
    the tiles exact, well within the allowed misplacement.
    """
    return _county_levels(spark, data_dir)


def county_intent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county level study for every injury intent at once."""
    return _county_levels(spark, data_dir, intent=None)


def county_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between adjacent years per county, classed within state and pair, stored by period_from."""
    return _stored(spark, "county_changes", county.changes(_matched_rates(spark, data_dir)), ["period_from"])


def county_window_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per county between the window's first and last year."""
    return county.window_change(_matched_rates(spark, data_dir))


def county_levels_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county level study over every year 2005-2019."""
    return _county_levels(spark, data_dir, window=FULL_SPAN)


def county_changes_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """County changes over every adjacent pair of 2005-2019, classed within state and pair."""
    return county.changes(_matched_rates(spark, data_dir, FULL_SPAN))


def county_levels_year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2007 county levels in the per-year layout with the year in column names."""
    first = DEFAULT_WINDOW.first  # classes rank within a year, so no other year is needed
    return county.year_columns_of_levels(_county_levels(spark, data_dir, window=StudyWindow(first, first)), first)


def county_class_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """County classes that would change if suppressed counts were at their lowest or highest."""
    t = Tables(spark, data_dir)
    current = _current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT, keep_raw=("deaths",))
    return trends.class_sensitivity(current, county.unemployment_panel(t.county_unemployment))


def county_class_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties whose published class has changed because of later extracts."""
    t = Tables(spark, data_dir)
    return trends.class_revisions(county.extract_rows(t.county_deaths, repeats=True), county.unemployment_panel(t.county_unemployment))


# Map layers ----------------------------------------------------------------

def state_maps_matched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """State maps on which a state stays even if its sources spell it in different cases."""
    t = Tables(spark, data_dir)
    levels = cut_lineage(state.state_study(t.cause_deaths, t.state_population, t.state_unemployment, match_names=True))
    return _stored(spark, "state_maps_matched_names", layers.matched_state_maps(levels, t.state_boundaries), ["layer"])


def _state_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.state_level_layers(_state_levels(spark, data_dir), Tables(spark, data_dir).state_boundaries)


def _stored_layers(spark: SparkSession, name: str, rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Store layers partitioned by layer, with the study's layer catalog beside them."""
    return _stored(spark, name, rows, ["layer"], side={"geometry_columns": catalog})


def state_level_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """State level rows with polygons, one layer per year; stored by layer and catalogued."""
    return _stored_layers(spark, "state_level_geo_layers", _state_layers(spark, data_dir),
                          _state_catalog(spark, data_dir))


def state_change_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """State change rows with polygons, one layer per adjacent pair; stored by layer and catalogued."""
    rows = layers.state_change_layers(state.changes(_state_levels(spark, data_dir)),
                                      Tables(spark, data_dir).state_boundaries)
    return _stored_layers(spark, "state_change_geo_layers", rows, _state_catalog(spark, data_dir))


def county_level_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """County level rows with polygons and attributes, one layer per year; stored and catalogued."""
    rows = layers.county_level_layers(_county_levels(spark, data_dir), Tables(spark, data_dir).county_boundaries)
    return _stored_layers(spark, "county_level_geo_layers", rows, _county_catalog(spark, data_dir))


def county_change_geo_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """County change rows with polygons and attributes, one layer per pair; stored and catalogued."""
    rows = layers.county_change_layers(county.changes(_matched_rates(spark, data_dir)),
                                       Tables(spark, data_dir).county_boundaries)
    return _stored_layers(spark, "county_change_geo_layers", rows, _county_catalog(spark, data_dir))


def _state_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.layer_catalog(spark, Tables(spark, data_dir).geometry_columns, "state_boundaries",
                                layers.STATE_PREFIX)


def _county_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.layer_catalog(spark, Tables(spark, data_dir).geometry_columns, "county_boundaries",
                                layers.COUNTY_PREFIX)


def state_layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometry catalog of the state study, written as a table and read back."""
    return _stored(spark, "state_layer_catalog", _state_catalog(spark, data_dir))


def county_layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometry catalog of the county study, written as a table and read back."""
    return _stored(spark, "county_layer_catalog", _county_catalog(spark, data_dir))


def geo_layer_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries of both studies that are map layers by name."""
    both = _state_catalog(spark, data_dir).unionByName(_county_catalog(spark, data_dir))
    return select_geo_layers(both)


def county_boundary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """County boundaries with the coordinate system recorded in the catalog."""
    t = Tables(spark, data_dir)
    return layers.boundary_scan(t.county_boundaries, t.geometry_columns)


def _all_layers(spark: SparkSession, data_dir: str, shape: Callable[[str], Column] = F.col) -> list[DataFrame]:
    """Layers of both studies; ``shape`` says what they carry as ``geometry``."""
    # Each level panel feeds both its level and its change layers, so it is
    # materialised once in the shared folder instead of planned twice.
    t = Tables(spark, data_dir)
    s_levels = cut_lineage(_state_levels(spark, data_dir))
    c_levels = cut_lineage(_county_levels(spark, data_dir))
    states = t.state_boundaries.withColumn("geometry", shape("geometry"))
    counties = t.county_boundaries.withColumn("geometry", shape("geometry"))
    return [
        layers.state_level_layers(s_levels, states),
        layers.state_change_layers(state.changes(s_levels), states),
        layers.county_level_layers(c_levels, counties),
        layers.county_change_layers(county.changes(c_levels), counties),
    ]


def _styled(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.styled_union(*_all_layers(spark, data_dir))


def styled_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-ready rows of every layer of both studies, stored as one dataset partitioned by layer."""
    return _stored(spark, "styled_layers", _styled(spark, data_dir), ["layer"])


def layer_bounding_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box around each map layer, stored beside the layer catalogs.

    Shapes are reduced to their boxes before they are joined to any layer.
    """
    catalogs = {"state_geometry_columns": _state_catalog(spark, data_dir), "county_geometry_columns": _county_catalog(spark, data_dir)}
    boxes = layers.bounding_boxes(*_all_layers(spark, data_dir, box))
    return _stored(spark, "layer_bounding_boxes", boxes, side=catalogs)


def map_layers_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every map layer as GeoJSON, and return the features read back from the files."""
    out = f"{scratch_dir(spark, 'map-layers')}/geojson"
    write_geojson(layers.styled_union(*_all_layers(spark, data_dir, geojson)), out)
    return read_geojson(spark, out)


def layer_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of every map layer by web map tile, stored by zoom level."""
    tiles = layers.web_tiles(*_all_layers(spark, data_dir, lambda shape: F.struct("ogc_fid", box(shape).alias("box"))))
    return _stored(spark, "layer_tiles", tiles, ["zoom"])


def simplified_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and county outlines with as few points as each zoom level needs, stored by zoom level."""
    t = Tables(spark, data_dir)
    outlines = layers.simplified_outlines({"state": t.state_boundaries, "county": t.county_boundaries})
    return _stored(spark, "simplified_boundaries", outlines, ["zoom"])


def county_maps_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly county maps with hidden counts estimated, small counties' rates steadied and misspelt names matched.

    Stored by layer, beside a catalog that lists the layers.
    """
    t = Tables(spark, data_dir)
    proposals = names.repair_names(county.extract_rows(t.county_deaths), t.county_unemployment)
    maps = layers.repaired_county_maps(county_smoothed_rates(spark, data_dir), proposals, county.unemployment_panel(t.county_unemployment), t.county_boundaries)
    catalog = register_layers(spark, _county_catalog(spark, data_dir), level_layer_names(layers.REPAIRED_PREFIX, DEFAULT_WINDOW.periods))
    return _stored(spark, "county_maps_repaired", maps, ["layer"], side={"geometry_columns": catalog})


def layer_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legend counts per layer and class."""
    return layers.class_counts(_styled(spark, data_dir))


# Reports -------------------------------------------------------------------

def _current_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT, keep_raw=("state",))


def county_extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows that cannot serve as counts, with the reason, stored as a quarantine table."""
    return _stored(spark, "county_extract_rejects", quality.extract_rejects(Tables(spark, data_dir).county_deaths))


def county_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed county codes with their repaired form and boundary match."""
    t = Tables(spark, data_dir)
    return quality.code_repair(t.county_deaths, t.county_boundaries)


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: arrival times and row counts by kind."""
    return quality.load_audit(Tables(spark, data_dir).county_deaths)


def extract_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals of the county extracts that their own rows cannot add up to."""
    return quality.subtotal_check(Tables(spark, data_dir).county_deaths)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """County data rows received more than a year after their data year."""
    return quality.late_arrivals(Tables(spark, data_dir).county_deaths)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and current counts of every revised county, year and intent."""
    return quality.revision_history(county.extract_rows(Tables(spark, data_dir).county_deaths))


def suppression_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of current county suicide cells hidden by suppression."""
    return quality.suppression_share(Tables(spark, data_dir).county_deaths)


def approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties reporting any death per state code and year."""
    return quality.approx_reporting_counties(Tables(spark, data_dir).county_deaths)


def approx_rate_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of county suicide rates per state and year."""
    return quality.approx_rate_deciles(_current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT))


def state_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw state spelling and its normalised name."""
    t = Tables(spark, data_dir)
    return quality.state_name_map(t.cause_deaths, t.state_unemployment)


def unmatched_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """State names missing from at least one of the four state sources."""
    t = Tables(spark, data_dir)
    return quality.unmatched_state_names(
        state.event_panel(t.cause_deaths), state.population_panel(t.state_population),
        state.unemployment_panel(t.state_unemployment), t.state_boundaries,
    )


def unmatched_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with suicide rows but no unemployment row or no polygon."""
    t = Tables(spark, data_dir)
    return quality.unmatched_counties(_current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT),
                                      t.county_unemployment, t.county_boundaries)


def duplicate_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-year keys repeated within a state source panel."""
    t = Tables(spark, data_dir)
    return quality.duplicate_panel_keys(
        state.event_panel(t.cause_deaths), state.population_panel(t.state_population),
        state.unemployment_panel(t.state_unemployment),
    )


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window years missing from each state's and county's level series."""
    return quality.panel_gaps(_state_levels(spark, data_dir), _matched_rates(spark, data_dir))


def state_county_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """State suicide counts against the sum of their counties' current counts."""
    t = Tables(spark, data_dir)
    return quality.state_county_consistency(_current_with_state(spark, data_dir), state.event_panel(t.cause_deaths))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How states move between classes from one year to the next."""
    return trends.class_transitions(_state_levels(spark, data_dir), "area")


def county_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How counties move between classes from one year to the next, per state."""
    return trends.class_transitions(_county_levels(spark, data_dir), "area_code", ("state_abbr",), "counties")


def persistent_high_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties in the top class of both measures in every window year."""
    return trends.persistent_high(_county_levels(spark, data_dir))


def state_unemployment_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """State unemployment terciles per year."""
    return trends.unemployment_terciles(state.unemployment_panel(Tables(spark, data_dir).state_unemployment))


def county_rate_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """County suicide-rate terciles per state and year."""
    return trends.county_rate_terciles(_current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT))


def county_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, the slope of the suicide rate over the window, in terciles within its state."""
    return trends.county_rate_trend(_current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT))


def state_intent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state code and year, each injury intent's share of the county-reported deaths."""
    return trends.intent_mix(_current(spark, data_dir))


def unemployment_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly suicide rates go with unemployment, per year over the states and per state and year over its counties."""
    columns = ["geography", "state_abbr", "period", "areas", "correlation", "rank_correlation", "slope"]
    states = trends.association(_state_levels(spark, data_dir), ["period"]).withColumns(
        {"geography": F.lit("state"), "state_abbr": F.lit(None).cast("string")}
    )
    counties = trends.association(_matched_rates(spark, data_dir), ["state_abbr", "period"]).withColumn("geography", F.lit("county"))
    return states.select(*columns).union(counties.select(*columns))


def county_rate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot and cold spots of suicide rates: each county beside its nearest neighbours, per year."""
    rates = county.event_rates(_current(spark, data_dir, DEFAULT_WINDOW, county.EVENT_INTENT))
    return effects.rate_clusters(rates, Tables(spark, data_dir).county_boundaries)


def county_unemployment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how a county's suicide rate moves with its unemployment, over 2005-2019."""
    return effects.unemployment_effect(_matched_rates(spark, data_dir, FULL_SPAN), FULL_SPAN.periods)


def county_vs_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's suicide rate relative to its state's."""
    t = Tables(spark, data_dir)
    rates = state.suicide_rates(state.event_panel(t.cause_deaths), state.population_panel(t.state_population))
    return trends.county_vs_state(_current_with_state(spark, data_dir), rates)


def population_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every year of state population with growth from the previous year."""
    return trends.population_history(Tables(spark, data_dir).state_population)


# Stored outputs ------------------------------------------------------------

def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store both studies in a fresh folder; report rows per layer."""
    out = scratch_dir(spark, "full-study")
    return study.run_full_study(spark, Tables(spark, data_dir), out)


def study_levels_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Run both studies from the publishers' CSV files and return their level rows."""
    return study.store_level_rows(spark, Tables(spark, csv_dir, csv=True), scratch_dir(spark, "study-from-csv"))


def study_year_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both studies as one table per year or pair of years; return the data dictionary."""
    t = Tables(spark, data_dir)
    s_levels = cut_lineage(_state_levels(spark, data_dir))
    c_levels = cut_lineage(_county_levels(spark, data_dir))
    events, population = state.event_panel(t.cause_deaths), state.population_panel(t.state_population)
    panels = {
        "state_unemployment": state.unemployment_panel(t.state_unemployment), "state_population": population,
        "state_suicides": events, "state_rates": state.suicide_rates(events, population),
        "state_levels": s_levels, "state_changes": cut_lineage(state.changes(s_levels)),
        "county_levels": c_levels, "county_changes": cut_lineage(county.changes(c_levels)),
    }
    return year_tables.publish(panels, scratch_dir(spark, "year-tables"))


def study_period_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the state panels, rerun 2009 in place, and return the stored levels."""
    out = scratch_dir(spark, "period-rerun")
    t = Tables(spark, data_dir)
    study.store_state_panels(spark, t, out)
    return study.rerun_state_period(spark, t, out, 2009).orderBy("period", "area")


def layer_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state level layers and return them as read back from storage."""
    out = scratch_dir(spark, "layer-export")
    return study.export_roundtrip(spark, _state_layers(spark, data_dir), out)


# Streams -------------------------------------------------------------------

def county_feed_current_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the county extracts into a stored current-counts table and return it."""
    out = scratch_dir(spark, "county-feed")
    return feed.run_current_counts_stream(
        spark, table_path(data_dir, "county_deaths"), f"{out}/current_counts", f"{out}/_stream_checkpoint"
    )


def county_levels_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the county extracts, keeping stored county panels current; return the levels."""
    out = scratch_dir(spark, "county-incremental")
    return feed.run_county_panel_stream(
        spark, table_path(data_dir, "county_deaths"), Tables(spark, data_dir).county_unemployment,
        out, f"{out}/_stream_checkpoint",
    )
