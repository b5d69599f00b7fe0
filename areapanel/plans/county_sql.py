"""Reference SQL for the county study and the map layers, for DuckDB.

Each constant states, as plain SQL over views named after the raw tables,
what a county or layer job returns. Only the tests run it.
"""

from __future__ import annotations

from areapanel.plans.state_sql import (
    changes_sql as state_changes_sql,
    decimal_sql,
    levels_sql as state_levels_sql,
    whole_sql,
)

_YEARS = "(2007), (2008), (2009), (2010), (2011)"


def _unemployment_panel_sql(first: int = 2007, last: int = 2011) -> str:
    years = ", ".join(f"({y})" for y in range(first, last + 1))
    pick = " ".join(f"WHEN {y} THEN u.annual_{y}" for y in range(first, last + 1))
    return f"""
SELECT u.county AS area, u.state_abbr, CAST(y.period AS INTEGER) AS period,
       {decimal_sql(f'CASE y.period {pick} END')} AS covariate_percent
FROM county_unemployment u CROSS JOIN (VALUES {years}) y(period)"""

EXTRACT_SELECT = f"""
    SELECT CASE WHEN strpos(county, ',') > 0 THEN substr(county, 1, strpos(county, ',') - 1)
                ELSE county END AS area,
           CASE WHEN strpos(county, ',') > 0 THEN trim(substr(county, strpos(county, ',') + 1)) END
             AS state_abbr,
           CASE WHEN length(county_code) >= 11 THEN county_code ELSE lpad(county_code, 11, '0') END
             AS area_code,
           state_code, year AS period, injury_intent AS intent,
           {whole_sql('deaths')} AS events, {whole_sql('population')} AS population,
           {decimal_sql('crude_rate')} AS crude_rate, received_at, source_file"""

COUNTY_EXTRACT_ROWS_SQL = f"""
{EXTRACT_SELECT}
    FROM (SELECT DISTINCT * FROM county_deaths WHERE injury_intent IS NOT NULL AND year IS NOT NULL) d"""

COUNTY_CURRENT_COUNTS_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM ({COUNTY_EXTRACT_ROWS_SQL}) e),
     l AS (SELECT area_code, period, intent, max(received_at) AS latest FROM x GROUP BY ALL)
SELECT x.* FROM x JOIN l
  ON x.area_code IS NOT DISTINCT FROM l.area_code AND x.period IS NOT DISTINCT FROM l.period
 AND x.intent IS NOT DISTINCT FROM l.intent AND x.received_at = l.latest"""

COUNTY_UNEMPLOYMENT_PANEL_SQL = f"""
SELECT u.county AS area, u.state_abbr, CAST(y.period AS INTEGER) AS period,
       {decimal_sql('CASE y.period WHEN 2007 THEN u.annual_2007 WHEN 2008 THEN u.annual_2008 WHEN 2009 THEN u.annual_2009 WHEN 2010 THEN u.annual_2010 WHEN 2011 THEN u.annual_2011 END')}
         AS covariate_percent
FROM county_unemployment u CROSS JOIN (VALUES {_YEARS}) y(period)"""


def county_levels_sql(intent: str | None = "Suicide", pooled: bool = False, first: int = 2007,
                      last: int = 2011) -> str:
    intent_filter = f"AND c.intent = '{intent}'" if intent is not None else ""
    part = ("intent, " if intent is None else "") + ("" if pooled else "state_abbr, ") + "period"
    return f"""
    SELECT intent, area, area_code, state_abbr, period, population, events, rate_percent,
           covariate_percent,
           CAST(ntile(3) OVER (PARTITION BY {part} ORDER BY covariate_percent ASC NULLS FIRST,
                area_code ASC NULLS FIRST) AS VARCHAR) || '.' ||
           CAST(ntile(3) OVER (PARTITION BY {part} ORDER BY rate_percent ASC NULLS FIRST,
                area_code ASC NULLS FIRST) AS VARCHAR) AS bimode
    FROM (
      SELECT c.intent, c.area, c.area_code, c.state_abbr, c.period, c.population, c.events,
             100 * (CAST(c.events AS DOUBLE) / NULLIF(CAST(c.population AS DOUBLE), 0)) AS rate_percent,
             u.covariate_percent
      FROM ({COUNTY_CURRENT_COUNTS_SQL}) c
      JOIN ({_unemployment_panel_sql(first, last)}) u
        ON c.area = u.area AND c.state_abbr = u.state_abbr AND c.period = u.period
      WHERE c.period BETWEEN {first} AND {last} {intent_filter}
    ) j"""


_LEVEL_COLS = ("area, area_code, state_abbr, period, population, events, rate_percent, "
               "covariate_percent, bimode")

COUNTY_LEVELS_SQL = f"SELECT {_LEVEL_COLS} FROM ({county_levels_sql()}) t"
COUNTY_LEVELS_POOLED_SQL = f"SELECT {_LEVEL_COLS} FROM ({county_levels_sql(pooled=True)}) t"
COUNTY_INTENT_LEVELS_SQL = f"SELECT intent, {_LEVEL_COLS} FROM ({county_levels_sql(intent=None)}) t"


def county_changes_sql(gap: int = 1, first: int | None = None, by_pair: bool = True,
                       levels: str | None = None) -> str:
    levels = levels or COUNTY_LEVELS_SQL
    first_filter = f"AND a.period = {first}" if first is not None else ""
    part = "state_abbr, period_from" if by_pair else "state_abbr"
    return f"""
    SELECT area, state_abbr, area_code, period_from, period_to, events_from, events_to,
           rate_percent_diff, covariate_percent_diff,
           CAST(ntile(3) OVER (PARTITION BY {part} ORDER BY covariate_percent_diff ASC NULLS FIRST,
                area_code ASC NULLS FIRST) AS VARCHAR) || '.' ||
           CAST(ntile(3) OVER (PARTITION BY {part} ORDER BY rate_percent_diff ASC NULLS FIRST,
                area_code ASC NULLS FIRST) AS VARCHAR) AS bimode
    FROM (
      SELECT a.area, a.state_abbr, a.area_code, a.period AS period_from, b.period AS period_to,
             a.events AS events_from, b.events AS events_to,
             b.rate_percent - a.rate_percent AS rate_percent_diff,
             b.covariate_percent - a.covariate_percent AS covariate_percent_diff
      FROM ({levels}) a JOIN ({levels}) b
        ON a.area_code = b.area_code AND b.period = a.period + {gap} {first_filter}
    ) d"""


COUNTY_CHANGES_SQL = county_changes_sql()
COUNTY_LEVELS_FULL_SPAN_SQL = f"SELECT {_LEVEL_COLS} FROM ({county_levels_sql(first=2005, last=2019)}) t"
COUNTY_CHANGES_FULL_SPAN_SQL = county_changes_sql(levels=COUNTY_LEVELS_FULL_SPAN_SQL)
COUNTY_WINDOW_CHANGE_SQL = county_changes_sql(gap=4, first=2007, by_pair=False)

COUNTY_LEVELS_YEAR_COLUMNS_SQL = f"""
SELECT area AS county, area_code AS geoid20, period AS year, 'Suicide' AS injury_intent,
       events AS suicides_07, population AS population_07,
       covariate_percent AS unemployment_percent_07, rate_percent AS suicide_percent_07, bimode
FROM ({COUNTY_LEVELS_SQL}) t WHERE period = 2007"""

BOUNDARY_COLS = ("b.ogc_fid, b.geometry, b.statefp20, b.countyfp20, b.countyns20, b.geoid20, b.name20, "
                 "b.namelsad20, b.lsad20, b.classfp20, b.mtfcc20, b.csafp20, b.cbsafp20, b.metdivfp20, "
                 "b.funcstat20, b.aland20, b.awater20, b.intptlat20, b.intptlon20")


def _yy(c: str) -> str:
    return f"lpad(CAST({c} % 100 AS VARCHAR), 2, '0')"


STATE_LEVEL_GEO_LAYERS_SQL = f"""
SELECT 'state_suicide_unemployment_geo_' || {_yy('l.period')} AS layer, b.ogc_fid, b.geometry, b.fid,
       l.area, l.area_code, l.period, l.population, l.events, l.rate_percent, l.covariate_percent,
       l.ratio_percent, l.bimode
FROM ({state_levels_sql()}) l JOIN state_boundaries b ON l.area = b.state_name"""

STATE_CHANGE_GEO_LAYERS_SQL = f"""
SELECT 'state_suicide_unemployment_diff_geo_' || {_yy('c.period_from')} || '_' || {_yy('c.period_to')}
         AS layer, b.ogc_fid, b.geometry, b.fid,
       c.area, c.area_code, c.period_from, c.period_to, c.population_from, c.population_to,
       c.events_from, c.events_to, c.rate_percent_diff, c.covariate_percent_diff, c.bimode
FROM ({state_changes_sql()}) c JOIN state_boundaries b ON c.area = b.state_name"""

COUNTY_LEVEL_GEO_LAYERS_SQL = f"""
SELECT {BOUNDARY_COLS}, 'county_suicide_unemployment_geo_' || {_yy('l.period')} AS layer,
       l.area, l.period, l.population, l.events, l.rate_percent, l.covariate_percent, l.bimode
FROM ({COUNTY_LEVELS_SQL}) l JOIN county_boundaries b ON l.area_code = b.geoid20"""

COUNTY_CHANGE_GEO_LAYERS_SQL = f"""
SELECT {BOUNDARY_COLS},
       'county_suicide_unemployment_diff_geo_' || {_yy('c.period_from')} || '_' || {_yy('c.period_to')}
         AS layer,
       c.area, c.period_from, c.period_to, c.events_from, c.events_to, c.rate_percent_diff,
       c.covariate_percent_diff, c.bimode
FROM ({COUNTY_CHANGES_SQL}) c JOIN county_boundaries b ON c.area_code = b.geoid20"""


def _catalog_sql(table: str, prefix: str) -> str:
    names = [f"{prefix}_geo_{y % 100:02d}" for y in range(2007, 2012)] + [
        f"{prefix}_diff_geo_{y % 100:02d}_{(y + 1) % 100:02d}" for y in range(2007, 2011)
    ]
    values = ", ".join(f"('{n}', 'GEOMETRY', 6, 2, 4326, 'WKB')" for n in names)
    return f"""
    SELECT f_table_name, f_geometry_column, geometry_type, coord_dimension, srid, geometry_format
    FROM geometry_columns WHERE f_table_name IS DISTINCT FROM '{table}'
    UNION ALL
    SELECT n, g, CAST(t AS INTEGER), CAST(d AS INTEGER), CAST(s AS INTEGER), f
    FROM (VALUES {values}) v(n, g, t, d, s, f)"""


STATE_LAYER_CATALOG_SQL = _catalog_sql("state_boundaries", "state_suicide_unemployment")
COUNTY_LAYER_CATALOG_SQL = _catalog_sql("county_boundaries", "county_suicide_unemployment")
GEO_LAYER_SELECTION_SQL = f"""
SELECT * FROM ({STATE_LAYER_CATALOG_SQL} UNION ALL {COUNTY_LAYER_CATALOG_SQL}) c
WHERE regexp_matches(f_table_name, '\\w+_geo_\\d+')"""

COUNTY_BOUNDARY_SCAN_SQL = """
SELECT b.ogc_fid, b.geoid20, b.namelsad20, b.geometry, g.geometry_type, g.srid, g.geometry_format
FROM county_boundaries b LEFT JOIN geometry_columns g ON g.f_table_name = 'county_boundaries'"""

_COLORS = ("CASE bimode WHEN '1.1' THEN '#fffdf0' WHEN '1.2' THEN '#e6f1e0' WHEN '1.3' THEN '#d4e5f7' "
           "WHEN '2.1' THEN '#fdf3ab' WHEN '2.2' THEN '#bfdebe' WHEN '2.3' THEN '#a1c7eb' "
           "WHEN '3.1' THEN '#e6d201' WHEN '3.2' THEN '#7ec6b0' WHEN '3.3' THEN '#007fc4' END")

STYLED_LAYERS_SQL = f"""
SELECT layer, area, geometry, bimode, {_COLORS} AS fill_color, bimode AS legend, 4326 AS srid
FROM (
  SELECT layer, area, geometry, bimode FROM ({STATE_LEVEL_GEO_LAYERS_SQL}) a
  UNION ALL SELECT layer, area, geometry, bimode FROM ({STATE_CHANGE_GEO_LAYERS_SQL}) b
  UNION ALL SELECT layer, area, geometry, bimode FROM ({COUNTY_LEVEL_GEO_LAYERS_SQL}) c
  UNION ALL SELECT layer, area, geometry, bimode FROM ({COUNTY_CHANGE_GEO_LAYERS_SQL}) d
) u WHERE regexp_matches(layer, '\\w+_geo_\\d+')"""

LAYER_CLASS_COUNTS_SQL = f"""
SELECT layer, bimode, {_COLORS} AS fill_color, count(*) AS areas
FROM ({STYLED_LAYERS_SQL}) s GROUP BY layer, bimode"""

COUNTY_COUNTS_AS_OF_SQL = f"""
WITH x AS (SELECT DISTINCT * FROM ({COUNTY_EXTRACT_ROWS_SQL}) e),
     d AS (SELECT make_date(y::INTEGER, 1, 1) AS as_of FROM range(2007, 2024) r(y)),
     l AS (SELECT as_of, area_code, period, intent, max(received_at) AS latest
           FROM x JOIN d ON received_at < as_of GROUP BY ALL)
SELECT l.as_of, x.* FROM x JOIN l
  ON x.area_code IS NOT DISTINCT FROM l.area_code AND x.period IS NOT DISTINCT FROM l.period
 AND x.intent IS NOT DISTINCT FROM l.intent AND x.received_at = l.latest"""
