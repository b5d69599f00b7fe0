"""Reference SQL for the data-quality and trend reports, for DuckDB.

Plain SQL over views named after the raw tables; only the tests run it.
"""

from __future__ import annotations

from areapanel.plans.county_sql import (
    COUNTY_CURRENT_COUNTS_SQL,
    COUNTY_EXTRACT_ROWS_SQL,
    COUNTY_LEVELS_SQL,
    EXTRACT_SELECT,
)
from areapanel.plans.state_sql import (
    STATE_POPULATION_PANEL_SQL,
    STATE_SUICIDE_PANEL_SQL,
    STATE_UNEMPLOYMENT_PANEL_SQL,
    levels_sql,
    suicide_rates_sql,
    title_sql,
    whole_sql,
)

_DATA = "injury_intent IS NOT NULL AND year IS NOT NULL"
_PAD = "CASE WHEN length(county_code) >= 11 THEN county_code ELSE lpad(county_code, 11, '0') END"
_STATE_LEVELS = f"SELECT * FROM ({levels_sql()}) l"

COUNTY_EXTRACT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT source_file, received_at, county_code, year, injury_intent, deaths, population,
         CASE WHEN county IS NULL AND year IS NULL THEN 'footer'
              WHEN injury_intent IS NULL AND notes = 'Total' THEN 'subtotal'
              WHEN injury_intent IS NULL OR year IS NULL THEN 'incomplete'
              WHEN deaths = 'Suppressed' THEN 'suppressed'
              WHEN {whole_sql('deaths')} IS NULL OR {whole_sql('population')} IS NULL THEN 'not_numeric'
         END AS reason
  FROM county_deaths) r
WHERE reason IS NOT NULL"""

COUNTY_CODE_REPAIR_SQL = f"""
SELECT c.raw_code, c.padded_code, c.data_rows,
       EXISTS (SELECT 1 FROM county_boundaries b WHERE b.geoid20 = c.padded_code) AS has_boundary
FROM (
  SELECT county_code AS raw_code,
         CASE WHEN regexp_full_match(county_code, '[0-9]+') AND length(county_code) <= 11
              THEN lpad(county_code, 11, '0') END AS padded_code,
         count(*) AS data_rows
  FROM county_deaths
  WHERE {_DATA} AND county_code IS NOT NULL AND NOT regexp_full_match(county_code, '[0-9]{{11}}')
  GROUP BY county_code
) c"""

EXTRACT_LOAD_AUDIT_SQL = f"""
SELECT a.source_file, a.first_received_at, a.last_received_at, a.rows, a.data_rows, a.subtotal_rows,
       a.footer_rows, a.rows - d.distinct_rows AS repeated_rows, a.suppressed_rows
FROM (
  SELECT source_file, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         count(*) AS rows,
         count(*) FILTER (WHERE {_DATA}) AS data_rows,
         count(*) FILTER (WHERE injury_intent IS NULL AND notes = 'Total') AS subtotal_rows,
         count(*) FILTER (WHERE county IS NULL AND year IS NULL) AS footer_rows,
         count(*) FILTER (WHERE {_DATA} AND deaths = 'Suppressed') AS suppressed_rows
  FROM county_deaths GROUP BY source_file
) a JOIN (
  SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM county_deaths) x
  GROUP BY source_file
) d ON a.source_file IS NOT DISTINCT FROM d.source_file"""

LATE_ARRIVALS_SQL = f"""
SELECT source_file, county_code, year, injury_intent, deaths, received_at,
       CAST(floor(epoch(received_at - make_timestamp(year + 1, 1, 1, 0, 0, 0)) / 86400) AS INTEGER)
         AS days_late
FROM county_deaths
WHERE {_DATA} AND received_at >= make_timestamp(year + 2, 1, 1, 0, 0, 0)"""

REVISION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({COUNTY_EXTRACT_ROWS_SQL}) e),
k AS (
  SELECT area_code, period, intent, count(*) AS versions, min(received_at) AS first_received_at,
         max(received_at) AS last_received_at
  FROM v GROUP BY ALL HAVING count(*) >= 2
)
SELECT k.area_code, k.period, k.intent, k.versions, k.first_received_at, k.last_received_at,
       (SELECT min(v.events) FROM v WHERE v.area_code IS NOT DISTINCT FROM k.area_code
          AND v.period IS NOT DISTINCT FROM k.period AND v.intent IS NOT DISTINCT FROM k.intent
          AND v.received_at = k.first_received_at) AS first_events,
       (SELECT min(v.events) FROM v WHERE v.area_code IS NOT DISTINCT FROM k.area_code
          AND v.period IS NOT DISTINCT FROM k.period AND v.intent IS NOT DISTINCT FROM k.intent
          AND v.received_at = k.last_received_at) AS current_events
FROM k"""

SUPPRESSION_SHARE_SQL = f"""
WITH x AS (
  SELECT DISTINCT * FROM (
    {EXTRACT_SELECT}, deaths AS raw_deaths
    FROM (SELECT DISTINCT * FROM county_deaths
          WHERE {_DATA} AND injury_intent = 'Suicide' AND year BETWEEN 2007 AND 2011) d
  ) e
),
c AS (
  SELECT x.* FROM x JOIN (SELECT area_code, period, intent, max(received_at) AS latest FROM x GROUP BY ALL) l
    ON x.area_code IS NOT DISTINCT FROM l.area_code AND x.period = l.period AND x.intent = l.intent
   AND x.received_at = l.latest
)
SELECT state_abbr, period, count(*) AS cells,
       count(*) FILTER (WHERE raw_deaths = 'Suppressed') AS suppressed,
       count(*) FILTER (WHERE events IS NULL AND raw_deaths IS DISTINCT FROM 'Suppressed') AS unknown,
       100.0 * count(*) FILTER (WHERE raw_deaths = 'Suppressed') / count(*) AS share_percent
FROM c GROUP BY state_abbr, period"""

APPROX_REPORTING_COUNTIES_SQL = f"""
SELECT state_code, year, count(DISTINCT {_PAD}) AS counties
FROM county_deaths WHERE {_DATA} GROUP BY state_code, year"""

STATE_NAME_MAP_SQL = f"""
SELECT raw_name, {title_sql('raw_name')} AS name, count(*) AS rows
FROM (SELECT state AS raw_name FROM cause_deaths UNION ALL SELECT state FROM state_unemployment) s
GROUP BY raw_name"""

UNMATCHED_STATE_NAMES_SQL = f"""
WITH d AS (SELECT DISTINCT area FROM ({STATE_SUICIDE_PANEL_SQL}) t),
     p AS (SELECT DISTINCT area FROM ({STATE_POPULATION_PANEL_SQL}) t),
     u AS (SELECT DISTINCT area FROM ({STATE_UNEMPLOYMENT_PANEL_SQL}) t),
     b AS (SELECT DISTINCT state_name AS area FROM state_boundaries),
     a AS (SELECT area FROM d UNION SELECT area FROM p UNION SELECT area FROM u UNION SELECT area FROM b)
SELECT a.area,
       a.area IN (SELECT area FROM d) AS in_deaths,
       a.area IN (SELECT area FROM p) AS in_population,
       a.area IN (SELECT area FROM u) AS in_unemployment,
       a.area IN (SELECT area FROM b) AS in_boundaries
FROM a
WHERE NOT (a.area IN (SELECT area FROM d) AND a.area IN (SELECT area FROM p)
           AND a.area IN (SELECT area FROM u) AND a.area IN (SELECT area FROM b))"""

UNMATCHED_COUNTIES_SQL = f"""
WITH k AS (
  SELECT DISTINCT area_code, area, state_abbr FROM ({COUNTY_CURRENT_COUNTS_SQL}) c
  WHERE intent = 'Suicide' AND period BETWEEN 2007 AND 2011
)
SELECT * FROM (
  SELECT area_code, area, state_abbr,
         EXISTS (SELECT 1 FROM county_unemployment u WHERE u.county = k.area AND u.state_abbr = k.state_abbr)
           AS has_unemployment,
         EXISTS (SELECT 1 FROM county_boundaries b WHERE b.geoid20 = k.area_code) AS has_boundary
  FROM k
) t WHERE NOT (has_unemployment AND has_boundary)"""

DUPLICATE_PANEL_KEYS_SQL = f"""
SELECT source, area, period, count(*) AS rows FROM (
  SELECT 'deaths' AS source, area, period FROM ({STATE_SUICIDE_PANEL_SQL}) a
  UNION ALL SELECT 'population', area, period FROM ({STATE_POPULATION_PANEL_SQL}) b
  UNION ALL SELECT 'unemployment', area, period FROM ({STATE_UNEMPLOYMENT_PANEL_SQL}) c
) t GROUP BY source, area, period HAVING count(*) > 1"""

PANEL_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT area AS area_key, period FROM ({_STATE_LEVELS}) t),
     c AS (SELECT DISTINCT area_code AS area_key, period FROM ({COUNTY_LEVELS_SQL}) t),
     y AS (SELECT * FROM (VALUES (2007), (2008), (2009), (2010), (2011)) v(period))
SELECT 'state' AS geography, a.area_key, CAST(y.period AS INTEGER) AS period
FROM (SELECT DISTINCT area_key FROM s) a, y
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.area_key IS NOT DISTINCT FROM a.area_key AND s.period = y.period)
UNION ALL
SELECT 'county', a.area_key, CAST(y.period AS INTEGER)
FROM (SELECT DISTINCT area_key FROM c) a, y
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.area_key IS NOT DISTINCT FROM a.area_key AND c.period = y.period)"""

_CURRENT_WITH_STATE = f"""
WITH x AS (
  SELECT DISTINCT * FROM (
    {EXTRACT_SELECT}, state AS raw_state
    FROM (SELECT DISTINCT * FROM county_deaths WHERE {_DATA}) d
  ) e
)
SELECT x.* FROM x JOIN (SELECT area_code, period, intent, max(received_at) AS latest FROM x GROUP BY ALL) l
  ON x.area_code IS NOT DISTINCT FROM l.area_code AND x.period IS NOT DISTINCT FROM l.period
 AND x.intent IS NOT DISTINCT FROM l.intent AND x.received_at = l.latest"""

STATE_COUNTY_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT {title_sql('raw_state')} AS area, period, coalesce(sum(events), 0) AS county_events,
         count(*) FILTER (WHERE events IS NULL) AS suppressed_cells
  FROM ({_CURRENT_WITH_STATE}) cc
  WHERE intent = 'Suicide' AND period BETWEEN 2007 AND 2011
  GROUP BY ALL
),
s AS (SELECT area, period, sum(events) AS state_events FROM ({STATE_SUICIDE_PANEL_SQL}) t GROUP BY ALL)
SELECT coalesce(s.area, c.area) AS area, coalesce(s.period, c.period) AS period,
       CAST(s.state_events AS BIGINT) AS state_events, CAST(c.county_events AS BIGINT) AS county_events,
       c.suppressed_cells, CAST(s.state_events - c.county_events AS BIGINT) AS gap
FROM s FULL OUTER JOIN c ON s.area = c.area AND s.period = c.period"""

CLASS_TRANSITIONS_SQL = f"""
SELECT a.period AS period_from, b.period AS period_to, a.bimode AS bimode_from, b.bimode AS bimode_to,
       count(*) AS areas
FROM ({_STATE_LEVELS}) a JOIN ({_STATE_LEVELS}) b ON a.area = b.area AND b.period = a.period + 1
GROUP BY ALL"""

COUNTY_CLASS_TRANSITIONS_SQL = f"""
SELECT a.state_abbr, a.period AS period_from, b.period AS period_to, a.bimode AS bimode_from,
       b.bimode AS bimode_to, count(*) AS counties
FROM ({COUNTY_LEVELS_SQL}) a JOIN ({COUNTY_LEVELS_SQL}) b
  ON a.area_code = b.area_code AND b.period = a.period + 1
GROUP BY ALL"""

PERSISTENT_HIGH_COUNTIES_SQL = f"""
WITH l AS ({COUNTY_LEVELS_SQL}),
g AS (
  SELECT area_code, count(DISTINCT period) AS years, bool_and(coalesce(bimode = '3.3', false)) AS always,
         avg(rate_percent) AS mean_rate_percent, max(period) AS last_period
  FROM l GROUP BY area_code
)
SELECT g.area_code,
       (SELECT min(area) FROM l WHERE l.area_code IS NOT DISTINCT FROM g.area_code
          AND l.period = g.last_period) AS area,
       (SELECT min(state_abbr) FROM l WHERE l.area_code IS NOT DISTINCT FROM g.area_code
          AND l.period = g.last_period
          AND l.area = (SELECT min(area) FROM l l2 WHERE l2.area_code IS NOT DISTINCT FROM g.area_code
                          AND l2.period = g.last_period)) AS state_abbr,
       CAST(g.years AS INTEGER) AS years, g.mean_rate_percent
FROM g WHERE g.years = 5 AND g.always"""

STATE_UNEMPLOYMENT_TERCILES_SQL = f"""
SELECT area, period, covariate_percent,
       CAST(ntile(3) OVER (PARTITION BY period ORDER BY covariate_percent ASC NULLS FIRST,
                           area ASC NULLS FIRST) AS INTEGER) AS tile
FROM ({STATE_UNEMPLOYMENT_PANEL_SQL}) u"""

COUNTY_RATE_TERCILES_SQL = f"""
SELECT area, area_code, state_abbr, period, rate_percent,
       CAST(ntile(3) OVER (PARTITION BY state_abbr, period ORDER BY rate_percent ASC NULLS FIRST,
                           area_code ASC NULLS FIRST) AS INTEGER) AS tile
FROM (
  SELECT *, 100 * (CAST(events AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) AS rate_percent
  FROM ({COUNTY_CURRENT_COUNTS_SQL}) c WHERE intent = 'Suicide' AND period BETWEEN 2007 AND 2011
) r"""

COUNTY_VS_STATE_RATES_SQL = f"""
SELECT c.area, c.area_code, c.period, c.county_rate_percent, s.rate_percent AS state_rate_percent,
       100 * (c.county_rate_percent / NULLIF(s.rate_percent, 0)) AS relative_percent
FROM (
  SELECT area, area_code, period, {title_sql('raw_state')} AS state_name,
         100 * (CAST(events AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) AS county_rate_percent
  FROM ({_CURRENT_WITH_STATE}) cc WHERE intent = 'Suicide' AND period BETWEEN 2007 AND 2011
) c JOIN ({suicide_rates_sql()}) s ON c.state_name = s.area AND c.period = s.period"""


def _population_history_sql() -> str:
    years = list(range(2000, 2020))
    parts = []
    for y in years:
        cur = whole_sql(f"pop_{y}")
        if y == years[0]:
            growth = "CAST(NULL AS DOUBLE)"
        else:
            prev = whole_sql(f"pop_{y - 1}")
            growth = f"100 * (CAST({cur} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0) - 1)"
        parts.append(
            f"SELECT state_name AS area, CAST(state_fips // 1000 AS BIGINT) AS area_code, "
            f"CAST({y} AS INTEGER) AS period, {cur} AS population, {growth} AS growth_percent "
            "FROM state_population"
        )
    return "\nUNION ALL\n".join(parts)


POPULATION_HISTORY_SQL = _population_history_sql()

STATE_RATE_TREND_SQL = f"""
SELECT area, count(rate_percent) AS years,
       regr_slope(rate_percent, CAST(period AS DOUBLE)) AS slope_percent_per_year,
       avg(rate_percent) AS mean_rate_percent
FROM ({_STATE_LEVELS}) l GROUP BY area"""

COUNTY_RATE_TREND_SQL = f"""
SELECT area, area_code, state_abbr, years, slope_percent_per_year, mean_rate_percent,
       CAST(ntile(3) OVER (PARTITION BY state_abbr ORDER BY slope_percent_per_year ASC NULLS FIRST,
                           area_code ASC NULLS FIRST) AS INTEGER) AS tile
FROM (
  SELECT area_code, nullif(latest.area, '') AS area, nullif(latest.state_abbr, '') AS state_abbr, years,
         CASE WHEN isnan(slope_percent_per_year) THEN NULL ELSE slope_percent_per_year END AS slope_percent_per_year,
         mean_rate_percent
  FROM (
    SELECT area_code,
           max({{'period': period, 'area': coalesce(area, ''), 'state_abbr': coalesce(state_abbr, '')}}) AS latest,
           count(rate_percent) AS years,
           regr_slope(rate_percent, CAST(period AS DOUBLE)) AS slope_percent_per_year,
           avg(rate_percent) AS mean_rate_percent
    FROM (
      SELECT *, 100 * (CAST(events AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) AS rate_percent
      FROM ({COUNTY_CURRENT_COUNTS_SQL}) c WHERE intent = 'Suicide' AND period BETWEEN 2007 AND 2011
    ) r GROUP BY area_code
  ) g
) t"""

STATE_INTENT_MIX_SQL = f"""
SELECT state_code, period, intent, counties, reported_counties, events,
       100 * (CAST(events AS DOUBLE) / NULLIF(CAST(sum(events) OVER (PARTITION BY state_code, period) AS DOUBLE), 0))
         AS share_percent
FROM (
  SELECT state_code, period, intent, count(*) AS counties, count(events) AS reported_counties,
         CAST(sum(events) AS BIGINT) AS events
  FROM ({COUNTY_CURRENT_COUNTS_SQL}) c GROUP BY state_code, period, intent
) g"""

EXTRACT_SUBTOTAL_CHECK_SQL = f"""
WITH r AS (SELECT source_file, CASE WHEN length(county_code) >= 11 THEN county_code ELSE lpad(county_code, 11, '0') END AS area_code,
                  year AS period, injury_intent, notes, deaths, {whole_sql('deaths')} AS n
           FROM county_deaths WHERE county_code IS NOT NULL AND year IS NOT NULL),
     i AS (SELECT source_file, area_code, period, injury_intent,
                  min(CASE WHEN deaths = 'Suppressed' THEN 1 ELSE coalesce(n, 0) END) AS lo,
                  max(CASE WHEN deaths = 'Suppressed' THEN 9 ELSE coalesce(n, 1e18::BIGINT) END) AS hi
           FROM r WHERE injury_intent IS NOT NULL GROUP BY ALL),
     g AS (SELECT source_file, area_code, period, sum(lo) AS lo, CASE WHEN max(hi) < 1e18 THEN sum(hi) END AS hi, true AS found
           FROM i GROUP BY ALL),
     s AS (SELECT DISTINCT source_file, area_code, period, n AS subtotal FROM r
           WHERE injury_intent IS NULL AND notes = 'Total' AND n IS NOT NULL),
     c AS (SELECT s.*, coalesce(lo, 0)::BIGINT AS lowest, CASE WHEN found THEN hi ELSE 0 END::BIGINT AS highest
           FROM s LEFT JOIN g ON s.source_file IS NOT DISTINCT FROM g.source_file AND s.area_code = g.area_code AND s.period = g.period)
SELECT *, CASE WHEN subtotal > highest THEN 'missing' ELSE 'excess' END AS problem
FROM c WHERE subtotal > highest OR subtotal < lowest"""
