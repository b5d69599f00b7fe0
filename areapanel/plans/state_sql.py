"""Reference SQL for the state study, for DuckDB over the raw tables.

Each constant states, as one plain SQL query over views named after the raw
tables, what a state job returns. The tests run both and compare the
results; the Spark jobs never run this SQL.
"""

from __future__ import annotations


def title_sql(c: str) -> str:
    """Title case of each run of letters, as an SQL expression."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({c}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda x: CASE WHEN regexp_matches(x, '^\\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )


def decimal_sql(c: str) -> str:
    """A trimmed cell as DOUBLE when it is a plain decimal number, else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def whole_sql(c: str) -> str:
    """A trimmed cell as BIGINT when it is a whole number ('12.0' allowed), else NULL."""
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_replace(trim({c}), '\\.0+$', '') AS BIGINT) END"
    )


def _years(first: int, last: int) -> str:
    return ", ".join(f"({y})" for y in range(first, last + 1))


def _pick(prefix: str, first: int, last: int) -> str:
    whens = " ".join(f"WHEN {y} THEN {prefix}{y}" for y in range(first, last + 1))
    return f"CASE y.period {whens} END"


def unemployment_panel_sql(first: int = 2007, last: int = 2011) -> str:
    return f"""
    SELECT {title_sql('u.state')} AS area, CAST(y.period AS INTEGER) AS period,
           {decimal_sql(_pick('u.annual_', first, last))} AS covariate_percent
    FROM state_unemployment u CROSS JOIN (VALUES {_years(first, last)}) y(period)"""


def population_panel_sql(first: int = 2007, last: int = 2011) -> str:
    return f"""
    SELECT p.state_name AS area, CAST(p.state_fips // 1000 AS BIGINT) AS area_code,
           CAST(y.period AS INTEGER) AS period,
           {whole_sql(_pick('p.pop_', first, last))} AS population
    FROM state_population p CROSS JOIN (VALUES {_years(first, last)}) y(period)"""


def event_panel_sql(first: int = 2007, last: int = 2011, cause: str | None = "Suicide") -> str:
    cause_filter = f"AND cause_name = '{cause}'" if cause is not None else ""
    return f"""
    SELECT cause_name AS cause, {title_sql('state')} AS area, year AS period,
           {whole_sql("replace(deaths, ',', '')")} AS events
    FROM (SELECT DISTINCT * FROM cause_deaths WHERE year BETWEEN {first} AND {last} {cause_filter}) d
    WHERE {whole_sql("replace(deaths, ',', '')")} IS NOT NULL"""


def suicide_rates_sql(first: int = 2007, last: int = 2011, cause: str | None = "Suicide") -> str:
    return f"""
    SELECT e.cause, e.area, p.area_code, e.period, p.population, e.events,
           100 * (CAST(e.events AS DOUBLE) / NULLIF(CAST(p.population AS DOUBLE), 0)) AS rate_percent
    FROM ({event_panel_sql(first, last, cause)}) e
    JOIN ({population_panel_sql(first, last)}) p ON e.area = p.area AND e.period = p.period"""


def levels_sql(first: int = 2007, last: int = 2011, k: int = 3, cause: str | None = "Suicide") -> str:
    return f"""
    SELECT cause, area, area_code, period, population, events, rate_percent, covariate_percent,
           ratio_percent,
           CAST(ntile({k}) OVER (PARTITION BY cause, period ORDER BY covariate_percent ASC NULLS FIRST,
                    area ASC NULLS FIRST, rate_percent ASC NULLS FIRST) AS VARCHAR) || '.' ||
           CAST(ntile({k}) OVER (PARTITION BY cause, period ORDER BY rate_percent ASC NULLS FIRST,
                    area ASC NULLS FIRST, covariate_percent ASC NULLS FIRST) AS VARCHAR) AS bimode
    FROM (
      SELECT r.*, u.covariate_percent,
             100 * (r.rate_percent / NULLIF(u.covariate_percent, 0)) AS ratio_percent
      FROM ({suicide_rates_sql(first, last, cause)}) r
      JOIN ({unemployment_panel_sql(first, last)}) u ON r.area = u.area AND r.period = u.period
    ) j"""


def changes_sql(first: int = 2007, last: int = 2011, k: int = 3, gap: int = 1,
                from_period: int | None = None) -> str:
    return f"""
    SELECT area, area_code, period_from, period_to, population_from, population_to, events_from,
           events_to, rate_percent_diff, covariate_percent_diff,
           CAST(ntile({k}) OVER (PARTITION BY period_from ORDER BY covariate_percent_diff ASC NULLS FIRST,
                    area ASC NULLS FIRST, rate_percent_diff ASC NULLS FIRST) AS VARCHAR) || '.' ||
           CAST(ntile({k}) OVER (PARTITION BY period_from ORDER BY rate_percent_diff ASC NULLS FIRST,
                    area ASC NULLS FIRST, covariate_percent_diff ASC NULLS FIRST) AS VARCHAR) AS bimode
    FROM (
      SELECT a.area, a.area_code, a.period AS period_from, b.period AS period_to,
             a.population AS population_from, b.population AS population_to,
             a.events AS events_from, b.events AS events_to,
             b.rate_percent - a.rate_percent AS rate_percent_diff,
             b.covariate_percent - a.covariate_percent AS covariate_percent_diff
      FROM ({levels_sql(first, last, k)}) a JOIN ({levels_sql(first, last, k)}) b
        ON a.area = b.area AND b.period = a.period + {gap}
      {"" if from_period is None else f"WHERE a.period = {from_period}"}
    ) d"""


_LEVEL_COLS = ("area, area_code, period, population, events, rate_percent, covariate_percent, "
               "ratio_percent, bimode")

STATE_UNEMPLOYMENT_PANEL_SQL = unemployment_panel_sql()
STATE_POPULATION_PANEL_SQL = population_panel_sql()
STATE_SUICIDE_PANEL_SQL = f"SELECT area, period, events FROM ({event_panel_sql()}) t"
STATE_SUICIDE_RATES_SQL = (
    f"SELECT area, area_code, period, population, events, rate_percent FROM ({suicide_rates_sql()}) t"
)
STATE_LEVELS_SQL = f"SELECT {_LEVEL_COLS} FROM ({levels_sql()}) t ORDER BY period, area"
STATE_LEVELS_FULL_SPAN_SQL = f"SELECT {_LEVEL_COLS} FROM ({levels_sql(2005, 2019)}) t ORDER BY period, area"
STATE_LEVELS_QUINTILES_SQL = f"SELECT {_LEVEL_COLS} FROM ({levels_sql(k=5)}) t ORDER BY period, area"
STATE_CAUSE_LEVELS_SQL = f"SELECT {_LEVEL_COLS.replace('area,', 'cause, area,', 1)} FROM ({levels_sql(cause=None)}) t"
STATE_CHANGES_SQL = changes_sql()
STATE_CHANGES_FULL_SPAN_SQL = changes_sql(2005, 2019)
STATE_CHANGES_YEAR_COLUMNS_SQL = f"""
SELECT area AS state, area_code AS fips, population_from AS population_07,
       population_to AS population_08, events_from AS suicides_07, events_to AS suicides_08,
       rate_percent_diff AS suicide_percent_diff, covariate_percent_diff AS unemployment_percent_diff,
       bimode
FROM ({changes_sql()}) c WHERE period_from = 2007"""

STATE_WINDOW_CHANGE_SQL = changes_sql(gap=4, from_period=2007)
STATE_RATE_TERCILES_SQL = f"""
SELECT area, area_code, period, rate_percent,
       CAST(ntile(3) OVER (PARTITION BY period ORDER BY rate_percent ASC NULLS FIRST,
                           area ASC NULLS FIRST) AS INTEGER) AS tile
FROM ({STATE_SUICIDE_RATES_SQL}) r"""
