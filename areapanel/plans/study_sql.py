"""Reference SQL for the stored outputs of a full study run, for DuckDB."""

from __future__ import annotations

from areapanel.plans.county_sql import (
    COUNTY_CHANGE_GEO_LAYERS_SQL,
    COUNTY_LEVEL_GEO_LAYERS_SQL,
    STATE_CHANGE_GEO_LAYERS_SQL,
    STATE_LEVEL_GEO_LAYERS_SQL,
)
from areapanel.plans.state_sql import STATE_LEVELS_SQL


def _expected_layers() -> str:
    rows = []
    for geography in ("state", "county"):
        prefix = f"{geography}_suicide_unemployment"
        for y in range(2007, 2012):
            rows.append(f"('{prefix}_geo_{y % 100:02d}', '{geography}', 'level', {y}, {y})")
        for y in range(2007, 2011):
            rows.append(f"('{prefix}_diff_geo_{y % 100:02d}_{(y + 1) % 100:02d}', '{geography}', 'change', "
                        f"{y}, {y + 1})")
    return ", ".join(rows)


# Rows written to each of the 18 layers of the default window.
FULL_STUDY_SQL = f"""
SELECT e.layer, e.geography, e.kind, CAST(e.period_from AS INTEGER) AS period_from,
       CAST(e.period_to AS INTEGER) AS period_to, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (VALUES {_expected_layers()}) e(layer, geography, kind, period_from, period_to)
LEFT JOIN (
  SELECT layer, count(*) AS rows FROM (
    SELECT layer FROM ({STATE_LEVEL_GEO_LAYERS_SQL}) a
    UNION ALL SELECT layer FROM ({STATE_CHANGE_GEO_LAYERS_SQL}) b
    UNION ALL SELECT layer FROM ({COUNTY_LEVEL_GEO_LAYERS_SQL}) c
    UNION ALL SELECT layer FROM ({COUNTY_CHANGE_GEO_LAYERS_SQL}) d
  ) u GROUP BY layer
) c ON c.layer = e.layer"""

# After a rerun from unchanged inputs the stored levels equal the state levels.
STUDY_PERIOD_RERUN_SQL = STATE_LEVELS_SQL

# Layers read back from storage equal the layers written.
LAYER_EXPORT_ROUNDTRIP_SQL = STATE_LEVEL_GEO_LAYERS_SQL
