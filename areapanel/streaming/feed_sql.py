"""Reference SQL for the streamed county tables, for DuckDB.

Once every extract is consumed, the streamed tables equal their batch
counterparts.
"""

from areapanel.plans.county_sql import COUNTY_CURRENT_COUNTS_SQL, COUNTY_LEVELS_SQL

COUNTY_FEED_CURRENT_STREAM_SQL = COUNTY_CURRENT_COUNTS_SQL
COUNTY_LEVELS_INCREMENTAL_SQL = COUNTY_LEVELS_SQL
