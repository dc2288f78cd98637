"""DuckDB statements of what the streaming jobs hold once the whole input has arrived."""

from tidemark.operators.profile import PROFILE_SQL_BASE

STREAM_NOTICE_DEDUP_SQL = "SELECT DISTINCT notice_id, log_catalog, log_table, proc_group, sent_at FROM load_notices"

STREAM_NOTICE_HOURLY_SQL = """
SELECT date_trunc('hour', sent_at) AS hour, log_catalog, count(DISTINCT notice_id) AS notices,
       count(DISTINCT log_table) AS tables
FROM load_notices GROUP BY ALL
"""

STREAM_LATEST_LOADS_SQL = """
SELECT schema_name, table_name, update_timestamp, rowscount, time_up, maxrecdate FROM (
  SELECT *, row_number() OVER (PARTITION BY schema_name, table_name
      ORDER BY update_timestamp DESC, rowscount DESC NULLS LAST, time_up DESC NULLS LAST, maxrecdate DESC NULLS LAST) AS rn
  FROM load_log WHERE update_timestamp IS NOT NULL
) WHERE rn = 1
"""

STREAM_PROFILE_SQL = PROFILE_SQL_BASE + """
SELECT schema_name, table_name, rowscount, time_up, maxrecdate FROM prof WHERE n IS NOT NULL
"""

# Profile of every table a notice names, as one end-of-load call computes it; the logging
# time of each batch is left out because it is the time the batch ran.
STREAM_ON_LOAD_VALUES_SQL = PROFILE_SQL_BASE + """
, named AS (SELECT DISTINCT log_catalog AS schema_name, log_table AS table_name FROM load_notices)
SELECT n.table_name, p.rowscount, p.time_up, p.maxrecdate, n.schema_name
FROM named n LEFT JOIN prof p ON p.schema_name = n.schema_name AND p.table_name = n.table_name
"""
