"""The freshness report as one SQL statement, for views that outlive the session.

A stored view keeps its text, not a plan: each query of it, from any session that shares the catalog, lists the
files and grades anew, so it shows rows logged after it was published. The rules are those of `operators.rules`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_DAY


def _texts(values) -> str:
    return ", ".join("'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values) or "NULL"


def _day_number(instant: str) -> str:
    return f"CAST(floor(unix_micros({instant}) / {US_PER_DAY}BD) AS INT)"


def _day(instant: str) -> str:
    return f"date_from_unix_date({_day_number(instant)})"


def report_sql(registry: str, log: str, calendar: str, now: str = "current_timestamp()", policy: P.Policy = P.DEFAULT_POLICY) -> str:
    """The report over three queries that give the registry, the load log and the working-day calendar."""
    limits = ", ".join(f"'{code}', {seconds * 1_000_000}L" for code, seconds in policy.age_limit_seconds.items())
    codes = ", ".join(f"'{name}', '{code}'" for name, code in P.WEEKDAY_CODES.items())
    of_row = "coalesce(time_up, timestamp_seconds(0))" if policy.weekly_scope == "table" else "NULL"
    today, loaded, logged = _day(now), _day("time_up"), _day("update_timestamp")
    return f"""
WITH latest AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY schema_name, table_name ORDER BY update_timestamp DESC) AS place
                 FROM ({log}) WHERE update_timestamp IS NOT NULL)
  WHERE place = 1
), loads AS (
  SELECT r.schema_name, r.table_name, incident_id, dataflow_id, dataflow_desc, periodicl, shuptime, data_engineer,
         rowscount, maxrecdate, time_up, update_timestamp, nifi_url,
         unix_micros({now}) - unix_micros(time_up) AS age, {of_row} AS scope
  FROM ({registry}) r LEFT JOIN latest l ON r.schema_name = l.schema_name AND r.table_name = l.table_name
  WHERE deprecated IS NOT TRUE
), working AS (
  SELECT full_date, try_element_at(map({codes}), dow_name) AS code FROM ({calendar}) WHERE dayoff IS FALSE
), stalest AS (
  SELECT periodicl AS code, scope, min(time_up) AS oldest FROM loads WHERE periodicl IN ({_texts(P.WEEKLY_CODES)}) GROUP BY ALL
), deadlines AS (
  SELECT s.code, scope, min(full_date) AS deadline
  FROM stalest s JOIN working w ON w.code = s.code AND unix_date(full_date) * {US_PER_DAY} >= unix_micros(oldest) GROUP BY ALL
), graded AS (
  SELECT loads.*, deadline,
         (SELECT min(full_date) FROM working WHERE full_date >= {today}) AS next_working,
         datediff({today}, (SELECT max(full_date) FROM working WHERE full_date < {today})) AS gap
  FROM loads LEFT JOIN deadlines d ON d.code = periodicl AND d.scope <=> loads.scope
)
SELECT schema_name, table_name, incident_id, dataflow_id, dataflow_desc, periodicl, shuptime, data_engineer,
  rowscount, maxrecdate, time_up, update_timestamp,
  CASE WHEN periodicl = '{P.UNGRADED_CODE}' THEN '{P.UNGRADED}'
       WHEN age < try_element_at(map({limits}), periodicl) THEN '{P.OK}'
       WHEN periodicl = '{P.MONTHLY_CODE}' AND age >= {P.MONTHLY_GRACE_DAYS * US_PER_DAY} AND dataflow_id IN ({_texts(policy.monthly_grace_flows)})
            AND {today} < date_add(trunc(date_add({loaded}, 32), 'MM'), 25) THEN '{P.OK}'
       WHEN age >= {P.WEEKLY_GRACE_DAYS * US_PER_DAY} AND {today} < deadline THEN '{P.OK}'
       WHEN periodicl = '{P.WORKDAY_CODE}' AND {today} <> next_working AND datediff({today}, {loaded}) <= gap THEN '{P.OK}'
       WHEN periodicl = '{P.WORKDAY_CODE}' AND {today} = next_working AND age DIV {US_PER_DAY} < gap THEN '{P.OK}'
       WHEN table_name IN ({_texts(policy.exempt_tables)}) AND pmod({_day_number(now)} + 4, 7) IN ({', '.join(map(str, policy.exempt_weekdays))}) THEN '{P.OK}'
       ELSE '{P.WARNING}' END AS status,
  CAST(year({logged}) AS DOUBLE) AS update_year, CAST(month({logged}) AS DOUBLE) AS update_month,
  CAST(day({logged}) AS DOUBLE) AS update_day,
  CAST(pmod(unix_micros(update_timestamp), {US_PER_DAY}) DIV 3600000000 AS DOUBLE) AS update_hour,
  date_format({logged}, 'dd.MM.yyyy') AS update_timestamp_text,
  timestamp_micros({_day_number('time_up')} * {US_PER_DAY}) AS time_up_without_time, nifi_url
FROM graded"""


def publish(spark: SparkSession, name: str, registry: str, log: str, calendar: str, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Store the report as a view of the session's catalog, graded by the clock of each query of it."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {report_sql(registry, log, calendar, policy=policy)}")
    return spark.table(name)
