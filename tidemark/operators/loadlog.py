"""The load log: latest profiles per table and audits of the log's own history.

Latest means most recently logged: rows whose update_timestamp equals the table's greatest
non-NULL stamp, ties all kept. The choice is a rank() == 1 filter, which Spark runs with a
partial per-partition group limit before the shuffle, so a table logged every five minutes
sends only its locally latest rows across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_date, utc_midnight, elapsed_us
from tidemark.operators.ordering import with_previous
from tidemark.sources.tables import LOAD_LOG_COLUMNS, TABLE_KEYS

KEYS = list(TABLE_KEYS)


def latest_loads(log: DataFrame) -> DataFrame:
    newest_first = Window.partitionBy(*KEYS).orderBy(F.col("update_timestamp").desc())
    return (
        log.where(F.col("update_timestamp").isNotNull())
        .withColumn("_rank", F.rank().over(newest_first))
        .where(F.col("_rank") == 1)
        .select(
            "schema_name", "table_name", "rowscount", "maxrecdate", "time_up",
            utc_midnight(F.col("time_up")).alias("time_up_without_time"),
            "update_timestamp",
        )
    )


LATEST_LOADS_SQL = """
SELECT schema_name, table_name, rowscount, maxrecdate, time_up,
       date_trunc('day', time_up) AS time_up_without_time, update_timestamp
FROM load_log l
WHERE update_timestamp = (SELECT max(update_timestamp) FROM load_log m
                          WHERE m.schema_name = l.schema_name AND m.table_name = l.table_name)
"""

REGISTRY_WITH_LATEST_COLUMNS = (
    "schema_name", "table_name", "incident_id", "dataflow_id", "dataflow_desc", "periodicl",
    "shuptime", "data_engineer", "rowscount", "maxrecdate", "time_up", "update_timestamp", "nifi_url",
)


def registry_with_latest(active_registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Active entries left-joined to their latest log rows; never-loaded tables kept."""
    return active_registry.join(latest, KEYS, "left").select(*REGISTRY_WITH_LATEST_COLUMNS)


_LATEST_CTE = """
WITH latest AS (
  SELECT * FROM load_log l
  WHERE update_timestamp = (SELECT max(update_timestamp) FROM load_log m
                            WHERE m.schema_name = l.schema_name AND m.table_name = l.table_name)
), active AS (
  SELECT * FROM control_registry WHERE deprecated IS NOT TRUE
), rwl AS (
  SELECT a.schema_name, a.table_name, a.incident_id, a.dataflow_id, a.dataflow_desc, a.periodicl,
         a.shuptime, a.data_engineer, l.rowscount, l.maxrecdate, l.time_up, l.update_timestamp, a.nifi_url
  FROM active a LEFT JOIN latest l ON a.schema_name = l.schema_name AND a.table_name = l.table_name
)
"""
LATEST_CTE_SQL = _LATEST_CTE

REGISTRY_WITH_LATEST_SQL = _LATEST_CTE + "SELECT * FROM rwl"


def never_loaded(rwl: DataFrame) -> DataFrame:
    """Active tables without a usable load: no log row at all, or a latest row without time."""
    return rwl.where(F.col("time_up").isNull()).select(
        "schema_name", "table_name", "periodicl", "data_engineer",
        F.when(F.col("update_timestamp").isNull(), "no_log").otherwise("no_load_time").alias("reason"),
    )


NEVER_LOADED_TABLES_SQL = _LATEST_CTE + """
SELECT schema_name, table_name, periodicl, data_engineer,
       CASE WHEN update_timestamp IS NULL THEN 'no_log' ELSE 'no_load_time' END AS reason
FROM rwl WHERE time_up IS NULL
"""


def exact_dedup(log: DataFrame) -> DataFrame:
    return log.select(*LOAD_LOG_COLUMNS).distinct()


LOG_EXACT_DEDUP_SQL = "SELECT DISTINCT table_name, rowscount, time_up, maxrecdate, update_timestamp, schema_name FROM load_log"


def tie_conflicts(log: DataFrame) -> DataFrame:
    """Stamps of a table shared by at least two different log rows."""
    stamped = log.where(F.col("update_timestamp").isNotNull())
    variants = stamped.groupBy(*LOAD_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    groups = (
        variants.groupBy(*KEYS, "update_timestamp")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_copies").alias("rows"))
        .where(F.col("variants") >= 2)
    )
    newest = stamped.groupBy(*KEYS).agg(F.max("update_timestamp").alias("_newest"))
    return groups.join(newest, KEYS, "left").select(
        *KEYS, "update_timestamp", "variants", "rows",
        (F.col("update_timestamp") == F.col("_newest")).alias("is_latest"),
    )


LOG_TIE_CONFLICTS_SQL = """
WITH v AS (
  SELECT table_name, rowscount, time_up, maxrecdate, update_timestamp, schema_name, count(*) AS copies
  FROM load_log WHERE update_timestamp IS NOT NULL GROUP BY ALL
), g AS (
  SELECT schema_name, table_name, update_timestamp, count(*) AS variants, sum(copies)::BIGINT AS rows
  FROM v GROUP BY schema_name, table_name, update_timestamp HAVING count(*) >= 2
), n AS (
  SELECT schema_name, table_name, max(update_timestamp) AS newest FROM load_log GROUP BY ALL
)
SELECT g.schema_name, g.table_name, g.update_timestamp, variants, rows, g.update_timestamp = n.newest AS is_latest
FROM g JOIN n USING (schema_name, table_name)
"""


def clock_ahead(log: DataFrame) -> DataFrame:
    return log.where(F.col("time_up") > F.col("update_timestamp")).select(
        *KEYS, "time_up", "update_timestamp",
        elapsed_us(F.col("time_up"), F.col("update_timestamp")).alias("ahead_us"),
    )


LOG_CLOCK_AHEAD_SQL = """
SELECT schema_name, table_name, time_up, update_timestamp,
       (epoch_us(time_up) - epoch_us(update_timestamp)) AS ahead_us
FROM load_log WHERE time_up > update_timestamp
"""


def load_intervals(log: DataFrame) -> DataFrame:
    """Gap between successive distinct load times of each table."""
    loads = log.where(F.col("time_up").isNotNull()).select(*KEYS, "time_up").distinct()
    paired = with_previous(loads, KEYS, "time_up", [], utc_date(F.col("time_up")))
    return paired.where(F.col("prev_time_up").isNotNull()).select(
        *KEYS, "time_up", "prev_time_up",
        elapsed_us(F.col("time_up"), F.col("prev_time_up")).alias("gap_us"),
    )


LOAD_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT schema_name, table_name, time_up FROM load_log WHERE time_up IS NOT NULL),
p AS (
  SELECT *, lag(time_up) OVER (PARTITION BY schema_name, table_name ORDER BY time_up) AS prev_time_up FROM d
)
SELECT schema_name, table_name, time_up, prev_time_up, epoch_us(time_up) - epoch_us(prev_time_up) AS gap_us
FROM p WHERE prev_time_up IS NOT NULL
"""


def rowscount_drops(log: DataFrame) -> DataFrame:
    """Profiles whose row count fell below the previous profile's (per logging stamp)."""
    stamps = (
        log.where(F.col("update_timestamp").isNotNull() & F.col("rowscount").isNotNull())
        .groupBy(*KEYS, "update_timestamp")
        .agg(F.max("rowscount").alias("rowscount"))
    )
    paired = with_previous(stamps, KEYS, "update_timestamp", ["rowscount"], utc_date(F.col("update_timestamp")))
    return paired.where(F.col("rowscount") < F.col("prev_rowscount")).select(
        *KEYS, "update_timestamp", "prev_rowscount", "rowscount",
        (F.col("prev_rowscount") - F.col("rowscount")).alias("drop"),
    )


ROWSCOUNT_DROPS_SQL = """
WITH s AS (
  SELECT schema_name, table_name, update_timestamp, max(rowscount) AS rowscount FROM load_log
  WHERE update_timestamp IS NOT NULL AND rowscount IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, lag(rowscount) OVER (PARTITION BY schema_name, table_name ORDER BY update_timestamp) AS prev_rowscount FROM s
)
SELECT schema_name, table_name, update_timestamp, prev_rowscount, rowscount, prev_rowscount - rowscount AS "drop"
FROM p WHERE rowscount < prev_rowscount
"""


def monthly_row_growth(log: DataFrame) -> DataFrame:
    """Month-end row count per table and its change from the previous logged month."""
    month = F.trunc(utc_date(F.col("update_timestamp")), "month")
    ends = (
        log.where(F.col("update_timestamp").isNotNull() & F.col("rowscount").isNotNull())
        .groupBy(*KEYS, month.alias("month"))
        .agg(F.max(F.struct("update_timestamp", "rowscount")).alias("_end"))
        .select(*KEYS, "month", F.col("_end.rowscount").alias("end_rows"))
    )
    by_month = Window.partitionBy(*KEYS).orderBy("month")
    return ends.withColumn("change", F.col("end_rows") - F.lag("end_rows").over(by_month))


MONTHLY_ROW_GROWTH_SQL = """
WITH r AS (
  SELECT schema_name, table_name, date_trunc('month', update_timestamp)::DATE AS month, update_timestamp, rowscount
  FROM load_log WHERE update_timestamp IS NOT NULL AND rowscount IS NOT NULL
), e AS (
  SELECT schema_name, table_name, month, max(rowscount) AS end_rows FROM r
  WHERE (schema_name, table_name, month, update_timestamp) IN (
    SELECT (schema_name, table_name, month, max(update_timestamp)) FROM r GROUP BY schema_name, table_name, month)
  GROUP BY ALL
)
SELECT *, end_rows - lag(end_rows) OVER (PARTITION BY schema_name, table_name ORDER BY month) AS change FROM e
"""


def unregistered(landed: DataFrame, log: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs landing data or logged without a registry entry under that exact schema."""
    seen = (
        landed.select(*KEYS, F.lit(True).alias("in_landed"), F.lit(False).alias("in_log"))
        .unionByName(log.select(*KEYS, F.lit(False).alias("in_landed"), F.lit(True).alias("in_log")))
        .groupBy(*KEYS)
        .agg(F.bool_or("in_landed").alias("in_landed"), F.bool_or("in_log").alias("in_log"))
    )
    namesakes = registry.groupBy("table_name").agg(F.array_sort(F.collect_set("schema_name")).alias("_schemas"))
    return (
        seen.join(registry.select(*KEYS).distinct(), KEYS, "left_anti")
        .join(namesakes, "table_name", "left")
        .select(
            *KEYS, "in_landed", "in_log",
            F.coalesce(F.col("_schemas"), F.array().cast("array<string>")).alias("namesake_schemas"),
        )
    )


UNREGISTERED_TABLES_SQL = """
WITH seen AS (
  SELECT schema_name, table_name, bool_or(l) AS in_landed, bool_or(g) AS in_log FROM (
    SELECT schema_name, table_name, true AS l, false AS g FROM landed_rows
    UNION ALL SELECT schema_name, table_name, false, true FROM load_log) GROUP BY ALL
), ns AS (
  SELECT table_name, list_sort(list(DISTINCT schema_name)) AS namesake_schemas FROM control_registry GROUP BY ALL
)
SELECT s.schema_name, s.table_name, in_landed, in_log, coalesce(namesake_schemas, []::VARCHAR[]) AS namesake_schemas
FROM seen s LEFT JOIN ns ON ns.table_name = s.table_name
WHERE NOT EXISTS (SELECT 1 FROM control_registry r WHERE r.schema_name = s.schema_name AND r.table_name = s.table_name)
"""
