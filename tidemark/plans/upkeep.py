"""Upkeep of the stored registry and load log: retiring dead tables, compacting and archiving the log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import elapsed_us, instant, US_PER_DAY
from tidemark.operators.loadlog import exact_dedup
from tidemark.sources.store import StoredTable
from tidemark.sources.tables import REGISTRY, TABLE_KEYS

KEYS = list(TABLE_KEYS)


def with_dead_retired(registry: DataFrame, log: DataFrame, as_of: str, idle_days: int) -> DataFrame:
    """The registry with `deprecated` set where a table's newest load ever logged is at least `idle_days` old.

    A table that never loaded may be new and keeps its flag.
    """
    newest = log.groupBy(*KEYS).agg(F.max("time_up").alias("_newest"))
    dead = F.coalesce(elapsed_us(instant(as_of), F.col("_newest")) >= F.lit(idle_days * US_PER_DAY), F.lit(False))
    flagged = registry.join(newest, KEYS, "left").withColumn("deprecated", F.when(dead, True).otherwise(F.col("deprecated")))
    return flagged.select(*REGISTRY.fieldNames())


RETIRE_DEAD_TABLES_SQL = """
SELECT r.* REPLACE (CASE WHEN epoch_us(TIMESTAMPTZ '2024-12-20 12:00:00+00') - epoch_us(newest) >= 540 * 86400000000
                         THEN true ELSE deprecated END AS deprecated)
FROM control_registry r
LEFT JOIN (SELECT schema_name, table_name, max(time_up) AS newest FROM load_log GROUP BY ALL) USING (schema_name, table_name)
"""


def needed_rows(keep_from: str, needed: bool = True) -> Callable[[DataFrame], DataFrame]:
    """Picks the log rows that reports need, or all others: those logged since `keep_from`, and the latest of tables
    that logged nothing since."""
    since = instant(keep_from)

    def pick(log: DataFrame) -> DataFrame:
        old = F.coalesce(F.col("update_timestamp") < since, F.lit(True))
        newest = log.groupBy(*KEYS).agg(F.max("update_timestamp").alias("update_timestamp")).where(F.col("update_timestamp") < since)
        if needed:
            return log.where(~old).unionByName(log.where(old).join(newest, [*KEYS, "update_timestamp"], "left_semi"))
        return log.where(old).join(newest, [*KEYS, "update_timestamp"], "left_anti")

    return pick


ARCHIVE_LOAD_LOG_SQL = """
SELECT table_name, rowscount, time_up, maxrecdate, update_timestamp, schema_name
FROM (SELECT *, max(update_timestamp) OVER (PARTITION BY schema_name, table_name) AS newest FROM load_log)
WHERE update_timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' OR update_timestamp = newest
"""


def archive_log(log: StoredTable, keep_from: str) -> None:
    """Move the rows that no report needs to the log's archive, in one commit."""
    log.rewrite(needed_rows(keep_from), moved=needed_rows(keep_from, needed=False))


def compact_log(log: StoredTable) -> None:
    """Drop exact copies of log rows in place; rows appended meanwhile stay."""
    log.rewrite(exact_dedup)
