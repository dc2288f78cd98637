"""Incident tasks raised for late tables: their event log and current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import task_text_to_timestamp_ntz
from tidemark.sources.tables import TASK_COLUMNS, TASKS, TABLE_KEYS

CLOSED_STATUSES = ("closed", "resolved")


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def stamp_missing(tasks: DataFrame, stamp: Column) -> DataFrame:
    """Task events in the task log's 13 columns, update_timestamp set to `stamp` where missing.

    Events may arrive without some columns (for example without update_timestamp at all);
    absent columns are added as NULL before stamping.
    """
    present = set(tasks.columns)
    columns = [F.col(c) if c in present else F.lit(None).cast(TASKS[c].dataType).alias(c) for c in TASK_COLUMNS]
    aligned = tasks.select(*columns)
    return aligned.select(
        *[F.coalesce(F.col(c), stamp).alias(c) if c == "update_timestamp" else F.col(c) for c in TASK_COLUMNS]
    )


APPEND_TASKS_SQL = """
SELECT schema_name, table_name, incident_id, dataflow_id, periodicl, last_timestamp, status, stage,
       data_engineer, id_task, coalesce(update_timestamp, TIMESTAMP '2024-12-20 12:00:00') AS update_timestamp,
       assignee_name, type_of_problem
FROM control_tasks
"""

def newest_events(tasks: DataFrame) -> DataFrame:
    """The newest events of every task id, ties all kept (a NULL stamp is oldest), with `is_open` added.

    An event without a status, or with any but a closed one, is open.
    """
    status = F.lower(strip(F.col("status")))
    events = tasks.where(F.col("id_task").isNotNull()).withColumn("is_open", ~F.coalesce(status.isin(*CLOSED_STATUSES), F.lit(False)))
    newest = events.groupBy("id_task").agg(F.max("update_timestamp").alias("_newest")).withColumnRenamed("id_task", "_id")
    is_newest = (F.col("id_task") == F.col("_id")) & F.col("update_timestamp").eqNullSafe(F.col("_newest"))
    return events.join(newest, is_newest, "left_semi")


def open_events(tasks: DataFrame) -> DataFrame:
    return newest_events(tasks).where("is_open")


_STATE = ("update_timestamp", "schema_name", "table_name", "status", "stage", "data_engineer", "assignee_name")


def current_state(tasks: DataFrame) -> DataFrame:
    """One row per task id: its newest event (NULL stamps oldest), status cleaned for grouping."""
    return (
        tasks.where(F.col("id_task").isNotNull())
        .groupBy("id_task")
        .agg(
            F.max(F.struct(*_STATE)).alias("_e"),
            F.max("update_timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "id_task", F.col("_e.schema_name").alias("schema_name"), F.col("_e.table_name").alias("table_name"),
            F.lower(strip(F.col("_e.status"))).alias("status_clean"), F.col("_e.stage").alias("stage"),
            F.col("_e.data_engineer").alias("data_engineer"), F.col("_e.assignee_name").alias("assignee_name"),
            "last_seen", "events",
        )
    )


def open_by_engineer(state: DataFrame) -> DataFrame:
    open_task = F.col("status_clean").isNull() | ~F.col("status_clean").isin(*CLOSED_STATUSES)
    return state.where(open_task).groupBy("data_engineer").agg(F.count(F.lit(1)).alias("open_tasks"))


def parse_times(tasks: DataFrame) -> DataFrame:
    last_ts = task_text_to_timestamp_ntz(F.col("last_timestamp"))
    return tasks.select(
        "id_task", "last_timestamp", last_ts.alias("last_ts"), "update_timestamp",
        F.timestamp_diff("MICROSECOND", last_ts, F.col("update_timestamp")).alias("lag_us"),
    )


PARSE_TASK_TIMES_SQL = r"""
WITH p AS (
  SELECT id_task, last_timestamp, update_timestamp,
    coalesce(
      CASE WHEN regexp_full_match(last_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(last_timestamp, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(last_timestamp, '\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}')
           THEN try_strptime(last_timestamp, '%d.%m.%Y %H:%M') END) AS last_ts
  FROM control_tasks
)
SELECT id_task, last_timestamp, last_ts, update_timestamp, epoch_us(update_timestamp) - epoch_us(last_ts) AS lag_us FROM p
"""


def orphans(tasks: DataFrame, registry: DataFrame) -> DataFrame:
    keys = list(TABLE_KEYS)
    events = tasks.groupBy("id_task", *keys).agg(F.count(F.lit(1)).alias("events"))
    return events.join(registry.select(*keys).distinct(), keys, "left_anti").select("id_task", *keys, "events")


ORPHAN_TASKS_SQL = """
SELECT id_task, schema_name, table_name, count(*) AS events FROM control_tasks t
WHERE NOT EXISTS (SELECT 1 FROM control_registry r WHERE r.schema_name = t.schema_name AND r.table_name = t.table_name)
GROUP BY ALL
"""
