"""Incident tasks that follow the freshness report: opened for late tables, closed for recovered ones.

Both jobs derive events from their inputs alone and name them by what they are about, so the same inputs give the
same events. `append_once` adds to a task log only those that it does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_DAY, US_PER_SECOND, utc_date
from tidemark.operators.tasks import newest_events, open_events
from tidemark.sources.store import StoredTable
from tidemark.sources.tables import TABLE_KEYS, TASK_COLUMNS, TASKS

KEYS = list(TABLE_KEYS)


def _event(row: dict[str, Column]) -> list[Column]:
    """The task log's columns, NULL where `row` has none."""
    return [row.get(name, F.lit(None)).cast(TASKS[name].dataType).alias(name) for name in TASK_COLUMNS]


def _report_tables(graded: DataFrame) -> DataFrame:
    """One row per table of the report: whether all and any of its rows are on time or late, and its newest loads."""
    late = F.col("status") == P.WARNING
    entry = ("incident_id", "dataflow_id", "periodicl", "data_engineer")
    return graded.groupBy(*KEYS).agg(
        F.bool_or(late).alias("late"), F.every(F.col("status") == P.OK).alias("on_time"),
        F.max(F.when(late, F.col("time_up"))).alias("late_load"), F.max("time_up").alias("load"),
        F.min(F.struct(*entry)).alias("entry"),
    ).select(*KEYS, "late", "on_time", "late_load", "load", "entry.*")


def _utc_text(moment: str) -> Column:
    """A load time as UTC text, whatever the session's time zone."""
    second = F.floor(F.pmod(F.unix_micros(moment), F.lit(US_PER_DAY)) / US_PER_SECOND).cast("int")
    midnight = utc_date(F.col(moment)).cast("timestamp_ntz")
    return F.date_format(F.timestamp_add("SECOND", second, midnight), "yyyy-MM-dd HH:mm:ss")


def tasks_for_late_tables(graded: DataFrame, tasks: DataFrame, as_of: str) -> DataFrame:
    """An opening event for each table with a late report row that no open task covers."""
    covered = open_events(tasks).select(*KEYS)
    late = _report_tables(graded).where("late").join(covered, KEYS, "left_anti")
    about = F.to_json(F.array("schema_name", "table_name", F.lit(as_of)))
    return late.select(*_event({
        **{name: F.col(name) for name in (*KEYS, "incident_id", "dataflow_id", "periodicl", "data_engineer")},
        "last_timestamp": _utc_text("late_load"), "status": F.lit("open"),
        "id_task": F.concat(F.lit("late-"), F.substring(F.sha2(about, 256), 1, 32)), "update_timestamp": F.lit(as_of),
    }))


def recovered_tasks(graded: DataFrame, tasks: DataFrame, as_of: str) -> DataFrame:
    """A closing event for each open task and table of it, where all of the task's open tables are on time again."""
    newest = newest_events(tasks)
    stamped_later = F.coalesce(F.col("update_timestamp") >= F.lit(as_of).cast("timestamp_ntz"), F.lit(False))
    still_going = newest.where(stamped_later).select("id_task")
    named = newest.where("is_open").select("id_task", *KEYS).distinct().join(still_going, "id_task", "left_anti")
    found = named.join(_report_tables(graded), KEYS, "left").withColumn("on_time", F.coalesce("on_time", F.lit(False)))
    waiting = found.where("NOT on_time").select("id_task")
    return found.join(waiting, "id_task", "left_anti").select(*_event({
        **{name: F.col(name) for name in ("id_task", *KEYS, "incident_id", "dataflow_id", "periodicl", "data_engineer")},
        "last_timestamp": _utc_text("load"), "status": F.lit("closed"), "update_timestamp": F.lit(as_of),
    }))


def append_once(log: StoredTable, events: DataFrame) -> None:
    """Add the events that the task log does not hold."""
    log.append_missing(events, ["id_task", *KEYS, "status", "update_timestamp"])
