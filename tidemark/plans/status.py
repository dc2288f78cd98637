"""The freshness report and the summaries built on it.

    report rows   active registry LEFT JOIN latest log rows (one shuffle of the log by table)
    context       one-row working-day aggregate of the calendar, broadcast
    deadlines     a grouped minimum per weekly code (at most seven rows, broadcast); or, per table, a
                  lookup in the size-checked next-working-day grid
    grade         one CASE expression per row, inside whole-stage code generation
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import US_PER_DAY, elapsed_us, instant, instant_micros
from tidemark.operators import loadlog, registry as reg, rules, workdays
from tidemark.operators.tasks import open_events
from tidemark.sources.tables import TABLE_KEYS

REPORT_COLUMNS = (
    "schema_name", "table_name", "incident_id", "dataflow_id", "dataflow_desc", "periodicl",
    "shuptime", "data_engineer", "rowscount", "maxrecdate", "time_up", "update_timestamp",
    "status", "update_year", "update_month", "update_day", "update_hour",
    "update_timestamp_text", "time_up_without_time", "nifi_url",
)


def clock(as_of) -> Column:
    """The grading clock: a Column, a UTC 'yyyy-MM-dd HH:mm:ss' text, or None for now."""
    if isinstance(as_of, Column):
        return as_of
    return instant(as_of)


def report_rows(registry: DataFrame, log: DataFrame) -> DataFrame:
    return loadlog.registry_with_latest(reg.active(registry), loadlog.latest_loads(log))


def grade_rows(rwl: DataFrame, calendar: DataFrame, as_of=None, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Report rows with their status and the report's time columns."""
    now = clock(as_of)
    rows = rules.with_context(rwl, calendar, now)
    if policy.weekly_scope == "table":
        rows = workdays.attach_deadline(rows, calendar, "periodicl", "time_up")
    else:
        rows = with_shared_oldest(rows, (), 1)
        rows = workdays.attach_deadline(rows, calendar, "periodicl", "_oldest").drop("_oldest")
    return rows.select(
        *[c for c in REPORT_COLUMNS if c not in _DERIVED], rules.grade(now, policy).alias("status"),
        *rules.time_columns(),
    ).select(*REPORT_COLUMNS)


def with_shared_oldest(rows: DataFrame, keys: tuple[str, ...], key_values: int) -> DataFrame:
    """Add `_oldest`: the stalest time_up among the rows sharing a weekly code (and `keys`).

    The shared weekly deadline depends on it. A grouped aggregate combines map-side, so a code
    that most tables share is never gathered into one task; the result has at most seven rows
    per value of `keys` (`key_values` of them) and is broadcast when that bound is small.
    """
    oldest = (
        rows.where(F.col("periodicl").isin(*P.WEEKLY_CODES))
        .groupBy(*keys, "periodicl")
        .agg(F.min("time_up").alias("_oldest"))
    )
    if key_values * len(P.WEEKLY_CODES) <= workdays.BROADCAST_GRID_ROWS:
        oldest = F.broadcast(oldest)
    return rows.join(oldest, [*keys, "periodicl"], "left")


_DERIVED = {
    "status", "update_year", "update_month", "update_day", "update_hour",
    "update_timestamp_text", "time_up_without_time",
}


def status_report(registry: DataFrame, log: DataFrame, calendar: DataFrame, as_of=None,
                  policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Grade every active registered table OK, WARNING or X (one row per latest log row)."""
    return grade_rows(report_rows(registry, log), calendar, as_of, policy)


def freshness_by_engineer(rwl: DataFrame, as_of=None, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    rows = rules.age_rule_status(rwl, clock(as_of), policy, keep=("data_engineer",))
    per_table = rows.groupBy("data_engineer", *TABLE_KEYS).agg(
        F.max("time_up").isNull().alias("_never"),
        F.bool_or(F.col("within_limit") == F.lit(False)).alias("_over"),
    )
    return per_table.groupBy("data_engineer").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.col("_never")).alias("never_loaded"),
        F.count_if(F.coalesce(F.col("_over"), F.lit(False))).alias("over_limit"),
    )


def freshness_by_schema(rwl: DataFrame, as_of=None, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    rows = rules.age_rule_status(rwl, clock(as_of), policy)
    per_table = rows.groupBy("schema_name", "periodicl", "table_name").agg(
        F.bool_or(F.col("within_limit") == F.lit(False)).alias("_over"),
        F.bool_or(F.col("limit_us").isNull()).alias("_nolimit"),
    )
    return per_table.groupBy("schema_name", "periodicl").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.coalesce(F.col("_over"), F.lit(False))).alias("over_limit"),
        F.count_if(F.col("_nolimit")).alias("no_limit"),
    )


def replay_states(registry: DataFrame, log: DataFrame, start: str, end: str, hour: int = 12) -> DataFrame:
    """Per day in [start, end] and active table: the latest logged load known at `hour`:00 UTC.

    Each log row becomes visible at the first replay moment at or after its stamp. Rows are
    grouped by (table, first visible day), keeping the greatest (stamp, time_up) — a
    partial aggregate, whatever the skew. The state of a day is the last non-empty group at
    or before it, carried forward over a per-table window of at most one row per day.
    Columns: day, as_of, schema_name, table_name, time_up.
    """
    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    start_us = instant_micros(first.isoformat()) + hour * 3_600 * 1_000_000
    stamp_us = F.unix_micros(F.col("update_timestamp"))
    visible_day = F.greatest(F.ceil((stamp_us - F.lit(start_us)) / F.lit(US_PER_DAY)).cast("int"), F.lit(0))
    n_days = (last - first).days
    buckets = (
        log.where(F.col("update_timestamp").isNotNull())
        .withColumn("_d", visible_day)
        .where(F.col("_d") <= n_days)
        .groupBy(*TABLE_KEYS, "_d")
        .agg(F.max(F.struct("update_timestamp", "time_up")).alias("_state"))
    )
    pairs = reg.active(registry).select(*TABLE_KEYS).distinct()
    grid = pairs.select(*TABLE_KEYS, F.explode(F.sequence(F.lit(0), F.lit(n_days))).alias("_d"))
    carried = Window.partitionBy(*TABLE_KEYS).orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(buckets, list(TABLE_KEYS) + ["_d"], "left")
        .withColumn("_state", F.last("_state", ignorenulls=True).over(carried))
        .select(
            F.date_add(F.lit(first), F.col("_d")).alias("day"),
            F.timestamp_micros(F.lit(start_us) + F.col("_d").cast("long") * F.lit(US_PER_DAY)).alias("as_of"),
            *TABLE_KEYS,
            F.col("_state.time_up").alias("time_up"),
        )
    )


def age_limit_history(registry: DataFrame, log: DataFrame, start: str, end: str,
                      policy: P.Policy = P.DEFAULT_POLICY, hour: int = 12) -> DataFrame:
    """Replay, for each day in [start, end] at `hour`:00 UTC, which active tables were within their age limit."""
    states = replay_states(registry, log, start, end, hour)
    codes = reg.active(registry).groupBy(*TABLE_KEYS).agg(F.min("periodicl").alias("periodicl"))
    limit = P.limit_us(F.col("periodicl"), policy)
    return states.join(codes, list(TABLE_KEYS), "left").select(
        "day", *TABLE_KEYS, "time_up",
        (elapsed_us(F.col("as_of"), F.col("time_up")) < limit).alias("within_limit"),
    )


def daily_context(calendar: DataFrame, start: str, end: str) -> DataFrame:
    """(day, gap, next_wd) for every day in [start, end], from the calendar's working days.

    One window over the dense date span (bounded by the calendar and the range, not by the
    data) finds the last working day before and the next working day on or after each day.
    """
    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    working = calendar.where(F.col("dayoff").eqNullSafe(False)).select("full_date").distinct().withColumn("_w", F.lit(True))
    span = calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).select(
        F.least(F.coalesce("lo", F.lit(first)), F.lit(first)).alias("lo"),
        F.greatest(F.coalesce("hi", F.lit(last)), F.lit(last)).alias("hi"),
    )
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date")).join(working, "full_date", "left")
    mark = F.when(F.col("_w"), F.col("full_date"))
    ordered = Window.orderBy("full_date")
    return (
        days.withColumn("last_wd", F.max(mark).over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("next_wd", F.min(mark).over(ordered.rowsBetween(0, Window.unboundedFollowing)))
        .where(F.col("full_date").between(F.lit(first), F.lit(last)))
        .select(F.col("full_date").alias("day"), F.datediff("full_date", "last_wd").alias("gap"), "next_wd")
    )


def status_history(registry: DataFrame, log: DataFrame, calendar: DataFrame, start: str, end: str,
                   policy: P.Policy = P.DEFAULT_POLICY, hour: int = 12) -> DataFrame:
    """The full freshness status of every active table on each day in [start, end] at `hour`:00 UTC.

    Only the log known at each moment counts; where the latest logged rows tie, the greatest
    time_up among them is graded. Every rule applies, with the calendar context and the
    shared weekly deadline of that day.
    """
    states = replay_states(registry, log, start, end, hour)
    entries = reg.active(registry).select(*TABLE_KEYS, "periodicl", "dataflow_id", "data_engineer")
    rows = states.join(entries, list(TABLE_KEYS), "inner").join(
        F.broadcast(daily_context(calendar, start, end)), "day", "left"
    )
    if policy.weekly_scope == "table":
        rows = workdays.attach_deadline(rows, calendar, "periodicl", "time_up")
    else:
        days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
        rows = with_shared_oldest(rows, ("day",), days)
        rows = workdays.attach_deadline(rows, calendar, "periodicl", "_oldest").drop("_oldest")
    return rows.select(
        "day", *TABLE_KEYS, "periodicl", "data_engineer", "time_up",
        rules.grade(F.col("as_of"), policy).alias("status"),
    )


def late_streaks(history: DataFrame, end: str) -> DataFrame:
    """Tables late on the last replayed day, with how many consecutive days they have been late."""
    last = _dt.date.fromisoformat(end)
    per_table = history.groupBy(*TABLE_KEYS, "periodicl", "data_engineer").agg(
        F.min("day").alias("_first"),
        F.max(F.when(F.col("status") != P.WARNING, F.col("day"))).alias("_last_fine"),
        F.bool_or((F.col("day") == F.lit(last)) & (F.col("status") == P.WARNING)).alias("_late_now"),
    )
    since = F.coalesce(F.date_add(F.col("_last_fine"), 1), F.col("_first"))
    return per_table.where(F.col("_late_now")).select(
        *TABLE_KEYS, "periodicl", "data_engineer", since.alias("late_since"),
        (F.datediff(F.lit(last), since) + 1).alias("late_days"),
    )


def status_summary(report: DataFrame) -> DataFrame:
    """Per schema and status: report rows and distinct tables."""
    return report.groupBy("schema_name", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("table_name").alias("tables")
    )


def untracked_late_tables(report: DataFrame, tasks: DataFrame) -> DataFrame:
    """Late report rows of tables that no open incident task covers."""
    covered = open_events(tasks).select(*TABLE_KEYS).distinct()
    return report.where(F.col("status") == P.WARNING).join(covered, list(TABLE_KEYS), "left_anti").select(
        "schema_name", "table_name", "periodicl", "data_engineer", "time_up", "update_timestamp"
    )
