"""Ready-to-run jobs over a warehouse folder.

Each job takes a SparkSession and the folder holding the monitor's tables
(`control_registry`, `landed_rows`, `load_log`, `load_notices`, `error_log`,
`control_tasks`, `work_calendar`, each `<name>.parquet`) and returns a DataFrame. Jobs that
write (profiling runs, sinks, streams) write into the session's workspace
(`tidemark.sources.workspace`) and return what they wrote. Parameters default to values that
suit the bundled tables; pass others as keyword arguments.
"""

from __future__ import annotations

import hashlib
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import policy as P
from tidemark.functions.time import instant
from tidemark.operators import diagnostics as diag
from tidemark.operators import landed as land
from tidemark.operators import completeness, loadlog, profile as prof, registry as reg, rules, service, workdays
from tidemark.operators import notices as notice_ops
from tidemark.operators import tasks as task_ops
from tidemark.streaming import jobs as streams
from tidemark.plans import backfill, catalog, causes, incidents, learning, monitor, registry_jobs, status, status_view, upkeep
from tidemark.sources import sinks, tables as T
from tidemark.sources.store import StoredTable
from tidemark.sources.workspace import checkpoint_dir, new_run_id, table_location

AS_OF = "2024-12-20 12:00:00"
LOGGED_AT = "2024-12-20 12:00:00"


def _rwl(spark, root):
    return status.report_rows(T.registry(spark, root), T.load_log(spark, root))


def source_key(root: str) -> str:
    """A short stable key of a tables folder, naming the tables derived from it."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]


def stored(spark: SparkSession, root: str, name: str, edition: str = "main") -> StoredTable:
    """The workspace's own copy of a warehouse table, which jobs may change; it begins with the given rows.

    Jobs that name the same edition see each other's changes.
    """
    location = table_location(spark, f"stored/{source_key(root)}/{edition}/{name}")
    return StoredTable(spark, location, T.SCHEMAS[name]).begun_with(T.read(spark, root, name))


def _given(root: str, name: str) -> str:
    return f"SELECT * FROM parquet.`{T.table_path(root, name)}`"


# Registry -----------------------------------------------------------------------------

def active_registry(spark: SparkSession, root: str) -> DataFrame:
    return reg.active(T.registry(spark, root))


def validate_registry(spark: SparkSession, root: str) -> DataFrame:
    return reg.violations(T.registry(spark, root))


def ingest_registry(spark: SparkSession, root: str) -> DataFrame:
    """Load the registry, write accepted rows and quarantine the rest with their reasons."""
    accepted, rejected = reg.split_valid(T.registry(spark, root))
    run_id = new_run_id()
    sinks.write_run(rejected, table_location(spark, "registry_quarantine"), run_id)
    location = table_location(spark, "registry_accepted")
    sinks.write_run(accepted, location, run_id)
    return sinks.read_run(spark, location, run_id, T.REGISTRY)


def periodicl_audit(spark: SparkSession, root: str) -> DataFrame:
    return reg.cadence_audit(T.registry(spark, root))


def missing_config_columns(spark: SparkSession, root: str) -> DataFrame:
    return reg.missing_columns(T.registry(spark, root), T.landed(spark, root).columns)


def retire_dead_tables(spark: SparkSession, root: str, as_of: str = AS_OF, idle_days: int = 540, edition: str | None = None) -> DataFrame:
    """Mark tables without a load for `idle_days` deprecated in the stored registry; returns it.

    Name an `edition` to edit the registry that other jobs edit; by default a new copy of the given one is edited.
    """
    registry = stored(spark, root, "control_registry", edition or new_run_id())
    return registry_jobs.retire_dead_tables(registry, T.load_log(spark, root), as_of, idle_days)


# Profiles -----------------------------------------------------------------------------

def _profiles(spark, root):
    return prof.profile_frame(T.registry(spark, root), T.landed(spark, root))


def profile_tiers(spark: SparkSession, root: str) -> DataFrame:
    return prof.tiers(_profiles(spark, root))


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    return prof.resolved_columns(_profiles(spark, root))


def business_date_high_water(spark: SparkSession, root: str) -> DataFrame:
    return prof.business_date_high_water(_profiles(spark, root))


def configured_high_water(spark: SparkSession, root: str) -> DataFrame:
    return prof.configured_high_water(_profiles(spark, root))


def default_high_water(spark: SparkSession, root: str) -> DataFrame:
    return prof.default_high_water(T.landed(spark, root))


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    return prof.count_rows(_profiles(spark, root))


def profile_tables(spark: SparkSession, root: str, logged_at: str = LOGGED_AT, proc_group: str = "") -> DataFrame:
    """Profile every table, append the log rows and no-timestamp diagnostics; return the log rows."""
    run = monitor.profile_tables(spark, T.registry(spark, root), T.landed(spark, root), logged_at, proc_group)
    return run.log_rows


def no_timestamp_diagnostics(spark: SparkSession, root: str, proc_group: str = "") -> DataFrame:
    run = monitor.profile_tables(spark, T.registry(spark, root), T.landed(spark, root), LOGGED_AT, proc_group)
    return run.no_timestamp


def write_failure_diagnostics(spark: SparkSession, root: str, proc_group: str = "") -> DataFrame:
    run = monitor.profile_tables(spark, T.registry(spark, root), T.landed(spark, root), LOGGED_AT, proc_group)
    return run.write_failures


def record_load(spark: SparkSession, root: str, schema: str = "nsi", table: str = "currency_rate",
                proc_group: str = "", logged_at: str = LOGGED_AT) -> DataFrame:
    run = monitor.record_load(spark, T.registry(spark, root), T.landed(spark, root), schema, table, proc_group, logged_at)
    return run.log_rows


def catalog_profile(spark: SparkSession, root: str, logged_at: str = LOGGED_AT, proc_group: str = "") -> DataFrame:
    """Profile every table stored on its own as `<schema>__<table>.parquet`; append and return one log row each."""
    registry = T.registry(spark, root)
    entries = catalog.registered_tables(registry, catalog.stored_pairs(spark, root))
    profiles = catalog.profile_catalog(spark, registry, catalog.stored_pair_reader(spark, root), entries)
    return monitor.run_profiles(spark, profiles, logged_at, proc_group).log_rows


def monitor_cycle(spark: SparkSession, root: str, as_of: str = AS_OF, view: str = "tech_control_view_status",
                  edition: str | None = None) -> DataFrame:
    """Profile every table, append the profiles to the load log, publish the report over that log and grade it.

    Name an `edition` to go on with the log of earlier cycles; by default a new copy of the given log is extended.
    """
    log = stored(spark, root, "load_log", edition or new_run_id())
    registry, calendar = T.registry(spark, root), T.work_calendar(spark, root)
    monitor.profile_tables(spark, registry, T.landed(spark, root), as_of, log=log)
    status_view.publish(spark, view, _given(root, "control_registry"), log.rows_sql(), _given(root, "work_calendar"))
    graded = status.status_report(registry, log.read(), calendar, as_of)
    return graded.select(*loadlog.REGISTRY_WITH_LATEST_COLUMNS, "status")


# Load log -----------------------------------------------------------------------------

def latest_loads(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.latest_loads(T.load_log(spark, root))


def registry_with_latest(spark: SparkSession, root: str) -> DataFrame:
    return _rwl(spark, root)


def never_loaded_tables(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.never_loaded(_rwl(spark, root))


def log_exact_dedup(spark: SparkSession, root: str, edition: str | None = None) -> DataFrame:
    """Drop exact copies from the stored load log in place; returns the log."""
    log = stored(spark, root, "load_log", edition or new_run_id())
    upkeep.compact_log(log)
    return log.read()


def archive_load_log(spark: SparkSession, root: str, keep_from: str = "2024-01-01 00:00:00", edition: str | None = None) -> DataFrame:
    """Move log rows that no report needs any more to the stored log's archive; returns the live log."""
    log = stored(spark, root, "load_log", edition or new_run_id())
    upkeep.archive_log(log, keep_from)
    return log.read()


def missed_profiles(spark: SparkSession, root: str) -> DataFrame:
    return service.missed_profiles(T.notices(spark, root), T.load_log(spark, root))


def backfill_missed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Append the log rows that missed profilings should have left, as the landed data stood then; returns them."""
    checkpoint_dir(spark)
    missed = missed_profiles(spark, root).where("missed").checkpoint()
    rows = backfill.missed_log_rows(missed, T.registry(spark, root), T.landed(spark, root)).checkpoint()
    stored(spark, root, "load_log").append_missing(rows, [*T.TABLE_KEYS, "update_timestamp"])
    return rows


def freshness_uptime(spark: SparkSession, root: str, start: str = "2024-12-01 00:00:00", end: str = AS_OF) -> DataFrame:
    return service.freshness_uptime(T.registry(spark, root), T.load_log(spark, root), start, end)


def log_tie_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.tie_conflicts(T.load_log(spark, root))


def log_clock_ahead(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.clock_ahead(T.load_log(spark, root))


def load_intervals(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.load_intervals(T.load_log(spark, root))


def rowscount_drops(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.rowscount_drops(T.load_log(spark, root))


def monthly_row_growth(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.monthly_row_growth(T.load_log(spark, root))


def unregistered_tables(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.unregistered(T.landed(spark, root), T.load_log(spark, root), T.registry(spark, root))


# Calendar -----------------------------------------------------------------------------

def weekday_codes(spark: SparkSession, root: str) -> DataFrame:
    return workdays.weekday_codes(T.work_calendar(spark, root))


def working_day_context(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return workdays.working_day_context(T.work_calendar(spark, root), status.clock(as_of))


def weekly_deadlines(spark: SparkSession, root: str) -> DataFrame:
    return workdays.weekly_deadlines(_rwl(spark, root), T.work_calendar(spark, root))


def table_scope_deadlines(spark: SparkSession, root: str) -> DataFrame:
    return workdays.table_scope_deadlines(_rwl(spark, root), T.work_calendar(spark, root))


def calendar_audit(spark: SparkSession, root: str) -> DataFrame:
    return workdays.calendar_audit(T.work_calendar(spark, root))


# Rules and report ---------------------------------------------------------------------

def age_rule_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return rules.age_rule_status(_rwl(spark, root), status.clock(as_of))


def monthly_grace(spark: SparkSession, root: str, as_of: str = AS_OF,
                  flows: tuple = P.DEFAULT_MONTHLY_GRACE_FLOWS) -> DataFrame:
    policy = P.Policy(monthly_grace_flows=tuple(flows))
    return rules.monthly_grace(_rwl(spark, root), status.clock(as_of), policy)


def workday_rule_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return rules.workday_rule_status(_rwl(spark, root), T.work_calendar(spark, root), status.clock(as_of))


def holiday_grace(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return rules.holiday_grace(_rwl(spark, root), T.work_calendar(spark, root), status.clock(as_of))


def weekday_exemption(spark: SparkSession, root: str, as_of: str = "2024-12-22 12:00:00",
                      exempt_table: str = P.DEFAULT_EXEMPT_TABLE) -> DataFrame:
    policy = P.Policy(exempt_tables=(exempt_table,))
    return rules.weekday_exemption(_rwl(spark, root), status.clock(as_of), policy)


def report_time_columns(spark: SparkSession, root: str) -> DataFrame:
    return rules.report_time_columns(_rwl(spark, root))


def status_report(spark: SparkSession, root: str, as_of: str = AS_OF, weekly_scope: str = "shared") -> DataFrame:
    policy = P.Policy(weekly_scope=weekly_scope)
    return status.status_report(T.registry(spark, root), T.load_log(spark, root), T.work_calendar(spark, root),
                                as_of, policy)


def publish_status_view(spark: SparkSession, root: str, name: str = "tech_control_view_status") -> DataFrame:
    """Store the report as a view of the catalog: every query of it reads the tables anew and grades by its own clock."""
    return status_view.publish(spark, name, *(_given(root, table) for table in ("control_registry", "load_log", "work_calendar")))


def freshness_by_engineer(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return status.freshness_by_engineer(_rwl(spark, root), as_of)


def freshness_by_schema(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return status.freshness_by_schema(_rwl(spark, root), as_of)


def age_limit_history(spark: SparkSession, root: str, start: str = "2024-11-01", end: str = "2024-12-20") -> DataFrame:
    return status.age_limit_history(T.registry(spark, root), T.load_log(spark, root), start, end)


def status_history(spark: SparkSession, root: str, start: str = "2024-11-01", end: str = "2024-12-20") -> DataFrame:
    """Full status of every active table at noon UTC of each day, from the log known then."""
    return status.status_history(T.registry(spark, root), T.load_log(spark, root), T.work_calendar(spark, root),
                                 start, end)


def late_streak(spark: SparkSession, root: str, start: str = "2024-11-01", end: str = "2024-12-20") -> DataFrame:
    """Tables late on the last day, with the day their current run of late days began."""
    return status.late_streaks(status_history(spark, root, start, end), end)


def status_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return status.status_summary(status_report(spark, root, as_of))


def untracked_late_tables(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Late tables that no open incident task covers, for the duty engineer to pick up."""
    return status.untracked_late_tables(status_report(spark, root, as_of), T.tasks(spark, root))


def late_root_causes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each late table with the late table it usually loads after and the one where that chain began."""
    known = T.load_log(spark, root).where(F.col("update_timestamp") <= instant(as_of))
    return causes.late_root_causes(status_report(spark, root, as_of), known)


# Landed rows --------------------------------------------------------------------------



def parse_load_text(spark: SparkSession, root: str) -> DataFrame:
    return land.parse_load_text(T.landed(spark, root))


def daily_load_volume(spark: SparkSession, root: str, late_days: int = land.DEFAULT_LATE_DAYS) -> DataFrame:
    return land.daily_load_volume(T.landed(spark, root), late_days)


def late_arrivals(spark: SparkSession, root: str, late_days: int = land.DEFAULT_LATE_DAYS) -> DataFrame:
    return land.late_arrivals(T.landed(spark, root), late_days)


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    return land.duplicate_records(T.landed(spark, root))


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed records into the current-records table (a new snapshot); return it."""
    location = table_location(spark, "current_records")
    run_id = new_run_id()
    sinks.write_run(land.current_records(T.landed(spark, root)), location, run_id)
    return sinks.read_run(spark, location, run_id, T.LANDED)


def approx_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    return land.approx_distinct_records(T.landed(spark, root))


def load_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return land.load_lag_quantiles(T.landed(spark, root))


def largest_tables(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return land.largest_tables(T.landed(spark, root), k)


def business_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    return completeness.business_date_gaps(T.registry(spark, root), T.landed(spark, root), T.work_calendar(spark, root))


def reported_completeness(spark: SparkSession, root: str) -> DataFrame:
    return completeness.reported_completeness(T.landed(spark, root), T.load_log(spark, root))


def profile_history(spark: SparkSession, root: str, start: str = "2024-12-01", end: str = "2024-12-19",
                    edition: str = "1") -> DataFrame:
    """Backfill daily profiles, appending one day at a time.

    Days already written are kept while the landed rows still give the same profiles, so an
    interrupted run resumes at the first missing day and overlapping periods store each day
    once. A day whose rows have changed since is written again, as a partition named by the day
    and a digest of its profiles; the one before stays on disk and is no longer read. Name a new
    `edition` to store the whole history anew.
    """
    location = table_location(spark, f"profile_history/source={source_key(root)}/edition={edition}")
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    days = [first + timedelta(n) for n in range((last - first).days + 1)]
    schema = "schema_name string, table_name string, rows bigint, max_loaded_at timestamp, day string"

    def stored(partitions: list[str]) -> DataFrame:
        paths = [f"{location}/day={name}" for name in partitions]
        found = spark.read.schema(schema).option("basePath", location).parquet(*paths)
        return found.select(F.substring("day", 1, 10).cast("date").alias("day"), "schema_name", "table_name", "rows", "max_loaded_at")

    def digests(history: DataFrame) -> dict[date, str]:
        profile = F.xxhash64("schema_name", "table_name", "rows", "max_loaded_at")
        found = history.groupBy("day").agg(F.count("*").alias("tables"), F.hex(F.bit_xor(profile)).alias("digest"))
        return {r["day"]: f"{r['tables']}-{r['digest']}" for r in found.collect()}

    checkpoint_dir(spark)
    history = land.profile_history(T.landed(spark, root), start, end).checkpoint()
    written = [str(day) for day in days if sinks.path_exists(spark, f"{location}/day={day}/_SUCCESS")]
    current, before = digests(history), digests(stored(written)) if written else {}
    partitions = []
    for day in days:
        changed = str(day) in written and before.get(day) != current.get(day)
        partitions.append(f"{day}.{current.get(day, 'none')}" if changed else str(day))
        sinks.write_partition(history.where(F.col("day") == F.lit(day)).drop("day"), location, "day", partitions[-1])
    return stored(partitions)


# Tasks, notices, diagnostics ----------------------------------------------------------

def append_tasks(spark: SparkSession, root: str, stamp: str = "2024-12-20 12:00:00") -> DataFrame:
    """Append task events to the task log, stamping missing event times; return the rows written."""
    stamped = task_ops.stamp_missing(T.tasks(spark, root), F.lit(stamp).cast("timestamp_ntz"))
    location = table_location(spark, "control_tasks")
    run_id = new_run_id()
    sinks.write_run(stamped, location, run_id)
    return sinks.read_run(spark, location, run_id, T.TASKS)


def task_for_late_tables(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Open an incident task for each late table that no open task covers; returns the opening events."""
    checkpoint_dir(spark)
    events = incidents.tasks_for_late_tables(status_report(spark, root, as_of), T.tasks(spark, root), as_of).checkpoint()
    incidents.append_once(stored(spark, root, "control_tasks"), events)
    return events


def close_recovered_tasks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Close every open incident task whose tables are all on time again; returns the closing events."""
    checkpoint_dir(spark)
    events = incidents.recovered_tasks(status_report(spark, root, as_of), T.tasks(spark, root), as_of).checkpoint()
    incidents.append_once(stored(spark, root, "control_tasks"), events)
    return events


def task_current_state(spark: SparkSession, root: str) -> DataFrame:
    return task_ops.current_state(T.tasks(spark, root))


def open_tasks_by_engineer(spark: SparkSession, root: str) -> DataFrame:
    return task_ops.open_by_engineer(task_ops.current_state(T.tasks(spark, root)))


def parse_task_times(spark: SparkSession, root: str) -> DataFrame:
    return task_ops.parse_times(T.tasks(spark, root))


def orphan_tasks(spark: SparkSession, root: str) -> DataFrame:
    return task_ops.orphans(T.tasks(spark, root), T.registry(spark, root))


def notice_matching(spark: SparkSession, root: str) -> DataFrame:
    return notice_ops.match_notices(T.notices(spark, root), T.registry(spark, root))


def diagnostic_counts(spark: SparkSession, root: str) -> DataFrame:
    return diag.diagnostic_counts(T.diagnostics(spark, root))


# Streams ------------------------------------------------------------------------------



def _stream_paths(spark, name, root):
    base = table_location(spark, f"streams/{name}/source={source_key(root)}")
    return f"{base}/sink", f"{base}/checkpoint"


def stream_notice_dedup(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "notice_dedup", root)
    streams.dedup_notices(spark, T.read_stream(spark, root, "load_notices"), sink, checkpoint)
    return streams.read_notices(spark, sink)


def stream_notice_hourly(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "notice_hourly", root)
    streams.hourly_notices(spark, T.read_stream(spark, root, "load_notices"), sink, checkpoint)
    return streams.read_hourly(spark, sink)


def stream_latest_loads(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "latest_loads", root)
    streams.latest_loads_stream(spark, T.read_stream(spark, root, "load_log"), sink, checkpoint)
    return streams.read_latest(spark, sink)


def stream_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Keep a latest-load table of its own current from the streamed log; grade from it on read."""
    sink, checkpoint = _stream_paths(spark, "status", root)
    streams.latest_loads_stream(spark, T.read_stream(spark, root, "load_log"), sink, checkpoint)
    return streams.status_from_latest(T.registry(spark, root), streams.read_latest(spark, sink),
                                      T.work_calendar(spark, root), as_of)


def stream_late_alerts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Follow the streamed log and return an alert for each stretch in which a table was past its age limit."""
    sink, checkpoint = _stream_paths(spark, "late_alerts", root)
    streams.known_loads_stream(spark, T.read_stream(spark, root, "load_log"), sink, checkpoint)
    return streams.read_late_alerts(spark, T.registry(spark, root), sink, as_of)


def stream_profile(spark: SparkSession, root: str) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "profile", root)
    registry = T.registry(spark, root)
    streams.profile_stream(spark, registry, T.read_stream(spark, root, "landed_rows"), sink, checkpoint)
    profiles = streams.read_profile_stream(spark, registry, T.LANDED, sink)
    return profiles.select(*T.TABLE_KEYS, "rowscount", "time_up", "maxrecdate")


def stream_on_load(spark: SparkSession, root: str) -> DataFrame:
    base = table_location(spark, f"streams/on_load/source={source_key(root)}")
    log_location, diagnostics_location = f"{base}/load_log", f"{base}/error_log"
    streams.on_load(spark, T.registry(spark, root), T.landed(spark, root), T.read_stream(spark, root, "load_notices"),
                    log_location, diagnostics_location, f"{base}/checkpoint")
    return streams.read_on_load(spark, log_location)


# Learned views ------------------------------------------------------------------------

def cadence_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Cadence suggestions, trained on tables outside the byte-parity hold-out."""
    return learning.cadence_classifier(T.registry(spark, root), T.load_log(spark, root), learning.byte_parity_holdout())


def next_load_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return learning.next_load_forecast(T.registry(spark, root), T.load_log(spark, root), status.clock(as_of))


def rowscount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return learning.rowscount_anomalies(T.load_log(spark, root))
