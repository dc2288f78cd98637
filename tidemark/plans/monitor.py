"""Profiling runs that write: the load log and the diagnostics that go with it.

A run profiles its tables in one aggregate and keeps the result, one row per table; the log rows
and the diagnostics both come from it, so the landed rows are scanned once.
Each run writes its own partition of the log and of the diagnostics table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile as prof
from tidemark.plans.status import clock
from tidemark.sources import sinks, tables
from tidemark.sources.store import StoredTable
from tidemark.sources.workspace import checkpoint_dir, new_run_id, table_location


@dataclass
class ProfileRun:
    run_id: str
    profiles: DataFrame
    log_rows: DataFrame
    no_timestamp: DataFrame
    write_failures: DataFrame


def run_profiles(spark: SparkSession, profiles: DataFrame, logged_at=None, proc_group: str | None = "",
                 log_location: str | None = None, diagnostics_location: str | None = None,
                 run_id: str | None = None, proc_groups: DataFrame | None = None,
                 log: StoredTable | None = None) -> ProfileRun:
    """Append the log rows of computed profiles and raise the diagnostics they call for.

    The profiles are computed and kept first, so an error in them reaches the caller and is not
    taken for a failed log write. If appending to the log fails, one write-failure diagnostic per table is appended
    instead; a failure to write diagnostics reaches the caller. `proc_groups` (table keys and
    proc_group) gives each table's diagnostics a group of their own instead of `proc_group`. With `log`, the
    rows are appended to that stored log, once per run_id.
    """
    run_id = run_id or new_run_id()
    checkpoint_dir(spark)
    profiles = profiles.checkpoint()
    rows = prof.log_rows(profiles, clock(logged_at))
    log_location = log_location or table_location(spark, "load_log")
    diagnostics_location = diagnostics_location or table_location(spark, "error_log")
    try:
        written = sinks.append_load_log(spark, rows, run_id, log_location) if log is None else log.append(rows, run_id)
        failures = sinks.empty_diagnostics(spark)
        missing_time = written.where(F.col("time_up").isNull() & F.col("rowscount").isNotNull())
    except Exception:
        written = spark.createDataFrame([], tables.LOAD_LOG)
        failures = sinks.diagnostic_rows(profiles.select(*tables.TABLE_KEYS), prof.LOG_WRITE_FAILED_MESSAGE, proc_group)
        missing_time = prof.readable_without_timestamp(profiles)
    missing = sinks.diagnostic_rows(missing_time.select(*tables.TABLE_KEYS), prof.NO_TIMESTAMP_MESSAGE, proc_group)
    found = missing.unionByName(failures)
    if proc_groups is not None:
        found = found.drop("proc_group").join(proc_groups, list(tables.TABLE_KEYS), "left").select(*found.columns)
    raised = sinks.append_diagnostics(spark, found, run_id, diagnostics_location)
    return ProfileRun(
        run_id=run_id,
        profiles=profiles,
        log_rows=written,
        no_timestamp=raised.where(F.col("description") == prof.NO_TIMESTAMP_MESSAGE),
        write_failures=raised.where(F.col("description") == prof.LOG_WRITE_FAILED_MESSAGE),
    )


def readable_columns(landed: DataFrame) -> list[str]:
    """Landed columns whose values can be read, each probed on its own."""
    readable = []
    for name in landed.columns:
        try:
            landed.select(F.max(F.col(name).isNull().cast("int"))).collect()
            readable.append(name)
        except Exception:
            continue
    return readable


def _profiles_apart(registry: DataFrame, landed: DataFrame, pairs: list[tuple[str, str]]) -> list[DataFrame]:
    """Profiles of some tables, given in order as (table_name, schema_name), in parts that can be computed.

    Where damaged data stops a part, it is halved until the damaged table is alone. Only that
    table goes without its unreadable columns, and its tier falls back as for absent ones.
    """
    spark = landed.sparkSession
    wanted = spark.createDataFrame(pairs, "table_name string, schema_name string")
    schemas = [schema for _, schema in pairs]
    part = landed.where(F.col("table_name").between(pairs[0][0], pairs[-1][0]) & F.col("schema_name").between(min(schemas), max(schemas)))
    try:
        return [prof.profile_frame(registry, part, wanted).checkpoint()]
    except Exception:
        if len(pairs) == 1:
            return [prof.profile_frame(registry, part.select(*readable_columns(part)), wanted).checkpoint()]
    middle = len(pairs) // 2
    return _profiles_apart(registry, part, pairs[:middle]) + _profiles_apart(registry, part, pairs[middle:])


def isolated_profiles(registry: DataFrame, landed: DataFrame) -> DataFrame:
    """Every table's profile, whatever data of other tables is damaged.

    The driver holds the tables' names. Rows without a schema or table name are profiled together.
    """
    checkpoint_dir(landed.sparkSession)
    names = landed.select("table_name", "schema_name").union(registry.select("table_name", "schema_name")).distinct()
    unnamed = F.col("table_name").isNull() | F.col("schema_name").isNull()
    nameless = landed.where(unnamed)
    try:
        profiles = prof.profile_frame(registry, nameless).where(unnamed).checkpoint()
    except Exception:
        profiles = prof.profile_frame(registry, nameless.select(*readable_columns(nameless))).where(unnamed).checkpoint()
    pairs = sorted(tuple(row) for row in names.where(~unnamed).collect())
    for part in _profiles_apart(registry, landed, pairs) if pairs else []:
        profiles = profiles.unionByName(part)
    return profiles


def profile_tables(spark: SparkSession, registry: DataFrame, landed: DataFrame, logged_at=None,
                   proc_group: str | None = "", **locations) -> ProfileRun:
    """Profile every table of the landed rows or the registry and append one log row each.

    If the fused profile cannot be computed (for example a damaged column chunk), the damaged
    tables are found and profiled apart; all others keep their exact profile.
    """
    checkpoint_dir(spark)
    try:
        profiles = prof.profile_frame(registry, landed).checkpoint()
    except Exception:
        profiles = isolated_profiles(registry, landed)
    return run_profiles(spark, profiles, logged_at, proc_group, **locations)


def single_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    return spark.createDataFrame([(schema, table)], "schema_name string, table_name string")


def record_load(spark: SparkSession, registry: DataFrame, landed: DataFrame, schema: str, table: str,
                proc_group: str | None = "", logged_at=None, **locations) -> ProfileRun:
    """Profile one named table after its load and append exactly one log row.

    The names are matched exactly and pushed into the scan of the landed rows.
    """
    landed = landed.where((F.col("schema_name") == F.lit(schema)) & (F.col("table_name") == F.lit(table)))
    registry = registry.where(F.col("table_name") == F.lit(table))
    profiles = prof.profile_frame(registry, landed, single_table(spark, schema, table))
    return run_profiles(spark, profiles, logged_at, proc_group, **locations)
