"""Streaming jobs and the readers of the tables they keep current."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import utc_date, utc_hour_start
from tidemark.operators import profile as prof
from tidemark.operators import registry as reg, service
from tidemark.operators.loadlog import registry_with_latest
from tidemark.plans import monitor, status
from tidemark.sources import sinks, tables
from tidemark.sources.store import StoredTable
from tidemark.sources.tables import TABLE_KEYS

BATCH = "batch_id"
# Most tables named by one micro-batch that are broadcast to the landed-rows scan.
BROADCAST_NAMED_TABLES = 100_000
KEYS = list(TABLE_KEYS)
# The landed column that holds a record's content, never a time: streams do not read it.
PAYLOAD = "payload"


def _run(stream: DataFrame, process, checkpoint: str, output_mode: str = "append", available_now: bool = True,
         name: str | None = None):
    """Start a foreachBatch stream; with available_now, process what is there and stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read_sink(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    rows = sinks.read_parquet_if_present(spark, location, full)
    return spark.createDataFrame([], full) if rows is None else rows


def _current(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The rows of a keyed table that a stream maintains; none before its first batch."""
    begun = sinks.path_exists(spark, f"{location}/commits")
    return StoredTable(spark, location, schema).read(None) if begun else spark.createDataFrame([], schema)


# Notices ------------------------------------------------------------------------------

def dedup_notices(spark: SparkSession, notices: DataFrame, sink: str, checkpoint: str, **kw):
    """Land each notice id once: dropDuplicates keeps every seen id in the state store."""
    unique = notices.dropDuplicates(["notice_id"])
    return _run(unique, lambda df, bid: sinks.write_partition(df, sink, BATCH, bid), checkpoint, **kw)


def read_notices(spark: SparkSession, sink: str) -> DataFrame:
    return _read_sink(spark, sink, tables.NOTICES).drop(BATCH)


NOTICE_HOURLY = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("log_catalog", T.StringType()),
    T.StructField("log_table", T.StringType()), T.StructField("notices", T.LongType()),
])


def hourly_notices(spark: SparkSession, notices: DataFrame, sink: str, checkpoint: str, **kw):
    """Keep notices counted per (hour, schema, table), each notice id once; late notices reach their own hour."""
    unique = notices.dropDuplicates(["notice_id"])
    table, keys = StoredTable(spark, sink, NOTICE_HOURLY), ["hour", "log_catalog", "log_table"]

    def process(df, bid):
        counts = df.groupBy(utc_hour_start(F.col("sent_at")).alias("hour"), "log_catalog", "log_table").agg(
            F.count(F.lit(1)).alias("notices")
        )
        table.merge(counts, keys, lambda rows: rows.groupBy(*keys).agg(F.sum("notices").alias("notices")), f"batch {bid}")

    return _run(unique, process, checkpoint, **kw)


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    counts = _current(spark, sink, NOTICE_HOURLY)
    return counts.groupBy("hour", "log_catalog").agg(
        F.sum("notices").cast("long").alias("notices"), F.count("*").alias("tables")
    )


# Load log -----------------------------------------------------------------------------

LATEST = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("update_timestamp", T.TimestampType()), T.StructField("rowscount", T.LongType()),
    T.StructField("time_up", T.TimestampType()), T.StructField("maxrecdate", T.TimestampType()),
])


def latest_loads_stream(spark: SparkSession, log: DataFrame, sink: str, checkpoint: str, **kw):
    """Keep each table's newest logged profile; an older stamp that arrives late replaces nothing."""
    table = StoredTable(spark, sink, LATEST)

    def newest(rows):
        values = F.max(F.struct("update_timestamp", "rowscount", "time_up", "maxrecdate")).alias("_n")
        return rows.groupBy(*KEYS).agg(values).select(*KEYS, "_n.*")

    stamped = log.where(F.col("update_timestamp").isNotNull())
    return _run(stamped, lambda df, bid: table.merge(newest(df), KEYS, newest, f"batch {bid}"), checkpoint, **kw)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """Current newest profile per table."""
    return _current(spark, sink, LATEST)


def status_from_latest(registry: DataFrame, latest: DataFrame, calendar: DataFrame, as_of=None) -> DataFrame:
    """The freshness report graded from a maintained latest-load table instead of the log."""
    rwl = registry_with_latest(reg.active(registry), latest)
    return status.grade_rows(rwl, calendar, as_of)


KNOWN_LOADS = T.StructType([
    T.StructField("schema_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("at", T.TimestampType()), T.StructField("load", T.TimestampType()),
])


def known_loads_stream(spark: SparkSession, log: DataFrame, sink: str, checkpoint: str, **kw):
    """Keep which load each table was known to have from which moment on, whatever order log rows arrive in.

    Each month has buckets of its own, so a batch rewrites only the months that its rows are stamped in.
    """
    table, keys = StoredTable(spark, sink, KNOWN_LOADS), [*KEYS, "at"]

    def greatest(rows):
        return rows.groupBy(*keys).agg(F.max("load").alias("load"))

    def process(df, bid):
        month = F.date_format(utc_date(F.col("at")), "yyyyMM")
        table.merge(df, keys, greatest, f"batch {bid}", buckets=4, period=month)

    stamped = log.where(F.col("update_timestamp").isNotNull())
    return _run(stamped.select(*KEYS, F.col("update_timestamp").alias("at"), F.col("time_up").alias("load")), process, checkpoint, **kw)


def read_late_alerts(spark: SparkSession, registry: DataFrame, sink: str, as_of: str | None = None) -> DataFrame:
    """The alerts raised by `as_of` (None: now), one per late stretch, with the moment each was closed.

    When a table turns late follows from its last known load, so its alert is there from that moment on even if
    no row arrives any more. Rows that arrive late correct the alerts of their time at the next read.
    """
    return service.late_stretches(registry, _current(spark, sink, KNOWN_LOADS), as_of)


# Landed rows --------------------------------------------------------------------------

def _stream_plan(registry: DataFrame, landed_schema: T.StructType) -> prof.ProfilePlan:
    names = [f.name for f in landed_schema.fields if f.name not in (*KEYS, PAYLOAD) and prof.convertible(f.dataType)]
    return prof.ProfilePlan(registry, landed_schema, names)


def _totals_schema(plan: prof.ProfilePlan) -> T.StructType:
    """The kept totals: rows, and per measured column its maximum and count."""
    fields = [T.StructField(key, T.StringType()) for key in KEYS] + [T.StructField("_rows", T.LongType())]
    for name, i in plan.index.items():
        fields += [T.StructField(f"_max{i}", plan.schema[name]), T.StructField(f"_cnt{i}", T.LongType())]
    return T.StructType(fields)


def profile_stream(spark: SparkSession, registry: DataFrame, landed: DataFrame, sink: str, checkpoint: str, **kw):
    """Running profile totals per landed table: counts and maxima of every column that may hold a time or date.

    What is kept depends on the landed columns alone, so the registry may change between runs.
    """
    plan = _stream_plan(registry, landed.schema)
    table = StoredTable(spark, sink, _totals_schema(plan))
    _run(landed, lambda df, bid: table.merge(df.groupBy(*KEYS).agg(*plan.aggregates()), KEYS, plan.merged, f"batch {bid}"), checkpoint, **kw)
    return plan


def read_profile_stream(spark: SparkSession, registry: DataFrame, landed_schema: T.StructType, sink: str) -> DataFrame:
    """Profiles of every landed table from the running totals, by what the registry names now."""
    plan = _stream_plan(registry, landed_schema)
    totals = _current(spark, sink, _totals_schema(plan))
    empty = spark.createDataFrame([], landed_schema)
    return prof.profile_frame(registry, empty, measured=totals, plan=plan, include_registered=False)


def on_load(spark: SparkSession, registry: DataFrame, landed: DataFrame, notices: DataFrame,
            log_location: str, diagnostics_location: str, checkpoint: str, proc_group_column: str = "proc_group", **kw):
    """Profile every table named by new notices, one log row per named table per batch."""
    unique = notices.dropDuplicates(["notice_id"])

    def process(df, bid):
        named = df.groupBy(F.col("log_catalog").alias("schema_name"), F.col("log_table").alias("table_name")).agg(
            F.max(proc_group_column).alias("proc_group"))
        named = named.persist()
        try:
            count = named.count()
            if count == 0:
                return
            # A batch names at most as many tables as it holds notices; broadcast it when small.
            keys = named.select("schema_name", "table_name")
            requests = F.broadcast(keys) if count <= BROADCAST_NAMED_TABLES else keys
            logged_at = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
            profiles = prof.profile_frame(registry, landed, requests=requests)
            monitor.run_profiles(
                spark, profiles, logged_at, "", log=StoredTable(spark, log_location, tables.LOAD_LOG),
                diagnostics_location=diagnostics_location, run_id=f"batch-{bid}", proc_groups=named,
            )
        finally:
            named.unpersist()

    return _run(unique, process, checkpoint, **kw)


def read_on_load(spark: SparkSession, log_location: str) -> DataFrame:
    """One row per named table: the profile from the newest batch that named it."""
    log = _current(spark, log_location, tables.LOAD_LOG)
    newest = log.groupBy(*KEYS).agg(F.max(F.struct("update_timestamp", "rowscount", "time_up", "maxrecdate")).alias("_n"))
    return newest.select(
        "table_name", F.col("_n.rowscount").alias("rowscount"), F.col("_n.time_up").alias("time_up"),
        F.col("_n.maxrecdate").alias("maxrecdate"), F.col("_n.update_timestamp").alias("update_timestamp"),
        "schema_name",
    )
